"""Helpers for capturing Spark stage metrics and physical plans."""

import uuid
from contextlib import contextmanager, suppress
from typing import NamedTuple

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.readwriter import DataFrameWriter

from tests.compare import get_physical_plan


class StageMetrics(NamedTuple):
    scanned: int
    shuffled: int
    bytes_held: int


@contextmanager
def stage_rows(spark):
    """Yield a list that is populated on exit with each stage's rows read and peak memory."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setJobGroup(job_group, "observed by a test")
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Long sessions evict stages from the status store, starting with skipped stages,
        # which read no rows.
        with suppress(Py4JJavaError):
            stage = store.lastStageAttempt(stage_id)
            read_counts = stage.inputRecords(), stage.shuffleReadRecords()
            stages.append(StageMetrics(*read_counts, stage.peakExecutionMemory()))
    assert any(stage.scanned for stage in stages), "No stage was observed"


@contextmanager
def written_plans():
    """Yield a list that captures the physical plan of every Parquet write in the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def recording_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", recording_write)
        yield plans
