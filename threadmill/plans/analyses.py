"""Entry point for running all analyses against a database."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame

from threadmill.operators.activity import CORE_TABLES, EXTRA_TABLES
from threadmill.operators.joins import union_by_name
from threadmill.operators.rules import Limits
from threadmill.plans import reputation, tag_rules
from threadmill.runtime import scratch_scope
from threadmill.schema import FORUM_TABLES
from threadmill.sources.database import Database
from threadmill.sources.input_folder import read_inputs

STAGE_DURATIONS = "stage_durations"

OUTPUT_TABLES = (
    *FORUM_TABLES,
    tag_rules.TAG_MATRIX,
    tag_rules.TAG_RULES,
    reputation.CORE_MATRIX,
    reputation.EXTENDED_MATRIX,
    *reputation.get_tree_names(reputation.CORE_TREES + reputation.EXTENDED_TREES),
    reputation.PROBE_SCORES,
)

logger = logging.getLogger(__name__)


def mine_tags(db: Database, folder: str, limits: Limits = Limits()) -> DataFrame:
    """Mine tag association rules from the questions and tag list in an input folder."""
    questions, tag_names = read_inputs(
        db.spark, folder, ["question_posts", "tag_names"]
    ).values()
    return tag_rules.mine_and_store(db, questions, tag_names, limits)


def classify(db: Database, folder: str) -> DataFrame:
    """Load the four core exports from an input folder, fit the core trees and score the probes."""
    with scratch_scope(db.spark):
        return reputation.classify(db, read_inputs(db.spark, folder, CORE_TABLES))


def classify_extended(db: Database, folder: str) -> DataFrame:
    """Load post history and votes from an input folder and fit the five-feature trees."""
    with scratch_scope(db.spark):
        return reputation.classify_extended(
            db, read_inputs(db.spark, folder, EXTRA_TABLES)
        )


def run_all(db: Database, folder: str) -> DataFrame:
    """Run the three analyses in order and return the row count of each output table.

    Each stage's duration is logged and written to the `stage_durations` table. Rerunning against
    the same database produces the same outputs.
    """
    durations = []
    for stage in (mine_tags, classify, classify_extended):
        start_time = time.monotonic()
        stage(db, folder)
        seconds = time.monotonic() - start_time
        logger.info("%s took %.1f s", stage.__name__, seconds)
        durations.append(f"('{stage.__name__}', {seconds:.3f}D)")
    timings = db.spark.sql(f"VALUES {', '.join(durations)} AS timings(stage, seconds)")
    db.replace_table(STAGE_DURATIONS, timings)
    return union_by_name(
        db.read(name).selectExpr(f"'{name}' AS product", "count(*) AS n_rows")
        for name in OUTPUT_TABLES
    )
