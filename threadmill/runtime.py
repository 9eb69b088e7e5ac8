"""Utilities for shared storage, intermediate tables and concurrent Spark jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_RUN_NAME = f"threadmill-{uuid.uuid4().hex}"


class _ScratchScope(NamedTuple):
    folder: str
    cleanup: ExitStack


_scope: ContextVar[_ScratchScope | None] = ContextVar("scratch_scope", default=None)


def get_file_system(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, as Spark resolves it."""
    fs, path = get_file_system(spark, location)
    return fs.makeQualified(path).toString()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names on any Hadoop file system, or `[]` if it is missing."""
    fs, path = get_file_system(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def new_scratch_path(spark: SparkSession) -> str:
    """A new path under `spark.checkpoint.dir`, which every executor can reach.

    What is written there lasts until the enclosing `scratch_scope` or the application ends.
    """
    scope = _scope.get()
    return f"{scope.folder if scope else _get_application_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Allocate the block's scratch paths under one temporary folder and delete it on exit.

    Use this around work that persists its results. DataFrames that read scratch data must not
    be used outside the block.
    """
    folder = new_scratch_path(spark)
    fs, path = get_file_system(spark, folder)
    with ExitStack() as cleanup:
        cleanup.callback(fs.delete, path, True)
        cleanup.callback(_scope.reset, _scope.set(_ScratchScope(folder, cleanup)))
        yield


def register_scope_cleanup(callback: Callable[[], object]) -> None:
    """Register a callback to run when the enclosing `scratch_scope` exits, if there is one."""
    if scope := _scope.get():
        scope.cleanup.callback(callback)


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    This truncates lineage in a way that survives executor loss, and gives the planner the
    actual data size instead of an estimate.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


class LoopState:
    """A DataFrame checkpointed between loop iterations. Only the latest version is retained."""

    def __init__(self) -> None:
        self._path: str | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Materialize the new version before deleting the previous one, which it may depend on."""
        spark = df.sparkSession
        path = new_scratch_path(spark)
        df.write.parquet(path)
        if self._path:
            fs, previous_path = get_file_system(spark, self._path)
            fs.delete(previous_path, True)
        self._path = path
        return spark.read.schema(df.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply `func` to independent items in a thread pool, so their Spark jobs share the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def _get_application_folder(spark: SparkSession) -> str:
    """Get or create this run's scratch folder. Non-local masters need a shared checkpoint dir."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    parent_dir = checkpoint_dir or spark.conf.get("spark.sql.warehouse.dir")
    folder = f"{parent_dir.rstrip('/')}/{_RUN_NAME}"
    fs, path = get_file_system(spark, folder)
    if not fs.exists(path):
        fs.mkdirs(path)
        fs.deleteOnExit(path)
    return folder
