"""Start streaming queries that apply micro-batches to a database."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from threadmill.runtime import scratch_scope
from threadmill.sources.database import Database


def start_micro_batch_stream(
    db: Database,
    name: str,
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, str], object],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume the query `name`, calling `apply_batch(batch_df, label)` per micro-batch.

    The label is unique to each batch and stable across replays. With a `trigger_interval` such as
    "1 minute", the query runs indefinitely; otherwise it processes all available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = db.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(db.spark):
            apply_batch(batch_df, f"batch-{batch_id}-{query_id}")

    trigger_options = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.queryName(db.qualified(name))
        .outputMode(output_mode)
        .option("checkpointLocation", db.path(f"streams/{name}"))
        .trigger(**trigger_options)
        .foreachBatch(process_batch)
        .start()
    )
