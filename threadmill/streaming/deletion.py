"""Apply a stream of delete requests to the stored forum tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from threadmill.plans.deletion import apply_delete_requests
from threadmill.sources.database import Database
from threadmill.sources.layouts import REMOVED_ROWS
from threadmill.streaming.batches import start_micro_batch_stream


def start_deletes(
    db: Database, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that applies cascading deletes and logs each deleted row in `removed_rows`.

    An interrupted micro-batch is replayed on restart, which completes its deletes.
    """
    db.table(REMOVED_ROWS)
    return start_micro_batch_stream(
        db,
        "deletes",
        requests,
        lambda batch_df, _: apply_delete_requests(db, batch_df),
        every,
    )
