"""Streaming classification of users with a stored decision tree."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from threadmill.operators.trees.predict import Predictor, replicate_per_tree
from threadmill.sources.database import Database
from threadmill.sources.layouts import STREAM_SCORES
from threadmill.streaming.batches import start_micro_batch_stream


def start_scoring(
    db: Database,
    probes: DataFrame,
    tree: str,
    features: Sequence[str],
    every: str | None = None,
) -> StreamingQuery:
    """Append one prediction per input row to `stream_scores`, using the tree as stored at startup."""
    predictor = Predictor(db.product(tree), features)
    scores_table = db.table(STREAM_SCORES)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        scores_table.append(
            predictor.predict(replicate_per_tree(batch_df, [tree])), batch_label
        )

    return start_micro_batch_stream(db, STREAM_SCORES, probes, process_batch, every)
