"""Pairwise tag association rules, updated from a stream of questions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from threadmill.operators.baskets import build_question_baskets
from threadmill.operators.itemsets import SUPPORT, min_support_count
from threadmill.operators.rules import Limits, generate_association_rules, format_rules
from threadmill.runtime import materialize
from threadmill.sources.database import Database
from threadmill.sources.layouts import PAIR_RULES
from threadmill.streaming.batches import start_micro_batch_stream

STATE_PARTITIONS = 8


def start_pair_rules(
    db: Database,
    questions: DataFrame,
    vocabulary: Sequence[str],
    limits: Limits = Limits(),
    every: str | None = None,
) -> StreamingQuery:
    """Refresh the `tag_pair_rules` table after each micro-batch from cumulative itemset counts.

    Streaming state holds a count for every tag and pair, so initially infrequent pairs are not
    undercounted. The vocabulary bounds the state size: 5,051 counts for 100 tags. The number of state
    stores is fixed by the session's shuffle partitions on the first run; `STATE_PARTITIONS` is enough.
    """
    rules_table = db.table(PAIR_RULES)

    def refresh_rules(counts_df: DataFrame, batch_label: str) -> None:
        counts_df = materialize(counts_df)
        (n_baskets,) = counts_df.selectExpr(f"coalesce(max({SUPPORT}), 0)").first()
        min_count = max(limits.baskets, min_support_count(limits.support, n_baskets))
        frequent_df = counts_df.filter(f"{SUPPORT} >= {min_count}").selectExpr(
            "*", f"{n_baskets}L AS n_baskets"
        )
        rules_table.replace(
            format_rules(generate_association_rules(frequent_df, limits.confidence)),
            batch_label,
        )

    counts_df = (
        _explode_itemsets(build_question_baskets(questions, vocabulary))
        .groupBy("items")
        .agg(count("*").alias(SUPPORT))
    )
    return start_micro_batch_stream(
        db, PAIR_RULES, counts_df, refresh_rules, every, output_mode="complete"
    )


def _explode_itemsets(baskets_df: DataFrame) -> DataFrame:
    """Explode each basket into single tags, tag pairs and the empty itemset (used to count baskets)."""
    pairs_expr = "transform(slice(items, i + 2, size(items)), b -> array(a, b))"
    itemsets_by_prefix_expr = (
        f"transform(items, (a, i) -> array_prepend({pairs_expr}, array(a)))"
    )
    return baskets_df.selectExpr(
        f"explode(array_prepend(flatten({itemsets_by_prefix_expr}), slice(items, 1, 0))) AS items"
    )
