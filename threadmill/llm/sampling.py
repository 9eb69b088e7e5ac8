"""Bounded, stratified sampling of labelled texts for classifier training."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from threadmill.runtime import materialize

MAX_LABELS = 1000
_RANK_RANGE = 1 << 62


def sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Materialize a deterministic stratified sample with `label`, `text` and a `rank` sort key.

    Each label gets an equal share of `max_examples` rows, and stops adding texts once it reaches
    its share of `max_bytes`. Only the sampled texts are shuffled, and never by label alone. More
    than `MAX_LABELS` distinct labels raises a `ValueError`.

    Args:
        labels: `doc_id` and `label`. Rows with a null in either column or an unknown `doc_id` are
            ignored. Rows are deduplicated; a document with two labels is an example of both.
    """
    valid_labels = materialize(
        labels.select("doc_id", "label")
        .dropna()
        .distinct()
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("rank", pmod(xxhash64(lit("example"), "doc_id"), lit(_RANK_RANGE)))
    )
    label_counts = dict(
        valid_labels.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"Cannot learn more than {MAX_LABELS} different labels")
    n_labels = max(1, len(label_counts))
    quota = max(1, max_examples // n_labels)

    oversampled = valid_labels.filter(
        col("rank") / _RANK_RANGE * _lookup_by_label(label_counts) < 2 * quota + 50
    )
    texts = materialize(
        documents.selectExpr("doc_id", "coalesce(text, '') AS text")
        .join(broadcast(_limit_per_label(oversampled, lit(1), quota)), "doc_id")
        .groupBy("label", "rank")
        .agg(F.min("text").alias("text"))
    )
    return _limit_per_label(texts, octet_length("text"), max_bytes / n_labels)


def _limit_per_label(sample: DataFrame, cost: Column, budget: float) -> DataFrame:
    """Keep each label's rows in rank order until their cumulative cost reaches the budget.

    The sample must be bounded, as its ranks, labels and costs are collected to the driver.
    """
    cumulative_cost, max_rank = Counter(), {}
    for rank, label, row_cost in sorted(sample.select("rank", "label", cost).collect()):
        if cumulative_cost[label] < budget:
            cumulative_cost[label] += row_cost
            max_rank[label] = rank
    return sample.filter(col("rank") <= _lookup_by_label(max_rank))


def _lookup_by_label(values: Mapping[object, int]) -> Column:
    entries = [lit(part) for entry in values.items() for part in entry]
    return create_map(*entries)[col("label")] if entries else lit(0)
