"""Resample corpus sources to target weights, without sorting or shuffling any text.

Each document has a deterministic sample hash (`draw`), computed from its id. A source is repeated
for as many full epochs as its target allows, and the remainder is filled with documents whose hash
is below a threshold. The threshold is found from histograms of size by hash, refining only the
bucket where the cumulative size crosses the target. Because the hashes are fixed, the mix for a
budget is a superset of the mix for any smaller budget.

A null source is treated as a regular source. Rows with the same `doc_id` are counted separately
and get the same number of copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from threadmill.operators.joins import lookup_join, union_by_name
from threadmill.runtime import materialize

MAX_EPOCHS = 3
_SAMPLE_HASH_BITS = 60
_BITS_PER_LEVEL = 10
_SOURCE_KEY = "coalesce(concat('+', source), '') AS source_key"


def word_count(text: Column | str) -> Column:
    """Count the words in a text, split on ASCII whitespace. Returns 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0))


def compute_document_sizes(
    documents: DataFrame, size: Column | None = None
) -> DataFrame:
    """Materialize `doc_id`, `source` and `size` for every row, so the text is scanned only once.

    Args:
        size: the document size in budget units; defaults to the word count. Null or negative
            sizes count as 0.
    """
    size = word_count("text") if size is None else greatest(size, lit(0))
    return materialize(
        documents.select("doc_id", "source", size.cast("long").alias("size"))
    )


def repeating_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling `pattern` in code point order, nulls last."""
    sorted_sources = (
        sizes.select("source").distinct().orderBy(col("source").asc_nulls_last())
    )
    indexed_sources = materialize(
        sorted_sources.selectExpr(
            "source",
            "spark_partition_id() AS part",
            "monotonically_increasing_id() AS serial",
        )
    )
    offset_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    partition_offsets = (
        indexed_sources.groupBy("part")
        .agg(count("*").alias("n_sources"), F.min("serial").alias("first_serial"))
        .withColumn(
            "n_before", coalesce(F.sum("n_sources").over(offset_window), lit(0))
        )
    )
    pattern_index = expr(f"int((n_before + serial - first_serial) % {len(pattern)})")
    weight = lit([float(weight) for weight in pattern])[pattern_index]
    return lookup_join(
        indexed_sources, partition_offsets, "part", "inner", ["serial"]
    ).select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Compute how much of each source to sample for each budget.

    Args:
        sizes: the output of `compute_document_sizes`.
        weights: `source` and `weight`. Weights are summed per source, and a source without a
            positive total is not sampled.
        budgets: the mix sizes, as multiples of the corpus size.
        max_epochs: caps each target at this multiple of its source size. The excess is
            redistributed to the other sources by weight, or left unallocated once all are capped.

    Returns:
        A materialized row per `budget` and `source`, with `source_size`, `target`, the number of
        full `epochs`, and the hash `threshold` for one extra copy. The sampled size is within half
        a document of the target.
    """
    if not budgets or min(budgets) < 0 or max_epochs < 1:
        raise ValueError(
            "Give at least one budget, none negative, and a positive max_epochs"
        )
    sources = materialize(
        union_by_name(
            [sizes.select("source", "size"), weights.select("source", "weight")]
        )
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            greatest(F.sum("weight").cast("double"), lit(0.0)).alias("weight"),
        )
        .filter("source_size IS NOT NULL")
        .selectExpr("*", _SOURCE_KEY, f"double(source_size * {max_epochs}) AS most")
    )
    targets = union_by_name(
        _allocate_budget(sources, float(budget)) for budget in dict.fromkeys(budgets)
    )
    targets = targets.selectExpr(
        "*",
        "coalesce(bigint(round(target)) DIV nullif(source_size, 0), 0) AS epochs",
        "coalesce(bigint(round(target)) % nullif(source_size, 0), 0) AS remaining",
    )
    thresholds = _find_sampling_thresholds(sizes, targets.filter("remaining > 0"))
    return materialize(
        targets.join(thresholds, ["budget", "source_key"], "left").selectExpr(
            "budget",
            "source",
            "source_size",
            "target",
            "epochs",
            "nvl(threshold, 0) AS threshold",
        )
    )


def mix_report(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Report `source_size`, `target`, `n_copies` and `taken` per row of `sizes` and `budget`."""
    return _with_copy_counts(sizes, plan).selectExpr(
        "row.doc_id",
        "row.source",
        "row.size",
        "budget",
        "source_size",
        "target",
        "n_copies",
        "n_copies * row.size AS taken",
    )


def apply_mix(documents: DataFrame, plan: DataFrame, budget: float = 1.0) -> DataFrame:
    """Resample documents for one budget of a plan, with one row per copy and a 1-based `epoch`."""
    budget_plan = plan.filter(col("budget") == float(budget))
    if budget_plan.isEmpty() and not plan.isEmpty():
        raise ValueError(f"The plan has no budget {budget}")
    return (
        _with_copy_counts(documents, budget_plan)
        .filter("n_copies > 0")
        .selectExpr("row", "explode(sequence(1, int(n_copies))) AS epoch")
        .select(col("row").withField("epoch", col("epoch")).alias("row"))
        .select("row.*")
    )


def _sample_hash() -> Column:
    return shiftrightunsigned(
        xxhash64(lit("mix"), "doc_id"), 64 - _SAMPLE_HASH_BITS
    ).alias("draw")


def _with_copy_counts(df: DataFrame, plan: DataFrame) -> DataFrame:
    keyed = df.select(struct("*").alias("row"), expr(_SOURCE_KEY), _sample_hash())
    joined = lookup_join(
        keyed, plan.selectExpr("*", _SOURCE_KEY), "source_key", "inner", ["draw"]
    )
    return joined.selectExpr("*", "epochs + int(draw < threshold) AS n_copies")


def _allocate_budget(sources: DataFrame, budget: float) -> DataFrame:
    """Allocate a budget by weight, redistributing the excess until no source exceeds its cap."""
    allocation, n_capped = lit(0.0), None
    while True:
        is_capped = allocation > col("most")
        stats = sources.agg(
            count_if(is_capped).alias("n_full"),
            (
                F.sum("source_size") * budget
                - F.sum(when(is_capped, col("most")).otherwise(0))
            ).alias("left"),
            F.sum(when(~is_capped, col("weight"))).alias("weight"),
        ).first()
        if not stats.weight or (n_capped is not None and stats.n_full <= n_capped):
            target = least(allocation, "most")
            return sources.withColumns({"budget": lit(budget), "target": target})
        allocation = col("weight") * stats.left / stats.weight
        n_capped = stats.n_full


def _find_sampling_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash threshold whose sampled size is nearest `remaining`, per budget and source."""
    bucket_keys = ["source_key", "prefix"]
    boundaries = targets.selectExpr("budget", "source_key", "remaining", "0L AS prefix")
    candidates = sizes.filter("size > 0").select(
        expr(_SOURCE_KEY), _sample_hash(), "size"
    )
    for shift in range(_SAMPLE_HASH_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        bucket = shiftright("draw", shift)
        histogram = (
            candidates.groupBy("source_key", bucket.alias("bucket"))
            .agg(
                *map(
                    expr, ["sum(size) AS size", "min(draw) AS low", "max(draw) AS high"]
                )
            )
            .withColumn("prefix", shiftright("bucket", _BITS_PER_LEVEL))
            .withColumn(
                "through",
                F.sum("size").over(Window.partitionBy(bucket_keys).orderBy("bucket")),
            )
        )
        boundaries = materialize(
            boundaries.join(histogram, bucket_keys)
            .withColumn("remaining", expr("remaining - (through - size)"))
            .filter("remaining >= 0 AND remaining < size")
            .selectExpr(
                "budget",
                "source_key",
                "remaining",
                "bucket AS prefix",
                "if(low = high, low + int(2 * remaining >= size), NULL) AS threshold",
            )
        )
        if boundaries.filter("threshold IS NULL").isEmpty():
            break
        boundary_buckets = boundaries.select(bucket_keys)
        candidates = materialize(
            lookup_join(
                candidates.withColumn("prefix", bucket),
                boundary_buckets,
                bucket_keys,
                "left_semi",
                ["draw"],
            )
        )
    return boundaries.select("budget", "source_key", "threshold")
