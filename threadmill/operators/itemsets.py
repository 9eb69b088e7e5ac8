"""Level-wise frequent itemset mining over distinct, weighted baskets.

Each level extends the previous level's frequent itemsets by one item, following Agrawal and
Srikant (1994). Candidates are generated and partially aggregated in the same map stage, so only
their counts are shuffled and no task holds all baskets containing a popular item. MLlib's
FP-growth does group those baskets in one task, and supports neither weights nor a size limit.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, struct

from threadmill.functions.literals import filter_allowed_values
from threadmill.operators.joins import is_small, lookup_join, union_by_name
from threadmill.runtime import materialize

SUPPORT = "support_count"


@dataclass(frozen=True)
class WeightedBaskets:
    """Distinct baskets with one or more weight columns, and the total of each weight."""

    rows: DataFrame
    totals: Mapping[str, int]

    @classmethod
    def of(
        cls, df: DataFrame, weights: Mapping[str, str] | None = None
    ) -> WeightedBaskets:
        """Aggregate identical baskets, including empty ones, and sum their weights.

        `items` must be sorted, distinct and non-null. `weights` maps output column names to the
        SQL expressions to sum. By default, each row adds 1 to `support_count`.
        """
        weights = weights or {SUPPORT: "1"}
        sum_exprs = [
            expr(f"sum({weight}) AS {name}") for name, weight in weights.items()
        ]
        distinct_df = materialize(df.groupBy("items").agg(*sum_exprs))
        totals = distinct_df.selectExpr(
            *(f"coalesce(sum({name}), 0)" for name in weights)
        ).first()
        return cls(distinct_df, dict(zip(weights, totals)))

    @property
    def total(self) -> int:
        """The number of baskets under the default weight."""
        return self.totals[SUPPORT]

    def min_counts(self, min_support: float, lower_bound: int = 1) -> dict[str, int]:
        """Return the minimum support count for each weight column, no lower than `lower_bound`."""
        return {
            name: max(lower_bound, min_support_count(min_support, n))
            for name, n in self.totals.items()
        }


def min_support_count(min_support: float, total: int) -> int:
    """Return `ceil(min_support * total)` without floating-point error, so 7% of 100 is exactly 7."""
    if not 0 < min_support <= 1:
        raise ValueError(
            f"A minimum support must be above 0 and at most 1, not {min_support}"
        )
    return math.ceil(Fraction(str(min_support)) * total)


def find_frequent_itemsets(
    baskets: WeightedBaskets,
    min_counts: Mapping[str, int],
    max_size: int | None = None,
    allowed_items_df: DataFrame | None = None,
) -> DataFrame:
    """Return all non-empty itemsets that meet a minimum count, as sorted `items` with their weights.

    Args:
        min_counts: thresholds for one or more weight columns. An itemset only needs to meet one,
            so several populations can be mined in a single run.
        max_size: the maximum itemset size; unlimited by default.
        allowed_items_df: the items to consider, in an `item` column; all items by default.
    """
    weight_columns = list(baskets.totals)
    sum_exprs = [expr(f"sum({name}) AS {name}") for name in weight_columns]
    is_frequent = " OR ".join(
        f"{name} >= {min_count}" for name, min_count in min_counts.items()
    )

    def count_extensions(projections_df: DataFrame) -> DataFrame:
        return (
            projections_df.selectExpr(
                "prefix", "explode_outer(rest) AS item", *weight_columns
            )
            .filter("item IS NOT NULL")
            .groupBy("prefix", "item")
            .agg(*sum_exprs)
            .filter(is_frequent)
        )

    # A basket projection pairs a frequent `prefix` with the items that can extend it (`rest`).
    projections_df = baskets.rows.selectExpr(
        "CAST(array() AS array<string>) AS prefix", "items AS rest", *weight_columns
    )
    singletons_df = count_extensions(projections_df)
    if allowed_items_df is not None:
        singletons_df = singletons_df.join(allowed_items_df, "item", "left_semi")
    singletons_df = materialize(singletons_df)
    itemset_dfs = [singletons_df]

    # Safe to collect at any scale: at most (mean basket size / minimum support) items are frequent.
    frequent_items = [item for (item,) in singletons_df.select("item").collect()]
    projections_df = projections_df.withColumn(
        "rest", expr(filter_allowed_values("rest", frequent_items))
    )

    for size in count(2) if max_size is None else range(2, max_size + 1):
        projections_df = _expand_branches(projections_df)
        level_df = materialize(
            count_extensions(projections_df)
            .groupBy("prefix")
            .agg(collect_list(struct("item", *weight_columns)).alias("extensions"))
        )
        itemset_dfs.append(level_df.selectExpr("prefix", "inline(extensions)"))
        # A larger itemset requires two frequent extensions of the same prefix.
        extendable_df = level_df.selectExpr("prefix", "extensions.item AS next").filter(
            "size(next) > 1"
        )
        if size == max_size or extendable_df.isEmpty():
            break
        projections_df = lookup_join(
            projections_df.filter("size(rest) > 1"),
            extendable_df,
            "prefix",
            "inner",
            ["rest"],
        ).selectExpr("prefix", "array_intersect(rest, next) AS rest", *weight_columns)
        if not is_small(baskets.rows):
            # Merge identical projections across baskets and materialize them for later levels.
            projections_df = materialize(
                projections_df.groupBy("prefix", "rest").agg(*sum_exprs)
            )

    return union_by_name(itemset_dfs).selectExpr(
        "array_append(prefix, item) AS items", *weight_columns
    )


def _expand_branches(projections_df: DataFrame) -> DataFrame:
    """Emit one projection per item in `rest` except the last, appending that item to `prefix`."""
    return (
        projections_df.selectExpr("*", "posexplode_outer(rest) AS (place, item)")
        .filter("place + 1 < size(rest)")
        .withColumns(
            {
                "prefix": expr("array_append(prefix, item)"),
                "rest": expr("slice(rest, place + 2, size(rest))"),
            }
        )
        .drop("place", "item")
    )
