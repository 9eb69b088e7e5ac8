"""Generate association rules from frequent itemsets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from threadmill.functions.tags import format_itemset
from threadmill.operators.itemsets import (
    SUPPORT,
    WeightedBaskets,
    find_frequent_itemsets,
    min_support_count,
)
from threadmill.operators.joins import lookup_join
from threadmill.runtime import materialize

RULE_METRICS = (SUPPORT, "confidence", "coverage", "strength", "lift", "leverage")
LABELS = (0, 1)


@dataclass(frozen=True)
class Limits:
    """Exact, inclusive minimums for itemset support, rule confidence and itemset basket count."""

    support: float = 0.01
    confidence: float = 0.05
    baskets: int = 1


def generate_association_rules(
    itemsets: DataFrame, min_confidence: float, by: Sequence[str] = ()
) -> DataFrame:
    """Generate all rules A -> C that meet `min_confidence`, with consequents of any size.

    `itemsets` has sorted `items`, `support_count` s and `n_baskets` N. Within each `by` group, it
    must include every subset of its itemsets. With n(X) as the number of baskets containing X:

        confidence = s / n(A)       coverage = n(A) / N         strength = n(C) / n(A)
        lift = N s / (n(A) n(C))    leverage = (N s - n(A) n(C)) / N^2

    A ratio is null if its denominator is 0, which only happens for itemsets with zero support.
    """
    splits_df = itemsets.filter("size(items) > 1").selectExpr(
        "*", "explode(sequence(1L, shiftleft(1L, size(items)) - 2)) AS mask"
    )
    rules = candidate_rules = splits_df.selectExpr(
        *by,
        "filter(items, (item, i) -> getbit(mask, i) = 1) AS antecedent",
        "filter(items, (item, i) -> getbit(mask, i) = 0) AS consequent",
        f"{SUPPORT} AS s",
        "n_baskets AS n",
    )
    for side, count_column in (("antecedent", "n_a"), ("consequent", "n_c")):
        counts_df = itemsets.selectExpr(
            *by, f"items AS {side}", f"{SUPPORT} AS {count_column}"
        )
        rules = lookup_join(
            rules,
            counts_df,
            [*by, side],
            "inner",
            ["antecedent", "consequent"],
            keys_of=candidate_rules,
        )
    return rules.filter(meets_threshold_sql("s", min_confidence, "n_a")).selectExpr(
        *by,
        "antecedent",
        "consequent",
        f"s AS {SUPPORT}",
        "try_divide(s, n_a) AS confidence",
        "try_divide(n_a, n) AS coverage",
        "try_divide(n_c, n_a) AS strength",
        "try_divide(double(n) * s, double(n_a) * n_c) AS lift",
        "try_divide(double(n) * s - double(n_a) * n_c, double(n) * n) AS leverage",
        "n_a AS antecedent_count",
        "n_c AS consequent_count",
        "n AS n_baskets",
    )


def meets_threshold_sql(numerator: str, threshold: float, denominator: str) -> str:
    """Return SQL that tests `numerator >= threshold * denominator` in exact integer arithmetic."""
    ratio = Fraction(str(threshold))
    return (
        f"CAST({numerator} AS decimal(20)) * {ratio.denominator} "
        f">= CAST({denominator} AS decimal(20)) * {ratio.numerator}"
    )


def format_rules(rules: DataFrame) -> DataFrame:
    """Format each rule's antecedent and consequent as strings."""
    return rules.withColumns(
        {side: expr(format_itemset(side)) for side in ("antecedent", "consequent")}
    )


def mine_itemsets(
    baskets_df: DataFrame,
    thresholds: Limits = Limits(),
    max_size: int | None = None,
    among: DataFrame | None = None,
) -> DataFrame:
    """Mine frequent itemsets from the `items` column. Returns `items, support_count, n_baskets`."""
    baskets = WeightedBaskets.of(baskets_df)
    min_counts = baskets.min_counts(thresholds.support, thresholds.baskets)
    itemsets = find_frequent_itemsets(baskets, min_counts, max_size, among)
    return itemsets.selectExpr("*", f"{baskets.total}L AS n_baskets")


def mine_rules(
    baskets_df: DataFrame, thresholds: Limits = Limits(), among: DataFrame | None = None
) -> DataFrame:
    """Mine association rules from the baskets in the `items` column."""
    return generate_association_rules(
        mine_itemsets(baskets_df, thresholds, among=among), thresholds.confidence
    )


def mine_rules_by_label(
    baskets_df: DataFrame, thresholds: Limits = Limits()
) -> DataFrame:
    """Mine rules for each 0/1 label in a single run, from `label, items, copies` rows."""
    itemsets = mine_itemsets_by_label(baskets_df, thresholds).filter(
        f"{SUPPORT} >= least"
    )
    return generate_association_rules(itemsets, thresholds.confidence, by=["label"])


def mine_itemsets_by_label(
    baskets_df: DataFrame, thresholds: Limits = Limits()
) -> DataFrame:
    """Mine itemsets that are frequent for either label and return their support for both.

    The `least` column holds the label's minimum support count.
    """
    baskets = WeightedBaskets.of(
        baskets_df, {f"n{label}": f"if(label = {label}, copies, 0)" for label in LABELS}
    )
    min_counts = baskets.min_counts(thresholds.support, thresholds.baskets)
    stack_args = ", ".join(
        f"{label}, {count_column}, {baskets.totals[count_column]}L, {min_counts[count_column]}L"
        for label, count_column in zip(LABELS, baskets.totals)
    )
    return find_frequent_itemsets(baskets, min_counts).selectExpr(
        "items", f"stack(2, {stack_args}) AS (label, {SUPPORT}, n_baskets, least)"
    )


def mine_class_rules(
    labels_df: DataFrame,
    user_items: DataFrame,
    thresholds: Limits = Limits(),
    max_size: int = 3,
) -> DataFrame:
    """Mine class association rules that predict a user's label from their items.

    `labels_df` has one `user_id, label` row per user, and `user_items` has any number of
    `user_id, item` rows. Returns `items, label, support_count, confidence, lift`.
    """
    labels_df = materialize(labels_df)
    class_counts = labels_df.selectExpr(
        *(f"count_if(label = {label})" for label in LABELS)
    ).first()
    min_count = max(
        thresholds.baskets, min_support_count(thresholds.support, sum(class_counts))
    )

    # Drop infrequent items before aggregating to bound basket size, even for the most active user.
    distinct_items = user_items.select("user_id", "item").distinct()
    labeled_items = materialize(
        lookup_join(distinct_items, labels_df, "user_id", "inner", ["item"])
    )
    frequent_items = materialize(
        labeled_items.groupBy("item")
        .count()
        .filter(f"count >= {min_count}")
        .select("item")
    )
    baskets_df = (
        lookup_join(labeled_items, frequent_items, "item", "left_semi", ["user_id"])
        .groupBy("user_id", "label")
        .agg(expr("sort_array(collect_list(item)) AS items"))
    )

    baskets = WeightedBaskets.of(
        baskets_df, {f"n{label}": f"int(label = {label})" for label in LABELS}
    )
    stack_args = ", ".join(
        f"{label}, n{label}, {class_counts[label]}L" for label in LABELS
    )
    return (
        find_frequent_itemsets(
            baskets, dict.fromkeys(baskets.totals, min_count), max_size
        )
        .selectExpr(
            "items", "n0 + n1 AS n_a", f"stack(2, {stack_args}) AS (label, s, n_label)"
        )
        .filter(
            f"s >= {min_count} AND {meets_threshold_sql('s', thresholds.confidence, 'n_a')}"
        )
        .selectExpr(
            "items",
            "label",
            f"s AS {SUPPORT}",
            "s / n_a AS confidence",
            f"{sum(class_counts)}D * s / (double(n_a) * n_label) AS lift",
        )
    )
