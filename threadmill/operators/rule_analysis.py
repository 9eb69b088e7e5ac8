"""Evaluate association rules and use them to recommend items."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from threadmill.operators.itemsets import (
    SUPPORT,
    WeightedBaskets,
    find_frequent_itemsets,
)
from threadmill.operators.joins import lookup_join, union_by_name
from threadmill.operators.rules import (
    RULE_METRICS,
    Limits,
    generate_association_rules,
    mine_itemsets_by_label,
    mine_itemsets,
    meets_threshold_sql,
)
from threadmill.runtime import materialize


def sweep_thresholds(
    baskets_df: DataFrame, support_pcts: Sequence[int], confidence_pcts: Sequence[int]
) -> DataFrame:
    """Count itemsets and rules for each pair of thresholds, mining once at the lowest pair."""
    min_thresholds = Limits(min(support_pcts) / 100, min(confidence_pcts) / 100)
    itemsets = mine_itemsets(baskets_df, min_thresholds)
    patterns_df = union_by_name(
        [
            itemsets.selectExpr(SUPPORT, "n_baskets", "0 AS consequent_size"),
            generate_association_rules(itemsets, min_thresholds.confidence).selectExpr(
                SUPPORT,
                "n_baskets",
                "size(consequent) AS consequent_size",
                "antecedent_count",
            ),
            # An uncounted placeholder row ensures that every threshold pair appears in the result.
            baskets_df.sparkSession.sql("SELECT int(NULL) AS consequent_size"),
        ]
    )
    grid = ", ".join(f"({s}, {c})" for s in support_pcts for c in confidence_pcts)
    is_frequent = f"{SUPPORT} * 100 >= n_baskets * support_pct"
    meets_thresholds = (
        f"{is_frequent} AND {SUPPORT} * 100 >= antecedent_count * confidence_pct"
    )
    return (
        patterns_df.selectExpr(
            "*", f"inline(array({grid})) AS (support_pct, confidence_pct)"
        )
        .groupBy("support_pct", "confidence_pct")
        .agg(
            expr(f"count_if(consequent_size = 0 AND {is_frequent}) AS n_sets"),
            expr(f"count_if(consequent_size > 0 AND {meets_thresholds}) AS n_rules"),
            expr(
                f"count_if(consequent_size > 1 AND {meets_thresholds}) AS n_multi_rules"
            ),
        )
    )


def find_productive_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Return the rules with higher confidence than all of their sub-rules.

    A sub-rule has the same consequent and a proper, possibly empty, subset of the antecedent.
    `improvement` is the confidence gain over the best sub-rule, as in Bayardo, Agrawal and
    Gunopulos (1999).
    """
    all_rules = materialize(generate_association_rules(itemsets, min_confidence=0))
    candidate_rules = all_rules.filter(
        meets_threshold_sql(SUPPORT, min_confidence, "antecedent_count")
    )
    subsets_df = candidate_rules.selectExpr(
        "*", "explode(sequence(0L, shiftleft(1L, size(antecedent)) - 2)) AS mask"
    ).selectExpr("*", "filter(antecedent, (item, i) -> getbit(mask, i) = 1) AS part")
    sub_rules = all_rules.selectExpr(
        "antecedent AS part", "consequent", "confidence AS rival"
    )
    max_sub_rule_confidence = "max(coalesce(rival, consequent_count / n_baskets))"
    return (
        lookup_join(
            subsets_df, sub_rules, ["part", "consequent"], "left", ["antecedent"]
        )
        .groupBy(candidate_rules.columns)
        .agg(expr(f"confidence - {max_sub_rule_confidence} AS improvement"))
        .filter("improvement > 0")
    )


def mine_and_validate_rules(
    baskets_df: DataFrame, thresholds: Limits = Limits()
) -> DataFrame:
    """Mine rules on the training baskets and evaluate them on the `held_out` baskets.

    The input has columns `items, copies, held_out`. Both splits are counted in the same run. Adds
    the held-out basket counts `n_applied` and `n_confirmed`, and their ratio `held_out_confidence`.
    """
    weights = {
        SUPPORT: "if(held_out, 0, copies)",
        "n_held_out": "if(held_out, copies, 0)",
    }
    baskets = WeightedBaskets.of(baskets_df, weights)
    min_count = baskets.min_counts(thresholds.support, thresholds.baskets)[SUPPORT]
    itemsets = find_frequent_itemsets(baskets, {SUPPORT: min_count})
    itemsets = itemsets.selectExpr("*", f"{baskets.total}L AS n_baskets")
    rules = generate_association_rules(itemsets, thresholds.confidence)
    for count_column, items_sql in (
        ("n_applied", "antecedent"),
        ("n_confirmed", "antecedent || consequent"),
    ):
        keyed_rules = rules.selectExpr("*", f"sort_array({items_sql}) AS items")
        counts_df = itemsets.selectExpr("items", f"n_held_out AS {count_column}")
        rules = lookup_join(
            keyed_rules, counts_df, "items", "inner", ["consequent"]
        ).drop("items")
    return rules.selectExpr(
        "*", "try_divide(n_confirmed, n_applied) AS held_out_confidence"
    )


def compare_rules(
    old_df: DataFrame, new_df: DataFrame, thresholds: Limits = Limits()
) -> DataFrame:
    """Compare the association rules of two basket datasets in a single mining run.

    Each rule's `change_kind` is `added`, `dropped` or `kept`. The structs `old` and `new` hold its
    metrics in each dataset, even where it falls below the thresholds.
    """
    combined_df = union_by_name(
        df.selectExpr(f"{label} AS label", "items", "1 AS copies")
        for label, df in enumerate([old_df, new_df])
    )
    rules = generate_association_rules(
        mine_itemsets_by_label(combined_df, thresholds), 0, by=["label", "least"]
    )
    meets_thresholds = f"{SUPPORT} >= least AND {meets_threshold_sql(SUPPORT, thresholds.confidence, 'antecedent_count')}"
    metrics_sql = f"struct({meets_thresholds} AS holds, {', '.join(RULE_METRICS)})"
    change_kind_sql = "CASE WHEN NOT old.holds THEN 'added' WHEN new.holds THEN 'kept' ELSE 'dropped' END"
    return (
        rules.groupBy("antecedent", "consequent")
        .agg(
            expr(f"max(if(label = 0, {metrics_sql}, NULL)) AS old"),
            expr(f"max(if(label = 1, {metrics_sql}, NULL)) AS new"),
        )
        .filter("old.holds OR new.holds")
        .selectExpr("*", f"{change_kind_sql} AS change_kind")
    )


def recommend_items(
    baskets_df: DataFrame, rules: DataFrame, key: str, top_n: int = 3
) -> DataFrame:
    """Recommend up to `top_n` new items per basket, using rules with a single-item consequent.

    Baskets must be unique by `key`. Items are ranked by the highest confidence among their matching
    rules, with ties broken by name. Recommendations are computed once per distinct basket.
    """
    baskets_df = materialize(baskets_df.select(key, "items"))
    # Use the first antecedent item as the join key, so each basket is only checked against rules
    # that could apply.
    rules_by_first_item = materialize(
        rules.filter("size(consequent) = 1").selectExpr(
            "antecedent[0] AS first_item",
            "antecedent",
            "consequent[0] AS item",
            "confidence",
        )
    )
    exploded_df = (
        baskets_df.select("items")
        .distinct()
        .selectExpr("*", "explode(items) AS first_item")
    )
    rank_sql = "row_number() OVER (PARTITION BY items ORDER BY confidence DESC, item)"
    recommendations_df = materialize(
        lookup_join(exploded_df, rules_by_first_item, "first_item", "inner", ["items"])
        .filter(
            "NOT array_contains(items, item) AND size(array_except(antecedent, items)) = 0"
        )
        .groupBy("items", "item")
        .agg(F.max("confidence").alias("confidence"))
        .selectExpr("*", f"{rank_sql} AS suggestion_no")
        .filter(f"suggestion_no <= {top_n}")
    )
    return lookup_join(baskets_df, recommendations_df, "items", "inner", [key]).drop(
        "items"
    )
