"""Fast, approximate statistics for the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.operators import baskets, estimates
from threadmill.operators.activity import ACTIVITIES, ALL_FEATURES
from threadmill.operators.itemsets import SUPPORT
from threadmill.operators.rules import mine_itemsets
from threadmill.queries.activity import activity_matrix_extended
from threadmill.queries.inputs import read_questions_and_tags
from threadmill.queries.tags import TAG_SET_COLUMNS
from threadmill.sources.exports import read_exports


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each ID column of the raw exports."""
    return estimates.estimate_distinct_ids(read_exports(spark, data_dir))


def approx_busiest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate record counts for users with about 0.2% or more of a raw activity export."""
    return estimates.estimate_most_active_users(
        read_exports(spark, data_dir, ACTIVITIES)
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 31 quantiles per activity count as candidate splits for cheaper tree training."""
    return estimates.estimate_quantile_cuts(
        activity_matrix_extended(spark, data_dir), ALL_FEATURES
    )


def approx_frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the itemsets of listed tags found in at least 1% of questions, with their support.

    Identical baskets are aggregated, which makes it cheap enough to count every question, so the
    result is exact at any input size.
    """
    questions, tag_names = read_questions_and_tags(spark, data_dir)
    unfiltered_baskets = baskets.build_unfiltered_baskets(questions, tag_names)
    itemsets = mine_itemsets(
        unfiltered_baskets, among=baskets.get_distinct_tags(tag_names)
    )
    return itemsets.selectExpr(
        *TAG_SET_COLUMNS, f"{SUPPORT} / n_baskets AS est_support"
    )
