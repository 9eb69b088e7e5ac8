"""Low-cost approximate statistics from fixed-size sketches with known error bounds."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from threadmill.operators.activity import ACTIVITIES
from threadmill.operators.integrity import Tables
from threadmill.operators.joins import union_by_name
from threadmill.schema import FORUM_TABLES

# 2**15 HyperLogLog buckets give a standard error of about 0.6%.
_HLL_BITS = 15
# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000


def estimate_distinct_ids(exports: Tables) -> DataFrame:
    """Return exact record and null counts and an approximate distinct count per raw id column."""

    def profile_id_columns(name: str) -> DataFrame:
        stats_sql = ", ".join(
            f"""named_struct(
                'table_name', '{name}', 'column_name', '{column}',
                'n_records', count(*), 'n_null', count(*) - count({column}),
                'est_distinct', hll_sketch_estimate(hll_sketch_agg({column}, {_HLL_BITS})))"""
            for column in FORUM_TABLES[name].id_columns
        )
        return (
            exports[name]
            .selectExpr(f"array({stats_sql}) AS each")
            .selectExpr("inline(each)")
        )

    return union_by_name(map(profile_id_columns, exports))


def estimate_most_active_users(exports: Tables, min_share: float = 0.002) -> DataFrame:
    """Estimate record counts for users who account for at least `min_share` of a raw activity export.

    All users at or above `min_share` are returned, and none below half of it. The count error is
    less than `min_share / 4` of the records.
    """
    cutoff = 0.75 * min_share
    # The frequent-items sketch has an error of at most 3.5 / max_items_tracked of the records.
    top_k = math.ceil(1 / (0.5 * min_share))
    max_items_tracked = math.ceil(20 / min_share)

    def find_top_users(name: str) -> DataFrame:
        user_column = ACTIVITIES[name].user_column
        return (
            exports[name]
            .filter(f"{user_column} IS NOT NULL")
            .selectExpr(
                "count(*) AS n",
                f"approx_top_k({user_column}, {top_k}, {max_items_tracked}) AS top",
            )
            .selectExpr(
                f"'{name}' AS table_name", "inline(top) AS (user_id, est_records)", "n"
            )
            .filter(f"est_records >= {cutoff} * n")
            .drop("n")
        )

    return union_by_name(map(find_top_users, exports))


def estimate_quantile_cuts(
    df: DataFrame, features: Sequence[str], num_bins: int = 32
) -> DataFrame:
    """Estimate equal-frequency bin boundaries in one pass, as `feature, cut_no, cut_value`."""
    quantiles_sql = (
        f"array({', '.join(f'{i / num_bins}D' for i in range(1, num_bins))})"
    )
    sketches_sql = ", ".join(
        f"'{feature}', percentile_approx({feature}, {quantiles_sql}, {_QUANTILE_ACCURACY})"
        for feature in features
    )
    return (
        df.selectExpr(f"map({sketches_sql}) AS each")
        .selectExpr("explode(each) AS (feature, cuts)")
        .selectExpr("feature", "posexplode(cuts) AS (place, cut_value)")
        .selectExpr("feature", "place + 1 AS cut_no", "cut_value")
    )
