"""Distributed inference for fitted decision trees of any size.

An unpruned tree grows with its training data, so it is never collected to the driver. Instead, it
is partitioned into bands of a few levels. Each subtree within a band is packed into one row, so a
feature vector traverses a band with one join. Upper bands are broadcast, and larger ones are
shuffled. Feature vectors are deduplicated before traversal, since many users have identical counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from threadmill.functions.literals import string_array
from threadmill.operators.joins import is_small, lookup_join
from threadmill.runtime import materialize

NODE_KEY = ["tree", "node_id"]

_BAND_LEVELS = 8
_BANDS_PER_PLAN = 8


class Predictor:
    """Classifier that prepares fitted trees once for reuse on any number of DataFrames.

    `features` lists the required integer input columns and must include every split feature.
    """

    def __init__(self, nodes: DataFrame, features: Sequence[str]):
        self._features = list(features)
        self._blocks = materialize(_blocks(nodes, features), partition_by="band")
        self._n_bands, split_features = (
            nodes.filter("feature IS NOT NULL")
            .selectExpr(
                f"coalesce(max(depth) DIV {_BAND_LEVELS} + 1, 0)",
                "collect_set(feature)",
            )
            .first()
        )
        if missing_features := set(split_features) - set(features):
            raise ValueError(f"The trees also split on {sorted(missing_features)}")
        self._leaves = nodes.filter("feature IS NULL").selectExpr(
            *NODE_KEY,
            "n_class0 / n_rows AS p0",
            "n_class1 / n_rows AS p1",
            "prediction",
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `leaf_id, p0, p1, prediction`, using the tree named in each row's `tree` column.

        Values less than or equal to a threshold go left. All four columns are null if a feature is
        null or the tree has no nodes.
        """
        assembled_df = self._located(df)
        scores_df = self._routed(
            assembled_df.dropna(subset=self._features).select("tree", "x").distinct()
        )
        predictions_df = lookup_join(
            assembled_df, materialize(scores_df), ["tree", "x"], "left", df.columns
        )
        return predictions_df.select(*df.columns, "leaf_id", "p0", "p1", "prediction")

    def tally(self, df: DataFrame) -> DataFrame:
        """Count the rows of each `label` per `tree` and `leaf_id`, as `passed0, passed1`.

        Counts are pre-aggregated per distinct feature vector, which avoids a potentially skewed
        join back to the input. Rows with a null feature are excluded.
        """
        vectors_df = (
            self._located(df.dropna(subset=self._features))
            .groupBy("tree", "x")
            .agg(expr("sum(1 - label) AS passed0"), expr("sum(label) AS passed1"))
        )
        return (
            self._routed(vectors_df)
            .groupBy("tree", "leaf_id")
            .agg(expr("sum(passed0) AS passed0"), expr("sum(passed1) AS passed1"))
        )

    def _located(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", f"CAST(array({', '.join(self._features)}) AS array<bigint>) x"
        )

    def _routed(self, vectors_df: DataFrame) -> DataFrame:
        """Add the leaf ID and its scores to rows that are unique by `tree` and feature vector `x`."""
        routed_df = vectors_df.selectExpr("*", "'T' AS node_id")
        for band in range(self._n_bands):
            if band and band % _BANDS_PER_PLAN == 0:
                routed_df = materialize(routed_df)
            blocks_df = self._blocks.filter(f"band = {band}").drop("band")
            routed_df = _traverse_band(_join_on_node(routed_df, blocks_df, "left"))
        return _join_on_node(routed_df, self._leaves, "inner").withColumnRenamed(
            "node_id", "leaf_id"
        )


def replicate_per_tree(df: DataFrame, tree_names: Sequence[str]) -> DataFrame:
    """Replicate each row once per tree, adding the tree's name as `tree`."""
    return df.selectExpr("*", f"explode({string_array(tree_names)}) AS tree")


def _blocks(nodes: DataFrame, features: Sequence[str]) -> DataFrame:
    """Pack the splits of each subtree in a band in heap order: slot s has children 2s, 2s + 1."""
    root_id_length = f"depth - depth % {_BAND_LEVELS} + 1"
    path_bits = f"translate(substring(node_id, {root_id_length} + 1), 'LR', '01')"
    feature_index = f"int(array_position({string_array(features)}, feature)) - 1"
    splits_df = nodes.filter("feature IS NOT NULL").selectExpr(
        "tree",
        f"int(depth DIV {_BAND_LEVELS}) AS band",
        f"left(node_id, {root_id_length}) AS node_id",
        f"int(conv(concat('1', {path_bits}), 2, 10)) AS slot",
        f"struct({feature_index} AS position, threshold) AS split",
    )
    return (
        splits_df.groupBy("band", *NODE_KEY)
        .agg(
            expr("map_from_entries(collect_list(struct(slot, split))) AS by_slot"),
            F.max("slot").alias("last_slot"),
        )
        .selectExpr(
            "band",
            *NODE_KEY,
            "transform(sequence(0, last_slot), s -> by_slot[s]) AS splits",
        )
    )


def _join_on_node(vectors_df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    # A salted shuffle join scans its input twice: once to detect hot nodes and once to join.
    if not is_small(lookup_df):
        vectors_df = materialize(vectors_df)
    return lookup_join(vectors_df, lookup_df, NODE_KEY, how, ["x"])


def _traverse_band(vectors_df: DataFrame) -> DataFrame:
    goes_right = "x[get(splits, slot).position] > get(splits, slot).threshold"
    last_slot = (
        f"aggregate(sequence(1, {_BAND_LEVELS}), 1, "
        f"(slot, level) -> coalesce(2 * slot + int({goes_right}), slot))"
    )
    path_suffix = (
        f"replace(replace(substring(bin({last_slot}), 2), '0', 'L'), '1', 'R')"
    )
    next_node_id = f"if(splits IS NULL, node_id, concat(node_id, {path_suffix}))"
    return vectors_df.withColumn("node_id", expr(next_node_id)).drop("splits")
