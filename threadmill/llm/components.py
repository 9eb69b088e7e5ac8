"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from threadmill.operators.joins import lookup_join
from threadmill.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in the edges `(a, b)` with the `root` that identifies its component.

    Each iteration contracts every node into its lowest-hash neighbour, which may be itself.
    Reseeding the hash removes a constant fraction of nodes per iteration, even on long chains, so
    the iteration count is logarithmic (Łącki, Mirrokni and Włodarczyk, 2018). High-degree nodes
    are pre-aggregated before the shuffle and salted in the joins. Each iteration is materialized
    to avoid recomputation.
    """
    edges = materialize(edges.select("a", "b"))
    mappings = []
    while not edges.isEmpty():
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        root_expr = min_by("neighbour", xxhash64(lit(len(mappings)), "neighbour"))
        mappings.append(
            materialize(neighbours.groupBy("node").agg(root_expr.alias("root")))
        )
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", mappings[-1], edges), "b", mappings[-1], edges
        )
        edges = materialize(
            contracted.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )

    roots = mappings.pop() if mappings else edges.toDF("node", "root")
    for mapping in reversed(mappings):
        roots = materialize(_relabel_nodes(mapping, "root", roots, mapping))
    return roots


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, materialized_df: DataFrame
) -> DataFrame:
    """Replace each node in `column` with its root in `mapping`, keeping unmatched nodes as is."""
    lookup = mapping.selectExpr(f"node AS {column}", "root AS merged_into")
    joined = lookup_join(
        df, lookup, column, "left", df.columns, keys_of=materialized_df
    )
    return joined.withColumn(column, coalesce("merged_into", column)).select(df.columns)
