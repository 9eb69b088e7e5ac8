"""Near-duplicate detection using 64-bit SimHash fingerprints and exact tiled comparison.

Fingerprints are deduplicated first, so a large group of copies costs as much as one document.
Distinct fingerprints are grouped into tiles by popcount, and each tile pair is compared
exhaustively with NumPy XOR and bit counts. Tile pairs whose popcounts differ by more than the
Hamming radius cannot contain a match and are pruned.

Pruning alone is still quadratic in the corpus size, so tiles are built within buckets. Any two
fingerprints within the radius are guaranteed to share a bucket, so there are no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, collect_list, count, expr, struct

from threadmill.llm.components import connected_components
from threadmill.llm.keys import join_null_safe, split_by_bitmap
from threadmill.llm.texts import apply_text_udf
from threadmill.operators.joins import lookup_join
from threadmill.runtime import materialize

SHINGLE_WORDS = 3
RADIUS = 3
TILE_SIZE = 1024
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column as a bigint.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the
    XXH64 of more than half of the shingles, including duplicates. Text with fewer than
    `shingle_words` words forms a single shingle; null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    return apply_text_udf(
        lambda data: _fingerprint(data, shingle_words), text, "bigint"
    )


def duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each input row.

    Fingerprints within Hamming distance `radius` share an edge, and `component_id` is the minimum
    `doc_id` in the connected component. It is null only if all IDs in the component are null.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    return with_components(
        materialize(documents.select("doc_id", fingerprint)), radius, tile_size
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Keep the row with the smallest `doc_id` (nulls last) in each near-duplicate group.

    Ties are broken by text hash, and exact duplicate rows are kept once.
    """
    row_key = expr(
        "(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS text_hash) AS doc_id"
    )
    fingerprints = documents.select(
        row_key, simhash("text", shingle_words).alias("fingerprint")
    )
    duplicate_keys = materialize(
        with_components(materialize(fingerprints), radius, tile_size)
        .groupBy("doc_id", expr("doc_id <=> component_id").alias("stays"))
        .count()
        .filter("count > 1 OR NOT stays")
    )
    keyed_docs = documents.select(row_key, struct("*").alias("document"))
    key_cols = ["doc_id"]
    candidates, unique_docs = split_by_bitmap(
        keyed_docs, duplicate_keys.select(key_cols)
    )
    retained = join_null_safe(
        candidates, duplicate_keys.filter("NOT stays"), key_cols, "left_anti"
    )
    return unique_docs.union(retained.dropDuplicates(key_cols)).select("document.*")


def with_components(
    fingerprints: DataFrame, radius: int = RADIUS, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Add `component_id` to a materialized DataFrame with `doc_id` and `fingerprint` columns."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("n_copies")
        )
    )
    roots = connected_components(
        spanning_links(distinct.select("fingerprint"), radius, tile_size)
    )
    # Most documents are singletons, so only duplicates need to be in the lookup table.
    duplicates = materialize(
        distinct.join(roots, col("fingerprint") == col("node"), "left")
        .filter("root IS NOT NULL OR n_copies > 1")
        .selectExpr("fingerprint", "first_id", "coalesce(root, fingerprint) AS root")
    )
    min_ids = materialize(
        duplicates.groupBy("root").agg(F.min("first_id").alias("group_id"))
    )
    labeled = lookup_join(duplicates, min_ids, "root", "inner", ["fingerprint"])
    group_ids = materialize(labeled.select("fingerprint", "group_id"))
    rows = fingerprints.select("doc_id", "fingerprint", struct("*").alias("row"))
    return (
        lookup_join(rows, group_ids, "fingerprint", "left", ["doc_id"])
        .withColumn(
            "row", col("row").withField("component_id", coalesce("group_id", "doc_id"))
        )
        .select("row.*")
    )


def spanning_links(
    distinct_fingerprints: DataFrame, radius: int = RADIUS, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges `(a, b)` with the same connected components as all pairs within `radius`.

    Each tile pair emits a spanning forest (fewer edges than fingerprints) instead of every match.
    """
    if not 0 <= radius < 32 or tile_size < 1:
        raise ValueError("radius must be from 0 to 31 and tile_size must be positive")
    n_fingerprints = distinct_fingerprints.count()
    masks = _bucket_masks(n_fingerprints, radius, tile_size)
    n_buckets = max(1, math.ceil(n_fingerprints * len(masks) / (4 * tile_size)))
    buckets = ", ".join(
        f"pmod(xxhash64({m}L, fingerprint & {m}L), {n_buckets})" for m in masks
    )
    bucketed = distinct_fingerprints.selectExpr(
        "fingerprint",
        "bit_count(fingerprint) AS n_ones",
        f"explode(array_distinct(array({buckets}))) AS bucket",
    )

    # Salt skewed keys so that large groups of near-duplicates are split across multiple tiles.
    group_keys = ["bucket", "n_ones"]
    skewed_keys = materialize(
        bucketed.groupBy(group_keys)
        .agg(ceil(count("*") / tile_size).alias("n_tiles"))
        .filter("n_tiles > 1")
    )
    tiles = materialize(
        lookup_join(bucketed, skewed_keys, group_keys, "left", ["fingerprint"])
        .groupBy(
            *group_keys,
            expr("pmod(xxhash64(fingerprint), coalesce(n_tiles, 1))").alias("tile"),
        )
        .agg(collect_list("fingerprint").alias("members"))
    )

    probe_tiles = tiles.selectExpr(
        "bucket",
        "n_ones AS own_ones",
        "tile AS own_tile",
        "members AS visitors",
        f"explode(sequence(n_ones, n_ones + {radius})) AS n_ones",
    )
    tile_pairs = (
        lookup_join(
            probe_tiles, skewed_keys, group_keys, "left", ["own_ones", "own_tile"]
        )
        .selectExpr("*", "explode(sequence(0, coalesce(n_tiles, 1) - 1)) AS tile")
        .filter("n_ones > own_ones OR tile >= own_tile")
        .join(tiles.hint("shuffle_merge"), [*group_keys, "tile"])
        .select("visitors", "members")
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                _compare_tiles(left.values.to_numpy(), right.values.to_numpy(), radius)
                for left, right in zip(*batch.columns)
            ]
            yield pa.record_batch(list(np.hstack(edges)), names=["a", "b"])

    return tile_pairs.mapInArrow(find_edges, "a bigint, b bigint").distinct()


def _fingerprint(data: bytes, shingle_words: int) -> int:
    words = data.lower().split()
    starts = range(min(shingle_words, len(words)))
    shingles = map(b" ".join, zip(*(islice(words, start, None) for start in starts)))
    digests = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while block := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(block, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def _bucket_masks(n_fingerprints: int, radius: int, tile_size: int) -> list[int]:
    """Return signed bit masks such that any pair within `radius` matches under at least one.

    By the pigeonhole principle, at least k of `radius + k` bit blocks are identical. A larger k
    gives more masks, each covering more bits. k is increased, up to 3, until the expected number
    of random collisions is at most `tile_size`.
    """
    for n_equal in (1, 2, 3):
        n_blocks = radius + n_equal
        if n_fingerprints <= tile_size << (64 * n_equal // n_blocks):
            break
    bit_values = [1 << bit for bit in range(63)] + [-(1 << 63)]
    blocks = [sum(bit_values[offset::n_blocks]) for offset in range(n_blocks)]
    return [sum(subset) for subset in combinations(blocks, n_equal)]


def _compare_tiles(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Return a (2, n) array of edges from fingerprints to their component minimum in this pair."""
    distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
    rows, columns = np.nonzero((distances <= radius) & (distances > 0))
    if not len(rows):
        return np.empty((2, 0), np.int64)
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    a = node_indices[rows]
    b = node_indices[len(left) + columns]
    parents = np.arange(len(nodes))
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        unmerged = parents[a] != parents[b]
        a, b = parents[a[unmerged]], parents[b[unmerged]]
    return np.stack([nodes, nodes[parents]])[:, nodes != nodes[parents]]
