import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from tests.builders import read_rows
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    table,
    with_conflicting_columns,
)
from threadmill.llm import queries
from threadmill.llm.components import connected_components
from threadmill.llm.simhash import (
    drop_near_duplicates,
    duplicate_groups,
    spanning_links,
    with_components,
)


def brute_force_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(fingerprints, radius=3):
    components = [None] * len(fingerprints)
    for root in range(len(fingerprints)):
        stack = [root]
        while stack:
            if components[node := stack.pop()] is None:
                components[node] = root
                distances = (
                    (fingerprints[node] ^ other).bit_count() for other in fingerprints
                )
                stack += [
                    n for n, distance in enumerate(distances) if distance <= radius
                ]
    return components


def fingerprint_table(spark, fingerprints):
    signed = pa.array(fingerprints, pa.uint64()).view(pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": range(len(signed)), "fingerprint": signed})
    )


def test_report_matches_brute_force(spark, data_dir):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")
    )
    fingerprints = [brute_force_fingerprint(text) for _, text in rows]
    roots = brute_force_components(fingerprints)
    expected = [
        (doc_id, f"{fingerprint:016x}", rows[root][0])
        for (doc_id, _), fingerprint, root in zip(rows, fingerprints, roots)
    ]
    assert collect_rows(queries.near_duplicate_groups(spark, data_dir)) == expected


def test_groups_edge_case_and_very_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Two words",
        "two\nWORDS",
        "a tie of two",
        generate_prose(0, 70_000),
    ]
    actual = collect_rows(
        duplicate_groups(with_conflicting_columns(create_documents_df(spark, texts)))
    )
    assert [fingerprint % 2**64 for _, fingerprint, _ in actual] == list(
        map(brute_force_fingerprint, texts)
    )
    assert [component_id for *_, component_id in actual] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        7,
        7,
        9,
        10,
    ]


@pytest.mark.parametrize("radius, tile_size", [(3, 4), (9, 2), (0, 1024)])
def test_components_stay_connected_across_tiles_and_buckets(
    spark, no_broadcast, radius, tile_size
):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    while len(fingerprints) < 300:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 1))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    rng.shuffle(fingerprints)
    grouped = with_components(fingerprint_table(spark, fingerprints), radius, tile_size)
    expected = brute_force_components(fingerprints, radius)
    assert collect_rows(grouped, "doc_id", "component_id") == list(enumerate(expected))


def test_dense_near_duplicate_cluster_produces_few_edges(spark):
    cluster = [1 << a | 1 << b for a, b in combinations(range(64), 2)]
    n_close_pairs = len(cluster) * 124 // 2
    edges = spanning_links(fingerprint_table(spark, cluster).select("fingerprint"))
    assert len(cluster) - 1 <= edges.count() < n_close_pairs / 10


def test_each_long_chain_forms_one_component(spark):
    edges = spark.range(1000).filter("id != 500").selectExpr("id AS a", "id + 1 AS b")
    sizes = connected_components(edges).groupBy("root").count()
    assert collect_rows(sizes, "count") == [(500,), (501,)]


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_prose(0, 3000)
    other_text = generate_prose(1, 50)
    rows = [
        (7, text),
        (5, text + " more"),
        (5, text + " more"),
        (None, text),
        (9, None),
        (8, ""),
    ]
    docs = with_conflicting_columns(
        table(spark, "documents", [*rows, (None, other_text), (3, "alone")])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [(None, other_text), (3, "alone"), (5, text + " more"), (8, "")]
    assert collect_rows(deduplicated, "doc_id", "text", "fingerprint") == [
        (*row, "extra") for row in expected
    ]


def test_deduplication_is_deterministic_with_equal_or_null_ids(spark):
    ids_per_group = [(None, None), (5, 5), (None, 9)]
    rows = [
        (doc_id, generate_prose(group, 50) + " " * copy_index)
        for group, ids in enumerate(ids_per_group)
        for copy_index, doc_id in enumerate(ids)
    ]
    deduplicated = drop_near_duplicates(table(spark, "documents", rows))
    assert collect_rows(deduplicated, "doc_id") == [(None,), (5,), (9,)]
    assert collect_rows(
        drop_near_duplicates(table(spark, "documents", rows[::-1]))
    ) == collect_rows(deduplicated)
