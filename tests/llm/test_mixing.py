import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    table,
    with_conflicting_columns,
    write_corpus,
)
from threadmill.llm import mixing, queries


def brute_force_targets(sizes, weights, total, max_epochs=3):
    targets, active_weights = {}, dict(weights)
    while active_weights:
        remaining = total - sum(targets.values())
        allocations = {
            s: remaining * weight / sum(active_weights.values())
            for s, weight in active_weights.items()
        }
        if not (
            capped_sources := [
                s for s in allocations if allocations[s] > max_epochs * sizes[s]
            ]
        ):
            return targets | allocations
        for source in capped_sources:
            targets[source] = max_epochs * sizes[source]
            del active_weights[source]
    return targets


def test_targets_match_brute_force_and_are_met_within_half_a_document(
    spark, tmp_path, either_join
):
    rng = random.Random(0)
    frequencies = {
        "hot": 200,
        "Web": 60,
        "": 40,
        "é": 2,
        "\uffff": 30,
        "🙂": 1,
        None: 50,
    }
    sources = rng.choices(list(frequencies), frequencies.values(), k=20_000)
    rows = [("w " * rng.randint(0, 9), source) for source in sources] + [
        (None, "no words")
    ]
    rows += [(text, "odd") for text in [*EDGE_CASE_TEXTS, "long " * 30_000]]
    corpus_dir = write_corpus(
        tmp_path, documents=[(n, t, None, s) for n, (t, s) in enumerate(rows)]
    )
    report = sorted(queries.source_mix(spark, corpus_dir).collect())
    assert [row.size for row in report] == [
        len((text or "").encode().split()) for text, _ in rows
    ]

    by_source = defaultdict(list)
    for row in report:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    weights = zip([*sorted(sizes.keys() - {None}), None], cycle([5, 2, 1]))
    for source, target in brute_force_targets(
        sizes, weights, sum(sizes.values())
    ).items():
        source_rows = by_source[source]
        assert {(row.source_size, round(row.target, 4)) for row in source_rows} == {
            (sizes[source], round(target, 4))
        }
        max_doc_size = max(row.size for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= (max_doc_size + 1) / 2
        )
        copy_counts = {row.n_copies for row in source_rows}
        assert max(copy_counts) <= min(3, min(copy_counts) + 1)


def test_smaller_mixes_are_subsets_of_larger_mixes_regardless_of_partitioning(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "string(id % 3) AS source")
    weights_df = spark.sql(
        "VALUES ('0', 1), ('0', 3), ('1', 1), ('gone', 9) AS t(source, weight)"
    )
    budgets = (0.1, 0.5, 4.0)
    sizes_df = mixing.compute_document_sizes(docs, size=docs.doc_id * 0 + 1)
    plan = mixing.plan_mix(sizes_df, weights_df, budgets)

    def collect_mix(df, budget):
        return Counter(
            collect_rows(mixing.apply_mix(df, plan, budget), "doc_id", "source")
        )

    small, medium, large = (collect_mix(docs, budget) for budget in budgets)
    assert small <= medium <= large and medium == collect_mix(docs.repartition(7), 0.5)
    assert Counter(source for _, source in medium.elements()) == {"0": 1200, "1": 300}
    assert Counter(source for _, source in large.elements()) == {"0": 3000, "1": 3000}
    with pytest.raises(ValueError, match="no budget"):
        collect_mix(docs, 0.2)


def test_mix_handles_null_ids_duplicates_and_extra_columns(spark):
    rows = [(None, "a b"), (1, "c"), (1, "c")]
    docs = with_conflicting_columns(table(spark, "documents", rows))
    sizes_df = mixing.compute_document_sizes(docs)
    plan = mixing.plan_mix(
        sizes_df, mixing.repeating_weights(sizes_df, [1]), budgets=[2]
    )
    mixed_df = mixing.apply_mix(docs, plan, 2)
    assert mixed_df.columns == [*docs.columns, "epoch"]
    assert collect_rows(mixed_df.drop("epoch")) == collect_rows(docs.union(docs))
