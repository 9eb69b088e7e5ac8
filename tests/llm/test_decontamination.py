import random

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql, collect_rows, collect_values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    table,
    with_conflicting_columns,
    write_corpus,
)
from threadmill.llm import queries, queries_sql
from threadmill.llm.decontamination import (
    build_index,
    contamination_report,
    drop_contaminated,
    find_matches,
)

BENCHMARK_ITEM = "One two three four five six seven eight nine ten eleven twelve"


def brute_force_matches(texts, items, window, slop):
    matches = []
    for item_id, item in enumerate(map(str.split, items)):
        for phrase in {
            tuple(item[i : i + window]) for i in range(max(len(item) - window + 1, 1))
        }:
            for doc_id, words in enumerate(map(str.split, texts)):
                for start in range(-slop, len(words)):
                    offsets = [
                        [
                            s
                            for s in range(max(-pos, 0), slop + 1)
                            if words[pos + s :][:1] == [term]
                        ]
                        for pos, term in enumerate(phrase, start)
                    ]
                    if all(offsets) and min(map(min, offsets)) == 0:
                        positions = [
                            pos + min(s) for pos, s in enumerate(offsets, start)
                        ]
                        is_exact = max(map(min, offsets)) == 0
                        matches.append(
                            (
                                doc_id,
                                item_id,
                                min(positions),
                                max(positions) + 1,
                                is_exact,
                            )
                        )
    return sorted(matches)


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_matches_equal_brute_force(spark, no_broadcast, slop):
    rng = random.Random(slop)

    def generate_text(max_words):
        return " ".join(rng.choices("aaabbcd", k=rng.randint(1, max_words)))

    texts = [generate_text(40) for _ in range(30)]
    items = [generate_text(7) for _ in range(12)] + ["a never b"]
    index = build_index(create_documents_df(spark, texts))
    matches_df = find_matches(
        index, table(spark, "benchmark", enumerate(items)), 4, slop
    )
    assert (
        collect_rows(matches_df.drop("row_no"))
        == brute_force_matches(texts, items, 4, slop)
        != []
    )


def test_report_matches_sql_on_edge_cases(spark, tmp_path, assert_native):
    long_text = f"{generate_prose(0, 60_000)} {BENCHMARK_ITEM} {generate_prose(1, 50)} {BENCHMARK_ITEM.upper().replace(' ', '_')}"
    texts = [
        *EDGE_CASE_TEXTS,
        BENCHMARK_ITEM,
        BENCHMARK_ITEM,
        long_text,
        BENCHMARK_ITEM.replace("six", "6"),
        "éà " + "la " * 30,
    ]
    items = [
        (9, BENCHMARK_ITEM),
        (10, BENCHMARK_ITEM),
        (10, BENCHMARK_ITEM),
        (2, "ÉÀ"),
        (3, None),
        (4, "?"),
        (None, "la " * 12),
    ]
    corpus_dir = write_corpus(tmp_path, documents=enumerate(texts), benchmark=items)
    report_df = queries.benchmark_overlap(spark, corpus_dir)
    assert_matches_sql(report_df, queries_sql.BENCHMARK_OVERLAP, corpus_dir)
    assert collect_values(report_df.filter("contaminated"), "n_hit") == [
        1,
        12,
        12,
        24,
        30,
    ]
    assert_native(report_df)


def test_report_matches_sql_on_realistic_corpus(spark, data_dir):
    report_df = queries.benchmark_overlap(spark, data_dir)
    assert_matches_sql(report_df, queries_sql.BENCHMARK_OVERLAP, data_dir)


def test_index_stores_each_term_contiguously_per_shard(spark, tmp_path):
    build_index(
        create_documents_df(spark, [generate_prose(n, 200) for n in range(8)]),
        str(tmp_path / "index"),
    )
    for shard in (tmp_path / "index").glob("*.parquet"):
        terms = pq.read_table(shard)["term"].to_pylist()
        assert sum(a != b for a, b in zip(terms, terms[1:])) == len(set(terms)) - 1


def test_filter_handles_null_ids_duplicates_and_extra_columns(spark):
    rows = [
        (None, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, "clean"),
        (2, "clean"),
        (3, None),
    ]
    docs = with_conflicting_columns(table(spark, "documents", rows))
    filtered_df = drop_contaminated(
        docs, with_conflicting_columns(table(spark, "benchmark", [(0, BENCHMARK_ITEM)]))
    )
    assert filtered_df.columns == docs.columns
    assert collect_rows(filtered_df) == collect_rows(docs.filter("doc_id > 1"))


@pytest.mark.parametrize("doc_id", [None, 7])
def test_rows_with_same_id_are_checked_independently(spark, tmp_path, doc_id):
    # Merging the term positions of the two clean texts would falsely match the benchmark item.
    clean_texts = [
        BENCHMARK_ITEM.replace("five", "5"),
        BENCHMARK_ITEM.replace("six", "6"),
    ]
    rows = [(doc_id, text) for text in (*clean_texts, BENCHMARK_ITEM, BENCHMARK_ITEM)]
    corpus_dir = write_corpus(tmp_path, documents=rows, benchmark=[(0, BENCHMARK_ITEM)])
    report_df = queries.benchmark_overlap(spark, corpus_dir)
    assert_matches_sql(report_df, queries_sql.BENCHMARK_OVERLAP, corpus_dir)
    assert collect_values(report_df, "n_hit") == [0, 0, 12, 12]
    benchmark_df = table(spark, "benchmark", [(0, BENCHMARK_ITEM)])
    filtered_df = drop_contaminated(table(spark, "documents", rows), benchmark_df)
    assert collect_values(filtered_df, "text") == sorted(clean_texts)


def test_report_keeps_duplicates_and_has_no_matches_for_empty_benchmark(spark):
    index = build_index(
        table(
            spark,
            "documents",
            [(1, BENCHMARK_ITEM), (1, BENCHMARK_ITEM), (None, "a b")],
        )
    )
    report_df = contamination_report(
        index, find_matches(index, table(spark, "benchmark", []))
    )
    assert collect_rows(report_df) == [(None, 2, 0, []), (1, 12, 0, []), (1, 12, 0, [])]
