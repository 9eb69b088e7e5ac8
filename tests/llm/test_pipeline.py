"""Corpus pipeline tests. All data is synthetic, including the low-quality text and the password."""

import pytest

import corpus_pipeline
from tests.compare import collect_rows, collect_values
from tests.llm.corpus import (
    SCHEMAS,
    generate_prose,
    table,
    with_conflicting_columns,
    write_corpus,
)
from threadmill.llm import queries
from threadmill.runtime import materialize

BENCHMARK_ITEM = generate_prose(1000, 25)
CLEAN_DOCS = {n: generate_prose(n, 100 + n) for n in range(40)} | {
    40: generate_prose(40, 50_000)
}
LOW_QUALITY_DOCS = {
    100 + n: generate_prose(n, 80).upper().replace(" ", "!! ") for n in range(12)
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[3], 201: CLEAN_DOCS[40] + " and more"}
CONTAMINATED_DOCS = {
    300: f"{generate_prose(300, 80)} {BENCHMARK_ITEM} {generate_prose(301, 80)}"
}
DOCS_WITH_SECRETS = {
    400: f"{generate_prose(400, 150)} password = hunter22 {generate_prose(401, 20)}"
}


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    texts = (
        CLEAN_DOCS
        | LOW_QUALITY_DOCS
        | DUPLICATE_DOCS
        | CONTAMINATED_DOCS
        | DOCS_WITH_SECRETS
    )
    rows = [
        (n, text, None, ["a", "b", None][n % 3], len(text)) for n, text in texts.items()
    ]
    labels = [(n, int(n in CLEAN_DOCS)) for n in CLEAN_DOCS | LOW_QUALITY_DOCS]
    corpus_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(0, BENCHMARK_ITEM)]
    )

    results = [with_conflicting_columns(table(spark, "documents", rows + rows[:2]))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], corpus_dir)))
    (
        input_df,
        high_quality_df,
        deduplicated_df,
        decontaminated_df,
        masked_df,
        mixed_df,
    ) = results

    assert all(result.dtypes == input_df.dtypes for result in results[:-1])
    assert collect_values(high_quality_df, "doc_id") == sorted(
        [0, 1, *texts.keys() - LOW_QUALITY_DOCS.keys()]
    )
    assert collect_values(deduplicated_df, "doc_id") == sorted(
        CLEAN_DOCS | CONTAMINATED_DOCS | DOCS_WITH_SECRETS
    )
    assert collect_values(decontaminated_df, "doc_id") == sorted(
        CLEAN_DOCS | DOCS_WITH_SECRETS
    )
    expected = CLEAN_DOCS | {
        400: DOCS_WITH_SECRETS[400].replace("hunter22", "[SECRET]")
    }
    assert collect_rows(masked_df, "doc_id", "text", "n_chars") == [
        (n, text, len(text)) for n, text in expected.items()
    ]
    # The very long document makes its source large, so the other two sources are upsampled 3x.
    upsampled_ids = [n for n in expected if n % 3 != 1]
    assert collect_values(mixed_df.filter("NOT source <=> 'b'"), "doc_id") == sorted(
        upsampled_ids * 3
    )


def test_null_corpus_returns_empty_mix(spark, tmp_path):
    rows = [(None, None), (1, None), (2, "")]
    corpus_dir = write_corpus(
        tmp_path, documents=rows, labels=[(None,)], benchmark=[(None,)]
    )
    mixed_df = corpus_pipeline.run(spark, corpus_dir)
    assert (
        mixed_df.columns == [*SCHEMAS["documents"].names, "epoch"]
        and mixed_df.isEmpty()
    )


@pytest.mark.parametrize(
    "report",
    [
        queries.benchmark_overlap,
        queries.quality_scores,
        queries.document_tokens,
        queries.source_mix,
        queries.page_texts,
        queries.archived_pages,
        queries.secret_spans,
        queries.document_languages,
        queries.near_duplicate_groups,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_empty_results(spark, tmp_path, report):
    assert report(spark, write_corpus(tmp_path)).collect() == []
