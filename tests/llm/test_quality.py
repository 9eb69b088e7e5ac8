import numpy as np
import pytest

from tests.builders import read_rows
from tests.compare import collect_rows, collect_values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    table,
    with_conflicting_columns,
    write_corpus,
)
from threadmill.llm import queries
from threadmill.llm.quality import drop_low_quality, fit_quality_model, with_quality
from threadmill.llm.sampling import sample_examples
from threadmill.llm.svm import fit_linear_svm


def generate_low_quality_text(seed, n_words, **options):
    """Generate prose degraded with all-caps exclamations (odd seeds) or repeated words (even seeds)."""
    words = generate_prose(seed, n_words, **options).split()
    return " ".join(f"{w.upper()}!!" if seed % 2 else f"{w} {w} {w} {w}" for w in words)


TEXTS = [generate_prose(n, 20 + 3 * n) for n in range(60)] + [
    generate_low_quality_text(n, 20 + 3 * n) for n in range(30)
]
LABELS = [(n, int(n < 60)) for n in range(90)]


@pytest.fixture(scope="module")
def model(spark):
    invalid_labels = [(None, 0), (1, None), (2, 7), (5000, 0)]
    labels = with_conflicting_columns(
        table(spark, "labels", LABELS + LABELS + invalid_labels)
    )
    return fit_quality_model(
        with_conflicting_columns(create_documents_df(spark, TEXTS)), labels
    )


def test_held_out_accuracy_for_both_classes(spark, data_dir):
    scored = {
        row.doc_id: row for row in queries.quality_scores(spark, data_dir).collect()
    }
    assert len(scored) == len(read_rows(data_dir, "documents"))
    for quality in (0, 1):
        labels = read_rows(data_dir, "labels")
        class_rows = [
            scored[label["doc_id"]] for label in labels if label["quality"] == quality
        ]
        assert (
            np.mean([row.predicted == quality for row in class_rows if row.held_out])
            >= 0.95
        )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    def compute_scores(labels):
        corpus_dir = write_corpus(tmp_path, documents=enumerate(TEXTS), labels=labels)
        return collect_rows(queries.quality_scores(spark, corpus_dir))

    baseline = compute_scores(LABELS)
    assert (
        compute_scores([(n, quality ^ baseline[n][1]) for n, quality in LABELS])
        == baseline
    )


def test_model_generalizes_to_unseen_words_and_very_long_texts(spark, model):
    options = {"syllables": "zu wy qo bli fje gx"}
    texts = [
        generate_prose(0, 50, **options),
        generate_low_quality_text(2, 50, **options),
        generate_prose(1, 200_000),
        generate_low_quality_text(1, 200_000),
    ]
    scored = with_quality(create_documents_df(spark, texts), model)
    assert collect_rows(scored, "doc_id", "predicted") == [
        (0, 1),
        (1, 0),
        (2, 1),
        (3, 0),
    ]


def test_scores_edge_case_texts_and_treats_null_as_empty(spark, model):
    scores = [
        row.score
        for row in with_quality(
            create_documents_df(spark, EDGE_CASE_TEXTS), model
        ).collect()
    ]
    assert (
        all(0 <= score <= 1 for score in scores) and scores[0] == scores[1] == scores[2]
    )


def test_filtering_preserves_duplicate_rows_and_extra_columns(spark, model):
    rows = [(None, TEXTS[9]), (1, TEXTS[9]), (1, TEXTS[9]), (2, TEXTS[-1])]
    docs = with_conflicting_columns(table(spark, "documents", rows))
    assert collect_rows(drop_low_quality(docs, model)) == collect_rows(docs)[:3]


@pytest.mark.parametrize("labels, predicted", [([], 1), ([(0, 1)], 1), ([(0, 0)], 0)])
def test_fewer_than_two_classes(spark, labels, predicted):
    docs = create_documents_df(spark, ["some text", None])
    scored = with_quality(docs, fit_quality_model(docs, table(spark, "labels", labels)))
    assert collect_values(scored, "predicted") == [predicted] * 2


def test_sampling_respects_limits_and_keeps_minority_class(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "repeat('x', 100) AS text")
    labels = docs.selectExpr("doc_id", "if(doc_id < 3, 'rare', 'common') AS label")
    for max_bytes, n_common in ((10**6, 20), (1000, 5)):
        sample = sample_examples(docs, labels, max_examples=40, max_bytes=max_bytes)
        assert collect_rows(sample.groupBy("label").count()) == [
            ("common", n_common),
            ("rare", 3),
        ]


def test_fitted_weights_minimize_svm_objective():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(80, 3))
    is_positive = points @ [1, -2, 0] + rng.normal(size=80) > 0.5
    examples = [(np.arange(3), point) for point in points]
    weights, bias = fit_linear_svm(
        examples, is_positive, 3, cost=0.5, tolerance=1e-7, max_passes=5000
    )

    def objective(w):
        margins = np.where(is_positive, 1, -1) * (points @ w[:3] + w[3])
        return w @ w / 2 + 0.5 * np.maximum(0, 1 - margins).sum()

    optimum = np.append(weights, bias)
    assert all(
        objective(optimum + step) > objective(optimum)
        for step in rng.normal(0, 0.01, (500, 4))
    )
