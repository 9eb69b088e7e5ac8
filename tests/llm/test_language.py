import zlib

import numpy as np
import pytest

from tests.builders import read_rows
from tests.compare import collect_rows
from tests.llm.corpus import (
    create_documents_df,
    generate_prose,
    table,
    with_conflicting_columns,
    write_corpus,
)
from threadmill.llm import queries
from threadmill.llm.language import fit_language_model, with_language

# Synthetic languages with real language codes. Languages in a family differ by two syllables.
SYLLABLES = {
    "da": "en er sk lig hed og",
    "sv": "en er sk lig het och",
    "nb": "en er sk lig kje ikk",
    "es": "la de ar mente ción ll",
    "pt": "la de ar mente ção lh",
    "el": "το και ση να με ος",
}


def sample(seeds, n_words):
    return [
        (generate_prose(seed, n_words, syllables), lang)
        for seed in seeds
        for lang, syllables in SYLLABLES.items()
    ]


TRAINING_ROWS = [(n, *row) for n, row in enumerate(sample(range(25), 40))]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, "text", "xx"),
        (900, "text", None),
        (901, None, "yy"),
        (902, "12 !", "zz"),
    ]
    return fit_language_model(
        with_conflicting_columns(
            table(spark, "documents", TRAINING_ROWS * 2 + invalid_rows)
        )
    )


def test_distinguishes_languages_within_family(spark, model):
    assert model.families == dict(
        germanic=("da", "nb", "sv"), el=("el",), romance=("es", "pt")
    )
    assert model.weights.shape[1] == 3 + 3 + 1

    test_rows = sample(range(100, 130), 12) + sample([0], 50_000)
    docs = with_conflicting_columns(
        table(spark, "documents", [(None, *row) for row in test_rows])
    )
    rows = with_language(docs.selectExpr("*", "'replaced' AS score"), model).collect()
    assert all(
        row.lang in model.families[row.lang_family] and 0 < row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.98


def test_texts_without_letters_are_undetermined(spark, model):
    predictions_df = with_language(
        create_documents_df(spark, [None, "", " \n", "12 + ½ 🙂", "x", "漢"]), model
    )
    *no_letter_rows, latin_row, han_row = collect_rows(
        predictions_df, "doc_id", "lang_pred", "score"
    )
    assert [row[1:] for row in no_letter_rows] == [("und", 0.0)] * 4 and {
        latin_row[1],
        han_row[1],
    } <= SYLLABLES.keys()


@pytest.mark.parametrize("rows, expected", [([], "und"), ([(0, "words", "en")], "en")])
def test_fewer_than_two_languages(spark, rows, expected):
    model = fit_language_model(table(spark, "documents", rows))
    assert (
        with_language(create_documents_df(spark, ["text"]), model).first().lang_pred
        == expected
    )


def test_held_out_accuracy(spark, data_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(data_dir, "documents")}
    report = queries.document_languages(spark, data_dir).collect()
    assert len(report) == len(labels)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in report if row.held_out])
        >= 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = {
        n for n, *_ in TRAINING_ROWS if zlib.crc32(str(n).encode()) % 5 == 0
    }
    rows = [
        (n, text, "wrong" if n in held_out_ids else lang)
        for n, text, lang in TRAINING_ROWS
    ]
    report_df = queries.document_languages(
        spark, write_corpus(tmp_path, documents=rows)
    )
    expected = [(n, n in held_out_ids, lang) for n, _, lang in TRAINING_ROWS]
    assert collect_rows(report_df, "doc_id", "held_out", "lang_pred") == expected
