"""All keys, tokens and passwords in this module are fake test data."""

import hashlib
import random
import re
from string import ascii_letters, digits

import pytest
from pyspark.sql.functions import lit

from tests.builders import read_rows
from tests.compare import get_physical_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    table,
    with_conflicting_columns,
    write_corpus,
)
from threadmill.llm import queries
from threadmill.llm.markov import (
    build_training_samples,
    fit_markov,
    log_likelihood_ratio,
)
from threadmill.llm.secrets import mask_secrets, with_secrets

ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 6),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}
NON_SECRETS = """
    getElementsByTagName internationalization MAX_CONNECTION_RETRY_COUNT user_profile_picture_2024
    AbstractSingletonProxyFactoryBean /usr/local/share/applications well-known-long-phrase
    Donaudampfschifffahrtsgesellschaft 12345678901234567890 -------------------------
    org/licenses/LICENSE-2 123e4567-e89b-12d3-a456-426614174000 XXXXXXXXXXXXXXXXXXXXXXXX
""".split()


def brute_force_spans(text):
    matches = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, min_length)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    return [span for *_, span in matches]


def assert_base_spans(report, texts):
    assert len(report) == len(texts)
    for doc_id, *counts, digest, spans in report:
        expected = brute_force_spans(texts[doc_id])
        assert [
            span for span in spans.split(",") if span and "random" not in span
        ] == expected
        assert counts == [
            sum(span.startswith(kind) for span in expected) for kind in PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()


@pytest.fixture(scope="module")
def model(spark):
    docs = create_documents_df(
        spark, [*EDGE_CASE_TEXTS, *(generate_prose(n, 300) for n in range(20))]
    )
    return fit_markov(build_training_samples(with_conflicting_columns(docs)))


def test_pattern_spans_match_brute_force(spark, tmp_path, assert_native):
    fragments = [
        "token",
        "API_key",
        "Passwd",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "🙂",
        "\n",
        "abc",
        "AKIA",
    ]
    fragments += ["0123456789ab", "ABCDEFGH01234567"]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(300)),
    ]
    texts += [generate_prose(0, 100_000) + " é token=abcdef" * 20_000]
    report = queries.secret_spans(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    assert_base_spans(report.collect(), texts)
    assert "Exchange" not in get_physical_plan(report)
    assert_native(report)


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path, model):
    # These credentials are fake test data.
    text = "🙂 token=short, Password: 'aaaaaa'"
    report = queries.secret_spans(
        spark, write_corpus(tmp_path, documents=enumerate([text]))
    )
    assert collect_rows(report, "n_assign", "spans") == [(1, "assign:15:32")]
    value_spans = (
        with_secrets(create_documents_df(spark, [text]), model).first().secrets
    )
    assert list(map(tuple, value_spans)) == [("assign", 26, 32)]


def test_model_detects_keys_in_realistic_corpus_without_false_positives(
    spark, data_dir
):
    texts = {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}
    report = queries.secret_spans(spark, data_dir).collect()
    assert_base_spans(report, texts)

    def get_spans(kind):
        return {
            (r.doc_id, span)
            for r in report
            for span in re.findall(rf"{kind}:(\d+:\d+)", r.spans)
        }

    value_spans = {
        (doc_id, f"{match.start(1)}:{match.end(1)}")
        for doc_id, text in texts.items()
        for match in re.finditer(ASSIGNMENT_PATTERN, text or "")
        if (doc_id, f"{match.start()}:{match.end()}") in get_spans("assign")
    }
    assert get_spans("random") <= value_spans
    assert len(get_spans("random")) >= 0.9 * len(get_spans("assign")) > 0


def test_distinguishes_random_strings_from_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        ascii_letters + digits + "+/",
        digits + "ABCDEF",
        digits + ascii_letters[:26],
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(24, 64)))
        for _ in range(300)
    ]
    detections = with_secrets(
        create_documents_df(spark, [f"é {token}." for token in NON_SECRETS + keys]),
        model,
    )
    spans = [
        list(map(tuple, secrets))
        for _, secrets in collect_rows(detections, "doc_id", "secrets")
    ]

    assert [token for token, flagged in zip(NON_SECRETS, spans) if flagged] == []
    hits = [
        s == [("random", 2, 2 + len(key))]
        for key, s in zip(keys, spans[len(NON_SECRETS) :])
    ]
    assert sum(hits) >= 0.97 * len(keys)


def test_masks_short_credentials_but_not_short_words(spark, model):
    # These credentials are fake test data.
    cases = {
        "Bearer x7Qp2Lm9Zt4Kw8": "Bearer [SECRET]",
        "postgres://app:x7Qp2Lm9Zt4K@host": "postgres://app:[SECRET]@host",
        "code x7Qp2Lm9.": "code [SECRET].",
    }
    clean_text = "password getValue MAX_RETRIES user_id_2024 /usr/local 2024-01-31 well-known W3C B2B"
    masked = mask_secrets(
        create_documents_df(spark, [*cases, clean_text, generate_prose(50, 2000)]),
        model,
    )
    texts = [text for _, text in collect_rows(masked, "doc_id", "text")]
    assert texts == [*cases.values(), clean_text, generate_prose(50, 2000)]


def test_markov_models_learn_from_labelled_samples(spark):
    rows = "('abababab', true), ('aabbaabb', false), ('bbbb', NULL), (NULL, true), ('', false)"
    model = fit_markov(spark.sql(f"VALUES {rows} AS samples(value, is_random)"))
    ratios = [
        log_likelihood_ratio(lit(token), model) for token in ("baba", "aaaa", "é", "")
    ]
    alternating, constant, *unknown = spark.range(1).select(*ratios).first()
    assert alternating > 0 > constant and unknown == [0, 0]


def test_masking_changes_only_secrets_and_text_length(spark, model):
    hex_secret = "0a1b2c3d" * 4
    cases = [(text, text) for text in EDGE_CASE_TEXTS] + [
        (hex_secret, "[SECRET]"),
        (hex_secret, "[SECRET]"),
        (f"🙂 token='x.{hex_secret}.y'\ufeff!", "🙂 token='[SECRET]'\ufeff!"),
        (
            f"\ufeff{hex_secret}\ufeffpasswd: hunter22",
            "\ufeff[SECRET]\ufeffpasswd: [SECRET]",
        ),
    ]

    def build_docs(texts, lengths):
        rows = [(None, text, None, None, n) for text, n in zip(texts, lengths)]
        return with_conflicting_columns(table(spark, "documents", rows))

    before, after = zip(*cases)
    masked = mask_secrets(build_docs(before, [-1] * len(cases)), model)
    expected = build_docs(after, [-1 if old == new else len(new) for old, new in cases])
    assert masked.dtypes == expected.dtypes and masked.collect() == expected.collect()
