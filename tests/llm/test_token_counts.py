import os
import random
import unicodedata
from base64 import b64decode
from functools import cache, partial
from pathlib import Path

import pytest
import regex
import sentencepiece
import tiktoken
from pyspark.sql.functions import lit
from tokenizers import Tokenizer, models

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
from threadmill.llm.token_counts import (
    COUNTERS,
    DEFAULT_TOKENIZER,
    n_tokens,
    truncated,
    with_prefix_counts,
)
from threadmill.llm.vocabularies import read_vocabulary

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZERS = [
    DEFAULT_TOKENIZER,
    "byte_bpe_50k.json",
    "byte_bpe_50k.tiktoken",
    "byte_bpe_multi_50k.tiktoken",
    "piece_bpe_32k.model",
]
# Pre-tokenization regex for the tiktoken rank files.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Text fragments that hit special cases in normalization, pre-tokenization or BPE merging.
EDGE_CASE_FRAGMENTS = [
    *"a e r l s v aaaa the tion ing 7 ½ ! ... ' 're 'll 'VE é ß İ Σ ΑΣ ǅ 漢 🙂 \u212b \u0958".split(),
    *"\u0301\u0323\u0338\u1100\u1161\u11a8\u200d\ufeff\x00\x1c\xad= \n\t\r\x85\xa0\u2003",
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<|endoftext",
        "</w>",
        "<s>",
        "<0x41>",
        "\u2581",
        " " * 7,
    ],
]


@cache
def library_encoder(name):
    path = TOKENIZER_DIR / name
    if path.suffix == ".json":
        return partial(Tokenizer.from_file(str(path)).encode, add_special_tokens=False)
    if path.suffix == ".model":
        return sentencepiece.SentencePieceProcessor(model_file=str(path)).encode
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode


def count(text, name=DEFAULT_TOKENIZER):
    return len(library_encoder(name)(text or ""))


@pytest.fixture(scope="module", params=TOKENIZERS)
def name(request):
    return request.param


@pytest.fixture(scope="module")
def counter(name):
    vocabulary = read_vocabulary(TOKENIZER_DIR / name)
    return COUNTERS[type(vocabulary)](vocabulary)


@pytest.mark.parametrize(
    "pieces",
    [
        EDGE_CASE_FRAGMENTS,
        [
            piece
            for piece in EDGE_CASE_FRAGMENTS
            if len(piece) < 5 and not piece.isspace()
        ],
        [
            piece
            for piece in EDGE_CASE_FRAGMENTS
            if piece.isalnum() or piece in "!... ="
        ],
    ],
    ids=["anything", "long words", "regular words"],
)
def test_prefix_counts_match_reference_tokenizer(name, counter, pieces):
    rng = random.Random(0)
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(1500)]
    for text, counts in zip(
        texts, counter.prefix_counts(texts).to_pylist(), strict=True
    ):
        assert counts == [count(text[:n], name) for n in range(len(text) + 1)], ascii(
            text
        )


@pytest.mark.parametrize(
    "unit", ["a", "thetion", "e\u0301", "=-", "漢字", "it's 42 ", " "]
)
def test_very_long_words_and_texts(name, counter, unit):
    text = unit * (100_000 // len(unit))
    (counts,) = counter.prefix_counts([text]).to_pylist()
    assert all(counts[n] == count(text[:n], name) for n in (777, 50_001, len(text)))


def test_characters_added_in_recent_unicode_versions(name, counter):
    unassigned = "".join(
        c for c in map(chr, range(0x40000)) if unicodedata.category(c) == "Cn"
    )
    texts = [f"the{char}!! {char}'s" for char in regex.findall(r"[\pL\pN]", unassigned)]
    totals = [counts[-1] for counts in counter.prefix_counts(texts).to_pylist()]
    assert totals == [count(text, name) for text in texts]


def test_report_matches_reference_tokenizer(spark, data_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}
    report = queries.document_tokens(spark, data_dir).collect()
    assert len(report) == len(texts) and any(row.over_limit for row in report)
    for doc_id, n_bytes, total_tokens, over_limit, prefix_length in report:
        text = texts[doc_id]
        assert (n_bytes, total_tokens, over_limit) == (
            len(text.encode()),
            count(text),
            total_tokens > 2048,
        )
        assert count(text[:prefix_length]) <= 2048
        assert prefix_length == len(text) or count(text[: prefix_length + 1]) > 2048


def test_truncation_returns_longest_prefix_within_token_budget(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "internationalization matters",
        generate_prose(0, 30),
        generate_prose(0, 30),
    ]
    budgets = [None, 0, 1, 2, 9]
    docs = with_conflicting_columns(
        table(spark, "documents", [(None, text) for text in texts])
    )
    counts_df = with_prefix_counts(docs.withColumn("prefix_counts", lit("replaced")))
    rows = counts_df.select("text", n_tokens(), *map(truncated, budgets)).collect()
    assert len(rows) == len(texts)
    for text, total_tokens, *truncated_texts in rows:
        prefixes = (
            [None] if text is None else [text[:n] for n in range(len(text), -1, -1)]
        )
        assert total_tokens == count(text)
        assert truncated_texts == [
            next(p for p in prefixes if count(p) <= (b or 0)) for b in budgets
        ]


@pytest.mark.parametrize("name", TOKENIZERS[1:])
def test_non_default_tokenizers_on_spark(spark, data_dir, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *(row["text"] for row in read_rows(data_dir, "documents")),
    ]
    counts_df = with_prefix_counts(
        create_documents_df(spark, texts), str(TOKENIZER_DIR / name)
    )
    expected = [(doc_id, count(text, name)) for doc_id, text in enumerate(texts)]
    assert (
        collect_rows(counts_df.select("doc_id", n_tokens().alias("n_tokens")))
        == expected
    )


@pytest.mark.parametrize(
    "name, model",
    [("a.json", models.WordPiece()), ("a.json", models.BPE()), ("a.txt", models.BPE())],
)
def test_rejects_unsupported_tokenizer(spark, tmp_path, name, model):
    Tokenizer(model).save(str(tmp_path / name))
    with pytest.raises(ValueError, match=name):
        with_prefix_counts(create_documents_df(spark, []), str(tmp_path / name))
