"""Load tokenizer files into the vocabularies used for prefix token counting."""

from __future__ import annotations

import base64
import json
from collections.abc import Callable
from functools import cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import sentencepiece
import tiktoken
from tokenizers import Regex, Tokenizer
from tokenizers.normalizers import Normalizer, Replace

from threadmill.llm.bpe_merges import BYTE_SYMBOLS
from threadmill.llm.texts import code_points

# Pre-tokenization patterns: WORD_PATTERN drops whitespace and BYTE_PATTERN preserves it.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
BYTE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"
# Unicode whitespace, listed explicitly because Python's `\s` matches four extra control characters.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# SentencePiece replaces spaces with this marker, and tokens never cross word boundaries.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_MARKED_WORD = f"{SPACE_MARK}+[^{SPACE_MARK}]*"


class WordVocabulary(NamedTuple):
    """Vocabulary for BPE that normalizes text, drops whitespace and uses an end-of-word suffix."""

    merges: list[list[str]]
    suffix: str
    normalizer: Normalizer
    pattern: str
    specials: list[str]


class RankedVocabulary(NamedTuple):
    """Vocabulary for lossless BPE that first merges the pair forming the lowest-ranked token.

    If `by_bytes` is true, tokens are bytes decoded as Latin-1. Otherwise tokens are character
    strings, text is prefixed with `SPACE_MARK`, and unknown characters use one token per byte.
    """

    ranks: dict[str, float]
    by_bytes: bool
    pattern: str
    specials: list[str]


def read_vocabulary(path: Path) -> WordVocabulary | RankedVocabulary:
    """Read a BPE tokenizer based on its file extension. Raise `ValueError` if it is unsupported."""
    readers = {
        ".json": _read_tokenizer_json,
        ".tiktoken": _read_tiktoken_ranks,
        ".model": _read_sentencepiece,
    }
    if path.suffix not in readers:
        raise ValueError(f"{path} does not end in {' or '.join(readers)}")
    return readers[path.suffix](path)


def _read_tokenizer_json(path: Path) -> WordVocabulary | RankedVocabulary:
    tokenizer = Tokenizer.from_file(str(path))
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added = config["added_tokens"]
    if model["type"] != "BPE" or any(
        t["lstrip"] or t["rstrip"] or t["single_word"] for t in added
    ):
        raise ValueError(f"{path} is not BPE with plain special tokens")
    specials = [token["content"] for token in added]
    suffix = model["end_of_word_suffix"]

    if (
        suffix
        and tokenizer.normalizer
        and json.dumps(WORD_PATTERN) in json.dumps(pre_tokenizer)
    ):
        pattern = _expand_unicode_classes(WORD_PATTERN, _filter_chars_with_tokenizers)
        return WordVocabulary(
            model["merges"], suffix, tokenizer.normalizer, pattern, specials
        )
    uses_byte_pattern = (
        pre_tokenizer.get("use_regex") and not pre_tokenizer["add_prefix_space"]
    )
    if suffix or tokenizer.normalizer or not uses_byte_pattern:
        raise ValueError(
            f"{path} is neither plain byte-level BPE nor BPE with word ends"
        )
    symbol_to_byte = {ord(symbol): byte for byte, symbol in enumerate(BYTE_SYMBOLS)}
    tokens = [*BYTE_SYMBOLS, *map("".join, model["merges"])]
    ranks = {token.translate(symbol_to_byte): rank for rank, token in enumerate(tokens)}
    return RankedVocabulary(
        ranks,
        True,
        _expand_unicode_classes(BYTE_PATTERN, _filter_chars_with_tokenizers),
        specials,
    )


def _read_tiktoken_ranks(path: Path) -> RankedVocabulary:
    """Read a tiktoken rank file. The format has no split pattern, so `BYTE_PATTERN` is assumed."""
    entries = map(bytes.split, path.read_bytes().splitlines())
    ranks = {
        base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in entries
    }
    return RankedVocabulary(
        ranks,
        True,
        _expand_unicode_classes(BYTE_PATTERN, _filter_chars_with_tiktoken),
        [],
    )


def _read_sentencepiece(path: Path) -> RankedVocabulary:
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    reserved_checks = (model.is_control, model.is_unknown, model.is_byte)
    regular_ids = [
        i for i in range(len(model)) if not any(check(i) for check in reserved_checks)
    ]
    ranks = {model.id_to_piece(i): -model.get_score(i) for i in regular_ids}

    # Unigram models have fractional scores, and user-defined symbols all have a score of zero.
    is_bpe = (
        all(rank.is_integer() for rank in ranks.values())
        and [*ranks.values()].count(0) <= 1
    )
    splits_on_spaces = not any(
        SPACE_MARK in token.lstrip(SPACE_MARK) for token in ranks
    )
    sample = " A  \N{LATIN SMALL LIGATURE FI}\t"
    preserves_text = model.normalize(sample) == f" {sample}".replace(" ", SPACE_MARK)
    if not (
        is_bpe
        and splits_on_spaces
        and preserves_text
        and model.is_byte(model.piece_to_id("<0x00>"))
    ):
        raise ValueError(
            f"{path} is not BPE with byte fallback and without normalisation"
        )
    return RankedVocabulary(ranks, False, _MARKED_WORD, [])


@cache
def _expand_unicode_classes(pattern: str, kept: Callable[[str, str], str]) -> str:
    """Expand a pattern's Unicode classes into the explicit ranges the tokenizer library matches.

    Libraries use different Unicode versions, so a new letter in one may be a symbol in another.
    `kept(category, text)` returns the characters of `text` that the library assigns to `category`.
    """
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for category in (r"\p{L}", r"\p{N}"):
        points = code_points(kept(category, all_chars))
        ranges = np.split(points, np.flatnonzero(np.diff(points) > 1) + 1)
        pattern = pattern.replace(
            category, "".join(f"{chr(r[0])}-{chr(r[-1])}" for r in ranges)
        )
    return pattern.replace(r"\s", WHITE_SPACE)


def _filter_chars_with_tokenizers(category: str, text: str) -> str:
    return Replace(Regex(f"[^{category}]+"), "").normalize_str(text)


def _filter_chars_with_tiktoken(category: str, text: str) -> str:
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoder = tiktoken.Encoding(
        "bytes", pat_str=category, mergeable_ranks=ranks, special_tokens={}
    )
    return encoder.decode(encoder.encode_ordinary(text))
