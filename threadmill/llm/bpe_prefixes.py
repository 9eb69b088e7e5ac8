"""Compute the exact token count of every prefix of each text.

Counts are stored as deltas per code point, so results for adjacent pieces can be concatenated.
Most characters normalise one-to-one and split by character class alone, so a batch is pre-tokenized
with array operations and its distinct pieces are counted in a vectorized pass. The few remaining
words, with contractions, combining marks or special tokens, fall back to per-word counting.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Sequence
from functools import cache
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
import regex

from threadmill.llm.bpe_merges import EMPTY_PREFIX, BpeMerges
from threadmill.llm.texts import code_points
from threadmill.llm.vocabularies import WordVocabulary

MAX_CONTRACTION_LENGTH = 3
_MAX_VECTORIZED_LENGTH = 64

# Character classes.
_UNSEEN, _SPACE, _IRREGULAR, _LETTER, _DIGIT, _OTHER = range(6)
# Group 1 is whitespace, group 2 irregular characters. Hangul vowels and finals act like marks.
_HANGUL = r"\N{HANGUL JUNGSEONG A}-\N{HANGUL JONGSEONG HIEUH}"
_SPECIAL_CHAR_PATTERN = r"(\p{White_Space})|(['\pM" + _HANGUL + r"]|..+)"


class SpecialTokens:
    """Strings that encode as single tokens and split text into independently encoded segments."""

    def __init__(self, special_tokens: Sequence[str]):
        longest_first = map(re.escape, sorted(special_tokens, key=len, reverse=True))
        self._pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

    def count(self, text: str, count_plain: Callable[[str], list[int]]) -> list[int]:
        """Count the tokens in every prefix, treating incomplete special tokens as plain text."""
        counts, (*parts, tail) = [0], self._pattern.split(text)
        for plain, special in batched(parts, 2):
            base_count, segment_counts = counts[-1], self.count(
                plain + special[:-1], count_plain
            )
            counts += [
                base_count + count
                for count in (*segment_counts[1:], segment_counts[len(plain)] + 1)
            ]
        return counts + [counts[-1] + count for count in count_plain(tail)[1:]]


class WordTokenCounter:
    """Token counter matching a `WordVocabulary`'s reference tokenizer, excluding BOS/EOS tokens.

    The tokenizer lowercases text and drops whitespace, so words can be counted independently.
    """

    def __init__(self, vocabulary: WordVocabulary):
        merges, suffix, normalizer, pattern, special_tokens = vocabulary
        self._merges = BpeMerges(merges, suffix)
        self._normalize = normalizer.normalize_str
        self._pieces = re.compile(pattern)
        self._specials = SpecialTokens(special_tokens)
        self._set_apart = regex.compile(_SPECIAL_CHAR_PATTERN)

        self._class_of = np.zeros(0x110000, np.uint8)
        self._normal_of = np.zeros(0x110000, "<u4")
        self._class_of[[ord(token[0]) for token in special_tokens]] = _IRREGULAR

    def prefix_counts(self, texts: Sequence[str]) -> pa.ListArray:
        """Return a list per text whose element i is the token count of the first i code points."""
        # The space before each text represents its empty prefix.
        joined = " ".join(["", *texts, ""])
        deltas = self._steps(joined)[:-1]
        offsets = np.cumsum([0, *(len(text) + 1 for text in texts)], dtype=np.int32)
        deltas[offsets[1:-1]] = -np.add.reduceat(deltas, offsets[:-1])[:-1]
        return pa.ListArray.from_arrays(offsets, deltas.cumsum(dtype=np.int32))

    def _steps(self, text: str) -> np.ndarray:
        char_codes = code_points(text)
        for code_point in np.unique(
            char_codes[self._class_of.take(char_codes) == _UNSEEN]
        ).tolist():
            self._learn(code_point)
        classes = self._class_of.take(char_codes)
        is_boundary = (classes[1:] != classes[:-1]) | (classes[1:] == _DIGIT)
        offsets = np.flatnonzero(np.concatenate([[True], is_boundary, [True]])).astype(
            np.int32
        )
        pieces = _to_binary_array(
            self._normal_of.take(char_codes), offsets
        ).dictionary_encode()
        piece_deltas = self._steps_side_by_side(pieces.dictionary).take(pieces.indices)
        deltas = np.frombuffer(
            piece_deltas.buffers()[2], np.int32, len(char_codes)
        ).copy()

        long_piece_starts = offsets[:-1][(np.diff(offsets) > _MAX_VECTORIZED_LENGTH)]
        fallback_indices = np.append(
            np.flatnonzero(classes == _IRREGULAR), long_piece_starts
        )
        spaces = np.flatnonzero(classes == _SPACE)
        get_word_deltas = cache(
            lambda word: np.diff(self._specials.count(word, self._count_plain))
        )
        for next_space in np.unique(
            spaces.searchsorted(fallback_indices[classes[fallback_indices] != _SPACE])
        ):
            word_span = slice(spaces[next_space - 1] + 1, spaces[next_space])
            deltas[word_span] = get_word_deltas(text[word_span])
        return deltas

    def _learn(self, code_point: int) -> None:
        """Classify a character by how the tokenizer's pattern groups it, and cache the result."""
        normalized = self._normalize(chr(code_point))
        if match := self._set_apart.fullmatch(normalized):
            self._class_of[code_point] = match.lastindex
        elif self._pieces.fullmatch("a" + normalized):
            self._class_of[code_point] = _LETTER
        else:
            self._class_of[code_point] = (
                _OTHER if self._pieces.fullmatch("!" + normalized) else _DIGIT
            )
        self._normal_of[code_point] = ord(normalized[0])

    def _steps_side_by_side(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        offsets = np.frombuffer(pieces.buffers()[1], np.int32, len(pieces) + 1) // 4
        char_codes = np.frombuffer(pieces.buffers()[2], "<u4", offsets[-1])
        data = np.frombuffer(
            char_codes.tobytes().decode("utf-32-le").encode() + b" ", np.uint8
        )
        byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)

        starts, ends = offsets[:-1], offsets[1:]
        is_eligible = (char_codes[starts] != ord(" ")) & (
            ends - starts <= _MAX_VECTORIZED_LENGTH
        )
        spans = byte_offsets[starts[is_eligible]], byte_offsets[ends[is_eligible]]
        counts = self._merges.count_side_by_side(data, *spans)[byte_offsets[1:] - 1]
        deltas = np.diff(counts, prepend=0).astype(np.int32)
        deltas[starts] = counts[starts]
        return _to_binary_array(deltas, offsets)

    def _count_normal(self, normalized: str) -> list[int]:
        counts = [0]
        for piece in self._pieces.findall(normalized):
            base_count, data = counts[-1], piece.encode()
            per_byte = zip(self._merges.extend([EMPTY_PREFIX], data), data[1:] + b" ")
            counts += [
                base_count + count
                for count, next_byte in per_byte
                if next_byte & 0xC0 != 0x80
            ]
            if len(piece) == MAX_CONTRACTION_LENGTH and not self._pieces.fullmatch(
                piece[:-1]
            ):
                counts[-2] = base_count + self._count_normal(piece[:-1])[-1]
        return counts

    def _count_plain(self, word: str) -> list[int]:
        """Count tokens per prefix of a word, including prefixes that split a composed character.

        Each prefix normalises to a prefix of the full word plus a short tail that extends the table.
        """
        normalized = self._normalize(word)
        normalized_counts = self._count_normal(normalized)
        pieces = self._pieces.findall(normalized)
        if word.isascii():
            return normalized_counts
        starts = [0, *accumulate(map(len, pieces))]
        counts = [0]
        table = []
        consumed = 0
        end = 0
        table_end = 0
        for length in range(1, len(word) + 1):
            tail = self._normalize(word[consumed:length])
            if normalized.startswith(tail, end):
                consumed, end = length, end + len(tail)
                counts.append(normalized_counts[end])
                continue
            piece_index = max(bisect_left(starts, end) - 1, 0)
            start = starts[piece_index]
            if end - start <= MAX_CONTRACTION_LENGTH:
                start -= piece_index > 0 and pieces[piece_index - 1] == "'"
                counts.append(
                    normalized_counts[start]
                    + self._count_normal(normalized[start:end] + tail)[-1]
                )
                continue
            if table_end <= start:
                table, table_end = [EMPTY_PREFIX], start
            self._merges.extend(table, normalized[table_end:end].encode())
            table_end = end
            head = normalized[start : start + MAX_CONTRACTION_LENGTH]
            extension = self._pieces.match(head + tail)[0][len(head) :]
            final_counts = self._merges.extend(
                table[-self._merges.widest :], extension.encode()
            )
            base_count = (
                normalized_counts[start] + final_counts[-1]
                if extension
                else normalized_counts[end]
            )
            counts.append(base_count + self._count_normal(tail[len(extension) :])[-1])
        return counts


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack four-byte values into one binary value per piece so Arrow can compare and copy them."""
    buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(values)]
    return pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, buffers)
