"""Count the tokens in every prefix of a pre-tokenized piece under byte-pair encoding (BPE).

A prefix encodes as a shorter prefix plus one token, so dynamic programming can compute each
prefix's last token and token count from left to right, at roughly the cost of one encoding pass.
The last token starts as the new byte and is merged with its left neighbour until no merge applies.

The candidate neighbours are the shorter prefix's last token and its successive right children in
the merge tree. The new token merges with the deepest one not consumed by an earlier-ranked merge.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

# Vocabularies map printable Latin-1 bytes to themselves and the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_SYMBOLS = [
    chr(0x100 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
]

# Token IDs follow creation order: the 256 bytes, their end-of-word variants, a start-of-word
# marker, and then the merges in rank order.
_WORD_END = 256
_WORD_START = 512
_FIRST_MERGE = 513

# (last token ID, token count) for each prefix of a piece, without the end-of-word suffix.
PrefixTable = list[tuple[int, int]]
EMPTY_PREFIX = (_WORD_START, 0)


class BpeMerges:
    """Merge rules for a byte-level BPE vocabulary with an end-of-word suffix."""

    def __init__(self, merges: Sequence[Sequence[str]], suffix: str):
        symbols = BYTE_SYMBOLS + [symbol + suffix for symbol in BYTE_SYMBOLS]
        token_ids = {symbol: token_id for token_id, symbol in enumerate(symbols)}
        self._n_tokens = _FIRST_MERGE + len(merges)
        self._widths = [1] * _FIRST_MERGE
        self._right_parts = [-1] * _FIRST_MERGE
        self._merged = {}
        for token, merge in enumerate(merges, _FIRST_MERGE):
            left, right = merge
            if (
                left not in token_ids
                or right not in token_ids
                or left + right in token_ids
            ):
                raise ValueError(
                    f"The merge {merge} does not make a new token of earlier ones"
                )
            token_ids[left + right] = self._merged[
                token_ids[left] << 32 | token_ids[right]
            ] = token
            self._right_parts.append(token_ids[right])
            self._widths.append(
                self._widths[token_ids[left]] + self._widths[token_ids[right]]
            )
        self.widest = max(self._widths)
        self._width_array, self._right_array = np.array(
            [self._widths, self._right_parts]
        )
        self._pair_index = pd.Index(list(self._merged))

    def extend(self, table: PrefixTable, data: bytes) -> list[int]:
        """Extend a prefix table and return, per byte, the token count if the piece ended there."""
        final_counts = []
        for byte in data:
            final_counts.append(self._entry(table, byte + _WORD_END)[1])
            table.append(self._entry(table, byte))
        return final_counts

    def count_side_by_side(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Run a vectorized `extend` over many short pieces of `data`. Other bytes get count 0."""
        last_tokens, counts, final_counts = np.zeros((3, len(data)), np.int64)
        cursors, offset = starts, 0
        while (is_active := cursors < ends).any():
            cursors = cursors[is_active]
            ends = ends[is_active]
            for word_end, totals in ((_WORD_END, final_counts), (0, counts)):
                indices = cursors
                tokens = data[cursors].astype(np.int64) + word_end
                while len(indices):
                    widths = self._width_array[tokens]
                    prev_indices = indices - widths
                    has_prev = widths <= offset
                    last_tokens[indices], totals[indices] = (
                        tokens,
                        counts[prev_indices] * has_prev + 1,
                    )
                    merged = self._grow_all(
                        np.where(has_prev, last_tokens[prev_indices], _WORD_START),
                        tokens,
                    )
                    indices = indices[merged > 0]
                    tokens = merged[merged > 0]
            cursors, offset = cursors + 1, offset + 1
        return final_counts

    def _entry(self, table: PrefixTable, token: int) -> tuple[int, int]:
        while True:
            neighbour, count = table[-self._widths[token]]
            rank_limit, merged = self._n_tokens, 0
            while neighbour >= 0:
                if (
                    candidate := self._merged.get(neighbour << 32 | token, rank_limit)
                ) < rank_limit:
                    merged = candidate
                rank_limit = neighbour
                neighbour = self._right_parts[neighbour]
            if not merged:
                return token, count + 1
            token = merged

    def _grow_all(self, neighbours: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return each token's merged ID given its left neighbour, or 0 if no merge applies."""
        pair_codes, pairs = pd.factorize(neighbours << 32 | tokens)
        neighbours = pairs >> 32
        tokens = pairs & 0xFFFFFFFF
        indices = np.arange(len(pairs))
        merged = np.zeros(len(pairs), np.int64)
        rank_limit = self._n_tokens
        while len(indices):
            candidates = (
                self._pair_index.get_indexer(neighbours << 32 | tokens[indices])
                + _FIRST_MERGE
            )
            can_merge = (candidates >= _FIRST_MERGE) & (candidates < rank_limit)
            merged[indices[can_merge]] = candidates[can_merge]
            has_children = neighbours >= _FIRST_MERGE
            indices = indices[has_children]
            rank_limit = neighbours[has_children]
            neighbours = self._right_array[rank_limit]
        return merged[pair_codes]
