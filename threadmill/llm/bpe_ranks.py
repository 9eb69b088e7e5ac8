"""Count the tokens in every prefix under byte-level and SentencePiece BPE.

A token sequence is a valid encoding if and only if every adjacent pair re-encodes to itself.
Exactly one candidate last token of a prefix is therefore compatible with the last token of the
preceding prefix, so a table of last tokens and counts can be filled from left to right.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import accumulate, chain, pairwise
from math import inf

import pyarrow as pa

from threadmill.llm.bpe_prefixes import MAX_CONTRACTION_LENGTH, SpecialTokens
from threadmill.llm.vocabularies import SPACE_MARK, WHITE_SPACE, RankedVocabulary

_CACHE_SIZE = 1 << 17
_SPACE_RUN = re.compile(f"[{WHITE_SPACE}]{{2,}}")


class RankedTokenCounter:
    """Token counter matching a `RankedVocabulary`'s reference tokenizer, excluding BOS/EOS tokens."""

    def __init__(self, vocabulary: RankedVocabulary):
        self._ranks, self._by_bytes, pattern, special_tokens = vocabulary
        self._pieces = re.compile(pattern)
        self._specials = SpecialTokens(special_tokens)
        self._endings = {
            token[start:] for token in self._ranks for start in range(len(token))
        }
        self._steps = lru_cache(_CACHE_SIZE)(self._piece_steps)
        self._fits = lru_cache(_CACHE_SIZE)(self._stay_apart)

    def prefix_counts(self, texts: Sequence[str]) -> pa.ListArray:
        """Return a list per text whose element i is the token count of the first i code points."""
        count_fn = self._count_bytes if self._by_bytes else self._count_marked
        return pa.array(
            (self._specials.count(text, count_fn) for text in texts),
            pa.list_(pa.int32()),
        )

    def _count_bytes(self, text: str) -> list[int]:
        counts = self._count_pieces(text)
        # A whitespace run's last character belongs to the next piece, unless the prefix ends there.
        for run in _SPACE_RUN.finditer(text):
            counts[run.end()] = counts[run.start()] + sum(self._steps(run[0]))
        return counts

    def _count_marked(self, text: str) -> list[int]:
        return [0, *self._count_pieces(f" {text}".replace(" ", SPACE_MARK))[2:]]

    def _count_pieces(self, text: str) -> list[int]:
        deltas = chain.from_iterable(map(self._steps, self._pieces.findall(text)))
        return list(accumulate(deltas, initial=0))

    def _piece_steps(self, piece: str) -> tuple[int, ...]:
        """Return the token count delta for each code point in a piece."""
        if self._by_bytes:
            per_byte = self._count_symbols(piece.encode().decode("latin-1"))
            counts = [
                0,
                *(per_byte[end] for end in accumulate(len(c.encode()) for c in piece)),
            ]
        else:
            counts = self._count_symbols(piece)
        if len(piece) == MAX_CONTRACTION_LENGTH and not self._pieces.fullmatch(
            piece[:-1]
        ):
            counts[-2] = self._count_pieces(piece[:-1])[-1]
        return tuple(current - previous for previous, current in pairwise(counts))

    def _count_symbols(self, symbols: str) -> list[int]:
        last_tokens, counts = [""], [0]
        for end in range(1, len(symbols) + 1):
            start = end - 1
            while start and symbols[start - 1 : end] in self._endings:
                start -= 1
            while start < end - 1 and not self._fits(
                last_tokens[start], symbols[start:end]
            ):
                start += 1
            last_tokens.append(token := symbols[start:end])
            counts.append(
                counts[start] + (1 if token in self._ranks else len(token.encode()))
            )
        return counts

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether the encoding of `left + right` ends with the token `right`."""
        if right not in self._ranks:
            return False
        parts = list(left + right)
        while len(parts) > 1:
            pairs = enumerate(pairwise(parts))
            rank, index = min(
                (self._ranks.get(a + b, inf), index) for index, (a, b) in pairs
            )
            if rank == inf:
                break
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts[-1] == right
