"""Order MinHash: locality-sensitive fingerprints for edit distance (Marçais et al., 2019).

A text is represented as the set of its character k-mers, each tagged with its occurrence number.
Each hash function selects the few k-mers with the smallest hashes, and that tuple, in text order,
is hashed into one slot. Two texts match in a slot only if they share those k-mers in the same
order, so unlike in plain MinHash, moved or repeated passages reduce the similarity.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, length, lit, sequence, size, substring

from threadmill.llm.texts import code_points, decode_utf8, extend_hashes, mix64, utf8

_SLOT_DTYPE = np.dtype(">u2")
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


class SketchConfig(NamedTuple):
    """Sketch parameters. Fingerprints are comparable only if built with the same config."""

    kmer_chars: int = 8
    tuple_size: int = 2
    n_slots: int = 128


def with_fingerprints(
    df: DataFrame,
    columns: Mapping[str, str] | None = None,
    config: SketchConfig = SketchConfig(),
) -> DataFrame:
    """Add a binary fingerprint column, two bytes per slot, for each text column.

    Identical texts have identical fingerprints. Null is treated as the empty string.

    Args:
        columns: maps each text column to its output column; defaults to `text` -> `fingerprint`.
            Duplicate texts within a batch are hashed only once, even across columns.
    """
    if min(config) < 1:
        raise ValueError("All sizes of a sketch must be positive")
    columns = columns or {"text": "fingerprint"}

    def compute_fingerprints(*batches: pa.Array) -> pa.Array:
        cached_fingerprint = cache(lambda data: fingerprint(decode_utf8(data), config))
        per_row = [
            [cached_fingerprint(text.as_py()) for text in texts]
            for texts in zip(*batches)
        ]
        return pa.array(per_row, pa.list_(pa.binary()))

    fingerprints = arrow_udf(compute_fingerprints, "array<binary>")(*map(utf8, columns))
    return df.withColumns(
        {name: fingerprints[i] for i, name in enumerate(columns.values())}
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching slots in two fingerprints, or null if either is null."""
    width = _SLOT_DTYPE.itemsize
    slot_starts = sequence(lit(1), length(left), lit(width))
    matching_slots = F.filter(
        slot_starts,
        lambda pos: substring(left, pos, width) == substring(right, pos, width),
    )
    return size(matching_slots) * width / length(right)


def fingerprint(text: str, config: SketchConfig = SketchConfig()) -> bytes:
    """Compute the Order MinHash fingerprint of a single text."""
    kmers = _hash_kmers(text, config)
    min_positions = np.sort(
        _min_hash_positions(*_hash_occurrences(kmers), config), axis=1
    )
    slot_hashes = np.arange(config.n_slots, dtype=np.uint64)
    for positions in min_positions.T:
        slot_hashes = mix64(slot_hashes ^ kmers[positions])
    return slot_hashes.astype(_SLOT_DTYPE).tobytes()


def _hash_kmers(text: str, config: SketchConfig) -> np.ndarray:
    """Hash all k-mers, padding both ends so that even the shortest text yields a full tuple."""
    n_kmers = max(len(text) + config.kmer_chars - 1, config.tuple_size)
    padded = np.zeros(n_kmers + config.kmer_chars - 1, np.uint64)
    padded[config.kmer_chars - 1 :][: len(text)] = code_points(text) + 1
    kmers = np.zeros(n_kmers, np.uint64)
    for offset in range(config.kmer_chars):
        kmers = extend_hashes(kmers, padded[offset : offset + n_kmers])
    return kmers


def _hash_occurrences(kmers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text position of each (k-mer, occurrence number) pair."""
    indices = np.arange(len(kmers), dtype=np.uint64)
    sorted_kmers = np.sort(kmers & ~_LOW_32_MASK | indices)
    kmer_keys = sorted_kmers & ~_LOW_32_MASK
    group_starts = indices.copy()
    group_starts[1:] *= kmer_keys[1:] != kmer_keys[:-1]
    return (
        mix64(kmer_keys | (indices - np.maximum.accumulate(group_starts))),
        sorted_kmers & _LOW_32_MASK,
    )


def _min_hash_positions(
    hashes: np.ndarray, positions: np.ndarray, config: SketchConfig
) -> np.ndarray:
    """Return the positions of the smallest elements under each slot's hash function.

    The hash space is split into equal ranges, one per slot. A slot's hash function ranks the
    elements in its range first, followed by the rest in a slot-specific order. A single sort
    therefore covers all slots, and the fallback order is needed only when a text is too short to
    fill the range.
    """
    bounds = (np.arange(config.n_slots, dtype=np.uint64) << 32) // config.n_slots << 32
    sorted_hashes = np.sort(hashes & ~_LOW_32_MASK | positions)
    starts = sorted_hashes.searchsorted(bounds)
    min_positions = (
        sorted_hashes.take(starts[:, None] + np.arange(config.tuple_size), mode="clip")
        & _LOW_32_MASK
    )

    unfilled_slots = np.flatnonzero(
        np.append(starts[1:], len(sorted_hashes)) - starts < config.tuple_size
    )
    if len(unfilled_slots):
        ranks = hashes * (mix64(bounds[unfilled_slots, None]) | 1)
        ranks[
            bounds.searchsorted(hashes, side="right") - 1 == unfilled_slots[:, None]
        ] = 0
        min_indices = ranks.argpartition(config.tuple_size - 1, axis=1)[
            :, : config.tuple_size
        ]
        min_positions[unfilled_slots] = positions[min_indices]
    return min_positions
