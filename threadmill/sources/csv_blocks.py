"""Track quote state across the lines of a CSV file block, within the task that scans it.

A window function could also propagate the state between lines, but it would shuffle and sort the
text. These functions rely on scan order instead and process one Arrow batch at a time.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

BLOCK_KEY = ["file_no", "block"]
BLOCK_SUMMARY_SCHEMA = (
    "file_no bigint, block bigint, n_bytes bigint, "
    "ends_inside array<boolean>, n_records array<bigint>"
)
FRAGMENT_SCHEMA = "file_no bigint, record_no bigint, block bigint, run bigint, piece binary, whole boolean"

# A quote opens a quoted section only at the start of a field; elsewhere it is a literal character.
_QUOTED_PATTERN = r'(?:[^"]|"")*'
_UNQUOTED_PATTERN = r'(?:[^",][^,]*)?'
_UP_TO_OPEN_QUOTE_PATTERN = rf'(?:(?:"{_QUOTED_PATTERN}")?{_UNQUOTED_PATTERN},)*"'
# Match lines that end inside quotes, when starting outside and inside quotes respectively.
_ENDS_IN_QUOTES_PATTERNS = (
    rf"^{_UP_TO_OPEN_QUOTE_PATTERN}{_QUOTED_PATTERN}$",
    rf'^(?:{_QUOTED_PATTERN}"{_UNQUOTED_PATTERN},{_UP_TO_OPEN_QUOTE_PATTERN})?{_QUOTED_PATTERN}$',
)

Batches = Iterator[pa.RecordBatch]


def outcomes(batches: Batches) -> Batches:
    """Yield one `BLOCK_SUMMARY_SCHEMA` row per block of `file_no, block, line` rows.

    In both arrays, index 0 assumes the block starts outside quotes and index 1 assumes inside.
    """
    for (file_no, block), runs in groupby(
        _split_batches_by_block(batches), _get_block_key
    ):
        in_quotes = [False, True]
        n_records = [0, 0]
        n_bytes = 0
        for run in runs:
            lines = _LineBatch(run["line"])
            n_bytes += int(lines.n_bytes.sum())
            for initial_state in (0, 1):
                starts_in_quotes, ends_in_quotes = lines.states(
                    in_quotes[initial_state]
                )
                n_records[initial_state] += int(
                    (~starts_in_quotes & (lines.n_bytes > 0)).sum()
                )
                in_quotes[initial_state] = bool(ends_in_quotes[-1])
        yield pa.record_batch(
            {
                "file_no": [file_no],
                "block": [block],
                "n_bytes": [n_bytes],
                "ends_inside": [in_quotes],
                "n_records": [n_records],
            }
        )


def pieces(batches: Batches) -> Batches:
    """Join lines into `FRAGMENT_SCHEMA` rows using a block's `starts_inside` and `records_before`.

    A fragment is a `whole` record unless the record spans a block or batch boundary, in which case
    its fragments are ordered by `block` and `run`. Empty lines between records are skipped.
    """
    for (file_no, block), runs in groupby(
        _split_batches_by_block(batches), _get_block_key
    ):
        for run_no, run in enumerate(runs):
            if run_no == 0:
                in_quotes, n_records = (
                    run[c][0].as_py() for c in ("starts_inside", "records_before")
                )
            lines = _LineBatch(run["line"])
            starts_in_quotes, ends_in_quotes = lines.states(in_quotes)
            offsets = np.concatenate(
                [[0], np.flatnonzero(~starts_in_quotes[1:]) + 1, [len(run)]]
            )
            first_indices = offsets[:-1]
            last_indices = offsets[1:] - 1
            starts_record = ~starts_in_quotes[first_indices] & (
                lines.n_bytes[first_indices] > 0
            )
            fragments = pc.binary_join(
                pa.LargeListArray.from_arrays(offsets, run["line"]),
                pa.scalar("\n", run["line"].type),
            )
            yield pa.record_batch(
                {
                    "file_no": np.full(len(first_indices), file_no),
                    "record_no": n_records + starts_record.cumsum() - 1,
                    "block": np.full(len(first_indices), block),
                    "run": np.full(len(first_indices), run_no),
                    "piece": fragments,
                    "whole": starts_record & ~ends_in_quotes[last_indices],
                }
            ).filter(starts_record | starts_in_quotes[first_indices])
            in_quotes = ends_in_quotes[-1]
            n_records = n_records + starts_record.sum()


class _LineBatch:
    """Consecutive lines, each of which preserves, toggles or sets the quote state."""

    def __init__(self, lines: pa.Array):
        self.n_bytes = pc.binary_length(lines).to_numpy()
        end_state_if_unquoted, end_state_if_quoted = (
            pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
            for pattern in _ENDS_IN_QUOTES_PATTERNS
        )
        self._flipped = np.logical_xor.accumulate(
            end_state_if_unquoted & ~end_state_if_quoted
        )
        set_indices = np.where(
            end_state_if_unquoted == end_state_if_quoted, np.arange(len(lines)), -1
        )
        self._last_set = np.maximum.accumulate(set_indices)
        self._set_to = (end_state_if_unquoted ^ self._flipped)[self._last_set]

    def states(self, initial_state: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's start and end quote state: the last value set, plus later toggles."""
        ends_in_quotes = (
            np.where(self._last_set >= 0, self._set_to, initial_state) ^ self._flipped
        )
        return np.append(initial_state, ends_in_quotes[:-1]), ends_in_quotes


def _split_batches_by_block(batches: Batches) -> Batches:
    """Split batches at block boundaries into runs of consecutive lines from a single block."""
    for batch in filter(len, batches):
        file_no, block = (batch[name].to_numpy() for name in BLOCK_KEY)
        boundaries = np.flatnonzero(np.diff(file_no) | np.diff(block)) + 1
        yield from (
            batch[start:end] for start, end in pairwise([0, *boundaries, len(batch)])
        )


def _get_block_key(run: pa.RecordBatch) -> tuple[int, ...]:
    return tuple(run[name][0].as_py() for name in BLOCK_KEY)


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
