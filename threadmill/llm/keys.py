"""Match a corpus against key sets, using a bitmap prefilter to avoid shuffling unmatched rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

# Maximum bitmap size in 64-bit words, regardless of the number of keys.
BITMAP_WORDS = 1 << 20


def split_by_bitmap(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match a key and rows that definitely do not.

    The keys are hashed into a bounded-size bitmap that is broadcast, so rows are split during the
    scan. More keys only raise the false positive rate of the first result. Key columns must have
    the same names and types on both sides; matching is null-safe.
    """
    bit_index = pmod(xxhash64(*keys.columns), lit(64 * BITMAP_WORDS))
    word_index = shiftright(bit_index, 6).alias("word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitmap = broadcast(keys.groupBy(word_index).agg(bit_or(bit_mask).alias("bits")))
    probes = df.select(struct("*").alias("row"), word_index, bit_mask.alias("bit"))
    candidates = probes.join(bitmap, "word").filter("bits & bit != 0")
    unmatched = probes.join(bitmap, "word", "left").filter(
        "coalesce(bits, 0) & bit = 0"
    )
    return candidates.select("row.*"), unmatched.select("row.*")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a `left_semi` or `left_anti` join with null-safe equality on the join keys."""
    conditions = [col(f"rows.{name}").eqNullSafe(col(f"other.{name}")) for name in on]
    return left.alias("rows").join(right.select(*on).alias("other"), conditions, how)


def drop_matching_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join `df` against `keys`, shuffling only the rows that pass the bitmap prefilter."""
    candidates, unmatched = split_by_bitmap(df, keys)
    return unmatched.union(join_null_safe(candidates, keys, keys.columns, "left_anti"))
