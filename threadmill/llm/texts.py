"""Arrow UDF helpers for text columns, and NumPy hash functions for use inside those UDFs."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def apply_text_udf(
    func: Callable[[bytes], object], text: Column | str, return_type: str
) -> Column:
    """Apply `func` to each text's UTF-8 bytes in an Arrow UDF. `return_type` is a DDL string."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in texts], arrow_type)

    return arrow_udf(apply_to_batch, spark_type)(utf8(text))


def decode_utf8(data: bytes) -> str:
    """Decode UTF-8, replacing invalid bytes with U+FFFD."""
    return data.decode("utf-8", "replace")


def code_points(text: str) -> np.ndarray:
    """Return a string's Unicode code points as a uint32 array."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with SplitMix64, a bijective mixer with full avalanche."""
    values = values + _GOLDEN_GAMMA
    values ^= values >> 30
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def extend_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Extend rolling 64-bit hashes of sequences by one element each."""
    return (hashes + next_values) * _GOLDEN_GAMMA


def ngram_hashes(symbols: np.ndarray, max_n: int) -> np.ndarray:
    """Return rolling hashes of all n-grams of length 1 to `max_n`. Only the high bits mix well."""
    hashes = [symbols * _GOLDEN_GAMMA]
    for length in range(1, max_n):
        hashes.append(extend_hashes(hashes[-1][:-1], symbols[length:]))
    return np.concatenate(hashes)
