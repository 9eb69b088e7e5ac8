"""Helpers for column expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    concat,
    element_at,
    lit,
    sequence,
    size,
    sqrt,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`, as Spark skips subexpression elimination in lambdas."""
    return transform(array(value), lambda x: body(x))[0]


def cumulative_sums(array_col: Column) -> Column:
    """Return the cumulative sums of an array as bigints.

    Appending to an array copies it, so the sums are built in blocks of about sqrt(n) elements
    to scale to arrays with millions of elements.
    """

    def sum_in_blocks(values: Column) -> Column:
        block_size = ceil(sqrt(size(values))).cast("int")

        def append_block(prefix_sums: Column, block_index: Column) -> Column:
            block_sums = aggregate(
                F.slice(values, block_index * block_size + 1, block_size),
                F.slice(prefix_sums, -1, 1),
                lambda acc, x: concat(acc, array(element_at(acc, -1) + x)),
            )
            return concat(prefix_sums, F.slice(block_sums, 2, block_size))

        initial = array(lit(0)).cast("array<bigint>")
        return F.slice(
            aggregate(sequence(lit(0), block_size), initial, append_block),
            2,
            size(values),
        )

    return let(array_col, sum_in_blocks)
