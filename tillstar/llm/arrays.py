"""Helpers for array column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    concat,
    element_at,
    lit,
    sequence,
    size,
    transform,
    try_element_at,
)

_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` reuse it."""
    return transform(array(value), lambda x: body(x))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute the prefix sums of a non-empty integer array.

    Appending to an array copies it, so the sums are computed and concatenated in blocks.
    """

    def scan_block(block: Column, offset: Column) -> Column:
        running_sums = aggregate(
            block,
            array(offset),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )
        return F.slice(running_sums, 2, _BLOCK_SIZE)

    def scan_array(values: Column) -> Column:
        def append_block(acc: Column, start: Column) -> Column:
            offset = coalesce(try_element_at(acc, lit(-1)), lit(0))
            return concat(acc, scan_block(F.slice(values, start, _BLOCK_SIZE), offset))

        block_starts = sequence(lit(1), size(values), lit(_BLOCK_SIZE))
        return aggregate(block_starts, array().cast("array<int>"), append_block)

    return let(numbers, scan_array)
