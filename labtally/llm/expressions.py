"""Helpers for column expressions over arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of where or how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_sums(values: Column) -> Column:
    """Return the cumulative sums of the integer array ``values``, with a leading zero.

    Appending to an array copies it, so the sums are computed in blocks of about sqrt(n) to avoid quadratic cost.
    """

    def scan(numbers: Column, initial: Column) -> Column:
        def append_sum(acc: Column, x: Column) -> Column:
            return F.concat(acc, F.array(F.element_at(acc, -1) + x))

        return F.aggregate(numbers, F.array(initial).cast("array<int>"), append_sum)

    def scan_blockwise(numbers: Column) -> Column:
        block_size = F.sqrt(F.size(numbers)).cast("int") + 1
        block_starts = F.sequence(F.lit(1), F.size(numbers) + 1, block_size)

        def scan_and_flatten(blocks: Column) -> Column:
            block_sums = F.transform(
                blocks,
                lambda block: F.aggregate(block, F.lit(0), lambda acc, x: acc + x),
            )
            offsets = F.slice(scan(block_sums, F.lit(0)), 1, F.size(blocks))
            return F.flatten(
                F.zip_with(
                    blocks,
                    offsets,
                    lambda block, offset: F.slice(scan(block, offset), 1, block_size),
                )
            )

        return let(
            F.transform(
                block_starts, lambda start: F.slice(numbers, start, block_size)
            ),
            scan_and_flatten,
        )

    return let(values, scan_blockwise)
