"""Array expressions that are not built into Spark."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_PREFIX_SUM_BLOCK_SIZE = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, regardless of how often ``body`` references it.

    Spark does not apply common subexpression elimination inside higher-order functions.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def typed_literal(value: object, data_type: str) -> Column:
    """Build a single literal from a list or dict, avoiding one expression node per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def string_array_literal(values: Sequence[str]) -> Column:
    """Build an ``array<string>`` literal."""
    return typed_literal(list(values), "array<string>")


def prefix_sums(values: Column) -> Column:
    """Return the prefix sums ``[0, v1, v1 + v2, ...]`` of a non-empty integer array.

    Each append copies the array, so sums are computed in blocks to limit the cost on long arrays.
    """

    def append_sum(acc: Column, value: Column) -> Column:
        return F.array_append(acc, F.element_at(acc, -1) + value)

    def scan(numbers: Column) -> Column:
        def append_block(acc: Column, start: Column) -> Column:
            block = F.slice(numbers, start, _PREFIX_SUM_BLOCK_SIZE)
            block_sums = F.aggregate(block, F.array(F.element_at(acc, -1)), append_sum)
            return F.concat(acc, F.slice(block_sums, 2, _PREFIX_SUM_BLOCK_SIZE))

        block_starts = F.sequence(
            F.lit(1), F.size(numbers), F.lit(_PREFIX_SUM_BLOCK_SIZE)
        )
        return F.aggregate(block_starts, F.array(F.lit(0)), append_block)

    return let(values, scan)


def value_counts(values: Column) -> Column:
    """Count each distinct element of a null-free array, as ``struct<value, n>`` sorted by value."""

    def run_length_encode(sorted_values: Column) -> Column:
        def is_run_boundary(i: Column) -> Column:
            return ~F.equal_null(F.get(sorted_values, i), F.get(sorted_values, i - 1))

        def build_runs(boundaries: Column) -> Column:
            def build_run(end: Column, i: Column) -> Column:
                return F.struct(
                    sorted_values[end - 1].alias("value"),
                    (end - boundaries[i]).alias("n"),
                )

            return F.transform(F.slice(boundaries, 2, F.size(boundaries)), build_run)

        return let(
            F.filter(F.sequence(F.lit(0), F.size(sorted_values)), is_run_boundary),
            build_runs,
        )

    return let(F.sort_array(values), run_length_encode)


def search_sorted(
    sorted_values: Column,
    value: Column,
    key: Callable[[Column], Column] = lambda element: element,
) -> Column:
    """Binary search for the index of the last element with ``key`` <= ``value``, or 0 if none."""

    def search(target: Column) -> Column:
        def advance(index: Column, exponent: Column) -> Column:
            candidate = index + F.call_function("shiftleft", F.lit(1), exponent)
            return F.when(
                key(F.get(sorted_values, candidate)) <= target, candidate
            ).otherwise(index)

        max_exponent = F.log2(F.greatest(F.size(sorted_values), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(max_exponent, F.lit(0)), F.lit(0), advance)

    return let(value, search)
