"""Arithmetic and search on array columns."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    from_json,
    lit,
    sqrt,
    try_element_at,
    when,
    zip_with,
)

# Unrolling more terms generates a method that is too large for the JVM to compile.
_MAX_UNROLLED_SIZE = 32


def dot(left: Column, right: Column, expected_size: int = 0) -> Column:
    """Compute the double-precision dot product in index order; null if either input is null.

    Spark interprets higher-order array functions element by element. For vectors of
    ``expected_size``, the sum is unrolled so that Spark can use code generation.
    """
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    fallback = aggregate(products, lit(0.0), lambda total, product: total + product)
    if not 0 < expected_size <= _MAX_UNROLLED_SIZE:
        return fallback
    terms = (left[i].cast("double") * right[i] for i in range(expected_size))
    has_expected_size = (F.size(left) == expected_size) & (
        F.size(right) == expected_size
    )
    return when(has_expected_size, sum(terms, lit(0.0))).otherwise(fallback)


def norm(vector: Column, expected_size: int = 0) -> Column:
    """Compute the Euclidean (L2) norm of ``vector``."""
    return sqrt(dot(vector, vector, expected_size))


def mean_vector(vectors: Column, size: int) -> Column:
    """Aggregate ``vectors`` of length ``size`` into their double-precision element-wise mean."""
    return array(*(avg(vectors[i]) for i in range(size)))


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal from ``values`` with the given SQL ``element_type``.

    The values are passed as one JSON string. ``lit`` makes a JVM call and a plan node per
    element, which takes minutes for a list with one entry per partition on a large cluster.
    """
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def count_below(sorted_values: Sequence[float], value: Column) -> Column:
    """Count entries less than ``value`` by binary search. ``sorted_values`` must be ascending."""
    if not sorted_values:
        return lit(0)
    numbers = number_array(sorted_values)
    steps = [2**power for power in reversed(range(len(sorted_values).bit_length()))]

    def advance(count: Column, step: Column) -> Column:
        is_smaller = try_element_at(numbers, count + step) < value
        return when(is_smaller, count + step).otherwise(count)

    return aggregate(constant_array(steps, "int"), lit(0), advance)


def number_array(numbers: Sequence[float]) -> Column:
    """Build a full-precision array literal: bigint if all values are integers, otherwise double."""
    all_integers = all(isinstance(number, int) for number in numbers)
    return constant_array(numbers, "bigint" if all_integers else "double")
