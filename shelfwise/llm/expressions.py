"""Helpers that keep the cost of array expressions linear in document length."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    coalesce,
    get,
    inline,
    lit,
    log2,
    sequence,
    size,
    struct,
    transform,
)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used in a nested lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_computed_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that the optimizer cannot inline them in later filters or lambdas."""
    fields = (value.alias(name) for name, value in columns.items())
    return df.select("*", inline(array(struct(*fields))))


def total(numbers: Column) -> Column:
    """Sum an array of integers as a long."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the cumulative sum or maximum of an array of non-negative integers.

    Uses a Hillis-Steele scan: each pass combines every element with an earlier one, doubling the
    stride each time. Appending to an array element by element would take quadratic time.
    """
    n_passes = ceil(log2(size(numbers) + 1)).cast("int")

    def scan_pass(values: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            values,
            lambda value, i: combine(value, coalesce(get(values, i - stride), lit(0))),
        )

    return aggregate(sequence(lit(0), n_passes), numbers.cast("array<int>"), scan_pass)
