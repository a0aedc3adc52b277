"""Numeric helpers shared by similarity and scoring code."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, length, lit, rint, try_divide

from shelfwise.shipping import register_pickle_by_value

DECIMALS = 9

register_pickle_by_value(__name__)


def round_score(value: Column) -> Column:
    """Round to nine decimals so that floating-point summation order cannot affect rankings.

    ``rint`` stays in floating point, while ``round`` allocates a BigDecimal for every row. Adding
    zero normalizes -0.0 to 0.0.
    """
    scale = 10.0**DECIMALS
    return rint(value * scale) / scale + 0.0


def round_score_array(values: np.ndarray) -> np.ndarray:
    """NumPy equivalent of ``round_score``, for use inside tasks."""
    return np.round(values, DECIMALS) + 0.0


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 where the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def ratio_or_zero_array(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    """NumPy equivalent of ``ratio_or_zero``, for use inside tasks."""
    zeros = np.zeros(numerators.shape)
    return np.divide(numerators, denominators, out=zeros, where=denominators != 0)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(value), lit(0))


def power_of_two_floor(count: Column) -> Column:
    """Round a positive integer down to a power of two, without floating-point error."""
    return call_function("shiftleft", lit(1).cast("long"), length(F.bin(count)) - 1)
