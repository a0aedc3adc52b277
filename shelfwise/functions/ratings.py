"""Parse and clean rating values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, when

# Imputed values for implicit ratings (0: shelved without a score) and for invalid ratings.
ZERO_RATING_REPLACEMENT = 1.0
INVALID_RATING_REPLACEMENT = 3.0

_DECIMAL_PATTERN = (
    r"\A[ \t]*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[ \t]*+\z"
)


def parse_rating(text: Column) -> Column:
    """Parse a decimal rating, or return null. A plain cast would accept ``5d`` and ``0x1p3``."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def clean_rating(rating: Column) -> Column:
    """Impute zero, null, NaN and infinite ratings. Out-of-range values are left unchanged."""
    return (
        when(_is_invalid_rating(rating), INVALID_RATING_REPLACEMENT)
        .when(rating == 0, ZERO_RATING_REPLACEMENT)
        .otherwise(rating)
    )


def repair_kind(rating: Column) -> Column:
    """Return which repair ``clean_rating`` applies: 'unreadable', 'zero' or 'none'."""
    return (
        when(_is_invalid_rating(rating), "unreadable")
        .when(rating == 0, "zero")
        .otherwise("none")
    )


def _is_invalid_rating(rating: Column) -> Column:
    return rating.isNull() | isnan(rating) | (F.abs(rating) == float("inf"))
