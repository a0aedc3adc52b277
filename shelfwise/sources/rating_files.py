'''Parsing and validation of rating lines, which come in two CSV dialects::

    plain      "101";"000000001X";"8"
    wrapped    "101;""000000001X"";""8"""

The wrapped dialect is a spreadsheet export of the plain one, with the row as one quoted field.
'''

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    replace,
    split,
    when,
)

from shelfwise.functions.ratings import clean_rating, parse_rating, repair_kind
from shelfwise.sources.lines import ACCEPTED, HEADER, REJECTED

RATINGS_SCHEMA = "line_no long, user_id string, item_id string, rating double"

_ID_PATTERN = '[^";]++'
_VALUE_PATTERN = '[^";]*+'
_PLAIN_LINE_PATTERN = rf'\A"{_ID_PATTERN}";"{_ID_PATTERN}";"{_VALUE_PATTERN}"\z'
_WRAPPED_LINE_PATTERN = rf'\A"{_ID_PATTERN};""{_ID_PATTERN}"";""{_VALUE_PATTERN}"""\z'


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Assign a ``status`` to every line. Malformed input never raises an error.

    Accepted lines get ``dialect``, ``user_id``, ``item_id``, the cleaned ``rating`` and its
    ``repair``. Headers and rejected lines keep their raw text in ``line`` instead.
    """
    line, fields = col("line"), col("fields")
    is_well_formed = col("dialect").isNotNull()
    is_accepted = col("status") == ACCEPTED
    dialect = when(line.rlike(_WRAPPED_LINE_PATTERN), "wrapped").when(
        line.rlike(_PLAIN_LINE_PATTERN), "plain"
    )
    status = (
        when(~is_well_formed, REJECTED)
        .when((fields[0] == "user") & (fields[1] == "item"), HEADER)
        .otherwise(ACCEPTED)
    )
    parsed_columns = {
        "dialect": col("dialect"),
        "user_id": fields[0],
        "item_id": fields[1],
        "rating": clean_rating(col("given")),
        "repair": repair_kind(col("given")),
    }
    return (
        lines.withColumn("dialect", dialect)
        .withColumn("fields", when(is_well_formed, split(replace(line, lit('"')), ";")))
        .withColumns({"status": status, "given": parse_rating(fields[2])})
        .select(
            *lines.drop("line").columns,
            "status",
            when(~is_accepted, line).alias("line"),
            *[
                when(is_accepted, column).alias(name)
                for name, column in parsed_columns.items()
            ],
        )
    )


def accepted_ratings(classified_df: DataFrame) -> DataFrame:
    """Return the ratings parsed from the accepted lines."""
    accepted_df = classified_df.where(col("status") == ACCEPTED)
    return accepted_df.select("line_no", "user_id", "item_id", "rating")


def audit_files(classified_df: DataFrame) -> DataFrame:
    """Compute line counts and data quality metrics for each file.

    A file's duplicate count (``n_repeats``) is its accepted lines minus those that are the first
    occurrence of their user and book. First occurrences are found with partial aggregation, so
    no single task receives all duplicates of a rating.
    """
    status, repair = col("status"), col("repair")
    counts_df = classified_df.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        count_if(status == HEADER).alias("n_headers"),
        count_if(status == REJECTED).alias("n_rejected"),
        count_if(status == ACCEPTED).alias("n_accepted"),
        count_if(col("dialect") == "plain").alias("n_plain"),
        count_if(repair == "zero").alias("n_zero"),
        count_if(repair == "unreadable").alias("n_unreadable"),
        count_if(~col("rating").between(1, 10)).alias("n_out_of_range"),
    )
    first_occurrence_counts_df = (
        classified_df.where(status == ACCEPTED)
        .groupBy("user_id", "item_id")
        .agg(min_by("file_name", "line_no").alias("file_name"))
        .groupBy("file_name")
        .agg(count("*").alias("n_first"))
    )
    return (
        counts_df.join(first_occurrence_counts_df, "file_name", "left")
        .withColumn("n_repeats", col("n_accepted") - coalesce("n_first", lit(0)))
        .drop("n_first")
    )
