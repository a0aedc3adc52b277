"""Profiling and data quality reports for the rating data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    lower,
    max_by,
    min_by,
    nullif,
    trim,
    when,
)

from shelfwise.functions.numeric import power_of_two_floor
from shelfwise.functions.text import repaired_isbn
from shelfwise.operators.matrix import CELL_KEYS, ITEMS, USERS, explode_axes
from shelfwise.operators.skew import lookup_join

UNKNOWN = "unknown"


def degree_profile(cells: DataFrame) -> DataFrame:
    """Count users and books, and the pairs they generate, per power-of-two degree ``band``."""
    degrees = (
        explode_axes(cells, "n")
        .groupBy("axis", "id")
        .agg(count("*").alias("degree"), F.sum("n").alias("n"))
    )
    return degrees.groupBy("axis", power_of_two_floor(col("degree")).alias("band")).agg(
        count("*").alias("n_ids"),
        F.sum("n").alias("n_ratings"),
        F.sum("degree").alias("n_cells"),
        F.max("degree").alias("max_degree"),
        expr("sum(degree * (degree - 1) div 2)").alias("n_pairs"),
    )


def find_repeated_ratings(ratings: DataFrame) -> DataFrame:
    """Return the cells rated more than once, with their first and last rating by ``seq``."""
    value_counts = ratings.groupBy(*CELL_KEYS, "rating").agg(
        count("*").alias("times"),
        F.min("seq").alias("first"),
        F.max("seq").alias("last"),
    )
    cells = value_counts.groupBy(*CELL_KEYS).agg(
        F.sum("times").alias("n_ratings"),
        count("*").alias("n_values"),
        min_by("rating", "first").alias("first_rating"),
        max_by("rating", "last").alias("last_rating"),
    )
    return cells.where(col("n_ratings") > 1)


def find_missing_from_catalog(cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return rated books missing from the catalog, with any likely match as ``suggested_id``."""
    catalog_ids = catalog.select("item_id")
    return (
        cells.groupBy("item_id")
        .agg(F.sum("n").alias("n_ratings"), count("*").alias("n_raters"))
        .join(catalog_ids, "item_id", "left_anti")
        .join(
            catalog_ids.toDF("suggested_id"),
            repaired_isbn(col("item_id")) == col("suggested_id"),
            "left",
        )
    )


def with_history_bands(df: DataFrame, train_cells: DataFrame) -> DataFrame:
    """Add ``user_band`` and ``item_band``, which bucket the rating counts in ``train_cells``."""
    for axis in (USERS, ITEMS):
        band_col = f"{axis.name}_band"
        n_ratings = F.sum("n")
        band = when(n_ratings == 1, "one").when(n_ratings < 10, "few").otherwise("many")
        bands = train_cells.groupBy(axis.id).agg(band.alias(band_col))
        df = lookup_join(df, bands, [axis.id], "left").fillna("none", [band_col])
    return df


def with_reader_segments(df: DataFrame, readers: DataFrame) -> DataFrame:
    """Add the user's normalized ``country`` and ``age_band``, defaulting to 'unknown'."""
    segments = readers.select(
        "user_id",
        nullif(lower(trim("country")), lit("")).alias("country"),
        _age_band(col("age")).alias("age_band"),
    )
    return df.join(segments, "user_id", "left").fillna(UNKNOWN, ["country", "age_band"])


def _age_band(age: Column) -> Column:
    return (
        when(age.between(5, 24), "under_25")
        .when(age.between(25, 44), "25_to_44")
        .when(age.between(45, 110), "45_plus")
    )
