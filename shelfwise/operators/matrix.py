"""The rating matrix: its two axes, and the transformations from a raw log to its cells.

A *cell* aggregates all ratings that one user gave one book: their count ``n``, their ``total`` and
the sum of their ``squares``. Every model can be computed exactly from cells, so an account that
rates a few books millions of times is reduced to a few rows before the first shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    inline,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from shelfwise.functions.hashing import split_bucket
from shelfwise.functions.ratings import clean_rating, repair_kind
from shelfwise.operators.skew import lookup_join

CELL_KEYS = ["user_id", "item_id"]
CELL_SUM_COLUMNS = ("n", "total", "squares")
TRAIN = "train"
TEST = "test"


@dataclass(frozen=True)
class Axis:
    """One matrix dimension. The user-based model is the item-based one with the axes swapped."""

    name: str
    id: str
    across: str
    count_name: str


ITEMS = Axis("item", id="item_id", across="user_id", count_name="n_raters")
USERS = Axis("user", id="user_id", across="item_id", count_name="n_books")


def has_user_and_item() -> Column:
    """Return a predicate that is true when both ``user_id`` and ``item_id`` are non-null."""
    return col("user_id").isNotNull() & col("item_id").isNotNull()


def clean_rating_log(log: DataFrame) -> DataFrame:
    """Drop rows without a user or book, clean the ratings, and record the ``repair`` applied."""
    raw_rating = col("rating")
    cleaned_cols = {
        "rating": clean_rating(raw_rating),
        "repair": repair_kind(raw_rating),
    }
    return log.where(has_user_and_item()).withColumns(cleaned_cols)


def split(df: DataFrame, train_percent: int = 80, seed: int = 11) -> DataFrame:
    """Add ``bucket`` (0 to 99) and ``split`` to ratings or cells.

    All ratings of one user for one book land in the same split, so duplicates cannot leak from
    train to test, and a rating's split never changes when more data arrives.
    """
    bucketed = df.withColumn(
        "bucket", split_bucket(col("user_id"), col("item_id"), seed)
    )
    split_label = when(col("bucket") < train_percent, TRAIN).otherwise(TEST)
    return bucketed.withColumn("split", split_label)


def filter_train_split(df: DataFrame) -> DataFrame:
    """Return the rows that ``split`` assigned to the training set."""
    return df.where(col("split") == TRAIN)


def get_test_rows(df: DataFrame) -> DataFrame:
    """Return the rows that ``split`` assigned to the test set."""
    return df.where(col("split") == TEST)


def aggregate_to_cells(ratings: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate ratings into cells, separately for each value of ``group_cols``."""
    return merge_cells(ratings_as_cells(ratings), group_cols)


def ratings_as_cells(ratings: DataFrame) -> DataFrame:
    """Convert each rating to a single-rating cell, without aggregating."""
    rating = col("rating")
    return ratings.withColumns(
        {"n": lit(1), "total": rating, "squares": rating * rating}
    )


def merge_cells(cells: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum the cells that belong to the same user and book."""
    sums = [F.sum(name).alias(name) for name in CELL_SUM_COLUMNS]
    return cells.groupBy(*group_cols, *CELL_KEYS).agg(*sums)


def count_rating_values(
    ratings: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per user, book and rating value, with its count in ``times``."""
    return ratings.groupBy(*group_cols, *CELL_KEYS, "rating").agg(
        count("*").alias("times")
    )


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating by ``seq`` for each user and book."""
    return ratings.groupBy(*CELL_KEYS).agg(
        max_by("rating", "seq").alias("rating"), F.max("seq").alias("seq")
    )


def explode_axes(df: DataFrame, *columns: str) -> DataFrame:
    """Explode each row into a user row and a book row, identified by ``axis`` and ``id``."""
    axis_structs = [
        struct(lit(axis.name).alias("axis"), col(axis.id).alias("id"))
        for axis in (USERS, ITEMS)
    ]
    return df.select(inline(array(*axis_structs)), *columns)


def union_axes(users: DataFrame, items: DataFrame) -> DataFrame:
    """Union a user table and a book table into one table keyed by ``axis`` and ``id``."""

    def with_axis_label(df: DataFrame, axis: Axis) -> DataFrame:
        return df.select(lit(axis.name).alias("axis"), "*").withColumnRenamed(
            axis.id, "id"
        )

    return with_axis_label(users, USERS).unionByName(with_axis_label(items, ITEMS))


def select_axis(df: DataFrame, axis: Axis, *columns: Column | str) -> DataFrame:
    """Select the user or book rows from a table keyed by ``axis`` and ``id``."""
    return df.where(col("axis") == axis.name).select(col("id").alias(axis.id), *columns)


def count_ratings_per_id(ratings: DataFrame) -> DataFrame:
    """Return ``axis``, ``id`` and ``n_ratings`` for every user and book."""
    return (
        explode_axes(ratings).groupBy("axis", "id").agg(count("*").alias("n_ratings"))
    )


def filter_by_min_ratings(ratings: DataFrame, min_rows: int) -> DataFrame:
    """Keep ratings whose user and book each have at least ``min_rows`` rows before filtering."""
    filtered = ratings
    for axis in (USERS, ITEMS):
        count_col = f"{axis.name}_rows"
        counts = ratings.groupBy(axis.id).agg(count("*").alias(count_col))
        filtered = lookup_join(
            filtered, counts.where(col(count_col) >= min_rows), [axis.id]
        )
    return filtered.select(*ratings.columns, "user_rows", "item_rows")


def collect_histories(ratings: DataFrame, axis: Axis) -> DataFrame:
    """Collect each row or column of the matrix into one record with a sorted ``entries`` list.

    Duplicates are aggregated before collecting. If a single list could exceed a task's memory,
    use the flat rows from ``count_rating_values`` instead.
    """
    entries = sort_array(collect_list(struct(axis.across, "rating", "times")))
    distinct_count = size(array_distinct(col("entries")[axis.across])).cast("long")
    return (
        count_rating_values(ratings)
        .groupBy(axis.id)
        .agg(F.sum("times").alias("n_ratings"), entries.alias("entries"))
        .withColumn(axis.count_name, distinct_count)
    )
