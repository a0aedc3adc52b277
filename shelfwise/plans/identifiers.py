"""Queries that map user and book IDs to hashed or dense integer keys."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfwise.concurrency import run_concurrently
from shelfwise.jobs.maintenance import StoredDictionary
from shelfwise.operators import ids
from shelfwise.operators.changes import feed_events
from shelfwise.operators.matrix import ITEMS, USERS, Axis
from shelfwise.plans.inputs import (
    clean_log,
    output_folder,
    output_path,
    repartitioned_log,
)
from shelfwise.sources.tables import read_table
from shelfwise.storage.outputs import OutputFolder


def hash_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each rating's IDs with hashed keys, hashing the book ID with and without quotes."""
    return repartitioned_log(spark, data_dir).select(
        "seq",
        ids.hashed_key(USERS).alias("user_key"),
        ids.hashed_key(ITEMS).alias("item_key"),
        ids.hashed_key(ITEMS, quote_items=False).alias("bare_item_key"),
        "rating",
    )


def user_id_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's hashed key and the number of users that share it."""
    return ids.build_hashed_dictionary(clean_log(spark, data_dir), USERS)


def item_id_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's hashed key and the number of books that share it."""
    return ids.build_hashed_dictionary(clean_log(spark, data_dir), ITEMS)


def id_dictionaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the hashed user and book ID dictionaries and read them back."""
    ratings = clean_log(spark, data_dir)
    output = output_folder(spark, output_dir)
    return _write_dictionaries(
        output, lambda axis: ids.build_hashed_dictionary(ratings, axis)
    )


def dense_id_dictionaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ID dictionaries with contiguous, collision-free keys and read them back."""
    entries = ids.with_32_bit_keys(
        ids.build_dense_dictionary(clean_log(spark, data_dir))
    )
    output = output_folder(spark, output_dir)
    return _write_dictionaries(
        output, lambda axis: entries.where(col("axis") == axis.name)
    )


def extend_id_dictionaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the log's dense dictionaries, then add new change feed IDs, keeping existing keys."""
    dictionary = StoredDictionary(spark, output_path(spark, output_dir))
    dictionary.add(clean_log(spark, data_dir))
    before = ids.with_32_bit_keys(dictionary.table.read()).withColumnRenamed(
        "id_key", "old_key"
    )
    dictionary.add(
        feed_events(read_table(spark, data_dir, "rating_changes")).where(
            ~col("deleted")
        )
    )
    after = ids.with_32_bit_keys(dictionary.table.read()).join(
        before, ["axis", "id"], "left"
    )
    return after.selectExpr(
        "axis", "id", "old_key IS NULL AS is_new", "old_key", "id_key"
    )


def _write_dictionaries(
    output: OutputFolder, get_entries: Callable[[Axis], DataFrame]
) -> DataFrame:
    def write(axis: Axis) -> DataFrame:
        return output.write(f"{axis.name}_ids", get_entries(axis))

    users, items = run_concurrently(
        output.spark, partial(write, USERS), partial(write, ITEMS)
    )
    return users.unionByName(items)
