"""Integer keys for users and books.

A *dictionary* has one row per ``axis`` ('user' or 'item') and ``id``, with its ``id_key``.
Hashed keys need no stored state but can collide; dense keys never do.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, count, lit, raise_error

from shelfwise.functions.hashing import sha1_modulo
from shelfwise.operators.matrix import (
    ITEMS,
    USERS,
    Axis,
    count_ratings_per_id,
    select_axis,
)
from shelfwise.operators.numbering import add_sorted_row_numbers
from shelfwise.operators.skew import lookup_join
from shelfwise.storage.scratch import materialize

# Number of possible hashed keys for users and for books.
USER_KEY_SPACE = 1_000_000
ITEM_KEY_SPACE = 100_000_000


def hashed_key(axis: Axis, quote_items: bool = True) -> Column:
    """Return the SHA-1 key of a row's user or book. Book ids are quoted first by default."""
    if axis == USERS:
        return sha1_modulo(col("user_id"), USER_KEY_SPACE)
    quote = lit('"' if quote_items else "")
    return sha1_modulo(concat(quote, col("item_id"), quote), ITEM_KEY_SPACE)


def with_hashed_ids(ratings: DataFrame) -> DataFrame:
    """Replace both ids with their hashed keys. Colliding ids are merged."""
    return ratings.withColumns({axis.id: hashed_key(axis) for axis in (USERS, ITEMS)})


def build_hashed_dictionary(ratings: DataFrame, axis: Axis) -> DataFrame:
    """Build the hashed dictionary for one axis; ``n_sharing`` is the number of ids per key."""
    keys = materialize(
        ratings.select(axis.id)
        .distinct()
        .select(col(axis.id).alias("id"), hashed_key(axis).alias("id_key"))
    )
    ids_per_key = keys.groupBy("id_key").agg(count("*").alias("n_sharing"))
    return keys.join(ids_per_key, "id_key").select(
        lit(axis.name).alias("axis"), "id", "id_key", "n_sharing"
    )


def build_dense_dictionary(ratings: DataFrame) -> DataFrame:
    """Assign each axis' ids sequential keys from 0 in bytewise order, with their ``n_ratings``."""
    numbered = add_sorted_row_numbers(
        count_ratings_per_id(ratings), ["id"], per=["axis"]
    )
    return materialize(
        numbered.selectExpr("axis", "id", "number AS id_key", "n_ratings")
    )


def build_new_entries(dictionary: DataFrame, ratings: DataFrame) -> DataFrame:
    """Build entries for ids missing from a dense dictionary, continuing its key sequences."""
    new_ids = count_ratings_per_id(ratings).join(
        dictionary, ["axis", "id"], "left_anti"
    )
    key_offsets = dictionary.groupBy("axis").agg(count("*").alias("n_taken"))
    numbered = lookup_join(
        add_sorted_row_numbers(new_ids, ["id"], per=["axis"]),
        key_offsets,
        ["axis"],
        "left",
    )
    return numbered.selectExpr("axis", "id", "number + coalesce(n_taken, 0) AS id_key")


def with_32_bit_keys(dictionary: DataFrame) -> DataFrame:
    """Cast the keys to 32-bit integers, failing on overflow even outside ANSI mode."""
    overflow_error = raise_error("an axis has more ids than 32-bit keys can number")
    return dictionary.withColumn(
        "id_key", coalesce(col("id_key").try_cast("int"), overflow_error)
    )


def encode(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace ``user_id`` and ``item_id`` with ``user_key`` and ``item_key``."""
    for axis in (USERS, ITEMS):
        df = df.join(_select_axis_keys(dictionary, axis), axis.id).drop(axis.id)
    return df


def decode(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace ``user_key`` and ``item_key`` with ``user_id`` and ``item_id``."""
    for axis in (USERS, ITEMS):
        key_col = f"{axis.name}_key"
        df = df.join(_select_axis_keys(dictionary, axis), key_col).drop(key_col)
    return df


def _select_axis_keys(dictionary: DataFrame, axis: Axis) -> DataFrame:
    return select_axis(dictionary, axis, col("id_key").alias(f"{axis.name}_key"))
