"""Read corpus tables and join per-document results back to their source rows.

A documents table has an integer ``doc_id`` and a ``text``. Both are nullable and non-unique, so
results are joined on a composite ``key`` derived from both, which only duplicate rows share.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    length,
    lit,
    octet_length,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfwise.functions.hashing import hash_bucket
from shelfwise.sources.tables import table_path
from shelfwise.storage.files import Location
from shelfwise.storage.scratch import materialize

KEY_TYPE = "struct<doc_id: long, text_hash: long>"
MAX_BROADCAST_BYTES = 32 << 20
# In a shuffle join, a key with more rows than this is treated as a hot key.
ROWS_PER_SALT = 50_000

_MAX_HOT_KEYS = 500_000
_BYTES_PER_BROADCAST_ROW = 64
_MAX_SPREAD_BYTES = 128 << 20


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def read_corpus_repartitioned(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a corpus table, repartitioning across all cores if it is only a few small files."""
    df = read_corpus(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    if 2 * len(df.inputFiles()) > parallelism:
        return df
    is_small = (
        Location(spark, table_path(data_dir, name)).n_bytes() <= _MAX_SPREAD_BYTES
    )
    return df.repartition(parallelism) if is_small else df


def text_or_empty(docs: DataFrame) -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(docs["text"], lit(""))


def document_key(docs: DataFrame) -> Column:
    """Build a non-null join key from ``doc_id`` and the text hash. Only duplicates share a key."""
    doc_id = docs["doc_id"].cast("long").alias("doc_id")
    return struct(doc_id, xxhash64(docs["text"]).alias("text_hash"))


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``key``, non-null ``text`` and the original ``row``, nested to avoid name clashes."""
    original_row = struct("*").alias("row")
    return docs.select(
        document_key(docs).alias("key"), text_or_empty(docs).alias("text"), original_row
    )


def replace_text(texts: DataFrame, new_text_col: str) -> DataFrame:
    """Unnest ``to_keyed_texts`` rows, taking the text from a new column and updating ``n_chars``.

    Rows whose text is unchanged are returned as is, including nulls.
    """
    row = col("row")
    row_schema = texts.schema["row"].dataType
    updated_row = row.withField("text", col(new_text_col))
    if "n_chars" in row_schema.names:
        updated_row = updated_row.withField(
            "n_chars", length(new_text_col).cast(row_schema["n_chars"].dataType)
        )
    output_row = when(col(new_text_col) == col("text"), row).otherwise(updated_row)
    return texts.select(output_row.alias("row")).select("row.*")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and broadcast it if its measured size allows.

    Larger tables fall back to a shuffle join. Use ``skew_join`` if the join key may be skewed.
    """
    materialized_df = materialize(df)
    return (
        broadcast(materialized_df)
        if _is_broadcastable(materialized_df)
        else materialized_df
    )


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join ``df``, whose join keys may be arbitrarily skewed, to ``lookup_df``.

    A lookup table too large to broadcast uses a salted join. Rows with a hot key are salted by a
    hash of their ``salt_by`` column, and only the lookup rows for hot keys are replicated. This
    costs an extra scan of ``df``, unless ``counts`` provides the ``count`` of every repeated key.
    """
    lookup_df = materialize(lookup_df)
    if _is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)
    hot_keys = broadcast(
        _find_hot_keys(df.groupBy(*on).count() if counts is None else counts, on)
    )
    n_salts = coalesce("n_salts", lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        with_n_salts = side_df.withColumn("hot_key", xxhash64(*on)).join(
            hot_keys, "hot_key", "left"
        )
        return with_n_salts.select(*side_df.columns, salt.alias("salt"))

    salted_df = add_salt(df, hash_bucket(n_salts, salt_by))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [*on, "salt"], how).drop("salt")


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the ``key`` column of ``excluded_df``, preserving all columns."""
    keys = broadcast_if_small(excluded_df.select("key").distinct())
    return docs.join(keys, document_key(docs) == keys["key"], "left_anti")


def _is_broadcastable(df: DataFrame) -> bool:
    row_bytes = octet_length(struct("*").cast("string")) + _BYTES_PER_BROADCAST_ROW
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def _find_hot_keys(counts: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return each hot key's hash and ``n_salts``, sizing salts to stay within ``_MAX_HOT_KEYS``."""
    frequent_keys = materialize(
        counts.where(col("count") > ROWS_PER_SALT).select(*on, "count")
    )
    n_rows = frequent_keys.agg(F.sum("count")).first()[0] or 0
    n_salts = ceil(col("count") / max(ROWS_PER_SALT, n_rows / _MAX_HOT_KEYS)).cast(
        "int"
    )
    return (
        frequent_keys.select(xxhash64(*on), n_salts)
        .toDF("hot_key", "n_salts")
        .where("n_salts > 1")
    )
