"""Skew-resistant joins and aggregations for data dominated by a few users or books."""

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    struct,
)

from shelfwise.functions.hashing import hash_bucket
from shelfwise.functions.numeric import sum_or_zero
from shelfwise.storage.scratch import materialize

# A key with more rows than this on either side of a many-to-many join is hot.
TILE_SIDE = 512
# A key with more rows than this in a many-to-one join is hot.
ROWS_PER_SALT = 100_000
# Target input plus output rows per task, unless that would require more than MAX_TASKS.
ROWS_PER_TASK = 5_000_000
MAX_TASKS = 200_000
# Larger shuffles are split into passes, so only one pass's shuffle files are on disk at a time.
ROWS_PER_PASS = 200_000_000
# Broadcast threshold for narrow rows, such as an id with its vector.
FEW_ROWS = 200_000

# Number of 64-bit words per Bloom filter row, and the number of keys each row is sized for.
_FILTER_WORDS = 8
_KEYS_PER_FILTER_ROW = 48

log = logging.getLogger(__name__)


class Tiling(NamedTuple):
    """Two join inputs in which each pair of matching rows shares exactly one value of ``keys``."""

    left: DataFrame
    right: DataFrame
    keys: list[str]
    n_rows_in_and_out: float


def tile(left: DataFrame, right: DataFrame, keys: Sequence[str], side: int) -> Tiling:
    """Split each hot key's matches into a grid of tiles of about ``side`` by ``side`` rows.

    Each left row is hashed to one grid row and replicated across its columns, and vice versa for
    right rows. Only rows with hot keys are replicated. Both inputs are read more than once, so
    they should be cheap to scan.
    """
    key_counts = _group_sizes(left, right, keys)
    is_hot = greatest("n_left", "n_right") > side
    io_rows = expr("n_left + n_right + double(n_left) * n_right")
    n_hot, n_rows = key_counts.agg(count_if(is_hot), sum_or_zero(io_rows)).first()
    log.info(
        "join on %s: %d rows in and out, %d hot keys", ", ".join(keys), n_rows, n_hot
    )
    if n_hot == 0:
        return Tiling(left, right, list(keys), n_rows)
    grid_sizes = materialize(
        key_counts.where(is_hot).select(
            *keys,
            ceil(col("n_left") / side).cast("int").alias("_row"),
            ceil(col("n_right") / side).cast("int").alias("_column"),
        )
    )

    def assign_tiles(
        rows: DataFrame, hashed_dim: str, replicated_dim: str
    ) -> DataFrame:
        return rows.join(grid_sizes, list(keys), "left").select(
            *rows.columns,
            hash_bucket(_at_least_one(hashed_dim), *_salt_columns(rows)).alias(
                hashed_dim
            ),
            explode(sequence(lit(0), _at_least_one(replicated_dim) - 1)).alias(
                replicated_dim
            ),
        )

    tiled_sides = assign_tiles(left, "_row", "_column"), assign_tiles(
        right, "_column", "_row"
    )
    return Tiling(*tiled_sides, [*keys, "_row", "_column"], n_rows)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    side: int | None = None,
    rows_per_task: int = ROWS_PER_TASK,
    suffixes: tuple[str, str] = ("", ""),
) -> DataFrame:
    """Run an inner many-to-many join whose *output* is balanced across tasks.

    Adaptive query execution (AQE) balances tasks by input bytes, a poor estimate for a join that
    expands a thousand small rows into a million. Here hot keys are tiled, and the task count is
    based on the measured number of matches. ``suffixes`` are appended to the non-key columns.
    """
    tiling = tile(left, right, keys, side or TILE_SIDE)
    n_tasks = task_count(left.sparkSession, tiling.n_rows_in_and_out / rows_per_task)

    def repartition_and_rename(rows: DataFrame, suffix: str) -> DataFrame:
        renamed_columns = [
            name if name in tiling.keys else name + suffix for name in rows.columns
        ]
        return rows.repartition(n_tasks, *tiling.keys).toDF(*renamed_columns)

    # Both sides are already co-partitioned, and a sort-merge join can spill to disk.
    partitioned_right = repartition_and_rename(tiling.right, suffixes[1]).hint("merge")
    return (
        repartition_and_rename(tiling.left, suffixes[0])
        .join(partitioned_right, tiling.keys)
        .drop("_row", "_column")
    )


def with_part_counts(rows: DataFrame, key: str) -> tuple[DataFrame, float]:
    """Add each key's block count as ``_parts``; also return the total number of rows plus pairs."""
    key_counts = rows.groupBy(key).count()
    io_rows = sum_or_zero(expr("double(count) * (count + 1) / 2"))
    n_hot, n_rows = key_counts.agg(count_if(col("count") > TILE_SIDE), io_rows).first()
    log.info("pairs within %s: %d rows in and out, %d hot keys", key, n_rows, n_hot)
    if not n_hot:
        return rows.withColumn("_parts", lit(1)), n_rows
    rows_with_parts = lookup_join(
        rows, _find_oversized_keys(rows, key, TILE_SIDE), [key], "left"
    )
    return rows_with_parts.withColumn("_parts", _at_least_one("_parts")), n_rows


def build_history_tiles(
    rows_with_parts: DataFrame, key: str, n_rows: float
) -> DataFrame:
    """Collect the rows of each block pair ``low <= high`` of a key into ``ones`` and ``others``."""
    rows = rows_with_parts.drop("_parts")
    replicated = rows_with_parts.select(
        key,
        struct(*rows.drop(key).columns).alias("member"),
        hash_bucket(col("_parts"), *_salt_columns(rows)).alias("block"),
        explode(sequence(lit(0), col("_parts") - 1)).alias("partner"),
    ).withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    n_tasks = task_count(rows.sparkSession, n_rows / ROWS_PER_TASK)
    return (
        replicated.repartition(n_tasks, key, "low", "high")
        .groupBy(key, "low", "high")
        .agg(
            expr("collect_list(member) FILTER (WHERE block = low) AS ones"),
            expr("collect_list(member) FILTER (WHERE block > low) AS others"),
        )
        .withColumn("others", expr("if(low = high, ones, others)"))
    )


def pairs_within_key(rows: DataFrame, key: str, suffixes: tuple[str, str]) -> DataFrame:
    """Return each row pair within a key once, lower ``id`` first, with ``suffixes`` on the columns.

    A self-join would generate the full cross product and discard half. Here a hot key is split
    into blocks, and only the upper-triangular tiles (including the diagonal) are built, each from
    at most two blocks.
    """
    rows_with_parts, n_rows = with_part_counts(rows, key)
    tiles = build_history_tiles(rows_with_parts, key, n_rows)
    value_columns = rows.drop(key).columns
    pairs = (
        tiles.select("*", posexplode("ones").alias("place", "one"))
        .withColumn("first", expr("if(low = high, place + 1, 0)"))
        .where("first < size(others)")
        .select("*", expr("explode(sequence(first, size(others) - 1)) AS index"))
        .selectExpr(key, "one", "others[index] AS other")
    )
    sides = zip(suffixes, (("one", "other"), ("other", "one")))
    columns = [
        f"if(one.id <= other.id, {if_ordered}.{name}, {if_swapped}.{name}) AS {name}{suffix}"
        for suffix, (if_ordered, if_swapped) in sides
        for name in value_columns
    ]
    return pairs.selectExpr(key, *columns)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a lookup table with one row per key, such as an aggregate.

    AQE splits a skewed partition only if both sides come directly from a shuffle, which an
    aggregate on the join key does not. Materializing the lookup table first enables skew join
    handling, and lets Spark broadcast the table if it turns out to be small.
    """
    return rows.join(materialize(lookup), list(keys), how)


def restrict(rows: DataFrame, allowed_keys: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key appears in ``allowed_keys``, which may contain duplicates."""
    return lookup_join(
        rows, allowed_keys.select(key).distinct(), [key], "left_semi"
    ).select(*rows.columns)


def prefilter_by_keys(
    rows: DataFrame, target_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows matching ``target_keys``, plus some false positives, without shuffling them.

    This prunes most of a large table before an exact join. The keys are broadcast as a Bloom
    filter of at most ``FEW_ROWS`` rows; exceeding its capacity only raises the false positive rate.
    """
    if rows.select(*keys).dtypes != target_keys.select(*keys).dtypes:
        return rows
    n_filter_rows = max(1, min(FEW_ROWS, target_keys.count() // _KEYS_PER_FILTER_ROW))
    hash_expr = f"xxhash64({', '.join(keys)})"
    position_exprs = [
        f"pmod(shiftright({hash_expr}, 32), {n_filter_rows}) AS _row",
        f"int(pmod(shiftright({hash_expr}, 24), {_FILTER_WORDS})) AS _word",
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
            for shift in (0, 6, 12, 18)
        )
        + " AS _bits",
    ]
    words = [
        expr(f"bit_or(if(_word = {word}, _bits, 0L))") for word in range(_FILTER_WORDS)
    ]
    bloom_filter = (
        target_keys.selectExpr(*position_exprs)
        .groupBy("_row")
        .agg(array(*words).alias("_words"))
    )
    probed = rows.selectExpr("*", *position_exprs).join(
        broadcast(materialize(bloom_filter)), "_row"
    )
    return probed.where("_words[_word] & _bits = _bits").select(*rows.columns)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize narrow rows and add a broadcast hint if there are at most ``FEW_ROWS``."""
    materialized = materialize(rows)
    return broadcast(materialized) if materialized.count() <= FEW_ROWS else materialized


@contextmanager
def repeated_lookup(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins ``rows`` to a table with one row per key, for use in a loop.

    The rows are salted on hot keys, shuffled once and cached, so each call shuffles only the
    lookup table. Partitions lost to an executor failure are recomputed from ``rows``.
    """
    with salted_lookup(rows, key, ROWS_PER_SALT, ROWS_PER_TASK, cache=True) as join:
        yield join


@contextmanager
def salted_lookup(
    rows: DataFrame, key: str, rows_per_salt: int, rows_per_task: int, cache: bool
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Like ``repeated_lookup``, but tunable for any row width. A single join needs no ``cache``."""
    max_key_count, n_rows = (
        rows.groupBy(key).count().agg(F.max("count"), sum_or_zero("count")).first()
    )
    is_salted = (max_key_count or 0) > rows_per_salt
    hot_keys = (
        materialize(_find_oversized_keys(rows, key, rows_per_salt))
        if is_salted
        else None
    )
    join_keys = [key, "_salt"] if is_salted else [key]

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        if not is_salted:
            return side
        return side.join(hot_keys, key, "left").select(
            *side.columns, salt.alias("_salt")
        )

    def join(lookup: DataFrame) -> DataFrame:
        replicated = add_salt(
            lookup, explode(sequence(lit(0), _at_least_one("_parts") - 1))
        )
        return salted_rows.join(replicated.hint("shuffle_hash"), join_keys).drop(
            "_salt"
        )

    salted_rows = add_salt(
        rows, hash_bucket(_at_least_one("_parts"), *_salt_columns(rows))
    )
    salted_rows = salted_rows.repartition(
        task_count(rows.sparkSession, n_rows / rows_per_task), *join_keys
    )
    if not cache:
        yield join
        return
    salted_rows.persist()
    try:
        # Spark only knows the partitioning of a cached DataFrame once the cache is populated.
        salted_rows.select(key).write.format("noop").mode("append").save()
        yield join
    finally:
        salted_rows.unpersist()


def materialize_in_passes(
    rows: DataFrame,
    key: str,
    n_shuffled: float,
    transform: Callable[[DataFrame, int], DataFrame] = lambda rows, n_tasks: rows,
) -> DataFrame:
    """Materialize rows one hash bucket of keys at a time to limit shuffle disk usage.

    ``n_shuffled`` is the total number of rows in the shuffle. ``transform`` is applied to each
    bucket before it is written, and receives the number of tasks to use.
    """
    n_passes = pass_count(n_shuffled)
    n_tasks = task_count(rows.sparkSession, n_shuffled / n_passes / ROWS_PER_TASK)
    buckets = [
        rows.where(hash_bucket(n_passes, key) == bucket_id)
        for bucket_id in range(n_passes)
    ]
    return reduce(
        DataFrame.union, [materialize(transform(bucket, n_tasks)) for bucket in buckets]
    )


def drop_local_duplicates(rows: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle.

    On a stream, ``dropDuplicates`` has no partial aggregation and sends every duplicate of a row
    to one task. Running this first leaves at most one copy per Arrow batch to shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).cast(batch.schema).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def repartition_small_scan(rows: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive per-row work."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small_scan = (
        2 * len(rows.inputFiles()) <= n_cores and rows.rdd.getNumPartitions() <= n_cores
    )
    return rows.repartition(n_cores, unique_key) if is_small_scan else rows


def pass_count(n_shuffled: float) -> int:
    """Return the number of passes needed to shuffle ``n_shuffled`` rows."""
    return max(1, math.ceil(n_shuffled / ROWS_PER_PASS))


def task_count(spark: SparkSession, needed: float = 0) -> int:
    """Round ``needed``, capped at ``MAX_TASKS``, up to one or more full waves of tasks."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tasks_per_wave = min(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return tasks_per_wave * max(1, math.ceil(min(needed, MAX_TASKS) / tasks_per_wave))


def _group_sizes(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    left_counts = left.groupBy(*keys).agg(count("*").alias("n_left"))
    if right is left:
        return left_counts.withColumn("n_right", col("n_left"))
    right_counts = right.groupBy(*keys).agg(count("*").alias("n_right"))
    return left_counts.join(right_counts, list(keys), "full").fillna(
        0, ["n_left", "n_right"]
    )


def _find_oversized_keys(rows: DataFrame, key: str, part_size: int) -> DataFrame:
    """Return the keys with more than ``part_size`` rows and the number of ``_parts`` each needs."""
    n_parts = ceil(count("*") / part_size).cast("int")
    return rows.groupBy(key).agg(n_parts.alias("_parts")).where(col("_parts") > 1)


def _salt_columns(rows: DataFrame) -> list[str]:
    """Return the columns safe to hash for a salt; floats may differ slightly on a task retry."""
    return [
        name
        for name, dtype in rows.dtypes
        if "float" not in dtype and "double" not in dtype
    ]


def _at_least_one(name: str) -> Column:
    return greatest(col(name), lit(1))
