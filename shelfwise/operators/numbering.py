"""Consecutive row numbers without shuffling all rows to a single partition."""

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from shelfwise.storage.scratch import materialize

# A million file splits of the default size hold 128 TB.
_MAX_BROADCAST_CHUNKS = 1_000_000


def add_row_numbers(
    df: DataFrame, chunk: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based ``number`` within each ``per`` group.

    The ``chunk`` columns must identify contiguous runs of rows within one partition, such as a file
    split, and sort in the desired numbering order. Rows are counted within their partitions. As in
    ``zipWithIndex``, only one size per chunk is collected to compute the start offsets.
    """
    keys = [*per, *chunk]
    indexed = materialize(df.withColumn("_place", monotonically_increasing_id()))
    chunk_stats = (
        indexed.groupBy(*keys)
        .agg(F.min("_place").alias("_first_place"), count("*").alias("_size"))
        .toArrow()
        .sort_by([(name, "ascending") for name in keys])
    )
    starts, running_counts = [], Counter()
    for stats in chunk_stats.to_pylist():
        group = tuple(stats[name] for name in per)
        starts.append(running_counts[group])
        running_counts[group] += stats["_size"]
    chunk_stats = chunk_stats.append_column("_start", pa.array(starts, pa.int64()))
    offsets = df.sparkSession.createDataFrame(chunk_stats)
    if len(chunk_stats) <= _MAX_BROADCAST_CHUNKS:
        offsets = broadcast(offsets)
    joined = indexed.join(offsets, keys)
    return joined.select(*df.columns, expr("_start + _place - _first_place AS number"))


def add_sorted_row_numbers(
    df: DataFrame, order_by: Sequence[str], per: Sequence[str]
) -> DataFrame:
    """Add a zero-based ``number`` within each ``per`` group, sorted by a unique ``order_by``."""
    range_partitioned = df.orderBy(*per, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    return add_row_numbers(range_partitioned, ["_range"], per).drop("_range")
