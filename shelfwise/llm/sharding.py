"""Uniformly shuffle rows into shards of exact sizes, with one exchange and no global sort.

Under a uniform permutation, the row counts sent from each input partition to each receiver form a
matrix with a multivariate hypergeometric distribution (Gustedt, "Efficient sampling of random
permutations", 2008). Each sender samples its row of that matrix, permutes its own rows and
distributes them according to those counts. Each receiver then permutes the rows it receives.

A sender is a fixed range of the stored rows, since Spark's input splits can change when executors
are added or removed. A receiver is a segment of a shard, which bounds task size for any shard size.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    count,
    expr,
    lit,
    row_number,
    struct,
    xxhash64,
)

from shelfwise.llm.documents import broadcast_if_small
from shelfwise.shipping import register_pickle_by_value
from shelfwise.storage.scratch import materialize

ROWS_PER_SENDER = 50_000
ROWS_PER_RECEIVER = 100_000

register_pickle_by_value(__name__)


class ShardLayout(NamedTuple):
    """Shards whose sizes differ by at most one row, each split likewise into ``n_segments``."""

    n_rows: int
    n_shards: int
    n_segments: int

    def capacities(self) -> np.ndarray:
        """Return the row count of each receiver, ordered by shard and then segment."""
        base_size, remainder = divmod(self.n_rows, self.n_shards)
        sizes = base_size + (np.arange(self.n_shards) < remainder)
        return np.diff(
            np.outer(sizes, np.arange(self.n_segments + 1)) // self.n_segments
        ).ravel()

    def shard_and_first_slot(self, receiver_col: str) -> tuple[Column, Column]:
        """Return the shard id and starting slot for the receiver id in ``receiver_col``."""
        base_size, remainder = divmod(self.n_rows, self.n_shards)
        shard, segment = (
            f"({receiver_col} {op} {self.n_segments})" for op in ("DIV", "%")
        )
        first_slot = f"({base_size}L + int({shard} < {remainder})) * {segment} DIV {self.n_segments}"
        return expr(shard).cast("int"), expr(first_slot)


def shuffle_into_shards(
    df: DataFrame, n_shards: int, seed: int = 0, *, is_stored: bool = False
) -> DataFrame:
    """Assign each row a random ``shard`` and a consecutive, zero-based ``slot`` within that shard.

    Shard sizes differ by at most one. Rows are identified by position rather than content, so
    nulls, ties and duplicates need no special handling. With fewer rows than shards, the last
    shards are empty. Existing ``shard`` and ``slot`` columns are replaced. The result is
    deterministic for the same rows, row order and ``seed``.

    The input is materialized so that row positions are stable across task retries. Set
    ``is_stored`` to skip this when ``df`` is read directly from Parquet files without a filter.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    df = df.drop("shard", "slot")
    indexed, n_rows = _with_row_index(df if is_stored else materialize(df))
    layout = ShardLayout(
        n_rows, n_shards, max(1, math.ceil(n_rows / n_shards / ROWS_PER_RECEIVER))
    )

    @arrow_udf("int")
    def lookup_receiver(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        assignment_cache = {}
        for row_indices in batches:
            senders, offsets = np.divmod(row_indices.to_numpy(), ROWS_PER_SENDER)
            receivers = np.empty(len(row_indices), np.int32)
            for sender in np.unique(senders).tolist():
                if sender not in assignment_cache:
                    assignment_cache = {sender: _assign_receivers(sender, layout, seed)}
                receivers[senders == sender] = assignment_cache[sender][
                    offsets[senders == sender]
                ]
            yield pa.array(receivers)

    with_receiver = indexed.withColumn("receiver", lookup_receiver("place"))
    repartitioned = with_receiver.repartitionById(
        n_shards * layout.n_segments, "receiver"
    )
    shuffle_window = Window.partitionBy("receiver").orderBy(
        xxhash64(lit(seed), "place"), "place"
    )
    shard, first_slot = layout.shard_and_first_slot("receiver")
    slot = first_slot + row_number().over(shuffle_window) - 1
    return repartitioned.select("row.*", shard.alias("shard"), slot.alias("slot"))


def sample_transfer_counts(
    sender: int, sender_offsets: np.ndarray, capacities: np.ndarray, seed: int
) -> np.ndarray:
    """Sample a sender's row count for each receiver. ``capacities`` must sum to the total row count.

    The capacities are split recursively between halves of the sender range until only ``sender``
    remains. Each split is seeded by its range, so all senders compute the same splits and the full
    matrix is never materialized.
    """
    low, high = 0, len(sender_offsets) - 1
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left_counts = draw_hypergeometric(
            rng, capacities, sender_offsets[middle] - sender_offsets[low]
        )
        if sender < middle:
            capacities, high = left_counts, middle
        else:
            capacities, low = capacities - left_counts, middle
    return capacities


def draw_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, n: int
) -> np.ndarray:
    """Return per-category counts of ``n`` draws without replacement, even past NumPy's 10^9 limit.

    Bernoulli sampling gives a uniform sample of approximately the right size. The surplus is then
    removed, or the shortfall drawn, in the same way until the size is exact.
    """
    counts, sign = np.zeros_like(population), 1
    while n:
        sample = rng.binomial(population, n / population.sum())
        counts += sign * sample
        surplus = sample.sum() - n
        population, sign = (
            (sample, -sign) if surplus > 0 else (population - sample, sign)
        )
        n = abs(surplus)
    return counts


def _assign_receivers(sender: int, layout: ShardLayout, seed: int) -> np.ndarray:
    """Randomly assign a receiver to each of a sender's rows, according to its transfer counts."""
    sender_offsets = np.append(
        np.arange(0, layout.n_rows, ROWS_PER_SENDER), layout.n_rows
    )
    counts = sample_transfer_counts(sender, sender_offsets, layout.capacities(), seed)
    rng = np.random.default_rng([seed, sender, sender + 1])
    return rng.permutation(np.repeat(np.arange(len(counts)), counts))


def _with_row_index(stored_df: DataFrame) -> tuple[DataFrame, int]:
    """Return each ``row`` struct with its global index in ``place``, and the total row count.

    Only one count per file is collected to the driver, which is less than the metadata Spark
    already keeps there to read the files.
    """
    metadata = stored_df.metadataColumn("_metadata")
    with_metadata = stored_df.select(
        struct("*").alias("row"),
        metadata.file_path.alias("file"),
        metadata.row_index.alias("index"),
    )
    file_stats = (
        with_metadata.groupBy("file")
        .agg(count("*"), F.max("index") + 1)
        .toArrow()
        .sort_by("file")
    )
    row_counts, end_indices = (column.to_numpy() for column in file_stats.columns[1:])
    if (row_counts != end_indices).any():
        raise ValueError("is_stored needs all rows of the files")
    file_offsets = stored_df.sparkSession.createDataFrame(
        pa.table(
            {"file": file_stats["file"], "start": np.cumsum(row_counts) - row_counts}
        )
    )
    indexed = with_metadata.join(broadcast_if_small(file_offsets), "file").selectExpr(
        "row", "start + index AS place"
    )
    return indexed, int(row_counts.sum())
