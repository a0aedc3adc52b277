"""Mixture-controlled sequence packing: each training window mixes sources in target proportions.

Each source is a token queue, and windows are filled by deficit round-robin over the queues. The
deficits before any window can be computed directly, so each partition resumes the global schedule
at the position of its own documents. Token IDs are split locally within each partition.

Small sources share one pooled queue, which is subdivided by a binary tree of two-way round-robins
with one source per leaf. A document carries only the splits on the path to its own source, so
proportions hold for any number of sources and no process needs to load them all.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    rpad,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from shelfwise.functions.hashing import hash_bucket
from shelfwise.llm.documents import broadcast_if_small, skew_join, text_or_empty
from shelfwise.llm.tokenizing import TokenEncoder, to_binary_array
from shelfwise.llm.words import iter_chunks
from shelfwise.shipping import broadcast_with_code, register_pickle_by_value
from shelfwise.storage.scratch import materialize

WINDOW_TOKENS = 4096
EOS_TOKEN_ID = 2
# Smaller sources share a pooled queue, which bounds the number of queues each task holds.
MIN_DEDICATED_QUEUE_SHARE = 1 / 64

_PREFIX_SUM_BUCKETS = 4096
_TOKENS_SCHEMA = (
    "doc_id long, source string, run int, run_offset long, doc_tokens long, ids binary"
)
_PIECES_SCHEMA = (
    "doc_id long, source string, doc_tokens long, start long, length long, sequence_id long,"
    " offset long, ids binary"
)

register_pickle_by_value(__name__)


class TokenQueue(NamedTuple):
    """The token queue of one ``source``, or the pooled queue if ``source`` is ``None``."""

    source: str | None
    n_tokens: int
    weight: int


class DeficitRoundRobin:
    """Deficit round-robin scheduler that fills windows from token queues.

    Each queue is credited with its weighted share of the window's remaining capacity. It consumes
    the integer part of that credit and carries the remainder, its deficit, to the next window.
    Queues are served in order of exhaustion, so capacity unused by an empty queue is redistributed
    proportionally and only the last window can be partially filled.
    """

    def __init__(self, queues: Sequence[TokenQueue], window_tokens: int):
        self.queues = sorted(
            queues, key=lambda queue: Fraction(queue.n_tokens, queue.weight)
        )
        self.window_tokens = window_tokens
        # Suffix sums of the queue weights. Each is the denominator of that queue's deficit.
        self._rivals = list(
            accumulate(queue.weight for queue in reversed(self.queues))
        )[::-1]

    def serve(
        self, capacity: int, served: list[int], deficits: list[int]
    ) -> tuple[int, int]:
        """Serve the first ``len(served)`` queues, updating ``served`` and ``deficits`` in place.

        Returns the capacity available to the last of these queues and the tokens it consumed.
        Serving the capacity of several windows at once gives the same state as serving each in turn.
        """
        consumed = 0
        for queue_index in range(len(served)):
            capacity -= consumed
            _, n_tokens, weight = self.queues[queue_index]
            credit, deficits[queue_index] = divmod(
                deficits[queue_index] + capacity * weight, self._rivals[queue_index]
            )
            consumed = min(credit, n_tokens - served[queue_index])
            served[queue_index] += consumed
        return capacity, consumed

    def cut(
        self, queue_index: int, position: int, n_tokens: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Split the document at a queue position into ``(start, length, window, offset)`` pieces."""
        first_window = self._window_of(queue_index, position)
        served = [0] * (queue_index + 1)
        deficits = [0] * (queue_index + 1)
        self.serve(first_window * self.window_tokens, served, deficits)
        start = 0
        for window in count(first_window):
            capacity, consumed = self.serve(self.window_tokens, served, deficits)
            available = served[queue_index] - position - start
            if length := min(available, n_tokens - start):
                yield start, length, window, self.window_tokens - capacity + consumed - available
            if (start := start + length) == n_tokens:
                return

    def cut_pooled(
        self,
        queue_index: int,
        position: int,
        n_tokens: int,
        splits: Sequence[Sequence[int]],
    ) -> Iterator[tuple[int, int, int, int]]:
        """Like ``cut``, for a position in a pooled source. ``splits`` is its path from the pool.

        Each split holds the token count of the source's group, the total for both groups, and 1 if
        the group is served second. Both groups start with half a token of credit, so neither
        deviates from its share by more than that.
        """
        levels = [
            (size, total, (total - is_second) // 2, is_second)
            for size, total, is_second in splits
        ]
        start = 0
        while start < n_tokens:
            required_tokens = position + start + 1
            for size, total, credit, _ in reversed(levels):
                required_tokens = -((credit - required_tokens * total) // size)
            window = self._window_of(queue_index, required_tokens - 1)
            served = [0] * (queue_index + 1)
            deficits = [0] * (queue_index + 1)
            self.serve(window * self.window_tokens, served, deficits)
            capacity, consumed = self.serve(self.window_tokens, served, deficits)
            first = served[queue_index] - consumed
            stop = served[queue_index]
            offset = self.window_tokens - capacity
            for size, total, credit, is_second in levels:
                capacity = stop - first
                first = (first * size + credit) // total
                stop = (stop * size + credit) // total
                offset += is_second * (capacity - (stop - first))
            length = min(stop - position, n_tokens) - start
            yield start, length, window, offset + position + start - first
            start += length

    def _window_of(self, queue_index: int, position: int) -> int:
        """Return a token's window, based on the minimum total capacity needed to serve it."""
        capacity = -(
            -(position + 1)
            * self._rivals[queue_index]
            // self.queues[queue_index].weight
        )
        for prev_index in reversed(range(queue_index)):
            proportional_capacity = (capacity - 1) * self._rivals[
                prev_index
            ] // self._rivals[prev_index + 1] + 1
            capacity = min(
                proportional_capacity, capacity + self.queues[prev_index].n_tokens
            )
        return (capacity - 1) // self.window_tokens


def pack_documents(
    docs: DataFrame,
    shares: Mapping[str, float] | None = None,
    window_tokens: int = WINDOW_TOKENS,
    tokenizer_path: str | None = None,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Split documents into pieces that fill numbered sequences of ``window_tokens`` without gaps.

    ``shares`` maps ``source`` values to target proportions. Unlisted sources divide the remainder
    by size. No token is dropped or duplicated: when a source is exhausted, its capacity goes to
    the others. Row order within each source is preserved, so randomize ``docs`` beforehand.

    Each piece has a ``doc_id``, ``source`` and ``doc_tokens``, its ``start`` and ``length`` in the
    document, its ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` as little-endian
    uint32 values. Every document ends with ``eos_token_id``, which is the only token for a null or
    empty text. Duplicate rows are packed separately, null IDs are preserved, a null or missing
    source is treated as "", and empty input gives empty output. Other columns are ignored.
    """
    shares = dict(shares or {})
    if min(shares.values(), default=1) <= 0 or round(sum(shares.values()), 9) > 1:
        raise ValueError("shares must be positive and add up to at most 1")
    encoder = TokenEncoder(tokenizer_path, eos_token_id)
    tokens = materialize(_tokenize_documents(docs, encoder))
    runs = materialize(
        tokens.groupBy("source", "run").agg(F.sum("doc_tokens").alias("n_tokens"))
    )
    scheduler = DeficitRoundRobin(_build_queues(runs, shares), window_tokens)
    id_type = encoder.id_type

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "ids"):
            queue_spans = zip(
                *(
                    chunk[name].to_pylist()
                    for name in ("turn", "position", "doc_tokens")
                )
            )
            pieces = [
                (row_index, *piece)
                for row_index, (span, splits) in enumerate(
                    zip(queue_spans, chunk["splits"].to_pylist())
                )
                for piece in (
                    scheduler.cut_pooled(*span, splits)
                    if splits
                    else scheduler.cut(*span)
                )
            ]
            row_indices, *piece_columns = np.array(pieces).T
            ids = np.frombuffer(b"".join(chunk["ids"].to_pylist()), id_type).astype(
                "<u4"
            )
            result = chunk.select(["doc_id", "source", "doc_tokens"]).take(row_indices)
            for name, values in zip(
                ("start", "length", "sequence_id", "offset"), piece_columns
            ):
                result = result.append_column(name, pa.array(values))
            yield result.append_column(
                "ids", to_binary_array(ids, result["length"].to_numpy())
            )

    queued_docs = tokens.join(
        broadcast_if_small(_compute_run_starts(runs, scheduler.queues)),
        ["source", "run"],
    )
    return queued_docs.withColumn(
        "position", expr("run_start + run_offset")
    ).mapInArrow(split_documents, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, window_tokens: int = WINDOW_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return ``n_tokens``, ``piece_offsets`` and the concatenated ``ids`` per ``sequence_id``.

    A short sequence is padded to ``window_tokens`` unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded = rpad(concatenated, 4 * window_tokens, lit(pad_id.to_bytes(4, "little")))
    ids = when(bit_count("n_tokens") == 1, concatenated).otherwise(padded)
    offsets = col("pieces.offset").alias("piece_offsets")
    return sequences.select("sequence_id", "n_tokens", offsets, ids.alias("ids"))


def _tokenize_documents(docs: DataFrame, encoder: TokenEncoder) -> DataFrame:
    """Compute each row's token IDs and its offset in a run (one source's rows in one partition)."""
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_encoder = broadcast_with_code(docs.sparkSession, encoder)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_by_source = Counter()
        for chunk in iter_chunks(batches):
            ids, lengths = broadcast_encoder.value.encode(chunk["text"])
            offsets = []
            for source, length in zip(chunk["source"].to_pylist(), lengths.tolist()):
                offsets.append(tokens_by_source[source])
                tokens_by_source[source] += length
            yield (
                chunk.drop_columns("text")
                .append_column("run_offset", pa.array(offsets))
                .append_column("doc_tokens", pa.array(lengths))
                .append_column("ids", to_binary_array(ids, lengths))
            )

    source = col("source").cast("string") if "source" in docs.columns else lit(None)
    return docs.select(
        col("doc_id").cast("long"),
        coalesce(source, lit("")).alias("source"),
        spark_partition_id().alias("run"),
        text_or_empty(docs).alias("text"),
    ).mapInArrow(tokenize, _TOKENS_SCHEMA)


def _build_queues(runs: DataFrame, shares: dict[str, float]) -> list[TokenQueue]:
    """Build a queue per listed or large source and a pooled one for the rest, omitting empty ones."""
    total_tokens = runs.agg(F.sum("n_tokens")).first()[0] or 0
    source_sizes = runs.groupBy("source").agg(F.sum("n_tokens").alias("n_tokens"))
    is_large = col("n_tokens") >= MIN_DEDICATED_QUEUE_SHARE * total_tokens
    queue_sizes = dict(
        sorted(source_sizes.where(is_large | col("source").isin(*shares)).collect())
    )
    queue_sizes[None] = total_tokens - sum(queue_sizes.values())
    unlisted_tokens = sum(
        n for source, n in queue_sizes.items() if source not in shares
    )

    def compute_weight(source: str | None) -> int:
        share = (
            shares.get(source)
            or (1 - sum(shares.values())) * queue_sizes[source] / unlisted_tokens
        )
        return max(1, round(share * total_tokens))

    return [
        TokenQueue(source, n, compute_weight(source))
        for source, n in queue_sizes.items()
        if n
    ]


def _compute_run_starts(runs: DataFrame, queues: Sequence[TokenQueue]) -> DataFrame:
    """Compute each run's source offset (``run_start``), queue index (``turn``) and ``splits``."""
    sources = [queue.source for queue in queues]
    dedicated_index = (
        array_position(lit(sources).cast("array<string>"), col("source")) - 1
    )
    pool_index = sources.index(None) if None in sources else None
    run_starts = runs.select(
        "source",
        "run",
        when(dedicated_index >= 0, dedicated_index).otherwise(pool_index).alias("turn"),
        _count_preceding_tokens("run", "source").alias("run_start"),
    )
    if pool_index is None:
        return run_starts.withColumn("splits", lit(None).cast("array<array<long>>"))
    pooled_sources = (
        runs.where(dedicated_index < 0)
        .groupBy("source")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    return run_starts.join(
        _compute_pool_splits(pooled_sources, queues[pool_index].n_tokens),
        "source",
        "left",
    )


def _compute_pool_splits(pooled_sources: DataFrame, n_pooled_tokens: int) -> DataFrame:
    """Compute the root-to-leaf ``splits`` for each pooled source. A single-source pool has none.

    Sources are concatenated and split on the bits of their midpoint offset. Each split roughly
    halves the token count, so deficits from higher levels decay instead of accumulating.
    """
    bits = explode(sequence(lit(0), lit(n_pooled_tokens.bit_length() - 1))).alias("bit")
    members = (
        materialize(_compute_source_midpoints(pooled_sources))
        .select("*", bits)
        # Skip groups spanning at most half of the source's tokens: they contain no other source.
        .where("shiftright(n_tokens, bit + 2) = 0")
        .withColumn("group", expr("shiftright(middle, bit + 1)"))
        .withColumn("second", expr("shiftright(middle, bit) & 1"))
    )
    groups = (
        members.groupBy("bit", "group")
        .agg(
            expr("sum(n_tokens) AS n_both"), expr("sum(n_tokens * second) AS n_second")
        )
        .where("0 < n_second AND n_second < n_both")
    )
    split = expr("array(if(second = 1, n_second, n_both - n_second), n_both, second)")
    path_from_root = sort_array(
        collect_list(struct("bit", split.alias("split"))), asc=False
    )
    source_splits = skew_join(members, groups, ["bit", "group"], "source")
    return source_splits.groupBy("source").agg(path_from_root["split"].alias("splits"))


def _compute_source_midpoints(source_sizes: DataFrame) -> DataFrame:
    """Compute each source's midpoint offset (``middle``) in the concatenation of all sources.

    The prefix sum is bucketed so that no single task holds every source.
    """
    bucketed = source_sizes.withColumn(
        "bucket", hash_bucket(_PREFIX_SUM_BUCKETS, "source")
    )
    bucket_offsets = (
        bucketed.groupBy("bucket")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .select("bucket", _count_preceding_tokens("bucket").alias("before"))
    )
    midpoint = (
        col("before")
        + _count_preceding_tokens("source", "bucket")
        + shiftright("n_tokens", 1)
    )
    with_offsets = bucketed.join(broadcast(bucket_offsets), "bucket")
    return with_offsets.select("source", "n_tokens", midpoint.alias("middle"))


def _count_preceding_tokens(order_col: str, *partition_cols: str) -> Column:
    window_spec = Window.partitionBy(*partition_cols).orderBy(order_col)
    return F.sum("n_tokens").over(window_spec) - col("n_tokens")
