"""Stupid-backoff scoring (Brants et al., 2007) using hash-partitioned n-gram counts.

Documents are exploded into n-grams, which are shuffled by hash. Each partition aggregates its
n-grams into a count table and joins them to it. The counts are then shuffled back to compute a
score per document. Nothing is pruned, collected or broadcast.

One row per n-gram would shuffle ten times the corpus size and cause skew on frequent n-grams.
Documents are therefore batched into blocks. Each block pre-aggregates its n-grams and emits one
compressed array per partition. When a high partition count would make these arrays too small, an
intermediate aggregation stage ("relays") merges many blocks and repartitions them more finely.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    try_divide,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfwise.functions.hashing import hash_bucket
from shelfwise.llm.documents import text_or_empty
from shelfwise.llm.words import AT_PUNCTUATION, TokenizedTexts, iter_chunks, hash_ngrams
from shelfwise.operators.skew import MAX_TASKS, task_count
from shelfwise.shipping import register_pickle_by_value
from shelfwise.storage.scratch import materialize

ORDER = 3
BACKOFF = 0.4
# Target sizes for what a task holds in memory: one document block or one count table partition.
BLOCK_WORDS = 1 << 22
PARTITION_GRAMS = 1 << 21
# Maximum number of partitions into which a block or relay splits its n-grams.
MAX_FAN_OUT = 1 << 14

# A block ID stores its source partition ID above this many low bits.
_BLOCK_BITS = 33
# To save memory, a block is hashed in small chunks and sorted in slices of whole partitions.
_STEP_WORDS = 1 << 16
_SLICES = 8
_BLOCKS = "doc_ids array<long>, lengths array<long>, n_words long, vocabulary binary, words binary"
_GRAMS = pa.schema(
    {
        "n": "int64",
        "part": "int32",
        "block": "int64",
        "grams": "binary",
        "counts": "binary",
    }
)
_COUNTS = "n long, part int, block long, counts binary"
_SCORES = "doc_id long, n_words long, log10_score double, n_matched array<long>"

register_pickle_by_value(__name__)


def score_documents(
    docs: DataFrame,
    reference: DataFrame | None = None,
    order: int = ORDER,
    backoff: float = BACKOFF,
) -> DataFrame:
    """Score each row of ``docs`` using n-gram counts from ``reference``, or leave-one-out if None.

    Text is tokenized on ASCII punctuation and whitespace, with A-Z lowercased. N-grams are
    identified by a 64-bit hash. A word's score is the count of the longest known n-gram ending in
    it divided by the count of that n-gram's context, multiplied by ``backoff`` for each longer
    n-gram tried. An out-of-vocabulary word is given a count of ``backoff``.

    Returns ``doc_id``, ``n_words``, the summed ``log10_score``, ``n_matched`` (the number of words
    scored at each n-gram length from 0 to ``order``) and ``perplexity``. Null and empty texts score
    0 and have a null perplexity. Duplicate rows are scored separately and, under leave-one-out,
    contribute to each other's counts. Null IDs are preserved, and other columns are ignored.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be positive, and backoff above 0 and at most 1")
    leave_one_out = reference is None
    doc_blocks = _build_word_blocks(docs)
    ref_blocks = doc_blocks if leave_one_out else _build_word_blocks(reference)
    n_ref_words = _count_words(ref_blocks)
    n_words = n_ref_words if leave_one_out else n_ref_words + _count_words(doc_blocks)
    target_partitions = max(
        task_count(docs.sparkSession), math.ceil(n_words / PARTITION_GRAMS)
    )
    n_partitions = _SLICES * math.ceil(min(target_partitions, MAX_FAN_OUT) / _SLICES)

    grams = _explode_ngram_counts(doc_blocks, order, n_partitions)
    if not leave_one_out:
        ref_grams = _explode_ngram_counts(ref_blocks, order, n_partitions).withColumn(
            "block", lit(None)
        )
        grams = grams.withColumn("counts", lit(None)).union(ref_grams)
    counts = _join_ngram_counts(grams, n_partitions, target_partitions)

    def score_group(block: pa.Table, joined: pa.Table) -> pa.Table:
        joined = joined.append_column(
            "slice", [joined["part"].to_numpy() * _SLICES // n_partitions]
        )
        return _score_block(
            block.to_pylist()[0], joined, n_ref_words, leave_one_out, order, backoff
        )

    # Shuffle the counts back to the original partitioning of the documents.
    input_partition_id = shiftright("block", _BLOCK_BITS).cast("int")
    n_input_partitions = 1 + (doc_blocks.agg(F.max(input_partition_id)).first()[0] or 0)
    blocks, counts = (
        df.withColumn("origin", input_partition_id)
        .repartitionById(n_input_partitions, "origin")
        .groupBy("origin", "block")
        for df in (doc_blocks, counts)
    )
    perplexity = F.pow(10, -try_divide("log10_score", "n_words"))
    return (
        blocks.cogroup(counts)
        .applyInArrow(score_group, _SCORES)
        .withColumn("perplexity", perplexity)
    )


def _build_word_blocks(docs: DataFrame) -> DataFrame:
    """Tokenize documents and materialize them as numbered blocks of about ``BLOCK_WORDS`` words."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for chunk in iter_chunks(batches):
            words = TokenizedTexts(chunk["text"], AT_PUNCTUATION)
            buffer.append((chunk["doc_id"].to_pylist(), words.counts, words.hashes()))
            if (size := size + words.bounds[-1] + len(chunk)) >= BLOCK_WORDS:
                yield _encode_block(*zip(*buffer))
                buffer, size = [], 0
        if buffer:
            yield _encode_block(*zip(*buffer))

    texts = docs.select(col("doc_id").cast("long"), text_or_empty(docs).alias("text"))
    blocks = texts.mapInArrow(build_blocks, _BLOCKS)
    return materialize(blocks.withColumn("block", monotonically_increasing_id()))


def _encode_block(doc_ids: tuple, lengths: tuple, hashes: tuple) -> pa.RecordBatch:
    """Dictionary-encode a block's words by frequency rank, since small integers compress well."""
    encoded = pa.array(np.concatenate(hashes)).dictionary_encode()
    codes = encoded.indices.to_numpy()
    frequency_order = np.argsort(-np.bincount(codes))
    return pa.record_batch(
        {
            "doc_ids": pa.array([sum(doc_ids, [])], pa.list_(pa.int64())),
            "lengths": [np.concatenate(lengths)],
            "n_words": [len(codes)],
            "vocabulary": [
                _compress_array(encoded.dictionary.to_numpy()[frequency_order])
            ],
            "words": [
                _compress_array(np.argsort(frequency_order).astype(np.int32)[codes])
            ],
        }
    )


def _explode_ngram_counts(
    blocks: DataFrame, order: int, n_partitions: int
) -> DataFrame:
    """Count the distinct n-grams in each block, emitting one row per ``n`` and hash range."""

    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            for n in range(1, order + 1):
                for _, grams in _iter_block_ngrams(block, n):
                    gram_counts = np.unique(grams, return_counts=True)
                    yield from _partition_ngram_counts(
                        n, block["block"], *gram_counts, n_partitions
                    ).to_batches()

    return blocks.drop("doc_ids").mapInArrow(explode_blocks, from_arrow_schema(_GRAMS))


def _partition_ngram_counts(
    n: int, block: int, grams: np.ndarray, counts: np.ndarray, n_partitions: int
) -> pa.Table:
    """Split sorted, distinct n-grams and their counts into one row per hash partition."""
    partition_ids = _get_ngram_partition(grams, n_partitions)
    rows = [
        {
            "n": n,
            "part": partition_ids[start],
            "block": block,
            "grams": _compress_array(np.diff(grams[start:stop], prepend=np.uint64(0))),
            "counts": _compress_array(counts[start:stop]),
        }
        for start, stop in pairwise(
            [*np.flatnonzero(_is_run_start(partition_ids)), len(partition_ids)]
        )
    ]
    return pa.Table.from_pylist(rows, _GRAMS)


def _join_ngram_counts(
    sent: DataFrame, n_partitions: int, target_partitions: int
) -> DataFrame:
    """Return the global n-gram counts for each row with a non-null ``block``."""
    n_tasks = min(max(n_partitions, target_partitions), MAX_TASKS)
    if n_partitions >= target_partitions:
        grouped = sent.repartitionById(n_tasks, "part").groupBy("part", "n")
        return grouped.applyInArrow(_count_and_join, _COUNTS)
    n_relays = math.ceil(target_partitions / n_partitions)
    fan_out = min(n_relays, MAX_FAN_OUT)

    def group_by_relay(df: DataFrame) -> GroupedData:
        return df.repartition(n_tasks, "n", "part", "relay").groupBy(
            "n", "part", "relay"
        )

    def merge_and_repartition(rows: pa.Table) -> pa.Table:
        grams, counts, _ = _build_count_table(rows)
        n = rows["n"][0].as_py()
        relay_id = rows["relay"][0].as_py()
        return _partition_ngram_counts(
            n, relay_id, grams, counts, n_partitions * fan_out
        )

    def lookup_totals(rows: pa.Table, totals: pa.Table) -> pa.Table:
        return _lookup_counts(
            rows, _concat_counts(totals.sort_by("piece")), _build_count_table(rows)[2]
        )

    relay_groups = group_by_relay(
        sent.withColumn("relay", hash_bucket(n_relays, "block", "grams").cast("long"))
    )
    merged = relay_groups.applyInArrow(merge_and_repartition, from_arrow_schema(_GRAMS))
    totals = _join_ngram_counts(
        merged, n_partitions * fan_out, target_partitions
    ).selectExpr(
        "n",
        f"int(part DIV {fan_out}) AS part",
        "block AS relay",
        "part AS piece",
        "counts",
    )
    return relay_groups.cogroup(group_by_relay(totals)).applyInArrow(
        lookup_totals, _COUNTS
    )


def _count_and_join(sent: pa.Table) -> pa.Table:
    """Build one partition of a count table and look up each block's n-grams in it."""
    _, counts, row_indices = _build_count_table(sent)
    return _lookup_counts(sent, counts, row_indices)


def _build_count_table(
    sent: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct n-grams, their total counts, and each input row's indices into them."""
    grams = [np.cumsum(_decompress_array(blob.as_py())) for blob in sent["grams"]]
    distinct_grams, row_indices = np.unique(np.concatenate(grams), return_inverse=True)
    row_indices = np.split(
        row_indices, np.cumsum([len(row_grams) for row_grams in grams[:-1]], dtype=int)
    )
    totals = np.zeros(len(distinct_grams), np.uint64)
    for indices, counts in zip(row_indices, sent["counts"].to_pylist()):
        if counts is not None:
            totals[indices] += _decompress_array(counts)
    return distinct_grams, totals, row_indices


def _lookup_counts(
    sent: pa.Table, counts: np.ndarray, row_indices: list[np.ndarray]
) -> pa.Table:
    row_counts = pa.array([_compress_array(counts[indices]) for indices in row_indices])
    return (
        sent.select(["n", "part", "block"])
        .append_column("counts", row_counts)
        .drop_null()
    )


def _concat_counts(joined: pa.Table) -> np.ndarray:
    return np.concatenate(
        [np.empty(0, np.uint64), *map(_decompress_array, joined["counts"].to_pylist())]
    )


def _score_block(
    block: dict,
    joined: pa.Table,
    n_ref_words: int,
    leave_one_out: bool,
    order: int,
    backoff: float,
) -> pa.Table:
    lengths = np.array(block["lengths"])
    doc_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    joined = joined.sort_by("part")
    gram_orders = joined["n"].to_numpy()
    slice_ids = joined["slice"].to_numpy()

    def get_ngram_counts(n: int) -> np.ndarray:
        """Return the count of the n-gram ending at each word, or -1 where there is no n-gram."""
        counts_by_position = np.full(len(doc_indices), -1)
        for slice_id, (starts, grams) in enumerate(_iter_block_ngrams(block, n)):
            hash_order = np.argsort(grams, kind="stable")
            starts = starts[hash_order]
            is_run_start = _is_run_start(grams[hash_order])
            slice_rows = joined.filter((gram_orders == n) & (slice_ids == slice_id))
            counts = np.repeat(
                _concat_counts(slice_rows).view(np.int64), _run_lengths(is_run_start)
            )
            if leave_one_out:
                in_doc_counts = _run_lengths(
                    is_run_start | _is_run_start(doc_indices[starts])
                )
                counts -= np.repeat(in_doc_counts, in_doc_counts)
            counts_by_position[starts + n - 1] = counts
        return counts_by_position

    counts = get_ngram_counts(1)
    scores = np.maximum(counts, backoff, dtype=float)
    scores /= np.repeat(np.maximum(n_ref_words - leave_one_out * lengths, 1), lengths)
    matched_order = (counts > 0).astype(np.int8)
    for n in range(2, order + 1):
        context_counts = counts[:-1]
        counts = get_ngram_counts(n)
        np.multiply(scores, backoff, out=scores, where=counts == 0)
        np.divide(counts[1:], context_counts, out=scores[1:], where=counts[1:] > 0)
        matched_order[counts > 0] = n
    n_matched = [
        np.bincount(doc_indices[matched_order == n], None, len(lengths))
        for n in range(order + 1)
    ]
    return pa.table(
        {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "n_words": lengths,
            "log10_score": np.bincount(
                doc_indices, np.log10(scores, scores), len(lengths)
            ).astype(float),
            "n_matched": np.transpose(n_matched).tolist(),
        }
    )


def _iter_block_ngrams(block: dict, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram start positions and hashes per hash slice, excluding cross-document n-grams."""
    vocabulary = _decompress_array(block["vocabulary"])
    words = _decompress_array(block["words"], np.int32)
    grams = np.empty(len(words), np.uint64)
    slice_ids = np.empty(len(words), np.int8)
    for start in range(0, len(words), _STEP_WORDS):
        chunk = slice(start, start + _STEP_WORDS)
        grams[chunk] = hash_ngrams(vocabulary[words[start : chunk.stop + n]], n)[
            :_STEP_WORDS
        ]
        slice_ids[chunk] = _get_ngram_partition(grams[chunk], _SLICES)
    lengths = np.array(block["lengths"])
    for offset_from_end in range(1, n):
        slice_ids[
            (np.cumsum(lengths) - offset_from_end)[lengths >= offset_from_end]
        ] = -1
    for slice_id in range(_SLICES):
        starts = np.flatnonzero(slice_ids == slice_id)
        yield starts, grams[starts]


def _get_ngram_partition(grams: np.ndarray, n_partitions: int) -> np.ndarray:
    return (grams >> np.uint64(33)).view(np.int64) * n_partitions >> 31


def _count_words(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("n_words")).first()[0] or 0


def _is_run_start(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def _run_lengths(is_run_start: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(np.append(is_run_start, True)).astype(np.int32))


def _compress_array(numbers: np.ndarray) -> bytes:
    """Byte-shuffle an array (group its bytes by significance) and compress it with Zstandard."""
    return zstandard.compress(
        numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1
    )


def _decompress_array(data: bytes, kind: type = np.uint64) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(data), np.uint8)
    itemsize = np.dtype(kind).itemsize
    return (
        byte_planes.reshape(itemsize, len(byte_planes) // itemsize)
        .T.flatten()
        .view(kind)
    )
