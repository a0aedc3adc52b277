"""Detect benchmark contamination in documents with a prefix-filtered set containment join.

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency.
A document that contains the window must contain all of its shingles, so the prefix only needs the
rarest one. Only these prefix shingles are joined. Length and positional filters then leave one
candidate position per match, which is verified by an exact word comparison.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    flatten,
    greatest,
    lit,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    when,
)

from shelfwise.llm.documents import (
    KEY_TYPE,
    to_keyed_texts,
    broadcast_if_small,
    skew_join,
    text_or_empty,
    exclude_documents,
)
from shelfwise.llm.words import (
    AT_PUNCTUATION,
    NgramBloomFilter,
    TokenizedTexts,
    iter_chunks,
    count_ngrams,
    hash_ngrams,
    count_remaining_words,
)
from shelfwise.shipping import broadcast_with_code
from shelfwise.storage.scratch import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

_WINDOWS_SCHEMA = "item_id string, window string, window_words long, gram_words long, grams array<long>"
_POSTINGS_SCHEMA = (
    f"key {KEY_TYPE}, n_words long, gram long, position long, context string"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """For each row of ``docs``, find the words covered by a matching ``benchmark`` window.

    Words are runs of ASCII letters, ASCII digits and any non-ASCII characters, with A-Z lowercased.
    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    Returns ``doc_id``, ``n_words``, the sorted zero-based positions ``hit_words`` and the distinct
    ``item_ids``, sorted as strings.

    Null and empty texts have no words, so they never match on either side. Duplicate documents are
    preserved in the result. Items with the same id count as one; an item with a null id contributes
    to ``hit_words`` but is omitted from ``item_ids``. Other columns are ignored.
    """
    windows = materialize(_windows(benchmark, window_words))
    doc_lengths, matches = _find_window_matches(
        to_keyed_texts(docs), windows, window_words
    )
    window_items = windows.select("window", "item_id").distinct()
    covered_positions = sequence("start", col("start") + col("window_words") - 1)
    hits = (
        skew_join(matches, window_items, ["window"], "key")
        .groupBy("key")
        .agg(
            sort_array(array_distinct(flatten(collect_set(covered_positions)))).alias(
                "hit_words"
            ),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    array_cols = (
        coalesce(name, array()).alias(name) for name in ("hit_words", "item_ids")
    )
    return doc_lengths.join(broadcast_if_small(hits), "key", "left").select(
        "key.doc_id", "n_words", *array_cols
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents in which ``find_contamination`` finds a match, preserving all columns."""
    windows = materialize(_windows(benchmark, window_words))
    _, matches = _find_window_matches(to_keyed_texts(docs), windows, window_words)
    return exclude_documents(docs, matches)


def _find_window_matches(
    texts: DataFrame, windows: DataFrame, window_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``n_words`` and the ``start`` position of every ``window`` match."""
    prefixes = materialize(_select_prefix_shingles(texts, windows))
    context_words = window_words - 1
    postings = materialize(
        _build_postings(texts, NgramBloomFilter(prefixes), context_words)
    )
    start = col("position") - col("offset")
    size = col("window_words")
    context_start = greatest(col("position") - context_words, lit(0))
    candidate_text = array_join(
        F.slice(split("context", " "), start - context_start + 1, size), " "
    )
    in_bounds = (size <= col("n_words")) & start.between(0, col("n_words") - size)
    matches = (
        skew_join(postings.where(col("gram").isNotNull()), prefixes, ["gram"], "key")
        .where(when(in_bounds, candidate_text) == col("window"))
        .select("key", "window", "window_words", start.alias("start"))
    )
    return postings.where(col("gram").isNull()).select("key", "n_words"), matches


def _windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return every sliding window of each benchmark item, with its shingle hashes in order."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = TokenizedTexts(chunk["text"], AT_PUNCTUATION)
            word_hashes = words.hashes()
            remaining_words = count_remaining_words(words.counts)
            item_indices = np.repeat(np.arange(len(chunk)), words.counts)
            window_sizes = np.minimum(words.counts, window_words)[item_indices]
            for size in np.unique(window_sizes).tolist():
                starts = np.flatnonzero(
                    (window_sizes == size) & (remaining_words >= size)
                )
                gram_words = min(size, SHINGLE_WORDS)
                gram_positions = starts[:, None] + np.arange(size - gram_words + 1)
                grams = hash_ngrams(word_hashes, gram_words).view(np.int64)[
                    gram_positions
                ]
                yield pa.record_batch(
                    {
                        "item_id": chunk["item_id"].take(item_indices[starts]),
                        "window": pa.array(
                            words.phrases(starts, starts + size), pa.string()
                        ),
                        "window_words": np.full(len(starts), size),
                        "gram_words": np.full(len(starts), gram_words),
                        "grams": pa.array(list(grams)),
                    }
                )

    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty(benchmark).alias("text")
    )
    return items.mapInArrow(extract_windows, _WINDOWS_SCHEMA)


def _select_prefix_shingles(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Select each window's rarest shingle and its ``offset``, unless absent from the corpus."""
    shingles = windows.select("*", posexplode("grams").alias("offset", "gram")).drop(
        "grams"
    )
    shingle_counts = shingles.join(
        materialize(count_ngrams(texts, shingles)), "gram", "left"
    )
    frequency = coalesce("n_occurrences", lit(0)).alias("n_occurrences")
    return (
        shingle_counts.groupBy("window", "window_words", "gram_words")
        .agg(F.min(struct(frequency, "gram", "offset")).alias("rarest"))
        .where(col("rarest.n_occurrences") > 0)
        .select("window", "window_words", "gram_words", "rarest.gram", "rarest.offset")
    )


def _build_postings(
    texts: DataFrame, prefix_filter: NgramBloomFilter, context_words: int
) -> DataFrame:
    """Emit one row with a null ``gram`` per text, plus one posting per candidate prefix shingle.

    Each posting includes ``context_words`` words on either side, keeping full texts out of the join.
    """
    broadcast_filter = broadcast_with_code(texts.sparkSession, prefix_filter)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column_names = ["key", "n_words", "gram", "position", "context"]
        for chunk in iter_chunks(batches):
            words = TokenizedTexts(chunk["text"], AT_PUNCTUATION)
            null_columns = [
                pa.nulls(len(chunk), dtype)
                for dtype in (pa.int64(), pa.int64(), pa.string())
            ]
            yield pa.record_batch(
                [chunk["key"], words.counts, *null_columns], column_names
            )
            for starts, grams in broadcast_filter.value.sift(words):
                row_indices = np.searchsorted(words.bounds, starts, "right") - 1
                doc_starts = words.bounds[row_indices]
                doc_ends = words.bounds[row_indices + 1]
                context_bounds = np.maximum(
                    starts - context_words, doc_starts
                ), np.minimum(starts + context_words + 1, doc_ends)
                context = pa.array(words.phrases(*context_bounds), pa.string())
                columns = [
                    chunk["key"].take(row_indices),
                    doc_ends - doc_starts,
                    grams,
                    starts - doc_starts,
                    context,
                ]
                yield pa.record_batch(columns, column_names)

    return texts.select("key", "text").mapInArrow(emit_postings, _POSTINGS_SCHEMA)
