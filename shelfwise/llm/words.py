"""Vectorized word tokenization, n-gram hashing and corpus n-gram counts over Arrow text batches."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_set, count, explode, expr, shiftright

from shelfwise.shipping import broadcast_with_code, register_pickle_by_value

# Target size of the text chunks a task processes at once. Longer documents are not split.
CHUNK_BYTES = 2 << 20
MAX_SIEVE_BITS = 1 << 28

_SIEVE_BITS_PER_GRAM = 512
_SPACE = ord(" ")

register_pickle_by_value(__name__)


def _build_translation_table(separators: bytes) -> bytes:
    return (
        bytes(range(256))
        .lower()
        .translate(bytes.maketrans(separators, b" " * len(separators)))
    )


# Byte translation tables that lowercase A-Z and map word separators to spaces.
AT_BLANKS = _build_translation_table(b" \t\n\v\f\r")
AT_PUNCTUATION = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


def iter_chunks(
    batches: Iterator[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into chunks with about ``CHUNK_BYTES`` in the non-null ``column``."""
    for batch in batches:
        chunk_ids = np.cumsum(pc.binary_length(batch[column]).to_numpy()) // CHUNK_BYTES
        boundaries = np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-1))
        for start, stop in pairwise(boundaries):
            yield batch.slice(start, stop - start)


class TokenizedTexts:
    """The words of non-null texts, indexed consecutively and each stored with a trailing space."""

    def __init__(self, texts: pa.Array, translation_table: bytes):
        encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        data = np.frombuffer(
            b" ".join([*encoded, b""]).translate(translation_table), np.uint8
        )
        in_word = data != _SPACE
        is_word_end = np.roll(in_word, 1) & ~in_word
        compacted = data[in_word | is_word_end]
        text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])
        self._bytes = compacted.tobytes()
        self._starts = np.append(0, np.flatnonzero(compacted == _SPACE) + 1)
        # The index of each text's first word, followed by the total word count.
        self.bounds = np.searchsorted(np.flatnonzero(is_word_end), text_starts)
        self.counts = np.diff(self.bounds)

    def phrases(self, first: np.ndarray, stop: np.ndarray) -> Iterator[bytes]:
        """Return the space-joined words in each word index range ``[first, stop)``."""
        slices = map(
            slice, self._starts[first].tolist(), (self._starts[stop] - 1).tolist()
        )
        return map(self._bytes.__getitem__, slices)

    def encoded(self) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the words; return distinct words (with trailing space) and indices."""
        buffers = [None, pa.py_buffer(self._starts), pa.py_buffer(self._bytes)]
        words = pa.Array.from_buffers(pa.large_binary(), self.bounds[-1], buffers)
        dict_array = words.dictionary_encode()
        return (
            dict_array.dictionary.to_numpy(zero_copy_only=False),
            dict_array.indices.to_numpy(),
        )

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        distinct_words, indices = self.encoded()
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
            indices
        ]


def count_remaining_words(counts: np.ndarray) -> np.ndarray:
    """Given per-text word counts, count the words from each word (inclusive) to its text's end."""
    return np.repeat(np.cumsum(counts), counts) - np.arange(counts.sum())


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each word. Invalid where fewer than ``n`` words remain."""
    grams = word_hashes.copy()
    for offset in range(1, n):
        grams ^= grams >> np.uint64(32)
        grams *= np.uint64(0x9E3779B97F4A7C15)
        grams[:-offset] += word_hashes[offset:]
    return grams


class NgramBloomFilter:
    """A Bloom filter of target n-grams, used to discard most non-matching n-grams before a join.

    Its size is capped at ``MAX_SIEVE_BITS``, so it can always be broadcast. A very large number of
    n-grams only raises the false positive rate.
    """

    def __init__(self, target_ngrams: DataFrame):
        """Build the filter from ``gram`` hashes and ``gram_words`` lengths. Scans the input twice."""
        n_grams, self.lengths = target_ngrams.agg(
            count("*"), collect_set("gram_words")
        ).first()
        n_bits = min(MAX_SIEVE_BITS, _SIEVE_BITS_PER_GRAM << n_grams.bit_length())
        hash_halves = array("gram", shiftright("gram", 32))
        bit_hashes = target_ngrams.select(explode(hash_halves).alias("half"))
        slot_masks = (
            bit_hashes.groupBy(expr(f"shiftright(half & {n_bits - 1}, 6) AS slot"))
            .agg(expr("bit_or(shiftleft(1L, int(half & 63))) AS bits"))
            .toArrow()
        )
        self._slots = np.zeros(n_bits // 64, np.int64)
        self._slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()

    def sift(self, words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each target length, yield start indices and hashes of n-grams that pass the filter."""
        word_hashes = words.hashes()
        n_remaining = count_remaining_words(words.counts)
        for n in self.lengths:
            grams = hash_ngrams(word_hashes, n).view(np.int64)
            starts = np.flatnonzero(self._has(grams) & (n_remaining >= n))
            starts = starts[self._has(grams[starts] >> 32)]
            yield starts, grams[starts]

    def may_hold(self, grams: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the signed n-gram hashes that may be in the filter."""
        return self._has(grams) & self._has(grams >> 32)

    def _has(self, hashes: np.ndarray) -> np.ndarray:
        return (
            self._slots[(hashes >> 6) & (len(self._slots) - 1)] >> (hashes & 63)
        ) & 1 == 1


def count_ngrams(texts: DataFrame, target_ngrams: DataFrame) -> DataFrame:
    """Return ``n_occurrences`` across all texts for each target ``gram`` that occurs.

    The result may also include Bloom filter false positives.
    """
    bloom_filter = broadcast_with_code(
        texts.sparkSession, NgramBloomFilter(target_ngrams)
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            for _, grams in bloom_filter.value.sift(
                TokenizedTexts(chunk["text"], AT_PUNCTUATION)
            ):
                gram_counts = np.unique_counts(grams)
                yield pa.record_batch(
                    {"gram": gram_counts.values, "n": gram_counts.counts}
                )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "gram long, n long"
    )
    return partial_counts.groupBy("gram").agg(F.sum("n").alias("n_occurrences"))
