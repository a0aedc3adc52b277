"""Encode documents as token ids using a ``tokenizers`` vocabulary file."""

import os
from array import array
from itertools import filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shelfwise.llm.words import TokenizedTexts
from shelfwise.shipping import register_pickle_by_value

DEFAULT_VOCABULARY = "word_bpe_49k.json"
MAX_CACHED_WORDS = 650_000

_WHITESPACE_TO_SPACES = bytes.maketrans(b"\t\n\v\f\r", b" " * 5)
_PROBE_TEXT = "It's  One\tTEST,\r\nof 12 Wörter. Unheardof e.g.,\v-\f!"
_BATCH_SIZE = 1_000

register_pickle_by_value(__name__)


class TokenEncoder:
    """A tokenizer that is serialized to the executors, so only the driver needs its file.

    Some tokenizers ignore case and whitespace, and split periods and commas from words. For these,
    a text's token ids are the concatenated ids of its words, so a worker encodes each distinct word
    once and caches the result. Tokenizers that fail a probe for this behavior encode whole texts.
    """

    def __init__(self, path: str | None, end_id: int):
        """Load the tokenizer from ``path``, or else the default vocabulary in ``TOKENIZER_DIR``."""
        vocab_path = Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self._tokenizer = Tokenizer.from_str(vocab_path.read_text(encoding="utf-8"))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._known: dict[bytes, bytes] = {}
        fits_uint16 = max(self._tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16
        self.id_type = np.dtype(np.uint16 if fits_uint16 else np.uint32)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = " ".join([_PROBE_TEXT, *(token.content for token in added_tokens)])
        per_word_ids = b"".join(self._encode_words(pa.array([probe]))[0].to_pylist())
        self._goes_by_words = [per_word_ids] == self._ids(self._tokenizer, [probe])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, appending the end id to each; return flat ids and their counts."""
        if self._goes_by_words:
            packed_ids, bounds = self._encode_words(texts)
        else:
            packed_ids = pa.array(
                self._ids(self._tokenizer, texts.to_pylist()), pa.large_binary()
            )
            bounds = np.arange(len(texts) + 1)
        _, offsets, data = packed_ids.buffers()
        starts = np.frombuffer(offsets, np.int64)[bounds] // self.id_type.itemsize
        ids = np.frombuffer(data or b"", self.id_type, starts[-1])
        return np.insert(ids, starts[1:], self._end_id), np.diff(starts) + 1

    def _encode_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the packed token ids of each word and the word offsets of the texts."""
        if len(self._known) > MAX_CACHED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            for _ in range(len(self._known) - MAX_CACHED_WORDS * 3 // 4):
                self._known.popitem()
        words = TokenizedTexts(_normalize_texts(texts), _WHITESPACE_TO_SPACES)
        distinct_words, indices = words.encoded()
        self._learn(set(filterfalse(self._known.__contains__, distinct_words)))
        ids = pa.array(list(map(self._known.get, distinct_words)), pa.large_binary())
        return ids.take(indices), words.bounds

    def _learn(self, words: set[bytes]) -> None:
        # Words of only a-z can skip normalization and pre-tokenization, which are half the work.
        normalized = {word for word in words if word.islower() and word[:-1].isalpha()}
        model_only = Tokenizer(self._tokenizer.model)
        for tokenizer, group in (
            (model_only, normalized),
            (self._tokenizer, words - normalized),
        ):
            texts = [word[:-1].decode() for word in group]
            self._known.update(zip(group, self._ids(tokenizer, texts)))

    def _ids(self, tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        batches = (
            texts[i : i + _BATCH_SIZE] for i in range(0, len(texts), _BATCH_SIZE)
        )
        return [
            array(self.id_type.char, encoding.ids).tobytes()
            for batch in batches
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase word-initial capitals and insert a space between a-z and a period or comma."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(bytearray().join(encoded), np.uint8)
    before = data[:-2]
    current = data[1:-1]
    after = data[2:]
    # Skip capitals before non-ASCII bytes: a combining accent may compose differently in lowercase.
    is_initial = (
        (before <= ord(" "))
        & (current >= ord("A"))
        & (current <= ord("Z"))
        & (after < 128)
    )
    current[np.flatnonzero(is_initial)] += ord("a") - ord("A")
    is_punct = (current == ord(".")) | (current == ord(","))
    punct_offsets = 1 + np.flatnonzero(
        is_punct & (before >= ord("a")) & (before <= ord("z"))
    )
    bounds = np.cumsum([0, *map(len, encoded)])
    lengths = np.diff(bounds + np.searchsorted(punct_offsets, bounds))
    return to_binary_array(np.insert(data, punct_offsets, ord(" ")), lengths)


def to_binary_array(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack consecutive slices of ``ids`` with the given lengths into an Arrow binary array."""
    offsets = np.append(0, np.cumsum(lengths) * ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
