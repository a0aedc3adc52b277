"""Test that sequence packing emits each token exactly once and follows a single global schedule."""

import os
import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfwise.llm import documents as document_tools
from shelfwise.llm.packing import (
    DeficitRoundRobin,
    TokenQueue,
    assemble_sequences,
    pack_documents,
)
from shelfwise.llm.queries import packed_pieces
from shelfwise.llm.tokenizing import DEFAULT_VOCABULARY, TokenEncoder
from tests.comparing import settings, to_pandas
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)


def vocabulary(name: str = DEFAULT_VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(
    texts: list[str | None], vocabulary_name: str = DEFAULT_VOCABULARY
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary(vocabulary_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def assert_full_windows(pieces, window_tokens: int) -> None:
    ordered = pieces.sort_values(["sequence_id", "offset"])
    end_offsets = ordered.sequence_id * window_tokens + ordered.offset + ordered.length
    assert (end_offsets == ordered.length.cumsum()).all()
    assert (
        ordered.length.min() > 0
        and (ordered.offset + ordered.length).max() <= window_tokens
    )


def simulate_round_robin(queues: list[TokenQueue], window_tokens: int) -> list[int]:
    """Run deficit round-robin sequentially and return the queue index of each output token."""
    remaining = [queue.n_tokens for queue in queues]
    deficits = [0] * len(queues)
    assignments = []
    while any(remaining):
        capacity = window_tokens
        for i, queue in enumerate(queues):
            deficits[i] += Fraction(
                capacity * queue.weight, sum(q.weight for q in queues[i:])
            )
            allocated = min(int(deficits[i]), remaining[i])
            deficits[i] %= 1
            remaining[i], capacity = remaining[i] - allocated, capacity - allocated
            assignments += [i] * allocated
        assert capacity == 0 or not any(remaining)
    return assignments


def test_document_split_at_any_offset_matches_sequential_schedule():
    rng = random.Random(1)
    for _ in range(300):
        sizes = [rng.randint(1, 120) for _ in range(rng.randint(1, 6))]
        queues = [
            TokenQueue(str(i), size, rng.randint(1, 40)) for i, size in enumerate(sizes)
        ]
        schedule = DeficitRoundRobin(queues, window_tokens := rng.randint(1, 20))
        assignments = np.array(simulate_round_robin(schedule.queues, window_tokens))
        queue_index = rng.randrange(len(queues))
        start, stop = sorted(
            rng.sample(range(schedule.queues[queue_index].n_tokens + 1), 2)
        )
        pieces = schedule.cut(queue_index, start, stop - start)
        positions = [
            seq_id * window_tokens + offset + i
            for _, length, seq_id, offset in pieces
            for i in range(length)
        ]
        assert (
            positions == np.flatnonzero(assignments == queue_index)[start:stop].tolist()
        )


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(1)
    fragments = [
        *" \n\t.,!'sJΣé1\u030c\u00a0\x1c",
        "'ll",
        "The",
        "word",
        "<|endoftext|>",
        "<|End",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)]
    token_ids, lengths = TokenEncoder(None, end_id=2).encode(pa.array(texts))
    assert [
        part.tolist() for part in np.split(token_ids, np.cumsum(lengths)[:-1])
    ] == encode_texts(texts)


def test_report_covers_each_token_exactly_once(spark, sample_dir):
    doc_ids, texts = zip(*read_table_rows(sample_dir, "documents", "doc_id", "text"))
    tokens_by_doc = dict(zip(doc_ids, encode_texts(texts)))
    pieces = to_pandas(packed_pieces(spark, sample_dir))
    assert_full_windows(pieces, 4096)
    covered = Counter()
    for piece in pieces.sort_values("start").itertuples():
        expected = np.array(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4"
        )
        assert (piece.start, piece.doc_tokens) == (
            covered[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(expected)
        covered[piece.doc_id] += piece.length
    assert covered == {doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()}


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "byte_bpe_50k.json"])
def test_edge_case_rows_can_be_reassembled(spark, name):
    rows = [
        (*row, [None, "", "a", f"small{i}"][i % 4])
        for i, row in enumerate(make_edge_case_rows())
    ]
    docs = documents(spark, rows, ", source string")
    pieces = to_pandas(
        pack_documents(docs, window_tokens=500, tokenizer_path=vocabulary(name))
    )
    assert_full_windows(pieces, 500)
    reassembled = defaultdict(list)
    for piece in pieces.sort_values(["sequence_id", "offset"]).itertuples():
        if piece.start == 0:
            reassembled[piece.source].append([])
        reassembled[piece.source][-1] += np.frombuffer(piece.ids, "<u4").tolist()
    assert sorted(sum(reassembled.values(), [])) == sorted(
        encode_texts([row[1] for row in rows], name)
    )


def test_every_window_keeps_the_target_mix_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(document_tools, "MAX_BROADCAST_BYTES", 0)
    sources = ["web"] * 200 + ["books"] * 60 + [f"blog{i}" for i in range(100)]
    rows = [(i, generate_text(i, 30), source) for i, source in enumerate(sources)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        docs = documents(spark, rows, ", source string")
        pieces = to_pandas(
            pack_documents(docs, {"books": 0.555, "web": 0.3}, window_tokens=100)
        )
    assert_full_windows(pieces, 100)
    mix = pieces.pivot_table(
        "length", "sequence_id", pieces.source.str[:3], "sum", fill_value=0
    )
    last_books_window = mix.index[mix.boo > 0].max()
    cumulative_error = (
        mix[["boo", "web", "blo"]][:last_books_window] - [55.5, 30, 14.5]
    ).cumsum()
    assert last_books_window > 50 and cumulative_error.abs().max(axis=None) < 2
    assert mix.web[last_books_window + 1] == pytest.approx(100 * 0.3 / 0.445, abs=1)


@pytest.mark.parametrize(
    ("sizes", "max_broadcast_bytes"),
    [
        ([150] + [3] * 100, 1 << 20),
        ([2] * 70, 1 << 20),
        ([90, 40] + [1, 1, 1, 2, 9] * 40, 0),
    ],
    ids=["hot_and_small", "all_small", "uneven_and_shuffled"],
)
def test_every_small_source_keeps_its_share(
    spark, monkeypatch, sizes, max_broadcast_bytes
):
    monkeypatch.setattr(document_tools, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    sources = [
        f"site{i}" for i, n_documents in enumerate(sizes) for _ in range(n_documents)
    ]
    rows = [(i, generate_text(i, 30), source) for i, source in enumerate(sources)]
    pieces = to_pandas(
        pack_documents(documents(spark, rows, ", source string"), window_tokens=300)
    )
    assert_full_windows(pieces, 300)
    actual_tokens = pieces.pivot_table(
        "length", "sequence_id", "source", "sum", fill_value=0
    ).cumsum()
    expected_tokens = np.outer(
        actual_tokens.sum(axis=1), actual_tokens.iloc[-1] / pieces.length.sum()
    )
    max_error = float((actual_tokens - expected_tokens).abs().max(axis=None))
    assert max_error < 2
    reassembled = defaultdict(list)
    for piece in pieces.sort_values(["sequence_id", "offset"]).itertuples():
        assert piece.start == len(reassembled[piece.doc_id])
        reassembled[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert reassembled == dict(enumerate(encode_texts([text for _, text, _ in rows])))


@pytest.mark.parametrize(("n_words", "last_size"), [(10, 8), (11, 4)])
def test_sequences_are_padded_unless_length_is_a_power_of_two(
    spark, n_words, last_size
):
    pieces = pack_documents(documents(spark, [(1, "a " * n_words)]), window_tokens=8)
    first, last = (
        assemble_sequences(pieces, 8, pad_id=7).orderBy("sequence_id").collect()
    )
    expected = [*encode_texts(["a " * n_words])[0], *[7] * 8][: 8 + last_size]
    assert np.frombuffer(first.ids + last.ids, "<u4").tolist() == expected


def test_empty_corpus_and_invalid_shares(spark):
    assert pack_documents(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        pack_documents(documents(spark, []), {"a": 0.7, "b": 0.7})
