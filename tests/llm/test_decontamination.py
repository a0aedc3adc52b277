"""Test the prefix-filtered join against brute-force matching of every n-gram at every position."""

import re

import pytest

from shelfwise.llm import documents as document_tools
from shelfwise.llm import words
from shelfwise.llm.decontamination import drop_contaminated, find_contamination
from tests.comparing import assert_rows_equal, create_df
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize(text: str | None) -> tuple:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force(rows: list[tuple], items: list[tuple], width: int = 10) -> list[tuple]:
    ngram_index = {}
    for item_id, text in items:
        item_tokens = tokenize(text)
        for start in range(max(1, len(item_tokens) - width + 1) if item_tokens else 0):
            ngram_index.setdefault(item_tokens[start : start + width], set()).add(
                item_id
            )
    results = []
    for doc_id, text in rows:
        doc_tokens = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(doc_tokens) - size + 1):
                if item_ids := ngram_index.get(doc_tokens[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        results.append(
            (
                doc_id,
                len(doc_tokens),
                sorted(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return results


def test_generated_and_edge_case_rows_match_brute_force(spark, sample_dir):
    item_words = generate_text(50, 25).split()
    items = read_table_rows(sample_dir, "benchmark", "item_id", "text") + [
        (100, " ".join(item_words)),
        (100, "zwei wÖrter"),
        (1000, " ".join(item_words[:10])),
        (101, "ONE!"),
        (102, None),
        (103, "..."),
        (None, generate_text(906, 15)),
    ]
    rows = (
        read_table_rows(sample_dir, "documents", "doc_id", "text")
        + make_edge_case_rows()
    )
    rows += [
        (1001, " ".join(item_words[:9])),
        (1002, " ".join(item_words[:10]).upper()),
        (
            1003,
            "before " + ";\n".join(item_words[5:]) + " " + " ".join(item_words[:11]),
        ),
        (1004, " ".join([*item_words[:8], "changed", *item_words[9:17]])),
        (1005, " ".join(reversed(item_words))),
    ]
    expected = brute_force(rows, items)
    assert {row[0] for row in expected if row[2]} >= {903, 904, 906, 1002, 1003}
    actual = find_contamination(
        documents(spark, rows), create_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize("width", [2, 6])
def test_saturated_prefilter_and_shuffle_joins_match_brute_force(
    spark, monkeypatch, width
):
    monkeypatch.setattr(words, "MAX_SIEVE_BITS", 64)
    monkeypatch.setattr(words, "CHUNK_BYTES", 2000)
    monkeypatch.setattr(document_tools, "MAX_BROADCAST_BYTES", 0)
    rows = [(i, generate_text(i, 3 * i, vocabulary=4)) for i in range(1, 40)]
    items = [(i, generate_text(100 + i, 4 + i, vocabulary=4)) for i in range(12)]
    actual = find_contamination(
        documents(spark, rows), create_df(spark, items, BENCHMARK_SCHEMA), width
    )
    assert_rows_equal(actual, brute_force(rows, items, width))


def test_drops_only_contaminated_rows_of_a_duplicate_id(spark):
    docs = documents(spark, make_edge_case_rows())
    clean_docs = drop_contaminated(
        docs, create_df(spark, [(1, generate_text(906, 20))], BENCHMARK_SCHEMA)
    )
    assert clean_docs.columns == docs.columns
    assert_rows_equal(
        clean_docs["doc_id", "text"],
        [row for row in make_edge_case_rows() if row[1] != generate_text(906, 80)],
    )


def test_empty_tables(spark):
    actual = find_contamination(
        documents(spark, [(1, "a b")]), create_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert_rows_equal(actual, [(1, 2, [], [])])
    assert find_contamination(
        documents(spark, []), create_df(spark, [(1, "a")], BENCHMARK_SCHEMA)
    ).isEmpty()
