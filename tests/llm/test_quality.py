"""Tests for line filters, document statistics and quality verdicts."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import length

from shelfwise.llm.quality import QualityRules, evaluate_quality, filter_by_quality
from shelfwise.llm.queries import quality_verdicts
from tests.comparing import assert_rows_equal, get_executed_plan, to_sorted_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

# Synthetic boilerplate and deliberately corrupted text, mapped to the rule each line violates.
BAD_LINES = {
    "Home | News | About us | Contact": "navigation",
    "Start > Books > Crime": "navigation",
    "cheap books best price order now": "punctuation",
    "Buy### now$$$ while%%% it*** lasts.": "punctuation",
    "WOW!! LOOK!! AT!! THIS!!": "punctuation",
    "This site uses cookies.": "boilerplate",
    "The first line is a header.": "boilerplate",
}
GOOD_LINES = [
    "The first line is a header.",
    "",
    "It costs $5 & is worth it.",
    "Yes.",
    "Yes.",
]


def compute_expected_stats(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    counts = len(words), sum(map(len, words)), n_symbols, len(lines) - len(set(lines))
    return *counts, len(repeated_positions), base_failed


def test_statistics_match_brute_force(spark, sample_dir):
    rows = (
        read_table_rows(sample_dir, "documents", "doc_id", "text")
        + make_edge_case_rows()
    )
    rows += [(1000, "a a a a"), (1001, "a b c x a b c"), (1002, "a\n \n \na\na\r")]
    verdicts = evaluate_quality(documents(spark, rows))
    expected = [(doc_id, *compute_expected_stats(text)) for doc_id, text in rows]
    assert_rows_equal(verdicts.select(verdicts.columns[:7]), expected)


def test_bad_lines_are_removed_by_expected_rule(spark):
    clean_text = "\n".join([*GOOD_LINES, generate_text(1, 100) + " trailing"])
    rows = [(i, f"{clean_text}\n{line}") for i, line in enumerate(BAD_LINES)]
    verdicts = evaluate_quality(documents(spark, rows)).orderBy("doc_id").collect()
    for verdict, rule in zip(verdicts, BAD_LINES.values(), strict=True):
        assert (verdict.kept, verdict.clean_text, verdict[f"n_{rule}_lines"]) == (
            True,
            clean_text,
            1,
        )


def test_rejects_document_exceeding_max_lost_share(spark):
    body = generate_text(1, 60)
    menu = " | ".join(generate_text(2, 60).split())
    docs = documents(spark, [(1, f"{menu}\n{body}")])
    verdict = evaluate_quality(docs).first()
    assert (verdict.base_failed, verdict.kept) == (False, False)
    assert verdict.lost_share == pytest.approx(len(menu) / (len(menu) + 1 + len(body)))
    assert evaluate_quality(docs, QualityRules(max_lost_share=0.9)).first().kept


def test_filter_preserves_schema_and_returns_cleaned_text(spark):
    body = generate_text(1, 90)
    rows = [
        (1, f"Home | Help\n{body}"),
        (None, body),
        (None, body),
        (3, "Too short."),
        (4, None),
    ]
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    filtered = filter_by_quality(docs)
    assert filtered.dtypes == docs.dtypes
    expected = [(doc_id, body, len(body), "extra") for doc_id in (1, None, None)]
    assert_rows_equal(filtered.select("doc_id", "text", "n_chars", "kept"), expected)


def test_verdicts_agree_with_labels(spark, larger_dir):
    labels = dict(read_table_rows(larger_dir, "labels", "doc_id", "quality"))
    verdicts = quality_verdicts(spark, larger_dir).where("NOT base_failed")
    confusion_matrix = Counter(
        (labels.get(i), kept) for i, kept in to_sorted_rows(verdicts["doc_id", "kept"])
    )
    assert confusion_matrix[1, True] > 300 and confusion_matrix[1, False] == 0
    assert confusion_matrix[0, False] > 20 and confusion_matrix[0, True] <= 1


def test_plan_has_no_python_udfs_or_shuffles(spark, sample_dir):
    plan = get_executed_plan(
        filter_by_quality(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()
