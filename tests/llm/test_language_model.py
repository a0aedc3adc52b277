"""Test partitioned n-gram scoring against a recursive Stupid Backoff reference implementation."""

import math
import random
import re
from collections import Counter

import pytest

from shelfwise.llm import language_model, words
from shelfwise.llm.language_model import score_documents
from tests.comparing import assert_rows_equal, get_executed_plan, to_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


def tokenize(text: str | None) -> tuple:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def count_ngrams(text: str | None, order: int) -> Counter:
    tokens = tokenize(text)
    counts = Counter(
        tokens[i : i + n]
        for n in range(1, order + 1)
        for i in range(len(tokens) - n + 1)
    )
    counts[()] = len(tokens)
    return counts


def brute_force(
    rows: list[tuple], reference: list[tuple] | None, order: int
) -> list[tuple]:
    counts = Counter()
    for _, text in rows if reference is None else reference:
        counts.update(count_ngrams(text, order))

    def score_ngram(ngram: tuple, held_out: Counter) -> tuple[float, int]:
        if not ngram:
            return 1 / max(1, counts[()] - held_out[()]), 0
        if ngram_count := counts[ngram] - held_out[ngram]:
            return ngram_count / (counts[ngram[:-1]] - held_out[ngram[:-1]]), len(ngram)
        backoff_score, matched_order = score_ngram(ngram[1:], held_out)
        return 0.4 * backoff_score, matched_order

    results = []
    for doc_id, text in rows:
        tokens, held_out = tokenize(text), count_ngrams(
            text if reference is None else "", order
        )
        scores = [
            score_ngram(tokens[max(0, i + 1 - order) : i + 1], held_out)
            for i in range(len(tokens))
        ]
        log10_score = math.fsum(math.log10(value) for value, _ in scores)
        matches_by_order = [
            sum(n == length for _, n in scores) for length in range(order + 1)
        ]
        perplexity = 10 ** (-log10_score / len(tokens)) if tokens else None
        results.append((doc_id, len(tokens), log10_score, matches_by_order, perplexity))
    return results


def test_score_matches_hand_computed_example(spark):
    reference = documents(spark, [(1, "a b c"), (2, "A b, d! b c")])
    scored = score_documents(documents(spark, [(3, "a b c d b x")]), reference).first()
    word_scores = [2 / 8, 2 / 2, 1 / 2, 0.4**2 * 1 / 8, 0.4 * 1 / 1, 0.4**3 / 8]
    assert scored.log10_score == pytest.approx(math.log10(math.prod(word_scores)))
    assert scored.n_matched == [1, 2, 2, 1]


@pytest.mark.parametrize(("order", "fan_out"), [(1, 2), (3, 100), (5, 100)])
def test_leave_one_out_scores_match_brute_force(spark, monkeypatch, order, fan_out):
    monkeypatch.setattr(language_model, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(language_model, "_STEP_WORDS", 700)
    monkeypatch.setattr(words, "CHUNK_BYTES", 3000)
    monkeypatch.setattr(language_model, "BLOCK_WORDS", 2500)
    monkeypatch.setattr(language_model, "PARTITION_GRAMS", 1500)
    rows = make_edge_case_rows() + [
        (i, generate_text(i, 3 * i, vocabulary=12)) for i in range(100)
    ]
    scores = score_documents(documents(spark, rows), order=order)
    assert_rows_equal(scores, brute_force(rows, None, order))


@pytest.mark.parametrize(("n_reference", "fan_out"), [(0, 100), (30, 100), (30, 3)])
def test_scores_with_reference_corpus_match_brute_force(
    spark, monkeypatch, n_reference, fan_out
):
    monkeypatch.setattr(language_model, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(language_model, "PARTITION_GRAMS", 3000)
    reference = [(i, generate_text(900 + i, 200)) for i in range(n_reference)]
    scores = score_documents(
        documents(spark, make_edge_case_rows()), documents(spark, reference)
    )
    assert_rows_equal(scores, brute_force(make_edge_case_rows(), reference, 3))


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark):
    rng = random.Random(1)
    texts = [
        " ".join(generate_text(rng.randrange(40), 6) for _ in range(20))
        for _ in range(50)
    ]
    shuffled_text = " ".join(rng.sample(texts[0].split(), 120))
    scores = score_documents(documents(spark, list(enumerate([*texts, shuffled_text]))))
    perplexity = dict(to_sorted_rows(scores["doc_id", "perplexity"]))
    assert perplexity.pop(50) > 10 * max(perplexity.values())


def test_ngrams_counts_and_blocks_are_each_shuffled_once(spark):
    plan = get_executed_plan(score_documents(documents(spark, make_edge_case_rows())))
    assert plan.partition("Initial Plan")[0].count(" Exchange") == 3


def test_null_text_and_empty_corpus(spark):
    assert_rows_equal(
        score_documents(documents(spark, [(1, None)])), [(1, 0, 0.0, [0] * 4, None)]
    )
    assert score_documents(documents(spark, [])).isEmpty()
