"""Tests for exact shard sizes and the probability distribution of the shuffle."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from shelfwise.llm import sharding
from shelfwise.llm.queries import shard_placements
from shelfwise.llm.sharding import (
    draw_hypergeometric,
    sample_transfer_counts,
    shuffle_into_shards,
)
from tests.comparing import (
    assert_rows_equal,
    get_executed_plan,
    to_sorted_rows,
    to_pandas,
)
from tests.llm.corpora import documents, make_edge_case_rows, read_table_rows


def expected_shard_positions(n_rows: int, n_shards: int) -> list[tuple]:
    return [(row % n_shards, row // n_shards) for row in range(n_rows)]


@pytest.mark.parametrize("n_shards", [1, 4, 70])
def test_each_row_gets_unique_shard_slot(spark, monkeypatch, n_shards):
    monkeypatch.setattr(sharding, "ROWS_PER_RECEIVER", 6)
    rows = make_edge_case_rows() + [(7, "the same row")] * 50
    docs = documents(spark, rows).withColumnsRenamed({"key": "shard", "run": "slot"})
    sharded = shuffle_into_shards(docs, n_shards).toArrow()
    assert_rows_equal(
        sharded.select(["doc_id", "text", "place"]), [(*row, "extra") for row in rows]
    )
    assert_rows_equal(
        sharded.select(["shard", "slot"]), expected_shard_positions(len(rows), n_shards)
    )


def test_report_matches_sharded_texts_and_is_deterministic(spark, sample_dir):
    placements = shard_placements(spark, sample_dir)
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    texts = [(i, text.encode()) for i, text in rows]
    expected = [
        (i, len(text) + 16, zlib.crc32(text), "rows", None) for i, text in texts
    ]
    assert_rows_equal(placements.drop("shard", "slot"), expected)
    assert_rows_equal(
        placements["shard", "slot"], expected_shard_positions(len(texts), 40)
    )
    assert to_sorted_rows(placements) == to_sorted_rows(
        shard_placements(spark, sample_dir)
    )
    assert (
        get_executed_plan(placements).partition("Initial Plan")[0].count(" Exchange")
        == 1
    )


def test_placement_is_uncorrelated_with_input_order_and_across_seeds(spark):
    ids_df = spark.range(0, 20_000, 1, 5)
    first, second = (
        to_pandas(shuffle_into_shards(ids_df, 4, seed)).sort_values("id")
        for seed in (1, 2)
    )
    assert abs(np.corrcoef(first.id, first.slot)[0, 1]) < 0.03
    assert np.mean(np.diff(first.shard) == 0) == pytest.approx(0.25, abs=0.02)
    assert np.mean(first.shard.values == second.shard.values) == pytest.approx(
        0.25, abs=0.02
    )


def test_transfer_matrix_has_exact_margins_and_hypergeometric_distribution():
    sizes = np.array([2, 0, 1, 3])
    capacities = np.array([3, 2, 1])
    matrix_counts = Counter()
    for seed in range(3000):
        matrix = np.array(
            [
                sample_transfer_counts(i, np.cumsum([0, *sizes]), capacities, seed)
                for i in range(4)
            ]
        )
        assert (matrix.sum(axis=1) == sizes).all() and (
            matrix.sum(axis=0) == capacities
        ).all()
        matrix_counts[tuple(matrix.ravel())] += 1
    margin_factor = math.prod(
        map(math.factorial, [*sizes, *capacities])
    ) / math.factorial(6)
    for cells, n in matrix_counts.items():
        assert n / 3000 == pytest.approx(
            margin_factor / math.prod(map(math.factorial, cells)), abs=0.025
        )


def test_hypergeometric_sampling_handles_billions_of_rows():
    rng = np.random.default_rng(1)
    population = np.array([10**10, 3 * 10**10])
    draws = np.array(
        [draw_hypergeometric(rng, population, 2 * 10**10) for _ in range(2000)]
    )
    assert (draws.sum(axis=1) == 2 * 10**10).all()
    assert draws[:, 0].var() == pytest.approx(2e10 * 0.25 * 0.75 * 0.5, rel=0.1)


def test_empty_input(spark):
    assert shuffle_into_shards(documents(spark, []), 3).isEmpty()
