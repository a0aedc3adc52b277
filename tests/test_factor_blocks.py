"""Blocked ALS produces the same model as join-based ALS while shuffling far less data."""

import numpy as np
import pytest

from shelfwise.operators import als, factor_blocks
from shelfwise.operators.factor_model import AlsSettings
from shelfwise.operators.least_squares import refit, initialize_vectors
from shelfwise.operators.matrix import ITEMS, USERS, split, aggregate_to_cells
from shelfwise.storage.scratch import materialize
from tests.comparing import logged_events, to_sorted_rows

N_RATINGS = 6_000


@pytest.fixture(scope="module")
def ratings(spark):
    """Synthetic skewed ratings: one book has a third of the rows, and one user has a fifth."""
    return spark.range(N_RATINGS).selectExpr(
        "if(id % 5 = 0, 'collector', string(pmod(hash(id), 3000))) AS user_id",
        "if(id % 3 = 0, 'bestseller', concat('é', pmod(hash(id, 1), 2000))) AS item_id",
        "double(id % 7 + 1) AS rating",
    )


def count_shuffled_rows(events: list[dict]) -> int:
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in task_metrics
    )


@pytest.mark.parametrize(
    ("cells_per_block", "implicit"), [(10_000, False), (400, True)]
)
def test_blocked_als_matches_join_based_als(
    ratings, monkeypatch, cells_per_block, implicit
):
    monkeypatch.setattr(factor_blocks, "CELLS_PER_BLOCK", cells_per_block)
    settings = AlsSettings(iterations=1, penalty=0.1, implicit=implicit)
    cells = aggregate_to_cells(
        ratings.dropDuplicates(["user_id", "item_id"]) if implicit else ratings
    )
    items = materialize(
        refit(cells, initialize_vectors(cells, USERS, settings), ITEMS, settings)
    )
    model = als.fit(ratings, settings)
    users = refit(cells, items, USERS, settings)
    for actual, expected in [(model.items, items), (model.users, users)]:
        (ids, vectors), (expected_ids, expected_vectors) = zip(
            *to_sorted_rows(actual)
        ), zip(*to_sorted_rows(expected))
        assert ids == expected_ids
        np.testing.assert_allclose(vectors, expected_vectors, rtol=1e-4, atol=1e-5)


def test_fit_does_not_shuffle_cells_every_iteration(spark, ratings, tmp_path):
    with logged_events(spark, tmp_path) as events:
        als.fit(ratings, AlsSettings(iterations=6))
    assert 0 < count_shuffled_rows(events) < 6 * N_RATINGS


def test_learning_curve_does_not_replicate_cells_per_iteration(
    spark, ratings, tmp_path
):
    cells = materialize(split(aggregate_to_cells(ratings)))
    with logged_events(spark, tmp_path) as events:
        assert (
            len(als.compute_learning_curve(cells, AlsSettings(iterations=4)).collect())
            == 4
        )
    assert 0 < count_shuffled_rows(events) < 6 * N_RATINGS


def test_hot_keys_do_not_change_learning_curve(ratings, monkeypatch):
    cells = materialize(split(aggregate_to_cells(ratings)))
    settings = AlsSettings(iterations=2, penalty=0.1)
    expected = to_sorted_rows(als.compute_learning_curve(cells, settings))
    monkeypatch.setattr(factor_blocks, "CELLS_PER_BLOCK", 300)
    np.testing.assert_allclose(
        to_sorted_rows(als.compute_learning_curve(cells, settings)), expected, rtol=1e-5
    )


def test_reading_vectors_without_ids_avoids_shuffle(spark, ratings, tmp_path):
    cells = aggregate_to_cells(ratings).selectExpr(
        "*", "n AS weight", "total AS target"
    )
    with factor_blocks.in_blocks(materialize(cells), 3) as (user_blocks, _):
        factors = materialize(user_blocks.seeded(1))
        with logged_events(spark, tmp_path) as events:
            actual = to_sorted_rows(user_blocks.unnamed_vectors(factors))
        assert sorted(actual) == sorted(
            to_sorted_rows(user_blocks.vectors(factors).select("vector"))
        )
    assert count_shuffled_rows(events) == 0
