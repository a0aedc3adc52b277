"""Tests for a single ALS update against the normal equations solved in NumPy."""

import numpy as np
import pytest

from shelfwise.operators.factor_model import AlsSettings
from shelfwise.operators.least_squares import refit
from shelfwise.operators.matrix import USERS
from tests.comparing import create_df


def fit_user_vector(
    spark, cells: list[tuple], item_factors: np.ndarray, settings: AlsSettings
) -> list[float]:
    item_rows = [
        (str(item_id), vector.tolist()) for item_id, vector in enumerate(item_factors)
    ]
    items_df = create_df(spark, item_rows, "item_id string, vector array<float>")
    cells_df = create_df(
        spark, cells, "user_id string, item_id string, n long, total double"
    )
    [user] = refit(cells_df, items_df, USERS, settings).collect()
    return user.vector


@pytest.mark.parametrize("size", [1, 10])
def test_cell_is_weighted_by_rating_count(spark, size):
    item_factors = (
        np.random.default_rng(size).random((3, size), np.float32).astype(float)
    )
    cells = [("u", "0", 2, 4.0 + 9.0), ("u", "2", 1, 3.0), ("u", "unknown", 1, 8.0)]
    rated_factors = item_factors[[0, 0, 2]]
    ratings = [4.0, 9.0, 3.0]
    expected = np.linalg.solve(
        rated_factors.T @ rated_factors + 0.1 * 3 * np.eye(size),
        rated_factors.T @ ratings,
    )
    actual = fit_user_vector(
        spark, cells, item_factors, AlsSettings(n_factors=size, penalty=0.1)
    )
    assert actual == pytest.approx(expected, rel=1e-5)


def test_implicit_update_includes_unobserved_cells(spark):
    item_factors = np.random.default_rng(0).random((4, 3), np.float32).astype(float)
    preferences = np.array([1, 0, 1, 0])
    weighted_factors = item_factors.T * (1 + 40 * preferences)
    expected = np.linalg.solve(
        weighted_factors @ item_factors + 0.1 * 2 * np.eye(3),
        weighted_factors @ preferences,
    )
    settings = AlsSettings(n_factors=3, penalty=0.1, implicit=True, confidence=40.0)
    actual = fit_user_vector(
        spark, [("u", "0", 1, 1.0), ("u", "2", 1, 1.0)], item_factors, settings
    )
    assert actual == pytest.approx(expected, rel=1e-5)
