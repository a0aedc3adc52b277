"""NumPy helpers for verifying matrix factorizations and the top-N lists derived from them."""

import numpy as np
import pandas as pd
import pytest

from tests.comparing import run_sql


def query_to_pandas(data_dir: str, subquery: str) -> pd.DataFrame:
    return run_sql(data_dir, f"SELECT * FROM {subquery}").to_pandas()


def extract_vectors(df: pd.DataFrame, id_col: str, vector_col: str) -> dict:
    """Map each id to its vector, asserting that rows with the same id have the same vector."""
    vectors = {
        id_: np.array(vector, float) for id_, vector in zip(df[id_col], df[vector_col])
    }
    assert all(
        (vectors[id_] == vector).all()
        for id_, vector in zip(df[id_col], df[vector_col])
    )
    return vectors


def split_factors(factors: pd.DataFrame) -> tuple[dict, dict]:
    """Split a factor table keyed by axis and id into user vectors and book vectors."""
    users, books = (factors[factors["axis"] == axis] for axis in ("user", "item"))
    return extract_vectors(users, "id", "vector"), extract_vectors(
        books, "id", "vector"
    )


def stack_vectors(vectors: dict, ids) -> np.ndarray:
    return np.array([vectors[id_] for id_ in ids])


def rmse(ratings: pd.DataFrame, user_vectors: dict, book_vectors: dict) -> float:
    predicted = (
        stack_vectors(user_vectors, ratings.user_id)
        * stack_vectors(book_vectors, ratings.item_id)
    ).sum(axis=1)
    return float(np.sqrt(np.mean((ratings.rating - predicted) ** 2)))


def solve_ridge(
    fixed_factors: np.ndarray, ratings, reg_param: float = 0.01
) -> np.ndarray:
    """Solve the ridge regression for one id, scaling regularization by the number of ratings."""
    regularizer = reg_param * len(fixed_factors) * np.eye(fixed_factors.shape[1])
    return np.linalg.solve(
        fixed_factors.T @ fixed_factors + regularizer,
        fixed_factors.T @ np.asarray(ratings),
    )


def assert_top_n_lists(
    df,
    source_col: str,
    target_col: str,
    source_vectors: dict,
    target_vectors: dict,
    n,
    excluded=(),
):
    """Assert that each source has exactly its top ``n`` targets in order, ignoring ``excluded`` pairs."""
    assert set(df[source_col]) == set(source_vectors)
    for source_id, ranked in df.sort_values("rank").groupby(source_col):
        scores = {
            key: source_vectors[source_id] @ v
            for key, v in target_vectors.items()
            if (source_id, key) not in excluded
        }
        top_scores = sorted(scores.values(), reverse=True)[:n]
        assert list(ranked["rank"]) == list(range(1, len(top_scores) + 1))
        assert ranked[target_col].is_unique
        assert list(ranked.score) == pytest.approx(top_scores, abs=1e-5)
        assert [scores[key] for key in ranked[target_col]] == pytest.approx(
            top_scores, abs=1e-5
        )
