"""Tests for the shuffle volume of a factor model's top-N queries."""

import pytest

from shelfwise.functions.vectors import seeded_vector
from shelfwise.operators import skew, vector_search
from shelfwise.operators.factor_model import AlsSettings, FactorModel
from shelfwise.operators.matrix import ITEMS, USERS
from shelfwise.plans import factorization
from shelfwise.storage.scratch import materialize
from tests.comparing import (
    assert_rows_equal,
    get_executed_plan,
    logged_events,
    to_sorted_rows,
    settings,
)
from tests.test_factor_blocks import count_shuffled_rows

N_IDS = 500
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
QUERIES = [
    factorization.approx_als_recommendations,
    factorization.als_top_books,
    factorization.als_book_audiences,
    factorization.als_for_requests,
    factorization.als_cf,
]


@pytest.fixture(scope="module")
def model(spark):
    """Synthetic model in which 50 vectors on each axis have a much larger norm than the rest."""
    base_vectors = spark.range(N_IDS).select(
        "id", seeded_vector("id", 5, 1).alias("vector")
    )
    scale_expr = "transform(vector, x -> float(x * if(id < 50, 100, 1)))"
    vectors = materialize(
        base_vectors.selectExpr("string(id) AS id", f"{scale_expr} AS vector")
    )
    users, items = (vectors.toDF(axis.id, "vector") for axis in (USERS, ITEMS))
    return FactorModel(users, items, AlsSettings())


def test_top_books_are_shuffled_once_to_join_both_vectors(
    spark, model, tmp_path, monkeypatch
):
    top_books = model.top_books(20)
    expected = to_sorted_rows(model.with_vectors(top_books))
    with settings(spark, NO_BROADCAST_CONF), logged_events(spark, tmp_path) as events:
        assert_rows_equal(model.with_vectors(top_books, offered=ITEMS), expected)
    assert count_shuffled_rows(events) < 1.5 * len(expected)
    monkeypatch.setattr(skew, "FEW_ROWS", 0)
    assert_rows_equal(model.with_vectors(top_books, offered=ITEMS), expected)


def test_lists_resolved_by_largest_norm_vectors_are_not_shuffled(
    spark, model, tmp_path, monkeypatch
):
    expected = to_sorted_rows(model.top_books(20))
    monkeypatch.setattr(vector_search, "HEAD_SIZE", 60)
    with settings(spark, NO_BROADCAST_CONF), logged_events(spark, tmp_path) as events:
        assert_rows_equal(model.top_books(20), expected)
    assert count_shuffled_rows(events) < len(expected) / 2


@pytest.mark.parametrize("query", QUERIES)
def test_queries_broadcast_candidate_vectors(spark, odd_dir, model, monkeypatch, query):
    monkeypatch.setattr(factorization.als, "fit", lambda *_: model)
    with settings(spark, NO_BROADCAST_CONF):
        assert "BroadcastHashJoin" in get_executed_plan(query(spark, odd_dir))


def test_top_users_are_shuffled_once_to_join_both_vectors(spark, model, tmp_path):
    top_users = model.top_users(20)
    expected = to_sorted_rows(model.with_vectors(top_users))
    with settings(spark, NO_BROADCAST_CONF), logged_events(spark, tmp_path) as events:
        assert_rows_equal(model.with_vectors(top_users, offered=USERS), expected)
    assert count_shuffled_rows(events) < 1.5 * len(expected)
