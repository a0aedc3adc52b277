"""Tests that approximate results stay within their stated error bounds."""

from itertools import combinations

import numpy as np
import pytest

from shelfwise.operators import approximate
from shelfwise.operators.matrix import ITEMS, USERS, latest_ratings, aggregate_to_cells
from shelfwise.operators.similarity import co_ratings
from shelfwise.plans import preparation, similarities
from shelfwise.plans.inputs import clean_log
from shelfwise.plans.inputs_sql import LATEST, LOG, cosine_similarities
from tests.comparing import assert_rows_equal, create_df, to_sorted_rows, run_sql

EXACT_JACCARD_SQL = f"""
    WITH shelves AS (
        SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM {LATEST} QUALIFY size >= 3
    )
    SELECT a.user_id, b.user_id, count(*), count(*) / (a.size + b.size - count(*))
    FROM shelves a JOIN shelves b ON a.item_id = b.item_id AND a.user_id < b.user_id
    GROUP BY a.user_id, b.user_id, a.size, b.size
"""
EXACT_FULL_COSINE_SQL = f"""
    WITH units AS (
        SELECT *, rating / sqrt(sum(rating ** 2) OVER (PARTITION BY item_id)) AS x FROM {LATEST}
    )
    SELECT a.item_id, b.item_id, sum(a.x * b.x)
    FROM units a JOIN units b ON a.user_id = b.user_id AND a.item_id < b.item_id GROUP BY 1, 2
"""
EXACT_COUNTS_SQL = f"""
    SELECT coalesce(month, 'all'), count(*), count(DISTINCT user_id), count(DISTINCT item_id),
           count(DISTINCT (user_id, item_id))
    FROM (
        SELECT *,
               coalesce(strftime(make_timestamp(epoch_us(rated_at)), '%Y-%m'), 'unknown') AS month
        FROM {LOG}
    ) GROUP BY ROLLUP (month)
"""


@pytest.fixture(params=["larger_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_pair(table):
    return {(a, b): value for a, b, value in to_sorted_rows(table)}


def test_similar_readers_have_exact_scores_and_high_recall(spark, data_dir):
    expected = {
        row
        for row in to_sorted_rows(run_sql(data_dir, EXACT_JACCARD_SQL))
        if row[3] >= 0.4
    }
    actual = to_sorted_rows(similarities.approx_similar_readers(spark, data_dir))
    false_negatives = expected - set(actual)
    assert len(actual) + len(false_negatives) == len(expected)
    assert len(false_negatives) <= 0.02 * len(expected)
    assert all(jaccard < 1 for *_, jaccard in false_negatives)


def test_finds_all_pairs_for_users_with_identical_book_sets(spark):
    group_sizes = {"ABC": 40, "ABCD": 20, "BCE": 2, "XYZ": 1}
    user_books = {
        f"{i}{books}": set(books)
        for books, size in group_sizes.items()
        for i in range(size)
    }
    rows = [(user, book, 5.0) for user, books in user_books.items() for book in books]
    cells = aggregate_to_cells(
        create_df(spark, rows, "user_id string, item_id string, rating double")
    )
    overlaps = [
        (a, b, len(user_books[a] & user_books[b]), len(user_books[a] | user_books[b]))
        for a, b in combinations(sorted(user_books), 2)
    ]
    assert_rows_equal(
        approximate.find_similar_users(cells, min_jaccard=0.4, min_books=3),
        [
            (a, b, n_common, n_common / n_union)
            for a, b, n_common, n_union in overlaps
            if n_common
        ],
    )


def test_finds_all_pairs_well_above_cosine_threshold(spark, data_dir):
    exact = index_by_pair(run_sql(data_dir, EXACT_FULL_COSINE_SQL))
    estimated = index_by_pair(similarities.approx_item_cosine(spark, data_dir))
    assert {pair for pair, cosine in exact.items() if cosine >= 0.6} <= set(estimated)
    assert all(
        value >= 0.5 and abs(value - exact[pair]) < 0.1
        for pair, value in estimated.items()
    )


def test_prefix_filtering_prunes_most_candidate_pairs(spark, larger_dir):
    ratings = latest_ratings(clean_log(spark, larger_dir))
    prefixes = approximate.compute_cosine_prefixes(ratings, 0.595).where("in_prefix")
    n_candidates, n_total = (
        co_ratings(df, ITEMS, []).count() for df in (prefixes, ratings)
    )
    assert n_candidates < 0.4 * n_total


def test_small_distinct_counts_are_exact(spark, data_dir):
    expected = to_sorted_rows(run_sql(data_dir, EXACT_COUNTS_SQL))
    assert_rows_equal(preparation.approx_matrix_counts(spark, data_dir), expected)


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    ratings = spark.range(300_000).selectExpr(
        "string(id % 100000) AS user_id",
        "string(id % 70001) AS item_id",
        "timestamp_seconds(id * 20) AS rated_at",
    )
    counts = approximate.estimate_distinct_counts(ratings).drop("n_ratings")
    counts_with_duplicates = approximate.estimate_distinct_counts(
        ratings.union(ratings).repartition(5)
    ).drop("n_ratings")
    assert_rows_equal(counts_with_duplicates, to_sorted_rows(counts))
    overall = counts.where("period = 'all'").first()[1:]
    assert overall == pytest.approx((100_000, 70_001, 300_000), rel=0.03)


def test_quantiles_are_within_one_percentile_point(spark, data_dir):
    rows = to_sorted_rows(similarities.approx_similarity_quantiles(spark, data_dir))
    for axis in (ITEMS, USERS):
        sql = f"""SELECT round(similarity, 9) FROM {cosine_similarities(LOG, axis)}
                  WHERE source < target AND overlap >= 2"""
        values = run_sql(data_dir, sql).column(0).to_numpy()
        axis_rows = sorted(row[1:] for row in rows if row[0] == axis.name)
        assert [row[0] for row in axis_rows] == (
            [1, 10, 25, 50, 75, 90] if len(values) else []
        )
        for percentile, n_pairs, value in axis_rows:
            assert n_pairs == len(values)
            assert np.abs(values - value).min() < 1e-12
            assert np.mean(values < value - 1e-12) * 100 <= percentile + 1
            assert np.mean(values <= value + 1e-12) * 100 >= percentile - 1
