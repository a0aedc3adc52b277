"""Tests for the neighborhood models, using matrices small enough to verify by hand."""

import math

import pytest
from pyspark.sql.functions import col
from shelfwise.operators import evaluation, scoring, similarity
from shelfwise.operators.matrix import CELL_KEYS, ITEMS, USERS, aggregate_to_cells
from shelfwise.operators.prediction import with_predictions
from shelfwise.plans.inputs import log_cells
from tests.comparing import assert_rows_equal, create_df, to_sorted_rows

TRAIN = (
    "u1 A 5, u1 B 3, u1 C 4, u2 A 4, u2 B 1, u3 B 2, u3 A 8, u3 C 10, u4 C 6, u5 D 7"
)
TEST = "u2 C 6, u4 A 9, u4 D 2, u9 A 5"

EXPECTED = {
    (ITEMS, "all"): (
        {
            "u1": {"B": 4.525571, "C": 4.088563, "A": 3.518796},
            "u2": {"B": 4.0, "C": 2.632844, "A": 1.0},
            "u3": {"B": 8.948858, "A": 6.150364, "C": 5.265688},
            "u4": {"B": 6.0, "A": 6.0},
        },
        (2, 3.183578),
    ),
    (ITEMS, "first"): (
        {
            "u1": {"B": 5.0, "A": 3.0},
            "u2": {"B": 4.0, "A": 1.0},
            "u3": {"B": 8.0, "A": 2.0},
        },
        (0, 0.0),
    ),
    (USERS, "all"): (
        {
            "A": {"u2": 6.533214, "u4": 6.5, "u1": 5.980647, "u3": 4.484094},
            "B": {"u4": 2.5, "u2": 2.488929, "u3": 1.968188, "u1": 1.495162},
            "C": {"u1": 7.936375, "u2": 7.066428, "u4": 7.0, "u3": 5.031812},
        },
        (2, 1.783214),
    ),
    (USERS, "first"): (
        {
            "A": {"u1": 6.044285, "u3": 5.0, "u2": 5.0},
            "B": {"u3": 3.0, "u2": 3.0, "u1": 1.511071},
            "C": {"u1": 10.0, "u3": 4.0, "u2": 4.0},
        },
        (1, 2.0),
    ),
}


def ratings(spark, text):
    entries = [entry.split() for entry in text.split(",")]
    rows = [
        (line_no, user, book, float(value))
        for line_no, (user, book, value) in enumerate(entries)
    ]
    return create_df(
        spark, rows, "line_no long, user_id string, item_id string, rating double"
    )


def compute_cosine_similarities(spark, text):
    similarity_df = similarity.cosine_similarity(
        aggregate_to_cells(ratings(spark, text)), ITEMS
    )
    return similarity_df.select("id_a", "id_b", "similarity", "support", "overlap")


def test_cosine_similarity_uses_only_common_raters(spark):
    assert_rows_equal(
        compute_cosine_similarities(spark, TRAIN),
        [
            ("A", "B", 35 / math.sqrt(105 * 14), 3, 3),
            ("A", "C", 100 / math.sqrt(89 * 116), 2, 2),
            ("B", "C", 32 / math.sqrt(13 * 116), 2, 2),
        ],
    )


def test_cosine_similarity_pairs_all_combinations_of_duplicate_ratings(spark):
    cosine = 3 * 12 / math.sqrt(3 * 5 * 2 * 50)
    assert_rows_equal(
        compute_cosine_similarities(spark, "u A 1, u A 2, u B 3, u B 4, u B 5"),
        [("A", "B", cosine, 6, 1)],
    )


def test_filter_neighbors_keeps_zero_and_drops_negative_or_overflowing_cosines(spark):
    similarity_df = compute_cosine_similarities(
        spark, "u A 0, u B 5, v C -2, v D 5, w E 1e200, w F 1e200"
    )
    assert_rows_equal(
        similarity.filter_neighbors(similarity_df), [("A", "B", 0.0, 1, 1)]
    )


def test_user_based_model_equals_transposed_item_based_model(spark, odd_dir):
    def compute_top_scores(cells, axis):
        top_df = scoring.top_scores(cells, scoring.neighbor_edges(cells, axis), axis, 5)
        return top_df.select(axis.across, axis.id, "score", "rank")

    cells = log_cells(spark, odd_dir)
    transposed = cells.withColumns(
        {"user_id": col("item_id"), "item_id": col("user_id")}
    )
    assert_rows_equal(
        compute_top_scores(cells, USERS),
        to_sorted_rows(compute_top_scores(transposed.repartition(3), ITEMS)),
    )


def test_holdout_matching_ignores_non_ascii_and_counts_duplicates(spark):
    recs_df = ratings(spark, "u Bé 4, u b 9").withColumnRenamed("rating", "score")
    error_df = evaluation.compute_holdout_error(
        recs_df, ratings(spark, "u B 6, u B 6, u ºB 9, v B 1")
    )
    assert_rows_equal(error_df, [(3, 3.0)])


def test_prediction_join_does_not_fan_out_duplicate_ratings(spark):
    predictions_df = ratings(spark, "1 1 5, 2 1 8").selectExpr(
        *CELL_KEYS, "rating AS prediction"
    )
    joined_df = with_predictions(
        ratings(spark, "1 1 4, 1 1 6, 2 1 5, 3 1 9"), predictions_df
    )
    assert_rows_equal(
        evaluation.compute_errors_by(joined_df, []),
        [(4, 3, 5 / 3, 11 / 3, math.sqrt(11 / 3))],
    )
