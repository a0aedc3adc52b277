"""Tests for metrics and models, using examples small enough to verify by hand."""

import math
from datetime import UTC, date, datetime

from shelfwise.operators import evaluation, graph, prediction, scoring, validation
from shelfwise.operators.matrix import CELL_KEYS, ITEMS, USERS, aggregate_to_cells
from shelfwise.operators.serving import audiences_by_author
from shelfwise.operators.similarity import pearson_correlation
from tests.comparing import assert_rows_equal, create_df

RATINGS_SCHEMA = "user_id string, item_id string, rating double"
LISTS_SCHEMA = "user_id string, item_id string, rank int"


def create_ratings_df(spark, text: str):
    """Create a ratings DataFrame from tokens such as ``aX4`` (user a, book X, rating 4)."""
    return create_df(
        spark,
        [(token[0], token[1], float(token[2:])) for token in text.split()],
        RATINGS_SCHEMA,
    )


def test_ranking_metrics(spark):
    recs_df = create_df(
        spark, [("a", "X", 1), ("a", "Y", 2), ("a", "Z", 3)], LISTS_SCHEMA
    )
    relevant_df = create_ratings_df(spark, "aY9 aZ9 aW9 bX9").select(*CELL_KEYS)
    rank2_discount = 1 / math.log2(3)
    assert_rows_equal(
        evaluation.compute_ranking_metrics(recs_df, relevant_df, [1, 2]),
        [
            (1, 2, 0.0, 0.0, 0.0, 0.0),
            (2, 2, 1 / 4, 1 / 6, 1 / 2, rank2_discount / (1 + rank2_discount) / 2),
        ],
    )


def test_coverage_and_gini(spark):
    catalog_df = create_df(spark, [(book,) for book in "WXYZ"], "item_id string")
    recs_df = create_df(
        spark, [("m", book) for book in "XXXY?"], "method string, item_id string"
    )
    # Gini: for exposures 0, 0, 1 and 3, the absolute differences over all ordered pairs sum to 20;
    # the denominator is 2 * 4 * 4.
    assert_rows_equal(
        evaluation.build_exposure_report(recs_df, catalog_df, ["m"]),
        [("m", 5, 1, 0.5, 20 / 32)],
    )


def test_page_rank_centrality(spark):
    nodes_df = create_df(spark, [(book,) for book in "WXYZ"], "id string")
    schema = "id_a string, id_b string, similarity double"
    edges_df = create_df(spark, [("X", "Y", 0.75), ("X", "Z", 0.25)], schema)
    # Every node gets 1/8 from teleportation and 1/32 from the dangling node W.
    base_rank = 5 / 32
    assert_rows_equal(
        graph.page_rank(nodes_df, edges_df, iterations=1, damping=0.5)[
            "id", "centrality"
        ],
        [
            ("W", base_rank),
            ("X", base_rank + 1 / 4),
            ("Y", base_rank + 3 / 32),
            ("Z", base_rank + 1 / 32),
        ],
    )


def test_pearson_correlation(spark):
    ratings_df = create_ratings_df(spark, "aX1 aY2 aZ3 bX1 bY3 bZ2 cX5 cY5 cZ5 dX1 dY2")
    expected = [("a", "b", 0.5, 3), ("a", "c", None, 3), ("b", "c", None, 3)]
    assert_rows_equal(pearson_correlation(ratings_df, USERS, min_overlap=3), expected)


def test_blended_recommendations(spark):
    cells = aggregate_to_cells(create_ratings_df(spark, "aX4 bX6 bY10"))
    edges = [scoring.neighbor_edges(cells, axis) for axis in (ITEMS, USERS)]
    blended_df = scoring.blended_recommendations(cells, *edges, n=5)
    assert_rows_equal(
        blended_df[*CELL_KEYS, "item_score", "user_score", "score"],
        [("a", "Y", 4.0, 10.0, 7.0)],
    )


def test_explain_top_contributors(spark):
    cells = aggregate_to_cells(
        create_ratings_df(spark, "aX2 aY6 aY8 bX3 bZ4 cX4 cZ3 dY5 dZ5")
    )
    recs_df = create_df(spark, [("a", "Z", 1)], LISTS_SCHEMA)
    # Z has cosine similarity 24/25 with X and 1 with Y, which user a rated twice.
    assert_rows_equal(
        prediction.explain_top_contributors(
            recs_df, cells, prediction.fit_neighbors(cells, ITEMS), n=3
        ),
        [("a", "Z", "Y", 1, 2 / 2.96, 7.0), ("a", "Z", "X", 2, 0.96 / 2.96, 2.0)],
    )


def test_backtest_trains_only_on_earlier_months(spark):
    ratings_by_month = {
        1: [("a", "X", 4), ("b", "X", 6), ("b", "Y", 8)],
        2: [("a", "Y", 7), ("c", "Y", 1)],
    }
    rows = [
        (*row, datetime(2024, month, 1, tzinfo=UTC))
        for month in ratings_by_month
        for row in ratings_by_month[month]
    ]
    report_df = validation.backtest_by_month(
        create_df(spark, rows, f"{RATINGS_SCHEMA}, rated_at timestamp")
    )
    assert_rows_equal(
        report_df["month", "n_train", "n_test", "n_predicted", "mae"],
        [(date(2024, 1, 1), 0, 3, 0, None), (date(2024, 2, 1), 3, 2, 1, 3.0)],
    )


def test_leave_last_out(spark):
    user_item_pairs = "aX aY aW bX bY cX".split()
    rows = [(*pair, 3.0 + seq, seq) for seq, pair in enumerate(user_item_pairs)]
    ranks_df = validation.leave_last_out(
        create_df(spark, rows, f"{RATINGS_SCHEMA}, seq long"), n=5
    )
    assert_rows_equal(ranks_df, [("a", "W", None, None), ("b", "Y", 1, 6.0)])


def test_cold_start_book_audience_uses_readers_of_same_author(spark):
    books = [
        ("X", "Ann"),
        ("Y", "Ann"),
        ("N", "Ann"),
        ("M", "ann"),
        ("Z", None),
        ("O", None),
    ]
    catalog_df = create_df(spark, books, "item_id string, author string")
    cells = aggregate_to_cells(create_ratings_df(spark, "aX2 aX2 aY8 bX4 cY1 dZ10"))
    expected = [("N", "b", "Ann", 4.0, 1, 1), ("N", "a", "Ann", 4.0, 2, 2)]
    assert_rows_equal(audiences_by_author(cells, catalog_df, n=2), expected)
