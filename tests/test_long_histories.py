"""Queries avoid a pairwise shuffle on data skewed by one heavy user and one popular book."""

from collections import Counter

import pyarrow as pa
import pytest

from shelfwise.plans import (
    accuracy,
    accuracy_sql,
    recommendations,
    recommendations_sql,
    similarities,
    similarities_sql,
)
from tests import small_site
from tests.comparing import assert_matches_sql, logged_events, run_sql

HISTORY_LENGTH = 800

TOP_N_QUERIES = [
    (accuracy.match_holdout, accuracy_sql.MATCH_HOLDOUT),
    (accuracy.ranking_metrics, accuracy_sql.RANKING_METRICS),
    (
        recommendations.recommendations_with_fallback,
        recommendations_sql.RECOMMENDATIONS_WITH_FALLBACK,
    ),
    (recommendations.item_cf_unseen, recommendations_sql.ITEM_CF_UNSEEN),
    (recommendations.regroup_by_user, recommendations_sql.REGROUP_BY_USER),
    (
        recommendations.user_knn_recommendations,
        recommendations_sql.USER_KNN_RECOMMENDATIONS,
    ),
    (accuracy.catalog_coverage, accuracy_sql.CATALOG_COVERAGE),
    (accuracy.item_cf_mae, accuracy_sql.ITEM_CF_MAE),
    (accuracy.user_cf_mae, accuracy_sql.USER_CF_MAE),
]
FULL_SCORE_QUERIES = [
    (recommendations.item_based_scores, recommendations_sql.ITEM_BASED_SCORES),
    (recommendations.user_based_scores, recommendations_sql.USER_BASED_SCORES),
    (recommendations.user_candidates, recommendations_sql.USER_CANDIDATES),
    (similarities.user_neighbors, similarities_sql.USER_NEIGHBORS),
    (recommendations.item_candidates, recommendations_sql.ITEM_CANDIDATES),
]


@pytest.fixture(scope="module")
def site(tmp_path_factory):
    """Synthetic data with two long rating histories; each ID in them has one additional rating."""
    cells = [
        (user, f"1{i:09}")
        for i in range(HISTORY_LENGTH)
        for user in ("7", f"1{i // 2}")
    ]
    cells += [
        (f"2{i}", book)
        for i in range(HISTORY_LENGTH)
        for book in ("0" * 10, f"2{i // 2:09}")
    ]
    ratings = [
        {"seq": seq, "user_id": user, "item_id": book, "rating": 1.0 + seq * seq % 7}
        for seq, (user, book) in enumerate(cells)
    ]
    format_line = '"{user_id}";"{item_id}";"{rating}"'.format_map
    lines = [
        {"line_no": row["seq"], "file_name": "a.csv", "line": format_line(row)}
        for row in ratings
    ]
    tables = small_site.generate_tables()
    for name, rows in [("ratings", ratings), ("rating_lines", lines)]:
        tables[name] = pa.Table.from_pylist(rows, tables[name].schema)
    return small_site.write(tmp_path_factory.mktemp("long"), tables)


def max_shuffle_rows(events: list[dict]) -> int:
    rows_by_stage = Counter()
    for event in events:
        if metrics := event.get("Task Metrics"):
            rows_by_stage[event["Stage ID"]] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
    return max(rows_by_stage.values())


@pytest.mark.parametrize(
    ("query", "sql"), TOP_N_QUERIES, ids=[query.__name__ for query, _ in TOP_N_QUERIES]
)
def test_top_n_queries_avoid_pairwise_shuffle(spark, site, tmp_path, query, sql):
    with logged_events(spark, tmp_path) as events:
        assert_matches_sql(query(spark, site), site, sql)
    assert 0 < max_shuffle_rows(events) < 150 * HISTORY_LENGTH


@pytest.mark.parametrize(
    ("query", "sql"),
    FULL_SCORE_QUERIES,
    ids=[query.__name__ for query, _ in FULL_SCORE_QUERIES],
)
def test_full_score_queries_avoid_pairwise_shuffle(spark, site, tmp_path, query, sql):
    with logged_events(spark, tmp_path) as events:
        actual = query(spark, site).toArrow()
        expected = run_sql(site, sql)
    assert (actual.column_names, len(actual)) == (expected.column_names, len(expected))
    assert 0 < max_shuffle_rows(events) < 150 * HISTORY_LENGTH
