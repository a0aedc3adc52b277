"""Tests for shuffle volume when building, evaluating and serving neighborhood recommendations."""

import numpy as np
import pytest

from shelfwise.operators import (
    block_scoring,
    evaluation,
    hubs,
    ordered_keys,
    packed_cosines,
    packed_lists,
    scoring,
    serving,
    similarity,
    skew,
)
from shelfwise.operators.matrix import CELL_KEYS, ITEMS, USERS, aggregate_to_cells
from shelfwise.storage.scratch import materialize
from tests.comparing import (
    assert_rows_equal,
    create_df,
    logged_events,
    to_sorted_rows,
    settings,
)
from tests.test_factor_blocks import count_shuffled_rows
from tests.test_list_traffic import NO_BROADCAST_CONF


@pytest.fixture(scope="module")
def cells(spark):
    """Synthetic cells for four heavy users and 150 others, with duplicate and edge-case ratings."""
    ratings = spark.range(9_000).selectExpr(
        "string(if(id < 1500, id % 4, 4 + id % 150)) AS user_id",
        "pmod(hash(id, 1), 600) AS item_id",
        "pmod(hash(id, 2), 7) * 1.25d - 1 AS rating",
    )
    return materialize(aggregate_to_cells(ratings))


@pytest.fixture(scope="module")
def lists(spark):
    """Synthetic recommendations: 50 ranked books for each of 400 users."""
    recs_df = spark.range(20_000).selectExpr(
        "string(id div 50) AS user_id",
        "string(id % 977) AS item_id",
        "50d - id % 50 AS score",
        "int(id % 50 + 1) AS rank",
    )
    return materialize(recs_df)


@pytest.mark.parametrize("is_skewed", [False, True])
def test_packed_neighbors_match_neighbor_edges(cells, monkeypatch, is_skewed):
    cells = cells.where("item_id < 150")
    monkeypatch.setattr(hubs, "HUB_SIZE", 40)
    monkeypatch.setattr(hubs, "MAX_HUBS", 3)
    detected_hubs = hubs.find_hubs(cells, ITEMS) if is_skewed else None
    expected = to_sorted_rows(scoring.neighbor_edges(cells, ITEMS, detected_hubs))
    if is_skewed:
        monkeypatch.setattr(skew, "TILE_SIDE", 20)
        monkeypatch.setattr(skew, "ROWS_PER_PASS", 9_000)
        monkeypatch.setattr(packed_cosines, "PAIRS_PER_BLOCK", 150)
        monkeypatch.setattr(packed_cosines, "BUSY_TILES", 14)
        monkeypatch.setattr(packed_cosines, "TARGETS_PER_RANGE", 40)
    packed = packed_cosines.build_packed_neighbors(
        cells, ITEMS, detected_hubs
    ).toArrow()
    packed = packed.sort_by([("via", "descending"), ("first", "ascending")])
    candidates, value_indices, values = packed_lists.unpack(packed)
    sources = np.repeat(packed["via"].to_numpy(), packed["size"].to_numpy())
    edges = np.column_stack(
        [sources, packed_lists.HIGHEST - candidates, values["weight"][value_indices]]
    )
    np.testing.assert_allclose(edges[::-1], sorted(expected), rtol=1e-12)


def test_top_n_scoring_avoids_pairwise_shuffle(spark, cells, tmp_path):
    with logged_events(spark, tmp_path) as events:
        assert len(to_sorted_rows(scoring.unseen_top_books(cells, 5))) == 154 * 5
    assert count_shuffled_rows(events) < similarity.count_co_ratings(cells, ITEMS) / 2


def test_ranking_metrics_shuffle_few_unmatched_rows(spark, lists, tmp_path):
    hits_df = lists.where("rank = 3").select(*CELL_KEYS)
    relevant_df = hits_df.union(hits_df.selectExpr("concat('new', user_id)", "item_id"))
    with settings(spark, NO_BROADCAST_CONF), logged_events(spark, tmp_path) as events:
        metrics_df = evaluation.compute_ranking_metrics(lists, relevant_df, [2, 5])
        assert_rows_equal(
            metrics_df, [(2, 800, 0.0, 0.0, 0.0, 0.0), (5, 800, 0.1, 0.5, 0.5, 0.25)]
        )
    assert count_shuffled_rows(events) < lists.count() / 3


def test_holdout_error_shuffles_few_unmatched_rows(spark, lists, tmp_path):
    hits_df = lists.where("rank = 3")
    holdout_df = hits_df.selectExpr(
        "user_id", "item_id || 'é' AS item_id", "8d AS rating"
    )
    with settings(spark, NO_BROADCAST_CONF), logged_events(spark, tmp_path) as events:
        assert_rows_equal(
            evaluation.compute_holdout_error(lists, holdout_df), [(400, 40.0)]
        )
    assert count_shuffled_rows(events) < lists.count() / 3


def test_popularity_fallback_generates_rows_only_for_unfilled_positions(
    spark, lists, tmp_path
):
    ratings = [("fan", f"p{book:02}", 5.0) for book in range(50)] + [
        ("short", "p49", 5.0)
    ]
    cells = aggregate_to_cells(
        create_df(spark, ratings, "user_id string, item_id string, rating double")
    )
    short_list_df = create_df(spark, [("short", "p47", 9.0, 1)], lists.schema.toDDL())
    other_users = [(str(user),) for user in range(2_000)]
    users_df = create_df(spark, [("fan",), ("short",), *other_users], "user_id string")
    with settings(spark, NO_BROADCAST_CONF), logged_events(spark, tmp_path) as events:
        recs_df = serving.personalized_with_fallback(
            users_df, lists.where("rank < 5").union(short_list_df), cells, 3
        )
        rows = to_sorted_rows(
            recs_df.select("user_id", "position", "item_id", "source")
        )
    assert len(rows) == 3 * 2_001
    assert [
        row[2] for row in rows if row[0] in ("0", "999")
    ] == "0 1 2 p49 p48 p47".split()
    assert [row[1:] for row in rows if row[0] == "short"] == [
        (1, "p47", "personal"),
        (2, "p48", "popular"),
        (3, "p46", "popular"),
    ]
    assert count_shuffled_rows(events) < 2 * len(rows)


def test_bundling_is_lossless_and_halves_payload_size(spark):
    entries_df = spark.range(40_000).selectExpr(
        "string(id % 100) AS via",
        "int(id * 20 + pmod(hash(id), 20)) AS candidate",
        "if(id % 23 = 0, 1d / (id + 2), 1d) AS total",
        "1d AS weight",
    )
    packed_df = packed_lists.pack(entries_df, 2).selectExpr(
        "*", "0 AS model", "1 AS piece"
    )
    packed_df = materialize(
        packed_df.selectExpr("*", "array(2, int(via) % 2) AS blocks")
    )
    bundles_df = materialize(packed_lists.bundle(packed_df))
    for block in range(4):
        block_bundles = bundles_df.where(f"block = {block}").toArrow()
        actual = packed_lists.unbundle(block_bundles)
        expected = packed_df.where(f"array_contains(blocks, {block})").select(
            *actual.column_names
        )
        assert to_sorted_rows(actual) == to_sorted_rows(expected)
        assert sum(map(len, block_bundles["bundle"].to_pylist())) <= actual.nbytes / 2


def test_audience_ids_are_decoded_without_shuffle(spark, cells, tmp_path, monkeypatch):
    audiences_df = scoring.full_model_top_scores(cells, USERS, 5)
    with settings(spark, NO_BROADCAST_CONF), logged_events(spark, tmp_path) as events:
        rows = to_sorted_rows(audiences_df)
    assert (len(rows), count_shuffled_rows(events)) == (600 * 5, 0)
    monkeypatch.setattr(ordered_keys, "MAX_BROADCAST_BYTES", 0)
    assert_rows_equal(scoring.full_model_top_scores(cells, USERS, 5), rows)


def test_scoring_in_multiple_waves_does_not_reshuffle_lists(
    spark, tmp_path, monkeypatch
):
    shared_exprs = "int(id) AS via", "1d AS total", "1d AS weight"
    paths = block_scoring.ScoringPaths(
        materialize(spark.range(64).selectExpr("string(id) AS owner", *shared_exprs)),
        materialize(
            spark.range(20_000).selectExpr("int(id + 1) AS candidate", *shared_exprs)
        ),
    )
    shuffle_counts = []
    for blocks_per_wave in (512, 2):
        monkeypatch.setattr(block_scoring, "BLOCKS_PER_WAVE", blocks_per_wave)
        (log_dir := tmp_path / str(blocks_per_wave)).mkdir()
        with settings(spark, NO_BROADCAST_CONF), logged_events(
            spark, log_dir
        ) as events:
            top_df = block_scoring.top_weighted_means({"mean": paths}, 1)
        assert_rows_equal(
            top_df["owner", "candidate"],
            [(str(owner), owner + 1) for owner in range(64)],
        )
        shuffle_counts.append(count_shuffled_rows(events))
    assert shuffle_counts[1] < 1.1 * shuffle_counts[0]
