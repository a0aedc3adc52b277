"""Scores stay exact when pair generation is skipped for hubs (high-degree users and items)."""

import pytest

from shelfwise.operators import block_scoring, hubs, ordered_keys, scoring, similarity
from shelfwise.operators.matrix import CELL_KEYS, ITEMS, USERS, aggregate_to_cells
from shelfwise.operators.ranking import top_n_per_group
from shelfwise.storage.scratch import materialize
from tests.comparing import assert_rows_equal, to_sorted_rows


@pytest.fixture(scope="module")
def cells(spark):
    """Synthetic cells with four hot users, four hot items, duplicates and non-positive ratings."""
    ratings = spark.range(1_500).selectExpr(
        "string(if(id < 400, id % 4, pmod(hash(id, 1), 300))) AS user_id",
        "string(if(id >= 1100, id % 4, pmod(hash(id, 2), 300))) AS item_id",
        "double(pmod(hash(id, 3), 6) - 1) AS rating",
    )
    return materialize(aggregate_to_cells(ratings))


@pytest.fixture
def small_hubs(monkeypatch):
    """Treat three of the four hot keys in ``cells`` as hubs; the fourth uses regular pair generation."""
    monkeypatch.setattr(hubs, "HUB_SIZE", 40)
    monkeypatch.setattr(hubs, "MAX_HUBS", 3)


def brute_force_top_n(cells, axis, n, unseen):
    scores = scoring.scores(cells, scoring.neighbor_edges(cells, axis), axis)
    eligible_scores = scores.join(cells, CELL_KEYS, "left_anti") if unseen else scores
    return to_sorted_rows(
        top_n_per_group(eligible_scores, [axis.across], "score", axis.id, n)
    )


@pytest.mark.parametrize("paths_per_shard", [10**6, 300])
def test_top_books_are_exact_with_hub_users(
    cells, small_hubs, monkeypatch, paths_per_shard
):
    monkeypatch.setattr(block_scoring, "PATHS_PER_SHARD", paths_per_shard)
    assert_rows_equal(
        scoring.full_model_top_scores(cells, ITEMS, 5),
        brute_force_top_n(cells, ITEMS, 5, False),
    )


@pytest.mark.parametrize(
    ("axis", "paths_per_shard", "broadcast_bytes"),
    [(ITEMS, 300, 10**6), (USERS, 10**6, 0)],
)
def test_all_scores_are_exact(
    cells, small_hubs, monkeypatch, axis, paths_per_shard, broadcast_bytes
):
    expected = to_sorted_rows(
        scoring.scores(cells, scoring.neighbor_edges(cells, axis), axis)
    )
    monkeypatch.setattr(block_scoring, "PATHS_PER_SHARD", paths_per_shard)
    monkeypatch.setattr(ordered_keys, "MAX_BROADCAST_BYTES", broadcast_bytes)
    encoded_cells, keys = ordered_keys.with_keys(cells, axis.id)
    detected_hubs = hubs.find_hubs(encoded_cells, axis)
    edges = scoring.neighbor_edges(encoded_cells, axis, detected_hubs)
    assert_rows_equal(
        scoring.scores(encoded_cells, edges, axis, detected_hubs, keys), expected
    )


def test_unseen_top_books_are_exact_with_hub_users(cells, small_hubs, monkeypatch):
    monkeypatch.setattr(block_scoring, "PATHS_PER_SHARD", 500)
    assert_rows_equal(
        scoring.unseen_top_books(cells, 20), brute_force_top_n(cells, ITEMS, 20, True)
    )


def test_top_users_are_exact_with_hub_items(cells, small_hubs):
    assert_rows_equal(
        scoring.full_model_top_scores(cells, USERS, 20),
        brute_force_top_n(cells, USERS, 20, False),
    )


def test_top_users_are_exact_when_edges_are_summed_in_batches(
    cells, small_hubs, monkeypatch
):
    monkeypatch.setattr(hubs, "_LINKS_AT_A_TIME", 1)
    monkeypatch.setattr(block_scoring, "PATHS_PER_SHARD", 500)
    assert_rows_equal(
        scoring.full_model_top_scores(cells, USERS, 20),
        brute_force_top_n(cells, USERS, 20, False),
    )


def test_candidates_are_exact_with_hub_items(cells, small_hubs):
    expected = to_sorted_rows(
        scoring.generate_candidates(cells, scoring.neighbor_edges(cells, USERS), USERS)
    )
    detected_hubs = hubs.find_hubs(cells, USERS)
    edges = scoring.neighbor_edges(cells, USERS, detected_hubs)
    assert_rows_equal(
        scoring.generate_candidates(cells, edges, USERS, detected_hubs), expected
    )


def test_neighbor_lists_are_exact_with_hub_items(cells, small_hubs):
    pairs = similarity.filter_neighbors(similarity.cosine_similarity(cells, USERS))
    expected = to_sorted_rows(
        similarity.neighbor_lists(similarity.symmetrize_pairs(pairs), USERS)
    )
    detected_hubs = hubs.find_hubs(cells, USERS)
    partial_lists = similarity.neighbor_lists(
        hubs.compute_non_hub_edges(detected_hubs, cells, USERS, "support"), USERS
    )
    assert_rows_equal(
        hubs.complete_neighbor_lists(detected_hubs, partial_lists, USERS), expected
    )


def test_top_k_neighbors_are_exact_with_hub_items(cells, small_hubs):
    expected = to_sorted_rows(
        similarity.top_k_neighbors(scoring.neighbor_edges(cells, USERS), 7)
    )
    detected_hubs = hubs.find_hubs(cells, USERS)
    edges = hubs.add_top_hub_edges(
        detected_hubs, scoring.neighbor_edges(cells, USERS, detected_hubs), 7
    )
    assert_rows_equal(similarity.top_k_neighbors(edges, 7), expected)
