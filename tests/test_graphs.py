"""Tests for the graph algorithms against pure Python reference implementations."""

from collections import Counter

import pytest

from shelfwise.operators import graph
from shelfwise.plans.inputs_sql import LOG
from tests.comparing import assert_rows_equal, create_df, to_sorted_rows


def core_of(cells):
    while True:
        user_degrees, book_degrees = (
            Counter(cell[axis] for cell in cells) for axis in (0, 1)
        )
        remaining = [
            (user, book)
            for user, book in cells
            if min(user_degrees[user], book_degrees[book]) >= 3
        ]
        if len(remaining) == len(cells):
            return [
                (user, book, user_degrees[user], book_degrees[book])
                for user, book in cells
            ]
        cells = remaining


def assert_components(actual, nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    rows = to_sorted_rows(actual)
    assert sorted(node for node, _, _ in rows) == sorted(nodes)
    assert all(
        label in components[node] and size == len(components[node])
        for node, label, size in rows
    )
    assert len({label for _, label, _ in rows}) == len(set(components.values()))


def test_k_core_pruning_cascades_from_one_low_degree_user(spark):
    ring = [(f"u{i}", f"b{(i + offset) % 9}") for i in range(9) for offset in range(3)]
    biclique = [(f"x{user}", f"y{book}") for user in range(3) for book in range(3)]
    cells = create_df(
        spark, ring[1:] + biclique + biclique, "user_id string, item_id string"
    )
    assert_rows_equal(
        graph.compute_k_core(cells, 3), [(*cell, 3, 3) for cell in biclique]
    )


def test_connected_components_of_chain_and_star_spanning_many_groups(
    spark, monkeypatch
):
    monkeypatch.setattr(graph, "LINKS_PER_GROUP", 40)
    edges = [(f"c{i}", f"c{i + 1}") for i in range(600)] + [
        ("", f"s{i}") for i in range(300)
    ]
    nodes = sorted({node for edge in edges for node in edge} | {"alone"})
    actual = graph.connected_components(
        create_df(spark, [(node,) for node in nodes], "id string"),
        create_df(spark, edges, "id_a string, id_b string"),
    )
    assert_components(actual, nodes, edges)
