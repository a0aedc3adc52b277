"""Iterative algorithms on the rating graph and the similarity graph."""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit

from shelfwise.functions.hashing import hash_bucket
from shelfwise.operators.matrix import (
    CELL_KEYS,
    ITEMS,
    USERS,
    count_ratings_per_id,
    select_axis,
)
from shelfwise.operators.similarity import PAIR, symmetrize_pairs
from shelfwise.operators.skew import lookup_join, repeated_lookup, task_count
from shelfwise.shipping import register_pickle_by_value
from shelfwise.storage.scratch import IterationCheckpointer, materialize

LINKS_PER_GROUP = 100_000

_GROUPS_PER_TASK = 20
_ITERATIONS_PER_PLAN = 2

register_pickle_by_value(__name__)


def compute_k_core(ratings: DataFrame, min_degree: int) -> DataFrame:
    """Return the largest set of cells in which every user and book has at least ``min_degree``.

    Low-degree users and books are pruned until none remain. Each iteration reads only the remaining
    cells and writes only those it retains. The result includes each cell's ``user_degree`` and
    ``item_degree`` within the core.
    """
    checkpointer = IterationCheckpointer()
    cells = checkpointer.advance(ratings.select(*CELL_KEYS).distinct())
    n_cells = None
    while n_cells != (n_cells := cells.count()):
        low_degree_ids = count_ratings_per_id(cells).where(
            col("n_ratings") < min_degree
        )
        for axis in (USERS, ITEMS):
            cells = cells.join(select_axis(low_degree_ids, axis), axis.id, "left_anti")
        cells = checkpointer.advance(cells)
    degrees = materialize(count_ratings_per_id(cells).toDF("axis", "id", "degree"))
    for axis in (USERS, ITEMS):
        degree = col("degree").alias(f"{axis.name}_degree")
        cells = cells.join(select_axis(degrees, axis, degree), axis.id)
    return cells.select(*CELL_KEYS, "user_degree", "item_degree")


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each ``id`` in ``nodes`` with its ``component`` (a member's id) and component ``size``.

    Each iteration hash-partitions the edges into groups of bounded size and finds the components
    within each group. Every node is then contracted into the lowest-hash node found connected to
    it. Rehashing on each iteration shrinks any graph by a constant factor, even a long chain
    (Bögeholz, Brand and Todor, ICDE 2020), and convergence speeds up as fewer groups remain.
    """
    checkpointer = IterationCheckpointer()
    links = checkpointer.advance(links.select(*PAIR))
    parent_maps = [nodes.selectExpr("id", "id AS parent")]
    for seed in count():
        n_groups = math.ceil(links.count() / LINKS_PER_GROUP)
        if n_groups == 0:
            break
        if seed == 0:
            n_groups = max(n_groups, task_count(links.sparkSession))
        parent_maps.append(materialize(_find_local_parents(links, n_groups, seed)))
        links = checkpointer.advance(_contract_edges(links, parent_maps[-1]))

    labels = parent_maps.pop()
    for parent_map in reversed(parent_maps):
        with_roots = parent_map.join(labels.toDF("parent", "root"), "parent", "left")
        labels = materialize(
            with_roots.selectExpr("id", "coalesce(root, parent) AS parent")
        )
    sizes = labels.groupBy("parent").agg(F.count("*").alias("size"))
    return lookup_join(labels, sizes, ["parent"]).selectExpr(
        "id", "parent AS component", "size"
    )


def page_rank(
    nodes: DataFrame, links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each ``id``'s PageRank ``centrality`` and ``n_links``, weighted by ``similarity``.

    Edges are undirected, so an isolated node receives only the base rank that all nodes get. That
    base rank, which includes the mass redistributed from isolated nodes, can therefore be computed
    from two counts without a pass over the data. ``links`` is read more than once, so it should be
    cheap to scan, and integer ids keep the loop's shuffles small.
    """
    edges = symmetrize_pairs(links.select(*PAIR, "similarity")).withColumnRenamed(
        "source", "id"
    )
    degrees = materialize(
        edges.groupBy("id").agg(
            F.count("*").alias("n_links"), F.sum("similarity").alias("weight")
        )
    )
    n_nodes = max(1, nodes.count())
    n_isolated = n_nodes - degrees.count()

    checkpointer = IterationCheckpointer()
    base_rank = 1 / n_nodes
    ranks = degrees.select("id", lit(base_rank).alias("centrality"))
    with repeated_lookup(edges, "id") as join_edges:
        for iteration in range(1, iterations + 1):
            base_rank = (1 - damping + damping * n_isolated * base_rank) / n_nodes
            contributions = ranks.join(degrees, "id").selectExpr(
                "id", "centrality / weight AS share"
            )
            new_rank = base_rank + damping * expr("sum(share * similarity)")
            ranks = (
                join_edges(contributions)
                .groupBy("target")
                .agg(new_rank)
                .toDF(*ranks.columns)
            )
            if iteration % _ITERATIONS_PER_PLAN == 0 or iteration == iterations:
                ranks = checkpointer.advance(ranks)
    ranked = degrees.join(ranks, "id").select("id", "centrality", "n_links")
    return nodes.join(ranked, "id", "left").fillna(
        {"centrality": base_rank, "n_links": 0}
    )


def _find_local_parents(links: DataFrame, n_groups: int, seed: int) -> DataFrame:
    """Map each ``id`` to the lowest-hash ``parent`` it is connected to within any edge group."""
    hash_exprs = ", ".join(f"xxhash64({endpoint}, {seed})" for endpoint in PAIR)
    n_tasks = min(n_groups, task_count(links.sparkSession, n_groups / _GROUPS_PER_TASK))
    return (
        links.selectExpr("array(id_a, id_b) AS ends", f"array({hash_exprs}) AS hashes")
        .withColumn("group", hash_bucket(n_groups, "hashes"))
        .repartition(n_tasks, "group")
        .groupBy("group")
        .applyInArrow(_find_group_components, "id string, parent string, hash long")
        .groupBy("id")
        .agg(expr("min(struct(hash, parent)).parent").alias("parent"))
    )


def _find_group_components(links: pa.Table) -> pa.Table:
    """Find a group's components with vectorized union-find (min-label union, pointer jumping)."""
    endpoints = links["ends"].combine_chunks().flatten().dictionary_encode()
    codes = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[codes] = links["hashes"].combine_chunks().flatten()
    order = np.argsort(hashes)
    edges = np.argsort(order)[codes].reshape(-1, 2)
    labels = np.arange(len(order))
    while np.ptp(labels[edges], axis=1).any():
        np.minimum.at(labels, labels[edges].max(axis=1), labels[edges].min(axis=1))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    ids = endpoints.dictionary.take(order)
    return pa.table(
        {"id": ids, "parent": ids.take(labels), "hash": hashes[order][labels]}
    )


def _contract_edges(links: DataFrame, parent_map: DataFrame) -> DataFrame:
    return (
        links.join(parent_map.toDF("id_a", "a"), "id_a")
        .join(parent_map.toDF("id_b", "b"), "id_b")
        .where(col("a") != col("b"))
        .select(least("a", "b").alias("id_a"), greatest("a", "b").alias("id_b"))
        .distinct()
    )
