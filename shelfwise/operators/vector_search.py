"""Exact maximum inner product search (MIPS) between two tables of low-dimensional vectors.

Scoring every query against every target is a cross join. This search avoids it in two stages:

1. The *head*, a fixed number of targets with the largest norms, is broadcast. High-norm vectors
   produce most of the top dot products, so the head gives every query a high score threshold
   (the ``floor`` column) that any better target must exceed.
2. The remaining targets (the *tail*), if any, are recursively clustered by direction into *cones*
   until every cone is small. A cone's opening angle and maximum norm give an upper bound on its
   scores for a query (Ram and Gray, KDD 2012), as does its boundary with the query's own
   (nearest) cone. Queries are shuffled first to their own cone, which raises their threshold
   again, and then to the other cones whose upper bound still exceeds it.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    greatest,
    lit,
    sqrt,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwise.functions.hashing import hash_bucket
from shelfwise.functions.vectors import dot
from shelfwise.operators.ranking import top_n_per_group, limit_per_group
from shelfwise.operators.skew import broadcast_if_small, lookup_join, task_count, tile
from shelfwise.shipping import register_pickle_by_value
from shelfwise.storage.scratch import materialize

HEAD_SIZE = 32_768
TARGETS_PER_CONE = 2_048
CONES_PER_SPLIT = 512
TILE_SIDE = 32_768
QUERIES_PER_TASK = 100_000

# Splitting continues while any cone exceeds this multiple of TARGETS_PER_CONE.
_MAX_OVERSIZE = 8
# Block size for scoring queries against targets, chosen so the score matrix fits in CPU cache.
_SLAB = 384
# Maximum number of partitions feeding the global top-N, regardless of the input file count.
_PARTIAL_LISTS = 256
# Scores that differ by less than this are treated as ties.
_TOLERANCE = 1e-7
# Cumulative hash bucket counts (out of 256) for the query sample used to select candidates.
# The recall estimate is only trusted once the sample has _MIN_SAMPLED_ENTRIES matches.
_SAMPLE_STEPS = (0, 4, 16, 64, 256)
_MIN_SAMPLED_ENTRIES = 2_000

register_pickle_by_value(__name__)


def top_matches(
    queries: DataFrame,
    targets: DataFrame,
    size: int,
    n: int,
    exclude: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``n`` targets per query as ``query``, ``target``, ``score`` and ``rank``.

    ``queries`` has columns ``query`` and ``vector``, ``targets`` has ``target`` and ``vector``,
    and all vectors have dimension ``size``. ``exclude`` holds distinct (query, target) pairs to
    skip.
    """
    norm = sqrt(dot("vector", "vector", size))
    queries = queries.withColumns({"length": norm, "floor": lit(-math.inf)})
    targets = targets.withColumn("length", norm)
    sorted_targets = targets.coalesce(_PARTIAL_LISTS).orderBy(desc("length"), "target")
    head = sorted_targets.limit(HEAD_SIZE + 1).toArrow().combine_chunks()
    max_tail_norm = -1.0
    if len(head) > HEAD_SIZE:
        # Head norms must strictly exceed all tail norms, so the head is empty for unit vectors.
        max_tail_norm = head["length"][-1].as_py() * (1 + _TOLERANCE)
        head = head.filter(head["length"].to_numpy() > max_tail_norm)
    in_head = col("length") > max_tail_norm
    matches = _match_head(queries, targets.where(in_head), head, n, exclude)
    if max_tail_norm < 0:
        return matches
    tail_dfs = _match_tail(
        matches, queries, targets.where(~in_head), max_tail_norm, n, exclude
    )
    return (
        _merge_matches(matches, reduce(DataFrame.union, tail_dfs), n)
        if tail_dfs
        else matches
    )


def approx_top_matches(
    queries: DataFrame, targets: DataFrame, size: int, n: int, min_recall: float = 0.96
) -> DataFrame:
    """Approximate ``top_matches`` by searching only the targets matched by a sample of queries.

    In a matrix factorization, a few targets account for nearly all top-N results. The fraction of
    sampled matches whose target appears only once estimates the candidate set's miss rate (Good,
    Biometrika 1953). The sample, and with it the candidate set, grows until the estimated recall
    reaches ``min_recall``.
    """
    bucket = hash_bucket(_SAMPLE_STEPS[-1], "query")
    sample_matches = []
    for start, stop in zip(_SAMPLE_STEPS, _SAMPLE_STEPS[1:]):
        sample = queries.where(bucket.between(start, stop - 1))
        sample_matches.append(materialize(top_matches(sample, targets, size, n)))
        target_counts = (
            reduce(DataFrame.union, sample_matches).groupBy("target").count()
        )
        n_singletons, n_entries = target_counts.selectExpr(
            "count_if(count = 1)", "sum(count)"
        ).first()
        if (
            n_entries or 0
        ) >= _MIN_SAMPLED_ENTRIES and 1 - n_singletons / n_entries >= min_recall:
            break
    candidates = lookup_join(targets, target_counts, ["target"], "left_semi")
    remaining_matches = top_matches(queries.where(bucket >= stop), candidates, size, n)
    return reduce(DataFrame.union, sample_matches, remaining_matches)


def _merge_matches(matches: DataFrame, new_matches: DataFrame, n: int) -> DataFrame:
    """Merge ``new_matches`` into ``matches``, re-ranking only the affected queries."""
    affected_queries = _distinct_queries(new_matches)
    candidates = matches.join(affected_queries, "query", "left_semi").union(new_matches)
    unchanged = matches.join(affected_queries, "query", "left_anti")
    return unchanged.union(top_n_per_group(candidates, ["query"], "score", "target", n))


def _distinct_queries(df: DataFrame) -> DataFrame:
    return broadcast_if_small(df.select("query").distinct())


def _match_schema(queries: DataFrame, targets: DataFrame) -> str:
    query_type = dict(queries.dtypes)["query"]
    target_type = dict(targets.dtypes)["target"]
    return f"query {query_type}, target {target_type}, score double, rank int"


def _with_exclusions(
    queries: DataFrame, targets: DataFrame, exclude: DataFrame | None, *per: str
) -> DataFrame:
    """Add a ``banned`` array of excluded targets, scoped to the head or a cone to cap its size."""
    if exclude is None:
        return queries
    excluded_pairs = exclude.join(targets.select("target", *per), "target")
    banned = excluded_pairs.groupBy("query", *per).agg(
        collect_list("target").alias("banned")
    )
    return queries.join(banned, ["query", *per], "left")


def _match_head(
    queries: DataFrame,
    targets: DataFrame,
    head: pa.Table,
    n: int,
    exclude: DataFrame | None,
) -> DataFrame:
    spark = queries.sparkSession
    broadcast_head = spark.sparkContext.broadcast(head)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from best_matches(
                pa.table(batch), broadcast_head.value, n
            ).to_batches()

    repartitioned = queries.repartition(
        task_count(spark, queries.count() / QUERIES_PER_TASK), "query"
    )
    prepared_queries = _with_exclusions(repartitioned, targets, exclude)
    # Materialize, or Spark would estimate the matches at the queries' size and may broadcast them.
    return materialize(
        prepared_queries.mapInArrow(match_batches, _match_schema(queries, targets))
    )


def _match_tail(
    head_matches: DataFrame,
    queries: DataFrame,
    tail: DataFrame,
    max_tail_norm: float,
    n: int,
    exclude: DataFrame | None,
) -> list[DataFrame]:
    """Find tail matches (norm at most ``max_tail_norm``) that could displace the head matches."""
    can_improve = col("length") * max_tail_norm > col("floor") + _TOLERANCE
    pending = materialize(
        _raise_score_floors(queries, head_matches, n).where(can_improve)
    )
    if pending.isEmpty():
        return []
    members, levels = group_into_cones(tail)

    def match_cone(cone_queries: pa.Table, targets: pa.Table) -> pa.Table:
        return best_matches(cone_queries, targets, n)

    def search_cones(active_queries: DataFrame, own_cone: bool) -> DataFrame:
        routed = _route_to_cones(active_queries, levels, own_cone)
        if exclude is not None:
            exclusions = exclude.join(_distinct_queries(routed), "query", "left_semi")
            routed = materialize(_with_exclusions(routed, members, exclusions, "cone"))
        return _apply_per_cone(
            routed, members, match_cone, _match_schema(queries, tail)
        )

    own_matches = search_cones(pending, own_cone=True)
    return [
        own_matches,
        search_cones(_raise_score_floors(pending, own_matches, n), own_cone=False),
    ]


def _raise_score_floors(queries: DataFrame, matches: DataFrame, n: int) -> DataFrame:
    """Raise each query's ``floor`` to its highest rank-``n`` score in ``matches``, if any."""
    nth_scores = matches.where(col("rank") == n).groupBy("query").agg(F.max("score"))
    joined = queries.join(nth_scores.toDF("query", "last"), "query", "left")
    return joined.withColumn("floor", greatest("floor", "last")).drop("last")


def group_into_cones(targets: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Build a cone tree and return the targets with their leaf ``cone``, plus the tree's levels.

    Each level maps a parent ``cone`` to its ``inner`` (child) cones, which are centered on a
    sample of the parent's members. No level is collected to the driver.
    """
    members = targets.withColumn("cone", lit(0).cast("long"))
    levels = []
    schema = f"{members.schema.toDDL()}, lot long, inner long, angle double"
    max_cone_size = math.inf
    while max_cone_size > _MAX_OVERSIZE * TARGETS_PER_CONE:
        hashed = members.withColumn("lot", xxhash64("target", lit(len(levels))))
        centers = materialize(
            limit_per_group(hashed, ["cone"], ["lot"], CONES_PER_SPLIT)
            .join(members.groupBy("cone").count(), "cone")
            .where(col("rank") <= ceil(col("count") / TARGETS_PER_CONE))
            .select("cone", xxhash64("cone", "rank").alias("inner"), "vector")
        )
        assigned = _apply_per_cone(hashed, centers, _assign_nearest_center, schema)
        bounds = assigned.groupBy("inner").agg(
            F.max("angle").alias("angle"),
            F.max("length").alias("length"),
            count("*").alias("n"),
        )
        levels.append(materialize(centers.join(bounds, "inner")))
        members = assigned.select(*targets.columns, col("inner").alias("cone"))
        max_cone_size = levels[-1].agg(F.max("n")).first()[0]
    return members, levels


def _assign_nearest_center(members: pa.Table, centers: pa.Table) -> pa.Table:
    """Assign members to the nearest center, breaking ties by hash so duplicate vectors split."""
    centers = centers.sort_by("inner")
    hashes = members["lot"].to_numpy().view(np.uint64)
    center_idx, center_angles = [], []
    for rows, angles in _iter_center_angles(members, centers):
        n_tied = np.cumsum(
            angles <= angles.min(axis=1, keepdims=True) + _TOLERANCE, axis=1
        )
        tie_idx = hashes[rows] % n_tied[:, -1].astype(np.uint64)
        center_idx.append(np.argmax(n_tied > tie_idx[:, None], axis=1))
        center_angles.append(angles[np.arange(len(rows)), center_idx[-1]])
    assigned = members.append_column(
        "inner", centers["inner"].take(np.concatenate(center_idx))
    )
    return assigned.append_column("angle", pa.array(np.concatenate(center_angles)))


def _route_to_cones(
    queries: DataFrame, levels: list[DataFrame], own_cone: bool
) -> DataFrame:
    """Route each query to its own ``cone`` or to the others, pruning cones by its ``floor``."""

    def route_to_children(cone_queries: pa.Table, cones: pa.Table) -> pa.Table:
        cones = cones.sort_by("inner")
        norms, floors, in_own_cone = (
            cone_queries[name].to_numpy() for name in ("length", "floor", "home")
        )
        chunks = [cone_queries.slice(0, 0)]
        axes = _unit_vectors(cones)
        center_dists = np.sqrt(np.maximum(2 - 2 * axes @ axes.T, 0))
        for rows, angles in _iter_center_angles(cone_queries, cones):
            min_angles = np.maximum(
                angles - cones["angle"].to_numpy(),
                _min_angles_to_cones(angles, center_dists),
            )
            max_cosines = np.cos(np.minimum(min_angles, math.pi / 2))
            upper_bounds = norms[rows, None] * cones["length"].to_numpy() * max_cosines
            nearest = angles.round(6).argmin(axis=1, keepdims=True)
            is_own_child = in_own_cone[rows, None] & (np.arange(len(cones)) == nearest)
            can_improve = upper_bounds > floors[rows, None] + _TOLERANCE
            row_idx, cone_idx = np.nonzero(
                can_improve & is_own_child if own_cone else can_improve
            )
            chunk = cone_queries.drop_columns(["cone", "home"]).take(rows[row_idx])
            chunk = chunk.append_column("cone", cones["inner"].take(cone_idx))
            chunks.append(
                chunk.append_column("home", pa.array(is_own_child[row_idx, cone_idx]))
            )
        return pa.concat_tables(chunks, promote_options="default")

    routed = queries.withColumns({"cone": lit(0).cast("long"), "home": lit(True)})
    for cones in levels:
        routed = _apply_per_cone(
            routed, cones, route_to_children, routed.schema.toDDL()
        )
    return routed.where(col("home") == own_cone)


def _min_angles_to_cones(angles: np.ndarray, center_dists: np.ndarray) -> np.ndarray:
    """Return a lower bound on the angle between each query and any member of each cone.

    A member is at least as close to its own center as to the query's nearest center, so it lies
    beyond the hyperplane bisecting the two. ``angles`` holds the query-to-center angles and
    ``center_dists`` the pairwise Euclidean distances between the unit-length centers.
    """
    cosines = np.cos(angles)
    margin = cosines.max(axis=1, keepdims=True) - cosines - 2 * _TOLERANCE
    return np.arcsin(
        np.clip(margin / (center_dists[angles.argmin(axis=1)] + _TOLERANCE), 0, 1)
    )


def _apply_per_cone(
    left: DataFrame, right: DataFrame, func: Callable, schema: str
) -> DataFrame:
    """Cogroup both sides by ``cone``, apply ``func`` to each tile, and materialize the result."""
    tiling = tile(left, right, ["cone"], TILE_SIDE)
    n_partitions = task_count(
        left.sparkSession, tiling.n_rows_in_and_out / TILE_SIDE**2
    )
    left_grouped, right_grouped = (
        side.repartition(n_partitions, *tiling.keys).groupBy(*tiling.keys)
        for side in (tiling.left, tiling.right)
    )
    columns = left.columns
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_to_tile(left_tile: pa.Table, right_tile: pa.Table) -> pa.Table:
        # Cast because computed vectors have non-nullable elements, which DDL cannot express.
        return (
            func(left_tile.select(columns), right_tile)
            .select(arrow_schema.names)
            .cast(arrow_schema)
        )

    return materialize(
        left_grouped.cogroup(right_grouped).applyInArrow(apply_to_tile, schema)
    )


def best_matches(queries: pa.Table, targets: pa.Table, n: int) -> pa.Table:
    """Return up to ``n`` top targets per query that score above ``floor`` and aren't ``banned``."""
    targets = targets.sort_by([("length", "descending")])
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0), np.empty(0, int))]
    if len(queries) and len(targets):
        query_matrix = _to_matrix(queries)
        target_matrix = _to_matrix(targets)
        floors = queries["floor"].to_numpy()
        banned = _excluded_indices(queries, targets)
        for start in range(0, len(queries), _SLAB):
            rows = slice(start, start + _SLAB)
            block_banned = banned[
                :, slice(*np.searchsorted(banned[0], [start, rows.stop]))
            ] - [[start], [0]]
            scores, top_idx = _scan_top_scores(
                query_matrix[rows], floors[rows], target_matrix, block_banned, n
            )
            row, position = np.nonzero(top_idx >= 0)
            results.append(
                (
                    start + row,
                    top_idx[row, position],
                    scores[row, position],
                    position + 1,
                )
            )
    query_idx, target_idx, score, rank = map(np.concatenate, zip(*results))
    return pa.table(
        {
            "query": queries["query"].take(query_idx),
            "target": targets["target"].take(target_idx),
            "score": score,
            "rank": rank.astype(np.int32),
        }
    )


def _excluded_indices(queries: pa.Table, targets: pa.Table) -> np.ndarray:
    """Return the excluded (query, target) row indices as a 2 x N array, sorted by query index."""
    if "banned" not in queries.column_names:
        return np.empty((2, 0), int)
    banned_lists = queries["banned"].combine_chunks()
    target_idx = (
        pc.index_in(banned_lists.flatten(), targets["target"]).fill_null(-1).to_numpy()
    )
    return np.stack([banned_lists.value_parent_indices().to_numpy(), target_idx])[
        :, target_idx >= 0
    ]


def _scan_top_scores(
    queries: np.ndarray,
    floors: np.ndarray,
    targets: np.ndarray,
    banned: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` scores and target indices (-1 unless above the floor).

    ``targets`` must be sorted by descending norm, so a query can stop early once even a perfectly
    aligned target could no longer enter its top ``k``.
    """
    query_norms = np.linalg.norm(queries, axis=1)
    top_scores = np.repeat(floors[:, None], k, axis=1)
    top_idx = np.full(top_scores.shape, -1)
    for start in range(0, len(targets), _SLAB):
        block = targets[start : start + _SLAB]
        thresholds = top_scores.min(axis=1)
        is_active = query_norms * np.linalg.norm(block[0]) > thresholds
        rows = np.flatnonzero(is_active)
        if len(rows) == 0:
            break
        scores = queries[rows] @ block.T
        query_idx, target_idx = banned[
            :, (banned[1] // _SLAB == start // _SLAB) & is_active[banned[0]]
        ]
        scores[np.searchsorted(rows, query_idx), target_idx - start] = -np.inf
        improves = scores.max(axis=1) > thresholds[rows]
        rows = rows[improves]
        candidates = np.hstack([top_scores[rows], scores[improves]])
        selected = np.argpartition(candidates, -k, axis=1)[:, -k:]
        previous_idx = np.take_along_axis(
            top_idx[rows], np.minimum(selected, k - 1), axis=1
        )
        top_idx[rows] = np.where(selected < k, previous_idx, start + selected - k)
        top_scores[rows] = np.take_along_axis(candidates, selected, axis=1)
    top_idx[top_scores <= floors[:, None]] = -1
    order = np.argsort(-top_scores, axis=1)
    return np.take_along_axis(top_scores, order, axis=1), np.take_along_axis(
        top_idx, order, axis=1
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(len(table), -1)


def _unit_vectors(table: pa.Table) -> np.ndarray:
    """L2-normalize the vectors. Zero vectors always score 0, so they get an arbitrary direction."""
    vectors = _to_matrix(table)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    fallback = np.full(vectors.shape, vectors.shape[1] ** -0.5)
    return np.divide(vectors, norms, out=fallback, where=norms > 0)


def _iter_center_angles(
    table: pa.Table, centers: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of each block and the angles from those rows to all centers."""
    axes = _unit_vectors(centers).T
    for start in range(0, len(table), _SLAB):
        cosines = _unit_vectors(table.slice(start, _SLAB)) @ axes
        yield start + np.arange(len(cosines)), np.arccos(np.clip(cosines, -1, 1))
