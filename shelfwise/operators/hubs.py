"""Skew handling for similarity: derive edges through hubs without materializing their pairs.

A *hub* is a heavy user, who links every pair of their books, or a bestseller, which links every
pair of its raters. A hub's pair count is quadratic, but the pairs are highly redundant: *members*
with identical cells in all hubs form an equivalence class, called a *kind*, and unless two members
also co-occur outside the hubs, their similarity depends only on their kinds. So only the other
pairs are materialized as edges, and the hubs' cells are broadcast.

The broadcast size is capped. A long rating history that doesn't fit uses the regular self-join.
"""

from collections.abc import Callable, Hashable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    inline,
    lit,
    sort_array,
    struct,
)

from shelfwise.functions.numeric import ratio_or_zero_array, round_score_array
from shelfwise.operators.matrix import CELL_SUM_COLUMNS, Axis
from shelfwise.operators.similarity import (
    PAIR,
    symmetrize_pairs,
    co_ratings,
    co_ratings_for_pairs,
    cosine_terms,
    count_co_ratings,
    sum_terms,
)
from shelfwise.operators.skew import materialize_in_passes, task_count
from shelfwise.shipping import register_pickle_by_value
from shelfwise.storage.scratch import materialize

# A rating history with more cells than this is a hub, subject to the two overall limits below.
HUB_SIZE = 512
MAX_HUBS = 256
MAX_HUB_CELLS = 1_000_000
# Sentinel similarity for two ids that are not neighbors. Overrides the value their kinds imply.
UNLINKED = -1.0

_REMEMBERED_BYTES = 32 << 20
_LINKS_AT_A_TIME = 200_000

# (kind, total, weight, count), aggregated over one source's steps to the members of that kind.
PathStep = tuple[int, float, float, int]

register_pickle_by_value(__name__)


class Hubs(NamedTuple):
    """An axis's hubs: their sizes, all ``members``, and the broadcast data for ``KindTable``."""

    sizes: dict[Hashable, int]
    members: DataFrame
    kinds: Broadcast


def find_hubs(cells: DataFrame, axis: Axis) -> Hubs | None:
    """Return the hubs that link the ids of an axis, or ``None`` if there are none."""
    history_sizes = cells.groupBy(axis.across).count()
    candidates = history_sizes.where(col("count").between(HUB_SIZE + 1, MAX_HUB_CELLS))
    sizes, remaining_cells = {}, MAX_HUB_CELLS
    for hub, size in (
        candidates.orderBy(desc("count"), axis.across).limit(MAX_HUBS).collect()
    ):
        if size <= remaining_cells:
            sizes[hub] = size
            remaining_cells -= size
    if not sizes:
        return None
    cell = struct(col(axis.across).alias("hub"), *CELL_SUM_COLUMNS)
    members = materialize(
        cells.where(col(axis.across).isin(*sizes))
        .groupBy(axis.id)
        .agg(sort_array(collect_list(cell)).alias("cells"))
    )
    ids_desc = sort_array(collect_list(axis.id), asc=False).alias("ids")
    kinds = (
        members.groupBy("cells").agg(ids_desc, F.max(axis.id).alias("first")).toArrow()
    )
    broadcast_kinds = cells.sparkSession.sparkContext.broadcast(kinds.sort_by("first"))
    return Hubs(sizes, members.select(axis.id), broadcast_kinds)


def compute_non_hub_edges(
    hubs: Hubs, cells: DataFrame, axis: Axis, *sums: str
) -> DataFrame:
    """Return the edges between ids that co-occur outside hubs, which kinds alone cannot give.

    Their similarity includes the hubs' contribution. It is ``UNLINKED`` for ids that are not
    neighbors and for each member's self-loop. ``sums`` names extra columns to select from the
    similarity table.
    """
    in_hub = col(axis.across).isin(*hubs.sizes)
    non_hub_cells = cells.where(~in_hub)
    member_cells = materialize(non_hub_cells.join(hubs.members, axis.id, "left_semi"))
    member_pairs = co_ratings(member_cells, axis, []).select(*PAIR).distinct()
    hub_terms = materialize(
        cosine_terms(co_ratings_for_pairs(member_pairs, cells.where(in_hub), axis))
    )
    pair_sums = sum_terms(
        cosine_terms(co_ratings(non_hub_cells, axis)).unionByName(hub_terms)
    )
    similarity = (
        f"if(similarity >= 0 AND NOT isnan(similarity), similarity, {UNLINKED}d)"
    )
    pairs = pair_sums.selectExpr(*PAIR, f"{similarity} AS similarity", *sums)
    self_loops = hubs.members.select(
        axis.id, axis.id, lit(UNLINKED), *[lit(0) for _ in sums]
    )
    return symmetrize_pairs(
        materialize_in_passes(pairs, "id_a", count_co_ratings(non_hub_cells, axis))
    ).union(self_loops)


def get_listed_members(hubs: Hubs, edges: DataFrame) -> DataFrame:
    """Return each member as ``source``, with the members it has non-hub edges to as ``listed``."""
    for endpoint in ("source", "target"):
        edges = edges.join(
            broadcast(hubs.members.toDF(endpoint)), endpoint, "left_semi"
        )
    return edges.groupBy("source").agg(collect_list("target").alias("listed"))


def with_hub_links(
    hubs: Hubs, df: DataFrame, k: int | None = None, rounded: bool = False
) -> DataFrame:
    """Replace each ``source``'s ``listed`` ids with its other ``links``, most similar first.

    These are all neighbors connected to it only through hubs, or the top ``k`` of them. They are
    expanded map-side, so they should be consumed before the next shuffle.
    """
    broadcast_kinds, [id_column] = hubs.kinds, hubs.members.columns

    def add_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_by_kind = broadcast_kinds.value["ids"].combine_chunks()
        ids = ids_by_kind.flatten().sort()

        def encode_ids(values: pa.Array) -> np.ndarray:
            return pc.index_in(values, ids).fill_null(-1).to_numpy()

        encoded_ids = pa.ListArray.from_arrays(
            ids_by_kind.offsets, encode_ids(ids_by_kind.flatten())
        )
        kind_table = KindTable(
            pa.table({"cells": broadcast_kinds.value["cells"], "ids": encoded_ids})
        )
        for batch in filter(len, batches):
            source_kinds = kind_table.of(encode_ids(batch["source"]))
            offsets = batch["listed"].offsets.to_numpy()
            listed_ids = encode_ids(batch["listed"].values)
            max_links = np.minimum(
                kind_table.most_neighbors[source_kinds], k or len(ids)
            ) * (source_kinds >= 0)
            split_points = (
                np.flatnonzero(np.diff(np.cumsum(max_links) // _LINKS_AT_A_TIME)) + 1
            )
            for start, stop in pairwise([0, *split_points, len(batch)]):
                row_links = [
                    (np.empty(0), np.empty(0, np.int32), np.empty(0, np.int64))
                ]
                counts = np.zeros(stop - start + 1, np.int32)
                for row in start + np.flatnonzero(source_kinds[start:stop] >= 0):
                    row_links.append(
                        kind_table.links(
                            source_kinds[row],
                            listed_ids[offsets[row] : offsets[row + 1]],
                            k,
                        )
                    )
                    counts[row - start + 1] = len(row_links[-1][0])
                similarity, target, support = map(np.concatenate, zip(*row_links))
                similarity = round_score_array(similarity) if rounded else similarity
                fields = {
                    "similarity": similarity,
                    id_column: ids.take(target),
                    "support": support,
                }
                links = pa.record_batch(fields).to_struct_array()
                links = pa.ListArray.from_arrays(np.cumsum(counts), links)
                yield batch[start:stop].drop_columns("listed").append_column(
                    "links", links
                )

    passthrough_schema = df.drop("listed").schema.toDDL()
    return df.mapInArrow(add_links, f"{passthrough_schema}, links {_links_type(hubs)}")


def add_top_hub_edges(hubs: Hubs | None, edges: DataFrame, k: int) -> DataFrame:
    """Add enough hub edges to the non-hub ``edges`` to cover each source's top ``k`` neighbors."""
    if hubs is None:
        return edges
    members = get_listed_members(hubs, edges).repartition(
        task_count(edges.sparkSession), "source"
    )
    hub_edges = with_hub_links(hubs, members, k).select("source", inline("links"))
    valid_edges = edges.where(col("similarity") != UNLINKED)
    return valid_edges.union(
        hub_edges.select("source", *hubs.members.columns, "similarity")
    )


def complete_neighbor_lists(
    hubs: Hubs, neighbor_lists: DataFrame, axis: Axis
) -> DataFrame:
    """Add the hub-only neighbors to neighbor lists built from ``compute_non_hub_edges``."""
    partial_lists = neighbor_lists.select(
        col(axis.id).alias("source"),
        col("neighbors")[axis.id].alias("listed"),
        F.filter("neighbors", lambda neighbor: neighbor["similarity"] != UNLINKED)
        .cast(_links_type(hubs))
        .alias("neighbors"),
    )
    full_lists = with_hub_links(hubs, partial_lists, rounded=True).select(
        col("source").alias(axis.id),
        (F.size("neighbors") + F.size("links")).alias("n_neighbors"),
        sort_array(concat("neighbors", "links"), asc=False).alias("neighbors"),
    )
    return full_lists.where(col("n_neighbors") > 0)


def compute_path_terms(
    similarity: np.ndarray, total: ArrayLike, weight: ArrayLike, n_steps: ArrayLike = 1
) -> list[np.ndarray]:
    """Return each edge's terms for the total, weight, path count and positive-similarity count."""
    n_paths = np.broadcast_to(n_steps, len(similarity))
    return [
        similarity * total,
        similarity * weight,
        n_paths,
        n_paths * (similarity > 0),
    ]


class KindTable:
    """A task-local index over the broadcast table of kinds, each with its ``cells`` and ``ids``."""

    def __init__(self, table: pa.Table):
        cells, ids = (table[name].combine_chunks() for name in ("cells", "ids"))
        self.first_cell = cells.offsets.to_numpy()
        self.first_id = ids.offsets.to_numpy()
        self.kind_of_cell = cells.value_parent_indices().to_numpy()
        hub, *sums = cells.flatten().flatten()
        self.n, self.total, self.squares = map(np.asarray, sums)
        self.hub = hub.dictionary_encode().indices.to_numpy()
        hub_order = np.argsort(self.hub, kind="stable")
        self.cells_of_hub = np.split(hub_order, np.cumsum(np.bincount(self.hub))[:-1])

        self.ids, self.sizes = ids.flatten().to_numpy(), np.diff(self.first_id)
        order = np.argsort(self.ids)
        self.sorted_ids = self.ids[order]
        self.sorted_kinds = ids.value_parent_indices().to_numpy()[order]
        hub_sizes = np.bincount(self.hub, self.sizes[self.kind_of_cell])
        self.most_neighbors = np.bincount(self.kind_of_cell, hub_sizes[self.hub])
        self.most_kinds = np.bincount(
            self.kind_of_cell, np.bincount(self.hub)[self.hub]
        )
        self._known, self._known_bytes = {}, 0

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Return the kind of each id, or -1 if it is not in any hub."""
        positions = np.searchsorted(self.sorted_ids[:-1], ids)
        return np.where(
            self.sorted_ids[positions] == ids, self.sorted_kinds[positions], -1
        )

    def add_terms(self, ids_a: np.ndarray, ids_b: np.ndarray, sums: np.ndarray) -> None:
        """Add the shared hubs' terms to each pair's dot product and squared norms, in place."""
        pairs = np.flatnonzero(self.of(ids_a) >= 0)
        pairs = pairs[self.of(ids_b[pairs]) >= 0]
        kinds_a = self.of(ids_a[pairs])
        kinds_b = self.of(ids_b[pairs]).astype(np.int64)
        cell_keys = self.kind_of_cell.astype(np.int64) << 32 | self.hub
        order = np.argsort(cell_keys)
        cell_keys = cell_keys[order]
        cursor = self.first_cell[kinds_a]
        stop = self.first_cell[kinds_a + 1]
        while len(pairs):
            matched, positions = find_in_sorted(
                kinds_b << 32 | self.hub[cursor], cell_keys
            )
            a, b = cursor[matched], order[positions]
            sums[0, pairs[matched]] += self.total[a] * self.total[b]
            sums[1, pairs[matched]] += self.squares[a] * self.n[b]
            sums[2, pairs[matched]] += self.squares[b] * self.n[a]
            has_next = cursor + 1 < stop
            pairs = pairs[has_next]
            kinds_b = kinds_b[has_next]
            cursor = cursor[has_next] + 1
            stop = stop[has_next]

    def neighbors(self, kind: int) -> tuple[np.ndarray, ...]:
        """Return the sorted neighbor kinds of ``kind``, with hub-only similarity and support."""

        def compute_similarities() -> tuple[np.ndarray, ...]:
            kind_cells = np.arange(*self.first_cell[kind : kind + 2])
            hub_cells = [self.cells_of_hub[hub] for hub in self.hub[kind_cells]]
            a = np.repeat(kind_cells, [len(cells) for cells in hub_cells])
            b = np.concatenate(hub_cells)
            kinds, slot = np.unique(self.kind_of_cell[b], return_inverse=True)
            dot = np.bincount(slot, self.total[a] * self.total[b])
            squares_a = np.bincount(slot, self.squares[a] * self.n[b])
            squares_b = np.bincount(slot, self.squares[b] * self.n[a])
            similarity = ratio_or_zero_array(dot, np.sqrt(squares_a * squares_b))
            support = np.zeros(len(kinds), np.int64)
            np.add.at(support, slot, self.n[a].astype(np.int64) * self.n[b])
            return tuple(
                values[similarity >= 0] for values in (kinds, similarity, support)
            )

        return self._remembered(kind, compute_similarities)

    def links(
        self, kind: int, excluded_ids: np.ndarray, k: int | None
    ) -> tuple[np.ndarray, ...]:
        """Return similarity, id and support of non-excluded neighbors, ranked, up to ``k``."""
        kinds, similarity, support = self.neighbors(int(kind))
        n = len(self.ids) if k is None else 1 << (k + len(excluded_ids)).bit_length()
        ids, positions = self._remembered(
            (int(kind), n), lambda: self.best(kinds, similarity, n)
        )
        selected = np.flatnonzero(
            np.isin(ids, excluded_ids[excluded_ids >= 0], invert=True)
        )[:k]
        return (
            similarity[positions[selected]],
            ids[selected],
            support[positions[selected]],
        )

    def similarity(self, kinds_a: np.ndarray, kinds_b: np.ndarray) -> np.ndarray:
        """Return the hub-only similarity of each pair of kinds, or ``UNLINKED``."""
        result = np.full(len(kinds_a), UNLINKED)
        order = np.argsort(kinds_a)
        distinct_kinds, starts = np.unique(kinds_a[order], return_index=True)
        for kind, pairs in zip(distinct_kinds.tolist(), np.split(order, starts[1:])):
            kinds, similarity, _ = self.neighbors(kind)
            matched, positions = find_in_sorted(kinds_b[pairs], kinds)
            result[pairs[matched]] = similarity[positions]
        return result

    def reach(self, steps: tuple[PathStep, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Return the kinds one hop from ``steps``, and per-member ``compute_path_terms`` sums."""

        def aggregate_paths() -> tuple[np.ndarray, np.ndarray]:
            source_kinds, *step_values = zip(*steps)
            if self.most_kinds.take(source_kinds).sum() > _LINKS_AT_A_TIME:
                return aggregate_incrementally()
            target_kinds, similarities, _ = zip(*map(self.neighbors, source_kinds))
            step_values = np.repeat(
                step_values, [len(kinds) for kinds in target_kinds], axis=1
            )
            kinds, slot = np.unique(np.concatenate(target_kinds), return_inverse=True)
            terms = compute_path_terms(np.concatenate(similarities), *step_values)
            return kinds, _sum_by_slot(slot, terms)

        def aggregate_incrementally() -> tuple[np.ndarray, np.ndarray]:
            sums = np.zeros((4, len(self.sizes)))
            for source_kind, *step_values in steps:
                target_kinds, similarity, _ = self.neighbors(source_kind)
                sums[:, target_kinds] += compute_path_terms(similarity, *step_values)
            kinds = np.flatnonzero(sums[2])
            return kinds, sums[:, kinds]

        return self._remembered(steps, aggregate_paths)

    def members(
        self, kinds: np.ndarray, limit: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each kind's ids, or its ``limit`` highest, and each id's index into ``kinds``."""
        sizes = (
            self.sizes[kinds] if limit is None else np.minimum(self.sizes[kinds], limit)
        )
        positions = np.repeat(np.arange(len(kinds)), sizes)
        offsets = np.repeat(self.first_id[kinds] - np.cumsum(sizes) + sizes, sizes)
        return self.ids[offsets + np.arange(len(positions))], positions

    def best(
        self, kinds: np.ndarray, scores: np.ndarray, n: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``n`` ``members`` by their kind's rounded score, then by highest id."""
        scores = round_score_array(scores)
        n = min(n, len(self.ids))
        top_kind_positions = np.lexsort([-self.ids[self.first_id[kinds]], -scores])[:n]
        ids, positions = self.members(kinds[top_kind_positions], n)
        positions = top_kind_positions[positions]
        top = np.lexsort([-ids, -scores[positions]])[:n]
        return ids[top], positions[top]

    def best_reached(
        self, steps: tuple[PathStep, ...], n: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return at least the top ``n`` members of ``reach`` by weighted mean, if available."""
        kinds, (total, weight, *_) = self.reach(steps)
        n = 1 << int(n).bit_length()
        return self._remembered(
            (steps, n), lambda: self.best(kinds, ratio_or_zero_array(total, weight), n)
        )

    def _remembered(self, key: Hashable, compute: Callable[[], tuple]) -> tuple:
        if (arrays := self._known.get(key)) is None:
            arrays = compute()
            if self._known_bytes > _REMEMBERED_BYTES:
                self._known, self._known_bytes = {}, 0
            self._known[key] = arrays
            self._known_bytes += sum(values.nbytes + 256 for values in arrays)
        return arrays


def find_in_sorted(
    values: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``values`` found in ``sorted_values``, and their positions in it."""
    positions = np.searchsorted(sorted_values[:-1], values)
    matched = np.flatnonzero(
        sorted_values[positions] == values if len(sorted_values) else []
    )
    return matched, positions[matched]


def _links_type(hubs: Hubs) -> str:
    [(id_column, id_type)] = hubs.members.dtypes
    return f"array<struct<similarity: double, {id_column}: {id_type}, support: long>>"


def _sum_by_slot(slot: np.ndarray, terms: list[np.ndarray]) -> np.ndarray:
    return np.array([np.bincount(slot, values) for values in terms], float)
