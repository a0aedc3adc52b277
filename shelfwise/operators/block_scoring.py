"""Exact top-N ranking by weighted mean over two-step paths, without shuffling the paths.

A neighborhood score aggregates paths such as user -> rated book -> similar book. There are a
hundred times more paths than ratings, and nearly all end up outside the top N. Instead of
expanding them with a join and then grouping and sorting them, this module

1. counts each owner's paths,
2. hash-partitions the owners into blocks with a bounded number of paths, co-locating owners that
   share their longest list and splitting the candidates of oversized owners into *shards*,
3. replicates the neighbor lists to the blocks that need them as compressed bundles, once per
   block regardless of how many owners use a list, and
4. aggregates and ranks within each block, emitting only the top rows.

Row, block and task sizes stay bounded regardless of skew. So does the disk usage of replicated
lists, because blocks are scored in waves and each wave's copies are released before the next wave
starts. The lists themselves are shuffled once and reused by all waves.

Second steps through ``Hubs`` are not stored in lists. Each block aggregates them by candidate kind.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_set,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    shiftright,
    when,
    xxhash64,
)

from shelfwise.functions.hashing import hash_bucket
from shelfwise.functions.numeric import (
    DECIMALS,
    power_of_two_floor,
    ratio_or_zero_array,
    round_score_array,
    sum_or_zero,
)
from shelfwise.operators.hubs import (
    UNLINKED,
    Hubs,
    KindTable,
    PathStep,
    find_in_sorted,
    compute_path_terms,
)
from shelfwise.operators.ordered_keys import OrderedKeys
from shelfwise.operators.packed_lists import (
    HIGHEST,
    bundle,
    cut,
    pack,
    unbundle,
    unpack,
)
from shelfwise.operators.ranking import top_n_per_group
from shelfwise.operators.skew import (
    materialize_in_passes,
    salted_lookup,
    task_count,
    tiled_join,
)
from shelfwise.shipping import register_pickle_by_value
from shelfwise.storage.scratch import materialize, releasing_shuffles

# Worker memory: about 100 bytes per path of the shard being summed, and 30 per path of a block.
PATHS_PER_SHARD = 1_000_000
PATHS_PER_BLOCK = 3_000_000
BLOCKS_PER_WAVE = 512
# Approximate upper bound on the copies of a list row that one task produces.
COPIES_PER_TILE = 128

# Score a block's owners in small batches so that their paths fit in the CPU cache.
_PATHS_AT_A_TIME = 30_000
_PACKED_ROWS_PER_TASK = 20_000
_BUNDLED_ROWS_PER_TASK = 50_000
_BLOCKS_PER_TASK = 4
# A step, exclusion or result row uses as much memory in a block as this many paths.
_PATHS_PER_ROW = 4
_LIST = ["via", "model", "piece"]

register_pickle_by_value(__name__)


class ScoringPaths(NamedTuple):
    """The two steps of one model: ``owner`` to ``via``, and ``via`` to ``candidate``.

    Both have a ``total`` and a ``weight``, which are multiplied along a path. A candidate's score
    is the sum of its paths' totals divided by the sum of their weights. If the candidates are
    already encoded as keys, the second steps may be supplied as ``packed`` lists.
    """

    first: DataFrame
    second: DataFrame
    packed: bool = False


def top_weighted_means(
    models: Mapping[str, ScoringPaths],
    n: int,
    exclude: DataFrame | None = None,
    hubs: Hubs | None = None,
) -> DataFrame:
    """Return the top ``n`` candidates for each owner, omitting the pairs in ``exclude``.

    The result has ``owner``, ``candidate``, one score column named after each model (null if it
    has no path), their mean as ``score``, ``n_paths`` and ``rank``. Ties go to the bytewise higher
    candidate. Candidates are strings or ``OrderedKeys``; the latter avoids a join on the second
    steps. ``hubs`` apply to the first model, whose second steps must then come from
    ``compute_non_hub_edges``.
    """
    second_steps = [paths.second for paths in models.values() if not paths.packed]
    keys = None
    if second_steps and dict(second_steps[0].dtypes)["candidate"] != "int":
        keys = OrderedKeys(
            reduce(DataFrame.union, [df.select("candidate") for df in second_steps])
        )

    lists = _union_model_tables([_pack_lists(paths, keys) for paths in models.values()])
    steps = _union_model_tables(
        [_select_numeric_columns(paths.first, "owner") for paths in models.values()]
    )
    steps = steps.withColumn("banned", lit(None).cast("int"))
    if exclude is not None:
        exclusions = materialize(keys.encode(exclude, "candidate")) if keys else exclude
        exclusions = _reverse_candidate_order(exclusions).selectExpr(
            "owner", "candidate AS banned"
        )
        steps = steps.unionByName(exclusions, allowMissingColumns=True)

    top_n, *sharded_results = (
        _score_in_waves(*assignment, list(models), n, hubs)
        for assignment in _place(steps, lists, n, hubs)
    )
    for shard_top_n in sharded_results:
        top_n = top_n.unionByName(
            top_n_per_group(shard_top_n, ["owner"], "score", "candidate", n)
        )
    return keys.decode(top_n, "candidate") if keys else top_n


def all_weighted_means(
    paths: ScoringPaths, keys: OrderedKeys, hubs: Hubs | None = None
) -> DataFrame:
    """Return the ``score`` of every ``owner`` and ``candidate``, decoding candidates with ``keys``.

    The scores far outnumber the lists, so they are streamed from the blocks without being
    materialized. They are shuffled only if the ids are too large to broadcast and must be joined.
    """
    lists = _union_model_tables([_pack_lists(paths)])
    steps = _union_model_tables(
        [_select_numeric_columns(paths.first, "owner")]
    ).withColumn("banned", lit(None).cast("int"))
    ids, kinds = keys.broadcast(), hubs and hubs.kinds
    candidate_type = dict(keys.table.dtypes)["_id"] if ids else "int"
    schema = (
        f"owner {dict(steps.dtypes)['owner']}, candidate {candidate_type}, score double"
    )

    def score_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        step_rows = table.filter(table["bundle"].is_null())
        bundles = table.filter(table["bundle"].is_valid())
        block = _ScoringBlock(
            step_rows, bundles, ["score"], HIGHEST, kinds and KindTable(kinds.value)
        )
        yield from block.scores(ids and ids.value)

    results = []
    for assigned_steps, n_blocks, list_pieces in _place(steps, lists, 0, hubs):
        n_tasks = task_count(steps.sparkSession, n_blocks / _BLOCKS_PER_TASK)
        block_steps = materialize(assigned_steps)
        with _list_replicator(list_pieces) as replicate:
            block_rows = block_steps.unionByName(
                replicate(block_steps), allowMissingColumns=True
            )
        blocks = block_rows.repartitionById(n_tasks, "block").groupBy("block")
        results.append(blocks.applyInArrow(score_block, schema))
    scored = reduce(DataFrame.union, results)
    return scored if ids else keys.decode(scored, "candidate")


def _pack_lists(paths: ScoringPaths, keys: OrderedKeys | None = None) -> DataFrame:
    if paths.packed:
        return paths.second
    entries = _select_numeric_columns(paths.second, "candidate")

    def encode_candidates(df: DataFrame) -> DataFrame:
        return _reverse_candidate_order(keys.encode(df, "candidate") if keys else df)

    with releasing_shuffles(entries.sparkSession):
        n_entries = entries.count()
    return materialize_in_passes(
        entries,
        "via",
        n_entries,
        lambda df, n_tasks: pack(encode_candidates(df), n_tasks),
    )


def _place(
    steps: DataFrame, lists: DataFrame, n: int, hubs: Hubs | None
) -> Iterator[tuple[DataFrame, int, DataFrame]]:
    """Assign each step to a ``block`` and yield ``(steps, n_blocks, lists)``.

    Yields once for the unsharded owners, then once for the sharded owners if there are any.
    """
    owners = materialize(_count_paths(steps, lists, n, hubs))
    unsharded = owners.where(col("shards") == 1)
    sharded = owners.where(col("shards") > 1)
    yield *_assign_owner_blocks(steps, unsharded), lists
    if cost_by_shard_count := dict(sharded.groupBy("shards").sum("room").collect()):
        sharded_steps = materialize(
            steps.join(materialize(sharded.select("owner", "shards")), "owner")
        )
        sharded_steps, list_pieces = _shard_lists(
            sharded_steps.drop("piece"), lists.drop("piece"), hubs
        )
        yield *_assign_shard_blocks(sharded_steps, cost_by_shard_count), list_pieces


def _select_numeric_columns(df: DataFrame, endpoint_col: str) -> DataFrame:
    return df.selectExpr(
        endpoint_col, "via", "double(total) AS total", "double(weight) AS weight"
    )


def _reverse_candidate_order(df: DataFrame) -> DataFrame:
    """Reverse the sort order of the candidate keys. Applying this twice restores the keys."""
    return df.withColumn("candidate", HIGHEST - col("candidate"))


def _union_model_tables(tables: Sequence[DataFrame]) -> DataFrame:
    """Union the steps or lists of all models. ``piece`` 1 denotes an unsharded list."""
    labelled = [
        table.withColumns({"model": lit(model), "piece": lit(1)})
        for model, table in enumerate(tables)
    ]
    return reduce(DataFrame.unionByName, labelled)


def _count_paths(
    steps: DataFrame, lists: DataFrame, n: int, hubs: Hubs | None
) -> DataFrame:
    """Compute the ``longest`` list, ``shards`` and memory cost (``room``) of each owner with a path.

    A list's id holds its size in the upper 32 bits and a hash in the lower 32. Shard counts are
    powers of two, so there are at most 31 distinct counts and few ways in which a list is split.
    A step to a hub member goes to every shard and can fill its top N, however short the list.
    """
    vias = lists.selectExpr("via", "model", "size", "false AS in_hub")
    if hubs:
        vias = vias.union(
            hubs.members.selectExpr("*", "0 AS model", "0 AS size", "true AS in_hub")
        )
    aggregates = F.sum("size").alias("size"), bool_or("in_hub").alias("in_hub")
    list_sizes = materialize(vias.groupBy("via", "model").agg(*aggregates))
    list_id_expr = (
        f"shiftleft(least(size, {HIGHEST}), 32) + pmod(xxhash64(via, model), {2**32})"
    )
    min_shards = ceil((col("paths") + col("rows")) / PATHS_PER_SHARD)
    result_count_expr = f"least({n} * bigint(shards), if(to_hubs = 0, paths, NULL))"
    row_count_expr = (
        f"least(rows * shards, rows + paths + to_hubs * shards) + {result_count_expr}"
    )
    return (
        steps.join(list_sizes, ["via", "model"])
        .selectExpr("owner", "size", "in_hub", f"{list_id_expr} AS list")
        .unionByName(steps.select("owner"), allowMissingColumns=True)
        .groupBy("owner")
        .agg(
            F.sum("size").alias("paths"),
            F.max("list").alias("longest"),
            count_if(isnull("list")).alias("rows"),
            count_if("in_hub").alias("to_hubs"),
        )
        .where(col("paths") > 0)
        .withColumn("shards", power_of_two_floor(2 * min_shards - 1).cast("int"))
        .selectExpr(
            "owner",
            "longest",
            "shards",
            f"paths + {_PATHS_PER_ROW} * ({row_count_expr}) AS room",
        )
    )


def _assign_owner_blocks(steps: DataFrame, owners: DataFrame) -> tuple[DataFrame, int]:
    """Assign a ``block`` to the steps of unsharded owners and return them with the block count.

    Owners with the same longest list are co-located to share one copy of it, in groups sized to a
    fraction of a block.
    """
    list_size = shiftright("longest", 32)
    n_parts = ceil(col("rest") / greatest(list_size, lit(PATHS_PER_BLOCK / 8)))
    groups = owners.groupBy("longest").agg(F.sum(col("room") - list_size).alias("rest"))
    groups = materialize(groups.withColumn("parts", n_parts))
    [total_cost] = groups.agg(
        sum_or_zero(col("rest") + col("parts") * list_size)
    ).first()
    n_blocks = _compute_block_count(steps, total_cost)
    block = hash_bucket(n_blocks, "longest", hash_bucket(col("parts"), "owner"))
    owner_blocks = owners.join(groups, "longest").select("owner", block.alias("block"))
    return steps.join(owner_blocks, "owner"), n_blocks


def _shard_lists(
    steps: DataFrame, lists: DataFrame, hubs: Hubs | None
) -> tuple[DataFrame, DataFrame]:
    """Split the lists referenced by the steps by ``shard`` and emit one step per piece.

    A step to a hub member is replicated to every shard, even those where its list has no piece.
    """
    requests = materialize(steps.select("via", "model", "shards").dropna().distinct())
    lists = materialize(cut(_replicate_lists(lists, requests, ["via", "model"])))
    n_shards = power_of_two_floor(col("piece")).cast("int").alias("shards")
    pieces = lists.select(*_LIST)
    if hubs:
        hub_requests = requests.join(hubs.members.toDF("via"), "via", "left_semi")
        all_pieces_expr = "explode(sequence(shards, 2 * shards - 1))"
        pieces = pieces.union(hub_requests.selectExpr("via", "model", all_pieces_expr))
    pieces = materialize(pieces.distinct().select("*", n_shards))
    sharded_steps = steps.join(pieces, ["via", "model", "shards"])
    sharded_steps = sharded_steps.withColumn("shard", expr("piece - shards"))
    exclusions = steps.where(isnotnull("banned")).withColumn(
        "shard", expr("banned % shards")
    )
    return sharded_steps.unionByName(exclusions, allowMissingColumns=True), lists


def _assign_shard_blocks(
    steps: DataFrame, cost_by_shard_count: Mapping[int, int]
) -> tuple[DataFrame, int]:
    """Assign a ``block`` to the sharded steps and return them with the block count.

    Shards of the same owner always go to different blocks.
    """
    total_cost = sum(cost_by_shard_count.values())
    target_blocks = _compute_block_count(steps, total_cost)
    block = lit(None)
    n_blocks = 0
    for n_shards, cost in cost_by_shard_count.items():
        n_buckets = math.ceil(target_blocks * cost / total_cost / n_shards)
        shard_block = (
            n_blocks + hash_bucket(n_buckets, "owner") * n_shards + col("shard")
        )
        block = when(col("shards") == n_shards, shard_block).otherwise(block)
        n_blocks += n_buckets * n_shards
    return steps.withColumn("block", block).drop("shards", "shard"), n_blocks


def _compute_block_count(steps: DataFrame, total_cost: int) -> int:
    min_blocks = math.ceil(total_cost / PATHS_PER_BLOCK)
    return max(min_blocks, task_count(steps.sparkSession, min_blocks))


def _replicate_lists(
    lists: DataFrame, requests: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    return tiled_join(
        requests, lists, join_keys, COPIES_PER_TILE, _PACKED_ROWS_PER_TASK
    )


def _score_in_waves(
    steps: DataFrame,
    n_blocks: int,
    lists: DataFrame,
    models: list[str],
    n: int,
    hubs: Hubs | None,
) -> DataFrame:
    """Compute the top candidates per owner and shard, materializing one wave of blocks at a time."""
    steps, wave_results = materialize(steps), []
    wave_size = math.ceil(n_blocks / math.ceil(n_blocks / BLOCKS_PER_WAVE))
    with _list_replicator(lists, cache=n_blocks > wave_size) as replicate:
        for first_block in range(0, n_blocks, wave_size):
            wave_steps = steps.withColumn("block", col("block") - first_block)
            wave_steps = wave_steps.where(col("block").between(0, wave_size - 1))
            wave_results.append(
                materialize(
                    _score_blocks(
                        wave_steps, wave_size, replicate(wave_steps), models, n, hubs
                    )
                )
            )
    return _reverse_candidate_order(reduce(DataFrame.union, wave_results))


@contextmanager
def _list_replicator(
    lists: DataFrame, cache: bool = False
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that bundles each list once for every ``block`` whose steps reference it.

    The join key is a hash. A collision is harmless: the block just receives an unused list.
    """
    join_key = xxhash64(*_LIST).alias("name")
    keyed_lists = lists.select("*", join_key)
    key_casts = {
        column: col(column).cast(lists.schema[column].dataType) for column in _LIST
    }

    def replicate(steps: DataFrame) -> DataFrame:
        requests = steps.dropna(subset=_LIST).withColumns(key_casts).groupBy(join_key)
        return bundle(
            join_lists(
                requests.agg(collect_set("block").cast("array<int>").alias("blocks"))
            )
        )

    with salted_lookup(
        keyed_lists, "name", COPIES_PER_TILE, _BUNDLED_ROWS_PER_TASK, cache
    ) as join_lists:
        yield replicate


def _score_blocks(
    steps: DataFrame,
    n_blocks: int,
    copies: DataFrame,
    models: list[str],
    n: int,
    hubs: Hubs | None,
) -> DataFrame:
    n_tasks = task_count(steps.sparkSession, n_blocks / _BLOCKS_PER_TASK)
    kinds = hubs and hubs.kinds

    def group_by_block(df: DataFrame) -> GroupedData:
        return df.repartitionById(n_tasks, "block").groupBy("block")

    owner_type = dict(steps.dtypes)["owner"]
    score_fields = "".join(f"{name} double, " for name in models)
    return (
        group_by_block(steps)
        .cogroup(group_by_block(copies))
        .applyInArrow(
            lambda step_rows, bundles: _ScoringBlock(
                step_rows, bundles, models, n, kinds and KindTable(kinds.value)
            ).best(),
            f"owner {owner_type}, candidate int, {score_fields}score double, n_paths int, rank int",
        )
    )


class _ScoringBlock:
    """In-memory scorer for the steps and lists of one block, with owners encoded as indexes.

    An (owner, candidate) pair is encoded as the integer ``owner << 32 | candidate``, so sorting
    pairs groups them by owner and puts each owner's candidates in tie-break order.
    """

    def __init__(
        self,
        steps: pa.Table,
        copies: pa.Table,
        models: Sequence[str],
        n: int,
        kinds: KindTable | None,
    ):
        self.models, self.n, self.kinds = models, n, kinds
        lists = unbundle(copies)
        vias = lists["via"].unique()

        def encode_list_keys(table: pa.Table) -> np.ndarray:
            model, piece = (
                table[name].fill_null(0).to_numpy() for name in ("model", "piece")
            )
            return (
                _find_first_indexes(table["via"], vias) * len(models) + model
            ) << 32 | piece

        lists = lists.take(
            np.lexsort([lists["first"].to_numpy(), encode_list_keys(lists)])
        )
        self.candidate, self.place, self.numbers = unpack(lists)

        self.owners = steps["owner"].unique()
        owner = _find_first_indexes(steps["owner"], self.owners)
        excluded = steps["banned"].fill_null(-1)
        is_exclusion = excluded.to_numpy() >= 0
        self.banned = np.sort((owner << 32 | excluded.to_numpy())[is_exclusion])
        self.n_banned = np.bincount(owner[is_exclusion], minlength=len(self.owners))

        # After sorting, each list's rows are contiguous, and so are its entries.
        offsets = np.append(0, np.cumsum(lists["size"].to_numpy()))
        list_keys = encode_list_keys(lists)
        step_keys = encode_list_keys(steps)
        start, stop = (
            offsets[np.searchsorted(list_keys, step_keys, side)]
            for side in ("left", "right")
        )
        order = np.lexsort([stop - start, owner])
        kind = self._kind_of_via(steps)
        order = order[((start < stop) | (kind >= 0))[order]]
        self.owner_of_step = owner[order]
        self.first_entry = start[order]
        self.fan_out = (stop - start)[order]
        self.kind_of_step = kind[order]
        steps = steps.select(["model", "piece", "total", "weight"]).take(order)
        self.steps = {name: steps[name].to_numpy() for name in steps.column_names}

        total = self.numbers["total"]
        weight = self.numbers["weight"]
        has_unit_ratio = (total == weight) & (weight > 1e-9) & (weight < 1e9)
        self.special = np.flatnonzero(~has_unit_ratio[self.place])
        self.is_probed = self._worth_probing()
        self.overruled, self.presumed = (
            self._overruled(lists) if kinds else (None, None)
        )

    def best(self) -> pa.Table:
        """Return the top ``n`` candidates for each owner."""
        n_scanned = np.where(
            self.is_probed, self.n + self._in_list(self.special), self.fan_out
        )
        batches = self._batches(n_scanned + self.n * (self.kind_of_step >= 0))
        return pa.Table.from_batches(map(self._best_of, batches))

    def scores(self, ids: pa.Array | None) -> Iterator[pa.RecordBatch]:
        """Yield all scores in batches of owners, decoding the candidate keys if ``ids`` is given."""
        n_paths = self.fan_out.astype(float)
        is_hub_step = self.kind_of_step >= 0
        if self.kinds:
            n_paths[is_hub_step] += self.kinds.most_neighbors[
                self.kind_of_step[is_hub_step]
            ]
        for pairs, sums in map(self._sums_of, self._batches(n_paths)):
            keys = (HIGHEST - (pairs & HIGHEST)).astype(np.int32)
            yield pa.record_batch(
                {
                    "owner": self.owners.take(pairs >> 32),
                    "candidate": keys if ids is None else ids.take(keys),
                    "score": round_score_array(ratio_or_zero_array(*sums[:2, 0])),
                }
            )

    def _batches(self, n_paths: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of step indexes sized by each step's path count, never splitting an owner."""
        cumulative_paths = np.cumsum(np.bincount(self.owner_of_step, n_paths))
        for start, stop in _find_run_bounds(
            cumulative_paths[self.owner_of_step] // _PATHS_AT_A_TIME
        ):
            yield np.arange(start, stop)

    def _kind_of_via(self, table: pa.Table) -> np.ndarray:
        if self.kinds is None:
            return np.full(len(table), -1)
        via, model = (table[name].fill_null(-1).to_numpy() for name in ("via", "model"))
        return np.where(model == 0, self.kinds.of(via), -1)

    def _overruled(self, lists: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the list entries that override a hub edge, and the similarities of those edges."""
        source_kinds = np.repeat(
            self._kind_of_via(lists).astype(np.int32), lists["size"].to_numpy()
        )
        entries = np.flatnonzero(source_kinds >= 0)
        target_kinds = self.kinds.of(HIGHEST - self.candidate[entries])
        entries = entries[target_kinds >= 0]
        target_kinds = target_kinds[target_kinds >= 0]
        hub_similarity = self.kinds.similarity(source_kinds[entries], target_kinds)
        return (
            entries[hub_similarity != UNLINKED],
            hub_similarity[hub_similarity != UNLINKED],
        )

    def _in_list(self, entries: np.ndarray, skip: int = 0) -> np.ndarray:
        """Count the sorted ``entries`` in each step's list, ignoring its first ``skip`` positions."""
        start = self.first_entry + skip
        stop = self.first_entry + self.fan_out
        return np.searchsorted(entries, stop) - np.searchsorted(entries, start)

    def _worth_probing(self) -> np.ndarray:
        """Return a mask of the steps whose list is longer than anything ``_probe`` could read from it.

        At most one step per owner can qualify. The list must have no duplicate candidates, and the
        step's mean must round to the same score despite floating-point error. An owner that reaches
        a hub can have further paths to any candidate, so their lists are always scanned in full.
        """
        owner_paths = np.bincount(self.owner_of_step, self.fan_out, len(self.owners))
        n_other = (owner_paths + self.n_banned)[self.owner_of_step] - self.fan_out
        is_long = self.fan_out > 2 * (n_other + self.n + self._in_list(self.special))
        is_distinct = (
            self._in_list(np.flatnonzero(np.diff(self.candidate) <= 0) + 1, 1) == 0
        )
        with np.errstate(all="ignore"):
            scaled_mean = self.steps["total"] / self.steps["weight"] * 10.0**DECIMALS
            is_stable = (np.abs(scaled_mean) < 1e12) & (
                np.abs(scaled_mean - np.rint(scaled_mean)) < 0.49
            )
        reaches_hub = np.isin(
            self.owner_of_step, self.owner_of_step[self.kind_of_step >= 0]
        )
        return is_long & is_distinct & is_stable & ~reaches_hub

    def _probe(self, step: int, other_candidates: np.ndarray) -> np.ndarray:
        """Return the entries of a step's list that can affect the top ``n``.

        ``other_candidates`` are those reached by the owner's other steps. An entry whose total
        equals its weight scores the step's own mean unless another path reaches the same candidate.
        All such entries tie, so only the first ``n`` that aren't excluded can rank.
        """
        start = self.first_entry[step]
        size = self.fan_out[step]
        candidates = self.candidate[start : start + size]
        positions = np.searchsorted(candidates[:-1], other_candidates)
        special = self.special[
            slice(*np.searchsorted(self.special, [start, start + size]))
        ]
        required = np.union1d(
            start + positions[candidates[positions] == other_candidates], special
        )
        stop = start + min(
            size, self.n + self.n_banned[self.owner_of_step[step]] + len(required)
        )
        return np.append(np.arange(start, stop), required[required >= stop])

    def _paths_of(self, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the step and entry indexes of every path that can affect a batch's top ``n``."""
        scanned = steps[~self.is_probed[steps]]
        probed = steps[self.is_probed[steps]]
        fan_out = self.fan_out[scanned]
        step = np.repeat(scanned, fan_out)
        entry = np.repeat(
            self.first_entry[scanned] - np.cumsum(fan_out) + fan_out, fan_out
        )
        entry += np.arange(len(entry))
        if len(probed) == 0:
            return step, entry
        owners = self.owner_of_step[step]
        probe_owners = self.owner_of_step[probed]
        spans = zip(
            probed,
            np.searchsorted(owners, probe_owners),
            np.searchsorted(owners, probe_owners + 1),
        )
        probed_entries = [
            self._probe(i, self.candidate[entry[start:stop]])
            for i, start, stop in spans
        ]
        step = np.append(
            step, np.repeat(probed, [len(entries) for entries in probed_entries])
        )
        return step, np.concatenate([entry, *probed_entries])

    def _sums_of(self, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs a batch of steps reaches, with total, weight and path count per model."""
        step, entry = self._paths_of(steps)
        pair_of_path = self.owner_of_step[step] << 32 | self.candidate[entry]
        value_index = self.place[entry].astype(np.intp)
        pairs, slot = np.unique(pair_of_path, return_inverse=True)
        slot += self.steps["model"][step] * len(pairs)

        shape = (len(self.models), len(pairs))
        if self.kinds:
            hub_paths = np.flatnonzero(self.kind_of_step[step] >= 0)
            overridden_sums = self._overruled_sums(
                step[hub_paths], entry[hub_paths], slot[hub_paths], len(pairs)
            )
            is_edge = self.numbers["weight"][value_index] != UNLINKED
            step, value_index, slot = step[is_edge], value_index[is_edge], slot[is_edge]

        def sum_by_slot(values: np.ndarray | None) -> np.ndarray:
            return np.bincount(slot, values, math.prod(shape)).reshape(shape)

        total = sum_by_slot(
            self.steps["total"][step] * self.numbers["total"][value_index]
        )
        weight = sum_by_slot(
            self.steps["weight"][step] * self.numbers["weight"][value_index]
        )
        sums = np.array([total, weight, sum_by_slot(None)], float)
        if not self.kinds:
            return pairs, sums
        hub_pairs, hub_sums = self._add_hubs(steps, pairs, sums, overridden_sums)
        has_paths = sums[2].any(axis=0)
        pairs = pairs[has_paths]
        sums = sums.compress(has_paths, -1)
        return np.concatenate([pairs, *hub_pairs]), np.concatenate(
            [sums, *hub_sums], -1
        )

    def _overruled_sums(
        self, step: np.ndarray, entry: np.ndarray, slot: np.ndarray, n_pairs: int
    ) -> np.ndarray:
        """Sum ``compute_path_terms`` by pair for the hub edges that list entries override."""
        paths, positions = find_in_sorted(entry, self.overruled)
        total, weight = (self.steps[name][step[paths]] for name in ("total", "weight"))
        terms = compute_path_terms(self.presumed[positions], total, weight)
        return np.array(
            [np.bincount(slot[paths], values, n_pairs) for values in terms], float
        )

    def _merged_by_kind(self, steps: np.ndarray) -> tuple[np.ndarray, list[PathStep]]:
        """Group steps by owner and kind, returning each group's first step and its aggregates."""
        group_keys = self.owner_of_step[steps] << 32 | self.kind_of_step[steps]
        _, first, slot = np.unique(group_keys, return_index=True, return_inverse=True)
        sums = (
            np.bincount(slot, self.steps[name][steps]) for name in ("total", "weight")
        )
        columns = self.kind_of_step[steps[first]], *sums, np.bincount(slot)
        return steps[first], list(zip(*(values.tolist() for values in columns)))

    def _add_hubs(
        self,
        steps: np.ndarray,
        pairs: np.ndarray,
        sums: np.ndarray,
        overridden_sums: np.ndarray,
    ) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Add hub paths to ``sums`` in place, and return the hub-only pairs with their sums.

        Hub-only candidates of the same kind tie, so only the first few can reach the top ``n``.
        """
        steps = steps[self.kind_of_step[steps] >= 0]
        hub_pairs = []
        hub_sums = []
        ids = (HIGHEST - (pairs & HIGHEST)).astype(np.int32)
        steps, merged_steps = self._merged_by_kind(steps)
        for start, stop in (
            _find_run_bounds(self.owner_of_step[steps]) if len(steps) else []
        ):
            owner = self.owner_of_step[steps[start]]
            piece = int(self.steps["piece"][steps[start]])
            owner_steps = tuple(merged_steps[start:stop])
            reached_kinds, sums_by_kind = self.kinds.reach(owner_steps)

            first, last = np.searchsorted(pairs, [owner << 32, (owner + 1) << 32])
            matched, positions = find_in_sorted(
                self.kinds.of(ids[first:last]), reached_kinds
            )
            matched += first
            net_sums = sums_by_kind[:, positions] - overridden_sums[:, matched]
            # If no weighted path remains, the difference is only rounding error, so zero it.
            net_sums[:2] *= net_sums[3] > 0
            sums[:, 0, matched] += net_sums[:3]

            if piece == 1:
                limit = self.n + len(matched) + self.n_banned[owner]
                members, positions = self.kinds.best_reached(owner_steps, limit)
            else:
                members, positions = self.kinds.members(reached_kinds)
            n_shards = 1 << piece.bit_length() - 1
            candidates = HIGHEST - members
            is_new = candidates & (n_shards - 1) == piece - n_shards
            is_new[find_in_sorted(candidates, pairs[matched] & HIGHEST)[0]] = False
            hub_pairs.append(owner << 32 | candidates[is_new])
            hub_sums.append(np.zeros((3, len(self.models), len(hub_pairs[-1]))))
            hub_sums[-1][:, 0] = sums_by_kind[:3].take(positions[is_new], axis=1)
        return hub_pairs, hub_sums

    def _best_of(self, steps: np.ndarray) -> pa.RecordBatch:
        """Aggregate a batch's paths by pair and keep the top ``n`` pairs for each owner."""
        pairs, sums = self._sums_of(steps)
        if self.kinds:
            order = np.argsort(pairs, kind="stable")
            pairs = pairs[order]
            sums = sums.take(order, axis=-1)
        means, n_paths = ratio_or_zero_array(sums[0], sums[1]), sums[2].astype(np.int32)
        score = round_score_array(means.sum(axis=0) / np.count_nonzero(n_paths, axis=0))

        allowed = _set_difference_indexes(pairs, self.banned)
        top, rank = _top_n_per_owner(pairs[allowed] >> 32, score[allowed], self.n)
        top = allowed[top]
        pairs, means, n_paths = pairs[top], means[:, top], n_paths[:, top]
        return pa.record_batch(
            {
                "owner": self.owners.take(pairs >> 32),
                "candidate": (pairs & HIGHEST).astype(np.int32),
                **{
                    name: pa.array(
                        round_score_array(means[index]), mask=n_paths[index] == 0
                    )
                    for index, name in enumerate(self.models)
                },
                "score": score[top],
                "n_paths": n_paths.sum(axis=0, dtype=np.int32),
                "rank": rank,
            }
        )


def _find_first_indexes(values: pa.ChunkedArray, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value's first occurrence in ``value_set``, or -1 if absent."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy().astype(np.int64)


def _find_run_bounds(values: np.ndarray) -> list[tuple[int, int]]:
    """Return ``(start, stop)`` for each run of equal values, or one empty run for empty input."""
    return list(
        pairwise([0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)])
    )


def _set_difference_indexes(values: np.ndarray, excluded: np.ndarray) -> np.ndarray:
    """Return the indexes of the unique ``values`` not in ``excluded``. Both must be sorted."""
    if len(values):
        excluded = excluded[
            slice(*np.searchsorted(excluded, [values[0], values[-1] + 1]))
        ]
    start, stop = (
        np.searchsorted(values, excluded, side) for side in ("left", "right")
    )
    return np.delete(np.arange(len(values)), start[start < stop])


def _top_n_per_owner(
    owner: np.ndarray, score: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes and ranks of the ``n`` highest scores in each run of equal owners."""
    top_indexes = [
        lo + np.argsort(-score[lo:hi], kind="stable")[:n]
        for lo, hi in _find_run_bounds(owner)
    ]
    ranks = [np.arange(1, len(indexes) + 1, dtype=np.int32) for indexes in top_indexes]
    return np.concatenate(top_indexes), np.concatenate(ranks)
