"""Build all neighbor lists of a model without materializing a row per pair.

Pairs far outnumber cells. As rows, they would be shuffled for aggregation, written, and shuffled
again in both directions for packing. Instead they are shuffled once, as compressed columns, to the
block that owns their source id. Each block aggregates its pairs into cosines and packs its lists.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, sort_array, struct

from shelfwise.functions.compression import compress_arrays, decompress_arrays
from shelfwise.functions.numeric import ratio_or_zero_array
from shelfwise.operators import packed_lists
from shelfwise.operators.hubs import UNLINKED, Hubs, KindTable
from shelfwise.operators.matrix import CELL_SUM_COLUMNS, Axis
from shelfwise.operators.packed_lists import HIGHEST, PACKED, pack_arrays
from shelfwise.operators.skew import (
    build_history_tiles,
    pass_count,
    task_count,
    with_part_counts,
)
from shelfwise.shipping import register_pickle_by_value
from shelfwise.storage.scratch import materialize

# Worker memory: about 150 bytes per pair.
PAIRS_PER_BLOCK = 500_000
# A source in more tiles than this is a hot key: each range of its targets goes to a separate block.
BUSY_TILES = 512
TARGETS_PER_RANGE = 262_144

_BLOCKS_PER_TASK = 8

register_pickle_by_value(__name__)


def build_packed_neighbors(
    cells: DataFrame, axis: Axis, hubs: Hubs | None = None
) -> DataFrame:
    """Compute ``neighbor_edges`` as packed lists per source. Ids must be ``OrderedKeys`` keys."""
    non_hub_cells = cells.where(~col(axis.across).isin(*hubs.sizes)) if hubs else cells
    members = non_hub_cells.select(
        axis.across, col(axis.id).alias("id"), *CELL_SUM_COLUMNS
    )
    members, n_pairs = with_part_counts(members, axis.across)
    hot_keys = (
        members.groupBy("id")
        .agg((F.sum("_parts") > BUSY_TILES).alias("busy"))
        .where("busy")
    )
    hot_keys = materialize(hot_keys)

    def flag_hot_keys(df: DataFrame) -> DataFrame:
        return df.join(hot_keys, "id", "left").fillna(False, ["busy"])

    tiles = build_history_tiles(flag_hot_keys(members), axis.across, n_pairs)
    directions = "array(struct(ones, others), struct(others AS ones, ones AS others))"
    tiles = tiles.selectExpr(f"inline(slice({directions}, 1, if(low = high, 1, 2)))")
    tiles = tiles.withColumn("others", sort_array("others"))
    if hubs:
        placeholders = flag_hot_keys(
            hubs.members.toDF("id").withColumns(dict.fromkeys(CELL_SUM_COLUMNS, lit(0)))
        )
        tiles = tiles.union(
            placeholders.select([array(struct(*placeholders.columns))] * 2)
        )

    n_passes = pass_count(n_pairs)
    tiles = materialize(tiles) if n_passes > 1 else tiles
    min_blocks = math.ceil(2 * n_pairs / n_passes / PAIRS_PER_BLOCK)
    n_tasks = task_count(cells.sparkSession, min_blocks / _BLOCKS_PER_TASK)
    blocks_per_pass = max(min_blocks, n_tasks)
    pairs_per_chunk = PAIRS_PER_BLOCK
    kinds = hubs and hubs.kinds
    row_size = packed_lists.ENTRIES_PER_ROW

    def pack_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _pack_cosine_lists(
            *_aggregate_pair_sums(batches, pairs_per_chunk),
            kinds and KindTable(kinds.value),
            row_size,
        )

    def run_pass(first_block: int) -> DataFrame:
        emit_pairs = partial(
            _emit_pair_blocks,
            range(first_block, first_block + blocks_per_pass),
            n_passes * blocks_per_pass,
            pairs_per_chunk,
        )
        messages = tiles.mapInArrow(emit_pairs, "block int, pairs binary")
        blocks = messages.repartitionById(n_tasks, "block").groupBy("block")
        return materialize(blocks.applyInArrow(pack_block, f"via int, {PACKED}"))

    return reduce(
        DataFrame.union,
        map(run_pass, range(0, n_passes * blocks_per_pass, blocks_per_pass)),
    )


def _emit_pair_blocks(
    wanted: range, n_blocks: int, at_a_time: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        n_left, n_right = (side.value_lengths().to_numpy() for side in batch.columns)
        chunk_ids = np.cumsum(n_left.astype(np.int64) * n_right) // at_a_time
        for start, stop in pairwise(
            [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(batch)]
        ):
            yield _build_tile_pairs(batch[start:stop], wanted, n_blocks)


def _build_tile_pairs(
    tiles: pa.RecordBatch, wanted: range, n_blocks: int
) -> pa.RecordBatch:
    """Build the tiles' ``pairs`` for each block in ``wanted``. Only placeholder cells self-pair."""
    left, right = (side.flatten() for side in tiles.columns)
    cells = pa.RecordBatch.from_struct_array(pa.concat_arrays([left, right]))
    ids = cells["id"].to_numpy()
    is_hot_key = cells["busy"].to_numpy(zero_copy_only=False)
    values = np.column_stack(
        [cells[name].to_numpy() for name in CELL_SUM_COLUMNS]
    ).astype(float)
    values, codes = np.unique(values.view("V24").ravel(), return_inverse=True)

    n_left, n_right = (side.value_lengths().to_numpy() for side in tiles.columns)
    fan_out = np.repeat(n_right, n_left)
    ends = np.repeat(np.cumsum(n_right), n_left)
    a = np.repeat(np.arange(len(left)), fan_out)
    b = np.repeat(len(left) + ends - np.cumsum(fan_out), fan_out) + np.arange(len(a))
    block = (
        _fibonacci_hash(ids)[a] + is_hot_key[a] * (ids[b] // TARGETS_PER_RANGE)
    ) % n_blocks
    is_pair = (ids[a] != ids[b]) | (cells["n"].to_numpy() == 0)[a]
    selected = np.flatnonzero(is_pair & (block >= wanted.start) & (block < wanted.stop))
    selected = selected[np.argsort(block[selected], kind="stable")]
    starts = np.flatnonzero(np.diff(block[selected], prepend=-1))
    messages = []
    for start, stop in pairwise([*starts, len(selected)]):
        cell_idx = np.stack([a[selected[start:stop]], b[selected[start:stop]]])
        used_codes = np.unique(codes[cell_idx])
        id_deltas = np.diff(ids[cell_idx], prepend=0)
        local_codes = np.searchsorted(used_codes, codes[cell_idx])
        messages.append(compress_arrays([*id_deltas, *local_codes], values[used_codes]))
    blocks = block[selected[starts]].astype(np.int32)
    return pa.record_batch({"block": blocks, "pairs": pa.array(messages, pa.binary())})


def _fibonacci_hash(ids: np.ndarray) -> np.ndarray:
    """Return Fibonacci hashes, which distribute even regularly patterned keys uniformly."""
    return (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 32).astype(
        np.int64
    )


def _aggregate_pair_sums(
    batches: Iterator[pa.RecordBatch], at_a_time: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sum dot products and squares for each pair of a block, keyed ``source << 32 | candidate``."""
    partial_sums, n_buffered = [], 0
    for message in (message for batch in batches for message in batch["pairs"]):
        if n_buffered > 2 * at_a_time:
            partial_sums = [_merge_partial_sums(partial_sums)]
            n_buffered = 0
        (source_deltas, target_deltas, a, b), values = decompress_arrays(
            message.as_py()
        )
        n, total, squares = values.reshape(-1, len(CELL_SUM_COLUMNS)).T
        terms = np.array([total[a] * total[b], squares[a] * n[b], squares[b] * n[a]])
        partial_sums.append(
            (np.cumsum(source_deltas) << 32 | HIGHEST - np.cumsum(target_deltas), terms)
        )
        n_buffered += len(a)
    return _merge_partial_sums(partial_sums)


def _merge_partial_sums(
    partial_sums: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    pairs, terms = zip(*partial_sums)
    pairs, pair_idx = np.unique(np.concatenate(pairs), return_inverse=True)
    return pairs, np.array(
        [np.bincount(pair_idx, np.concatenate(values)) for values in zip(*terms)]
    )


def _pack_cosine_lists(
    pairs: np.ndarray, sums: np.ndarray, kinds: KindTable | None, row_size: int
) -> Iterator[pa.RecordBatch]:
    """Pack the cosines of sorted pairs. With hubs, non-neighbor pairs are kept as ``UNLINKED``."""
    sources = (pairs >> 32).astype(np.int32)
    candidates = (pairs & HIGHEST).astype(np.int32)
    if kinds:
        kinds.add_terms(sources, HIGHEST - candidates, sums)
    with np.errstate(all="ignore"):
        similarity = ratio_or_zero_array(sums[0], np.sqrt(sums[1] * sums[2]))
    is_neighbor = (similarity >= 0) & (sources != HIGHEST - candidates)
    selected = np.flatnonzero(is_neighbor | bool(kinds))
    if len(selected):
        weights = np.where(is_neighbor, similarity, UNLINKED)[selected]
        yield pack_arrays(
            pa.array(sources[selected]),
            candidates[selected],
            weights,
            weights,
            row_size,
        )
