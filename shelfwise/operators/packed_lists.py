"""Binary-encoded neighbor lists, which Spark can copy without deserializing their entries.

A packed row has a ``via``, the ``size`` of its list, and its ``first`` candidate. Candidates are
ascending integers, delta-encoded in ``gaps``. Most cosines are based on a single co-rating and
equal 1, so ``numbers`` stores only the other totals and weights, and the lowest bit of each gap
flags the entries that have stored values. A long list spans multiple rows.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfwise.functions.compression import compress_arrays, decompress_arrays
from shelfwise.shipping import register_pickle_by_value

ENTRIES_PER_ROW = 4_096
# Candidate keys are subtracted from this value, so that higher keys, which win ties, sort first.
HIGHEST = 2**31 - 1
PACKED = "size long, first int, gaps binary, numbers binary"

_ENTRIES_AT_A_TIME = 500_000
_NUMBERS = np.dtype([("total", "<f8"), ("weight", "<f8")])
_HEADS = ["model", "piece", "size", "first"]

register_pickle_by_value(__name__)


class Entries(NamedTuple):
    """Each entry's ``candidate`` and ``place``, its index into the total/weight ``numbers``."""

    candidate: np.ndarray
    place: np.ndarray
    numbers: np.ndarray


def pack(entries: DataFrame, n_partitions: int) -> DataFrame:
    """Pack rows of ``via``, ``candidate``, ``total`` and ``weight`` into lists per ``via``.

    Entries are streamed in batches, so no list is ever fully held in memory. Sorting by a hash of
    ``via`` groups a list's entries as well as sorting by value, and lets Spark use a radix sort.
    """
    pack_batch = partial(_pack_batch, row_size=ENTRIES_PER_ROW)
    schema = f"via {dict(entries.dtypes)['via']}, {PACKED}"
    return (
        entries.select("via", "candidate", "total", "weight")
        .repartition(n_partitions, "via")
        .sortWithinPartitions(expr("shiftleft(bigint(hash(via)), 32) + candidate"))
        .mapInArrow(lambda batches: map(pack_batch, batches), schema)
    )


def cut(lists: DataFrame) -> DataFrame:
    """Split the list of each ``via`` and ``model`` into ``shards`` sublists.

    Each candidate is assigned to the ``piece`` numbered ``shards + candidate % shards``.
    """
    row_size = ENTRIES_PER_ROW

    def shard_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = np.cumsum(batch["size"].to_numpy()) // _ENTRIES_AT_A_TIME
            for start, stop in pairwise(
                [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(batch)]
            ):
                yield _split_into_rows(batch[start:stop], row_size)

    schema = f"via {dict(lists.dtypes)['via']}, model int, piece int, {PACKED}"
    sorted_lists = lists.sortWithinPartitions("via", "model", "shards", "first")
    return sorted_lists.mapInArrow(shard_batches, schema)


def bundle(lists: DataFrame) -> DataFrame:
    """Replicate rows to all their ``blocks``, batched into one compressed ``bundle`` per block."""

    def bundle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            buffered.append(batch)
            if (
                sum(rows["size"].to_numpy().sum() for rows in buffered)
                > 2 * _ENTRIES_AT_A_TIME
            ):
                yield from _bundle_by_block(pa.concat_batches(buffered))
                buffered = []
        if buffered:
            yield from _bundle_by_block(pa.concat_batches(buffered))

    schema = f"block int, vias array<{dict(lists.dtypes)['via']}>, bundle binary"
    return lists.mapInArrow(bundle_batches, schema)


def unbundle(bundles: pa.Table) -> pa.Table:
    """Decompress bundles into packed rows."""
    empty_bundle = [np.empty(0, np.int32)] * (len(_HEADS) + 2), np.empty(0)
    integers, numbers = zip(
        empty_bundle,
        *(decompress_arrays(payload.as_py()) for payload in bundles["bundle"]),
    )
    *headers, n_bytes, gaps = map(np.concatenate, zip(*integers))
    columns = {
        "via": bundles["vias"].combine_chunks().flatten(),
        **dict(zip(_HEADS, headers)),
    }
    columns["gaps"] = _to_binary_array(gaps, np.append(0, np.cumsum(columns["size"])))
    numbers = np.concatenate(numbers).view(np.uint8)
    columns["numbers"] = _to_binary_array(numbers, np.append(0, np.cumsum(n_bytes)))
    return pa.table(columns)


def unpack(lists: pa.Table | pa.RecordBatch) -> Entries:
    """Decode the entries of all packed rows, in row order."""
    gaps = np.frombuffer(b"".join(lists["gaps"].to_pylist()), "<u4")
    numbers = b"".join([np.ones(1, _NUMBERS).tobytes(), *lists["numbers"].to_pylist()])
    sizes = lists["size"].to_numpy()
    # The cumulative sum may overflow; adding each row's offset corrects it modulo 2**32.
    candidate = np.cumsum(gaps >> 1, dtype=np.uint32)
    offsets = (
        lists["first"].to_numpy().astype(np.uint32)
        - candidate[np.cumsum(sizes) - sizes]
    )
    candidate += np.repeat(offsets, sizes)
    value_idx = gaps & 1
    value_idx *= np.cumsum(value_idx, dtype=np.uint32)
    return Entries(
        candidate.view(np.int32), value_idx, np.frombuffer(numbers, _NUMBERS)
    )


def pack_arrays(
    via: pa.Array,
    candidate: np.ndarray,
    total: np.ndarray,
    weight: np.ndarray,
    row_size: int,
) -> pa.RecordBatch:
    """Like ``pack``, for arrays within a task. Each list's candidates must be sorted ascending."""
    numbers = np.empty(len(via), _NUMBERS)
    numbers["total"], numbers["weight"] = total, weight
    first_idx, packed_cols = _pack(
        via.dictionary_encode().indices.to_numpy(), candidate, numbers, row_size
    )
    return pa.record_batch({"via": via.take(first_idx), **packed_cols})


def _pack_batch(entries: pa.RecordBatch, row_size: int) -> pa.RecordBatch:
    via, *columns = entries.columns
    return pack_arrays(via, *map(np.asarray, columns), row_size)


def _bundle_by_block(lists: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    blocks = lists["blocks"].flatten().to_numpy()
    order = np.argsort(blocks, kind="stable")
    blocks = blocks[order]
    parent_idx = lists["blocks"].value_parent_indices().to_numpy()[order]
    headers = np.array(
        [*(lists[name] for name in _HEADS), pc.binary_length(lists["numbers"])]
    )
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(blocks, prepend=-1)), len(blocks)]
    ):
        row_idx = parent_idx[start:stop]
        vias, gaps, numbers = (
            lists.select(["via", "gaps", "numbers"]).take(row_idx).columns
        )
        payload = compress_arrays(
            [*headers[:, row_idx], _concat_binary(gaps, "<i4")],
            _concat_binary(numbers, "<f8"),
        )
        vias = pa.ListArray.from_arrays([0, len(row_idx)], vias)
        yield pa.record_batch(
            {"block": blocks[start : start + 1], "vias": vias, "bundle": [payload]}
        )


def _concat_binary(values: pa.Array, kind: str) -> np.ndarray:
    concatenated = pc.binary_join(
        pa.ListArray.from_arrays([0, len(values)], values), b""
    )
    return np.frombuffer(concatenated[0].as_py(), kind)


def _split_into_rows(lists: pa.RecordBatch, row_size: int) -> pa.RecordBatch:
    candidate, value_idx, numbers = unpack(lists)
    row_idx = np.repeat(np.arange(len(lists)), lists["size"].to_numpy())
    shards = lists["shards"].to_numpy()[row_idx]
    model = lists["model"].to_numpy()
    shard_ids = shards + candidate % shards
    list_ids = (
        lists["via"].dictionary_encode().indices.to_numpy() * np.int64(model.max() + 1)
        + model
    )
    first_idx, packed_cols = _pack(
        list_ids[row_idx] << 32 | shard_ids, candidate, numbers[value_idx], row_size
    )
    key_cols = {name: lists[name].take(row_idx[first_idx]) for name in ("via", "model")}
    return pa.record_batch({**key_cols, "piece": shard_ids[first_idx], **packed_cols})


def _pack(
    list_ids: np.ndarray, candidate: np.ndarray, numbers: np.ndarray, row_size: int
) -> tuple[np.ndarray, dict]:
    """Return the index of each row's first entry, and the packed columns.

    Each list's candidates must be sorted ascending.
    """
    order = np.argsort(list_ids, kind="stable")
    candidate = candidate[order]
    numbers = numbers[order]
    list_starts = np.flatnonzero(np.diff(list_ids[order])) + 1
    row_starts = np.union1d(list_starts, np.arange(0, len(order), row_size))
    bounds = np.append(row_starts, len(order))
    gaps = np.diff(candidate, prepend=0)
    gaps[row_starts] = 0
    is_non_default = (numbers["total"] != 1) | (numbers["weight"] != 1)
    return order[row_starts], {
        "size": np.diff(bounds),
        "first": candidate[row_starts],
        "gaps": _to_binary_array((2 * gaps + is_non_default).astype("<u4"), bounds),
        "numbers": _to_binary_array(
            numbers[is_non_default], np.append(0, np.cumsum(is_non_default))[bounds]
        ),
    }


def _to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
