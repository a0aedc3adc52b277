"""Block-partitioned rating matrix for ALS: cells stay cached and only factor vectors are shuffled.

Each axis hash-partitions its ids into blocks, and a block holds all cells of its ids. It can
therefore build and solve their normal equations locally, and a half-iteration shuffles only
vectors: one copy per block that needs it. Sender and receiver both order those vectors by id, so
the ids themselves are not sent.

An id with too many cells for one block is *hot* (a skewed key). Its cells are spread across all
blocks, and their partial equations are summed in a separate shuffle.
"""

import io
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from shelfwise.functions.hashing import hash_bucket
from shelfwise.functions.vectors import seeded_vector
from shelfwise.operators.matrix import CELL_KEYS, ITEMS, USERS, Axis, has_user_and_item
from shelfwise.operators.skew import task_count
from shelfwise.shipping import register_pickle_by_value
from shelfwise.storage.scratch import materialize

CELLS_PER_BLOCK = 1_000_000

_CELLS_AT_A_TIME = 20_000
# In a message, ``part`` is the sending block. In solved vectors it is the surrogate key of a hot
# id, or negative for the row that holds all other vectors of the block.
_PACKED = "block int, part long, numbers binary"

NamedArrays = dict[str, np.ndarray]
SolveFn = Callable[[np.ndarray], np.ndarray]
MetricFn = Callable[[NamedArrays, np.ndarray, np.ndarray], np.ndarray]

register_pickle_by_value(__name__)


class FactorBlocks:
    """The cached blocks of one axis, with operations on their packed factor vectors."""

    def __init__(
        self, assigned: DataFrame, axis: Axis, n_blocks: int, size: int, has_hot: bool
    ):
        self.axis = axis
        self.count = n_blocks
        self.size = size
        self.has_hot = has_hot
        self.id_type = dict(assigned.dtypes)[axis.id]
        self.cells = assigned.selectExpr(
            f"{axis.id} AS id",
            f"{axis.id}_place.*",
            f"{axis.across} AS other",
            f"{axis.across}_place.block AS other_block",
            "values.*",
        )
        schema = f"block int, ids array<{self.id_type}>, routes binary, cells binary"
        layout = materialize(
            self._by_block(self.cells).applyInArrow(_build_block_layout, schema)
        )
        self.layout = layout.repartitionById(n_blocks, "block").persist()

    def seeded(self, seed: int) -> DataFrame:
        """Return packed random vectors, derived deterministically from the ids and the seed."""
        ids = (
            self.cells.select("block", "id")
            .repartitionById(self.count, "block")
            .distinct()
        )
        vectors = ids.withColumn("vector", seeded_vector("id", self.size, seed))
        return vectors.groupBy("block").applyInArrow(_pack_vectors, _PACKED)

    def send(self, factors: DataFrame) -> DataFrame:
        """Build the messages that give each block of the other axis the vectors it needs."""
        size = self.size
        return self._apply(
            lambda layout, rows: _build_messages(layout, rows, size), factors, _PACKED
        )

    def refit(self, messages: DataFrame, solve_fn: SolveFn) -> DataFrame:
        """Solve the normal equations of every id with ``solve_fn`` and return packed vectors."""
        size = self.size
        factors = self._apply(
            lambda layout, rows: _refit_block(layout, rows, size, solve_fn),
            messages,
            _PACKED,
            "cells",
        )
        if self.has_hot:
            factors = factors.groupBy("part").applyInArrow(
                lambda rows: _merge_hot_equations(rows, solve_fn), _PACKED
            )
        return factors

    def refit_and_send(self, messages: DataFrame, solve_fn: SolveFn) -> DataFrame:
        """Run ``refit`` and ``send``, in one stage unless hot ids must be merged in between."""
        if self.has_hot:
            return self.send(self.refit(messages, solve_fn))
        size = self.size

        def process_block(layout: pa.Table, rows: pa.Table) -> pa.Table:
            return _build_messages(
                layout, _refit_block(layout, rows, size, solve_fn), size
            )

        return self._apply(process_block, messages, _PACKED, "cells")

    def summed(
        self, factors: DataFrame, messages: DataFrame, metric_fn: MetricFn
    ) -> DataFrame:
        """Return per-block ``sums`` of ``metric_fn`` over cells and their user and item vectors."""
        size = self.size
        combined = factors.withColumn("is_own", lit(True))
        combined = combined.unionByName(messages.withColumn("is_own", lit(False)))

        def process_block(layout: pa.Table, rows: pa.Table) -> pa.Table:
            incoming = rows.filter(pc.invert(rows["is_own"]))
            sums = _evaluate_block(
                layout, rows.filter(rows["is_own"]), incoming, size, metric_fn
            )
            return pa.table({"sums": [sums]})

        return self._apply(process_block, combined, "sums array<double>", "cells")

    def refit_and_sum(
        self, messages: DataFrame, solve_fn: SolveFn, metric_fn: MetricFn
    ) -> DataFrame:
        """Return the union of ``refit`` and ``summed``, in one stage unless there are hot ids."""
        if self.has_hot:
            factors = materialize(self.refit(messages, solve_fn))
            sums = self.summed(factors, messages, metric_fn)
            return factors.unionByName(sums, allowMissingColumns=True)
        size = self.size

        def process_block(layout: pa.Table, rows: pa.Table) -> pa.Table:
            factors = _refit_block(layout, rows, size, solve_fn)
            sums = pa.table(
                {"sums": [_evaluate_block(layout, factors, rows, size, metric_fn)]}
            )
            return pa.concat_tables([factors, sums], promote_options="default")

        return self._apply(
            process_block, messages, f"{_PACKED}, sums array<double>", "cells"
        )

    def vectors(self, factors: DataFrame) -> DataFrame:
        """Unpack the factors into one row per id with its ``vector``."""
        size = self.size
        schema = f"id {self.id_type}, vector array<float>"
        rows = self._apply(
            lambda layout, rows: _to_vector_rows(layout, rows, size),
            factors,
            schema,
            "ids",
        )
        return rows.withColumnRenamed("id", self.axis.id)

    def unnamed_vectors(self, factors: DataFrame) -> DataFrame:
        """Return only the ``vector`` column, which avoids a shuffle unless there are hot ids."""
        if self.has_hot:
            return self.vectors(factors).select("vector")
        size = self.size

        def unpack_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for packed in batch["numbers"]:
                    numbers = np.frombuffer(packed.as_py(), np.float32)
                    yield pa.record_batch({"vector": _to_list_array(numbers, size)})

        return factors.mapInArrow(unpack_batches, "vector array<float>")

    def _apply(
        self, block_fn: Callable, rows: DataFrame, schema: str, *columns: str
    ) -> DataFrame:
        # A plan reads the layout many times; fresh aliases avoid ambiguous column references.
        names = ("block", "routes", *columns)
        layout = self.layout.select([col(name).alias(name) for name in names])
        return (
            layout.groupBy("block")
            .cogroup(self._by_block(rows))
            .applyInArrow(block_fn, schema)
        )

    def _by_block(self, rows: DataFrame) -> GroupedData:
        return rows.repartitionById(self.count, "block").groupBy("block")


@contextmanager
def in_blocks(
    cells: DataFrame, size: int
) -> Iterator[tuple[FactorBlocks, FactorBlocks]]:
    """Yield the cached user blocks and item blocks for vectors of length ``size``.

    Each cell contributes to its id's normal equations: the other axis's vector times ``target`` to
    the right-hand side, that vector's outer product times ``weight`` to the matrix, and ``n`` to a
    count.
    """
    cells = cells.where(has_user_and_item())
    n_blocks = task_count(cells.sparkSession, cells.count() / CELLS_PER_BLOCK)
    assigned, has_hot = (
        cells.select(
            *CELL_KEYS, struct(*cells.drop(*CELL_KEYS).columns).alias("values")
        ),
        {},
    )
    for axis in (USERS, ITEMS):
        assigned, has_hot[axis] = _place(assigned, cells, axis, n_blocks)
    axis_blocks = [
        FactorBlocks(assigned, axis, n_blocks, size, has_hot[axis])
        for axis in (USERS, ITEMS)
    ]
    try:
        for blocks in axis_blocks:
            # Spark only knows a cache's partitioning once the cache is materialized.
            blocks.layout.select("block").write.format("noop").mode("append").save()
        yield tuple(axis_blocks)
    finally:
        for blocks in axis_blocks:
            blocks.layout.unpersist()


def _place(
    rows: DataFrame, cells: DataFrame, axis: Axis, n_blocks: int
) -> tuple[DataFrame, bool]:
    """Assign each row to a ``block`` on an axis, and return the rows and whether any id is hot.

    A hot id also gets a surrogate key, and one of its blocks is the ``home`` that emits its vector.
    """
    id_bucket = hash_bucket(n_blocks, axis.id)
    cell_bucket = hash_bucket(n_blocks, *CELL_KEYS)
    name = f"{axis.id}_place"
    if (
        cells.groupBy(id_bucket)
        .count()
        .where(col("count") > 2 * CELLS_PER_BLOCK)
        .isEmpty()
    ):
        return rows.withColumn(name, struct(id_bucket.alias("block"))), False
    hot_ids = materialize(
        cells.groupBy(axis.id)
        .agg(count("*").alias("count"), F.min(cell_bucket).alias("home"))
        .where(col("count") > math.ceil(CELLS_PER_BLOCK / 10))
        .select(axis.id, "home", monotonically_increasing_id().alias("hot"))
    )
    block = when(isnull("hot"), id_bucket).otherwise(cell_bucket).alias("block")
    joined = rows.join(hot_ids, axis.id, "left")
    return joined.select(*rows.columns, struct(block, "hot", "home").alias(name)), True


def _build_block_layout(cells: pa.Table) -> pa.Table:
    """Encode a block's ids, and build its routing table and each cell's incoming vector index."""
    block = cells["block"][0].as_py()
    other_blocks = cells["other_block"].to_numpy().astype(np.int64)
    (ids, id_codes), (other_ids, other_codes) = _dictionary_encode(
        cells["id"]
    ), _dictionary_encode(cells["other"])
    _, slot = np.unique(
        other_blocks * len(other_ids) + other_codes, return_inverse=True
    )
    route_keys = np.unique(other_blocks * len(ids) + id_codes)
    receivers, starts = np.unique(route_keys // len(ids), return_index=True)
    hot_keys = np.full(len(ids), -1)
    home_blocks = np.full(len(ids), block)
    if "hot" in cells.column_names:
        hot_keys[id_codes], home_blocks[id_codes] = cells["hot"].fill_null(-1), cells[
            "home"
        ].fill_null(block)
    routes = {
        "sent": (route_keys % len(ids)).astype(np.int32),
        "receivers": receivers,
        "starts": starts,
        "hot_places": np.flatnonzero(hot_keys >= 0),
        "hot_numbers": hot_keys[hot_keys >= 0],
        "copies": np.flatnonzero(home_blocks != block),
    }
    order = np.argsort(id_codes * len(slot) + slot)
    value_columns = cells.column_names[cells.column_names.index("other_block") + 1 :]
    values = {name: cells[name].to_numpy()[order] for name in value_columns}
    values |= {
        "slot": slot[order].astype(np.int32),
        "sizes": np.bincount(id_codes).astype(np.int32),
    }
    return pa.table(
        {
            "block": pa.array([block], pa.int32()),
            "ids": pa.ListArray.from_arrays([0, len(ids)], ids),
            "routes": [_serialize_arrays(routes)],
            "cells": [_serialize_arrays(values)],
        }
    )


def _refit_block(
    layout: pa.Table, messages: pa.Table, size: int, solve_fn: SolveFn
) -> pa.Table:
    """Solve a block's normal equations in batches, also emitting partial equations for hot ids."""
    routes = _deserialize_arrays(layout["routes"])
    cells = _deserialize_arrays(layout["cells"])
    fixed_vectors = _decode_messages(messages, size)
    offsets = np.concatenate([[0], np.cumsum(cells["sizes"])])
    batch_starts = np.searchsorted(offsets, np.arange(0, offsets[-1], _CELLS_AT_A_TIME))
    hot_indices = routes["hot_places"]
    vectors = []
    partials = []
    for start, stop in pairwise(np.union1d(batch_starts, [len(offsets) - 1])):
        batch = slice(offsets[start], offsets[stop])
        other_vectors = np.ascontiguousarray(
            fixed_vectors[cells["slot"][batch]].T, np.float64
        )
        weighted = other_vectors * cells["weight"][batch]
        upper_triangle = [weighted[row] * other_vectors[row:] for row in range(size)]
        terms = np.vstack(
            [*upper_triangle, other_vectors * cells["target"][batch], cells["n"][batch]]
        )
        equations = np.add.reduceat(
            terms, offsets[start:stop] - offsets[start], axis=1
        ).T
        vectors.append(solve_fn(equations))
        partials.extend(
            equations[
                hot_indices[(hot_indices >= start) & (hot_indices < stop)] - start
            ]
        )
    block = layout["block"][0].as_py()
    return _build_packed_table(
        block, [-1 - block, *routes["hot_numbers"]], [np.vstack(vectors), *partials]
    )


def _evaluate_block(
    layout: pa.Table,
    factors: pa.Table,
    messages: pa.Table,
    size: int,
    metric_fn: MetricFn,
) -> np.ndarray:
    cells = _deserialize_arrays(layout["cells"])
    fixed_vectors = _decode_messages(messages, size)
    vectors = _unpack_vectors(_deserialize_arrays(layout["routes"]), factors, size)
    cells["place"] = np.repeat(np.arange(len(vectors)), cells.pop("sizes"))
    sums = 0.0
    for start in range(0, len(cells["place"]), _CELLS_AT_A_TIME):
        batch = {
            name: values[start : start + _CELLS_AT_A_TIME]
            for name, values in cells.items()
        }
        local_vectors = vectors[batch["place"]].astype(float)
        other_vectors = fixed_vectors[batch["slot"]].astype(float)
        sums += metric_fn(batch, local_vectors, other_vectors)
    return sums


def _decode_messages(messages: pa.Table, size: int) -> np.ndarray:
    payload = b"".join(messages.sort_by("part")["numbers"].to_pylist())
    return np.frombuffer(payload, np.float32).reshape(-1, size)


def _merge_hot_equations(rows: pa.Table, solve_fn: SolveFn) -> pa.Table:
    """Sum and solve a hot id's partial equations, returning the vector to each of its blocks."""
    part = rows["part"][0].as_py()
    if part < 0:
        return rows
    equations = sum(map(np.frombuffer, rows.sort_by("block")["numbers"].to_pylist()))
    return _build_packed_table(
        rows["block"].to_numpy(), part, [solve_fn(equations[None])] * len(rows)
    )


def _build_messages(layout: pa.Table, factors: pa.Table, size: int) -> pa.Table:
    routes = _deserialize_arrays(layout["routes"])
    payloads = np.split(
        _unpack_vectors(routes, factors, size)[routes["sent"]], routes["starts"][1:]
    )
    return _build_packed_table(
        routes["receivers"], layout["block"][0].as_py(), payloads
    )


def _to_vector_rows(layout: pa.Table, factors: pa.Table, size: int) -> pa.Table:
    routes = _deserialize_arrays(layout["routes"])
    ids = layout["ids"][0].values
    home_indices = np.delete(np.arange(len(ids)), routes["copies"])
    numbers = _unpack_vectors(routes, factors, size)[home_indices].ravel()
    return pa.table(
        {"id": ids.take(home_indices), "vector": _to_list_array(numbers, size)}
    )


def _to_list_array(numbers: np.ndarray, size: int) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, len(numbers) + 1, size), numbers)


def _pack_vectors(rows: pa.Table) -> pa.Table:
    block = rows["block"][0].as_py()
    numbers = rows.sort_by("id")["vector"].combine_chunks().flatten().to_numpy()
    return _build_packed_table(block, -1 - block, [numbers])


def _unpack_vectors(routes: NamedArrays, factors: pa.Table, size: int) -> np.ndarray:
    """Return a block's vectors, ordered by id."""
    (_, block_bytes), *hot_rows = sorted(
        zip(factors["part"].to_pylist(), factors["numbers"].to_pylist())
    )
    vectors = np.frombuffer(block_bytes, np.float32).reshape(-1, size).copy()
    index_by_hot_key = dict(zip(routes["hot_numbers"].tolist(), routes["hot_places"]))
    for hot_key, vector in hot_rows:
        vectors[index_by_hot_key[hot_key]] = np.frombuffer(vector, np.float32)
    return vectors


def _build_packed_table(
    blocks: object, parts: object, numbers: list[np.ndarray]
) -> pa.Table:
    return pa.table(
        {
            "block": np.full(len(numbers), blocks, np.int32),
            "part": np.full(len(numbers), parts, np.int64),
            "numbers": [values.tobytes() for values in numbers],
        }
    )


def _dictionary_encode(ids: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted distinct ids, and the index of each input id in that dictionary."""
    encoded = ids.combine_chunks().dictionary_encode()
    order = pc.array_sort_indices(encoded.dictionary).to_numpy()
    return encoded.dictionary.take(order), np.argsort(order)[encoded.indices.to_numpy()]


def _serialize_arrays(arrays: NamedArrays) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.tell().to_bytes(8) + pa.compress(
        buffer.getbuffer(), "zstd", asbytes=True
    )


def _deserialize_arrays(column: pa.ChunkedArray) -> NamedArrays:
    buffer = column[0].as_buffer()
    decompressed = pa.decompress(
        buffer[8:], int.from_bytes(buffer[:8]), "zstd", asbytes=True
    )
    return dict(np.load(io.BytesIO(decompressed)))
