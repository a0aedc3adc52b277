"""Peak memory of a scoring block stays bounded, however many rows and edges a hub item adds."""

import tracemalloc
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import count_distinct

from shelfwise.operators import block_scoring, hubs, scoring
from shelfwise.operators.matrix import USERS, aggregate_to_cells
from shelfwise.operators.packed_lists import HIGHEST

N_READERS = 20_000
CELLS_TYPE = pa.list_(
    pa.struct({"hub": "int32", "n": "int64", "total": "double", "squares": "double"})
)


def make_block(
    item_ids: np.ndarray, ratings: np.ndarray
) -> block_scoring._ScoringBlock:
    """Build a synthetic block where each user rates a hub item and one of ``item_ids`` equally."""
    user_ids = np.arange(N_READERS, dtype=np.int32)
    kind_columns = {
        "cells": pa.array(
            [[(0, 1, rating, rating * rating)] for rating in ratings], CELLS_TYPE
        ),
        "ids": [user_ids[kind :: len(ratings)][::-1] for kind in range(len(ratings))],
    }
    step_columns = {
        "owner": item_ids,
        "via": user_ids,
        "total": np.resize(ratings, N_READERS),
        "weight": np.ones(N_READERS),
        "model": np.zeros_like(user_ids),
        "piece": np.ones_like(user_ids),
        "banned": pa.nulls(N_READERS, pa.int32()),
    }
    empty_lists = pa.schema(
        {"vias": pa.list_(pa.int32()), "bundle": pa.binary()}
    ).empty_table()
    kind_table = hubs.KindTable(pa.table(kind_columns))
    return block_scoring._ScoringBlock(
        pa.table(step_columns), empty_lists, ["mean"], 50, kind_table
    )


@contextmanager
def allocating_under(megabytes: int) -> Iterator[None]:
    tracemalloc.start()
    try:
        yield
        peak_mb = tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()
    assert peak_mb < megabytes


def test_block_sizing_accounts_for_output_rows_from_hub_items(spark, monkeypatch):
    # Synthetic data: each user who rated the hub item is the only rater of seven other books.
    ratings = spark.range(4_800).selectExpr(
        "string(id % 600) AS user_id",
        "if(id < 600, 0, id) AS item_id",
        "1d + id % 7 AS rating",
    )
    original_score_blocks = block_scoring._score_blocks
    books_per_block = []

    def score_blocks_spy(steps, *args):
        block_sizes = steps.groupBy("block").agg(count_distinct("owner")).collect()
        books_per_block.extend(size for _, size in block_sizes)
        return original_score_blocks(steps, *args)

    monkeypatch.setattr(block_scoring, "_score_blocks", score_blocks_spy)
    monkeypatch.setattr(block_scoring, "PATHS_PER_BLOCK", 15_000)
    assert (
        scoring.full_model_top_scores(aggregate_to_cells(ratings), USERS, 50).count()
        == 50 * 4_201
    )
    assert 50 * max(books_per_block) < block_scoring.PATHS_PER_BLOCK


def test_block_keeps_one_copy_of_its_rows_in_memory():
    block = make_block(np.arange(N_READERS), np.linspace(1, 10, 10))
    with allocating_under(40):
        assert len(block.best()) == 50 * N_READERS


def test_hub_edges_are_never_fully_materialized(monkeypatch):
    monkeypatch.setattr(hubs, "_REMEMBERED_BYTES", 1 << 20)
    block = make_block(np.zeros(N_READERS, int), np.linspace(1, 10, 1_000))
    with allocating_under(16):
        top_scores = block.best().to_pydict()
    assert [HIGHEST - key for key in top_scores["candidate"]] == list(range(N_READERS))[
        :-51:-1
    ]
    assert top_scores["score"] == [5.5] * 50
    assert top_scores["n_paths"] == [N_READERS] * 50
