"""Top-N results stay exact with list packing, probing, and scoring in multiple passes and batches."""

import pytest

from shelfwise.operators import block_scoring, packed_lists, scoring, skew
from shelfwise.operators.matrix import CELL_KEYS, ITEMS, aggregate_to_cells
from shelfwise.operators.ordered_keys import OrderedKeys
from shelfwise.operators.ranking import top_n_per_group
from shelfwise.storage.scratch import materialize
from tests.comparing import assert_rows_equal, create_df, to_sorted_rows


@pytest.fixture(scope="module")
def cells(spark):
    """Synthetic cells where every user rates one hot item and a few others, some negatively."""
    ratings = spark.range(2_400).selectExpr(
        "string(id % 600) AS user_id",
        "if(id < 600, 'bestseller', string(pmod(hash(id), 1500))) AS item_id",
        "double(pmod(hash(id, 1), 6) - 1) AS rating",
    )
    return materialize(aggregate_to_cells(ratings))


@pytest.mark.parametrize("unseen", [False, True])
def test_top_n_with_hot_item_is_exact_across_passes_and_batches(
    cells, monkeypatch, unseen
):
    scores = scoring.scores(cells, scoring.neighbor_edges(cells, ITEMS), ITEMS)
    eligible_scores = scores.join(cells, CELL_KEYS, "left_anti") if unseen else scores
    expected = to_sorted_rows(
        top_n_per_group(eligible_scores, ["user_id"], "score", "item_id", 10)
    )
    monkeypatch.setattr(skew, "ROWS_PER_PASS", 3_000)
    monkeypatch.setattr(block_scoring, "BLOCKS_PER_WAVE", 5)
    assert_rows_equal(scoring.full_model_top_scores(cells, ITEMS, 10, unseen), expected)


def test_neighbor_with_similarity_one_packs_into_four_bytes(spark):
    entries = spark.range(10_000).selectExpr(
        "'book' AS via",
        "int(2147483647 - id * id) AS candidate",
        "1d AS total",
        "1d AS weight",
    )
    packed = packed_lists.pack(entries, 2).toArrow().sort_by("first")
    assert (
        sum(len(row["gaps"] + row["numbers"]) for row in packed.to_pylist()) == 40_000
    )
    candidates, value_indices, values = packed_lists.unpack(packed)
    assert candidates.tolist() == sorted(2**31 - 1 - i**2 for i in range(10_000))
    assert set(values[value_indices].tolist()) == {(1.0, 1.0)}


def test_encoded_keys_preserve_id_sort_order(spark):
    ids = ["", "10", "9", "Z", "a", "é"]
    df = create_df(spark, list(zip(ids, range(6)))[::-1] * 2, "id string, place int")
    keys = OrderedKeys(df.select("id"))
    encoded = keys.encode(df, "id")
    assert_rows_equal(encoded, [(position, position) for position in range(6)] * 2)
    assert_rows_equal(keys.decode(encoded, "id"), to_sorted_rows(df))
