"""Skew handling, triggered by lowering its thresholds, must not change query results."""

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfwise.operators import block_scoring, matrix, packed_lists, similarity, skew
from shelfwise.operators.matrix import ITEMS, USERS
from shelfwise.operators.ranking import top_n_per_group
from shelfwise.plans import (
    preparation,
    recommendations,
    similarities,
)
from tests.comparing import (
    assert_rows_equal,
    get_executed_plan,
    logged_events,
    to_sorted_rows,
    settings,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def tiny_limits(spark, monkeypatch):
    monkeypatch.setattr(skew, "TILE_SIDE", 4)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 5)
    monkeypatch.setattr(packed_lists, "ENTRIES_PER_ROW", 7)
    monkeypatch.setattr(block_scoring, "PATHS_PER_SHARD", 120)
    monkeypatch.setattr(block_scoring, "PATHS_PER_BLOCK", 600)
    monkeypatch.setattr(block_scoring, "COPIES_PER_TILE", 3)
    with settings(
        spark,
        {**NO_BROADCAST_CONF, "spark.sql.execution.arrow.maxRecordsPerBatch": "60"},
    ):
        yield


@pytest.mark.parametrize(
    ("axis", "all_scores", "top_scores"),
    [
        (ITEMS, recommendations.item_based_scores, recommendations.top_items_per_user),
        (USERS, recommendations.user_based_scores, recommendations.top_users_per_item),
    ],
    ids=["items", "users"],
)
def test_top_scores_match_top_n_of_all_scores(
    spark, sample_dir, axis, all_scores, top_scores
):
    expected_df = top_n_per_group(
        all_scores(spark, sample_dir), [axis.across], "score", axis.id, 50
    )
    assert_rows_equal(top_scores(spark, sample_dir), to_sorted_rows(expected_df))


def test_tiled_join_balances_hot_key_across_partitions(spark):
    df = spark.range(1_800).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
    joined_df = skew.tiled_join(df, df, ["key"], side=32, suffixes=("_a", "_b"))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == joined_df.distinct().count() == 600 * 600 + 1_200
    assert max(partition_sizes) < 1.5 * sum(partition_sizes) / 8


def test_aqe_splits_skewed_partition_in_lookup_join(spark):
    df = spark.range(90_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "id"
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, NO_BROADCAST_CONF | skew_join_conf):
        assert "skew=true" in get_executed_plan(
            skew.lookup_join(df, df.groupBy("key").count(), ["key"])
        )


def test_duplicate_ratings_are_aggregated_before_pairing(spark):
    duplicates_df = spark.range(1_000_000).selectExpr(
        "'77' AS user_id", "string(id % 2) AS item_id", "5d AS rating"
    )
    similarity_df = similarity.cosine_similarity(
        matrix.aggregate_to_cells(duplicates_df), ITEMS
    )
    assert_rows_equal(
        similarity_df.select("similarity", "support"), [(1.0, 500_000**2)]
    )


def test_hot_key_pairs_are_unique_and_balanced_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "TILE_SIDE", 16)
    df = spark.range(1_800).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
    pairs_df = skew.pairs_within_key(df, "key", ("_a", "_b"))
    partition_sizes = [
        row["count"] for row in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes)
        == pairs_df.where("id_a < id_b").distinct().count()
        == 600 * 599 // 2
    )
    assert max(partition_sizes) < 1.5 * sum(partition_sizes) / 8


@pytest.mark.parametrize(
    "query",
    [
        preparation.rating_file_audit,
        similarities.similar_books,
        recommendations.item_based_scores,
        recommendations.top_items_per_user,
    ],
)
def test_plans_avoid_cross_joins_and_row_wise_python_udfs(
    spark, sample_dir, tmp_path, query
):
    with logged_events(spark, tmp_path) as events:
        assert "SinglePartition" not in get_executed_plan(query(spark, sample_dir))
    plans = [event.get("physicalPlanDescription", "") for event in events]
    assert any(sample_dir in plan for plan in plans)
    for operator in ("Cartesian", "NestedLoop", "BatchEvalPython"):
        assert not any(operator in plan for plan in plans)


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(similarities.similar_books(spark, sample_dir))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_executed_plan(preparation.rating_matrix_profile(spark, sample_dir))
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(item_id)]" in plan
    assert "ReadSchema: struct<user_id:string,item_id:string>" in plan
