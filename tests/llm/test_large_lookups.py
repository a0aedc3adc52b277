"""Test corpus joins whose lookup tables are too large to broadcast."""

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import spark_partition_id

from shelfwise.llm import documents, queries
from tests.comparing import assert_rows_equal, create_df, to_sorted_rows, settings
from tests.llm.corpora import generate_text

PASSAGE = generate_text(99, 14)
# The email address and password are fake test data.
DUPLICATED_TEXT = f"{generate_text(1, 60)} {PASSAGE} Write to ann@example.org with password = abcd1234efgh."


@contextmanager
def nothing_is_small(spark: SparkSession, rows_per_salt: int) -> Iterator[None]:
    join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.enabled": "false",
    }
    with pytest.MonkeyPatch.context() as patch, settings(spark, join_conf):
        patch.setattr(documents, "MAX_BROADCAST_BYTES", -1)
        patch.setattr(documents, "ROWS_PER_SALT", rows_per_salt)
        yield


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    """Write a skewed dataset in which a third of the documents and pages are identical."""
    data_dir = tmp_path_factory.mktemp("hot")
    ids = list(range(60))
    texts = [
        generate_text(100 + i, 70) if i % 3 else DUPLICATED_TEXT for i in ids[:-2]
    ] + [None, ""]
    urls = [f"http://example.org/{i if i % 3 else 0}" for i in ids]
    tables = {
        "documents": {"doc_id": ids, "text": texts},
        "pages": {"page_id": ids, "url": urls, "html": texts},
        "benchmark": {"item_id": [1, 2], "text": [PASSAGE, PASSAGE]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, how):
    keys = ["hot"] * 20 + ["lone"] * 20 + [None] * 20 + ["cold"]
    skewed_df = create_df(
        spark, [(key, i // 2) for i, key in enumerate(keys)], "name string, id long"
    )
    lookup_df = create_df(
        spark, [("hot", 1), ("hot", 2), ("cold", 3), (None, 4)], "name string, n long"
    )
    expected = to_sorted_rows(skewed_df.join(lookup_df, "name", how))
    with nothing_is_small(spark, rows_per_salt=3):
        assert_rows_equal(
            documents.skew_join(skewed_df, lookup_df, ["name"], "id", how), expected
        )


def test_hot_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, 0, id) AS name")
    lookup_df = spark.range(9000).toDF("name")
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with nothing_is_small(spark, rows_per_salt=50), settings(spark, no_coalesce_conf):
        joined = documents.skew_join(skewed_df, lookup_df, ["name"], "id")
        partition_sizes = [
            size for _, size in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 9000
    assert max(partition_sizes) < 1800


@pytest.mark.parametrize(
    "report",
    [
        queries.near_duplicate_groups,
        queries.benchmark_overlap,
        queries.personal_data_spans,
        queries.secret_spans,
        queries.archived_captures,
        queries.shard_placements,
    ],
)
def test_report_is_unchanged_without_broadcast_joins(spark, hot_dir, report):
    expected = to_sorted_rows(report(spark, hot_dir))
    with nothing_is_small(spark, rows_per_salt=4):
        assert_rows_equal(report(spark, hot_dir), expected)
