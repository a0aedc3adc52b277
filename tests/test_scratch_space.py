"""Tests for shuffle file cleanup on executor disks after a table is materialized."""

from pathlib import Path

from shelfwise.storage.scratch import CLEANUP_SETTING, materialize
from tests.comparing import settings


def list_shuffle_files(spark) -> set[str]:
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir) for local_dir in disk_manager.localDirsString()]
    return {
        file.name
        for local_dir in local_dirs
        for file in local_dir.glob("*/shuffle_*.data")
    }


def test_materialize_cleans_up_shuffle_files(spark):
    files_before = list_shuffle_files(spark)
    df = materialize(spark.range(1_000).repartition(4, "id"))
    assert len(df.collect()) == 1_000
    assert list_shuffle_files(spark) <= files_before
    assert spark.conf.get(CLEANUP_SETTING, None) is None


def test_materialize_preserves_explicit_cleanup_setting(spark):
    with settings(spark, {CLEANUP_SETTING: "false"}):
        materialize(spark.range(10))
        assert spark.conf.get(CLEANUP_SETTING) == "false"
