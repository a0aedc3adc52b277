"""Tests for scratch tables, job outputs and versioned tables, including interrupted writes."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from shelfwise.storage import scratch
from shelfwise.storage.outputs import OutputFolder, job_output
from shelfwise.storage.scratch import (
    IterationCheckpointer,
    materialize,
    scratch_path,
    scratch_scope,
)
from tests.comparing import assert_rows_equal

SCHEMA = "key string, value long"


def create_failing_df(spark):
    value_expr = "if(id < 7, id, raise_error('made-up failure')) AS value"
    return spark.range(8, numPartitions=4).selectExpr("string(id) AS key", value_expr)


def get_first_input_file(df):
    return Path(urlparse(df.inputFiles()[0]).path)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert get_first_input_file(materialize(spark.range(3))).is_relative_to(
        checkpoint_dir
    )


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(session, "table")


def test_context_checkpoint_dir_takes_precedence_over_temp_dir():
    context = SimpleNamespace(
        master="local[2]", getCheckpointDir=lambda: "hdfs:///chosen"
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert scratch._get_checkpoint_dir(session) == "hdfs:///chosen"


def test_scope_and_checkpointer_delete_only_their_own_tables(spark):
    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(materialize(spark.range(3)))
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.advance(spark.range(3))
    stale_file = get_first_input_file(first_df)
    second_df = checkpointer.advance(first_df.where("id > 0"))
    assert (unscoped_file.exists(), scoped_file.exists(), stale_file.exists()) == (
        True,
        False,
        False,
    )
    assert_rows_equal(second_df, [(1,), (2,)])


def test_failed_write_leaves_no_output(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    with pytest.raises(Exception, match="made-up failure"):
        output.write("table", create_failing_df(spark))
    assert not (tmp_path / "table").exists()
    assert_rows_equal(output.ensure("table", lambda: spark.range(1)), [(0,)])
    assert_rows_equal(output.ensure("table", lambda: spark.range(9)), [(0,)])


def test_incomplete_or_unmanaged_output_is_not_reused_or_overwritten(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    get_first_input_file(
        output.write("partial", spark.range(8, numPartitions=4))
    ).unlink()
    spark.range(1).write.parquet(str(tmp_path / "foreign"))
    for name in ("partial", "foreign"):
        assert not output.has(name)
        with pytest.raises(FileExistsError):
            output.ensure(name, lambda: spark.range(1))


def test_job_resumes_only_unfinished_runs_with_same_arguments(spark, tmp_path):
    def run_job(n, fail=False):
        with job_output(spark, str(tmp_path), n=n) as output:
            output.ensure("table", lambda: spark.range(1 // n))
            if fail:
                raise InterruptedError

    with pytest.raises(ZeroDivisionError):
        run_job(0)
    with pytest.raises(InterruptedError):
        run_job(1, fail=True)
    with pytest.raises(FileExistsError, match="other arguments"):
        run_job(2)
    run_job(1)
    with pytest.raises(FileExistsError, match="finished run"):
        run_job(1)
