"""CLI tests for the reports that have a reference SQL query."""

import pytest

from shelfwise.llm import queries_sql
from shelfwise.llm.__main__ import main
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize("name", ["benchmark_overlap", "language_model_scores"])
def test_report_matches_reference_sql(spark, sample_dir, tmp_path, name):
    main([name, sample_dir, str(tmp_path)])
    result = spark.read.parquet(str(tmp_path / "result"))
    assert_matches_sql(result, sample_dir, getattr(queries_sql, name.upper()))
