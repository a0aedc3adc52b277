"""Tests that recomputing shuffle output after executor loss gives the same result."""

import pytest

from shelfwise.llm.queries import language_model_scores, shard_placements
from tests.comparing import logged_events


@pytest.mark.parametrize("report", [shard_placements, language_model_scores])
def test_result_is_unchanged_after_shuffle_output_loss(
    spark, sample_dir, tmp_path, report
):
    report_df = report(spark, sample_dir)
    expected = sorted(report_df.collect())
    spark._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor("driver")
    with logged_events(spark, tmp_path) as events:
        assert sorted(report_df.collect()) == expected
    assert any(event.get("Task Type") == "ShuffleMapTask" for event in events)
