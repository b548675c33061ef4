"""Test that results are unchanged when all executor state is lost after each step."""

import pytest

from lotwash.llm import jobs
from lotwash.workspace import ScratchSpace
from tests.compare import assert_same_rows
from tests.test_recovery import simulate_executor_loss


@pytest.mark.parametrize(
    "job", [jobs.join_similar_documents, jobs.archive_pages, jobs.plan_source_mix]
)
def test_result_is_unchanged_after_executor_loss(spark, small_dir, monkeypatch, job):
    original_stage = ScratchSpace.stage

    def stage_with_executor_loss(scratch, df):
        staged_df = original_stage(scratch, df)
        simulate_executor_loss(spark)
        return staged_df

    result = job(spark, small_dir)
    expected = result.collect()
    simulate_executor_loss(spark)
    assert_same_rows(result, expected)
    monkeypatch.setattr(ScratchSpace, "stage", stage_with_executor_loss)
    assert_same_rows(job(spark, small_dir), expected)
