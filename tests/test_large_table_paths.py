"""Test that job results are unchanged when tables are too large for a broadcast or single task."""

import pytest

from lotwash.catalog import JOBS, get_reference_sql
from tests.compare import assert_matches_sql, get_physical_plan


@pytest.mark.parametrize(
    "name",
    [
        "clean_listings",
        "csv_file_report",
        "dictionary_check",
        "impute_year_median",
        "price_median_baseline",
        "profile_any_table",
        "repair_numbers",
        "spearman_feature_filter",
        "spelling_clusters",
        "stream_daily_quality",
        "suggest_model_aliases",
        "train_test_numeric_shift",
    ],
)
def test_job_matches_reference_sql(spark, awkward_dir, as_if_large, name):
    assert_matches_sql(
        JOBS[name](spark, awkward_dir), get_reference_sql(name), awkward_dir
    )


def test_spearman_ranks_in_single_scan_without_materializing_rows(
    spark, awkward_dir, as_if_large
):
    plan = get_physical_plan(JOBS["spearman_feature_filter"](spark, awkward_dir))
    assert plan.count("FileScan") == 1 and "_salt" in plan
