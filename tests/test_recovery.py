"""Test that results are unchanged when recomputed after executor loss."""

import pytest

from lotwash.catalog import JOBS
from tests.compare import assert_same_rows


def simulate_executor_loss(spark) -> None:
    """Unregister all shuffle outputs and unpersist all cached RDDs."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize(
    "name", ["sort_rows", "distinct_values", "spelling_clusters", "model_price_summary"]
)
def test_result_is_unchanged_after_executor_loss(spark, awkward_dir, as_if_large, name):
    result_df = JOBS[name](spark, awkward_dir)
    expected = result_df.collect()
    simulate_executor_loss(spark)
    assert_same_rows(result_df, expected)
