"""Test the error bounds of the approximate jobs against exact counts computed in pandas."""

import numpy as np
import pandas as pd
import pytest

from lotwash.listings import NUMERIC_COLUMNS
from lotwash.operators.sketches import approx_quantiles, frequent_values
from lotwash.plans import distributions, profiling
from lotwash.plans.common import load_clean_train


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def table(data_dir: str, name: str = "train_listings") -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def assert_rank_within_error(
    values: pd.Series, estimate: float | None, quantile: float, error: float
) -> None:
    if values.empty:
        assert estimate is None
        return
    assert (values < estimate).sum() <= (quantile + error) * len(values) + 1
    assert (values > estimate).sum() <= (1 - quantile + error) * len(values) + 1
    assert values.min() <= estimate <= values.max()


def test_approx_quartiles_within_error_bound(spark, data_dir):
    rows = profiling.approx_quartiles(spark, data_dir).collect()
    assert [row.column_name for row in rows] == NUMERIC_COLUMNS
    for row in rows:
        values = table(data_dir)[row.column_name].dropna()
        assert row.n_present == len(values)
        assert row.min_value == min(values, default=None)
        assert row.max_value == max(values, default=None)
        for estimate, quantile in [(row.q1, 0.25), (row.q2, 0.5), (row.q3, 0.75)]:
            assert_rank_within_error(values, estimate, quantile, 0.001)


def test_approx_quantiles_of_large_sorted_input_across_partitions(spark):
    df = spark.range(2_000_000, numPartitions=20)
    (row,) = approx_quantiles(df, ["id"], {"low": 0.01, "median": 0.5}, 0.001).collect()
    assert (row.low, row.median) == pytest.approx((20_000, 1_000_000), abs=2000)


def test_approx_distinct_counts_within_error_bound(spark, data_dir):
    tables = {"train": table(data_dir), "test": table(data_dir, "test_listings")}
    tables["both"] = pd.concat(tables.values(), join="inner")
    rows = profiling.approx_distinct_counts(spark, data_dir).collect()
    assert len(rows) == 3 * len(tables["both"].columns)
    for row in rows:
        values = tables[row.dataset][row.column_name]
        exact_count = values.nunique(dropna=False)
        assert row.n_present == values.count()
        assert abs(row.n_distinct - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_frequent_spellings_within_error_bound(spark, data_dir):
    rows = profiling.approx_frequent_spellings(spark, data_dir).collect()
    for column in ("brand", "model"):
        exact_counts = table(data_dir)[column].value_counts()
        estimates = {
            row.spelling: row.n_estimated for row in rows if row.column_name == column
        }
        assert set(
            exact_counts[exact_counts >= 0.001 * exact_counts.sum()].index
        ) <= set(estimates)
        for spelling, estimate in estimates.items():
            assert exact_counts[spelling] >= 0.0008 * exact_counts.sum()
            assert abs(estimate - exact_counts[spelling]) <= 0.0002 * exact_counts.sum()


def test_frequent_values_finds_heavy_hitter_among_many_rare_values(spark):
    df = spark.range(300_000, numPartitions=4).selectExpr(
        "if(id < 300, 'just enough', if(id < 539, 'too few', string(id))) AS x"
    )
    (row,) = frequent_values(df, ["x"], min_share=0.001, share_error=0.0002).collect()
    assert row.spelling == "just enough" and 300 <= row.n_estimated <= 360


def test_approx_model_medians_within_error_bound(spark, data_dir):
    listings = load_clean_train(spark, data_dir).toArrow().to_pandas()
    listings = listings.assign(
        reg_year=listings.reg_year.where(listings.reg_year <= 2020)
    )
    groups = dict(
        list(listings.fillna({"brand": "?", "model": "?"}).groupby(["brand", "model"]))
    )
    rows = distributions.approx_model_medians(spark, data_dir).collect()
    assert len(rows) == 3 * len(groups)
    for row in rows:
        values = groups[row.brand or "?", row.model or "?"][row.column_name]
        values = values[np.isfinite(values)]
        assert row.n_values == len(values)
        assert_rank_within_error(values, row.median_value, 0.5, 0.01)
