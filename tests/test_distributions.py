"""Tests comparing quantiles, summaries, histograms and densities with NumPy on edge-case values."""

import math
import re
from unittest.mock import Mock

import numpy as np
import pytest

from lotwash.operators import distribution
from lotwash.operators.columns import create_local_frame
from lotwash.operators.profile import describe, distinct_counts, profile_tables
from lotwash.operators.quantiles import quantiles
from lotwash.operators.tally import tally
from lotwash.operators.trimming import trim_until_stable
from lotwash.plans import distributions, profiling
from tests import samples
from tests.compare import assert_same_rows, get_physical_plan

_random = np.random.default_rng(3)
GROUPS = {
    "one": [5.0],
    "constant": [2.5] * 7,
    "four": [1.0, 2.0, 3.0, 10.0],
    "on edges": list(np.linspace(0, 0.3, 31)),
    "signs and zeros": [-1e3, -1.0, -5e-324, -0.0, 0.0, 0.0, 5e-324, 7.0],
    "crowded": list(1e9 + np.arange(200) * 0.125),
    "hot value": [2017.0] * 100 + list(_random.normal(2017, 3, 200)),
    None: list(_random.lognormal(0, 9, 150)),
}


@pytest.fixture
def counts(spark):
    non_finite = [None, math.nan, math.inf, -math.inf]
    rows = [
        (name, x) for name, values in GROUPS.items() for x in values + non_finite
    ] + [("void", None)]
    return tally(
        create_local_frame(spark, rows, "name string, x double"), ["x"], by=["name"]
    )


def numbers(spark, values):
    return create_local_frame(spark, [(float(x),) for x in values], "x double")


def reference_kde(
    values: np.ndarray, n_points: int = 200
) -> tuple[np.ndarray, np.ndarray]:
    grid = np.linspace(values.min(), values.max(), n_points)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2)
    return grid, kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))


@pytest.mark.parametrize("narrowed", [False, True])
def test_quantiles_match_numpy(counts, request, narrowed):
    if narrowed:
        request.getfixturevalue("as_if_large")
    probabilities = {"lowest": 0, "tenth": 0.1, "median": 0.5, "q3": 0.75, "highest": 1}
    expected = [
        (name, "x", *np.quantile(values, list(probabilities.values())).tolist())
        for name, values in GROUPS.items()
    ]
    assert_same_rows(quantiles(counts, probabilities), expected)


def test_quantile_narrowing_distinguishes_adjacent_doubles(spark, as_if_large):
    values = [1 + i * math.ulp(1) for i in range(41)]
    quartiles = quantiles(tally(numbers(spark, values), ["x"])).first()
    assert (quartiles.q1, quartiles.q2, quartiles.q3) == (
        values[10],
        values[20],
        values[30],
    )


def test_stddev_is_numerically_stable_for_large_values(counts):
    expected = [
        (
            name,
            len(v) + 4,
            len(v),
            float(np.mean(v)),
            float(np.std(v, ddof=1)) if v[1:] else None,
        )
        for name, v in GROUPS.items()
    ]
    summary_df = distribution.summarize(counts).select(
        "name", "n_rows", "n_present", "mean", "std"
    )
    assert_same_rows(summary_df, [*expected, ("void", 1, 0, None, None)])


def test_describe_counts_infinity_as_a_value(spark):
    summary_df = describe(numbers(spark, [1, 2, 3, 4, math.inf, math.nan]))
    assert_same_rows(
        summary_df, [("x", 5, math.inf, math.nan, 1.0, 2.0, 3.0, 4.0, math.inf)]
    )


@pytest.mark.parametrize("bins", [1, 30])
def test_histograms_match_numpy(counts, bins):
    expected = []
    for name, values in GROUPS.items():
        bin_counts, edges = (array.tolist() for array in np.histogram(values, bins))
        expected += [
            (name, "x", i, edges[i], edges[i + 1], bin_counts[i]) for i in range(bins)
        ]
    assert_same_rows(distribution.histogram(counts, bins), expected)


def test_density_skips_zero_variance_groups(counts):
    rows = distribution.density(counts).orderBy("point_no").collect()
    assert {row.name for row in rows} == set(GROUPS) - {"one", "constant"}
    grid, densities = reference_kde(np.array(GROUPS["hot value"]))
    curve = [(row.grid_value, row.density) for row in rows if row.name == "hot value"]
    assert np.allclose(curve, np.column_stack([grid, densities]), rtol=1e-9)


@pytest.mark.parametrize(
    "values",
    [
        _random.lognormal(9, 1, 5000),
        np.r_[_random.normal(0, 1, 20000), -3e6, 1e9],
        np.array([1.0, 2.0]),
    ],
    ids=["skewed", "mass between two grid points", "two values"],
)
def test_approx_density_error_is_within_one_percent_of_peak(spark, values):
    curve = (
        distribution.approx_density(numbers(spark, values), ["x"])
        .orderBy("point_no")
        .collect()
    )
    grid, densities = reference_kde(values)
    assert np.allclose([row.grid_value for row in curve], grid)
    assert (
        np.abs([row.density for row in curve] - densities).max()
        <= 0.01 * densities.max()
    )


def test_box_plot_whiskers_never_end_inside_iqr(spark):
    box_df = distribution.box_summary(tally(numbers(spark, [0, 100, 100, 100]), ["x"]))
    assert_same_rows(box_df, [("x", 75.0, 100.0, 100.0, 75.0, 100.0, 1)])


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    values = [-1.5, -1, 2, 2, 3, 4, 4, 7, 7.5, math.inf]
    outliers_df = distribution.flag_outliers(numbers(spark, values), "x").where(
        "side IS NOT NULL"
    )
    assert_same_rows(outliers_df, [(-1.5, -1.0, 7.0, "low"), (7.5, -1.0, 7.0, "high")])


def test_outlier_trimming_repeats_until_convergence(spark, as_if_large):
    values = remaining = np.r_[1.5 ** np.arange(40), -(2.0 ** np.arange(12)), [3.0] * 5]
    n_passes = 0
    while True:
        q1, q3 = np.quantile(remaining, [0.25, 0.75])
        inliers = remaining[
            (remaining >= q1 - 1.5 * (q3 - q1)) & (remaining <= q3 + 1.5 * (q3 - q1))
        ]
        if len(inliers) == len(remaining):
            break
        remaining, n_passes = inliers, n_passes + 1
    assert n_passes > 3
    expected = (
        "x",
        n_passes,
        len(remaining),
        len(values) - len(remaining),
        min(remaining),
        max(remaining),
    )
    assert_same_rows(trim_until_stable(numbers(spark, values), ["x"]), [expected])


def test_profiling_supports_arbitrary_column_names_and_types(spark):
    df = spark.range(4).selectExpr(
        "9007199254740992 + id AS `near.each other`",
        "id > 1 AS `it's`",
        "array(id % 2, 1) AS weight",
        "map('k', id % 3) AS column_name",
        "CAST(id / 2 AS DECIMAL(5, 1)) AS value",
        "float(if(id = 0, 'NaN', if(id = 1, NULL, '1'))) AS `back``tick`",
    )
    expected = list(zip(df.columns, [4, 2, 2, 3, 4, 2]))
    assert_same_rows(distinct_counts(df), expected)
    medians = {row.column_name: row.q2 for row in profile_tables({"t": df}).collect()}
    assert [medians[name] for name in df.columns[1:]] == [None, None, None, 0.75, 1.0]
    assert describe(df).count() == 3


@pytest.mark.parametrize(
    "job", [distributions.histogram, distributions.brand_price_histograms]
)
def test_histograms_shuffle_bins_not_raw_values(spark, awkward_dir, monkeypatch, job):
    spy = Mock(wraps=distribution.measure)
    monkeypatch.setattr(distribution, "measure", spy)
    result_df = job(spark, awkward_dir)
    for df in (result_df, spy.call_args.args[0]):
        assert "FileScan" in get_physical_plan(df)
        assert not re.search(
            r"Exchange hashpartitioning\(.*\bvalue#", get_physical_plan(df)
        )


def test_numeric_jobs_support_arbitrary_tables_and_columns(spark, tmp_path):
    data_dir = samples.write_tables(
        tmp_path, orders=[(1, 1.0), (2, 2.0), (3, 3.0), (4, 10.0)]
    )
    summary_df = profiling.describe_numeric(spark, data_dir, "orders")
    upper_quartiles = dict(summary_df.select("column_name", "q3").collect())
    assert upper_quartiles == {"o_orderkey": 3.25, "o_totalprice": 4.75}
    box_df = distributions.box_summary(spark, data_dir, "orders", ["o_totalprice"])
    assert_same_rows(box_df, [("o_totalprice", 1.75, 2.5, 4.75, 1.0, 4.75, 1)])
    assert distributions.histogram(spark, data_dir, "orders").count() == 60
    result_df = distributions.inspect_any_table(
        spark, data_dir, data_dir, columns=["o_orderkey"]
    )
    assert (
        result_df.count() == 30
        and spark.read.parquet(f"{data_dir}/densities").count() == 200
    )
