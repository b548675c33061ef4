"""Summary statistics, histograms, kernel density estimates and box plot statistics."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwash.functions.names import quote_identifiers, quoted
from lotwash.functions.numbers import finite, without_nan
from lotwash.operators.columns import unpivot_numeric
from lotwash.operators.lookup import lookup
from lotwash.operators.quantiles import quantiles, with_quartiles
from lotwash.operators.tally import Tally, tally
from lotwash.workspace import Measured, measure

BINS = 30
GRID_POINTS = 200

# IQR multiplier for the Tukey fences below Q1 and above Q3.
FENCE_REACH = 1.5
FENCE_LO = f"(q1 - {FENCE_REACH}D * (q3 - q1))"
FENCE_HI = f"(q3 + {FENCE_REACH}D * (q3 - q1))"

# Box plot SQL aggregates over value counts that have their group's quartile columns.
BOX_PARTS = {
    "whisker_lo": f"min(if(value >= {FENCE_LO}, least(value, q1), q1))",
    "whisker_hi": f"max(if(value <= {FENCE_HI}, greatest(value, q3), q3))",
    "n_outliers": f"sum(if(value < {FENCE_LO} OR value > {FENCE_HI}, weight, 0))",
}

# Exact densities below this threshold are reported as 0.
NEGLIGIBLE_DENSITY = 1e-12

# Beyond this many bandwidths the Gaussian kernel underflows to 0 in double precision.
_KERNEL_REACH = 39

# The approximate KDE groups values into bins 1/32 of the bandwidth wide.
_POOLS_PER_BANDWIDTH = 32


def summarize(counts: Tally, **extra_aggs: str) -> DataFrame:
    """Compute ``n_rows``, ``n_present``, mean, sample stddev, min, max and quartiles per group.

    ``extra_aggs`` maps output names to additional SQL aggregates over the value counts. To avoid
    losing precision on large values, the variance is computed on values shifted by the median,
    which is always within one standard deviation of the mean.
    """
    n = "sum(if(value IS NULL, 0, weight))"
    shifted_sum = "sum(weight * (value - q2))"
    sum_squares = f"sum(weight * (value - q2) * (value - q2)) - {shifted_sum} * try_divide({shifted_sum}, {n})"
    statistics = {
        "n_rows": "sum(weight)",
        "n_present": n,
        "mean": f"try_divide(sum(weight * value), {n})",
        "std": f"if({n} > 1, sqrt(try_divide(greatest({sum_squares}, 0D), {n} - 1)), NULL)",
        "min_value": "min(value)",
        "q1": "min(q1)",
        "q2": "min(q2)",
        "q3": "min(q3)",
        "max_value": "max(value)",
        **extra_aggs,
    }
    return (
        with_quartiles(counts)
        .groupBy(*quote_identifiers(counts.groups))
        .agg(*(F.expr(f"{sql} AS {name}") for name, sql in statistics.items()))
    )


def box_summary(counts: Tally) -> DataFrame:
    """Compute quartiles, whiskers and the outlier count for each group with non-null values.

    A whisker ends at the most extreme value within its fence, but never inside the box.
    """
    return (
        with_quartiles(counts)
        .where("value IS NOT NULL")
        .groupBy(*quote_identifiers(counts.groups), "q1", "q2", "q3")
        .agg(*(F.expr(f"{sql} AS {name}") for name, sql in BOX_PARTS.items()))
    )


def flag_outliers(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    finite_only: bool = True,
    counts: Tally | None = None,
) -> DataFrame:
    """Add each group's Tukey fences, ``fence_lo`` and ``fence_hi``, and an outlier ``side`` flag.

    ``side`` is 'low' or 'high' for outliers, and null for values that are within the fences or
    missing. With ``finite_only``, infinite values are treated as missing. Pass ``counts`` to reuse
    precomputed value counts for the column.
    """
    counts = counts or tally(df, [column], by, finite_only)
    fences = quantiles(counts, {"q1": 0.25, "q3": 0.75}).selectExpr(
        *quote_identifiers(by), f"{FENCE_LO} AS fence_lo", f"{FENCE_HI} AS fence_hi"
    )
    if by:
        with_fences = lookup(df, fences, by, null_matches=True)
    else:
        bounds = zip(fences.columns, fences.first() or (None, None))
        with_fences = df.withColumns(
            {name: F.lit(bound).cast("double") for name, bound in bounds}
        )
    value = (finite if finite_only else without_nan)(quoted(column))
    side = f"CASE WHEN {value} < fence_lo THEN 'low' WHEN {value} > fence_hi THEN 'high' END"
    return with_fences.selectExpr("*", f"{side} AS side")


def find_outliers(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the rows flagged by ``flag_outliers``.

    Without grouping columns, the fence filter is pushed down to the scan.
    """
    outside_fences = f"{quoted(column)} < fence_lo OR {quoted(column)} > fence_hi"
    return flag_outliers(df, column, by).where(
        f"({outside_fences}) AND side IS NOT NULL"
    )


def bin_ranges(values: DataFrame, group_cols: Sequence[str]) -> Measured:
    """Compute the histogram range, ``lo`` to ``hi``, for each group with non-null values.

    The range of a group with a single distinct value is padded by 0.5 on each side.
    """
    padding = "if(min(value) = max(value), 0.5D, 0D)"
    return measure(
        values.where("value IS NOT NULL")
        .groupBy(*quote_identifiers(group_cols))
        .agg(
            F.expr(f"min(value) - {padding} AS lo"),
            F.expr(f"max(value) + {padding} AS hi"),
        )
    )


def bin_index_sql(bins: int = BINS) -> str:
    """Build SQL for the bin index of ``value`` from ``lo`` to ``hi``; the last bin includes ``hi``.

    Values are compared with the bin edges directly, because dividing by the bin width can put a
    value that lies on an edge in the wrong bin.
    """
    when_clauses = " ".join(
        f"WHEN value < {_bin_edge_sql(i + 1, bins)} THEN {i}" for i in range(bins - 1)
    )
    return f"CASE WHEN value IS NULL THEN NULL {when_clauses} ELSE {bins - 1} END"


def _bin_edge_sql(edge_index: int | str, bins: int) -> str:
    return f"({edge_index}) * ((hi - lo) / {bins}) + lo"


def histogram(counts: Tally, bins: int = BINS) -> DataFrame:
    """Return ``bins`` equal-width bins per group with non-null values, including empty bins."""
    return _count_per_bin(counts.frame, counts.groups, bins)


def column_histograms(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), bins: int = BINS
) -> DataFrame:
    """Compute histograms directly from ``df``, without precomputed value counts.

    One scan finds the ranges, and a second shuffles only the bin counts.
    """
    values = unpivot_numeric(df, columns, by).selectExpr("*", "1L AS weight")
    return _count_per_bin(values, [*by, "column_name"], bins)


def _count_per_bin(
    values: DataFrame, group_cols: Sequence[str], bins: int
) -> DataFrame:
    if bins < 1:
        raise ValueError("A histogram needs at least one bin.")
    ranges = bin_ranges(values, group_cols)
    range_cols = [*quote_identifiers(group_cols), "lo", "hi"]
    with_ranges = lookup(
        values.where("value IS NOT NULL"), ranges, group_cols, null_matches=True
    )
    empty_bins = ranges.frame.selectExpr(
        *range_cols, f"explode(sequence(0, {bins - 1}))", "0L"
    )
    return (
        with_ranges.selectExpr(
            *range_cols, f"{bin_index_sql(bins)} AS bin_no", "weight"
        )
        .union(empty_bins)
        .groupBy(*range_cols, "bin_no")
        .agg(F.expr("sum(weight) AS n_rows"))
        .selectExpr(
            *quote_identifiers(group_cols),
            "bin_no",
            f"{_bin_edge_sql('bin_no', bins)} AS bin_lo",
            f"if(bin_no = {bins - 1}, hi, {_bin_edge_sql('bin_no + 1', bins)}) AS bin_hi",
            "n_rows",
        )
    )


def density(counts: Tally, n_points: int = GRID_POINTS, bins: int = BINS) -> DataFrame:
    """Evaluate each group's exact Gaussian KDE at ``n_points`` grid points from min to max.

    ``scaled_count`` is the density scaled to overlay a histogram with ``bins`` bins. Groups with
    fewer than two distinct values are omitted.
    """
    grids = _build_density_grids(summarize(counts), counts.groups, n_points)
    values = counts.frame.where("value IS NOT NULL")
    weighted_values = lookup(
        values, grids, counts.groups, how="inner", null_matches=True
    )
    thresholded_density = f"if(density < {NEGLIGIBLE_DENSITY}D, 0D, density)"
    return _evaluate_kde(weighted_values, grids, n_points).selectExpr(
        *quote_identifiers(counts.groups),
        "point_no",
        "grid_value",
        f"{thresholded_density} AS density",
        f"{thresholded_density} * n * (hi - lo) / {bins} AS scaled_count",
    )


def approx_density(
    df: DataFrame, columns: Sequence[str], n_points: int = GRID_POINTS
) -> DataFrame:
    """Approximate the KDE of continuous columns in two scans, shuffling only binned values."""
    values = unpivot_numeric(df, columns).where("value IS NOT NULL")
    return binned_density(values, ["column_name"], n_points)


def binned_density(
    values: DataFrame, group_cols: list[str], n_points: int = GRID_POINTS
) -> DataFrame:
    """Approximate the KDE of each group's finite ``value`` to within 1% of its peak density.

    Values are grouped into bins 1/32 of the bandwidth wide. Each bin is represented by its mean,
    so first-order errors cancel.
    """
    stats = values.groupBy(*group_cols).agg(
        F.expr("count(*) AS n_present"),
        F.expr("stddev_samp(value) AS std"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
    )
    grids = _build_density_grids(stats, group_cols, n_points)
    bin_index = F.expr(f"floor((value - lo) / bandwidth * {_POOLS_PER_BANDWIDTH})")
    binned_values = (
        lookup(values, grids, group_cols, how="inner")
        .groupBy(*group_cols, bin_index)
        .agg(F.expr("min(lo) + avg(value - lo) AS value"), F.expr("count(*) AS weight"))
    )
    weighted_values = lookup(binned_values, grids, group_cols, how="inner")
    return _evaluate_kde(weighted_values, grids, n_points).select(
        *group_cols, "point_no", "grid_value", "density"
    )


def _build_density_grids(
    stats: DataFrame, group_cols: Sequence[str], n_points: int
) -> Measured:
    """Compute each group's evaluation grid and its bandwidth using Scott's rule."""
    if n_points < 2:
        raise ValueError("A density curve needs at least two points.")
    return measure(
        stats.where("min_value < max_value AND std > 0").selectExpr(
            *quote_identifiers(group_cols),
            "n_present AS n",
            "min_value AS lo",
            "max_value AS hi",
            f"(max_value - min_value) / {n_points - 1} AS step",
            "std * pow(n_present, -0.2D) AS bandwidth",
        )
    )


def _evaluate_kde(
    weighted_values: DataFrame, grids: Measured, n_points: int
) -> DataFrame:
    """Sum the weighted kernel contributions at each grid point, skipping those past the cutoff."""
    last_index = n_points - 1
    grid_cols = quote_identifiers(grids.frame.columns)
    grid_value = f"if(point_no = {last_index}, hi, point_no * step + lo)"
    cutoff = f"{_KERNEL_REACH} * bandwidth"
    nearby_points = (
        f"sequence(int(greatest(0, floor((value - lo - {cutoff}) / step))),"
        f" int(least({last_index}, ceil((value - lo + {cutoff}) / step))))"
    )
    distance = f"(({grid_value} - value) / bandwidth)"
    contributions = weighted_values.selectExpr(
        "*", f"explode({nearby_points}) AS point_no"
    ).selectExpr(
        *grid_cols, "point_no", f"weight * exp(-{distance} * {distance} / 2) AS share"
    )
    empty_grid = grids.frame.selectExpr(
        *grid_cols, f"explode(sequence(0, {last_index}))", "0D"
    )
    return (
        contributions.union(empty_grid)
        .groupBy(*grid_cols, "point_no")
        .agg(
            F.expr(
                f"sum(share) / (n * bandwidth * {math.sqrt(2 * math.pi)}D) AS density"
            )
        )
        .withColumn("grid_value", F.expr(grid_value))
    )
