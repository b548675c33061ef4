"""Jobs that profile the distributions of numeric columns and detect outliers."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotwash.functions.numbers import finite
from lotwash.listings import (
    COLLECTION_YEAR,
    IS_FUTURE_YEAR,
    IS_NEARLY_NEW,
    KEY,
    NAME_COLUMNS,
    TARGET,
)
from lotwash.operators import distribution, rows
from lotwash.operators.columns import nan_to_null
from lotwash.operators.inspection import NumericProfiler
from lotwash.operators.sketches import approx_quantiles
from lotwash.operators.tally import tally
from lotwash.operators.trimming import trim_until_stable
from lotwash.operators.years import YearProfiler, year_plot_builders
from lotwash.plans.common import (
    load_clean_train,
    load_clean_train_counts,
    raw_train,
    load_numeric_columns,
    write_tables,
)
from lotwash.sources.tables import TRAIN, read_tables
from lotwash.workspace import run_concurrently, new_scratch_path


def inspect_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the listing count, histogram bin and anomaly flags for each registration year.

    Writes ``year_histogram``, ``year_density`` and ``year_box``, plus the flagged listings as
    ``future_years`` and ``nearly_new``, the latter ranked by descending year.
    """
    listings = raw_train(spark, data_dir)
    profiler = YearProfiler(listings)
    nearly_new = nan_to_null(listings.where(IS_NEARLY_NEW))
    write_tables(
        spark,
        output_dir or new_scratch_path(spark, "inspect_year"),
        {
            **year_plot_builders(profiler.counts),
            "future_years": nan_to_null(listings.where(IS_FUTURE_YEAR)),
            "nearly_new": lambda: rows.sort_descending(nearly_new, "reg_year", KEY),
        },
    )
    return profiler.per_year()


def year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of the registration year."""
    year_counts = tally(raw_train(spark, data_dir), ["reg_year"])
    return distribution.histogram(year_counts).drop("column_name")


def year_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact kernel density estimate to overlay on the registration year histogram."""
    year_counts = tally(raw_train(spark, data_dir), ["reg_year"])
    return distribution.density(year_counts).drop("column_name")


def histogram(
    spark: SparkSession, data_dir: str, table: str = TRAIN, columns: Sequence[str] = ()
) -> DataFrame:
    """Compute a 30-bin histogram for each numeric column of a table."""
    return distribution.column_histograms(
        *load_numeric_columns(spark, data_dir, table, columns)
    )


def inspect_any_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables: Sequence[str] = (TRAIN, "lineitem", "orders", "events"),
    columns: Sequence[str] = (),
) -> DataFrame:
    """Compute histograms, statistics and box-plot summaries for the numeric columns of ``tables``.

    Profiles all integer and floating-point columns by default, and writes their ``densities``.
    """
    profiler = NumericProfiler(read_tables(spark, data_dir, *tables), columns)
    output_dir = output_dir or new_scratch_path(spark, "inspect_any_table")
    write_densities = partial(
        write_tables, spark, output_dir, {"densities": profiler.densities}
    )
    return run_concurrently(spark, [profiler.bins, write_densities])[0]


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact kernel density of the registration year per clean brand, including null."""
    counts = load_clean_train_counts(spark, data_dir, "reg_year")
    year_counts = tally(counts, ["reg_year"], by=["brand"], weight="n_rows")
    return distribution.density(year_counts).drop("column_name")


def approx_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the density curves of mileage and price to within 1% of the peak density."""
    return distribution.approx_density(raw_train(spark, data_dir), ["mileage", TARGET])


def box_summary(
    spark: SparkSession, data_dir: str, table: str = TRAIN, columns: Sequence[str] = ()
) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count for each numeric column of a table."""
    return distribution.box_summary(
        tally(*load_numeric_columns(spark, data_dir, table, columns))
    )


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings whose registration year is outside the IQR fences."""
    outliers = distribution.find_outliers(raw_train(spark, data_dir), "reg_year")
    return outliers.select(KEY, "reg_year", "side")


def trim_outliers_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plausible ranges for year, mileage and price by trimming outliers until none remain."""
    return trim_until_stable(
        raw_train(spark, data_dir), ["reg_year", "mileage", TARGET]
    )


def brand_price_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin price histogram per clean brand, over that brand's price range."""
    with_brand = load_clean_train(spark, data_dir).where("brand IS NOT NULL")
    return distribution.column_histograms(with_brand, [TARGET], by=["brand"]).drop(
        "column_name"
    )


def model_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price statistics per clean brand and model, including null groups."""
    summary = distribution.summarize(
        tally(load_clean_train(spark, data_dir), [TARGET], by=NAME_COLUMNS)
    )
    return summary.drop("column_name").withColumnRenamed("n_present", "n_priced")


def model_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings priced outside the IQR fences for their brand and model."""
    prices_df = (
        load_clean_train(spark, data_dir)
        .dropna(subset=NAME_COLUMNS)
        .select(KEY, *NAME_COLUMNS, TARGET)
    )
    return distribution.find_outliers(prices_df, TARGET, by=NAME_COLUMNS).drop("side")


def approx_model_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median year, mileage and price per clean brand and model, within 1% rank error."""
    valid_values_df = load_clean_train(spark, data_dir).selectExpr(
        *NAME_COLUMNS,
        f"if(reg_year <= {COLLECTION_YEAR}, {finite('reg_year')}, NULL) AS reg_year",
        f"{finite('mileage')} AS mileage",
        f"{finite(TARGET)} AS {TARGET}",
    )
    medians = approx_quantiles(
        valid_values_df,
        ["reg_year", "mileage", TARGET],
        {"median_value": 0.5},
        rank_error=0.01,
        by=NAME_COLUMNS,
    )
    return medians.selectExpr(
        *NAME_COLUMNS, "column_name", "n_present AS n_values", "median_value"
    )
