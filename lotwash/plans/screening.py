"""Jobs that validate, filter and sort listings to surface those that need review."""

from pyspark.sql import DataFrame, SparkSession

from lotwash.listings import (
    CHECKS,
    COLLECTION_YEAR,
    IS_FUTURE_YEAR,
    IS_NEARLY_NEW,
    KEY,
    TARGET,
)
from lotwash.operators import rows
from lotwash.operators.columns import nan_to_null
from lotwash.plans.common import load_clean_train, raw_train, write_tables
from lotwash.workspace import new_scratch_path


def validate_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each invalid numeric value in the raw listings with the check it fails.

    Writes each listing to exactly one of the ``passed`` and ``quarantine`` tables.
    """
    valid_df, invalid_df = rows.split_by_checks(raw_train(spark, data_dir), CHECKS)
    output_dir = output_dir or new_scratch_path(spark, "validate_listings")
    tables = write_tables(
        spark, output_dir, {"passed": valid_df, "quarantine": invalid_df}
    )
    return tables["quarantine"].selectExpr(KEY, "inline(failed_checks)")


def future_year_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned listings with a registration year later than the collection year."""
    return load_clean_train(spark, data_dir, where=IS_FUTURE_YEAR).drop(TARGET)


def nearly_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned listings with under 1,000 miles and no previous owner, ranked newest first."""
    nearly_new_df = load_clean_train(spark, data_dir, where=IS_NEARLY_NEW).drop(TARGET)
    return rows.sort_descending(nearly_new_df, "reg_year", KEY)


def filter_threshold(
    spark: SparkSession,
    data_dir: str,
    column: str = "reg_year",
    bound: float = COLLECTION_YEAR,
) -> DataFrame:
    """Return raw listings where ``column`` exceeds ``bound`` (by default, a future year)."""
    return nan_to_null(rows.filter_above(raw_train(spark, data_dir), column, bound))


def filter_conjunction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw listings with under 1,000 miles and no previous owner, including their prices."""
    return nan_to_null(raw_train(spark, data_dir).where(IS_NEARLY_NEW))


def drop_missing(
    spark: SparkSession, data_dir: str, column: str = "reg_year"
) -> DataFrame:
    """Return the listing ID and ``column`` for raw listings where that value is not missing."""
    return rows.drop_missing(raw_train(spark, data_dir), [column]).select(KEY, column)


def sort_rows(
    spark: SparkSession, data_dir: str, column: str = "reg_year"
) -> DataFrame:
    """Return each listing's row number, ordered by ``column`` descending (default newest first)."""
    values_df = nan_to_null(raw_train(spark, data_dir).select(KEY, column))
    return rows.sort_descending(values_df, column, KEY)
