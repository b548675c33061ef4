"""Data profiling jobs: table shapes, schemas, missing values, frequencies and statistics."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwash.listings import (
    CATEGORICAL_COLUMNS,
    KEY,
    NAME_COLUMNS,
    NUMERIC_COLUMNS,
    TARGET,
)
from lotwash.operators import profile, sketches
from lotwash.operators.cleaning import (
    canonicalize_brand,
    canonicalize_model,
    clean,
    count_missing_patterns,
)
from lotwash.operators.columns import nan_to_null, union_labelled
from lotwash.operators.dictionary import BRAND_ALIASES, MODEL_ALIASES, MODEL_RULES
from lotwash.operators.dictionary_audit import compare_missing_counts
from lotwash.operators.quantiles import QUARTILES
from lotwash.operators.rows import peek
from lotwash.plans.common import raw_train, load_numeric_columns, load_train_and_edition
from lotwash.sources.tables import (
    SAMPLE,
    TEST,
    TRAIN,
    read_tables,
    repartition_if_small,
)
from lotwash.workspace import run_concurrently


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the train, test and sample tables."""
    tables = read_tables(spark, data_dir, TRAIN, TEST, SAMPLE)
    return union_labelled(
        {name: profile.shape(df) for name, df in tables.items()}, "table_name"
    )


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, data type and non-missing count of each train and test column."""
    tables = read_tables(spark, data_dir, TRAIN, TEST)
    reports = {name: profile.column_counts(table) for name, table in tables.items()}
    return union_labelled(reports, "table_name").drop("n_missing")


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five train, test and sample rows, using the ID as a proxy for file order."""
    tables = read_tables(spark, data_dir, TRAIN, TEST, SAMPLE)
    preview_tasks = [
        partial(
            peek, table, [column for column in (KEY, TARGET) if column in table.columns]
        )
        for table in tables.values()
    ]
    return union_labelled(
        dict(zip(tables, run_concurrently(spark, preview_tasks))), "table_name"
    )


def describe_numeric(
    spark: SparkSession, data_dir: str, table: str = TRAIN, columns: Sequence[str] = ()
) -> DataFrame:
    """Compute exact count, mean, standard deviation, min, max and quartiles per numeric column."""
    return profile.describe(*load_numeric_columns(spark, data_dir, table, columns))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values before and after cleaning, for price and each feature that has any."""
    train, edition = load_train_and_edition(spark, data_dir)
    return compare_missing_counts(
        count_missing_patterns(train.drop(KEY)), edition, always=TARGET
    )


def missing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row counting missing prices, and missing brands before and after imputation."""
    train, edition = load_train_and_edition(spark, data_dir)
    pair_counts = (
        nan_to_null(train)
        .groupBy(*NAME_COLUMNS)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(price IS NULL) AS n_unpriced"),
        )
    )
    return clean(pair_counts, edition, filled_flag="filled").selectExpr(
        "coalesce(sum(n_unpriced), 0) AS n_price_missing",
        "coalesce(sum(if(brand IS NULL OR filled, n_rows, 0)), 0) AS n_brand_missing_before",
        "coalesce(sum(if(brand IS NULL, n_rows, 0)), 0) AS n_brand_missing_after",
    )


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing-value patterns after cleaning, to help decide what to drop or impute."""
    train, edition = load_train_and_edition(spark, data_dir)
    return profile.missing_patterns(
        clean(count_missing_patterns(train), edition), weight="n_rows"
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct raw brands, mapped brands and cleaned models in order of first appearance."""
    train, edition = load_train_and_edition(
        spark, data_dir, BRAND_ALIASES, MODEL_ALIASES, MODEL_RULES
    )
    pairs = train.groupBy(F.expr("brand AS raw_brand"), "model").agg(
        F.min(KEY).alias(KEY)
    )
    pairs = canonicalize_brand(pairs, edition.brands, "raw_brand", "mapped_brand")
    pairs = canonicalize_model(
        pairs, edition.models, edition.rules, "model", "clean_model"
    )
    return profile.distinct_values_in_order(
        pairs, ["raw_brand", "mapped_brand", "clean_model"], KEY
    ).toDF("list_name", "seen_no", "distinct_value", "first_listing_id")


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of each training column, counting missing as one value."""
    return profile.distinct_counts(raw_train(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each raw value in the categorical training columns."""
    return profile.value_counts(raw_train(spark, data_dir), CATEGORICAL_COLUMNS)


def profile_any_table(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = ("lineitem", "orders", "events", "documents"),
) -> DataFrame:
    """Compute an exact profile of each column in the given tables, regardless of schema."""
    dfs = read_tables(spark, data_dir, *tables)
    return profile.profile_tables(
        {name: repartition_if_small(df) for name, df in dfs.items()}
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of each numeric training column in one scan, within 0.1% rank error."""
    report = sketches.approx_quantiles(
        raw_train(spark, data_dir), NUMERIC_COLUMNS, QUARTILES, 0.001
    )
    return report.orderBy(
        F.array_position(F.lit(NUMERIC_COLUMNS), F.col("column_name"))
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column for train, test and their union."""
    train, test = read_tables(spark, data_dir, TRAIN, TEST).values()
    return sketches.approx_distinct_counts(
        {"train": train, "test": test}, together="both"
    )


def approx_frequent_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw brands and models in at least 0.1% of rows, to prioritize dictionary entries."""
    listings = raw_train(spark, data_dir)
    return sketches.frequent_values(
        listings, NAME_COLUMNS, min_share=0.001, share_error=0.0002
    )
