"""Jobs for feature selection and train/test drift detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwash.functions.numbers import is_finite
from lotwash.functions.text import normalize_words
from lotwash.listings import (
    CATEGORICAL_COLUMNS,
    KEY,
    NAME_COLUMNS,
    NUMERIC_COLUMNS,
    NUMERIC_FEATURES,
    TARGET,
)
from lotwash.operators import association, selection
from lotwash.operators.cleaning import clean, count_spellings
from lotwash.operators.columns import apply_to_columns
from lotwash.operators.imputation import overall_median
from lotwash.plans.common import raw_train
from lotwash.sources.tables import TEST, TRAIN, read_edition, read_tables, write_table
from lotwash.workspace import new_scratch_path


def spearman_feature_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Spearman correlations to find irrelevant or redundant numeric features."""
    return association.spearman(raw_train(spark, data_dir), NUMERIC_COLUMNS)


def chi_square_feature_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between each cleaned categorical feature and above-median price."""
    priced = raw_train(spark, data_dir).where(is_finite(TARGET))
    labeled = priced.withColumn(
        "is_dear", F.col(TARGET) > F.lit(overall_median(priced, TARGET))
    )
    counts = clean(
        count_spellings(labeled, [*CATEGORICAL_COLUMNS, "is_dear"]),
        read_edition(spark, data_dir),
    )
    counts = apply_to_columns(counts, ["transmission", "fuel_type"], normalize_words)
    return association.chi_square(counts, CATEGORICAL_COLUMNS, "is_dear", "n_rows")


def recursive_feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric features by repeatedly dropping the weakest from a linear price model."""
    return selection.eliminate_features(
        raw_train(spark, data_dir), NUMERIC_FEATURES, TARGET, KEY
    )


def lasso_feature_selection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select numeric features using a cross-validated lasso regression on price.

    Writes the validation error of each candidate penalty to ``penalties``.
    """
    fit, penalties = selection.lasso(
        raw_train(spark, data_dir), NUMERIC_FEATURES, TARGET, KEY
    )
    output_dir = output_dir or new_scratch_path(spark, "lasso_feature_selection")
    write_table(penalties.coalesce(1), f"{output_dir}/penalties")
    return fit


def train_test_category_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the count and share of each cleaned brand and model between train and test."""
    train, test = read_tables(spark, data_dir, TRAIN, TEST).values()
    raw_counts = association.sum_train_test_counts(
        association.union_train_test(train, test, NAME_COLUMNS), NAME_COLUMNS
    )
    shift = association.category_shift(
        clean(raw_counts, read_edition(spark, data_dir)), NAME_COLUMNS
    )
    return shift.withColumnRenamed("value", "clean_value")


def train_test_numeric_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distribution shift of each numeric feature between train and test."""
    train, test = read_tables(spark, data_dir, TRAIN, TEST).values()
    return association.numeric_shift(train, test, NUMERIC_FEATURES)
