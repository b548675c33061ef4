"""Jobs that predict listing prices and evaluate the predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwash.listings import KEY, NAME_COLUMNS
from lotwash.operators import baseline, price_models
from lotwash.operators.cleaning import clean
from lotwash.plans.common import load_train_and_edition
from lotwash.sources.tables import (
    SAMPLE,
    TEST,
    TRAIN,
    read_edition,
    read_tables,
    repartition_if_small,
    write_table,
)
from lotwash.workspace import checkpoint, run_concurrently, new_scratch_path


def price_median_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test prices with the training median by model, falling back to brand, then global."""
    edition = read_edition(spark, data_dir)
    tables = read_tables(spark, data_dir, TRAIN, TEST).values()
    train, test = (clean(table, edition) for table in tables)
    return baseline.with_baseline_price(
        train, test.select(KEY, *NAME_COLUMNS)
    ).selectExpr(KEY, "baseline_price AS predicted_price", "basis")


def price_cross_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return training prices with model and baseline predictions from five-fold cross-validation.

    Writes the per-fold mean absolute error of both to ``fold_errors``.
    """
    predictions = price_models.cross_validate_prices(
        _load_training_data(spark, data_dir)
    )
    errors = predictions.groupBy("fold_no").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("avg(abs(predicted_price - price)) AS model_mae"),
        F.expr("avg(abs(baseline_price - price)) AS baseline_mae"),
    )
    output_dir = output_dir or new_scratch_path(spark, "price_cross_validation")
    write_table(errors, f"{output_dir}/fold_errors")
    return predictions


def price_band_classifiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return out-of-fold logistic regression and SVM predictions of above-median price.

    Writes each classifier's accuracy to ``accuracy``.
    """
    predictions = price_models.cross_validate_bands(
        _load_training_data(spark, data_dir)
    )
    accuracy = predictions.groupBy("classifier").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("avg(int(predicted_dear = is_dear)) AS accuracy"),
    )
    output_dir = output_dir or new_scratch_path(spark, "price_band_classifiers")
    write_table(accuracy, f"{output_dir}/accuracy")
    return predictions


def price_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a price model and predict the price of each test listing.

    Writes the predictions as CSV files under ``submission``, using the sample submission's columns,
    and saves the model to ``model`` for use with ``PriceModel.load``.
    """
    edition = read_edition(spark, data_dir)
    train, test, sample = read_tables(spark, data_dir, TRAIN, TEST, SAMPLE).values()
    model = price_models.PriceModel.fit(clean(repartition_if_small(train), edition))
    output_dir = output_dir or new_scratch_path(spark, "price_submission")

    def write_submission() -> DataFrame:
        predictions = checkpoint(model.predict(clean(test, edition)))
        submission = predictions.select(sample.columns)
        submission.write.csv(f"{output_dir}/submission", mode="overwrite", header=True)
        return predictions

    predictions, _ = run_concurrently(
        spark, [write_submission, lambda: model.save(f"{output_dir}/model")]
    )
    return predictions


def submission_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, unknown and duplicate IDs and invalid prices; empty for a valid submission."""
    return baseline.validate_submission(
        *read_tables(spark, data_dir, SAMPLE, TEST).values()
    )


def _load_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    train, edition = load_train_and_edition(spark, data_dir)
    return clean(repartition_if_small(train), edition)
