"""Jobs that prepare cleaned listings for modelling: filtering, imputation and target splitting."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwash.functions.numbers import finite, is_finite
from lotwash.functions.text import UNICODE_KEY_CHARACTERS, normalize_key
from lotwash.listings import (
    COLLECTION_YEAR,
    IS_FUTURE_YEAR,
    KEY,
    NAME_COLUMNS,
    TARGET,
    VALID_RANGES,
    INTEGER_FEATURES,
)
from lotwash.operators.cleaning import (
    canonicalize_brand,
    canonicalize_model,
    clean,
    count_spellings,
)
from lotwash.operators.columns import nan_to_null, split_target, union_labelled
from lotwash.operators.dictionary import (
    BRAND_ALIASES,
    MODEL_ALIASES,
    MODEL_RULES,
    Edition,
)
from lotwash.operators.guessing import ModeImputer
from lotwash.operators.imputation import MedianImputer, group_medians, impute
from lotwash.operators.rows import drop_missing
from lotwash.plans.common import (
    load_clean_train,
    raw_train,
    load_train_and_edition,
    write_tables,
)
from lotwash.sources.tables import TEST, read_table, write_table
from lotwash.workspace import Measured, new_scratch_path


def prepare_train_and_test(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean train and test listings identically and impute invalid years with training medians.

    Training rows with neither brand nor model are dropped. Test rows are all kept and do not affect
    the medians. Writes ``train``, ``test`` and ``year_medians``; the medians can be passed to
    ``impute`` for new listings.
    """
    raw, edition = load_train_and_edition(spark, data_dir)
    is_valid = f"reg_year <= {COLLECTION_YEAR} AND {is_finite('reg_year')}"
    medians = _year_medians(
        drop_missing(_year_counts(raw.where(is_valid), edition), NAME_COLUMNS)
    )
    train = drop_missing(clean(raw, edition), NAME_COLUMNS)
    test = clean(read_table(spark, data_dir, TEST), edition)
    prepared = {
        name: impute(listings, "reg_year", medians, keep=is_valid, flag="year_imputed")
        for name, listings in {"train": train, "test": test}.items()
    }
    output_dir = output_dir or new_scratch_path(spark, "prepare_train_and_test")
    saved_tables = write_tables(
        spark, output_dir, {**prepared, "year_medians": medians.frame}
    )
    return union_labelled({name: saved_tables[name] for name in prepared}, "dataset")


def drop_unidentified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop listings that have neither a brand nor a model after cleaning."""
    return drop_missing(load_clean_train(spark, data_dir), NAME_COLUMNS).select(
        KEY, *NAME_COLUMNS, "reg_year", TARGET
    )


def impute_year_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop listings with a future year and impute missing years with the brand/model median."""
    train, edition = load_train_and_edition(spark, data_dir)
    medians = _year_medians(
        _year_counts(train.where(f"reg_year <= {COLLECTION_YEAR}"), edition)
    )
    filtered = train.where(f"{IS_FUTURE_YEAR} IS NOT TRUE")
    years = clean(filtered.select(KEY, *NAME_COLUMNS, "reg_year"), edition)
    return impute(
        years, "reg_year", medians, keep="reg_year IS NOT NULL", flag="year_imputed"
    )


def repair_future_years(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each future year and its replacement, the median valid year for its brand and model.

    Writes all cleaned listings to ``repaired_listings``; ``old_year`` is set only on repaired rows.
    """
    train, edition = load_train_and_edition(spark, data_dir)
    medians = _year_medians(
        _year_counts(train.where(f"reg_year <= {COLLECTION_YEAR}"), edition)
    )
    listings = clean(train, edition)
    flagged = listings.selectExpr(
        "*", f"if({IS_FUTURE_YEAR}, reg_year, NULL) AS old_year"
    )
    output_dir = output_dir or new_scratch_path(spark, "repair_future_years")
    repaired = write_table(
        impute(flagged, "reg_year", medians, keep="old_year IS NULL"),
        f"{output_dir}/repaired_listings",
    )
    return repaired.where("old_year IS NOT NULL").selectExpr(
        KEY, *NAME_COLUMNS, "old_year", "reg_year AS new_year"
    )


def repair_numbers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean train and test listings and impute invalid or missing numeric values.

    Uses the training median for the model, falling back to the brand median and then the global
    median. ``repaired_columns`` lists the imputed columns. Writes ``train`` and ``test``.
    """
    raw, edition = load_train_and_edition(spark, data_dir)
    train = clean(raw, edition)
    test = clean(read_table(spark, data_dir, TEST), edition)
    imputer = MedianImputer(train, VALID_RANGES, NAME_COLUMNS, INTEGER_FEATURES)
    table_builders = {
        name: partial(imputer.apply, listings, "repaired_columns")
        for name, listings in {"train": train, "test": test}.items()
    }
    output_dir = output_dir or new_scratch_path(spark, "repair_numbers")
    return union_labelled(write_tables(spark, output_dir, table_builders), "dataset")


def infer_missing_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each listing's car model from its other features and use it to fill missing models.

    A model value that is present but not in the dictionary is never replaced by a prediction.
    Writes the ``accuracy`` on test listings with a known model.
    """
    raw, edition = load_train_and_edition(
        spark, data_dir, BRAND_ALIASES, MODEL_ALIASES, MODEL_RULES
    )

    def add_canonical_names(listings: DataFrame) -> DataFrame:
        with_brand = canonicalize_brand(listings, edition.brands, into="stated_brand")
        return canonicalize_model(
            with_brand, edition.models, edition.rules, into="known_model"
        )

    train, test = add_canonical_names(raw), add_canonical_names(
        read_table(spark, data_dir, TEST)
    )
    imputer = ModeImputer(train, "known_model", _model_predictors())
    train, test = (
        imputer.guess(listings, "predicted_model") for listings in (train, test)
    )
    accuracy = test.selectExpr(
        "count(known_model) AS n_rows",
        "avg(int(predicted_model = known_model)) AS accuracy",
    )
    output_dir = output_dir or new_scratch_path(spark, "infer_missing_models")
    write_table(accuracy, f"{output_dir}/accuracy")
    is_inferred = normalize_key("model").isNull() & F.isnotnull("predicted_model")
    return union_labelled({"train": train, "test": test}, "dataset").select(
        "dataset",
        KEY,
        "stated_brand",
        "known_model",
        "predicted_model",
        F.coalesce(F.when(is_inferred, F.col("predicted_model")), "known_model").alias(
            "model"
        ),
        is_inferred.alias("model_inferred"),
    )


def _model_predictors() -> list[Column]:
    """Return the features used to predict the car model, most informative first."""
    return [
        F.col("stated_brand"),
        F.expr(f"rint({finite('engine_size')} * 10)"),
        normalize_key("transmission", UNICODE_KEY_CHARACTERS),
        normalize_key("fuel_type", UNICODE_KEY_CHARACTERS),
    ]


def _year_counts(raw: DataFrame, edition: Edition) -> DataFrame:
    """Count rows by brand, model and year before cleaning, to avoid cleaning every row twice."""
    return clean(count_spellings(raw, [*NAME_COLUMNS, "reg_year"]), edition)


def _year_medians(counts: DataFrame) -> Measured:
    return group_medians(counts, "reg_year", NAME_COLUMNS, weight="n_rows")


def split_features_target(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = TARGET,
) -> DataFrame:
    """Return the target for each training listing and write all other columns to ``features``."""
    features, targets = split_target(raw_train(spark, data_dir), [KEY], target)
    output_dir = output_dir or new_scratch_path(spark, "split_features_target")
    write_table(features, f"{output_dir}/features")
    return targets


def drop_columns(spark: SparkSession, data_dir: str, target: str = TARGET) -> DataFrame:
    """Return the training table's key and raw feature columns without writing any output."""
    features, _ = split_target(raw_train(spark, data_dir), [KEY], target)
    return nan_to_null(features)


def select_column(
    spark: SparkSession, data_dir: str, target: str = TARGET
) -> DataFrame:
    """Return the training table's key and target columns without writing any output."""
    _, targets = split_target(raw_train(spark, data_dir), [KEY], target)
    return targets
