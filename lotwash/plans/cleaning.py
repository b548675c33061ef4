"""Jobs that canonicalize free-text brands and models, end to end or one stage at a time."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwash.functions import text
from lotwash.functions.rules import apply_rewrite_rules
from lotwash.functions.text import UNICODE_KEY_CHARACTERS
from lotwash.listings import KEY, NAME_COLUMNS, TARGET
from lotwash.operators import cleaning, rows
from lotwash.operators.columns import apply_to_columns, drop_columns, nan_to_null
from lotwash.operators.dictionary import (
    BRAND_ALIASES,
    MODEL_ALIASES,
    MODEL_BRANDS,
    MODEL_RULES,
    Dictionary,
)
from lotwash.operators.dictionary_audit import audit_cleaning_stages
from lotwash.operators.learning import learn_dictionary
from lotwash.operators.lookup import with_memoized_columns
from lotwash.plans.common import (
    load_clean_train,
    load_clean_train_counts,
    raw_train,
    load_train_and_edition,
)
from lotwash.sources.json_objects import write_json_object
from lotwash.sources.tables import write_table
from lotwash.workspace import run_concurrently, new_scratch_path


def clean_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the clean feature table: canonical names, brands filled from the model, and no price.

    Writes the result to ``clean_features``, overwriting any existing table.
    """
    features = drop_columns(load_clean_train(spark, data_dir), [TARGET])
    output_dir = output_dir or new_scratch_path(spark, "clean_listings")
    return write_table(features, f"{output_dir}/clean_features")


def brand_counts_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings per canonical brand."""
    counts = load_clean_train_counts(spark, data_dir).where("brand IS NOT NULL")
    return counts.groupBy("brand").agg(F.expr("sum(n_rows) AS n_rows"))


def normalize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw brand with its lookup key of lowercase words."""
    brand_key = text.normalize_words("brand").alias("brand_key")
    return raw_train(spark, data_dir).select(
        KEY, F.expr("brand AS raw_brand"), brand_key
    )


def normalize_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw model with its normalized key."""
    model_key = text.normalize_key("model").alias("model_key")
    return raw_train(spark, data_dir).select(
        KEY, F.expr("model AS raw_model"), model_key
    )


def regex_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model key before and after the rewrite rules. An invalid rule fails the job."""
    train, edition = load_train_and_edition(spark, data_dir, MODEL_RULES)
    model_key = text.normalize_key("model")
    key_columns = {
        "model_key": model_key,
        "rewritten_key": apply_rewrite_rules(model_key, edition.rules),
    }
    return with_memoized_columns(train, "model", key_columns).select(KEY, *key_columns)


def canonicalize_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw brand with its canonical brand, or null if the spelling is unknown."""
    train, edition = load_train_and_edition(spark, data_dir, BRAND_ALIASES)
    raw_df = train.selectExpr(KEY, "brand AS raw_brand")
    return cleaning.canonicalize_brand(
        raw_df, edition.brands, "raw_brand", into="brand"
    )


def canonicalize_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw model with its canonical model, or null if the spelling is unknown."""
    train, edition = load_train_and_edition(spark, data_dir, MODEL_ALIASES, MODEL_RULES)
    raw_df = train.selectExpr(KEY, "model AS raw_model")
    return cleaning.canonicalize_model(
        raw_df, edition.models, edition.rules, "raw_model", "model"
    )


def dictionary_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the parent brand of each listing's canonical model, ignoring the stated brand."""
    train, edition = load_train_and_edition(
        spark, data_dir, MODEL_ALIASES, MODEL_RULES, MODEL_BRANDS
    )
    raw_df = train.select(KEY, "model")
    models_df = cleaning.canonicalize_model(raw_df, edition.models, edition.rules)
    return cleaning.map_column(models_df, "model", edition.parents, into="parent_brand")


def fill_from_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand before and after filling nulls from the model, along with its source."""
    train, edition = load_train_and_edition(spark, data_dir)
    names_df = cleaning.canonicalize_brand(
        train.select(KEY, *NAME_COLUMNS), edition.brands
    )
    names_df = cleaning.canonicalize_model(names_df, edition.models, edition.rules)
    names_df = names_df.selectExpr(KEY, "model", "brand AS brand_before", "brand")
    source_sql = (
        "if(filled, 'model', if(brand IS NULL, 'none', 'stated')) AS brand_source"
    )
    filled_df = cleaning.fill_from_lookup(
        names_df, "brand", "model", edition.parents, "filled"
    )
    return filled_df.selectExpr(*names_df.columns, source_sql)


def apply_to_column(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("transmission", "fuel_type", "seller_note"),
    transformation: Callable[[Column], Column] = text.normalize_words,
) -> DataFrame:
    """Apply ``transformation`` to the given text columns, preserving missing values."""
    selected_df = raw_train(spark, data_dir).select(KEY, *columns)
    return apply_to_columns(selected_df, columns, transformation)


def canonicalize_categories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: Sequence[str] = ("transmission", "fuel_type"),
) -> DataFrame:
    """Canonicalize categorical columns that lack a curated dictionary by learning one for each.

    Values may use any Unicode script. Unmatched values are kept in normalized form unless they have
    no letter or digit. Writes each dictionary to ``<column>.json`` for review and manual
    maintenance, and the unmatched values to ``<column>_unresolved``.
    """
    listings = raw_train(spark, data_dir).select(KEY, *columns)
    output_dir = output_dir or new_scratch_path(spark, "canonicalize_categories")

    def learn_and_save(column: str) -> Dictionary:
        learned = learn_dictionary(
            listings, column, key_characters=UNICODE_KEY_CHARACTERS, with_rules=False
        )
        write_table(learned.unresolved, f"{output_dir}/{column}_unresolved")
        path = f"{output_dir}/{column}.json"
        saved_aliases = write_json_object(
            learned.aliases, "key", "label", path, ["label"]
        )
        return Dictionary(spark, saved_aliases)

    dictionaries = run_concurrently(
        spark, [partial(learn_and_save, column) for column in columns]
    )
    for column, aliases in zip(columns, dictionaries):
        listings = cleaning.canonicalize_category(listings, aliases, column)
    return listings


def replace_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full training table with only the brand column canonicalized, in place."""
    train, edition = load_train_and_edition(spark, data_dir, BRAND_ALIASES)
    return cleaning.canonicalize_brand(nan_to_null(train), edition.brands)


def filter_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings with a null brand or model after alias mapping, before any fill."""
    train, edition = load_train_and_edition(
        spark, data_dir, BRAND_ALIASES, MODEL_ALIASES, MODEL_RULES
    )
    raw_df = nan_to_null(train).selectExpr(
        KEY, "brand AS raw_brand", "model AS raw_model", "reg_year", "mileage"
    )
    mapped_df = cleaning.canonicalize_brand(
        raw_df, edition.brands, "raw_brand", "brand"
    )
    mapped_df = cleaning.canonicalize_model(
        mapped_df, edition.models, edition.rules, "raw_model", "model"
    )
    null_checks = {"no_brand": "brand IS NULL", "no_model": "model IS NULL"}
    return rows.explode_matching_conditions(mapped_df, null_checks, "finding").drop(
        *NAME_COLUMNS
    )


def unresolved_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical models, including null, whose listings have no brand after the fill."""
    return cleaning.unresolved_models(load_clean_train_counts(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing and distinct counts of brand and model at each cleaning stage."""
    return audit_cleaning_stages(*load_train_and_edition(spark, data_dir))
