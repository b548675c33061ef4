"""Extend a manually curated dictionary edition with entries learned from the listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwash.functions.rules import apply_rewrite_rules
from lotwash.functions.text import WHITE_SPACE
from lotwash.operators.cleaning import (
    canonicalize_brand,
    canonicalize_model,
    count_spellings,
)
from lotwash.operators.dictionary import (
    MODEL_ALIASES,
    MODEL_BRANDS,
    Dictionary,
    Edition,
)
from lotwash.operators.learning import learn_dictionary
from lotwash.operators.lookup import lookup
from lotwash.workspace import checkpoint


def extend_edition(listings: DataFrame, edition: Edition) -> Edition:
    """Return the edition with learned model aliases and an inferred brand for each unmapped model.

    Existing entries and rules are unchanged, so values that already resolve are unaffected.
    """
    aliases_df = checkpoint(_learn_model_aliases(listings, edition))
    models = Dictionary(
        listings.sparkSession, edition.models.table.frame.union(aliases_df)
    )
    parent_brands_df = checkpoint(_infer_parent_brands(listings, edition, models))
    entries_df = edition.entries
    for name, new_entries_df in (
        (MODEL_ALIASES, aliases_df),
        (MODEL_BRANDS, parent_brands_df),
    ):
        entries_df = entries_df.unionByName(
            new_entries_df.selectExpr(
                f"'{name}' AS dictionary_name", "0L AS entry_no", "key", "label"
            )
        )
    return Edition.from_entries(entries_df)


def _learn_model_aliases(listings: DataFrame, edition: Edition) -> DataFrame:
    """Map each unknown key to the model name it misspells, preferring the edition's label."""
    learned_df = learn_dictionary(
        listings, "model", owner="brand", with_rules=False
    ).aliases
    curated = edition.models.table
    known_keys = curated.viewed(
        curated.frame.selectExpr("key", "label AS kept_label", "true AS is_known")
    )
    joined_df = lookup(
        learned_df.withColumn("key", apply_rewrite_rules(F.col("key"), edition.rules)),
        known_keys,
        ["key"],
    )
    canonical_labels_df = joined_df.where("evidence = 'name'").selectExpr(
        "label", "coalesce(kept_label, label) AS wording"
    )
    return (
        lookup(
            joined_df.where("is_known IS NULL"),
            canonical_labels_df,
            ["label"],
            how="inner",
        )
        .groupBy("key")
        .agg(F.expr("max((n_rows, wording)).wording AS label"))
    )


def _infer_parent_brands(
    listings: DataFrame, edition: Edition, models: Dictionary
) -> DataFrame:
    """Return each unmapped model's most frequent raw brand, canonicalized if known, else trimmed."""
    pair_counts_df = canonicalize_model(
        count_spellings(listings), models, edition.rules
    )
    unmapped_df = lookup(
        pair_counts_df, edition.parents.named("model", "parent"), ["model"], how="anti"
    )
    trimmed_brand = F.regexp_replace(
        "brand", rf"\A[{WHITE_SPACE}]+|[{WHITE_SPACE}]+\z", ""
    )
    top_brands_df = (
        unmapped_df.where(F.isnotnull("model") & (trimmed_brand != ""))
        .groupBy("model", "brand")
        .agg(F.expr("sum(n_rows) AS n"))
        .groupBy("model")
        .agg(F.expr("min((-n, brand)).brand AS brand"))
    )
    return canonicalize_brand(top_brands_df, edition.brands, into="canonical").select(
        F.col("model").alias("key"),
        F.coalesce("canonical", trimmed_brand).alias("label"),
    )
