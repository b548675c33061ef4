"""Suggestions for new dictionary entries, derived from the listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwash.functions.text import normalize_key, normalize_words, normalize_whitespace
from lotwash.operators.cleaning import (
    canonicalize_brand,
    canonicalize_model,
    count_spellings,
    model_key,
)
from lotwash.operators.components import connected_components
from lotwash.operators.dictionary import Edition
from lotwash.operators.lookup import lookup
from lotwash.operators.similarity import one_edit_edges, edit_distance_join
from lotwash.workspace import checkpoint, measure


def majority_brands(listings: DataFrame, edition: Edition) -> DataFrame:
    """Return the most frequent stated brand per canonical model, breaking ties alphabetically."""
    pair_counts = canonicalize_brand(count_spellings(listings), edition.brands)
    pair_counts = canonicalize_model(pair_counts, edition.models, edition.rules)
    return (
        pair_counts.groupBy("model", "brand")
        .agg(F.expr("sum(if(model IS NULL OR brand IS NULL, 0, n_rows)) AS n_rows"))
        .where("n_rows > 0")
        .groupBy("model")
        .agg(
            F.expr("min_by(brand, struct(-n_rows, brand)) AS brand"),
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("max(n_rows) AS n_agreeing"),
            F.expr("count(*) AS n_brands"),
        )
    )


def infer_brand_aliases(
    listings: DataFrame,
    min_model_rows: int = 10,
    min_votes: int = 3,
    min_share: float = 0.8,
) -> DataFrame:
    """Infer brand aliases from brand-model co-occurrence, without a dictionary.

    A model key's dominant brand is its most frequent brand spelling, provided that it appears in at
    least ``min_model_rows`` of its listings. Each listing then votes to map its own brand spelling
    to that brand. This finds truncated names and synonyms, while placeholders such as "unknown"
    fail to reach a majority.
    """
    pair_counts = checkpoint(
        count_spellings(listings)
        .groupBy(
            normalize_key("model").alias("model"),
            normalize_whitespace("brand").alias("spelling"),
        )
        .agg(F.expr("sum(n_rows) AS n_rows"))
    ).where("model IS NOT NULL AND spelling IS NOT NULL")
    dominant_brands = (
        pair_counts.where(f"n_rows >= {min_model_rows}")
        .groupBy("model")
        .agg(F.expr("min_by(spelling, struct(-n_rows, spelling)) AS brand"))
    )
    return (
        lookup(pair_counts, dominant_brands, ["model"], how="inner")
        .groupBy(normalize_words("spelling").alias("alias_key"), "brand")
        .agg(F.expr("sum(n_rows) AS n_votes"))
        .groupBy("alias_key")
        .agg(
            F.expr("min_by(brand, struct(-n_votes, brand)) AS brand"),
            F.expr("sum(n_votes) AS n_votes"),
            F.expr("max(n_votes) AS n_agreeing"),
        )
        .where(f"n_agreeing >= greatest({min_votes}, {min_share} * n_votes)")
    )


def nearest_aliases(
    listings: DataFrame, edition: Edition, min_length: int = 4, max_distance: int = 2
) -> DataFrame:
    """Return the labels of each unmatched model key's nearest aliases within ``max_distance``."""
    key = model_key("model", edition.models, edition.rules).alias("lookup_key")
    spelling_counts = count_spellings(listings, ["model"])
    key_counts = measure(
        spelling_counts.groupBy(key).agg(F.expr("sum(n_rows) AS n_rows"))
    ).spread()
    key_counts = key_counts.where(f"length(lookup_key) >= {min_length}")
    aliases = edition.models.named("lookup_key", "suggested_model")
    unmatched_keys = lookup(key_counts, aliases, ["lookup_key"], how="anti")
    known_aliases = aliases.frame.toDF("alias_key", "suggested_model").where(
        "suggested_model IS NOT NULL"
    )
    return (
        edit_distance_join(
            unmatched_keys, "lookup_key", known_aliases, "alias_key", max_distance
        )
        .groupBy("lookup_key", "n_rows", "suggested_model")
        .agg(F.expr("min(edit_distance) AS edit_distance"))
        .selectExpr("*", "min(edit_distance) OVER (PARTITION BY lookup_key) AS nearest")
        .where("edit_distance = nearest")
        .selectExpr(
            "lookup_key",
            "suggested_model",
            "edit_distance",
            "count(*) OVER (PARTITION BY lookup_key) AS n_suggestions",
            "n_rows",
        )
    )


def suggest_completions(listings: DataFrame, edition: Edition) -> DataFrame:
    """Complete each unmatched model key to its brand's most frequent model with that key prefix.

    Known keys are exploded into their prefixes, which turns the prefix match into an equi-join. The
    expansion is bounded by the size of the dictionary, not by the number of listings.
    """
    pair_counts = canonicalize_brand(count_spellings(listings), edition.brands)
    pair_counts = pair_counts.groupBy(
        "brand", model_key("model", edition.models, edition.rules).alias("key")
    ).agg(F.expr("sum(n_rows) AS n_rows"))
    pair_counts = checkpoint(
        lookup(pair_counts, edition.models.rewritten(edition.rules).table, ["key"])
    )
    pair_counts = pair_counts.where("brand IS NOT NULL AND key != ''")
    candidates = (
        pair_counts.where("label IS NOT NULL")
        .selectExpr("*", "explode(sequence(1, length(key))) AS prefix_length")
        .groupBy("brand", F.expr("left(key, prefix_length) AS key"), "label")
        .agg(F.expr("sum(n_rows) AS n_support"))
        .groupBy("brand", "key")
        .agg(
            F.expr("min_by(label, struct(-n_support, label)) AS completed_model"),
            F.expr("max(n_support) AS n_support"),
            F.expr("count(*) AS n_candidates"),
        )
    )
    return (
        pair_counts.where("label IS NULL")
        .join(candidates, ["brand", "key"])
        .selectExpr(
            "brand",
            "key AS lookup_key",
            "completed_model",
            "n_support",
            "n_candidates",
            "n_rows",
        )
    )


def spelling_clusters(df: DataFrame, column: str, min_length: int = 5) -> DataFrame:
    """Cluster the keys of ``column`` into connected components of keys one edit apart.

    Keys shorter than ``min_length`` remain singletons. Each cluster is named after its most
    frequent key, with ties broken alphabetically.
    """
    key_counts = measure(
        count_spellings(df, [column])
        .toDF("spelling", "n_rows")
        .groupBy(normalize_key("spelling").alias("key"))
        .agg(F.expr("sum(n_rows) AS n_rows"))
        .selectExpr("monotonically_increasing_id() AS node", "key", "n_rows")
    )
    edges = one_edit_edges(key_counts.spread().where(f"length(key) >= {min_length}"))
    non_null_keys = key_counts.frame.where("key IS NOT NULL")
    nodes = checkpoint(non_null_keys.join(connected_components(edges), "node", "left"))
    connected_nodes = nodes.where("component IS NOT NULL")
    clusters = connected_nodes.groupBy("component").agg(
        F.expr("min_by(key, struct(-n_rows, key)) AS cluster_key"),
        F.expr("count(*) AS cluster_size"),
    )
    singletons = nodes.where("component IS NULL").selectExpr(
        "key", "n_rows", "key", "1L"
    )
    return (
        lookup(connected_nodes, clusters, ["component"])
        .select("key", "n_rows", "cluster_key", "cluster_size")
        .union(singletons)
    )
