"""Audit a dictionary edition for coverage of the listings and for internal consistency.

Listings are first aggregated to distinct spellings, so text processing runs once per spelling.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwash.functions.names import literal
from lotwash.functions.rules import MAX_NESTED_RULES, Rule, apply_rewrite_rules
from lotwash.functions.text import normalize_key, normalize_words
from lotwash.operators.cleaning import (
    canonicalize_brand,
    canonicalize_model,
    clean,
    count_spellings,
    map_column,
)
from lotwash.operators.columns import create_local_frame, union_by_name, union_labelled
from lotwash.operators.dictionary import (
    BRAND_ALIASES,
    MODEL_ALIASES,
    MODEL_BRANDS,
    MODEL_RULES,
    Edition,
)
from lotwash.operators.lookup import lookup
from lotwash.operators.profile import column_counts
from lotwash.operators.rows import explode_matching_conditions
from lotwash.workspace import checkpoint


def audit_cleaning_stages(listings: DataFrame, edition: Edition) -> DataFrame:
    """Count missing and distinct brands and models after each cleaning stage."""
    stages = {
        "raw": "brand, model",
        "brands_mapped": "stated_brand, model",
        "models_mapped": "stated_brand, clean_model",
        "brands_filled": "coalesce(stated_brand, parent_brand), clean_model",
    }
    stack_args = ", ".join(f"'{stage}', {columns}" for stage, columns in stages.items())
    pairs = _resolve_brand_model_pairs(listings, edition).selectExpr(
        f"stack({len(stages)}, {stack_args}) AS (stage, brand, model)", "n_rows"
    )
    spark = listings.sparkSession
    zero_counts = create_local_frame(
        spark, [(stage, 0) for stage in stages], "stage string, n_rows long"
    )
    return (
        union_by_name([pairs, zero_counts])
        .groupBy("stage")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(if(brand IS NULL, n_rows, 0)) AS n_brand_missing"),
            F.expr("sum(if(model IS NULL, n_rows, 0)) AS n_model_missing"),
            F.expr(
                "sum(if(brand IS NULL AND model IS NULL, n_rows, 0)) AS n_both_missing"
            ),
            F.expr(
                "count(DISTINCT brand) + max(int(brand IS NULL AND n_rows > 0)) AS n_brands"
            ),
            F.expr(
                "count(DISTINCT model) + max(int(model IS NULL AND n_rows > 0)) AS n_models"
            ),
        )
    )


def compare_missing_counts(
    missing_patterns: DataFrame, edition: Edition, always: str
) -> DataFrame:
    """Return ``n_missing`` per column for the 'raw' and 'clean' values of ``stage``.

    ``missing_patterns`` is the output of ``count_missing_patterns``. Columns with no missing values
    are omitted, except the one named by ``always``.
    """
    stages_sql = """
        CASE WHEN column_name IN ('raw_brand', 'raw_model') THEN array('raw')
             WHEN column_name IN ('brand', 'model') THEN array('clean')
             ELSE array('raw', 'clean') END"""
    missing_patterns = missing_patterns.selectExpr(
        "*", "brand AS raw_brand", "model AS raw_model"
    )
    return (
        column_counts(clean(missing_patterns, edition), weight="n_rows")
        .where(f"n_missing > 0 OR column_name = {literal(always)}")
        .selectExpr(
            f"explode({stages_sql}) AS stage",
            "regexp_replace(column_name, '^raw_(brand|model)$', '$1') AS column_name",
            "n_missing",
        )
    )


def find_brand_conflicts(listings: DataFrame, edition: Edition) -> DataFrame:
    """Find stated brands that differ from their model's parent brand.

    ``spelling_only`` flags conflicts where the two dictionaries spell the same brand differently.
    """
    conflicts = (
        _resolve_brand_model_pairs(listings, edition)
        .groupBy("stated_brand", "clean_model", "parent_brand")
        .agg(F.expr("sum(if(stated_brand != parent_brand, n_rows, 0)) AS n_rows"))
        .where("n_rows > 0")
    )
    return canonicalize_brand(
        conflicts, edition.brands, "parent_brand", "respelt"
    ).selectExpr(
        "stated_brand",
        "clean_model AS model",
        "parent_brand",
        "n_rows",
        "respelt <=> stated_brand AS spelling_only",
    )


def _resolve_brand_model_pairs(listings: DataFrame, edition: Edition) -> DataFrame:
    pairs = canonicalize_brand(
        count_spellings(listings), edition.brands, into="stated_brand"
    )
    pairs = canonicalize_model(pairs, edition.models, edition.rules, into="clean_model")
    return map_column(pairs, "clean_model", edition.parents, into="parent_brand")


def unmapped_spellings(listings: DataFrame, edition: Edition) -> DataFrame:
    """Return lookup keys that match no alias, with their row count and most frequent spelling."""
    return (
        _union_keys_and_aliases(listings, edition, "count(*) AS n_rows")
        .groupBy("column_name", "key")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("count(spelling) AS n_spellings"),
            F.expr("min_by(spelling, struct(-n_rows, spelling)) AS top_spelling"),
            F.expr("every(key IS NOT NULL AND spelling IS NOT NULL) AS unknown"),
        )
        .where("unknown")
        .selectExpr(
            "column_name", "key AS lookup_key", "n_rows", "n_spellings", "top_spelling"
        )
    )


def alias_usage(datasets: dict[str, DataFrame], edition: Edition) -> DataFrame:
    """Count the listings each alias resolves, in one ``n_<dataset>`` column per dataset."""
    listings = union_labelled(
        {name: df.select("brand", "model") for name, df in datasets.items()}, "dataset"
    )
    count_exprs = [f"count_if(dataset = '{name}') AS n_{name}" for name in datasets]
    return (
        _union_keys_and_aliases(listings, edition, *count_exprs)
        .groupBy("column_name", "key")
        .agg(
            F.expr("any(spelling IS NULL) AS listed"),
            F.expr("max(label) AS alias_label"),
            *(F.expr(f"coalesce(sum(n_{name}), 0) AS n_{name}") for name in datasets),
        )
        .where("listed")
        .selectExpr(
            f"if(column_name = 'brand', '{BRAND_ALIASES}', '{MODEL_ALIASES}') AS dictionary_name",
            "key AS alias_key",
            "alias_label",
            *(f"n_{name}" for name in datasets),
        )
    )


def _union_keys_and_aliases(
    listings: DataFrame, edition: Edition, *count_exprs: str
) -> DataFrame:
    """Union each raw ``spelling``, its lookup ``key`` and its counts with the edition's aliases.

    Alias rows have a null ``spelling`` and null counts.
    """
    unpivot_sql = "stack(2, 'brand', brand, 'model', model) AS (column_name, spelling)"
    spellings = (
        listings.selectExpr("*", unpivot_sql)
        .where("spelling IS NOT NULL")
        .groupBy("column_name", "spelling")
        .agg(*map(F.expr, count_exprs))
    )
    key = F.when(
        F.expr("column_name = 'brand'"), normalize_words("spelling")
    ).otherwise(apply_rewrite_rules(normalize_key("spelling"), edition.rules))
    aliases = {"brand": edition.brands.table.frame, "model": edition.models.table.frame}
    return union_by_name(
        [spellings.withColumn("key", key), union_labelled(aliases, "column_name")]
    )


def validate_edition(edition: Edition) -> DataFrame:
    """Return one row per validation ``finding``, with the offending key or label as ``subject``."""
    is_model_alias = F.expr(f"dictionary_name = '{MODEL_ALIASES}'")
    keys = (
        edition.entries.where(f"dictionary_name != '{MODEL_RULES}'")
        .groupBy("dictionary_name", "key")
        .agg(
            F.expr("count(*) > 1 AS repeated"),
            F.expr("min(struct(label)) = max(struct(label)) AS unanimous"),
            F.expr("max_by(label, entry_no) AS label"),
        )
        .withColumns(
            {
                "normalised": F.when(is_model_alias, normalize_key("key")).otherwise(
                    normalize_words("key")
                ),
                "label": F.when(
                    is_model_alias, apply_rewrite_rules(F.col("label"), edition.rules)
                ).otherwise(F.col("label")),
            }
        )
    )
    keys = canonicalize_brand(keys, edition.brands, "label", "as_brand")
    keys = canonicalize_model(keys, edition.models, edition.rules, "label", "as_model")
    keys = map_column(keys, "label", edition.parents, "parent")
    brands = edition.brands.table.frame.selectExpr(
        "label", "true AS is_brand"
    ).distinct()
    keys = lookup(keys, brands, ["label"])

    is_alias = f"dictionary_name != '{MODEL_BRANDS}'"
    key_checks = {
        "repeated_key": "repeated AND unanimous",
        "conflicting_key": "repeated AND NOT unanimous",
        "unnormalised_key": f"{is_alias} AND NOT normalised <=> key",
    }
    recleaned_label = f"if(dictionary_name = '{BRAND_ALIASES}', as_brand, as_model)"
    label_checks = {
        "lost_on_recleaning": f"{is_alias} AND NOT label <=> {recleaned_label}",
        "no_parent": f"dictionary_name = '{MODEL_ALIASES}' AND parent IS NULL",
        "foreign_label": f"dictionary_name = '{MODEL_BRANDS}' AND is_brand IS NULL",
    }
    subject = F.when(F.col("finding").isin(*key_checks), F.col("key")).otherwise(
        F.col("label")
    )
    return (
        explode_matching_conditions(keys, key_checks | label_checks, "finding")
        .select("dictionary_name", "finding", subject.alias("subject"))
        .where("subject IS NOT NULL")
        .distinct()
    )


def rule_impact(listings: DataFrame, edition: Edition) -> DataFrame:
    """Count the listings whose key, label and final model each rule changes.

    Skipping a rule can only affect spellings that it changed, so each spelling is re-cleaned for
    those rules only, rather than once per rule.
    """
    rules, aliases = edition.rules, edition.models
    spellings = count_spellings(listings, ["model"])
    keys = spellings.select(normalize_key("model").alias("key"), "n_rows")
    keys = map_column(
        _trace_rules(keys, "key", rules), "rewritten_key", aliases, "label"
    )
    keys = _trace_rules(keys, "label", rules)

    ablation_df = keys.selectExpr(
        "*", "explode(array_union(key_rules, label_rules)) AS rule_no"
    )
    skipped_rule = F.col("rule_no")
    ablation_df = ablation_df.withColumn(
        "other", apply_rewrite_rules(F.col("key"), rules, skipped_rule)
    )
    ablation_df = map_column(ablation_df, "other", aliases)
    ablation_df = ablation_df.withColumn(
        "other", apply_rewrite_rules(F.col("other"), rules, skipped_rule)
    )

    all_rules_df = create_local_frame(
        listings.sparkSession, [(rule.rule_no,) for rule in rules], "rule_no long"
    )
    metric_conditions = {
        "n_keys_changed": "array_contains(key_rules, rule_no)",
        "n_labels_changed": "array_contains(label_rules, rule_no)",
        "n_outcomes_changed": "NOT other <=> rewritten_label",
    }
    return (
        union_by_name([ablation_df, all_rules_df])
        .groupBy("rule_no")
        .agg(
            *(
                F.expr(f"sum(if({sql}, n_rows, 0)) AS {name}")
                for name, sql in metric_conditions.items()
            )
        )
    )


def _trace_rules(df: DataFrame, column: str, rules: Sequence[Rule]) -> DataFrame:
    """Add ``rewritten_<column>`` and ``<column>_rules``, the rules that changed the value."""
    input_columns = df.columns
    traced = df.selectExpr(
        "*", f"{column} AS step_0", "CAST(array() AS ARRAY<LONG>) AS active"
    )
    for start in range(0, len(rules), MAX_NESTED_RULES):
        if start:
            traced = checkpoint(traced)
        batch = rules[start : start + MAX_NESTED_RULES]
        for i, rule in enumerate(batch):
            traced = traced.withColumn(
                f"step_{i + 1}", apply_rewrite_rules(F.col(f"step_{i}"), [rule])
            )
        applied_rules_sql = ", ".join(
            f"if(step_{i} != step_{i + 1}, array({rule.rule_no}L), array())"
            for i, rule in enumerate(batch)
        )
        traced = traced.selectExpr(
            *input_columns,
            f"step_{len(batch)} AS step_0",
            f"concat(active, {applied_rules_sql}) AS active",
        )
    return traced.toDF(*input_columns, f"rewritten_{column}", f"{column}_rules")
