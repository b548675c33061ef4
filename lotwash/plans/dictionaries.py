"""Dictionary maintenance jobs: find unused, missing or invalid entries and suggest new ones."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotwash.listings import KEY, NAME_COLUMNS
from lotwash.operators import dictionary_audit, suggestions
from lotwash.operators.cleaning import canonicalize_model, clean, count_spellings
from lotwash.operators.columns import create_local_frame, union_labelled
from lotwash.operators.dictionary import BRAND_ALIASES, MODEL_ALIASES, MODEL_RULES
from lotwash.operators.learning import learn_dictionary
from lotwash.operators.recovery import extend_edition
from lotwash.plans.common import raw_train, load_train_and_edition, write_counts
from lotwash.sources.json_objects import write_json_object, write_ruleset
from lotwash.sources.tables import TEST, TRAIN, read_edition, read_tables, write_table
from lotwash.workspace import run_concurrently, new_scratch_path

_ALIAS_PARTS = (BRAND_ALIASES, MODEL_ALIASES, MODEL_RULES)


def export_model_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The count of every raw model spelling. Writes ``model_counts.json``, most frequent first."""
    output_dir = output_dir or new_scratch_path(spark, "export_model_counts")
    return write_counts(raw_train(spark, data_dir), "model", output_dir)


def counts_json_sink(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    column: str = "brand",
) -> DataFrame:
    """Write the value counts of a string column (by default brand) to ``<column>_counts.json``."""
    output_dir = output_dir or new_scratch_path(spark, "counts_json_sink")
    return write_counts(raw_train(spark, data_dir), column, output_dir)


def dictionary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of distinct counts: model alias keys, alias labels and cleaned models."""
    train, edition = load_train_and_edition(spark, data_dir, MODEL_ALIASES, MODEL_RULES)
    aliases = edition.models.table.frame
    spellings = count_spellings(train, ["model"])
    dfs_by_measure = {
        "n_alias_keys": aliases.selectExpr("key AS model"),
        "n_alias_labels": aliases.selectExpr("label AS model").where(
            "model IS NOT NULL"
        ),
        "n_clean_models": canonicalize_model(spellings, edition.models, edition.rules),
    }
    distinct_df = (
        union_labelled(dfs_by_measure, "measure").select("measure", "model").distinct()
    )
    return distinct_df.selectExpr(
        *(f"count_if(measure = '{name}') AS {name}" for name in dfs_by_measure)
    )


def dictionary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate, conflicting or unreachable keys and inconsistent labels; run before cleaning."""
    return dictionary_audit.validate_edition(read_edition(spark, data_dir))


def alias_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the train and test listings each alias resolves; unused aliases have zero counts."""
    train, test = read_tables(spark, data_dir, TRAIN, TEST).values()
    edition = read_edition(spark, data_dir, *_ALIAS_PARTS)
    return dictionary_audit.alias_usage({"train": train, "test": test}, edition)


def unmapped_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmapped brand and model keys that cleaning sets to null, with row counts."""
    train, edition = load_train_and_edition(spark, data_dir, *_ALIAS_PARTS)
    return dictionary_audit.unmapped_spellings(train, edition)


def rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings each rewrite rule affects, to identify unused and shadowed rules."""
    train, edition = load_train_and_edition(spark, data_dir, MODEL_ALIASES, MODEL_RULES)
    return dictionary_audit.rule_impact(train, edition)


def brand_model_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stated brands that differ from the model's brand, flagging spelling-only mismatches."""
    train, edition = load_train_and_edition(spark, data_dir)
    return dictionary_audit.find_brand_conflicts(train, edition)


def derive_model_brands(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Each model's brand by majority of its listings. Writes them as ``parents.json``."""
    train, edition = load_train_and_edition(spark, data_dir, *_ALIAS_PARTS)
    brands = suggestions.majority_brands(train, edition)
    output_dir = output_dir or new_scratch_path(spark, "derive_model_brands")
    return write_json_object(brands, "model", "brand", f"{output_dir}/parents.json")


def suggest_model_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest labels for each unmapped model key from the nearest aliases within edit distance 2."""
    train, edition = load_train_and_edition(spark, data_dir, MODEL_ALIASES, MODEL_RULES)
    return suggestions.nearest_aliases(train, edition)


def complete_truncated_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete truncated model names by prefix match against known models of the same brand."""
    train, edition = load_train_and_edition(spark, data_dir, *_ALIAS_PARTS)
    return suggestions.suggest_completions(train, edition)


def spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster model keys transitively linked by edit distance 1, to bootstrap a new dictionary."""
    clusters = suggestions.spelling_clusters(raw_train(spark, data_dir), "model")
    return clusters.withColumnRenamed("key", "model_key")


def learn_alias_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Learn a full model dictionary from the raw spellings, with the evidence for each entry.

    Writes ``models.json``, a drop-in replacement for the manually maintained file. The result's
    'unresolved' section lists the keys left unmapped, each with its most frequent spelling.
    """
    learned = learn_dictionary(raw_train(spark, data_dir), "model", owner="brand")
    output_dir = output_dir or new_scratch_path(spark, "learn_alias_dictionary")
    aliases = write_ruleset(learned.aliases, learned.rules, f"{output_dir}/models.json")
    rules_df = create_local_frame(
        spark,
        [
            ("regex_rules", rule.rule_no, rule.regex, rule.replacement, *support)
            for rule, support in zip(learned.rules, learned.rule_support)
        ],
        "section string, rule_no int, match_text string, result_text string,"
        " evidence string, n_rows bigint",
    )
    entries_df = aliases.selectExpr(
        "'aliases'", "0", "key", "label", "evidence", "n_rows"
    )
    unresolved_df = learned.unresolved.selectExpr(
        "'unresolved'",
        "0",
        "key",
        "spelling",
        "nvl2(key, 'unexplained', 'no_key')",
        "n_rows",
    )
    return rules_df.union(entries_df).union(unresolved_df)


def recover_erased_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extend the dictionaries from the listings, and return brand and model before and after.

    Writes the extended ``models.json`` and ``parents.json``, the ``listings`` cleaned with them,
    and the counts of ``missing`` brands and models before and after.
    """
    train, edition = load_train_and_edition(spark, data_dir)
    extended_edition = extend_edition(train, edition)
    output_dir = output_dir or new_scratch_path(spark, "recover_erased_models")
    with_old_names = train.selectExpr("*", "brand AS old_brand", "model AS old_model")
    cleaned_df = clean(
        clean(with_old_names, edition, "old_brand", "old_model"), extended_edition
    )
    aliases = extended_edition.models.table.frame
    parents = extended_edition.parents.table.frame
    listings, _, _ = run_concurrently(
        spark,
        [
            partial(write_table, cleaned_df, f"{output_dir}/listings"),
            partial(
                write_ruleset,
                aliases,
                extended_edition.rules,
                f"{output_dir}/models.json",
            ),
            partial(
                write_json_object, parents, "key", "label", f"{output_dir}/parents.json"
            ),
        ],
    )
    null_count_exprs = (
        f"count_if({prefix}{name} IS NULL) AS n_{name}_missing_{stage}"
        for name in NAME_COLUMNS
        for prefix, stage in (("old_", "before"), ("", "after"))
    )
    write_table(listings.selectExpr(*null_count_exprs), f"{output_dir}/missing")
    return listings.select(KEY, "old_brand", "old_model", *NAME_COLUMNS)


def learn_brand_aliases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Learn a brand dictionary from the models that co-occur with each brand spelling.

    Writes ``brands.json``, a drop-in replacement for the manually maintained file.
    """
    aliases = suggestions.infer_brand_aliases(raw_train(spark, data_dir))
    output_dir = output_dir or new_scratch_path(spark, "learn_brand_aliases")
    return write_json_object(
        aliases, "alias_key", "brand", f"{output_dir}/brands.json", ["brand"]
    )
