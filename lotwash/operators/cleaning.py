"""Dictionary-driven cleaning of categorical columns.

Each raw value is normalised to a key and looked up. Unknown keys map to null, never the raw text.
Cleaning must therefore start from raw values: a canonical label may not normalise to any key.

Regular expressions dominate the cost, and most values differ from a dictionary key only in case and
spaces. A set-membership fast path skips the expressions for these rows, with the same result.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwash.functions.names import quote_identifiers, quoted
from lotwash.functions.rules import Rule, apply_rewrite_rules
from lotwash.functions.text import (
    UNICODE_KEY_CHARACTERS,
    KEY_CHARACTERS,
    normalize_key,
    normalize_words,
    normalize_whitespace,
)
from lotwash.operators.columns import present, require_columns
from lotwash.operators.dictionary import Dictionary, Edition
from lotwash.operators.lookup import lookup

_PLAIN_WORDS = re.compile("[a-z]+( [a-z]+)*")
_PLAIN_KEY = re.compile(f"[{KEY_CHARACTERS}]+")


def brand_key(column: str, aliases: Dictionary) -> Column:
    """Normalise ``column`` to a lookup key for the brand ``aliases``."""
    fast_path_keys = [key for key in aliases.held_keys if _PLAIN_WORDS.fullmatch(key)]
    return _normalize_with_fast_path(
        f"lower({quoted(column)})", fast_path_keys, normalize_words
    )


def model_key(column: str, aliases: Dictionary, rules: Sequence[Rule]) -> Column:
    """Normalise ``column`` and apply ``rules`` to get a lookup key for the model ``aliases``."""
    fast_path_keys = list(
        filter(_PLAIN_KEY.fullmatch, aliases.held_keys_untouched_by(rules))
    )
    candidate_sql = f"replace(lower({quoted(column)}), ' ')"
    return _normalize_with_fast_path(
        candidate_sql,
        fast_path_keys,
        lambda text: apply_rewrite_rules(normalize_key(text), rules),
    )


def _normalize_with_fast_path(
    candidate_sql: str, fast_path_keys: list[str], normalize: Callable[[Column], Column]
) -> Column:
    """Apply ``normalize`` to ``candidate_sql``, skipping the already normalised ``fast_path_keys``."""
    candidate = F.expr(candidate_sql)
    if not fast_path_keys:
        return normalize(candidate)
    in_list = ", ".join(f"'{key}'" for key in fast_path_keys)
    return F.when(F.expr(f"{candidate_sql} IN ({in_list})"), candidate).otherwise(
        normalize(candidate)
    )


def map_column(
    df: DataFrame, column: str, dictionary: Dictionary, into: str | None = None
) -> DataFrame:
    """Map ``column`` to labels by exact match, in place or ``into`` another column."""
    require_columns(df, [column])
    return _apply_lookup(
        df, F.expr(quoted(column)), dictionary, {into or column: "_label"}
    )


def canonicalize_brand(
    df: DataFrame, aliases: Dictionary, column: str = "brand", into: str | None = None
) -> DataFrame:
    """Map word-like values to canonical labels, in place or ``into`` another column."""
    require_columns(df, [column])
    return _apply_lookup(
        df, brand_key(column, aliases), aliases, {into or column: "_label"}
    )


def canonicalize_model(
    df: DataFrame,
    aliases: Dictionary,
    rules: Sequence[Rule],
    column: str = "model",
    into: str | None = None,
) -> DataFrame:
    """Map code-like values to canonical labels, applying ``rules`` to the key and then the label."""
    require_columns(df, [column])
    key = model_key(column, aliases, rules)
    return _apply_lookup(df, key, aliases.rewritten(rules), {into or column: "_label"})


def canonicalize_category(df: DataFrame, aliases: Dictionary, column: str) -> DataFrame:
    """Map values in any script to labels. Unmatched values are kept unless their key is null."""
    require_columns(df, [column])
    key = normalize_key(quoted(column), UNICODE_KEY_CHARACTERS)
    normalized_df = df.withColumn(column, normalize_whitespace(quoted(column)))
    label_or_value_sql = f"coalesce(_label, nvl2(_key, {quoted(column)}, NULL))"
    return _apply_lookup(normalized_df, key, aliases, {column: label_or_value_sql})


def fill_from_lookup(
    df: DataFrame,
    column: str,
    key_column: str,
    dictionary: Dictionary,
    filled_flag: str | None = None,
) -> DataFrame:
    """Fill nulls in ``column`` by looking up ``key_column``. Existing values are never overwritten.

    ``filled_flag`` names a new boolean column that marks the filled rows.
    """
    require_columns(df, [column, key_column])
    projections = {column: f"coalesce({quoted(column)}, _label)"}
    if filled_flag:
        projections[filled_flag] = f"{quoted(column)} IS NULL AND _label IS NOT NULL"
    return _apply_lookup(df, F.expr(quoted(key_column)), dictionary, projections)


def clean(
    df: DataFrame,
    edition: Edition,
    brand: str = "brand",
    model: str = "model",
    filled_flag: str | None = None,
) -> DataFrame:
    """Canonicalise brands and models, fill missing brands from the model, and convert NaN to null.

    The order matters: an unknown brand first becomes null and is then filled from the clean model.
    Preserves all rows and the column order. Works on batch and streaming DataFrames.
    """
    require_columns(df, [brand, model])
    keyed_df = df.select(
        "*",
        brand_key(brand, edition.brands).alias("_brand_key"),
        model_key(model, edition.models, edition.rules).alias("_model_key"),
    )
    brand_lookup = edition.brands.named("_brand_key", "_stated")
    model_lookup = edition.resolved_models.renamed("_model_key", "_model", "_parent")
    projections = {field.name: present(field) for field in df.schema}
    projections |= {brand: "coalesce(_stated, _parent)", model: "_model"}
    if filled_flag:
        projections[filled_flag] = "_stated IS NULL AND _parent IS NOT NULL"
    joined_df = lookup(
        lookup(keyed_df, brand_lookup, ["_brand_key"]), model_lookup, ["_model_key"]
    )
    return _project(joined_df, projections)


def unresolved_models(counts_df: DataFrame) -> DataFrame:
    """Sum ``n_rows`` per model, including null, over cleaned counts that still have no brand."""
    return (
        counts_df.where("brand IS NULL")
        .groupBy("model")
        .agg(F.expr("sum(n_rows) AS n_rows"))
    )


def count_spellings(
    df: DataFrame, columns: Sequence[str] = ("brand", "model")
) -> DataFrame:
    """Return ``n_rows`` for each distinct combination of raw spellings.

    Count-only reports clean this aggregate, so each spelling is normalised once instead of per row.
    """
    return df.groupBy(*quote_identifiers(columns)).agg(F.expr("count(*) AS n_rows"))


def count_missing_patterns(
    df: DataFrame, raw_columns: Sequence[str] = ("brand", "model")
) -> DataFrame:
    """Run ``count_spellings`` on all columns, reducing all but ``raw_columns`` to true or null."""
    projections = {
        field.name: (
            quoted(field.name)
            if field.name in raw_columns
            else f"nvl2({value_sql}, true, NULL)"
        )
        for field, value_sql in zip(df.schema, map(present, df.schema))
    }
    return count_spellings(_project(df, projections), df.columns)


def _apply_lookup(
    df: DataFrame, key: Column, dictionary: Dictionary, projections: dict[str, str]
) -> DataFrame:
    """Join ``dictionary`` on ``key``, then add or replace columns with SQL that can use ``_label``."""
    joined_df = lookup(
        df.withColumn("_key", key), dictionary.named("_key", "_label"), ["_key"]
    )
    return _project(
        joined_df, {name: quoted(name) for name in df.columns} | projections
    )


def _project(df: DataFrame, projections: dict[str, str]) -> DataFrame:
    return df.selectExpr(
        *(f"{sql} AS {quoted(name)}" for name, sql in projections.items())
    )
