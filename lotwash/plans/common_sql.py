"""Shared DuckDB SQL fragments for the ``*_sql`` modules.

They favour readability over performance and share no code with the Spark jobs they validate.
"""

NUMERIC_FEATURES = [
    "reg_year",
    "mileage",
    "previous_owners",
    "engine_size",
    "paint_score",
]
NUMERIC_COLUMNS = [*NUMERIC_FEATURES, "price"]
TEXT_COLUMNS = ["transmission", "fuel_type", "seller_note"]
TEST_COLUMNS = ["listing_id", "brand", "model", *NUMERIC_FEATURES, *TEXT_COLUMNS]
TRAIN_COLUMNS = [*TEST_COLUMNS, "price"]

QUARTILES = ", ".join(f"quantile_cont(x, {i / 4}) AS q{i}" for i in (1, 2, 3))
STATISTICS = f"""
    avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value, {QUARTILES}, max(x) AS max_value"""
FENCES = "q1 - 1.5 * (q3 - q1) AS fence_lo, q3 + 1.5 * (q3 - q1) AS fence_hi"


def union(selects) -> str:
    """Combine SELECT statements with UNION ALL."""
    return "\nUNION ALL ".join(selects)


def words(expr: str) -> str:
    """Return SQL that normalises ``expr`` to lower-case, space-separated words.

    DuckDB lacks two Unicode casing rules (dotted I and final sigma), so they are applied explicitly.
    """
    dotted_i_expr = f"replace({expr}, 'İ', 'i' || chr(775))"
    sigma_expr = rf"regexp_replace({dotted_i_expr}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g')"
    separated_expr = f"regexp_replace(lower({sigma_expr}), '[,-_]', ' ', 'g')"
    return rf"trim(regexp_replace({separated_expr}, '[\pZ\x09-\x0d\x1c-\x1f\x85]+', ' ', 'g'), ' ')"


def key(expr: str) -> str:
    """Return SQL that normalises ``expr`` to a compact lookup key, or null if the key is empty."""
    return f"nullif(regexp_replace(lower({expr}), '[^a-z0-9+]', '', 'g'), '')"


def rewritten(expr: str, rules_table: str = "rules") -> str:
    """Return SQL that applies the regex rules in ``rules_table`` to ``expr`` in order."""
    rule_list = f"(SELECT coalesce(list([regex, replacement] ORDER BY rule_no), []) FROM {rules_table})"
    reducer = "lambda text, rule: [regexp_replace(text[1], rule[1], rule[2], 'g')]"
    return f"list_reduce(list_prepend([{expr}], {rule_list}), {reducer})[1]"


def nan_to_null_sql(table: str, columns=NUMERIC_COLUMNS) -> str:
    """Return a subquery over ``table`` that replaces NaN with null in ``columns``."""
    replacements = ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}" for name in columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def unpivot_sql(table: str, columns, keep: str = "") -> str:
    """Return a subquery that unpivots ``columns`` into ``column_name`` and the value ``x``."""
    selects = (
        f"SELECT {keep} '{c}' AS column_name, {c} AS x FROM {table}" for c in columns
    )
    return f"({union(selects)})"


def clean_listings_sql(listings: str) -> str:
    """Return a subquery that cleans brand and model and exposes all intermediate columns."""
    return f"""(
        SELECT l.* REPLACE (coalesce(b.label, p.label) AS brand, m.clean_label AS model),
               l.brand AS raw_brand, l.model AS raw_model, b.label AS stated_brand,
               m.label AS alias_label, p.label AS parent_brand,
               b.label IS NULL AND p.label IS NOT NULL AS brand_filled
        FROM (SELECT *, {words('brand')} AS brand_key, {key('model')} AS model_key,
                     {rewritten(key('model'))} AS rewritten_key
              FROM {listings}) l
        LEFT JOIN brands b ON b.key = l.brand_key
        LEFT JOIN (SELECT *, {rewritten('label')} AS clean_label FROM models) m
               ON m.key = l.rewritten_key
        LEFT JOIN parents p ON p.key = m.clean_label)"""


RAW_TRAIN = nan_to_null_sql("train_listings")
RAW_TEST = nan_to_null_sql("test_listings", NUMERIC_FEATURES)

WITH_EDITION = """
WITH brands AS (
    SELECT alias_key AS key, last(brand ORDER BY entry_no) AS label FROM brand_aliases GROUP BY 1),
models AS (
    SELECT alias_key AS key, last(model ORDER BY entry_no) AS label FROM model_aliases GROUP BY 1),
parents AS (
    SELECT model AS key, last(brand ORDER BY entry_no) AS label FROM model_brands GROUP BY 1),
rules AS (FROM model_rules)"""

WITH_CLEAN = f"{WITH_EDITION},\ntrain AS {clean_listings_sql(RAW_TRAIN)},\ntest AS {clean_listings_sql(RAW_TEST)}"

# Only JSON syntax is validated here; the reader's tests cover documents with the wrong schema.
DOCUMENT_CTES = """
json_documents AS (
    SELECT file_name, kind, if(json_valid(json_text), json_text, '{}') AS body FROM mapping_files),
document_labels AS (
    SELECT file_name, kind, e.key, last(e.value ->> '$' ORDER BY e.id) AS label
    FROM json_documents, json_each(body, if(kind = 'models', '$.aliases', '$')) e
    GROUP BY ALL),
document_rules AS (
    SELECT file_name, e.key::INTEGER + 1 AS rule_no,
           e.value ->> 'pattern' AS regex, e.value ->> 'replace' AS replacement
    FROM json_documents, json_each(body, '$.regex_rules') e
    WHERE kind = 'models')"""

WITH_NEXT_EDITION = f"""
WITH {DOCUMENT_CTES},
brands AS (SELECT key, label FROM document_labels WHERE file_name = 'next/brands.json'),
models AS (SELECT key, label FROM document_labels WHERE file_name = 'next/models.json'),
parents AS (SELECT key, label FROM document_labels WHERE file_name = 'next/parents.json'),
rules AS (FROM document_rules WHERE file_name = 'next/models.json')"""
