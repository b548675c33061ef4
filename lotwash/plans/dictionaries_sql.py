"""DuckDB reference queries for the dictionary maintenance jobs."""

from lotwash.plans.common_sql import (
    WITH_CLEAN,
    WITH_EDITION,
    clean_listings_sql,
    key,
    rewritten,
    union,
    words,
)

EXPORT_MODEL_COUNTS = """
SELECT model, count(*) AS n_rows FROM train_listings WHERE model IS NOT NULL GROUP BY model"""

COUNTS_JSON_SINK = """
SELECT brand, count(*) AS n_rows FROM train_listings WHERE brand IS NOT NULL GROUP BY brand"""

DICTIONARY_SIZE = f"""{WITH_CLEAN}
SELECT count(*) AS n_alias_keys, count(DISTINCT label) AS n_alias_labels,
       (SELECT count(DISTINCT [model]) FROM train) AS n_clean_models
FROM models"""

DICTIONARY_CHECK = f"""{WITH_EDITION},
entries AS (
    SELECT 'brand_aliases' AS dictionary_name, alias_key AS key, brand AS label FROM brand_aliases
    UNION ALL SELECT 'model_aliases', alias_key, model FROM model_aliases
    UNION ALL SELECT 'model_brands', model, brand FROM model_brands),
brand_labels AS {clean_listings_sql('(SELECT label AS brand, NULL::VARCHAR AS model FROM brands)')},
final_labels AS (SELECT NULL::VARCHAR AS brand, {rewritten('label')} AS model FROM models),
model_labels AS {clean_listings_sql('final_labels')}
SELECT dictionary_name,
       if(count(DISTINCT [label]) = 1, 'repeated_key', 'conflicting_key') AS finding, key AS subject
FROM entries GROUP BY dictionary_name, key HAVING count(*) > 1
UNION SELECT 'brand_aliases', 'unnormalised_key', key FROM brands WHERE key != {words('key')}
UNION SELECT 'model_aliases', 'unnormalised_key', key FROM models
      WHERE key IS DISTINCT FROM {key('key')}
UNION SELECT 'brand_aliases', 'lost_on_recleaning', raw_brand FROM brand_labels
      WHERE stated_brand IS DISTINCT FROM raw_brand
UNION SELECT 'model_aliases', 'lost_on_recleaning', raw_model FROM model_labels
      WHERE model IS DISTINCT FROM raw_model
UNION SELECT 'model_aliases', 'no_parent', raw_model FROM model_labels
      WHERE raw_model IS NOT NULL
        AND raw_model NOT IN (SELECT key FROM parents WHERE label IS NOT NULL)
UNION SELECT 'model_brands', 'foreign_label', label FROM parents
      WHERE label IS NOT NULL AND label NOT IN (SELECT label FROM brands WHERE label IS NOT NULL)"""

ALIAS_USAGE = WITH_CLEAN + union(
    f"""SELECT '{dictionary_name}' AS dictionary_name, key AS alias_key, label AS alias_label,
               (SELECT count(*) FROM train WHERE {lookup_key} = key) AS n_train,
               (SELECT count(*) FROM test WHERE {lookup_key} = key) AS n_test
        FROM {alias_table}"""
    for dictionary_name, alias_table, lookup_key in (
        ("brand_aliases", "brands", "brand_key"),
        ("model_aliases", "models", "rewritten_key"),
    )
)

UNMAPPED_SPELLINGS = WITH_CLEAN + union(
    f"""SELECT '{column}' AS column_name, lookup_key, sum(n)::BIGINT AS n_rows,
               count(*) AS n_spellings, first(spelling ORDER BY n DESC, spelling) AS top_spelling
        FROM (SELECT {lookup_key} AS lookup_key, raw_{column} AS spelling, count(*) AS n
              FROM train GROUP BY ALL)
        WHERE lookup_key IS NOT NULL AND lookup_key NOT IN (SELECT key FROM {column}s)
        GROUP BY lookup_key"""
    for column, lookup_key in (("brand", "brand_key"), ("model", "rewritten_key"))
)

_PRECEDING_RULES = "model_rules WHERE rule_no < r.rule_no"
_RULES_THROUGH_CURRENT = "model_rules WHERE rule_no <= r.rule_no"
_OTHER_RULES = "model_rules WHERE rule_no != r.rule_no"

RULE_IMPACT = f"""{WITH_CLEAN},
keys AS (SELECT model_key, alias_label, model, count(*) AS n FROM train GROUP BY ALL),
trials AS (
    SELECT r.rule_no, n, model, {rewritten('model_key', _OTHER_RULES)} AS other_key,
           {rewritten('model_key', _PRECEDING_RULES)} != {rewritten('model_key', _RULES_THROUGH_CURRENT)} AS key_changed,
           {rewritten('alias_label', _PRECEDING_RULES)} != {rewritten('alias_label', _RULES_THROUGH_CURRENT)}
               AS label_changed
    FROM model_rules r LEFT JOIN keys ON model_key IS NOT NULL)
SELECT rule_no, sum(if(key_changed, n, 0))::BIGINT AS n_keys_changed,
       sum(if(label_changed, n, 0))::BIGINT AS n_labels_changed,
       sum(if(other_model IS DISTINCT FROM model, n, 0))::BIGINT AS n_outcomes_changed
FROM (SELECT r.*, {rewritten('label', _OTHER_RULES)} AS other_model
      FROM trials r LEFT JOIN models ON key = other_key)
GROUP BY rule_no"""

BRAND_MODEL_CONFLICTS = f"""{WITH_CLEAN}
SELECT stated_brand, model, parent_brand, count(*) AS n_rows,
       label IS NOT DISTINCT FROM stated_brand AS spelling_only
FROM train LEFT JOIN brands ON key = {words('parent_brand')}
WHERE stated_brand != parent_brand GROUP BY ALL"""

DERIVE_MODEL_BRANDS = f"""{WITH_CLEAN}
SELECT model, first(stated_brand ORDER BY n DESC, stated_brand) AS brand, sum(n)::BIGINT AS n_rows,
       max(n) AS n_agreeing, count(*) AS n_brands
FROM (SELECT model, stated_brand, count(*) AS n FROM train GROUP BY ALL)
WHERE model IS NOT NULL AND stated_brand IS NOT NULL GROUP BY model"""

# DuckDB computes edit distance in bytes, so multi-byte characters are first replaced with '?',
# which never occurs in a lookup key.
SUGGEST_MODEL_ALIASES = rf"""{WITH_CLEAN},
unknown_keys AS (
    SELECT rewritten_key AS lookup_key, count(*) AS n_rows FROM train
    WHERE length(rewritten_key) >= 4 AND rewritten_key NOT IN (SELECT key FROM models) GROUP BY 1),
nearest AS (
    SELECT DISTINCT lookup_key, label AS suggested_model, n_rows,
           levenshtein(lookup_key, regexp_replace(key, '[^\x00-\x7f]', '?', 'g')) AS distance
    FROM unknown_keys JOIN models ON abs(length(key) - length(lookup_key)) <= 2
    WHERE label IS NOT NULL AND distance <= 2
    QUALIFY distance = min(distance) OVER (PARTITION BY lookup_key))
SELECT lookup_key, suggested_model, distance::INTEGER AS edit_distance,
       count(*) OVER (PARTITION BY lookup_key) AS n_suggestions, n_rows
FROM nearest"""

COMPLETE_TRUNCATED_MODELS = f"""{WITH_CLEAN},
pairs AS (
    SELECT stated_brand AS brand, rewritten_key AS key, model, count(*) AS n FROM train
    WHERE rewritten_key != '' GROUP BY ALL),
support AS (
    SELECT cut.brand, cut.key, cut.n AS n_rows, whole.model, sum(whole.n)::BIGINT AS n
    FROM pairs cut JOIN pairs whole ON whole.brand = cut.brand AND starts_with(whole.key, cut.key)
    WHERE cut.model IS NULL AND whole.model IS NOT NULL GROUP BY ALL)
SELECT brand, key AS lookup_key, first(model ORDER BY n DESC, model) AS completed_model,
       max(n) AS n_support, count(*) AS n_candidates, n_rows
FROM support GROUP BY brand, key, n_rows"""

SPELLING_CLUSTERS = f"""
WITH RECURSIVE keys AS (
    SELECT {key('model')} AS model_key, count(*) AS n_rows FROM train_listings
    WHERE model_key IS NOT NULL GROUP BY 1),
links AS MATERIALIZED (
    SELECT a.model_key AS a, b.model_key AS b
    FROM keys a JOIN keys b ON abs(length(a.model_key) - length(b.model_key)) <= 1
    WHERE least(length(a.model_key), length(b.model_key)) >= 5
      AND levenshtein(a.model_key, b.model_key) = 1),
reached AS (
    SELECT model_key, model_key AS member FROM keys
    UNION SELECT model_key, b FROM reached JOIN links ON a = member)
SELECT own.model_key, own.n_rows,
       first(member ORDER BY members.n_rows DESC, member) AS cluster_key, count(*) AS cluster_size
FROM reached JOIN keys own USING (model_key) JOIN keys members ON members.model_key = member
GROUP BY ALL"""

LEARN_BRAND_ALIASES = rf"""
WITH named AS (
    SELECT {key('model')} AS model_key, {words('brand')} AS alias_key,
           trim(regexp_replace(brand, '[\pZ\x09-\x0d\x1c-\x1f\x85]+', ' ', 'g'), ' ') AS spelling
    FROM train_listings WHERE brand IS NOT NULL),
makers AS (
    SELECT model_key, first(spelling ORDER BY n DESC, spelling) AS maker
    FROM (SELECT model_key, spelling, count(*) AS n FROM named GROUP BY ALL)
    WHERE n >= 10 GROUP BY model_key)
SELECT alias_key, first(maker ORDER BY n DESC, maker) AS brand, sum(n)::BIGINT AS n_votes,
       max(n) AS n_agreeing
FROM (SELECT alias_key, maker, count(*) AS n FROM named JOIN makers USING (model_key) GROUP BY ALL)
GROUP BY alias_key HAVING n_agreeing >= 3 AND n_agreeing >= 0.8 * n_votes"""
