"""DuckDB SQL reference queries for the document parsing and incremental update jobs."""

from lotwash.plans.common_sql import (
    DOCUMENT_CTES,
    RAW_TRAIN,
    WITH_CLEAN,
    WITH_EDITION,
    WITH_NEXT_EDITION,
    clean_listings_sql,
    union,
    nan_to_null_sql,
)

DICTIONARY_SCAN = f"""WITH {DOCUMENT_CTES}
SELECT file_name, key AS map_key, label AS map_value FROM document_labels
WHERE kind IN ('brands', 'parents')"""

RULESET_SCAN = f"""WITH {DOCUMENT_CTES}
SELECT file_name, 'aliases' AS section, 0 AS rule_no, key AS match_text, label AS result_text
FROM document_labels WHERE kind = 'models'
UNION ALL SELECT file_name, 'regex_rules', rule_no, regex, replacement FROM document_rules"""

MERGE_DICTIONARY_UPDATE = f"{WITH_EDITION}, {DOCUMENT_CTES}" + union(
    f"""SELECT '{name}' AS dictionary_name, coalesce(old.key, new.key) AS map_key,
               old.label AS old_label, new.label AS new_label,
               CASE WHEN old.key IS NULL THEN 'inserted'
                    WHEN new.key IS NULL THEN 'deleted'
                    WHEN old.label IS DISTINCT FROM new.label THEN 'updated'
                    ELSE 'unchanged' END AS outcome
        FROM {kind} old
        FULL JOIN (FROM document_labels WHERE file_name = 'next/{kind}.json') new
               ON old.key = new.key"""
    for name, kind in (
        ("brand_aliases", "brands"),
        ("model_aliases", "models"),
        ("model_brands", "parents"),
    )
)

RECLEAN_AFTER_UPDATE = f"""
SELECT listing_id, old.brand AS old_brand, old.model AS old_model,
       new.brand AS new_brand, new.model AS new_model
FROM ({WITH_CLEAN} FROM train) old
JOIN ({WITH_NEXT_EDITION} FROM {clean_listings_sql(RAW_TRAIN)}) new USING (listing_id)
WHERE old.brand IS DISTINCT FROM new.brand OR old.model IS DISTINCT FROM new.model"""

EVENT_NUMERIC_COLUMNS = ["reg_year", "mileage", "previous_owners", "price"]
STATE_COLUMNS = f"brand, model, {', '.join(EVENT_NUMERIC_COLUMNS)}"

WITH_EVENTS = f"""{WITH_CLEAN},
clean_events AS {clean_listings_sql(f'(SELECT DISTINCT * FROM {nan_to_null_sql("listing_feed", EVENT_NUMERIC_COLUMNS)})')},
deciding AS (
    FROM clean_events WHERE listing_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY listing_id ORDER BY event_time DESC, event_id DESC) = 1)"""

MERGE_LISTING_CHANGES = f"""{WITH_EVENTS}
SELECT listing_id, {STATE_COLUMNS}, 'kept' AS outcome FROM train
WHERE listing_id NOT IN (SELECT listing_id FROM deciding)
UNION ALL
SELECT listing_id, {STATE_COLUMNS}, if(listing_id IN (SELECT listing_id FROM train), 'updated', 'inserted')
FROM deciding WHERE withdrawn IS NOT TRUE"""
