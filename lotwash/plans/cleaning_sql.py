"""DuckDB reference queries for the cleaning jobs."""

from lotwash.plans.common_sql import (
    TEST_COLUMNS,
    TEXT_COLUMNS,
    TRAIN_COLUMNS,
    WITH_CLEAN,
    key,
    words,
)

CLEAN_LISTINGS = f"{WITH_CLEAN} SELECT {', '.join(TEST_COLUMNS)} FROM train"

BRAND_COUNTS_AFTER_CLEANING = f"""{WITH_CLEAN}
SELECT brand, count(*) AS n_rows FROM train WHERE brand IS NOT NULL GROUP BY brand"""

NORMALIZE_WORDS = f"""
SELECT listing_id, brand AS raw_brand, {words('brand')} AS brand_key FROM train_listings"""

NORMALIZE_KEY = f"""
SELECT listing_id, model AS raw_model, {key('model')} AS model_key FROM train_listings"""

REGEX_REWRITE = f"{WITH_CLEAN} SELECT listing_id, model_key, rewritten_key FROM train"

CANONICALIZE_BRAND = (
    f"{WITH_CLEAN} SELECT listing_id, raw_brand, stated_brand AS brand FROM train"
)

CANONICALIZE_MODEL = f"{WITH_CLEAN} SELECT listing_id, raw_model, model FROM train"

DICTIONARY_LOOKUP = f"{WITH_CLEAN} SELECT listing_id, model, parent_brand FROM train"

FILL_FROM_LOOKUP = f"""{WITH_CLEAN}
SELECT listing_id, model, stated_brand AS brand_before, brand,
       CASE WHEN stated_brand IS NOT NULL THEN 'stated'
            WHEN parent_brand IS NOT NULL THEN 'model'
            ELSE 'none' END AS brand_source
FROM train"""

APPLY_TO_COLUMN = f"""
SELECT listing_id, {', '.join(f'{words(name)} AS {name}' for name in TEXT_COLUMNS)} FROM train_listings"""

REPLACE_COLUMN = f"""{WITH_CLEAN}
SELECT listing_id, stated_brand AS brand, raw_model AS model, {', '.join(TRAIN_COLUMNS[3:])}
FROM train"""

FILTER_MISSING = f"""{WITH_CLEAN}
SELECT 'no_brand' AS finding, listing_id, raw_brand, raw_model, reg_year, mileage
FROM train WHERE stated_brand IS NULL
UNION ALL
SELECT 'no_model', listing_id, raw_brand, raw_model, reg_year, mileage
FROM train WHERE model IS NULL"""

UNRESOLVED_KEYS = f"""{WITH_CLEAN}
SELECT model, count(*) AS n_rows FROM train WHERE brand IS NULL GROUP BY model"""


def _stage_audit_sql(stage: str, brand_col: str, model_col: str) -> str:
    return f"""
    SELECT '{stage}' AS stage, count(*) AS n_rows,
           count(*) - count({brand_col}) AS n_brand_missing,
           count(*) - count({model_col}) AS n_model_missing,
           count(*) - count(coalesce({brand_col}, {model_col})) AS n_both_missing,
           count(DISTINCT [{brand_col}]) AS n_brands, count(DISTINCT [{model_col}]) AS n_models
    FROM train"""


CLEANING_AUDIT = f"""{WITH_CLEAN}
{_stage_audit_sql('raw', 'raw_brand', 'raw_model')}
UNION ALL {_stage_audit_sql('brands_mapped', 'stated_brand', 'raw_model')}
UNION ALL {_stage_audit_sql('models_mapped', 'stated_brand', 'model')}
UNION ALL {_stage_audit_sql('brands_filled', 'brand', 'model')}"""
