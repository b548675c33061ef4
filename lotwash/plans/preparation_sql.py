"""DuckDB SQL reference queries for the preparation jobs."""

from lotwash.plans.common_sql import RAW_TRAIN, TRAIN_COLUMNS, WITH_CLEAN


def _join_year_medians_sql(where: str) -> str:
    """Build a left join from listings ``l`` to the median training year per brand and model."""
    return f"""
    LEFT JOIN (SELECT [brand, model] AS names, median(reg_year) AS median_year
               FROM train WHERE {where} GROUP BY 1) ON names = [l.brand, l.model]"""


_HAS_BRAND_OR_MODEL = "(brand IS NOT NULL OR model IS NOT NULL)"
_IS_VALID_YEAR = "coalesce(isfinite(reg_year) AND reg_year <= 2020, false)"

PREPARE_TRAIN_AND_TEST = f"""{WITH_CLEAN}
SELECT dataset, listing_id, brand, model, if({_IS_VALID_YEAR}, reg_year, median_year) AS reg_year,
       {', '.join(TRAIN_COLUMNS[4:])}, NOT {_IS_VALID_YEAR} AND median_year IS NOT NULL AS year_imputed
FROM (SELECT 'train' AS dataset, * FROM train WHERE {_HAS_BRAND_OR_MODEL}
      UNION ALL BY NAME SELECT 'test' AS dataset, * FROM test) l
{_join_year_medians_sql(f'{_HAS_BRAND_OR_MODEL} AND {_IS_VALID_YEAR}')}"""

DROP_UNIDENTIFIED = f"""{WITH_CLEAN}
SELECT listing_id, brand, model, reg_year, price FROM train WHERE {_HAS_BRAND_OR_MODEL}"""

IMPUTE_YEAR_MEDIAN = f"""{WITH_CLEAN}
SELECT listing_id, brand, model, coalesce(reg_year, median_year) AS reg_year,
       l.reg_year IS NULL AND median_year IS NOT NULL AS year_imputed
FROM train l {_join_year_medians_sql('reg_year <= 2020')}
WHERE l.reg_year IS NULL OR l.reg_year <= 2020"""

REPAIR_FUTURE_YEARS = f"""{WITH_CLEAN}
SELECT listing_id, brand, model, reg_year AS old_year, median_year AS new_year
FROM train l {_join_year_medians_sql('reg_year <= 2020')}
WHERE reg_year > 2020"""

_VALIDITY_CONDITIONS = {
    "reg_year": "reg_year = floor(reg_year) AND reg_year <= 2020",
    "mileage": "mileage >= 0",
    "previous_owners": "previous_owners = floor(previous_owners) AND previous_owners >= 0",
    "engine_size": "engine_size > 0",
    "paint_score": "paint_score >= 0 AND paint_score <= 100",
}


def _imputed_value_sql(column: str) -> str:
    median = f"median(if(dataset = 'train', {column}, NULL))"
    value = f"""coalesce({column},
        if(brand || model IS NULL, NULL, {median} OVER (PARTITION BY brand, model)),
        if(brand IS NULL, NULL, {median} OVER (PARTITION BY brand)), {median} OVER ())"""
    return f"floor({value})" if "floor" in _VALIDITY_CONDITIONS[column] else value


_INVALID_TO_NULL = ", ".join(
    f"if(isfinite({c}) AND {condition}, {c}, NULL) AS {c}"
    for c, condition in _VALIDITY_CONDITIONS.items()
)
_IMPUTED_COLUMN_NAMES = ", ".join(
    f"if({c} IS NULL AND {_imputed_value_sql(c)} IS NOT NULL, '{c}', NULL)"
    for c in _VALIDITY_CONDITIONS
)

REPAIR_NUMBERS = f"""{WITH_CLEAN}
SELECT dataset, {', '.join(f'{_imputed_value_sql(c)} AS {c}' if c in _VALIDITY_CONDITIONS else c for c in TRAIN_COLUMNS)},
       concat_ws(',', {_IMPUTED_COLUMN_NAMES}) AS repaired_columns
FROM (SELECT * REPLACE ({_INVALID_TO_NULL})
      FROM (SELECT 'train' AS dataset, * FROM train
            UNION ALL BY NAME SELECT 'test' AS dataset, * FROM test))"""

SPLIT_FEATURES_TARGET = f"SELECT listing_id, price FROM {RAW_TRAIN}"

DROP_COLUMNS = f"SELECT * EXCLUDE (price) FROM {RAW_TRAIN}"

SELECT_COLUMN = SPLIT_FEATURES_TARGET
