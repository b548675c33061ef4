"""DuckDB SQL reference queries for the exact profiling jobs."""

from lotwash.plans.common_sql import (
    NUMERIC_COLUMNS,
    RAW_TEST,
    RAW_TRAIN,
    STATISTICS,
    TEST_COLUMNS,
    TRAIN_COLUMNS,
    WITH_CLEAN,
    unpivot_sql,
    union,
    nan_to_null_sql,
)

TABLE_SHAPE = union(
    f"""SELECT '{name}' AS table_name, count(*) AS n_rows,
               (SELECT count(*)::INTEGER FROM (DESCRIBE {name})) AS n_columns FROM {name}"""
    for name in ("train_listings", "test_listings", "sample_submission")
)

SCHEMA_PROFILE = union(
    f"""SELECT '{name}' AS table_name, '{column}' AS column_name, {position} AS column_no,
               replace(lower(typeof(min({column}))), 'varchar', 'string') AS data_type,
               count({column}) AS n_present FROM {source}"""
    for name, source, columns in (
        ("train_listings", RAW_TRAIN, TRAIN_COLUMNS),
        ("test_listings", RAW_TEST, TEST_COLUMNS),
    )
    for position, column in enumerate(columns, start=1)
)

HEAD_ROWS = f"""
(SELECT 'train_listings' AS table_name, * FROM {RAW_TRAIN} ORDER BY listing_id LIMIT 5)
UNION ALL BY NAME
(SELECT 'test_listings' AS table_name, * FROM {RAW_TEST} ORDER BY listing_id LIMIT 5)
UNION ALL BY NAME
(SELECT 'sample_submission' AS table_name, * FROM {nan_to_null_sql('sample_submission', ['price'])}
 ORDER BY listing_id NULLS LAST, price NULLS LAST LIMIT 5)"""

DESCRIBE_NUMERIC = union(
    f"""SELECT '{column}' AS column_name, count(x) AS n_present, {STATISTICS}
        FROM (SELECT {column} AS x FROM {RAW_TRAIN})""" for column in NUMERIC_COLUMNS
)

_MISSING_COUNTS = union(
    f"""SELECT '{stage}' AS stage, '{column}' AS column_name,
               count(*) - count({column}) AS n_missing FROM {source}"""
    for stage, source in (("raw", RAW_TRAIN), ("clean", "train"))
    for column in TRAIN_COLUMNS[1:]
)

MISSING_PROFILE = f"""{WITH_CLEAN}
FROM ({_MISSING_COUNTS}) WHERE n_missing > 0 OR column_name = 'price'"""

MISSING_COUNT = f"""{WITH_CLEAN}
SELECT count(*) - count(price) AS n_price_missing,
       count(*) - count(stated_brand) AS n_brand_missing_before,
       count(*) - count(brand) AS n_brand_missing_after
FROM train"""

MISSING_PATTERNS = f"""{WITH_CLEAN}
SELECT concat_ws(',', {', '.join(f'if({c} IS NULL, {c!r}, NULL)' for c in TRAIN_COLUMNS)})
           AS missing_columns,
       {' + '.join(f'({c} IS NULL)::INTEGER' for c in TRAIN_COLUMNS)} AS n_columns,
       count(*) AS n_rows
FROM train GROUP BY ALL"""

DISTINCT_VALUES = WITH_CLEAN + union(
    f"""SELECT '{name}' AS list_name, row_number() OVER (ORDER BY min(listing_id)) AS seen_no,
               {column} AS distinct_value, min(listing_id) AS first_listing_id
        FROM train GROUP BY {column}"""
    for name, column in (
        ("raw_brand", "raw_brand"),
        ("mapped_brand", "stated_brand"),
        ("clean_model", "model"),
    )
)

DISTINCT_COUNT = union(f"""SELECT '{column}' AS column_name, count(*) AS n_distinct
        FROM (SELECT DISTINCT {column} FROM {RAW_TRAIN})""" for column in TRAIN_COLUMNS)

VALUE_COUNTS = f"""
SELECT column_name, x AS spelling, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS row_share
FROM {unpivot_sql('train_listings', ['brand', 'model', 'transmission', 'fuel_type'])}
WHERE x IS NOT NULL GROUP BY column_name, x"""


def _table_profile_sql(name: str) -> str:
    return f"""
    SELECT '{name}' AS table_name, column_name, count(is_row) AS n_rows,
           n_rows - count(cell) AS n_missing, count(DISTINCT cell) + sign(n_missing) AS n_distinct,
           {STATISTICS}
    FROM (
        SELECT column_name, is_row,
               CASE WHEN column_type != 'DOUBLE' THEN written
                    WHEN written = '-0.0' THEN '0.0'
                    WHEN written NOT LIKE '%nan' THEN written END AS cell,
               if(column_type IN ('INTEGER', 'BIGINT', 'DOUBLE'), cell, NULL)::DOUBLE AS x
        FROM (SELECT true AS is_row, COLUMNS(*)::VARCHAR FROM {name})
             UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
        RIGHT JOIN (DESCRIBE {name}) USING (column_name))
    GROUP BY column_name"""


PROFILE_ANY_TABLE = union(
    map(_table_profile_sql, ("lineitem", "orders", "events", "documents"))
)
