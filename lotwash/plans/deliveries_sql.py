"""DuckDB reference queries for the CSV delivery jobs."""

from lotwash.functions.csv_fields import NULL_TOKENS
from lotwash.plans.common_sql import (
    FENCES,
    NUMERIC_COLUMNS,
    QUARTILES,
    STATISTICS,
    TRAIN_COLUMNS,
    WITH_NEXT_EDITION,
    clean_listings_sql,
    union,
)

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'


def _whole(expr: str) -> str:
    return f"if(regexp_full_match({expr}, ' *[+-]?[0-9]+ *'), try_cast({expr} AS BIGINT), NULL)"


def _parse_number_sql(expr: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return (
        f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS DOUBLE), NULL)"
    )


def _text_field_sql(name_expr: str) -> str:
    field = f"fields[list_position(names, {name_expr})]"
    return f"if({field} IN {NULL_TOKENS}, NULL, {field})"


def _typed_field_sql(name: str) -> str:
    expr = _text_field_sql(repr(name))
    return (
        _whole(expr)
        if name == "listing_id"
        else _parse_number_sql(expr) if name in NUMERIC_COLUMNS else expr
    )


_HAS_INVALID_NUMBER = " OR ".join(
    f"({_text_field_sql(repr(name))} IS NOT NULL AND {name} IS NULL)"
    for name in ["listing_id", *NUMERIC_COLUMNS]
)

_LINE_CTES = f"""
split_lines AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN list_transform(
                  regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1),
                  lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)) END AS fields
    FROM csv_lines),
headers AS (
    SELECT file_name, dataset, fields AS names FROM split_lines
    WHERE line_no = 1 AND line_text != '' AND fields IS NOT NULL),
judged AS (
    SELECT split_lines.*, names,
           CASE WHEN line_no = 1 THEN 'header'
                WHEN line_text = '' THEN 'empty'
                WHEN names IS NULL THEN 'no_header'
                WHEN fields IS NULL THEN 'bad_quoting'
                WHEN len(fields) > len(names) THEN 'too_many_fields' END AS fault
    FROM split_lines LEFT JOIN headers USING (file_name)),
typed AS (
    SELECT *, {', '.join(f'{_typed_field_sql(name)} AS {name}' for name in TRAIN_COLUMNS)} FROM judged),
records AS (
    SELECT *, coalesce(fault, if({_HAS_INVALID_NUMBER}, 'bad_number', 'accepted')) AS outcome
    FROM typed)"""

INGEST_LISTING_FILES = f"""WITH {_LINE_CTES}
SELECT line_id, dataset, {', '.join(TRAIN_COLUMNS)} FROM records WHERE outcome = 'accepted'"""

_N_LISTINGS = "count(DISTINCT listing_id) + count(*) - count(listing_id)"
_N_EXTRA_COLUMNS = f"""coalesce(len(list_filter(
    list_distinct(flatten(list(DISTINCT names))), lambda name: name NOT IN {TRAIN_COLUMNS})), 0)"""

IMPORT_TABLES = f"WITH {_LINE_CTES}" + union(
    [
        f"""SELECT '{table}' AS table_name, {count_expr} AS n_rows,
                   ({n_columns} + {_N_EXTRA_COLUMNS})::INTEGER AS n_columns,
                   count(*) - n_rows AS n_set_aside, count(*) AS n_accepted,
                   (SELECT count(*) FROM records WHERE dataset = '{dataset}'
                    AND outcome NOT IN ('accepted', 'header', 'empty')) AS n_quarantined
            FROM records WHERE outcome = 'accepted' AND dataset = '{dataset}'"""
        for table, dataset, count_expr, n_columns in (
            ("train_listings", "train", _N_LISTINGS, 12),
            ("test_listings", "test", _N_LISTINGS, 11),
            ("sample_submission", "sample", "count(*)", 2),
        )
    ]
    + [
        f"""SELECT '{table}', count(*), 3, 0, 0, 0 FROM json_each(
            (SELECT json_text FROM mapping_files WHERE file_name = 'next/{file_stem}.json'), '{json_path}')"""
        for table, file_stem, json_path in (
            ("brand_aliases", "brands", "$"),
            ("model_aliases", "models", "$.aliases"),
            ("model_rules", "models", "$.regex_rules"),
            ("model_brands", "parents", "$"),
        )
    ]
)

CSV_FILE_REPORT = f"""WITH {_LINE_CTES}
SELECT file_name, outcome, count(*) AS n_lines, min(line_no) AS first_line_no
FROM records GROUP BY ALL"""

_CELL_CTES = f"""{_LINE_CTES},
header_names AS (SELECT DISTINCT dataset, unnest(names) AS column_name FROM headers),
cells AS (
    SELECT dataset, column_name, line_id, {_text_field_sql('column_name')} AS cell
    FROM header_names LEFT JOIN (FROM judged WHERE fault IS NULL) USING (dataset)),
kinds AS (
    SELECT dataset, column_name, count(line_id) AS n_rows,
           (count(*) OVER (PARTITION BY dataset))::INTEGER AS n_columns, count(cell) AS n_present,
           CASE WHEN count(cell) = 0 THEN 'double'
                WHEN count(cell) = count({_whole('cell')}) THEN 'bigint'
                WHEN count(cell) = count({_parse_number_sql('cell')}) THEN 'double'
                ELSE 'string' END AS inferred_type
    FROM cells GROUP BY dataset, column_name)"""

LOAD_INFERRED_TABLES = f"""WITH {_CELL_CTES}
SELECT line_id, dataset, column_name, inferred_type,
       if(inferred_type = 'bigint', {_whole('cell')}, NULL) AS bigint_value,
       if(inferred_type = 'double', {_parse_number_sql('cell')}, NULL) AS double_value,
       if(inferred_type = 'string', cell, NULL) AS string_value
FROM cells JOIN kinds USING (dataset, column_name) WHERE line_id IS NOT NULL"""

# Centre the values first: DuckDB's running standard deviation loses precision on ten-digit ids.
LOAD_AND_PROFILE = f"""WITH {_CELL_CTES}
SELECT * EXCLUDE (x, centred), {STATISTICS.replace('stddev_samp(x)', 'stddev_samp(centred)')}
FROM (SELECT kinds.*,
             if(dataset = 'train' AND inferred_type != 'string', {_parse_number_sql('cell')}, NULL) AS x,
             x - median(x) OVER (PARTITION BY dataset, column_name) AS centred
      FROM kinds JOIN cells USING (dataset, column_name))
GROUP BY ALL"""

EXPLORE_AND_CLEAN_FILES = f"""{WITH_NEXT_EDITION}, {_LINE_CTES},
delivered AS (FROM records WHERE outcome = 'accepted' AND dataset = 'train'),
box AS (
    SELECT {QUARTILES}, {FENCES} FROM (SELECT reg_year AS x FROM delivered))
SELECT line_id, listing_id, brand, model, reg_year, price, brand_filled,
       coalesce(reg_year > 2020, false) AS future_year,
       coalesce(mileage < 1000 AND previous_owners = 0, false) AS nearly_new,
       coalesce(reg_year NOT BETWEEN (SELECT fence_lo FROM box) AND (SELECT fence_hi FROM box),
                false) AS year_outlier
FROM {clean_listings_sql('delivered')}"""
