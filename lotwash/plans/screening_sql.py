"""DuckDB SQL reference queries for the screening jobs."""

from lotwash.plans.common_sql import RAW_TRAIN, TEST_COLUMNS, WITH_CLEAN, union

VALIDATE_LISTINGS = union(
    f"""SELECT listing_id, '{check_name}' AS check_name, x AS bad_value
        FROM (SELECT listing_id, {column} AS x FROM {RAW_TRAIN}) WHERE {failure_condition}"""
    for check_name, column, failure_condition in (
        ("future_year", "reg_year", "x > 2020"),
        ("fractional_year", "reg_year", "x != floor(x) OR isinf(x)"),
        ("negative_mileage", "mileage", "x < 0"),
        ("bad_owners", "previous_owners", "x < 0 OR x != floor(x) OR isinf(x)"),
        ("bad_price", "price", "x <= 0"),
    )
)

FUTURE_YEAR_LISTINGS = f"""{WITH_CLEAN}
SELECT {', '.join(TEST_COLUMNS)} FROM train WHERE reg_year > 2020"""

NEARLY_NEW_LISTINGS = f"""{WITH_CLEAN}
SELECT listing_id, row_number() OVER (ORDER BY reg_year DESC NULLS LAST, listing_id) AS sort_no,
       {', '.join(TEST_COLUMNS[1:])}
FROM train WHERE mileage < 1000 AND previous_owners = 0"""

FILTER_THRESHOLD = f"SELECT * FROM {RAW_TRAIN} WHERE reg_year > 2020"

FILTER_CONJUNCTION = (
    f"SELECT * FROM {RAW_TRAIN} WHERE mileage < 1000 AND previous_owners = 0"
)

DROP_MISSING = (
    f"SELECT listing_id, reg_year FROM {RAW_TRAIN} WHERE reg_year IS NOT NULL"
)

SORT_ROWS = f"""
SELECT listing_id, row_number() OVER (ORDER BY reg_year DESC NULLS LAST, listing_id) AS sort_no,
       reg_year
FROM {RAW_TRAIN}"""
