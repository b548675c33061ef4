"""Infer CSV column types from all values, and convert headers to unique column names."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lotwash.functions.csv_fields import (
    DECIMAL_PATTERN,
    INFINITY_PATTERN,
    INTEGER,
    parse_field,
    replace_null_tokens,
)
from lotwash.functions.names import quote_identifiers

# Near the practical limit of a query plan. A dataset this wide most likely has headerless files.
MAX_TABLE_COLUMNS = 20_000

# SQL aggregate over a column's counts of non-null values, numbers and 64-bit integers.
INFERRED_TYPE_SQL = """
    CASE WHEN sum(n_texts) = 0 THEN 'double'
         WHEN sum(n_texts) = sum(n_wholes) THEN 'bigint'
         WHEN sum(n_texts) = sum(n_numbers) THEN 'double'
         ELSE 'string' END"""

# Bit flags for integer, floating-point, boolean and string values.
_WHOLE, _REAL, _TRUTH, _TEXT = 1, 2, 4, 8


def type_flag_sql(field: str) -> str:
    """Build SQL that returns the type flag of the string ``field``, or 0 for a null token."""
    return rf"""
        CASE WHEN {replace_null_tokens(field)} IS NULL THEN 0
             WHEN NOT contains({field}, '.') AND {field} RLIKE r'{INTEGER}'
                 THEN if(try_cast({field} AS bigint) IS NULL, {_REAL}, {_WHOLE})
             WHEN {field} RLIKE r'\A(?:{DECIMAL_PATTERN}|{INFINITY_PATTERN})' THEN {_REAL}
             WHEN octet_length({field}) <= 5 AND lower({field}) IN ('true', 'false') THEN {_TRUTH}
             ELSE {_TEXT} END"""


def resolve_column_type(type_flags: int) -> str:
    """Return the SQL type for a column's combined type flags. An all-null column is double."""
    fallback_type = "string" if type_flags & (_TRUTH | _TEXT) else "double"
    return {_WHOLE: "bigint", _TRUTH: "boolean"}.get(type_flags, fallback_type)


def infer_types(cells: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return the ``inferred_type`` that fits every non-null ``text`` in each group of cells.

    Tries bigint, then double, then string. An all-null column is double.
    """
    indicators = cells.selectExpr(
        *quote_identifiers(group_by),
        "int(text IS NOT NULL) AS n_texts",
        f"int({parse_field('text', 'double')} IS NOT NULL) AS n_numbers",
        f"int(n_numbers > 0 AND {parse_field('text', 'bigint')} IS NOT NULL) AS n_wholes",
    )
    return indicators.groupBy(*quote_identifiers(group_by)).agg(
        F.expr(f"{INFERRED_TYPE_SQL} AS inferred_type")
    )


def collect_schema(columns: DataFrame, order_by: str) -> dict[str, str]:
    """Collect one table's ``column_name`` to ``inferred_type`` mapping, sorted by ``order_by``."""
    rows = collect_column_metadata(columns.orderBy(order_by, "column_name"))
    return {row.column_name: row.inferred_type for row in rows}


def collect_column_metadata(columns: DataFrame) -> list[Row]:
    """Collect a DataFrame with one row per table column, enforcing ``MAX_TABLE_COLUMNS``."""
    rows = columns.take(MAX_TABLE_COLUMNS + 1)
    if len(rows) > MAX_TABLE_COLUMNS:
        raise ValueError(
            f"Over {MAX_TABLE_COLUMNS} different header names; has every file one?"
        )
    return rows


def make_unique_column_names(
    headers: Iterable[str], taken: Iterable[str] = ()
) -> list[str]:
    """Convert headers to non-empty, case-insensitively unique column names.

    As in pandas, empty headers are named by position, and duplicates get ``.1``, ``.2``, ...
    """
    seen, names = {name.lower() for name in taken}, []
    for position, header in enumerate(headers):
        base_name = name = header or f"Unnamed: {position}"
        suffix = 0
        while name.lower() in seen:
            suffix += 1
            name = f"{base_name}.{suffix}"
        seen.add(name.lower())
        names.append(name)
    return names
