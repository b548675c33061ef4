"""Row filtering, sorting and validation. Both null and NaN are treated as missing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwash.functions.names import quote_identifiers, literal, join_identifiers, quoted
from lotwash.functions.numbers import is_above
from lotwash.operators.columns import nan_to_null, present, require_columns
from lotwash.operators.ranking import number_rows


def head(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order`` ascending, with missing values last."""
    require_columns(df, order)
    return (
        nan_to_null(df)
        .orderBy(*map(F.asc_nulls_last, quote_identifiers(order)))
        .limit(n)
    )


def peek(table: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """Return the same rows as ``head`` for a stored table, fully scanning only the first sort key."""
    first_rows = head(table.select(quoted(order[0])), order[:1], n).collect()
    if len(first_rows) == n and (upper_bound := first_rows[-1][0]) is not None:
        table = table.where(F.col(quoted(order[0])) <= upper_bound)
    return head(table, order, n)


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows in which all of ``columns`` are missing."""
    require_columns(df, columns)
    return df.where(
        " OR ".join(
            f"({quoted(name)} IS NOT NULL AND {present(df.schema[name])} IS NOT NULL)"
            for name in columns
        )
    )


def filter_above(df: DataFrame, column: str, threshold: float) -> DataFrame:
    """Keep rows where ``column`` is not missing and is strictly greater than ``threshold``."""
    require_columns(df, [column])
    return df.where(is_above(quoted(column), threshold))


def sort_descending(df: DataFrame, column: str, key: str) -> DataFrame:
    """Sort by ``column`` descending, missing values last, and add a 1-based ``sort_no``.

    The unique ``key`` breaks ties and is the first column of the result.
    """
    require_columns(df, [column, key])
    order = [F.expr(present(df.schema[column])).desc_nulls_last(), F.col(quoted(key))]
    other_cols = [name for name in df.columns if name != key]
    return number_rows(df, order, "sort_no").select(
        *quote_identifiers([key, "sort_no", *other_cols])
    )


def get_latest_per_key(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Return the latest row per key by ``order``. Hot keys are pre-aggregated before the shuffle."""
    latest_row = F.expr(
        f"max_by(struct({join_identifiers(df.columns)}), {quoted(order)}) AS _last"
    )
    return df.groupBy(*quote_identifiers(key)).agg(latest_row).select("_last.*")


def explode_matching_conditions(
    df: DataFrame, conditions: Mapping[str, str], output_col: str
) -> DataFrame:
    """Emit each row once per SQL condition it matches, with the condition's name in ``output_col``."""
    labels_sql = ", ".join(
        f"if({sql}, {literal(label)}, NULL)" for label, sql in conditions.items()
    )
    exploded_df = df.selectExpr(
        f"explode(array({labels_sql})) AS {quoted(output_col)}", "*"
    )
    return exploded_df.where(f"{quoted(output_col)} IS NOT NULL")


def split_by_checks(
    df: DataFrame, checks: Mapping[str, tuple[str, str]]
) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows that pass all ``checks`` and invalid rows with their ``failed_checks``.

    ``checks`` maps each check name to a numeric column and the SQL condition under which it fails.
    """
    require_columns(df, [column for column, _ in checks.values()])
    is_invalid = " OR ".join(f"({condition})" for _, condition in checks.values())
    failures_sql = ", ".join(
        f"if({condition},"
        f" struct({literal(name)} AS check_name, double({quoted(column)}) AS bad_value), NULL)"
        for name, (column, condition) in checks.items()
    )
    failed_checks = f"array_compact(array({failures_sql})) AS failed_checks"
    return df.where(f"({is_invalid}) IS NOT TRUE"), df.where(is_invalid).selectExpr(
        "*", failed_checks
    )
