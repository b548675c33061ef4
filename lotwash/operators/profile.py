"""Exact data profiling. Each report scans its table once, regardless of the number of columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StructField, UserDefinedType, VariantType

from lotwash.functions.names import quote_identifiers, literal, quoted
from lotwash.operators.columns import (
    column_names_frame,
    numeric_columns,
    present,
    require_columns,
    union_by_name,
    union_labelled,
)
from lotwash.operators.distribution import summarize
from lotwash.operators.ranking import running_totals
from lotwash.operators.tally import Tally, tally
from lotwash.workspace import measure

STATISTICS = ["mean", "std", "min_value", "q1", "q2", "q3", "max_value"]


def shape(frame: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_columns``."""
    return frame.selectExpr("count(*) AS n_rows", f"{len(frame.columns)} AS n_columns")


def column_counts(frame: DataFrame, weight: str | None = None) -> DataFrame:
    """Return each column's 1-based position, data type, and counts of present and missing values.

    ``weight`` names a column holding the number of rows that each row represents.
    """
    structs_sql = ", ".join(
        f"struct({literal(field.name)} AS column_name, {position} AS column_no,"
        f" {literal(field.dataType.simpleString())} AS data_type,"
        f" {_count_if_sql(f'{present(field)} IS NOT NULL', weight)} AS n_present,"
        f" {_count_if_sql(f'{present(field)} IS NULL', weight)} AS n_missing)"
        for position, field in enumerate(frame.schema, start=1)
        if field.name != weight
    )
    return frame.selectExpr(f"array({structs_sql}) AS reports").selectExpr(
        "inline(reports)"
    )


def missing_patterns(frame: DataFrame, weight: str | None = None) -> DataFrame:
    """Count rows, or sum ``weight``, for each combination of missing columns."""
    null_flags = {
        f"_gap_{i}": field
        for i, field in enumerate(frame.schema)
        if field.name != weight
    }
    names_sql = ", ".join(
        f"if({flag}, {literal(field.name)}, NULL)" for flag, field in null_flags.items()
    )
    return (
        frame.groupBy(
            *(
                F.expr(f"{present(field)} IS NULL AS {flag}")
                for flag, field in null_flags.items()
            )
        )
        .agg(F.expr(f"{_count_if_sql('true', weight)} AS n_rows"))
        .selectExpr(
            f"concat_ws(',', {names_sql}) AS missing_columns",
            f"{' + '.join(f'int({flag})' for flag in null_flags)} AS n_columns",
            "n_rows",
        )
    )


def _count_if_sql(condition: str, weight: str | None) -> str:
    return f"coalesce(sum(if({condition}, {quoted(weight) if weight else 1}, 0)), 0)"


def describe(frame: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and quartiles of the given or all numeric columns."""
    return statistics(
        tally(frame, columns or numeric_columns(frame), finite_only=False)
    )


def statistics(counts: Tally) -> DataFrame:
    """Compute the ``describe`` statistics from a precomputed frequency table."""
    return summarize(counts).select("column_name", "n_present", *STATISTICS)


def value_counts(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and ``row_share`` for each non-null value (``spelling``) per string column."""
    require_columns(frame, columns)
    counts_df = (
        frame.unpivot([], quote_identifiers(columns), "column_name", "spelling")
        .where("spelling IS NOT NULL")
        .groupBy("column_name", "spelling")
        .agg(F.expr("count(*) AS n_rows"))
    )
    # Safe to broadcast: one row per column, regardless of table size.
    totals_df = F.broadcast(
        counts_df.groupBy("column_name").agg(F.expr("sum(n_rows) AS total"))
    )
    return counts_df.join(totals_df, "column_name").selectExpr(
        "column_name", "spelling", "n_rows", "n_rows / total AS row_share"
    )


def distinct_values_in_order(
    frame: DataFrame, columns: Sequence[str], order_col: str
) -> DataFrame:
    """Return each column's distinct values, including null, numbered in order of first appearance.

    ``order_col`` defines the row order and must be unique.
    """
    require_columns(frame, [order_col, *columns])
    first_seen_df = (
        frame.unpivot(
            quote_identifiers([order_col]),
            quote_identifiers(columns),
            "column_name",
            "value",
        )
        .groupBy("column_name", "value")
        .agg(
            F.min(*quote_identifiers([order_col])).alias("first_position"),
            F.expr("1L AS seen"),
        )
    )
    return running_totals(
        first_seen_df, ["column_name"], "first_position", ["seen"]
    ).selectExpr("column_name", "seen_upto AS seen_no", "value", "first_position")


def distinct_counts(frame: DataFrame) -> DataFrame:
    """Return the exact ``n_distinct`` of every column. Missing values count as one distinct value."""
    return (
        _count_cells(_cells(frame))
        .groupBy("column_name")
        .agg(F.expr("count_if(weight > 0) AS n_distinct"))
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, missing and distinct counts for every column, plus statistics for numeric ones."""
    group_cols = ["table_name", "column_name"]
    cells_df = union_labelled(
        {name: _cells(df) for name, df in tables.items()}, "table_name"
    )
    numeric_exprs = [
        f"double({col})"
        for col in quote_identifiers(numeric_columns(cells_df, ["weight"]))
    ]
    value_cols = quote_identifiers(
        name for name in cells_df.columns if name not in [*group_cols, "weight"]
    )
    # Only numeric values need a row each. A column's other values are collapsed before materializing.
    is_missing = " AND ".join(f"{col} IS NULL" for col in value_cols)
    counts = measure(
        _count_cells(cells_df)
        .groupBy(
            *group_cols,
            F.expr(f"coalesce({', '.join([*numeric_exprs, 'double(NULL)'])}) AS value"),
        )
        .agg(
            F.expr("sum(weight) AS weight"),
            F.expr(f"sum(if({is_missing}, weight, 0)) AS missing"),
            F.expr("count_if(weight > 0) AS different"),
        )
    )
    return summarize(
        Tally(counts.frame, group_cols, counts.n_rows),
        n_missing="sum(missing)",
        n_distinct="sum(different)",
    ).select(*group_cols, "n_rows", "n_missing", "n_distinct", *STATISTICS)


def _cells(frame: DataFrame) -> DataFrame:
    """Unpivot to one row of ``weight`` 1 per cell, plus a placeholder row of weight 0 per column.

    Each value keeps its type: it goes in the column named after that type, and the others are null.
    """
    data_types = list(dict.fromkeys(_comparable_type(field) for field in frame.schema))
    stack_args = ", ".join(
        ", ".join(
            [literal(field.name)]
            + [
                f"CAST({present(field) if _comparable_type(field) == dtype else 'NULL'} AS {dtype})"
                for dtype in data_types
            ]
        )
        for field in frame.schema
    )
    output_cols = ", ".join(["column_name", *quote_identifiers(data_types)])
    cells_df = frame.selectExpr(
        f"stack({len(frame.columns)}, {stack_args}) AS ({output_cols})", "1L AS weight"
    )
    placeholders_df = column_names_frame(frame.sparkSession, frame.columns).selectExpr(
        "*", "0L AS weight"
    )
    return union_by_name([cells_df, placeholders_df])


def _comparable_type(field: StructField) -> str:
    is_ungroupable = isinstance(
        field.dataType, (VariantType, NullType, UserDefinedType)
    )
    return "string" if is_ungroupable else field.dataType.simpleString()


def _count_cells(cells_df: DataFrame) -> DataFrame:
    group_cols = quote_identifiers(
        name for name in cells_df.columns if name != "weight"
    )
    return cells_df.groupBy(*group_cols).agg(F.expr("sum(weight) AS weight"))
