"""Generic helpers to validate, transform and reshape DataFrame columns."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from lotwash.functions.names import quote_identifiers, literal, quoted
from lotwash.functions.numbers import finite, without_nan


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise on unknown columns, which ``drop`` and ``withColumn`` would silently accept."""
    unknown = [name for name in columns if name not in df.columns]
    if unknown:
        raise ValueError(f"Unknown columns {unknown}; the table has {df.columns}.")


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def present(column: StructField) -> str:
    """Return SQL that selects ``column``, converting NaN to null for floating-point types."""
    is_floating_point = isinstance(column.dataType, (FloatType, DoubleType))
    return (
        without_nan(quoted(column.name)) if is_floating_point else quoted(column.name)
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    return df.selectExpr(
        *(f"{present(field)} AS {quoted(field.name)}" for field in df.schema)
    )


def apply_to_columns(
    df: DataFrame, columns: Sequence[str], transformation: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``transformation`` to each of ``columns``, in place. Null and NaN inputs give null.

    The transformation can be any column-to-column function, including a ``pandas_udf``.
    """
    require_columns(df, columns)
    values = {name: F.expr(present(df.schema[name])) for name in columns}
    return df.withColumns(
        {
            name: F.when(value.isNotNull(), transformation(value))
            for name, value in values.items()
        }
    )


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop ``columns``, all of which must exist."""
    require_columns(df, columns)
    return df.drop(*columns)


def split_target(
    df: DataFrame, key: Sequence[str], target: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into feature and target DataFrames that can be joined on ``key``."""
    require_columns(df, key)
    return drop_columns(df, [target]), nan_to_null(
        df.select(*quote_identifiers([*key, target]))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union ``dfs``, prepending a ``label_column`` with the name of each row's source DataFrame."""
    return union_by_name(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def column_names_frame(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Return one row per column name, so reports list every column even for empty input."""
    return spark.sql(
        f"SELECT explode(array({', '.join(map(literal, columns))})) AS column_name"
    )


def create_local_frame(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def unpivot_numeric(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    finite_only: bool = True,
) -> DataFrame:
    """Unpivot numeric ``columns`` to long format: ``keep``, ``column_name`` and a double ``value``.

    NaN becomes null, as do infinite values if ``finite_only`` is set.
    """
    require_columns(df, [*keep, *columns])
    nullify_invalid = finite if finite_only else without_nan
    value_exprs = [
        f"{nullify_invalid(f'double({name})')} AS {name}"
        for name in quote_identifiers(columns)
    ]
    return df.selectExpr(*quote_identifiers(keep), *value_exprs).unpivot(
        quote_identifiers(keep), quote_identifiers(columns), "column_name", "value"
    )
