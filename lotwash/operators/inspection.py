"""Numeric column profiling for tables of any schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType, StructField

from lotwash.operators import distribution
from lotwash.operators.columns import unpivot_numeric, union_labelled
from lotwash.operators.profile import STATISTICS
from lotwash.operators.tally import Tally
from lotwash.workspace import measure

_COLUMN_KEY = ["table_name", "column_name"]
_NUMERIC_TYPES = (IntegralType, FloatType, DoubleType)


class NumericProfiler:
    """Profile the finite values of ``columns`` in each of the ``tables`` that contains them.

    By default, all integer and floating-point columns are profiled.
    """

    def __init__(self, tables: Mapping[str, DataFrame], columns: Sequence[str] = ()):
        if unknown_cols := set(columns).difference(
            *(table.columns for table in tables.values())
        ):
            raise ValueError(f"No table has the columns {sorted(unknown_cols)}.")

        def is_selected(field: StructField) -> bool:
            return (
                field.name in columns
                if columns
                else isinstance(field.dataType, _NUMERIC_TYPES)
            )

        unpivoted = {
            name: unpivot_numeric(table, selected_cols)
            for name, table in tables.items()
            if (
                selected_cols := [
                    field.name for field in table.schema if is_selected(field)
                ]
            )
        }
        if not unpivoted:
            raise ValueError("The tables have no numeric column.")
        self._values = union_labelled(unpivoted, "table_name").where(
            "value IS NOT NULL"
        )

    def bins(self) -> DataFrame:
        """Return each non-empty column's histogram joined with its summary and box plot statistics."""
        value_counts = measure(
            self._values.groupBy(*_COLUMN_KEY, "value").agg(
                F.expr("count(*) AS weight")
            )
        )
        counts = Tally(value_counts.frame, _COLUMN_KEY, value_counts.n_rows)
        summaries = distribution.summarize(counts, **distribution.BOX_PARTS).selectExpr(
            *_COLUMN_KEY, "n_present AS n_values", *STATISTICS, *distribution.BOX_PARTS
        )
        return distribution.histogram(counts).join(summaries, _COLUMN_KEY)

    def densities(self) -> DataFrame:
        """Return the density curve of each column with at least two distinct values."""
        return distribution.binned_density(self._values, _COLUMN_KEY)
