"""Impute missing or invalid numeric values with the exact median of their group."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwash.functions.names import quote_identifiers, literal, quoted
from lotwash.functions.numbers import is_finite
from lotwash.operators.columns import require_columns, union_by_name
from lotwash.operators.lookup import lookup
from lotwash.operators.quantiles import quantiles
from lotwash.operators.tally import Tally, tally
from lotwash.workspace import Measured, measure

MEDIAN_COLUMN = "group_median"


def group_medians(
    df: DataFrame, column: str, by: Sequence[str], weight: str | None = None
) -> Measured:
    """Compute ``group_median`` for each group that has values. Null is a valid grouping key."""
    counts = tally(df, [column], by, finite_only=False, weight=weight)
    return measure(
        quantiles(counts, {MEDIAN_COLUMN: 0.5}).select(
            *quote_identifiers(by), MEDIAN_COLUMN
        )
    )


def overall_median(df: DataFrame, column: str) -> float | None:
    """Return the median of the entire column, or None if it has no values."""
    row = quantiles(
        tally(df, [column], finite_only=False), {MEDIAN_COLUMN: 0.5}
    ).first()
    return None if row is None else row[MEDIAN_COLUMN]


def impute(
    df: DataFrame,
    column: str,
    medians: Measured | DataFrame,
    keep: str,
    flag: str | None = None,
) -> DataFrame:
    """Replace ``column`` with its group median, except where the SQL condition ``keep`` is true.

    ``medians`` is the output of ``group_medians``, possibly computed on another table or saved
    earlier. The replacement is null if the group has no median. ``flag`` names an optional
    indicator column that is true where a median was imputed.
    """
    medians = measure(medians) if isinstance(medians, DataFrame) else medians
    by = [name for name in medians.frame.columns if name != MEDIAN_COLUMN]
    require_columns(df, [column, *by])
    updates = {column: F.expr(f"if({keep}, {quoted(column)}, {MEDIAN_COLUMN})")}
    if flag:
        updates[flag] = F.expr(f"({keep}) IS NOT TRUE AND {MEDIAN_COLUMN} IS NOT NULL")
    return (
        lookup(df, medians, by, null_matches=True)
        .withColumns(updates)
        .drop(MEDIAN_COLUMN)
    )


class MedianImputer:
    """Impute columns with the exact median of their valid values, falling back to coarser groups.

    ``valid_conditions`` maps each column to the SQL condition that its finite values must satisfy.
    Values in ``integer_cols`` must also be whole numbers, and their medians are rounded down.

    Grouping starts with all of ``by``, then uses progressively shorter prefixes of it, and finally
    the whole table. A row is excluded from any level at which one of its grouping keys is null.
    """

    def __init__(
        self,
        train: DataFrame,
        valid_conditions: Mapping[str, str],
        by: Sequence[str],
        integer_cols: Collection[str] = (),
    ):
        self._whole = integer_cols
        self._levels = [by[:n] for n in range(len(by), -1, -1)]
        self._valid = {
            name: f"({condition}) AND {is_finite(quoted(name))}"
            + (
                f" AND {quoted(name)} = rint({quoted(name)})"
                if name in integer_cols
                else ""
            )
            for name, condition in valid_conditions.items()
        }
        counts = tally(self._blanked(train), list(valid_conditions), by)
        level_counts = union_by_name(
            counts.frame.dropna(subset=[*level, "value"]).drop(*by[len(level) :])
            for level in self._levels
        )
        grouped = level_counts.groupBy(*quote_identifiers(counts.groups), "value")
        rollup = measure(grouped.agg(F.expr("sum(weight) AS weight")))
        medians = quantiles(
            Tally(rollup.frame, counts.groups, rollup.n_rows), {MEDIAN_COLUMN: 0.5}
        )
        pivot_sql = ", ".join(
            f"max(if(column_name = {literal(n)}, {MEDIAN_COLUMN}, NULL))"
            for n in valid_conditions
        )
        self._medians = measure(
            medians.groupBy(*quote_identifiers(by)).agg(
                F.expr(f"array({pivot_sql}) AS _medians")
            )
        )

    def apply(self, df: DataFrame, report_col: str) -> DataFrame:
        """Impute missing or invalid values and list each row's imputed columns in ``report_col``."""
        masked_df, by = self._blanked(df), self._levels[0]
        for n, level in enumerate(self._levels):
            level_filters = [
                f"{quoted(name)} IS {'NOT' * (name in level)} NULL" for name in by
            ]
            level_medians = self._medians.frame.where(" AND ".join(level_filters))
            if level:
                lookup_df = level_medians.selectExpr(
                    *quote_identifiers(level), f"_medians AS _medians{n}"
                )
                masked_df = lookup(masked_df, self._medians.viewed(lookup_df), level)
            else:
                global_medians = [row["_medians"] for row in level_medians.take(1)] or [
                    None
                ]
                masked_df = masked_df.withColumn(
                    f"_medians{n}", F.lit(global_medians[0]).cast("array<double>")
                )
        imputed_values, imputed_names = {}, []
        for i, name in enumerate(self._valid):
            median = F.coalesce(
                *(F.col(f"_medians{n}")[i] for n in range(len(self._levels)))
            )
            median = (
                median - F.pmod(median, F.lit(1)) if name in self._whole else median
            )
            imputed_values[name] = F.coalesce(quoted(name), median)
            imputed_names.append(
                F.when(F.isnull(quoted(name)) & median.isNotNull(), name)
            )
        imputed_df = masked_df.withColumns(
            {**imputed_values, report_col: F.concat_ws(",", *imputed_names)}
        )
        return imputed_df.select(*quote_identifiers([*df.columns, report_col]))

    def _blanked(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: F.expr(f"if({sql}, {quoted(name)}, NULL)")
                for name, sql in self._valid.items()
            }
        )
