"""Value counts for numeric columns.

One scan builds the frequency table; quantiles, histograms, densities and box plots then read only
that table. Counts are partially aggregated before the shuffle, so a skewed value or group costs no
more than a rare one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwash.functions.names import quote_identifiers, quoted
from lotwash.operators.columns import column_names_frame, unpivot_numeric
from lotwash.workspace import measure


@dataclass(frozen=True)
class Tally:
    """A materialized frequency table of ``n_entries`` rows: ``groups``, ``value`` and ``weight``.

    The row with a null value holds a group's missing-value count.
    """

    frame: DataFrame
    groups: list[str]
    n_entries: int

    def where(self, condition: str) -> "Tally":
        """Filter the entries by a SQL condition, keeping ``n_entries`` as an upper bound."""
        return Tally(self.frame.where(condition), self.groups, self.n_entries)


def tally(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    finite_only: bool = True,
    weight: str | None = None,
) -> Tally:
    """Count the values of each of ``columns`` within each group of ``by``.

    The result is grouped by ``by`` and ``column_name``. NaN is treated as missing, as are
    infinities if ``finite_only`` is set. ``weight`` names a column holding the number of rows that
    each input row represents.
    """
    group_cols = [*by, "column_name"]
    weighted_df = df.withColumn("_weight", F.expr(quoted(weight) if weight else "1L"))
    unpivoted_df = unpivot_numeric(
        weighted_df, columns, [*by, "_weight"], finite_only
    ).selectExpr(*quote_identifiers(group_cols), "value", "_weight AS weight")
    if not by:
        placeholders = column_names_frame(df.sparkSession, columns)
        unpivoted_df = unpivoted_df.union(
            placeholders.selectExpr("*", "double(NULL)", "0L")
        )
    counts = measure(
        unpivoted_df.groupBy(*quote_identifiers(group_cols), "value").agg(
            F.expr("sum(weight) AS weight")
        )
    )
    return Tally(counts.frame, group_cols, counts.n_rows)
