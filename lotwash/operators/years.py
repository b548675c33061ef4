"""Profiling of the registration year column."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwash.functions.numbers import finite
from lotwash.listings import COLLECTION_YEAR, IS_NEARLY_NEW
from lotwash.operators import distribution
from lotwash.operators.distribution import FENCE_HI, FENCE_LO
from lotwash.operators.lookup import lookup
from lotwash.operators.quantiles import with_quartiles
from lotwash.operators.tally import Tally
from lotwash.workspace import measure


def year_plot_builders(year_counts: Tally) -> dict[str, Callable[[], DataFrame]]:
    """Return callables that compute the data for the histogram, density curve and box plot."""
    return {
        "year_histogram": lambda: distribution.histogram(year_counts).drop(
            "column_name"
        ),
        "year_density": lambda: distribution.density(year_counts).drop("column_name"),
        "year_box": lambda: distribution.box_summary(year_counts).drop("column_name"),
    }


class YearProfiler:
    """Builds all registration year reports from a single scan of ``listings``."""

    def __init__(self, listings: DataFrame):
        counts = measure(
            listings.groupBy(F.expr(f"{finite('reg_year')} AS value")).agg(
                F.expr("'reg_year' AS column_name"),
                F.expr("count(*) AS weight"),
                F.expr(f"count_if({IS_NEARLY_NEW}) AS n_nearly_new"),
            )
        )
        self.counts = Tally(counts.frame, ["column_name"], counts.n_rows)

    def per_year(self) -> DataFrame:
        """Return counts, bin and flags per finite year, plus one row for all other listings."""
        ranges = distribution.bin_ranges(self.counts.frame, self.counts.groups)
        return lookup(with_quartiles(self.counts), ranges, ["column_name"]).selectExpr(
            "value AS reg_year",
            "weight AS n_rows",
            "n_nearly_new",
            f"{distribution.bin_index_sql()} AS bin_no",
            f"(value < {FENCE_LO} OR value > {FENCE_HI}) IS TRUE AS is_outlier",
            f"(value > {COLLECTION_YEAR}) IS TRUE AS is_future",
        )
