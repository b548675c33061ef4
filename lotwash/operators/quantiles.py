"""Exact, linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task, so it is used only when
the frequency table (``Tally``) is known to be small. Otherwise, values are binned into buckets
(cells), and only the buckets containing a target rank are split further, until each is small enough
to sort. Either way, each task processes a bounded number of entries per group.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwash.functions.names import quote_identifiers, join_identifiers
from lotwash.operators.lookup import lookup
from lotwash.operators.tally import Tally
from lotwash.workspace import Measured, measure

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# Maximum number of frequency table entries to sort in a single task.
MAX_SORTED_ENTRIES = 200_000

# Sub-buckets per split. An initial bucket spans fewer than 2^48 doubles, so three splits suffice.
CELL_CUTS = 4096

# Initial buckets are 1.6% wide on a log scale, so the data's range need not be known in advance.
_FIRST_CELL = "if(value = 0, 0D, signum(value) * (rint(64 * ln(abs(value))) + 50000))"


def quantiles(
    tally: Tally, probabilities: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Return one row per group with non-null values, and one column per named probability.

    The quantile for probability p is at zero-based position p * (n - 1) of the sorted values.
    """
    group_cols = quote_identifiers(tally.groups)
    if _is_small(tally):
        grouped = tally.frame.where("value IS NOT NULL").groupBy(*group_cols)
        return grouped.agg(F.expr(_percentile_sql(probabilities))).selectExpr(
            *group_cols, *_unpack_percentiles(probabilities)
        )
    quantile_exprs = [
        F.expr(f"{_quantile_sql(p)} AS {name}") for name, p in probabilities.items()
    ]
    return (
        _filter_near_ranks(tally, probabilities)
        .groupBy(*group_cols)
        .agg(*quantile_exprs)
    )


def with_quartiles(tally: Tally) -> DataFrame:
    """Add the group's ``q1``, ``q2`` and ``q3`` to every entry of the frequency table."""
    if _is_small(tally):
        quartiles_sql = _percentile_sql(
            QUARTILES, over=f"OVER (PARTITION BY {join_identifiers(tally.groups)})"
        )
        return tally.frame.selectExpr("*", quartiles_sql).selectExpr(
            *quote_identifiers(tally.frame.columns), *_unpack_percentiles(QUARTILES)
        )
    return lookup(tally.frame, quantiles(tally), tally.groups, null_matches=True)


def _is_small(tally: Tally) -> bool:
    return tally.n_entries <= MAX_SORTED_ENTRIES


def _percentile_sql(probabilities: Mapping[str, float], over: str = "") -> str:
    probabilities_sql = ", ".join(f"{p}D" for p in probabilities.values())
    return f"percentile(value, array({probabilities_sql}), weight) {over} AS _found"


def _unpack_percentiles(probabilities: Mapping[str, float]) -> list[str]:
    return [f"_found[{i}] AS {name}" for i, name in enumerate(probabilities)]


def _quantile_sql(probability: float) -> str:
    """Build a SQL aggregate for a quantile from the cumulative count ``upto`` and group ``total``."""
    position = f"{probability}D * (total - 1)"
    lower = f"min(if(upto > floor({position}), value, NULL))"
    upper = f"min(if(upto > ceil({position}), value, NULL))"
    fraction = f"min({position} - floor({position}))"
    return f"if({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"


def _filter_near_ranks(tally: Tally, probabilities: Mapping[str, float]) -> DataFrame:
    """Return only the entries near the target ranks, with ``upto`` and ``total`` columns."""
    group_cols = quote_identifiers(tally.groups)
    entries_df = tally.frame.where("value IS NOT NULL").selectExpr(
        *group_cols, "value", "weight", f"{_FIRST_CELL} AS first_cell"
    )

    def get_bucket_entries(buckets: Measured) -> DataFrame:
        join_keys = [*tally.groups, "first_cell"]
        candidates_df = lookup(
            entries_df, buckets, join_keys, how="inner", null_matches=True
        )
        return candidates_df.where("value BETWEEN cell_lo AND cell_hi")

    def select_target_buckets(buckets_df: DataFrame) -> Measured:
        """Rank buckets within their parent bucket and keep those containing a target rank."""
        parent_window = f"PARTITION BY {', '.join(group_cols)}, before ORDER BY cell_lo"
        contains_rank = " OR ".join(
            f"(before <= ceil({p}D * (total - 1)) AND before + weight > floor({p}D * (total - 1)))"
            for p in probabilities.values()
        )
        rank_offset = F.expr(f"before + sum(weight) OVER ({parent_window}) - weight")
        target_df = (
            buckets_df.withColumn("before", rank_offset)
            .where(contains_rank)
            .drop("weight", "cut")
        )
        return measure(
            target_df, most_entries="max(if(cell_lo < cell_hi, n_entries, 0))"
        )

    bucket_aggs = [
        F.expr("min(value) AS cell_lo"),
        F.expr("max(value) AS cell_hi"),
        F.expr("sum(weight) AS weight"),
        F.expr("count(*) AS n_entries"),
    ]
    total_sql = f"sum(weight) OVER (PARTITION BY {', '.join(group_cols)}) AS total"
    initial_buckets_df = entries_df.groupBy(*group_cols, "first_cell").agg(*bucket_aggs)
    buckets = select_target_buckets(
        initial_buckets_df.selectExpr("*", "0L AS before", total_sql)
    )
    while (buckets.metrics["most_entries"] or 0) > MAX_SORTED_ENTRIES:
        sub_bucket = F.expr(
            f"rint(try_divide(value - cell_lo, cell_hi - cell_lo) * {CELL_CUTS}) AS cut"
        )
        grouped = get_bucket_entries(buckets).groupBy(
            *group_cols, "first_cell", "before", "total", sub_bucket
        )
        buckets = select_target_buckets(grouped.agg(*bucket_aggs))
    bucket_window = f"PARTITION BY {', '.join(group_cols)}, before ORDER BY value ROWS UNBOUNDED PRECEDING"
    return get_bucket_entries(buckets).selectExpr(
        *group_cols,
        "value",
        "total",
        f"before + sum(weight) OVER ({bucket_window}) AS upto",
    )
