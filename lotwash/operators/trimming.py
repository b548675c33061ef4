"""Iterative outlier removal with Tukey's fences, repeated until no outliers remain."""

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame

from lotwash.operators.columns import create_local_frame
from lotwash.operators.distribution import FENCE_REACH
from lotwash.operators.ranking import running_totals
from lotwash.operators.tally import tally
from lotwash.workspace import ScratchSpace, run_concurrently

_SCHEMA = (
    "column_name string, n_rounds int, n_kept bigint, n_removed bigint,"
    " min_kept double, max_kept double"
)


@dataclass(frozen=True)
class _ValueRange:
    """The values from ``lowest`` to ``highest``, covering ranks ``start`` to ``stop - 1``."""

    start: int
    stop: int
    lowest: float
    highest: float


def trim_until_stable(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the range left after iterative outlier removal for each column with finite values.

    The retained values are always contiguous in sort order, so the table is scanned and ranked only
    once. Each round looks up a few values in the sorted counts, with filters that skip most files.
    """
    spark = df.sparkSession
    counts = tally(df, columns).frame.where("value IS NOT NULL")
    rank_ranges = running_totals(
        counts, ["column_name"], "value", ["weight"]
    ).selectExpr(
        "column_name", "value", "weight_upto - weight AS start", "weight_upto AS stop"
    )
    with ScratchSpace(spark) as scratch:
        ranked = scratch.stage(rank_ranges)
        results = run_concurrently(
            spark, [partial(_trim_column, ranked, name) for name in columns]
        )
    return create_local_frame(spark, [row for row in results if row], _SCHEMA)


def _trim_column(ranked: DataFrame, name: str) -> tuple | None:
    entries = ranked.where(ranked.column_name == name)
    full_range = value_range = _find_value_range(entries, -math.inf, math.inf)
    if full_range is None:
        return None
    n_rounds = 0
    while True:
        q1, q3 = _outer_quartiles(entries, value_range)
        fence_lo = q1 - FENCE_REACH * (q3 - q1)
        fence_hi = q3 + FENCE_REACH * (q3 - q1)
        if fence_lo <= value_range.lowest and value_range.highest <= fence_hi:
            start, stop, min_kept, max_kept = astuple(value_range)
            return (
                name,
                n_rounds,
                stop - start,
                full_range.stop - (stop - start),
                min_kept,
                max_kept,
            )
        value_range = _find_value_range(
            entries,
            max(fence_lo, value_range.lowest),
            min(fence_hi, value_range.highest),
        )
        n_rounds += 1


def _find_value_range(
    entries: DataFrame, lower_bound: float, upper_bound: float
) -> _ValueRange | None:
    in_range = entries.where(
        f"value BETWEEN double('{lower_bound}') AND double('{upper_bound}')"
    )
    row = in_range.selectExpr(
        "min(start)", "max(stop)", "min(value)", "max(value)"
    ).first()
    return None if row[0] is None else _ValueRange(*row)


def _outer_quartiles(entries: DataFrame, value_range: _ValueRange) -> list[float]:
    """Compute the first and third quartiles of ``value_range``, collecting at most four rows."""
    positions = [
        divmod(quarters * (value_range.stop - value_range.start - 1), 4)
        for quarters in (1, 3)
    ]
    ranks = {
        value_range.start + rank + offset for rank, _ in positions for offset in (0, 1)
    }
    rows = entries.where(
        " OR ".join(f"(start <= {r} AND stop > {r})" for r in ranks)
    ).collect()
    value_by_rank = {
        r: row.value for row in rows for r in ranks if row.start <= r < row.stop
    }

    def interpolate(rank: int, quarters: int) -> float:
        lower = value_by_rank[rank]
        upper = value_by_rank[rank + 1 if quarters else rank]
        return (
            lower
            if lower == upper
            else lower * (1 - quarters / 4) + upper * (quarters / 4)
        )

    return [
        interpolate(value_range.start + rank, quarters) for rank, quarters in positions
    ]
