"""Approximate column profiling with mergeable sketches: one scan, and only sketches are shuffled.

Every task emits a sketch, so a very large table produces too many for a single reducer. They are
merged in two stages instead: within a fixed number of buckets, then across the buckets.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwash.functions.names import quote_identifiers, literal
from lotwash.operators.columns import (
    column_names_frame,
    present,
    require_columns,
    union_by_name,
    union_labelled,
)

N_MERGE_BUCKETS = 1024

# 2^14 HyperLogLog registers give a standard error below 1%.
_HLL_LOG_REGISTERS = 14

# A KLL sketch of size k has a rank error below 3 / k with 99% confidence; 10 / k is near certain.
_KLL_ERROR = 10

# A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count.
_FREQUENT_ITEMS_ERROR = 3.5


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    rank_error: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Estimate the named quantiles per group and column, with exact ``n_present``, min and max.

    Each quantile is an observed value with a normalized rank error of at most ``rank_error``.
    """
    sketch_size = math.ceil(_KLL_ERROR / rank_error)

    def build_agg_sql(value_sql: str) -> str:
        return (
            f"double(min({value_sql})) AS lowest, double(max({value_sql})) AS highest,"
            f" kll_sketch_agg_double(double({value_sql}), {sketch_size}) AS sketch"
        )

    ranks_sql = f"array({', '.join(f'{p}D' for p in probabilities.values())})"
    estimates = f"kll_sketch_get_quantile_double(kll_merge_agg_double(sketch, {sketch_size}), {ranks_sql})"
    return (
        _build_partial_sketches(df, columns, build_agg_sql, by)
        .groupBy(*quote_identifiers(by), "column_name")
        .agg(
            F.expr("sum(n_present) AS n_present"),
            F.expr("min(lowest) AS min_value"),
            *(
                F.expr(f"if(sum(n_present) > 0, {estimates}[{i}], NULL) AS {name}")
                for i, name in enumerate(probabilities)
            ),
            F.expr("max(highest) AS max_value"),
        )
    )


def approx_distinct_counts(
    datasets: Mapping[str, DataFrame], together: str
) -> DataFrame:
    """Estimate ``n_distinct`` for each common column, per dataset and for all datasets combined.

    Missing values count as one distinct value. The combined estimate is labelled ``together`` and
    merges the sketches instead of rescanning.
    """
    dfs = list(datasets.values())
    common_columns = [
        name for name in dfs[0].columns if all(name in df.columns for df in dfs)
    ]

    def build_agg_sql(value_sql: str) -> str:
        return f"hll_sketch_agg(xxhash64({value_sql}), {_HLL_LOG_REGISTERS}) AS sketch"

    sketches = {
        name: _build_partial_sketches(df, common_columns, build_agg_sql)
        for name, df in datasets.items()
    }
    return (
        union_labelled(sketches, "source")
        .withColumn("dataset", F.expr(f"explode(array(source, {literal(together)}))"))
        .groupBy("dataset", "column_name")
        .agg(
            F.expr("sum(n_present) AS n_present"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS n_distinct"),
        )
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float, share_error: float
) -> DataFrame:
    """Return every ``spelling`` making up at least ``min_share`` of a column's non-missing values.

    Values with a share below ``min_share - share_error`` are never returned, and ``n_estimated`` is
    off by at most ``share_error / 2`` of the total, regardless of row order.
    """
    if not 0 < share_error < min_share:
        raise ValueError("share_error must lie between 0 and min_share.")
    top_k = math.ceil(1 / (min_share - share_error))
    n_counters = max(top_k, math.ceil(2 * _FREQUENT_ITEMS_ERROR / share_error))

    def build_agg_sql(value_sql: str) -> str:
        return (
            f"approx_top_k_accumulate(string({value_sql}), {n_counters})"
            f" FILTER (WHERE {value_sql} IS NOT NULL) AS sketch"
        )

    merged_sketch = f"approx_top_k_combine(sketch, {n_counters})"
    return (
        _build_partial_sketches(df, columns, build_agg_sql)
        .where("n_present > 0")
        .groupBy("column_name")
        .agg(
            F.expr("sum(n_present) AS total"),
            F.expr(f"approx_top_k_estimate({merged_sketch}, {top_k}) AS leaders"),
        )
        .selectExpr(
            "column_name", "total", "inline(leaders) AS (spelling, n_estimated)"
        )
        .where(f"n_estimated >= {min_share - share_error / 2}D * total")
        .drop("total")
    )


def _build_partial_sketches(
    df: DataFrame,
    columns: Sequence[str],
    build_agg_sql: Callable[[str], str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_present`` and the ``build_agg_sql`` aggregates per group, bucket and column.

    Without grouping columns, each column also gets a placeholder row with no sketch, so that it
    still appears if the table is empty.
    """
    require_columns(df, [*by, *columns])
    value_exprs = {name: present(df.schema[name]) for name in columns}
    agg_structs = ", ".join(
        f"struct({literal(name)} AS column_name, count({value_sql}) AS n_present, {build_agg_sql(value_sql)})"
        for name, value_sql in value_exprs.items()
    )
    sketches = (
        df.select(*quote_identifiers([*by, *columns]))
        .selectExpr("*", f"spark_partition_id() % {N_MERGE_BUCKETS} AS _lane")
        .groupBy(*quote_identifiers(by), "_lane")
        .agg(F.expr(f"array({agg_structs}) AS reports"))
        .selectExpr(*quote_identifiers(by), "inline(reports)")
    )
    if by:
        return sketches
    placeholders = column_names_frame(df.sparkSession, columns).selectExpr(
        "*", "0L AS n_present"
    )
    return union_by_name([sketches, placeholders])
