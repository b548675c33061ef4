"""Row numbers and running totals over a whole table, without a window over an entire group.

Rows are range partitioned by sort order. Each partition computes local results, which are then
offset by the totals of the preceding partitions. The partitioned data is checkpointed because Spark
picks range boundaries by random sampling and would pick different ones on recomputation.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwash.functions.names import quote_identifiers, join_identifiers
from lotwash.operators.lookup import lookup
from lotwash.workspace import checkpoint, measure

# The lower 33 bits of monotonically_increasing_id() are the row's index within its partition.
_POSITION_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}L"


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global, 1-based row number as ``output_col``, following ``order_by``.

    End ``order_by`` with a unique column so that a frequent value can span several partitions.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"{_POSITION_IN_PARTITION} AS _position",
        )
    )
    sizes = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    return partitioned_df.withColumn(
        output_col, F.expr(f"{offset_sql} + _position")
    ).drop("_range", "_position")


def running_totals(
    df: DataFrame, group_cols: Sequence[str], order_col: str, weight_cols: Sequence[str]
) -> DataFrame:
    """Add ``<weight>_upto`` and ``<weight>_total`` for each of ``weight_cols``.

    The first is the cumulative sum by ``order_col``, including the current row; the second is the
    group total. ``order_col`` must be unique within each group of ``group_cols``.
    """
    columns = quote_identifiers(df.columns)
    partitioned = measure(
        df.repartitionByRange(*quote_identifiers([*group_cols, order_col])).selectExpr(
            "*", "spark_partition_id() AS _range"
        ),
        last_range="max(_range)",
    )
    group_window = f"PARTITION BY {join_identifiers(group_cols)}"
    running_window = f"{group_window}, _range ORDER BY {join_identifiers([order_col])} ROWS UNBOUNDED PRECEDING"
    if not partitioned.metrics["last_range"]:
        return partitioned.frame.selectExpr(
            *columns,
            *(f"sum({w}) OVER ({running_window}) AS {w}_upto" for w in weight_cols),
            *(
                f"sum({w}) OVER ({group_window}, _range) AS {w}_total"
                for w in weight_cols
            ),
        )
    offset_keys = [*group_cols, "_range"]
    offsets_df = (
        partitioned.frame.groupBy(*quote_identifiers(offset_keys))
        .agg(*(F.expr(f"sum({w}) AS {w}") for w in weight_cols))
        .selectExpr(
            *quote_identifiers(offset_keys),
            *(
                f"sum({w}) OVER ({group_window} ORDER BY _range) - {w} AS {w}_before"
                for w in weight_cols
            ),
            *(f"sum({w}) OVER ({group_window}) AS {w}_total" for w in weight_cols),
        )
    )
    return lookup(
        partitioned.frame, offsets_df, offset_keys, null_matches=True
    ).selectExpr(
        *columns,
        *(
            f"{w}_before + sum({w}) OVER ({running_window}) AS {w}_upto"
            for w in weight_cols
        ),
        *(f"{w}_total" for w in weight_cols),
    )
