"""Exact measures of association between columns and of distribution shift between tables."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwash.functions.names import quote_identifiers, literal, quoted
from lotwash.functions.numbers import finite
from lotwash.operators.columns import (
    column_names_frame,
    require_columns,
    unpivot_numeric,
    union_by_name,
)
from lotwash.operators.lookup import lookup
from lotwash.operators.ranking import running_totals
from lotwash.workspace import Measured, measure


def spearman(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Spearman's ``rho`` for each pair of columns, over the rows where both are finite.

    Missing values are excluded pairwise, so a value's rank depends on the other column in the pair.
    Distinct values are therefore ranked once, with a separate count per paired column, and the
    ranks are joined back to the rows. Ties get their average rank.
    """
    require_columns(df, columns)
    names = sorted(columns)
    indices = range(len(names))
    ranked_df = df.selectExpr(
        *(f"{finite(quoted(name))} AS x{i}" for i, name in enumerate(names))
    )
    for i, ranks in _centred_rank_tables(ranked_df):
        rank_lookup = ranks.viewed(ranks.frame.drop("n_rows"))
        ranked_df = lookup(
            ranked_df, rank_lookup, [f"x{i}"], key_counts=ranks.frame
        ).drop(f"x{i}")

    def build_correlation_sql(a: int, b: int) -> str:
        rank_a, rank_b = f"rank{a}_{b}", f"rank{b}_{a}"
        sum_squares_a = f"sum({rank_a} * {rank_a}) FILTER (WHERE {rank_b} IS NOT NULL)"
        sum_squares_b = f"sum({rank_b} * {rank_b}) FILTER (WHERE {rank_a} IS NOT NULL)"
        return (
            f"struct({literal(names[a])} AS column_a, {literal(names[b])} AS column_b,"
            f" count({rank_a} * {rank_b}) AS n_rows,"
            f" try_divide(sum({rank_a} * {rank_b}), sqrt({sum_squares_a} * {sum_squares_b})) AS rho)"
        )

    correlations_sql = ", ".join(
        build_correlation_sql(a, b) for a, b in combinations(indices, 2)
    )
    return ranked_df.selectExpr(f"array({correlations_sql}) AS reports").selectExpr(
        "inline(reports)"
    )


def _centred_rank_tables(df: DataFrame) -> list[tuple[int, Measured]]:
    """Build a table of ``n_rows`` and ``rank<i>_<j>`` keyed by each column ``x<i>``, largest first."""
    indices = range(len(df.columns))
    stack_args = ", ".join(f"{i}, x{i}" for i in indices)
    counts_df = (
        df.selectExpr(
            f"stack({len(indices)}, {stack_args}) AS (column_no, value)",
            *(f"int(x{i} IS NOT NULL) AS has{i}" for i in indices),
        )
        .groupBy("column_no", "value")
        .agg(
            F.expr("count(*) AS n_rows"),
            *(F.expr(f"sum(nvl2(value, has{i}, 0)) AS n{i}") for i in indices),
        )
    )
    ranks = measure(
        running_totals(
            counts_df, ["column_no"], "value", [f"n{i}" for i in indices]
        ).selectExpr(
            "column_no",
            "value",
            "n_rows",
            *(f"n{i}_upto - (n{i} + n{i}_total) / 2 AS r{i}" for i in indices),
        ),
        **{f"size{i}": f"count_if(column_no = {i})" for i in indices},
    )

    def build_rank_table(i: int) -> Measured:
        n_rows = ranks.metrics[f"size{i}"]
        column_ranks_df = ranks.frame.where(f"column_no = {i}").selectExpr(
            f"value AS x{i}",
            "n_rows",
            *(f"r{j} AS rank{i}_{j}" for j in indices if j != i),
        )
        return Measured(
            column_ranks_df, n_rows, ranks.n_bytes * n_rows // max(ranks.n_rows, 1)
        )

    return sorted(
        ((i, build_rank_table(i)) for i in indices), key=lambda pair: -pair[1].n_rows
    )


def chi_square(
    counts_df: DataFrame, features: Sequence[str], label: str, weight: str
) -> DataFrame:
    """Compute Pearson's chi-square and Cramér's V of string features against a boolean ``label``.

    Each row of ``counts_df`` represents ``weight`` observations. Nulls are excluded per feature.
    With two classes, a level's two contingency cells reduce to one term, so empty cells need no rows.
    """
    require_columns(counts_df, [*features, label, weight])
    levels_df = (
        counts_df.unpivot(
            quote_identifiers([label, weight]),
            quote_identifiers(features),
            "column_name",
            "level",
        )
        .where("level IS NOT NULL")
        .groupBy("column_name", "level")
        .agg(
            F.expr(f"sum({quoted(weight)}) AS n"),
            F.expr(f"sum(if({quoted(label)}, {quoted(weight)}, 0)) AS hits"),
        )
    )
    # Safe to broadcast: one row per feature, regardless of input size.
    rates_df = F.broadcast(
        levels_df.groupBy("column_name").agg(F.expr("sum(hits) / sum(n) AS rate"))
    )
    term_sql = (
        "try_divide((hits - n * rate) * (hits - n * rate), n * rate * (1 - rate))"
    )
    return (
        union_by_name(
            [
                levels_df.join(rates_df, "column_name"),
                column_names_frame(counts_df.sparkSession, features),
            ]
        )
        .groupBy(F.expr("column_name AS feature"))
        .agg(
            F.expr("coalesce(sum(n), 0) AS n_rows"),
            F.expr("count(level) AS n_levels"),
            F.expr(f"if(count(level) > 1, sum({term_sql}), NULL) AS chi_square"),
        )
        .selectExpr("*", "sqrt(try_divide(chi_square, n_rows)) AS cramers_v")
    )


def union_train_test(
    train_df: DataFrame, test_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union ``columns`` of both tables, adding 0/1 source indicators ``n_train`` and ``n_test``."""
    quoted_columns = quote_identifiers(columns)
    return train_df.selectExpr(*quoted_columns, "1L AS n_train", "0L AS n_test").union(
        test_df.selectExpr(*quoted_columns, "0L", "1L")
    )


def sum_train_test_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``n_train`` and ``n_test``, grouped by ``keys``."""
    return df.groupBy(*quote_identifiers(keys)).agg(
        F.expr("sum(n_train) AS n_train"), F.expr("sum(n_test) AS n_test")
    )


def category_shift(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return train and test counts and shares per ``value`` of string ``columns``, including null.

    ``counts_df`` must have ``n_train`` and ``n_test``, as produced by ``union_train_test``.
    """
    unpivoted_df = counts_df.unpivot(
        ["n_train", "n_test"], quote_identifiers(columns), "column_name", "value"
    )
    value_counts_df = sum_train_test_counts(unpivoted_df, ["column_name", "value"])
    # Safe to broadcast: one row per column, regardless of input size.
    totals_df = F.broadcast(
        sum_train_test_counts(value_counts_df, ["column_name"]).toDF(
            "column_name", "train", "test"
        )
    )
    return value_counts_df.join(totals_df, "column_name").selectExpr(
        *value_counts_df.columns,
        "try_divide(n_train, train) AS train_share",
        "try_divide(n_test, test) AS test_share",
    )


def numeric_shift(
    train_df: DataFrame, test_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return counts, means and the exact Kolmogorov-Smirnov distance ``max_gap`` per column."""
    weights = ["n_train", "n_test"]
    values_df = unpivot_numeric(
        union_train_test(train_df, test_df, columns), columns, weights
    )
    counts_df = sum_train_test_counts(
        values_df.where("value IS NOT NULL"), ["column_name", "value"]
    )
    cumulative_df = running_totals(counts_df, ["column_name"], "value", weights)
    cdf_diff_sql = "try_divide(n_train_upto, n_train_total) - try_divide(n_test_upto, n_test_total)"
    return (
        union_by_name(
            [cumulative_df, column_names_frame(train_df.sparkSession, columns)]
        )
        .groupBy("column_name")
        .agg(
            F.expr("coalesce(sum(n_train), 0) AS n_train"),
            F.expr("coalesce(sum(n_test), 0) AS n_test"),
            F.expr("try_divide(sum(n_train * value), sum(n_train)) AS train_mean"),
            F.expr("try_divide(sum(n_test * value), sum(n_test)) AS test_mean"),
            F.expr(f"max(abs({cdf_diff_sql})) AS max_gap"),
        )
    )
