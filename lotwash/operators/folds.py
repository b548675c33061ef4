"""Fold assignment for cross-validation."""

from pyspark.sql import DataFrame

from lotwash.functions.names import quoted

N_FOLDS = 5
SEED = 42


def with_folds(
    df: DataFrame, key: str, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``fold_no``. Hashing ``key`` keeps it stable across retries and repartitioning."""
    fold_no = f"int(pmod(xxhash64({seed}, {quoted(key)}), {n_folds}))"
    return df.selectExpr("*", f"{fold_no} AS fold_no")
