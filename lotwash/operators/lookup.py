"""Shared lookup joins that choose a strategy based on table size and key skew."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwash.functions.names import quote_identifiers, join_identifiers, quoted
from lotwash.session import SHUFFLE_PARTITIONS
from lotwash.workspace import Measured, checkpoint, measure

# A key with more input rows or joined rows than this is hot, and is not joined in a single task.
HOT_KEY_ROWS = 100_000

# Maximum number of hot keys. Any further key accounts for less than 1/10,000 of the join's work.
MAX_HOT_KEYS = 10_000

# A stream's hot keys are not known in advance, so every key is salted into this many buckets.
STREAM_SALTS = 32

# Maximum number of 64-bit words in the ``sparse_lookup`` Bloom filter, so that it can be broadcast.
# Above ``_MAX_KEYS_PER_CELL`` keys per word, most rows would pass the filter, so it is skipped.
FILTER_CELLS = 1 << 21
_MAX_KEYS_PER_CELL = 32

# Maximum number of values for which ``with_memoized_columns`` precomputes results.
MEMO_ENTRIES = 20_000


def lookup(
    rows: DataFrame,
    table: Measured | DataFrame,
    on: Sequence[str],
    how: str = "left",
    null_matches: bool = False,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table`` on the columns ``on``, as a left, inner, semi or anti join.

    ``table`` is measured first and broadcast if it fits, which avoids shuffling ``rows``.
    Otherwise only its entries for hot keys are broadcast or, if those are also too large, the hot
    keys are salted across several tasks. All other rows use a regular shuffle join.

    ``null_matches`` makes the join null-safe. If ``key_counts`` (the keys of ``rows`` with their
    ``n_rows``) is provided, hot keys are always salted, so ``rows`` is scanned only once.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"A lookup is a left, inner, semi or anti join, not {how!r}.")
    if isinstance(table, DataFrame):
        table = measure(table)

    def join(
        left_df: DataFrame, right_table: Measured, keys: Sequence[str] = on
    ) -> DataFrame:
        if not null_matches:
            return left_df.join(right_table.joinable, list(keys), how)
        return null_safe_join(left_df, right_table.joinable, keys, how)

    def salted_join(n_salts_sql: str) -> DataFrame:
        return join(*_add_salt(rows, table, n_salts_sql), [*on, "_salt"]).drop("_salt")

    if table.fits_broadcast:
        return join(rows, table)
    if rows.isStreaming:
        return salted_join(str(STREAM_SALTS))
    salt_counts = _find_hot_keys(rows, table.frame, on, key_counts)
    if not salt_counts:
        return join(rows, table)
    key_hash = f"xxhash64({join_identifiers(on)})"
    is_hot = (
        f"{key_hash} IN ({', '.join(f'{hash_value}L' for hash_value in salt_counts)})"
    )
    map_entries = ", ".join(
        f"{hash_value}L, {count}" for hash_value, count in salt_counts.items()
    )
    n_salts_sql = f"if({is_hot}, map({map_entries})[{key_hash}], 1)"
    if key_counts is not None:
        return salted_join(n_salts_sql)
    hot_entries = measure(table.frame.where(is_hot))
    if not hot_entries.fits_broadcast:
        return salted_join(n_salts_sql)
    hot_df = join(rows.where(is_hot), hot_entries)
    return hot_df.unionByName(join(rows.where(f"NOT ({is_hot})"), table))


def sparse_lookup(
    rows: DataFrame, table: Measured | DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a ``lookup`` optimized for wide, mostly unmatched rows. Join key types must match.

    If ``table`` is too large to broadcast, a Bloom filter of its keys is broadcast instead, and the
    rows that it rules out are not shuffled.
    """
    if isinstance(table, DataFrame):
        table = measure(table)
    if table.fits_broadcast or table.n_rows > FILTER_CELLS * _MAX_KEYS_PER_CELL:
        return lookup(rows, table, on, how)
    key_hash = f"xxhash64({join_identifiers(on)}) AS _hash"
    word_index = f"pmod(shiftright(_hash, 18), {min(FILTER_CELLS, table.n_rows // 4 + 1)}) AS _cell"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
    )
    keys_df = table.frame.selectExpr(key_hash, word_index)
    bloom_df = checkpoint(
        keys_df.groupBy("_cell").agg(F.expr(f"bit_or({bitmask}) AS _bits"))
    )
    probe_df = rows.selectExpr("*", key_hash, word_index).join(
        F.broadcast(bloom_df), "_cell", "left"
    )
    might_match = F.expr(f"(~_bits & ({bitmask})) <=> 0")
    columns = quote_identifiers(rows.columns)
    joined_df = lookup(probe_df.where(might_match).select(*columns), table, on, how)
    if how in ("inner", "semi"):
        return joined_df
    return joined_df.unionByName(
        probe_df.where(~might_match).select(*columns), allowMissingColumns=True
    )


def with_memoized_columns(
    df: DataFrame, column: str, outputs: Mapping[str, Column]
) -> DataFrame:
    """Add expensive ``outputs`` that depend only on the string ``column``.

    Results for the most frequent values are computed once and joined; the rest are computed per row.
    """
    counts_df = df.groupBy(quoted(column)).agg(F.expr("count(*) AS _uses"))
    repeated = measure(counts_df.where("_uses > 1"), uses="coalesce(sum(_uses), 0)")
    frequent_df = repeated.frame.where(
        f"_uses * {MEMO_ENTRIES} >= {repeated.metrics['uses']}"
    )
    results = F.struct(*(output.alias(name) for name, output in outputs.items()))
    joined_df = lookup(
        df, frequent_df.select(quoted(column), results.alias("_memo")), [column]
    )
    return joined_df.withColumn("_memo", F.coalesce("_memo", results)).select(
        *quote_identifiers(df.columns), "_memo.*"
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality, keeping the key columns from ``left``."""
    key_aliases = {name: f"_right_key_{i}" for i, name in enumerate(on)}
    condition = " AND ".join(
        f"{quoted(name)} <=> {alias}" for name, alias in key_aliases.items()
    )
    joined_df = left.join(right.withColumnsRenamed(key_aliases), F.expr(condition), how)
    return joined_df.drop(*key_aliases.values())


def _add_salt(
    rows: DataFrame, table: Measured, n_salts_sql: str
) -> tuple[DataFrame, Measured]:
    """Give each row a ``_salt`` in ``[0, n_salts_sql)`` and replicate ``table`` for every salt."""
    replicated_df = table.frame.selectExpr(
        "*", f"explode(sequence(0L, {n_salts_sql} - 1)) AS _salt"
    )
    hashable_cols = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    # Include the partition ID so that even identical rows can get different salts.
    row_hash = f"xxhash64({join_identifiers(hashable_cols)}, spark_partition_id())"
    salted_df = rows.selectExpr("*", f"pmod({row_hash}, {n_salts_sql}) AS _salt")
    return salted_df, Measured(replicated_df, table.n_rows, table.n_bytes)


def _find_hot_keys(
    rows: DataFrame, table: DataFrame, on: Sequence[str], key_counts: DataFrame | None
) -> dict[int, int]:
    """Map the hash of each hot key to the number of tasks to split it across.

    Hashing keeps the result small regardless of key length.
    """
    for name in on:
        if rows.schema[name].dataType != table.schema[name].dataType:
            raise ValueError(
                f"Key {name!r} must have the same type on both sides of a lookup."
            )
    key_hash = f"xxhash64({join_identifiers(on)}) AS key_hash"
    source_df, weight = (rows, "1L") if key_counts is None else (key_counts, "n_rows")
    hot_keys = (
        source_df.selectExpr(key_hash, f"{weight} AS n_rows", "0L AS n_entries")
        .union(table.selectExpr(key_hash, "0L", "1L"))
        .groupBy("key_hash")
        .agg(F.expr("double(sum(n_rows)) * greatest(sum(n_entries), 1) AS work"))
        .where(f"work > {HOT_KEY_ROWS}")
        .orderBy(F.desc("work"))
        .take(MAX_HOT_KEYS)
    )
    n_tasks = int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    return {
        hash_value: min(n_tasks, math.ceil(cost / HOT_KEY_ROWS))
        for hash_value, cost in hot_keys
    }
