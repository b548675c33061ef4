"""Test that lookups, row numbers and running totals are consistent across execution strategies."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from lotwash.operators import lookup as lookups
from lotwash.operators.columns import create_local_frame
from lotwash.operators.lookup import lookup, sparse_lookup, with_memoized_columns
from lotwash.operators.ranking import number_rows, running_totals
from lotwash.workspace import measure
from tests.compare import assert_same_rows, get_physical_plan, shuffle_meter

ROWS = [
    ("hot" if i % 3 == 0 else None if i % 5 == 0 else f"k{i % 50}", i)
    for i in range(300)
]
LOOKUP_TABLE = {"hot": -1, None: -2, **{f"k{i}": i for i in range(0, 60, 2)}}


@pytest.fixture
def sides(spark):
    return (
        create_local_frame(spark, ROWS, "key string, id long"),
        create_local_frame(spark, list(LOOKUP_TABLE.items()), "key string, found long"),
    )


@pytest.mark.parametrize("null_matches", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_with_table_too_large_to_broadcast(
    sides, as_if_large, how, null_matches
):
    table = {
        key: value
        for key, value in LOOKUP_TABLE.items()
        if null_matches or key is not None
    }
    expected = {
        "left": [(key, i, table.get(key)) for key, i in ROWS],
        "inner": [(key, i, table[key]) for key, i in ROWS if key in table],
        "semi": [row for row in ROWS if row[0] in table],
        "anti": [row for row in ROWS if row[0] not in table],
    }
    joined_df = lookup(*sides, ["key"], how, null_matches)
    assert "BroadcastHashJoin" in get_physical_plan(
        joined_df
    ) and "SortMergeJoin" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, expected[how])


def test_hot_key_is_spread_across_partitions(sides, as_if_large):
    key_partitions = (
        lookup(*sides, ["key"]).select("key", F.spark_partition_id()).collect()
    )
    assert (
        len({partition_id for key, partition_id in key_partitions if key == "hot"}) > 1
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_key_skewed_on_both_sides_is_spread_across_partitions(
    spark, as_if_large, settings, how
):
    settings({"spark.sql.shuffle.partitions": "8"})
    df = spark.range(30).selectExpr("if(id < 18, 0L, id) AS key", "id")
    lookup_df = spark.range(25).selectExpr("if(id < 18, 0L, id) AS key", "id AS entry")
    joined_df = lookup(df, lookup_df, ["key"], how)
    assert "BroadcastHashJoin" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))
    key_partitions = joined_df.select("key", F.spark_partition_id()).collect()
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) > 2


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_sparse_lookup_avoids_shuffling_unmatched_rows(spark, as_if_large, how):
    df = spark.range(20_000).selectExpr(
        "nullif(id, 3) AS key", "md5(string(id)) AS text"
    )
    lookup_df = spark.range(0, 20_000, 100).selectExpr("id AS key", "-id AS entry")
    with shuffle_meter(spark) as shuffle_metrics:
        joined_rows = sparse_lookup(df, lookup_df, ["key"], how).collect()
    assert_same_rows(joined_rows, df.join(lookup_df, "key", how))
    assert 0 < shuffle_metrics.n_rows < 2000


def test_small_table_is_broadcast_when_auto_broadcast_is_disabled(sides, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "SortMergeJoin" not in get_physical_plan(lookup(*sides, ["key"]))


def test_small_shuffle_output_is_coalesced(spark):
    n_cores = spark.sparkContext.defaultParallelism
    measured = measure(spark.range(100).repartition(10 * n_cores))
    assert measured.frame.rdd.getNumPartitions() == n_cores
    assert_same_rows(measured.frame, spark.range(100))


def test_non_memoized_values_are_computed_inline(sides, monkeypatch):
    monkeypatch.setattr(lookups, "MEMO_ENTRIES", 4)
    outputs = {"loud": F.nullif(F.upper("key"), F.lit("HOT"))}
    expected = [
        (key, i, None if key in ("hot", None) else key.upper()) for key, i in ROWS
    ]
    assert_same_rows(with_memoized_columns(sides[0], "key", outputs), expected)


def test_row_numbers_continue_across_range_partitions(sides, as_if_large):
    numbered_df = number_rows(sides[0], [F.desc_nulls_last("key"), "id"], "place")
    sorted_rows = sorted(ROWS, key=lambda row: (row[0] or "", -row[1]), reverse=True)
    assert_same_rows(
        numbered_df, [(*row, row_no) for row_no, row in enumerate(sorted_rows, start=1)]
    )


def test_running_totals_continue_across_range_partitions(sides, as_if_large):
    totals_df = running_totals(
        sides[0].withColumn("w", F.col("id")), ["key"], "id", ["w"]
    )
    expected = []
    for group in {key for key, _ in ROWS}:
        ids = [i for key, i in ROWS if key == group]
        expected += [
            (group, i, i, cumsum, sum(ids)) for i, cumsum in zip(ids, accumulate(ids))
        ]
    assert_same_rows(totals_df, expected)


def test_measured_table_is_broadcast_only_within_size_limit(spark, as_if_large):
    df = spark.range(100)
    for n_entries, strategy in [(5, "BroadcastHashJoin"), (50, "SortMergeJoin")]:
        joined_df = df.join(measure(spark.range(n_entries)).joinable, "id")
        assert strategy in get_physical_plan(joined_df)
        assert joined_df.count() == n_entries
