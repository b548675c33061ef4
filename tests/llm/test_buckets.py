"""Tests that skewed buckets are split into tiles without missing or duplicating any pair."""

from collections import Counter, defaultdict
from itertools import combinations

from lotwash.llm.buckets import (
    JoinSide,
    drop_singleton_buckets,
    find_skewed_buckets,
    deal_tiles,
)


def test_small_tiles_cover_each_pair_with_an_unsettled_member_once(
    spark, as_if_crowded
):
    df = spark.range(150).selectExpr(
        "if(id < 140, 1L, id % 2 + 2) AS bucket",
        "id AS member",
        "id BETWEEN 40 AND 139 AS settled",
    )
    tiles = defaultdict(list)
    for row in deal_tiles(df, find_skewed_buckets(df)).orderBy("member").collect():
        tiles[row.tile].append(row)
    pair_counts = Counter(
        (a.member, b.member)
        for tile in tiles.values()
        for a, b in combinations(tile, 2)
        if a.side == JoinSide.BOTH or a.side != b.side
    )
    assert pair_counts == Counter(
        (a.member, b.member)
        for a, b in combinations(df.collect(), 2)
        if a.bucket == b.bucket and not (a.settled and b.settled)
    )
    assert max(map(len, tiles.values())) < 40


def test_drops_singleton_buckets(spark, as_if_crowded):
    df = spark.range(100).selectExpr(
        "CASE WHEN id < 40 THEN 0 WHEN id < 50 THEN id DIV 2 ELSE id END AS bucket",
        "id AS member",
    )
    assert sorted(row.member for row in drop_singleton_buckets(df).collect()) == list(
        range(50)
    )
