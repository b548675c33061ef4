"""Skew-aware pairwise comparison of rows that share a ``bucket``.

A skewed bucket is split into blocks so that no task receives all of it. The unit of work is a
*tile* of one or two blocks. Rows marked ``settled`` need not be compared with each other. Tiles with
only settled blocks are skipped, so a huge bucket of near-duplicates is processed in linear time.
"""

from collections.abc import Callable, Iterable, Iterator
from enum import IntEnum

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwash.llm.arrays import slice_by_weight, concat_ranges, run_offsets
from lotwash.llm.tasks import Columns, map_batches
from lotwash.operators.lookup import lookup
from lotwash.workspace import Measured, measure

# Target number of unit-weight rows per block.
BLOCK_ROWS = 1024

# Expected number of sampled rows per full block when estimating bucket sizes.
_SAMPLED_PER_BLOCK = 32

_PAIRS_AT_ONCE = 200_000


class JoinSide(IntEnum):
    """The side of the join that a row is on within its tile."""

    BOTH = 0  # The tile is a small bucket or a single block, and is self-joined.
    ALONE = (
        1  # Like BOTH, for a block that is not compared with the rest of its bucket.
    )
    LEFT = 2  # The tile has two blocks, and rows are only paired across them.
    RIGHT = 3


def find_skewed_buckets(
    rows: DataFrame, weight: str = "1", estimate: bool = False
) -> Measured:
    """Find buckets larger than one block, with their ``open_blocks`` and ``all_blocks`` counts.

    With ``estimate``, sizes are computed from a sample. They only affect task sizes, not results.
    """
    scale_factor = max(1, BLOCK_ROWS // _SAMPLED_PER_BLOCK) if estimate else 1
    settled_expr = "settled" if "settled" in rows.columns else "false"
    blocks_per_row = f"{scale_factor}D / {BLOCK_ROWS} * ({weight})"
    bucket_sizes = (
        rows.sample(1 / scale_factor, seed=0)
        .groupBy("bucket")
        .agg(
            F.expr(f"sum({blocks_per_row}) AS total"),
            F.expr(f"sum(if({settled_expr}, 0, {blocks_per_row})) AS open"),
        )
    )
    return measure(
        bucket_sizes.where("total > 1").selectExpr(
            "bucket",
            "greatest(1, ceil(open)) AS open_blocks",
            "open_blocks + greatest(1, ceil(total - open)) AS all_blocks",
        ),
        most_blocks="max(open_blocks)",
    )


def drop_singleton_buckets(rows: DataFrame) -> DataFrame:
    """Drop rows that are the only member of their ``bucket``."""
    skewed_buckets = find_skewed_buckets(rows, estimate=True)
    unskewed_df = lookup(rows, skewed_buckets, ["bucket"], "anti").withColumn(
        "n_members", F.count("*").over(Window.partitionBy("bucket"))
    )
    skewed_df = lookup(rows, skewed_buckets, ["bucket"], "semi")
    return unskewed_df.where("n_members > 1").drop("n_members").unionByName(skewed_df)


def deal_tiles(
    rows: DataFrame, crowds: Measured, across_blocks: bool = True
) -> DataFrame:
    """Replace ``bucket`` with ``tile`` and ``side``, replicating the rows of skewed buckets.

    ``crowds`` is the result of ``find_skewed_buckets``. Any two members of a bucket that are not
    both ``settled`` are paired in exactly one tile. If ``across_blocks`` is false, members of a
    skewed bucket are only paired within their own block.
    """
    other_cols = [name for name in rows.columns if name != "bucket"]
    if not crowds.n_rows:
        return rows.selectExpr(
            "bigint(bucket) AS tile", f"{JoinSide.BOTH}Y AS side", *other_cols
        )
    block_expr = """if(settled,
        open_blocks + pmod(xxhash64(member), all_blocks - open_blocks),
        pmod(xxhash64(member), open_blocks))"""
    partners_expr = "sequence(0, if(settled, open_blocks, all_blocks) - 1)"
    self_join_side = JoinSide.BOTH
    salted_df = lookup(rows, crowds, ["bucket"]).withColumn("block", F.expr(block_expr))
    if not across_blocks:
        salted_df = salted_df.where("block IS NULL OR NOT settled")
        partners_expr = "array(block)"
        self_join_side = JoinSide.ALONE
    tile_expr = "xxhash64(bucket, least(block, partner), greatest(block, partner))"
    return salted_df.selectExpr(
        "*", f"explode_outer({partners_expr}) AS partner"
    ).selectExpr(
        f"if(block IS NULL, bucket, {tile_expr}) AS tile",
        f"""CASE WHEN block IS NULL THEN {JoinSide.BOTH}Y WHEN block = partner THEN {self_join_side}Y
            WHEN block < partner THEN {JoinSide.LEFT}Y ELSE {JoinSide.RIGHT}Y END AS side""",
        *other_cols,
    )


def map_tiles(
    tiles: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    n_partitions: int | None = None,
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles, in which each tile's rows are contiguous."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending_tile = None
        for batch in batches:
            if pending_tile is not None:
                batch = pa.concat_batches([pending_tile, batch])
            last_tile_start = run_offsets(batch["tile"].to_numpy())[-2]
            if last_tile_start:
                yield from func(batch[:last_tile_start])
            pending_tile = batch[last_tile_start:]
        if pending_tile is not None:
            yield from func(pending_tile)

    partitioned_df = (
        tiles.repartition(n_partitions, "tile")
        if n_partitions
        else tiles.repartition("tile")
    )
    return map_batches(
        partitioned_df.sortWithinPartitions("tile"), process_partition, schema
    )


def iter_candidate_pairs(
    sides: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of row index pairs ``(a, b)`` with ``a < b < ends[a]`` and compatible sides."""
    row_indices = np.arange(len(ends))
    counts = np.maximum(ends - row_indices - 1, 0)
    for chunk in slice_by_weight(counts, _PAIRS_AT_ONCE):
        a = np.repeat(row_indices[chunk], counts[chunk])
        b = concat_ranges(row_indices[chunk] + 1, counts[chunk])
        is_candidate = (sides[a] < JoinSide.LEFT) | (sides[a] != sides[b])
        yield a[is_candidate], b[is_candidate]
