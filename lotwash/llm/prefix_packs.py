"""Co-locate lines that share a prefix word, packing many entries into each shuffled row.

A line has one entry per prefix word, and shuffling and sorting such small rows individually costs
more than comparing them. Tiles are therefore hash-partitioned into *shards* of bounded size, and
a batch's entries for each shard are serialized into a single row, called a *pack*.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwash.llm.arrays import (
    Ragged,
    mix64,
    sizes_to_offsets,
    slice_by_weight,
    run_offsets,
)
from lotwash.llm.buckets import JoinSide, find_skewed_buckets, map_tiles
from lotwash.llm.tasks import Batches, Columns, map_batches
from lotwash.session import SHUFFLE_PARTITIONS

# Approximate number of bytes a task packs or unpacks at a time.
SHARD_BYTES = 4 * 1024 * 1024

# Size in bytes of the lookup table that controls how finely each bucket is split. A small bucket
# that collides with a skewed one is split too, so its pairs are deferred as in any skewed bucket.
SPLIT_CELLS = 1 << 22

_MIN_SHARDS_PER_PARTITION = 8
_FULL_SHARDS_PER_TASK = 6

# The fields that vary least are adjacent so that they compress well together.
_ENTRY = np.dtype(
    [
        ("member", "<i8"),
        ("tile", "<i4"),
        ("doc_id", "<i8"),
        ("side", "i1"),
        ("width", "u1"),
        ("position", "<i4"),
        ("size", "<i4"),
    ]
)


def compute_packed_sizes(prefixes: Ragged, bitmaps: Ragged) -> np.ndarray:
    """Return the packed size in bytes of each line's entries."""
    return prefixes.sizes * (_ENTRY.itemsize + bitmaps.values.itemsize * bitmaps.sizes)


def explode_prefixes(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per prefix word (``bucket``), with its ``position`` and the line ``size``."""
    exploded = lines.selectExpr("*", "posexplode(prefix) AS (place, bucket)")
    return exploded.selectExpr(
        "bucket", "size", "n_unique + place AS position", *extra_columns
    )


def map_prefix_tiles(
    lines: DataFrame,
    task: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    weight: str = "1",
) -> DataFrame:
    """Apply ``task`` to batches of complete tiles. Rows within a batch are unordered.

    A tile holds only the entries of one prefix word, or of a single block if the word is skewed.
    ``weight`` is a SQL expression over ``size`` and ``position`` that gives the fraction of a row
    an entry counts for in a block.
    """
    spark = lines.sparkSession
    splits = spark.sparkContext.broadcast(_build_split_table(lines, weight))
    n_full_shards = math.ceil(
        (lines.agg(F.sum("n_bytes")).first()[0] or 0) / SHARD_BYTES
    )
    n_shards = max(
        n_full_shards,
        _MIN_SHARDS_PER_PARTITION * int(spark.conf.get(SHUFFLE_PARTITIONS)),
    )
    n_tasks = max(
        n_full_shards // _FULL_SHARDS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    packs = map_batches(
        lines.select(
            "member", "doc_id", "size", "n_unique", "prefix", "bitmap", "n_bytes"
        ),
        partial(_pack_batches, splits, n_shards),
        "tile long, entries binary, bitmaps binary",
    )
    return map_tiles(packs, lambda shards: task(_unpack(shards)), schema, n_tasks)


def _build_split_table(lines: DataFrame, weight: str) -> np.ndarray:
    """Return, for each cell, log2 of the number of blocks its buckets are split into."""
    skewed_buckets = find_skewed_buckets(explode_prefixes(lines), weight, estimate=True)
    splits = np.zeros(SPLIT_CELLS, np.uint8)
    if skewed_buckets.n_rows:
        skewed_cells = (
            skewed_buckets.frame.groupBy(F.expr(f"bucket & {SPLIT_CELLS - 1} AS cell"))
            .agg(F.expr("tinyint(ceil(log2(max(open_blocks)))) AS halvings"))
            .toArrow()
        )
        splits[skewed_cells["cell"].to_numpy()] = skewed_cells["halvings"].to_numpy()
    return splits


def _pack_batches(
    splits: Broadcast, n_shards: int, batches: Batches
) -> Iterator[Columns]:
    for batch in batches:
        for batch_slice in slice_by_weight(batch["n_bytes"].to_numpy(), SHARD_BYTES):
            yield _pack(batch[batch_slice], splits.value, n_shards)


def _pack(lines: pa.RecordBatch, splits: np.ndarray, n_shards: int) -> Columns:
    """Serialize entries into one row per shard, with the shard id as the ``tile`` shuffle key."""
    prefixes = Ragged.from_arrow(lines["prefix"])
    bitmaps = Ragged.from_arrow(lines["bitmap"])
    split_bits = splits[prefixes.values & (len(splits) - 1)].astype(np.int64)
    blocks = lines["member"].to_numpy()[prefixes.owners] & ((1 << split_bits) - 1)
    tiles = mix64(mix64(blocks.view(np.uint64)) ^ prefixes.values.view(np.uint64))
    shards = tiles % n_shards
    order = np.argsort(shards)
    line_idx = prefixes.owners[order]
    bounds = run_offsets(shards[order])
    bitmaps = bitmaps.take(line_idx)
    entries = np.empty(len(line_idx), _ENTRY)
    for name in ("member", "doc_id", "size"):
        entries[name] = lines[name].to_numpy()[line_idx]
    entries["tile"] = tiles[order] >> 32
    entries["side"] = np.where(split_bits[order] > 0, JoinSide.ALONE, JoinSide.BOTH)
    entries["width"] = bitmaps.sizes
    entries["position"] = (
        lines["n_unique"].to_numpy()[line_idx] + order - prefixes.offsets[line_idx]
    )
    return {
        "tile": shards[order[bounds[:-1]]],
        "entries": _to_binary_array(entries, bounds),
        "bitmaps": _to_binary_array(bitmaps.values, bitmaps.offsets[bounds]),
    }


def _to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(bounds * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def _unpack(packs: pa.RecordBatch) -> pa.RecordBatch:
    entries = np.frombuffer(b"".join(packs["entries"].to_pylist()), _ENTRY)
    bitmap_values = np.frombuffer(b"".join(packs["bitmaps"].to_pylist()), np.int64)
    return pa.record_batch(
        {
            **{name: entries[name].copy() for name in _ENTRY.names if name != "width"},
            "bitmap": pa.ListArray.from_arrays(
                sizes_to_offsets(entries["width"]), bitmap_values
            ),
            "is_open": np.ones(len(entries), bool),
        }
    )
