"""A two-level index that maps URLs to the locations of their captures.

Each line holds a key and a JSON entry. Lines are sorted by key and stored in gzip blocks, and a
sparse index records each block's first key and byte range. A lookup binary-searches the sparse
index, then reads and binary-searches only the matching blocks. The sparse index is itself sharded,
one shard per write task, so that no process has to load all of it.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import batched, chain
from operator import itemgetter

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwash.llm.task_files import TaskFolder, repartition_reads, publish
from lotwash.llm.tasks import (
    Batches,
    Columns,
    rows_to_batches,
    batches_to_rows,
    map_batches,
)
from lotwash.sources.files import Folder, StagingFolder
from lotwash.workspace import checkpoint

BLOCK_LINES = 1000

# Longer keys are truncated to this length and suffixed with a hash of the full key.
_MAX_KEY_LENGTH = 512

# Keys are printable ASCII, so a prefix plus this sentinel sorts after every key with that prefix.
_AFTER_ALL = "\x7f"

_URL_PARTS = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?([^/?#:]*)(:[^/?#]*)?([^?#]*)\??([^#]*)"
_RANGE = ("key", "file", "offset", "length")
_RANGE_SCHEMA = "key string, file string, offset long, length long"


def url_key(url: Column) -> Column:
    """``com,example)/a?x=1&y=2`` for ``https://www.Example.com/a?y=2&x=1#top``.

    The host is reversed so that a site and its subdomains lie together. Null is like an empty URL.
    """
    lowercase_url = F.lower(F.trim(F.coalesce(url, F.lit(""))))
    host, port, path, query = (
        F.regexp_extract(lowercase_url, _URL_PARTS, i) for i in range(1, 5)
    )
    raw_key = F.concat(
        F.array_join(
            F.reverse(F.split(F.regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")), ","
        ),
        F.regexp_replace(port, "^:(80|443)?$", ""),
        F.lit(")/"),
        F.regexp_replace(path, "^/|/$", ""),
        F.when(query == "", "").otherwise("?"),
        F.array_join(F.sort_array(F.split(query, "&")), "&"),
    )
    sanitized_key = F.regexp_replace(
        F.left(raw_key, F.lit(_MAX_KEY_LENGTH)), "[^!-~]", "%"
    )
    hashed_key = F.concat(sanitized_key, F.lit("#"), F.md5(raw_key))
    return F.when(sanitized_key == raw_key, raw_key).otherwise(hashed_key)


def write_index(entries: DataFrame, path: str, block_lines: int = BLOCK_LINES) -> None:
    """Index rows of a printable ASCII ``key`` and a single-line ``entry`` in a new directory."""
    sorted_df = (
        entries.select("key", "entry")
        .repartitionByRange("key")
        .sortWithinPartitions("key")
    )
    with StagingFolder(entries.sparkSession, path) as staging:
        write_partition = partial(_write_shard, staging.address, block_lines)
        shards = checkpoint(
            map_batches(
                sorted_df, write_partition, f"{_RANGE_SCHEMA}, blocks_file string"
            )
        )
        files = shards.selectExpr("explode(array(file, blocks_file))")
        publish(files, staging, Folder(entries.sparkSession, path))
    shards.drop("blocks_file").write.parquet(f"{path}/shards")


def search_index(spark: SparkSession, path: str, prefixes: DataFrame) -> DataFrame:
    """Return the ``entry`` of every key that matches ``prefixes``, once per matching prefix.

    Matching blocks are located first and then repartitioned across tasks, so a single prefix can
    cover any fraction of the index.
    """
    address = Folder(spark, path).address
    shard_rows = spark.read.schema(_RANGE_SCHEMA).parquet(f"{path}/shards").collect()
    shards = spark.sparkContext.broadcast(sorted(map(tuple, shard_rows)))
    sorted_prefixes = (
        prefixes.toDF("key")
        .repartitionByRange("key")
        .distinct()
        .sortWithinPartitions("key")
    )
    blocks = map_batches(
        sorted_prefixes.dropna(), partial(_find_blocks, address, shards), _RANGE_SCHEMA
    )
    blocks = repartition_reads(blocks, "file", "offset").sortWithinPartitions(
        "file", "offset"
    )
    return map_batches(blocks, partial(_search_blocks, address), "entry string")


def _write_shard(address: str, block_lines: int, batches: Batches) -> Iterator[Columns]:
    blocks = batched(batches_to_rows(batches), block_lines)
    if not (first_block := next(blocks, None)):
        return
    folder, sparse_index = TaskFolder(address), []
    with folder.new_file(".cdx.gz") as file:
        for block in chain([first_block], blocks):
            content = "".join(f"{key}\t{entry}\n" for key, entry in block).encode()
            sparse_index.append((block[0][0], *file.append(content)))
    with folder.new_file(".idx.gz") as file:
        location = file.append(json.dumps(sparse_index).encode())
    first_key, blocks_file = sparse_index[0][:2]
    yield from rows_to_batches(
        [(first_key, *location, blocks_file)], [*_RANGE, "blocks_file"]
    )


def _find_covering_ranges(
    ranges: Sequence[Sequence], prefix: str
) -> Sequence[Sequence]:
    """Return the ranges that may contain keys starting with ``prefix``.

    ``ranges`` must be sorted, and the first element of each range must be its first key.
    """
    insertion_point = partial(bisect_left, ranges, key=itemgetter(0))
    return ranges[
        max(0, insertion_point(prefix) - 1) : insertion_point(prefix + _AFTER_ALL)
    ]


def _find_blocks(
    address: str, shards: Broadcast, batches: Batches
) -> Iterator[Columns]:
    folder = TaskFolder(address)
    read_sparse_index = lru_cache(2)(
        lambda *location: json.loads(folder.read_member(*location))
    )
    matching_blocks = (
        (prefix, *block[1:])
        for (prefix,) in batches_to_rows(batches)
        for shard in _find_covering_ranges(shards.value, prefix)
        for block in _find_covering_ranges(read_sparse_index(*shard[1:]), prefix)
    )
    return rows_to_batches(matching_blocks, _RANGE)


def _search_blocks(address: str, batches: Batches) -> Iterator[Columns]:
    folder = TaskFolder(address)
    read_block = lru_cache(1)(
        lambda *location: folder.read_member(*location).decode().split("\n")[:-1]
    )

    def find_entries(prefix: str, *location) -> Iterator[tuple[str]]:
        lines = read_block(*location)
        for line in lines[
            bisect_left(lines, prefix) : bisect_left(lines, prefix + _AFTER_ALL)
        ]:
            yield (line.partition("\t")[2],)

    return rows_to_batches(
        (entry for row in batches_to_rows(batches) for entry in find_entries(*row)),
        ["entry"],
    )
