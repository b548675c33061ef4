"""Flag exact duplicates of documents with smaller ids, using range partitioning and tries.

Text equality never depends on a hash. Texts are range-partitioned by prefix, and a hot prefix is
extended until it separates the texts that share it. Each task also deduplicates its texts with a
trie before the shuffle, so a heavily duplicated text is shuffled only once per task.
"""

import math
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwash.functions.names import quoted
from lotwash.llm.tasks import (
    Batches,
    Columns,
    rows_to_batches,
    batches_to_rows,
    iter_byte_chunks,
    map_batches,
)
from lotwash.llm.text_tries import TextTrie
from lotwash.operators.columns import require_columns

# Target size of a range and of a trie. In a huge corpus, each range fills several tries in turn.
TRIE_BYTES = 32 * 1024 * 1024

# These two limit the sample used to pick range boundaries. They affect partitioning, not results.
MAX_RANGES = 40_000
_SAMPLED_PER_RANGE = 24

_SHORTEST_PREFIX = 16
_ROW_BYTES = 400
_BATCH_BYTES = 2 * 1024 * 1024


@dataclass(frozen=True)
class TextRanges:
    """A range partitioner: start keys of similarly sized ranges, and the hashes of hot prefixes."""

    bounds: tuple[bytes, ...]
    crowded: frozenset[int]

    @classmethod
    def fitted(cls, texts: DataFrame) -> "TextRanges":
        """Fit ranges to the ``text`` column, using a sample weighted by row size in bytes."""
        weight = F.octet_length("text").cast("long") + _ROW_BYTES
        total_bytes = texts.agg(F.sum(weight)).first()[0] or 1
        n_cores = texts.sparkSession.sparkContext.defaultParallelism
        n_ranges = min(MAX_RANGES, max(n_cores, math.ceil(total_bytes / TRIE_BYTES)))
        sampled_df = texts.where(
            F.rand(0) * total_bytes < weight * n_ranges * _SAMPLED_PER_RANGE
        )
        prefixes_df = map_batches(
            sampled_df, _compute_prefix_hashes, "head binary, hashes array<long>"
        )
        sample = list(batches_to_rows(prefixes_df.toArrow().to_batches()))
        prefix_counts = Counter(value for _, hashes in sample for value in hashes)
        ranges = cls(
            (),
            frozenset(
                v for v, n in prefix_counts.items() if n > _SAMPLED_PER_RANGE // 4
            ),
        )
        keys = sorted(ranges._key(*row) for row in sample)
        bounds = {keys[len(keys) * i // n_ranges] for i in range(1, n_ranges) if keys}
        return replace(ranges, bounds=tuple(sorted(bounds)))

    def __len__(self) -> int:
        return len(self.bounds) + 1

    def place(self, text: bytes) -> tuple[int, bytes]:
        """Return a text's range index and sort key. Equal texts have the same key."""
        key = self._key(text[:_SHORTEST_PREFIX], _prefix_hashes(text))
        return bisect_right(self.bounds, key), key

    def _key(self, head: bytes, hashes: Iterable[int]) -> bytes:
        """Build a compact key for the shortest non-hot prefix, or the whole text if all are hot."""
        for value in hashes:
            if value not in self.crowded:
                break
        return head + value.to_bytes(4)


def flag_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return all columns except ``text`` as the struct ``row``, plus ``is_copy`` and ``n_rows``.

    A row is a copy if a row with a smaller ``doc_id`` has the same text, so rows that tie for the
    smallest id are not. Null texts are treated as empty and null ids sort last. Identical rows may
    be collapsed into one, with their count in ``n_rows``. A task holds a few full copies of a long
    text in memory. The other columns must not be nested, and empty input yields no rows.
    """
    require_columns(docs, ["doc_id", "text"])
    other_columns = [name for name in docs.columns if name != "text"]
    rows = docs.selectExpr(
        "binary(coalesce(string(text), '')) AS text",
        "1L AS n_rows",
        "bigint(doc_id) AS id",
        *(f"{quoted(name)} AS column_{i}" for i, name in enumerate(other_columns)),
    )
    names = rows.columns[1:]
    payload_schema = ", ".join(map(" ".join, rows.dtypes[1:]))
    ranges = docs.sparkSession.sparkContext.broadcast(
        TextRanges.fitted(rows.select("text"))
    )
    locally_deduplicated = map_batches(
        rows.select(F.monotonically_increasing_id(), "*").toDF("key", *rows.columns),
        partial(_deduplicate_locally, ranges, TRIE_BYTES, names),
        f"range int, key binary, text binary, {payload_schema}",
    )
    partitioned = locally_deduplicated.repartitionById(
        len(ranges.value), "range"
    ).sortWithinPartitions("key")
    flag_batches = partial(_flag_duplicate_batches, TRIE_BYTES, names)
    row = F.struct(
        *(F.col(f"column_{i}").alias(name) for i, name in enumerate(other_columns))
    )
    flagged = map_batches(
        partitioned.drop("range"), flag_batches, f"is_copy boolean, {payload_schema}"
    )
    return flagged.select(row.alias("row"), "is_copy", "n_rows")


def _prefix_hashes(text: bytes) -> Iterator[int]:
    """Yield the hashes of prefixes that double in length, up to the whole text."""
    view, length = memoryview(text), _SHORTEST_PREFIX
    yield (value := zlib.crc32(view[:length]))
    while length < len(text):
        yield (value := zlib.crc32(view[length : 2 * length], value))
        length *= 2


def _compute_prefix_hashes(batches: Batches) -> Iterator[Columns]:
    for texts, _ in iter_byte_chunks(batches):
        heads = [text[:_SHORTEST_PREFIX] for text in texts]
        yield {"head": heads, "hashes": [list(_prefix_hashes(text)) for text in texts]}


def _deduplicate_with_trie(
    batches: Batches, trie_bytes: int
) -> Iterator[tuple[bytes | None, Mapping]]:
    """Yield ``(text, rows)`` for rows with a text's smallest id, and ``(None, rows)`` for copies.

    A full trie is flushed only at a key boundary. Input rows with a null text are known copies.
    """
    trie, last_key = TextTrie(), None
    for key, text, n_rows, doc_id, *other_values in batches_to_rows(batches):
        if trie.n_bytes > trie_bytes and key != last_key:
            yield from trie.terminals()
            trie = TextTrie()
        row, last_key = (doc_id, *other_values), key
        if text is None:
            yield None, {row: n_rows}
        else:
            yield None, trie.insert(
                text, math.inf if doc_id is None else doc_id, row, n_rows
            )
    yield from trie.terminals()


def _deduplicate_locally(
    ranges: Broadcast, trie_bytes: int, names: list[str], batches: Batches
) -> Iterator[Columns]:
    def assign_partition(text: bytes | None, doc_id: int | None) -> tuple:
        if text is None:
            return zlib.crc32(str(doc_id).encode()) % len(ranges.value), None, None
        return *ranges.value.place(text), text

    return _aggregate_into_batches(
        _deduplicate_with_trie(batches, trie_bytes),
        assign_partition,
        ["range", "key", "text", *names],
    )


def _flag_duplicate_batches(
    trie_bytes: int, names: list[str], batches: Batches
) -> Iterator[Columns]:
    row_groups = _deduplicate_with_trie(batches, trie_bytes)
    return _aggregate_into_batches(
        row_groups, lambda text, _: (text is None,), ["is_copy", *names]
    )


def _aggregate_into_batches(
    row_groups: Iterable[tuple], leading_values: Callable, names: list[str]
) -> Iterator[Columns]:
    """Sum the counts of identical rows and yield the rows in small batches.

    Each output row starts with the result of ``leading_values(text, doc_id)``.
    """

    def build_batches() -> Iterator[Columns]:
        rows = (
            (*leading_values(text, row[0]), n_rows, *row)
            for (text, row), n_rows in buffer.items()
        )
        return rows_to_batches(rows, names)

    buffer, n_bytes = Counter(), 0
    for text, rows in row_groups:
        for row, n_rows in rows.items():
            n_bytes += ((text, row) not in buffer) * (len(text or b"") + _ROW_BYTES)
            buffer[text, row] += n_rows
            if n_bytes > _BATCH_BYTES:
                yield from build_batches()
                buffer, n_bytes = Counter(), 0
    yield from build_batches()
