"""A fixed-size frequency sketch that orders the words of a corpus from rare to common."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lotwash.llm.arrays import Ragged, run_offsets
from lotwash.llm.tasks import Columns, map_batches, iter_text_chunks
from lotwash.llm.words import Words

MAX_COUNTER_BITS = 26

# Counters are summed in shards of 2 ** _SHARD_BITS so that no single task receives all of them.
_SHARD_BITS = 12

# Counts are quantized to this many levels per doubling and stored in the top byte of the word hash.
_LEVELS_PER_DOUBLING = 4
_LEVEL_SHIFT = 56


@dataclass(frozen=True)
class WordFrequencySketch:
    """Word frequencies, one byte per counter. Hash collisions can overcount but never undercount."""

    levels: np.ndarray

    def ranked(self, word_hashes: np.ndarray) -> np.ndarray:
        """Prefix each word hash with its frequency level so that rarer words sort first."""
        levels = self.levels[word_hashes & (len(self.levels) - 1)].astype(np.uint64)
        return levels << _LEVEL_SHIFT | word_hashes >> (64 - _LEVEL_SHIFT)

    @staticmethod
    def recurs(ranked_hashes: np.ndarray) -> np.ndarray:
        """Return a mask that is false for words guaranteed to occur only once in the corpus."""
        return ranked_hashes >> _LEVEL_SHIFT > 0


def build_word_frequency_sketch(
    texts: DataFrame, counter_bits: int
) -> WordFrequencySketch:
    """Count all words in the ``text`` column using ``2 ** counter_bits`` counters."""
    if not _SHARD_BITS <= counter_bits <= MAX_COUNTER_BITS:
        raise ValueError(
            f"counter_bits must be from {_SHARD_BITS} to {MAX_COUNTER_BITS}."
        )
    schema = "shard int, cells array<short>, counts array<float>"
    partial_counts = map_batches(
        texts.select("text"), partial(_count_words, counter_bits), schema
    )
    shard_levels = map_batches(
        partial_counts.repartition("shard"), _sum_shards, "shard int, levels binary"
    )
    levels = np.zeros((1 << (counter_bits - _SHARD_BITS), 1 << _SHARD_BITS), np.uint8)
    for row in shard_levels.collect():
        levels[row.shard] = np.frombuffer(row.levels, np.uint8)
    return WordFrequencySketch(levels.ravel())


def _count_words(
    counter_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    counts = np.zeros(1 << counter_bits, np.float32)
    for texts, _ in iter_text_chunks(batches):
        cells = Words(texts).by_text.values & (len(counts) - 1)
        np.add.at(counts, cells.view(np.int64), np.float32(1))
    nonzero_idx = np.flatnonzero(counts)
    shards, cells = np.divmod(nonzero_idx, 1 << _SHARD_BITS)
    bounds = run_offsets(shards)
    yield {
        "shard": shards[bounds[:-1]],
        "cells": Ragged(cells, bounds),
        "counts": Ragged(counts[nonzero_idx], bounds),
    }


def _sum_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    totals = defaultdict(lambda: np.zeros(1 << _SHARD_BITS))
    for batch in batches:
        cells = Ragged.from_arrow(batch["cells"])
        counts = Ragged.from_arrow(batch["counts"])
        for row, shard in enumerate(batch["shard"].to_pylist()):
            totals[shard][cells[row]] += counts[row]
    levels = (
        _LEVELS_PER_DOUBLING * np.log2(np.maximum(total, 1))
        for total in totals.values()
    )
    yield {
        "shard": list(totals),
        "levels": [level.astype(np.uint8).tobytes() for level in levels],
    }
