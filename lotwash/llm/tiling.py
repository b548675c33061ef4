"""Greedy string tiling of many patterns against one text, all given as sequences of word hashes.

Based on Wise, "String similarity via greedy string tiling and running Karp-Rabin matching" (1993).
The text is indexed by the positions of its seeds, the n-grams of the minimum match length. A
pattern only probes the positions of its own seeds, so its cost does not grow with the rest of the
text.
"""

from bisect import bisect_left
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np

from lotwash.llm.arrays import RollingHash

# Karp-Rabin tables for seeds with more positions than the threshold are cached for later patterns,
# up to a total of _MAX_CACHED_ENTRIES. This affects performance only, not results.
_FEW_POSITIONS_THRESHOLD = 16
_MAX_CACHED_ENTRIES = 1 << 23


class Tile(NamedTuple):
    """A match of ``length`` words, with its start positions in the pattern and the text."""

    in_pattern: int
    in_text: int
    length: int


class IndexedText:
    """A text indexed for tiling with matches of at least ``min_length`` words."""

    def __init__(self, words: np.ndarray, min_length: int):
        self._n_words = len(words)
        self._min_length = min_length
        self._hashes, seeds = _seeds(words, min_length)
        self._places = np.argsort(seeds, kind="stable")
        self._seeds = seeds[self._places]
        self._tables, self._n_entries = {}, 0

    def tiles(self, pattern: np.ndarray) -> list[Tile]:
        """Return the tiles found by repeatedly marking the longest match of unmarked words.

        Ties are broken by earliest position in the pattern, then in the text. Start positions are
        kept in a priority queue, keyed by an upper bound on their match length that is tightened
        lazily when they are popped.
        """
        hashes, seeds = _seeds(pattern, self._min_length)
        lows, highs = (
            self._seeds.searchsorted(seeds, side) for side in ("left", "right")
        )
        hits = np.flatnonzero(lows < highs)
        misses = np.flatnonzero(np.append(lows == highs, True))
        upper_bounds = misses[misses.searchsorted(hits)] - hits + self._min_length - 1
        heap = sorted(zip((-upper_bounds).tolist(), hits.tolist()))
        pattern_marked = bytearray(len(pattern))
        text_marked = set()
        tiles = []

        def find_match(start: int, length: int) -> int | None:
            sorted_hashes, positions = self._table(lows[start], highs[start], length)
            (span_hash,) = hashes.of(np.array([start]), np.array([start + length]))
            candidates = positions[
                sorted_hashes.searchsorted(span_hash) : sorted_hashes.searchsorted(
                    span_hash, "right"
                )
            ]
            # Earlier tiles are at least as long, so any overlap must cover one of the endpoints.
            return next(
                (
                    int(pos)
                    for pos in candidates
                    if text_marked.isdisjoint((pos, pos + length - 1))
                ),
                None,
            )

        while heap:
            neg_bound, start = heappop(heap)
            length = -neg_bound
            if (first_marked := pattern_marked.find(1, start, start + length)) >= 0:
                length = first_marked - start
            elif (text_start := find_match(start, length)) is None:
                shorter_lengths = range(self._min_length, length)
                n_matching = bisect_left(
                    shorter_lengths, True, key=lambda n: find_match(start, n) is None
                )
                length = self._min_length + n_matching - 1
            else:
                tiles.append(Tile(start, text_start, length))
                pattern_marked[start : start + length] = b"\1" * length
                text_marked.update(range(text_start, text_start + length))
                continue
            if length >= self._min_length:
                heappush(heap, (-length, start))
        return tiles

    def _table(self, low: int, high: int, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted hashes and positions of the ``length``-word spans starting with a seed."""
        if table := self._tables.get((low, length)):
            return table
        positions = self._places[low:high]
        positions = positions[positions + length <= self._n_words]
        span_hashes = self._hashes.of(positions, positions + length)
        order = np.argsort(span_hashes, kind="stable")
        table = span_hashes[order], positions[order]
        if high - low > _FEW_POSITIONS_THRESHOLD:
            if self._n_entries > _MAX_CACHED_ENTRIES:
                self._tables, self._n_entries = {}, 0
            self._tables[low, length] = table
            self._n_entries += high - low
        return table


def _seeds(words: np.ndarray, length: int) -> tuple[RollingHash, np.ndarray]:
    hashes = RollingHash(words.view(np.uint64))
    starts = np.arange(len(words) - length + 1)
    return hashes, hashes.of(starts, starts + length)
