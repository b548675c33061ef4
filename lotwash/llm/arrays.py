"""Hashes and rows of unequal length in numpy, for the work that tasks do on their batches."""

from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_BASE = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_N_POWERS = 1 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit numbers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


class RollingHash:
    """Karp-Rabin hashes of any stretches of one sequence, each in constant time."""

    def __init__(self, values: np.ndarray):
        powers, self._inverses = _power_tables()
        self._sums = np.zeros(len(values) + 1, np.uint64)
        # Beyond the table, a power is one of the table's times a factor for its stretch.
        firsts = range(0, len(values) + 1, _N_POWERS)
        for first in firsts:
            terms = self._sums[1 + first : 1 + first + _N_POWERS]
            np.multiply(
                values[first : first + _N_POWERS], powers[: len(terms)], out=terms
            )
            if first:
                terms *= pow(_BASE, first, 1 << 64)
        self._far_inverses = np.array(
            [pow(_BASE, -first, 1 << 64) for first in firsts], np.uint64
        )
        np.cumsum(self._sums, out=self._sums)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of ``values[start:end]`` for each start and end."""
        polynomial = self._sums[ends] - self._sums[starts]
        polynomial *= self._inverses[starts & (_N_POWERS - 1)]
        if len(self._far_inverses) > 1:
            polynomial *= self._far_inverses[starts // _N_POWERS]
        return mix64(polynomial * _BASE + (ends - starts).astype(np.uint64))


@cache
def _power_tables() -> tuple[np.ndarray, np.ndarray]:
    base = np.uint64(_BASE)
    inverse = np.uint64(pow(_BASE, -1, 1 << 64))
    return np.cumprod(np.full(_N_POWERS, base)), np.cumprod(np.full(_N_POWERS, inverse))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where rows of these sizes begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``count`` consecutive numbers from each start, laid end to end."""
    offsets = sizes_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of rows that are equal in all ``columns``."""
    begins = np.ones(len(columns[0]) + 1, bool)
    begins[1:-1] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(begins)


def slice_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Consecutive slices, each of which weighs less than ``limit`` without its last element."""
    bounds = run_offsets(sizes_to_offsets(weights)[:-1] // limit)
    return [slice(start, end) for start, end in pairwise(bounds.tolist())]


@dataclass(frozen=True)
class Ragged:
    """Rows of unequal length: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> "Ragged":
        """The rows of an Arrow list column, of which null ones are empty."""
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        return cls(lists.flatten().to_numpy(), sizes_to_offsets(sizes))

    @classmethod
    def from_matrix(cls, matrix: np.ndarray) -> "Ragged":
        """The rows of a matrix."""
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @cached_property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Rows of the same lengths with other values."""
        return Ragged(values, self.offsets)

    def where(self, wanted: np.ndarray) -> "Ragged":
        """The same rows with only the ``wanted`` values."""
        return Ragged(self.values[wanted], sizes_to_offsets(wanted)[self.offsets])

    def take(self, rows: np.ndarray | slice) -> "Ragged":
        """Only these rows."""
        sizes = self.sizes[rows]
        return Ragged(
            self.values[concat_ranges(self.offsets[:-1][rows], sizes)],
            sizes_to_offsets(sizes),
        )

    def heads(self, counts: np.ndarray) -> "Ragged":
        """The first ``count`` values of each row."""
        return Ragged(
            self.values[concat_ranges(self.offsets[:-1], counts)],
            sizes_to_offsets(counts),
        )

    def sorted(self) -> "Ragged":
        """Each row in rising order."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        return self.holding(values)

    def as_sets(self) -> "Ragged":
        """Each row in rising order and without repeats."""
        rows = self.sorted()
        is_new = np.ones(len(rows.values) + 1, bool)
        is_new[1:-1] = rows.values[1:] != rows.values[:-1]
        is_new[rows.offsets] = True
        return rows.where(is_new[:-1])

    def reduce(self, operation: np.ufunc) -> np.ndarray:
        """Each row folded by ``operation``; zero for an empty row."""
        filled = self.sizes > 0
        folded = operation.reduceat(self.values, self.offsets[:-1][filled])
        results = np.zeros(len(self), folded.dtype)
        results[filled] = folded
        return results

    def fingerprints(self) -> np.ndarray:
        """A hash of each row that ignores the order of its values."""
        return self.holding(mix64(self.values)).reduce(np.add)
