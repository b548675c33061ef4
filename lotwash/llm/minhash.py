"""MinHash signatures of shingle sets, LSH banding, and sketches to filter out dissimilar pairs."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwash.llm.arrays import Ragged, RollingHash, mix64

# Number of MinHash values per sketch, with two bits stored for each (Li and König, "b-Bit minwise
# hashing", WWW 2010).
SKETCH_HASHES = 256
SKETCH_LONGS = 2 * SKETCH_HASHES // 64

# False negative rate of the sketch filter for a pair exactly at the similarity threshold.
SKETCH_MISS_RATE = 1e-4


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters: ``n_bands`` bands of ``band_length`` MinHash values each."""

    n_bands: int
    band_length: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, n_hashes: int = 64) -> "Banding":
        """Choose the longest bands that achieve ``recall`` for a pair at ``threshold``."""
        candidates = [
            cls(trials_for_recall(threshold**length, recall), length)
            for length in range(1, min(n_hashes, 64) + 1)
        ]
        within_budget = [
            banding for banding in candidates if banding.n_hashes <= n_hashes
        ]
        return within_budget[-1] if within_budget else candidates[0]

    @property
    def n_hashes(self) -> int:
        """Total number of MinHash values across all bands."""
        return self.n_bands * self.band_length

    def keys(self, signatures: np.ndarray) -> Ragged:
        """Return one hash per band for each MinHash signature."""
        band_values = signatures[:, : self.n_hashes].ravel()
        starts = np.arange(0, len(band_values), self.band_length)
        keys = RollingHash(band_values).of(starts, starts + self.band_length)
        return Ragged.from_matrix(keys.reshape(-1, self.n_bands))


@dataclass(frozen=True)
class SketchFilter:
    """Filter that accepts pairs of sketches within a Hamming distance of ``max_distance``."""

    n_longs: int
    max_distance: int

    def passes(self, a: str, b: str) -> Column:
        """Return a predicate for whether sketch expressions ``a`` and ``b`` pass the filter."""
        distance = " + ".join(
            f"bit_count({a}[{i}] ^ {b}[{i}])" for i in range(self.n_longs)
        )
        return F.expr(distance) <= self.max_distance


def compute_signatures(sets: Ragged, n_hashes: int) -> np.ndarray:
    """Compute MinHash signatures, one row per set. All ``sets`` must be non-empty."""
    elements = (sets.values >> 32).astype(np.uint32) | 1
    multipliers = (
        mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    signatures = np.empty((n_hashes, len(sets)), np.uint32)
    permuted = np.empty_like(elements)
    for row, multiplier in zip(signatures, multipliers):
        np.multiply(elements, multiplier, out=permuted)
        np.minimum.reduceat(permuted, sets.offsets[:-1], out=row)
    return np.ascontiguousarray(signatures.T)


def compute_sketches(signatures: np.ndarray) -> Ragged:
    """Compute the b-bit sketch of each signature of ``SKETCH_HASHES`` MinHash values."""
    hashed = mix64(signatures.astype(np.uint64)).astype(np.uint8)
    bits = np.packbits(np.hstack([hashed & 1, hashed & 2]), axis=1)
    return Ragged.from_matrix(bits.view(np.uint64))


def build_sketch_filter(threshold: float) -> SketchFilter:
    """Build a filter for the output of ``compute_sketches``.

    A pair at ``threshold`` is rejected with probability at most ``SKETCH_MISS_RATE``.
    """
    p_mismatch = 1 - float(threshold)
    per_hash_pmf = [1 - 3 * p_mismatch / 4, p_mismatch / 2, p_mismatch / 4]
    distance_pmf = np.polynomial.polynomial.polypow(per_hash_pmf, SKETCH_HASHES)
    return SketchFilter(
        SKETCH_LONGS, int(np.cumsum(distance_pmf).searchsorted(1 - SKETCH_MISS_RATE))
    )


def trials_for_recall(p_success: float, recall: float) -> int:
    """Return how many trials with success probability ``p_success`` it takes to reach ``recall``."""
    return (
        1
        if p_success >= recall
        else math.ceil(math.log1p(-recall) / math.log1p(-p_success))
    )


def required_search_recall(recall: float) -> float:
    """Return the candidate search recall needed to achieve ``recall`` after sketch filtering."""
    if not 0 < recall < 1 - SKETCH_MISS_RATE:
        raise ValueError(
            f"Recall must be between 0 and {1 - SKETCH_MISS_RATE}, not {recall}."
        )
    return recall + SKETCH_MISS_RATE
