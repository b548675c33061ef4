"""Odd sketches (Mitzenmacher, Pagh and Pham, WWW 2014), which are accurate for very similar sets.

Each MinHash sample of a set flips one bit of a bitmap. Samples that two sets have in common cancel
out in the XOR of their bitmaps, so all of its bits are used to measure the few samples that differ.
"""

import math

import numpy as np

from lotwash.llm.arrays import Ragged, mix64
from lotwash.llm.minhash import SketchFilter

N_SAMPLES = 512
N_BITS = 1024


def build_odd_sketches(signatures: np.ndarray) -> Ragged:
    """Build a parity bitmap for each signature of at least ``N_SAMPLES`` MinHash values."""
    indexed_samples = (
        signatures[:, :N_SAMPLES] | np.arange(N_SAMPLES, dtype=np.uint64) << 32
    )
    bit_indices = (mix64(indexed_samples) & (N_BITS - 1)).view(
        np.int64
    ) + N_BITS * np.arange(len(signatures))[:, None]
    flip_counts = np.bincount(
        bit_indices.ravel(), minlength=N_BITS * len(signatures)
    ).astype(np.uint8)
    return Ragged.from_matrix(
        np.packbits(flip_counts & 1).view(np.uint64).reshape(-1, N_BITS // 64)
    )


def estimate_similarity(distance: np.ndarray | int) -> np.ndarray:
    """Estimate the Jaccard similarity of two sets from their sketches' Hamming ``distance``."""
    unsaturated = np.maximum(
        1 - 2 * np.asarray(distance) / N_BITS, np.finfo(float).tiny
    )
    return np.maximum(0, 1 + N_BITS / (4 * N_SAMPLES) * np.log(unsaturated))


def build_odd_sketch_filter(threshold: float, miss_rate: float) -> SketchFilter:
    """Build a filter that rejects a pair at ``threshold`` with probability at most ``miss_rate``.

    The number of mismatched samples is binomially distributed, and each one flips two random bits
    of the XOR. This gives the exact distribution of its population count.
    """
    set_bit_ratio = np.arange(N_BITS + 1) / N_BITS
    popcount_pmf = (set_bit_ratio == 0).astype(float)
    distance_pmf = np.zeros(N_BITS + 1)
    for n_mismatches in range(N_SAMPLES + 1):
        p_outcome = (1 - threshold) ** n_mismatches * threshold ** (
            N_SAMPLES - n_mismatches
        )
        distance_pmf += (
            float(math.comb(N_SAMPLES, n_mismatches)) * p_outcome * popcount_pmf
        )
        for _ in range(2):
            popcount_pmf = np.roll(popcount_pmf * (1 - set_bit_ratio), 1) + np.roll(
                popcount_pmf * set_bit_ratio, -1
            )
    return SketchFilter(
        N_BITS // 64, int(np.cumsum(distance_pmf).searchsorted(1 - miss_rate))
    )
