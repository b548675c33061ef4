"""Parity bitmaps, which give a cheap lower bound on the symmetric difference of two sets.

Each element flips one bit, so a bit can only differ because of an element in exactly one of the sets
(Sandes, Teodoro and Melo, "Bitmap filter", 2020). Larger sets get wider bitmaps. Widths are powers
of two, so XOR-folding a bitmap yields the narrower bitmap of the same set.
"""

from collections.abc import Iterator

import numpy as np

from lotwash.llm.arrays import Ragged, mix64, sizes_to_offsets

_MAX_LONGS = 64


def build_parity_bitmaps(sets: Ragged, max_distances: np.ndarray) -> Ragged:
    """Build bitmaps wide enough for unrelated sets to differ in over ``max_distances`` bits."""
    required_longs = np.clip((2.5 * max_distances + 40) / 64, 1, _MAX_LONGS)
    widths = 1 << np.ceil(np.log2(required_longs)).astype(np.int64)
    offsets = sizes_to_offsets(widths)
    hashes = mix64(sets.values)
    long_indices = offsets[sets.owners] + (
        (hashes >> 6).view(np.int64) & (widths[sets.owners] - 1)
    )
    longs = np.zeros(offsets[-1], np.uint64)
    np.bitwise_xor.at(longs, long_indices, np.uint64(1) << (hashes & 63))
    return Ragged(longs, offsets)


def iter_folded_bitmaps(bitmaps: Ragged) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each width, ascending, yield a bitmap matrix and each set's row index (-1 if absent)."""
    width = 1
    while (is_wide_enough := bitmaps.sizes >= width).any():
        wide_bitmaps = bitmaps.take(is_wide_enough)
        chunks = wide_bitmaps.values.view(np.uint64).reshape(-1, width)
        matrix = np.bitwise_xor.reduceat(chunks, wide_bitmaps.offsets[:-1] // width)
        yield matrix, np.cumsum(is_wide_enough) * is_wide_enough - 1
        width *= 2
