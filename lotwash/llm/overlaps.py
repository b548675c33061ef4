"""Compute set intersection sizes within a single task."""

import numpy as np

from lotwash.llm.arrays import Ragged, mix64, slice_by_weight, run_offsets

# An element that occurs in more than 1 / _DENSE_SHARE of the sets is cheaper to handle as a dense
# matrix row than as a posting list.
_DENSE_SHARE = 16

# Maximum number of counts or posting list entries held in memory at a time.
MAX_CELLS_PER_BATCH = 1 << 20


def count_neighbor_overlaps(
    sets: Ragged, groups: np.ndarray, group_size: int
) -> np.ndarray:
    """Return a matrix whose ``[i, d]`` is the overlap of sets ``i`` and ``i + d`` within a group.

    All groups are processed with a single sort. Each group must be contiguous and contain at most
    ``group_size`` sets.
    """
    keys = sets.values.view(np.uint64) + mix64(groups.astype(np.uint64))[sets.owners]
    order = np.argsort(keys)
    keys, set_ids = keys[order], sets.owners[order]
    counts = np.zeros(len(sets) * group_size, np.int64)
    match_indices = np.arange(len(keys))
    for offset in range(1, group_size):
        match_indices = match_indices[match_indices + offset < len(keys)]
        match_indices = match_indices[
            keys[match_indices] == keys[match_indices + offset]
        ]
        a = set_ids[match_indices]
        b = set_ids[match_indices + offset]
        flat_indices = np.minimum(a, b) * group_size + abs(a - b)
        counts += np.bincount(
            flat_indices[groups[a] == groups[b]], minlength=len(counts)
        )
    return counts.reshape(-1, group_size)


class InvertedIndex:
    """Index from each element to the sets that contain it."""

    def __init__(self, sets: Ragged):
        order = np.argsort(sets.values)
        offsets = run_offsets(sets.values[order])
        self._elements = sets.values[order[offsets[:-1]]]
        self._holders = Ragged(sets.owners[order], offsets)
        is_dense = self._holders.sizes * _DENSE_SHARE > len(sets)
        self._matrix_row = np.cumsum(is_dense) * is_dense - 1
        dense_postings = self._holders.take(is_dense)
        self._matrix = np.zeros((len(dense_postings), len(sets)), np.float32)
        self._matrix[dense_postings.owners, dense_postings.values] = 1

    @property
    def queries_at_once(self) -> int:
        """Number of query sets to pass to ``overlaps`` per batch."""
        return max(1, MAX_CELLS_PER_BATCH // max(self._matrix.shape))

    def overlaps(self, queries: Ragged, n_sets: int) -> np.ndarray:
        """Return the intersection size of each query with each of the first ``n_sets`` sets."""
        counts = np.zeros((len(queries), n_sets))
        if not len(self._elements):
            return counts
        element_ids = np.minimum(
            self._elements.searchsorted(queries.values), len(self._elements) - 1
        )
        is_indexed = self._elements[element_ids] == queries.values
        query_ids = queries.owners[is_indexed]
        element_ids = element_ids[is_indexed]
        is_dense = self._matrix_row[element_ids] >= 0
        query_matrix = np.zeros((len(queries), len(self._matrix)), np.float32)
        query_matrix[query_ids[is_dense], self._matrix_row[element_ids[is_dense]]] = 1
        # Multiply in chunks, since float32 represents integers exactly only up to 2 ** 24.
        for start in range(0, len(self._matrix), MAX_CELLS_PER_BATCH):
            chunk = slice(start, start + MAX_CELLS_PER_BATCH)
            counts += query_matrix[:, chunk] @ self._matrix[chunk, :n_sets]
        query_ids = query_ids[~is_dense]
        element_ids = element_ids[~is_dense]
        for batch in slice_by_weight(
            self._holders.sizes[element_ids], MAX_CELLS_PER_BATCH
        ):
            postings = self._holders.take(element_ids[batch])
            flat_indices = query_ids[batch][postings.owners] * n_sets + postings.values
            np.add.at(counts.ravel(), flat_indices[postings.values < n_sets], 1.0)
        return counts
