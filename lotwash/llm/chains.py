"""Forward-backward algorithm, vectorized over a batch of label sequences."""

import numpy as np

from lotwash.llm.arrays import sizes_to_offsets, concat_ranges


class ChainPosterior:
    """Posterior label distribution of a linear-chain conditional random field (CRF).

    ``scores[i, k]`` is the log potential of label ``k`` at position ``i``, ``transitions[j, k]``
    is the log potential of label ``k`` following ``j``, and ``sizes`` gives the length of each
    chain. Positions are packed in time-major order, so each time step processes all chains at
    once.
    """

    def __init__(self, scores: np.ndarray, transitions: np.ndarray, sizes: np.ndarray):
        longest_first = np.argsort(-sizes, kind="stable")
        batch_sizes = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
        chain_ids = longest_first[
            concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
        ]
        self._positions = sizes_to_offsets(sizes)[chain_ids] + np.repeat(
            np.arange(len(batch_sizes)), batch_sizes
        )
        offsets = sizes_to_offsets(batch_sizes).tolist()
        self._steps = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, start, end in zip(offsets, offsets[1:], offsets[2:])
        ]
        self._moves = np.exp(transitions - transitions.max())
        self._potentials = np.exp(scores - scores.max(axis=1, keepdims=True))[
            self._positions
        ]
        self._forward, self._backward = self._potentials.copy(), np.ones_like(
            self._potentials
        )
        # Normalize messages at every step to avoid underflow or overflow on long chains.
        for prev, curr in self._steps:
            self._forward[curr] *= _normalize_rows(self._forward[prev] @ self._moves)
        for prev, curr in reversed(self._steps):
            weighted_beta = self._potentials[curr] * self._backward[curr]
            self._backward[prev] = _normalize_rows(weighted_beta @ self._moves.T)

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        marginals = np.empty_like(self._forward)
        marginals[self._positions] = _normalize_rows(self._forward * self._backward)
        return marginals

    def expected_transitions(self) -> np.ndarray:
        """Return the expected count of each label transition, summed over all chains."""
        total = np.zeros_like(self._moves)
        for prev, curr in self._steps:
            alpha = self._forward[prev]
            weighted_beta = self._potentials[curr] * self._backward[curr]
            total += alpha.T @ (
                weighted_beta
                / (alpha @ self._moves * weighted_beta).sum(axis=1, keepdims=True)
            )
        return total * self._moves


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.einsum("ij->i", matrix)[:, None]
