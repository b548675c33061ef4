"""A linear-chain conditional random field (CRF) for word-level language identification.

Word features are prefixes, suffixes, character n-grams and lexicon membership, hashed into a
fixed-size table. Each line is tagged as one sequence.
"""

import random
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, islice

import numpy as np

from lotwash.llm.arrays import mix64, sizes_to_offsets, concat_ranges
from lotwash.llm.chains import ChainPosterior
from lotwash.llm.words import CharClass, Words

# Number of weights per language. If the model would exceed _WEIGHT_BUDGET, the table shrinks to no
# fewer than _MIN_FEATURES, at the cost of more hash collisions.
N_FEATURES = 1 << 18
_WEIGHT_BUDGET = 1 << 24
_MIN_FEATURES = 1 << 12

AFFIX_LENGTHS = (1, 2, 3, 4)
NGRAM_LENGTHS = (1, 2, 3)

# Minimum number of occurrences in a language's training examples for a word to enter its lexicon.
LEXICON_MIN_COUNT = 3

# Examples are monolingual, so they are split into fragments and shuffled to simulate code-switching.
_MAX_FRAGMENT_WORDS = 40
_FRAGMENTS_PER_CHAIN = 2
_FRAGMENTS_PER_STEP = 256
_MIN_STEPS = 100
_CACHED_STEPS = 16
_LEARNING_RATE = 0.1
_TRANSITION_LEARNING_RATE = 0.5
_L2_REGULARIZATION = 0.01


@dataclass(frozen=True)
class _Features:
    """Sparse features: each token's vocabulary index, and (vocabulary index, feature) pairs."""

    spelling: np.ndarray
    holder: np.ndarray
    feature: np.ndarray


@dataclass(frozen=True)
class Tagger:
    """A trained CRF model. Uses up to one megabyte per language, plus its lexicons."""

    languages: tuple[str, ...]
    alphabet: np.ndarray
    lexicon_words: np.ndarray
    lexicon_features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, examples: Sequence[tuple[str, str]]) -> "Tagger":
        """Train on (language, text) pairs by maximising the conditional likelihood with AdaGrad."""
        languages = tuple(sorted({language for language, _ in examples}))
        fragments = _split_into_fragments(
            [(languages.index(name), text) for name, text in sorted(examples)]
        )
        batches = list(batched(fragments, _FRAGMENTS_PER_STEP))
        batch_arrays = [
            (np.unique(words.folded), words.by_text.values, labels)
            for words, labels, _ in map(_build_training_sequences, batches or [()])
        ]
        alphabet, hashes, labels = map(np.concatenate, zip(*batch_arrays))
        budget_per_language = _WEIGHT_BUDGET >> (len(languages) - 1).bit_length()
        n_features = max(_MIN_FEATURES, min(N_FEATURES, budget_per_language))
        tagger = cls(
            languages,
            np.unique(alphabet),
            *_build_lexicons(hashes, labels, len(languages)),
            weights=np.zeros((len(languages), n_features), np.float32),
            transitions=np.zeros((len(languages), len(languages))),
        )
        if len(languages) > 1 and len(labels):
            tagger._train(batches)
        return tagger

    def marginals(self, words: Words) -> np.ndarray:
        """Return the marginal probability of each language for each word.

        A word made up entirely of characters unseen in training gets an all-zero row.
        """
        posterior = self._posterior(self._features(words), words.lines.words.sizes)
        known_cumsum = sizes_to_offsets(
            np.isin(words.folded, self.alphabet, kind="table")
        )
        return (
            posterior.marginals()
            * (known_cumsum[words.ends] > known_cumsum[words.starts])[:, None]
        )

    def _features(self, words: Words) -> _Features:
        hashes, first_idx, token_ids = np.unique(
            words.by_text.values, return_index=True, return_inverse=True
        )
        starts = words.starts[first_idx]
        ends = words.ends[first_idx]
        vocab_ids = np.arange(len(first_idx))
        lexicon_idx = self.lexicon_words.searchsorted(hashes)
        groups = [
            (
                vocab_ids,
                self.lexicon_features[lexicon_idx]
                * (self.lexicon_words[lexicon_idx] == hashes),
            )
        ]
        for n in AFFIX_LENGTHS:
            groups.append(
                (vocab_ids, words.spelling.of(starts, np.minimum(starts + n, ends)))
            )
            groups.append(
                (vocab_ids, words.spelling.of(np.maximum(ends - n, starts), ends))
            )
        for n in NGRAM_LENGTHS:
            counts = np.maximum(ends - starts - n + 1, 0)
            positions = concat_ranges(starts, counts)
            groups.append(
                (
                    np.repeat(vocab_ids, counts),
                    words.spelling.of(positions, positions + n),
                )
            )
        mask = self.weights.shape[1] - 1
        features = [
            (values + group_idx) & mask for group_idx, (_, values) in enumerate(groups)
        ]
        word_ids = [ids for ids, _ in groups]
        return _Features(
            token_ids, np.concatenate(word_ids), np.concatenate(features).view(np.int64)
        )

    def _posterior(
        self, features: _Features, sequence_lengths: np.ndarray
    ) -> ChainPosterior:
        scores = [
            np.bincount(features.holder, row[features.feature]) for row in self.weights
        ]
        return ChainPosterior(
            np.stack(scores, 1)[features.spelling], self.transitions, sequence_lengths
        )

    def _train(self, batches: Sequence[Sequence[tuple[int, str]]]) -> None:
        @lru_cache(_CACHED_STEPS)
        def featurize_batch(batch_idx: int) -> tuple[_Features, np.ndarray, np.ndarray]:
            words, labels, sequence_lengths = _build_training_sequences(
                batches[batch_idx]
            )
            return self._features(words), labels, sequence_lengths

        weight_sq_sum = np.ones_like(self.weights)
        transition_sq_sum = np.ones_like(self.transitions)
        for step in range(max(_MIN_STEPS, 2 * len(batches))):
            weight_grad, transition_grad = self._gradients(
                *featurize_batch(step % len(batches))
            )
            weight_sq_sum += weight_grad**2
            transition_sq_sum += transition_grad**2
            self.weights[...] += _LEARNING_RATE * weight_grad / np.sqrt(weight_sq_sum)
            self.transitions[...] += (
                _TRANSITION_LEARNING_RATE * transition_grad / np.sqrt(transition_sq_sum)
            )

    def _gradients(
        self, features: _Features, labels: np.ndarray, sequence_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature weight and transition gradients (observed minus expected counts)."""
        posterior = self._posterior(features, sequence_lengths)
        observed = np.eye(len(self.languages))[labels]
        weight_grad = -_L2_REGULARIZATION * self.weights
        for row, errors in zip(weight_grad, (observed - posterior.marginals()).T):
            word_errors = np.bincount(features.spelling, errors)
            row += np.bincount(features.feature, word_errors[features.holder], len(row))
        next_idx = concat_ranges(
            sizes_to_offsets(sequence_lengths)[:-1] + 1,
            np.maximum(sequence_lengths - 1, 0),
        )
        return (
            weight_grad,
            observed[next_idx - 1].T @ observed[next_idx]
            - posterior.expected_transitions(),
        )


def tokenize_words(texts: Sequence[str]) -> Words:
    """Tokenize texts into the words to tag: runs of letters and combining marks."""
    return Words(texts, CharClass.MARK)


def _split_into_fragments(examples: Sequence[tuple[int, str]]) -> list[tuple[int, str]]:
    rng, fragments = random.Random(0), []
    for label, text in examples:
        words = (word for word in text.split() if any(map(str.isalpha, word)))
        while fragment := " ".join(islice(words, rng.randint(1, _MAX_FRAGMENT_WORDS))):
            fragments.append((label, fragment))
    rng.shuffle(fragments)
    return fragments


def _build_training_sequences(
    fragments: Sequence[tuple[int, str]],
) -> tuple[Words, np.ndarray, np.ndarray]:
    """Group fragments into sequences and return the words, word labels and sequence lengths."""
    words = tokenize_words([text for _, text in fragments])
    labels = np.repeat(
        np.array([label for label, _ in fragments], int), words.by_text.sizes
    )
    sequence_starts = words.by_text.offsets[:-1:_FRAGMENTS_PER_CHAIN]
    return words, labels, np.diff(sequence_starts, append=len(labels))


def _build_lexicons(
    word_hashes: np.ndarray, labels: np.ndarray, n_labels: int
) -> tuple[np.ndarray, ...]:
    """Return sorted word hashes ending in a sentinel, and each word's lexicon membership hash."""
    vocab = np.append(np.unique(word_hashes), np.uint64(2**64 - 1))
    features = np.zeros(len(vocab), np.uint64)
    for label, label_hash in enumerate(
        mix64(np.arange(1, n_labels + 1, dtype=np.uint64))
    ):
        label_words, counts = np.unique(
            word_hashes[labels == label], return_counts=True
        )
        features[
            vocab.searchsorted(label_words[counts >= LEXICON_MIN_COUNT])
        ] += label_hash
    in_lexicon = np.append(features[:-1] > 0, True)
    return vocab[in_lexicon], features[in_lexicon]
