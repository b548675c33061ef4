"""Language-agnostic, document-level style features."""

import numpy as np

from lotwash.llm.arrays import Ragged, sizes_to_offsets, run_offsets
from lotwash.llm.words import CharClass, Words, shingle_sets

FEATURES = (
    "n_words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "letterless_word_share",
    "capitalised_word_share",
    "capital_share",
    "digit_share",
    "symbol_share",
    "vocabulary_growth",
    "top_word_share",
    "stutter_share",
    "repeated_trigram_share",
    "words_per_line",
    "repeated_line_share",
    "sentence_end_share",
    "finished_line_share",
)

_SENTENCE_ENDS = [ord(mark) for mark in ".!?。"]


def extract_text_features(texts: list[str]) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. A text with no words gets all zeros."""
    words = Words(texts)
    words_by_text, lines = words.by_text, words.lines
    lengths = words.ends - words.starts
    n_words = words_by_text.sizes
    n_lines = np.bincount(lines.row, minlength=len(texts))
    n_chars = words_by_text.holding(lengths).reduce(np.add)

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return _safe_divide(
            np.diff(sizes_to_offsets(mask)[words_by_text.offsets]), n_words
        )

    def char_fraction(char_class: CharClass) -> np.ndarray:
        positions = np.flatnonzero(words.kinds == char_class)
        return _safe_divide(np.diff(positions.searchsorted(words.text_starts)), n_chars)

    has_letter = np.maximum.reduceat(words.kinds, words.starts) >= CharClass.LETTER
    ends_sentence = np.isin(words.characters[words.ends - 1], _SENTENCE_ENDS)
    repeats_previous = np.ones(len(lengths), bool)
    repeats_previous[run_offsets(words_by_text.values, words_by_text.owners)[:-1]] = (
        False
    )
    n_trigrams = np.maximum(n_words - 2, n_words > 0)
    n_distinct, top_word_count = _vocabulary_stats(words_by_text)
    distinct_lines = Ragged(
        lines.words.fingerprints(), sizes_to_offsets(n_lines)
    ).as_sets()
    n_punctuated_lines = np.bincount(
        lines.row, ends_sentence[lines.words.offsets[1:] - 1], len(texts)
    )
    features = {
        "n_words": n_words,
        "mean_word_length": _safe_divide(n_chars, n_words),
        "short_word_share": word_fraction(lengths <= 3),
        "long_word_share": word_fraction(lengths >= 16),
        "letterless_word_share": word_fraction(~has_letter),
        "capitalised_word_share": word_fraction(
            words.kinds[words.starts] == CharClass.CAPITAL
        ),
        "capital_share": char_fraction(CharClass.CAPITAL),
        "digit_share": char_fraction(CharClass.DIGIT),
        "symbol_share": char_fraction(CharClass.SYMBOL),
        "vocabulary_growth": np.log1p(n_distinct) / np.log(n_words + 2),
        "top_word_share": _safe_divide(top_word_count, n_words),
        "stutter_share": word_fraction(repeats_previous),
        "repeated_trigram_share": _safe_divide(
            n_trigrams - shingle_sets(words_by_text, 3).sizes, n_trigrams
        ),
        "words_per_line": _safe_divide(n_words, n_lines),
        "repeated_line_share": _safe_divide(n_lines - distinct_lines.sizes, n_lines),
        "sentence_end_share": word_fraction(ends_sentence),
        "finished_line_share": _safe_divide(n_punctuated_lines, n_lines),
    }
    return np.stack([features[name] for name in FEATURES], axis=1).astype(np.float32)


def _safe_divide(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return counts / np.maximum(totals, 1)


def _vocabulary_stats(words_by_text: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of distinct words and the count of its most frequent word."""
    offsets = run_offsets(words_by_text.sorted().values, words_by_text.owners)
    counts = Ragged(np.diff(offsets), offsets.searchsorted(words_by_text.offsets))
    return counts.sizes, counts.reduce(np.maximum)
