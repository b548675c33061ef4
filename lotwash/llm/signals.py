"""Per-text counts as native Spark expressions that need no Python UDF or shuffle.

A word is a run of characters other than ASCII whitespace. All counts are 0 for null text.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwash.llm.expressions import let

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{_WHITESPACE_CHARS}]+"
_SYMBOLS = "#*$%&|<>"


class Signals(NamedTuple):
    """A text and its basic counts, as either expressions or precomputed columns."""

    text: Column
    n_words: Column
    word_chars: Column
    n_symbols: Column
    n_dup_lines: Column
    n_repeat_words: Column

    @classmethod
    def of(cls, text: Column, words: Column | None = None) -> "Signals":
        """Build lazily evaluated signals for ``text``. Pass ``words`` if already tokenized."""
        words = matches(text, WORD_PATTERN) if words is None else words
        return cls(
            text,
            n_words=F.size(words).cast("long"),
            word_chars=F.length(F.concat_ws("", words)).cast("long"),
            n_symbols=n_characters(text, _SYMBOLS),
            n_dup_lines=n_duplicate_lines(text),
            n_repeat_words=n_repeated_words(words),
        )


def matches(text: Column, pattern: str) -> Column:
    """Return all matches of ``pattern`` in ``text``."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def n_characters(text: Column, char_class: str) -> Column:
    """Count the code points that match the regex character class ``[char_class]``."""
    matching_chars = F.regexp_replace(
        F.coalesce(text, F.lit("")), f"[^{char_class}]+", ""
    )
    return F.length(matching_chars).cast("long")


def n_letterless_words(text: Column) -> Column:
    """Count the words that contain no letters."""
    pattern = (
        rf"[{_WHITESPACE_CHARS}](?![a-zA-Z])[^{_WHITESPACE_CHARS}\p{{L}}]++(?!\p{{L}})"
    )
    return F.size(matches(F.concat(F.lit(" "), text), pattern))


def lines(text: Column) -> Column:
    """Return the non-blank lines. Only ``\\n`` is treated as a line separator."""
    return F.filter(
        F.split(F.coalesce(text, F.lit("")), "\n"),
        lambda line: line.rlike(WORD_PATTERN),
    )


def n_duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return let(
        lines(text), lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
    ).cast("long")


def n_repeated_words(all_words: Column, window: int = 3) -> Column:
    """Count the words covered by an n-gram of ``window`` words that occurs more than once.

    Duplicate n-grams are found by sorting, so a text of n words takes O(n log n) time.
    """

    def count_covered_words(words: Column) -> Column:
        ngrams = F.transform(
            _candidate_ngram_starts(words, window),
            lambda start: F.struct(
                F.concat_ws(" ", *_ngram_at(words, start, window)).alias("key"),
                start.alias("start"),
            ),
        )
        starts = _filter_duplicate_keys(ngrams, lambda ngram: ngram.key).start
        covered = F.flatten(
            F.transform(starts, lambda pos: F.sequence(pos, pos + window - 1))
        )
        return F.when(
            F.size(words) > window, F.size(F.array_distinct(covered))
        ).otherwise(0)

    return let(all_words, count_covered_words).cast("long")


def _ngram_at(words: Column, start: Column, window: int) -> list[Column]:
    return [words[start + offset] for offset in range(window)]


def _candidate_ngram_starts(words: Column, window: int) -> Column:
    """Return the starts of n-grams with a duplicate hash. Integers sort far faster than n-grams."""
    packed = F.transform(
        F.sequence(F.lit(0), F.size(words) - window),
        lambda start: F.shiftleft(
            F.hash(*_ngram_at(words, start, window)).cast("long"), 32
        )
        + start,
    )
    candidates = _filter_duplicate_keys(packed, lambda value: F.shiftright(value, 32))
    return F.transform(
        candidates, lambda value: value.bitwiseAND(2**32 - 1).cast("int")
    )


def _filter_duplicate_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the values whose ``key`` occurs more than once. Values must sort by ``key`` first."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            return key(value).isin(
                key(F.get(sorted_values, i - 1)), key(F.get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, is_duplicate)

    return let(F.sort_array(values), keep_duplicates)
