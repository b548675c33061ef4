"""Vectorised tokenisation of a batch of texts into words, lines and shingles.

Words are lower-cased and compared by 64-bit hash.
"""

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import cache, cached_property

import numpy as np

from lotwash.llm.arrays import Ragged, RollingHash, sizes_to_offsets, concat_ranges

_LINE_BREAK = ord("\n")


class CharClass(IntEnum):
    """Ordered character classes. Values of ``LETTER`` and above are letters."""

    BLANK = 0
    SYMBOL = 1
    DIGIT = 2
    MARK = 3
    LETTER = 4
    CAPITAL = 5


@dataclass(frozen=True)
class Lines:
    """Lines with at least one word: source row index, zero-based line number and word hashes."""

    row: np.ndarray
    number: np.ndarray
    words: Ragged


class Words:
    """Tokenise texts into runs of characters of class ``made_of`` or above.

    The default splits on whitespace. ``starts`` and ``ends`` are offsets into ``characters``, where
    each text is followed by a line break.
    """

    def __init__(self, texts: Sequence[str], made_of: CharClass = CharClass.SYMBOL):
        joined = "\n".join([*texts, ""])
        self.characters = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        self.text_starts = sizes_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        self.folded = _case_folding_table(made_of).take(self.characters)
        boundaries = np.flatnonzero(np.diff(self.folded > 0, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.spelling = RollingHash(self.folded)
        self.by_text = Ragged(
            self.spelling.of(self.starts, self.ends),
            self.starts.searchsorted(self.text_starts),
        )

    @cached_property
    def kinds(self) -> np.ndarray:
        """The ``CharClass`` of each character."""
        return _char_class_table().take(self.characters)

    @cached_property
    def lines(self) -> Lines:
        """The word hashes grouped by line."""
        line_breaks = np.flatnonzero(self.characters == _LINE_BREAK)
        word_counts = np.diff(self.starts.searchsorted(line_breaks), prepend=0)
        non_empty = np.flatnonzero(word_counts)
        rows = self.text_starts.searchsorted(line_breaks[non_empty], "right") - 1
        line_numbers = non_empty - line_breaks.searchsorted(self.text_starts)[rows]
        return Lines(
            rows,
            line_numbers,
            Ragged(self.by_text.values, sizes_to_offsets(word_counts[non_empty])),
        )


def window_starts(words: Ragged, length: int) -> Ragged:
    """Return each row's start offsets in ``words.values`` for sliding windows of ``length`` words."""
    counts = np.maximum(words.sizes - length + 1, 0)
    return Ragged(concat_ranges(words.offsets[:-1], counts), sizes_to_offsets(counts))


def shingle_sets(words: Ragged, length: int) -> Ragged:
    """Return each row's distinct ``length``-word shingle hashes. A shorter, non-empty row has one."""
    counts = np.maximum(words.sizes - length + 1, words.sizes > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    ends = np.minimum(starts + length, np.repeat(words.offsets[1:], counts))
    return Ragged(
        RollingHash(words.values).of(starts, ends), sizes_to_offsets(counts)
    ).as_sets()


@cache
def _char_class_table() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    char_classes = np.full(len(characters), CharClass.SYMBOL, np.uint8)
    char_classes[np.strings.isspace(characters)] = CharClass.BLANK
    char_classes[np.strings.isalnum(characters)] = CharClass.DIGIT
    # All scripts that use combining marks are in the first two Unicode planes.
    marks = [
        code for code in range(0x20000) if unicodedata.category(chr(code))[0] == "M"
    ]
    char_classes[marks] = CharClass.MARK
    is_letter = np.strings.isalpha(characters)
    char_classes[is_letter] = CharClass.LETTER
    char_classes[is_letter & np.strings.istitle(characters)] = CharClass.CAPITAL
    return char_classes


@cache
def _case_folding_table(made_of: CharClass) -> np.ndarray:
    """Map word characters to their lower-case code point plus one, and all others to zero."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    capitals = np.flatnonzero(_char_class_table() == CharClass.CAPITAL)
    code_points[capitals] = [ord(chr(code).lower()[0]) for code in capitals]
    return np.where(_char_class_table() >= made_of, code_points + 1, 0)
