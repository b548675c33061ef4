"""Normalization of free-text names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Body of a regex character class matching Unicode separators and the control characters that count
# as whitespace.
WHITE_SPACE = r"\p{Z}\x09-\x0d\x1c-\x1f\x85"

# Word separators, as the range U+002C to U+005F: comma, hyphen, period, slash, the digits and so on
# up to the underscore.
WORD_SEPARATORS = ",-_"

# Characters allowed in a lookup key.
KEY_CHARACTERS = "a-z0-9+"

# Characters allowed in a lookup key for values in any Unicode script.
UNICODE_KEY_CHARACTERS = r"\p{L}\p{M}\p{N}+"


def normalize_whitespace(text: Column | str) -> Column:
    """Trim and collapse whitespace, leaving the text otherwise unchanged for use as a label."""
    return F.trim(F.regexp_replace(text, f"[{WHITE_SPACE}]+", " "))


def normalize_words(text: Column | str, separators: str = WORD_SEPARATORS) -> Column:
    """Normalize to lowercase, space-separated words: ``' Q.V.K_7'`` becomes ``'q v k'``.

    Nulls are preserved, and text containing only separators becomes an empty string.
    """
    return F.trim(F.regexp_replace(F.lower(text), f"[{separators}{WHITE_SPACE}]+", " "))


def normalize_key(value: Column | str, characters: str = KEY_CHARACTERS) -> Column:
    """Build a compact lookup key: ``' Hoskendo-Z'`` becomes ``'hoskendoz'``.

    Numbers are cast to strings. Return null if the key would be empty.
    """
    key = F.regexp_replace(F.lower(value), f"[^{characters}]+", "")
    return F.nullif(key, F.lit(""))
