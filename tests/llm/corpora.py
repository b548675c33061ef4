"""Small synthetic test corpora and pure-Python reference implementations."""

import random
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwash.operators.columns import create_local_frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row text_hash member bucket first size count key score verdict kept copies target matches"
    " removed_lines given_id new_text n_rows findings turn quoted a.b"
).split()


def generate_words(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi nu pe ra si to"
) -> list:
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def mutate_words(rng: random.Random, words: list, n_changes: int) -> list:
    mutated = list(words)
    for position in rng.sample(range(len(words)), n_changes):
        mutated[position] = f"new{rng.getrandbits(40)}"
    return mutated


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) tuples; the last two are optional."""
    padded_rows = [(*row, *("aa", "web")[len(row) - 2 :]) for row in rows]
    return create_local_frame(spark, padded_rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def shingles(text: str | None, length: int = 5) -> set:
    words = (text or "").lower().split()
    return {
        tuple(words[i : i + length])
        for i in range(max(len(words) - length + 1, bool(words)))
    }


def meets_jaccard_threshold(a: set, b: set, threshold: float = 0.8) -> bool:
    return bool(a and b) and Fraction(len(a & b), len(a | b)) >= Fraction(
        str(threshold)
    )


def find_connected_components(adjacency: dict) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_ids = {}
    for start in sorted(adjacency):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += adjacency[node]
    return component_ids
