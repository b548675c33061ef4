"""Pipeline stages from a raw corpus to a training mix. Each consumes the previous stage's output.

Every stage preserves all columns, regardless of their names, and returns an empty DataFrame for
empty input. Texts of any length are processed in full; see each operator for its memory usage.
"""

from pyspark.sql import DataFrame, SparkSession

from lotwash.llm import chosen_path, decontamination, language, line_dedup, mixing
from lotwash.llm.jobs import BENCHMARK, DOCUMENTS, SOURCE_WEIGHTS
from lotwash.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep documents written mostly in one of the languages learned from the ``lang`` labels.

    Null texts and texts with no letters are dropped. If no row has a ``lang``, all rows are
    dropped. A null id or ``lang`` does not by itself exclude a row, and duplicate rows are kept or
    dropped together.
    """
    return language.filter_by_language_score(docs, language.train_tagger(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left with no words.

    Null and blank texts pass through unchanged, duplicate rows get the same text, and null ids
    sort last.
    """
    return line_dedup.drop_duplicate_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact or near-duplicate texts.

    Documents are near duplicates if their texts are similar now or were similar before line
    deduplication, based on the original documents in ``data_dir``. Duplicate rows collapse to one,
    and null ids sort last. Null and blank texts pass through unchanged.
    """
    return chosen_path.drop_near_duplicates(
        docs, originals=read_table(spark, data_dir, DOCUMENTS)
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of any item in the ``data_dir`` benchmark.

    Null and empty texts are kept, ids are ignored, and duplicate rows are kept or dropped together.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, data_dir, BENCHMARK)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Build the training mix, with one row and its ``epoch`` for each time a document is sampled.

    Null is treated as a separate source, texts with no words are excluded, and duplicate rows are
    counted individually.
    """
    return mixing.mix_sources(docs, mixing.round_robin_weights(SOURCE_WEIGHTS))
