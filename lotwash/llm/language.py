"""Language identification for documents and for segments of code-switched documents."""

from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwash.llm.arrays import Ragged, run_offsets
from lotwash.llm.memory import release_memory
from lotwash.llm.tagger import Tagger, tokenize_words
from lotwash.llm.tasks import Columns, make_text_udf
from lotwash.llm.words import CharClass, Words
from lotwash.operators.columns import require_columns
from lotwash.operators.lookup import lookup
from lotwash.workspace import measure

UNDETERMINED = "und"

# Message passing for this many languages uses as much memory as all other processing of a text.
_LANGUAGES_PER_WEIGHT = 8

_SEGMENTS = "array<struct<lang: string, start: int, end: int>>"
_SCHEMA = f"lang_pred string, score double, segments {_SEGMENTS}"


def train_tagger(
    labelled_df: DataFrame, max_examples: int = 4000, max_chars: int = 4_000_000
) -> Tagger:
    """Train a tagger on a sample of the rows that have both ``text`` and ``lang``.

    The ``max_examples`` and ``max_chars`` budgets are split evenly across languages. Distinct texts
    are sampled by hash, for reproducibility, until each language's quota is reached, and are never
    truncated. Every language gets at least one text, falling back to its shortest. Any number of
    languages is supported, but the cost per word is quadratic in that number.
    """
    require_columns(labelled_df, ["text", "lang"])
    valid_df = (
        labelled_df.selectExpr("string(text) AS text", "string(lang) AS lang")
        .where(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
        .selectExpr(
            "*", "length(text) AS size", "shiftrightunsigned(xxhash64(text), 32) AS lot"
        )
        .withColumn("rank", F.expr("shiftleft(bigint(size), 32) + lot"))
    )
    lang_stats = measure(
        valid_df.groupBy("lang").agg(
            F.expr("count(*) AS n"), F.expr("min(rank) AS least")
        )
    )
    n_texts, n_chars = (
        limit // max(1, lang_stats.n_rows) for limit in (max_examples, max_chars)
    )
    window = "OVER (PARTITION BY lang ORDER BY lot, text)"
    sample_df = (
        lookup(valid_df, lang_stats, ["lang"], "inner")
        .where(
            f"size <= {n_chars} AND lot / {2**32} * n < {2 * n_texts + 20} OR rank = least"
        )
        .distinct()
        .selectExpr(
            "lang", "text", f"count(*) {window} AS turn", f"sum(size) {window} AS used"
        )
        .where(f"turn = 1 OR turn <= {n_texts} AND used <= {n_chars}")
    )
    tagger = Tagger.fit([(row.lang, row.text) for row in sample_df.collect()])
    release_memory()
    return tagger


def detect_languages(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return each row's ``doc_id``, primary language ``lang_pred``, ``score`` and ``segments``.

    The score is the expected fraction of words in the primary language; ties go to the first
    language by name. Segments are maximal runs of words with the same most likely language, given
    as half-open ranges of code points.

    Texts that are null or contain no letters are labelled ``und`` with a score of 0, as are all
    texts if the tagger has no languages. Predictions depend only on the text: rows with duplicate
    or null ids are processed independently, other columns are ignored, and empty input returns no
    rows. Long texts are not truncated and use about 25 bytes of task memory per character, plus 8
    per language.
    """
    require_columns(docs, ["doc_id", "text"])
    return docs.select("doc_id", _language_prediction(docs, tagger)).select(
        "doc_id", "verdict.*"
    )


def filter_by_language_score(
    docs: DataFrame, tagger: Tagger, min_score: float = 0.65
) -> DataFrame:
    """Keep rows whose detected language scores at least ``min_score``, preserving all columns."""
    require_columns(docs, ["text"])
    scored = docs.select(F.struct("*").alias("row"), _language_prediction(docs, tagger))
    is_confident = (scored.verdict.lang_pred != UNDETERMINED) & (
        scored.verdict.score >= min_score
    )
    return scored.where(is_confident).select("row.*")


def _language_prediction(docs: DataFrame, tagger: Tagger) -> Column:
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)
    memory_weight = 1 + len(tagger.languages) // _LANGUAGES_PER_WEIGHT
    predict_udf = make_text_udf(
        docs.sparkSession,
        partial(_predict_languages, broadcast_tagger),
        _SCHEMA,
        memory_weight,
    )
    return predict_udf(F.col("text").cast("string")).alias("verdict")


def _predict_languages(shared: Broadcast, texts: list[str]) -> Columns:
    tagger, n = shared.value, len(texts)
    if not tagger.languages:
        return {
            "lang_pred": [UNDETERMINED] * n,
            "score": np.zeros(n),
            "segments": [[]] * n,
        }
    words = tokenize_words(texts)
    marginals = tagger.marginals(words)
    expected_counts = np.stack(
        [np.bincount(words.by_text.owners, probs, n) for probs in marginals.T], 1
    )
    has_letter = (
        Ragged(words.kinds, words.text_starts).reduce(np.maximum) >= CharClass.LETTER
    )
    lang_names = np.array([*tagger.languages, UNDETERMINED], object)
    scores = expected_counts.max(axis=1) / np.maximum(words.by_text.sizes, 1)
    labels = np.where(marginals.any(axis=1), marginals.argmax(axis=1), -1)
    return {
        "lang_pred": lang_names[
            np.where(has_letter, expected_counts.argmax(axis=1), -1)
        ],
        "score": np.minimum(scores, 1) * has_letter,
        "segments": _build_segments(words, labels, lang_names),
    }


def _build_segments(
    words: Words, labels: np.ndarray, lang_names: np.ndarray
) -> list[list[tuple]]:
    bounds = run_offsets(labels, words.by_text.owners)
    first, last = bounds[:-1], bounds[1:] - 1
    row_indices = words.by_text.owners[first]
    offset = words.text_starts[row_indices]
    starts = (words.starts[first] - offset).tolist()
    ends = (words.ends[last] - offset).tolist()
    segments = [[] for _ in range(len(words.by_text))]
    for row_index, *segment in zip(
        row_indices.tolist(), lang_names[labels[first]], starts, ends
    ):
        segments[row_index].append(tuple(segment))
    return segments
