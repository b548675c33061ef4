"""Remove long passages that already appear in an earlier document."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwash.llm.arrays import run_offsets
from lotwash.llm.documents import DOC_KEY, to_keyed_rows, to_keyed_texts
from lotwash.llm.paragraphs import Matcher, Stretches, find_duplicate_paragraphs
from lotwash.llm.pieces import find_duplicate_chunks
from lotwash.llm.tasks import Columns, make_text_udf
from lotwash.llm.words import Words
from lotwash.operators.lookup import sparse_lookup

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def deduplicate_passages(
    docs: DataFrame,
    min_words: int = 50,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.99,
) -> DataFrame:
    """Return each row's ``doc_id``, its ``text`` without duplicate passages, and what was removed.

    A passage is at least ``min_words`` consecutive words. It is a duplicate if it consists of
    paragraphs, or chunks of paragraphs, that cluster with those of earlier documents at a shingle
    Jaccard similarity of ``threshold``, ignoring case and whitespace. A pair exactly at the
    threshold is found with probability ``recall``. Chunking detects a verbatim passage at any
    offset, but may also remove a few words on either side (up to five by default).
    ``removed_spans`` holds half-open code point ranges in the original text, and
    ``n_removed_words`` counts the words in them.

    The first document containing a passage keeps all its occurrences. Null, blank and short texts
    are returned unchanged, and a fully duplicated text becomes empty. Rows with the same id and
    text count as one document and get the same result; rows with a null id are ordered last. Long
    texts are processed in full, using about 40 bytes of task memory per character. Other columns
    are ignored, and empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError("A passage has at least one word.")
    texts = to_keyed_texts(docs)
    matcher = Matcher.tuned(threshold, shingle_words, recall)
    duplicate_paragraphs = find_duplicate_paragraphs(texts, matcher)
    duplicate_chunks = find_duplicate_chunks(
        texts, duplicate_paragraphs, matcher, min_words
    )
    grouped = duplicate_paragraphs.frame.union(duplicate_chunks.frame).groupBy(*DOC_KEY)
    duplicate_spans = grouped.agg(F.expr("flatten(collect_list(repeated)) AS repeated"))
    joined = sparse_lookup(
        to_keyed_rows(docs.select("doc_id", "text")), duplicate_spans, DOC_KEY
    )
    schema = f"text string, n_removed_words long, removed_spans {_SPANS_SCHEMA}"
    remove_udf = make_text_udf(
        docs.sparkSession, partial(_remove_passages, min_words), schema
    )
    affected_text = F.expr("if(repeated IS NULL, NULL, row.text)")
    return joined.withColumn("cut", remove_udf(affected_text, "repeated")).selectExpr(
        "row.doc_id",
        "coalesce(cut.text, row.text) AS text",
        "cut.n_removed_words",
        "cut.removed_spans",
    )


def _remove_passages(
    min_words: int, texts: list[str], repeated: pa.ListArray
) -> Columns:
    """Remove duplicate passages and their trailing whitespace. ``text`` is null if unchanged."""
    words = Words(texts)
    by_text = words.by_text
    is_duplicate = Stretches.listed(by_text, repeated).cover(len(by_text.values))
    bounds = run_offsets(is_duplicate, by_text.owners)
    should_remove = is_duplicate[bounds[:-1]] & (np.diff(bounds) >= min_words)
    run_starts = bounds[:-1][should_remove]
    run_ends = bounds[1:][should_remove]
    row = by_text.owners[run_starts]
    next_word_starts = np.append(words.starts, len(words.characters))[run_ends]
    char_ends = np.minimum(next_word_starts, words.text_starts[row + 1] - 1)
    spans_by_text = [[] for _ in texts]
    char_bounds = (
        np.array([words.starts[run_starts], char_ends]) - words.text_starts[row]
    )
    for i, start, end in zip(row, *char_bounds.tolist()):
        spans_by_text[i].append((start, end))
    return {
        "text": [
            _remove_spans(text, spans) if spans else None
            for text, spans in zip(texts, spans_by_text)
        ],
        "n_removed_words": np.bincount(row, run_ends - run_starts, len(texts)).astype(
            np.int64
        ),
        "removed_spans": spans_by_text,
    }


def _remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return "".join(text[start:end] for start, end in zip(offsets[0::2], offsets[1::2]))
