"""Split paragraphs into content-defined chunks and match the chunks like paragraphs.

Two unrelated paragraphs that share a pasted passage are still dissimilar overall. To detect such
passages, each text is also split into overlapping chunks a few words longer than the minimum
passage length. Chunk boundaries lie at a fixed stride from an *anchor*, the long shingle with the
smallest hash in a window, so they align in every document that contains the window. Two chunks
around identical windows are similar regardless of their context words.

Chunks are compared only at the same offset from the same anchor. Chunks whose anchor appears in no
other document, which is nearly all of them, therefore never need to be generated.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwash.llm.arrays import Ragged, RollingHash, mix64, sizes_to_offsets, run_offsets
from lotwash.llm.buckets import drop_singleton_buckets
from lotwash.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, take_doc_keys
from lotwash.llm.paragraphs import UNIT_SCHEMA, Matcher, Stretches
from lotwash.llm.tasks import Batches, Columns, map_batches, map_texts, iter_text_chunks
from lotwash.llm.words import Words, window_starts
from lotwash.operators.lookup import sparse_lookup
from lotwash.workspace import Measured, ScratchSpace, measure


def find_duplicate_chunks(
    texts: DataFrame, known_duplicates: Measured, matcher: Matcher, n_words: int
) -> Measured:
    """Return the ``repeated`` chunks around windows of ``n_words`` words, per document key.

    Windows fully covered by the spans in ``known_duplicates`` are skipped.
    """
    with ScratchSpace(texts.sparkSession) as scratch:
        extract_anchors = partial(_extract_distinct_anchors, n_words)
        schema = f"{DOC_KEY_SCHEMA}, anchors array<long>"
        anchors = scratch.stage(
            map_texts(
                sparse_lookup(texts, known_duplicates, DOC_KEY), extract_anchors, schema
            )
        )
        shared_anchors = measure(
            drop_singleton_buckets(
                anchors.selectExpr("explode(anchors) AS bucket", *DOC_KEY)
            )
            .groupBy(*DOC_KEY)
            .agg(F.collect_set("bucket").alias("anchors"))
            .join(known_duplicates.frame, DOC_KEY, "left")
        )
    candidates = sparse_lookup(texts, shared_anchors, DOC_KEY, "inner")
    chunks = map_batches(
        candidates, partial(_extract_chunks, matcher, n_words), UNIT_SCHEMA
    )
    return matcher.repeated(chunks, texts, screened=False)


def max_context_words(matcher: Matcher, n_words: int) -> int:
    """Return how many extra words two chunks can each add to a shared window and still match."""
    n_shingles = max(0, n_words - matcher.shingle_words + 1)
    return n_shingles * (1 - matcher.threshold) // (2 * matcher.threshold)


def _find_window_anchors(
    words: Ragged, rows: pa.RecordBatch, n_words: int
) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Return window starts per text, anchor hashes and anchor positions, skipping known duplicates."""
    starts = window_starts(words, n_words)
    known_cumsum = sizes_to_offsets(
        Stretches.listed(words, rows["repeated"]).cover(len(words.values))
    )
    starts = starts.where(
        known_cumsum[starts.values + n_words] - known_cumsum[starts.values] < n_words
    )
    # Shingles one third of a window long are too long to match by chance or on a common phrase.
    shingle_size = max(1, n_words // 3)
    positions = np.arange(len(words.values) - shingle_size + 1)
    min_hashes = (
        RollingHash(words.values).of(positions, positions + shingle_size).view(np.int64)
    )
    n_covered = 1
    n_shingles = n_words - shingle_size + 1
    while step := min(n_covered, n_shingles - n_covered):
        positions = np.where(
            min_hashes[step:] < min_hashes[:-step], positions[step:], positions[:-step]
        )
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered = n_covered + step
    return starts, min_hashes[starts.values], positions[starts.values]


def _extract_distinct_anchors(
    n_words: int, texts: list[str], rows: pa.RecordBatch
) -> Columns:
    starts, anchors, _ = _find_window_anchors(Words(texts).by_text, rows, n_words)
    return {
        **take_doc_keys(rows, np.arange(len(texts))),
        "anchors": starts.holding(anchors).as_sets(),
    }


def _extract_chunks(
    matcher: Matcher, n_words: int, batches: Batches
) -> Iterator[Columns]:
    n_context = max_context_words(matcher, n_words)
    for texts, rows in iter_text_chunks(batches):
        words = Words(texts).by_text
        windows, anchors, positions = _find_window_anchors(words, rows, n_words)
        is_shared = np.isin(anchors, rows["anchors"].flatten().to_numpy())
        windows = windows.where(is_shared)
        anchors = anchors[is_shared]
        positions = positions[is_shared]
        row = windows.owners
        aligned_starts = windows.values - (windows.values - positions) % (n_context + 1)
        kinds = mix64((anchors + positions - aligned_starts).view(np.uint64))
        starts = np.maximum(aligned_starts, words.offsets[row])
        ends = np.minimum(aligned_starts + n_words + n_context, words.offsets[row + 1])
        # Adjacent windows usually share a chunk, or have identical chunks in repetitive text.
        content_hashes = RollingHash(words.values).of(starts, ends)
        bounds = run_offsets(
            row, kinds, content_hashes, windows.values - np.arange(len(row))
        )
        first, last = bounds[:-1], bounds[1:] - 1
        chunks = Stretches(row[first], starts[first], ends[first])
        yield from matcher.units(rows, words, chunks, ends[last], kinds[first])
