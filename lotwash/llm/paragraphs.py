"""Find exact and near-duplicate paragraphs across documents with MinHash LSH.

A paragraph is a line of text. Its MinHash signature is split into bands, and paragraphs that match
on a whole band become candidate pairs. Candidates are verified by the exact Jaccard similarity of
their shingles, and the connected components of the verified pairs form clusters. The same pipeline
works for any span of words, referred to here as a *unit*.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwash.llm import minhash
from lotwash.llm.arrays import Ragged, sizes_to_offsets, slice_by_weight, concat_ranges
from lotwash.llm.buckets import drop_singleton_buckets
from lotwash.llm.clusters import find_exact_clusters, find_neighborhoods
from lotwash.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    take_doc_keys,
    flag_duplicates,
    keep_first_per_key,
)
from lotwash.llm.expressions import threshold_as_fraction
from lotwash.llm.minhash import Banding
from lotwash.llm.tasks import Batches, Columns, map_batches, iter_text_chunks
from lotwash.llm.words import Words, shingle_sets
from lotwash.operators.lookup import lookup, sparse_lookup
from lotwash.workspace import Measured, ScratchSpace, measure

# A unit spans words [start, end) of its text. Consecutive identical units extend to ``reach``.
UNIT_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, end int, reach int, kind long, member long, bands array<long>"
_SET_SCHEMA = "member long, kind long, has_copies boolean, elements array<long>, sketch array<long>"

# Units may overlap, so shingle them in batches of this many words to bound memory use.
_WORDS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class Stretches:
    """Word spans in a batch of texts: each span's ``row`` and its bounds in the flat word array."""

    row: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def listed(cls, words: Ragged, span_lists: pa.ListArray) -> "Stretches":
        """Build spans from per-text lists of ``start`` and ``end`` offsets relative to the text."""
        row = span_lists.value_parent_indices().to_numpy()
        spans = span_lists.flatten()
        return cls(
            row,
            *(
                spans.field(name).to_numpy() + words.offsets[row]
                for name in ("start", "end")
            ),
        )

    def cover(self, n_words: int) -> np.ndarray:
        """Return a boolean mask of the words covered by at least one span."""
        max_ends = np.zeros(n_words, np.int64)
        np.maximum.at(max_ends, self.starts, self.ends)
        return np.maximum.accumulate(max_ends) > np.arange(n_words)

    def shingled(
        self, words: Ragged, shingle_size: int
    ) -> Iterator[tuple[slice, Ragged]]:
        """Yield each batch of spans as a slice, together with its shingle sets."""
        sizes = self.ends - self.starts
        for batch_slice in slice_by_weight(sizes, _WORDS_PER_BATCH):
            span_words = words.values[
                concat_ranges(self.starts[batch_slice], sizes[batch_slice])
            ]
            yield batch_slice, shingle_sets(
                Ragged(span_words, sizes_to_offsets(sizes[batch_slice])), shingle_size
            )


@dataclass(frozen=True)
class Matcher:
    """LSH banding, candidate verification and clustering, shared by all unit types."""

    threshold: Fraction
    shingle_words: int
    banding: Banding

    @classmethod
    def tuned(cls, threshold: float, shingle_words: int, recall: float) -> "Matcher":
        """Build a matcher that finds a pair exactly at ``threshold`` with probability ``recall``."""
        exact_threshold = threshold_as_fraction(threshold)
        return cls(
            exact_threshold,
            shingle_words,
            Banding.tuned(threshold, minhash.required_search_recall(recall)),
        )

    def units(
        self,
        rows: pa.RecordBatch,
        words: Ragged,
        spans: Stretches,
        run_ends: np.ndarray,
        kinds: np.ndarray,
    ) -> Iterator[Columns]:
        """Convert spans to ``UNIT_SCHEMA`` rows. Only units of the same kind can collide."""
        for batch_slice, shingles in spans.shingled(words, self.shingle_words):
            row = spans.row[batch_slice]
            kind = kinds[batch_slice]
            bands = self.banding.keys(
                minhash.compute_signatures(shingles, self.banding.n_hashes)
            )
            yield {
                **take_doc_keys(rows, row),
                "start": spans.starts[batch_slice] - words.offsets[row],
                "end": spans.ends[batch_slice] - words.offsets[row],
                "reach": run_ends[batch_slice] - words.offsets[row],
                "kind": kind,
                "member": shingles.fingerprints() + kind,
                "bands": bands.holding(bands.values + kind[bands.owners]),
            }

    def repeated(self, units: DataFrame, texts: DataFrame, screened: bool) -> Measured:
        """Return the ``repeated`` spans per document key.

        A unit is a duplicate if its cluster contains a unit from an earlier document. Candidates
        are grouped for verification by kind or, if ``screened``, by a MinHash sketch prefilter.
        """
        with ScratchSpace(texts.sparkSession) as scratch:
            units = scratch.stage(units)
            clusters = self._clusters(units, texts, screened, scratch)
            clustered = lookup(units, clusters, ["member"]).selectExpr(
                *DOC_KEY,
                "(start, reach AS end) AS stretch",
                "coalesce(cluster, member) AS cluster",
            )
            duplicates = flag_duplicates(clustered, "cluster", DOC_KEY).where(
                "is_repeat"
            )
            duplicate_spans = F.collect_set("stretch").alias("repeated")
            return measure(duplicates.groupBy(*DOC_KEY).agg(duplicate_spans))

    def _clusters(
        self, units: DataFrame, texts: DataFrame, screened: bool, scratch: ScratchSpace
    ) -> DataFrame:
        """Return the ``cluster`` of each distinct unit (``member``) that is similar to another."""
        flagged = flag_duplicates(units, "member", [*DOC_KEY, "start"])
        distinct_units = keep_first_per_key(flagged, "member", scratch)
        banded = distinct_units.selectExpr("explode(bands) AS bucket", "member")
        collisions = scratch.stage(drop_singleton_buckets(banded))
        candidate_spans = (
            lookup(
                distinct_units,
                collisions.select("member").distinct(),
                ["member"],
                "semi",
            )
            .groupBy(*DOC_KEY)
            .agg(
                F.expr("collect_list((start, end, member, kind, has_copies)) AS wanted")
            )
        )
        candidate_texts = sparse_lookup(texts, candidate_spans, DOC_KEY, "inner")
        shingles = scratch.stage(
            map_batches(candidate_texts, partial(self._sets, screened), _SET_SCHEMA)
        )
        # Duplicate input rows emit the same shingle sets again, so deduplicate by member.
        shingles = keep_first_per_key(
            shingles.withColumn("is_repeat", F.lit(False)), "member", scratch
        )
        members = shingles.selectExpr(
            "member", "elements", "1L AS copies", "kind AS bucket"
        )
        if screened:
            sketched = scratch.stage(
                collisions.join(shingles.select("member", "sketch"), "member")
            )
            neighborhoods = find_neighborhoods(
                sketched, minhash.build_sketch_filter(self.threshold)
            )
            members = scratch.stage(
                lookup(members.drop("bucket"), neighborhoods, ["member"], "inner")
            )
        return find_exact_clusters(members, collisions, self.threshold).drop("n_links")

    def _sets(self, screened: bool, batches: Batches) -> Iterator[Columns]:
        for texts, rows in iter_text_chunks(batches):
            words, candidates = Words(texts).by_text, rows["wanted"].flatten()
            spans = Stretches.listed(words, rows["wanted"])
            for batch_slice, shingles in spans.shingled(words, self.shingle_words):
                sketches = pa.nulls(len(shingles))
                if screened:
                    sketches = minhash.compute_sketches(
                        minhash.compute_signatures(shingles, minhash.SKETCH_HASHES)
                    )
                passthrough = {
                    name: candidates.field(name)[batch_slice]
                    for name in ("member", "kind", "has_copies")
                }
                yield {**passthrough, "elements": shingles, "sketch": sketches}


def find_duplicate_paragraphs(texts: DataFrame, matcher: Matcher) -> Measured:
    """Return the word spans of duplicate paragraphs as ``repeated``, per document key."""

    def extract_paragraph_units(batches: Batches) -> Iterator[Columns]:
        for text_batch, rows in iter_text_chunks(batches):
            words = Words(text_batch)
            row = words.lines.row
            bounds = words.lines.words.offsets
            lines = Stretches(row, bounds[:-1], bounds[1:])
            kinds = np.zeros(len(row), np.uint64)
            yield from matcher.units(rows, words.by_text, lines, lines.ends, kinds)

    return matcher.repeated(
        map_batches(texts, extract_paragraph_units, UNIT_SCHEMA), texts, screened=True
    )
