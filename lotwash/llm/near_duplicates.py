"""Near-duplicate document detection using MinHash LSH, odd sketches and exact verification.

A single scan computes each document's band hashes and sketch. Documents with identical shingle sets
are collapsed into one. Pairs that share a band are filtered on the XOR of their sketches, and only
the texts that pass are read again. Pairs verified on their full shingle sets are then grouped into
connected components.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwash.llm import odd_sketches, tasks
from lotwash.llm.arrays import Ragged, RollingHash, sizes_to_offsets
from lotwash.llm.buckets import drop_singleton_buckets
from lotwash.llm.clusters import find_exact_clusters, find_neighborhoods
from lotwash.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    to_keyed_rows,
    to_keyed_texts,
    flag_duplicates,
    keep_first_per_key,
)
from lotwash.llm.expressions import threshold_as_fraction
from lotwash.llm.minhash import Banding, compute_signatures
from lotwash.llm.tasks import Batches, Columns, iter_byte_chunks, map_batches
from lotwash.llm.words import shingle_sets
from lotwash.operators.lookup import lookup, sparse_lookup
from lotwash.workspace import ScratchSpace, checkpoint

_WHITESPACE_PATTERN = re.compile(rb"[\x20\x09-\x0D]")
_IS_WORD_BYTE = np.array(
    [not _WHITESPACE_PATTERN.match(bytes([code])) for code in range(256)]
)

# Limit the texts sketched per batch, since a short text's signature is larger than the text itself.
_TEXT_BATCH_SIZE = 1024

_SKETCH_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, given_id long, member long, n_shingles long, bands array<long>,"
    " sketch array<long>"
)


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 2e-6,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. Each document is
    represented by its set of shingles of ``shingle_words`` words; a shorter text is a single
    shingle. Two documents match if their sets have a Jaccard similarity of at least ``threshold``.
    There are no false positives, and a pair exactly at the threshold is missed with probability
    ``miss_rate``. Each connected component is labeled with its smallest id, which is the one kept.

    Null or blank texts have no shingles and match nothing. Duplicate rows get the same result,
    while rows that only share an id are different documents. Rows with a null id are kept only if
    their component has no non-null id. Long texts are loaded in full, using about 15 bytes of task
    memory per character. Other columns are ignored, and empty input returns no rows.
    """
    return _find_connected_components(
        docs, threshold, shingle_words, miss_rate
    ).selectExpr("given_id AS doc_id", "n_shingles", "component_id", "kept")


def keep_representatives(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 2e-6,
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicates`` keeps, with all their columns."""
    duplicates = _find_connected_components(
        docs, threshold, shingle_words, miss_rate
    ).where("NOT kept")
    duplicate_keys = duplicates.select(*DOC_KEY).distinct()
    return sparse_lookup(to_keyed_rows(docs), duplicate_keys, DOC_KEY, "anti").select(
        "row.*"
    )


def _find_connected_components(
    docs: DataFrame, threshold: float, shingle_words: int, miss_rate: float
) -> DataFrame:
    exact_threshold = threshold_as_fraction(threshold)
    if shingle_words < 1 or not 0 < miss_rate < 1:
        raise ValueError(
            "A shingle has at least one word, and a miss rate lies between 0 and 1."
        )
    # Split the false negative budget evenly between banding and the sketch filter.
    banding = Banding.tuned(threshold, 1 - miss_rate / 2, odd_sketches.N_SAMPLES)
    sketch_filter = odd_sketches.build_odd_sketch_filter(threshold, miss_rate / 2)
    rows = to_keyed_rows(docs).selectExpr(
        *DOC_KEY, "bigint(row.doc_id) AS given_id", "string(row.text) AS text"
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        sketch_fn = partial(_compute_sketches, banding, shingle_words)
        sketches = scratch.stage(map_batches(rows, sketch_fn, _SKETCH_SCHEMA))
        flagged = flag_duplicates(sketches.where("n_shingles > 0"), "member", DOC_KEY)
        distinct_docs = keep_first_per_key(flagged, "member", scratch)
        band_buckets = scratch.stage(
            drop_singleton_buckets(
                distinct_docs.selectExpr("explode(bands) AS bucket", "member")
            )
        )
        candidates = scratch.stage(
            band_buckets.join(distinct_docs.select("member", "sketch"), "member")
        )
        neighborhoods = find_neighborhoods(candidates, sketch_filter)
        candidate_keys = distinct_docs.select("member", *DOC_KEY).join(
            neighborhoods.joinable, "member"
        )
        texts = sparse_lookup(to_keyed_texts(docs), candidate_keys, DOC_KEY, "inner")
        sets = map_batches(
            texts.dropDuplicates(["member"]),
            partial(_compute_shingle_sets, shingle_words),
            "member long, bucket long, copies long, elements array<long>",
        )
        clusters = find_exact_clusters(
            scratch.stage(sets), band_buckets, exact_threshold
        ).drop("n_links")
        return checkpoint(
            _assign_component_ids(sketches.drop("bands", "sketch"), clusters)
        )


def _assign_component_ids(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    cluster = F.expr("if(n_shingles > 0, coalesce(cluster, member), NULL)")
    clustered = lookup(rows, clusters, ["member"]).withColumn("cluster", cluster)
    component_ids = clustered.groupBy("cluster").agg(
        F.min("given_id").alias("name"), F.expr("count(*) AS n")
    )
    return lookup(
        clustered, component_ids.where("n > 1").drop("n"), ["cluster"]
    ).selectExpr(
        *DOC_KEY,
        "given_id",
        "n_shingles",
        "coalesce(name, given_id) AS component_id",
        "given_id <=> component_id AS kept",
    )


def _compute_sketches(
    banding: Banding, shingle_words: int, batches: Batches
) -> Iterator[Columns]:
    batch_size = _TEXT_BATCH_SIZE
    n_samples = max(odd_sketches.N_SAMPLES, banding.n_hashes)
    sub_batches = (
        batch[i : i + batch_size]
        for batch in batches
        for i in range(0, len(batch), batch_size)
    )
    for texts, rows in iter_byte_chunks(sub_batches):
        sets = shingle_sets(_hash_words(texts), shingle_words)
        signatures = np.zeros((len(sets), n_samples), np.uint32)
        signatures[sets.sizes > 0] = compute_signatures(
            sets.take(sets.sizes > 0), n_samples
        )
        yield {
            **{name: rows[name] for name in (*DOC_KEY, "given_id")},
            "member": sets.fingerprints(),
            "n_shingles": sets.sizes,
            "bands": banding.keys(signatures),
            "sketch": odd_sketches.build_odd_sketches(signatures),
        }


def _compute_shingle_sets(shingle_words: int, batches: Batches) -> Iterator[Columns]:
    for texts, rows in iter_byte_chunks(batches):
        yield {
            "member": rows["member"],
            "bucket": rows["bucket"],
            "copies": np.ones(len(texts), int),
            "elements": shingle_sets(_hash_words(texts), shingle_words),
        }


def _hash_words(texts: list[bytes]) -> Ragged:
    """Hash the words of each text. Long texts are processed in chunks that end at whitespace."""
    joined = b" ".join([*texts, b""]).lower()
    offset = 0
    hashes = []
    word_starts = []
    while offset < len(joined):
        end = _WHITESPACE_PATTERN.search(
            joined, min(offset + tasks.CHUNK_BYTES, len(joined) - 1)
        ).end()
        chunk = np.frombuffer(joined, np.uint8, end - offset, offset)
        boundaries = np.flatnonzero(np.diff(_IS_WORD_BYTE.take(chunk), prepend=False))
        hashes.append(RollingHash(chunk).of(boundaries[0::2], boundaries[1::2]))
        word_starts.append(offset + boundaries[0::2])
        offset = end
    text_starts = sizes_to_offsets(np.array([len(text) + 1 for text in texts]))
    return Ragged(
        np.concatenate(hashes), np.concatenate(word_starts).searchsorted(text_starts)
    )
