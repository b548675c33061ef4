"""Test odd sketch error bounds and check duplicate clusters against an all-pairs comparison."""

import random

import numpy as np
import pytest

from lotwash.llm import minhash, odd_sketches
from lotwash.llm.arrays import Ragged
from lotwash.llm.near_duplicates import find_near_duplicates, keep_representatives
from tests.compare import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import (
    documents,
    mutate_words,
    generate_words,
    with_conflicting_columns,
)


def brute_force(rows):
    sets = {}
    for doc_id, text in rows:
        words = text.encode().lower().split()
        sets[doc_id] = {
            tuple(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
        }
    cluster_ids = corpora.find_connected_components(
        {
            a: [b for b in sets if corpora.meets_jaccard_threshold(sets[a], sets[b])]
            for a in sets
        }
    )
    return [
        (doc_id, len(sets[doc_id]), cluster_ids[doc_id], cluster_ids[doc_id] == doc_id)
        for doc_id in sets
    ]


def sketch_distances(n_shared: int, n_pairs: int = 2000) -> np.ndarray:
    """Return sketch Hamming distances for pairs of random sets whose union has 100 elements."""
    elements = np.random.default_rng(n_shared).integers(
        0, 2**64, (n_pairs, 100), np.uint64
    )
    size = (100 + n_shared) // 2
    left, right = (
        odd_sketches.build_odd_sketches(
            minhash.compute_signatures(
                Ragged.from_matrix(subset), odd_sketches.N_SAMPLES
            )
        )
        for subset in (elements[:, :size], elements[:, -size:])
    )
    return np.bitwise_count(left.values ^ right.values).reshape(n_pairs, -1).sum(axis=1)


@pytest.mark.parametrize(
    "n_shared, spread", [(100, 0), (96, 0.01), (90, 0.016), (80, 0.023)]
)
def test_high_similarities_are_estimated_precisely(n_shared, spread):
    estimates = odd_sketches.estimate_similarity(sketch_distances(n_shared))
    assert estimates.mean() == pytest.approx(n_shared / 100, abs=0.003)
    assert estimates.std() <= spread


def test_sketch_filter_matches_false_negative_rate_and_rejects_dissimilar_sets():
    false_negatives = (
        sketch_distances(80)
        > odd_sketches.build_odd_sketch_filter(0.8, 0.05).max_distance
    )
    assert 0.03 < false_negatives.mean() < 0.065
    max_distance = odd_sketches.build_odd_sketch_filter(0.8, 1e-6).max_distance
    assert sketch_distances(80).max() <= max_distance < sketch_distances(50).min()


def test_matches_brute_force(spark, at_any_size):
    rng = random.Random(12)
    base = generate_words(rng, 150)
    passage = generate_words(rng, 90)
    long_doc = generate_words(rng, 300)
    texts = [mutate_words(rng, base, rng.randint(0, 5)) for _ in range(70)]
    texts += [mutate_words(rng, text, rng.randint(0, 4)) for text in texts[:25]]
    texts += [generate_words(rng, rng.randint(5, 40)) + passage for _ in range(40)]
    texts += [long_doc[i : i + 100] for i in range(0, 200, 9)]
    texts += [generate_words(rng, n, "a A") for n in (0, 1, 3, 4, 5) for _ in range(6)]
    rows = list(zip(rng.sample(range(-20, 900), len(texts)), map(" ".join, texts)))
    assert_same_rows(
        find_near_duplicates(documents(spark, rows), shingle_words=4), brute_force(rows)
    )


def test_links_all_pairs_at_threshold_and_none_below(spark):
    rows = []
    for pair in range(2000):
        words = [f"p{pair}w{i}" for i in range(104)]
        rows += [
            (2 * pair, " ".join(words)),
            (2 * pair + 1, " ".join(words[: 84 - pair % 2])),
        ]
    dropped_df = find_near_duplicates(documents(spark, rows)).where("NOT kept")
    assert_same_rows(dropped_df, [(i, 80, i - 1, False) for i in range(1, 4000, 4)])


def test_edge_case_rows(spark):
    long_text = " ".join(f"w{i}" for i in range(300_000))
    rows = [
        (1, "a é"),
        (1, "a é"),
        (2, "A\v\fé"),
        (None, "a é"),
        (None, "a É"),
        (9, "a\xa0é"),
    ]
    rows += [
        (3, None),
        (4, None),
        (5, " "),
        (6, ""),
        (7, "so " + long_text),
        (8, long_text),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert_same_rows(
        find_near_duplicates(docs),
        [
            *((doc_id, 1, 1, doc_id == 1) for doc_id in (1, 1, 2, None)),
            *((doc_id, 1, doc_id, True) for doc_id in (None, 9)),
            *((doc_id, 0, doc_id, True) for doc_id in (3, 4, 5, 6)),
            (7, 299_997, 7, True),
            (8, 299_996, 7, False),
        ],
    )
    short_docs = docs.where("nvl(doc_id, 0) NOT IN (7, 8)")
    expected_df = short_docs.where("doc_id != 2 OR text = 'a É'")
    assert_same_rows(keep_representatives(short_docs), expected_df)


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
