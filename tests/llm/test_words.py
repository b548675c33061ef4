"""Test vectorised tokenisation, line splitting, shingles and sketches against plain Python."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwash.llm import minhash
from lotwash.llm.arrays import Ragged, mix64, sizes_to_offsets, slice_by_weight
from lotwash.llm.bitmaps import iter_folded_bitmaps, build_parity_bitmaps
from lotwash.llm.words import CharClass, Words, shingle_sets
from tests.llm.corpora import shingles

TEXTS_STRATEGY = st.lists(st.text("aAbé É1.\n\t \x00😀", max_size=30), max_size=6)


def make_hashed_sets(rows) -> Ragged:
    values = np.array([value for row in rows for value in row], np.uint64)
    return Ragged(
        mix64(values + 1), sizes_to_offsets(np.array([len(row) for row in rows]))
    )


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_words_are_split_on_whitespace(texts):
    words = Words(texts)
    expected = [word for text in texts for word in text.lower().split()]
    assert words.by_text.sizes.tolist() == [len(text.split()) for text in texts]
    hashes = words.by_text.values.tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_line_numbers_are_preserved(texts):
    lines = Words(texts).lines
    assert list(zip(lines.row, lines.number, lines.words.sizes)) == [
        (row, number, len(line.split()))
        for row, text in enumerate(texts)
        for number, line in enumerate(text.split("\n"))
        if line.split()
    ]


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_hashed_shingle_overlap_matches_reference(texts, length):
    sets = shingle_sets(Words(texts).by_text, length)
    for i, a in enumerate(texts):
        for j, b in enumerate(texts):
            n_shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            assert n_shared == len(shingles(a, length) & shingles(b, length))


def test_alphanumeric_tokenisation_ignores_punctuation():
    words = Words(["It's 5 o'CLOCK!", "it s (5) o-clock"], CharClass.DIGIT).by_text
    assert words[0].tolist() == words[1].tolist()


@given(st.lists(st.integers(0, 9), max_size=20))
def test_slice_by_weight_covers_all_rows_and_respects_limit(weights):
    batches = [
        weights[batch_slice]
        for batch_slice in slice_by_weight(np.array(weights, int), 10)
    ]
    assert sum(batches, []) == weights
    assert all(sum(batch[:-1]) < 10 for batch in batches)


@settings(deadline=None)
@given(
    st.sets(st.integers(0, 400), min_size=1), st.sets(st.integers(0, 400), min_size=1)
)
def test_bitmap_distance_is_lower_bound_on_symmetric_difference(a, b):
    for bitmaps, row_indices in iter_folded_bitmaps(
        build_parity_bitmaps(make_hashed_sets([a, b]), np.array([60, 900]))
    ):
        if min(row_indices) >= 0:
            assert np.bitwise_count(bitmaps[0] ^ bitmaps[1]).sum() <= len(a ^ b)


@pytest.mark.parametrize("n_shared, passing", [(80, (0.999, 1)), (40, (0, 0))])
def test_sketch_filter_accepts_pairs_at_threshold_and_rejects_dissimilar_pairs(
    n_shared, passing
):
    n_unique = (100 - n_shared) // 2
    starts = [100 * pair + offset for pair in range(3000) for offset in (0, n_unique)]
    sets = make_hashed_sets(
        [range(start, start + n_unique + n_shared) for start in starts]
    )
    signatures = minhash.compute_signatures(sets, minhash.SKETCH_HASHES)
    assert (signatures[0::2] == signatures[1::2]).mean() == pytest.approx(
        n_shared / 100, abs=0.01
    )
    bits = minhash.compute_sketches(signatures).values.reshape(len(sets), -1)
    distances = np.bitwise_count(bits[0::2] ^ bits[1::2]).sum(axis=1)
    assert (
        passing[0]
        <= (distances <= minhash.build_sketch_filter(0.8).max_distance).mean()
        <= passing[1]
    )
