"""Tests for greedy string tiling and the benchmark contamination search built on it."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwash.llm.arrays import RollingHash
from lotwash.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    select_candidate_seeds,
)
from lotwash.llm.tiling import IndexedText
from lotwash.operators.columns import create_local_frame
from tests.compare import assert_same_rows, shuffle_meter
from tests.llm.corpora import (
    collect_by_id,
    documents,
    mutate_words,
    generate_words,
    with_conflicting_columns,
)

SEQUENCES_STRATEGY = st.lists(st.integers(1, 3), max_size=25)


def benchmark(spark, items):
    return create_local_frame(spark, items, "item_id long, text string")


def reference_greedy_tiling(pattern, text, min_length):
    pattern, text, tiles = list(pattern), list(text), []

    def match_length(i, j):
        pairs = zip([*pattern[i:], None], [*text[j:], None])
        return next(n for n, (a, b) in enumerate(pairs) if a is None or a != b)

    while True:
        starts = [
            (i, j) for i, a in enumerate(pattern) for j, b in enumerate(text) if a == b
        ]
        i, j = max(starts, key=lambda start: match_length(*start), default=(0, 0))
        if (length := match_length(i, j)) < min_length:
            return tiles
        pattern[i : i + length] = text[j : j + length] = [None] * length
        tiles.append((i, j, length))


def assert_matches_tiling_of_all_pairs(spark, texts, items):
    expected = [
        (doc_id, item_id, coverage)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (
            coverage := sum(tile[2] for tile in reference_greedy_tiling(item, text, 4))
            / len(item)
        )
        >= 0.5
    ]
    result = find_contamination(
        documents(spark, enumerate(map(" ".join, texts))),
        benchmark(spark, list(enumerate(map(" ".join, items)))),
    )
    assert len(expected) > 15
    assert_same_rows(
        result.selectExpr("doc_id", "inline(matches)").drop("spans"), expected
    )


@settings(deadline=None, max_examples=300)
@given(SEQUENCES_STRATEGY, SEQUENCES_STRATEGY, st.integers(1, 4))
def test_tiling_matches_brute_force(pattern, text, min_length):
    tiles = IndexedText(np.array(text, np.int64), min_length).tiles(
        np.array(pattern, np.int64)
    )
    assert tiles == reference_greedy_tiling(pattern, text, min_length)


def test_search_matches_tiling_of_all_pairs(spark, at_any_size):
    rng = random.Random(2)
    items = [generate_words(rng, n) for n in (12, 24, 30, 40)]
    items.append(items[3][:20] + generate_words(rng, 6))
    texts = []
    for _ in range(80):
        leaked_item = mutate_words(rng, rng.choice(items), rng.randint(0, 5))
        chunks = [leaked_item[i : i + 8] for i in range(0, len(leaked_item), 8)]
        chunks = rng.sample(chunks, rng.randint(0, len(chunks)))
        texts.append(
            [word for chunk in chunks for word in chunk + generate_words(rng, 2)]
            + ["end"]
        )
    assert_matches_tiling_of_all_pairs(spark, texts, items)


def test_prefix_shared_by_many_items_counts_towards_coverage(spark, at_any_size):
    rng = random.Random(5)
    prefix = generate_words(rng, 10)
    items = [
        prefix + generate_words(rng, suffix_length) for suffix_length in range(8, 32, 2)
    ]
    texts = [
        item[:n_words] + generate_words(rng, 3)
        for item in items
        for n_words in (9, 10, 11, 15)
    ]
    texts += [item[-4:] + generate_words(rng, 3) + prefix for item in items]
    assert_matches_tiling_of_all_pairs(spark, texts, items)


def test_shuffle_size_is_bounded_for_page_containing_entire_benchmark(spark):
    rng = random.Random(7)
    items = [
        ["which", "of", "these", "is", "true", *generate_words(rng, 25)]
        for _ in range(5000)
    ]
    page = " ".join(
        word for item in items for word in item[12:] + ["or"] + item[:12] + ["no"]
    )
    benchmark_df = benchmark(spark, list(enumerate(map(" ".join, items))))
    with shuffle_meter(spark) as shuffle_metrics:
        (row,) = find_contamination(
            documents(spark, [(1, page)]), benchmark_df
        ).collect()
    assert [
        [page[start:end].split() for start, end in match.spans] for match in row.matches
    ] == [[item[12:], item[:12]] for item in items]
    assert shuffle_metrics.n_bytes < 40 * len(page)


def test_tiling_cost_scales_linearly_with_items_in_text(monkeypatch):
    hash_counts, original_hash = [], RollingHash.of

    def count_and_hash(hashes, starts, ends):
        hash_counts[-1] += len(starts)
        return original_hash(hashes, starts, ends)

    monkeypatch.setattr(RollingHash, "of", count_and_hash)
    for n_items in (500, 2000):
        hash_counts.append(0)
        items = np.random.default_rng(0).integers(9, 2**62, (n_items, 30))
        items[:, :6] = range(1, 7)
        text = IndexedText(np.insert(items, 6, 8, axis=1).ravel(), 4)
        for index, item in enumerate(items):
            assert text.tiles(item) == [(6, 31 * index + 7, 24), (0, 0, 6)]
    assert hash_counts[1] <= 4.1 * hash_counts[0]


def test_frequent_seeds_are_join_keys_only_when_they_could_produce_a_match(spark):
    def make_seed_rows(item, seeds):
        return [
            (item, len(seeds) + 1, position, seed)
            for position, seed in enumerate(seeds)
        ]

    # Each seed spans two words. All items start with seed -1; the first ten continue with seed -2.
    rows = [
        row for item in range(9) for row in make_seed_rows(item, [-1, -2, *[item] * 5])
    ]
    rows += make_seed_rows(9, [-1, -2, 9, 9, 9]) + make_seed_rows(10, [-1, 10, 10])
    seeds_df = create_local_frame(
        spark, rows, "item long, n_words long, place int, seed long"
    )
    assert_same_rows(
        select_candidate_seeds(seeds_df, 0.5, 2).select(
            "item", "seed", "count", "n_waived"
        ),
        [(item, item, 5, 3) for item in range(9)]
        + [(9, -2, 1, 2), (9, 9, 3, 2), (10, -1, 1, 0), (10, 10, 2, 0)],
    )


def test_spans_locate_reordered_parts_ignoring_case_and_punctuation(spark):
    item = "which river flows through Köln and where does it end"
    text = "😀 And WHERE does it end? Nobody knew. Which river, flows through KÖLN."
    result = find_contamination(
        documents(spark, [(1, text)]), benchmark(spark, [(7, item)])
    )
    (match,) = collect_by_id(result)[1].matches
    assert (match.item_id, match.coverage) == (7, 1.0)
    spans = [text[start:end] for start, end in match.spans]
    assert spans == ["And WHERE does it end", "Which river, flows through KÖLN"]


def test_edge_case_rows(spark):
    items = [
        (1, "a b c d e"),
        (1, "a b c d e"),
        (None, "la " * 40),
        (2, None),
        (3, ""),
        (4, "x y"),
    ]
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (None, "b c d e"),
        (2, None),
        (3, ""),
        (4, "x y a b c"),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, (5, "la " * 200_000)]))
    benchmark_df = with_conflicting_columns(benchmark(spark, items))
    assert_same_rows(
        find_contamination(docs, benchmark_df).select(
            "doc_id", "contaminated", "matches.item_id"
        ),
        [
            *((doc_id, True, [1]) for doc_id in (1, 1, None)),
            *((doc_id, False, []) for doc_id in (2, 3, 4)),
            (5, True, [None]),
        ],
    )
    assert_same_rows(
        drop_contaminated(docs, benchmark_df), docs.where("doc_id IN (2, 3, 4)")
    )


def test_empty_tables(spark):
    docs = documents(spark, [(1, "a b c d")])
    items = benchmark(spark, [(1, "a b c d")])
    assert_same_rows(find_contamination(docs, items.limit(0)), [(1, False, [])])
    assert find_contamination(docs.limit(0), items).count() == 0
