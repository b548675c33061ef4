"""Test passage deduplication against a brute-force search of all earlier documents."""

import random
from collections import defaultdict
from itertools import accumulate, groupby, pairwise

import numpy as np
import pytest

from lotwash.llm.arrays import RollingHash
from lotwash.llm.minhash import Banding
from lotwash.llm.passages import deduplicate_passages
from lotwash.llm.words import Words
from tests.compare import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import (
    collect_by_id,
    documents,
    mutate_words,
    generate_words,
    with_conflicting_columns,
)


def extract_window_chunks(text):
    """Yield ((anchor hash, anchor offset in the chunk), chunk word range) per 50-word window."""
    words = Words([text]).by_text.values
    positions = np.arange(len(words) - 15)
    hashes = RollingHash(words).of(positions, positions + 16).view(np.int64).tolist()
    for window in range(len(words) - 49):
        anchor_hash, anchor_pos = min(
            (hashes[pos], pos) for pos in range(window, window + 35)
        )
        start = max(
            pos for pos in range(window - 5, window + 1) if (pos - anchor_pos) % 6 == 0
        )
        yield (anchor_hash, anchor_pos - start), range(
            max(start, 0), min(start + 55, len(words))
        )


def mark_duplicate_words(segments, words, masks):
    """Cluster segments that share a key and mask those clustered with an earlier document."""
    by_key = defaultdict(dict)
    for doc_id, key, span in segments:
        segment_text = " ".join(words[doc_id][span.start : span.stop])
        by_key[key][doc_id, span.start, span.stop] = corpora.shingles(segment_text)
    for sets in by_key.values():
        adjacency = {
            a: [b for b in sets if corpora.meets_jaccard_threshold(sets[a], sets[b])]
            for a in sets
        }
        for (doc_id, start, end), representative in corpora.find_connected_components(
            adjacency
        ).items():
            if representative[0] < doc_id:
                masks[doc_id][start:end] = [True] * (end - start)


def compute_removal_masks(rows):
    """Return a boolean mask of the words to remove from each document."""
    words = {doc_id: text.split() for doc_id, text in rows}
    masks = {doc_id: [False] * len(doc_words) for doc_id, doc_words in words.items()}
    paragraphs = [
        (doc_id, None, range(*bounds))
        for doc_id, text in rows
        for bounds in pairwise(
            accumulate((len(p.split()) for p in text.split("\n")), initial=0)
        )
    ]
    mark_duplicate_words(paragraphs, words, masks)
    chunks = [
        (doc_id, *chunk)
        for doc_id, text in rows
        for window, chunk in enumerate(extract_window_chunks(text))
        if not all(masks[doc_id][window : window + 50])
    ]
    mark_duplicate_words(chunks, words, masks)
    runs = {
        doc_id: [list(run) for _, run in groupby(mask)]
        for doc_id, mask in masks.items()
    }
    return {
        i: [flag and len(run) >= 50 for run in doc_runs for flag in run]
        for i, doc_runs in runs.items()
    }


def get_retained_words(rows):
    seen = set()
    retained = {}
    masks = compute_removal_masks(rows)
    for doc_id, text in sorted(rows):
        words = text.lower().split()
        windows = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        # The chunks must cover every window that appears verbatim in an earlier document.
        assert all(
            all(masks[doc_id][i : i + 50])
            for i, window in enumerate(windows)
            if window in seen
        )
        seen.update(windows)
        retained[doc_id] = [
            word
            for word, is_removed in zip(text.split(), masks[doc_id])
            if not is_removed
        ]
    return retained


def test_matches_brute_force(spark, at_any_size):
    rng = random.Random(1)
    paragraph = generate_words(rng, 150)
    quote = generate_words(rng, 70)
    footer = generate_words(rng, 12)
    short_lines = [generate_words(rng, 9) for _ in range(8)]
    layouts = [
        lambda: [
            generate_words(rng, 30),
            mutate_words(rng, paragraph, rng.randint(0, 2)),
            footer,
        ],
        lambda: [
            generate_words(rng, 90)
            + quote[: rng.choice([49, 50, 70])]
            + generate_words(rng, 40)
        ],
        lambda: [
            generate_words(rng, 5) + quote[:20],
            quote[20:] + generate_words(rng, 60),
        ],
        lambda: [generate_words(rng, 20), *short_lines[: rng.randint(4, 8)]],
        lambda: [generate_words(rng, 120), footer],
    ]
    texts = ["\n".join(map(" ".join, layout())) for layout in layouts * 20]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    result = collect_by_id(deduplicate_passages(documents(spark, rows)))
    assert {
        doc_id: row.text.split() for doc_id, row in result.items()
    } == get_retained_words(rows)
    for doc_id, text in rows:
        removed = [text[start:end] for start, end in result[doc_id].removed_spans]
        assert len(" ".join(removed).split()) == result[doc_id].n_removed_words
        assert sum(map(len, removed)) + len(result[doc_id].text) == len(text)


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.99), (0.5, 0.9), (0.95, 0.999), (1, 0.99)]
)
def test_tuned_banding_meets_target_recall(threshold, recall):
    banding = Banding.tuned(threshold, recall)
    assert 1 - (1 - threshold**banding.band_length) ** banding.n_bands >= recall


def test_recall_at_and_just_below_threshold(spark):
    rows = []
    for pair in range(2000):
        words, filler = ([f"{prefix}{pair}w{i}" for i in range(240)] for prefix in "ab")
        meets_threshold = pair % 4 < 2
        if pair % 2:
            # Five edits leave 200 of 250 shingles in common, and every shared run under 40 words.
            words = words[: 228 + meets_threshold]
            later_words = [
                filler[i] if i in range(38, 200, 38) else w for i, w in enumerate(words)
            ]
        else:
            later_words = (
                filler[:100] + words[70 : 119 + meets_threshold] + filler[100:]
            )
        rows += [(-1 - pair, " ".join(words)), (pair, " ".join(later_words))]
    trimmed_rows = (
        deduplicate_passages(documents(spark, rows))
        .where("n_removed_words > 0")
        .collect()
    )
    quoted, edited, too_short, dissimilar = (
        [row.n_removed_words for row in trimmed_rows if row.doc_id % 4 == scenario]
        for scenario in range(4)
    )
    assert min(row.doc_id for row in trimmed_rows) >= 0
    assert len(quoted) >= 495 and set(quoted) <= set(range(55, 61)) and not too_short
    # A paragraph below the threshold loses only the chunks that individually meet it.
    assert edited.count(229) >= 495 and dissimilar.count(228) < 250


def test_edge_case_rows(spark):
    long_text = " ".join(f"é{i}" for i in range(100_000))
    start = long_text.index("é500 ")
    quote = long_text[start : long_text.index("é560 ")]
    rows = [
        (1, long_text),
        (1, long_text),
        (2, long_text),
        (None, f"😀 {quote.upper()}end"),
    ]
    rows += [(3, None), (4, ""), (5, "la " * 5000), (6, "short"), (7, "short")]
    # Whether the words adjacent to the quote are removed depends on its boundary chunks.
    mask = compute_removal_masks([(1, long_text[:5000]), (8, rows[3][1])])[8]
    assert all(mask[1:-1])
    span_start = 0 if mask[0] else 2
    span_end = 2 + len(quote) + 3 * mask[-1]
    remaining_text = rows[3][1][:span_start] + rows[3][1][span_end:]
    assert_same_rows(
        deduplicate_passages(
            with_conflicting_columns(documents(spark, rows))
        ).selectExpr(
            "doc_id",
            "text",
            "n_removed_words",
            "removed_spans.start",
            "removed_spans.end",
        ),
        [
            *((*row, 0, [], []) for row in rows if row[0] not in (2, None)),
            (2, "", 100_000, [0], [len(long_text)]),
            (None, remaining_text, sum(mask), [span_start], [span_end]),
        ],
    )


def test_empty_table(spark):
    assert deduplicate_passages(documents(spark, [])).count() == 0
