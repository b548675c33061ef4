"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random

import pytest

from lotwash import workspace
from lotwash.llm import buckets, line_dedup
from lotwash.llm.line_dedup import deduplicate_lines, drop_duplicate_lines
from tests.compare import assert_same_rows, shuffle_meter
from tests.llm.corpora import (
    documents,
    mutate_words,
    generate_words,
    meets_jaccard_threshold,
    with_conflicting_columns,
)


def brute_force(rows, threshold):
    seen, results = [], []
    for doc_id, text in sorted(rows):
        kept_lines, removed_indices = [], []
        for index, line in enumerate(text.split("\n")):
            words = set(line.lower().split())
            if any(
                meets_jaccard_threshold(words, earlier, threshold) for earlier in seen
            ):
                removed_indices.append(index)
            else:
                kept_lines.append(line)
            seen.append(words)
        results.append(
            (doc_id, "\n".join(kept_lines), len(removed_indices), removed_indices)
        )
    return results


def make_edge_case_corpus():
    """Build rows with short small-vocabulary lines, many near-duplicates and long lines.

    The long lines are mutated so that their similarities fall on both sides of the threshold.
    """
    rng = random.Random(5)
    common_line = generate_words(rng, 20)
    long_line = generate_words(rng, 700)
    lines = [rng.choices("abcdefGHIjk", k=rng.randint(0, 9)) for _ in range(250)]
    lines += [mutate_words(rng, common_line, rng.randint(0, 3)) for _ in range(90)]
    lines += [mutate_words(rng, long_line, n) for n in (0, 10, 60, 70, 80, 90, 200)]
    rng.shuffle(lines)
    texts = [
        "\n".join(map(" ".join, lines[i : i + 7])) for i in range(0, len(lines), 7)
    ]
    return list(zip(rng.sample(range(-50, 500), len(texts)), texts))


def test_matches_brute_force(spark, at_any_size):
    rows = make_edge_case_corpus()
    assert_same_rows(deduplicate_lines(documents(spark, rows)), brute_force(rows, 0.8))


def test_matches_brute_force_with_few_initial_candidates_and_counter_collisions(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "FIRST_OFFERS", 1)
    rows = make_edge_case_corpus()
    result = deduplicate_lines(documents(spark, rows), threshold=0.6, counter_bits=12)
    assert_same_rows(result, brute_force(rows, 0.6))


def test_skewed_buckets_from_small_vocabulary_are_split_on_additional_words(
    spark, monkeypatch
):
    monkeypatch.setattr(buckets, "BLOCK_ROWS", 12)
    row_counts = []
    original_split = line_dedup.split_crowds

    def count_and_split(entries, *args):
        split_df = original_split(entries, *args)
        for df in (entries.selectExpr("*", "NOT is_open AS settled"), split_df):
            row_counts.append(
                buckets.deal_tiles(df, buckets.find_skewed_buckets(df)).count()
            )
        return split_df

    monkeypatch.setattr(line_dedup, "split_crowds", count_and_split)
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(30)]
    lines = [
        rng.sample(vocabulary, rng.choice([1, 2, 4, 5, 9, 10])) for _ in range(2000)
    ]
    lines += [rng.sample(line, len(line) - 1) for line in lines[::10]]
    # These lines share all their frequent words but have too many unique words to match each other.
    lines += [[*"abcdefghijklmnopq", f"x{i}", f"y{i}", f"z{i}"] for i in range(300)]
    lines.insert(-20, [*"abcdefghijklmnopq"])
    rows = list(enumerate(map(" ".join, lines)))
    assert_same_rows(deduplicate_lines(documents(spark, rows)), brute_force(rows, 0.8))
    assert row_counts[1] < row_counts[0] / 3


def test_lines_are_not_reshuffled_when_duplicates_exceed_broadcast_limit(
    spark, monkeypatch, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng, shuffle_bytes = random.Random(2), []
    lines = [generate_words(rng, 40) for _ in range(6000)]
    lines += lines[:200] + [mutate_words(rng, line, 1) for line in lines[200:220]]
    docs = documents(spark, enumerate(map(" ".join, lines)))
    for limit in (workspace.BROADCAST_BYTES, 5000):
        monkeypatch.setattr(workspace, "BROADCAST_BYTES", limit)
        with shuffle_meter(spark) as shuffle_metrics:
            deduplicated = drop_duplicate_lines(docs).collect()
        assert sorted(row.doc_id for row in deduplicated) == list(range(6000))
        shuffle_bytes.append(shuffle_metrics.n_bytes)
    assert shuffle_bytes[1] < 1.25 * shuffle_bytes[0]


@pytest.mark.parametrize("n_lines, n_dealt_again", [(100, 0), (200, 200)])
def test_only_entries_of_skewed_words_are_redistributed(
    spark, monkeypatch, n_lines, n_dealt_again
):
    monkeypatch.setattr(buckets, "BLOCK_ROWS", 8)
    row_counts = [0]
    original_assign_tiles = line_dedup.deal_tiles

    def count_and_assign_tiles(df, *args):
        row_counts.append(df.count())
        return original_assign_tiles(df, *args)

    monkeypatch.setattr(line_dedup, "deal_tiles", count_and_assign_tiles)
    # Every prefix ends in the same word, the only join key these lines share with the short line.
    short_line = [*"abcdefghijkl"]
    lines = [
        [f"x{i // 2}", f"y{(i + 1) // 2}", f"z{i % 50}", *short_line]
        for i in range(n_lines - 1)
    ]
    lines.insert(-10, short_line)
    rows = list(enumerate(map(" ".join, lines)))
    assert_same_rows(deduplicate_lines(documents(spark, rows)), brute_force(rows, 0.8))
    assert max(row_counts) == n_dealt_again


def test_edge_case_rows(spark):
    long_line = " ".join(f"w{i}" for i in range(100_000))
    rows = [
        (1, "a b c d\n\nA  B c d e\n\n"),
        (1, "a b c d\n\nA  B c d e\n\n"),
        (2, None),
        (3, ""),
        (None, "d c b a\nown line"),
        (4, f"{long_line}\n{long_line} more"),
        (5, "again\n" * 20_000),
    ]
    assert_same_rows(
        deduplicate_lines(with_conflicting_columns(documents(spark, rows))),
        [
            (1, "a b c d\n\n\n", 1, [2]),
            (1, "a b c d\n\n\n", 1, [2]),
            (2, None, 0, []),
            (3, "", 0, []),
            (None, "own line", 1, [0]),
            (4, long_line, 1, [1]),
            (5, "again\n", 19_999, list(range(1, 20_000))),
        ],
    )


def test_identical_rows_are_deduplicated_before_the_join(spark, monkeypatch):
    row_counts = []
    original_assign_tiles = line_dedup.deal_tiles
    original_map_tiles = line_dedup.map_prefix_tiles

    def count_and_map_tiles(lines, *args):
        row_counts.append(lines.selectExpr("explode(prefix)").count())
        return original_map_tiles(lines, *args)

    def count_and_assign_tiles(df, *args):
        row_counts.append(df.count())
        return original_assign_tiles(df, *args)

    monkeypatch.setattr(line_dedup, "map_prefix_tiles", count_and_map_tiles)
    monkeypatch.setattr(line_dedup, "deal_tiles", count_and_assign_tiles)
    docs = documents(spark, [(1, "a b c d")] + [(None, "a b c d e")] * 5000)
    assert_same_rows(
        deduplicate_lines(docs).groupBy("text").count(), [("a b c d", 1), ("", 5000)]
    )
    assert row_counts == [3]


def test_drop_duplicate_lines_preserves_schema_and_removes_emptied_documents(spark):
    rows = [(1, "a b"), (2, "b a\n"), (3, "a b\nc"), (4, None)]
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "99L AS n_chars"
    )
    result = drop_duplicate_lines(docs)
    assert result.dtypes == docs.dtypes
    assert_same_rows(
        result.select("doc_id", "text", "n_chars", "row"),
        [(1, "a b", 3, "row"), (3, "c", 1, "row"), (4, None, None, "row")],
    )


def test_empty_table(spark):
    assert deduplicate_lines(documents(spark, [])).count() == 0


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        deduplicate_lines(documents(spark, []), threshold=0)
