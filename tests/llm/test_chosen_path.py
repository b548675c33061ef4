"""Tests that the chosen-path join finds the same edges and clusters as an all-pairs comparison."""

import random
from collections import Counter
from unittest.mock import Mock

import pytest

from lotwash import workspace
from lotwash.llm import buckets, chosen_path, clusters, crowds
from lotwash.llm.chosen_path import (
    drop_near_duplicates,
    runs_for_recall,
    find_similarity_clusters,
)
from tests.compare import assert_same_rows, shuffle_meter
from tests.llm import corpora
from tests.llm.corpora import (
    documents,
    mutate_words,
    generate_words,
    with_conflicting_columns,
)


def brute_force(rows):
    shingle_sets = {doc_id: corpora.shingles(text) for doc_id, text in rows}
    adjacency = {
        a: [
            b
            for b in shingle_sets
            if a != b
            and corpora.meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
        ]
        for a in shingle_sets
    }
    cluster_ids = corpora.find_connected_components(adjacency)
    sizes = Counter(cluster_ids.values())
    return [
        (
            a,
            cluster_ids[a],
            sizes[cluster_ids[a]],
            len(adjacency[a]),
            cluster_ids[a] != a,
        )
        for a in shingle_sets
    ]


def test_matches_brute_force(spark, at_any_size, monkeypatch):
    monkeypatch.setattr(chosen_path, "USUAL_DEPTH", 1)
    monkeypatch.setattr(chosen_path, "MAX_DEPTH", 3)
    rng = random.Random(9)
    base = generate_words(rng, 200)
    shared_suffix = generate_words(rng, 60)
    long_doc = generate_words(rng, 300)
    texts = [mutate_words(rng, base, rng.randint(0, 5)) for _ in range(70)]
    texts += [generate_words(rng, 50) + shared_suffix for _ in range(30)]
    texts += [long_doc[i : i + 100] for i in range(0, 200, 8)]
    texts += [generate_words(rng, n) for n in (1, 3, 5, 80) for _ in range(5)]
    rows = list(zip(rng.sample(range(-20, 900), len(texts)), map(" ".join, texts)))
    assert_same_rows(
        find_similarity_clusters(documents(spark, rows)), brute_force(rows)
    )


def test_edges_between_long_near_duplicates_are_counted_once(spark, monkeypatch):
    monkeypatch.setattr(buckets, "BLOCK_ROWS", 8)
    rng = random.Random(2)
    base = generate_words(rng, 2000)
    rows = [(i, " ".join(mutate_words(rng, base, i))) for i in range(5)]
    assert_same_rows(
        find_similarity_clusters(documents(spark, rows)), brute_force(rows)
    )


def test_long_chain_is_compared_per_bucket(spark, monkeypatch):
    monkeypatch.setattr(buckets, "BLOCK_ROWS", 16)
    monkeypatch.setattr(clusters, "SPRAWLING_BLOCKS", 2)
    monkeypatch.setattr(crowds, "FEW_HOLDERS", 2)
    monkeypatch.setattr(clusters, "deal_tiles", spy := Mock(wraps=clusters.deal_tiles))
    rng = random.Random(4)
    long_doc = generate_words(rng, 4100)
    texts = [long_doc[i : i + 100] for i in range(0, 4000, 8)]
    texts += [mutate_words(rng, long_doc[:100], 1) for _ in range(40)]
    rows = list(enumerate(map(" ".join, texts)))
    assert_same_rows(
        find_similarity_clusters(documents(spark, rows)), brute_force(rows)
    )
    bucket_sizes = spy.call_args.args[0].groupBy("bucket").count().collect()
    assert max(size for _, size in bucket_sizes) < len(rows) / 5


def test_dense_cluster_edges_are_exact_with_patterns_and_rare_elements(
    spark, monkeypatch
):
    monkeypatch.setattr(buckets, "BLOCK_ROWS", 8)
    rng = random.Random(6)
    template = generate_words(rng, 120)

    def fill_template(n_values):
        slots = {position: f"v{rng.randrange(n_values)}" for position in (10, 50, 90)}
        return [slots.get(position, word) for position, word in enumerate(template)]

    texts = [fill_template(n_values) for n_values in (4, 30, 10**9) for _ in range(120)]
    texts += [mutate_words(rng, template, rng.randint(0, 3)) for _ in range(200)]
    texts += [template + generate_words(rng, rng.randint(1, 35)) for _ in range(100)]
    rows = list(enumerate(map(" ".join, texts)))
    assert_same_rows(
        find_similarity_clusters(documents(spark, rows)), brute_force(rows)
    )


@pytest.mark.parametrize("places", [range(200), (20, 90, 160)])
def test_shuffle_size_scales_linearly_with_dense_cluster_size(spark, places):
    rng, shuffle_bytes = random.Random(3), []
    template = generate_words(rng, 200)

    def make_variant(doc_id):
        mutated_positions = rng.sample(places, 3)
        return " ".join(
            f"own{doc_id}" if i in mutated_positions else w
            for i, w in enumerate(template)
        )

    for size in (4000, 8000):
        docs = documents(
            spark, [(doc_id, make_variant(doc_id)) for doc_id in range(size)]
        )
        with shuffle_meter(spark) as shuffle_metrics:
            find_similarity_clusters(docs)
        shuffle_bytes.append(shuffle_metrics.n_bytes)
    assert shuffle_bytes[1] < 2.2 * shuffle_bytes[0]


def test_tokens_are_not_shuffled_per_run_when_buckets_exceed_broadcast_threshold(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(workspace, "BROADCAST_BYTES", 5000)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(1)
    texts = [generate_words(rng, 60) for _ in range(3000)]
    texts += [[*words, "more"] for words in texts[:20]]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    with shuffle_meter(spark) as shuffle_metrics:
        duplicates = find_similarity_clusters(docs).where("is_duplicate").collect()
    assert_same_rows(duplicates, [(3000 + i, i, 2, 1, True) for i in range(20)])
    token_bytes = 4 * chosen_path.PATH_TOKENS * len(texts)
    assert shuffle_metrics.n_bytes < 5 * token_bytes


def test_only_trimmed_documents_are_matched_via_their_originals(spark):
    rng = random.Random(8)
    a, b, c, d, e, f, g = (
        " ".join(generate_words(rng, n)) for n in (300, 9, 9, 9, 9, 300, 50)
    )
    originals = [
        (0, a),
        (1, f"{a}\n{b}"),
        (2, f"{a}\n{c}"),
        (None, f"{d}\n{a}"),
        (4, f"{a}\n{e}"),
    ]
    originals += [(None, f), (5, g), (6, None)]
    # The cluster's first document was dropped, and ID 4 now contains text not in its original.
    rows = [
        (1, b),
        (2, f"\n{c}"),
        (None, d),
        (4, f"{e}\n{g}x"),
        (None, f),
        (6, None),
        (7, c),
    ]
    deduplicated = drop_near_duplicates(
        documents(spark, rows), originals=documents(spark, originals)
    )
    assert_same_rows(deduplicated.select("doc_id", "text"), [rows[0], *rows[3:6]])


def test_text_is_not_compared_with_another_documents_original(spark):
    first, second, third = (
        " ".join(f"{letter}{i}" for i in range(40)) for letter in "abc"
    )
    schema = "doc_id long, text string"
    originals = [(1, f"{first}\n{second}"), (2, f"{first}\n{second}\n{third}")]
    docs = spark.createDataFrame([(1, first), (2, f"{first}\n{second}")], schema)
    deduplicated = drop_near_duplicates(
        docs, originals=spark.createDataFrame(originals, schema)
    )
    assert sorted(row.doc_id for row in deduplicated.collect()) == [1, 2]


def test_matches_pairs_at_threshold_but_not_below(spark):
    rows = []
    for pair in range(600):
        words = [f"p{pair}w{i}" for i in range(104)]
        rows += [
            (2 * pair, " ".join(words)),
            (2 * pair + 1, " ".join(words[: 84 - pair % 2])),
        ]
    duplicates = (
        find_similarity_clusters(documents(spark, rows)).where("is_duplicate").collect()
    )
    assert all(
        row.doc_id % 4 == 1 and row.class_id == row.doc_id - 1 for row in duplicates
    )
    assert len(duplicates) >= 299


def test_run_count_increases_with_path_depth_and_recall():
    assert runs_for_recall(1.0, 30, 0.999) == 1
    assert runs_for_recall(0.8, 2, 0.9) < runs_for_recall(0.8, 8, 0.9)
    assert runs_for_recall(0.8, 8, 0.9) < runs_for_recall(0.8, 8, 0.999) < 20


def test_edge_case_rows(spark):
    long_text = " ".join(f"w{i}" for i in range(150_000))
    rows = [(1, "a b"), (1, "a b"), (2, "A\nb"), (None, "a b"), (None, "alone")]
    rows += [
        (3, None),
        (4, None),
        (5, " "),
        (6, " "),
        (7, long_text + " end"),
        (8, long_text),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert_same_rows(
        find_similarity_clusters(docs),
        [
            *((doc_id, 1, 4, 3, doc_id != 1) for doc_id in (1, 1, 2, None)),
            *((doc_id, doc_id, 1, 0, False) for doc_id in (None, 3, 4, 5, 6)),
            (7, 7, 2, 1, False),
            (8, 7, 2, 1, True),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated.select("doc_id"), [(i,) for i in (None, 1, 3, 4, 5, 6, 7)]
    )


def test_empty_table(spark):
    assert find_similarity_clusters(documents(spark, [])).count() == 0
