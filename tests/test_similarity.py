"""Test edit-distance joins and connected components against brute-force results."""

import itertools
import random

import pytest

from lotwash.operators import similarity
from lotwash.operators.columns import create_local_frame
from lotwash.operators.components import connected_components
from tests.compare import assert_same_rows


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (x != y)))
    return row[-1]


def find_connected_components(edges) -> set[frozenset]:
    components: dict = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def random_words(seed: int, alphabet: str, n: int) -> list[str]:
    rng = random.Random(seed)
    return sorted(
        {"".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(n)}
    )


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, max_distance):
    queries = random_words(1, "ab🚗", 120)
    targets = random_words(2, "abé", 120)
    pairs_df = similarity.edit_distance_join(
        create_local_frame(spark, [(word,) for word in queries], "query string"),
        "query",
        create_local_frame(spark, [(word,) for word in targets], "target string"),
        "target",
        max_distance,
    )
    all_pairs = [(a, b, edit_distance(a, b)) for a in queries for b in targets]
    assert_same_rows(
        pairs_df.distinct(), [pair for pair in all_pairs if pair[2] <= max_distance]
    )


@pytest.mark.parametrize("block_length", [1, 3, 32])
def test_one_edit_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, block_length
):
    monkeypatch.setattr(similarity, "BLOCK_LENGTH", block_length)
    keys = list(
        enumerate(word for word in random_words(3, "abcd", 700) if len(word) > 3)
    )
    edges = similarity.one_edit_edges(
        create_local_frame(spark, keys, "node long, key string")
    ).collect()
    expected_edges = [
        (i, j)
        for (i, a), (j, b) in itertools.combinations(keys, 2)
        if edit_distance(a, b) == 1
    ]
    assert find_connected_components(edges) == find_connected_components(expected_edges)


def test_one_edit_edges_detect_edit_at_any_position_in_long_key(spark):
    rng, keys = random.Random(4), []
    for position in [0, 30, 31, 32, 33, 63, 64, 2999, 3000]:
        for n_replaced in (0, 1):
            text = "".join(rng.choices("abc", k=3000))
            keys += [text, text[:position] + "x" + text[position + n_replaced :]]
    df = create_local_frame(spark, list(enumerate(keys)), "node long, key string")
    expected = {frozenset([i, i + 1]) for i in range(0, len(keys), 2)}
    assert (
        find_connected_components(similarity.one_edit_edges(df).collect()) == expected
    )


def test_connected_components_of_long_path_and_star_graph(spark, settings, monkeypatch):
    monkeypatch.setattr("lotwash.operators.components.LINKS_AT_ONCE", 50)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "25"})
    edges = (
        [(i, i + 1) for i in range(300)]
        + [(-1, -i) for i in range(2, 150)]
        + [(2**62, 999)]
    )
    rows = connected_components(
        create_local_frame(spark, edges, "a long, b long")
    ).collect()
    assert len(rows) == len({node for edge in edges for node in edge})
    assert len({row.component for row in rows}) == 3
    assert find_connected_components(rows) == find_connected_components(edges)
