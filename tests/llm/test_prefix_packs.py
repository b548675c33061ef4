"""Test that packing preserves prefix entries and that no tile is split across batches."""

import random
from collections import Counter, defaultdict

import pytest

from lotwash.llm import prefix_packs
from lotwash.llm.buckets import JoinSide
from lotwash.operators.columns import create_local_frame

LINES_SCHEMA = (
    "member long, doc_id long, size int, n_unique int, prefix array<long>, bitmap array<long>,"
    " n_bytes long"
)
PREFIX_ENTRIES_SCHEMA = (
    "member long, doc_id long, size int, position int, bitmap array<long>, tile int, side byte,"
    " n_beside int"
)
COMMON_WORD = -(2**63)


@pytest.mark.parametrize("n_cells", [2, prefix_packs.SPLIT_CELLS])
def test_entries_round_trip_and_only_unsplit_buckets_are_marked_complete(
    spark, as_if_crowded, monkeypatch, n_cells
):
    monkeypatch.setattr(prefix_packs, "SPLIT_CELLS", n_cells)
    rng = random.Random(1)
    lines = []
    word_by_entry = {}
    for size in range(200):
        member, doc_id, *bitmap = (
            rng.getrandbits(64) - 2**63 for _ in range(3 + size % 4)
        )
        prefix = [rng.randrange(-300, 300), COMMON_WORD][: size % 3]
        lines.append((member, doc_id, size, 70_000, prefix, bitmap, 100))
        for position, word in enumerate(prefix):
            word_by_entry[member, doc_id, size, 70_000 + position, tuple(bitmap)] = word

    def add_tile_sizes(tiles):
        columns = tiles.to_pydict()
        counts = Counter(columns["tile"])
        yield {**columns, "n_beside": [counts[tile] for tile in columns["tile"]]}

    result = prefix_packs.map_prefix_tiles(
        create_local_frame(spark, lines, LINES_SCHEMA),
        add_tile_sizes,
        PREFIX_ENTRIES_SCHEMA,
    ).collect()
    entries = [(*row[:4], tuple(row.bitmap)) for row in result]
    assert sorted(entries) == sorted(word_by_entry)
    tile_sizes = Counter(row.tile for row in result)
    assignments = defaultdict(set)
    for entry, row in zip(entries, result):
        assert row.n_beside == tile_sizes[row.tile] <= 16
        assignments[word_by_entry[entry]].add((row.tile, row.side))
    assert len(assignments[COMMON_WORD]) > 4
    for word_assignments in assignments.values():
        assert len(word_assignments) == 1 or {side for _, side in word_assignments} == {
            JoinSide.ALONE
        }
