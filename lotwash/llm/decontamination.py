"""Detect documents that contain a benchmark item, even if it is reordered or interrupted.

Every tile (a matching run of words) consists of *seeds*: word n-grams of the minimum tile length.
One scan reduces each document to an excerpt of the words covered by benchmark seeds, which is empty
for most documents. Excerpts are joined to items on seed, and only pairs that share enough seeds are
tiled. Stock phrases, such as a prefix common to many items, count towards tiling but do not produce
a candidate pair on their own.

A document's candidate items are tiled in blocks, each against one positional index of the excerpt's
seeds. A page containing a whole benchmark is therefore spread across tasks, and its cost is linear
in the number of items.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwash.llm.arrays import Ragged, RollingHash, sizes_to_offsets
from lotwash.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    to_keyed_rows,
    to_keyed_texts,
    take_doc_keys,
)
from lotwash.llm.expressions import threshold_as_fraction
from lotwash.llm.tasks import Batches, Columns, map_batches, map_texts
from lotwash.llm.tiling import IndexedText
from lotwash.llm.words import CharClass, Words, window_starts
from lotwash.operators.columns import require_columns
from lotwash.operators.lookup import lookup, sparse_lookup
from lotwash.workspace import Measured, ScratchSpace, measure

# A seed found in more than this many items is a stock phrase. Affects performance, not results.
STOCK_ITEMS = 8

# The seed filter bitmap is capped at 32 MB. A denser bitmap only yields more false positives.
_MAX_FILTER_BITS = 1 << 28
_FILTER_BITS_PER_SEED = 1 << 14

# Target number of item words per block. Long excerpts get larger blocks, because every block
# carries its own copy of the excerpt.
BLOCK_WORDS = 20_000
_EXCERPT_WORDS_PER_ITEM_WORD = 16

_SPANS = "array<struct<start: int, end: int>>"
_MATCHES = f"array<struct<item_id: long, coverage: double, spans: {_SPANS}>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = 0.5,
    min_tile_words: int = 4,
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, and its benchmark ``matches``.

    A document matches an item of ``benchmark`` (``item_id``, ``text``) if non-overlapping tiles of
    at least ``min_tile_words`` cover ``min_coverage`` of the item's words. Words are
    case-insensitive runs of letters and digits. Each match contains the ``item_id``, the
    ``coverage`` and the tiles' ``spans`` as half-open ranges of code points in the document.
    Matches are sorted by item id.

    Null and empty texts, and items shorter than one tile, never match. Duplicate documents get the
    same result and duplicate items count once. Null ids are preserved and other columns are
    ignored. An empty benchmark yields no matches, and empty ``docs`` yields no rows. Long texts are
    not split, and need about 25 bytes of task memory per character.
    """
    matches = _find_matches(docs, benchmark, min_coverage, min_tile_words)
    rows = to_keyed_rows(docs).select(*DOC_KEY, F.col("row.doc_id").alias("given_id"))
    return lookup(rows, matches, DOC_KEY).selectExpr(
        "given_id AS doc_id",
        "matches IS NOT NULL AS contaminated",
        f"coalesce(matches, CAST(array() AS {_MATCHES})) AS matches",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = 0.5,
    min_tile_words: int = 4,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` flags, preserving all columns."""
    matches = _find_matches(docs, benchmark, min_coverage, min_tile_words)
    return sparse_lookup(to_keyed_rows(docs), matches, DOC_KEY, "anti").select("row.*")


def select_candidate_seeds(
    seed_positions: DataFrame, min_coverage: float, seed_words: int
) -> DataFrame:
    """Return the seeds used for candidate generation, with their ``count`` in each item.

    A document must contain at least one of these seeds to match the item. ``seed_positions`` has a
    row per ``seed`` occurrence, with its ``item``, the item's ``n_words`` and its position
    (``place``). Each item's stock phrases are pruned, most frequent first, as long as they cover
    too few words to match on their own. ``n_waived`` is the number of words they cover.
    """
    seed_frequencies = seed_positions.groupBy("seed").agg(
        F.count_distinct("item").alias("n_items")
    )
    frequent_seeds = measure(seed_frequencies.where(f"n_items > {STOCK_ITEMS}"))
    candidate_seeds = seed_positions.withColumn("n_waived", F.lit(0))
    if frequent_seeds.n_rows:
        frequency_window = Window.partitionBy("item").orderBy(F.desc("n_items"))
        cutoffs = (
            lookup(seed_positions, frequent_seeds, ["seed"], "inner")
            .selectExpr(
                "*", f"explode(sequence(place, place + {seed_words - 1})) AS word"
            )
            .groupBy("item", "n_words", "word")
            .agg(F.max("n_items").alias("n_items"))
            .withColumn("n_covered", F.count("*").over(frequency_window))
            .where(f"NOT ({_coverage_predicate(min_coverage)})")
            .groupBy("item")
            .agg(
                F.min("n_items").alias("waived_from"),
                F.max("n_covered").alias("n_waived"),
            )
        )
        with_cutoffs = lookup(
            lookup(seed_positions, frequent_seeds, ["seed"]), cutoffs, ["item"]
        )
        candidate_seeds = with_cutoffs.where(
            "(n_items >= waived_from) IS NOT TRUE"
        ).fillna({"n_waived": 0})
    return candidate_seeds.groupBy("seed", "item", "n_words", "n_waived").count()


def _coverage_predicate(min_coverage: float) -> str:
    threshold = threshold_as_fraction(min_coverage)
    return f"n_covered * {threshold.denominator} >= n_words * {threshold.numerator}"


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, min_coverage: float, seed_words: int
) -> Measured:
    require_columns(benchmark, ["item_id", "text"])
    if seed_words < 1:
        raise ValueError("A tile has at least one word.")
    meets_coverage = _coverage_predicate(min_coverage)
    spark = docs.sparkSession
    with ScratchSpace(spark) as scratch:
        items = _prepare_benchmark_items(benchmark, seed_words)
        seed_positions = measure(
            items.frame.selectExpr(
                "item", "n_words", "posexplode(seeds) AS (place, seed)"
            )
        )
        extract = partial(
            _extract_excerpts,
            spark.sparkContext.broadcast(_build_seed_filter(seed_positions)),
            seed_words,
        )
        schema = (
            "seeds array<long>, words array<long>, starts array<int>, ends array<int>"
        )
        excerpts = map_texts(
            to_keyed_texts(docs), extract, f"{DOC_KEY_SCHEMA}, {schema}"
        )
        excerpts = scratch.stage(excerpts.dropDuplicates(DOC_KEY))
        doc_seeds = excerpts.selectExpr(*DOC_KEY, "explode(seeds) AS seed")
        pairs = (
            lookup(
                doc_seeds,
                select_candidate_seeds(seed_positions.frame, min_coverage, seed_words),
                ["seed"],
                "inner",
            )
            .groupBy(*DOC_KEY, "item", "n_words", "n_waived")
            .agg(F.expr(f"n_waived + sum(count) * {seed_words} AS n_covered"))
            .where(meets_coverage)
            .select(*DOC_KEY, "item")
        )
        pairs = lookup(
            pairs, items.viewed(items.frame.drop("seeds")), ["item"], "inner"
        )
        schema = f"{DOC_KEY_SCHEMA}, item_id long, n_words long, n_covered long, spans {_SPANS}"
        blocks = _build_comparison_blocks(scratch.stage(pairs), excerpts.drop("seeds"))
        tiled = map_batches(blocks, partial(_tile_blocks, seed_words), schema).where(
            meets_coverage
        )
        match_struct = "(item_id, n_covered / n_words AS coverage, spans)"
        return measure(
            tiled.groupBy(*DOC_KEY).agg(
                F.expr(f"sort_array(collect_list({match_struct})) AS matches")
            )
        )


def _build_comparison_blocks(pairs: DataFrame, excerpts: DataFrame) -> DataFrame:
    """Split each document's candidate ``items`` into blocks, and join the excerpt to each block."""
    block_words = f"greatest({BLOCK_WORDS}, n_held / {_EXCERPT_WORDS_PER_ITEM_WORD})"
    block_counts = measure(
        pairs.groupBy(*DOC_KEY)
        .agg(F.expr("sum(n_words) AS n_paired"))
        .join(excerpts.selectExpr(*DOC_KEY, "size(words) AS n_held"), DOC_KEY)
        .selectExpr(*DOC_KEY, f"ceil(n_paired / {block_words}) AS n_blocks")
    )
    block_key = [*DOC_KEY, "block"]
    replicated_excerpts = lookup(excerpts, block_counts, DOC_KEY, "inner").selectExpr(
        *excerpts.columns, "explode(sequence(0, n_blocks - 1)) AS block"
    )
    return (
        lookup(pairs, block_counts, DOC_KEY, "inner")
        .withColumn("block", F.pmod("item", "n_blocks"))
        .groupBy(*block_key)
        .agg(F.expr("collect_list((item_id, item_words)) AS items"))
        .join(replicated_excerpts.hint("merge"), block_key)
    )


def _prepare_benchmark_items(benchmark: DataFrame, seed_words: int) -> Measured:
    distinct_items = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "string(text) AS text"
    ).distinct()
    keyed_items = distinct_items.withColumn("item", F.xxhash64("item_id", "text"))
    schema = "item long, item_id long, n_words long, item_words array<long>, seeds array<long>"
    return measure(map_texts(keyed_items, partial(_tokenize_items, seed_words), schema))


def _build_seed_filter(seeds: Measured) -> np.ndarray:
    """Build a single-hash Bloom filter of the seeds, stored as an array of 64-bit cells."""
    n_bits = min(_MAX_FILTER_BITS, _FILTER_BITS_PER_SEED << seeds.n_rows.bit_length())
    nonzero_cells = (
        seeds.frame.groupBy(F.expr(f"int(shiftright(seed & {n_bits - 1}, 6)) AS cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(seed & 63))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _seeds(words: Words, seed_words: int) -> tuple[Ragged, Ragged]:
    """Return the start positions and hashes of each text's seeds."""
    starts = window_starts(words.by_text, seed_words)
    hashes = RollingHash(words.by_text.values).of(
        starts.values, starts.values + seed_words
    )
    return starts, starts.holding(hashes)


def _tokenize_items(seed_words: int, texts: list[str], rows: pa.RecordBatch) -> Columns:
    words = Words(texts, CharClass.DIGIT)
    return {
        "item": rows["item"],
        "item_id": rows["item_id"],
        "n_words": words.by_text.sizes,
        "item_words": words.by_text,
        "seeds": _seeds(words, seed_words)[1],
    }


def _extract_excerpts(
    known: Broadcast, seed_words: int, texts: list[str], rows: pa.RecordBatch
) -> Columns:
    """Extract the words covered by a known seed. A zero marks each gap, so no tile can span one."""
    words = Words(texts, CharClass.DIGIT)
    bitmap = known.value
    starts, seeds = _seeds(words, seed_words)
    is_known = (
        bitmap[seeds.values >> 6 & (len(bitmap) - 1)] >> (seeds.values & 63) & 1 > 0
    )
    hit_starts = starts.values[is_known]
    is_covered, follows_seed = np.zeros((2, len(words.starts) + 1), bool)
    is_covered[hit_starts[:, None] + np.arange(seed_words)] = True
    follows_seed[hit_starts + seed_words] = True
    positions = words.by_text.holding(np.arange(len(words.starts))).where(
        (is_covered | follows_seed)[:-1]
    )
    seeds = seeds.where(is_known)
    candidate_rows = np.flatnonzero(seeds.sizes)
    positions = positions.take(candidate_rows)
    word_indices = positions.values
    text_start = words.text_starts[candidate_rows[positions.owners]]
    return {
        **take_doc_keys(rows, candidate_rows),
        "seeds": seeds.take(candidate_rows).as_sets(),
        "words": positions.holding(
            words.by_text.values[word_indices] * is_covered[word_indices]
        ),
        "starts": positions.holding(words.starts[word_indices] - text_start),
        "ends": positions.holding(words.ends[word_indices] - text_start),
    }


def _tile_blocks(min_tile_words: int, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        words, starts, ends = (
            Ragged.from_arrow(batch[name]) for name in ("words", "starts", "ends")
        )
        item_ids, item_words = batch["items"].flatten().flatten()
        items = Ragged.from_arrow(item_words)
        sizes = batch["items"].value_lengths().to_numpy()
        blocks = Ragged(np.arange(len(items)), sizes_to_offsets(sizes))
        n_covered = []
        spans = []
        for row in range(len(batch)):
            excerpt = IndexedText(words[row], min_tile_words)
            for item in blocks[row]:
                tiles = excerpt.tiles(items[item])
                n_covered.append(sum(tile.length for tile in tiles))
                spans.append(
                    sorted(
                        (starts[row][pos], ends[row][pos + n - 1])
                        for _, pos, n in tiles
                    )
                )
        yield {
            **take_doc_keys(batch, blocks.owners),
            "item_id": item_ids,
            "n_words": items.sizes,
            "n_covered": n_covered,
            "spans": spans,
        }
