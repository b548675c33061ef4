"""Line-level deduplication using an exact set-similarity join.

The filters follow Xiao, Wang, Lin and Yu ("Efficient similarity joins for near duplicate
detection", WWW 2008). With words sorted by ascending frequency, similar lines share one of their
first few words (prefix filter), have similar sizes (length filter), and have enough words left
after the first shared one (positional filter). Parity bitmaps give an upper bound on the overlap of
the remaining pairs, and pairs that pass are verified. Skewed word buckets are split on additional
words. No step introduces false negatives.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwash.llm import buckets
from lotwash.llm.arrays import Ragged, run_offsets
from lotwash.llm.bitmaps import iter_folded_bitmaps, build_parity_bitmaps
from lotwash.llm.buckets import (
    JoinSide,
    find_skewed_buckets,
    deal_tiles,
    map_tiles,
    iter_candidate_pairs,
)
from lotwash.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    LINE_KEY,
    to_keyed_rows,
    to_keyed_texts,
    take_doc_keys,
    fetch_lines,
    flag_duplicates,
    keep_first_per_key,
    restore_rows_with_text,
)
from lotwash.llm.expressions import threshold_as_fraction, let
from lotwash.llm.memory import trigger_spark_cleanup
from lotwash.llm.prefix_packs import (
    map_prefix_tiles,
    compute_packed_sizes,
    explode_prefixes,
)
from lotwash.llm.prefix_trees import ENTRY_COLUMNS, can_lead, split_crowds
from lotwash.llm.rarity import WordFrequencySketch, build_word_frequency_sketch
from lotwash.llm.tasks import Columns, map_texts
from lotwash.llm.words import Words
from lotwash.operators.columns import union_by_name
from lotwash.operators.lookup import sparse_lookup
from lotwash.workspace import Measured, ScratchSpace, measure

# One match is enough to remove a line, so each tile initially emits only the line's top candidates.
# If the line stays unmatched and has more candidates, the limit is multiplied by OFFER_GROWTH
# until they are exhausted.
FIRST_OFFERS = 3
OFFER_GROWTH = 100

# Salt the join so that a line in many candidate pairs is verified across up to this many tasks.
_SALTS = 256

# Entries positioned too late in their lines to lead a pair are never compared with each other, so
# this many count as one row when detecting skewed buckets. The number of comparisons per entry in
# a tile has roughly the same bound.
_FOLLOWERS_PER_ROW = 16

_LINE_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, line_no int, n_lines int, member long, size int, bitmap array<long>,"
    " n_unique int, prefix array<long>, n_bytes long"
)
_OFFER_SCHEMA = "member long, partner long, position int"


def deduplicate_lines(
    docs: DataFrame, threshold: float = 0.8, counter_bits: int = 22
) -> DataFrame:
    """Return each row's ``doc_id``, its ``text`` without duplicate lines, and ``removed_lines``.

    A line is a duplicate if its word set has a Jaccard similarity of at least ``threshold`` with
    that of any earlier line, removed or not. Words are whitespace-delimited and case-insensitive.
    Lines end at ``\\n``, are numbered from 0, and are ordered by document and then by line number.
    ``counter_bits`` sets the size of the word frequency sketch and only affects performance.

    Blank lines are always kept, and null text stays null. Rows with the same id and text are one
    document and get the same result; null ids are ordered last. Other columns are ignored, and
    empty input returns no rows. Long texts and lines are loaded in full, using about 30 bytes of
    task memory per character.
    """
    removed_lines = F.coalesce("removed_lines", F.array().cast("array<int>"))
    rows = to_keyed_rows(docs)
    removals = _find_lines_to_remove(docs, threshold, counter_bits)
    return sparse_lookup(rows, removals, DOC_KEY).select(
        "row.doc_id",
        _deduplicated_text().alias("text"),
        F.size(removed_lines).alias("n_removed_lines"),
        removed_lines.alias("removed_lines"),
    )


def drop_duplicate_lines(
    docs: DataFrame, threshold: float = 0.8, counter_bits: int = 22
) -> DataFrame:
    """Return ``docs`` with all its columns, replacing the text with that of ``deduplicate_lines``.

    Documents that lose all their words are dropped. ``n_chars``, if present, is recomputed.
    """
    joined = sparse_lookup(
        to_keyed_rows(docs),
        _find_lines_to_remove(docs, threshold, counter_bits),
        DOC_KEY,
    )
    return restore_rows_with_text(
        joined.where("emptied IS NOT TRUE"), _deduplicated_text()
    )


def _deduplicated_text() -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed_lines"
        )
        return F.array_join(
            F.transform(line_numbers, lambda line_no: lines[line_no]), "\n"
        )

    deduplicated = let(F.split("row.text", "\n"), join_remaining_lines)
    return F.when(F.isnull("removed_lines"), F.col("row.text")).otherwise(deduplicated)


def _find_lines_to_remove(
    docs: DataFrame, threshold: float, counter_bits: int
) -> Measured:
    """Return ``removed_lines`` and ``emptied`` by key for each document with duplicate lines."""
    exact_threshold = threshold_as_fraction(threshold)
    spark = docs.sparkSession
    texts = to_keyed_texts(docs)
    trigger_spark_cleanup(spark)
    rarity = spark.sparkContext.broadcast(
        build_word_frequency_sketch(texts, counter_bits)
    )
    with ScratchSpace(spark) as scratch:
        signatures = map_texts(
            texts,
            partial(_compute_line_signatures, rarity, exact_threshold),
            _LINE_SCHEMA,
        )
        lines = _flag_duplicate_lines(signatures, scratch)
        distinct_lines = keep_first_per_key(lines, "member", scratch)
        trigger_spark_cleanup(spark)
        matched = _find_near_duplicate_lines(
            distinct_lines, texts, rarity, exact_threshold, scratch
        )
        line_keys = lines.select("member", *LINE_KEY, "n_lines", "is_repeat")
        near_duplicates = sparse_lookup(
            line_keys.where("NOT is_repeat"), matched, ["member"], "semi"
        )
        removals = measure(
            near_duplicates.unionByName(line_keys.where("is_repeat"))
            .groupBy(*DOC_KEY, "n_lines")
            .agg(F.expr("sort_array(collect_set(line_no)) AS removed_lines"))
            .selectExpr(
                *DOC_KEY, "removed_lines", "size(removed_lines) = n_lines AS emptied"
            )
        )
    trigger_spark_cleanup(spark)
    return removals


def _flag_duplicate_lines(described: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Flag lines with duplicate word sets and stage the result so readers avoid another shuffle.

    Flagged lines are never compared, so their prefix and bitmap are set to null.
    """
    with ScratchSpace(described.sparkSession) as input_scratch:
        lines = flag_duplicates(
            input_scratch.stage(described), "member", LINE_KEY, sparse_lookup
        )
        masked_columns = {
            name: F.expr(f"if(is_repeat, NULL, {name})")
            for name in ("prefix", "bitmap")
        }
        return scratch.stage(lines.withColumns(masked_columns))


def _find_near_duplicate_lines(
    lines: DataFrame,
    texts: DataFrame,
    rarity: Broadcast,
    threshold: Fraction,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each ``member`` of ``lines`` that is a near duplicate of an earlier line.

    ``lines`` must have distinct word sets. A member with several matches may appear more than once.
    """

    def fetch_ranked_words(members: DataFrame) -> DataFrame:
        line_keys = sparse_lookup(
            lines.select("member", *LINE_KEY), members, ["member"], "semi"
        )
        line_texts = fetch_lines(texts, line_keys, ["member"]).select("member", "text")
        return map_texts(
            line_texts,
            partial(_rank_words_by_rarity, rarity),
            "member long, words array<long>",
        )

    def stage_candidates(candidates: DataFrame) -> DataFrame:
        return scratch.stage(
            candidates.distinct().selectExpr("*", f"pmod(member, {_SALTS}) AS salt")
        )

    spark = lines.sparkSession
    weight = f"if({can_lead(threshold)}, 1, 1 / {_FOLLOWERS_PER_ROW})"
    matches = []
    max_candidates = FIRST_OFFERS
    n_unresolved = float("inf")
    across_blocks = False
    candidate_fn = partial(_generate_candidates, threshold, max_candidates)
    candidates = stage_candidates(
        map_prefix_tiles(lines, candidate_fn, _OFFER_SCHEMA, weight)
    )
    # Track the prefix positions that may have more candidates. At a line's other positions, every
    # candidate that passes the filters has already been emitted.
    open_at = F.collect_list("position").alias("open_at")
    pending = candidates.where("partner IS NULL").groupBy("member").agg(open_at)
    while True:
        trigger_spark_cleanup(spark)
        matched = _verify_candidate_pairs(
            candidates.drop("position").dropna(), lines, texts, threshold
        )
        matches.append(matched.frame)
        unresolved = measure(pending.join(matched.joinable, "member", "anti"))
        trigger_spark_cleanup(spark)
        if not unresolved.n_rows:
            return union_by_name(matches)
        # Comparing within blocks shrinks large groups of near duplicates. Switch to cross-block
        # comparison once that stops halving the unresolved lines, or they fit in one block.
        if (
            across_blocks
            or not buckets.BLOCK_ROWS < unresolved.n_rows < n_unresolved / 2
        ):
            max_candidates = max_candidates * OFFER_GROWTH
            across_blocks = True
        n_unresolved = unresolved.n_rows
        candidate_fn = partial(_generate_candidates, threshold, max_candidates)
        with ScratchSpace(spark) as pass_scratch:
            rows = pass_scratch.stage(_select_active_buckets(lines, unresolved))
            if across_blocks:
                rows = split_crowds(rows, fetch_ranked_words, threshold, pass_scratch)
            else:
                rows = rows.withColumn("settled", ~F.col("is_open"))
            trigger_spark_cleanup(spark)
            tiles = deal_tiles(
                rows, find_skewed_buckets(rows, estimate=True), across_blocks
            )
            candidates = stage_candidates(map_tiles(tiles, candidate_fn, _OFFER_SCHEMA))
        pending = unresolved.frame.join(
            candidates.where("partner IS NULL"), "member", "semi"
        )


def _select_active_buckets(lines: DataFrame, unresolved: Measured) -> DataFrame:
    """Return all entries of the prefix buckets at an unresolved line's ``open_at`` positions."""
    joined = sparse_lookup(lines, unresolved, ["member"])
    entries = explode_prefixes(joined, "member", "doc_id", "bitmap", "open_at")
    entries = entries.withColumn("is_open", F.expr("array_contains(open_at, position)"))
    active_buckets = entries.where("is_open").select("bucket").distinct()
    rows = sparse_lookup(
        entries.select(ENTRY_COLUMNS), active_buckets, ["bucket"], "semi"
    )
    return rows.fillna({"is_open": False})


def _verify_candidate_pairs(
    pairs: DataFrame, lines: DataFrame, texts: DataFrame, threshold: Fraction
) -> Measured:
    """Return each ``member`` whose ``partner`` is an earlier line that meets the threshold."""
    members = pairs.selectExpr(
        "explode(array(member, partner)) AS member", "salt"
    ).distinct()
    line_keys = sparse_lookup(
        lines.select("member", *LINE_KEY), members, ["member"], "inner"
    )
    line_texts = fetch_lines(texts, line_keys, ["member", "salt"]).select(
        "member", "salt", F.struct(*LINE_KEY), "text"
    )
    pair_texts = (
        pairs.join(
            line_texts.toDF("partner", "salt", "their_place", "theirs"),
            ["partner", "salt"],
        )
        .join(line_texts.toDF("member", "salt", "place", "own"), ["member", "salt"])
        .where("their_place < place")
        .select("member", F.concat_ws("\n", "own", "theirs").alias("text"))
    )
    return measure(
        map_texts(pair_texts, partial(_filter_similar_lines, threshold), "member long")
    )


def _has_min_overlap(overlap, total_size, threshold: Fraction):
    """Check whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )


def _compute_line_signatures(
    rarity: Broadcast, threshold: Fraction, texts: list[str], rows: pa.RecordBatch
) -> Columns:
    lines = Words(texts).lines
    sets = lines.words.holding(rarity.value.ranked(lines.words.values)).as_sets()
    min_overlap = -(-sets.sizes * threshold.numerator // threshold.denominator)
    prefix = sets.heads(sets.sizes - min_overlap + 1)
    recurring = prefix.where(WordFrequencySketch.recurs(prefix.values))
    max_distance = 2 * sets.sizes * float((1 - threshold) / (1 + threshold))
    bitmaps = build_parity_bitmaps(sets, max_distance)
    return {
        **take_doc_keys(rows, lines.row),
        "line_no": lines.number,
        "n_lines": np.bincount(lines.row)[lines.row],
        "member": sets.fingerprints(),
        "size": sets.sizes,
        "bitmap": bitmaps,
        "n_unique": prefix.sizes - recurring.sizes,
        "prefix": recurring,
        "n_bytes": compute_packed_sizes(recurring, bitmaps),
    }


def _rank_words_by_rarity(
    rarity: Broadcast, texts: list[str], rows: pa.RecordBatch
) -> Columns:
    words = Words(texts).by_text
    ranked = words.holding(rarity.value.ranked(words.values))
    return {"member": rows["member"], "words": ranked.as_sets()}


def _filter_similar_lines(
    threshold: Fraction, texts: list[str], rows: pa.RecordBatch
) -> Columns:
    """Return the members whose text, a pair of lines, meets the similarity threshold."""
    words = Words(texts)
    total_size = words.lines.words.as_sets().sizes.reshape(-1, 2).sum(axis=1)
    overlap = total_size - words.by_text.as_sets().sizes
    return {
        "member": rows["member"]
        .filter(_has_min_overlap(overlap, total_size, threshold))
        .unique()
    }


def _generate_candidates(
    threshold: Fraction, n_offers: int, tiles: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield the top ``n_offers`` earlier candidates for each unresolved entry.

    An entry that may have more candidates also gets a row with its position and a null partner.
    """
    tiles = tiles.take(np.argsort(_tile_size_sort_key(tiles)))
    members = tiles["member"].to_numpy()
    doc_ids = tiles["doc_id"].to_numpy()
    is_open = tiles["is_open"].to_numpy(zero_copy_only=False)
    has_more = is_open & (tiles["side"].to_numpy() == JoinSide.ALONE)
    for a, b, distance in _filter_candidate_pairs(tiles, threshold):
        # For lines with the same doc_id, verification determines which one is earlier.
        line = np.concatenate([a, b])
        partner = np.concatenate([b, a])
        is_eligible = is_open[line] & (doc_ids[partner] <= doc_ids[line])
        packed = np.sort(
            (line << 40 | np.tile(distance, 2) << 32 | partner)[is_eligible]
        )
        candidates = Ragged(packed, run_offsets(packed >> 40))
        has_more[packed[candidates.offsets[:-1][candidates.sizes > n_offers]] >> 40] = (
            True
        )
        top_candidates = candidates.heads(np.minimum(candidates.sizes, n_offers)).values
        yield {
            "member": members[top_candidates >> 40],
            "partner": members[top_candidates & 0xFFFFFFFF],
            "position": pa.nulls(len(top_candidates)),
        }
    yield {
        "member": members[has_more],
        "partner": pa.nulls(has_more.sum()),
        "position": tiles["position"].filter(has_more),
    }


def _tile_size_sort_key(tiles: pa.RecordBatch) -> np.ndarray:
    """Pack tile and size into one sort key. 32-bit tile collisions only add candidates."""
    return tiles["tile"].to_numpy().astype(np.int64) << 32 | tiles["size"].to_numpy()


def _filter_candidate_pairs(
    tiles: pa.RecordBatch, threshold: Fraction
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the pairs that pass all filters, with the Hamming distance of their bitmaps.

    The input must be sorted by tile and then by ascending size.
    """
    sizes = tiles["size"].to_numpy().astype(np.int64)
    words_left = sizes - tiles["position"].to_numpy()
    folded_bitmaps = list(iter_folded_bitmaps(Ragged.from_arrow(tiles["bitmap"])))
    # The length and positional filters together bound the size of each line's longer candidates.
    overlap_factor = threshold.numerator + threshold.denominator
    max_partner_size = np.clip(
        words_left * overlap_factor // threshold.numerator - sizes, 0, 0xFFFFFFFF
    )
    keys = _tile_size_sort_key(tiles)
    ends = keys.searchsorted(keys - sizes + max_partner_size, "right")
    for a, b in iter_candidate_pairs(tiles["side"].to_numpy(), ends):
        passes = _has_min_overlap(words_left[b], sizes[a] + sizes[b], threshold)
        a = a[passes]
        b = b[passes]
        distance = np.zeros(passes.sum(), np.int64)
        for bitmaps, row_index in folded_bitmaps:
            # The longer line's bitmap is at least as wide as the shorter one's.
            has_bitmap = row_index[a] >= 0
            diff_bits = (
                bitmaps[row_index[a[has_bitmap]]] ^ bitmaps[row_index[b[has_bitmap]]]
            )
            distance[has_bitmap] = np.bitwise_count(diff_bits).sum(axis=1)
            total_size = sizes[a] + sizes[b]
            passes = _has_min_overlap(
                (total_size - distance) >> 1, total_size, threshold
            )
            a = a[passes]
            b = b[passes]
            distance = distance[passes]
        yield a, b, np.minimum(distance, 255)
