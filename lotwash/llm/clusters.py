"""Build exact clusters of similar sets from candidate buckets without materializing all pairs.

Bucket members with similar sketches are grouped into *neighborhoods*, and exact Jaccard
similarities are computed within each neighborhood. Both steps emit spanning trees and counts, so a
group of n near duplicates produces O(n) rows rather than O(n^2). Large neighborhoods are first
reduced by the ``crowds`` module.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwash.llm import buckets
from lotwash.llm.arrays import Ragged, run_offsets
from lotwash.llm.buckets import (
    JoinSide,
    find_skewed_buckets,
    deal_tiles,
    map_tiles,
    iter_candidate_pairs,
)
from lotwash.llm.crowds import Crowds, meets_jaccard_threshold
from lotwash.llm.minhash import SketchFilter
from lotwash.llm.overlaps import InvertedIndex, count_neighbor_overlaps
from lotwash.llm.tasks import Columns
from lotwash.operators.components import (
    connected_components_with_size,
    min_reachable_nodes,
)
from lotwash.operators.lookup import lookup
from lotwash.workspace import Measured, checkpoint, measure

# For block sizing, a set of _ELEMENTS_PER_ROW elements counts as one row, and every set counts as
# having at least _LEAST_ELEMENTS elements.
_ELEMENTS_PER_ROW = 512
_LEAST_ELEMENTS = 16

# Tiles with at most this many sets are batched together; larger tiles are processed one at a time.
_SMALL_TILE = 12

# Buckets with more blocks than this to compare skip sketch filtering and become one neighborhood.
SCREENED_BLOCKS = 2

# Neighborhoods with more blocks than this are compared per bucket if that takes fewer comparisons.
SPRAWLING_BLOCKS = 16


def find_neighborhoods(candidates: DataFrame, screen: SketchFilter) -> Measured:
    """Group candidates by sketch similarity; return each ``member``'s neighborhood as ``bucket``.

    ``candidates`` has the columns ``bucket``, ``member`` and ``sketch``. Members with no similar
    sketch are dropped, unless their bucket is too large for sketch filtering.
    """
    rows = candidates.withColumn("settled", F.lit(False))
    skewed_buckets = find_skewed_buckets(rows, estimate=True)
    hub_links = None
    if skewed_buckets.n_rows:
        # Pick one hub per skewed bucket. Members similar to the hub share a neighborhood regardless
        # of their other links, so they need not be compared with each other.
        hubs = (
            lookup(candidates, skewed_buckets, ["bucket"], "semi")
            .groupBy("bucket")
            .agg(F.expr("min_by((member, sketch), xxhash64(member, bucket)) AS hub"))
        )
        matches_hub = screen.passes("sketch", "hub.sketch")
        rows = lookup(candidates, hubs, ["bucket"]).withColumn(
            "settled", matches_hub.eqNullSafe(True)
        )
        skewed_buckets = find_skewed_buckets(rows, estimate=True)
        rows = lookup(rows, skewed_buckets, ["bucket"]).withColumn(
            "unscreened",
            F.expr(f"(open_blocks > {SCREENED_BLOCKS} AND hub IS NOT NULL) IS TRUE"),
        )
        hub_links = rows.where("(settled OR unscreened) AND member != hub.member")
        rows = rows.where("NOT unscreened").select(*candidates.columns, "settled")
    tiles = deal_tiles(rows, skewed_buckets)
    links = map_tiles(
        tiles, partial(_link_by_sketch, screen), "member long, leader long"
    )
    links = (
        links
        if hub_links is None
        else links.union(hub_links.select("member", "hub.member"))
    )
    return connected_components_with_size(links).renamed("member", "bucket")


def find_exact_clusters(
    sets: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the ``cluster`` of each ``member`` whose similarity to a neighbor meets ``threshold``.

    ``sets`` has one row per ``member``, with its neighborhood as ``bucket``, its distinct
    ``elements`` and the number of ``copies`` it represents; it is scanned multiple times.
    ``candidates`` holds the buckets the neighborhoods were built from. ``n_links`` is the total
    number of copies across the similar members.
    """
    rows = sets.selectExpr(
        "*", "size(elements) AS size", "0 AS n_own", "false AS settled"
    )
    skewed_buckets = find_skewed_buckets(
        rows, _weight(least_elements=_ELEMENTS_PER_ROW)
    )
    if skewed_buckets.n_rows:
        skewed_groups = Crowds.of(
            lookup(rows, skewed_buckets, ["bucket"], "semi"), threshold
        )
        representatives = skewed_groups.stand_ins().select(rows.columns)
        rows = lookup(rows, skewed_buckets, ["bucket"], "anti").unionByName(
            representatives
        )
        skewed_buckets = find_skewed_buckets(representatives, _weight())
        links = _compare_within_buckets(rows, skewed_buckets, candidates, threshold)
        links = measure(links.unionByName(_link_settled_sets(representatives))).frame
        links = links.union(
            measure(skewed_groups.further_links(_sum_link_counts(links))).frame
        )
    else:
        links = measure(
            _compare_within_buckets(rows, skewed_buckets, candidates, threshold)
        ).frame
    clusters = connected_components_with_size(links.select("member", "leader")).renamed(
        "member", "cluster"
    )
    return clusters.frame.join(_sum_link_counts(links), "member", "left")


def _weight(least_elements: int = _LEAST_ELEMENTS) -> str:
    weight_expr = f"greatest(size(elements), {least_elements}) / {_ELEMENTS_PER_ROW}"
    return f"least({weight_expr}, {max(1, buckets.BLOCK_ROWS // 2)})"


def _sum_link_counts(links: DataFrame) -> DataFrame:
    return links.groupBy("member").agg(F.sum("n_links").alias("n_links"))


def _compare_within_buckets(
    rows: DataFrame, crowded: Measured, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the links within each bucket, skipping pairs where both sets are ``settled``."""
    rows = rows.selectExpr("*", "CAST(NULL AS array<long>) AS met_in")
    if crowded.n_rows and crowded.metrics["most_blocks"] > SPRAWLING_BLOCKS:
        oversized = crowded.viewed(
            crowded.frame.where(f"open_blocks > {SPRAWLING_BLOCKS}")
        )
        rows = _split_sparse_neighborhoods(rows, oversized, candidates)
        crowded = find_skewed_buckets(rows, _weight())
    schema = "member long, leader long, n_links long"
    return map_tiles(
        deal_tiles(rows, crowded), partial(_compute_exact_links, threshold), schema
    )


def _split_sparse_neighborhoods(
    rows: DataFrame, oversized: Measured, candidates: DataFrame
) -> DataFrame:
    """Reassign the members of large, sparse neighborhoods to their original candidate buckets.

    ``met_in`` lists a member's earlier buckets, so a pair is counted only in its first shared one.
    """
    source_buckets = candidates.select("member", F.col("bucket").alias("part"))
    parts = lookup(rows, oversized, ["bucket"], "semi").select("bucket", "member")
    parts = checkpoint(parts.join(source_buckets, "member").distinct())
    unsplit_costs = rows.groupBy("bucket").agg(F.expr("pow(count(*), 2) AS as_whole"))
    grouped_part_sizes = parts.groupBy("bucket", "part").count().groupBy("bucket")
    costs = grouped_part_sizes.agg(F.expr("sum(pow(count, 2)) AS in_parts")).join(
        unsplit_costs, "bucket"
    )
    parts_by_member = (
        lookup(parts, costs.where("in_parts < as_whole"), ["bucket"], "semi")
        .groupBy("member")
        .agg(F.expr("sort_array(collect_list(xxhash64(bucket, part))) AS parts"))
    )
    return checkpoint(
        rows.join(parts_by_member, "member", "left")
        .selectExpr("*", "posexplode_outer(parts) AS (n_earlier, part)")
        .withColumn("bucket", F.coalesce("part", "bucket"))
        .withColumn("met_in", F.expr("slice(parts, 1, n_earlier)"))
        .select(rows.columns)
    )


def _link_settled_sets(rows: DataFrame) -> DataFrame:
    settled = rows.where("settled").select("bucket", "member", "copies")
    cliques = measure(
        settled.groupBy("bucket").agg(
            F.expr("min(member) AS leader"), F.expr("sum(copies) AS n")
        )
    )
    links = lookup(settled, cliques, ["bucket"], "inner")
    return links.selectExpr("member", "leader", "n - copies AS n_links").where(
        "n_links > 0"
    )


def _link_by_sketch(screen: SketchFilter, tiles: pa.RecordBatch) -> Iterator[Columns]:
    members, node_ids = np.unique(tiles["member"].to_numpy(), return_inverse=True)
    sketches = (
        tiles["sketch"].flatten().to_numpy().view(np.uint64).reshape(-1, screen.n_longs)
    )
    offsets = run_offsets(tiles["tile"].to_numpy())
    roots = np.arange(len(members))
    for a, b in iter_candidate_pairs(
        tiles["side"].to_numpy(), np.repeat(offsets[1:], np.diff(offsets))
    ):
        is_disconnected = roots[node_ids[a]] != roots[node_ids[b]]
        a, b = a[is_disconnected], b[is_disconnected]
        is_similar = (
            np.bitwise_count(sketches[a] ^ sketches[b]).sum(axis=1)
            <= screen.max_distance
        )
        a = roots[node_ids[a[is_similar]]]
        b = roots[node_ids[b[is_similar]]]
        roots = min_reachable_nodes(a, b, len(members))[roots]
    is_non_root = members != members[roots]
    yield {"member": members[is_non_root], "leader": members[roots[is_non_root]]}


def _compute_exact_links(
    threshold: Fraction, tiles: pa.RecordBatch
) -> Iterator[Columns]:
    offsets = run_offsets(tiles["tile"].to_numpy())
    sizes = np.diff(offsets)
    work_items = [
        (_link_small_tiles, tiles.filter(np.repeat(sizes <= _SMALL_TILE, sizes)))
    ]
    work_items += [
        (_link_tile, tiles[start:end])
        for start, end in pairwise(offsets.tolist())
        if end - start > _SMALL_TILE
    ]
    for link_fn, rows in work_items:
        members, (roots, n_links) = rows["member"].to_numpy(), link_fn(rows, threshold)
        has_links = n_links > 0
        n_links = n_links.astype(np.int64)
        yield {
            "member": members[has_links],
            "leader": members[roots[has_links]],
            "n_links": n_links[has_links],
        }


def _link_small_tiles(
    tiles: pa.RecordBatch, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's component root (lowest row index) and the number of copies it links to."""
    tile_ids, sides, copies, sizes, n_exclusive, settled = (
        tiles[name].cast("int64").to_numpy()
        for name in ("tile", "side", "copies", "size", "n_own", "settled")
    )
    sets, prior_buckets = (
        Ragged.from_arrow(tiles[name]) for name in ("elements", "met_in")
    )
    element_overlaps, bucket_overlaps = (
        count_neighbor_overlaps(lists, tile_ids, _SMALL_TILE)
        for lists in (sets, prior_buckets)
    )
    offsets = run_offsets(tile_ids)
    diff_sizes = sets.sizes + n_exclusive
    roots = np.arange(len(tiles))
    n_links = np.zeros(len(tiles))
    for a, b in iter_candidate_pairs(sides, np.repeat(offsets[1:], np.diff(offsets))):
        symmetric_diff_size = (
            diff_sizes[a] + diff_sizes[b] - 2 * element_overlaps[a, b - a]
        )
        is_linked = meets_jaccard_threshold(
            sizes[a] + sizes[b], symmetric_diff_size, threshold
        )
        is_linked &= (settled[a] * settled[b] == 0) & (bucket_overlaps[a, b - a] == 0)
        a, b = a[is_linked], b[is_linked]
        n_links += np.bincount(a, copies[b], len(tiles)) + np.bincount(
            b, copies[a], len(tiles)
        )
        roots = min_reachable_nodes(roots[a], roots[b], len(tiles))[roots]
    return roots, n_links


def _link_tile(
    tile: pa.RecordBatch, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the same result as ``_link_small_tiles`` for a single tile of any size."""
    copies = tile["copies"].to_numpy().astype(float)
    roots = np.arange(len(tile))
    n_links = np.zeros(len(tile))
    for left, right, is_linked in _iter_link_matrices(tile, threshold):
        weights = is_linked.astype(float)
        n_links[left] += weights @ copies[right]
        n_links[right] += copies[left] @ weights
        a, b = np.nonzero(is_linked & (roots[left, None] != roots[right]))
        roots = min_reachable_nodes(roots[left[a]], roots[right[b]], len(tile))[roots]
    return roots, n_links


def _iter_link_matrices(
    tile: pa.RecordBatch, threshold: Fraction
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of (left rows, right rows, adjacency matrix), covering each pair once."""
    sides, sizes, n_exclusive = (
        tile[name].to_numpy().astype(int) for name in ("side", "size", "n_own")
    )
    left, right = (
        np.flatnonzero(sides != side) for side in (JoinSide.RIGHT, JoinSide.LEFT)
    )
    if not len(left) or not len(right):
        return
    is_unsettled = ~tile["settled"].to_numpy(zero_copy_only=False)
    sets, prior_buckets = (
        Ragged.from_arrow(tile[name]) for name in ("elements", "met_in")
    )
    element_index = InvertedIndex(sets.take(right))
    bucket_index = (
        InvertedIndex(prior_buckets.take(right)) if len(prior_buckets.values) else None
    )
    # Solve the Jaccard inequality for the overlap: the required overlap has one term per set.
    scale = threshold.denominator + threshold.numerator
    overlap_terms = (sets.sizes + n_exclusive) * scale - sizes * (
        threshold.denominator - threshold.numerator
    )
    for start in range(0, len(left), element_index.queries_at_once):
        queries = left[start : start + element_index.queries_at_once]
        targets = right[: queries[-1]] if sides[0] == JoinSide.BOTH else right
        margin = (
            element_index.overlaps(sets.take(queries), len(targets)) * (2 * scale)
            - overlap_terms[targets]
        )
        is_linked = (margin >= overlap_terms[queries, None]) & (
            is_unsettled[queries, None] | is_unsettled[targets]
        )
        if sides[0] == JoinSide.BOTH:
            is_linked[:, start:] &= targets[start:] < queries[:, None]
        if bucket_index:
            is_linked &= (
                bucket_index.overlaps(prior_buckets.take(queries), len(targets)) == 0
            )
        yield queries, targets, is_linked
