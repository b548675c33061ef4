"""Similarity links within a large bucket of similar sets, without an all-pairs comparison.

Each set is delta-encoded against the bucket's *hub*, a consensus set. Two deltas have the same
symmetric difference as the original sets. An inverted index then groups elements by frequency:

- A unique element adds one to all of its member's distances, so only a count is needed.
- Frequent elements, together with those counts, form a member's *pattern*. Members with the same
  pattern have the same distance to all others, so each pattern is compared only once.
- Rare elements only reduce the distance between the few members that share them, so those pairs
  are verified individually.

The number of patterns depends on the variation within a bucket, not on the bucket's size.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwash.llm.expressions import let
from lotwash.operators.lookup import lookup
from lotwash.workspace import Measured, checkpoint, measure

# Members sharing an element are compared pairwise up to this frequency. Does not affect results.
FEW_HOLDERS = 16

# A bucket's hub is chosen by majority vote over a sample of up to this many members.
_HUB_VOTERS = 9

_ELEMENT = ["bucket", "element"]
_PATTERN = ["bucket", "size", "n_own", "n_lacking", "settled", "elements"]


def meets_jaccard_threshold(size_sum, diff_size, threshold: Fraction):
    """Test the Jaccard threshold, given two sets' total size and symmetric difference size."""
    return (size_sum - diff_size) * threshold.denominator >= (
        size_sum + diff_size
    ) * threshold.numerator


@dataclass(frozen=True)
class Crowds:
    """An index of large buckets: their ``members``, ``patterns`` and rare elements (``few``)."""

    members: Measured
    patterns: DataFrame
    few: DataFrame
    threshold: Fraction

    @classmethod
    def of(cls, sets: DataFrame, threshold: Fraction) -> "Crowds":
        """Index rows of ``bucket``, ``member``, ``copies``, ``size`` and ``elements``."""
        deltas = _delta_encode_sets(sets, threshold)
        postings = deltas.selectExpr("bucket", "member", "explode(elements) AS element")
        counts = postings.groupBy(*_ELEMENT).count().where("count > 1")
        shared_postings = checkpoint(lookup(postings, counts, _ELEMENT, "inner"))
        shared_by_member = shared_postings.groupBy("member").agg(
            F.expr(
                f"sort_array(collect_list(if(count > {FEW_HOLDERS}, element, NULL))) AS common"
            ),
            F.expr("count(*) AS n_shared"),
        )
        members = measure(
            deltas.selectExpr("* EXCEPT (elements)", "size(elements) AS n_different")
            .join(shared_by_member, "member", "left")
            .where(_can_link("n_different - coalesce(n_shared, 0)", threshold))
            .withColumn("elements", F.expr("coalesce(common, array())"))
            .withColumn("n_own", F.expr("n_different - size(elements)"))
            .select(
                "member", "copies", *_PATTERN, F.xxhash64(*_PATTERN).alias("pattern")
            )
        )
        patterns = members.frame.groupBy("pattern", *_PATTERN).agg(
            F.min("member").alias("member"), F.sum("copies").alias("copies")
        )
        rare_postings = shared_postings.where(f"count <= {FEW_HOLDERS}")
        return cls(members, measure(patterns).frame, rare_postings, threshold)

    def stand_ins(self) -> DataFrame:
        """Return one representative set for each pattern that can have a link.

        Each set has another ``n_own`` elements that are treated as unique to it.
        """
        return self.patterns.where(_can_link("n_own", self.threshold))

    def further_links(self, counts: DataFrame) -> DataFrame:
        """Return the remaining links as ``member``, ``leader`` and ``n_links``.

        ``counts`` holds the ``n_links`` of the representatives from ``stand_ins``.
        """
        is_clique = meets_jaccard_threshold(
            F.expr("2L * size"), F.expr("2L * n_own"), self.threshold
        )
        pattern_totals = self.patterns.join(counts, "member", "left").select(
            "pattern",
            F.col("member").alias("leader"),
            F.when(is_clique, F.col("copies")).alias("n_within"),
            F.col("n_links").alias("n_beyond"),
        )
        members = self.members.frame.select("member", "copies", "pattern")
        members_with_totals = lookup(members, pattern_totals, ["pattern"])
        n_links = "nvl(n_within - copies, 0) + if(member = leader, 0, nvl(n_beyond, 0)) AS n_links"
        links = members_with_totals.selectExpr("member", "leader", n_links).where(
            "n_links > 0"
        )
        return links.union(self._links_through_few())

    def _links_through_few(self) -> DataFrame:
        """Return both directions of each link that needs rare elements to meet the threshold."""
        members = self.members.joinable
        pairs = (
            self.few.join(members.select("member"), "member", "semi")
            .groupBy(*_ELEMENT)
            .agg(F.expr("sort_array(collect_list(member)) AS holders"))
            .groupBy("holders")
            .count()
            .selectExpr("*", "posexplode(holders) AS (n_earlier, a)")
            .selectExpr("count", "a", "explode(slice(holders, 1, n_earlier)) AS b")
            .groupBy("a", "b")
            .agg(F.expr("sum(count) AS n_shared"))
        )
        member_details = members.select(
            "member", F.struct("copies", "size", "n_own", "elements")
        )
        size_sum = F.expr("bigint(one.size) + other.size")
        diff_size = F.expr(
            """bigint(one.n_own) + other.n_own + size(one.elements) + size(other.elements)
            - 2L * size(array_intersect(one.elements, other.elements))"""
        )
        return (
            pairs.join(member_details.toDF("a", "one"), "a")
            .join(member_details.toDF("b", "other"), "b")
            .where(
                meets_jaccard_threshold(
                    size_sum, diff_size - 2 * F.col("n_shared"), self.threshold
                )
            )
            .where(~meets_jaccard_threshold(size_sum, diff_size, self.threshold))
            .selectExpr("stack(2, a, b, other.copies, b, a, one.copies)")
        )


def _delta_encode_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Replace each set's ``elements`` with its symmetric difference from the bucket's hub.

    Jaccard distance is a metric, so all sets within half the allowed distance of the hub are linked
    to each other. These are flagged as ``settled``.
    """

    def majority_elements(sorted_votes: Column) -> Column:
        half = F.expr("int(n_voters DIV 2)")
        return F.array_distinct(
            F.filter(sorted_votes, lambda x, i: x == F.get(sorted_votes, i + half))
        )

    hubs = (
        sets.groupBy("bucket", F.expr(f"pmod(xxhash64(member), {_HUB_VOTERS})"))
        .agg(F.expr("max_by(elements, member) AS vote"))
        .groupBy("bucket")
        .agg(
            F.expr("flatten(collect_list(vote)) AS votes"),
            F.expr("count(*) AS n_voters"),
        )
        .select("bucket", let(F.sort_array("votes"), majority_elements).alias("hub"))
    )
    size_sum = F.expr("bigint(size) + size(hub)")
    diff_size = F.expr("bigint(size(elements))")
    return checkpoint(
        lookup(sets, hubs, ["bucket"], "inner")
        .withColumn("lacking", F.array_except("hub", "elements"))
        .withColumn("elements", F.concat(F.array_except("elements", "hub"), "lacking"))
        .select(
            *("bucket", "member", "copies", "size", "elements"),
            F.size("lacking").alias("n_lacking"),
            meets_jaccard_threshold(size_sum, diff_size, (1 + threshold) / 2).alias(
                "settled"
            ),
        )
    )


def _can_link(n_unshared: str, threshold: Fraction) -> str:
    """Build a SQL predicate for whether a set's best-case Jaccard similarity meets the threshold.

    ``n_unshared`` is a SQL expression for the number of delta elements the other set cannot share.
    """
    max_intersection = f"bigint(size) - greatest(0, {n_unshared} - n_lacking)"
    min_union = f"bigint(size) + least({n_unshared}, n_lacking)"
    return f"({max_intersection}) * {threshold.denominator} >= ({min_union}) * {threshold.numerator}"
