"""Split the skewed buckets of a prefix filter by extending the prefix with more words.

Similar lines share at least one word of their prefixes, at least two if the prefixes are one word
longer, and so on (Wang, Li and Feng, "Can we beat the prefix filtering?", SIGMOD 2012). The lines
in a bucket can therefore be regrouped by each word that could be their next shared word. A bucket
is split only if that reduces the number of tile rows, and the same test is applied recursively to
its children.

An entry's ``position`` is the number of words skipped in its line, across all depths.
"""

from collections.abc import Callable
from fractions import Fraction
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwash.llm import buckets
from lotwash.operators.columns import union_by_name
from lotwash.operators.lookup import lookup
from lotwash.workspace import Measured, ScratchSpace, checkpoint, measure

ENTRY_COLUMNS = ["bucket", "member", "doc_id", "size", "position", "bitmap", "is_open"]


def split_crowds(
    entries: DataFrame,
    words_of: Callable[[DataFrame], DataFrame],
    threshold: Fraction,
    scratch: ScratchSpace,
) -> DataFrame:
    """Split skewed buckets so that each open line still shares a bucket with every possible match.

    ``words_of`` returns the ``words`` of the given members, ordered from rare to common. Two
    entries that are both returned as ``settled`` do not need to be compared.
    """
    rows = _with_bounds(
        entries.selectExpr("*", "0L AS parent", "false AS is_last"), threshold
    )
    skewed = _find_expensive_buckets(_compute_bucket_costs(rows))
    words = None
    finalized = []
    for depth in count(1):
        if not skewed.metrics["n_hopeful"]:
            return union_by_name([*finalized, _finalize_entries(rows, skewed)])
        split_candidates = skewed.viewed(
            skewed.frame.where("is_hopeful").select("bucket", "n_tile_rows")
        )
        parents = lookup(rows, split_candidates, ["bucket"], "semi")
        words = words or scratch.stage(words_of(parents.select("member").distinct()))
        children = scratch.stage(
            _with_bounds(_expand_prefixes(parents, words, depth), threshold)
        )
        costs = checkpoint(_compute_bucket_costs(children))
        split_costs = costs.groupBy(F.col("parent").alias("bucket")).agg(
            F.expr("sum(n_tile_rows) AS n")
        )
        to_split = measure(
            split_costs.join(split_candidates.frame, "bucket")
            .where("n < n_tile_rows")
            .select("bucket")
        )
        finalized.append(
            _finalize_entries(lookup(rows, to_split, ["bucket"], "anti"), skewed)
        )
        rows, costs = (
            lookup(df, to_split.renamed("parent"), ["parent"], "semi")
            for df in (children, costs)
        )
        skewed = _find_expensive_buckets(costs)


def can_lead(threshold: Fraction) -> str:
    """Return a SQL predicate: the entry has enough words left to be the shorter of a similar pair."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    return f"bigint(size - position) * {numerator + denominator} >= 2L * size * {numerator}"


def _with_bounds(rows: DataFrame, threshold: Fraction) -> DataFrame:
    """Add the minimum overlap, the number of words a line may still skip, and ``can_lead``."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    return rows.selectExpr(
        "*",
        f"int((bigint(size) * {numerator} + {denominator - 1}) DIV {denominator}) AS least_shared",
        "size - least_shared - position AS slack",
        f"{can_lead(threshold)} AS can_lead",
    )


def _compute_bucket_costs(rows: DataFrame) -> DataFrame:
    """Estimate the join cost of each bucket.

    Every candidate pair has an ``is_open`` entry and a ``can_lead`` entry, so the smaller of the
    two groups determines the cost.
    """
    n_blocks = (
        f"ceil(least(count_if(is_open), count_if(can_lead)) / {buckets.BLOCK_ROWS})"
    )
    return rows.groupBy("parent", "bucket").agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"count(*) * greatest(1, {n_blocks}) AS n_tile_rows"),
        F.expr("count_if(is_open) <= count_if(can_lead) AS few_open"),
        F.expr("sum(if(is_last, NULL, slack + 1)) AS n_children"),
    )


def _find_expensive_buckets(costs: DataFrame) -> Measured:
    skewed = costs.where(f"n_rows > {buckets.BLOCK_ROWS}").selectExpr(
        "bucket",
        "few_open",
        "n_tile_rows",
        "(n_children < n_tile_rows) IS TRUE AS is_hopeful",
    )
    return measure(skewed, n_hopeful="count_if(is_hopeful)")


def _expand_prefixes(parents: DataFrame, words: DataFrame, depth: int) -> DataFrame:
    """Emit an entry per possible next word, plus a leaf if the overlap so far may be sufficient."""
    next_words = f"slice(words, position + {depth + 1}, slack + 1)"
    extensions = f"if(least_shared > {depth}, {next_words}, array_append({next_words}, bigint(NULL)))"
    return (
        parents.join(words, "member")
        .selectExpr(*ENTRY_COLUMNS, f"posexplode({extensions}) AS (n_skipped, word)")
        .withColumns(
            {
                "parent": F.col("bucket"),
                "bucket": F.xxhash64("bucket", "word"),
                "position": F.expr("position + if(word IS NULL, 0, n_skipped)"),
                "is_last": F.isnull("word"),
            }
        )
        .drop("n_skipped", "word")
    )


def _finalize_entries(rows: DataFrame, skewed: Measured) -> DataFrame:
    settled_expr = "NOT if(few_open IS FALSE, can_lead, is_open) AS settled"
    return lookup(rows, skewed, ["bucket"]).selectExpr(*ENTRY_COLUMNS, settled_expr)
