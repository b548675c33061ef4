"""The Jaccard self-join of documents' word shingles, by chosen paths.

Following Christiani, Pagh and Sivertsen ("Scalable and robust set similarity join", ICDE 2018),
each shingle set is reduced to a fixed number of MinHash tokens. A run starts with all sets in one
bucket and splits every large bucket on sampled tokens, so that only sets that share the token stay
together. Small buckets are compared by brute force, and runs are repeated up to the target recall.
"""

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwash.llm import minhash
from lotwash.llm.arrays import Ragged
from lotwash.llm.clusters import exact_clusters, neighbourhoods
from lotwash.llm.documents import (
    ADDRESS,
    ADDRESS_SCHEMA,
    NO_ID,
    addressed_rows,
    addressed_texts,
    addresses,
)
from lotwash.llm.expressions import exact_threshold
from lotwash.llm.memory import release_finished_steps
from lotwash.llm.tasks import Columns, map_texts
from lotwash.llm.words import Words, shingle_sets
from lotwash.operators.columns import union_all
from lotwash.operators.components import measured_components
from lotwash.operators.lookup import lookup, sparse_lookup
from lotwash.workspace import Measured, Scratch, measure

PATH_TOKENS = 128

# A bucket of up to this many sets is not split further.
SMALL_BUCKET = 256

# The first runs are enough for paths of this length. Longer ones bring further runs.
USUAL_DEPTH = 8

# A bucket that is still large at this depth is compared in tiles.
MAX_DEPTH = 32

# Texts meet only those of their own pool. A pool's number is also that of its first run.
_CURRENT, _ORIGINAL = 0, 1 << 32


def similarity_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.999,
) -> DataFrame:
    """Join the documents to each other and report, for each row, what it is linked to.

    Two rows are linked if the Jaccard similarity of their shingles is ``threshold`` or more. Every
    link is verified exactly, and each is found with a probability of at least ``recall``. Returns
    ``doc_id``, ``class_id`` (the smallest id that links lead to), ``class_size``, ``n_links`` and
    ``is_duplicate`` (true unless the row is the first document of its class).

    Shingles ignore case and spacing. A text of fewer words is one shingle; a null or blank text has
    none and is a class of its own. Repeated rows are linked like any copies and are all returned.
    A row without an id keeps none, and names its class only if no member has one. Other columns are
    ignored, and an empty table gives no rows. A long text is read whole, and takes about 30 bytes
    of a task's memory per character.
    """
    classes = _classes(_pooled(docs, _CURRENT), threshold, shingle_words, recall)
    rows = addressed_rows(docs).select(*ADDRESS, F.col("row.doc_id").alias("given_id"))
    return lookup(rows, classes, ["text_hash"]).selectExpr(
        "given_id AS doc_id",
        f"nullif(coalesce(first.doc_id, doc_id), {NO_ID}L) AS class_id",
        "coalesce(class_size, 1) AS class_size",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(first != (doc_id, text_hash), false) AS is_duplicate",
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.999,
    originals: DataFrame | None = None,
) -> DataFrame:
    """``docs``, with all its columns, reduced to one row for each of its ``similarity_classes``.

    The first document of a class stays. If its row is repeated, the same one of them always does.

    ``originals`` are the documents as they were before some of their lines went. Line removal
    strips a near copy down to its few changed lines, which resemble nothing. So documents whose
    originals are in one class are linked too. An original has the document's id and all its lines.
    """
    texts = _pooled(docs, _CURRENT)
    if originals is None:
        classes = _classes(texts, threshold, shingle_words, recall)
    else:
        texts = texts.union(_pooled(originals, _ORIGINAL))
        both = _classes(texts, threshold, shingle_words, recall)
        inherited = _inherited(docs, originals, _of_pool(both, _ORIGINAL))
        classes = _merged(_of_pool(both, _CURRENT).frame, inherited)
    rows = addressed_rows(docs)
    firsts = (
        sparse_lookup(rows, classes, ["text_hash"], "inner")
        .where("first = (doc_id, text_hash)")
        .groupBy("text_hash")
        .agg(F.expr("min_by(row, xxhash64(string(row))) AS row"))
    )
    unlinked = sparse_lookup(rows, classes, ["text_hash"], "anti")
    return unlinked.select("row.*").union(firsts.select("row.*"))


def runs_for_recall(threshold: float, depth: int, recall: float) -> int:
    """How many runs keep a pair at ``threshold`` together down to ``depth`` with ``recall``."""
    whole, extra = divmod(1 / threshold, 1)
    n_equal = np.arange(PATH_TOKENS + 1)
    chances = np.array([float(math.comb(PATH_TOKENS, k)) for k in n_equal])
    chances *= threshold**n_equal * (1 - threshold) ** (PATH_TOKENS - n_equal)
    survives = np.ones(PATH_TOKENS + 1)
    for _ in range(depth):
        branch_fails = 1 - n_equal / PATH_TOKENS * survives
        survives = 1 - branch_fails**whole * (1 - extra + extra * branch_fails)
    if chances[0] >= 1 - recall:
        raise ValueError(
            f"A threshold of {threshold} is too low for a recall of {recall}."
        )
    n_runs = 1
    while chances @ (1 - survives) ** n_runs > 1 - recall:
        n_runs += 1
    return n_runs


def _pooled(docs: DataFrame, pool: int) -> DataFrame:
    """The addressed texts as members of a ``pool``, with hashes that differ from pool to pool."""
    return addressed_texts(docs).selectExpr(
        "doc_id", f"text_hash ^ {pool}L AS text_hash", f"{pool}L AS pool", "text"
    )


def _of_pool(classes: Measured, pool: int) -> Measured:
    """The classes of one pool, by the plain hashes of their texts."""
    members = classes.frame.where(f"pool = {pool}L")
    return classes.viewed(
        members.selectExpr(f"text_hash ^ {pool}L AS text_hash", "first")
    )


def _classes(
    texts: DataFrame, threshold: float, shingle_words: int, recall: float
) -> Measured:
    """``first`` address, ``class_size`` and ``n_links`` by ``text_hash``, for linked texts only.

    Every ``pool`` of the texts is joined to itself, and all pools share their passes.
    """
    exact = exact_threshold(threshold)
    recall = minhash.search_recall(recall)
    release_finished_steps(texts.sparkSession)
    with Scratch(texts.sparkSession) as scratch:
        distinct = scratch.stage(_distinct_texts(texts, shingle_words))
        candidates = _small_buckets(distinct, exact, recall, scratch)
        near = neighbourhoods(candidates, minhash.sketch_screen(exact))
        release_finished_steps(texts.sparkSession)
        counts = distinct.select("member", "doc_id", "copies")
        wanted = counts.join(near.joinable, "member").withColumn(
            "text_hash", F.col("member")
        )
        sets = map_texts(
            sparse_lookup(texts, wanted, ADDRESS, "inner").dropDuplicates(["member"]),
            partial(_shingles, shingle_words),
            "member long, bucket long, copies long, elements array<long>",
        )
        clusters = measure(exact_clusters(scratch.stage(sets), candidates, exact))
        release_finished_steps(texts.sparkSession)
        linked = scratch.stage(
            distinct.join(clusters.joinable, "member", "left")
            .selectExpr(
                "member AS text_hash",
                "pool",
                "doc_id",
                "copies",
                "coalesce(cluster, member) AS cluster",
                "copies - 1 + coalesce(n_links, 0) AS n_links",
            )
            .where("n_links > 0")
        )
        totals = linked.groupBy("cluster").agg(
            F.expr("min((doc_id, text_hash)) AS first"),
            F.expr("sum(copies) AS class_size"),
        )
        classes = lookup(linked, totals, ["cluster"], "inner")
        return measure(
            classes.select("text_hash", "pool", "first", "class_size", "n_links")
        )


def _inherited(docs: DataFrame, originals: DataFrame, classes: Measured) -> DataFrame:
    """The address of each document whose original is in one of ``classes``, with that ``label``."""

    def lines_of(texts: DataFrame, *carried: str) -> DataFrame:
        lines = texts.select(
            *carried, F.explode_outer(F.split("text", "\n")).alias("line")
        )
        return lines.where(F.col("line").rlike(r"\S")).withColumn(
            "line", F.xxhash64("line")
        )

    linked = sparse_lookup(addressed_texts(originals), classes, ["text_hash"], "inner")
    sources = measure(
        lines_of(linked, "doc_id", "first")
        .groupBy("doc_id", "line")
        .agg(F.expr("min(xxhash64(first)) AS label"))
    )
    ids = sources.frame.select("doc_id").distinct()
    suspects = sparse_lookup(addressed_texts(docs), ids, ["doc_id"], "semi")
    return (
        lookup(lines_of(suspects, *ADDRESS), sources, ["doc_id", "line"])
        .groupBy(*ADDRESS)
        .agg(
            F.expr("if(count(label) = count(*), min(label), NULL) AS label"),
            F.max("label"),
        )
        .where("label = `max(label)`")
        .select(*ADDRESS, "label")
    )


def _merged(classes: DataFrame, inherited: DataFrame) -> Measured:
    """The ``first`` address by ``text_hash``, with the classes of both kinds closed into groups."""
    members = measure(
        classes.selectExpr("text_hash", "xxhash64(first) AS label", "first").union(
            inherited.selectExpr("text_hash", "label", "(doc_id, text_hash)")
        )
    ).frame
    groups = measured_components(members.drop("first")).renamed("text_hash", "group")
    texts = members.groupBy("text_hash").agg(F.min("first").alias("own"))
    grouped = measure(texts.join(groups.joinable, "text_hash")).frame
    firsts = grouped.groupBy("group").agg(F.min("own").alias("first"))
    return measure(
        lookup(grouped, firsts, ["group"], "inner").select("text_hash", "first")
    )


def _distinct_texts(texts: DataFrame, shingle_words: int) -> DataFrame:
    """One ``member`` per text that has words, with its first id, its copies and its tokens."""
    schema = f"{ADDRESS_SCHEMA}, pool long, tokens array<int>, sketch array<long>"
    return (
        map_texts(texts, partial(_tokens, shingle_words), schema)
        .groupBy(F.col("text_hash").alias("member"))
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.first("pool").alias("pool"),
            F.first("tokens").alias("tokens"),
            F.first("sketch").alias("sketch"),
        )
    )


def _small_buckets(
    sets: DataFrame, threshold: Fraction, recall: float, scratch: Scratch
) -> DataFrame:
    """The buckets at the ends of all paths, from as many runs as their depth calls for."""
    leaves, n_done, depth = [], 0, USUAL_DEPTH
    while n_done < (n_runs := runs_for_recall(float(threshold), depth, recall)):
        roots = f"explode(sequence(pool + {n_done}, pool + {n_runs - 1})) AS bucket"
        large = sets.selectExpr(roots, "member", "tokens", "sketch")
        n_levels = 0
        while large is not None:
            n_levels += 1
            small, large = _split(large, sets, threshold, n_levels, scratch)
            leaves.append(small)
        n_done, depth = n_runs, max(depth, n_levels)
    return union_all(leaves)


def _split(
    rows: DataFrame, sets: DataFrame, threshold: Fraction, depth: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame | None]:
    """Split each bucket once. Returns the finished children, and any that need another split.

    A bucket samples 1 / threshold tokens on average, so a similar pair is expected in one child.
    """
    whole, extra = divmod(1 / threshold, 1)
    last_branch = f"{whole} - int(pmod(xxhash64(bucket), {extra.denominator}) >= {extra.numerator})"
    token = f"tokens[int(pmod(xxhash64(bucket, branch), {PATH_TOKENS}))]"
    children = rows.selectExpr(
        "*", f"explode(sequence(0, {last_branch})) AS branch"
    ).selectExpr(
        f"xxhash64(bucket, branch, {token}) AS bucket", "member", "tokens", "sketch"
    )
    grouped = children.groupBy("bucket")
    size = F.count("*").alias("size")
    splits = (F.col("size") > SMALL_BUCKET) & F.lit(depth < MAX_DEPTH)
    if depth == 1:
        sizes = grouped.agg(size)
    else:
        # Near copies never part. Stopping where two random members are alike keeps the expected
        # cost of brute force in proportion to the number of similar pairs.
        drawn = "sketch, xxhash64(member, bucket)"
        sizes = grouped.agg(
            size, F.expr(f"min_by({drawn}) AS a"), F.expr(f"max_by({drawn}) AS b")
        )
        splits &= ~minhash.sketch_screen(threshold).passes("a", "b")
    shared = measure(
        sizes.where("size > 1").select("bucket", splits.alias("splits")),
        n_large="count_if(splits)",
    )
    placed = _placed(children, shared, sets, scratch)
    small = placed.where("NOT splits").select("bucket", "member", "sketch")
    return small, (
        placed.where("splits").drop("splits") if shared.metrics["n_large"] else None
    )


def _placed(
    children: DataFrame, shared: Measured, sets: DataFrame, scratch: Scratch
) -> DataFrame:
    """The children in ``shared`` buckets, stored, with their tokens if the bucket ``splits``.

    A set is on many paths at once. If these have to be shuffled, only its key follows each of them,
    and its tokens and sketch join them afterwards, once for all.
    """
    needed_tokens = F.expr("if(splits, tokens, NULL)")
    if shared.fits_broadcast:
        found = lookup(children, shared, ["bucket"], "inner")
        return scratch.stage(found.withColumn("tokens", needed_tokens))
    release_finished_steps(sets.sparkSession)
    paths = measure(
        lookup(children.select("bucket", "member"), shared, ["bucket"], "inner")
        .groupBy("member")
        .agg(
            F.expr("collect_list((bucket, splits)) AS ends"),
            F.expr("any(splits) AS splits"),
        )
    )
    release_finished_steps(sets.sparkSession)
    found = sets.select("member", "tokens", "sketch").join(paths.joinable, "member")
    stored = scratch.stage(found.withColumn("tokens", needed_tokens))
    release_finished_steps(sets.sparkSession)
    return stored.selectExpr("inline(ends)", "member", "tokens", "sketch")


def _tokens(shingle_words: int, texts: list[str], rows: pa.RecordBatch) -> Columns:
    sets = shingle_sets(Words(texts).by_text, shingle_words)
    filled = np.flatnonzero(sets.sizes)
    minima = minhash.signatures(sets.take(filled), minhash.SKETCH_HASHES)
    return {
        **addresses(rows, filled),
        "pool": rows["pool"].take(filled),
        "tokens": Ragged.from_matrix(minima[:, :PATH_TOKENS]),
        "sketch": minhash.sketches(minima),
    }


def _shingles(shingle_words: int, texts: list[str], rows: pa.RecordBatch) -> Columns:
    carried = {name: rows[name] for name in ("member", "bucket", "copies")}
    return {**carried, "elements": shingle_sets(Words(texts).by_text, shingle_words)}
