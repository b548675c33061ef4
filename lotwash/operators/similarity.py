"""Exact string similarity joins that avoid a cross join.

Matching strings are guaranteed to share a signature, so an equi-join or a grouping on the
signature finds every match.
"""

from pyspark.sql import DataFrame

from lotwash.functions.names import quote_identifiers, quoted
from lotwash.operators.lookup import lookup

# Long keys are split into blocks of this many characters to bound the signature size.
BLOCK_LENGTH = 32


def one_edit_edges(keys: DataFrame) -> DataFrame:
    """Return (``node``, ``other``) edges connecting nodes whose distinct ``key`` is one edit apart.

    A signature is a key with a wildcard substituted for one character or inserted between two. Keys
    that share a signature are all one edit apart, so each is linked only to the smallest node among
    them. The text outside the wildcard's block is hashed with SHA-256, once per block.
    """
    blocks = (
        keys.selectExpr("node", "key", "explode(array(1, 0)) AS covered")
        .selectExpr("*", f"explode(sequence(0, length(key), {BLOCK_LENGTH})) AS start")
        .selectExpr(
            "node",
            "covered",
            "start",
            f"substring(key, start + 1, {BLOCK_LENGTH - 1} + covered) AS block",
            f"concat(left(key, start), substring(key, start + {BLOCK_LENGTH} + covered)) AS rest",
        )
        .where("length(block) >= covered")
        .selectExpr("*", "if(rest = '', X'', unhex(sha2(rest, 256))) AS context")
    )
    signatures = blocks.selectExpr(
        "*", "explode(sequence(0, length(block) - covered)) AS place"
    ).selectExpr(
        "node",
        "context",
        "start + place AS wildcard",
        "concat(left(block, place), substring(block, place + 1 + covered)) AS around",
    )
    return signatures.selectExpr(
        "node", "min(node) OVER (PARTITION BY around, wildcard, context) AS other"
    ).where("node != other")


def edit_distance_join(
    queries: DataFrame,
    query_col: str,
    targets: DataFrame,
    target: str,
    max_distance: int,
) -> DataFrame:
    """Join ``queries`` to ``targets`` where the strings are at most ``max_distance`` edits apart.

    The result has the columns of both plus ``edit_distance``, and may contain duplicate pairs. Each
    target is split into ``max_distance + 1`` segments, at least one of which must appear unchanged
    near the same offset in a matching query (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2012). The
    number of probes per query is therefore bounded regardless of its length.
    """
    n_segments = max_distance + 1
    start = f"(segment_no * target_length div {n_segments})"
    width = f"((segment_no + 1) * target_length div {n_segments} - {start})"
    segments = targets.selectExpr(
        "*",
        f"length({quoted(target)}) AS target_length",
        f"explode(sequence(0, {max_distance})) AS segment_no",
    ).selectExpr("*", f"substring({quoted(target)}, {start} + 1, {width}) AS segment")
    probe_structs = ", ".join(
        f"struct(length({quoted(query_col)}) - ({length_diff}), {segment_no}, {shift})"
        for length_diff in range(-max_distance, max_distance + 1)
        for segment_no in range(n_segments)
        for shift in range(-segment_no, segment_no + 1)
        if abs(length_diff - shift) <= max_distance - segment_no
    )
    probes = (
        queries.selectExpr(
            "*", f"inline(array({probe_structs})) AS (target_length, segment_no, shift)"
        )
        .where(f"{start} + shift BETWEEN 0 AND length({quoted(query_col)}) - {width}")
        .selectExpr(
            "*",
            f"substring({quoted(query_col)}, {start} + shift + 1, {width}) AS segment",
        )
    )
    return (
        lookup(
            probes, segments, ["target_length", "segment_no", "segment"], how="inner"
        )
        .selectExpr(
            *quote_identifiers([*queries.columns, *targets.columns]),
            f"levenshtein({quoted(query_col)}, {quoted(target)}, {max_distance}) AS edit_distance",
        )
        .where("edit_distance >= 0")
    )


def prefix_join(
    texts: DataFrame, text: str, starts: DataFrame, start: str
) -> DataFrame:
    """Join rows where the SQL expression ``text`` begins with the non-empty expression ``start``.

    A prefix's signature is the prefix itself or, if longer than one block, its first 2^k
    characters. This keeps the total size of a text's signatures linear in its length.
    """
    powers_of_two = "transform(sequence(0, 30), k -> shiftleft(1, k))"
    lengths = f"array_union(sequence(1, {BLOCK_LENGTH}), {powers_of_two})"
    keyed_prefixes = starts.selectExpr(
        "*",
        f"left({start}, array_max(filter({lengths}, n -> n <= length({start})))) AS _head",
    )
    signatures = (
        f"transform(filter({lengths}, n -> n <= length({text})), n -> left({text}, n))"
    )
    pairs = lookup(
        texts.selectExpr("*", f"explode({signatures}) AS _head"),
        keyed_prefixes,
        ["_head"],
        "inner",
    )
    return pairs.where(f"startswith({text}, {start})").drop("_head")
