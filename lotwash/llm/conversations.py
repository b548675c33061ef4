"""Repair chat transcripts so that roles alternate, using a minimum-cost edit script.

Faults are flagged with Spark expressions, so Python receives only one symbol per row. A typical
conversation is a single *segment* and needs one shuffle. An oversized one is range-partitioned into
segments. Each segment is summarized as a small transition table, the tables determine the states at
the segment boundaries, and the segments are then repaired in parallel. The result is identical to
repairing the conversation as a whole.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwash.llm import turn_edits
from lotwash.llm.tasks import (
    Batches,
    Columns,
    rows_to_batches,
    batches_to_rows,
    map_batches,
    make_text_udf,
)
from lotwash.operators.columns import require_columns, union_by_name
from lotwash.operators.lookup import null_safe_join, lookup
from lotwash.operators.ranking import running_totals
from lotwash.workspace import checkpoint, measure

# Target segment size. A row's size is estimated as its text bytes plus _ROW_BYTES of overhead.
SEGMENT_BYTES = 4 * 1024 * 1024
_ROW_BYTES = 128

_FAULTS = ("blank", "duplicate", "truncated")
_COUNTS = ("gaps", *_FAULTS, "illegal", "cost")
_SEGMENT = ["conv_id", "part"]
_MOST = 2**63 - 1
_BLANKS = r" \t\n\u000B\u000C\r"

# Sort key for all rows, kept short because Spark collects range-partition samples on the driver.
_PLACE = "(turn, role, left(text, 200) AS opening, xxhash64(text) AS rest) AS place"

_KEPT = """transform(edits, e -> (
    if(e.edit = 'K', turns[e.source].place.role, e.role) AS role,
    coalesce(turns[e.source].text, '') AS text,
    e.edit AS edit,
    turns[e.source].place.turn AS source_turn))"""

_SCRIPT = "cost long, audit string, edits array<struct<edit: string, source: int, role: string>>"
_CROSSINGS = "ways array<array<struct<cost: double, rank: int, n_turns: long>>>"


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair each conversation so that its roles alternate.

    Returns ``conv_id``, ``turn`` (zero-based), ``role``, ``text``, ``edit`` and ``source_turn``.

    Each row gets the first fault that applies: *blank* if it has no words, *duplicate* if its role
    and text appeared earlier, and *truncated* unless it ends in ``.``, ``!`` or ``?``. Keeping a
    row (K) is free, relabeling it as user or assistant (R) costs 1, deleting it (D) costs 2, and
    inserting an empty turn (I) costs 5. Blank and duplicate rows must be deleted, and retaining a
    truncated row costs an extra 5. The cheapest edit script that makes the role initials match
    ``(s?(ua)+)?`` is applied, with ties broken alphabetically.

    Rows are ordered by ``turn``, nulls first. Ties are broken by role, the first 200 characters of
    the text and then its hash, so a repeated row is a duplicate. Null text is blank, a null role is
    never valid, and null IDs form one conversation. Conversations may be any length, and texts any
    size Spark supports. Other columns are ignored, and empty input returns no rows.
    """
    repaired = union_by_name(
        segments for segments in _repair_segments(turns) if segments
    )
    return repaired.selectExpr(
        "conv_id", "n_before", f"posexplode({_KEPT})"
    ).selectExpr("conv_id", "n_before + pos AS turn", "col.*")


def build_repair_report(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Report the faults found and edits made by ``repair_conversations`` for each ``conv_id``.

    ``gaps`` counts the turn numbers missing between the minimum and maximum, capped at the largest
    bigint. ``blank``, ``duplicate`` and ``truncated`` are row counts, and ``illegal`` counts
    adjacent turns whose role initials are not su, ua or au. ``audit`` lists the edits, ``cost`` is
    their total cost, and ``repaired_sha256`` is the hash of the repaired ``role:text`` lines.
    SHA-256 cannot be parallelized, so an oversized conversation is streamed through a single task.

    Nulls and ties are handled as in ``repair_conversations``. If ``conversations`` is given, the
    report has one row for each of its IDs, including those with no turns.
    """
    single_segment, multi_segment = _repair_segments(turns)
    digest_expr = "sha2(transcript, 256) AS repaired_sha256"
    report = _summarize_segments(single_segment).selectExpr(
        "conv_id", *_COUNTS, "audit", digest_expr
    )
    if multi_segment:
        sorted_summaries = (
            _summarize_segments(multi_segment)
            .repartition("conv_id")
            .sortWithinPartitions(*_SEGMENT)
        )
        schema = ", ".join(map(" ".join, report.dtypes))
        report = report.union(
            map_batches(sorted_summaries.drop("part"), _merge_segments, schema)
        )
    if conversations is None:
        return report
    conv_ids = conversations.select("conv_id").distinct()
    return null_safe_join(conv_ids, report, ["conv_id"], "left").fillna(
        {
            **dict.fromkeys(_COUNTS, 0),
            "audit": "",
            "repaired_sha256": hashlib.sha256().hexdigest(),
        }
    )


def _repair_segments(turns: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Compute edit scripts for single-segment conversations and for oversized ones, if any."""
    require_columns(turns, ["conv_id", "turn", "role", "text"])
    rows = turns.selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "string(role) AS role",
        "string(text) AS text",
    )
    row_bytes = F.expr(f"{_ROW_BYTES}L + coalesce(octet_length(text), 0)")
    conv_sizes = rows.groupBy("conv_id").agg(F.sum(row_bytes).alias("weight"))
    oversized_ids = measure(
        conv_sizes.where(f"weight > {SEGMENT_BYTES}").select("conv_id")
    )
    regular_rows = lookup(
        rows, oversized_ids, ["conv_id"], "anti", null_matches=True
    ).repartition("conv_id")
    single_segment = _collect_segment_turns(
        regular_rows.selectExpr("*", "0L AS part", "0L AS first_part")
    ).selectExpr(
        "*",
        f"{turn_edits.START} AS state",
        "int(NULL) AS goal",
        "0L AS n_before",
        "'' AS initial_before",
        "bigint(NULL) AS turn_before",
    )
    if not oversized_ids.n_rows:
        return _with_edit_scripts(single_segment), None
    rows = lookup(
        rows, oversized_ids, ["conv_id"], "semi", null_matches=True
    ).withColumn("weight", row_bytes)
    segments = checkpoint(_collect_segment_turns(_assign_segments(rows)))
    multi_segment = lookup(
        segments, _plan_segment_states(segments), _SEGMENT, "inner", null_matches=True
    )
    return _with_edit_scripts(single_segment), _with_edit_scripts(multi_segment)


def _assign_segments(rows: DataFrame) -> DataFrame:
    """Add each row's ``part``, plus ``first_part`` if its role and text occur in multiple parts."""
    totals = running_totals(
        rows.selectExpr("*", _PLACE), ["conv_id"], "place", ["weight"]
    )
    segmented_rows = totals.selectExpr(
        *rows.columns,
        f"(weight_upto - weight) DIV {SEGMENT_BYTES} AS part",
        "unhex(sha2(text, 256)) AS digest",
    )
    dedup_keys = ["conv_id", "role", "digest"]
    spans = segmented_rows.groupBy(*dedup_keys).agg(
        F.expr("min(part) AS first_part"), F.expr("max(part) AS end")
    )
    return lookup(
        segmented_rows,
        spans.where("first_part < end").drop("end"),
        dedup_keys,
        null_matches=True,
    )


def _collect_segment_turns(rows: DataFrame) -> DataFrame:
    """Aggregate each segment into its sorted, fault-flagged ``turns`` and their ``symbols``."""
    row_number_expr = (
        "row_number() OVER (PARTITION BY conv_id, part, role, text ORDER BY turn)"
    )
    rows = rows.selectExpr(
        "*", f"{row_number_expr} > 1 OR (first_part < part) IS TRUE AS seen"
    )
    flagged_rows = rows.selectExpr(
        "*",
        _PLACE,
        f"right(trim(TRAILING '{_BLANKS}' FROM coalesce(text, '')), 1) AS last_mark",
        """CASE WHEN last_mark = '' THEN 'blank' WHEN seen THEN 'duplicate'
            WHEN last_mark NOT IN ('.', '!', '?') THEN 'truncated' END AS fault""",
        "if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'x') AS initial",
        f"""CASE WHEN fault IS NULL THEN initial WHEN fault = 'truncated' THEN upper(initial)
            ELSE '{turn_edits.DROP_SYMBOL}' END AS symbol""",
    )
    turns_expr = (
        "sort_array(collect_list((place, seen, text, fault, initial, symbol))) AS turns"
    )
    segments = flagged_rows.groupBy(*_SEGMENT).agg(F.expr(turns_expr))
    return segments.selectExpr("*", "array_join(turns.symbol, '') AS symbols")


def _plan_segment_states(segments: DataFrame) -> DataFrame:
    """Return each segment's start and goal states, output offset and preceding turn."""
    transitions_udf = make_text_udf(
        segments.sparkSession, _compute_transitions, _CROSSINGS
    )
    last_turn = F.element_at("turns", -1)
    summaries = segments.select(
        *_SEGMENT,
        transitions_udf("symbols").ways,
        last_turn.initial,
        last_turn.place.turn,
    )
    schema = (
        f"conv_id {dict(segments.dtypes)['conv_id']}, part long, state int, goal int,"
        " n_before long, initial_before string, turn_before long"
    )
    partitioned = summaries.toDF(*_SEGMENT, "ways", "initial", "turn").repartition(
        "conv_id"
    )
    return map_batches(
        partitioned.sortWithinPartitions(*_SEGMENT), _resolve_segment_states, schema
    )


def _with_edit_scripts(segments: DataFrame) -> DataFrame:
    script = make_text_udf(segments.sparkSession, _compute_edit_scripts, _SCRIPT)(
        "symbols", "state", "goal"
    )
    return segments.withColumn("script", script).select(*segments.columns, "script.*")


def _summarize_segments(segments: DataFrame) -> DataFrame:
    """Return the partial counts, audit string and repaired ``transcript`` of each segment."""
    lines_expr = f"transform({_KEPT}, kept -> kept.role || ':' || kept.text)"
    span_expr = "CAST(array_max(numbers) AS decimal(20)) - array_min(numbers) + 1"
    return segments.selectExpr(
        "*",
        "array_distinct(array_compact(array_append(turns.place.turn, turn_before))) AS numbers",
        "initial_before || array_join(turns.initial, '') AS initials",
    ).selectExpr(
        *_SEGMENT,
        f"bigint(least(coalesce({span_expr}, 0) - size(numbers), {_MOST})) AS gaps",
        *(
            f"bigint(size(filter(turns.fault, f -> f = '{name}'))) AS {name}"
            for name in _FAULTS
        ),
        "bigint(regexp_count(initials, '(?!su|ua|au).(?=.)')) AS illegal",
        "cost",
        "audit",
        rf"binary(array_join({lines_expr}, '\n')) AS transcript",
    )


def _compute_edit_scripts(
    segments: list[str], states: pa.Array, goals: pa.Array
) -> Columns:
    def compute_script(symbols: str, state: int, goal: int | None) -> tuple:
        cost, audit = turn_edits.min_cost_edit_script(symbols, state, goal)
        return cost, audit, list(turn_edits.replay_edits(symbols, audit, state))

    scripts = map(compute_script, segments, states.to_pylist(), goals.to_pylist())
    return next(rows_to_batches(scripts, ["cost", "audit", "edits"], len(segments)))


def _compute_transitions(segments: list[str]) -> Columns:
    return {"ways": [turn_edits.segment_transitions(symbols) for symbols in segments]}


def _resolve_segment_states(batches: Batches) -> Iterator[Columns]:
    def iter_segment_states() -> Iterator[tuple]:
        for conv_id, rows in groupby(batches_to_rows(batches), itemgetter(0)):
            parts, tables, prev_turns = [], [], [("", None)]
            for _, part, table, *last_turn in rows:
                parts.append(part)
                tables.append(
                    [
                        [
                            turn_edits.SegmentTransition(**transition)
                            for transition in transitions
                        ]
                        for transitions in table
                    ]
                )
                prev_turns.append(last_turn)
            for part, path_step, prev_turn in zip(
                parts, turn_edits.find_best_path(tables), prev_turns
            ):
                yield conv_id, part, *path_step, *prev_turn

    column_names = [
        *_SEGMENT,
        "state",
        "goal",
        "n_before",
        "initial_before",
        "turn_before",
    ]
    return rows_to_batches(iter_segment_states(), column_names)


def _merge_segments(batches: Batches) -> Iterator[Columns]:
    def merge(conv_id, segments: Iterator[tuple]) -> tuple:
        totals, audits, digest, separator = (
            [0] * len(_COUNTS),
            [],
            hashlib.sha256(),
            b"",
        )
        for _, *counts, audit, transcript in segments:
            totals = [min(total + count, _MOST) for total, count in zip(totals, counts)]
            audits.append(audit)
            if transcript:
                digest.update(separator + transcript)
                separator = b"\n"
        return conv_id, *totals, "".join(audits), digest.hexdigest()

    merged = (
        merge(*conversation)
        for conversation in groupby(batches_to_rows(batches), itemgetter(0))
    )
    return rows_to_batches(
        merged, ["conv_id", *_COUNTS, "audit", "repaired_sha256"], size=1
    )
