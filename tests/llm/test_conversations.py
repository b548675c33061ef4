"""Tests conversation repair against an exhaustive search of edit scripts, using synthetic turns."""

import hashlib
import random
import re
from functools import cache
from itertools import pairwise, product

from hypothesis import given, settings
from hypothesis import strategies as st

from lotwash.llm import conversations, turn_edits
from lotwash.llm.conversations import repair_conversations, build_repair_report
from lotwash.llm.turn_edits import (
    min_cost_edit_script,
    segment_transitions,
    find_best_path,
)
from lotwash.operators.columns import create_local_frame
from tests.compare import assert_same_rows, get_physical_plan

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
EMPTY_DIGEST = hashlib.sha256().hexdigest()
RUNS_STRATEGY = st.lists(
    st.tuples(st.sampled_from("suaxSUAX-"), st.integers(1, 11)), max_size=7
)


@cache
def search(symbols: str, initials: str = "", n_inserted: int = 0) -> tuple:
    """Return the minimum (cost, edit script, role initials), constrained only by the role regex."""
    if not re.fullmatch("s?(ua)*u?", initials):
        return float("inf"), "", ""
    # Edits after a complete user/assistant pair are independent of the earlier turns.
    initials = re.sub("^s?(ua)+", "ua", initials)
    is_done = not symbols and re.fullmatch("(s?(ua)+)?", initials)
    edits = [("I", 5, role) for role in "ua" if n_inserted < 3]
    if symbols:
        penalty = 5 * symbols[0].isupper()
        edits += [("D", 2, "")]
        if symbols[0] != "-":
            edits += [
                ("K", penalty, symbols[0].lower()),
                *(("R", 1 + penalty, r) for r in "ua"),
            ]
    candidates = [(0 if is_done else float("inf"), "", "")]
    for edit, edit_cost, role in edits:
        remaining = symbols if edit == "I" else symbols[1:]
        cost, script, roles = search(
            remaining, initials + role, (n_inserted + 1) * (edit == "I")
        )
        candidates.append((edit_cost + cost, edit + script, role + roles))
    return min(candidates)


def reference_repair(rows):
    """Return the per-row defects and role initials, the cost, edit script and repaired turns."""
    rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row[1:]]
    )
    defects, initials, seen = [], [], set()
    for _, _, role, text in rows:
        last_char = (text or "").rstrip(" \t\n\v\f\r")[-1:]
        defect_flags = [
            not last_char,
            (role, text) in seen,
            last_char not in ".!?",
            True,
        ]
        defects.append(
            ["blank", "duplicate", "truncated", None][defect_flags.index(True)]
        )
        initials.append(role[0] if role and role[0] in "sua" else "x")
        seen.add((role, text))
    symbols = [
        {None: i, "truncated": i.upper()}.get(d, "-") for d, i in zip(defects, initials)
    ]
    cost, script, roles = search("".join(symbols))
    row_iter = iter(rows)
    role_iter = iter(roles)
    turns = []
    for edit in script:
        _, turn, role, text = (None, None, None, "") if edit == "I" else next(row_iter)
        if edit != "D":
            assigned_role = {"u": "user", "a": "assistant"}.get(next(role_iter))
            turns.append((role if edit == "K" else assigned_role, text, edit, turn))
    return defects, initials, cost, script, turns


def reference_report(conv_id, rows):
    defects, initials, cost, script, turns = reference_repair(rows)
    turn_numbers = {turn for _, turn, _, _ in rows if turn is not None}
    transcript = "\n".join(f"{role}:{text}" for role, text, _, _ in turns)
    return (
        conv_id,
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *(defects.count(defect) for defect in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials)),
        cost,
        script,
        hashlib.sha256(transcript.encode()).hexdigest(),
    )


def random_turns(rng, conv_id, n_rows):
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "agent",
        "User",
        "tool",
        "",
        None,
    ]
    endings = [".", "!", "? \v\f\n", "."] * 2 + ["", ".\N{NO-BREAK SPACE}", "é😀"]
    return [
        (
            conv_id,
            rng.choice([None, *range(-2, 2 * n_rows)]),
            rng.choice(roles),
            rng.choice(
                [f"t{rng.randint(0, n_rows)}{e}" for e in endings] + [" \t", None]
            ),
        )
        for _ in range(n_rows)
    ]


def test_short_conversations_get_min_cost_script_with_lexicographic_tie_break():
    for symbols in (
        "".join(s) for n in range(5) for s in product("suaxSUAX-", repeat=n)
    ):
        assert min_cost_edit_script(symbols) == search(symbols)[:2]


@settings(deadline=None, max_examples=200)
@given(RUNS_STRATEGY, st.integers(1, 9))
def test_run_length_and_segmented_scripts_match_exhaustive_search(runs, segment_length):
    symbols = "".join(symbol * count for symbol, count in runs)
    assert min_cost_edit_script(symbols) == search(symbols)[:2]
    segments = [
        symbols[start : start + segment_length]
        for start in range(0, len(symbols), segment_length)
    ]
    path = find_best_path([segment_transitions(segment) for segment in segments])
    scripts = [
        min_cost_edit_script(segment, *step[:2]).audit
        for segment, step in zip(segments, path)
    ]
    assert "".join(scripts) == search(symbols)[1]


def test_long_run_takes_logarithmic_steps():
    initial_misses = turn_edits._reconstruct_edits.cache_info().misses
    assert min_cost_edit_script("u" * 1_000_001) == (500_002, "D" + "KR" * 500_000)
    assert turn_edits._reconstruct_edits.cache_info().misses - initial_misses < 200


def test_matches_brute_force_with_and_without_segmentation(
    spark, monkeypatch, at_any_size
):
    monkeypatch.setattr(conversations, "SEGMENT_BYTES", 1200)
    rng = random.Random(1)
    sizes = {None: 60, -1: 150, -2: 12, **{i: 1 + i % 8 for i in range(150)}}
    chats = {conv_id: random_turns(rng, conv_id, n) for conv_id, n in sizes.items()}
    chats[-3] = [(-3, 0, "user", "Again?")] * 40 + [(-3, 9, "assistant", "No.")]
    turns = create_local_frame(
        spark, [row for rows in chats.values() for row in rows], TURNS_SCHEMA
    )
    assert_same_rows(
        build_repair_report(turns), [reference_report(*chat) for chat in chats.items()]
    )
    repaired = {conv_id: reference_repair(rows)[-1] for conv_id, rows in chats.items()}
    assert_same_rows(
        repair_conversations(turns),
        [
            (conv_id, n, *turn)
            for conv_id, conv_turns in repaired.items()
            for n, turn in enumerate(conv_turns)
        ],
    )


def test_edge_case_rows(spark):
    rows = [
        (1, None, None, None),
        (2, 0, "user", "word " * 1_000_000 + "."),
        (2, 1, "assistant", "Yes."),
        (3, -(2**63), "user", "Hi!"),
        (3, 2**63 - 1, "user", "Hi!"),
    ]
    conflicting_columns = (
        f"1 AS {name}" for name in "part place weight turns cost audit state".split()
    )
    turns = create_local_frame(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", *conflicting_columns
    )
    conv_ids = create_local_frame(spark, [(1,), (2,), (3,), (4,), (4,)], "conv_id long")
    assert_same_rows(
        build_repair_report(turns, conv_ids),
        [
            (1, 0, 1, 0, 0, 0, 2, "D", EMPTY_DIGEST),
            reference_report(2, rows[1:3]),
            (3, 2**63 - 1, 0, 1, 0, 1, 4, "DD", EMPTY_DIGEST),
            (4, 0, 0, 0, 0, 0, 0, "", EMPTY_DIGEST),
        ],
    )
    assert build_repair_report(turns.limit(0)).isEmpty()
    assert repair_conversations(turns.limit(0)).isEmpty()


def test_typical_conversations_require_a_single_shuffle(spark, small_dir):
    report = build_repair_report(
        spark.read.parquet(f"{small_dir}/conversations.parquet")
    )
    assert get_physical_plan(report).count("Exchange hashpartitioning") == 1
