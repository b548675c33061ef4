"""Minimum-cost edits that make a conversation's roles alternate, via run-length dynamic programming.

A well-formed conversation is either empty or an optional system turn followed by user/assistant
turn pairs. This defines a four-state automaton, in which a row's transition costs form a min-plus
matrix that depends only on the row's *symbol*. A run of identical symbols is processed with cached
power-of-two powers of that matrix, and its edits are reconstructed by recursive halving.

A symbol is the role's initial (``s``, ``u`` or ``a``), or ``x`` for any other role. It is uppercase
if the text is truncated, and ``-`` if the row must be dropped.
"""

import math
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache
from itertools import groupby
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
DROP_SYMBOL = "-"

# Edit codes: Delete, Insert, Keep and Reassign role.
EDIT_COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
TRUNCATION_COST = 5

# Insertions needed to complete a conversation from each state.
_ENDING_EDITS = ("", "II", "I", "")
_STEP_CACHE_SIZE = 1 << 16

StateCosts = tuple[float, ...]


class EditScript(NamedTuple):
    """A sequence of edit codes (``audit``) and its total cost."""

    cost: float
    audit: str


class SegmentTransition(NamedTuple):
    """Cost, lexicographic rank and output turn count of the best script between two states."""

    cost: float
    rank: int
    n_turns: int


def min_cost_edit_script(
    symbols: str, state: int = START, end_state: int | None = None
) -> EditScript:
    """Return the cheapest script from ``state`` to ``end_state``, or to a well-formed end if None.

    Ties go to the lexicographically smallest ``audit``. The cost is infinite if no script exists.
    """
    to_go = (
        _ending_costs()
        if end_state is None
        else tuple(0 if s == end_state else math.inf for s in STATES)
    )
    steps, base_cost = [], 0
    for symbol, exponent in reversed(list(_power_of_two_runs(symbols))):
        steps.append((symbol, exponent, to_go))
        min_cost, to_go = _propagate_costs(symbol, exponent, to_go)
        base_cost += min_cost
    if (cost := base_cost + to_go[state]) == math.inf:
        return EditScript(cost, "")
    edits = []
    for step in reversed(steps):
        step_edits, state = _reconstruct_edits(*step, state)
        edits.append(step_edits)
    return EditScript(
        cost, "".join(edits) + (_ENDING_EDITS[state] if end_state is None else "")
    )


def replay_edits(
    symbols: str, edits: str, state: int = START
) -> Iterator[tuple[str, int | None, str]]:
    """Yield the edit code, input row index (None if inserted) and role of each output turn."""
    row_idx = 0
    for edit in edits:
        if edit != "D":
            role, next_state = _expected_turn(state)
            is_system = edit == "K" and symbols[row_idx] in "sS"
            role, state = ("system", AFTER_SYSTEM) if is_system else (role, next_state)
            yield edit, None if edit == "I" else row_idx, role
        row_idx += edit != "I"


def segment_transitions(symbols: str) -> list[list[SegmentTransition]]:
    """Summarise a conversation segment as a transition table indexed by start and end state."""

    def rank_scripts(scripts: list[EditScript]) -> list[SegmentTransition]:
        sorted_edits = sorted(script.audit for script in scripts)
        return [
            SegmentTransition(c, sorted_edits.index(e), len(e) - e.count("D"))
            for c, e in scripts
        ]

    return [
        rank_scripts([min_cost_edit_script(symbols, state, end) for end in STATES])
        for state in STATES
    ]


def find_best_path(
    segments: Sequence[Sequence[Sequence[SegmentTransition]]],
) -> Iterator[tuple[int, int | None, int]]:
    """Yield each segment's start state, end state and turn offset along the minimum-cost path.

    Takes one ``segment_transitions`` table per segment. The last segment's end state is None.
    """
    to_go = [_ending_costs()]
    for table in reversed(segments[1:]):
        to_go.append(
            tuple(
                _min_plus_dot([t.cost for t in transitions], to_go[-1])
                for transitions in table
            )
        )
    state, n_turns = START, 0
    for table in segments:
        transitions, remaining_costs = table[state], to_go.pop()
        end_state = min(
            STATES,
            key=lambda s: (
                transitions[s].cost + remaining_costs[s],
                transitions[s].rank,
            ),
        )
        yield state, end_state if to_go else None, n_turns
        state = end_state
        n_turns = n_turns + transitions[end_state].n_turns


def _power_of_two_runs(symbols: str) -> Iterator[tuple[str, int]]:
    """Split each run of identical symbols into power-of-two lengths, as (symbol, exponent) pairs."""
    for symbol, run in groupby(symbols):
        length = sum(1 for _ in run)
        yield from (
            (symbol, bit) for bit in range(length.bit_length()) if length >> bit & 1
        )


def _expected_turn(state: int) -> tuple[str, int]:
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


def _ending_costs() -> StateCosts:
    return tuple(EDIT_COSTS["I"] * len(ending) for ending in _ENDING_EDITS)


def _min_plus_dot(left: Sequence[float], right: Sequence[float]) -> float:
    return min(a + b for a, b in zip(left, right))


@cache
def _edit_options(symbol: str, state: int) -> list[tuple[int, str, int]]:
    """List a row's (cost, edits, next state) options. Two consecutive inserts are never optimal."""
    options = []
    penalty = TRUNCATION_COST * symbol.isupper()
    for prefix, from_state in (("", state), ("I", _expected_turn(state)[1])):
        role, to_state = _expected_turn(from_state)
        transitions = (
            {"D": from_state}
            if symbol == DROP_SYMBOL
            else {"D": from_state, "R": to_state}
        )
        if symbol.lower() == role[0]:
            transitions["K"] = to_state
        elif symbol.lower() == "s" and from_state == START:
            transitions["K"] = AFTER_SYSTEM
        for edit, next_state in transitions.items():
            cost = sum(EDIT_COSTS[code] for code in prefix + edit) + penalty * (
                edit != "D"
            )
            options.append((cost, prefix + edit, next_state))
    return options


@cache
def _cost_matrix_power(symbol: str, exponent: int) -> list[StateCosts]:
    """Return the state-to-state minimum cost matrix for ``2 ** exponent`` rows of one symbol."""
    if exponent:
        half = _cost_matrix_power(symbol, exponent - 1)
        return [
            tuple(_min_plus_dot(row, column) for column in zip(*half)) for row in half
        ]

    def min_cost(state: int, end_state: int) -> float:
        return min(
            (c for c, _, end in _edit_options(symbol, state) if end == end_state),
            default=math.inf,
        )

    return [
        tuple(min_cost(state, end_state) for end_state in STATES) for state in STATES
    ]


@lru_cache(_STEP_CACHE_SIZE)
def _propagate_costs(
    symbol: str, exponent: int, to_go: StateCosts
) -> tuple[float, StateCosts]:
    """Propagate the cost-to-go backward over a run, returning its minimum and per-state offsets.

    Decisions depend only on the offsets, which take few distinct values and so cache well.
    """
    costs = [_min_plus_dot(row, to_go) for row in _cost_matrix_power(symbol, exponent)]
    return min(costs), tuple(cost - min(costs) for cost in costs)


@lru_cache(_STEP_CACHE_SIZE)
def _reconstruct_edits(
    symbol: str, exponent: int, to_go: StateCosts, state: int
) -> tuple[str, int]:
    """Return a run's optimal edits and end state, given the cost-to-go ``to_go`` after the run."""
    if not exponent:
        options = _edit_options(symbol, state)
        return min(
            (cost + to_go[next_state], edits, next_state)
            for cost, edits, next_state in options
        )[1:]
    first_half, state = _reconstruct_edits(
        symbol, exponent - 1, _propagate_costs(symbol, exponent - 1, to_go)[1], state
    )
    second_half, state = _reconstruct_edits(symbol, exponent - 1, to_go, state)
    return first_half + second_half, state
