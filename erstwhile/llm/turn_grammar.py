"""Minimum-cost edits that make a sequence of turns conform to the conversation grammar.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs.
Each turn is encoded as a single character; see ``CODES``.

A cost vector holds, for each grammar state, the minimum cost of repairing all remaining turns.
Vectors that differ only by a constant produce the same edits, so they are normalized by subtracting
their minimum. Only a few such vectors exist, and each is identified by its index in
``COST_VECTORS``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = "KRDI"
EDIT_COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATION_COST = 1

# A turn's code is the first letter of its role, uppercased if its text is truncated.
INITIALS, OTHER_ROLE, DOOMED = "sua", "o", "-"
CODES = INITIALS + OTHER_ROLE + (INITIALS + OTHER_ROLE).upper() + DOOMED

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
_TURNS_TO_FINISH = (0, 2, 1, 0)

CostVector = tuple[int, ...]


class EditStep(NamedTuple):
    """An edit operation, the ``row`` it consumes (None for inserts), and the ``role`` it assigns."""

    edit: str
    row: int | None
    role: str | None
    cost: int


def _get_expected_role(state: int) -> tuple[str, int]:
    """Return the role for a turn inserted or reassigned in ``state``, and the next state."""
    role = "assistant" if state == AFTER_USER else "user"
    return role, _TRANSITIONS[state, role[0]]


def _iter_edit_options(
    state: int, code: str
) -> Iterator[tuple[tuple[EditStep, ...], int]]:
    """Yield each edit sequence that consumes one turn, with the resulting state.

    At most two consecutive inserts are considered, since a third is never optimal.
    """
    penalty = TRUNCATION_COST * code.isupper()
    inserts = ()
    for _ in range(3):
        role, next_state = _get_expected_role(state)
        yield (*inserts, EditStep(DELETE, 0, None, EDIT_COSTS[DELETE])), state
        if (state_if_kept := _TRANSITIONS.get((state, code.lower()))) is not None:
            yield (
                *inserts,
                EditStep(KEEP, 0, None, EDIT_COSTS[KEEP] + penalty),
            ), state_if_kept
        if code != DOOMED:
            yield (
                *inserts,
                EditStep(REROLE, 0, role, EDIT_COSTS[REROLE] + penalty),
            ), next_state
        inserts = (*inserts, EditStep(INSERT, None, role, EDIT_COSTS[INSERT]))
        state = next_state


@cache
def _best(
    state: int, code: str, after: CostVector
) -> tuple[int, str, tuple[EditStep, ...], int]:
    """Return the total cost, edit string, steps and next state of the minimum-cost option.

    Ties are broken lexicographically by edit string.
    """
    return min(
        (
            sum(s.cost for s in steps) + after[next_state],
            "".join(s.edit for s in steps),
            steps,
            next_state,
        )
        for steps, next_state in _iter_edit_options(state, code)
    )


def _compute_previous_costs(code: str, after: CostVector) -> CostVector:
    costs = [_best(state, code, after)[0] for state in STATES]
    return tuple(cost - min(costs) for cost in costs)


def _find_reachable_vectors() -> list[CostVector]:
    vectors = [tuple(EDIT_COSTS[INSERT] * turns for turns in _TURNS_TO_FINISH)]
    for after in vectors:
        vectors += sorted(
            {_compute_previous_costs(code, after) for code in CODES} - set(vectors)
        )
    return vectors


COST_VECTORS = _find_reachable_vectors()
TERMINAL_COST_INDEX = 0
_PREVIOUS_COST_INDEX = {
    c: [COST_VECTORS.index(_compute_previous_costs(c, v)) for v in COST_VECTORS]
    for c in CODES
}


def backward_costs(codes: str, exit_costs: int) -> list[int]:
    """Return the Viterbi cost vector index before each turn, followed by ``exit_costs``."""
    cost_indices = [exit_costs]
    for code in reversed(codes):
        cost_indices.append(_PREVIOUS_COST_INDEX[code][cost_indices[-1]])
    return cost_indices[::-1]


def rerun(codes: str, exit_costs: int, guessed_exit: int, guessed_entry: int) -> int:
    """Recompute the entry cost vector index of a segment first evaluated with ``guessed_exit``.

    Stops early once the actual and speculative passes converge.
    """
    for code in reversed(codes):
        if exit_costs == guessed_exit:
            return guessed_entry
        exit_costs = _PREVIOUS_COST_INDEX[code][exit_costs]
        guessed_exit = _PREVIOUS_COST_INDEX[code][guessed_exit]
    return exit_costs


def trace_best_path(
    codes: str, state: int, exit_costs: int, is_last: bool
) -> tuple[list[EditStep], int]:
    """Return the minimum-cost edit steps for a segment, and the final state.

    Ties are broken lexicographically by edit string. That string uniquely determines the path, so
    breaking ties greedily at each turn gives the smallest string overall. The last segment of a
    conversation ends with inserts for any turns the grammar still requires.
    """
    path = []
    for row, (code, after) in enumerate(
        zip(codes, backward_costs(codes, exit_costs)[1:])
    ):
        _, _, (*inserts, step), state = _best(state, code, COST_VECTORS[after])
        path += [*inserts, EditStep(step.edit, row, step.role, step.cost)]
    while is_last and _TURNS_TO_FINISH[state]:
        role, state = _get_expected_role(state)
        path.append(EditStep(INSERT, None, role, EDIT_COSTS[INSERT]))
    return path, state
