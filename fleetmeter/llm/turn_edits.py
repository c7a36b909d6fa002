"""Incremental dynamic program that finds the minimum-cost edit script to make conversation turns alternate.

A well-formed conversation is either empty or an optional system turn followed by user/assistant pairs. This grammar
is modeled as a four-state machine. The ``Frontier`` tracks the best edit script ending in each state, and every turn
produces a two-byte backpointer: four bits per state, encoding the transition into that state.

Edits are identified by their initials: Delete, Insert, Keep and Rerole. Ties between equal-cost scripts are broken
lexicographically.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

# (state, cost relative to the minimum) for each unpruned state, ordered by edit script.
type Frontier = tuple[tuple[int, int], ...]
INITIAL_FRONTIER: Frontier = ((START, 0),)


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keep is free; ``truncated`` is a penalty for retaining a truncated turn."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(f"edits must cost something, got {self}")


class Transition(NamedTuple):
    """Edits that consume one turn from state ``origin``: any insertions, followed by the edit to the turn itself."""

    origin: int
    edits: str


def expected_role(state: int) -> str:
    """Return the role assigned to an inserted or reroled turn in the given state."""
    return "assistant" if state == AFTER_USER else "user"


def advance_state(state: int, num_turns: int = 1) -> int:
    """Return the state after ``num_turns`` turns that each have the expected role."""
    for _ in range(num_turns):
        state = AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER
    return state


def _build_transitions_into(state: int) -> tuple[Transition, ...]:
    """List the transitions into ``state``.

    Consecutive insertions are omitted because they only add cost. An insertion before a deletion is omitted because
    it can equally well follow the deletion.
    """
    retaining = (
        Transition(origin, edits)
        for origin in STATES
        for edits in ("K", "R", "IK", "IR")
    )
    keep_system = [Transition(START, "K")] if state == AFTER_SYSTEM else []
    return (
        Transition(state, "D"),
        *keep_system,
        *(t for t in retaining if advance_state(t.origin, len(t.edits)) == state),
    )


_TRANSITIONS = [_build_transitions_into(state) for state in STATES]
_ROLE_CODES = {AFTER_SYSTEM: "s", AFTER_USER: "u", AFTER_ASSISTANT: "a"}
_CLOSING_INSERTIONS = {
    START: "",
    AFTER_SYSTEM: "II",
    AFTER_USER: "I",
    AFTER_ASSISTANT: "",
}


@lru_cache(maxsize=1 << 16)
def advance(
    frontier: Frontier, initial: str, fault: str | None, costs: EditCosts
) -> tuple[Frontier, int]:
    """Consume one turn whose role starts with ``initial``, and return the new frontier and the turn's backpointer.

    Any state can catch up with any other using two insertions and one other edit. A state that trails by more than
    that cost can never be optimal and is pruned, which leaves few enough distinct frontiers to cache.
    """
    cost_by_edit = {"K": 0, "R": costs.rerole, "I": costs.insert, "D": costs.delete}
    previous = {state: (cost, rank) for rank, (state, cost) in enumerate(frontier)}
    best = {}
    for state in STATES:
        for transition_index, (origin, edits) in enumerate(_TRANSITIONS[state]):
            is_retained = edits != "D"
            role_matches = not edits.endswith("K") or initial == _ROLE_CODES[state]
            if (
                origin in previous
                and role_matches
                and not (is_retained and fault in ("blank", "duplicate"))
            ):
                cost, rank = previous[origin]
                cost += sum(map(cost_by_edit.get, edits)) + (
                    costs.truncated if is_retained and fault else 0
                )
                candidate = (cost, rank, edits, transition_index)
                best[state] = min(best.get(state, candidate), candidate)
    min_cost = min(cost for cost, *_ in best.values())
    max_cost = min_cost + 2 * costs.insert + costs.delete
    active = sorted(
        (state for state in best if best[state][0] <= max_cost),
        key=lambda state: best[state][1:3],
    )
    return tuple((state, best[state][0] - min_cost) for state in active), sum(
        best[s][3] << 4 * s for s in active
    )


def select_final_state(frontier: Frontier, costs: EditCosts) -> tuple[int, int]:
    """Return the best script's state after the last turn, and the number of insertions needed to complete it."""
    state, _ = min(
        frontier,
        key=lambda entry: entry[1] + costs.insert * len(_CLOSING_INSERTIONS[entry[0]]),
    )
    return state, len(_CLOSING_INSERTIONS[state])


def backtrack(backpointers: Sequence[int], last_state: int) -> list[Transition]:
    """Reconstruct the transitions for consecutive turns, given the state after the last one."""
    transitions = []
    for pointer in reversed(backpointers):
        transitions.append(_TRANSITIONS[last_state][pointer >> 4 * last_state & 15])
        last_state = transitions[-1].origin
    return transitions[::-1]
