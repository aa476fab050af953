"""Conversation repair edits, modelled as weighted state transitions for a shortest-path search.

A well-formed conversation is either empty or an optional system turn followed by one or more
user/assistant pairs. The state is the initial of the most recent role. The search represents each
turn only by its shape: its role initial followed by a fault code.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import attrgetter

from twinsift.llm.derivations import Transition, compose

START, _ACCEPTED = "", "."
ROLES = {"s": "system", "u": "user", "a": "assistant"}

# Role initials allowed after each state. Inserts and role changes use the first one listed.
ALLOWED_NEXT_ROLES = {START: "us", "s": "u", "u": "a", "a": "u"}
_FINAL_STATES = (START, "a")

DELETE, INSERT, KEEP, REROLE = "DIKR"
SOUND, TRUNCATED, UNUSABLE = "-tx"


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit (keeping is free), plus the penalty for retaining a ``truncated`` turn."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 0 or not self.insert:
            raise ValueError(
                f"no cost may be negative, and inserting must cost something: {self}"
            )


def _insert_moves(costs: EditCosts) -> Iterator[Transition]:
    """Yield transitions for zero to two inserts; a third would reach the same state as the first."""
    for source in ALLOWED_NEXT_ROLES:
        target = source
        for n in range(3):
            yield Transition(source, target, n * costs.insert, n * INSERT)
            target = ALLOWED_NEXT_ROLES[target][0]


def _edit_moves(shape: str, costs: EditCosts) -> Iterator[Transition]:
    initial, fault = shape
    penalty = costs.truncated * (fault == TRUNCATED)
    for source, allowed in ALLOWED_NEXT_ROLES.items():
        yield Transition(source, source, costs.delete, DELETE)
        if fault != UNUSABLE:
            yield Transition(source, allowed[0], costs.rerole + penalty, REROLE)
            if initial in allowed:
                yield Transition(source, initial, penalty, KEEP)


def stretch_repairs(
    shapes: Sequence[str], is_first: bool, costs: EditCosts
) -> list[Transition]:
    """Return a segment's minimum-cost repair per source and target state, sorted by audit string.

    Inserts are attached to the following turn, so no audit string is a proper prefix of another.
    """
    inserts = list(_insert_moves(costs))
    steps = [
        step for shape in shapes for step in (inserts, list(_edit_moves(shape, costs)))
    ]
    return sorted(compose(steps, [START] * is_first), key=attrgetter("audit", "source"))


def choose_repairs(
    stretches: Sequence[Sequence[tuple[str, str, int]]], costs: EditCosts
) -> list[int]:
    """Return the index of each segment's ``(source, target, cost)`` repair on the minimum-cost path.

    A repair's index replaces its audit string as the tie-breaker, since both sort in the same order.
    """
    steps = [
        [Transition(*option, chr(index)) for index, option in enumerate(options)]
        for options in stretches
    ]
    final_steps = [
        list(_insert_moves(costs)),
        [Transition(state, _ACCEPTED, 0, "") for state in _FINAL_STATES],
    ]
    [best_path] = compose(steps + final_steps, [START])
    return [ord(char) for char in best_path.audit[: len(stretches)]]


def closing_inserts(state: str, costs: EditCosts) -> Transition:
    """Return the trailing inserts needed to reach an accepting state from ``state``."""
    candidates = (
        transition
        for transition in _insert_moves(costs)
        if transition.target in _FINAL_STATES
    )
    return next(transition for transition in candidates if transition.source == state)


def replay_edits(
    shapes: Sequence[str], state: str, audit: str
) -> Iterator[tuple[int | None, str, str]]:
    """Yield each repaired turn's input offset (None if inserted), role initial and edit code."""
    turns = enumerate(shapes)
    for edit in audit:
        offset, shape = (None, "") if edit == INSERT else next(turns)
        if edit != DELETE:
            state = shape[0] if edit == KEEP else ALLOWED_NEXT_ROLES[state][0]
            yield offset, state, edit
