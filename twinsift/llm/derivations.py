"""Knuth's lightest derivation algorithm (1977), with rules for composing edits into a repair.

A weight holds a cost and an audit string of the edit codes so far. A deduction sums the costs of
its premises and concatenates their audit strings. This is monotone because no audit string of an
item is a prefix of another with the same cost. It is a superior function when cost ties are broken
by step count before audit string. An item's weight is therefore final the first time it is popped
from the agenda.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

# Maximum steps per search. Longer chains are chunked to limit copying of audit strings.
_FAN_IN = 64


class Weight(NamedTuple):
    """The weight of a derivation, ordered by cost, then step count, then audit string."""

    cost: int
    n_steps: int
    audit: str


class Item(NamedTuple):
    """A chart item: the steps in ``[low, high)`` can lead from state ``source`` to ``target``."""

    low: int
    high: int
    source: str
    target: str


class Transition(NamedTuple):
    """A weighted state transition for one step."""

    source: str
    target: str
    cost: int
    audit: str


Chart = Mapping[Item, Weight]
Deductions = Callable[[Item, Chart], Iterable[tuple[Item, tuple[Item, ...]]]]


def find_min_weight_derivations(
    axioms: Iterable[tuple[Weight, Item]],
    deductions: Deductions,
    goals: Collection[Item],
) -> Chart:
    """Return the minimum weight of each derivable goal, stopping once all goals are reached.

    ``deductions`` yields the ``(conclusion, premises)`` pairs enabled by a newly finalized item.
    """
    agenda = sorted(axioms)
    chart = {}
    remaining_goals = set(goals)
    while agenda and remaining_goals:
        weight, item = heapq.heappop(agenda)
        if item in chart:
            continue
        chart[item] = weight
        remaining_goals.discard(item)
        for conclusion, premises in deductions(item, chart):
            if conclusion not in chart:
                costs, step_counts, audits = zip(
                    *(chart[premise] for premise in premises)
                )
                weight = Weight(sum(costs), sum(step_counts), "".join(audits))
                heapq.heappush(agenda, (weight, conclusion))
    return {goal: chart[goal] for goal in goals if goal in chart}


def compose(
    steps: Sequence[Sequence[Transition]], sources: Collection[str] = ()
) -> list[Transition]:
    """Compose one or more steps into the minimum-weight transition for each pair of states.

    If ``sources`` is non-empty, only those start states are considered.
    """
    while len(steps) > _FAN_IN:
        steps = [
            compose(steps[start : start + _FAN_IN])
            for start in range(0, len(steps), _FAN_IN)
        ]
    sources = sources or {transition.source for transition in steps[0]}
    targets = [{transition.target for transition in step} for step in [*steps, ()]]

    def extend_prefixes(
        item: Item, chart: Chart
    ) -> Iterator[tuple[Item, tuple[Item, Item]]]:
        """Yield the deductions that extend a path prefix by one step."""
        if item.low == 0:
            end, state = item.high, item.target
            pairs = (
                (item, Item(end, end + 1, state, target)) for target in targets[end]
            )
        else:
            pairs = (
                (Item(0, item.low, source, item.source), item) for source in sources
            )
        for prefix, step in pairs:
            if prefix in chart and step in chart:
                yield Item(0, step.high, prefix.source, step.target), (prefix, step)

    axioms = (
        (
            Weight(transition.cost, 1, transition.audit),
            Item(i, i + 1, transition.source, transition.target),
        )
        for i, step in enumerate(steps)
        for transition in step
        if i or transition.source in sources
    )
    goals = [
        Item(0, len(steps), source, target)
        for source in sources
        for target in targets[-2]
    ]
    goal_weights = find_min_weight_derivations(axioms, extend_prefixes, goals).items()
    return [
        Transition(goal.source, goal.target, weight.cost, weight.audit)
        for goal, weight in goal_weights
    ]
