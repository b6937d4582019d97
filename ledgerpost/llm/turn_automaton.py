"""State machine for valid conversation turn order, and minimum-cost repair of message sequences.

A valid conversation is an optional system turn followed by user/assistant pairs. A repair can keep a message,
relabel it or merge it into the previous turn, and can insert empty turns. Messages are never dropped.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import product
from math import inf
from typing import NamedTuple

START, SYSTEM, USER, ASSISTANT = STATES = ("start", "system", "user", "assistant")
ROLES = STATES[1:]
END = "end"

TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER, END),
    END: (),
}

# Maps role names used in chat datasets to canonical roles.
_ROLE_ALIASES = {
    "system": SYSTEM,
    "developer": SYSTEM,
    "user": USER,
    "human": USER,
    "prompter": USER,
    "assistant": ASSISTANT,
    "bot": ASSISTANT,
    "gpt": ASSISTANT,
    "model": ASSISTANT,
}


@dataclass(frozen=True)
class RepairCosts:
    """Cost of each repair operation. Merging into a turn with a different role also incurs the relabelling cost."""

    merge: float = 1.0
    insert: float = 2.0
    relabel: float = 2.5
    label_unknown: float = 0.5


class Move(NamedTuple):
    """A state transition: its cost, the empty turns inserted first, and the repairs applied to the message."""

    cost: float
    inserted: tuple[str, ...] = ()
    merges: bool = False
    relabels: bool = False


# Maps each (source, target) state pair reachable in one step to its minimum-cost move.
Step = Mapping[tuple[str, str], Move]


def build_message_steps(costs: RepairCosts) -> dict[str | None, Step]:
    """Build a transition table for each role, for unknown roles (``None``) and for the final step (``END``)."""
    steps = {role: {} for role in (*ROLES, None, END)}
    for source, target in product(STATES, (*ROLES, END)):
        inserted = _turns_between(source, target)
        moves = (
            [] if inserted is None else [Move(costs.insert * len(inserted), inserted)]
        )
        moves += [Move(costs.merge, merges=True)] if source == target else []
        if not moves:
            continue
        if target == END:
            steps[END][source, END] = min(moves)
            continue
        for role in (*ROLES, None):
            label_cost = (
                0.0
                if role == target
                else costs.relabel if role else costs.label_unknown
            )
            steps[role][source, target] = min(moves)._replace(
                cost=min(moves).cost + label_cost, relabels=role != target
            )
    return steps


def get_steps_for_roles(
    roles: Iterable[str | None], steps: Mapping[str | None, Step]
) -> list[Step]:
    """Return the transition table for each role name, resolving aliases. Names must be lowercase."""
    return [steps[_ROLE_ALIASES.get(role)] for role in roles]


def _turns_between(source: str, target: str) -> tuple[str, ...] | None:
    """Return the intermediate turns on the shortest path from ``source`` to ``target``, or None if unreachable."""
    paths = [(source,)]
    for _ in STATES:
        paths = [
            (*path, next_state)
            for path in paths
            for next_state in TRANSITIONS[path[-1]]
        ]
        for path in paths:
            if path[-1] == target:
                return path[1:-1]
    return None


class Trellis:
    """A Viterbi trellis that tracks the minimum ``costs`` from ``entry`` to each state over a sequence of steps."""

    def __init__(self, entry: str, steps: Iterable[Step]) -> None:
        self.costs = {entry: 0.0}
        self._origins: list[dict[str, str]] = []
        for step in steps:
            self.advance(step)

    def advance(self, step: Step) -> None:
        next_costs, backpointers = {}, {}
        for (source, target), move in step.items():
            if (cost := self.costs.get(source, inf) + move.cost) < next_costs.get(
                target, inf
            ):
                next_costs[target], backpointers[target] = cost, source
        self.costs = next_costs
        self._origins.append(backpointers)

    def path_to(self, final_state: str) -> list[str]:
        """Return the states on the minimum-cost path from the entry state to ``final_state``."""
        path = [final_state]
        for backpointers in reversed(self._origins):
            path.append(backpointers[path[-1]])
        return path[::-1]
