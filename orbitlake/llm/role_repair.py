"""Minimum-cost repair of conversation role sequences using dynamic programming.

A valid conversation starts with an optional system turn, alternates user and assistant turns, and
ends with an assistant turn. The state machine's state is the role of the most recent turn.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

START_STATE = "start"
VALID_TRANSITIONS = {
    START_STATE: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user",),
}
STATES = tuple(VALID_TRANSITIONS)
ROLES = STATES[1:]
FINAL_STATE = "assistant"


@dataclass(frozen=True)
class RepairCosts:
    """The cost of each edit operation.

    Merging loses the least information, and inserting an empty turn fabricates no content.
    Relabeling attributes text to a different speaker, so it costs the most. If the turn had no
    known role, the lower `guess` cost applies instead.
    """

    merge: int = 2
    insert: int = 3
    relabel: int = 5
    guess: int = 1

    def __post_init__(self) -> None:
        if min(self.merge, self.insert, self.relabel, self.guess) < 0:
            raise ValueError("costs must not be negative")


@dataclass(frozen=True)
class Edit:
    """An edit to one turn: empty turns inserted before it, its new role, and whether to merge it."""

    cost: int
    inserted: tuple[str, ...]
    role: str
    merged: bool


class RoleRepair:
    """Viterbi search over the state machine, one step per turn. Ties go to the first path found."""

    def __init__(self, costs: RepairCosts):
        self._costs = costs
        self._edits = {
            (state, role): list(self._options(state, role))
            for state in STATES
            for role in (*ROLES, None)
        }

    def transfer(self, roles: Sequence[str | None]) -> list[float]:
        """Return the matrix of minimum state-to-state costs for these turns, in row-major order."""
        cost_rows = (self._forward(roles, start_state)[0] for start_state in STATES)
        return [row.get(state, math.inf) for row in cost_rows for state in STATES]

    def route(self, cost_matrices: Sequence[Sequence[float]]) -> list[str]:
        """Return the optimal states before, between and after chunks, given their cost matrices."""
        best_costs, backpointers = {START_STATE: 0.0}, []
        for matrix in cost_matrices:
            costs = dict(zip(((a, b) for a in STATES for b in STATES), matrix))
            predecessors = {
                b: min(best_costs, key=lambda a: best_costs[a] + costs[a, b])
                for b in ROLES
            }
            best_costs = {
                b: best_costs[a] + costs[a, b] for b, a in predecessors.items()
            }
            backpointers.append(predecessors)
        states = [
            min(
                best_costs,
                key=lambda b: best_costs[b]
                + self._costs.insert * len(closing_turns(b)),
            )
        ]
        for predecessors in reversed(backpointers):
            states.append(predecessors[states[-1]])
        return states[::-1]

    def edits(
        self, roles: Sequence[str | None], start_state: str, end_state: str
    ) -> list[Edit]:
        """Return the minimum-cost edits, one per turn, from `start_state` to `end_state`."""
        path_edits, state = [], end_state
        for predecessors in reversed(self._forward(roles, start_state)[1]):
            state, edit = predecessors[state]
            path_edits.append(edit)
        return path_edits[::-1]

    def _forward(
        self, roles: Sequence[str | None], start_state: str
    ) -> tuple[dict, list[dict]]:
        best_costs, backpointers = {start_state: 0}, []
        for role in roles:
            next_costs, predecessors = {}, {}
            for state, cost in best_costs.items():
                for edit in self._edits[state, role]:
                    if cost + edit.cost < next_costs.get(edit.role, math.inf):
                        next_costs[edit.role], predecessors[edit.role] = (
                            cost + edit.cost,
                            (state, edit),
                        )
            best_costs = next_costs
            backpointers.append(predecessors)
        return best_costs, backpointers

    def _options(self, state: str, input_role: str | None) -> Iterator[Edit]:
        costs = self._costs
        for role in sorted(ROLES, key=lambda role: role != input_role):
            label_cost = (
                0
                if role == input_role
                else costs.relabel if input_role else costs.guess
            )
            if role == state:
                yield Edit(label_cost + costs.merge, (), role, True)
            if path := _shortest_path(state, role):
                yield Edit(
                    label_cost + costs.insert * (len(path) - 1), path[:-1], role, False
                )


def closing_turns(state: str) -> tuple[str, ...]:
    """Return the roles of the empty turns needed to complete a conversation ending in `state`."""
    return () if state == FINAL_STATE else _shortest_path(state, FINAL_STATE)


def _shortest_path(state: str, target: str) -> tuple[str, ...]:
    """Return the shortest valid non-empty role sequence ending in `target`, or () if unreachable."""
    paths = [(role,) for role in VALID_TRANSITIONS[state]]
    for path in paths:
        if path[-1] == target:
            return path
        paths += [
            (*path, role) for role in VALID_TRANSITIONS[path[-1]] if role not in path
        ]
    return ()
