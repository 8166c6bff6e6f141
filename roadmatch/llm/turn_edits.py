"""The cheapest edits that bring the turns of a conversation into order, row by row.

A conversation in order is empty, or it has an optional system turn and then user and assistant in turns,
the assistant last. What is left to pay from a row on depends only on how far the order has come. These four
costs, less the smallest, are the row's cost vector; there are few different ones, so steps are looked up.
"""

from __future__ import annotations

from functools import lru_cache

#: How far the order has come: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that may come next, except for a system turn at the start, and how far the order is then.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}

KEEP_COST, REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 0, 1, 2, 5, 5

#: Kinds of rows: the role by its initial, 0 for any other; more for a truncated text; or one that must go.
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
TRUNCATED = 4
BLANK = 8

Vector = tuple[int, int, int, int]


def _with_insertions(costs: list[int]) -> list[int]:
    for _ in range(3):
        costs = [min(cost, INSERT_COST + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return costs


def _less_smallest(costs: list[int]) -> Vector:
    return tuple(cost - min(costs) for cost in costs)


def kept_state(state: int, kind: int) -> int | None:
    """How far the order is after a row that keeps its role, or None if the role can't come next."""
    role = kind % TRUNCATED
    if state == START and role == SYSTEM:
        return SYSTEM
    return role if role == NEXT[state] else None


def _options(after: list[int] | Vector, kind: int, state: int) -> list[tuple[int, str, int]]:
    """What can become of a row: the cost from here on, the edit's initial and how far the order is then."""
    out = [(DELETE_COST + after[state], "D", state)]
    if kind < BLANK:
        extra = TRUNCATED_COST if kind >= TRUNCATED else 0
        if (kept := kept_state(state, kind)) is not None:
            out.append((KEEP_COST + extra + after[kept], "K", kept))
        out.append((REROLE_COST + extra + after[NEXT[state]], "R", NEXT[state]))
    return out


#: The vector behind the last row.
END: Vector = tuple(_with_insertions([0, 1 << 20, 1 << 20, 0]))


def _costs(after: Vector, kind: int) -> list[int]:
    return _with_insertions([min(_options(after, kind, state))[0] for state in range(4)])


@lru_cache(maxsize=None)
def before(after: Vector, kind: int) -> Vector:
    """The cost vector before a row, from the one behind it."""
    return _less_smallest(_costs(after, kind))


@lru_cache(maxsize=None)
def least_edits(after: Vector, kind: int, state: int) -> tuple[str, int]:
    """Of the cheapest edits up to and with a row those that are first in ASCII order, and how far the order is then."""
    costs, edits = _costs(after, kind), ""
    while True:
        options = [(letter, to) for cost, letter, to in _options(after, kind, state) if cost == costs[state]]
        if INSERT_COST + costs[NEXT[state]] == costs[state]:
            options.append(("I", NEXT[state]))
        letter, state = min(options)
        edits += letter
        if letter != "I":
            return edits, state


def last_edits(state: int) -> str:
    """The insertions that a conversation still needs behind its last row."""
    return "I" * (END[state] // INSERT_COST)
