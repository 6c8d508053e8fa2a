"""Find the minimum-cost edits that make a conversation's role sequence valid, using dynamic programming.

A valid conversation is empty, or has an optional system message followed by user/assistant pairs. An *audit* is an
edit script with one letter per operation: Keep, Rerole, Delete or Insert. Rows are encoded as two strings with one
letter per row, ``roles`` (s, u, a or anything else) and ``faults``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"
# A state is the role of the last repaired message. END is reached after the edits that complete a conversation.
START, SYSTEM, USER, ASSISTANT, END = range(5)
KEEP_TRANSITIONS = {
    (START, "s"): SYSTEM,
    (START, "u"): USER,
    (SYSTEM, "u"): USER,
    (USER, "a"): ASSISTANT,
    (ASSISTANT, "u"): USER,
}
EXPECTED_ROLE = {START: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
HASH_BASE, HASH_MODULUS = 1_000_003, 2**61 - 1


class EditCosts(NamedTuple):
    """The cost of each edit, and the penalty for a truncated row that is not deleted. Keep has zero cost."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


class EditScript:
    """An immutable sequence of edits, stored as its last letter and a link to a prefix shared with other scripts.

    ``ancestors[k]`` is the script without its last 2**k letters (binary lifting), and ``hash`` is a rolling hash of
    all letters. Appending and comparing take logarithmic time. Compared scripts must share the same empty root.
    """

    __slots__ = ("ancestors", "hash", "length", "letter")

    def __init__(self, parent: EditScript | None = None, letter: str = ""):
        self.letter = letter
        self.length = 0
        self.hash = 0
        self.ancestors = []
        if parent is not None:
            self.length = parent.length + 1
            self.hash = (parent.hash * HASH_BASE + ord(letter)) % HASH_MODULUS
            self.ancestors.append(parent)
            for level in range(self.length.bit_length() - 1):
                self.ancestors.append(self.ancestors[level].ancestors[level])

    def prefix(self, length: int) -> EditScript:
        node = self
        while distance := node.length - length:
            node = node.ancestors[distance.bit_length() - 1]
        return node

    def __lt__(self, other: EditScript) -> bool:
        """Compare in ASCII order, using hashes to find the longest common prefix and then verifying it.

        Verification walks back to a common ancestor, which takes one step unless there was a hash collision.
        """
        min_length = min(self.length, other.length)
        left = self.prefix(min_length)
        right = other.prefix(min_length)
        for level in reversed(range(min_length.bit_length())):
            if (
                level < len(left.ancestors)
                and left.ancestors[level].hash != right.ancestors[level].hash
            ):
                left = left.ancestors[level]
                right = right.ancestors[level]
        precedes = self.length < other.length
        while left is not right:
            if left.letter != right.letter:
                precedes = left.letter < right.letter
            left = left.ancestors[0]
            right = right.ancestors[0]
        return precedes

    def __str__(self) -> str:
        letters, node = [], self
        while node.length:
            letters.append(node.letter)
            node = node.ancestors[0]
        return "".join(reversed(letters))


class Path(NamedTuple):
    cost: int
    audit: EditScript


class SegmentPath(NamedTuple):
    """The best path through a segment between two states. ``rank`` orders the edit scripts with the same ``entry``."""

    entry: int
    exit: int
    cost: int
    rank: int
    n_messages: int


def _relax_edge(
    best: dict[int, Path], state: int, path: Path, letter: str, edge_cost: int
) -> None:
    current = best.get(state)
    if current is None or path.cost + edge_cost <= current.cost:
        candidate = Path(path.cost + edge_cost, EditScript(path.audit, letter))
        best[state] = candidate if current is None else min(current, candidate)


def _extend_with_inserts(paths: dict[int, Path], costs: EditCosts) -> dict[int, Path]:
    best = dict(paths)
    for state, next_state in EXPECTED_ROLE.items():
        if state in best:
            _relax_edge(best, next_state, best[state], "I", costs.insert)
    return best


def find_min_cost_paths(
    roles: str, faults: str, entry: int, costs: EditCosts
) -> dict[int, Path]:
    """Return the minimum-cost path over all rows from state ``entry`` to each reachable final state.

    Keeping one path per state preserves tie-breaking: inserts are never free, so neither of two equal-cost paths is
    a prefix of the other, and appending edits cannot change their order.
    """
    paths = {entry: Path(0, EditScript())}
    for role, fault in zip(roles, faults):
        prev_paths = _extend_with_inserts(paths, costs)
        paths = {}
        penalty = costs.truncated if fault == TRUNCATED else 0
        for state, path in prev_paths.items():
            if fault not in (BLANK, DUPLICATE):
                if (state, role) in KEEP_TRANSITIONS:
                    _relax_edge(
                        paths, KEEP_TRANSITIONS[state, role], path, "K", penalty
                    )
                _relax_edge(
                    paths, EXPECTED_ROLE[state], path, "R", costs.rerole + penalty
                )
            _relax_edge(paths, state, path, "D", costs.delete)
    final_paths = _extend_with_inserts(paths, costs)
    return paths | {
        END: min(
            final_paths[state] for state in (START, ASSISTANT) if state in final_paths
        )
    }


def apply_edit_script(
    roles: str, entry: int, audit: str
) -> Iterator[tuple[str, int | None, str | None]]:
    """Yield (edit, row index, new role) per output message. Inserts have no row index; kept rows have no new role."""
    state, rows = entry, enumerate(roles)
    for edit in audit:
        row_index, role = (None, None) if edit == "I" else next(rows)
        if edit != "D":
            state = (
                KEEP_TRANSITIONS[state, role] if edit == "K" else EXPECTED_ROLE[state]
            )
            yield edit, row_index, None if edit == "K" else ROLE_NAMES[state]


def crossings(roles: str, faults: str, costs: EditCosts) -> list[SegmentPath]:
    """Summarize a segment for :func:`find_best_route` as the best path for each reachable (entry, exit) pair."""
    segment_paths = []
    for entry in EXPECTED_ROLE:
        paths = sorted(
            find_min_cost_paths(roles, faults, entry, costs).items(),
            key=lambda item: item[1].audit,
        )
        for rank, (state, (cost, audit)) in enumerate(paths):
            segment_paths.append(
                SegmentPath(
                    entry, state, cost, rank, audit.length - str(audit).count("D")
                )
            )
    return segment_paths


def find_best_route(segments: Iterable[Iterable[SegmentPath]]) -> list[SegmentPath]:
    """Select one path per segment so that together they form the conversation's optimal edit script.

    This is the same dynamic program with one segment per step. Routes are re-ranked after each segment, so ties
    can be broken without the edit scripts themselves.
    """
    best = {START: (0, 0, None)}
    for segment_paths in segments:
        reached = {}
        for step in segment_paths:
            if step.entry in best:
                cost, rank, backpointer = best[step.entry]
                candidate = cost + step.cost, (rank, step.rank), (step, backpointer)
                if step.exit not in reached or candidate[:2] < reached[step.exit][:2]:
                    reached[step.exit] = candidate
        sort_keys = sorted(key for _, key, _ in reached.values())
        best = {
            state: (cost, sort_keys.index(key), backpointer)
            for state, (cost, key, backpointer) in reached.items()
        }
    steps, backpointer = [], best[END][2]
    while backpointer:
        step, backpointer = backpointer
        steps.append(step)
    return steps[::-1]
