"""Naive reference implementation of conversation repair, using full strings and no structural sharing."""

import hashlib
import re
import string
from itertools import pairwise, product

VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
NEXT_INITIALS = {"": "su", "s": "u", "u": "a", "a": "u"}


def find_faults(rows: list[tuple[str, str]]) -> list[str]:
    faults, seen = [], set()
    for row in rows:
        stripped_text = row[1].strip(string.whitespace)
        faults.append(
            "b"
            if not stripped_text
            else "d" if row in seen else "-" if stripped_text[-1] in ".!?" else "t"
        )
        seen.add(row)
    return faults


def solve_by_enumeration(roles: str, faults: str) -> tuple[int, str]:
    """Return the minimum (cost, audit) by brute force.

    Tries every edit of every row, with an optional insert before each row and up to two at the end.
    """
    inserts = [(0, "", ""), (2, "I", "u"), (2, "I", "a")]
    edit_options = []
    for role, fault in zip(roles, faults):
        penalty = int(fault == "t")
        keep_options = (
            []
            if fault in "bd"
            else [
                (penalty, "K", role),
                (2 + penalty, "R", "u"),
                (2 + penalty, "R", "a"),
            ]
        )
        edit_options += [inserts, [(3, "D", ""), *keep_options]]
    edit_scripts = (zip(*edits) for edits in product(*edit_options, inserts, inserts))
    return min(
        (sum(costs), "".join(audit))
        for costs, audit, initials in edit_scripts
        if VALID_ROLE_SEQUENCE.fullmatch("".join(initials))
    )


def solve_by_dynamic_programming(
    roles: list[str], faults: list[str]
) -> tuple[int, str]:
    """Return the minimum (cost, audit) by computing the optimal suffix for each row and previous role."""
    best = {"": (0, ""), "a": (0, ""), "u": (2, "I"), "s": (4, "II")}
    for role, fault in zip(reversed(roles), reversed(faults)):
        best_suffix, penalty = best, int(fault == "t")

        def prepend_edit(
            cost: int, op: str, suffix: tuple[int, str]
        ) -> tuple[int, str]:
            return cost + suffix[0], op + suffix[1]

        best = {
            prev_role: prepend_edit(3, "D", best_suffix[prev_role])
            for prev_role in best_suffix
        }
        for prev_role, allowed_roles in NEXT_INITIALS.items():
            if fault not in "bd":
                best[prev_role] = min(
                    best[prev_role],
                    prepend_edit(2 + penalty, "R", best_suffix[allowed_roles[-1]]),
                )
                if role and role in allowed_roles:
                    best[prev_role] = min(
                        best[prev_role], prepend_edit(penalty, "K", best_suffix[role])
                    )
        for prev_role in ("u", "a", "u", "s", ""):
            best[prev_role] = min(
                best[prev_role],
                prepend_edit(2, "I", best[NEXT_INITIALS[prev_role][-1]]),
            )
    return best[""]


def repair(turns: list[tuple]) -> tuple[tuple, list[tuple[str, str]]]:
    """Repair one conversation's (turn, role, text) rows and return the report and the (role, text) messages."""
    filled_turns = [
        (turn, " " if role is None else role, " " if text is None else text)
        for turn, role, text in turns
    ]
    rows = [
        row[1:]
        for row in sorted(
            filled_turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
        )
    ]
    roles = [role[:1] for role, _ in rows]
    faults = find_faults(rows)
    cost, audit = solve_by_dynamic_programming(roles, faults)
    remaining_rows, messages = iter(rows), []
    for op in audit:
        role, text = ("", "") if op == "I" else next(remaining_rows)
        expected_role = (
            "assistant" if messages and messages[-1][0][0] == "u" else "user"
        )
        if op != "D":
            messages.append((role if op == "K" else expected_role, text))
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    n_missing_turns = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        left + right not in ("su", "ua", "au") for left, right in pairwise(roles)
    )
    digest = hashlib.sha256("\n".join(map(":".join, messages)).encode()).hexdigest()
    return (
        n_missing_turns,
        *map(faults.count, "bdt"),
        n_invalid_transitions,
        cost,
        audit,
        digest,
    ), messages
