"""Pure-Python reference implementation of conversation repair, used to verify the production version."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")
_VALID_PREFIX_PATTERN = re.compile("s?(ua)*u?")
_ROLES = ("user", "assistant")


def detect_faults(rows: list[tuple[str, str]]) -> str:
    faults, seen = "", set()
    for row in rows:
        stripped = re.sub(r"[\x20\x09-\x0D]", "", row[1])
        faults += (
            "b"
            if not stripped
            else "d" if row in seen else "-" if stripped[-1] in ".!?" else "t"
        )
        seen.add(row)
    return faults


def _candidate_edits(
    row: tuple[str, str], fault: str
) -> Iterator[tuple[int, str, list]]:
    yield 3, "D", []
    if fault not in "bd":
        yield int(fault == "t"), "K", [row]
        yield from ((2 + (fault == "t"), "R", [(role, row[1])]) for role in _ROLES)


def _role_initials(rows: list[tuple[str, str]]) -> str:
    return "".join(role[:1] or "x" for role, _ in rows)


def find_min_cost_repair(rows: list[tuple[str, str]]) -> tuple[int, str, list]:
    """Return the cost, audit trail and repaired rows of the minimum-cost repair.

    Uses dynamic programming, keeping the cheapest path to each role sequence and allowing up to two inserts per gap.
    """
    inserts = [(0, "", []), *((2, "I", [(role, "")]) for role in _ROLES)]
    edits_by_step = [inserts, inserts]
    for row, fault in zip(rows, detect_faults(rows)):
        edits_by_step += [list(_candidate_edits(row, fault)), inserts, inserts]
    best_paths = {"": (0, "", [])}
    for edits in edits_by_step:
        previous_paths, best_paths = best_paths, {}
        for initials, path in previous_paths.items():
            for edit in edits:
                roles = initials + _role_initials(edit[2])
                candidate = tuple(acc + delta for acc, delta in zip(path, edit))
                if _VALID_PREFIX_PATTERN.fullmatch(roles):
                    best_paths[roles] = min(best_paths.get(roles, candidate), candidate)
    return min(
        path
        for initials, path in best_paths.items()
        if VALID_ROLE_PATTERN.fullmatch(initials)
    )


def summarize_conversation(turns: list[tuple[int | None, str, str]]) -> tuple:
    """Summarize (turn, role, text) rows as (gaps, blank, duplicate, truncated, illegal, cost, audit, digest)."""
    rows = [
        turn[1:] for turn in sorted(turns, key=lambda turn: (turn[0] is not None, turn))
    ]
    turn_numbers = {turn[0] for turn in turns} - {None}
    faults = detect_faults(rows)
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        prev + curr not in ("su", "ua", "au")
        for prev, curr in pairwise(_role_initials(rows))
    )
    cost, audit, repaired = find_min_cost_repair(rows)
    digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    return gaps, *map(faults.count, "bdt"), illegal_transitions, cost, audit, digest


def summarize_conversations(rows: Iterable[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    return sorted(
        (conv_id, *summarize_conversation(turns))
        for conv_id, turns in conversations.items()
        if conv_id is not None
    )
