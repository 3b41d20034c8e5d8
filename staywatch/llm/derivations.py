"""Minimum-cost conversation repair, solved as a lightest derivation problem (Knuth, 1977).

An item asserts that a span of rows can be edited to take the dialogue from one state to another. Single-row edits
are the axioms, and one inference rule combines two items over adjacent spans that share a boundary state. An item's
weight is (cost, audit), where the audit is its string of edit codes: costs are summed and audits are concatenated.

The rule is monotone, since no audit of a span is a prefix of another with the same cost. It is also superior, provided
that cost ties go to the later start: a conclusion then never precedes a premise. An item is therefore final once it
is popped from the agenda, and no item heavier than the goal is ever expanded.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from heapq import heapify, heappop, heappush
from typing import NamedTuple

# A valid dialogue is either empty or an optional system turn followed by user/assistant pairs.
START, SYSTEM, USER, ASSISTANT, DONE = range(5)
_TRANSITIONS = {
    (START, "s"): SYSTEM,
    (START, "u"): USER,
    (SYSTEM, "u"): USER,
    (USER, "a"): ASSISTANT,
    (ASSISTANT, "u"): USER,
}
_EXPECTED_ROLE = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
_TURNS_TO_FINISH = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}

# Edit codes used in an audit, and codes for a row's first fault.
DELETE, INSERT, KEEP, REROLE = "DIKR"
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for retaining a truncated row. Keeping a row is otherwise free."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if self.insert <= 0 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                f"inserting must cost something, and no cost may be negative, got {self}"
            )


class Item(NamedTuple):
    entry: int
    exit: int
    cost: int
    audit: str


class EditStep(NamedTuple):
    """A single edit. An insert has no ``row``, and only inserts and role changes set a ``role``."""

    edit: str
    row: int | None
    role: str | None
    cost: int


def final_items(axioms: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Yield the items that span all positions as they become final, lightest first, given each position's axioms.

    Spans are combined along a balanced tree, so there are only twice as many spans as positions.
    """
    root_level = (len(axioms) - 1).bit_length()
    agenda = [
        (item.cost, -position, item.audit, 0, item)
        for position, items in enumerate(axioms)
        for item in items
    ]
    heapify(agenda)
    chart: dict[tuple[int, int], dict[tuple[int, int], Item]] = defaultdict(dict)
    while agenda:
        _, negated_start, _, level, item = heappop(agenda)
        start = -negated_start
        while level < root_level and start ^ (1 << level) >= len(axioms):
            level += 1
        if item[:2] in chart[level, start]:
            continue
        chart[level, start][item[:2]] = item
        if level == root_level:
            yield item
        sibling_start = start ^ (1 << level)
        for sibling in chart[level, sibling_start].values():
            left, right = (item, sibling) if start < sibling_start else (sibling, item)
            if left.exit == right.entry:
                combined = Item(
                    left.entry,
                    right.exit,
                    left.cost + right.cost,
                    left.audit + right.audit,
                )
                heappush(
                    agenda,
                    (
                        combined.cost,
                        -min(start, sibling_start),
                        combined.audit,
                        level + 1,
                        combined,
                    ),
                )


def _find_goal_item(axioms: Sequence[Iterable[Item]], entry: int, leave: int) -> Item:
    entry_axioms = [item for item in axioms[0] if item.entry == entry]
    return next(
        item for item in final_items([entry_axioms, *axioms[1:]]) if item.exit == leave
    )


@cache
def _row_axioms(costs: EditCosts, initial: str, fault: str) -> list[Item]:
    """Return the candidate edits for one row.

    An insert is attached to the next retained row. Two consecutive inserts are only optimal at the end of a dialogue.
    """
    items = [Item(state, state, costs.delete, DELETE) for state in _EXPECTED_ROLE]
    if fault in (BLANK, DUPLICATE):
        return items
    penalty = costs.truncated * (fault == TRUNCATED)
    for entry, expected_role in _EXPECTED_ROLE.items():
        for state, cost, audit in (
            (entry, penalty, ""),
            (_TRANSITIONS[entry, expected_role[0]], penalty + costs.insert, INSERT),
        ):
            items.append(
                Item(
                    entry,
                    _TRANSITIONS[state, _EXPECTED_ROLE[state][0]],
                    cost + costs.rerole,
                    audit + REROLE,
                )
            )
            if (state, initial) in _TRANSITIONS:
                items.append(
                    Item(entry, _TRANSITIONS[state, initial], cost, audit + KEEP)
                )
    return items


def _block_axioms(
    costs: EditCosts, initials: str, faults: str, is_last: bool
) -> list[list[Item]]:
    end_axioms = [
        Item(state, DONE, turns * costs.insert, turns * INSERT)
        for state, turns in _TURNS_TO_FINISH.items()
    ]
    return [_row_axioms(costs, *row) for row in zip(initials, faults)] + [
        end_axioms
    ] * is_last


def block_items(
    costs: EditCosts, initials: str, faults: str, is_last: bool
) -> list[tuple[int, int, int]]:
    """Return (entry, exit, cost) for every final item over a block of rows, sorted by audit."""
    items = final_items(_block_axioms(costs, initials, faults, is_last))
    return [item[:3] for item in sorted(items, key=lambda item: item.audit)]


def block_boundary_states(
    blocks: Sequence[Sequence[tuple[int, int, int]]],
) -> list[tuple[int, int]]:
    """Return each block's entry and exit states in the minimum-cost repair, given a conversation's ``block_items``.

    Each block's audit is encoded as a single character that preserves its sort order.
    """
    axioms = [
        [Item(*item, chr(rank)) for rank, item in enumerate(items)] for items in blocks
    ]
    return [
        items[ord(rank)][:2]
        for items, rank in zip(axioms, _find_goal_item(axioms, START, DONE).audit)
    ]


def _audit_to_steps(
    costs: EditCosts, initials: str, faults: str, state: int, audit: str
) -> list[EditStep]:
    steps, row = [], 0
    for edit in audit:
        role = _EXPECTED_ROLE[state] if edit in (INSERT, REROLE) else None
        if edit != DELETE:
            state = _TRANSITIONS[state, role[0] if role else initials[row]]
        if edit == INSERT:
            steps.append(EditStep(edit, None, role, costs.insert))
            continue
        retain_cost = costs.rerole * (edit == REROLE) + costs.truncated * (
            faults[row] == TRUNCATED
        )
        steps.append(
            EditStep(edit, row, role, costs.delete if edit == DELETE else retain_cost)
        )
        row += 1
    return steps


@lru_cache(maxsize=1 << 14)
def _min_cost_audit(
    costs: EditCosts, initials: str, faults: str, entry: int, leave: int
) -> str:
    return _find_goal_item(
        _block_axioms(costs, initials, faults, leave == DONE), entry, leave
    ).audit


def min_cost_repair(
    costs: EditCosts, initials: str, faults: str, entry: int = START, leave: int = DONE
) -> list[EditStep]:
    """Return the minimum-cost edits between two states, given each row's role initial and fault code."""
    return _audit_to_steps(
        costs,
        initials,
        faults,
        entry,
        _min_cost_audit(costs, initials, faults, entry, leave),
    )
