"""Generalized suffix automaton: a compact state machine that recognizes every substring of a set of sequences."""

from __future__ import annotations

from collections.abc import Hashable, Iterable

ROOT = 0


class SuffixAutomaton:
    """Suffix automaton with integer states, each representing the substrings that share the same end positions.

    ``moves[state]`` holds the transitions from symbol to next state, ``depth[state]`` is the length of the state's
    longest substring, and ``link[state]`` is the suffix link: the state of its longest suffix that also ends elsewhere.
    """

    def __init__(self) -> None:
        self.moves: list[dict[Hashable, int]] = [{}]
        self.depth = [0]
        self.link = [-1]

    def add(self, sequence: Iterable[Hashable]) -> list[int]:
        """Add a sequence and return the length of the longest previously seen substring ending at each position."""
        transitions = self.moves
        depth = self.depth
        link = self.link
        match_lengths, last = [], ROOT
        for symbol in sequence:
            if symbol in transitions[last]:
                last = self._own_state(last, symbol)
                match_lengths.append(depth[last])
                continue
            state, last = last, len(transitions)
            transitions.append({})
            depth.append(depth[state] + 1)
            link.append(ROOT)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = link[state]
            if state >= 0:
                link[last] = self._own_state(state, symbol)
            match_lengths.append(depth[link[last]])
        return match_lengths

    def _own_state(self, state: int, symbol: Hashable) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``symbol``, cloning one if needed."""
        transitions = self.moves
        depth = self.depth
        link = self.link
        target = transitions[state][symbol]
        if depth[target] == depth[state] + 1:
            return target
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        depth.append(depth[state] + 1)
        link.append(link[target])
        link[target] = clone
        while state >= 0 and transitions[state].get(symbol) == target:
            transitions[state][symbol] = clone
            state = link[state]
        return clone

    def matching_statistics(self, sequence: Iterable[Hashable]) -> list[int]:
        """Return the length of the longest match in the automaton ending at each position of ``sequence``."""
        transitions = self.moves
        depth = self.depth
        link = self.link
        match_lengths, state, length = [], ROOT, 0
        for symbol in sequence:
            target = transitions[state].get(symbol)
            while target is None and state != ROOT:
                state = link[state]
                length = depth[state]
                target = transitions[state].get(symbol)
            if target is not None:
                state, length = target, length + 1
            match_lengths.append(length)
        return match_lengths
