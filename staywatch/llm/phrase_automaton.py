"""An array-backed Aho-Corasick automaton over integer word ids, using 17 bytes per state."""

from __future__ import annotations

import numpy as np

ROOT = 0
# The symbol for words that do not occur in any phrase.
UNKNOWN = -1

_CHUNK_SYMBOLS = 128


class PhraseAutomaton:
    """Finds all occurrences of the phrases ``symbols[start : start + length]`` in one pass.

    States are phrase prefixes, numbered in breadth-first order so that their incoming edges form one sorted array.
    ``final`` holds each phrase's accepting state, and ``depth`` holds each state's prefix length.
    """

    def __init__(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._width = np.int64(symbols.max(initial=0)) + 1
        self._edges = np.array([-1])
        self._fallback = np.zeros(1, np.int32)
        self._longest = np.zeros(1, np.int32)
        self._levels = int(lengths.max(initial=0))
        self.depth = np.zeros(1, np.min_scalar_type(self._levels))
        self.final = np.zeros(len(starts), np.int32)
        for level in range(self._levels):
            active = np.flatnonzero(lengths > level)
            keys = self.final[active] * self._width + symbols[starts[active] + level]
            edges, edge_indices = np.unique(keys, return_inverse=True)
            parents, edge_symbols = np.divmod(edges, self._width)
            failure_links = (
                self._step(self._fallback[parents], edge_symbols)
                if level
                else np.zeros(len(edges), np.int32)
            )
            self.final[active] = len(self._edges) + edge_indices
            longest_match = self._longest[failure_links]
            accepting = edge_indices[lengths[active] == level + 1]
            longest_match[accepting] = len(self._edges) + accepting
            self._edges = np.append(self._edges, edges)
            self._fallback = np.append(self._fallback, failure_links)
            self._longest = np.append(self._longest, longest_match)
            self.depth = np.pad(self.depth, (0, len(edges)), constant_values=level + 1)

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state by one symbol, following failure links until a transition matches or none is left."""
        next_states = np.zeros(len(states), np.int32)
        pending = np.flatnonzero(symbols != UNKNOWN)
        states = states[pending]
        while len(pending):
            keys = states * self._width + symbols[pending]
            targets = np.searchsorted(self._edges, keys)
            has_edge = self._edges.take(targets, mode="clip") == keys
            next_states[pending[has_edge]] = targets[has_edge]
            needs_fallback = ~has_edge & (states != ROOT)
            pending = pending[needs_fallback]
            states = self._fallback[states[needs_fallback]]
        return next_states

    def longest_endings(self, symbols: np.ndarray) -> np.ndarray:
        """Return the state of the longest phrase ending at each position, or ``ROOT`` if there is none.

        A state never depends on more symbols than the longest phrase has. The input is therefore scanned in
        parallel chunks that each start that many symbols early, which gives the same states as a sequential scan.
        """
        overlap = self._levels
        n_chunks = len(symbols) // _CHUNK_SYMBOLS + 1
        padded = np.pad(
            symbols,
            (overlap, n_chunks * _CHUNK_SYMBOLS - len(symbols)),
            constant_values=UNKNOWN,
        )
        states = [np.zeros(n_chunks, np.int32)]
        for offset in range(overlap + _CHUNK_SYMBOLS):
            states.append(
                self._step(states[-1], padded[offset::_CHUNK_SYMBOLS][:n_chunks])
            )
        return self._longest[
            np.column_stack(states[overlap + 1 :]).ravel()[: len(symbols)]
        ]

    def with_shorter_endings(self, states: np.ndarray) -> np.ndarray:
        """Return the distinct states of the given phrases and of all phrases that are suffixes of them."""
        matches = [np.unique(states)]
        while len(matches[-1]):
            suffix_states = self._longest[self._fallback[matches[-1]]]
            matches.append(suffix_states[suffix_states != ROOT])
        return np.unique(np.concatenate(matches))
