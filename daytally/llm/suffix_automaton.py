"""Cross-parse a text into substrings of a reference text and count the resulting phrases."""

from __future__ import annotations

import numpy as np

# Byte used to pad blocks. The parser ignores it.
PADDING = b"\0"


class CrossParser:
    """Suffix automaton of a reference text, stored as a transition table for vectorized parsing.

    A phrase is extended greedily while the automaton accepts it, that is, while it is a substring
    of the reference. The first mismatching byte starts the next phrase. A byte that never occurs
    in the reference is a phrase of its own.
    """

    def __init__(self, reference: bytes) -> None:
        symbols = [*PADDING, *sorted(set(reference) - set(PADDING))]
        width = len(symbols) + 1
        self._columns = np.full(256, width - 1, np.int32)
        self._columns[symbols] = np.arange(len(symbols))

        # Each entry is twice the next state's row offset, with the low bit set if a phrase starts.
        # State 0 is the state between phrases, so its row is also the fallback on a mismatch.
        states = build_suffix_automaton(reference)
        column_index = self._columns.tolist()
        fallback_row = np.ones(width, np.int32)
        for symbol, target in states[0].items():
            fallback_row[column_index[symbol]] += 2 * width * target
        table = np.tile(fallback_row, (len(states), 1))
        for row, transitions in zip(table[1:], states[1:]):
            for symbol, target in transitions.items():
                row[column_index[symbol]] = 2 * width * target
        table[:, 0] = 2 * width * np.arange(len(states))
        self._table = table.ravel()

    def count_phrases(self, blocks: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of a byte matrix."""
        entry = np.zeros(blocks.shape[1], np.int32)
        phrase_counts = np.zeros_like(entry)
        for symbols in blocks:
            entry = self._table.take((entry >> 1) + self._columns.take(symbols))
            phrase_counts += entry & 1
        return phrase_counts


def build_suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Build the suffix automaton's transitions. Paths from state 0 spell the substrings of `text`."""
    transitions = [{}]
    suffix_link = [-1]
    max_length = [0]

    def add_state(edges: dict[int, int], link: int, length: int) -> int:
        transitions.append(edges)
        suffix_link.append(link)
        max_length.append(length)
        return len(max_length) - 1

    last = 0
    for symbol in text:
        state = last
        last = add_state({}, 0, max_length[last] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = suffix_link[last] = transitions[state][symbol]
        if max_length[target] > max_length[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_link[target], max_length[state] + 1
            )
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_link[state]
    return transitions
