"""An Aho-Corasick automaton over word IDs, stored in flat arrays so that it can be broadcast.

See Aho and Corasick, "Efficient string matching: an aid to bibliographic search", 1975.
"""

from __future__ import annotations

import numpy as np

ROOT = 0
# ID for out-of-vocabulary words, which appear in no pattern.
UNKNOWN = -1
BYTES_PER_STATE = 16
# Long sequences are split into lanes of this many words, and each vectorized step advances all lanes.
LANE_WORDS = 128


def _encode_transition(states: np.ndarray, words: np.ndarray) -> np.ndarray:
    return states.astype(np.int64) << 32 | words


class AhoCorasick:
    """Automaton matching the slices of ``words`` given by ``starts`` and ``lengths``. Patterns must be non-empty.

    States are numbered in breadth-first order, so ``edges`` (each state's encoded parent and input word) is sorted.
    ``failure`` links each state to its longest proper suffix, and ``output`` to its longest suffix that is a complete
    pattern. ``finals`` holds each pattern's final state; identical patterns share the same one.
    """

    def __init__(
        self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        self.finals = np.full(len(starts), ROOT, np.int32)
        levels, self.level_ends = [np.array([-1])], [1]
        for depth in range(lengths.max(initial=0)):
            active = lengths > depth
            edges, children = np.unique(
                _encode_transition(self.finals[active], words[starts[active] + depth]),
                return_inverse=True,
            )
            self.finals[active] = self.level_ends[-1] + children
            levels.append(edges)
            self.level_ends.append(self.level_ends[-1] + len(edges))
        self.edges = np.concatenate(levels)

        self.failure, self.output = np.full((2, len(self.edges)), ROOT, np.int32)
        self.output[self.finals] = self.finals
        for edges, end in zip(levels[2:], self.level_ends[2:]):
            level = slice(end - len(edges), end)
            self.failure[level] = self._step(
                self.failure[edges >> 32], edges & 2**32 - 1
            )
            self.output[level] = np.maximum(
                self.output[level], self.output[self.failure[level]]
            )

    def _step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state by its word, following failure links until a transition exists or the root is reached."""
        next_states = np.full(len(states), ROOT, np.int32)
        pending = np.flatnonzero(words != UNKNOWN)
        states = states[pending]
        while len(pending):
            edge_keys = _encode_transition(states, words[pending])
            children = self.edges.searchsorted(edge_keys)
            has_edge = self.edges.take(children, mode="clip") == edge_keys
            next_states[pending[has_edge]] = children[has_edge]
            needs_fallback = ~has_edge & (states != ROOT)
            pending = pending[needs_fallback]
            states = self.failure[states[needs_fallback]]
        return next_states

    def lengths(self, states: np.ndarray) -> np.ndarray:
        """Return the depth of each state, in words from the root."""
        return np.searchsorted(self.level_ends, states, "right")

    def matches(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the exclusive end position and the final state of every pattern match."""
        # A state depends on at most the longest pattern's length in words, so lanes overlap by that length.
        overlap = len(self.level_ends) - 1
        lane_starts = np.arange(0, len(words), LANE_WORDS)
        padded = np.pad(words, (overlap, LANE_WORDS), constant_values=UNKNOWN)
        state_history = [np.full(len(lane_starts), ROOT, np.int32)]
        for offset in range(overlap + LANE_WORDS):
            state_history.append(
                self._step(state_history[-1], padded[lane_starts + offset])
            )

        states = np.column_stack(state_history[-LANE_WORDS:]).ravel()
        ends = [np.arange(len(states)) + 1]
        final_states = []
        while not final_states or len(states):
            matched = self.output[states]
            ends.append(ends[-1][matched != ROOT])
            final_states.append(matched[matched != ROOT])
            states = self.failure[final_states[-1]]
        return np.concatenate(ends[1:]), np.concatenate(final_states)
