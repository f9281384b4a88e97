"""A generalized suffix automaton that accepts exactly the substrings of a set of token sequences."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Suffix automaton in which each state represents the substrings with the same set of end positions.

    State 0 is the empty string. ``longest[state]`` is the length of the state's longest substring, and ``link[state]``
    is its suffix link: the state of the longest suffix with more end positions. There are fewer than two states per
    token.
    """

    def __init__(self, sequences: Sequence[Sequence[Hashable]]) -> None:
        self.moves: list[dict[Hashable, int]] = [{}]
        self.link, self.longest = [-1], [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

    def _add(
        self, transitions: dict[Hashable, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1

    def _exact_target(self, state: int, token: Hashable) -> int:
        """Follow an existing transition, cloning the target state if it also represents longer substrings."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        self.link[target] = clone = self._add(
            dict(self.moves[target]), self.link[target], self.longest[state] + 1
        )
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token], state = clone, self.link[state]
        return clone

    def _extend(self, state: int, token: Hashable) -> int:
        if token in self.moves[state]:
            return self._exact_target(state, token)
        new_state = self._add({}, 0, self.longest[state] + 1)
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token], state = new_state, self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_target(state, token)
        return new_state

    def matching_statistics(
        self, tokens: Iterable[Hashable]
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring that ends at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self.moves[state]:
                state = self.link[state]
                length = self.longest[state]
            if token in self.moves[state]:
                state = self.moves[state][token]
                length = length + 1
            yield state, length

    def suffix_states(self, length: int) -> list[int]:
        """Map each state with a substring of at least ``length`` tokens to the state of its ``length``-token suffix."""
        states = list(range(len(self.link)))
        for state in sorted(states[1:], key=self.longest.__getitem__):
            if self.longest[self.link[state]] >= length:
                states[state] = states[self.link[state]]
        return states
