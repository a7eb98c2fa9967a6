"""A generalised suffix automaton (Blumer et al., 1985) over sequences of tokens."""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple


class Match(NamedTuple):
    """A match of ``length`` tokens, at ``start`` in the query and ``offset`` in ``sequence``."""

    start: int
    length: int
    sequence: int
    offset: int


class SuffixAutomaton:
    """Recognises every substring of ``sequences``, using at most two states per token."""

    def __init__(self, sequences: Iterable[Sequence[Hashable]]) -> None:
        self._next: list[dict] = [{}]
        self._link = [-1]
        self._longest = [0]
        prefixes = []
        for sequence_id, sequence in enumerate(sequences):
            state = 0
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                prefixes.append((state, sequence_id, end))
        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._next]
        for state, sequence_id, end in prefixes:
            while state > 0:
                self._ends[state].append((sequence_id, end))
                state = self._link[state]

    def matching_statistics(
        self, tokens: Iterable[Hashable]
    ) -> Iterator[tuple[int, int]]:
        """Yield the length and state of the longest indexed substring ending at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self._next[state]:
                state = self._link[state]
                length = self._longest[state]
            if token in self._next[state]:
                state = self._next[state][token]
                length = length + 1
            yield length, state

    def long_matches(
        self, tokens: Iterable[Hashable], min_length: int
    ) -> Iterator[Match]:
        """Yield all maximal exact matches of at least ``min_length`` tokens."""
        open_matches: dict[tuple[int, int], int] = {}
        for position, (length, state) in enumerate(
            self.matching_statistics([*tokens, object()])
        ):
            current_matches = {}
            if length >= min_length:
                while self._longest[self._link[state]] >= min_length:
                    state = self._link[state]
                for sequence_id, end in self._ends[state]:
                    key = sequence_id, position + 1 - end
                    current_matches[key] = open_matches.pop(
                        key, position + 1 - min_length
                    )
            for (sequence_id, shift), start in open_matches.items():
                yield Match(start, position - start, sequence_id, start - shift)
            open_matches = current_matches

    def _extend(self, last_state: int, token: Hashable) -> int:
        if token in self._next[last_state]:
            return self._exact_successor(last_state, token)
        new_state = self._add_state({}, 0, self._longest[last_state] + 1)
        state = last_state
        while state >= 0 and token not in self._next[state]:
            self._next[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: Hashable) -> int:
        """Return the state whose longest string is that of ``state`` followed by ``token``.

        Clones the transition's target state if necessary.
        """
        target = self._next[state][token]
        max_length = self._longest[state] + 1
        if self._longest[target] == max_length:
            return target
        clone = self._add_state(
            dict(self._next[target]), self._link[target], max_length
        )
        self._link[target] = clone
        while state >= 0 and self._next[state].get(token) == target:
            self._next[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(self, transitions: dict, suffix_link: int, max_length: int) -> int:
        self._next.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._next) - 1
