"""A generalised suffix automaton over word sequences (Blumer et al., 1985)."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple


class Match(NamedTuple):
    """A match of ``length`` words at ``start`` in a text and at ``offset`` in a ``template``."""

    template: int
    start: int
    offset: int
    length: int


class SuffixAutomaton:
    """Recognises every contiguous word sequence that occurs in any of the templates."""

    def __init__(self, templates: Iterable[Sequence[Hashable]]) -> None:
        self._next: list[dict[Hashable, int]] = [{}]
        self._link, self._longest = [-1], [0]
        prefixes = []
        for template_id, words in enumerate(templates):
            state = 0
            for end, word in enumerate(words, 1):
                state = self._extend(state, word)
                prefixes.append((state, template_id, end))
        # The endpos set of each state, as (template id, end position) pairs.
        self._ends: list[set[tuple[int, int]]] = [set() for _ in self._next]
        for state, template_id, end in prefixes:
            while state > 0:
                self._ends[state].add((template_id, end))
                state = self._link[state]

    def matching_statistics(
        self, words: Iterable[Hashable]
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest template match ending at each word."""
        state = length = 0
        for word in words:
            while state and word not in self._next[state]:
                state = self._link[state]
                length = self._longest[state]
            if word in self._next[state]:
                state = self._next[state][word]
                length = length + 1
            yield state, length

    def maximal_matches(
        self, words: Iterable[Hashable], min_length: int
    ) -> list[Match]:
        """Return all matches of at least ``min_length`` words that cannot be extended either way."""
        lengths: dict[tuple[int, int, int], int] = {}
        for text_end, (state, length) in enumerate(self.matching_statistics(words), 1):
            seen_ends: set[tuple[int, int]] = set()
            while length >= min_length:
                for template_id, end in self._ends[state] - seen_ends:
                    lengths[template_id, text_end - length, end - length] = length
                seen_ends = self._ends[state]
                state = self._link[state]
                length = self._longest[state]
        return [Match(*position, length) for position, length in lengths.items()]

    def _extend(self, last_state: int, word: Hashable) -> int:
        if word in self._next[last_state]:
            return self._exactly_after(last_state, word)
        new_state = self._add(self._longest[last_state] + 1, 0, {})
        state = last_state
        while state >= 0 and word not in self._next[state]:
            self._next[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exactly_after(state, word)
        return new_state

    def _exactly_after(self, state: int, word: Hashable) -> int:
        """Find or clone the state whose longest sequence is that of ``state`` plus ``word``."""
        target = self._next[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add(
            self._longest[state] + 1, self._link[target], dict(self._next[target])
        )
        self._link[target] = clone
        while state >= 0 and self._next[state].get(word) == target:
            self._next[state][word] = clone
            state = self._link[state]
        return clone

    def _add(
        self, max_length: int, suffix_link: int, transitions: dict[Hashable, int]
    ) -> int:
        self._longest.append(max_length)
        self._link.append(suffix_link)
        self._next.append(transitions)
        return len(self._next) - 1
