"""A generalized suffix automaton that recognizes every substring of a set of token sequences."""

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Each state represents substrings with the same end positions. State 0 is the empty string."""

    def __init__(self, sequences: Sequence[Sequence[Hashable]]):
        self.lengths = [0]
        self._edges = [{}]
        self._links = [-1]
        prefixes = []
        for sequence_index, sequence in enumerate(sequences):
            state = 0
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                prefixes.append((state, (sequence_index, end)))
        self._places = [[] for _ in self.lengths]
        for state, position in prefixes:
            while state:
                self._places[state].append(position)
                state = self._links[state]

    def matching_statistics(
        self, tokens: Iterable[Hashable], min_length: int = 1
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (end, state, length) for the longest match ending at each token.

        End positions are 1-based. Matches shorter than ``min_length`` are skipped.
        """
        edges = self._edges
        links = self._links
        lengths = self.lengths
        alphabet = self._edges[0]
        state = length = 0
        for end, token in enumerate(tokens, 1):
            if token not in alphabet:
                state = length = 0
                continue
            while token not in edges[state]:
                state = links[state]
                length = lengths[state]
            state, length = edges[state][token], length + 1
            if length >= min_length:
                yield end, state, length

    def occurrences(
        self, state: int, length: int, min_length: int
    ) -> dict[tuple[int, int], int]:
        """Map each (sequence, end) position to the length of the match's longest suffix there."""
        match_lengths = {}
        while length >= min_length:
            for position in self._places[state]:
                match_lengths.setdefault(position, length)
            state = self._links[state]
            length = self.lengths[state]
        return match_lengths

    def _extend(self, last: int, token: Hashable) -> int:
        if token in self._edges[last]:
            return self._exact_successor(last, token)
        new_state = self._add_state(self.lengths[last] + 1, {}, 0)
        state = last
        while state >= 0 and token not in self._edges[state]:
            self._edges[state][token] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: Hashable) -> int:
        """Return the successor exactly one token longer than ``state``, cloning it if needed."""
        target = self._edges[state][token]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._add_state(length, dict(self._edges[target]), self._links[target])
        self._links[target] = clone
        while state >= 0 and self._edges[state].get(token) == target:
            self._edges[state][token] = clone
            state = self._links[state]
        return clone

    def _add_state(self, length: int, edges: dict, link: int) -> int:
        self.lengths.append(length)
        self._edges.append(edges)
        self._links.append(link)
        return len(self.lengths) - 1
