"""Generalised suffix automaton for substring matching against a set of token sequences."""

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Suffix automaton built online (Blumer et al., 1985) from sequences of non-negative token ids.

    Each state represents the substrings that share a set of end positions, stored in ``ends`` as
    (sequence index, position). ``longest`` is the length in tokens of the state's longest
    substring, and ``link`` is its suffix link.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]) -> None:
        self.arcs: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        self.ends: list[list[tuple[int, int]]] = [[]]
        last_state = ROOT
        for sequence_index, sequence in enumerate(sequences):
            for position, token in enumerate(sequence):
                last_state = self._extend(last_state, token)
                self.ends[last_state].append((sequence_index, position))
            # Append a unique separator so that matches cannot cross sequence boundaries.
            last_state = self._extend(last_state, -1 - sequence_index)
        for state in sorted(
            range(1, len(self.arcs)), key=self.longest.__getitem__, reverse=True
        ):
            self.ends[self.link[state]] += self.ends[state]

    def matching_statistics(
        self, tokens: Iterable[tuple[int, int]]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (position, state, length) for the longest match ending at each (position, token).

        Every token must occur in the indexed sequences. A gap in the positions resets the match.
        """
        arcs = self.arcs
        link = self.link
        longest = self.longest
        state, length, expected_position = ROOT, 0, 0
        for position, token in tokens:
            if position != expected_position:
                state, length = ROOT, 0
            while token not in arcs[state]:
                state = link[state]
                length = longest[state]
            state = arcs[state][token]
            length = length + 1
            expected_position = position + 1
            yield position, state, length

    def occurrences(
        self, state: int, length: int, min_length: int
    ) -> dict[tuple[int, int], int]:
        """Find where suffixes of a match with at least ``min_length`` tokens occur.

        Returns the longest matching suffix length for each (sequence index, end position).
        """
        match_lengths: dict[tuple[int, int], int] = {}
        while length >= min_length:
            for end in self.ends[state]:
                match_lengths.setdefault(end, length)
            state = self.link[state]
            length = self.longest[state]
        return match_lengths

    def _new_state(self, max_length: int, link: int, arcs: dict[int, int]) -> int:
        self.arcs.append(arcs)
        self.link.append(link)
        self.longest.append(max_length)
        self.ends.append([])
        return len(self.arcs) - 1

    def _extend(self, state: int, token: int) -> int:
        new_state = self._new_state(self.longest[state] + 1, ROOT, {})
        while state >= 0 and token not in self.arcs[state]:
            self.arcs[state][token] = new_state
            state = self.link[state]
        if state < 0:
            return new_state
        target = suffix_state = self.arcs[state][token]
        if self.longest[target] > self.longest[state] + 1:
            suffix_state = self._new_state(
                self.longest[state] + 1, self.link[target], dict(self.arcs[target])
            )
            self.link[target] = suffix_state
            while state >= 0 and self.arcs[state].get(token) == target:
                self.arcs[state][token] = suffix_state
                state = self.link[state]
        self.link[new_state] = suffix_state
        return new_state
