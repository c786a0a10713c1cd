"""Suffix automaton for finding word sequences that occur at least twice in a set of passages."""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """Each state's transitions, suffix link, maximum length, and whether its substrings repeat."""

    edges: list[dict]
    link: list[int]
    length: list[int]
    repeated: list[bool]

    def matching_statistics(self, words: Iterable[Hashable]) -> Iterator[int]:
        """Yield the length of the longest match ending at each word that occurs at least twice."""
        edges, link, length, repeated = self
        state = match_length = 0
        for word in words:
            while state and word not in edges[state]:
                state = link[state]
                match_length = length[state]
            if state := edges[state].get(word, 0):
                match_length += 1
            yield match_length if repeated[state] else length[link[state]]

    def maximal_spans(
        self, words: Iterable[Hashable], min_length: int
    ) -> list[tuple[int, int]]:
        """Return merged (first, end) spans of repeated matches of at least ``min_length`` words."""
        spans = []
        for end, match_length in enumerate(self.matching_statistics(words), 1):
            if match_length < min_length:
                continue
            if spans and spans[-1][1] >= end - match_length:
                spans[-1] = (spans[-1][0], end)
            else:
                spans.append((end - match_length, end))
        return spans


def build_automaton(
    passages: Iterable[tuple[Sequence[Hashable], int]],
) -> SuffixAutomaton:
    """Build an automaton from (words, count) pairs in linear time. Matches never cross passages."""
    edges, link, length, repeated = automaton = SuffixAutomaton([{}], [-1], [0], [True])
    last = 0
    for passage_index, (words, count) in enumerate(passages):
        for word in (*words, (None, passage_index)):
            state, last = last, len(edges)
            edges.append({})
            link.append(0)
            length.append(length[state] + 1)
            repeated.append(count > 1)
            while state >= 0 and word not in edges[state]:
                edges[state][word] = last
                state = link[state]
            if state < 0:
                continue
            next_state = edges[state][word]
            if length[next_state] == length[state] + 1:
                link[last], repeated[next_state] = next_state, True
                continue
            clone = len(edges)
            edges.append(edges[next_state].copy())
            link.append(link[next_state])
            length.append(length[state] + 1)
            repeated.append(True)
            link[last] = link[next_state] = clone
            while state >= 0 and edges[state][word] == next_state:
                edges[state][word] = clone
                state = link[state]
    return automaton
