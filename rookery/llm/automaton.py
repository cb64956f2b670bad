"""A word-level generalised suffix automaton over a bounded set of benchmark items."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

Words = Sequence[bytes]


class SuffixAutomaton:
    """Recognises every word n-gram in any of the given sequences (Blumer et al., 1985).

    Each state represents the n-grams that share the same end positions. All are suffixes of the
    longest one, whose length is `depth`. `link` holds the suffix link to the state of the next
    shorter suffix.
    """

    def __init__(self, sequences: Iterable[Words]):
        self.edges: list[dict[bytes, int]] = [{}]
        self.link, self.depth = [-1], [0]
        for words in sequences:
            state = 0
            for word in words:
                state = self._extend(state, word)

    def longest_matches(
        self, words: Words, min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield `(end, state, length)` of the longest match at each end, if `min_length` is met."""
        edges = self.edges
        link = self.link
        depth = self.depth
        vocabulary = edges[0]
        state = length = 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state = length = 0
                continue
            while word not in edges[state]:
                state = link[state]
                length = depth[state]
            state = edges[state][word]
            length += 1
            if length >= min_length:
                yield end, state, length

    def window_states(self, words: Words, size: int) -> Iterator[int]:
        """Yield the state of each `size`-word window of a sequence already in the automaton."""
        state = 0
        for end, word in enumerate(words, 1):
            state = self.edges[state][word]
            while self.depth[self.link[state]] >= size:
                state = self.link[state]
            if end >= size:
                yield state

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.edges[last]:
            return self._split(last, word)
        new_state = self._add_state({}, 0, self.depth[last] + 1)
        while last >= 0 and word not in self.edges[last]:
            self.edges[last][word] = new_state
            last = self.link[last]
        if last >= 0:
            self.link[new_state] = self._split(last, word)
        return new_state

    def _split(self, state: int, word: bytes) -> int:
        """Return the state whose longest n-gram is that of `state` plus `word`; clone if needed."""
        target = self.edges[state][word]
        if self.depth[target] == self.depth[state] + 1:
            return target
        clone = self._add_state(
            dict(self.edges[target]), self.link[target], self.depth[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.edges[state].get(word) == target:
            self.edges[state][word] = clone
            state = self.link[state]
        return clone

    def _add_state(self, edges: dict[bytes, int], link: int, depth: int) -> int:
        self.edges.append(edges)
        self.link.append(link)
        self.depth.append(depth)
        return len(self.depth) - 1


class WindowMatcher:
    """Matches sliding windows of benchmark items, given as `(item_id, words, window_size)`."""

    def __init__(self, items: Sequence[tuple[str | None, Words, int]]):
        self._automaton = automaton = SuffixAutomaton(words for _, words, _ in items)
        self._shortest = min((size for _, _, size in items), default=1)
        self._owners: dict[int, dict[int, set[str | None]]] = {}
        for item_id, words, size in items:
            for state in automaton.window_states(words, size):
                self._owners.setdefault(state, {}).setdefault(size, set()).add(item_id)
        # Map each state to its nearest suffix-link ancestor (or itself) that contains a window.
        self._nearest = [0] * len(automaton.depth)
        for state in sorted(
            range(1, len(automaton.depth)), key=automaton.depth.__getitem__
        ):
            inherited = self._nearest[automaton.link[state]]
            self._nearest[state] = state if state in self._owners else inherited

    def find(self, words: Words) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Return the word span of every window match and the ids of the matched items."""
        spans, windows = [], set()
        for end, state, length in self._automaton.longest_matches(
            words, self._shortest
        ):
            while state := self._nearest[state]:
                for size in self._owners[state]:
                    if size <= length:
                        spans.append((end - size, end))
                        windows.add((state, size))
                state = self._automaton.link[state]
        return spans, set().union(
            *(self._owners[state][size] for state, size in windows)
        )
