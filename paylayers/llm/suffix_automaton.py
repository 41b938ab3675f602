"""Suffix automaton over the word sequences of many items.

Its states stand for all word runs that occur in the items. A document streamed through it always
knows the longest run ending at the current word that some item has too.
"""

from __future__ import annotations

from collections.abc import Iterable


class SuffixAutomaton:
    """Finds words of a document that lie in a window of an item.

    A window is ``window`` consecutive words of an item; an item of fewer words, but not none, is
    one window.
    """

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.follow: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.owners: list[set[str]] = [set()]
        kept = [(name, words) for name, words in items if words]
        for _, words in kept:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self._settle(kept)

    def _state(self, length: int, follow: dict[bytes, int], link: int) -> int:
        self.length.append(length)
        self.follow.append(follow)
        self.link.append(link)
        self.owners.append(set())
        return len(self.length) - 1

    def _extend(self, last: int, word: bytes) -> int:
        """State of the run at ``last`` with one more word, adding what is missing."""
        known = self.follow[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.follow[last]:
            self.follow[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.follow[last][word]
            exact = self.length[known] == self.length[last] + 1
            self.link[new] = known if exact else self._split(last, word, known)
        return new

    def _split(self, last: int, word: bytes, known: int) -> int:
        """Take the runs that end ``last`` plus ``word`` out of the longer ones in ``known``."""
        copy = self._state(self.length[last] + 1, dict(self.follow[known]), self.link[known])
        self.link[known] = copy
        while last >= 0 and self.follow[last].get(word) == known:
            self.follow[last][word] = copy
            last = self.link[last]
        return copy

    def _settle(self, items: list[tuple[str, list[bytes]]]) -> None:
        """Prepare, for every state, the window it ends with and the short items it ends with."""
        by_length = sorted(range(len(self.length)), key=self.length.__getitem__)
        self.anchor = [0] * len(by_length)
        for state in by_length:
            if self.length[state] >= self.window:
                link = self.link[state]
                self.anchor[state] = state if self.length[link] < self.window else self.anchor[link]
        whole: dict[int, tuple[int, set[str]]] = {}
        for name, words in items:
            state = 0
            for at, word in enumerate(words, 1):
                state = self.follow[state][word]
                if at >= self.window:
                    self.owners[self.anchor[state]].add(name)
            if len(words) < self.window:
                whole.setdefault(state, (len(words), set()))[1].add(name)
        self.short: list[tuple[tuple[int, set[str]], ...]] = [()] * len(by_length)
        for state in by_length:
            own = (whole[state],) if state in whole else ()
            self.short[state] = own + (self.short[self.link[state]] if state else ())

    def matches(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Merged spans [start, end) of hit words, and the items whose windows occur."""
        follow, link, length, window = self.follow, self.link, self.length, self.window
        spans: list[list[int]] = []
        items: set[str] = set()
        state = matched = 0
        for at, word in enumerate(words):
            target = follow[state].get(word)
            if target is None:
                while state and target is None:
                    state = link[state]
                    matched = length[state]
                    target = follow[state].get(word)
                if target is None:
                    continue
            state = target
            matched += 1
            reach = 0
            if matched >= window:
                reach = window
                items |= self.owners[self.anchor[state]]
            for size, names in self.short[state]:
                if size <= matched:
                    reach = max(reach, size)
                    items |= names
            if reach:
                start = at + 1 - reach
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append([start, at + 1])
        return spans, items
