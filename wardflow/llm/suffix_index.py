"""A searchable index of a vocabulary: the FM-index of its words between delimiters.

All words stand in one text, each closed by a delimiter. The text's suffixes that begin with
a pattern are neighbours in sorted order, so a pattern is an interval of ranks, and one
lookup narrows it to the suffixes with a given character before the pattern. Patterns
therefore grow from right to left; an index of the reversed words reads from left to right.
"""

from __future__ import annotations

import numpy as np

CHUNK = 4096


def characters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in a row, and where each word starts."""
    text = "".join(words)
    starts = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))])
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64), starts


class SuffixIndex:
    """Finds the words of a vocabulary that end in a pattern, or equal it but for one error."""

    def __init__(self, words: list[str]):
        letters, starts = characters(words)
        self.alphabet = np.unique(letters)
        # The delimiter is 0; one more stands before the first word.
        text = np.insert(np.searchsorted(self.alphabet, letters) + 1, starts, 0)
        self.size = text.size
        ranks = _suffix_ranks(text)
        order = np.empty(self.size, np.int64)
        order[ranks] = np.arange(self.size)
        before = text[order - 1]
        # Sorted by character, then by rank: a position here is a rank after one more character.
        self.steps = np.sort(before * (self.size + 1) + np.arange(self.size))
        closes = starts + np.arange(starts.size)
        self.word_at = np.full(self.size, -1, np.int64)
        self.word_at[ranks[closes[:-1]]] = np.arange(len(words))

    def _extended(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = letter * (self.size + 1)
        return np.searchsorted(self.steps, key + low), np.searchsorted(self.steps, key + high)

    def one_error(self, patterns: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pattern and word numbers of all words made by one error in the pattern's first letters.

        The error replaces or deletes one letter; the last ``exact`` letters of each pattern
        stand as they are.
        """
        found = [
            self._search(patterns[at : at + CHUNK], exact[at : at + CHUNK], at) for at in range(0, len(patterns), CHUNK)
        ]
        pairs = np.unique(np.concatenate([np.zeros((0, 2), np.int64), *found]), axis=0)
        return pairs[:, 0], pairs[:, 1]

    def _search(self, patterns: list[str], exact: np.ndarray, offset: int) -> np.ndarray:
        letters, starts = characters(patterns)
        place = np.searchsorted(self.alphabet, letters)
        known = self.alphabet[np.minimum(place, self.alphabet.size - 1)] == letters
        codes = np.where(known, place + 1, self.alphabet.size + 1)
        # A state is a pattern, the letters of it not yet read, and the interval of the rest.
        pattern = np.arange(len(patterns))
        left = np.diff(starts)
        fixed = left - exact
        zero = np.zeros(pattern.size, np.int64)
        low, high = self._extended(zero, zero + self.size, zero)
        erred = []
        while pattern.size:
            open_ = np.flatnonzero((left <= fixed[pattern]) & (left > 0))
            erred.append(np.stack([pattern[open_], left[open_] - 1, low[open_], high[open_]]))
            each = np.repeat(open_, self.alphabet.size)
            other = np.tile(np.arange(self.alphabet.size) + 1, open_.size)
            differs = other != codes[starts[pattern[each]] + left[each] - 1]
            each, other = each[differs], other[differs]
            lows, highs = self._extended(low[each], high[each], other)
            some = lows < highs
            each = each[some]
            erred.append(np.stack([pattern[each], left[each] - 1, lows[some], highs[some]]))
            pattern, left, low, high = self._read(codes, starts, pattern, left, low, high)
        pattern, left, low, high = np.concatenate(erred, axis=1)
        ends = []
        while pattern.size:
            done = left == 0
            first, last = self._extended(low[done], high[done], np.zeros(int(done.sum()), np.int64))
            whole = first < last
            ends.append(np.stack([pattern[done][whole] + offset, self.word_at[first[whole]]], axis=1))
            pattern, left, low, high = self._read(codes, starts, pattern, left, low, high)
        return np.concatenate([np.zeros((0, 2), np.int64), *ends])

    def _read(self, codes, starts, pattern, left, low, high) -> list[np.ndarray]:
        """The states that go on after reading one more letter as it stands."""
        live = left > 0
        pattern, left, low, high = pattern[live], left[live] - 1, low[live], high[live]
        low, high = self._extended(low, high, codes[starts[pattern] + left])
        return [x[low < high] for x in (pattern, left, low, high)]


def _suffix_ranks(text: np.ndarray) -> np.ndarray:
    """Rank of every suffix, by doubling the length over which suffixes are told apart."""
    ranks, span = text, 1
    while True:
        later = np.zeros(text.size, np.int64)
        later[: text.size - span] = ranks[span:] + 1
        keys = ranks * (text.size + 2) + later
        order = np.argsort(keys, kind="stable")
        fresh = np.ones(text.size, bool)
        fresh[1:] = keys[order[1:]] != keys[order[:-1]]
        ranks = np.empty(text.size, np.int64)
        ranks[order] = np.cumsum(fresh) - 1
        if fresh.all() or span >= text.size:
            return ranks
        span *= 2
