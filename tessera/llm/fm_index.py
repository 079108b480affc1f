"""An FM-index over a sequence of integers: finds every place of many short patterns without reading the sequence."""

from __future__ import annotations

import numpy as np

SAMPLE = 16


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes in order. ``text`` has numbers of at least 0; its end sorts before any number."""
    n = len(text)
    bits = int(text.max(initial=0) + 1).bit_length()
    step = max(1, 62 // bits)
    padded = np.concatenate([text + 1, np.zeros(step, np.int64)])
    key = np.zeros(n, np.int64)
    for i in range(step):
        key = key << bits | padded[i : i + n]
    order = np.argsort(key)
    rank, todo, keys = np.zeros(n + 1, np.int64), np.arange(n), key[order]
    while len(todo):
        first = np.ones(len(todo), bool)
        first[1:] = (keys[1:] != keys[:-1])
        begin = np.maximum.accumulate(np.where(first, todo, 0))
        rank[order[todo]] = begin + 1
        alone = first & np.append(first[1:], True)
        todo, begin = todo[~alone], begin[~alone]
        after = rank[np.minimum(order[todo] + step, n)]
        keys = begin * (n + 2) + after
        best = np.argsort(keys)
        order[todo], keys = order[todo[best]], keys[best]
        step *= 2
    return order


class FMIndex:
    """Ranks come from a wavelet tree, places from every 16th suffix position and steps back from the others."""

    def __init__(self, text: np.ndarray) -> None:
        # a number below all others ends the text
        text = np.append(text.astype(np.int64) + 1, 0)
        order = np.append(len(text) - 1, suffix_array(text[:-1]))
        self.last = text[order - 1]
        counts = np.bincount(text)
        self.first = np.cumsum(counts) - counts
        self.ones, self.zeros, level = [], [], self.last
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            one = (level >> bit & 1).astype(bool)
            self.ones.append(np.concatenate([[0], np.cumsum(one)]).astype(np.int32))
            self.zeros.append(len(text) - self.ones[-1][-1])
            level = np.concatenate([level[~one], level[one]])
        self.base = self._down(np.arange(len(counts)), np.zeros(len(counts), np.int64))
        sampled = order % SAMPLE == 0
        self.sampled, self.places = np.concatenate([[0], np.cumsum(sampled)]).astype(np.int32), order[sampled].astype(np.int32)

    def _down(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in zip(range(len(self.ones) - 1, -1, -1), self.ones, self.zeros):
            before = ones[rows]
            rows = np.where(symbols >> bit & 1, zeros + before, rows - before)
        return rows

    def _back(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes before ``rows`` lie once they begin with the symbols."""
        return self.first[symbols] + self._down(symbols, rows) - self.base[symbols]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pattern numbers and places of all occurrences. ``patterns``: rows of equal length; -1 occurs nowhere."""
        known = np.flatnonzero(((patterns >= 0) & (patterns + 1 < len(self.first))).all(1))
        low, high = np.zeros(len(known), np.int64), np.full(len(known), len(self.last))
        for column in range(patterns.shape[1] - 1, -1, -1):
            symbols = patterns[known, column] + 1
            low, high = self._back(symbols, low), self._back(symbols, high)
            found = low < high
            known, low, high = known[found], low[found], high[found]
        size = high - low
        rows = np.repeat(low - (np.cumsum(size) - size), size) + np.arange(size.sum())
        return np.repeat(known, size), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        places, open_, steps = np.zeros(len(rows), np.int64), np.arange(len(rows)), 0
        while len(open_):
            at = self.sampled[rows]
            done = self.sampled[rows + 1] > at
            places[open_[done]] = self.places[at[done]] + steps
            open_, rows, steps = open_[~done], rows[~done], steps + 1
            rows = self._back(self.last[rows], rows)
        return places
