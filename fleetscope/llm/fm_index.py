"""An FM-index in numpy: the Burrows-Wheeler transform in a wavelet tree with packed bits."""

from __future__ import annotations

import numpy as np

from fleetscope.llm.suffix_arrays import suffix_array


class WaveletTree:
    """Counts of any symbol in any prefix of a sequence, from one packed bit row per level.

    The levels are laid out as in a wavelet matrix: each sorts the sequence stably by one
    bit, highest first, so a level needs no borders between its nodes.
    """

    def __init__(self, sequence: np.ndarray):
        self.levels = max(1, int(sequence.max(initial=0)).bit_length())
        self.words, self.ranks, self.zeros = [], [], []
        for level in reversed(range(self.levels)):
            bits = ((sequence >> level) & 1).astype(bool)
            words = np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64, dtype=bool)), bitorder="little").view(np.uint64)
            self.words.append(words)
            self.ranks.append(np.append(0, np.cumsum(np.bitwise_count(words), dtype=np.int64)).astype(np.int32))
            self.zeros.append(int(len(bits) - bits.sum()))
            sequence = np.concatenate([sequence[~bits], sequence[bits]])

    def count(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each end."""
        starts = np.zeros_like(ends)
        for i, level in enumerate(reversed(range(self.levels))):
            ones = ((symbols >> level) & 1).astype(bool)
            starts, ends = (np.where(ones, self.zeros[i] + r, p - r) for p in (starts, ends) for r in (self._ones(i, p),))
        return ends - starts

    def _ones(self, level: int, ends: np.ndarray) -> np.ndarray:
        word = ends >> 6
        below = (np.uint64(1) << (ends & 63).astype(np.uint64)) - np.uint64(1)
        return self.ranks[level][word].astype(np.int64) + np.bitwise_count(self.words[level][word] & below)


class FMIndex:
    """Backward search over passages of integer symbols (1 and up), with each passage's document."""

    def __init__(self, text: np.ndarray, offsets: np.ndarray, docs: np.ndarray, window: int):
        # Every passage ends in a mark of its own, lower than any symbol, so that suffixes never run on.
        passages = len(docs)
        at = np.arange(len(text)) + np.repeat(np.arange(passages), np.diff(offsets))
        marked = np.zeros(len(text) + passages, dtype=np.int64)
        marked[at] = text + passages
        marks = offsets[1:] + np.arange(passages)
        marked[marks] = np.arange(passages)
        order = suffix_array(marked)
        symbols = np.zeros(len(marked), dtype=np.int64)
        symbols[at] = text
        self.before = WaveletTree(symbols[order - 1])
        self.lower = np.append(0, np.cumsum(np.bincount(symbols, minlength=int(symbols.max(initial=0)) + 1)))
        owner = np.repeat(docs, np.diff(offsets) + 1)[order]
        # Suffixes that agree in a whole window are neighbours; where each such group begins and ends.
        rank = np.zeros(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        self.group, self.first_doc = self._groups(order, marked, owner, window)
        self.begin = np.append(np.flatnonzero(np.append(True, self.group[1:] != self.group[:-1])), len(order))

    @staticmethod
    def _groups(order: np.ndarray, marked: np.ndarray, owner: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
        same = np.ones(len(order) - 1, dtype=bool)
        padded = np.append(marked, np.arange(-window, 0))
        for i in range(window):
            left = np.flatnonzero(same)
            same[left] = padded[order[left] + i] == padded[order[left + 1] + i]
        group = np.append(0, np.cumsum(~same))
        return group, np.minimum.reduceat(owner, np.flatnonzero(np.append(True, ~same)))

    def extend(self, low: np.ndarray, high: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the suffixes that begin with each symbol, followed by what ``low`` to ``high`` begin with."""
        base = self.lower[symbols]
        return base + self.before.count(symbols, low), base + self.before.count(symbols, high)


def earlier_windows(window: int):
    """An index of word passages that streams every passage back through the FM-index of its shard.

    Matching statistics: going backwards, each step adds a word to the match and, once it is
    longer than a window, widens it to all suffixes that agree in a window. A match of
    full length whose earliest document comes before the passage's own is shared.
    """

    def index(text: np.ndarray, offsets: np.ndarray, docs: np.ndarray) -> np.ndarray:
        shared = np.zeros(len(text), dtype=bool)
        if not len(text):
            return shared
        codes = np.unique(text, return_inverse=True)[1].astype(np.int64) + 1
        fm = FMIndex(codes, offsets, docs, window)
        rows = np.arange(len(docs))
        at, matched = offsets[1:] - 1, np.zeros(len(docs), dtype=np.int64)
        low, high = np.zeros(len(docs), dtype=np.int64), np.full(len(docs), len(text) + len(docs))
        while True:
            left = at >= offsets[rows]
            rows, at, matched, low, high = (x[left] for x in (rows, at, matched, low, high))
            if not len(rows):
                return shared
            low, high = fm.extend(low, high, codes[at])
            matched += 1
            full = np.flatnonzero(matched >= window)
            group = fm.group[low[full]]
            low[full], high[full] = fm.begin[group], fm.begin[group + 1]
            shared[at[full]] = fm.first_doc[group] < docs[rows[full]]
            at = at - 1

    return index
