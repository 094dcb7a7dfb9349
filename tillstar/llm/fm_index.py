"""A compressed full-text index of word sequences.

The index keeps the Burrows-Wheeler transform of its texts in a wavelet matrix: one
packed bit per word and level, with running counts.  Backward search then finds a
phrase from its last word to its first, for many phrases at once.
"""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """A sequence of small numbers that can count any of them up to any place."""

    def __init__(self, symbols: np.ndarray, kinds: int):
        self.levels = []
        for level in reversed(range(max(1, (kinds - 1).bit_length()))):
            ones = (symbols >> level & 1).astype(bool)
            padded = np.zeros((len(symbols) // 64 + 1) * 64, dtype=bool)
            padded[: len(symbols)] = ones
            bits = np.packbits(padded, bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)[:-1]])
            self.levels.append((level, bits, before, len(symbols) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        every = np.arange(kinds)
        self.start = self._down(every, np.zeros(kinds, dtype=np.int64))

    def _down(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for level, bits, before, zeros in self.levels:
            word = places >> 6
            below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(bits[word] & below)
            places = np.where(symbols >> level & 1, zeros + ones, places - ones)
        return places

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its place."""
        return self._down(symbols, places) - self.start[symbols]


class FMIndex:
    """An index of texts in which phrases of up to ``longest`` words can be found.

    ``words`` are the hashes of all texts' words, one text after the other, and
    ``lengths`` says how many each has.  Texts are sorted only as far as the longest
    phrase reaches.
    """

    def __init__(self, words: np.ndarray, lengths: np.ndarray, longest: int):
        self.vocabulary, ids = np.unique(words, return_inverse=True)
        text = np.zeros(len(words) + len(lengths), dtype=np.int64)  # 0 ends each text
        text[np.arange(len(words)) + np.repeat(np.arange(len(lengths)), lengths)] = ids + 1
        kinds = len(self.vocabulary) + 1
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=kinds))])
        self.tree = WaveletMatrix(text[self._order(text, longest) - 1], kinds)

    @staticmethod
    def _order(text: np.ndarray, depth: int) -> np.ndarray:
        """Places of the text sorted by the ``depth`` words from there on, at least."""
        rank, reach, order = text, 1, np.argsort(text)
        while reach < depth:
            key = rank * (int(rank.max()) + 1) + np.roll(rank, -reach)
            order = np.argsort(key)
            steps = np.diff(key[order], prepend=key[order[:1]]) != 0
            rank = np.empty_like(order)
            rank[order] = np.cumsum(steps)
            reach *= 2
        return order

    def find(self, words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        """Where the phrases of ``length`` words from ``starts`` stand in the sorted texts.

        Equal phrases have equal places; -1 is a phrase that no text holds.
        """
        ids = np.searchsorted(self.vocabulary, words)
        known = self.vocabulary[np.minimum(ids, len(self.vocabulary) - 1)] == words
        ids = np.where(known, ids + 1, 0)
        found = np.full(len(starts), -1, dtype=np.int64)
        open_ = np.arange(len(starts))
        low = np.zeros(len(starts), dtype=np.int64)
        high = np.full(len(starts), self.first[-1], dtype=np.int64)
        for step in reversed(range(length)):
            symbol = ids[starts[open_] + step]
            bounds = self.tree.rank(np.concatenate([symbol, symbol]), np.concatenate([low, high]))
            low, high = self.first[symbol] + bounds[: len(symbol)], self.first[symbol] + bounds[len(symbol) :]
            alive = (high > low) & (symbol > 0)
            if not alive.all():
                open_, low, high = open_[alive], low[alive], high[alive]
        found[open_] = low
        return found
