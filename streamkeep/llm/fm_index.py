"""A compressed full-text index over sequences of numbers, searched for many patterns at once.

The index keeps the Burrows-Wheeler transform of a sequence in a wavelet tree: one bit vector per bit
of the symbols, stored in 64-bit words with a running count each. Backward search narrows the range of
suffixes that begin with a pattern, one symbol at a time from the pattern's end.
"""

from __future__ import annotations

import numpy as np

from streamkeep.llm.suffixes import suffix_array


class BitVector:
    """Bits with a fast count of the ones before a place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, dtype=np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.uint32)]).astype(np.uint32)

    def ones(self, places: np.ndarray) -> np.ndarray:
        word = places >> 6
        below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below).astype(np.int64)


class WaveletTree:
    """Counts of a symbol before a place, in one step per bit of the symbols."""

    def __init__(self, symbols: np.ndarray):
        self.levels, self.zeros = [], []
        for bit in range(max(1, int(symbols.max(initial=0)).bit_length()) - 1, -1, -1):
            bits = (symbols >> bit) & 1
            self.levels.append((bit, BitVector(bits.astype(np.uint8))))
            self.zeros.append(int(len(bits) - bits.sum()))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often symbols[i] occurs before places[i]."""
        begin = np.zeros(len(places), dtype=np.int64)
        for (bit, vector), zeros in zip(self.levels, self.zeros, strict=True):
            one = ((symbols >> bit) & 1) == 1
            a, b = vector.ones(begin), vector.ones(places)
            begin, places = np.where(one, zeros + a, begin - a), np.where(one, zeros + b, places - b)
        return places - begin


class FMIndex:
    """An index over ``symbols``, numbers from 1; 0 separates sequences and matches no pattern."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0).astype(np.int64)
        self.suffixes = suffix_array(symbols)
        self.tree = WaveletTree(symbols[self.suffixes - 1])
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols))])

    def matching_lengths(self, symbols: np.ndarray, ends: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each end the length, up to ``most``, of the longest match that ends there, and its suffix range.

        Only spans that stay inside ``symbols`` are tried.
        """
        low, high = np.zeros(len(ends), dtype=np.int64), np.full(len(ends), len(self.suffixes), dtype=np.int64)
        lengths, going = np.zeros(len(ends), dtype=np.int64), np.arange(len(ends))
        for step in range(1, most + 1):
            going = going[ends[going] >= step]
            symbol = symbols[ends[going] - step]
            known = (symbol > 0) & (symbol < len(self.smaller) - 1)
            going, symbol = going[known], symbol[known]
            a = self.smaller[symbol] + self.tree.rank(symbol, low[going])
            b = self.smaller[symbol] + self.tree.rank(symbol, high[going])
            found = a < b
            going = going[found]
            low[going], high[going], lengths[going] = a[found], b[found], step
        return lengths, low, high
