"""Monotone integer sequences in about two bits more than their mean gap needs, searched many values at once."""

from __future__ import annotations

import numpy as np

U = np.uint64
ONE, FULL = U(1), U(2**64 - 1)


def _nth_bit(words: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Position of the n-th set bit of each word, from 0, by halving."""
    at = np.zeros(len(words), np.int64)
    n, words = n.copy(), words.copy()
    for half in (32, 16, 8, 4, 2, 1):
        below = np.bitwise_count(words & U((1 << half) - 1)).astype(np.int64)
        up = n >= below
        n -= np.where(up, below, 0)
        at += np.where(up, half, 0)
        words = np.where(up, words >> U(half), words)
    return at


class EliasFano:
    """High parts of the values in unary, low parts side by side in ``low_bits`` each."""

    def __init__(self, count: int, low_bits: int, high: np.ndarray, low: np.ndarray):
        self.count, self.low_bits, self.high, self.low = count, low_bits, high, low
        ones = np.bitwise_count(high).astype(np.int64)
        self.ones = np.concatenate([[0], np.cumsum(ones)])
        self.zeros = np.arange(len(high) + 1) * 64 - self.ones

    @classmethod
    def build(cls, values: np.ndarray, universe: int) -> EliasFano:
        """``values`` never fall and lie below ``universe``."""
        count = len(values)
        bits = max(0, int(universe // max(count, 1)).bit_length() - 1)
        size = count + (universe >> bits) + 1
        high = np.zeros(-(-size // 64) * 64, bool)
        high[(values >> U(bits)).astype(np.int64) + np.arange(count)] = True
        low, at = np.zeros(count * bits // 64 + 2, U), np.arange(count, dtype=U) * U(bits)
        if bits:
            part, word, shift = values & U((1 << bits) - 1), (at >> U(6)).astype(np.int64), at & U(63)
            np.bitwise_or.at(low, word, part << shift)
            over = shift + U(bits) > U(64)
            np.bitwise_or.at(low, word[over] + 1, part[over] >> (U(64) - shift[over]))
        return cls(count, bits, np.packbits(high, bitorder="little").view(U), low)

    def _lows(self, i: np.ndarray) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(len(i), U)
        at = i.astype(U) * U(self.low_bits)
        word, shift = (at >> U(6)).astype(np.int64), at & U(63)
        value = self.low[word] >> shift
        over = shift > 0
        value[over] |= self.low[word[over] + 1] << (U(64) - shift[over])
        return value & U((1 << self.low_bits) - 1)

    def get(self, i: np.ndarray) -> np.ndarray:
        """The i-th values."""
        word = np.searchsorted(self.ones, i, side="right") - 1
        at = word * 64 + _nth_bit(self.high[word], i - self.ones[word])
        return (at - i).astype(U) << U(self.low_bits) | self._lows(i)

    def _after_zero(self, n: np.ndarray) -> np.ndarray:
        """How many values have a high part below ``n``."""
        word = np.searchsorted(self.zeros, n - 1, side="right") - 1
        at = word * 64 + _nth_bit(~self.high[word], n - 1 - self.zeros[word])
        return np.where(n > 0, at - n + 1, 0)

    def successor(self, x: np.ndarray, start: np.ndarray | int = 0, stop: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Place of the first value of at least x between ``start`` and ``stop``, and whether it equals x."""
        high = (x >> U(self.low_bits)).astype(np.int64)
        lo, hi = np.maximum(self._after_zero(high), start), self._after_zero(high + 1)
        hi = np.maximum(lo, hi if stop is None else np.minimum(hi, stop))
        low, end = x & U((1 << self.low_bits) - 1), hi.copy()
        while len(open_ := np.flatnonzero(lo < hi)):
            middle = (lo[open_] + hi[open_]) // 2
            less = self._lows(middle) < low[open_]
            lo[open_[less]], hi[open_[~less]] = middle[less] + 1, middle[~less]
        found = lo < end
        found[found] = self._lows(lo[found]) == low[found]
        return lo, found

    def parts(self) -> list[np.ndarray]:
        return [np.array([self.count, self.low_bits, len(self.high), len(self.low)], U), self.high, self.low]

    @classmethod
    def read(cls, words: np.ndarray) -> tuple[EliasFano, np.ndarray]:
        """The sequence at the start of ``words``, and the words behind it."""
        count, bits, high, low = words[:4].astype(int).tolist()
        return cls(count, bits, words[4:4 + high], words[4 + high:4 + high + low]), words[4 + high + low:]
