"""A compact two-level n-gram trie: words, and for each word the words that follow it.

The followers of all words form one increasing sequence, because each is stored
relative to its context: context * words + follower. Elias-Fano coding keeps such a
sequence in a few bits a value and still finds any value directly. Probabilities
are kept as one byte each, an entry of a table of 256 values.
"""

from __future__ import annotations

import numpy as np


# For each byte and k from 0: where its k-th one stands, from the left.
_ONES = np.array([(np.flatnonzero(np.unpackbits(np.uint8(byte))).tolist() + [0] * 8)[:8] for byte in range(256)])


class EliasFano:
    """A strictly increasing sequence of numbers below ``universe``: low bits as they are, high bits in unary."""

    def __init__(self, values: np.ndarray, universe: int):
        self.shift = max(0, (universe // max(1, len(values))).bit_length() - 1)
        kind = np.uint8 if self.shift <= 8 else np.uint16 if self.shift <= 16 else np.uint32 if self.shift <= 32 \
            else np.uint64
        self.low = (values & ((1 << self.shift) - 1)).astype(kind)
        ones = (values >> self.shift) + np.arange(len(values))
        bits = np.zeros(-(-((universe >> self.shift) + len(values) + 2) // 64) * 64, bool)
        bits[ones] = True
        self.high = np.packbits(bits).reshape(-1, 8)
        self.zeros = np.concatenate([[0], np.cumsum(64 - bits.reshape(-1, 64).sum(axis=1))])

    def _zero(self, k: np.ndarray) -> np.ndarray:
        """Where the k-th zero (from 0) stands."""
        word = np.searchsorted(self.zeros, k, "right") - 1
        rest = k - self.zeros[word]
        zeros = ~self.high[word]
        count = np.bitwise_count(zeros)
        up_to = np.cumsum(count, axis=1, dtype=np.uint8)
        byte = (up_to > rest[:, None]).argmax(axis=1)
        row = np.arange(len(k))
        return word * 64 + byte * 8 + _ONES[zeros[row, byte], rest - (up_to[row, byte] - count[row, byte])]

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value in the sequence, -1 where it is missing."""
        out = np.full(len(values), -1)
        for first in range(0, len(values), 1 << 16):
            part = values[first:first + (1 << 16)]
            bucket = part >> self.shift
            start = np.where(bucket > 0, self._zero(np.maximum(bucket - 1, 0)) + 1 - bucket, 0)
            end = self._zero(bucket) - bucket
            low = (part & ((1 << self.shift) - 1)).astype(self.low.dtype)
            high = end.copy()
            open_ = np.flatnonzero(start < high)
            while len(open_):  # halve what is left of each bucket
                middle = (start[open_] + high[open_]) // 2
                less = self.low[middle] < low[open_]
                start[open_[less]] = middle[less] + 1
                high[open_[~less]] = middle[~less]
                open_ = open_[start[open_] < high[open_]]
            inside = np.flatnonzero(start < end)
            hit = inside[self.low[start[inside]] == low[inside]]
            out[first + hit] = start[hit]
        return out


class Trie:
    """Log-probabilities of words after a context word; ``context`` and ``follower`` are word numbers."""

    def __init__(self, words: int, context: np.ndarray, follower: np.ndarray, log_probability: np.ndarray):
        self.words = words
        value = context * words + follower
        order = np.argsort(value)
        self.followers = EliasFano(value[order], max(1, words * words))
        self.table = np.unique(np.quantile(log_probability, np.linspace(0, 1, 256))) if len(value) else np.zeros(1)
        middle = (self.table[1:] + self.table[:-1]) / 2
        self.codes = np.searchsorted(middle, log_probability[order]).astype(np.uint8)

    def log_probability(self, context: np.ndarray, follower: np.ndarray) -> np.ndarray:
        """NaN where the trie has no such pair."""
        at = self.followers.find(context * self.words + follower)
        found = at >= 0
        out = np.full(len(at), np.nan)
        out[found] = self.table[self.codes[at[found]]]
        return out
