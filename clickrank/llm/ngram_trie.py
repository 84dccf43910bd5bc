"""A two-level n-gram trie in Elias-Fano form, searched many keys at a time."""

from __future__ import annotations

import mmap

import numpy as np


def _mapped(values: np.ndarray) -> np.ndarray:
    """``values`` moved to an anonymous memory map, outside Python's heap; pages go back when it is dropped."""
    room = np.frombuffer(mmap.mmap(-1, max(1, values.nbytes)), values.dtype, len(values))
    room[:] = values
    return room


class EliasFano:
    """A sorted sequence of numbers below ``universe``, in about ``2 + log2(universe / n)`` bits each.

    The low bits of each number are packed side by side; the high bits are a
    bitmap with a one for each number and a zero at the end of each group of
    numbers with the same high part.
    """

    def __init__(self, values: np.ndarray, universe: int) -> None:
        self.size = len(values)
        self.low_bits = max(0, (universe // max(1, self.size)).bit_length() - 1)
        values = values.astype(np.uint64)
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        ones = high + np.arange(self.size)
        bits = np.zeros((self.size + (universe >> self.low_bits) + 65) // 64 * 64 + 64, np.uint8)
        bits[ones] = 1
        self.high = _mapped(np.packbits(bits, bitorder="little").view(np.uint64))
        zeros = 64 - np.bitwise_count(self.high).astype(np.int64)
        self.zeros_before = _mapped(np.cumsum(zeros) - zeros)
        low = values & np.uint64((1 << self.low_bits) - 1)
        packed = np.zeros(self.size * self.low_bits // 64 + 2, np.uint64)
        start = np.arange(self.size, dtype=np.uint64) * np.uint64(self.low_bits)
        word, shift = (start >> np.uint64(6)).astype(np.int64), start & np.uint64(63)
        if self.low_bits:
            np.bitwise_or.at(packed, word, low << shift)
            over = shift + np.uint64(self.low_bits) > 64
            np.bitwise_or.at(packed, word[over] + 1, low[over] >> (np.uint64(64) - shift[over]))
        self.low = _mapped(packed)

    def _low(self, i: np.ndarray) -> np.ndarray:
        start = i.astype(np.uint64) * np.uint64(self.low_bits)
        word, shift = (start >> np.uint64(6)).astype(np.int64), start & np.uint64(63)
        above = np.where(shift > 0, self.low[word + 1] << (np.uint64(64) - np.maximum(shift, np.uint64(1))), np.uint64(0))
        return (self.low[word] >> shift | above) & np.uint64((1 << self.low_bits) - 1)

    def _group_start(self, high: np.ndarray) -> np.ndarray:
        """How many numbers have a high part below ``high``: the place of the ``high``-th zero, less the zeros before it."""
        wanted = np.maximum(high - 1, 0)
        word = np.searchsorted(self.zeros_before, wanted, side="right") - 1
        bits, left, at = ~self.high[word], wanted - self.zeros_before[word], np.zeros(len(wanted), np.uint64)
        for width in (32, 16, 8, 4, 2, 1):
            inside = np.bitwise_count(bits >> at & np.uint64((1 << width) - 1)).astype(np.int64)
            further = left >= inside
            left, at = left - inside * further, at + np.uint64(width) * further.astype(np.uint64)
        return np.where(high > 0, word * 64 + at.astype(np.int64) - wanted, 0)

    def successor(self, wanted: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each number wanted, the place of the first one not below it within ``first`` to ``last``, and whether it is equal."""
        wanted = wanted.astype(np.uint64)
        high, low = (wanted >> np.uint64(self.low_bits)).astype(np.int64), wanted & np.uint64((1 << self.low_bits) - 1)
        end = np.minimum(self._group_start(high + 1), last)
        start, stop = np.maximum(self._group_start(high), first), end.copy()
        while (open_ := np.flatnonzero(start < stop)).size:
            middle = (start[open_] + stop[open_]) // 2
            below = self._low(middle) < low[open_]
            start[open_[below]], stop[open_[~below]] = middle[below] + 1, middle[~below]
        found = start < end
        found[found] = self._low(start[found]) == low[found]
        return start, found


#: Logarithms are stored as 16-bit steps of 1/2048 from -16 up.
STEPS, LOWEST = 2048, -16


def quantise(logs: np.ndarray) -> np.ndarray:
    return np.clip(np.rint((logs - LOWEST) * STEPS), 0, 65535).astype(np.uint16)


def restore(stored: np.ndarray) -> np.ndarray:
    return stored / STEPS + LOWEST


class Trie:
    """Words, and under each word the contexts it was seen in, both with a quantised log value.

    Contexts of all words form one sorted sequence, each relative to its word;
    monotone pointers say where a word's contexts begin.
    """

    def __init__(self, words: int, word_logs: np.ndarray, pairs: np.ndarray, pair_logs: np.ndarray, context_bits: int) -> None:
        """``pairs`` holds ``word << context_bits | context``, sorted and distinct."""
        self.context_bits = context_bits
        self.word_logs, self.pair_logs = _mapped(quantise(word_logs)), _mapped(quantise(pair_logs))
        self.pointers = _mapped(np.searchsorted(pairs, np.arange(words + 1) << context_bits).astype(np.int32))
        self.contexts = EliasFano(pairs, (words + 1) << context_bits)

    def look_up(self, pairs: np.ndarray) -> np.ndarray:
        """The log value of each pair, or of its word where the pair is unknown."""
        word = pairs >> self.context_bits
        place, known = self.contexts.successor(pairs, self.pointers[word], self.pointers[word + 1])
        logs = restore(self.word_logs[word])
        logs[known] = restore(self.pair_logs[place[known]])
        return logs
