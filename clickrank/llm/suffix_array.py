"""Suffix arrays by the difference-cover algorithm, on whole arrays at a time."""

from __future__ import annotations

import numpy as np


def _names(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Each value's rank among the distinct values, from 1, and how many there are."""
    order = np.argsort(values)
    new = np.append(True, values[order[1:]] != values[order[:-1]])
    names = np.empty(len(values), np.int64)
    names[order] = np.cumsum(new)
    return names, int(new.sum())


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of each suffix of ``text`` (numbers from 1 up), in sorted order.

    Suffixes that start at two of every three places are sorted by their first
    three symbols; where that leaves ties, the names of the triples form a text
    two thirds as long, whose suffix array settles them.  The remaining suffixes
    are sorted by one symbol and the rank of what follows, and merged in.
    """
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    s = np.concatenate((text, np.zeros(3, np.int64))).astype(np.int64)
    size = int(s.max()) + 1
    first, second = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate((first, second))
    if size < 2_000_000:
        triples, distinct = _names((s[sample] * size + s[sample + 1]) * size + s[np.minimum(sample + 2, n + 2)])
    else:
        pairs, _ = _names(s[sample] * size + s[sample + 1])
        triples, distinct = _names(pairs * size + s[np.minimum(sample + 2, n + 2)])
    if distinct < len(sample):
        order = suffix_array(triples)
    else:
        order = np.argsort(triples)
    rank = np.zeros(n + 4, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    wide = len(sample) + 2
    order = sample[order]
    order = order[order < n]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(s[rest] * wide + rank[rest + 1])]
    ones, twos = order[order % 3 == 1], order[order % 3 == 2]
    before = np.searchsorted(s[ones] * wide + rank[ones + 1], s[rest] * wide + rank[rest + 1])
    heads, _ = _names(np.concatenate((s[twos] * size + s[twos + 1], s[rest] * size + s[rest + 1])))
    before += np.searchsorted(heads[:len(twos)] * wide + rank[twos + 2], heads[len(twos):] * wide + rank[rest + 2])
    out, taken = np.empty(n, np.int64), np.zeros(n, bool)
    places = before + np.arange(len(rest))
    out[places], taken[places] = rest, True
    out[~taken] = order
    return out


def equal_prefixes(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For neighbours in ``starts``, whether the next ``length`` symbols of ``text`` (bytes) are the same."""
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    words = np.lib.stride_tricks.as_strided(padded, (len(text) + 1, 8), (1, 1), writeable=False)
    same = np.arange(len(starts) - 1)
    for at in [*range(0, length - 7, 8), length - 8]:
        left, right = (words[starts[same + i] + at].view(np.uint64).ravel() for i in (0, 1))
        same = same[left == right]
    found = np.zeros(max(0, len(starts) - 1), bool)
    found[same] = True
    return found
