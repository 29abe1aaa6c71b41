"""Suffix ranks of an integer text by the difference-cover algorithm."""

from __future__ import annotations

import numpy as np


def _names(keys: np.ndarray) -> np.ndarray:
    """1, 2, ... in the order of ``keys``, equal for equal ones."""
    order = np.argsort(keys)
    ordered = keys[order]
    names = np.empty(len(keys), np.int64)
    names[order] = np.cumsum(np.r_[True, ordered[1:] != ordered[:-1]])
    return names


def suffix_ranks(text: np.ndarray) -> np.ndarray:
    """0, 1, ... for each suffix of ``text`` (1 to 2**31) in dictionary order.

    The suffixes at positions not divisible by 3 are the sample.  Their triples
    are sorted and named; if names repeat, the ranks of the text made of them
    order the sample.  The rest is sorted by first value and the rank behind it,
    then merged: suffixes from either class are told apart by one or two values
    and a rank that the sample has.
    """
    n = len(text)
    if n < 4:
        order = sorted(range(n), key=lambda i: text[i:].tolist())
        return np.argsort(np.array(order, np.int64))
    t = np.r_[text.astype(np.int64), np.zeros(3, np.int64)]
    ones, twos, rest = np.arange(1, n + 1, 3), np.arange(2, n, 3), np.arange(0, n, 3)
    sample = np.r_[ones, twos]  # ones end in a triple with a 0: no match runs into twos
    narrow = int(t.max()) < 1 << 20
    if narrow:
        names = _names(t[sample] << 40 | t[sample + 1] << 20 | t[sample + 2])
    else:
        names = _names(_names(t[sample] << 32 | t[sample + 1]) << 32 | t[sample + 2])
    if names.max() < len(names):
        names = suffix_ranks(names) + 1
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = names

    ones = ones[ones < n]
    first = t[rest] << 32 | rank[rest + 1]
    inner = np.argsort(first)
    below_one = np.searchsorted(np.sort(t[ones] << 32 | rank[ones + 1]), first[inner])
    both = np.r_[twos, rest[inner]]
    pairs = t[both] << 20 | t[both + 1]
    if not narrow:
        pairs = _names(t[both] << 32 | t[both + 1])
    elif int(pairs.max()) >= 1 << 31:
        pairs = _names(pairs)
    second = pairs << 32 | rank[both + 2]
    below_two = np.searchsorted(np.sort(second[:len(twos)]), second[len(twos):])

    from_rest = np.zeros(n, bool)
    from_rest[below_one + below_two + np.arange(len(rest))] = True
    order = np.empty(n, np.int64)
    order[from_rest] = rest[inner]
    ordered = np.empty(len(names) + 1, np.int64)
    ordered[names] = sample
    ordered = ordered[1:]
    order[~from_rest] = ordered[ordered < n]
    ranks = np.empty(n, np.int64)
    ranks[order] = np.arange(n)
    return ranks
