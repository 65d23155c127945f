"""Suffix arrays by induced sorting, written for numpy.

A suffix is S-type if it is smaller than the one after it, else L-type. The
leftmost S-type suffixes of each run (LMS) are sorted first: their substrings
are ordered by one round of inducing, numbered, and the shorter string of these
numbers is sorted in turn. A second round of inducing then places all suffixes
in linear time. Inducing goes through the buckets of first bytes, and moves all
suffixes of a bucket that are ready at once.
"""

from __future__ import annotations

import numpy as np


def suffix_types(text: np.ndarray) -> np.ndarray:
    """True for S-type suffixes. The end of the text counts as smaller than any byte."""
    n = len(text)
    types = np.zeros(n, bool)
    places = np.arange(n - 1)
    change = np.where(text[:-1] != text[1:], places, n - 1)
    change = np.minimum.accumulate(change[::-1])[::-1]  # where the run of equal bytes ends
    rises = np.append(text[:-1] < text[1:], False)
    types[:-1] = rises[change]
    return types


def _deal(buckets: list[list[np.ndarray]], text: np.ndarray, suffixes: np.ndarray) -> None:
    """Append suffixes to the buckets of their first bytes, keeping their order."""
    if len(suffixes) < 2:
        for i in suffixes:
            buckets[text[i]].append(suffixes)
        return
    first = text[suffixes]
    ordered = suffixes[np.argsort(first, kind="stable")]
    counts = np.bincount(first, minlength=256)
    ends = np.cumsum(counts)
    for byte in np.flatnonzero(counts):
        buckets[byte].append(ordered[ends[byte] - counts[byte] : ends[byte]])


def induce(text: np.ndarray, types: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the LMS suffixes in order."""
    n = len(text)
    empty = np.empty(0, np.int32)
    # L-type suffixes, ascending: each follows from the suffix one byte shorter, which is smaller.
    start: list[list[np.ndarray]] = [[] for _ in range(256)]
    small: list[list[np.ndarray]] = [[] for _ in range(256)]
    _deal(start, text, seeds)
    small[text[-1]].append(np.array([n - 1], np.int32))
    larger: list[np.ndarray] = [empty] * 256
    for byte in range(256):
        done = []
        wave = np.concatenate(small[byte]) if small[byte] else empty
        while len(wave):
            done.append(wave)
            longer = wave[wave > 0] - 1
            longer = longer[text[longer] >= byte]
            same = text[longer] == byte
            _deal(small, text, longer[~same])
            wave = longer[same]
        if done:
            larger[byte] = np.concatenate(done)
        for seed in start[byte]:
            _deal(small, text, seed[seed > 0] - 1)
    # S-type suffixes, descending, in the same way.
    great: list[list[np.ndarray]] = [[] for _ in range(256)]
    pieces = []
    for byte in range(255, -1, -1):
        done = []
        wave = np.concatenate(great[byte]) if great[byte] else empty
        while len(wave):
            done.append(wave)
            longer = wave[wave > 0] - 1
            longer = longer[text[longer] <= byte]
            same = text[longer] == byte
            _deal(great, text, longer[~same])
            wave = longer[same]
        falling = larger[byte][::-1]
        longer = falling[falling > 0] - 1
        _deal(great, text, longer[text[longer] < byte])
        pieces += [*done, falling]
    return np.concatenate(pieces)[::-1]


def name_substrings(text: np.ndarray, ordered: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Numbers for LMS substrings that are in order: equal ones get the same number.

    ``ends`` holds the last place of the substring that starts at each text place.
    """
    length = ends[ordered] - ordered
    new = np.ones(len(ordered), bool)
    pairs = np.flatnonzero(length[1:] == length[:-1]) + 1
    step = 0
    while len(pairs):
        pairs = pairs[text[ordered[pairs] + step] == text[ordered[pairs - 1] + step]]
        finished = length[pairs] == step
        new[pairs[finished]] = False
        pairs = pairs[~finished]
        step += 1
    return np.cumsum(new) - 1


def sort_names(names: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of a string of numbers, by its first ``depth`` numbers at least.

    The string's alphabet is too large for buckets, so ranks double their reach instead.
    """
    n, reach = len(names), 1
    ranks = names.astype(np.int64) + 1
    while True:
        following = np.zeros(n, np.int64)
        following[:-reach or None] = ranks[reach:] if reach < n else 0
        keys = ranks * (n + 2) + following
        order = np.argsort(keys)
        new = np.append(True, keys[order][1:] != keys[order][:-1])
        ranks[order] = np.cumsum(new)
        reach *= 2
        if new.all() or reach >= min(depth, n):
            return order


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Start places of all suffixes of a byte array in ascending order.

    With ``depth``, suffixes that agree in their first ``depth`` bytes may come in any order.
    """
    n = len(text)
    if n < 2:
        return np.arange(n, dtype=np.int32)
    types = suffix_types(text)
    lms = (np.flatnonzero(types[1:] & ~types[:-1]) + 1).astype(np.int32)
    if len(lms) > 1:
        ends = np.full(n, 2 * n, np.int64)
        ends[lms[:-1]] = lms[1:]  # the last one runs beyond the text and so equals no other
        is_lms = np.zeros(n, bool)
        is_lms[lms] = True
        induced = induce(text, types, lms)
        ordered = induced[is_lms[induced]]
        names = np.empty(n, np.int32)
        names[ordered] = name_substrings(text, ordered, ends)
        numbers = names[lms]
        if numbers.max() + 1 < len(lms):
            lms = lms[sort_names(numbers, depth or n)]
        else:
            lms = ordered
    return induce(text, types, lms)


def shared_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each suffix in order, whether it shares ``length`` bytes with the one before it.

    These are the permuted common prefixes, cut at ``length``: each place is
    compared with its predecessor in the order, farthest byte first, and drops
    out at the first difference.
    """
    shared = np.zeros(len(order), bool)
    if len(text) < length:
        return shared
    places = np.flatnonzero((order[1:] <= len(text) - length) & (order[:-1] <= len(text) - length)) + 1
    for at in range(length - 1, -1, -1):
        if not len(places):
            break
        places = places[text[order[places] + at] == text[order[places - 1] + at]]
    shared[places] = True
    return shared
