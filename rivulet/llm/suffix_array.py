"""Suffix arrays by induced sorting, as array operations.

A suffix is small when it sorts before the next one, else large. The leftmost small suffixes (those after a large one)
decide the order of all others: one scan upwards over first characters places the large suffixes, one scan downwards
the small ones. The leftmost small suffixes themselves are sorted by first inducing the order of the strings between
them, and then, where such strings repeat, by the order of the much shorter sequence of their names.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


def _is_small(text: np.ndarray) -> np.ndarray:
    """Marks small suffixes. The last suffix is large, as the end of the text sorts before everything."""
    n = len(text)
    rising, differs = np.zeros(n, bool), np.ones(n, bool)
    rising[:-1] = text[:-1] < text[1:]
    differs[:-1] = text[:-1] != text[1:]
    decides = np.where(differs, np.arange(n), n)
    return rising[np.minimum.accumulate(decides[::-1])[::-1]]


def _split(text: np.ndarray, suffixes: np.ndarray) -> Iterable[tuple[int, np.ndarray]]:
    """The suffixes by first character, otherwise in the given order."""
    if len(suffixes) == 0:
        return ()
    first = text[suffixes]
    order = np.argsort(first, kind="stable")
    suffixes, first = suffixes[order], first[order]
    cuts = [0, *(np.flatnonzero(first[1:] != first[:-1]) + 1).tolist(), len(first)]
    return [(int(first[a]), suffixes[a:b]) for a, b in zip(cuts, cuts[1:])]


def _place(text: np.ndarray, wanted: np.ndarray, seeds: list[np.ndarray], characters: Iterable[int],
           start: np.ndarray) -> list[np.ndarray]:
    """Scan the ``characters`` and place each ``wanted`` suffix when the one after it is met; by first character.

    At each character the scan meets what it has placed there so far, more of it while it goes on, and then the seeds.
    """
    placed: list[list[np.ndarray]] = [[] for _ in seeds]
    for character, suffixes in _split(text, start):
        placed[character].append(suffixes)
    for character in characters:
        for source in (placed[character], [seeds[character]]):
            for met in source:  # grows meanwhile
                before = met[met > 0] - 1
                for first, suffixes in _split(text, before[wanted[before]]):
                    placed[first].append(suffixes)
    return [np.concatenate([np.zeros(0, np.int64), *parts]) for parts in placed]


def _induce(text: np.ndarray, small: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost small ones in order."""
    seeds = [np.zeros(0, np.int64)] * 256
    for character, suffixes in _split(text, leftmost):
        seeds[character] = suffixes
    large = _place(text, ~small, seeds, range(256), np.array([len(text) - 1]))
    tiny = _place(text, small, [suffixes[::-1] for suffixes in large], range(255, -1, -1), np.zeros(0, np.int64))
    return np.concatenate([part for pair in zip(large, (suffixes[::-1] for suffixes in tiny)) for part in pair])


def _order_names(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a sequence of names, by doubling the length that is compared."""
    n, reach, rank = len(names), 1, names.astype(np.int64)
    while True:
        following = np.zeros(n, np.int64)
        following[:-reach] = rank[reach:] + 1
        both = rank * (n + 2) + following
        order = np.argsort(both)
        rank[order] = np.cumsum(np.append(0, np.diff(both[order]) != 0))
        reach *= 2
        if rank[order[-1]] == n - 1 or reach >= n:
            return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` (bytes) in sorted order."""
    if len(text) < 2:
        return np.arange(len(text))
    small = _is_small(text)
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(leftmost) > 1:
        is_leftmost = np.zeros(len(text), bool)
        is_leftmost[leftmost] = True
        order = _induce(text, small, leftmost)
        order = order[is_leftmost[order]]
        number = np.zeros(len(text), np.int64)
        number[leftmost] = np.arange(len(leftmost))
        size = np.append(np.diff(leftmost) + 1, 1 << 40)[number[order]]  # to the next leftmost one, included
        limit = int(np.append(np.diff(leftmost) + 1, 0).max())
        alike = (size[1:] == size[:-1]) & (common_prefixes(text, order[:-1], order[1:], limit) >= size[1:])
        names = np.zeros(len(leftmost), np.int64)
        names[number[order]] = np.cumsum(np.append(0, ~alike))
        leftmost = leftmost[_order_names(names)] if alike.any() else order
    return _induce(text, small, leftmost)


def common_prefixes(text: np.ndarray, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
    """Length of the common prefix of each suffix in ``a`` and the one beside it in ``b``, up to ``limit``."""
    padded = np.append(text, np.zeros(limit + 8, np.uint8))
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    room = np.minimum(len(text) - np.maximum(a, b), limit)
    common, left = np.zeros(len(a), np.int64), np.arange(len(a))
    for depth in range(0, limit, 8):
        same = np.logical_and.accumulate(words[a[left] + depth] == words[b[left] + depth], axis=1).sum(axis=1)
        common[left] += same
        left = left[(same == 8) & (room[left] > depth + 8)]
        if len(left) == 0:
            break
    return np.minimum(common, room)


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix in text order, the one before it in ``order`` (-1: none) and the length of their common prefix.

    One character further on in the text, the common prefix is shorter by one, unless the characters before the two
    suffixes differ. Only there are they compared.
    """
    before = np.full(len(text), -1, np.int64)
    before[order[1:]] = order[:-1]
    compared = before <= 0
    compared[:1] = True
    compared[1:] |= text[:-1] != text[before[1:] - 1]
    compared = np.flatnonzero(compared)
    length = common_prefixes(text, compared, np.maximum(before[compared], 0), len(text))
    length[before[compared] < 0] = 0
    steps = np.diff(np.append(compared, len(text)))
    return before, np.repeat(length + compared, steps) - np.arange(len(text))
