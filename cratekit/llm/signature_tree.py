"""Similarity join of a few thousand sets by a tree of bitmap signatures.

Every set has a bitmap of its elements. A node of the tree holds the OR of the
bitmaps below it and the range of their sizes, which together bound the overlap
of any set below it with any set below another node. Two trees are traversed at
once; a pair of nodes is dropped when no pair of sets below can be similar, or
when all of them are known to belong together.
"""

from __future__ import annotations

import numpy as np

#: Sets link when their intersection is at least so many percent of their union.
PERCENT = 80

_FAN_OUT = 8
#: 64-bit words of signatures compared at once, so that very long texts take no more memory.
_WORDS_AT_ONCE = 1 << 20
_PIVOTS = 8


class Sets:
    """Sets of 64-bit hashes, each in order, with the group each belongs to."""

    def __init__(self, hashes: list[bytes], groups: np.ndarray):
        self.size = np.array([len(h) // 8 for h in hashes], dtype=np.int64)
        self.ends = np.cumsum(self.size)
        self.hashes = np.frombuffer(b"".join(hashes), "<u8")
        self.groups = groups.copy()

    def similar(self, one: int, others: np.ndarray) -> np.ndarray:
        """Which of ``others`` are similar to the set ``one``, compared element by element."""
        size = self.size[others]
        at = np.repeat(self.ends[others] - np.cumsum(size), size) + np.arange(size.sum())
        own = self.hashes[self.ends[one] - self.size[one] : self.ends[one]]
        found = self.hashes[at]
        place = np.minimum(np.searchsorted(own, found), len(own) - 1)
        shared = np.add.reduceat(own[place] == found, np.cumsum(size) - size, dtype=np.int64)
        return (100 + PERCENT) * shared >= PERCENT * (size + self.size[one])

    def unite(self, one: int, others: np.ndarray) -> None:
        groups = np.append(self.groups[others], self.groups[one])
        self.groups[np.isin(self.groups, groups)] = groups.min()


class _Tree:
    """Levels of nodes over the sets ``members``, the first level being the sets."""

    def __init__(self, sets: Sets, members: np.ndarray, bits: int):
        self.members = members = members[np.lexsort((sets.size[members], sets.groups[members]))]
        size = sets.size[members]
        at = np.repeat(sets.ends[members] - np.cumsum(size), size) + np.arange(size.sum())
        bit = sets.hashes[at] & np.uint64(bits - 1)
        signs = np.zeros((len(members), bits // 64), dtype=np.uint64)
        np.bitwise_or.at(signs, (np.repeat(np.arange(len(members)), size), (bit >> np.uint64(6)).astype(int)), np.uint64(1) << (bit & np.uint64(63)))
        excess = size - np.bitwise_count(signs).sum(axis=1)
        groups = sets.groups[members]
        self.levels = [(signs, size, size, excess, groups, groups)]
        while len(self.levels[-1][0]) > 1:
            rows = np.arange(0, len(self.levels[-1][0]), _FAN_OUT)
            merge = (np.bitwise_or, np.minimum, np.maximum, np.maximum, np.minimum, np.maximum)
            self.levels.append(tuple(how.reduceat(part, rows, axis=0) for how, part in zip(merge, self.levels[-1])))


def _may_link(left: tuple, right: tuple, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Whether sets below nodes ``i`` and ``j`` could be similar and are not yet together."""
    signs, least, most, excess, first, last = left
    signs2, least2, most2, excess2, first2, last2 = right
    together = (first[i] == last[i]) & (first2[j] == last2[j]) & (first[i] == first2[j])
    fits = (100 * most[i] >= PERCENT * least2[j]) & (100 * most2[j] >= PERCENT * least[i])
    open_ = np.flatnonzero(fits & ~together)
    i, j = i[open_], j[open_]
    shared = np.bitwise_count(signs[i] & signs2[j]).sum(axis=1, dtype=np.int64) + np.minimum(excess[i], excess2[j])
    found = np.zeros(len(fits), dtype=bool)
    found[open_] = (100 + PERCENT) * shared >= PERCENT * (least[i] + least2[j])
    return found


def _candidates(one: _Tree, two: _Tree):
    """Pairs of sets that the traversal of both trees leaves over, some at a time."""
    at_once = max(_FAN_OUT, _WORDS_AT_ONCE // one.levels[0][0].shape[1])
    waiting = [(len(one.levels) - 1, len(two.levels) - 1, np.array([0]), np.array([0]))]
    while waiting:
        a, b, i, j = waiting.pop()
        if len(i) > at_once:
            waiting += [(a, b, i[at_once:], j[at_once:]), (a, b, i[:at_once], j[:at_once])]
            continue
        open_ = _may_link(one.levels[a], two.levels[b], i, j)
        i, j = i[open_], j[open_]
        if one is two:
            i, j = i[i <= j], j[i <= j]
        if not len(i):
            continue
        if a == b == 0:
            yield one.members[i], two.members[j]
            continue
        # Both trees go down together; the lower one waits for the other.
        step_a, step_b = a >= b and a > 0, b >= a and b > 0
        fan_a, fan_b = _FAN_OUT if step_a else 1, _FAN_OUT if step_b else 1
        i = np.repeat(i * fan_a, fan_a * fan_b) + np.tile(np.repeat(np.arange(fan_a), fan_b), len(i))
        j = np.repeat(j * fan_b, fan_a * fan_b) + np.tile(np.arange(fan_b), len(j) * fan_a)
        a, b = a - step_a, b - step_b
        real = (i < len(one.levels[a][0])) & (j < len(two.levels[b][0]))
        waiting.append((a, b, i[real], j[real]))


def link_similar(hashes: list[bytes], groups: np.ndarray, left: np.ndarray | None = None) -> np.ndarray:
    """Unite the groups of all sets that are joined by similar pairs.

    ``hashes`` holds non-empty sets as ordered 64-bit hashes, ``groups`` a number
    for each; sets of one number count as linked. With ``left``, a boolean for
    each set, only pairs of a set on the left and one on the right are compared.
    Returns the new number of each set, the smallest of those united.
    """
    sets = Sets(hashes, groups)
    everyone = np.arange(len(sets.size))
    if left is None:
        # Near copies of a text mostly link to one of a few of them at once.
        for _ in range(_PIVOTS):
            numbers, count = np.unique(sets.groups, return_counts=True)
            alone = np.flatnonzero(np.isin(sets.groups, numbers[count == 1]))
            if len(alone) < 2:
                break
            pivot = alone[len(alone) // 2]
            others = everyone[everyone != pivot]
            sets.unite(pivot, others[sets.similar(pivot, others)])
    # Wide enough for most sets; of much longer ones few pairs are left to compare.
    bits = 1 << int(np.clip(np.ceil(np.log2(8 * np.median(sets.size))), 8, 16))
    one = _Tree(sets, everyone if left is None else np.flatnonzero(left), bits)
    two = one if left is None else _Tree(sets, np.flatnonzero(~left), bits)
    for i, j in _candidates(one, two):
        for own in np.unique(i):
            others = j[i == own]
            others = others[sets.groups[others] != sets.groups[own]]
            if len(others):
                sets.unite(own, others[sets.similar(own, others)])
    return sets.groups
