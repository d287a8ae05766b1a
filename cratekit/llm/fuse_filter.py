"""Binary fuse filters over 64-bit keys (Graf and Lemire, 2022).

A static set is stored in about nine bits per key. A key of the set is always
found; any other key is taken for a member once in 256 times.
"""

from __future__ import annotations

import math
import struct

import numpy as np

_HEADER = "<QIIQ"
_TRIES = 64


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64-bit finaliser, so that any keys spread evenly."""
    h = keys + np.uint64(seed)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(33))


def _places(h: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """Three slots per key, in three neighbouring segments."""
    first = ((h >> np.uint64(32)) * np.uint64(segments * segment)) >> np.uint64(32)
    mask = np.uint64(segment - 1)
    second = (first + np.uint64(segment)) ^ ((h >> np.uint64(18)) & mask)
    third = (first + np.uint64(2 * segment)) ^ (h & mask)
    return np.stack([first, second, third], axis=1).astype(np.int64)


def _prints(h: np.ndarray) -> np.ndarray:
    return (h ^ (h >> np.uint64(32))).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """The filter of a set of unsigned 64-bit keys; repeated keys count once."""
    keys = np.unique(keys.astype(np.uint64))
    n = len(keys)
    segment = 1 << max(2, min(18, int(math.log(max(n, 2)) / math.log(3.33) + 2.25)))
    size = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 3)))
    segments = max(1, math.ceil(size / segment) - 2)
    for seed in range(1, _TRIES + 1):
        h = _mixed(keys, seed)
        places = _places(h, segment, segments)
        order = _peel(places, (segments + 2) * segment)
        if order is not None:
            table = np.zeros((segments + 2) * segment, dtype=np.uint8)
            prints = _prints(h)
            for members, own in reversed(order):
                table[own] = 0
                table[own] = prints[members] ^ np.bitwise_xor.reduce(table[places[members]], axis=1)
            return struct.pack(_HEADER, seed, segment, segments, n) + table.tobytes()
    raise RuntimeError("no seed gives a filter for these keys")


def _peel(places: np.ndarray, slots: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Take away, round after round, all keys that are alone in some slot.

    Returns the keys of each round with that slot, or None if keys remain.
    The sum of key numbers in a slot names the key once it is alone there.
    """
    keys = np.arange(len(places))
    count = np.bincount(places.ravel(), minlength=slots)
    total = np.zeros(slots, dtype=np.int64)
    np.add.at(total, places.ravel(), np.repeat(keys, 3))
    order, left, alone = [], len(places), np.flatnonzero(count == 1)
    while len(alone):
        members, at = np.unique(total[alone], return_index=True)
        order.append((members, alone[at]))
        left -= len(members)
        touched = places[members].ravel()
        np.subtract.at(count, touched, 1)
        np.subtract.at(total, touched, np.repeat(members, 3))
        touched = np.unique(touched)
        alone = touched[count[touched] == 1]
    return None if left else order


def may_contain(fuse: bytes, keys: np.ndarray) -> np.ndarray:
    """False for keys that are certainly not in the filter's set."""
    seed, segment, segments, n = struct.unpack_from(_HEADER, fuse)
    if not n:
        return np.zeros(len(keys), dtype=bool)
    table = np.frombuffer(fuse, dtype=np.uint8, offset=struct.calcsize(_HEADER))
    h = _mixed(keys.astype(np.uint64), seed)
    return np.bitwise_xor.reduce(table[_places(h, segment, segments)], axis=1) == _prints(h)
