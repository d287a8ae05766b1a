"""Bags of word shingles and their BagMinHash signatures (Ertl, 2018).

Every shingle owns a stream of random points in (time, weight, component), the
same in every text. A text sees the points below the shingle's count, and each
signature component remembers the first point seen, so two texts agree in a
component with the probability of their weighted Jaccard similarity. Streams
are generated by blocks of weights that double in width, so a shingle repeated
thousands of times needs about a dozen streams, and only up to the time by
which all components are normally filled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SHINGLE_WORDS = 5

#: Texts are hashed together up to about this many bytes.
_BYTES_AT_ONCE = 1 << 20
_SPARE_TIME = 4.0
_LONGEST_BURST = 64
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


_BASE = 0x100000001B3
_INVERSE = pow(_BASE, -1, 1 << 64)


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word, by differences of a running polynomial."""
    visible = np.concatenate([[False], ~_BLANK[data], [False]])
    starts = np.flatnonzero(visible[1:-1] & ~visible[:-2])
    ends = np.flatnonzero(visible[1:-1] & ~visible[2:]) + 1
    running = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=running[1:])
    return starts, _mix((running[ends] - running[starts]) * _powers(_INVERSE, len(data) + 1)[starts])


def shingles(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every five-word shingle, repeats included.

    Words are what blanks separate, without regard to case. A text of one to
    four words has one shingle, of all its words; one without words has none.
    """
    return byte_shingles([text.lower().encode() for text in texts])


def byte_shingles(encoded: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """:func:`shingles` of texts in UTF-8, with the case they have."""
    encoded = [text + b" " for text in encoded]
    data = np.frombuffer(b"".join(encoded), dtype=np.uint8)
    starts, words = _word_hashes(data)
    text_of = np.searchsorted(np.cumsum([len(e) for e in encoded]), starts, side="right")
    text_of = np.concatenate([text_of, np.full(SHINGLE_WORDS, -1)])
    words = np.concatenate([words, np.zeros(SHINGLE_WORDS, dtype=np.uint64)])
    n = len(starts)
    joined = np.zeros(n, dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        inside = text_of[k : n + k] == text_of[:n]
        joined = _mix(joined * _GOLDEN + np.where(inside, words[k : n + k], np.uint64(k)))
    text_of = text_of[:n]
    first = np.ones(n, dtype=bool)
    first[1:] = text_of[1:] != text_of[:-1]
    whole = inside | first
    return text_of[whole], joined[whole]


def bags(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of each distinct shingle, ordered by text."""
    text_of, hashes = shingles(texts)
    order = np.lexsort((hashes, text_of))
    text_of, hashes = text_of[order], hashes[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text_of[1:] != text_of[:-1])
    at = np.flatnonzero(new)
    return text_of[at], hashes[at], np.diff(np.append(at, len(hashes)))


def _first_points(
    text_of: np.ndarray, hashes: np.ndarray, counts: np.ndarray, limit: np.ndarray, texts: int, size: int
) -> np.ndarray:
    """The first point of each component up to each text's time limit."""
    found = np.full(texts * size, _NEVER, dtype=np.uint64)
    blocks = np.where(counts > 1, np.ceil(np.log2(np.maximum(counts, 1))), 0).astype(np.int64) + 1
    item = np.repeat(np.arange(len(hashes)), blocks)
    block = np.arange(len(item)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    low = np.where(block > 0, 2.0 ** (block - 1), 0.0)
    width = np.where(block > 0, low, 1.0)
    seed = _mix(hashes[item] + block.astype(np.uint64) * _GOLDEN)
    owner, count = text_of[item], counts[item].astype(float)
    stop = limit[owner]
    time = np.zeros(len(item))
    drawn, burst = 0, 1
    while len(seed):
        turns = np.arange(drawn + 1, drawn + burst + 1, dtype=np.uint64) * _GOLDEN
        marks = _mix(seed[:, None] + turns)
        waits = np.log1p((marks >> np.uint64(11)) * -(2.0**-53)) / -width[:, None]
        waits[:, 0] += time
        times = np.cumsum(waits, axis=1)
        at, turn = np.nonzero(times <= stop[:, None])
        point, mark = times[at, turn], _mix(marks[at, turn] ^ _GOLDEN)
        seen = low[at] + width[at] * ((mark & np.uint64(0xFFFFFF)) * 2.0**-24) < count[at]
        component = ((mark >> np.uint64(40)) * np.uint64(size)) >> np.uint64(24)
        order = point.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
        slot = owner[at] * size + component.astype(np.int64)
        np.minimum.at(found, slot[seen], (order | (mark & np.uint64(0xFFFFFFFF)))[seen])
        time, going = times[:, -1], times[:, -1] <= stop
        seed, time, width, low = seed[going], time[going], width[going], low[going]
        owner, count, stop = owner[going], count[going], stop[going]
        drawn, burst = drawn + burst, min(2 * burst, _LONGEST_BURST)
    return found.reshape(texts, size)


def signatures(texts: Sequence[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """A row of ``size`` components per text, and whether the text has any words."""
    text_of, hashes, counts = bags(texts)
    weight = np.bincount(text_of, counts, minlength=len(texts))
    found = np.full((len(texts), size), _NEVER, dtype=np.uint64)
    left = weight > 0
    time = (np.log(size) + _SPARE_TIME) * size / np.maximum(weight, 1)
    while left.any():
        mine = left[text_of]
        points = _first_points(text_of[mine], hashes[mine], counts[mine], time, len(texts), size)
        found[left] = points[left]
        left &= (found == _NEVER).any(axis=1)
        time = time * 2
    return found, weight > 0


def in_portions(texts: Sequence[str]) -> Iterator[slice]:
    """Neighbouring texts of about a megabyte together; a longer text comes alone."""
    start, held = 0, 0
    for at, text in enumerate(texts):
        if at > start and held + len(text) > _BYTES_AT_ONCE:
            yield slice(start, at)
            start, held = at, 0
        held += len(text)
    if len(texts) > start:
        yield slice(start, len(texts))


def band_keys(found: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each band of neighbouring components."""
    rows = found.shape[1] // bands
    keys = np.tile(np.arange(bands, dtype=np.uint64), (len(found), 1))
    for k in range(rows):
        keys = _mix(keys * _GOLDEN + found[:, k : bands * rows : rows])
    return keys.view(np.int64)
