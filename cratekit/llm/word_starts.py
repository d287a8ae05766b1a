"""Where words start in many texts at once, as :data:`cratekit.llm.bpe.SPLIT_PATTERN` splits them.

The pattern is a choice among runs of one kind of character, so kinds are looked
up in a table and runs are found by comparing neighbours in arrays.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import regex

_OTHER, _BLANK, _LETTER, _NUMBER = range(4)
_KINDS = {_BLANK: r"\s+", _LETTER: r"\p{L}+", _NUMBER: r"\p{N}+"}


@cache
def _kinds() -> np.ndarray:
    """The kind of each code point."""
    kinds = np.full(sys.maxunicode + 1, _OTHER, dtype=np.uint8)
    characters = "".join(map(chr, range(sys.maxunicode + 1)))
    for kind, run in _KINDS.items():
        for found in regex.finditer(run, characters):
            kinds[found.start() : found.end()] = kind
    return kinds


def _split_contractions(points: np.ndarray, first: np.ndarray, starts: np.ndarray) -> None:
    """Let 's, 't, 'm, 'd, 're, 've and 'll be words where an apostrophe starts one."""
    marks = np.flatnonzero((points == ord("'")) & starts)
    ahead = np.concatenate([points, [0, 0]])
    new_text = np.concatenate([first, [True, True]])
    one, two = ahead[marks + 1], ahead[marks + 2]
    short = np.isin(one, [ord(letter) for letter in "stmd"]) & ~new_text[marks + 1]
    long = np.zeros(len(marks), dtype=bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b))
    long &= ~new_text[marks + 1] & ~new_text[marks + 2]
    starts[marks[short | long] + 1] = False
    after = np.concatenate([marks[short] + 2, marks[long] + 3])
    starts[after[after < len(starts)]] = True


def word_starts(texts: list[str]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The texts' UTF-8 one after another, the place in it of each word's first
    byte, and for each text the number of words before it."""
    joined = "".join(texts)
    utf8 = joined.encode()
    text_starts = np.cumsum([0, *map(len, texts)])[:-1]
    if not joined:
        return utf8, np.zeros(0, dtype=np.int64), text_starts
    points = np.frombuffer(joined.encode("utf-32-le"), dtype="<u4")
    kinds = _kinds()[points]
    first = np.zeros(len(points), dtype=bool)
    first[text_starts[text_starts < len(points)]] = True
    starts = first.copy()
    starts[1:] |= kinds[1:] != kinds[:-1]
    # The last of the blanks before a word is apart from the others; a space joins the word.
    blank = kinds == _BLANK
    last_blanks = np.flatnonzero(blank[:-1] & ~blank[1:] & ~first[1:])
    starts[last_blanks] = True
    starts[last_blanks + 1] = points[last_blanks] != ord(" ")
    _split_contractions(points, first, starts)
    places = np.flatnonzero(starts)
    before = np.searchsorted(places, text_starts)
    if len(utf8) > len(points):
        places = np.flatnonzero(np.frombuffer(utf8, dtype=np.uint8) & 0xC0 != 0x80)[places]
    return utf8, places, before
