"""Byte-level BPE encoding by a transducer built while it runs, and streaming decoding.

Merging pairs by rank is replaced by reading bytes from left to right. For
every prefix of a word there is exactly one token that can come last, and a
token may follow another only when merging their joined bytes gives just those
two tokens back (Berglund and van der Merwe, "Formalizing BPE Tokenization",
2023). A state is the set of tokens that may still be growing; each state and
arc is worked out when first needed and then kept, and there are no more of
them than the vocabulary has prefixes. A token is emitted once every token
that may still grow comes after it.

Words of many texts are read side by side, one byte of each at a time, with the
states, arcs and tokens in arrays. So a text full of words never met before
costs no more than one whose words are all known.
"""

from __future__ import annotations

import base64
import codecs
import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from cratekit.llm.word_starts import word_starts

#: How text is split into words before encoding, as the vocabulary was built.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: What one Python worker remembers at most; beyond it the tables start afresh.
MAX_PAIRS = 400_000
MAX_CHUNKS = 300_000

_LONGEST_KEPT_CHUNK = 64
_BYTES_PER_STEP = 4096
_IDS_PER_STEP = 4096

#: Words read side by side; the longest of them, where few are left, are read alone.
_WORDS_AT_ONCE = 50_000
_FEW_WORDS = 100
_LONGEST_AT_ONCE = 256
_CHARACTERS_AT_ONCE = 250_000

_PAIR_SLOTS = 21  # as a power of two
_SPREAD = np.int64(0x1E3779B97F4A7C15)


def read_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Token bytes to id, from the lines ``base64 id`` of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines()) if token}


class _State(dict):
    """Arcs by next byte, for one set of token prefixes that may still grow."""

    def __init__(self, growing: tuple[int, ...]):
        super().__init__()
        self.growing = growing


Arc = tuple[_State, tuple[tuple[int, int, dict[int, bool]], ...], int]


class MergeTransducer:
    """Encodes one word at a time into token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._longer: dict[int, int] = {}  # (prefix << 8 | next byte) to the longer prefix
        self._whole = [-1]  # the token that each prefix is, if any
        for token, rank in ranks.items():
            prefix = 0
            for byte in token:
                prefix = self._longer.setdefault(prefix << 8 | byte, len(self._whole))
                if prefix == len(self._whole):
                    self._whole.append(-1)
            self._whole[prefix] = rank
        self._grows = {longer >> 8 for longer in self._longer}
        self._lengths = {rank: len(token) for token, rank in ranks.items()}
        self._longest = max(self._lengths.values(), default=1)
        self._edges: dict[int, tuple[list, list]] = {}
        self._after: dict[int, dict[int, bool]] = {}  # by token: whether it may follow another
        self._pairs = 0
        self.start = _State((0,))
        self._states = {self.start.growing: self.start}

    def _merge(self, word: bytes, below: float = math.inf) -> list[bytes]:
        """The defining procedure: join the lowest-ranked neighbours until none
        is left whose rank is under ``below``."""
        parts = [word[i : i + 1] for i in range(len(word))]
        while len(parts) > 1:
            ranked = [self._ranks.get(a + b, math.inf) for a, b in zip(parts, parts[1:])]
            lowest = min(ranked)
            if lowest >= below:
                break
            at = ranked.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _pieces_at_edges(self, token: int) -> tuple[list, list]:
        """The pieces that lie first, and those that lie last, while the token is
        being merged, each with the rank of the merge that ends it."""
        known = self._edges.get(token)
        if known is None:
            whole = self._tokens[token]
            halves = self._merge(whole, token)
            first, last = [], []
            if len(halves) > 1:
                first = self._pieces_at_edges(self._ranks[halves[0]])[0]
                last = self._pieces_at_edges(self._ranks[halves[-1]])[1]
                first = [*first[:-1], (halves[0], token)]
                last = [*last[:-1], (halves[-1], token)]
            known = self._edges[token] = [*first, (whole, math.inf)], [*last, (whole, math.inf)]
        return known

    def may_follow(self, last: int, token: int) -> bool:
        """Whether merging the joined bytes of two tokens gives the two back.

        It does unless two pieces that meet at the border are themselves
        merged before either has become part of a larger piece.
        """
        if last < 0:
            return True
        before, after = iter(self._pieces_at_edges(last)[1]), iter(self._pieces_at_edges(token)[0])
        (left, left_ends), (right, right_ends) = next(before), next(after)
        while True:
            across = self._ranks.get(left + right)
            if across is not None and across < left_ends and across <= right_ends:
                return False
            if left_ends == right_ends == math.inf:
                return True
            if left_ends <= right_ends:
                left, left_ends = next(before)
            else:
                right, right_ends = next(after)

    def _fits(self, last: int, token: int) -> bool:
        """:meth:`may_follow` for a pair of tokens not met before."""
        if self._pairs >= MAX_PAIRS:
            self._pairs = 0
            for known in self._after.values():
                known.clear()
        self._pairs += 1
        fits = self._after[token][last] = self.may_follow(last, token)
        return fits

    def arc(self, state: _State, byte: int) -> Arc:
        """Work out the arc for one more byte.

        It holds the next state, the tokens of several bytes that end with this
        byte, longest first, each with its length and the tokens that it is known
        to follow or not, and the byte's own token.
        """
        growing, ends = [], []
        for prefix in state.growing:
            longer = self._longer.get(prefix << 8 | byte)
            if longer is None:
                continue
            if longer in self._grows:
                growing.append(longer)
            token = self._whole[longer]
            if token >= 0:
                ends.append((token, self._lengths[token], self._after.setdefault(token, {})))
        following = (*growing, 0)
        arc = state[byte] = self._states.setdefault(following, _State(following)), tuple(ends[:-1]), ends[-1][0]
        return arc

    def _settled(self, last: list[int]) -> int:
        """Up to where the tokens are the same whichever growing token comes next."""
        places = set(range(max(0, len(last) - 1 - self._longest), len(last)))
        while len(places) > 1:
            latest = max(places)
            places.remove(latest)
            places.add(latest - self._lengths[last[latest]])
        return places.pop()

    def _emit(self, last: list[int], end: int) -> list[int]:
        """The tokens of the first ``end`` bytes, found from their last one backwards."""
        out = []
        while end:
            out.append(last[end])
            end -= self._lengths[last[end]]
        out.reverse()
        return out

    def encode(self, word: bytes) -> list[int]:
        whole = self._ranks.get(word)
        if whole is not None:
            return [whole]
        out: list[int] = []
        state = self.start
        last = [-1]  # the last token of each prefix that is not emitted yet
        for at in range(0, len(word), _BYTES_PER_STEP):
            if at:
                settled = self._settled(last)
                out += self._emit(last, settled)
                del last[:settled]
            for byte in word[at : at + _BYTES_PER_STEP]:
                state, ends, own = state.get(byte) or self.arc(state, byte)
                for token, length, after in ends:
                    fits = after.get(last[-length])
                    if fits or fits is None and self._fits(last[-length], token):
                        last.append(token)
                        break
                else:
                    last.append(own)
        return out + self._emit(last, len(last) - 1)


class WordsEncoder:
    """Encodes many words at once by the states and arcs of a :class:`MergeTransducer`.

    The tokens that end with a byte are the longest one and the tokens that it
    ends with in turn, so an arc needs to name only the longest.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self._alone = MergeTransducer(ranks)
        self._n_tokens = max(ranks.values(), default=0) + 1
        self._lengths = np.ones(self._n_tokens, dtype=np.int64)
        self._shorter = np.zeros(self._n_tokens, dtype=np.int64)  # the longest token that each one ends with
        for token, rank in ranks.items():
            self._lengths[rank] = len(token)
            self._shorter[rank] = next((ranks[token[at:]] for at in range(1, len(token)) if token[at:] in ranks), 0)
        self._states = [self._alone.start]
        self._numbers = {self._alone.start.growing: 0}
        self._arcs = np.full(1024 << 8, -1, dtype=np.int64)  # by state and byte: next state << 32 | longest token
        self._pairs = np.full(1 << _PAIR_SLOTS, -1, dtype=np.int64)  # pair << 1 | whether its tokens may meet

    def _learn_arcs(self, arcs: np.ndarray) -> None:
        for arc in np.unique(arcs).tolist():
            state, ends, own = self._alone.arc(self._states[arc >> 8], arc & 0xFF)
            number = self._numbers.setdefault(state.growing, len(self._states))
            if number == len(self._states):
                self._states.append(state)
                if len(self._states) << 8 > len(self._arcs):
                    self._arcs = np.concatenate([self._arcs, np.full_like(self._arcs, -1)])
            self._arcs[arc] = number << 32 | (ends[0][0] if ends else own)

    def _may_follow(self, last: np.ndarray, token: np.ndarray) -> np.ndarray:
        """:meth:`MergeTransducer.may_follow` for each pair; a slot remembers the latest pair that fell into it."""
        pairs = (last + 1) * self._n_tokens + token
        slots = (pairs * _SPREAD) >> (63 - _PAIR_SLOTS) & ((1 << _PAIR_SLOTS) - 1)
        known = self._pairs[slots]
        fits = (known & 1).astype(bool)
        new = np.flatnonzero(known >> 1 != pairs)
        if len(new):
            _, one_each, which = np.unique(pairs[new], return_index=True, return_inverse=True)
            met = new[one_each]
            found = np.array(list(map(self._alone.may_follow, last[met].tolist(), token[met].tolist())), dtype=bool)
            self._pairs[slots[met]] = pairs[met] << 1 | found
            fits[new] = found[which]
        return fits

    def _read(self, data: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The last token of each prefix of each word, longest words first, by
        length of the prefix, and where the prefixes of each length start."""
        longer = len(sizes) - np.cumsum(np.bincount(sizes))  # words of more than that many bytes
        rows = np.concatenate([[0], len(sizes) + np.cumsum(longer) - longer])
        last = np.full(len(sizes) + longer.sum(), -1, dtype=np.int64)
        state = np.zeros(len(sizes), dtype=np.int64)
        for at, n in enumerate(longer[:-1].tolist()):
            steps = state[:n] << 8 | data[begins[:n] + at]
            arcs = self._arcs[steps]
            if arcs.min() < 0:
                self._learn_arcs(steps[arcs < 0])
                arcs = self._arcs[steps]
            state, tokens = arcs >> 32, arcs & 0xFFFFFFFF
            lengths = self._lengths[tokens]
            unsure = np.flatnonzero(lengths > 1)
            token, length = tokens[unsure], lengths[unsure]
            while len(unsure):
                refused = ~self._may_follow(last[rows[at + 1 - length] + unsure], token)
                unsure, token = unsure[refused], self._shorter[token[refused]]
                tokens[unsure] = token
                length = self._lengths[token]
                several = length > 1
                unsure, token, length = unsure[several], token[several], length[several]
            last[rows[at + 1] : rows[at + 1] + n] = tokens
        return last, rows

    def encode(self, utf8: bytes, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words that lie between ``begins`` and ``ends``, and how many each word has."""
        sizes = ends - begins
        order = np.argsort(_LONGEST_AT_ONCE + 1 - np.minimum(sizes, _LONGEST_AT_ONCE + 1).astype(np.int16), kind="stable")
        most = min(_LONGEST_AT_ONCE, sizes[order[_FEW_WORDS]]) if len(order) > _FEW_WORDS else 0
        n_alone = np.count_nonzero(sizes > most)
        alone, order = order[:n_alone], order[n_alone:]
        counts = np.zeros(len(sizes), dtype=np.int64)
        single = [self._alone.encode(utf8[begins[word] : ends[word]]) for word in alone.tolist()]
        counts[alone] = list(map(len, single))
        backwards = []
        if len(order):
            left = sizes[order]
            last, rows = self._read(np.frombuffer(utf8, dtype=np.uint8), begins[order], left)
            words = np.arange(len(order))
            while len(words):
                tokens = last[rows[left] + words]
                backwards.append((order[words], tokens))
                counts[order[words]] += 1
                left = left - self._lengths[tokens]
                words, left = words[left > 0], left[left > 0]
        stops = np.cumsum(counts)
        ids = np.empty(counts.sum(), dtype="<u4")
        for after, (words, tokens) in enumerate(backwards, 1):
            ids[stops[words] - after] = tokens
        for word, own in zip(alone.tolist(), single):
            ids[stops[word] - len(own) : stops[word]] = own
        return ids, counts


class _Remembered(dict):
    """Encoded ids by chunk of text that follows a space, worked out on first use.

    When half of what may be kept is full it becomes the earlier half, from
    which only chunks that are met again return.
    """

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self._encode = encode
        self._earlier: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        ids = self._earlier.get(chunk) or self._encode(" " + chunk)
        if len(chunk) <= _LONGEST_KEPT_CHUNK:
            if len(self) >= MAX_CHUNKS // 2:
                self._earlier = dict(self)
                self.clear()
            self[chunk] = ids
        return ids

    def forget(self) -> None:
        self._earlier = {}
        self.clear()


class ChunkedEncoder:
    """Encodes whole texts with an encoder that splits them by :data:`SPLIT_PATTERN`.

    A space before a visible character always starts a word, so a text cut at
    such spaces can be encoded, and remembered, chunk by chunk. Only gaps of
    several blanks need the pattern's view of the whole text.
    """

    _WIDE_GAP = regex.compile(r" \s")

    def __init__(self, encode: Callable[[str], bytes]):
        self._encode = encode
        self._after_space = _Remembered(encode)

    def encode(self, text: str) -> bytes:
        if self._WIDE_GAP.search(text):
            return self._encode(text)
        first, *rest = text.split(" ")
        return self._encode(first) + b"".join(map(self._after_space.__getitem__, rest))

    def forget(self) -> None:
        """Free the chunks remembered; a worker process outlives its task."""
        self._after_space.forget()


class TextEncoder:
    """Encodes and decodes texts; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: bytes):
        self._ranks = read_ranks(vocabulary)
        self._tokens = [b""] * (max(self._ranks.values()) + 1)
        for token, rank in self._ranks.items():
            self._tokens[rank] = token

    @cached_property
    def _words(self) -> WordsEncoder:
        """Built with the first text, as a worker that only decodes needs none."""
        return WordsEncoder(self._ranks)

    def encode(self, text: str) -> bytes:
        return self._encode_together([text])[0]

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """:meth:`encode` for each text, some texts at a time."""
        together, characters = [], 0
        for text in texts:
            together.append(text)
            characters += len(text)
            if characters >= _CHARACTERS_AT_ONCE:
                yield from self._encode_together(together)
                together, characters = [], 0
        yield from self._encode_together(together)

    def _encode_together(self, texts: list[str]) -> list[bytes]:
        utf8, begins, before = word_starts(texts)
        ends = np.append(begins[1:], len(utf8))
        ids, counts = [], [np.zeros(1, dtype=np.int64)]
        for at in range(0, len(begins), _WORDS_AT_ONCE):
            some = slice(at, at + _WORDS_AT_ONCE)
            for kept, found in zip((ids, counts), self._words.encode(utf8, begins[some], ends[some])):
                kept.append(found)
        joined = b"".join(ids)
        stops = 4 * np.cumsum(np.concatenate(counts))
        places = [*stops[before].tolist(), len(joined)]
        return [joined[start:stop] for start, stop in zip(places, places[1:])]

    def decode(self, ids: bytes) -> str:
        return "".join(self.stream(np.frombuffer(ids, dtype="<u4").tolist()))

    def stream(self, ids: Sequence[int]) -> Iterator[str]:
        """Text piece by piece. A character whose bytes lie in several tokens
        comes out with its last byte; bytes that are no UTF-8 become U+FFFD."""
        utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), _IDS_PER_STEP):
            yield utf8.decode(b"".join(map(self._tokens.__getitem__, ids[at : at + _IDS_PER_STEP])))
        yield utf8.decode(b"", final=True)


@lru_cache(maxsize=2)
def text_encoder(vocabulary: bytes) -> TextEncoder:
    """One encoder for each vocabulary in a Python worker."""
    return TextEncoder(vocabulary)


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """Contents of a rank file (about a megabyte), to hand to the tasks.

    ``folder`` defaults to the one named by ``TOKENIZER_DIR``.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_text(text: Column, vocabulary: bytes) -> Column:
    """Token ids of each text as little-endian unsigned 32-bit integers.

    Null and empty texts give no ids. Special tokens written out in a text
    are ordinary text.
    """

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(list(text_encoder(vocabulary).encode_all(texts)), dtype=object)

    return encode(F.coalesce(text, F.lit("")))


def decode_ids(ids: Column, vocabulary: bytes) -> Column:
    """The text that :func:`encode_text` ids stand for; null gives empty text."""

    @F.pandas_udf("string")
    def decode(encoded: pd.Series) -> pd.Series:
        return encoded.map(text_encoder(vocabulary).decode)

    return decode(F.coalesce(ids, F.lit(b"")))


def encode_and_decode(text: Column, vocabulary: bytes) -> Column:
    """``ids`` of :func:`encode_text` and ``decoded``, the text read back from them.

    Both come from one Python worker, so the ids do not travel to a second one.
    """

    @F.pandas_udf("ids binary, decoded string")
    def both(texts: pd.Series) -> pd.DataFrame:
        encoder = text_encoder(vocabulary)
        ids = list(encoder.encode_all(texts))
        return pd.DataFrame({"ids": ids, "decoded": [encoder.decode(each) for each in ids]})

    return both(F.coalesce(text, F.lit("")))
