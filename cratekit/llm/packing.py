"""Packing tokenised documents into sequences of a fixed capacity, by length patterns.

Only the histogram of piece lengths decides how sequences are filled (Krell et
al., "Efficient Sequence Packing without Cross-contamination", 2021). Patterns
of a few lengths that fill a sequence exactly are enumerated, their repeat
counts are fitted to the histogram by non-negative least squares and rounded,
and the lengths left over are placed best-fit, longest first. The plan's size
depends on the capacity, not on the data; Spark then deals the pieces to it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratekit.llm.bpe import SPLIT_PATTERN, ChunkedEncoder, read_ranks
from cratekit.session import stored

CAPACITY = 1024
END_OF_DOCUMENT = 2

_FIT_STEPS = 400
_PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long"

#: One kind of sequence: the lengths in it, in order, and how often it occurs.
Pattern = tuple[tuple[int, ...], int]


@lru_cache(maxsize=2)
def _encoder(vocabulary: bytes) -> ChunkedEncoder:
    encoding = tiktoken.Encoding(
        "packing", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(vocabulary), special_tokens={}
    )
    return ChunkedEncoder(lambda text: np.array(encoding.encode_ordinary(text), dtype="<u4").tobytes())


def _ranks(length: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Each piece's number among those of its length, counting on from ``seen``."""
    order = np.argsort(length, kind="stable")
    in_order = length[order]
    ranks = np.empty(len(length), dtype=np.int64)
    ranks[order] = np.arange(len(length)) - np.searchsorted(in_order, in_order) + seen[in_order]
    seen += np.bincount(length, minlength=len(seen))
    return ranks


def cut_documents(
    docs: DataFrame, vocabulary: bytes, capacity: int = CAPACITY, end_id: int = END_OF_DOCUMENT, keep_ids: bool = False
) -> DataFrame:
    """Tokenise ``doc_id``, ``text`` and cut each document into pieces of at most ``capacity`` ids.

    A document's ids are those of its whole text, then ``end_id``; a null text
    counts as empty. Only the first piece of a longer document is shorter than
    the capacity. Returns doc_id, piece, start, length, ids_crc32, with
    ``keep_ids`` also ids (little-endian unsigned 32-bit integers), and ``part``
    and ``rank``: the task that cut a piece, and the piece's number among the
    task's pieces of that length.
    """
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(vocabulary)
        part_id, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text) + end
                total = len(ids) // 4
                start, stop = 0, total % capacity or capacity
                for piece in range(-(-total // capacity)):
                    part = ids[4 * start : 4 * stop]
                    row = (doc_id, piece, start, stop - start, zlib.crc32(part))
                    rows.append((*row, part) if keep_ids else row)
                    start, stop = stop, stop + capacity
            pieces = pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64", "length": "int64"})
            yield pieces.assign(part=part_id, rank=_ranks(pieces["length"].to_numpy(), seen))
        encoder.forget()

    schema = _PIECES + (", ids binary" if keep_ids else "")
    names = [field.split()[0] for field in schema.split(", ")]
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(cut, schema + ", part int, rank long")


def _exact_patterns(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Every pair and triple of occurring lengths that fills a sequence; a
    pair has length 0 in its first place."""
    present = counts > 0
    present[0] = True
    first, second = np.meshgrid(np.arange(capacity // 3 + 1), np.arange(1, capacity // 2 + 1), indexing="ij")
    third = capacity - first - second
    usable = (first <= second) & (second <= third) & present[first] & present[second] & present[third]
    return np.stack([first[usable], second[usable], third[usable]], axis=1)


def _fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative least squares by multiplicative steps: repeats x that
    bring the lengths used by all patterns close to the histogram."""
    wanted = counts.astype(float)
    wanted[0] = 0
    weight = (patterns > 0).astype(float)
    repeats = np.ones(len(patterns))
    target = (wanted[patterns] * weight).sum(axis=1)
    for _ in range(_FIT_STEPS):
        used = np.bincount(patterns.ravel(), (weight * repeats[:, None]).ravel(), minlength=len(counts))
        repeats *= target / np.maximum((used[patterns] * weight).sum(axis=1), 1e-12)
    return repeats


def _best_fit(left: np.ndarray, capacity: int) -> list[Pattern]:
    """Best-fit decreasing over a histogram, many equal sequences at a time."""
    by_space: dict[int, list[Pattern]] = {}

    def keep(lengths: tuple[int, ...], repeats: int) -> None:
        if repeats:
            by_space.setdefault(capacity - sum(lengths), []).append((lengths, repeats))

    for length in range(capacity, 0, -1):
        count = int(left[length])
        while count:
            space = min((s for s in by_space if s >= length), default=None)
            if space is None:
                lengths, repeats = (), count
                space = capacity
            else:
                lengths, repeats = by_space[space].pop()
                if not by_space[space]:
                    del by_space[space]
            each = min(space // length, count)
            filled = min(repeats, count // each)
            keep(lengths + (length,) * each, filled)
            if lengths:
                keep(lengths, repeats - filled)
            count -= each * filled
    return [pattern for group in by_space.values() for pattern in group]


def _rounded(patterns: np.ndarray, repeats: np.ndarray, counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Whole repeats, most frequent patterns first and never more than the
    histogram holds; what they leave is packed best-fit."""
    left = counts.copy()
    plan: list[Pattern] = []
    for at in np.argsort(-repeats, kind="stable"):
        if repeats[at] < 1:
            break
        lengths = [int(n) for n in patterns[at] if n]
        times = int(min(repeats[at], min(left[n] // lengths.count(n) for n in lengths)))
        if times:
            plan.append((tuple(lengths), times))
            for n in lengths:
                left[n] -= times
    return plan + _best_fit(left, capacity)


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY) -> list[Pattern]:
    """Patterns and repeats that hold each length ``counts[length]`` times.

    The fitted repeats are rounded down and to the nearest; the plan with
    fewer sequences is taken.
    """
    left = counts.astype(np.int64).copy()
    full: list[Pattern] = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    patterns = _exact_patterns(left, capacity)
    repeats = _fit_repeats(patterns, left)
    plans = [_rounded(patterns, whole(repeats), left, capacity) for whole in (np.floor, np.rint)]
    return full + min(plans, key=lambda plan: sum(times for _, times in plan))


def _slots(plan: list[Pattern], capacity: int) -> tuple[np.ndarray, ...]:
    """For pieces ordered by length and rank: where each run of slots starts,
    its first sequence, and the offset in the sequence."""
    runs, sequence = [], 0
    for lengths, repeats in plan:
        offset = 0
        for length in lengths:
            runs.append((length, repeats, sequence, offset))
            offset += length
        sequence += repeats
    table = np.array(sorted(runs), dtype=np.int64).reshape(-1, 4)
    ends = np.cumsum(table[:, 1])
    totals = np.bincount(table[:, 0], table[:, 1], minlength=capacity + 1).astype(np.int64)
    return ends - table[:, 1], table[:, 2], table[:, 3], np.cumsum(totals) - totals


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the rows of :func:`cut_documents`, in place of part and rank.

    Every row gets a place; places in a sequence have no gaps, and no sequence
    exceeds the capacity. Equal lengths are interchangeable, so rows are only
    numbered within their length: by each task as it writes them, then shifted
    by the count in earlier parts. Rows themselves are not shuffled for it.
    """
    numbered = stored(pieces, "packing_pieces")
    per_part = numbered.groupBy("part", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = per_part.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shift"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in per_part.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    starts, sequences, offsets, first = _slots(plan_sequences(counts, capacity), capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        slot = first[length.to_numpy()] + rank.to_numpy()
        run = np.searchsorted(starts, slot, side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[run] + slot - starts[run], "offset": offsets[run]})

    ranked = numbered.join(shifts, ["part", "length"])
    placed = ranked.withColumn("place", place("length", F.col("rank") + F.col("shift")))
    return placed.select(*[name for name in pieces.columns if name not in ("part", "rank")], "place.*")


def pack_documents(
    docs: DataFrame, vocabulary: bytes, capacity: int = CAPACITY, end_id: int = END_OF_DOCUMENT, keep_ids: bool = False
) -> DataFrame:
    """Tokenise, cut and pack whole documents; one row for each piece."""
    return pack_pieces(cut_documents(docs, vocabulary, capacity, end_id, keep_ids), capacity)
