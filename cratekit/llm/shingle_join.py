"""Exact Jaccard join of documents by their five-word shingles.

Two documents link when their shingle sets overlap by 80 percent of the union.
The shingles of a set are dealt over parts by their hashes. Similar sets differ
in few shingles, so about half of their parts are equal at least, and so are
several among the first few of each. These are the keys by which documents form
families; a tree of signatures then compares the whole sets of each family.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratekit.llm.bagminhash import byte_shingles, in_portions
from cratekit.llm.families import find_families, in_blocks, link_families
from cratekit.llm.rows import sifted
from cratekit.llm.signature_tree import PERCENT
from cratekit.operators.components import connected_components
from cratekit.session import stored

#: Keys of a set in a size class, and how many of them similar sets share at least.
KEYS = 64
SHARED_KEYS = 8

_SIGNED = "id long, doc_id long, place long, n_shingles long, digest binary, keys array<struct<least:int,parts:array<long>>>"


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The distinct shingles of each text as ordered hashes.

    Words are runs of characters other than blanks, compared without the case
    of A to Z. Fewer than five words make one shingle; no word makes none.
    """
    text_of, hashes = byte_shingles([(text or "").encode("utf-8", "replace").lower() for text in texts])
    order = np.lexsort((hashes, text_of))
    text_of, hashes = text_of[order], hashes[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text_of[1:] != text_of[:-1])
    return np.split(hashes[new].astype("<u8"), np.searchsorted(text_of[new], np.arange(1, len(texts))))


def part_keys(shingles: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Keys by which similar sets meet, with how many they have in common at least.

    Sets are compared by size class, from one power of two to the next, each in
    the class of the larger. Up to 127 shingles, each is a part. Larger sets
    have three parts for every four shingles of the smallest of their class. Keys
    are a set's first parts in an order that all sets share: one more for each
    shingle by which a similar set may differ, or ``KEYS`` if that is fewer. At
    least about half of the parts of two similar sets are equal, so the chance
    that fewer than ``SHARED_KEYS`` of ``KEYS`` are is below 1e-12.
    """
    n = len(shingles)
    own = max(n, 1).bit_length() - 1
    found = []
    for size_class in (own, own + 1):
        largest = min((2 << size_class) - 1, n * 100 // PERCENT)
        if largest < 1 << size_class:
            continue
        with np.errstate(over="ignore"):
            if size_class < 7:
                parts = shingles * np.uint64(2 * size_class + 1)
            else:
                # The high bits deal the shingles out; the sum of a part's shingles stands for it.
                part = ((shingles >> np.uint64(32)) * np.uint64(3 << size_class - 2)) >> np.uint64(32)
                order = np.argsort(part, kind="stable")
                begins = np.flatnonzero(np.diff(part[order], prepend=np.uint64(1 << 63)))
                parts = np.add.reduceat(shingles[order], begins) * np.uint64(2 * size_class + 1)
        differ = (n + largest) * (100 - PERCENT) // (100 + PERCENT)
        common = min(SHARED_KEYS, max(1, (3 << size_class) // 32))
        found.append((common, np.sort(parts)[: min(differ + common, KEYS)].view(np.int64)))
    return found


def _sign(docs: DataFrame) -> DataFrame:
    """For each row an ``id``, its number of shingles, the digest of its set and its keys."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole = [text or "" for text in batch["text"]]
            for part in in_portions(whole):
                sets = shingle_sets(whole[part])
                keys = [[{"least": c, "parts": p} for c, p in part_keys(s)] if len(s) else [] for s in sets]
                yield pd.DataFrame({
                    "id": batch["id"][part],
                    "doc_id": batch["doc_id"][part].astype("Int64"),
                    "place": batch["place"][part],
                    "n_shingles": [len(s) for s in sets],
                    "digest": [blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                    "keys": keys,
                })

    numbered = docs.select(F.monotonically_increasing_id().alias("id"), "doc_id", _place().alias("place"), "text")
    return numbered.mapInPandas(sign, _SIGNED)


def _place():
    """Finds a row again; repeated rows share it."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def link_documents(docs: DataFrame) -> DataFrame:
    """Documents that similar ones join, directly or through others.

    Returns for each row of ``docs`` its doc_id, n_shingles (distinct ones) and
    component_id, the smallest doc_id that links reach. Null and empty texts and
    those without a word have no shingles and link with nothing; repeated rows
    link with each other; ids that are null are never a component's name unless
    it has no other. Other columns are not read; an empty table gives no rows.
    """
    signed = stored(_sign(docs), "signed_documents")
    some = signed.filter("n_shingles > 0")
    one = F.min(F.struct("id", "place", "n_shingles")).alias("one")
    sets = stored(some.groupBy("digest").agg(one, F.min("doc_id").alias("doc_id")).select("digest", "doc_id", "one.*"), "shingle_sets")
    families = find_families(some.select("id", "keys").join(sets.select("id"), "id", "left_semi"))
    members = sets.select("id", "digest", "place", F.col("n_shingles").alias("size")).join(families, "id")
    members = stored(in_blocks(members), "family_members")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole = [text or "" for text in batch["text"]]
            for part in in_portions(whole):
                found = [s.tobytes() for s in shingle_sets(whole[part])]
                yield pd.DataFrame({"digest": [blake2b(s, digest_size=16).digest() for s in found], "shingles": found})

    texts = sifted(docs.select(_place().alias("place"), "text"), members, "place").join(members.select("place"), "place", "left_semi")
    shingles = texts.dropDuplicates(["place"]).select("text").mapInPandas(read, "digest binary, shingles binary")
    whole = members.join(shingles, "digest").drop("digest", "place").withColumnRenamed("shingles", "elements")
    links = link_families(whole.dropDuplicates(["id"]))
    nodes = links.select(F.col("a").alias("node")).union(links.select("b"))
    joined = connected_components(links, nodes).toDF("id", "component")
    named = sets.select("id", "digest", "doc_id").join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_digest = named.join(names, "component").select("digest", "component_id")
    linked = some.select("doc_id", "n_shingles", "digest").join(by_digest, "digest", "left").drop("digest")
    return linked.union(signed.filter("n_shingles = 0").select("doc_id", "n_shingles", "doc_id"))
