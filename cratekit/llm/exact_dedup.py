"""Exact deduplication of a batch against an immutable snapshot of earlier texts.

A snapshot keeps one row per distinct text and, for each bucket of digests, a
static binary fuse filter. Digests of a new batch are grouped among themselves
first, then pass the filters; only those that may be known are joined with the
snapshot's buckets, where all 32 bytes of the SHA-256 digest and the text's
length must agree. Texts themselves never leave the scan.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratekit.llm import fuse_filter
from cratekit.llm.rows import numbered, without
from cratekit.llm.text import lower_ascii
from cratekit.session import stored

#: Digests for one filter, and the fewest buckets, so that work is always spread.
KEYS_PER_BUCKET = 1 << 14
LEAST_BUCKETS = 64


def fingerprints(docs: DataFrame, row: Column | None = None) -> DataFrame:
    """``row``, ``doc_id``, ``digest`` and ``size`` of each text, stored once.

    Texts that differ only in the case of A to Z are equal; null is empty.
    """
    text = lower_ascii(F.coalesce("text", F.lit("")))
    named = docs.select(
        (F.monotonically_increasing_id() if row is None else row).alias("row"), "doc_id", text.alias("text")
    )
    return stored(
        named.select("row", "doc_id", F.sha2("text", 256).alias("digest"), F.octet_length("text").alias("size")),
        "fingerprints",
    )


def _groups(prints: DataFrame, buckets: int) -> DataFrame:
    """One row per distinct text. The largest ``doc_id`` stays; among repeated
    rows of it, the one with the largest row number."""
    key = F.xxhash64("digest")
    return (
        prints.groupBy("digest", "size")
        .agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("copies"))
        .select("digest", "size", "keep", "copies", key.alias("key"), F.pmod(key, F.lit(buckets)).alias("bucket"))
    )


def snapshot(prints: DataFrame, buckets: int) -> tuple[DataFrame, DataFrame]:
    """The stored groups of a batch, and the filter of each bucket."""
    groups = stored(_groups(prints, buckets), "snapshot_groups")

    def build(keys: pd.DataFrame) -> pd.DataFrame:
        found = fuse_filter.build(keys["key"].to_numpy().view(np.uint64))
        return pd.DataFrame({"bucket": keys["bucket"].iloc[:1], "filter": [found]})

    filters = groups.select("bucket", "key").groupBy("bucket").applyInPandas(build, "bucket long, filter binary")
    return groups, stored(filters, "snapshot_filters")


def screen(groups: DataFrame, filters: DataFrame) -> DataFrame:
    """Digests of ``groups`` that a snapshot may hold; none that it holds is missed."""

    def pass_filter(incoming: pd.DataFrame, fuse: pd.DataFrame) -> pd.DataFrame:
        if incoming.empty or fuse.empty:
            return incoming[["digest"]].iloc[:0]
        hit = fuse_filter.may_contain(fuse["filter"].iloc[0], incoming["key"].to_numpy().view(np.uint64))
        return incoming.loc[hit, ["digest"]]

    incoming = groups.select("bucket", "key", "digest").groupBy("bucket")
    return incoming.cogroup(filters.groupBy("bucket")).applyInPandas(pass_filter, "digest string")


def match_copies(prints: DataFrame, known: Column) -> DataFrame:
    """For each fingerprint, the document that stays and the size of its group.

    Rows where ``known`` is true make up the snapshot; the others are the new
    batch screened against it. Returns row, doc_id, digest, keep (doc_id and
    row) and copies. An empty table gives no rows.
    """
    marked = prints.withColumn("known", F.coalesce(known, F.lit(False)))
    buckets = max(LEAST_BUCKETS, -(-prints.count() // KEYS_PER_BUCKET))
    earlier, filters = snapshot(marked.filter("known"), buckets)
    batch = stored(_groups(marked.filter("not known"), buckets), "batch_groups")
    suspects = batch.join(screen(batch, filters), "digest", "left_semi")
    both = suspects.alias("new").join(earlier.alias("old"), ["digest", "size"]).select(
        "digest",
        F.greatest("new.keep", "old.keep").alias("joint_keep"),
        (F.col("new.copies") + F.col("old.copies")).alias("joint_copies"),
    )
    sides = earlier.withColumn("known", F.lit(True)).unionByName(batch.withColumn("known", F.lit(False)))
    settled = stored(
        sides.join(both, "digest", "left").select(
            "digest",
            "known",
            F.coalesce("joint_keep", "keep").alias("keep"),
            F.coalesce("joint_copies", "copies").alias("copies"),
        ),
        "copy_groups",
    )
    return marked.join(settled, ["digest", "known"]).select("row", "doc_id", "digest", "keep", "copies")


def in_earlier_half(doc_id: Column) -> Column:
    """A fixed half of all ids, to process one table as a snapshot and a batch."""
    return F.pmod(F.xxhash64(doc_id), F.lit(2)) == 0


def drop_copies(docs: DataFrame, at_rest: bool = False) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns as they were.

    The row with the largest ``doc_id`` stays; of fully repeated rows, one. Say
    ``at_rest`` for rows read from Parquet files as they are.
    """
    rows = numbered(docs, at_rest)
    prints = fingerprints(rows.select("row", "doc.doc_id", "doc.text"), F.col("row"))
    matched = match_copies(prints, in_earlier_half(F.col("doc_id")))
    return without(rows, matched.filter(F.col("row") != F.col("keep.row")))
