"""Near-duplicate classes by BagMinHash signatures, bands and an exact check.

Texts count as near duplicates when the weighted Jaccard similarity of their
bags of five-word shingles is at least 0.8. Signatures are cut into bands, and
similar texts agree in many of them. Texts that share bands form families, in
which whole bags are compared; linked texts form classes as connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratekit.llm.bagminhash import bags, band_keys, in_portions, signatures
from cratekit.llm.families import find_families, in_blocks, link_families
from cratekit.llm.rows import numbered, sifted, without
from cratekit.operators.components import connected_components
from cratekit.session import stored

#: Texts with the least similarity agree in a band of two components with chance
#: 0.64, so in about 20 of 32 bands. The chance that they share fewer than
#: ``SHARED_BANDS`` is about one in a million.
BANDS = 32
ROWS_PER_BAND = 2
SHARED_BANDS = 8

_KEYS = "keys array<struct<least:int,parts:array<long>>>"
_TURN = np.uint64(0x9E3779B97F4A7C15)


def text_bands(texts: list[str]) -> list[np.ndarray]:
    """The band keys of each text's signature; none for a text without words."""
    found, has_words = signatures(texts, BANDS * ROWS_PER_BAND)
    return [keys if some else keys[:0] for keys, some in zip(band_keys(found, BANDS), has_words)]


def whole_bags(texts: list[str]) -> list[np.ndarray]:
    """Each text's shingles as ordered hashes; a repeated one has a new hash each time.

    So the overlap of two bags is that of two sets.
    """
    owner, hashes, counts = bags(texts)
    turn = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    each = np.repeat(hashes, counts) + turn.astype(np.uint64) * _TURN
    of = np.repeat(owner, counts)
    each = each[np.lexsort((each, of))].astype("<u8")
    return np.split(each, np.searchsorted(of, np.arange(1, len(texts))))


def _in_parts(docs: DataFrame, columns: list[str], found, schema: str) -> DataFrame:
    """Apply ``found`` to portions of the column ``text``, with ``columns`` beside it."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole = batch["text"].tolist()
            for part in in_portions(whole):
                yield pd.DataFrame({name: batch[name][part].tolist() for name in columns} | found(whole[part]))

    return docs.select(*columns, F.coalesce("text", F.lit("")).alias("text")).mapInPandas(read, schema)


def _identity(bag: np.ndarray) -> bytes:
    return blake2b(bag.tobytes(), digest_size=16).digest()


def _sign(texts: list[str]) -> dict:
    whole = whole_bags(texts)
    keys = [[{"least": SHARED_BANDS, "parts": bands}] for bands in text_bands(texts)]
    return {"digest": [_identity(bag) for bag in whole], "size": [len(bag) for bag in whole], "keys": keys}


def _elements(texts: list[str]) -> dict:
    whole = whole_bags(texts)
    return {"elements": [bag.tobytes() for bag in whole]}


def label_documents(docs: DataFrame) -> DataFrame:
    """Near-duplicate class of each row, for columns ``row``, ``doc_id`` and ``text``.

    Returns row, doc_id, class_id (the largest doc_id of the class),
    class_size, and kept, true for one row of each class. Texts with equal bags
    are in one class, and so are all texts without a word, null included.
    """
    row_type = docs.schema["row"].dataType.simpleString()
    id_type = docs.schema["doc_id"].dataType
    # As text, a missing doc_id stays null in pandas and a large one exact.
    named = docs.withColumn("doc_id", F.col("doc_id").cast("string"))
    signed = _in_parts(
        named, ["row", "doc_id"], _sign, f"row {row_type}, doc_id string, digest binary, size long, {_KEYS}"
    ).withColumn("doc_id", F.col("doc_id").cast(id_type))
    signed = stored(signed.select(F.monotonically_increasing_id().alias("id"), "*"), "signed_texts")
    one = F.min(F.struct("id", "row", "size", "keys")).alias("one")
    sets = stored(signed.groupBy("digest").agg(one).select("digest", "one.*"), "different_texts")
    families = find_families(sets.filter("size > 0").select("id", "keys"))
    members = stored(in_blocks(sets.select("id", "row", "size").join(families, "id")), "family_members")
    texts = sifted(docs.select("row", "text"), members, "row").join(members, "row")
    placed = "id long, family long, size long, blocks int, block int"
    links = link_families(_in_parts(texts, ["id", "family", "size", "blocks", "block"], _elements, f"{placed}, elements binary"))
    nodes = links.select(F.col("a").alias("node")).union(links.select("b"))
    joined = connected_components(links, nodes).toDF("id", "component")
    classes = sets.select("id", "digest").join(joined, "id", "left").select("digest", F.coalesce("component", "id").alias("class"))
    labelled = stored(signed.select("row", "doc_id", "digest").join(classes, "digest").drop("digest"), "classes")
    best = labelled.groupBy("class").agg(F.max(F.struct("doc_id", "row")).alias("best"), F.count("*").alias("class_size"))
    return labelled.join(stored(best, "class_sizes"), "class").select(
        "row", "doc_id", F.col("best.doc_id").alias("class_id"), "class_size", (F.col("row") == F.col("best.row")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, at_rest: bool = False) -> DataFrame:
    """``docs`` with one row of each class, all columns as they were.

    Say ``at_rest`` for rows read from Parquet files as they are.
    """
    rows = numbered(docs, at_rest)
    labelled = label_documents(rows.select("row", "doc.doc_id", "doc.text"))
    return without(rows, labelled.filter("not kept"))
