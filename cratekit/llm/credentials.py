"""Finding credentials in text, also those whose parts only betray each other.

Assigned passwords and tokens, access key ids and long hexadecimal strings are
reported wherever they stand. Weaker parts (user names, short key ids, random
looking strings, service addresses) are common in clean text; they are
reported only when a complementary part starts close by in the same document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratekit.llm.rows import numbered
from cratekit.session import stored

#: Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
STRONG_KINDS = 3

#: How far apart the starts of two parts may lie, in characters.
SCOPE = 200

#: Which part each kind stands for, and which parts a weak kind needs nearby.
PART_OF = {"assign": "secret", "access": "identifier", "hex": "secret"}
NEEDS = {"identifier": ("secret",), "secret": ("identifier", "endpoint"), "endpoint": ("secret",)}

_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_USER = re.compile(r"""(?ai:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]{3,}""")
_RANDOM = re.compile(r"[A-Za-z0-9+/_-]{20,}")
_ENDPOINT = re.compile(r"""[a-z][a-z+]{2,15}://[^\s"'<>]+""")

_SPANS = "array<struct<start: int, kind: int, end: int>>"


def _looks_random(value: str) -> bool:
    return any(c.isdigit() for c in value) and any(c.isupper() for c in value) and any(c.islower() for c in value)


def find_parts(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of all parts in order; ends are exclusive."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    weak = [(m.start(), 3, m.end()) for m in _USER.finditer(text)]
    for m in _ACCESS.finditer(text):
        (found if m.end() - m.start() >= 16 else weak).append((m.start(), 1 if m.end() - m.start() >= 16 else 3, m.end()))
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    weak += [(m.start(), 4, m.end()) for m in _RANDOM.finditer(text) if _looks_random(m[0])]
    weak += [(m.start(), 5, m.end()) for m in _ENDPOINT.finditer(text)]
    return sorted(found + [w for w in weak if not any(w[0] < end and start < w[2] for start, _, end in found)])


def _scan(docs: DataFrame) -> DataFrame:
    """``row``, ``doc_id`` and all parts of each whole text, stored once."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [
                [{"start": start, "kind": kind, "end": end} for start, kind, end in find_parts(text)]
                for text in batch["text"]
            ]
            yield pd.DataFrame({"row": batch["row"], "doc_id": batch["doc_id"].astype("Int64"), "parts": parts})

    texts = docs.select("row", F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    row_type = docs.schema["row"].dataType.simpleString()
    return stored(texts.mapInPandas(scan, f"row {row_type}, doc_id long, parts {_SPANS}"), "credential_parts")


def _linked(scanned: DataFrame) -> DataFrame:
    """Weak parts with a complementary part in scope: an interval join.

    Positions are cut into cells as wide as the scope. A partner in the same
    cell is always near; of the cells beside it only the last start before
    and the first start after matter, so each cell keeps just these two and
    no pairs are listed, however many parts a document has.
    """
    kinds = F.array(*[F.lit(PART_OF.get(kind, kind)) for kind in KINDS])
    parts = scanned.select("row", F.explode("parts").alias("part")).select(
        "row",
        "part",
        F.element_at(kinds, F.col("part.kind") + 1).alias("role"),
        F.floor(F.col("part.start") / SCOPE).alias("cell"),
    )
    edges = parts.groupBy("row", "role", "cell").agg(
        F.min("part.start").alias("first"), F.max("part.start").alias("last")
    )
    needs = F.create_map(*[x for kind, roles in NEEDS.items() for x in (F.lit(kind), F.array(*map(F.lit, roles)))])
    weak = parts.filter(F.col("part.kind") >= STRONG_KINDS).select(
        "row", "part", F.explode(needs[F.col("role")]).alias("role"), F.explode(F.sequence(F.col("cell") - 1, F.col("cell") + 1)).alias("cell")
    )
    near = (F.abs(F.col("part.start") - F.col("first")) <= SCOPE) | (F.abs(F.col("part.start") - F.col("last")) <= SCOPE)
    return weak.join(edges, ["row", "role", "cell"]).filter(near).select("row", "part").distinct()


def find_credentials(docs: DataFrame) -> DataFrame:
    """Spans of credentials in whole texts, for ``row``, ``doc_id`` and ``text``.

    Returns row, doc_id, strong (spans reported wherever they stand) and
    spans (those and the linked weak parts), each ordered by start and kind.
    Positions count characters. A null text has no spans.
    """
    scanned = _scan(docs)
    linked = _linked(scanned).groupBy("row").agg(F.collect_list("part").alias("linked"))
    strong = F.filter("parts", lambda part: part["kind"] < STRONG_KINDS)
    return scanned.join(linked, "row", "left").select(
        "row",
        "doc_id",
        strong.alias("strong"),
        F.when(F.col("linked").isNull(), strong)
        .otherwise(F.array_sort(F.concat(strong, F.col("linked"))))
        .alias("spans"),
    )


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ","
    )


def mask_credentials(docs: DataFrame, at_rest: bool = False) -> DataFrame:
    """``docs`` with every credential in ``text`` replaced by ``[credential]``.

    All rows stay. Say ``at_rest`` for rows read from Parquet files as they are. A column ``n_chars`` is set to the new length where the
    text has changed; other columns are as they were.
    """
    rows = numbered(docs, at_rest)
    found = find_credentials(rows.select("row", "doc.doc_id", "doc.text")).filter(F.size("spans") > 0)

    @F.pandas_udf("string")
    def mask(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        masked = []
        for text, begin, end in zip(texts, starts, ends):
            if begin is None:
                masked.append(text)
                continue
            pieces, at = [], 0
            for start, stop in zip(begin, end):
                if start >= at:
                    pieces += [text[at:start], "[credential]"]
                at = max(at, stop)
            masked.append("".join(pieces) + text[at:])
        return pd.Series(masked, dtype=object)

    joined = rows.join(found.select("row", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends")), "row", "left")
    text = mask(F.col("doc.text"), F.col("starts"), F.col("ends"))
    changed = joined.select("doc", F.col("starts").isNotNull().alias("changed"), text.alias("masked"))
    columns = []
    for name in docs.columns:
        value = F.col("doc")[name]
        if name == "text":
            value = F.col("masked")
        elif name == "n_chars":
            kind = docs.schema[name].dataType
            value = F.when(F.col("changed"), F.char_length("masked").cast(kind)).otherwise(value)
        columns.append(value.alias(name))
    return changed.select(*columns)
