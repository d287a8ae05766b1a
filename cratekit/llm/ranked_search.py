"""Ranked lexical search by best-first intervals over posting lists.

Documents are indexed in shards. Within a shard every term has a posting list,
and for the terms of a query a sparse table over the list gives the largest
score that the term adds to any document of an interval. The sum over the query's
terms bounds every document of the interval. The search takes the intervals
with the highest bounds first, scores the document at which the largest single
part lies, and splits the interval there, until no interval can hold a
document for the result. Nothing is skipped that could be in it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratekit.session import stored

#: A shard ends at so many documents or bytes of text, whichever comes first.
SHARD_DOCUMENTS = 4096
SHARD_BYTES = 1 << 24
#: Queries searched together in a shard.
QUERIES_AT_ONCE = 256
_INTERVALS_AT_ONCE = 256

#: ASCII letters and digits, and every byte of other characters.
_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")

#: Stands for a missing document id within a shard.
_NO_ID = np.iinfo(np.int64).min

_INDEX = "shard long, term string, documents long, words long, places binary, counts binary"


def split_terms(text: str | None) -> list[bytes]:
    """Terms of a text in UTF-8, A to Z in lower case; null has none."""
    return _TERM.findall(text.encode("utf-8", "replace").lower()) if text else []


def _postings(shard: int, ids: list[int], terms: list[list[bytes]]) -> pd.DataFrame:
    """The index rows of a shard: one for its documents, one for each term."""
    lengths = np.array([len(t) for t in terms], dtype="<u4")
    codes, names = pd.factorize(np.array([term for each in terms for term in each], dtype=object))
    keys = codes.astype(np.int64) * len(terms) + np.repeat(np.arange(len(terms)), lengths)
    keys, counts = np.unique(keys, return_counts=True)
    ends = np.searchsorted(keys, np.arange(len(names) + 1) * len(terms))
    places, counts = (keys % len(terms)).astype("<u4"), counts.astype("<u4")
    own = [slice(a, b) for a, b in zip(ends[:-1], ends[1:])]
    return pd.DataFrame({
        "shard": shard,
        "term": [None] + [name.decode() for name in names],
        "documents": [int((lengths > 0).sum())] + np.diff(ends).tolist(),
        "words": [int(lengths.sum())] + [int(counts[s].sum()) for s in own],
        "places": [np.array(ids, dtype="<i8").tobytes()] + [places[s].tobytes() for s in own],
        "counts": [lengths.tobytes()] + [counts[s].tobytes() for s in own],
    })


def index_documents(docs: DataFrame) -> DataFrame:
    """Index of columns ``doc_id`` and ``text``, to be stored and searched often.

    For each shard and term: the number of ``documents`` that hold it and of
    its occurrences, their places in the shard and the count in each. A row
    without a term lists the shard's document ids and lengths instead.
    """

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = TaskContext.get().partitionId() << 32
        ids, terms, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids.append(int(doc_id))
                terms.append(split_terms(text))
                size += len(text or "")
                if len(ids) == SHARD_DOCUMENTS or size >= SHARD_BYTES:
                    yield _postings(shard, ids, terms)
                    shard, ids, terms, size = shard + 1, [], [], 0
        if ids:
            yield _postings(shard, ids, terms)

    known = F.coalesce("doc_id", F.lit(_NO_ID)).cast("long").alias("doc_id")
    return docs.select(known, "text").mapInPandas(build, _INDEX)


class _Postings:
    """Posting lists of one shard with a sparse table of their largest scores."""

    def __init__(self, rows: pd.DataFrame, lengths: np.ndarray, documents: int, words: int):
        self.width = len(lengths) + 1
        size = np.array([len(p) // 4 for p in rows["places"]])
        self.begins = np.concatenate([[0], np.cumsum(size)])
        places = np.frombuffer(b"".join(rows["places"]), "<u4").astype(np.int64)
        tf = np.frombuffer(b"".join(rows["counts"]), "<u4").astype(np.int64)
        self.keys = np.repeat(np.arange(len(size)), size) * self.width + places
        norm = 50 + 50 * lengths[places] * documents // words
        self.scores = np.repeat(rows["weight"].to_numpy(), size) * (1_000_000_000 * tf // (1000 * tf + 20 * norm))
        # Level j names the best posting of each run of 2**j postings.
        best = np.arange(len(self.keys), dtype=np.int32)
        self.best = [best]
        while len(best) > 1 and 1 << len(self.best) <= size.max():
            left, right = best[: -(1 << len(self.best) - 1)], best[1 << len(self.best) - 1 :]
            best = np.where(self.scores[left] >= self.scores[right], left, right)
            self.best.append(best)

    def find(self, terms: np.ndarray, places: np.ndarray) -> np.ndarray:
        """For each place and term, the first posting at or after the place."""
        return np.searchsorted(self.keys, terms * self.width + places[:, None])

    def largest(self, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best posting and its score for each range; 0 for an empty one."""
        length = np.maximum(stop - start, 1)
        level = np.frexp(length)[1] - 1
        found = np.zeros(start.shape, dtype=np.int64)
        score = np.zeros(start.shape, dtype=np.int64)
        for j in np.unique(level):
            at = (level == j) & (stop > start)
            table = self.best[j]
            one, two = table[start[at]], table[stop[at] - (1 << int(j))]
            found[at] = np.where(self.scores[one] >= self.scores[two], one, two)
            score[at] = self.scores[found[at]]
        return found, score


def _search(postings: _Postings, terms: np.ndarray, ids: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``limit`` best documents for a query, as ids and scores above 0."""
    starts, stops = postings.begins[terms][None], postings.begins[terms + 1][None]
    best, parts = postings.largest(starts, stops)
    bounds = parts.sum(axis=1)
    top_ids, top_scores, least = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), 1
    while len(bounds):
        order = np.argsort(-bounds, kind="stable")
        now, later = order[:_INTERVALS_AT_ONCE], order[_INTERVALS_AT_ONCE:]
        rows = np.arange(len(now))
        # The document where the largest single part lies is scored and splits its interval.
        split = postings.keys[best[now][rows, parts[now].argmax(axis=1)]] % postings.width
        at = postings.find(terms, split)
        hit = at < stops[now]
        hit[hit] = postings.keys[at[hit]] % postings.width == np.broadcast_to(split[:, None], at.shape)[hit]
        scores = np.where(hit, postings.scores[np.minimum(at, len(postings.keys) - 1)], 0).sum(axis=1)
        top_ids, top_scores = np.concatenate([top_ids, ids[split]]), np.concatenate([top_scores, scores])
        keep = np.lexsort((top_ids, -top_scores))[:limit]
        top_ids, top_scores = top_ids[keep], top_scores[keep]
        if len(keep) == limit:
            least = top_scores[-1]
        new_starts = np.concatenate([starts[now], at + hit])
        new_stops = np.concatenate([at, stops[now]])
        new_best, new_parts = postings.largest(new_starts, new_stops)
        starts, stops = np.concatenate([starts[later], new_starts]), np.concatenate([stops[later], new_stops])
        best, parts = np.concatenate([best[later], new_best]), np.concatenate([parts[later], new_parts])
        bounds = np.concatenate([bounds[later], new_parts.sum(axis=1)])
        # An equal score may still win by a smaller id.
        open_ = (bounds >= least) & (bounds > 0)
        starts, stops, best, parts, bounds = starts[open_], stops[open_], best[open_], parts[open_], bounds[open_]
    return top_ids, top_scores


def _query_terms(queries: DataFrame) -> DataFrame:
    """``query`` (a number), its ``item_id`` and each of its distinct terms once."""

    @F.pandas_udf("array<string>")
    def terms(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [t.decode() for t in dict.fromkeys(split_terms(text))])

    listed = queries.select("item_id", F.explode(terms(F.col("text"))).alias("term")).distinct()
    grouped = listed.groupBy("item_id").agg(F.collect_list("term").alias("terms"))
    return stored(grouped.select(F.monotonically_increasing_id().alias("query"), "item_id", "terms"), "query_terms")


def search(index: DataFrame, queries: DataFrame, limit: int = 50) -> DataFrame:
    """The ``limit`` best documents of a stored ``index`` for each query.

    ``queries`` has ``item_id`` and ``text``; rows of one id count as one text, and
    other columns are not read. A term found in df of N documents weighs
    floor(1000 * ln((2N + 2) / (2df + 1))); its part grows with its count in the
    document, less so in long ones. Returns item_id, rank (from 1), doc_id and
    score. Documents with a score of 0 are left out, equal scores come in
    order of doc_id with null first, and a query without any hit has no rows.
    """
    shards = index.filter("term is null")
    totals = shards.agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")).first()
    documents, words = totals.documents or 0, totals.words or 0
    asked = _query_terms(queries)
    parts = max(1, -(-asked.count() // QUERIES_AT_ONCE))
    part = F.pmod(F.xxhash64("query"), F.lit(parts)).alias("part")
    by_term = asked.select("query", part, F.explode("terms").alias("term"))
    postings = index.filter("term is not null")
    held = postings.select("term", "documents").join(by_term.select("term").distinct(), "term")
    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.sum("documents") + 1))).alias("weight")
    weights = held.groupBy("term").agg(weight)
    wanted = by_term.groupBy("part", "term").agg(F.collect_list("query").alias("queries"))
    # As small as the queries; Spark sends it to the postings where its size allows.
    wanted = stored(wanted.join(weights, "term"), "wanted_terms")
    lists = postings.join(wanted, "term").select("shard", "part", "term", "weight", "queries", "places", "counts")
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part")
    own = shards.select(F.col("shard").alias("home"), every_part, F.col("places").alias("ids"), F.col("counts").alias("lengths"))

    def best(key, lists: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(lists):
            ids = np.frombuffer(shard["ids"].iloc[0], "<i8")
            lengths = np.frombuffer(shard["lengths"].iloc[0], "<u4").astype(np.int64)
            table = _Postings(lists, lengths, documents, words)
            asking = np.concatenate(lists["queries"].tolist())
            terms = np.repeat(np.arange(len(lists)), lists["queries"].map(len))
            for query in np.unique(asking):
                doc_ids, scores = _search(table, terms[asking == query], ids, limit)
                found.append(pd.DataFrame({"query": query, "doc_id": doc_ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "doc_id": [], "score": []}).astype("int64")

    each = lists.groupBy("shard", "part").cogroup(own.groupBy("home", "part")).applyInPandas(
        best, "query long, doc_id long, score long"
    )
    # Spark keeps the first rows of each query in every task before it shuffles them.
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    ranked = each.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= limit)
    doc_id = F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")).alias("doc_id")
    return ranked.join(asked.select("query", "item_id"), "query").select("item_id", "rank", doc_id, "score")
