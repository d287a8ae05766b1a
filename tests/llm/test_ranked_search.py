"""Ranked search against scoring every document for every query."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from cratekit.llm import ranked_search
from cratekit.session import stored

DOCS = "doc_id long, text string, item_id string, score string"
QUERIES = "item_id long, text string, doc_id string"


def plain(docs, queries, limit):
    terms = lambda text: [t.decode() for t in ranked_search.split_terms(text)]
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs = sum(1 for _, c in counts if c)
    words = sum(sum(c.values()) for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    asked = defaultdict(set)
    for item_id, text in queries:
        asked[item_id] |= set(terms(text))
    rows = []
    for item_id, wanted in asked.items():
        scored = []
        for doc_id, c in counts:
            norm = 50 + 50 * sum(c.values()) * n_docs // words
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * norm))
                for t in wanted
                if t in c
            )
            if score > 0:
                scored.append((-score, doc_id is not None, doc_id))
        best = sorted(scored)[:limit]
        rows += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(best, 1)]
    return sorted(rows, key=str)


def found(spark, docs, queries, limit):
    table = spark.createDataFrame([(*d, "x", "y") for d in docs], DOCS).repartition(3)
    index = stored(ranked_search.index_documents(table), "search_index")
    asked = spark.createDataFrame([(*q, "x") for q in queries], QUERIES)
    return sorted((tuple(r) for r in ranked_search.search(index, asked, limit).collect()), key=str)


def test_terms_are_runs_of_letters_and_digits():
    assert [t.decode() for t in ranked_search.split_terms("Ab-1É, é x_y")] == ["ab", "1É", "é x", "y"]
    assert ranked_search.split_terms(None) == ranked_search.split_terms(" -") == []


@pytest.mark.parametrize("shard", [7, 4096])
def test_equals_scoring_every_document(spark, monkeypatch, shard):
    monkeypatch.setattr(ranked_search, "SHARD_DOCUMENTS", shard)
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 4)
    rng = np.random.default_rng(5)
    word = lambda n: " ".join(f"W{min(w, 60)}" for w in rng.zipf(1.3, n))
    docs = [(i, word(int(rng.integers(1, 60)))) for i in range(150)]
    docs += [(500 + i, docs[3][1]) for i in range(30)] + [(3, docs[3][1]), (None, docs[3][1])]
    docs += [(900, None), (901, ""), (902, "..."), (903, word(60_000))]
    queries = [(i, word(12)) for i in range(9)] + [(1, "w1 w2"), (20, docs[3][1]), (21, None), (22, ""), (23, "absent"), (None, "w5")]
    assert found(spark, docs, queries, 10) == plain(docs, queries, 10)


def test_empty_tables(spark):
    assert found(spark, [(1, "a")], [], 5) == found(spark, [], [(1, "a")], 5) == found(spark, [(1, None)], [(1, "a")], 5) == []
