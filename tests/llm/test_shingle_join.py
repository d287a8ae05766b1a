"""The shingle join against comparing all pairs of documents."""

import re

import numpy as np
import pytest

from cratekit.llm import families, shingle_join
from cratekit.llm.signature_tree import link_similar

DOCS = "doc_id long, text string, digest string, place string"


def shingles(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^ \t-\r]+", lowered)
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def united(sets, compared=lambda a, b: True):
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and compared(a, b) and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def plain(docs):
    sets = [shingles(text) for _, text in docs]
    group = united(sets)
    names = {}
    for (doc_id, _), g in zip(docs, group):
        if doc_id is not None:
            names[g] = min(names.get(g, doc_id), doc_id)
    return sorted(((doc_id, len(s), names.get(g)) for (doc_id, _), s, g in zip(docs, sets, group)), key=str)


def found(spark, docs):
    table = spark.createDataFrame([(*d, "x", "y") for d in docs], DOCS).repartition(3)
    return sorted((tuple(r) for r in shingle_join.link_documents(table).collect()), key=str)


def edited(rng, words, share):
    words = list(words)
    for at in rng.integers(0, len(words), int(share * len(words))):
        words[at] = f"new{rng.integers(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("block", [9, 2048])
def test_equals_comparing_all_pairs(spark, monkeypatch, block):
    """Families of near copies around the limit, a passage in unlike texts, and odd rows."""
    monkeypatch.setattr(families, "BLOCK_SETS", block)
    rng = np.random.default_rng(11)
    word = lambda n: [f"w{w}" for w in rng.integers(0, 10**6, n)]
    texts = []
    for size in (12, 60, 127, 140, 300, 900):
        base = word(size)
        texts += [edited(rng, base, share) for share in rng.uniform(0, 0.06, 25)]
        texts += [" ".join(base[cut:]) for cut in range(0, size // 2, size // 8)]
    passage = word(60)
    texts += [" ".join(word(40) + passage + word(100)) for _ in range(40)]
    docs = list(enumerate(texts, start=100))
    docs += [(1, None), (2, ""), (3, " \n"), (4, "a b"), (5, "A  b"), (6, "É b"), (7, "é b"), (8, "b"), (9, "b b")]
    docs += [(None, texts[0]), (None, "alone"), (100, texts[0]), (7, "é b"), (10, " ".join(word(30_000)))]
    assert found(spark, docs) == plain(docs)


def test_empty_table(spark):
    assert found(spark, []) == []


def test_tree_finds_every_similar_pair():
    rng = np.random.default_rng(2)
    for _ in range(10):
        bases = [rng.integers(0, 2**63, n) for n in (1, 5, 40, 80)]
        sets = []
        for _ in range(120):
            own = bases[rng.integers(4)].copy()
            own[rng.random(len(own)) < rng.uniform(0, 0.2)] = rng.integers(0, 2**63)
            sets.append(set(own.tolist()))
        hashes = [np.array(sorted(s), dtype="<u8").tobytes() for s in sets]
        numbers, left = np.arange(len(sets)), rng.random(len(sets)) < 0.3
        assert link_similar(hashes, numbers).tolist() == united(sets)
        assert link_similar(hashes, numbers, left).tolist() == united(sets, lambda a, b: left[a] != left[b])
