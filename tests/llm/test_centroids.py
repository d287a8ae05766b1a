"""Clustering against a plain k-means over the same whole numbers."""

import hashlib
import math

import numpy as np
import pytest

from cratekit.llm.centroids import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, id string"


def plain(rows, dims, k, rounds, scale, seed):
    kept = [(i, v) for i, v in rows if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    ids = [i for i, _ in kept]
    points = np.array([[math.floor(scale * float(np.float32(x))) for x in v] for _, v in kept]).reshape(-1, dims)
    name = lambda i: "" if i is None else str(i)
    order = sorted(range(len(ids)), key=lambda j: (hashlib.sha256(f"{seed}:{name(ids[j])}".encode()).hexdigest(), *points[j]))
    centres = points[order[:k]].copy()

    def nearest():
        squared = ((points[:, None] - centres) ** 2).sum(axis=2)
        return squared.argmin(axis=1), squared.min(axis=1)

    for _ in range(rounds):
        own, _d = nearest()
        for c in set(own):
            centres[c] = points[own == c].sum(axis=0) // (own == c).sum()
    own, squared = nearest()
    return sorted(
        (name(i), int(c), int(d), int(squared[own == c].sum()), int(squared.sum()), [int(x) for x in centres[c]])
        for i, c, d in zip(ids, own, squared)
    )


def found(df):
    return sorted(
        ("" if r.vec_id is None else str(r.vec_id), r.cluster, r.distance, r.cluster_inertia, r.inertia, list(r.centroid))
        for r in df.collect()
    )


@pytest.mark.parametrize("dims", [6, 7])
def test_equals_plain_clustering(spark, dims):
    drawn = np.random.default_rng(dims).integers(-40, 40, (300, dims)) / 16
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(drawn)]
    same = [0.5] * dims
    rows += [(1000 + i, same) for i in range(40)] + [(7, rows[7][1]), (None, same), (None, [float("nan")] * dims)]
    rows += [(2000, None), (2001, []), (2002, same[:-1]), (2003, [None] + same[1:]), (2004, [float("inf")] + same[1:])]
    table = spark.createDataFrame([(i, v, "x", "y") for i, v in rows], SCHEMA).repartition(5)
    assert found(cluster_vectors(table, dims, 9, 4, 10, "s")) == plain(rows, dims, 9, 4, 10, "s")


def test_few_and_no_vectors(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0], "x", "y")], SCHEMA)
    assert found(cluster_vectors(one, 2, 5, 2, 1)) == [("1", 0, 0, 0, 0, [1, 2])]
    assert cluster_vectors(one.limit(0), 2, 5, 2, 1).collect() == []
