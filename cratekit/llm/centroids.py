"""Exact k-means over whole-number vectors stored as subvector dictionaries.

The dimensions are cut into blocks. Within a chunk of vectors each block keeps
its distinct subvectors once, and every vector the codes of its own. A round
measures the distance of each distinct subvector from the centroids once; a
vector's distance is the sum over its codes. Sums of a cluster come the same
way, from how often it uses each subvector. All arithmetic is in whole numbers,
so results depend neither on the order of rows nor on how they are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratekit.session import stored

#: Dimensions that share a dictionary.
BLOCK = 2
#: Larger components would not leave room for exact sums of squares.
LARGEST = 1 << 27

_CHUNKS = "ids array<long>, codes binary, subvectors array<binary>"


def scaled_vectors(vectors: DataFrame, dims: int, scale: int) -> DataFrame:
    """``id`` and ``vector``, each component as floor(scale * x).

    Left out are vectors of another length or with a component that is null,
    not finite, or beyond ``LARGEST`` once scaled.
    """
    x = F.transform("embedding", lambda value: F.floor(value.cast("double") * scale))
    fits = F.forall("embedding", lambda value: F.coalesce(F.abs(value.cast("double") * scale) < LARGEST, F.lit(False)))
    usable = vectors.filter((F.size("embedding") == dims) & fits)
    return usable.select(F.col("vec_id").alias("id"), x.alias("vector"))


def encode(vectors: DataFrame, dims: int, block: int = BLOCK) -> DataFrame:
    """Chunks of vectors: their ids, the distinct subvectors of each block, and
    for each vector and block the number of its subvector."""

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            values = np.stack(batch["vector"].tolist()).astype("<i8")
            found = [np.unique(values[:, at : at + block], axis=0, return_inverse=True) for at in range(0, dims, block)]
            codes = np.stack([inverse.reshape(-1) for _, inverse in found]).astype("<u4")
            # Ids travel as a list, in which a missing id stays null.
            ids = [None if pd.isna(i) else int(i) for i in batch["id"]]
            yield pd.DataFrame({"ids": [ids], "codes": [codes.tobytes()], "subvectors": [[d.tobytes() for d, _ in found]]})

    return vectors.mapInPandas(chunks, _CHUNKS)


def _measure(chunk, centroids: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]:
    """Nearest centroid of each vector (the first of equals) and its squared distance."""
    codes = np.frombuffer(chunk.codes, "<u4").reshape(len(chunk.subvectors), -1)
    tables = []
    distances = np.zeros((codes.shape[1], len(centroids)), dtype=np.int64)
    for at, (stored_block, own) in enumerate(zip(chunk.subvectors, codes)):
        centre = centroids[:, at * block : (at + 1) * block]
        subvectors = np.frombuffer(stored_block, "<i8").reshape(-1, centre.shape[1])
        distances += np.square(subvectors[:, None] - centre).sum(axis=2)[own]
        tables.append(subvectors)
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(nearest)), nearest], tables, codes


def cluster_sums(chunks: DataFrame, centroids: np.ndarray, block: int = BLOCK) -> DataFrame:
    """``cluster``, its number of vectors ``n`` and their sum by component."""
    k, dims = centroids.shape

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count, total = np.zeros(k, dtype=np.int64), np.zeros((k, dims), dtype=np.int64)
        for batch in batches:
            for chunk in batch.itertuples():
                nearest, _, tables, codes = _measure(chunk, centroids, block)
                count += np.bincount(nearest, minlength=k)
                for at, (subvectors, own) in enumerate(zip(tables, codes)):
                    used = np.bincount(nearest * len(subvectors) + own, minlength=k * len(subvectors))
                    total[:, at * block : (at + 1) * block] += used.reshape(k, -1) @ subvectors
        some = np.flatnonzero(count)
        if len(some):
            yield pd.DataFrame({"cluster": some, "n": count[some], "total": list(total[some])})

    parts = chunks.mapInPandas(add, "cluster int, n long, total array<long>")
    sums = [F.sum(F.col("total")[i]).alias(f"d{i}") for i in range(dims)]
    return parts.groupBy("cluster").agg(F.sum("n").alias("n"), *sums)


def assign(chunks: DataFrame, centroids: np.ndarray, block: int = BLOCK) -> DataFrame:
    """``id``, ``cluster`` and squared ``distance`` of every vector."""

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk in batch.itertuples():
                nearest, distance, _, _ = _measure(chunk, centroids, block)
                ids = pd.array(list(chunk.ids), dtype="Int64")
                yield pd.DataFrame({"id": ids, "cluster": nearest.astype(np.int32), "distance": distance})

    return chunks.mapInPandas(label, "id long, cluster int, distance long")


def _first_centroids(vectors: DataFrame, k: int, seed: str) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 digests; ``k`` at most."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    rows = vectors.select(drawn.alias("drawn"), "vector").orderBy("drawn", "vector").limit(k).collect()
    return np.array([row.vector for row in rows], dtype=np.int64)


def cluster_vectors(
    vectors: DataFrame, dims: int, k: int, rounds: int, scale: int = 256, seed: str = ""
) -> DataFrame:
    """Cluster column ``embedding`` of ``vectors`` into ``k`` clusters at most.

    Every round assigns each vector to its nearest centroid (of equals, that
    with the smaller number) and moves the centroid to the floored mean of its
    vectors; one without vectors stays. Returns vec_id, cluster, distance
    (squared), cluster_inertia and inertia (distances summed over the cluster
    and over all) and centroid (its components).

    Repeated rows count each time, a null id stays null, other columns are not
    read. Vectors that :func:`scaled_vectors` leaves out have no row. With fewer
    than ``k`` vectors each starts a cluster; an empty table gives no rows.
    """
    usable = scaled_vectors(vectors, dims, scale)
    centroids = _first_centroids(usable, k, seed)
    chunks = stored(encode(usable, dims), "vector_chunks")
    if not len(centroids):
        centroids = np.zeros((1, dims), dtype=np.int64)
    for _ in range(rounds):
        # One row for each cluster, whatever the number of vectors.
        for row in cluster_sums(chunks, centroids).collect():
            centroids[row.cluster] = [total // row.n for total in row[2:]]
    assigned = stored(assign(chunks, centroids), "assigned_vectors")
    inertia = {row.cluster: row.inertia for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    summary = [
        (i, inertia.get(i, 0), sum(inertia.values()), [int(x) for x in centroid]) for i, centroid in enumerate(centroids)
    ]
    clusters = vectors.sparkSession.createDataFrame(
        summary, "cluster int, cluster_inertia long, inertia long, centroid array<long>"
    )
    return assigned.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
