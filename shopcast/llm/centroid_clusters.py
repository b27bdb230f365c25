"""Clustering vectors around centroids, each vector's nearest one found with the threshold algorithm.

For every dimension the centroids are sorted by their value there. From a vector's own value the lists are walked
outward, one centroid in each dimension at a time. A centroid met for the first time gets its exact distance. One not
met yet is in every dimension at least as far away as that dimension's frontier, so the search ends once the sum of the
squared frontiers exceeds the best distance.

Components are whole numbers and sums are exact, so results don't depend on how the rows are spread or which task is
run again. Only the centroids and their sums, a number for each centroid and dimension, reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.llm.vectors import in_steps, matrix, sound_vectors
from shopcast.session import materialize
from shopcast.sources.tables import table

DIMENSIONS = 64
CENTROIDS = 40
ROUNDS = 5
TOGETHER = 2048  # vectors searched at a time
FAR = np.int64(1) << 28  # beyond any difference of two components


class SortedCentroids:
    """The centroids by their value in each dimension."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable")
        self.values = np.take_along_axis(centroids, self.order, axis=0)
        self.fenced = np.pad(self.values, ((1, 1), (0, 0)))  # a row before and after, never nearer than a real one

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid and squared distance; of equally near ones the smallest number."""
        found = [self._nearest(vectors[a : a + TOGETHER]) for a in range(0, len(vectors), TOGETHER)]
        none = np.zeros(0, np.int64)
        return tuple(np.concatenate([none, *part]) for part in zip(*found)) if found else (none, none)

    def _nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n, across = self.centroids.shape
        dims = np.arange(across)
        distance = np.full((len(vectors), n), np.iinfo(np.int64).max)
        above = np.stack([np.searchsorted(self.values[:, d], vectors[:, d]) for d in dims], axis=1)
        below, left = above - 1, np.arange(len(vectors))  # ``left``: vectors still searching
        for _ in range(n):
            x, up, down = vectors[left], above[left], below[left]
            gap_up = np.where(up < n, self.fenced[up + 1, dims] - x, FAR)
            gap_down = np.where(down >= 0, x - self.fenced[down + 1, dims], FAR)
            upward = gap_up < gap_down
            met = self.order[np.where(upward, up, down), dims]
            above[left] += upward
            below[left] -= ~upward
            fresh = np.zeros((len(left), n), bool)
            fresh[np.arange(len(left))[:, None], met] = True
            rows, numbers = np.nonzero(fresh & (distance[left] == np.iinfo(np.int64).max))
            away = x[rows] - self.centroids[numbers]
            distance[left[rows], numbers] = np.einsum("ij,ij->i", away, away)
            frontier = (np.minimum(gap_up, gap_down) ** 2).sum(1)
            left = left[frontier <= distance[left].min(1)]
            if not len(left):
                break
        cluster = distance.argmin(1)
        return cluster, distance[np.arange(len(vectors)), cluster]


def first_centroids(vectors: DataFrame, n: int, seed: int) -> np.ndarray:
    """The ``n`` vectors with the smallest hashes of seed and id; rows without an id come last."""
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.orderBy(name.asc_nulls_last(), "v").limit(n).collect()
    return np.array([r.v for r in chosen], np.int64)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floored mean of the vectors nearest to it; one without vectors stays."""
    known = SortedCentroids(centroids)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            x = matrix(batch.column(0))
            cluster, _ = known.nearest(x)
            np.add.at(sums, cluster, x)
            counts += np.bincount(cluster, minlength=len(counts))
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some]), pa.array(list(sums[some]), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    parts = vectors.select("v").mapInArrow(summed, "cluster long, n long, sums array<long>")
    parts = parts.select("cluster", "n", F.posexplode("sums").alias("dimension", "part"))
    out = centroids.copy()
    for r in parts.groupBy("cluster", "dimension").agg(F.sum("n").alias("n"), F.sum("part").alias("total")).collect():
        out[r.cluster, r.dimension] = r.total // r.n
    return out


def cluster(rows: DataFrame, n: int = CENTROIDS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, seed: int = 2,
            id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """((vec_id, cluster, distance) for each vector, the centroids in steps of 1/256).

    Vectors of another length than ``dimensions``, missing ones and those with a missing or non-finite component are
    left out. Copies each count. With fewer than ``n`` vectors each of them starts a centroid; copies among those leave
    the higher numbers empty. The table is read once for each round and twice more.
    """
    vectors = sound_vectors(rows, id_col, vector_col).filter(F.size("v") == dimensions).select("vec_id", in_steps(F.col("v")).alias("v"))
    centroids = first_centroids(vectors, n, seed).reshape(-1, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(vectors, centroids)
    known = SortedCentroids(centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                number, distance = known.nearest(matrix(batch.column(1)))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(number.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(assigned, f"vec_id {id_type}, cluster int, distance long"), centroids


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding: its cluster, its squared distance to the centroid, that distance summed over the cluster and
    over all, and a digest of the centroid."""
    found, centroids = cluster(table(spark, folder, "embeddings"))
    found = materialize(found, "clusters")
    sums = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digest = lambda c: hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()
    each = [(i, total, sum(sums.values()), digest(centroids[i])) for i, total in sums.items()]
    each = spark.createDataFrame(each, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(each), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")  # a row for each centroid
