"""Approximate nearest neighbours from the order in which vectors see a few pivots.

Vectors that lie close see the same pivots near them, in nearly the same order. A vector is posted in the inverted files
of its nearest pivots, together with their places in its order. A query reads the files of its own nearest pivots and
adds up the footrule distance of the two orders; only vectors with the smallest are compared exactly.

The index is cut into blocks by a hash of the id, each with pivots and files of its own, so it needs no common state. A
block finds out itself how many vectors must be compared for the wanted recall, by searching for some of its own vectors
with and without the files. Queries pass through a block in batches, so a task holds one block whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopcast.llm.corpus import mixed
from shopcast.llm.vectors import matrix, sound_vectors
from shopcast.sources.tables import table

NEIGHBOURS = 20
PIVOTS = 128  # in each block
SEEN = 48  # nearest pivots that make up a vector's order
BLOCK = 4096  # vectors
SLICE = 32768  # queries that one task puts to a block
TRIALS = 64  # vectors of a block that it tests its recall with
RECALL = 0.98  # wanted in each block; the nearest of all blocks are found more surely than the others
TOGETHER = 128  # queries at a time


class Block:
    """Inverted files of some vectors of one length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors, self.k = ids[order], vectors[order], k
        # The nearest by inner product are the nearest in space once a further component gives all vectors one length.
        squares = (self.vectors**2).sum(1)
        self.further = np.sqrt(np.maximum(squares.max() - squares, 0))
        picked = np.argsort(mixed(self.ids), kind="stable")
        self.pivots = picked[:PIVOTS]
        self.seen = min(SEEN, len(self.pivots))
        places = self.order(self.vectors, self.further)
        rows, pivots = np.repeat(np.arange(len(places)), self.seen), places.ravel()
        by_pivot = np.argsort(pivots, kind="stable")
        borders = np.searchsorted(pivots[by_pivot], np.arange(len(self.pivots) + 1))
        place = np.tile(np.arange(self.seen, dtype=np.int16), len(places))
        self.files = [(rows[by_pivot[a:b]], place[by_pivot[a:b]]) for a, b in zip(borders, borders[1:])]
        self.depth = len(self.ids)
        self.depth = self.needed(picked[-TRIALS:])

    def order(self, vectors: np.ndarray, further: np.ndarray | float = 0.0) -> np.ndarray:
        """Each vector's nearest pivots, nearest first."""
        near = vectors @ self.vectors[self.pivots].T + np.multiply.outer(np.broadcast_to(further, len(vectors)), self.further[self.pivots])
        return np.argsort(-near, axis=1, kind="stable")[:, : self.seen]

    def agreement(self, queries: np.ndarray) -> np.ndarray:
        """For each query and vector a number that falls as the footrule distance of their orders grows."""
        out = np.zeros((len(queries), len(self.ids)), np.int16)
        for row, order in zip(out, self.order(queries)):
            for place, pivot in enumerate(order.tolist()):
                rows, places = self.files[pivot]
                row[rows] += self.seen - np.maximum(places, place)
        return out

    def needed(self, trials: np.ndarray) -> int:
        """How many vectors must be compared so that the trials find the wanted share of their nearest."""
        ranks = []
        for trial, agreed in zip(trials, self.agreement(self.vectors[trials])):
            near = self.vectors @ self.vectors[trial]
            near[trial], k = -np.inf, min(self.k, len(near) - 1)
            best = np.argpartition(-near, k - 1)[:k] if k else np.zeros(0, int)
            ranks.append(len(agreed) - np.searchsorted(np.sort(agreed), agreed[best]))
        ranks = np.sort(np.concatenate(ranks))
        return int(ranks[int(np.ceil(RECALL * len(ranks))) - 1]) + 1 if len(ranks) else 1

    def nearest(self, ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query the ids and scores of the nearest found, its own id left out."""
        for own, query, agreed in zip(ids, queries, self.agreement(queries)):
            rows = np.arange(len(agreed))
            if self.depth < len(agreed):
                rows = np.flatnonzero(agreed >= np.partition(agreed, -self.depth)[-self.depth])
            rows = rows[self.ids[rows] != own]
            scores = (self.vectors[rows] * query).sum(1)  # summed alike for equal vectors, so that they tie
            best = np.lexsort((self.ids[rows], -scores))[: self.k]
            yield self.ids[rows[best]], scores[best]


def search(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` largest inner products found, ties to the smaller id.

    Both sides hold (vec_id, v) as ``sound_vectors`` gives them. A vector never finds its own id. Vectors without an id
    and those of length zero take no part, and vectors with another number of components than a query aren't its
    neighbours. A query with fewer partners gets them all, one without any gets no row.
    """
    some = F.col("vec_id").isNotNull() & F.exists("v", lambda x: x != 0)
    vectors, queries = vectors.filter(some), queries.filter(some)
    blocks, slices = (max(1, -(-rows.count() // n)) for rows, n in ((vectors, BLOCK), (queries, SLICE)))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.withColumn("slice", part(slices)).select(each(blocks).alias("block"), "slice", F.lit(True).alias("asks"), "vec_id", "v")
    held = vectors.withColumn("block", part(blocks)).select("block", each(slices).alias("slice"), F.lit(False).alias("asks"), "vec_id", "v")
    met = held.union(asked).repartition(blocks * slices, "block", "slice").sortWithinPartitions("block", "slice", "asks")

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, index = None, [], {}
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)], 1)
            starts = np.flatnonzero((np.diff(keys, axis=0, prepend=keys[:1] - 1) != 0).any(1)) if len(keys) else []
            for a, b in zip(starts, [*starts[1:], len(keys)]):
                cell, rows = tuple(keys[a, :2]), batch.slice(a, b - a).select([3, 4])
                if cell != at:
                    at, held, index = cell, [], {}
                if not keys[a, 2]:
                    held.append(rows)
                    continue
                if held:
                    index, held = built(held, k), []
                for first in range(0, rows.num_rows, TOGETHER):
                    yield from answers(index, rows.slice(first, TOGETHER))

    found = met.mapInArrow(answered, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def lengths(rows: pa.RecordBatch) -> np.ndarray:
    return np.diff(rows.column(1).offsets.to_numpy())


def built(held: list[pa.RecordBatch], k: int) -> dict[int, Block]:
    """An index for each vector length."""
    sizes, ids = np.concatenate([lengths(h) for h in held]), np.concatenate([h.column(0).to_numpy() for h in held])
    flat, ends = np.concatenate([h.column(1).flatten().to_numpy() for h in held]), np.cumsum(sizes)
    out = {}
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        out[size] = Block(ids[rows], flat[(ends[rows] - size)[:, None] + np.arange(size)], k)
    return out


def answers(index: dict[int, Block], queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = lengths(queries)
    for size in np.unique(sizes).tolist():
        if size in index:
            part = queries.filter(pa.array(sizes == size))
            asked = part.column(0).to_numpy()
            found = list(index[size].nearest(asked, matrix(part.column(1))))
            columns = [np.repeat(asked, [len(i) for i, _ in found]), *(np.concatenate(x) for x in zip(*found))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


def neighbouring_embeddings(spark: SparkSession, folder: str, every: int = 20) -> DataFrame:
    """The twenty nearest found, among all embeddings, of those whose id is divisible by ``every``."""
    vectors = sound_vectors(table(spark, folder, "embeddings"))
    return search(vectors, vectors.filter(F.col("vec_id") % every == 0))
