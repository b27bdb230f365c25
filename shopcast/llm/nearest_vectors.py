"""The exact best partners of many query vectors by inner product, from a pivot-distance index.

Vectors are keyed by their nearest pivot and their distance to it, and each pivot's vectors are cut into rings of
that distance. For a query q, a pivot p and a vector x, the triangle inequality bounds the distance of q and x from
below by |d(q,p) - d(x,p)| and so their inner product from above. A query first searches the ring where it lies
itself; its k-th best score there stops it from every ring whose bound is lower.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopcast.sources.tables import table

PIVOTS = 32  # picked by a hash of the vector; all vectors are indexed
RINGS = 8  # for each pivot
BLOCK = 1024  # vectors or queries compared at a time
TOP = 5
SCALE = 256


def quantised(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, v): floor(256 * x) of each component; vectors that are missing, empty or hold a missing or non-finite component are left out."""
    v = F.transform(F.col(f"`{vector_col}`").cast("array<double>"), lambda x: F.floor(x * SCALE).cast("double"))
    sound = F.forall(F.col(f"`{vector_col}`"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.filter(sound & (F.size(F.col(f"`{vector_col}`")) > 0)).select(F.col(f"`{id_col}`").alias("vec_id"), v.alias("v"))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T), 0))


def best_of(scores: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each row the columns of its k highest scores, ties to the smaller id; ``ids`` ascend."""
    scores = np.where(ids[None, :] == own[:, None], -np.inf, scores)
    if k < scores.shape[1]:
        least = np.partition(scores, -k, axis=1)[:, -k]
    else:
        least = np.full(len(scores), -np.inf)
    for row, (line, low) in enumerate(zip(scores, least)):
        above, equal = np.flatnonzero(line > low), np.flatnonzero(line == low) if np.isfinite(low) else []
        chosen = np.concatenate([above, equal[: max(0, k - len(above))]]).astype(np.int64)
        yield row, chosen


def search(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query its k highest inner products with other ids, ties to the smaller id.

    Both sides hold (vec_id, v) as ``quantised`` gives them; vectors of another length than a query's take no part for
    it. A query with fewer partners gets them all, one without any gets no row.
    """
    spark = vectors.sparkSession
    parts = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    vectors = vectors.withColumn("size", F.size("v"))
    queries = queries.withColumn("size", F.size("v"))
    order = Window.partitionBy("size").orderBy(F.xxhash64("v"))
    picked = vectors.select("size", "v").distinct().withColumn("n", F.row_number().over(order)).filter(F.col("n") <= PIVOTS)
    pivots: dict[int, list] = {}
    for r in picked.orderBy("size", "n").collect():  # PIVOTS rows for each vector length
        pivots.setdefault(r.size, []).append(r.v)
    pivots = {size: np.array(rows) for size, rows in pivots.items()}

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(2).to_numpy()
            for size in np.unique(lengths):
                part = batch.filter(pa.array(lengths == size))
                away = distances(matrix(part.column(1)), pivots[int(size)])
                nearest = away.argmin(1)
                columns = [part.column(0), part.column(1), part.column(2), pa.array(nearest.astype(np.int32)), pa.array(away[np.arange(len(away)), nearest])]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "v", "size", "pivot", "away"])

    kind = "vec_id long, v array<double>, size int, pivot int, away double"
    keyed = vectors.mapInArrow(placed, kind)
    extent = keyed.groupBy("size", "pivot").agg(F.min("away").alias("least"), F.max("away").alias("most"))
    extent = F.broadcast(extent)  # PIVOTS rows for each vector length
    ring = F.least(F.floor((F.col("away") - F.col("least")) / (F.col("most") - F.col("least") + 1e-9) * RINGS), F.lit(RINGS - 1)).cast("int")
    keyed = keyed.join(extent, ["size", "pivot"]).withColumn("ring", ring).drop("least", "most").checkpoint()
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    rings = keyed.groupBy("size", "pivot", "ring").agg(F.min("away"), F.max("away"), F.max(norm)).collect()  # PIVOTS * RINGS rows a length
    known: dict[int, np.ndarray] = {}
    for r in rings:
        known.setdefault(r[0], []).append(list(r)[1:])
    known = {size: np.array(sorted(rows), np.float64) for size, rows in known.items()}

    def routed(first: bool):
        """Name the rings a query searches: its own one, or all others that its bound doesn't rule out."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lengths, least = batch.column(2).to_numpy(), batch.column(3).to_numpy(zero_copy_only=False)
                for size in np.unique(lengths):
                    if int(size) not in known:
                        continue
                    which = lengths == size
                    part, table_, low = batch.filter(pa.array(which)), known[int(size)], least[which]
                    q = matrix(part.column(1))
                    away = distances(q, pivots[int(size)])[:, table_[:, 0].astype(int)]
                    gap = np.maximum(np.maximum(table_[:, 2] - away, away - table_[:, 3]), 0)
                    length = np.sqrt((q * q).sum(1))[:, None]
                    near = (length**2 + table_[:, 4] ** 2 - gap**2) / 2
                    inner = q @ pivots[int(size)].T[:, table_[:, 0].astype(int)] + length * table_[:, 3]
                    bound = np.minimum(np.minimum(near, inner), length * table_[:, 4])
                    home = np.zeros(bound.shape, bool)
                    home[np.arange(len(q)), gap.argmin(1) if len(table_) else 0] = True
                    rows, cells = np.nonzero(home if first else ~home & (bound * (1 + 1e-9) + 1e-3 >= low[:, None]))
                    columns = [part.column(0).take(pa.array(rows)), part.column(1).take(pa.array(rows)), part.column(2).take(pa.array(rows)), pa.array(table_[cells, 0].astype(np.int32)), pa.array(table_[cells, 1].astype(np.int32))]
                    yield pa.RecordBatch.from_arrays(columns, ["vec_id", "v", "size", "pivot", "ring"])

        return run

    cell = ["size", "pivot", "ring"]

    def blocks(rows: DataFrame, ids: str, values: str) -> DataFrame:
        """Pack the rows of each ring into blocks; a full ring has many, spread by a hash of the id."""
        counts = F.broadcast(rows.groupBy(cell).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("n")))  # PIVOTS * RINGS rows a length
        dealt = rows.join(counts, cell).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("n")))
        return dealt.groupBy(*cell, "block").agg(F.sort_array(F.collect_list(F.struct("vec_id", "v"))).alias("rows")).select(*cell, F.col("rows.vec_id").alias(ids), F.flatten("rows.v").alias(values))

    packed = blocks(keyed, "ids", "values").checkpoint()

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                qids, ids = (batch.column(c)[i].values.to_numpy() for c in (1, 3))
                q, v = (batch.column(c)[i].values.to_numpy().reshape(len(x), -1) for c, x in ((2, qids), (4, ids)))
                scores = q @ v.T  # whole numbers far below 2**53, so exact
                found = list(best_of(scores, ids, qids, k))
                rows = np.concatenate([np.full(len(c), r) for r, c in found]).astype(np.int64)
                columns = np.concatenate([c for _, c in found]).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(qids[rows]), pa.array(ids[columns]), pa.array(scores[rows, columns].astype(np.int64))], ["query_id", "vec_id", "score"])

    def matched(asked: DataFrame) -> DataFrame:
        pairs = blocks(asked, "qids", "queries").select(*cell, "qids", "queries").join(packed, cell)
        pairs = pairs.select("pivot", "qids", "queries", "ids", "values").repartition(parts)
        return pairs.mapInArrow(compared, "query_id long, vec_id long, score long")

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = lambda rows: rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    route = "vec_id long, v array<double>, size int, pivot int, ring int"
    near = best(matched(queries.withColumn("least", F.lit(0.0)).mapInArrow(routed(True), route))).checkpoint()
    reached = near.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("least"))
    asked = queries.join(reached, "vec_id", "left").select("vec_id", "v", "size", F.coalesce("least", F.lit(float("-inf"))).alias("least"))
    rest = matched(asked.mapInArrow(routed(False), route))
    return best(near.drop("rank").union(rest)).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str, every: int = 50) -> DataFrame:
    """The five best partners, among all embeddings, of those whose id is divisible by ``every``."""
    vectors = quantised(table(spark, folder, "embeddings"))
    return search(vectors, vectors.filter(F.col("vec_id") % every == 0))
