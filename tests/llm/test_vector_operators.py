"""Each operator on embeddings against a plain version of itself, on small invented vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopcast.llm import centroid_clusters, permutation_index, whitening
from shopcast.llm.vectors import sound_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, v string, size string"  # the last three clash with inner names


def rows(spark, vectors):
    return spark.createDataFrame([(i, v, "c", "v", "s") for i, v in vectors], SCHEMA).repartition(3)


def invented(n: int, width: int, seed: int) -> list[tuple[int, list[float]]]:
    pick = np.random.default_rng(seed)
    centres = pick.normal(size=(9, width)) / 2
    return [(i, [float(x) for x in np.float32(centres[i % 9] + pick.normal(size=width) / 8)]) for i in range(n)]


UNSOUND = [(9001, None), (9002, []), (9003, [float("nan")] * 8), (9004, [1.0, None] * 4), (9005, [float("inf")] * 8)]


def plain_clusters(vectors: dict[int, np.ndarray], n: int, rounds: int) -> tuple[dict[int, tuple[int, int]], np.ndarray]:
    first = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:n]
    x, centroids = np.array(list(vectors.values())), np.array([vectors[i] for i in first])
    for last in [False] * rounds + [True]:
        away = ((x[:, None] - centroids) ** 2).sum(2)
        cluster = away.argmin(1)
        if not last:
            centroids = np.array([x[cluster == c].sum(0) // (cluster == c).sum() if (cluster == c).any() else old for c, old in enumerate(centroids)])
    return {i: (int(c), int(a[c])) for i, c, a in zip(vectors, cluster, away)}, centroids


@pytest.mark.parametrize("n", [400, 7])
def test_clusters_equal_all_distances(spark, n):
    vectors = invented(n, 8, 1)
    vectors += [(1000 + i, vectors[0][1]) for i in range(30)]  # copies: some centroids start equal
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors}
    found, centroids = centroid_clusters.cluster(rows(spark, [*vectors, *UNSOUND, (9006, [1.0] * 7)]), n=12, rounds=3, dimensions=8)
    want, places = plain_clusters(whole, 12, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == want
    assert (centroids == places).all()


def test_threshold_search_stops_only_when_sure():
    pick = np.random.default_rng(5)
    for width in (1, 2, 30):
        centroids, vectors = pick.integers(-9, 9, (20, width)), pick.integers(-12, 12, (500, width))  # full of ties
        away = ((vectors[:, None] - centroids) ** 2).sum(2)
        number, distance = centroid_clusters.SortedCentroids(centroids).nearest(vectors)
        assert (number == away.argmin(1)).all() and (distance == away.min(1)).all()


def test_clusters_of_nothing(spark):
    found, centroids = centroid_clusters.cluster(rows(spark, UNSOUND))
    assert found.count() == 0 and len(centroids) == 0


def test_largest_eigenvalues_and_their_vectors():
    pick = np.random.default_rng(2)
    turned, _ = np.linalg.qr(pick.normal(size=(30, 30)))
    for values in (pick.random(30), [5, 5, 5, 3, *[1] * 26], [2, 1, *[0] * 28], [1e-9] * 30):
        matrix = turned * np.array(values) @ turned.T
        found, axes = whitening.principal((matrix + matrix.T) / 2, 4)
        want = np.sort(values)[::-1][:4]
        want = want[want > 0]
        assert found == pytest.approx(want, rel=1e-12)
        assert np.abs(matrix @ axes - axes * found).max() < 1e-13 * want[0] * 30
        assert np.abs(axes.T @ axes - np.eye(len(want))).max() < 1e-13
    assert whitening.principal(np.diag([1.0, 3.0, 2.0]), 2)[0].tolist() == pytest.approx([3, 2])


def test_whitened_vectors(spark):
    vectors = invented(300, 8, 3)
    vectors += [(1000 + i, vectors[0][1]) for i in range(200)]  # copies don't count twice
    other = [(2000 + i, v[:3]) for i, v in invented(50, 8, 4)]
    found = whitening.whiten(rows(spark, [*vectors, *other, *UNSOUND, (9006, [1.0] * 5)])).toPandas()
    assert len(found) == 4 * 500 + 3 * 50  # the only vector of five components has no variance
    for part, width in ((vectors, 8), (other, 3)):
        x = np.floor(256 * np.array([v for _, v in part])).astype(int)
        fit = np.unique(x, axis=0)
        n, sums = len(fit), fit.sum(0)
        values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
        mine = found[found.vec_id.isin([i for i, _ in part])].sort_values(["component", "vec_id"])
        for k, (component, rows_) in enumerate(mine.groupby("component")):
            want = (x - sums / n) @ axes[:, -1 - k] / np.sqrt(values[-1 - k])
            assert component == k + 1
            assert min(np.abs(rows_.whitened - want).max(), np.abs(rows_.whitened + want).max()) < 1e-9
            assert (rows_.deviation == ((n * x - sums) ** 2).sum(1)).all() and (rows_.n == n).all()
            assert rows_.explained.to_numpy() == pytest.approx(values[-1 - k] / values.sum())
            assert rows_.identity_error.max() < 1e-9


def test_whitening_without_variance(spark):
    assert whitening.whiten(rows(spark, UNSOUND)).count() == 0
    assert whitening.whiten(rows(spark, [(i, [1.0, 2.0]) for i in range(9)])).count() == 0


def test_deviation_is_exact_or_missing():
    x = np.array([[1 << 25, 3], [0, 1]])
    assert whitening.squared_deviation(x, 60, np.array([7, 0])).to_pylist() == [(60 * (1 << 25) - 7) ** 2 + 180**2, 49 + 3600]
    assert whitening.squared_deviation(x, 1 << 20, np.array([7, 0])).to_pylist() == [None, 49 + (1 << 40)]


def near_by_brute_force(vectors: list, every: int, k: int) -> dict[int, list[tuple[float, int]]]:
    out = {}
    for i, q in vectors:
        if i % every == 0:
            best = sorted((-float((np.array(q) * np.array(v)).sum()), j) for j, v in vectors if j != i and len(v) == len(q))
            out[i] = [(-s, j) for s, j in best[:k]]
    return out


def test_few_vectors_are_all_compared(spark):
    vectors = invented(15, 8, 6) + [(100 + i, [1.0] * 8) for i in range(3)] + [(200, [2.0, 1.0])]
    sound = sound_vectors(rows(spark, [*vectors, *UNSOUND, (9020, [0.0] * 8)]))
    found = permutation_index.search(sound, sound.filter("vec_id % 20 = 0")).orderBy("query_id", "rank").collect()
    got = {}
    for r in found:
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    want = {i: pairs for i, pairs in near_by_brute_force(vectors, 20, 20).items() if pairs}
    assert {i: [j for _, j in pairs] for i, pairs in got.items()} == {i: [j for _, j in pairs] for i, pairs in want.items()}
    assert [s for pairs in got.values() for s, _ in pairs] == pytest.approx([s for pairs in want.values() for s, _ in pairs])
    assert permutation_index.search(sound.limit(0), sound.limit(0)).count() == 0


def test_recall_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(permutation_index, "BLOCK", 1000)
    monkeypatch.setattr(permutation_index, "SLICE", 100)
    pick = np.random.default_rng(7)
    vectors = [(i, [float(x) for x in np.float32(pick.normal(size=24) * pick.uniform(0.5, 2))]) for i in range(4000)]
    sound = sound_vectors(rows(spark, vectors)).checkpoint()
    found = permutation_index.search(sound, sound.filter(F.col("vec_id") % 20 == 0), 10).collect()
    x = np.array([v for _, v in vectors])
    scores = x[::20] @ x.T
    scores[np.arange(200), np.arange(0, 4000, 20)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :10]
    want = {(20 * q, int(i)) for q, row in enumerate(best) for i in row}
    assert len(found) == 2000 == len({(r.query_id, r.vec_id) for r in found})
    assert len(want & {(r.query_id, r.vec_id) for r in found}) >= 0.95 * len(want)


def test_files_spare_comparisons():
    pick = np.random.default_rng(8)
    centres = pick.normal(size=(40, 16))
    vectors = centres[np.arange(4000) % 40] + pick.normal(size=(4000, 16)) / 10
    assert permutation_index.Block(np.arange(4000), vectors, 20).depth < 1000
