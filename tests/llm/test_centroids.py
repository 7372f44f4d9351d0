"""K-means against a plain version with exact integers."""

import hashlib

import numpy as np
import pytest

from paylens.llm.centroids import cluster, nearest, quantise


@pytest.mark.parametrize("n,k,high", [(1, 1, 5), (40, 3, 2), (300, 8, 3), (500, 20, 1000)])
def test_search_finds_the_first_nearest(n, k, high):
    draw = np.random.default_rng(n)
    vectors, centroids = draw.integers(-high, high, (n, 3)), draw.integers(-high, high, (k, 3))
    every = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    found, distance = nearest(vectors, centroids)
    assert found.tolist() == every.argmin(axis=1).tolist() and distance.tolist() == every.min(axis=1).tolist()


def plain_clusters(rows, k, rounds, seed):
    """Exact k-means over (id, list of integers)."""
    order = sorted((r for r in rows if r[0] is not None), key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [list(vector) for _, vector in order[:k]]

    def closest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, vector in rows:
            groups.setdefault(closest(vector)[1], []).append(vector)
        for i, group in groups.items():
            centroids[i] = [sum(column) // len(group) for column in zip(*group)]
    found = [(key, *closest(vector)) for key, vector in rows]
    inertia = {}
    for _, distance, i in found:
        inertia[i] = inertia.get(i, 0) + distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(key, i, distance, inertia[i], sum(inertia.values()), digest[i]) for key, distance, i in found]


def test_clusters_equal_the_plain_version(spark):
    draw = np.random.default_rng(2)
    rows = [(int(i), draw.normal(i % 4, 0.3, 4).tolist()) for i in range(200)]
    rows += [(5, rows[5][1]), (None, [0.0, 1.0, 2.0, 3.0])]
    odd = [(900, None), (901, []), (902, [1.0, None, 1.0, 1.0]), (903, [float("nan")] * 4), (904, [float("inf")] * 4), (905, [1e300] * 4), (906, [1.0] * 5)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = cluster(quantise(vectors, dimensions=4).repartition(5), k=6, rounds=4)
    whole = [(key, [int(np.floor(1024 * x)) for x in vector]) for key, vector in rows]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_clusters(whole, 6, 4, 3), key=str)


def test_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert [tuple(row)[:5] for row in cluster(quantise(vectors, dimensions=2)).collect()] == [(1, 0, 0, 0, 0)]
    assert cluster(quantise(vectors.limit(0), dimensions=2)).collect() == []
