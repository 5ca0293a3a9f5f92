"""Clusters against plain Python integers, with ties, odd vectors and few rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from roadlens.llm.clustering import Tournament, clustered


def plain(rows, clusters, rounds, dimensions, scale=256):
    """The same clusters, one vector at a time."""
    def usable(v):
        return v is not None and len(v) == dimensions and all(x is not None and abs(x) < 1e6 for x in v)

    kept = [(i, [int(np.floor(scale * x)) for x in v]) for i, v in rows if usable(v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        for k, vectors in members.items():
            centroids[k] = [sum(column) // len(vectors) for column in zip(*vectors)]
    return sorted((i, *reversed(nearest(v))) for i, v in kept), centroids


def odd_vectors(n=300, seed=4):
    draw = random.Random(seed)
    rows = [(i, [draw.choice([-0.5, -0.25, 0.0, 0.25, draw.uniform(-2, 2)]) for _ in range(3)]) for i in range(n)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [1.0], [1.0] * 4, [1.0, None, 0.0], [nan, 0.0, 0.0], [0.0, -inf, 0.0], [1e300, 0.0, 0.0]]
    return rows + rows[:20] + [(n + i, v) for i, v in enumerate(odd)]


def table(spark, rows):
    """The vectors beside columns named like the operator's own."""
    return spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec long, e array<double>, id string, cluster int").repartition(5)


def test_clusters_equal_a_plain_computation(spark):
    rows = odd_vectors()
    found, centroids = clustered(table(spark, rows), "vec", "e", clusters=7, rounds=3, dimensions=3)
    expected, plain_centroids = plain(rows, 7, 3, 3)
    assert sorted(map(tuple, found.collect())) == expected
    assert centroids.tolist() == plain_centroids


def test_a_vector_between_centroids_goes_to_the_smaller_number():
    centroids = np.array([[4, 0], [0, 0], [0, 4], [0, 0], [4, 4]])
    assert Tournament(centroids).nearest(np.array([[2, 0], [0, 0], [2, 2], [0, 2], [4, 3]])).tolist() == [0, 1, 0, 1, 4]


def test_few_and_no_vectors(spark):
    found, centroids = clustered(table(spark, [(1, [1.0, 2.0, 3.0]), (2, [0.0, 0.0, 0.0])]), "vec", "e", dimensions=3)
    assert len(centroids) == 2 and [r.distance for r in found.collect()] == [0, 0]
    none, _ = clustered(table(spark, odd_vectors()).where(F.lit(False)), "vec", "e", dimensions=3)
    assert none.collect() == []
