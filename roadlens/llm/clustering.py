"""Exact clustering of embeddings around centroids, in whole numbers.

Components are scaled and rounded down to integers, so every sum, mean and
distance is exact and the result is the same however the rows are stored. A vector's
nearest centroid is the winner of a tournament: for each pair of centroids
the normal and the threshold of the plane midway between them are computed
beforehand, and the sign of one linear test tells which of the two is nearer.
k - 1 tests leave one centroid; a vector on the plane goes to the smaller number.
Only centroids and their clusters' sums and counts reach the driver.

Defined results: vectors that are null, of another length, or with a null or
non-finite component are left out; so are those whose components are too large for
distances of 64 bits (at 64 components, 2**27 after scaling). With fewer vectors than
centroids each vector is a centroid at first. Rows that share an id are
separate vectors. An inertia beyond 64 bits is null.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.common import read_columns, written

DIMENSIONS = 64
SCALE = 256
CLUSTERS = 40
ROUNDS = 5
ROWS_AT_ONCE = 4_096


def whole_vectors(rows: DataFrame, key: str, vector: str, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``id`` and integer ``vector`` of every usable row."""
    largest = (2**62 / dimensions) ** 0.5 / 2

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.equal(pc.list_value_length(batch.column("vector")), dimensions))
            values = pc.list_flatten(batch.column("vector")).to_numpy(zero_copy_only=False)
            scaled = np.floor(values.reshape(-1, dimensions) * scale)
            usable = (np.abs(scaled) < largest).all(axis=1)  # false for null, NaN and infinity
            yield _rows(batch.column("id").filter(pa.array(usable)), vector=scaled[usable].astype(np.int64))

    typed = rows.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    return typed.mapInArrow(task, f"id {typed.schema['id'].dataType.simpleString()}, vector array<long>")


def _rows(ids: pa.Array, **columns: np.ndarray) -> pa.RecordBatch:
    arrays = [
        pa.ListArray.from_arrays(pa.array(np.arange(len(c) + 1) * c.shape[1], pa.int32()), pa.array(c.ravel())) if c.ndim == 2 else pa.array(c)
        for c in columns.values()
    ]
    return pa.RecordBatch.from_arrays([ids, *arrays], ["id", *columns])


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 of ``seed:id``."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    drawn = vectors.select("vector", draw.alias("draw")).orderBy(F.asc_nulls_last("draw"), "vector").limit(clusters).collect()
    return np.array([r.vector for r in drawn], np.int64)


class Tournament:
    """Finds the nearest of ``centroids`` by sign tests; the planes take k * k * d * 4 bytes."""

    def __init__(self, centroids: np.ndarray) -> None:
        squares = (centroids * centroids).sum(axis=1)
        self.centroids = centroids
        # Of each centroid with every one before it.
        self.normals = [2 * (c - centroids[:j]) for j, c in enumerate(centroids)]
        self.thresholds = [squares[j] - squares[:j] for j in range(len(centroids))]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        winner = np.zeros(len(vectors), np.int64)
        for j in range(1, len(self.centroids)):
            side = np.einsum("nd,nd->n", vectors, self.normals[j][winner])
            winner[side > self.thresholds[j][winner]] = j
        return winner

    def distances(self, vectors: np.ndarray, winner: np.ndarray) -> np.ndarray:
        """Squared distance of each vector to its centroid."""
        gap = vectors - self.centroids[winner]
        return np.einsum("nd,nd->n", gap, gap)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for k in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(k, ROWS_AT_ONCE)
            yield part, pc.list_flatten(part.column("vector")).to_numpy().reshape(part.num_rows, -1)


def next_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of its vectors, rounded down; those without vectors stay."""
    shared = vectors.sparkSession.sparkContext.broadcast(Tournament(centroids))
    dimensions = centroids.shape[1]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _blocks(batches):
            winner = shared.value.nearest(x)
            order = np.argsort(winner, kind="stable")
            clusters, first, n = np.unique(winner[order], return_index=True, return_counts=True)
            yield _rows(pa.array(clusters), n=n, total=np.add.reduceat(x[order], first))

    parts = vectors.select("vector").mapInArrow(task, "id long, n long, total array<long>")
    sums = [F.sum(F.get("total", F.lit(i)).cast("decimal(38,0)")).alias(f"d{i}") for i in range(dimensions)]
    after = centroids.copy()
    for row in parts.groupBy("id").agg(F.sum("n").alias("n"), *sums).collect():
        after[row.id] = [int(total) // row.n for total in row[2:]]
    return after


def clustered(
    rows: DataFrame, key: str, vector: str, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 2,
    dimensions: int = DIMENSIONS, scale: int = SCALE,
) -> tuple[DataFrame, np.ndarray]:
    """Every usable vector's ``id``, ``cluster`` and squared ``distance``, and the centroids."""
    vectors = written(whole_vectors(rows, key, vector, dimensions, scale), "whole-vectors")
    centroids = first_centroids(vectors, clusters, seed)
    if not len(centroids):
        return vectors.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        centroids = next_centroids(vectors, centroids)
    shared = rows.sparkSession.sparkContext.broadcast(Tournament(centroids))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _blocks(batches):
            winner = shared.value.nearest(x)
            yield _rows(part.column("id"), cluster=winner.astype(np.int32), distance=shared.value.distances(x, winner))

    found = vectors.mapInArrow(task, f"id {vectors.schema['id'].dataType.simpleString()}, cluster int, distance long")
    return written(found, "clusters"), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of the ``embeddings`` table, with each cluster's inertia and its centroid's digest."""
    found, centroids = clustered(read_columns(spark, data_dir, "embeddings", "vec_id", "embedding"), "vec_id", "embedding")
    inertia = {r.cluster: int(r.total) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}

    def in_long(value: int) -> int | None:
        return value if value < 1 << 63 else None

    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(k, in_long(total), in_long(sum(inertia.values())), digests[k]) for k, total in inertia.items()]
    table = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per centroid.
    return found.join(F.broadcast(table), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
