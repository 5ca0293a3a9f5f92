"""Reproducible sampling and splitting of trips and samples.

Randomness comes from hashes of ids and a seed, never from process state, so
every draw is reproducible, independent of partitioning and safe to
recompute after a lost executor.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.columns import md5_order
from roadlens.operators.ordering import default_chunks, global_rank, hash_chunk
from roadlens.schema import SEED, TEST_SHARE


class TooFewTripsError(ValueError):
    """Raised when a log set cannot supply the trips a job needs."""


def balance_trips(gen_trips: DataFrame, wanted: int, seed: int = SEED, available: int | None = None) -> DataFrame:
    """Keep ``wanted`` trips of ``gen_trips``: those with the smallest MD5 of
    ``{seed}:down:{trip_id}``. Fails when there are fewer trips than wanted.
    ``available``, when the caller already counted the trips, saves a job."""
    available = gen_trips.count() if available is None else available
    if available < wanted:
        raise TooFewTripsError(
            f"ordinary-driving trips are too few to balance: {available} available, {wanted} alarm trips to match"
        )
    hashed = gen_trips.select("trip_id", md5_order(f"{seed}:down:", F.col("trip_id")).alias("_h"))
    ranked = global_rank(hashed, [], ["_h", "trip_id"], "_rank", chunk=hash_chunk("_h", default_chunks(hashed)))
    return ranked.where(F.col("_rank") <= wanted).select("trip_id")


def test_quotas(counts: dict[str, int], test_share: float = TEST_SHARE) -> dict[str, int]:
    """Test trips per stratum: ``ceil(test_share * N)`` in all, shared by the
    largest remainder of each stratum's proportional quota; equal remainders
    go to the stratum whose name sorts first."""
    total = sum(counts.values())
    if total == 0:
        return {k: 0 for k in counts}
    n_test = math.ceil(test_share * total)
    exact = {k: v * n_test / total for k, v in counts.items()}
    quota = {k: math.floor(x) for k, x in exact.items()}
    left = n_test - sum(quota.values())
    for k in sorted(counts, key=lambda k: (-(exact[k] - quota[k]), k))[:left]:
        quota[k] += 1
    return quota


def stratified_split(
    trips: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED, counts: dict[str, int] | None = None
) -> DataFrame:
    """Assign each trip of (trip_id, source) to 'train' or 'test', stratified by source.

    ``counts`` (trips per source), when the caller knows them, saves a job.
    """
    if counts is None:
        counts = {r["source"]: int(r["n"]) for r in trips.groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = test_quotas(counts, test_share)
    hashed = trips.withColumn("_h", md5_order(f"{seed}:split:", F.col("trip_id")))
    ranked = global_rank(hashed, ["source"], ["_h", "trip_id"], "_rank", chunk=hash_chunk("_h", default_chunks(hashed)))
    quota = F.lit(0)
    for source, q in quotas.items():
        quota = F.when(F.col("source") == source, F.lit(q)).otherwise(quota)
    split = F.when(F.col("_rank") <= quota, F.lit("test")).otherwise(F.lit("train"))
    return ranked.select("trip_id", "source", split.alias("split"))


def class_weights(samples: DataFrame, label: str = "label") -> DataFrame:
    """Weight of each present class: the inverse of its sample count."""
    counts = samples.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col(label).cast("int").alias("label"), "n", (F.lit(1.0) / F.col("n")).alias("weight"))


def weighted_resample(samples: DataFrame, draws: int | None = None, seed: int = SEED, id_col: str = "new_trip_id") -> DataFrame:
    """Class-balanced draws with replacement, as many as ``samples`` has rows.

    Weighting each row by the inverse of its class count makes every class
    equally likely and every row within a class equally likely, so a draw is
    a hashed class choice followed by a hashed row index in that class. Rows
    are indexed within class by a distributed rank; draws meet rows by an
    equi join on (label, index).
    """
    spark = samples.sparkSession
    counts = sorted(
        (int(r["label"]), int(r["n"])) for r in samples.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    total = sum(n for _, n in counts) if draws is None else draws
    if not counts or total == 0:
        return spark.createDataFrame([], "draw bigint, new_trip_id string")
    labels = F.array(*[F.lit(lbl) for lbl, _ in counts])
    sizes = F.array(*[F.lit(n).cast("long") for _, n in counts])
    d = spark.range(total).withColumnRenamed("id", "draw")
    pick = F.pmod(F.xxhash64(F.lit(seed), F.lit("class"), F.col("draw")), F.lit(len(counts))).cast("int")
    d = d.withColumns({"label": F.element_at(labels, pick + 1), "_size": F.element_at(sizes, pick + 1)})
    d = d.withColumn("_index", F.pmod(F.xxhash64(F.lit(seed), F.lit("row"), F.col("draw")), F.col("_size")) + 1)
    keyed = samples.select(F.col("label").cast("int").alias("label"), id_col).withColumn(
        "_h", md5_order(f"{seed}:", F.col(id_col))
    )
    indexed = global_rank(keyed, ["label"], ["_h", id_col], "_index", chunk=hash_chunk("_h", default_chunks(keyed)))
    return d.join(indexed, ["label", "_index"], "inner").select("draw", F.col(id_col).alias("new_trip_id"))
