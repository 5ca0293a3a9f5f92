"""Labelled windows: anchors, spacing, splits and the leakage cut, as laws over the tables."""

from __future__ import annotations

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from roadlens.operators import sampling, windows
from roadlens.plans import telemetry


def greedy_anchors(trip, n):
    """The choice as its rule states it: one position after the other."""
    accepted = []
    for p in sorted(range(31, n), key=lambda p: hashlib.md5(f"{trip}:{p}".encode()).hexdigest()):
        if len(accepted) < (n - 31) // 31 and all(abs(p - q) >= 32 for q in accepted):
            accepted.append(p)
    return accepted


@pytest.mark.parametrize(("block", "rounds"), [(8192, 8), (400, 2), (130, 1)])
def test_spaced_anchors_equal_the_choice_one_by_one(spark, block, rounds):
    sizes = [(f"t{n}_gen", n) for n in (0, 1, 31, 61, 62, 63, 92, 93, 94, 95, 96, 127, 200, 700, 1023, 1100, 3000)]
    found = windows.spaced_anchors(spark.createDataFrame(sizes, "trip_id string, n long"), block=block, rounds=rounds)
    assert sorted(map(tuple, found.collect())) == sorted((t, p) for t, n in sizes for p in greedy_anchors(t, n))


def test_negative_windows_keep_at_most_eight(spark):
    sizes = spark.createDataFrame([("long_gen", 5000), ("short_gen", 61), ("one_gen", 62)], "trip_id string, n int")
    out = windows.negative_windows(sizes).collect()
    per_trip = {}
    for r in out:
        per_trip.setdefault(r["trip_id"], []).append(r)
        assert r["start"] == max(0, r["anchor"] - 40) and r["label"] == 0
        assert r["new_trip_id"] == f"{r['trip_id']}_{r['start']}_{r['anchor']}"
    assert len(per_trip["long_gen"]) == 8 and "short_gen" not in per_trip and len(per_trip["one_gen"]) == 1


def test_test_quotas_largest_remainder():
    assert sampling.test_quotas({"pcs": 10, "gen": 10}, 0.2) == {"pcs": 2, "gen": 2}
    q = sampling.test_quotas({"pcs": 7, "gen": 7}, 0.2)
    assert sum(q.values()) == math.ceil(0.2 * 14) and q == {"gen": 2, "pcs": 1}


def test_too_few_ordinary_trips_is_an_error(spark):
    gen = spark.createDataFrame([("a_gen",)], "trip_id string")
    with pytest.raises(sampling.TooFewTripsError, match="1 available, 3"):
        sampling.balance_trips(gen, 3)


@pytest.fixture(scope="module")
def labelled(spark, medium_dir):
    return telemetry.labelled_windows(spark, medium_dir).cache()


def test_no_trip_in_both_splits(labelled):
    both = labelled.groupBy("trip_id").agg(F.countDistinct("split").alias("k")).where("k > 1")
    assert both.count() == 0


def test_window_lengths_and_labels(labelled):
    stats = labelled.groupBy("new_trip_id").agg(F.count("*").alias("n"), F.min("label").alias("lo"), F.max("label").alias("hi"))
    assert stats.where("n < 31 or n > 41 or lo <> hi").count() == 0
    assert labelled.where("label = 0 and truth_label is not null").count() == 0


def test_split_sizes(spark, medium_dir):
    split = telemetry.trip_splits(spark, medium_dir)
    n = split.count()
    assert split.where("split = 'test'").count() == math.ceil(0.2 * n)


def test_leakage_cut_keeps_rows_eleven_before_anchor(spark, medium_dir):
    rows = telemetry.window_rows(spark, medium_dir)
    cut = windows.leakage_cut(rows, 10)
    assert cut.where(F.col("pos") > F.col("anchor") - 11).count() == 0
    lengths = rows.groupBy("new_trip_id").count().select(F.sum(F.greatest(F.col("count") - 11, F.lit(0)))).first()[0]
    assert cut.count() == lengths


def test_flat_samples_independent_of_input_order(spark, medium_dir):
    rows = telemetry.labelled_windows(spark, medium_dir)
    a = telemetry.flat_samples(rows).orderBy("new_trip_id").collect()
    b = telemetry.flat_samples(rows.repartition(5).orderBy(F.rand(3))).orderBy("new_trip_id").collect()
    assert a == b


def test_sequence_samples_are_left_padded(spark):
    rows = spark.createDataFrame(
        [("w", i, 1 if i == 2 else 0, float(i)) for i in range(3)], "new_trip_id string, timestamp int, label int, v double"
    )
    from roadlens.operators.samples import sequence_samples

    out = sequence_samples(rows, seq_len=5, features=("v",)).first()
    assert out["x"] == [[0.0], [0.0], [0.0], [1.0], [2.0]] and out["label"] == 1
