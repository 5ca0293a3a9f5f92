"""Training-set jobs on the regular tables: sized parts, class weights and the
class-balanced resample, checked as laws."""

from __future__ import annotations

import glob
import math

import pytest
from pyspark.sql import functions as F

from roadlens.operators import sampling
from roadlens.plans import telemetry, training


def test_sized_csv_report_matches_files(spark, medium_dir, out_dir):
    report = {r["split"]: r for r in training.write_sized_csv(spark, medium_dir, out_dir).collect()}
    flat = telemetry.flat_sample_table(spark, medium_dir)
    for split, folder in (("train", "training"), ("test", "testing")):
        r = report[split]
        assert r["rows"] == flat.where(F.col("split") == split).count()
        assert r["parts"] == max(1, math.ceil(r["rows"] / r["part_rows"]))
        parts = glob.glob(f"{out_dir}/{folder}/*.csv")
        assert len(parts) == r["parts"]
        for p in parts:
            with open(p) as f:
                assert sum(1 for _ in f) - 1 <= r["part_rows"]


def test_class_weights_are_inverse_counts(spark, medium_dir):
    weights = {r["label"]: r for r in training.class_weights(spark, medium_dir).collect()}
    train = telemetry.flat_sample_table(spark, medium_dir).where("split = 'train'")
    for label, r in weights.items():
        n = train.where(F.col("label") == label).count()
        assert r["n"] == n and r["weight"] == pytest.approx(1 / n)


def test_weighted_resample_balances_classes(spark, medium_dir):
    train = telemetry.flat_sample_table(spark, medium_dir).where("split = 'train'")
    draws = training.weighted_resample(spark, medium_dir)
    n = train.count()
    assert draws.count() == n
    assert sorted(r["draw"] for r in draws.collect()) == list(range(n))
    labelled = draws.join(train.select("new_trip_id", "label"), "new_trip_id", "inner")
    assert labelled.count() == n
    share = labelled.where("label = 1").count() / n
    assert abs(share - 0.5) <= 4 * math.sqrt(0.25 / n)


def test_weighted_resample_is_reproducible(spark):
    samples = spark.createDataFrame([(f"w{i}", int(i % 5 == 0)) for i in range(400)], "new_trip_id string, label int")
    a = sampling.weighted_resample(samples, seed=7).orderBy("draw").collect()
    b = sampling.weighted_resample(samples.repartition(3), seed=7).orderBy("draw").collect()
    assert a == b
    share = sum(1 for r in a if int(r["new_trip_id"][1:]) % 5 == 0) / len(a)
    assert abs(share - 0.5) <= 4 * math.sqrt(0.25 / len(a))
