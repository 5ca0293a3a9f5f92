"""Clean series do not depend on arrival order or partitioning, and keep the rules
for repeated readings and readings sharing one time."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadlens.operators.resample import fill_gaps, resample, second_states
from roadlens.plans import telemetry
from roadlens.schema import SIGNALS
from roadlens.sources.tables import read_vdp_log


def test_series_independent_of_arrival_order(spark, small_dir):
    raw = read_vdp_log(spark, small_dir)
    a = telemetry.clean_series(raw).orderBy("trip_id", "timestamp").collect()
    shuffled = raw.repartition(7).orderBy(F.rand(11))
    b = telemetry.clean_series(shuffled).orderBy("trip_id", "timestamp").collect()
    assert a == b


def readings(spark, rows):
    schema = "trip_id string, timestamp timestamp_ntz, " + ", ".join(f"{s} double" for s in SIGNALS)
    out = []
    for trip, ts, values in rows:
        rec = {s: None for s in SIGNALS}
        rec.update(values)
        out.append((trip, ts, *[rec[s] for s in SIGNALS]))
    return spark.createDataFrame(out, schema)


def test_repeats_count_and_turn_signal_ties_take_the_lowest(spark):
    t = dt.datetime(2025, 3, 3, 8, 0, 0, 100000)
    df = readings(
        spark,
        [
            ("a", t, {"SP1": 10.0, "TNS": 3.0}),
            ("a", t, {"SP1": 10.0, "TNS": 1.0}),
            ("a", t, {"SP1": 40.0, "TNS": None}),
            ("a", t + dt.timedelta(milliseconds=500), {"SP1": float("nan"), "TNS": 0.0}),
            ("a", t - dt.timedelta(milliseconds=50), {"TNS": 2.0}),
        ],
    )
    out = resample(df).collect()
    assert len(out) == 1
    assert out[0]["SP1"] == 20.0
    assert out[0]["TNS"] == 2.0
    tie = resample(df.where(F.col("TNS") != 2.0)).collect()[0]
    assert tie["TNS"] == 1.0


def test_gap_filling_adds_empty_seconds(spark):
    t = dt.datetime(2025, 3, 3, 8, 0, 0)
    df = readings(spark, [("a", t, {"SP1": 1.0}), ("a", t + dt.timedelta(seconds=4), {"SP1": 5.0})])
    out = fill_gaps(resample(df), chunk=2).orderBy("timestamp").collect()
    assert [r["SP1"] for r in out] == [1.0, None, None, None, 5.0]


def test_a_new_log_file_costs_only_its_own_readings(spark, small_dir, out_dir, monkeypatch):
    raw = read_vdp_log(spark, small_dir).withColumn("_part", F.pmod(F.xxhash64("GPS_TimeStamp", "SP1"), F.lit(3)))
    add = lambda part, day: raw.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/vdp_log.parquet/day={day}")
    read = []

    def counted(readings, **options):
        read.append({r.source_file for r in readings.select("source_file").distinct().collect()})
        return second_states(readings, **options)

    monkeypatch.setattr(telemetry, "second_states", counted)

    def check(parts):
        got = {(r.trip_id, r.timestamp): r for r in telemetry.base_series(spark, out_dir).collect()}
        whole = telemetry.clean_series(raw.where(F.col("_part").isin(parts)).drop("_part"))
        want = {(r.trip_id, r.timestamp): r for r in whole.collect()}
        assert got.keys() == want.keys() and len(want) > 0
        for at, row in want.items():
            for s in SIGNALS:
                assert got[at][s] == (None if row[s] is None else pytest.approx(row[s], rel=1e-12))

    add(0, 1)
    check([0])
    add(1, 2)
    check([0, 1])
    add(2, 2)  # the second file is replaced
    check([0, 2])
    assert [len(files) for files in read] == [1, 1, 1]
