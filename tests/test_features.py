"""Driving features on hand-built trips, with the worked examples of each rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import T0, column, rounded, series
from roadlens.operators import features as fx


def test_sudden_acceleration_share_of_last_five(spark):
    df = series(spark, {"a": [{"VSC_GX0": v} for v in (0.4, 0.31, 0.5, 0, 0, 0)]})
    assert rounded(column(fx.sudden_acceleration_rate(df), "avg_sudden_acceleration_count")) == [
        None, None, None, None, 0.4, 0.2,
    ]


def test_harsh_brake_share_of_last_three(spark):
    df = series(spark, {"a": [{"VSC_GX0": v} for v in (-0.4, -0.31, -0.5, 0)]})
    assert rounded(column(fx.harsh_brake_rate(df), "avg_harsh_break_count")) == rounded([None, None, 2 / 3, 1 / 3])


def test_null_acceleration_counts_as_not(spark):
    df = series(spark, {"a": [{"VSC_GX0": v} for v in (0.5, None, 0.5, None, None)]})
    assert rounded(column(fx.sudden_acceleration_rate(df), "avg_sudden_acceleration_count")) == [None] * 4 + [0.4]


def test_rolling_speed_needs_five_known(spark):
    df = series(spark, {"a": [{"SP1": v} for v in (10, 20, 30, 40, 50, None)]})
    assert column(fx.rolling_speed(df), "avg_speed") == [None, None, None, None, 30.0, None]


def test_lane_change_count(spark):
    df = series(spark, {"a": [{"LC": v} for v in (1, 0, 1, None, 2, 0)]})
    assert column(fx.lane_change_count(df), "lc_count") == [None, None, None, None, 3.0, 2.0]


def test_high_speed_run_is_running_length(spark):
    df = series(spark, {"a": [{"SP1": v} for v in (130, 131, 129, 140, None, 150)]})
    assert column(fx.high_speed_run(df), "max_speed_continuous_above_130") == [1, 2, 0, 1, 0, 1]


def test_time_to_collision_example(spark):
    df = series(spark, {"a": [{"OTHLDIS": v} for v in (130, 125, 100, 100, 110, 0)]})
    out = fx.time_to_collision(df)
    assert column(out, "TTC_filled") == [-1, -1, 4, -1, -1, 0]
    assert column(out, "flag_TTC_null") == [1, 1, 0, 1, 1, 0]
    assert column(out, "relative_speed") == [None, None, -25, 0, 10, -110]


def test_yaw_range_partial_frames_and_nulls(spark):
    df = series(spark, {"a": [{"VSC_YAW0": v} for v in (1, 5, 2, None, 3, 4, 8)]})
    out = fx.yaw_range(df, rows=3, column="angle_change")
    assert column(out, "angle_change") == [0, 4, 4, None, None, None, 5]


def test_yaw_range_never_reaches_into_another_trip(spark):
    df = series(spark, {"a": [{"VSC_YAW0": 100}] * 3, "b": [{"VSC_YAW0": 0}, {"VSC_YAW0": 1}]})
    assert column(fx.yaw_range(df, rows=3, column="r"), "r", "b") == [0, 1]


def test_unsignalled_lane_change_example(spark):
    df = series(spark, {"a": [{"SP1": 36, "TNS": 3, "VSC_YAW0": 0}, {"SP1": 36, "TNS": 3, "VSC_YAW0": 20}]})
    assert column(fx.unsignalled_lane_change(df), "lane_change_behavior_flag") == [0, 1]


def test_unsteady_driving_example(spark):
    df = series(spark, {"a": [{"SP1": 36, "VSC_YAW0": 30}, {"SP1": 36, "VSC_YAW0": 0}]})
    assert column(fx.unsteady_driving(df), "unsteady_driving_flag") == [0, 1]


def test_relative_time_skips_missing_seconds(spark):
    df = series(spark, {"a": [{"SP1": 1}] * 3}, step_seconds=2)
    assert column(fx.relative_time(df), "times") == [0.0, 2.0, 4.0]


def test_all_features_plan_one_exchange(spark):
    df = series(spark, {"a": [{"SP1": 100, "VSC_YAW0": 1, "OTHLDIS": 50}] * 12})
    plan = fx.driving_features(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_features_independent_of_partitioning(spark, partitions):
    rows = [{"SP1": 100 + i % 7 * 10, "VSC_GX0": (i % 5 - 2) / 5, "VSC_YAW0": i % 4 * 10, "OTHLDIS": 120 - i, "TNS": 3, "LC": i % 2}
            for i in range(20)]
    df = series(spark, {"a": rows, "b": rows[::-1]})
    base = fx.driving_features(df).orderBy("trip_id", "timestamp").collect()
    shuffled = fx.driving_features(df.repartition(partitions).orderBy("SP1")).orderBy("trip_id", "timestamp").collect()
    assert base == shuffled


def fast_and_slow_trips(spark):
    rows = []
    # a trip with gaps of several blocks, fast stretches across block edges and nulls
    seconds = [0, 1, 2, 3, 4, 5, 9, 10, 11, 12, 30, 31, 32, 33, 34, 35, 36, 37, 38, 39, 40, 90, 91, 92]
    for i, s in enumerate(seconds):
        rows.append(("a", T0 + dt.timedelta(seconds=s), 0.4 if i % 3 == 0 else -0.5, 140.0 if i % 7 else None,
                     float(i % 2), float(i * 3 % 11), 120.0 - i))
    rows.append(("b", T0, 0.1, 135.0, 1.0, 5.0, 100.0))
    df = spark.createDataFrame(rows, "trip_id string, timestamp timestamp_ntz, VSC_GX0 double, SP1 double, LC double, VSC_YAW0 double, OTHLDIS double")
    return df.withColumn("TNS", F.lit(3.0)), len(seconds)


@pytest.mark.parametrize("block_seconds", [3, 7, 60])
def test_features_of_windows_equal_those_of_the_whole_trip(spark, block_seconds):
    df, n = fast_and_slow_trips(spark)
    ends = [("a", f"{a}-{b}", 0, a, b) for a in range(0, n, 3) for b in (a, min(a + 11, n - 1))] + [("b", "b", 1, 0, 0)]
    windows = spark.createDataFrame(ends, "trip_id string, new_trip_id string, label int, start int, anchor int")
    order = Window.partitionBy("trip_id").orderBy("timestamp")
    whole = fx.driving_features(df).withColumn("pos", F.row_number().over(order) - 1)
    expected = whole.join(windows, "trip_id").where("pos BETWEEN start AND anchor")
    found = fx.window_features(df, windows, block_seconds=block_seconds).select(*expected.columns)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
    plain = fx.window_features(df, windows, with_features=False, block_seconds=block_seconds)
    assert sorted(map(str, plain.collect())) == sorted(map(str, expected.select(*plain.columns).collect()))


@pytest.mark.parametrize("block_seconds", [3, 7, 60])
def test_block_wise_features_equal_whole_trip_features(spark, block_seconds):
    df, n = fast_and_slow_trips(spark)
    whole = fx.driving_features(df)
    blocks = fx.driving_features_in_blocks(df, block_seconds=block_seconds, position="pos").drop("pos")
    assert whole.exceptAll(blocks.select(*whole.columns)).count() == 0
    assert blocks.select(*whole.columns).exceptAll(whole).count() == 0
    pos = fx.driving_features_in_blocks(df, block_seconds=block_seconds, position="pos")
    assert sorted(r["pos"] for r in pos.where("trip_id = 'a'").collect()) == list(range(n))
