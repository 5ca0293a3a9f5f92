"""Posted window requests: validation, decoding, timestamps and features.

All request bodies here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from roadlens.operators import payload as pl
from roadlens.streaming import payloads

SCHEMA = "request_id bigint, received_at timestamp, route string, body string"
NOW = dt.datetime(2025, 3, 3, 8, 0, 0)


def body(features, axes, freq=1.0, **extra):
    doc = {"features": features, "axes": axes, "sampling_freq": freq, "implementation_version": 1, "params": {}}
    doc.update(extra)
    return json.dumps(doc)


def requests(spark, items):
    return spark.createDataFrame([(i, NOW, route, b) for i, (route, b) in enumerate(items, start=1)], SCHEMA)


def run_body(n_rows=3, axes=("SP1", "VSC_YAW0"), **extra):
    values = [float(v) for i in range(n_rows) for v in (10 * i, i)]
    return body(values, list(axes), draw_graphs=False, **extra)


def test_validation_errors(spark):
    df = requests(
        spark,
        [
            ("run", run_body()),
            ("run", '{"features": [1, 2'),
            ("run", body([], ["SP1"], draw_graphs=False)),
            ("run", body([1.0], ["SP1"])),
            ("batch", body([[1.0, 2.0], [3.0, 4.0]], ["SP1", "LC"])),
            ("batch", json.dumps({"features": [[1.0]], "axes": ["SP1"], "sampling_freq": 1})),
        ],
    )
    out = {(r["request_id"], r["example"]): r for r in pl.parse_window_requests(df).collect()}
    assert out[(1, 0)]["error"] is None and out[(1, 0)]["values"] == [0.0, 0.0, 10.0, 1.0, 20.0, 2.0]
    for bad in (2, 3, 4, 6):
        assert out[(bad, 0)]["error"] is not None and out[(bad, 0)]["values"] is None
    assert out[(5, 1)]["values"] == [3.0, 4.0] and out[(5, 0)]["route"] == "batch"


def test_decode_and_conform(spark):
    df = requests(spark, [("run", run_body(2))])
    parsed = pl.parse_window_requests(df)
    long = {(r["row"], r["axis"]): r["value"] for r in pl.decode_payload(parsed).collect()}
    assert long == {(0, "SP1"): 0.0, (0, "VSC_YAW0"): 0.0, (1, "SP1"): 10.0, (1, "VSC_YAW0"): 1.0}
    wide = pl.conformed_rows(parsed).orderBy("row").collect()
    assert wide[1]["SP1"] == 10.0 and wide[1]["VSC_YAW0"] == 1.0 and wide[1]["OTHLDIS"] == 0.0


def test_ragged_example_is_a_request_error(spark):
    df = requests(spark, [("run", body([1.0, 2.0, 3.0], ["SP1", "LC"], draw_graphs=True))])
    out = pl.payload_features(df).collect()
    assert len(out) == 1 and out[0]["error"] is not None and out[0]["features"] is None


def test_payload_timestamps(spark):
    df = requests(
        spark,
        [
            ("run", body([1.0, 2.0, 3.0], ["SP1"], freq=2.0, draw_graphs=False)),
            ("run", body([1.0, 2.0], ["SP1"], freq=0, draw_graphs=False)),
            ("run", body([1.0, 1741000000000.0, 2.0, float("nan")], ["SP1", "timestamp"], draw_graphs=False).replace("NaN", "null")),
        ],
    )
    ts = {(r["request_id"], r["row"]): r["ts"] for r in pl.payload_timestamps(pl.parse_window_requests(df)).collect()}
    origin = dt.datetime(2025, 1, 1)
    assert ts[(1, 1)] == origin + dt.timedelta(seconds=0.5) and ts[(1, 2)] == origin + dt.timedelta(seconds=1)
    assert ts[(2, 1)] == origin + dt.timedelta(seconds=1)
    assert ts[(3, 0)] == dt.datetime(2025, 3, 3, 11, 6, 40) and ts[(3, 1)] == origin


def test_feature_vector_width_and_label(spark):
    values = []
    for i in range(40):
        values += [100.0 + i, 3.0, 1.0 if i == 5 else 0.0]
    df = requests(spark, [("run", body(values, ["SP1", "TNS", "label"], draw_graphs=False)), ("run", run_body(4))])
    out = {r["request_id"]: r for r in pl.payload_features(df).collect()}
    assert out[1]["width"] == 14 and len(out[1]["features"]) == 14 and out[1]["label"] == "1"
    assert out[2]["label"] == "0"
    # SP1 is the 4th flat feature: mean of the last 30 of 40 rows
    assert out[1]["features"][3] == pytest.approx(sum(100.0 + i for i in range(10, 40)) / 30)


def test_stream_equals_batch_and_survives_restart(spark, small_dir, tmp_path):
    src = tmp_path / "requests"
    table = spark.read.parquet(f"{small_dir}/window_requests.parquet")
    table.where("request_id % 2 = 0").coalesce(1).write.parquet(str(src / "part=a"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    q = payloads.start_payload_stream(spark, str(src), out, ckpt)
    q.awaitTermination()
    first = payloads.read_stream_output(spark, out).count()
    table.where("request_id % 2 = 1").coalesce(1).write.parquet(str(src / "part=b"))
    q = payloads.start_payload_stream(spark, str(src), out, ckpt)
    q.awaitTermination()
    streamed = payloads.read_stream_output(spark, out)
    batch = pl.payload_features(table)
    assert first > 0
    cols = ["request_id", "example", "width", "label", F.col("error").isNull().alias("ok")]
    assert sorted(streamed.select(*cols).collect()) == sorted(batch.select(*cols).collect())
    assert streamed.groupBy("request_id", "example").count().where("count > 1").count() == 0


def test_extreme_values_do_not_fail_the_job(spark):
    # Made-up bodies with values outside every integer or time range.
    values = []
    for i in range(6):
        values += [1e300, 1e20 * (i + 1), float(i)]
    df = requests(
        spark,
        [
            ("run", body(values, ["TNS", "label", "SP1"], freq=1e-300, draw_graphs=False)),
            ("batch", body([[1.0, 2.0]], [], freq=1.0)),
            ("run", "not json at all"),
            ("other", run_body()),
        ],
    )
    out = {r["request_id"]: r for r in pl.payload_features(df).collect()}
    assert out[1]["width"] == 14 and out[1]["error"] is None
    assert all(out[k]["error"] is not None for k in (2, 3, 4))


def test_filters_do_not_parse_bodies_again(spark):
    df = requests(spark, [("run", run_body(2)), ("run", "not json at all")])
    for rows in (pl.payload_features(df), pl.parse_window_requests(df)):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        filters = [line for line in plan.splitlines() if line.lstrip(" :+-").startswith("Filter")]
        assert filters and not any("from_json" in line or "RLIKE" in line for line in filters)


def test_strict_conform_names_missing_signals(spark):
    df = requests(spark, [("run", run_body(2, axes=("SP1", "VSC_YAW0")))])
    parsed = pl.parse_window_requests(df)
    with pytest.raises(ValueError, match="B_P.*LC.*OTHLDIS"):
        pl.conformed_rows(parsed, strict=True)
    assert pl.conformed_rows(parsed).count() == 2
