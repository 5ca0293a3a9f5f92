"""Inputs at the edge of what the logs and requests may hold. All rows are made up for the tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from roadlens.operators.attribution import load_tree_model
from roadlens.operators.clean import trip_key
from roadlens.operators.payload import check_requests
from roadlens.plans import telemetry
from roadlens.plans.requests import payload_features
from roadlens.schema import TABLE_SCHEMAS
from roadlens.streaming.payloads import stream_payload_features

BODY = {
    "features": [1.0, 2.0], "axes": ["SP1"], "sampling_freq": 1, "implementation_version": "1", "params": {}, "draw_graphs": False
}


def test_large_trip_counters_are_kept(spark):
    rows = spark.createDataFrame([("a", 1e19), ("a", 7.9), ("a", None)], "Hased_VIN string, TRIP_COUNT double")
    assert {r.trip_id for r in trip_key(rows).collect()} == {"a_10000000000000000000", "a_7"}


def test_text_after_the_object_is_an_error(spark):
    bodies = [json.dumps(BODY), json.dumps(BODY) + " trailing}", json.dumps(BODY) + "," + json.dumps(BODY)]
    rows = spark.createDataFrame([(i, "run", b) for i, b in enumerate(bodies)], "request_id long, route string, body string")
    errors = {r.request_id: r.error for r in check_requests(rows).collect()}
    assert errors[0] is None and errors[1] and errors[2]


def test_brake_assist_stands_in_for_a_missing_alarm_column(spark, small_dir, out_dir):
    log = spark.read.parquet(f"{small_dir}/pcs_log.parquet").drop("PCSALM")
    log.write.parquet(f"{out_dir}/pcs_log.parquet")
    labels = telemetry.alarm_labels(spark, out_dir)
    assert labels.where("truth_label > 0").count() > 0
    assert telemetry.positive_anchors(spark, out_dir).count() > 0


def test_files_with_and_without_the_alarm_column(spark, small_dir, out_dir):
    log = spark.read.parquet(f"{small_dir}/pcs_log.parquet")
    late = F.crc32("Hased_VIN") % 2 == 0
    for name, lacking in (("a_first", late), ("b_first", ~late)):
        target = f"{out_dir}/{name}/pcs_log.parquet"
        log.where(lacking).drop("PCSALM").coalesce(1).write.parquet(target)
        log.where(~lacking).coalesce(1).write.mode("append").parquet(target)
        whole = log.withColumn("PCSALM", F.when(~lacking, F.col("PCSALM")))
        whole.write.parquet(f"{out_dir}/{name}_whole/pcs_log.parquet")
        found, expected = (telemetry.alarm_labels(spark, f"{out_dir}/{d}") for d in (name, f"{name}_whole"))
        assert found.where("truth_label = 1").count() > 0
        assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0


def test_no_tree_nodes_give_no_features(spark):
    assert load_tree_model(spark.createDataFrame([], TABLE_SCHEMAS["tree_nodes"]))[1] == []


def test_stream_computes_only_new_requests(spark, small_dir, out_dir):
    requests = spark.read.parquet(f"{small_dir}/window_requests.parquet").orderBy("request_id")
    first, rest = requests.limit(5), requests.where(F.col("request_id") >= 10**6)
    target = f"{out_dir}/window_requests.parquet"
    first.coalesce(1).write.parquet(target)
    before = stream_payload_features(spark, out_dir)
    files = set(before.inputFiles())
    requests.offset(5).limit(5).union(rest).coalesce(1).write.mode("append").parquet(target)
    after = stream_payload_features(spark, out_dir)
    assert files < set(after.inputFiles())
    assert after.select("request_id").distinct().count() == 10


def test_stream_follows_rewritten_and_removed_files(spark, small_dir, tmp_path):
    requests = spark.read.parquet(f"{small_dir}/window_requests.parquet").orderBy("request_id").limit(30).toPandas()
    folder = tmp_path / "window_requests.parquet"
    folder.mkdir()

    def same_as_batch():
        found, batch = stream_payload_features(spark, str(tmp_path)), payload_features(spark, str(tmp_path))
        assert sorted(map(str, found.collect())) == sorted(map(str, batch.select(*found.columns).collect()))
        return set(found.inputFiles())

    def write(name, rows):
        rows.to_parquet(folder / name, index=False, coerce_timestamps="us")

    write("a.parquet", requests[:10])
    write("b.parquet", requests[10:20])
    first = same_as_batch()
    write("b.parquet", requests[15:30])
    assert first < same_as_batch()
    (folder / "b.parquet").unlink()
    assert same_as_batch() == first
