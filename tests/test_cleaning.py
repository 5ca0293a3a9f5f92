"""The cleaning report and training from raw files. All readings here are made up for the test."""

from __future__ import annotations

import base64
import glob
import gzip
import json

from pyspark.sql import functions as F

from roadlens.plans import cleaning, telemetry, training
from roadlens.schema import PCS_LOG_SCHEMA, SIGNALS, VDP_LOG_SCHEMA

DAY = "2025-03-03 08:00:"
HEADER = ["SP1", "Hased_VIN", "TRIP_COUNT", "GPS_TimeStamp", "UNUSED"]


def packed(lines: list[list], header=HEADER) -> bytes:
    return gzip.compress("".join(",".join(map(str, x)) + "\n" for x in [header, *lines]).encode())


def raw_files(spark, folder: str, files: dict[str, bytes]) -> None:
    rows = [(i, path, base64.b64encode(content).decode()) for i, (path, content) in enumerate(files.items())]
    spark.createDataFrame(rows, "file_id long, path string, content string").write.parquet(f"{folder}/raw_files.parquet")


def test_each_rule_and_order_of_arrival(spark, out_dir):
    lines = [
        [50, "v", 1, DAY + "01", "a"],
        [51, "v", 1, DAY + "05", "a"],
        [50, "v", 1, DAY + "01", "a"],  # repeated, so not late
        [50, "v", 1, DAY + "01", "b"],  # late: it differs in an unused column
        [52, "v", 2, DAY + "02", "a"],  # another trip
        [53, "", 1, DAY + "06", "a"],  # no vehicle
        [54, "v", "nan", "bad", "a"],  # no counter; its time is not looked at
        [55, "v", 1, "bad", "a"],  # no time
        ["", "v", 1, DAY + "07.1", "a"],  # no signal in this second
        ["nan", "v", 1, DAY + "08.1", "a"],  # a later reading of the second has one
        [56, "v", 1, DAY + "08.2"],  # a short line lacks its last fields
    ]
    whole = packed(lines)
    raw_files(spark, out_dir, {
        "raw_data/fleet_drive/a.csv.gz": whole,
        "raw_data/fleet_drive/cut.csv.gz": whole[:-9],
        "raw_data/fleet_drive/none.csv.gz": b"",
        "raw_data/fleet_drive/deeper/b.csv.gz": whole,
    })
    vdp = [("v", 1.0, DAY + "01", "f"), ("v", 1.0, DAY + "01", "f"), (None, 1.0, DAY + "01", "f")]
    fields = [F.lit(1.0).alias(s) for s in SIGNALS]
    table = spark.createDataFrame(vdp, "Hased_VIN string, TRIP_COUNT double, GPS_TimeStamp string, source_file string")
    table.select("*", *fields).select(*VDP_LOG_SCHEMA.names).write.parquet(f"{out_dir}/vdp_log.parquet")
    spark.createDataFrame([], PCS_LOG_SCHEMA).write.parquet(f"{out_dir}/pcs_log.parquet")
    report = {r[0]: tuple(r)[1:] for r in cleaning.cleaning_report(spark, out_dir).collect()}
    assert report == {
        "fleet_drive": (3, 2, 11, 2, 1, 1, 7, 1, 1),
        "pcs_capture": (0, 0, 0, 0, 0, 0, 0, 0, 0),
        "vdp_log": (0, 0, 3, 1, 0, 0, 2, 1, None),
        "pcs_log": (0, 0, 0, 0, 0, 0, 0, 0, None),
    }


def drive(vin: str, seconds: int, alarm_at: int | None = None) -> list[list]:
    return [
        [40 + s % 7, vin, 1, f"2025-03-03 08:{s // 60:02}:{s % 60:02}", int(s == alarm_at)] for s in range(seconds)
    ]


def test_training_from_raw_files(spark, out_dir):
    """Ten windows of an ordinary trip; order and damaged files change nothing; brake assist stands in for the alarm."""
    alarm = [*HEADER[:4], "PCSBrakeAssistState"]
    ordinary, braking = drive("gen", 900), drive("pcs", 120, alarm_at=80)
    turned = [x[::-1] for x in reversed(ordinary[:400])]
    one, other = f"{out_dir}/one", f"{out_dir}/other"
    pcs = {"raw_data/pcs_capture/a.csv.gz": packed(braking, alarm)}
    raw_files(spark, one, {"raw_data/fleet_drive/a.csv.gz": packed(ordinary)} | pcs)
    raw_files(spark, other, pcs | {
        "raw_data/fleet_drive/b.csv.gz": packed(ordinary[400:]),
        "raw_data/fleet_drive/a.csv.gz": packed(turned, HEADER[::-1]),
        "raw_data/fleet_drive/c.csv.gz": b"no gzip file",
    })
    found = training.raw_files_training_set(spark, one, f"{out_dir}/out")
    again = training.raw_files_training_set(spark, other, f"{out_dir}/again")
    assert sorted(found.collect()) == sorted(again.collect())
    labels = {r["label"]: r["count"] for r in found.groupBy("label").count().collect()}
    assert labels == {0: 10, 1: 1}
    few = training.raw_files_training_set(spark, one, f"{out_dir}/few", telemetry.WindowParams(num_negative_samples=3))
    assert few.where("label = 0").count() == 3
    skipped = [json.loads(x) for p in glob.glob(f"{out_dir}/again/skipped_files/*.json") for x in open(p)]
    assert [x["path"] for x in skipped] == ["raw_data/fleet_drive/c.csv.gz"]
    written = sum(spark.read.option("header", True).csv(f"{out_dir}/out/{f}").count() for f in ("training", "testing"))
    assert written == 11
