"""Written outputs: sized CSV parts, the time-series export and the manifest."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from roadlens.plans import telemetry, training
from roadlens.sinks import files


def csv_parts(folder):
    return sorted(glob.glob(os.path.join(folder, "*.csv")))


def test_sized_parts_hold_every_row_and_keep_old_parts(spark, out_dir):
    df = spark.range(1000).select(F.col("id").cast("string").alias("k"), F.lit("x" * 200).alias("pad"))
    info = files.write_sized_csv(df, f"{out_dir}/t")
    assert info["rows"] == 1000 and info["parts"] >= 1
    first = csv_parts(f"{out_dir}/t")
    assert len(first) == info["parts"]
    files.write_sized_csv(df, f"{out_dir}/t")
    assert set(first) <= set(csv_parts(f"{out_dir}/t"))
    back = spark.read.option("header", True).csv(f"{out_dir}/t")
    assert back.count() == 2000


def test_many_parts_are_full_but_for_the_last(spark, out_dir):
    df = spark.range(0, 1003, 1, 7).select(F.lit("same").alias("k"), (F.col("id") % 3).alias("v"))
    line_bytes = files.MAX_PART_BYTES * files.SIZE_SAFETY / 100.5  # so that a part holds 100 rows
    info = files.write_sized_csv(df, f"{out_dir}/t", rows=1003, bytes_per_row=line_bytes)
    assert info == {"rows": 1003, "part_rows": 100, "parts": 11}
    sizes = [sum(1 for _ in open(p)) - 1 for p in csv_parts(f"{out_dir}/t")]
    assert sorted(sizes) == [3] + [100] * 10


def test_line_sizes_by_split(spark):
    samples = spark.createDataFrame([("a", "train", 1.5), ("b", "train", 2.25), ("c", "test", 3.0)], "new_trip_id string, split string, x double")
    # The header line has 2 bytes, the lines of 1.5, 2.25 and 3.0 have 4, 5 and 4.
    assert files.split_line_sizes(samples, ["x"]) == {"train": (2, (2 + 4 + 5) / 2), "test": (1, 2 + 4.0)}


def test_part_rows_respect_the_byte_cap():
    assert files.part_rows_for(100.0) == 200_000
    assert files.part_rows_for(1000.0) == int(0.9 * 52428800 / 1000)


def test_manifest_flags(spark):
    some = spark.range(3)
    none = spark.range(0)
    r = files.run_manifest(some).first()
    assert (r["version"], r["action"], r["prepared_samples"], r["check"]) == (1, "replace", 1, 1)
    assert files.run_manifest(none).first()["check"] == 0
    assert files.run_manifest(some, {"extra": 0}).first()["check"] == 0
    with pytest.raises(ValueError):
        files.run_manifest(some, {"prepared_samples": 1})


def test_flat_training_set_writes_splits_and_manifest(spark, small_dir, out_dir):
    flat = training.flat_training_set(spark, small_dir, out_dir)
    for split, folder in (("train", "training"), ("test", "testing")):
        back = spark.read.option("header", True).csv(f"{out_dir}/{folder}")
        assert back.count() == flat.where(F.col("split") == split).count()
        assert back.columns == training.FLAT_FILE_COLUMNS
    doc = json.loads(open(glob.glob(f"{out_dir}/manifest/*.txt")[0]).read())
    assert doc["metadata"]["prepared_samples"] == 1 and doc["metadata"]["check"] == 1


def test_timeseries_clock_has_no_gaps(spark, small_dir, out_dir):
    laid = training.timeseries_training_set(spark, small_dir, out_dir)
    for split in ("train", "test"):
        ts = sorted(r["timestamp"] for r in laid.where(F.col("split") == split).collect())
        assert ts == [1000 * i for i in range(len(ts))]
    firsts = laid.where("row = 0").orderBy("split", "timestamp").collect()
    for split in ("train", "test"):
        labels = [r["label"] for r in firsts if r["split"] == split]
        assert labels == sorted(labels, reverse=True)
    written = spark.read.option("header", True).csv(f"{out_dir}/train")
    assert "new_trip_id" not in written.columns and written.count() == laid.where("split = 'train'").count()


def test_timeseries_equals_export_of_labelled_windows(spark, small_dir, out_dir):
    a = training.timeseries_training_set(spark, small_dir, f"{out_dir}/a")
    b = training.export_timeseries(spark, small_dir, f"{out_dir}/b")
    assert sorted(a.collect()) == sorted(b.collect())


def test_stage_reload_names_missing_columns(spark, small_dir):
    table = telemetry.base_series(spark, small_dir).drop("SP1")
    with pytest.raises(ValueError, match="SP1"):
        training.load_stage(table, training.STAGE_REQUIREMENTS["base_series"], "base_series")


def test_split_files_load_like_the_stored_stage(spark, small_dir, out_dir):
    windows = telemetry.labelled_windows(spark, small_dir)
    for split in ("train", "test"):
        windows.where(F.col("split") == split).drop("split").write.parquet(f"{out_dir}/{split}")
    loaded = training.load_split_files(spark, f"{out_dir}/train", test_path=f"{out_dir}/test")
    expected = training.load_sample_splits(spark, small_dir)
    assert sorted(loaded.collect()) == sorted(expected.collect())
    with pytest.raises(ValueError, match="SP1"):
        windows.drop("SP1").write.parquet(f"{out_dir}/bad")
        training.load_split_files(spark, f"{out_dir}/bad")


def test_stored_stage_is_reused_not_recomputed(spark, small_dir, tmp_path):
    from roadlens import store

    built = []

    def build():
        built.append(1)
        return spark.range(5)

    folder = str(tmp_path / "stages")
    first = store.staged(spark, "demo", ["inputs-v1"], build, folder=folder)
    again = store.staged(spark, "demo", ["inputs-v1"], build, folder=folder)
    changed = store.staged(spark, "demo", ["inputs-v2"], build, folder=folder)
    assert first.count() == again.count() == changed.count() == 5
    assert len(built) == 2
    counts = {r["stage"]: r["rows"] for r in training.stage_tables(spark, small_dir).collect()}
    assert counts == {r["stage"]: r["rows"] for r in training.stage_tables(spark, small_dir).collect()}
    assert counts["labelled_windows"] == telemetry.labelled_windows(spark, small_dir).count()


def test_a_raised_version_rebuilds_the_stage_and_those_after_it(monkeypatch):
    before = {stage: telemetry.versions_up_to(stage) for stage in telemetry.STAGE_VERSIONS}
    monkeypatch.setitem(telemetry.STAGE_VERSIONS, "windows", telemetry.STAGE_VERSIONS["windows"] + 1)
    changed = [stage for stage in before if telemetry.versions_up_to(stage) != before[stage]]
    assert changed == ["windows", "samples"]
