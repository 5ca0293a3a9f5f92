"""Reading raw CSV log folders: columns bound by name, bad files skipped and reported.

The CSV files here are made up for the test, including a corrupt one.
"""

from __future__ import annotations

import gzip
import os

from pyspark.sql import functions as F

from roadlens.sources import raw_logs

VDP_COLS = ["Hased_VIN", "TRIP_COUNT", "GPS_TimeStamp", "VSC_GX0", "HV_ACCP", "VSC_YAW0", "PMC", "OTHLDIS", "SP1", "PWC",
            "SSA", "SSAV", "VSC_GY0", "TNS", "B_P", "WSTP", "PKB_BDB", "LC"]


def write_gz(path, header, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt") as f:
        f.write(",".join(header) + "\n")
        for r in rows:
            f.write(",".join("" if v is None else str(v) for v in r) + "\n")


def row(vin, trip, ts, sp1, order):
    values = {c: 0.0 for c in VDP_COLS}
    values.update({"Hased_VIN": vin, "TRIP_COUNT": trip, "GPS_TimeStamp": ts, "SP1": sp1, "OTHLDIS": "nan"})
    return [values[c] for c in order]


def test_columns_bound_by_name_and_bad_files_reported(spark, tmp_path):
    base = str(tmp_path)
    plain = VDP_COLS
    shuffled = list(reversed(VDP_COLS)) + ["EXTRA"]
    write_gz(f"{base}/raw_data/vdp/a.csv.gz", plain, [row("v1", 1, "2025-03-03 08:00:00.100", 50.0, plain)])
    write_gz(
        f"{base}/raw_data/vdp/b.csv.gz",
        shuffled,
        [row("v2", 2, "2025-03-03 09:00:00", 60.0, shuffled[:-1]) + [123], row("v2", 2, "bad", 61.0, shuffled[:-1]) + [1]],
    )
    os.makedirs(f"{base}/raw_data/vdp/nested", exist_ok=True)
    write_gz(f"{base}/raw_data/vdp/nested/c.csv.gz", plain, [row("v3", 3, "2025-03-03 10:00:00", 70.0, plain)])
    with open(f"{base}/raw_data/vdp/broken.csv.gz", "wb") as f:
        f.write(b"this is not gzip data")
    write_gz(f"{base}/raw_data/other/d.csv.gz", plain, [row("v4", 4, "2025-03-03 11:00:00", 80.0, plain)])

    readings, skipped = raw_logs.read_raw_logs(spark, base, ["vdp"], [])
    got = {r["Hased_VIN"]: r for r in readings.collect()}
    assert set(got) == {"v1", "v2"}
    assert got["v1"]["SP1"] == 50.0 and got["v1"]["OTHLDIS"] is None and got["v1"]["log"] == "vdp"
    assert {r["SP1"] for r in readings.where(F.col("Hased_VIN") == "v2").collect()} == {60.0, 61.0}
    assert readings.where("ts is null").count() == 1
    assert [os.path.basename(r["path"]) for r in skipped.collect()] == ["broken.csv.gz"]


def test_listed_folders_are_read_without_raw_data(spark, tmp_path):
    base = str(tmp_path)
    write_gz(f"{base}/vdp/x.csv.gz", VDP_COLS, [row("v9", 9, "2025-03-03 08:00:01", 10.0, VDP_COLS)])
    write_gz(f"{base}/y.csv.gz", VDP_COLS, [row("v8", 8, "2025-03-03 08:00:01", 10.0, VDP_COLS)])
    readings, skipped = raw_logs.read_raw_logs(spark, base, ["vdp"], ["pcs"])
    assert [r["Hased_VIN"] for r in readings.collect()] == ["v9"] and skipped.count() == 0


def test_wide_files_are_read_and_damaged_ones_skipped_whole(spark, tmp_path):
    folder = f"{tmp_path}/raw_data/vdp"
    wide = [f"UNUSED_{i}" for i in range(150)] + VDP_COLS
    write_gz(f"{folder}/wide.csv.gz", wide, [[7] * 150 + row("v1", 1, "2025-03-03 08:00:00", 50.0, VDP_COLS)])
    many = [row("v2", 2, f"2025-03-03 08:00:{i % 60:02}.{i:06}", i, VDP_COLS) for i in range(5000)]
    write_gz(f"{folder}/whole.csv.gz", VDP_COLS, many)
    with open(f"{folder}/whole.csv.gz", "rb") as f:
        content = f.read()
    with open(f"{folder}/cut.csv.gz", "wb") as f:
        f.write(content[: len(content) // 2])
    write_gz(f"{folder}/long_line.csv.gz", VDP_COLS, [many[0], [*many[1], 1]])
    open(f"{folder}/empty.csv.gz", "wb").close()
    readings, skipped = raw_logs.read_raw_logs(spark, str(tmp_path), ["vdp"], [])
    assert {r["Hased_VIN"]: r["count"] for r in readings.groupBy("Hased_VIN").count().collect()} == {"v1": 1, "v2": 5000}
    assert readings.where("Hased_VIN = 'v1'").first()["SP1"] == 50.0
    assert sorted(os.path.basename(r["path"]) for r in skipped.collect()) == ["cut.csv.gz", "empty.csv.gz", "long_line.csv.gz"]


def test_corrupt_table_is_skipped_and_reported(spark, small_dir, tmp_path):
    broken = tmp_path / "pcs_log.parquet"
    broken.write_bytes(b"PAR1 made up for the test, not a table")
    found = raw_logs.scan_sources(spark, [("vdp", f"{small_dir}/vdp_log.parquet"), ("pcs", str(broken))])
    assert [path for path, _ in found.skipped] == [str(broken)]
    assert found.readings.select("log").distinct().collect() == [("vdp",)]


def test_damaged_file_beside_sound_ones(spark, small_dir, tmp_path):
    folder, log = str(tmp_path / "vdp log.parquet"), spark.read.parquet(f"{small_dir}/vdp_log.parquet")
    log.repartition(3).write.parquet(folder)
    log.limit(0).write.mode("append").parquet(folder)
    with open(f"{folder}/part-x.parquet", "wb") as f:
        f.write(b"PAR1 made up for the test, not a table")
    found = raw_logs.scan_sources(spark, [("vdp", folder)])
    assert [os.path.basename(path) for path, _ in found.skipped] == ["part-x.parquet"]
    assert found.readings.count() == log.count()


def quoted(header, rows, mark=""):
    lines = [",".join('"' + str(v).replace('"', '""') + '"' for v in r) for r in [header, *rows]]
    return gzip.compress((mark + "\r\n".join(lines)).encode())


def test_quotes_and_byte_order_marks_lose_nothing(spark, tmp_path):
    header = ["NOTE", *VDP_COLS]
    rows = [[note, *row("v1", 1, "2025-03-03 08:00:00", i, VDP_COLS)] for i, note in enumerate(["a, b", 'say ""', "two\nlines", ""])]
    folder = tmp_path / "raw_data" / "vdp"
    folder.mkdir(parents=True)
    (folder / "quoted.csv.gz").write_bytes(quoted(header, rows))
    (folder / "marked file.csv.gz").write_bytes(quoted(header, rows, "\ufeff"))
    (folder / "first marked.csv.gz").write_bytes(quoted(VDP_COLS, [r[1:] for r in rows], "\ufeff"))
    (folder / "open quote.csv.gz").write_bytes(gzip.compress((",".join(VDP_COLS) + '\n"v2,1\nv2,1\n').encode()))
    readings, skipped = raw_logs.read_raw_logs(spark, str(tmp_path), ["vdp"], [])
    assert sorted(r.SP1 for r in readings.where("Hased_VIN = 'v1'").collect()) == [0, 0, 0, 1, 1, 1, 2, 2, 2, 3, 3, 3]
    assert [os.path.basename(r["path"]) for r in skipped.collect()] == ["open quote.csv.gz"]


def test_lines_come_before_the_end_of_a_file_is_read(tmp_path):
    path = tmp_path / "long.csv.gz"
    write_gz(str(path), VDP_COLS, [row("v1", 1, f"2025-03-03 08:00:00.{i:06}", hash(str(i)), VDP_COLS) for i in range(20_000)])
    file = raw_logs._opened(f"file:{path}", None)
    lines = raw_logs._lines(file)
    assert next(lines) == VDP_COLS and next(lines)[0] == "v1"
    assert len(file.read()) > path.stat().st_size / 2
