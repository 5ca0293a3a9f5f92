"""What cleaning removes from the raw readings, counted per log set."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens import store
from roadlens.functions.columns import floor_to_bucket, nan_to_null, parse_logger_time, trip_id
from roadlens.schema import SIGNALS
from roadlens.sources import raw_logs
from roadlens.sources.tables import read_pcs_log, read_vdp_log

REPORT_COLUMNS = [
    "log_set", "files", "damaged_files", "readings", "no_trip", "no_time", "no_signal", "kept", "repeated", "late",
]


def _table_readings(table: DataFrame, log_set: str) -> DataFrame:
    """A log table's readings in the layout that :func:`removed_readings` takes."""
    texts = {f.name for f in table.schema.fields if f.dataType.typeName() == "string"}
    fields = F.struct(*[F.col(c) if c in texts else nan_to_null(c).alias(c) for c in table.columns])
    return _judged(table).select(F.lit(log_set).alias("log_set"), F.lit(None).cast("string").alias("file"),
                                 F.lit(None).cast("long").alias("line"), _digest(fields), *JUDGED)


def _file_readings(lines: DataFrame) -> DataFrame:
    """The readings of sound logger files in the same layout."""
    readings = lines.where("line IS NOT NULL")
    fields = F.struct("others", *raw_logs.READING_COLUMNS)
    typed = readings.withColumns({"fields": _digest(fields)}).withColumns(
        {c: F.col(c).try_cast("double") for c in ("TRIP_COUNT", *SIGNALS)}
    )
    return _judged(typed).select(F.col("log").alias("log_set"), F.col("path").alias("file"), "line", "fields", *JUDGED)


JUDGED = ["trip", "time", "has_signal"]


def _digest(fields) -> F.Column:
    """Stands for all fields of a reading: equal readings, and only they, share it."""
    return F.sha2(F.to_json(fields).cast("binary"), 256).alias("fields")


def _judged(readings: DataFrame) -> DataFrame:
    return readings.withColumns(
        {
            "trip": trip_id("Hased_VIN", nan_to_null("TRIP_COUNT")),
            "time": parse_logger_time("GPS_TimeStamp"),
            "has_signal": F.coalesce(*[nan_to_null(s) for s in SIGNALS]).isNotNull(),
        }
    )


def removed_readings(readings: DataFrame) -> DataFrame:
    """Per ``log_set``: how many readings each cleaning rule removes, how many are repeated and how many late.

    The rules apply in turn: no vehicle or trip counter, no valid time, no
    signal in any reading of the trip's second. A reading is repeated if an
    equal one comes before it in its table or file. Of the others, one is late
    if a reading of its trip with a later time comes before it in its file;
    this is null where ``line`` is, since a table has no order of arrival.
    """
    placed = F.col("trip").isNotNull() & F.col("time").isNotNull()
    counts = readings.groupBy("log_set").agg(
        F.count("*").alias("readings"),
        F.count_if(F.col("trip").isNull()).alias("no_trip"),
        F.count_if(F.col("trip").isNotNull() & F.col("time").isNull()).alias("no_time"),
    )
    seconds = (
        readings.where(placed)
        .groupBy("log_set", "trip", floor_to_bucket("time").alias("second"))
        .agg(F.count("*").alias("n"), F.max("has_signal").alias("has_signal"))
    )
    silent = seconds.groupBy("log_set").agg(F.sum(F.when(~F.col("has_signal"), F.col("n")).otherwise(0)).alias("no_signal"))
    first = readings.groupBy("log_set", "file", "fields").agg(
        F.count("*").alias("n"), F.min("line").alias("line"), F.first("trip").alias("trip"), F.first("time").alias("time")
    )
    repeated = first.groupBy("log_set").agg(F.sum(F.col("n") - 1).alias("repeated"))
    # Only files have lines, and a file is no larger than what one task has read.
    before = Window.partitionBy("log_set", "file", "trip").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    in_files = first.where(placed & F.col("line").isNotNull()).withColumn("latest", F.max("time").over(before))
    late = in_files.groupBy("log_set").agg(F.count_if(F.col("latest") > F.col("time")).alias("late"))
    return reduce(lambda a, b: a.join(b, "log_set", "left"), [counts, silent, repeated, late])


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both log tables and both sets of raw logger files: what cleaning removes from each.

    Damaged files are counted and give no readings.
    """
    folders = {name: name for name in raw_logs.LOG_FOLDERS.values()}
    lines = store.checkpointed(raw_logs.read_lines(raw_logs.uploaded_files(spark, data_dir, folders)))
    tables = {"vdp_log": read_vdp_log(spark, data_dir), "pcs_log": read_pcs_log(spark, data_dir)}
    readings = reduce(DataFrame.unionByName, [_file_readings(lines), *[_table_readings(t, n) for n, t in tables.items()]])
    files = lines.where("line IS NULL").groupBy(F.col("log").alias("log_set")).agg(
        F.count("*").alias("files"), F.count("damage").alias("damaged_files")
    )
    in_files = F.col("log_set").isin(*folders)
    sets = spark.createDataFrame([(n,) for n in (*tables, *folders)], "log_set string")
    report = sets.join(files, "log_set", "left").join(removed_readings(readings), "log_set", "left")
    report = report.fillna(0, [c for c in REPORT_COLUMNS if c not in ("log_set", "late", "kept")])
    return report.withColumns(
        {
            "kept": F.col("readings") - F.col("no_trip") - F.col("no_time") - F.col("no_signal"),
            "late": F.when(in_files, F.coalesce("late", F.lit(0))),
        }
    ).select(*REPORT_COLUMNS)
