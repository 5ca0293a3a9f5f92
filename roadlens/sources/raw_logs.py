"""Scanning the raw logger tables of both log sets into one typed table.

Each source is read with its own explicit schema. Columns are bound by
name (Parquet stores them by name), and the two sources are aligned by
name too, so a source that lacks the alarm columns gets them as NULL.
Inputs that cannot be read (missing folder, unreadable footer) are skipped
and reported, instead of failing the whole scan.
"""

from __future__ import annotations

import csv
import gzip
import io
import logging
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import islice
from typing import BinaryIO
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens import store
from roadlens.functions.columns import nan_to_null, parse_logger_time
from roadlens.functions.shipping import ship_with_tasks
from roadlens.schema import ALARM_COLUMNS, PCS_LOG_SCHEMA, SIGNALS, VDP_LOG_SCHEMA
from roadlens.sources.tables import table_path

ship_with_tasks(__name__)

log = logging.getLogger(__name__)

SCAN_COLUMNS = ["log", "Hased_VIN", "TRIP_COUNT", "GPS_TimeStamp", "ts", *SIGNALS, *ALARM_COLUMNS, "source_file"]
LOG_SCHEMAS = {"vdp": VDP_LOG_SCHEMA, "pcs": PCS_LOG_SCHEMA}


@dataclass
class ScanResult:
    readings: DataFrame | None
    skipped: list[tuple[str, str]] = field(default_factory=list)


def unreadable_files(spark: SparkSession, table: DataFrame) -> dict[str, str]:
    """The Parquet files of ``table`` whose footer can't be read, and why.

    One job looks at all footers, and only those of files that gave no row are read again.
    """
    seen = {r[0] for r in table.select("_metadata.file_path").distinct().collect()}
    found = {}
    for file in sorted(set(table.inputFiles()) - seen):
        try:
            spark.read.parquet(unquote(file))
        except Exception as exc:  # an empty but sound file raises nothing
            found[file] = _reason(exc)
    return found


def _reason(exc: Exception) -> str:
    return str(exc).splitlines()[0] if str(exc) else type(exc).__name__


def _readable(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> tuple[DataFrame, dict[str, str]]:
    """The sound files under ``path`` as one table, and the other files; fails if none is sound."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True).option("enforceSchema", False).option("mode", "PERMISSIVE")
    df = reader.format(fmt).load(path)
    if fmt != "parquet":
        return df, {}
    bad = unreadable_files(spark, spark.read.schema(schema).option("ignoreCorruptFiles", True).parquet(path))
    if not bad:
        return df, {}
    sound = [unquote(f) for f in df.inputFiles() if f not in bad]
    if not sound:
        raise ValueError(next(iter(bad.values())))
    within = {"basePath": path} if store.is_folder(spark, path) else {}
    return spark.read.schema(schema).options(**within).parquet(*sound), bad


def typed_readings(df: DataFrame, log_name: str) -> DataFrame:
    """One source's rows in the common layout: NaN signals as NULL, parsed time."""
    cols = {
        "log": F.lit(log_name),
        "ts": parse_logger_time("GPS_TimeStamp"),
        **{s: nan_to_null(s) for s in SIGNALS},
        **{a: (nan_to_null(a) if a in df.columns else F.lit(None).cast("double")) for a in ALARM_COLUMNS},
    }
    return df.withColumns(cols).select(*SCAN_COLUMNS)


def scan_sources(spark: SparkSession, sources: list[tuple[str, str]], fmt: str = "parquet") -> ScanResult:
    """Read every (log name, path) with that log's schema; skip and report unreadable files.

    Of a table with damaged files the others are read. A path without any sound file is reported itself.
    """
    parts, skipped = [], []
    for log_name, path in sources:
        try:
            df, bad = _readable(spark, path, LOG_SCHEMAS[log_name], fmt)
        except Exception as exc:
            log.warning("skipping unreadable %s input %s: %s", log_name, path, exc)
            skipped.append((path, _reason(exc)))
            continue
        for file, reason in bad.items():
            log.warning("skipping unreadable %s file %s: %s", log_name, file, reason)
            skipped.append((file, reason))
        parts.append(typed_readings(df, log_name))
    readings = None
    for part in parts:
        readings = part if readings is None else readings.unionByName(part)
    return ScanResult(readings, skipped)


def scan_raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw log tables as one typed reading table, tagged 'vdp' or 'pcs'."""
    result = scan_sources(spark, [("vdp", table_path(data_dir, "vdp_log")), ("pcs", table_path(data_dir, "pcs_log"))])
    if result.readings is None:
        raise FileNotFoundError(f"no raw log could be read under {data_dir}: {result.skipped}")
    return result.readings


# ---------------------------------------------------------------- raw CSV logs

RAW_PATTERN = "*.csv.gz"
READING_COLUMNS = ["Hased_VIN", "TRIP_COUNT", "GPS_TimeStamp", *SIGNALS, *ALARM_COLUMNS]
LOG_FOLDERS = {"vdp": "fleet_drive", "pcs": "pcs_capture"}
LINES_AT_ONCE = 20_000
MOST_TASKS = 10_000


def list_raw_files(spark: SparkSession, base_path: str, sub_dirs: list[str], pattern: str = RAW_PATTERN) -> dict[str, int]:
    """Raw log files and their sizes: those directly inside each listed folder (not deeper) of
    ``base_path/raw_data``, or of ``base_path`` when it has no ``raw_data``
    folder. Only file names are listed; no file is opened."""
    base = base_path.rstrip("/")
    root = f"{base}/raw_data" if store.path_exists(spark, f"{base}/raw_data") else base
    found = {}
    for sub in sub_dirs:
        found |= store.glob_files(spark, f"{root}/{sub.strip('/')}/{pattern}")
    return found


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The store that holds a file, and the file's name there."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def _opened(path: str, content: bytes | None) -> BinaryIO:
    """A file's compressed bytes: those given, else read from its store piece by piece."""
    if content is not None:
        return io.BytesIO(content)
    store_of_file, name = _store(path)
    return store_of_file.open_input_stream(name, compression=None)


def _lines(file: BinaryIO) -> Iterator[list[str]]:
    """The fields of each line of a gzip CSV file; fails if it is not complete."""
    with file, gzip.open(file, "rt", encoding="utf-8-sig", newline="") as text:
        yield from filter(None, csv.reader(text, strict=True))


def _damage(file: BinaryIO) -> tuple[str | None, list[str]]:
    """Reads a file to its end: what is wrong with it, if anything, and its header."""
    header: list[str] = []
    try:
        for fields in _lines(file):
            if not header:
                header = [name.strip() for name in fields]
                if not set(header).intersection(READING_COLUMNS):
                    return "no header", []
            elif len(fields) > len(header):
                return "a line has more fields than the header", header
    except (gzip.BadGzipFile, EOFError, zlib.error, UnicodeDecodeError) as exc:
        return f"not a complete gzip file: {exc}", header
    except csv.Error as exc:
        return f"a line is no CSV: {exc}", header
    return (None if header else "no header"), header


def read_lines(files: DataFrame) -> DataFrame:
    """The readings in gzip CSV files, given as rows of ``log``, ``path`` and binary ``content``.

    Without ``content`` the file is read from ``path``, a piece at a time. Fields may be quoted.
    Each file gives one row with its ``header`` and, if it is damaged, the
    ``damage``; a damaged file gives nothing else. A sound one adds a row per
    reading with its ``line`` number and the columns of :data:`READING_COLUMNS`
    as text, bound by the file's own header. ``others`` holds its remaining
    fields. Empty and NaN fields, and columns that the file lacks, are null.
    A file is read by one task, since gzip can't be split.
    """
    schema = "log string, path string, damage string, header array<string>, line long, others string, "
    schema += ", ".join(f"{c} string" for c in READING_COLUMNS)
    names = ["log", "path", "damage", "header", "line", "others", *READING_COLUMNS]
    types = [pa.string(), pa.string(), pa.string(), pa.list_(pa.string()), pa.int64(), *[pa.string()] * (1 + len(READING_COLUMNS))]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for log_set, path, content in zip(*(batch.column(c) for c in ("log", "path", "content"))):
                log_set, path, content = log_set.as_py(), path.as_py(), content.as_py()
                damage, header = _damage(_opened(path, content))
                yield table([(log_set, path, damage, header, None, None, *[None] * len(READING_COLUMNS))])
                if damage:
                    continue
                places = [header.index(c) if c in header else len(header) for c in READING_COLUMNS]
                other = sorted((c, i) for i, c in enumerate(header) if i not in places)
                lines = enumerate(_lines(_opened(path, content)))
                next(lines)
                while part := list(islice(lines, LINES_AT_ONCE)):
                    rows = []
                    for number, fields in part:
                        fields = [None if f.strip().lower() in ("", "nan") else f for f in fields]
                        fields += [None] * (len(header) + 1 - len(fields))
                        rest = ",".join([fields[i] or "" for _, i in other])
                        rows.append((log_set, path, None, None, number, rest, *[fields[i] for i in places]))
                    yield table(rows)

    return files.select("log", "path", "content").mapInArrow(task, schema)


def folder_files(spark: SparkSession, base_path: str, dirs: dict[str, list[str]]) -> DataFrame:
    """The raw files of each log set's folders, as :func:`read_lines` takes them.

    Only their names are listed, and each is read by the task that parses it. In a
    store that only Spark can open, Spark hands over each file as a whole.
    """
    found = {f: (log_set, size) for log_set, sub_dirs in dirs.items() for f, size in list_raw_files(spark, base_path, sub_dirs).items()}
    if not found:
        raise FileNotFoundError(f"no raw log file found under {base_path}")
    schema = "log string, path string, content binary"
    try:
        _store(next(iter(found)))
    except (OSError, ValueError):
        rows = [(log_set, f, b"") for f, (log_set, size) in found.items() if not size]  # Spark's scans leave empty files out
        parts = [spark.createDataFrame(rows, schema)]
        for name in dirs:
            if filled := sorted(f for f, (log_set, size) in found.items() if size and log_set == name):
                parts.append(spark.read.format("binaryFile").load(filled).select(F.lit(name).alias("log"), "path", "content"))
        return reduce(DataFrame.unionByName, parts)
    rows = [(log_set, f, None) for f, (log_set, _) in found.items()]
    return spark.createDataFrame(rows, schema).repartition(min(len(rows), MOST_TASKS))


def uploaded_files(spark: SparkSession, data_dir: str, folders: dict[str, str]) -> DataFrame:
    """Files kept as rows of the ``raw_files`` table (base64 text), as :func:`read_lines` takes them.

    ``folders`` names each log set's folder below ``raw_data``; files that lie deeper are left out.
    """
    folder = F.regexp_extract("path", r"^raw_data/([^/]+)/[^/]+\.csv\.gz$", 1)
    names = F.create_map(*[F.lit(x) for pair in folders.items() for x in reversed(pair)])
    files = spark.read.parquet(table_path(data_dir, "raw_files")).where(folder.isin(*folders.values()))
    return files.select(F.try_element_at(names, folder).alias("log"), "path", F.coalesce(F.unbase64("content"), F.lit(b"")).alias("content"))


def skipped_files(lines: DataFrame) -> DataFrame:
    """The damaged files among those read, and what is wrong with each."""
    return lines.where("damage IS NOT NULL").select("log", "path", "damage")


def file_readings(lines: DataFrame, log_set: str) -> DataFrame:
    """One log set's readings with the log tables' types; an alarm column that no file has is left out."""
    own = lines.where(F.col("log") == log_set)
    held = own.where("damage IS NULL AND header IS NOT NULL")
    has = held.agg(*[F.coalesce(F.max(F.array_contains("header", c)), F.lit(False)).alias(c) for c in ALARM_COLUMNS]).first()
    texts = {"Hased_VIN", "GPS_TimeStamp"}
    columns = [c for c in READING_COLUMNS if c not in ALARM_COLUMNS or has[c]]
    typed = [F.col(c) if c in texts else nan_to_null(F.col(c).try_cast("double")).alias(c) for c in columns]
    return own.where("line IS NOT NULL").select(*typed, F.col("path").alias("source_file"))


def read_raw_logs(
    spark: SparkSession, base_path: str, vdp_dirs: list[str], pcs_dirs: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Both log sets from raw CSV folders as one typed reading table (as
    :func:`scan_raw_logs` lays it out), with the table of skipped files."""
    lines = store.checkpointed(read_lines(folder_files(spark, base_path, {"vdp": vdp_dirs, "pcs": pcs_dirs})))
    readings = [typed_readings(file_readings(lines, name), name) for name in LOG_SCHEMAS]
    return reduce(DataFrame.unionByName, readings), skipped_files(lines)
