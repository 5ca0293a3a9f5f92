"""Writers for the training outputs: sized CSV parts, time-series exports and
the run manifest.

Writers take the output folder as an argument and never delete anything
they did not create; sized parts are appended next to existing ones, the
time-series export replaces its own split folders.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from roadlens import store
from roadlens.operators.ordering import running_totals

MAX_PART_BYTES = 50 * 1024 * 1024
MAX_PART_ROWS = 200_000
SIZE_SAFETY = 0.9
SIZE_SAMPLE_ROWS = 100
SPLIT_FOLDERS = {"train": "training", "test": "testing"}


def csv_line_bytes(df: DataFrame, order_by: list[str] | None = None, sample_rows: int = SIZE_SAMPLE_ROWS) -> float:
    """Estimated bytes per CSV row: header plus up to ``sample_rows`` rows,
    each with its line break, divided by the rows sampled (1 if none)."""
    cols = df.columns
    header = len((",".join(cols) + "\n").encode("utf-8"))
    sample = df.orderBy(*(order_by or cols[:1])).limit(sample_rows) if order_by or cols else df.limit(sample_rows)
    line = F.octet_length(F.to_csv(F.struct(*[F.col(c) for c in cols]))) + F.lit(1)
    stats = sample.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(line), F.lit(0)).alias("b")).first()
    n, body = int(stats["n"]), int(stats["b"])
    if n == 0:
        return 1.0
    per_row = (header + body) / n
    return per_row if per_row > 0 else 1.0


def part_rows_for(bytes_per_row: float, max_bytes: int = MAX_PART_BYTES, max_rows: int = MAX_PART_ROWS) -> int:
    """Rows per part: the row cap, or what fits 90% of the byte cap."""
    return max(1, min(max_rows, int(math.floor(max_bytes / bytes_per_row * SIZE_SAFETY))))


def write_sized_csv(
    df: DataFrame,
    folder: str,
    order_by: list[str] | None = None,
    rows: int | None = None,
    bytes_per_row: float | None = None,
) -> dict:
    """Append ``df`` to ``folder`` as CSV parts with a header, each holding at
    most the sized row count; existing parts in ``folder`` are kept.

    Exactly ``ceil(rows / part_rows)`` files are written, at least one.
    ``rows`` and ``bytes_per_row``, when already known, save their jobs.
    """
    rows = df.count() if rows is None else rows
    part_rows = part_rows_for(csv_line_bytes(df, order_by) if bytes_per_row is None else bytes_per_row)
    parts = max(1, math.ceil(rows / part_rows))
    out = df.coalesce(1) if parts == 1 else _in_parts(df, part_rows, parts)
    out.write.mode("append").option("header", True).csv(folder)
    return {"rows": rows, "part_rows": part_rows, "parts": parts}


def _in_parts(df: DataFrame, part_rows: int, parts: int) -> DataFrame:
    """``df`` in ``parts`` partitions of ``part_rows`` rows each, the last one holding the rest.

    A row's number is its place in its partition plus the rows of the
    partitions before; only their counts, one row each, meet in one task.
    """
    in_partition = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = store.checkpointed(df.withColumns({"_from": F.spark_partition_id(), "_place": in_partition}))
    earlier = Window.orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("_from").agg(F.count("*").alias("_n"))
    offsets = counts.select("_from", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    number = F.floor((F.col("_before") + F.col("_place")) / F.lit(part_rows)).cast("int")
    return placed.join(offsets, "_from").repartitionById(parts, number).select(*df.columns)


def split_line_sizes(
    samples: DataFrame, columns: list[str], split_col: str = "split", order_by: str = "new_trip_id"
) -> dict[str, tuple[int, float]]:
    """Per split: its row count and the estimated bytes per CSV row (header
    plus its first 100 rows by ``order_by``, over the rows sampled)."""
    header = len((",".join(columns) + "\n").encode("utf-8"))
    line = F.octet_length(F.to_csv(F.struct(*[F.col(c) for c in columns]))) + F.lit(1)
    counts = {r[split_col]: int(r["count"]) for r in samples.groupBy(split_col).count().collect()}
    out = {}
    for split, rows in counts.items():
        first = samples.where(F.col(split_col) == split).orderBy(order_by).limit(SIZE_SAMPLE_ROWS)
        out[split] = (rows, (header + int(first.agg(F.sum(line)).first()[0])) / min(rows, SIZE_SAMPLE_ROWS))
    return out


def write_split_parts(
    samples: DataFrame,
    output_dir: str,
    columns: list[str],
    split_col: str = "split",
    sizes: dict[str, tuple[int, float]] | None = None,
) -> list[dict]:
    """Write each split of ``samples`` to its folder (train to training/, test to testing/)."""
    sizes = split_line_sizes(samples, columns, split_col) if sizes is None else sizes
    report = []
    for split, folder in SPLIT_FOLDERS.items():
        part = samples.where(F.col(split_col) == split).select(*columns)
        rows, per_row = sizes.get(split, (0, 1.0))
        info = write_sized_csv(part, f"{output_dir}/{folder}", rows=rows, bytes_per_row=per_row)
        report.append({"split": split, **info})
    return report


def run_manifest(samples: DataFrame, statuses: dict[str, int] | None = None) -> DataFrame:
    """The one-row run manifest: ``prepared_samples`` is 1 when ``samples`` has
    a row; ``check`` is 1 when no status, built-in or the caller's, is 0."""
    statuses = dict(statuses or {})
    for reserved in ("prepared_samples", "check"):
        if reserved in statuses:
            raise ValueError(f"status '{reserved}' is set by the run itself and cannot be supplied")
    prepared = F.when(F.count(F.lit(1)) > 0, F.lit(1)).otherwise(F.lit(0))
    caller_ok = all(int(v) != 0 for v in statuses.values())
    row = samples.limit(1).agg(prepared.alias("prepared_samples"))
    return row.select(
        F.lit(1).alias("version"),
        F.lit("replace").alias("action"),
        F.col("prepared_samples").cast("int").alias("prepared_samples"),
        F.when((F.col("prepared_samples") == 1) & F.lit(caller_ok), F.lit(1)).otherwise(F.lit(0)).alias("check"),
        F.lit(json.dumps(statuses, sort_keys=True)).alias("_statuses"),
    )


def write_manifest(manifest: DataFrame, output_dir: str) -> None:
    """Write the manifest as one JSON document under ``output_dir/manifest``."""
    doc = manifest.select(
        F.to_json(
            F.struct(
                "version",
                "action",
                F.map_concat(
                    F.from_json("_statuses", "map<string,int>"),
                    F.create_map(F.lit("prepared_samples"), F.col("prepared_samples")),
                    F.create_map(F.lit("check"), F.col("check")),
                ).alias("metadata"),
            )
        ).alias("value")
    )
    doc.coalesce(1).write.mode("overwrite").text(f"{output_dir}/manifest")


def lay_end_to_end(
    windows: DataFrame,
    split_col: str = "split",
    window_col: str = "new_trip_id",
    time: str = "timestamp",
    order=None,
) -> DataFrame:
    """Number the rows of every split's windows end to end.

    Adds ``row`` (position in the window by time) and ``clock_ms``, 1000
    times the row's position in the split when windows follow ``order``
    (default: label 1 first, then trip id, then anchor position).
    The offsets are a distributed prefix sum over the small table of
    window lengths; the window rows are never sorted globally.
    """
    order = order or [F.col("label").desc(), F.col("trip_id"), F.col("anchor")]
    in_window = Window.partitionBy(window_col).orderBy(time)
    numbered = windows.withColumn("row", (F.row_number().over(in_window) - 1).cast("int"))
    lengths = windows.groupBy(split_col, window_col).agg(
        F.count(F.lit(1)).alias("_len"),
        F.max("label").alias("label"),
        F.first("trip_id").alias("trip_id"),
        F.first("anchor").alias("anchor"),
    )
    offsets = running_totals(lengths, [split_col], [*order, F.col(window_col)], ["_len"], prefix="_before")
    offsets = offsets.select(split_col, window_col, F.col("_before_len").alias("_offset"))
    placed = numbered.join(offsets, [split_col, window_col], "inner")
    return placed.withColumn("clock_ms", ((F.col("_offset") + F.col("row")) * F.lit(1000)).cast("bigint")).drop("_offset")


def write_timeseries(laid: DataFrame, output_dir: str, columns: list[str], split_col: str = "split") -> None:
    """Write each split as one CSV folder in clock order, replacing earlier output."""
    for split in SPLIT_FOLDERS:
        part = laid.where(F.col(split_col) == split)
        ordered = part.repartitionByRange(F.col("timestamp")).sortWithinPartitions("timestamp")
        ordered.select(*columns).write.mode("overwrite").option("header", True).csv(f"{output_dir}/{split}")
