"""Helpers that several text operators share.

Python tasks receive text as Arrow batches. The helpers here cut a batch
into blocks of bounded size and expose the UTF-8 bytes of a block as one
NumPy array, so that the operators work on whole blocks at a time.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.sources.tables import table_path
from roadlens.store import fresh_output_folder

BLOCK_BYTES = 1 << 20


def read_columns(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of one input table."""
    return spark.read.parquet(table_path(data_dir, table)).select(*columns)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored as Parquet in the shared folder and read back.

    Cuts the lineage: what follows survives the loss of an executor without
    computing ``df`` again, and every later read sees the same rows.
    """
    spark = df.sparkSession
    path = fresh_output_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ascii_lower(column: Column) -> Column:
    """Lower-cases A-Z only, leaving every other character as it is."""
    ascii_only = F.octet_length(column) == F.length(column)  # there, the faster lower() does the same
    return F.when(ascii_only, F.lower(column)).otherwise(F.translate(column, string.ascii_uppercase, string.ascii_lowercase))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def slices(batch: pa.RecordBatch, sizes: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose rows' ``sizes`` add up to at most ``most``, or one row."""
    ends, first = np.cumsum(sizes, dtype=np.int64), 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(first, last - first)
        first = last


def text_blocks(batch: pa.RecordBatch, column: str, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose texts hold at most ``block_bytes``, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    return slices(batch, sizes, block_bytes)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column in one array, and the offsets of its rows; null is empty."""
    column = pc.fill_null(column, "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def passages(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Cuts every row into passages of about equal length, at most ``size`` bytes each.

    Returns the first byte of each passage and the first passage of each row
    (with one more at the end). An empty row has one empty passage.
    """
    lengths = np.diff(offsets)
    counts = np.maximum(1, -(-lengths // size))
    first = np.concatenate([[0], np.cumsum(counts)])
    row = np.repeat(np.arange(len(lengths)), counts)
    part = np.arange(first[-1]) - first[row]
    return offsets[row] + part * lengths[row] // counts[row], first


def stratified_sample(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, drawn by a hash of ``key``; adds ``weight``.

    ``weight`` is how many rows of its label each drawn row stands for. The
    draw is the same in every run and does not depend on how rows are stored.
    """
    counts = rows.groupBy(label).agg(F.count("*").alias("label_rows"))
    share = F.lit(float(per_label)) / F.col("label_rows")
    draw = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return (
        rows.join(F.broadcast(counts), label)
        .where(draw < share)
        .withColumn("weight", F.greatest(F.lit(1.0), 1 / share))
        .drop("label_rows")
    )


def is_held_out(key: Column) -> Column:
    """True for the quarter of documents that no model here may learn from."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string")), F.lit(4)) == 2, F.lit(False))
