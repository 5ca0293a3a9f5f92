"""Reading the input tables with explicit schemas.

Every job names the columns it needs; the schema is never inferred, so a
changed upstream file fails loudly instead of silently changing types, and
Parquet column pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roadlens.schema import ALARM_COLUMNS, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    schema = schema or TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_vdp_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vdp_log")


def read_pcs_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alarm-capture log, with those alarm columns that any of its files holds."""
    every_file = spark.read.option("mergeSchema", True).option("ignoreCorruptFiles", True)
    held = every_file.parquet(table_path(data_dir, "pcs_log")).columns
    return read_table(spark, data_dir, "pcs_log").drop(*[c for c in ALARM_COLUMNS if c not in held])


def read_window_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "window_requests")


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions")


def read_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tree_nodes")


def read_linear_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "linear_weights")
