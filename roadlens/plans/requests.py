"""Jobs over posted window requests: validation, decoding and features.

Requests are independent of each other, so every step up to the features
is a narrow projection or explode; the feature windows are keyed by
(request, example), whose size is bounded by one posted example.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import payload as pl
from roadlens.schema import PAYLOAD_SIGNALS
from roadlens.sources.tables import read_window_requests


def parsed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.parse_window_requests(read_window_requests(spark, data_dir))


def parse_window_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per example of each valid request; one error row per invalid one."""
    return parsed_requests(spark, data_dir)


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each example's flat value list as (row, axis, value)."""
    return pl.decode_payload(parsed_requests(spark, data_dir))


def conform_signals(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Decoded rows carrying the twelve feature signals, absent axes as 0.0
    (or, with ``strict``, a failure naming the absent ones)."""
    rows = pl.conformed_rows(parsed_requests(spark, data_dir), strict=strict)
    return rows.select("request_id", "example", "row", *PAYLOAD_SIGNALS)


def payload_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decoded row's time, from its timestamp axis or the sampling frequency."""
    return pl.payload_timestamps(parsed_requests(spark, data_dir))


def payload_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14-value flat feature vector of every example, or one error row per bad request."""
    return pl.payload_features(read_window_requests(spark, data_dir))
