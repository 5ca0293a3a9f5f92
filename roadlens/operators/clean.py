"""Row-level cleaning: trip keys, reading times, empty seconds, zero filling,
source tags and alarm labels. Every operator here is narrow (no shuffle)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.functions.columns import nan_to_null, parse_logger_time, trip_id
from roadlens.schema import ALARM_COLUMNS, SIGNALS

NUMERIC_TYPES = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DecimalType)


def trip_key(df: DataFrame, vin: str = "Hased_VIN", counter: str = "TRIP_COUNT") -> DataFrame:
    """Key readings by trip; drop readings without a vehicle or counter.

    ``trip_id`` is the vehicle id exactly as stored, '_' and the counter
    truncated toward zero. The two input columns are dropped.
    """
    counter_value = nan_to_null(counter)
    keyed = df.where(F.col(vin).isNotNull() & counter_value.isNotNull())
    keyed = keyed.withColumn("trip_id", trip_id(F.col(vin), counter_value)).where(F.col("trip_id").isNotNull())
    rest = [c for c in df.columns if c not in (vin, counter)]
    return keyed.select("trip_id", *rest)


def parse_timestamps(df: DataFrame, source: str = "GPS_TimeStamp", target: str = "timestamp") -> DataFrame:
    """Parse the logger's time text into ``target`` and drop readings whose
    time does not parse. Only the bad reading is dropped."""
    parsed = df.withColumn(target, parse_logger_time(source))
    return parsed.where(F.col(target).isNotNull())


def drop_empty_rows(df: DataFrame, signals=SIGNALS) -> DataFrame:
    """Keep a row only if at least one signal is non-null (alarm columns do not count)."""
    present = [c for c in signals if c in df.columns]
    return df.dropna(how="all", subset=present)


def fill_zero(df: DataFrame, columns=None) -> DataFrame:
    """Every NULL or NaN in a numeric column becomes 0."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    present = [c for c in columns if c in df.columns]
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    filled = {}
    for c in present:
        value = nan_to_null(c) if c in floating else F.col(c)
        filled[c] = F.coalesce(value, F.lit(0).cast(df.schema[c].dataType))
    return df.withColumns(filled) if filled else df


def tag_source(df: DataFrame, source: str) -> DataFrame:
    """Suffix ``trip_id`` with the log set and keep the plain id as ``group_trip_id``."""
    return df.withColumns(
        {
            "group_trip_id": F.col("trip_id"),
            "trip_id": F.concat(F.col("trip_id"), F.lit(f"_{source}")),
            "source": F.lit(source),
        }
    )


def alarm_label(df: DataFrame, alarm: str = "PCSALM", fallback: str = "PCSBrakeAssistState") -> DataFrame:
    """Add ``truth_label``: the alarm column, or the brake-assist state when the
    alarm column does not exist at all. A NULL value is not replaced."""
    if alarm in df.columns:
        return df.withColumn("truth_label", F.col(alarm).cast("double"))
    if fallback in df.columns:
        return df.withColumn("truth_label", F.col(fallback).cast("double"))
    raise ValueError(f"neither {alarm} nor {fallback} is a column; cannot label alarms")


def require_columns(df: DataFrame, required, what: str = "input") -> None:
    """Fail, naming every missing column."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")


def conform_signals(df: DataFrame, required, strict: bool = False) -> DataFrame:
    """Make ``df`` carry every required signal.

    Strict mode fails naming the missing ones; lenient mode adds them as 0.0.
    """
    if strict:
        require_columns(df, required, "payload")
        return df
    missing = {c: F.lit(0.0) for c in required if c not in df.columns}
    return df.withColumns(missing) if missing else df


__all__ = [
    "ALARM_COLUMNS",
    "alarm_label",
    "conform_signals",
    "drop_empty_rows",
    "fill_zero",
    "parse_timestamps",
    "require_columns",
    "tag_source",
    "trip_key",
]
