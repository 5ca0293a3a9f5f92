"""Per-trip resampling of raw readings into fixed buckets (1 Hz by default).

The aggregate is keyed by (trip, bucket) and every function in it is
decomposable, so Spark combines readings map-side before the shuffle: a
20 Hz log moves about one row per second and trip across the network, and a
hot vehicle or trip is pre-aggregated in every input task instead of
landing whole on one reducer.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.columns import epoch_micros, epoch_ntz, floor_to_bucket, nan_to_null
from roadlens.schema import ALARM_COLUMNS, SIGNALS

FIRST_VALUE_SIGNALS = ("TNS",)


def first_value_key(time: str, value: Column, width_ms: int) -> Column:
    """Ordering key of a reading within its bucket for "first non-null value,
    the lowest on equal times": the microsecond offset in the bucket plus a
    strictly increasing map of the value into [0, 0.5).

    The key is one double, so ``min_by`` keeps a fixed-width buffer and the
    resampling runs as a hash aggregate with map-side partial aggregation.
    Offsets are whole numbers below the bucket width, so readings at
    different times never tie; readings at the same time are ordered by
    value, exactly for values that differ by more than about
    1e-9 * (1 + value^2), which covers the turn-signal codes. NULL values
    get no key and are never chosen.
    """
    micros = epoch_micros(time)
    offset = F.pmod(micros, F.lit(width_ms * 1000)).cast("double")
    rank = F.lit(0.25) + F.atan(value) / F.lit(2 * math.pi)
    return F.when(value.isNotNull(), offset + rank)


def resample(
    df: DataFrame,
    key: str = "trip_id",
    time: str = "timestamp",
    width_ms: int = 1000,
    signals=SIGNALS,
    alarm: str | None = "PCSALM",
    brake_assist: str | None = "PCSBrakeAssistState",
) -> DataFrame:
    """One row per (trip, bucket) that holds readings.

    Signals are averaged over their non-null readings, except ``TNS``, which
    takes the first non-null value in time order (the lowest on equal
    times, see :func:`first_value_key`). Alarm columns, when present, take their largest value, and
    ``PCSALM_count`` sums the alarm states (0 when none is known). Empty
    buckets get no row; see :func:`fill_gaps`.
    """
    bucket = floor_to_bucket(time, width_ms)
    aggs = []
    for s in signals:
        value = nan_to_null(s)
        if s in FIRST_VALUE_SIGNALS:
            aggs.append(F.min_by(value, first_value_key(time, value, width_ms)).alias(s))
        else:
            aggs.append(F.avg(value).alias(s))
    if alarm and alarm in df.columns:
        aggs.append(F.max(nan_to_null(alarm)).alias(alarm))
    if brake_assist and brake_assist in df.columns:
        aggs.append(F.max(nan_to_null(brake_assist)).alias(brake_assist))
    if alarm and alarm in df.columns:
        aggs.append(F.coalesce(F.sum(nan_to_null(alarm)), F.lit(0.0)).alias(f"{alarm}_count"))
    return df.groupBy(F.col(key), bucket.alias(time)).agg(*aggs)


def second_states(df: DataFrame, by: tuple[str, ...] = (), key: str = "trip_id", time: str = "timestamp", width_ms: int = 1000) -> DataFrame:
    """What :func:`resample` needs to know of the readings in each bucket, for each value of ``by``.

    States of different readings can be merged later, so a log that arrives in parts is
    resampled part by part. Averages are kept as sum and count.
    """
    aggs = []
    for s in SIGNALS:
        value = nan_to_null(s)
        if s in FIRST_VALUE_SIGNALS:
            at = first_value_key(time, value, width_ms)
            aggs += [F.min_by(value, at).alias(s), F.min(at).alias(f"{s}_at")]
        else:
            aggs += [F.sum(value).alias(s), F.count(value).alias(f"{s}_n")]
    for c in (c for c in ALARM_COLUMNS if c in df.columns):
        aggs += [F.max(nan_to_null(c)).alias(c), F.sum(nan_to_null(c)).alias(f"{c}_count")]
    return df.groupBy(*by, key, floor_to_bucket(time, width_ms).alias(time)).agg(*aggs)


def merge_states(states: DataFrame, key: str = "trip_id", time: str = "timestamp") -> DataFrame:
    """The rows that :func:`resample` gives for all readings behind ``states``."""
    aggs = []
    for s in SIGNALS:
        first = s in FIRST_VALUE_SIGNALS
        aggs.append((F.min_by(s, f"{s}_at") if first else F.try_divide(F.sum(s), F.sum(f"{s}_n"))).alias(s))
    aggs += [F.max(c).alias(c) for c in ALARM_COLUMNS if c in states.columns]
    if "PCSALM" in states.columns:
        aggs.append(F.coalesce(F.sum("PCSALM_count"), F.lit(0.0)).alias("PCSALM_count"))
    return states.groupBy(key, time).agg(*aggs)


def fill_gaps(df: DataFrame, key: str = "trip_id", time: str = "timestamp", width_ms: int = 1000, chunk: int = 3600) -> DataFrame:
    """Add an all-null row for every empty bucket between a trip's first and last.

    The bucket grid of a long trip is generated in chunks of ``chunk``
    buckets, so one long trip spreads over many tasks instead of being
    expanded inside one.
    """
    width_us = width_ms * 1000
    span = df.groupBy(key).agg(
        (F.min(epoch_micros(time)) / width_us).cast("bigint").alias("_first"),
        (F.max(epoch_micros(time)) / width_us).cast("bigint").alias("_last"),
    )
    chunks = span.select(
        key,
        "_last",
        F.explode(F.sequence(F.col("_first"), F.col("_last"), F.lit(chunk).cast("bigint"))).alias("_chunk_start"),
    ).repartition(key, "_chunk_start")
    grid = chunks.select(
        key,
        F.explode(
            F.sequence(F.col("_chunk_start"), F.least(F.col("_chunk_start") + F.lit(chunk - 1), F.col("_last")))
        ).alias("_bucket"),
    ).select(key, F.timestamp_add("MICROSECOND", F.col("_bucket") * F.lit(width_us), epoch_ntz()).alias(time))
    return grid.join(df, [key, time], "left")
