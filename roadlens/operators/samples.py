"""From window rows to model inputs: flat vectors and fixed-length sequences.

A window holds at most W + K + 1 rows, so per-window aggregates and arrays
are small and bounded whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators.windows import latest_rows
from roadlens.schema import FLAT_FEATURES, SEQ_LEN, SEQUENCE_FEATURES, TURN_SIGNAL_COLUMNS


def one_hot_turn_signal(df: DataFrame, column: str = "TNS") -> DataFrame:
    """``TNS_0`` to ``TNS_3``: 1 where the turn signal equals that value, by value.
    NULL and values outside 0..3 give four zeros."""
    return df.withColumns(
        {name: F.when(F.col(column) == i, F.lit(1)).otherwise(F.lit(0)) for i, name in enumerate(TURN_SIGNAL_COLUMNS)}
    )


def flatten_samples(
    windows: DataFrame,
    seq_len: int = SEQ_LEN,
    features=FLAT_FEATURES,
    key: str = "new_trip_id",
    time: str = "timestamp",
    carry=(),
) -> DataFrame:
    """One row per window: the mean of each feature over its last ``seq_len``
    rows, the largest label there and the origin trip (``group_trip_id``).

    ``carry`` names columns constant within a window (such as ``split``)
    to keep alongside.
    """
    recent = latest_rows(windows, seq_len, key, time)
    aggs = [F.avg(F.col(f).cast("double")).alias(f) for f in features]
    aggs.append(F.max("label").cast("int").alias("label"))
    if "group_trip_id" in windows.columns:
        aggs.append(F.min("group_trip_id").alias("original_trip_id"))
    aggs += [F.min(c).alias(c) for c in carry]
    return recent.groupBy(key).agg(*aggs)


def sequence_samples(
    windows: DataFrame,
    seq_len: int = SEQ_LEN,
    features=SEQUENCE_FEATURES,
    key: str = "new_trip_id",
    time: str = "timestamp",
    carry=(),
) -> DataFrame:
    """One row per window: ``x``, its last ``seq_len`` rows in time order, each
    the listed features as doubles, preceded by all-zero rows when the window
    is shorter; ``label`` is the largest over all of the window's rows."""
    step = F.array(*[F.col(f).cast("double") for f in features])
    zero_step = F.array_repeat(F.lit(0.0), len(features))
    gathered = windows.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(F.col(time).alias("t"), step.alias("v")))).alias("_steps"),
        F.max("label").cast("int").alias("label"),
        *[F.min(c).alias(c) for c in carry],
    )
    padded = F.concat(F.array_repeat(zero_step, seq_len), F.transform("_steps", lambda s: s["v"]))
    return gathered.select(key, *carry, F.slice(padded, -seq_len, seq_len).alias("x"), "label")


__all__ = ["flatten_samples", "one_hot_turn_signal", "sequence_samples"]
