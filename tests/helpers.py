"""Building small series by hand for the unit tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from roadlens.schema import SIGNALS

T0 = dt.datetime(2025, 3, 3, 8, 0, 0)


def series(spark, rows_by_trip: dict[str, list[dict]], step_seconds: int = 1):
    """A 1 Hz series: every signal NULL unless given, one row per dict."""
    records = []
    for trip, rows in rows_by_trip.items():
        for i, values in enumerate(rows):
            rec = {s: None for s in SIGNALS}
            rec.update({k: None if v is None else float(v) for k, v in values.items()})
            records.append((trip, T0 + dt.timedelta(seconds=i * step_seconds), *[rec[s] for s in SIGNALS]))
    schema = "trip_id string, timestamp timestamp_ntz, " + ", ".join(f"{s} double" for s in SIGNALS)
    return spark.createDataFrame(records, schema)


def column(df, name: str, trip: str | None = None):
    if trip is not None:
        df = df.where(F.col("trip_id") == trip)
    return [r[name] for r in df.orderBy("trip_id", "timestamp").select(name).collect()]


def rounded(values, digits: int = 6):
    return [None if v is None else round(float(v), digits) for v in values]
