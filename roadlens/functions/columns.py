"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they run inside whole-stage code generation with no Python per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as TIMESTAMP_NTZ."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

# A logger time is a calendar date and a wall-clock time, separated by a space
# or 'T', with an optional fraction of up to 6 digits and no zone.
LOGGER_TIME_PATTERN = r"^\s*(\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\s*$"


def col_or(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN is a value in Spark (and compares greater than every number), but
    a missing reading in the logs; turn it into NULL."""
    return F.nanvl(col_or(c), F.lit(None).cast("double"))


def parse_logger_time(c) -> Column:
    """Logger time text to TIMESTAMP_NTZ, or NULL when it does not parse.

    The text must match the date-time shape exactly (surrounding white space
    is ignored); impossible dates or times such as Feb 30 or 25:61 are
    rejected by the cast itself.
    """
    core = F.regexp_extract(col_or(c), LOGGER_TIME_PATTERN, 1)
    return F.when(core != "", core.try_cast("timestamp_ntz"))


def epoch_micros(ts) -> Column:
    """Microseconds from 1970-01-01 of a TIMESTAMP_NTZ, in wall-clock time."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), col_or(ts))


def floor_to_bucket(ts, width_ms: int = 1000) -> Column:
    """Start of the ``width_ms`` bucket holding ``ts``, buckets aligned on the epoch.

    Works on TIMESTAMP_NTZ without any time-zone conversion (``date_trunc``
    would return a session-zone TIMESTAMP).
    """
    width_us = width_ms * 1000
    micros = epoch_micros(ts)
    start = micros - F.pmod(micros, F.lit(width_us))
    return F.timestamp_add("MICROSECOND", start, epoch_ntz())


def seconds_between(start, end) -> Column:
    """Seconds, with fraction, from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", col_or(start), col_or(end)) / F.lit(1e6)


def _whole_number(value: Column) -> Column:
    """A number's integer part as text; beyond 64 bits through a decimal."""
    return F.coalesce(value.try_cast("bigint").cast("string"), value.try_cast("decimal(38,0)").cast("string"))


def trip_id(vin="Hased_VIN", counter="TRIP_COUNT") -> Column:
    """Vehicle id as stored, '_' and the trip counter truncated toward zero
    (NULL for a counter of more than 38 digits)."""
    return F.concat(col_or(vin), F.lit("_"), _whole_number(col_or(counter)))


def md5_order(*parts) -> Column:
    """Hex MD5 of the parts joined as text; ordering by it gives a
    reproducible pseudo-random order that needs no shared state."""
    return F.md5(F.concat(*[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts]))


def lateral_displacement(speed="SP1", yaw="VSC_YAW0", horizon_sec: float = 3.0) -> Column:
    """Sideways drift over ``horizon_sec``: speed in m/s times |yaw| times
    horizon squared over two. Yaw is used as given, without a unit change."""
    speed_mps = col_or(speed) * F.lit(1000.0 / 3600.0)
    return speed_mps * F.abs(col_or(yaw)) * F.lit(float(horizon_sec**2)) / F.lit(2.0)


def flag(cond: Column) -> Column:
    """1 where ``cond`` is true, 0 where it is false or NULL."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))
