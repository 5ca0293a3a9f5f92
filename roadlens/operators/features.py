"""Driving-behaviour features over each trip's time-ordered rows.

All features are window expressions over one window specification
(partitioned by the trip key, ordered by time), so Spark plans a single
exchange and a single sort for the whole set. Frames count rows, not
seconds: a missing second is simply skipped, as in the training data.
Every frame is partitioned by trip, so no frame reaches into another trip.

:func:`driving_features` partitions by the given keys alone and suits
bounded groups such as one posted example. For trips,
:func:`driving_features_in_blocks` partitions by (trip, time block) and
hands each block the trip's preceding rows, so no task holds more than one
block, however long a trip is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.columns import epoch_micros, flag, lateral_displacement, seconds_between

GX0_THRESHOLD = 0.31
SPEED_THRESHOLD_KMH = 130.0
MAX_OTHLDIS = 125.0
NO_SIGNAL_TNS = 3
MIN_LATERAL_M = 10.0
MIN_ANGLE_DEG = 20.0
MAX_LATERAL_UNSTEADY_M = 5.0
MIN_ANGLE_UNSTEADY_DEG = 30.0


def _spec(keys, order):
    return Window.partitionBy(*keys).orderBy(*order)


def _frame(keys, order, n: int):
    return _spec(keys, order).rowsBetween(-(n - 1), 0)


def _row_index(keys, order) -> Column:
    return F.row_number().over(_spec(keys, order)) - 1


def relative_time(df: DataFrame, keys=("trip_id",), time: str = "timestamp", order=None) -> DataFrame:
    """``times``: seconds since the trip's first row.

    The first time is taken over the same ordered window as every other
    feature (a running minimum from the trip's start), so the whole feature
    set shares one sort.
    """
    order = order or [time]
    first = F.min(time).over(_spec(keys, order).rowsBetween(Window.unboundedPreceding, 0))
    return df.withColumn("times", seconds_between(first, F.col(time)))


def sudden_acceleration_rate(df, keys=("trip_id",), time="timestamp", order=None, window_size=5, threshold=GX0_THRESHOLD):
    """Share of this row and the previous ``window_size - 1`` with ``VSC_GX0 > threshold``.
    A NULL acceleration counts as not; NULL on a trip's first rows."""
    order = order or [time]
    share = F.avg(flag(F.col("VSC_GX0") > threshold)).over(_frame(keys, order, window_size))
    return df.withColumn(
        "avg_sudden_acceleration_count", F.when(_row_index(keys, order) >= window_size - 1, share.cast("double"))
    )


def harsh_brake_rate(df, keys=("trip_id",), time="timestamp", order=None, window_size=3, threshold=GX0_THRESHOLD):
    """Share of this row and the previous ``window_size - 1`` with ``VSC_GX0 < -threshold``."""
    order = order or [time]
    share = F.avg(flag(F.col("VSC_GX0") < -threshold)).over(_frame(keys, order, window_size))
    return df.withColumn("avg_harsh_break_count", F.when(_row_index(keys, order) >= window_size - 1, share.cast("double")))


def rolling_speed(df, keys=("trip_id",), time="timestamp", order=None, window_size=5):
    """Mean ``SP1`` of the last ``window_size`` rows; NULL unless all are present."""
    order = order or [time]
    frame = _frame(keys, order, window_size)
    return df.withColumn(
        "avg_speed", F.when(F.count("SP1").over(frame) == window_size, F.avg("SP1").over(frame))
    )


def lane_change_count(df, keys=("trip_id",), time="timestamp", order=None, window_size=5):
    """How many of the last ``window_size`` rows have ``LC > 0``; NULL on a trip's first rows."""
    order = order or [time]
    count = F.sum(flag(F.col("LC") > 0)).over(_frame(keys, order, window_size))
    return df.withColumn("lc_count", F.when(_row_index(keys, order) >= window_size - 1, count.cast("double")))


def high_speed_run(df, keys=("trip_id",), time="timestamp", order=None, threshold=SPEED_THRESHOLD_KMH):
    """Length so far of the current run of rows with ``SP1 >= threshold``; 0 elsewhere."""
    order = order or [time]
    fast = F.col("SP1") >= threshold
    index = _row_index(keys, order)
    last_slow = F.max(F.when(~fast | fast.isNull(), index)).over(
        _spec(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    )
    run = index - F.coalesce(last_slow, F.lit(-1))
    return df.withColumn("max_speed_continuous_above_130", F.when(fast, run).otherwise(F.lit(0)).cast("double"))


def time_to_collision(df, keys=("trip_id",), time="timestamp", order=None, max_distance=MAX_OTHLDIS):
    """Closing speed from the change in ``OTHLDIS`` between rows, and time to collision.

    ``relative_speed`` is NULL on the first row, when either distance is
    NULL, or when this row's distance is at least ``max_distance`` (nothing
    in range). ``TTC`` exists only while closing in; ``TTC_filled`` puts -1
    where it does not and ``flag_TTC_null`` marks those rows.
    """
    order = order or [time]
    distance = F.col("OTHLDIS")
    previous = F.lag("OTHLDIS").over(_spec(keys, order))
    rel = F.when(distance < max_distance, distance - previous)
    out = df.withColumn("relative_speed", rel)
    ttc = F.when(F.col("relative_speed") < 0, distance / -F.col("relative_speed"))
    out = out.withColumn("TTC", ttc)
    return out.withColumns(
        {
            "TTC_filled": F.coalesce(F.col("TTC"), F.lit(-1.0)),
            "flag_TTC_null": F.when(F.col("TTC").isNull(), F.lit(1)).otherwise(F.lit(0)),
        }
    )


def yaw_range(df, keys=("trip_id",), time="timestamp", order=None, rows: int = 3, column: str = "angle_change"):
    """Max minus min of ``VSC_YAW0`` over this row and the ``rows - 1`` before it.

    At a trip's start the frame holds the rows there are; any NULL yaw in the
    frame makes the range NULL.
    """
    order = order or [time]
    frame = _frame(keys, order, max(int(rows), 1))
    complete = F.count("VSC_YAW0").over(frame) == F.count(F.lit(1)).over(frame)
    spread = F.max("VSC_YAW0").over(frame) - F.min("VSC_YAW0").over(frame)
    return df.withColumn(column, F.when(complete, spread))


def add_lateral_displacement(df: DataFrame, horizon_sec: float = 3.0) -> DataFrame:
    if "lateral_displacement" in df.columns:
        return df
    return df.withColumn("lateral_displacement", lateral_displacement("SP1", "VSC_YAW0", horizon_sec))


def unsignalled_lane_change(
    df,
    keys=("trip_id",),
    time="timestamp",
    order=None,
    sampling_rate_hz: float = 1.0,
    horizon_sec: float = 3.0,
    window_sec: float = 3.0,
    no_signal_value: float = NO_SIGNAL_TNS,
    min_lateral_m: float = MIN_LATERAL_M,
    min_angle_deg: float = MIN_ANGLE_DEG,
):
    """1 where the turn signal is off and the car both drifted sideways and turned.

    Reuses supplied ``lateral_displacement`` and ``angle_change`` columns.
    """
    out = add_lateral_displacement(df, horizon_sec)
    if "angle_change" not in out.columns:
        out = yaw_range(out, keys, time, order, _rows(window_sec, sampling_rate_hz), "angle_change")
    cond = (
        (F.col("TNS") == no_signal_value)
        & (F.col("lateral_displacement") >= min_lateral_m)
        & (F.col("angle_change") >= min_angle_deg)
    )
    return out.withColumn("lane_change_behavior_flag", flag(cond))


def unsteady_driving(
    df,
    keys=("trip_id",),
    time="timestamp",
    order=None,
    sampling_rate_hz: float = 1.0,
    horizon_sec: float = 3.0,
    window_sec: float = 10.0,
    max_lateral_m: float = MAX_LATERAL_UNSTEADY_M,
    min_angle_deg: float = MIN_ANGLE_UNSTEADY_DEG,
):
    """1 where yaw swings widely over ``window_sec`` while sideways drift stays small."""
    out = add_lateral_displacement(df, horizon_sec)
    if "angle_change_unsteady" not in out.columns:
        out = yaw_range(out, keys, time, order, _rows(window_sec, sampling_rate_hz), "angle_change_unsteady")
    cond = (F.col("lateral_displacement") <= max_lateral_m) & (F.col("angle_change_unsteady") >= min_angle_deg)
    return out.withColumn("unsteady_driving_flag", flag(cond))


def _rows(window_sec: float, hz: float) -> int:
    # Python's round() is half-to-even, like NumPy's.
    return max(int(round(window_sec * hz)), 1)


def driving_features(df: DataFrame, keys=("trip_id",), time: str = "timestamp", order=None) -> DataFrame:
    """Add all fifteen driving-behaviour columns with their default parameters."""
    order = list(order or [time])
    keys = list(keys)
    out = relative_time(df, keys, time, order)
    out = sudden_acceleration_rate(out, keys, time, order)
    out = harsh_brake_rate(out, keys, time, order)
    out = rolling_speed(out, keys, time, order)
    out = lane_change_count(out, keys, time, order)
    out = high_speed_run(out, keys, time, order)
    out = time_to_collision(out, keys, time, order)
    out = unsignalled_lane_change(out, keys, time, order)
    out = unsteady_driving(out, keys, time, order)
    return out


# ---------------------------------------------------------------- long trips

# The longest frame (10 rows) looks 9 rows back.
HALO_ROWS = 9
# Time blocks of a trip handled by one task: at 1 Hz at most 21,600 rows.
BLOCK_SECONDS = 6 * 3600
# Columns that frames and the previous-row difference read from earlier rows.
FRAME_COLUMNS = ("VSC_GX0", "SP1", "LC", "VSC_YAW0", "OTHLDIS")


def _block_of(time: str, block_seconds: int) -> Column:
    return F.floor(epoch_micros(time) / F.lit(block_seconds * 1_000_000)).cast("long")


def _halo_rows(blocked: DataFrame, keys: list[str], time: str, threshold: float) -> DataFrame:
    """For every block after a trip's first: the trip's 9 rows before it
    (fewer at the trip's start), with the facts the block needs from its past.

    Only a narrow projection (keys, time, the frame columns) is shuffled for
    this; the per-block tables have one row per block, and the tails table
    nine rows per block.
    """
    bk = [*keys, "_block"]
    from_end = Window.partitionBy(*bk).orderBy(F.col(time).desc())
    narrow = blocked.select(*bk, time, *FRAME_COLUMNS).withColumn("_from_end", F.row_number().over(from_end))
    slow = ~(F.col("SP1") >= threshold) | F.col("SP1").isNull()
    stats = narrow.groupBy(*bk).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.when(slow, F.col("_from_end"))).alias("_first_slow_from_end"),
        F.min(time).alias("_block_start"),
    )
    stats = stats.withColumns(
        {
            "_trailing_fast": F.coalesce(F.col("_first_slow_from_end") - 1, F.col("_n")),
            "_has_slow": F.col("_first_slow_from_end").isNotNull(),
        }
    )
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    through = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, 0)
    stats = stats.withColumns(
        {
            "_n_before": F.coalesce(F.sum("_n").over(before), F.lit(0)),
            "_n_through": F.sum("_n").over(through),
        }
    )
    # Run of fast rows reaching the end of the previous block: the trailing
    # fast rows of the last block with a slow row plus every row after it.
    last_break_n = F.max(F.when(F.col("_has_slow"), F.col("_n_through"))).over(before)
    last_break_trailing = F.last(F.when(F.col("_has_slow"), F.col("_trailing_fast")), ignorenulls=True).over(before)
    carry = F.when(
        last_break_n.isNull(), F.col("_n_before")
    ).otherwise(last_break_trailing + F.col("_n_before") - last_break_n)
    facts = stats.select(
        *bk,
        carry.alias("_carry"),
        F.min("_block_start").over(through).alias("_trip_start"),
        F.least(F.col("_n_before"), F.lit(HALO_ROWS)).alias("_halo_n"),
        F.col("_n_before"),
    ).where(F.col("_n_before") > 0)
    tails = narrow.where(F.col("_from_end") <= HALO_ROWS)
    in_trip = Window.partitionBy(*keys).orderBy(time)
    previous = F.collect_list(F.struct(time, *FRAME_COLUMNS)).over(in_trip.rowsBetween(-HALO_ROWS, -1))
    firsts = tails.withColumn("_prev", previous).withColumn(
        "_first_in_block", F.row_number().over(Window.partitionBy(*bk).orderBy(time))
    )
    halo = firsts.where(F.col("_first_in_block") == 1).select(*bk, F.explode("_prev").alias("_h"))
    halo = halo.select(*bk, *[F.col(f"_h.{c}").alias(c) for c in (time, *FRAME_COLUMNS)])
    return halo.join(facts, bk, "inner").withColumn("_halo", F.lit(1))


def driving_features_in_blocks(
    df: DataFrame,
    keys=("trip_id",),
    time: str = "timestamp",
    block_seconds: int = BLOCK_SECONDS,
    threshold: float = SPEED_THRESHOLD_KMH,
    position: str | None = None,
) -> DataFrame:
    """:func:`driving_features` with every trip cut into time blocks.

    A trip of any length (one vehicle may hold a large share of all rows)
    is spread over one task per block of ``block_seconds``. Each block gets
    the trip's 9 rows before it as halo rows, so every frame, the previous
    row difference and the first-rows rules see exactly what they would see
    over the whole trip; the running high-speed length and the trip's start
    time are carried in from the earlier blocks. Halo rows are dropped at
    the end. The result equals :func:`driving_features` on the same rows.
    With ``position`` set, that column also holds each row's 0-based rank
    in its trip by time.
    """
    keys = list(keys)
    bk = [*keys, "_block"]
    blocked = df.withColumn("_block", _block_of(time, block_seconds))
    halo = _halo_rows(blocked, keys, time, threshold)
    rows = blocked.withColumn("_halo", F.lit(0)).unionByName(halo, allowMissingColumns=True)
    order = [F.col(time)]
    running = _spec(bk, order).rowsBetween(Window.unboundedPreceding, 0)
    # Halo rows come first in their block, so a running maximum hands their
    # facts to every row of the block; a trip's first block has none.
    rows = rows.withColumns(
        {
            "_carry_b": F.coalesce(F.max("_carry").over(running), F.lit(0)),
            "_start_b": F.coalesce(F.max("_trip_start").over(running), F.min(time).over(running)),
            "_halo_b": F.coalesce(F.max("_halo_n").over(running), F.lit(0)),
            "_before_b": F.coalesce(F.max("_n_before").over(running), F.lit(0)),
        }
    )
    out = rows.withColumn("times", seconds_between(F.col("_start_b"), F.col(time)))
    out = sudden_acceleration_rate(out, bk, time, order)
    out = harsh_brake_rate(out, bk, time, order)
    out = rolling_speed(out, bk, time, order)
    out = lane_change_count(out, bk, time, order)
    index = _row_index(bk, order)
    fast = F.col("SP1") >= threshold
    last_slow = F.max(F.when((~fast | fast.isNull()) & (F.col("_halo") == 0), index)).over(running)
    run = F.when(last_slow.isNotNull(), index - last_slow).otherwise(index - F.col("_halo_b") + 1 + F.col("_carry_b"))
    out = out.withColumn("max_speed_continuous_above_130", F.when(fast, run).otherwise(F.lit(0)).cast("double"))
    out = time_to_collision(out, bk, time, order)
    out = unsignalled_lane_change(out, bk, time, order)
    out = unsteady_driving(out, bk, time, order)
    if position:
        out = out.withColumn(position, (F.col("_before_b") + index - F.col("_halo_b")).cast("int"))
    helpers = ["_block", "_halo", "_carry", "_trip_start", "_halo_n", "_n_before", "_carry_b", "_start_b", "_halo_b", "_before_b"]
    return out.where(F.col("_halo") == 0).drop(*helpers)


# ---------------------------------------------------------------- windows of long trips


def _slow(threshold: float) -> Column:
    return F.col("SP1").isNull() | ~(F.col("SP1") >= threshold)


def _block_index(blocked: DataFrame, bk: list[str], time: str, threshold: float) -> DataFrame:
    """One row per block of a trip: its rows, those before it, those up to the last slow one before it, and the trip's start."""
    place = F.row_number().over(Window.partitionBy(*bk).orderBy(time))
    narrow = blocked.select(*bk, time, "SP1").withColumn("_place", place)
    index = narrow.groupBy(*bk).agg(
        F.max("_place").alias("_n"), F.max(F.when(_slow(threshold), F.col("_place"))).alias("_slow_place"), F.min(time).alias("_start")
    )
    through = Window.partitionBy(*bk[:-1]).orderBy(bk[-1]).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*bk[:-1]).orderBy(bk[-1]).rowsBetween(Window.unboundedPreceding, -1)
    index = index.withColumns({"_before": F.sum("_n").over(through) - F.col("_n"), "_trip_start": F.min("_start").over(through)})
    slow_before = F.coalesce(F.max(F.col("_before") + F.col("_slow_place")).over(before), F.lit(0))
    return index.select(*bk, "_n", "_before", "_trip_start", slow_before.alias("_slow_before"))


def window_features(
    rows: DataFrame,
    windows: DataFrame,
    with_features: bool = True,
    key: str = "trip_id",
    time: str = "timestamp",
    block_seconds: int = BLOCK_SECONDS,
    threshold: float = SPEED_THRESHOLD_KMH,
) -> DataFrame:
    """The rows of every window, with ``pos`` and all driving features.

    ``windows`` has the trip, ``new_trip_id``, ``label`` and the positions ``start``
    to ``anchor``. An index of each trip's time blocks tells which blocks a window
    touches, and what its rows need to know of the trip before: its start and the
    last slow row. Features are computed for the rows of windows and the 9 rows before
    each, and equal those of :func:`driving_features` over the whole trip.
    """
    bk = [key, "_block"]
    halo = HALO_ROWS if with_features else 0
    blocked = rows.withColumn("_block", _block_of(time, block_seconds))
    first = F.greatest(F.col("start") - halo, F.lit(0)).alias("_first")
    wanted = windows.select(key, "new_trip_id", "label", "start", "anchor", first)
    touched = wanted.join(_block_index(blocked, bk, time, threshold), key).where("_before <= anchor AND _before + _n > _first")
    in_block = Window.partitionBy(*bk).orderBy(time)
    places = {"_place": F.row_number().over(in_block)}
    if with_features:
        so_far = in_block.rowsBetween(Window.unboundedPreceding, 0)
        places["_slow_place"] = F.max(F.when(_slow(threshold), F.row_number().over(in_block))).over(so_far)
    position = (F.col("_before") + F.col("_place") - 1).cast("int")
    cut = blocked.withColumns(places).join(touched, bk).withColumn("pos", position).where("pos BETWEEN _first AND anchor")
    if with_features:
        since = F.col("pos") + 1 - F.coalesce(F.col("_before") + F.col("_slow_place"), F.col("_slow_before"))
        cut = cut.withColumns(
            {
                "times": seconds_between(F.col("_trip_start"), F.col(time)),
                "max_speed_continuous_above_130": F.when(_slow(threshold), F.lit(0)).otherwise(since).cast("double"),
            }
        )
        of_window = {"keys": ["new_trip_id"], "time": time, "order": [F.col("pos")]}
        for feature in (
            sudden_acceleration_rate, harsh_brake_rate, rolling_speed, lane_change_count, time_to_collision, unsignalled_lane_change, unsteady_driving,
        ):
            cut = feature(cut, **of_window)
        cut = cut.where("pos >= start")
    return cut.drop("_block", "_first", "_n", "_before", "_trip_start", "_slow_before", *places)
