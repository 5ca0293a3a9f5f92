"""Labelled windows: their anchors, and cutting rows from their ends.

A window is the run of a trip's rows ending at an anchor position ``p``:
rows ``max(0, p - W - K)`` to ``p``. Windows are described by one small row
each (trip, start, anchor, label); ``features.window_features`` attaches the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens import store
from roadlens.functions.columns import md5_order
from roadlens.schema import NUM_NEGATIVE_SAMPLES, SKIP_WINDOW_SIZE, WINDOW_SIZE

# Positions of a trip that one task chooses among, and the rounds of choosing in one pass.
BLOCK_POSITIONS = 8_192
ROUNDS_AT_ONCE = 8


def window_id(trip, start, anchor):
    return F.concat_ws("_", trip, start.cast("string"), anchor.cast("string"))


def _anchor_rows(df: DataFrame, anchor_col: str, label: int, window_size: int, skip: int) -> DataFrame:
    start = F.greatest(F.col(anchor_col) - F.lit(window_size + skip), F.lit(0)).cast("int")
    return df.select(
        window_id(F.col("trip_id"), start, F.col(anchor_col)).alias("new_trip_id"),
        F.col("trip_id"),
        start.alias("start"),
        F.col(anchor_col).cast("int").alias("anchor"),
        F.lit(label).cast("int").alias("label"),
    )


def positive_windows_by_time(
    rows: DataFrame,
    window_size: int = WINDOW_SIZE,
    skip: int = SKIP_WINDOW_SIZE,
    label_col: str = "truth_label",
    time: str = "timestamp",
) -> DataFrame:
    """One label-1 window per trip, anchored at its first row with alarm exactly 1.

    A trip whose first alarm comes before position ``window_size`` yields
    nothing; later alarms are not tried. Timestamps are unique per trip.
    The position of a trip's first alarm is the number of its rows before
    that alarm's time, so it is two aggregates and a join with a one-row-per
    -trip table; no ordering of a trip's rows is needed.
    """
    firsts = rows.where(F.col(label_col) == 1).groupBy("trip_id").agg(F.min(time).alias("_first"))
    before = (
        rows.join(firsts, "trip_id", "inner")
        .groupBy("trip_id")
        .agg(F.count_if(F.col(time) < F.col("_first")).cast("int").alias("p"))
    )
    return _anchor_rows(before.where(F.col("p") >= window_size), "p", 1, window_size, skip)


def _choice_rounds(rows: DataFrame, reach: int, rounds: int) -> DataFrame:
    """Rounds of the spaced choice within blocks of (trip, ``_block``) positions.

    A position with the lowest draw of all open ones within ``reach`` is taken, and the
    others within ``reach`` of it are dropped. What a round decides about a row depends on rows
    up to twice ``reach`` away, so a block needs that many more at each end for each round.
    """
    near = Window.partitionBy("trip_id", "_block").orderBy("pos").rangeBetween(-reach, reach)
    rows = rows.withColumn("taken", F.lit(False))
    for _ in range(rounds):
        lowest = F.min(F.when(~F.col("taken"), F.col("draw"))).over(near)
        rows = rows.withColumn("taken", F.col("taken") | (F.col("draw") == lowest))
        rows = rows.withColumn("_beaten", F.max("taken").over(near)).where("taken OR NOT _beaten").drop("_beaten")
    return rows


def spaced_anchors(
    trip_sizes: DataFrame, window_size: int = WINDOW_SIZE, block: int = BLOCK_POSITIONS, rounds: int = ROUNDS_AT_ONCE
) -> DataFrame:
    """Spaced random anchors of every trip of (trip_id, n).

    The result is that of visiting positions ``window_size + 1 .. n - 1`` in ascending
    MD5 of ``trip:pos`` and accepting each that lies at least ``window_size + 2`` rows
    from every accepted one, until ``(n - window_size - 1) // (window_size + 1)`` are
    accepted. A position that precedes all its neighbours is accepted whatever happens
    elsewhere, so blocks of a trip are decided side by side.
    """
    lowest, reach = window_size + 1, window_size + 1
    halo = 2 * reach * rounds
    sizes = trip_sizes.select("trip_id", F.col("n").cast("int").alias("n")).where(F.col("n") >= lowest + window_size + 1)
    blocks = sizes.select("trip_id", "n", F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(block))).alias("_from"))
    blocks = blocks.withColumn("_block", (F.col("_from") / block).cast("int")).repartition("trip_id", "_block")
    first = F.greatest(F.col("_from") - halo, F.lit(lowest))
    last = F.least(F.col("_from") + block - 1 + halo, F.col("n") - 1)
    draw = md5_order(F.col("trip_id"), ":", F.col("pos")).alias("draw")
    places = blocks.where(first <= last).select("trip_id", "n", "_block", F.explode(F.sequence(first, last)).alias("pos"))
    rows, accepted = places.select("*", draw), None
    own = (F.col("pos") / block).cast("int")
    while True:
        decided = store.checkpointed(_choice_rounds(rows, reach, rounds).where(F.col("_block") == own))
        taken = decided.where("taken").select("trip_id", "n", "pos", "draw")
        accepted = taken if accepted is None else accepted.unionByName(taken)
        still_open = decided.where("NOT taken")
        if still_open.isEmpty():
            break
        # The few positions left are out of reach of all taken ones; each joins the blocks it may matter to.
        around = F.sequence(((F.col("pos") - halo) / block).cast("int"), ((F.col("pos") + halo) / block).cast("int"))
        rows = still_open.drop("taken", "_block").withColumn("_block", F.explode(around))
    # The limit is below what fits only in trips of less than window_size squared rows or so.
    fitting = F.ceil((F.col("n") - lowest) / (window_size + 2))
    limit = F.floor((F.col("n") - lowest) / (window_size + 1))
    order = F.row_number().over(Window.partitionBy("trip_id").orderBy("draw"))
    short = accepted.where(fitting > limit).withColumn("_place", order).where(F.col("_place") <= limit)
    return accepted.where(fitting <= limit).unionByName(short.drop("_place")).select("trip_id", F.col("pos").alias("anchor"))


def negative_windows(
    trip_sizes: DataFrame,
    num_samples: int = NUM_NEGATIVE_SAMPLES,
    window_size: int = WINDOW_SIZE,
    skip: int = SKIP_WINDOW_SIZE,
) -> DataFrame:
    """Up to ``num_samples`` label-0 windows per trip of (trip_id, n).

    Of the accepted anchors, those with the smallest MD5 of
    ``keep:trip:pos`` are kept.
    """
    accepted = spaced_anchors(trip_sizes, window_size)
    rank = F.row_number().over(
        Window.partitionBy("trip_id").orderBy(md5_order("keep:", F.col("trip_id"), ":", F.col("anchor")))
    )
    kept = accepted.withColumn("_keep", rank).where(F.col("_keep") <= num_samples)
    return _anchor_rows(kept, "anchor", 0, window_size, skip)


def leakage_cut(df: DataFrame, skip_times: int, key: str = "new_trip_id", time: str = "timestamp") -> DataFrame:
    """Drop each window's last ``skip_times + 1`` rows by time."""
    w = Window.partitionBy(key).orderBy(F.col(time).desc())
    return df.withColumn("_from_end", F.row_number().over(w)).where(F.col("_from_end") > skip_times + 1).drop("_from_end")


def latest_rows(df: DataFrame, seq_len: int, key: str = "new_trip_id", time: str = "timestamp") -> DataFrame:
    """Keep each window's last ``seq_len`` rows by time."""
    w = Window.partitionBy(key).orderBy(F.col(time).desc())
    return df.withColumn("_from_end", F.row_number().over(w)).where(F.col("_from_end") <= seq_len).drop("_from_end")
