"""Telemetry jobs: from the raw logs to clean series, labelled windows and
training sets.

Each public function here takes ``(spark, data_dir)`` and returns a lazy
DataFrame. Expensive intermediate tables (the two 1 Hz series and the
labelled windows) are computed once per input and stored in the shared
folder, so later jobs on the same inputs start from the stored table and a
lost executor never forces a recomputation from the raw logs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens import store
from roadlens.operators.clean import (
    alarm_label,
    drop_empty_rows,
    fill_zero,
    parse_timestamps,
    tag_source,
    trip_key,
)
from roadlens.operators.features import driving_features_in_blocks, window_features
from roadlens.operators.resample import fill_gaps, merge_states, resample, second_states
from roadlens.operators.sampling import TooFewTripsError, balance_trips, stratified_split
from roadlens.operators.samples import flatten_samples, one_hot_turn_signal, sequence_samples
from roadlens.operators.windows import leakage_cut, negative_windows, positive_windows_by_time
from roadlens.schema import (
    ALARM_COLUMNS,
    DERIVED_FEATURES,
    FLAT_FEATURES,
    NUM_NEGATIVE_SAMPLES,
    SEED,
    SEQ_LEN,
    SIGNALS,
    SKIP_WINDOW_SIZE,
    TEST_SHARE,
    TRAIN_SKIP_TIMES,
    WINDOW_SIZE,
)
from roadlens.sources.tables import read_pcs_log, read_table, read_vdp_log, table_path

SERIES_COLUMNS = ["trip_id", "timestamp", *SIGNALS]
PCS_SERIES_COLUMNS = SERIES_COLUMNS + [*ALARM_COLUMNS, "PCSALM_count"]
WINDOW_COLUMNS = [
    "new_trip_id",
    "timestamp",
    "trip_id",
    "group_trip_id",
    "label",
    "truth_label",
    "split",
    *SIGNALS,
    *DERIVED_FEATURES,
]
FLAT_COLUMNS = ["new_trip_id", "split", *FLAT_FEATURES, "label", "original_trip_id"]


@dataclass(frozen=True)
class WindowParams:
    """Settings of a training run: how windows are chosen, and how samples are cut from them."""

    window_size: int = WINDOW_SIZE
    skip_window_size: int = SKIP_WINDOW_SIZE
    num_negative_samples: int = NUM_NEGATIVE_SAMPLES
    test_share: float = TEST_SHARE
    seed: int = SEED
    skip_times: int = TRAIN_SKIP_TIMES
    seq_len: int = SEQ_LEN


DEFAULT_PARAMS = WindowParams()

# The stored stages in their order. Raise a stage's number when its code gives
# other rows: it and the stages after it are then built anew.
STAGE_VERSIONS = {"series": 1, "windows": 1, "samples": 1}


def versions_up_to(stage: str) -> list[int]:
    names = list(STAGE_VERSIONS)
    return [STAGE_VERSIONS[name] for name in names[: names.index(stage) + 1]]


# ---------------------------------------------------------------- series


def clean_series(raw: DataFrame, width_ms: int = 1000) -> DataFrame:
    """Raw readings to one row per (trip, second) holding some signal."""
    wanted = ["Hased_VIN", "TRIP_COUNT", "GPS_TimeStamp", *SIGNALS, *[c for c in ALARM_COLUMNS if c in raw.columns]]
    timed = parse_timestamps(trip_key(raw.select(*wanted)))
    series = drop_empty_rows(resample(timed, width_ms=width_ms))
    return series.select(*[c for c in PCS_SERIES_COLUMNS if c in series.columns])


def series_by_file(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """The clean series of a log, resampled file by file and then merged, so that a new file costs only its own readings."""
    wanted = ["Hased_VIN", "TRIP_COUNT", "GPS_TimeStamp", *SIGNALS]
    log = read_table(spark, data_dir, source)
    alarms = [c for c in ALARM_COLUMNS if c in log.columns]

    def states(readings: DataFrame) -> DataFrame:
        timed = parse_timestamps(trip_key(readings.select("source_file", *wanted, *alarms)))
        return second_states(timed, by=("source_file",))

    merged = store.staged_by_file(f"{source}_seconds", [table_path(data_dir, source), versions_up_to("series")], log, states)
    # Alarm columns that no file holds are no part of the series.
    held = read_pcs_log(spark, data_dir).columns if alarms else []
    series = drop_empty_rows(merge_states(merged.drop(*[c for c in alarms if c not in held])))
    return series.select(*[c for c in PCS_SERIES_COLUMNS if c in series.columns])


def _series_stage(spark: SparkSession, data_dir: str, name: str, source: str) -> DataFrame:
    fingerprint = store.input_fingerprint(spark, [table_path(data_dir, source)])
    return store.staged(spark, name, [fingerprint, versions_up_to("series")], lambda: series_by_file(spark, data_dir, source))


def base_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordinary-driving log as a clean 1 Hz series per trip (stored once)."""
    return _series_stage(spark, data_dir, "base_series", "vdp_log").select(*SERIES_COLUMNS)


def pcs_base_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alarm-capture log as a clean 1 Hz series per trip with alarm state (stored once)."""
    return _series_stage(spark, data_dir, "pcs_base_series", "pcs_log")


def keyed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary-driving readings keyed by trip; readings without vehicle or counter dropped."""
    return trip_key(read_vdp_log(spark, data_dir))


def parsed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary-driving readings with parsed times; unparseable times dropped."""
    return parse_timestamps(read_vdp_log(spark, data_dir)).select("Hased_VIN", "TRIP_COUNT", "timestamp")


def resampled_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 Hz buckets of every trip from first to last second, empty seconds as all-null rows."""
    raw = read_vdp_log(spark, data_dir).select("Hased_VIN", "TRIP_COUNT", "GPS_TimeStamp", *SIGNALS)
    buckets = resample(parse_timestamps(trip_key(raw)))
    return fill_gaps(buckets).select(*SERIES_COLUMNS)


def non_empty_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resampled seconds with at least one signal present."""
    return drop_empty_rows(resampled_with_gaps(spark, data_dir))


def alarm_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second alarm label of the alarm-capture series."""
    return alarm_label(pcs_base_series(spark, data_dir)).select("trip_id", "timestamp", "truth_label")


def alarm_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every second of the alarm-capture trips with an alarm (exactly 1) somewhere."""
    labelled = alarm_labels(spark, data_dir)
    alarmed = labelled.where(F.col("truth_label") == 1).select("trip_id").distinct()
    return labelled.join(alarmed, "trip_id", "left_semi").select("trip_id", "timestamp")


def tagged_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both series with source-tagged trip ids."""
    gen = tag_source(base_series(spark, data_dir), "gen")
    pcs = tag_source(pcs_base_series(spark, data_dir), "pcs")
    return gen.select("trip_id", "group_trip_id", "timestamp", "source").unionByName(
        pcs.select("trip_id", "group_trip_id", "timestamp", "source")
    )


def zero_filled_pcs_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_zero(pcs_base_series(spark, data_dir))


def tagged_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row numbers from 0 in time order within every tagged trip (block-wise per trip)."""
    gen = tag_source(base_series(spark, data_dir), "gen")
    pcs = tag_source(pcs_base_series(spark, data_dir), "pcs")
    both = gen.unionByName(pcs, allowMissingColumns=True)
    return driving_features_in_blocks(both, position="pos").select("trip_id", "timestamp", "pos")


def series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All driving features over the zero-filled ordinary-driving series."""
    filled = fill_zero(base_series(spark, data_dir))
    return driving_features_in_blocks(filled).select("trip_id", "timestamp", *SIGNALS, *DERIVED_FEATURES)


def turn_signal_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return one_hot_turn_signal(base_series(spark, data_dir)).select(
        "trip_id", "timestamp", "TNS_0", "TNS_1", "TNS_2", "TNS_3"
    )


# ---------------------------------------------------------------- windows


@dataclass
class WindowPlan:
    """The trip-level decisions of a labelled-window run, all lazy except two counts."""

    alarm_rows: DataFrame  # seconds of alarm-capture trips with an alarm: tagged, filled, labelled
    gen_rows: DataFrame  # seconds of balanced ordinary trips: tagged, filled
    kept_gen: DataFrame  # trip_id of balanced ordinary trips
    split: DataFrame  # trip_id, source, split
    params: WindowParams

    # Anchors need only counts of rows, so they come from aggregates.

    def positives(self) -> DataFrame:
        return positive_windows_by_time(self.alarm_rows, self.params.window_size, self.params.skip_window_size)

    def negatives(self) -> DataFrame:
        sizes = self.gen_rows.groupBy("trip_id").agg(F.count(F.lit(1)).alias("n"))
        return negative_windows(sizes, self.params.num_negative_samples, self.params.window_size, self.params.skip_window_size)


def plan_windows(gen_series: DataFrame, pcs_series: DataFrame, params: WindowParams = DEFAULT_PARAMS) -> WindowPlan:
    """Choose the trips and splits for labelled windows, on the trip table alone."""
    pcs = alarm_label(fill_zero(tag_source(pcs_series, "pcs")))
    gen = fill_zero(tag_source(gen_series, "gen"))
    alarm_trips = pcs.where(F.col("truth_label") == 1).select("trip_id").distinct()
    gen_trips = gen.select("trip_id").distinct()
    # Both trip counts in one job.
    tagged = alarm_trips.select(F.lit("pcs").alias("source")).unionByName(gen_trips.select(F.lit("gen").alias("source")))
    counts = {r["source"]: int(r["n"]) for r in tagged.groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}
    wanted = counts.get("pcs", 0)
    if wanted == 0:
        raise TooFewTripsError("the alarm-capture log has no trip with an alarm; no positive window can be cut")
    kept_gen = balance_trips(gen_trips, wanted, params.seed, available=counts.get("gen", 0))
    alarm_rows = pcs.join(alarm_trips, "trip_id", "left_semi")
    gen_rows = gen.join(kept_gen, "trip_id", "left_semi")
    trips = alarm_trips.withColumn("source", F.lit("pcs")).unionByName(kept_gen.withColumn("source", F.lit("gen")))
    split = stratified_split(trips, params.test_share, params.seed, counts={"pcs": wanted, "gen": wanted})
    return WindowPlan(alarm_rows, gen_rows, kept_gen, split, params)


def cut_windows(plan: WindowPlan, with_features: bool = True) -> DataFrame:
    """Rows of every chosen window, with its label and its trip's split."""
    anchors = plan.positives().unionByName(plan.negatives())
    rows = plan.alarm_rows.unionByName(plan.gen_rows, allowMissingColumns=True)
    cut = window_features(rows, anchors, with_features)
    return cut.join(plan.split.select("trip_id", "split"), "trip_id", "inner")


def _window_stage(spark: SparkSession, data_dir: str, params: WindowParams, with_features: bool) -> DataFrame:
    gen = base_series(spark, data_dir)
    pcs = pcs_base_series(spark, data_dir)
    fingerprint = store.input_fingerprint(spark, [table_path(data_dir, "vdp_log"), table_path(data_dir, "pcs_log")])
    depends_on = [fingerprint, params.__dict__, versions_up_to("windows")]
    name = "labelled_windows" if with_features else "signal_windows"
    if not with_features:
        # The windows do not depend on the features: a stored featured run
        # already holds every signal-only row.
        featured = store.stored(spark, "labelled_windows", depends_on)
        if featured is not None:
            return featured.drop(*DERIVED_FEATURES)

    return store.staged(spark, name, depends_on, lambda: _cut_rows(gen, pcs, params, with_features))


def _cut_rows(gen: DataFrame, pcs: DataFrame, params: WindowParams, with_features: bool = True) -> DataFrame:
    """Labelled windows of two clean series, with the internal ``pos`` and ``anchor`` columns."""
    features = DERIVED_FEATURES if with_features else ()
    ids = [c for c in WINDOW_COLUMNS if c not in (*SIGNALS, *DERIVED_FEATURES)]
    return cut_windows(plan_windows(gen, pcs, params), with_features).select(*ids, "pos", "anchor", *SIGNALS, *features)


def window_rows(
    spark: SparkSession, data_dir: str, params: WindowParams = DEFAULT_PARAMS, with_features: bool = True
) -> DataFrame:
    """Stored labelled-window rows, with the internal ``pos`` and ``anchor`` columns."""
    return _window_stage(spark, data_dir, params, with_features)


def labelled_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled, split windows from both logs, one row per (window, second)."""
    return window_rows(spark, data_dir).select(*WINDOW_COLUMNS)


def window_plan(spark: SparkSession, data_dir: str, params: WindowParams = DEFAULT_PARAMS) -> WindowPlan:
    return plan_windows(base_series(spark, data_dir), pcs_base_series(spark, data_dir), params)


def balanced_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_plan(spark, data_dir).kept_gen.select("trip_id")


def trip_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_plan(spark, data_dir).split


def positive_anchors(spark: SparkSession, data_dir: str, params: WindowParams = DEFAULT_PARAMS) -> DataFrame:
    """The window before each alarm trip's first alarm; needs the alarm-capture log alone."""
    pcs = alarm_label(fill_zero(tag_source(pcs_base_series(spark, data_dir), "pcs")))
    alarmed = pcs.where(F.col("truth_label") == 1).select("trip_id").distinct()
    return positive_windows_by_time(pcs.join(alarmed, "trip_id", "left_semi"), params.window_size, params.skip_window_size)


def negative_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_plan(spark, data_dir).negatives()


def window_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_rows(spark, data_dir).select("new_trip_id", "pos", "trip_id", "label")


def window_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_rows(spark, data_dir).select("new_trip_id", "trip_id", "split").distinct()


def stacked_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_rows(spark, data_dir).select("new_trip_id", "timestamp", "label", "truth_label")


def cut_window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return leakage_cut(labelled_windows(spark, data_dir), TRAIN_SKIP_TIMES).select("new_trip_id", "timestamp", "label")


def latest_window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    from roadlens.operators.windows import latest_rows

    return latest_rows(labelled_windows(spark, data_dir), SEQ_LEN).select("new_trip_id", "timestamp")


def flattened_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    flat = flatten_samples(labelled_windows(spark, data_dir), SEQ_LEN)
    return flat.select("new_trip_id", *FLAT_FEATURES, "label", "original_trip_id")


def sequenced_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    seq = sequence_samples(one_hot_turn_signal(labelled_windows(spark, data_dir)), SEQ_LEN)
    return seq.select("new_trip_id", "x", "label")


# ---------------------------------------------------------------- training sets


def flat_samples(windows: DataFrame, skip_times: int = TRAIN_SKIP_TIMES, seq_len: int = SEQ_LEN) -> DataFrame:
    """Leakage cut, zero fill and flattening of labelled windows."""
    cut = fill_zero(leakage_cut(windows, skip_times))
    return flatten_samples(cut, seq_len, carry=("split",)).select(*FLAT_COLUMNS)


def flat_sample_table(spark: SparkSession, data_dir: str, params: WindowParams = DEFAULT_PARAMS) -> DataFrame:
    """Flat, labelled, leakage-free samples of both splits (stored once)."""
    windows = window_rows(spark, data_dir, params)
    fingerprint = store.input_fingerprint(spark, [table_path(data_dir, "vdp_log"), table_path(data_dir, "pcs_log")])
    depends_on = [fingerprint, params.__dict__, versions_up_to("samples")]
    flat = store.staged(
        spark, "flat_training_set", depends_on, lambda: flat_samples(windows, params.skip_times, params.seq_len)
    )
    return flat.select(*FLAT_COLUMNS)


def flat_samples_of(vdp_readings: DataFrame, pcs_readings: DataFrame, params: WindowParams = DEFAULT_PARAMS) -> DataFrame:
    """Flat samples of both splits from readings laid out as the two log tables."""
    gen = store.checkpointed(clean_series(vdp_readings))
    pcs = store.checkpointed(clean_series(pcs_readings))
    windows = store.checkpointed(_cut_rows(gen, pcs, params))
    return store.checkpointed(flat_samples(windows, params.skip_times, params.seq_len))


def sequence_sample_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-length sequence samples with one-hot turn signal."""
    cut = fill_zero(leakage_cut(labelled_windows(spark, data_dir), TRAIN_SKIP_TIMES))
    seq = sequence_samples(one_hot_turn_signal(cut), SEQ_LEN, carry=("split",))
    return seq.select("new_trip_id", "split", "x", "label")


def pre_alarm_profile(spark: SparkSession, data_dir: str, params: WindowParams = DEFAULT_PARAMS) -> DataFrame:
    """One flat feature row per alarm trip describing the driving before its first alarm."""
    pcs = alarm_label(fill_zero(tag_source(pcs_base_series(spark, data_dir), "pcs")))
    alarmed = pcs.where(F.col("truth_label") == 1).select("trip_id").distinct()
    rows = pcs.join(alarmed, "trip_id", "left_semi")
    anchors = positive_windows_by_time(rows, params.window_size, params.skip_window_size)
    cut = fill_zero(leakage_cut(window_features(rows, anchors), TRAIN_SKIP_TIMES))
    flat = flatten_samples(cut, SEQ_LEN)
    return flat.select("new_trip_id", "original_trip_id", *FLAT_FEATURES, "label")
