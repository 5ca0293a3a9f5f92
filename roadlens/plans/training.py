"""Training-set jobs: flat, sequence and time-series samples, their files,
scaling, class balance and the run manifest.

All start from the stored labelled windows, so the raw logs are read and
resampled once per input, whatever number of jobs follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens import store
from roadlens.operators.clean import fill_zero, require_columns
from roadlens.operators.evaluation import class_balance
from roadlens.operators.sampling import class_weights as weights_of
from roadlens.operators.sampling import weighted_resample as resample_of
from roadlens.operators.scaling import standardize as scale_flat
from roadlens.operators.scaling import standardize_sequences as scale_sequences
from roadlens.operators.windows import leakage_cut
from roadlens.plans import telemetry as tm
from roadlens.schema import DERIVED_FEATURES, FLAT_FEATURES, MODEL_INPUT_SKIP_TIMES, SIGNALS, TRAIN_SKIP_TIMES
from roadlens.sinks import files
from roadlens.sources import raw_logs

FLAT_FILE_COLUMNS = [*FLAT_FEATURES, "label", "original_trip_id"]
TIMESERIES_COLUMNS = ["split", "new_trip_id", "row", "timestamp", *SIGNALS, "label"]
TIMESERIES_FILE_COLUMNS = ["timestamp", *SIGNALS, "label"]

# Runs from raw files keep up to ten windows of each ordinary trip.
RAW_RUN_PARAMS = tm.WindowParams(num_negative_samples=10)


def flat_training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, params: tm.WindowParams = tm.DEFAULT_PARAMS
) -> DataFrame:
    """Flagship job: both raw logs to flat, labelled training and test samples.

    Writes ``training/`` and ``testing/`` as sized CSV parts and the run
    manifest into ``output_dir`` (a fresh folder under the shared folder
    by default), and returns the samples with their ids and splits.
    """
    flat = tm.flat_sample_table(spark, data_dir, params)
    return _write_flat(flat, output_dir or store.fresh_output_folder(spark, "flat_training_set"))


def _write_flat(flat: DataFrame, output_dir: str) -> DataFrame:
    sizes = files.split_line_sizes(flat, FLAT_FILE_COLUMNS)
    if not sizes:
        raise ValueError("the labelled windows produced no sample; nothing to write")
    files.write_split_parts(flat, output_dir, FLAT_FILE_COLUMNS, sizes=sizes)
    files.write_manifest(files.run_manifest(flat), output_dir)
    return flat


def raw_files_training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, params: tm.WindowParams = RAW_RUN_PARAMS
) -> DataFrame:
    """:func:`flat_training_set` from the logger files in the ``raw_files`` table."""
    uploaded = raw_logs.uploaded_files(spark, data_dir, raw_logs.LOG_FOLDERS)
    return training_set_from_files(uploaded, output_dir, params)


def training_set_from_files(
    logger_files: DataFrame, output_dir: str | None = None, params: tm.WindowParams = RAW_RUN_PARAMS
) -> DataFrame:
    """:func:`flat_training_set` from compressed logger files, such as ``raw_logs.folder_files`` finds.

    Damaged files are skipped whole and listed, with the reason, in
    ``skipped_files/`` of ``output_dir``.
    """
    spark = logger_files.sparkSession
    out = output_dir or store.fresh_output_folder(spark, "raw_files_training_set")
    lines = store.checkpointed(raw_logs.read_lines(logger_files))
    raw_logs.skipped_files(lines).coalesce(1).write.json(f"{out}/skipped_files")
    vdp, pcs = (raw_logs.file_readings(lines, name) for name in ("vdp", "pcs"))
    return _write_flat(tm.flat_samples_of(vdp, pcs, params), out)


def write_sized_csv(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write each split of the flat samples as sized CSV parts; one report row per split."""
    flat = tm.flat_sample_table(spark, data_dir)
    out = output_dir or store.fresh_output_folder(spark, "sized_csv")
    report = files.write_split_parts(flat, out, FLAT_FILE_COLUMNS)
    return spark.createDataFrame(
        [(r["split"], r["rows"], r["part_rows"], r["parts"]) for r in report],
        "split string, rows bigint, part_rows bigint, parts int",
    )


def dataset_check(
    spark: SparkSession, data_dir: str, statuses: dict[str, int] | None = None, output_dir: str | None = None
) -> DataFrame:
    """The run manifest of the flat training set: whether samples exist and all flags are set.

    It is also written as JSON to ``output_dir``, by default a fresh folder under the shared one.
    """
    manifest = files.run_manifest(tm.flat_sample_table(spark, data_dir), statuses)
    files.write_manifest(manifest, output_dir or store.fresh_output_folder(spark, "dataset_check"))
    return manifest.select("version", "action", "prepared_samples", "check")


def _export(windows: DataFrame, output_dir: str | None, spark: SparkSession, name: str) -> DataFrame:
    """Cut, zero-fill and lay the windows end to end; write them per split with a manifest."""
    cut = fill_zero(leakage_cut(windows, TRAIN_SKIP_TIMES), list(SIGNALS))
    laid = files.lay_end_to_end(cut).withColumn("timestamp", F.col("clock_ms"))
    result = laid.select(*TIMESERIES_COLUMNS)
    out = output_dir or store.fresh_output_folder(spark, name)
    files.write_timeseries(result, out, TIMESERIES_FILE_COLUMNS)
    files.write_manifest(files.run_manifest(result), out)
    return result


def timeseries_training_set(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Signal-only windows of both logs, cut and laid end to end per split
    with a millisecond clock, written as one CSV folder per split."""
    windows = tm.window_rows(spark, data_dir, with_features=False)
    return _export(windows, output_dir, spark, "timeseries_training_set")


def export_timeseries(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The labelled windows' signals, cut and laid end to end per split, written per split."""
    windows = tm.window_rows(spark, data_dir).select("new_trip_id", "timestamp", "trip_id", "label", "split", "anchor", *SIGNALS)
    return _export(windows, output_dir, spark, "export_timeseries")


def sequence_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-length, left-padded sequences of 26 features per window."""
    return tm.sequence_sample_table(spark, data_dir)


def standardize(spark: SparkSession, data_dir: str, stats_dir: str | None = None) -> DataFrame:
    """Flat samples z-scored with train-only statistics; the statistics are stored."""
    flat = tm.flat_sample_table(spark, data_dir).select("new_trip_id", "split", *FLAT_FEATURES)
    scaled, stats = scale_flat(flat)
    stats.write.mode("overwrite").parquet(stats_dir or store.fresh_output_folder(spark, "flat_scaling"))
    return scaled.select("new_trip_id", "split", *FLAT_FEATURES)


def standardize_sequences(spark: SparkSession, data_dir: str, stats_dir: str | None = None) -> DataFrame:
    """Sequence samples z-scored per feature with train-only statistics; the statistics are stored."""
    seq = tm.sequence_sample_table(spark, data_dir).select("new_trip_id", "split", "x")
    scaled, stats = scale_sequences(seq)
    stats.write.mode("overwrite").parquet(stats_dir or store.fresh_output_folder(spark, "sequence_scaling"))
    return scaled.select("new_trip_id", "split", "x")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negatives, positives, total and positive share per split."""
    return class_balance(tm.flat_sample_table(spark, data_dir), ["split"], "label")


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return tm.flat_sample_table(spark, data_dir).where(F.col("split") == "train")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse-count weight of each class of the training samples."""
    w = weights_of(_train(spark, data_dir))
    return w.select(F.col("label").cast("int"), F.col("n").cast("long"), F.col("weight").cast("double"))


def weighted_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A class-balanced draw with replacement of as many training samples as there are."""
    return resample_of(_train(spark, data_dir))


STAGE_REQUIREMENTS = {
    "base_series": tm.SERIES_COLUMNS,
    "pcs_base_series": tm.PCS_SERIES_COLUMNS,
    "labelled_windows": tm.WINDOW_COLUMNS,
}


def load_stage(table: DataFrame, required, stage: str) -> DataFrame:
    """A stored stage with only the ``required`` columns; fails naming any that are missing."""
    require_columns(table, required, f"stored stage '{stage}'")
    return table.select(*required)


def stage_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the two series and the labelled windows, skipping stored ones; report their row counts."""
    stages = [
        ("base_series", lambda: tm.base_series(spark, data_dir)),
        ("pcs_base_series", lambda: tm.pcs_base_series(spark, data_dir)),
        ("labelled_windows", lambda: tm.labelled_windows(spark, data_dir)),
    ]
    counts = []
    for name, load in stages:
        table = load_stage(load(), STAGE_REQUIREMENTS[name], name)
        counts.append((name, table.count()))
    return spark.createDataFrame(counts, "stage string, rows bigint")


LOADED_COLUMNS = ["new_trip_id", "timestamp", "split", "label", *SIGNALS, *DERIVED_FEATURES]


def model_input(windows: DataFrame, skip_times: int = MODEL_INPUT_SKIP_TIMES) -> DataFrame:
    """Window rows as a model reads them: each window's last ``skip_times + 1``
    rows cut, nulls as 0, the turn signal as an integer."""
    cut = fill_zero(leakage_cut(windows, skip_times))
    return cut.withColumn("TNS", F.col("TNS").try_cast("int"))


def load_split_files(
    spark: SparkSession,
    train_path: str,
    test_path: str | None = None,
    val_path: str | None = None,
    skip_times: int = MODEL_INPUT_SKIP_TIMES,
) -> DataFrame:
    """Stored window tables, one Parquet path per split (validation and test
    optional), stacked by column name with a ``split`` column and prepared
    as :func:`model_input` does. Each path must hold the window columns."""
    parts = []
    for split, path in (("train", train_path), ("val", val_path), ("test", test_path)):
        if path is None:
            continue
        table = spark.read.parquet(path)
        required = [c for c in LOADED_COLUMNS if c != "split"]
        parts.append(load_stage(table, required, f"{split} windows").withColumn("split", F.lit(split)))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return model_input(stacked, skip_times).select(*LOADED_COLUMNS)


def load_sample_splits(spark: SparkSession, data_dir: str, skip_times: int = MODEL_INPUT_SKIP_TIMES) -> DataFrame:
    """Stored labelled windows for model input: last ``skip_times + 1`` rows of
    each window cut, nulls as 0, turn signal as an integer; split kept."""
    windows = load_stage(tm.labelled_windows(spark, data_dir), LOADED_COLUMNS, "labelled_windows")
    return model_input(windows, skip_times).select(*LOADED_COLUMNS)
