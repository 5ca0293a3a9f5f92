"""Classifier jobs: cross-validated training, scoring of all driving, and
how served features differ from trained ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens import store
from roadlens.functions.columns import floor_to_bucket, md5_order, seconds_between
from roadlens.operators import logistic
from roadlens.operators.clean import alarm_label, fill_zero, tag_source
from roadlens.operators.evaluation import roc_auc, score_chunk
from roadlens.operators.features import BLOCK_SECONDS, window_features
from roadlens.operators.ordering import default_chunks, global_rank, hash_chunk, running_totals
from roadlens.operators.payload import payload_features
from roadlens.operators.trees import tree_score
from roadlens.plans import telemetry as tm
from roadlens.schema import FLAT_FEATURES, SEED, SEQ_LEN, SIGNALS, TRAIN_SKIP_TIMES
from roadlens.sources.tables import read_tree_nodes, read_window_requests

FOLDS = 5
PREDICTION_COLUMNS = ["model", "fold", "split", "sample_id", "y_true", "score"]


def dealt_folds(samples: DataFrame, key: str = "original_trip_id", folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """``samples`` with ``fold``: those of one trip together, and the trips dealt out evenly in a random order."""
    trips = samples.select(key).distinct().withColumn("_draw", md5_order(f"{seed}:fold:", F.col(key)))
    ranked = global_rank(trips, [], ["_draw", key], chunk=hash_chunk("_draw", default_chunks(trips)))
    return samples.join(ranked.select(key, F.pmod(F.col("rank") - 1, F.lit(folds)).cast("int").alias("fold")), key)


def cross_validated_scores(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Out-of-fold scores of the training samples, and every fold model's scores of the test samples.

    The scores are written in the layout of the predictions table to ``scores/`` of ``output_dir`` (a fresh
    folder under the shared one by default), and each fold's coefficients and scaling to ``models/``.
    """
    out = output_dir or store.fresh_output_folder(spark, "cross_validated_scores")
    features, flat = list(FLAT_FEATURES), tm.flat_sample_table(spark, data_dir)
    train = store.checkpointed(dealt_folds(flat.where("split = 'train'")))
    models = logistic.fit_folds(train, features, FOLDS)
    logistic.model_table(spark, models, features).coalesce(1).write.parquet(f"{out}/models")
    test = flat.where("split = 'test'").withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(FOLDS - 1))))
    both = train.withColumn("split", F.lit("val")).unionByName(test)
    named = {"model": F.lit("logreg"), "sample_id": F.col("new_trip_id"), "y_true": F.col("label").cast("int")}
    logistic.score(both, models, features).withColumns(named).select(*PREDICTION_COLUMNS).write.parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def _scored_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every second of both logs with the tree ensemble's ``score``."""
    score = tree_score(read_tree_nodes(spark, data_dir), list(SIGNALS))
    gen = fill_zero(tag_source(tm.base_series(spark, data_dir), "gen")).withColumn("truth_label", F.lit(0.0))
    pcs = alarm_label(fill_zero(tag_source(tm.pcs_base_series(spark, data_dir), "pcs")))
    columns = ["trip_id", "source", "timestamp", "truth_label", *SIGNALS]
    return gen.select(*columns).unionByName(pcs.select(*columns)).withColumn("score", score)


def score_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and highest score of the tree ensemble over every trip of both logs, and whether it raised an alarm."""
    rows = _scored_seconds(spark, data_dir)
    return rows.groupBy("trip_id", "source").agg(
        F.count("*").alias("seconds"),
        F.avg("score").alias("mean_score"),
        F.max("score").alias("max_score"),
        F.max(F.when(F.col("truth_label") == 1, 1).otherwise(0)).alias("alarm"),
    )


def _feature_statistics(rows: DataFrame, side: str) -> DataFrame:
    """Count, mean and deviation of each flat feature, from rows of ``features`` in their order."""
    named = F.transform(F.lit(list(FLAT_FEATURES)), lambda name, i: F.struct(name.alias("feature"), F.get("features", i).alias("value")))
    return rows.select(F.inline(named)).groupBy("feature").agg(
        F.count("*").alias(f"{side}_n"), F.avg("value").alias(f"{side}_mean"), F.stddev_pop("value").alias(f"{side}_sd")
    )


def serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature served for posted windows lies from the training samples, in their deviations."""
    flat = tm.flat_sample_table(spark, data_dir).select(F.array(*FLAT_FEATURES).alias("features"))
    served = payload_features(read_window_requests(spark, data_dir)).where("error IS NULL")
    names = spark.createDataFrame([(f,) for f in FLAT_FEATURES], "feature string")
    both = names.join(_feature_statistics(flat, "trained"), "feature", "left").join(_feature_statistics(served, "served"), "feature", "left")
    unit = F.when(F.col("trained_sd") == 0, 1.0).otherwise(F.col("trained_sd"))
    return both.fillna(0, ["trained_n", "served_n"]).select(
        "feature", "trained_n", "served_n", "trained_mean", "trained_sd", "served_mean", "served_sd",
        ((F.col("served_mean") - F.col("trained_mean")) / unit).alias("shift"),
    )


BEHAVIOUR = [
    "SP1", "avg_sudden_acceleration_count", "avg_harsh_break_count", "lc_count", "lane_change_behavior_flag", "unsteady_driving_flag",
]


def vehicle_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's trips, alarms and mean driving behaviour over all its seconds in both logs."""
    gen = fill_zero(tag_source(tm.base_series(spark, data_dir), "gen"))
    pcs = alarm_label(fill_zero(tag_source(tm.pcs_base_series(spark, data_dir), "pcs")))
    rows = tm.driving_features_in_blocks(gen.unionByName(pcs, allowMissingColumns=True))
    # By trip first, so that a vehicle with very many seconds is one row per trip in the second step.
    trips = rows.groupBy("group_trip_id", "trip_id").agg(
        F.count("*").alias("seconds"),
        F.max(F.when(F.col("truth_label") == 1, 1).otherwise(0)).alias("alarm"),
        *[f(c).alias(f"{c}_{name}") for c in BEHAVIOUR for name, f in (("sum", F.sum), ("n", F.count))],
    )
    vehicle = F.regexp_extract("group_trip_id", r"(?s)^(.*)_[^_]*$", 1)  # a trip's id ends with its counter
    return trips.groupBy(vehicle.alias("vehicle")).agg(
        F.count("*").alias("trips"),
        F.sum("seconds").alias("seconds"),
        F.sum("alarm").alias("alarm_trips"),
        *[F.try_divide(F.sum(f"{c}_sum"), F.sum(f"{c}_n")).alias(c) for c in BEHAVIOUR],
    )


def leakage_by_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each flat feature alone tells the labels apart, by the number of rows cut from the windows' ends."""
    return feature_separation(tm.labelled_windows(spark, data_dir))


def feature_separation(windows: DataFrame, most_cut: int = TRAIN_SKIP_TIMES + 1, seq_len: int = SEQ_LEN) -> DataFrame:
    """ROC AUC of each flat feature of labelled ``windows``, after 0 to ``most_cut`` rows are cut."""
    from_end = F.row_number().over(Window.partitionBy("new_trip_id").orderBy(F.col("timestamp").desc()))
    # A row counts for every cut that leaves it among the last rows of its window.
    cuts = F.filter(F.sequence(F.lit(0), F.lit(most_cut)), lambda cut: F.col("_from_end").between(cut + 1, cut + seq_len))
    rows = fill_zero(windows).withColumn("_from_end", from_end).withColumn("rows_cut", F.explode(cuts))
    means = [F.struct(F.lit(f).alias("feature"), F.round(F.avg(F.col(f).cast("double")), 6).alias("score")) for f in FLAT_FEATURES]
    flat = rows.groupBy("new_trip_id", "rows_cut").agg(F.max("label").alias("y_true"), F.array(*means).alias("values"))
    return roc_auc(flat.select("rows_cut", "y_true", F.inline("values")), ("rows_cut", "feature"))


def early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many alarms the tree ensemble's score announces, how early, and how many false warnings that costs."""
    scored = _scored_seconds(spark, data_dir).withColumn("score", F.round("score", 6))
    scored = scored.select("trip_id", "source", "timestamp", "SP1", "score")
    anchors = tm.positive_anchors(spark, data_dir)
    before_alarms = window_features(scored.where("source = 'pcs'"), anchors, with_features=False)
    return warnings_by_level(scored.where("source = 'gen'"), before_alarms)


def warnings_by_level(ordinary: DataFrame, before_alarms: DataFrame, per_mille: tuple[int, ...] = (100, 10, 1)) -> DataFrame:
    """Alarms announced and false warnings given, at levels that few of the ``ordinary`` seconds exceed.

    ``before_alarms`` holds each alarm's window up to the alarm at ``anchor``. Rows too
    close to the alarm, which training leaves out, don't count as a warning.
    """
    spark = ordinary.sparkSession
    ordinary = store.checkpointed(ordinary)
    counts = store.checkpointed(ordinary.groupBy("score").agg(F.count("*").alias("n")))
    higher = running_totals(counts, [], [F.col("score").desc()], ["n"], chunk=score_chunk(counts))
    n = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    within = [F.min(F.when(F.col("before_n") * 1000 <= f * n, F.col("score"))) for f in per_mille]
    levels = [*zip(per_mille, higher.agg(*within).first())]
    schema = "array<struct<false_per_mille:int,level:double>>"
    at_levels = F.inline(F.array(*[F.struct(F.lit(f), F.lit(level).cast("double")) for f, level in levels]).cast(schema))

    warns = F.col("score") > F.col("level")
    usable = F.col("pos") < F.col("anchor") - TRAIN_SKIP_TIMES
    alarms = before_alarms.select("*", at_levels).groupBy("false_per_mille", "new_trip_id").agg(
        F.max("timestamp").alias("alarm"), F.min(F.when(warns & usable, F.col("timestamp"))).alias("first")
    )
    announced = alarms.groupBy("false_per_mille").agg(
        F.count("*").alias("alarms"), F.count("first").alias("warned"), F.avg(seconds_between(F.col("first"), F.col("alarm"))).alias("mean_lead")
    )

    # Runs of warnings are counted in blocks of hours; one that goes on in the trip's next block counts once.
    block = ["false_per_mille", "trip_id", "_block"]
    blocked = ordinary.select("*", at_levels).select(*block[:2], "timestamp", floor_to_bucket("timestamp", BLOCK_SECONDS * 1000).alias("_block"), warns.alias("warns"))
    starts = F.col("warns") & ~F.lag("warns", 1, False).over(Window.partitionBy(*block).orderBy("timestamp"))
    blocks = blocked.withColumn("starts", starts).groupBy(*block).agg(
        F.count_if("starts").alias("runs"), F.min_by("warns", "timestamp").alias("first"), F.max_by("warns", "timestamp").alias("last")
    )
    goes_on = F.col("first") & F.lag("last", 1, False).over(Window.partitionBy(*block[:2]).orderBy("_block"))
    false = blocks.withColumn("runs", F.col("runs") - goes_on.cast("int")).groupBy("false_per_mille").agg(F.sum("runs").alias("false_warnings"))

    table = spark.createDataFrame(levels, "false_per_mille int, level double")
    found = table.join(announced, "false_per_mille", "left").join(false, "false_per_mille", "left")
    known = lambda c: F.when(F.col("level").isNotNull(), F.col(c)).alias(c)
    return found.select(
        "false_per_mille", "level", F.coalesce("alarms", F.lit(0)).cast("long").alias("alarms"),
        F.when(F.col("level").isNotNull(), F.coalesce("warned", F.lit(0))).cast("long").alias("warned"),
        known("mean_lead"), known("false_warnings"), F.lit(n).cast("long").alias("gen_rows"),
    )
