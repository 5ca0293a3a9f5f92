"""Classifier jobs: minima, plain walks through trees, and hand-worked evaluations."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.operators import evaluation, logistic
from roadlens.operators.trees import tree_score
from roadlens.plans import models, telemetry
from roadlens.plans.requests import payload_features
from roadlens.schema import FLAT_FEATURES


def training_samples(spark, n=400):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(n, 2)) * [1, 50] + [3, -20]
    label = (x[:, 0] + x[:, 1] / 40 + draw.normal(size=n) > 4).astype(int)
    rows = [(i % 3, int(y), *map(float, v), 7.0) for i, (y, v) in enumerate(zip(label, x))]
    return rows, spark.createDataFrame(rows, "fold int, label int, a double, b double, constant double")


def test_fold_models_are_minima(spark):
    rows, samples = training_samples(spark)
    features = ["a", "b", "constant"]
    found = logistic.fit_folds(samples, features, folds=3)
    for m in found:
        kept = np.array([r for r in rows if r[0] != m.fold])
        y, x = kept[:, 1], kept[:, 2:]
        deviation = x.std(axis=0)
        x = np.column_stack([(x - x.mean(axis=0)) / np.where(deviation == 0, 1, deviation), np.ones(len(y))])
        weight = 1 / np.where(y == 1, y.sum(), len(y) - y.sum())
        p = 1 / (1 + np.exp(-x @ m.coefficients))
        gradient = x.T @ (weight * (p - y)) + 0.01 * m.coefficients * [1, 1, 1, 0]
        assert np.abs(gradient).max() < 1e-8
        scored = logistic.score(samples.where(F.col("fold") != m.fold).withColumn("fold", F.lit(m.fold)), found, features)
        assert np.allclose([r.score for r in scored.select("score").collect()], p)


def test_folds_without_both_classes_have_no_score(spark):
    samples = spark.createDataFrame([(0, 1, 1.0), (1, 0, 2.0), (1, 0, 3.0)], "fold int, label int, a double")
    found = logistic.fit_folds(samples, ["a"], folds=2)
    assert [m.usable for m in found] == [False, False]
    assert [r.score for r in logistic.score(samples, found, ["a"]).collect()] == [None] * 3


def test_tree_scores_equal_a_plain_walk(spark):
    draw, nodes = random.Random(2), []
    for tree in range(12):
        for node in range(31):
            inner = node < 15 and draw.random() < 0.9
            split = (draw.choice(["a", "b", "elsewhere"]), draw.uniform(-1, 1), 2 * node + 1, 2 * node + 2)
            nodes.append((tree, node, *(split if inner else (None,) * 4), None if inner or node == 20 else draw.uniform(-1, 1)))
    nodes = [n for n in nodes if n[:2] != (3, 2)] + nodes[:5]  # one child is missing, some rows are repeated
    by_place = {n[:2]: n for n in nodes}

    def walk(tree, row):
        node = by_place.get((tree, 0))
        while node and node[2] is not None:
            node = by_place.get((tree, node[4] if row.get(node[2], 0.0) < node[3] else node[5]))
        return (node[6] or 0.0) if node else 0.0

    rows = [{"a": draw.uniform(-1.2, 1.2), "b": draw.uniform(-1.2, 1.2)} for _ in range(200)]
    schema = "tree int, node int, feature string, threshold double, left int, right int, value double"
    table = spark.createDataFrame([(r["a"], r["b"]) for r in rows], "a double, b double")
    found = table.withColumn("score", tree_score(spark.createDataFrame(nodes, schema), ["a", "b"])).collect()
    assert [r.score for r in found] == pytest.approx([sum(walk(t, {"a": r.a, "b": r.b}) for t in range(12)) for r in found])
    none = table.withColumn("score", tree_score(spark.createDataFrame([], schema), ["a", "b"]))
    assert none.where("score <> 0").isEmpty()


def test_holdout_uses_the_threshold_of_out_of_fold_scores(spark):
    rows = [("m", 0, "val", f"v{i}", y, s) for i, (y, s) in enumerate([(0, 0.2), (0, 0.4), (1, 0.6), (1, 0.9)])]
    rows += [("m", f, "test", i, y, s + d) for f, d in ((0, -0.1), (1, 0.1)) for i, y, s in (("a", 1, 0.6), ("b", 0, 0.7), ("c", 0, 0.1), ("d", 1, 0.8))]
    rows += [("m", 0, "test", "a", 1, None), ("no_val", 0, "test", "a", 1, 0.5), ("no_val", 0, "test", "b", 0, 0.5)]
    table = spark.createDataFrame(rows, "model string, fold int, split string, sample_id string, y_true int, score double")
    found = {r["model"]: r for r in evaluation.holdout_evaluation(table).collect()}
    m = found["m"]
    assert (m.threshold, m.n, m.positives, m.accuracy, m.recall, m.roc_auc) == (0.6, 4, 2, 0.75, 1.0, 0.75)
    assert m.precision == pytest.approx(2 / 3)
    other = found["no_val"]
    assert (other.threshold, other.accuracy, other.n, other.positives, other.roc_auc) == (None, None, 2, 1, 0.5)


def test_cross_validated_scores(spark, medium_dir, out_dir):
    found = models.cross_validated_scores(spark, medium_dir, out_dir).toPandas()
    flat = telemetry.flat_sample_table(spark, medium_dir).toPandas()
    train, test = flat[flat.split == "train"], flat[flat.split == "test"]
    val = found[found.split == "val"]
    assert sorted(val.sample_id) == sorted(train.new_trip_id)
    assert sorted(found[found.split == "test"].sample_id) == sorted([*test.new_trip_id] * 5)
    folds = val.merge(train, left_on="sample_id", right_on="new_trip_id").groupby("original_trip_id").fold.agg(["nunique", "first"])
    assert (folds["nunique"] == 1).all() and folds["first"].value_counts().max() - len(folds) // 5 <= 1
    stored = spark.read.parquet(f"{out_dir}/models").toPandas()
    values, samples = flat.set_index("new_trip_id")[list(FLAT_FEATURES)], found.set_index("sample_id")
    for fold in range(5):
        model, own = stored[stored.fold == fold].set_index("feature"), samples[samples.fold == fold]
        terms = model.loc[list(FLAT_FEATURES)]
        z = ((values.loc[own.index] - terms["mean"]) / terms["std"] * terms["coef"]).sum(axis=1) + model.coef["(intercept)"]
        assert np.allclose(own.score, 1 / (1 + np.exp(-z)))


def test_trips_and_vehicles_cover_both_series(spark, small_dir):
    seconds = telemetry.base_series(spark, small_dir).count() + telemetry.pcs_base_series(spark, small_dir).count()
    trips, vehicles = models.score_trips(spark, small_dir).toPandas(), models.vehicle_behaviour(spark, small_dir).toPandas()
    alarms = telemetry.alarm_trip_rows(spark, small_dir).select("trip_id").distinct().count()
    assert trips.seconds.sum() == vehicles.seconds.sum() == seconds
    assert trips.alarm.sum() == vehicles.alarm_trips.sum() == alarms
    assert len(trips) == vehicles.trips.sum() and vehicles.vehicle.is_unique
    speed = telemetry.series_features(spark, small_dir).select("SP1", "lc_count").union(
        telemetry.driving_features_in_blocks(telemetry.zero_filled_pcs_series(spark, small_dir)).select("SP1", "lc_count")
    ).toPandas()
    assert (vehicles.SP1 * vehicles.seconds).sum() == pytest.approx(speed.SP1.sum())


def test_serving_skew(spark, small_dir):
    found = models.serving_skew(spark, small_dir).toPandas().set_index("feature")
    flat = telemetry.flat_sample_table(spark, small_dir).toPandas()
    served = payload_features(spark, small_dir).where("error IS NULL").toPandas()
    served = np.array(served.features.tolist())
    assert list(found.index.sort_values()) == sorted(FLAT_FEATURES)
    for i, name in enumerate(FLAT_FEATURES):
        row, deviation = found.loc[name], flat[name].std(ddof=0)
        assert (row.trained_n, row.served_n) == (len(flat), len(served))
        assert row["shift"] == pytest.approx((served[:, i].mean() - flat[name].mean()) / (deviation or 1), abs=1e-9)


def share_right(positives, negatives):
    """ROC AUC by comparing every positive with every negative."""
    if not positives or not negatives:
        return None
    return sum((p > n) + (p == n) / 2 for p in positives for n in negatives) / len(positives) / len(negatives)


def test_model_comparison(spark):
    draw, rows = random.Random(4), []
    for i in range(60):
        rows += [(m, f, "val", str(i), i % 3 // 2, draw.randrange(8) / 8) for m in "abc" for f in (0, 1) if (m, i % 5) != ("c", 0)]
    rows += [("a", 0, "test", "0", 1, 0.1), ("a", 0, "val", "x", 1, None), ("alone", 0, "val", "y", 1, 0.5)]
    table = spark.createDataFrame(rows, "model string, fold int, split string, sample_id string, y_true int, score double")
    found = {(r.model_a, r.model_b): r for r in evaluation.compare_models(table).collect()}
    assert set(found) == {("a", "b"), ("a", "c"), ("b", "c")}
    means = {(m, str(i)): np.mean([r[5] for r in rows if r[0] == m and r[3] == str(i) and r[2] == "val"]) for m in "abc" for i in range(60) if (m, i % 5) != ("c", 0)}
    for pair, row in found.items():
        ids = [str(i) for i in range(60) if all((m, str(i)) in means for m in pair)]
        classes = [[i for i in ids if int(i) % 3 // 2 == y] for y in (1, 0)]
        score = lambda m, y: [means[m, i] for i in classes[1 - y]]
        auc = [share_right(score(m, 1), score(m, 0)) for m in pair]
        places = lambda m: ([share_right([p], score(m, 0)) for p in score(m, 1)], [share_right(score(m, 1), [n]) for n in score(m, 0)])
        spread = [np.var(np.subtract(x, y), ddof=1) / len(x) for x, y in zip(places(pair[0]), places(pair[1]))]
        assert (row.positives, row.negatives) == tuple(map(len, classes))
        assert [row.auc_a, row.auc_b, row.difference, row.se] == pytest.approx([*auc, auc[0] - auc[1], sum(spread) ** 0.5])


def test_leakage_by_cut(spark, small_dir):
    found = models.leakage_by_cut(spark, small_dir).toPandas().set_index(["rows_cut", "feature"])
    windows = telemetry.labelled_windows(spark, small_dir).toPandas().fillna(0).sort_values("timestamp")
    assert len(found) == 12 * len(FLAT_FEATURES)
    for cut in (0, 5, 11):
        flat = [(w.label.max(), w.iloc[: len(w) - cut].tail(30)[list(FLAT_FEATURES)].astype(float).mean().round(6)) for _, w in windows.groupby("new_trip_id")]
        for feature in FLAT_FEATURES:
            positives, negatives = ([v[feature] for label, v in flat if label == y] for y in (1, 0))
            row = found.loc[cut, feature]
            assert (row.positives, row.negatives) == (len(positives), len(negatives))
            assert row.roc_auc == pytest.approx(share_right(positives, negatives), abs=0.01)  # means may round apart


def test_warnings_by_level(spark):
    start, draw = dt.datetime(2025, 1, 1), random.Random(9)
    at = lambda i: start + dt.timedelta(seconds=400 * i)  # over several blocks of hours
    trips = {t: [draw.choice([0.1, 0.2, 0.5, 0.9]) if draw.random() < 0.3 else 0.0 for _ in range(150)] for t in "pqr"}
    ordinary = spark.createDataFrame([(t, at(i), s) for t, x in trips.items() for i, s in enumerate(x)], "trip_id string, timestamp timestamp_ntz, score double")
    scores = {"early": {5: 1.0, 8: 1.0}, "late": {35: 1.0}, "never": {}}
    windows = [(w, at(i), i, 40, x.get(i, 0.0)) for w, x in scores.items() for i in range(41)]
    before = spark.createDataFrame(windows, "new_trip_id string, timestamp timestamp_ntz, pos int, anchor int, score double")
    found = {r.false_per_mille: r for r in models.warnings_by_level(ordinary, before).collect()}
    every = [s for x in trips.values() for s in x]
    for f, row in found.items():
        level = min(s for s in every if sum(x > s for x in every) * 1000 <= f * len(every))
        runs = sum(s > level and not (i and x[i - 1] > level) for x in trips.values() for i, s in enumerate(x))
        assert (row.level, row.false_warnings, row.gen_rows) == (level, runs, len(every))
        assert (row.alarms, row.warned, row.mean_lead) == (3, 1, 35 * 400)
    assert sorted(found) == [1, 10, 100]
    (none, *_) = models.warnings_by_level(ordinary.limit(0), before).collect()
    assert (none.level, none.alarms, none.warned, none.mean_lead, none.false_warnings, none.gen_rows) == (None, 3, None, None, None, 0)


def test_early_warning_counts_every_alarm(spark, small_dir):
    found = models.early_warning(spark, small_dir).orderBy("false_per_mille").collect()
    assert {r.alarms for r in found} == {telemetry.positive_anchors(spark, small_dir).count()}
    assert {r.gen_rows for r in found} == {telemetry.base_series(spark, small_dir).count()}
    assert [r.warned for r in found] == sorted(r.warned for r in found)
