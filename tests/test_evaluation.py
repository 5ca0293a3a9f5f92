"""Evaluation on small hand-made score tables, ties and one-class groups included."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from roadlens.operators import evaluation as ev

SCHEMA = "model string, fold int, split string, sample_id string, y_true int, score double"


def preds(spark, labels, scores, model="m", fold=0, split="val"):
    rows = [(model, fold, split, f"s{i}", y, s) for i, (y, s) in enumerate(zip(labels, scores))]
    return spark.createDataFrame(rows, SCHEMA)


def brute_auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y != 1]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_auc_example(spark):
    row = ev.roc_auc(preds(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])).first()
    assert row["roc_auc"] == pytest.approx(0.75)
    assert (row["positives"], row["negatives"]) == (2, 2)


def test_auc_with_ties_matches_pair_count(spark):
    rnd = random.Random(7)
    labels = [rnd.randint(0, 1) for _ in range(300)]
    scores = [round(rnd.random(), 1) for _ in range(300)]
    row = ev.roc_auc(preds(spark, labels, scores)).first()
    assert row["roc_auc"] == pytest.approx(brute_auc(labels, scores))


def test_auc_is_null_with_one_class(spark):
    assert ev.roc_auc(preds(spark, [1, 1], [0.2, 0.9])).first()["roc_auc"] is None


def test_best_f1_example(spark):
    row = ev.best_f1_threshold(preds(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])).first()
    assert row["threshold"] == pytest.approx(0.35)
    assert row["f1"] == pytest.approx(0.8, abs=1e-6)


def test_best_f1_brute_force(spark):
    rnd = random.Random(3)
    labels = [rnd.randint(0, 1) for _ in range(200)]
    scores = [round(rnd.random(), 2) for _ in range(200)]
    P = sum(labels)
    best = None
    full = max(t for t in set(scores) if sum(1 for y, s in zip(labels, scores) if y == 1 and s >= t) == P)
    for t in sorted(set(scores)):
        if t < full:
            continue
        tp = sum(1 for y, s in zip(labels, scores) if y == 1 and s >= t)
        fp = sum(1 for y, s in zip(labels, scores) if y == 0 and s >= t)
        p, r = tp / (tp + fp), tp / P
        f1 = 2 * p * r / (p + r + 1e-8)
        if best is None or f1 > best[1] + 1e-15:
            best = (t, f1)
    row = ev.best_f1_threshold(preds(spark, labels, scores)).first()
    assert row["threshold"] == pytest.approx(best[0])
    assert row["f1"] == pytest.approx(best[1])


def test_best_f1_without_positive_is_null(spark):
    row = ev.best_f1_threshold(preds(spark, [0, 0], [0.3, 0.6])).first()
    assert row["threshold"] is None and row["f1"] is None


def test_confusion_cells_always_four(spark):
    out = ev.confusion_matrix(preds(spark, [1, 1], [0.7, 0.9])).orderBy("y_true", "y_pred").collect()
    assert [(r["y_true"], r["y_pred"], r["n"]) for r in out] == [(0, 0, 0), (0, 1, 0), (1, 0, 0), (1, 1, 2)]


def test_metrics_zero_denominators(spark):
    row = ev.binary_metrics(preds(spark, [0, 0], [0.1, 0.2])).first()
    assert (row["precision"], row["recall"], row["f1"], row["mcc"]) == (0.0, 0.0, 0.0, 0.0)
    assert row["accuracy"] == 1.0


def test_null_scores_left_out_and_repeats_counted(spark):
    rows = [("m", 0, "val", "a", 1, 0.9), ("m", 0, "val", "a", 1, 0.9), ("m", 0, "val", "b", 0, None)]
    row = ev.binary_metrics(spark.createDataFrame(rows, SCHEMA)).first()
    assert row["n"] == 2


def test_roc_curve_drops_collinear_points(spark):
    out = ev.roc_curve(preds(spark, [1, 1, 1, 0], [0.9, 0.8, 0.7, 0.1])).orderBy("point").collect()
    assert [(r["fpr"], r["tpr"]) for r in out] == [(0.0, 0.0), (0.0, 1 / 3), (0.0, 1.0), (1.0, 1.0)]
    assert out[0]["threshold"] is None


def test_classification_report_rows(spark):
    out = {r["row"]: r for r in ev.classification_report(preds(spark, [0, 0, 1, 1], [0.1, 0.6, 0.7, 0.2])).collect()}
    assert set(out) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
    assert out["accuracy"]["f1"] == pytest.approx(0.5) and out["accuracy"]["precision"] is None
    assert out["1"]["support"] == 2 and out["weighted avg"]["support"] == 4


def test_score_chunks_are_even_for_skewed_scores(spark):
    scores = [k / 100_000 for k in range(990)] + [0.5 + k / 100 for k in range(9)] + [float("inf")]
    counts = spark.createDataFrame([(x,) for x in scores], "score double")
    chunks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = counts.withColumn("chunk", ev.score_chunk(counts))
    sizes = [r["count"] for r in placed.groupBy("chunk").count().collect()]
    assert max(sizes) <= 2 * len(scores) / chunks
    in_order = [r["chunk"] for r in placed.orderBy(F.col("score").desc()).collect()]
    assert in_order == sorted(in_order)
    assert counts.where("score < 0").select(ev.score_chunk(counts.where("score < 0"))).count() == 0
