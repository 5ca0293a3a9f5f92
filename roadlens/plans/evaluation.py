"""Evaluation jobs over the stored classifier predictions.

Every job groups by (model, fold, split). Counts are partial aggregates
combined map-side; curve-based metrics collapse scores to per-score class
counts first and then use distributed running totals, so no group is ever
sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens import store
from roadlens.operators import evaluation as ev
from roadlens.sources.tables import read_predictions


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_predictions(spark, data_dir)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (true, predicted) class at threshold 0.5, empty cells included."""
    return ev.confusion_matrix(_predictions(spark, data_dir))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and MCC at threshold 0.5."""
    return ev.binary_metrics(_predictions(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support."""
    return ev.classification_report(_predictions(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points, from (0, 0) down the distinct scores."""
    return ev.roc_curve(_predictions(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve, ties counting half."""
    return ev.roc_auc(_predictions(spark, data_dir))


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score threshold with the best F1."""
    return ev.best_f1_threshold(_predictions(spark, data_dir))


def oof_evaluation(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Pooled out-of-fold evaluation of each model at its F1-best threshold.

    Also writes the pooled predictions, with their predicted class, twice as
    CSV: with the true labels (``with_labels/``) and without (``without_labels/``).
    """
    predictions = _predictions(spark, data_dir)
    summary = ev.oof_evaluation(predictions)
    out = output_dir or store.fresh_output_folder(spark, "oof_predictions")
    thresholds = summary.select("model", "threshold")
    pooled = ev.oof_predictions(predictions, thresholds)
    pooled.write.mode("overwrite").option("header", True).csv(f"{out}/with_labels")
    pooled.drop("y_true").write.mode("overwrite").option("header", True).csv(f"{out}/without_labels")
    return summary


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model on the untouched test samples, at its out-of-fold threshold."""
    return ev.holdout_evaluation(_predictions(spark, data_dir))


def fold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance with precision, recall, F1, ROC AUC and MCC per group."""
    return ev.fold_report(_predictions(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of two models ranks better on the same out-of-fold samples, and how sure that is."""
    return ev.compare_models(_predictions(spark, data_dir))


__all__ = [
    "best_f1_threshold",
    "binary_metrics",
    "classification_report",
    "confusion_matrix",
    "fold_report",
    "holdout_evaluation",
    "model_comparison",
    "oof_evaluation",
    "roc_auc",
    "roc_curve",
]
