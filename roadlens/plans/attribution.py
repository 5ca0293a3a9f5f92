"""Attribution jobs: which signals drive the fixed models on alarm-capture driving.

The explained rows are the zero-filled alarm-capture series; linear models
are explained against the zero-filled ordinary-driving series as
background. Model tables are small, fixed-size parameters; the rows stay
distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens import store
from roadlens.operators import attribution as at
from roadlens.operators.clean import fill_zero
from roadlens.plans.telemetry import base_series, pcs_base_series
from roadlens.schema import SIGNALS
from roadlens.sources.tables import read_linear_weights, read_tree_nodes


def explained_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_zero(pcs_base_series(spark, data_dir)).select(*SIGNALS)


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute ``coef * (x - background mean)`` per (model, feature)."""
    background = fill_zero(base_series(spark, data_dir)).select(*SIGNALS)
    return at.linear_attribution(explained_rows(spark, data_dir), background, read_linear_weights(spark, data_dir))


def tree_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute exact TreeSHAP value of the ensemble score per split feature."""
    return at.tree_attribution(explained_rows(spark, data_dir), read_tree_nodes(spark, data_dir))


def rank_importance(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Features ranked by tree attribution; the ranking is also saved as one CSV."""
    importance = tree_attribution(spark, data_dir)
    ranked = at.rank_importance(importance)
    out = output_dir or store.fresh_output_folder(spark, "feature_importance")
    ranked.orderBy("rank").coalesce(1).write.mode("overwrite").option("header", True).csv(out)
    return ranked


__all__ = ["explained_rows", "linear_attribution", "rank_importance", "tree_attribution"]
