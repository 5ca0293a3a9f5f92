"""Cross-validated logistic regression by distributed Newton steps.

Each pass over the samples adds up loss, gradient and Hessian of all folds'
models at once; only these sums, whose size depends on the number of features alone,
reach the driver, which solves for the next coefficients.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

RIDGE = 0.005
MOST_STEPS = 60
SMALLEST_STEP = 1e-7


@dataclass
class FoldModel:
    """The model of the samples outside one fold; ``coefficients`` end with the intercept, and apply to scaled features."""

    fold: int
    means: np.ndarray
    deviations: np.ndarray
    class_counts: np.ndarray
    coefficients: np.ndarray

    @property
    def usable(self) -> bool:
        return bool((self.class_counts > 0).all())


def _start(samples: DataFrame, features: list[str], folds: int) -> list[FoldModel]:
    """Models without any weight, with the statistics of the samples outside each fold."""
    sums = []
    for k in range(folds):
        outside = F.col("fold") != k
        sums += [F.count_if(outside & (F.col("label") == c)) for c in (0, 1)]
        sums += [f(F.when(outside, F.col(x))) for f in (F.avg, F.stddev_pop) for x in features]
    values = np.array([np.nan if v is None else v for v in samples.agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).first()], float)
    models = []
    for k, own in enumerate(values.reshape(folds, -1)):
        means, deviations = np.nan_to_num(own[2:]).reshape(2, -1)
        models.append(FoldModel(k, means, np.where(deviations == 0, 1.0, deviations), own[:2], np.zeros(len(features) + 1)))
    return models


def _sums(samples: DataFrame, features: list[str], models: list[FoldModel]) -> dict[int, np.ndarray]:
    """Of each model: its weighted loss, then gradient and Hessian, over the samples outside its fold."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fold, label = (batch.column(c).to_numpy() for c in ("fold", "label"))
            x = pc.list_flatten(batch.column("x")).to_numpy().reshape(len(fold), -1)
            for m in models:
                own = fold != m.fold
                y, scaled = label[own], (x[own] - m.means) / m.deviations
                scaled = np.column_stack([scaled, np.ones(len(y))])
                z, weight = scaled @ m.coefficients, 1 / m.class_counts[y]
                p = np.exp(-np.logaddexp(0, -z))
                loss = (weight * np.logaddexp(0, np.where(y == 1, -z, z))).sum()
                hessian = scaled.T @ (scaled * (weight * p * (1 - p))[:, None])
                values = np.concatenate([[loss], scaled.T @ (weight * (p - y)), hessian.ravel()])
                place = np.arange(len(values), dtype=np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(np.full_like(place, m.fold)), pa.array(place), pa.array(values)], ["fold", "place", "value"])

    rows = samples.select("fold", "label", F.array(*features).alias("x"))
    found = rows.mapInArrow(task, "fold int, place int, value double").groupBy("fold", "place").agg(F.sum("value").alias("value"))
    sums = {m.fold: np.zeros(1 + len(m.coefficients) * (len(m.coefficients) + 1)) for m in models}
    for row in found.collect():
        sums[row.fold][row.place] = row.value
    return sums


def fit_folds(samples: DataFrame, features: list[str], folds: int = 5, ridge: float = RIDGE) -> list[FoldModel]:
    """For every fold a logistic regression on the samples outside it.

    ``samples`` have ``fold`` (int), ``label`` (0 or 1) and numeric ``features`` without nulls. Features are
    scaled by those samples' means and deviations, and each sample weighs one over its class's
    count. The sum of log losses plus ``ridge`` times the squared coefficients, the intercept
    excepted, is minimised. A model without both classes keeps its zeros and is not ``usable``.
    """
    models = _start(samples, features, folds)
    penalty = 2 * ridge * np.append(np.ones(len(features)), 0.0)
    open_models = {m.fold: (m, np.inf, np.zeros_like(penalty)) for m in models if m.usable}  # model, last loss, last step
    for _ in range(MOST_STEPS):
        if not open_models:
            break
        sums = _sums(samples, features, [m for m, _, _ in open_models.values()])
        for fold, (m, last_loss, step) in list(open_models.items()):
            own = sums[fold]
            loss = own[0] + (penalty * m.coefficients**2).sum() / 2
            if loss > last_loss + 1e-12:  # too far: go half the way back
                step = step / 2
                m.coefficients = m.coefficients - step
            else:
                size = len(penalty)
                gradient = own[1 : size + 1] + penalty * m.coefficients
                step = -np.linalg.lstsq(own[size + 1 :].reshape(size, size) + np.diag(penalty), gradient, rcond=None)[0]
                m.coefficients, last_loss = m.coefficients + step, loss
            open_models[fold] = m, last_loss, step
            if np.abs(step).max() < SMALLEST_STEP:
                del open_models[fold]
    if open_models:
        raise ArithmeticError(f"no minimum after {MOST_STEPS} steps in folds {sorted(open_models)}")
    return models


def model_table(spark, models: list[FoldModel], features: list[str]) -> DataFrame:
    """One row per fold and feature, with the intercept last; null coefficients where a model is not usable."""
    rows = []
    for m in models:
        values = m.coefficients.tolist() if m.usable else [None] * len(m.coefficients)
        facts = [*zip(m.means.tolist(), m.deviations.tolist()), (None, None)]
        rows += [(m.fold, name, value, *fact) for name, value, fact in zip([*features, "(intercept)"], values, facts)]
    return spark.createDataFrame(rows, "fold int, feature string, coef double, mean double, std double")


def score(samples: DataFrame, models: list[FoldModel], features: list[str]) -> DataFrame:
    """Adds ``score``: the probability of label 1 by the model of the row's ``fold``."""
    score = F.lit(None).cast("double")
    for m in (m for m in models if m.usable):
        scaled = [(F.col(f) - F.lit(a)) / F.lit(s) * F.lit(c) for f, a, s, c in zip(features, *(v.tolist() for v in (m.means, m.deviations, m.coefficients)))]
        total = sum(scaled, F.lit(float(m.coefficients[-1])))
        score = F.when(F.col("fold") == m.fold, 1 / (1 + F.exp(-total))).otherwise(score)
    return samples.withColumn("score", score)
