"""Z-scoring fitted on the training split only.

Fitting is one aggregate pass over the training rows. Its result is a fixed,
small number of values (a mean and a deviation per feature), which is read
back once and applied to every split as literal constants: no join, no
second pass over the fitted rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.schema import FLAT_FEATURES, SEQUENCE_FEATURES


def _unit_if_zero(std):
    """A zero (or undefined) deviation scales by 1, leaving the centred value."""
    return 1.0 if std is None or std == 0 else float(std)


def _stats_table(spark, features, means, stds) -> DataFrame:
    return spark.createDataFrame(
        [(str(f), None if m is None else float(m), float(s)) for f, m, s in zip(features, means, stds)],
        "feature string, mean double, std double",
    )


def standardize(
    samples: DataFrame, features=FLAT_FEATURES, split_col: str = "split", fit_split: str = "train"
) -> tuple[DataFrame, DataFrame]:
    """Scale each feature as (value - mean) / deviation with the population
    deviation of the ``fit_split`` rows (a deviation of 0 counts as 1).

    Returns the scaled samples and the statistics, one row per feature.
    """
    train = samples.where(F.col(split_col) == fit_split)
    row = train.agg(
        *[F.avg(f).alias(f"m_{i}") for i, f in enumerate(features)],
        *[F.stddev_pop(f).alias(f"s_{i}") for i, f in enumerate(features)],
    ).first()
    means = [row[f"m_{i}"] for i in range(len(features))]
    stds = [_unit_if_zero(row[f"s_{i}"]) for i in range(len(features))]
    scaled = samples.withColumns(
        {f: (F.col(f) - F.lit(means[i]).cast("double")) / F.lit(stds[i]) for i, f in enumerate(features)}
    )
    return scaled, _stats_table(samples.sparkSession, features, means, stds)


def standardize_sequences(
    samples: DataFrame, width: int = len(SEQUENCE_FEATURES), split_col: str = "split", fit_split: str = "train"
) -> tuple[DataFrame, DataFrame]:
    """Scale feature j of every step of ``x`` with the mean and population
    deviation pooled over all steps of the ``fit_split`` samples, padding
    steps included."""
    steps = samples.where(F.col(split_col) == fit_split).select(F.explode("x").alias("step"))
    row = steps.agg(
        *[F.avg(F.col("step")[j]).alias(f"m_{j}") for j in range(width)],
        *[F.stddev_pop(F.col("step")[j]).alias(f"s_{j}") for j in range(width)],
    ).first()
    means = [row[f"m_{j}"] for j in range(width)]
    stds = [_unit_if_zero(row[f"s_{j}"]) for j in range(width)]
    mean_arr = F.array(*[F.lit(m).cast("double") for m in means])
    std_arr = F.array(*[F.lit(s) for s in stds])
    scaled_x = F.transform(
        "x", lambda step: F.transform(step, lambda v, j: (v - F.element_at(mean_arr, j + 1)) / F.element_at(std_arr, j + 1))
    )
    scaled = samples.withColumn("x", scaled_x)
    names = list(SEQUENCE_FEATURES) if width == len(SEQUENCE_FEATURES) else [str(j) for j in range(width)]
    return scaled, _stats_table(samples.sparkSession, names, means, stds)
