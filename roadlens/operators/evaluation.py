"""Classifier evaluation as distributed aggregations.

Scores are first collapsed to per-(group, score) class counts, which Spark
combines map-side; curves, areas and best thresholds are then running
totals over those counts in descending score order. The running totals use
range-partitioned chunks (see :mod:`roadlens.operators.ordering`), so one
model/fold/split group with many distinct scores is spread over many tasks
instead of sorted in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens import store
from roadlens.operators.ordering import default_chunks, running_totals

GROUP = ("model", "fold", "split")


def _d(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def ratio(num, den) -> Column:
    """num / den, or 0 where den is 0."""
    return F.when(_d(den) == 0, F.lit(0.0)).otherwise(_d(num) / _d(den))


def scored(predictions: DataFrame) -> DataFrame:
    """Rows with a score; repeated rows are kept and count each time."""
    return predictions.where(F.col("score").isNotNull() & ~F.isnan("score"))


def _predicted(threshold) -> Column:
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.when(F.col("score") >= t, F.lit(1)).otherwise(F.lit(0))


def confusion_counts(predictions: DataFrame, group=GROUP, threshold=0.5) -> DataFrame:
    """tp, fp, tn, fn and n per group, predicting 1 where score >= threshold."""
    pred = _predicted(threshold)
    truth = F.col("y_true") == 1
    return scored(predictions).groupBy(*group).agg(
        F.count_if(truth & (pred == 1)).alias("tp"),
        F.count_if(~truth & (pred == 1)).alias("fp"),
        F.count_if(~truth & (pred == 0)).alias("tn"),
        F.count_if(truth & (pred == 0)).alias("fn"),
        F.count(F.lit(1)).alias("n"),
    )


def confusion_matrix(predictions: DataFrame, group=GROUP, threshold=0.5) -> DataFrame:
    """One row per group and (y_true, y_pred) cell, empty cells included."""
    counts = confusion_counts(predictions, group, threshold)
    cells = F.array(
        *[
            F.struct(F.lit(t).alias("y_true"), F.lit(p).alias("y_pred"), F.col(c).cast("long").alias("n"))
            for t, p, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
        ]
    )
    return counts.select(*group, F.inline(cells))


def metric_columns(tp="tp", fp="fp", tn="tn", fn="fn") -> dict[str, Column]:
    """Accuracy, precision, recall, F1 and MCC from confusion counts; 0 on a zero denominator."""
    precision = ratio(tp, F.col(tp) + F.col(fp))
    recall = ratio(tp, F.col(tp) + F.col(fn))
    total = F.col(tp) + F.col(fp) + F.col(tn) + F.col(fn)
    denom = F.sqrt(
        (_d(tp) + _d(fp)) * (_d(tp) + _d(fn)) * (_d(tn) + _d(fp)) * (_d(tn) + _d(fn))
    )
    mcc = F.when(denom == 0, F.lit(0.0)).otherwise((_d(tp) * _d(tn) - _d(fp) * _d(fn)) / denom)
    return {
        "accuracy": ratio(F.col(tp) + F.col(tn), total),
        "precision": precision,
        "recall": recall,
        "f1": F.when(precision + recall == 0, F.lit(0.0)).otherwise(
            F.lit(2.0) * precision * recall / (precision + recall)
        ),
        "mcc": mcc,
    }


def binary_metrics(predictions: DataFrame, group=GROUP, threshold=0.5) -> DataFrame:
    counts = confusion_counts(predictions, group, threshold)
    m = metric_columns()
    return counts.select(*group, F.col("n").cast("long").alias("n"), *[v.alias(k) for k, v in m.items()])


def classification_report(predictions: DataFrame, group=GROUP, threshold=0.5) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy, macro and weighted rows."""
    counts = confusion_counts(predictions, group, threshold)

    def f1(p, r):
        return F.when(p + r == 0, F.lit(0.0)).otherwise(F.lit(2.0) * p * r / (p + r))

    p1, r1 = ratio("tp", F.col("tp") + F.col("fp")), ratio("tp", F.col("tp") + F.col("fn"))
    p0, r0 = ratio("tn", F.col("tn") + F.col("fn")), ratio("tn", F.col("tn") + F.col("fp"))
    f1_1, f1_0 = f1(p1, r1), f1(p0, r0)
    s1, s0 = F.col("tp") + F.col("fn"), F.col("tn") + F.col("fp")
    n = F.col("n")

    def weighted(a, b):
        return ratio(a * _d(s0) + b * _d(s1), n)

    def row(name, p, r, f, s):
        return F.struct(
            F.lit(name).alias("row"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            s.cast("long").alias("support"),
        )

    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", F.lit(None), F.lit(None), ratio(F.col("tp") + F.col("tn"), n), n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f1_0, f1_1), n),
    )
    return counts.select(*group, F.inline(rows))


def score_counts(predictions: DataFrame, group=GROUP) -> DataFrame:
    """Positives and negatives per (group, distinct score)."""
    return scored(predictions).groupBy(*group, "score").agg(
        F.count_if(F.col("y_true") == 1).alias("pos"),
        F.count_if(F.col("y_true") != 1).alias("neg"),
    )


def score_chunk(counts: DataFrame) -> Column:
    """Chunks of about equally many scores, in descending score order. Their
    edges are approximate, which moves scores between chunks but changes no total."""
    chunks = default_chunks(counts)
    shares = [k / chunks for k in range(1, chunks)] or [0.5]
    edges = counts.agg(F.percentile_approx("score", shares, 10_000)).first()[0]
    above = sorted(set(edges or ()))
    return F.size(F.filter(F.lit(above).cast("array<double>"), lambda edge: edge > F.col("score")))


def cumulative_counts(predictions: DataFrame, group=GROUP) -> DataFrame:
    """Per (group, distinct score), descending: counts at the score, counts
    strictly above it (``before_pos``, ``before_neg``), and ``idx``, the
    0-based rank of the score within its group."""
    counts = store.checkpointed(score_counts(predictions, group)).withColumn("one", F.lit(1).cast("long"))
    rt = running_totals(counts, list(group), [F.col("score").desc()], ["pos", "neg", "one"], chunk=score_chunk(counts))
    return rt.withColumns(
        {
            "tp": F.col("before_pos") + F.col("pos"),
            "fp": F.col("before_neg") + F.col("neg"),
            "idx": F.col("before_one"),
        }
    ).drop("one", "before_one")


def roc_auc(predictions: DataFrame, group=GROUP) -> DataFrame:
    """Exact area under the ROC curve: the share of (positive, negative)
    pairs ranked correctly, ties counting one half; NULL with one class."""
    cum = cumulative_counts(predictions, group)
    area = cum.groupBy(*group).agg(
        F.sum(_d("neg") * (_d("before_pos") + _d("pos") / 2.0)).alias("_pairs"),
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("_pairs") / (_d("positives") * _d("negatives")),
    )
    return area.select(
        *group, F.col("positives").cast("long"), F.col("negatives").cast("long"), auc.alias("roc_auc")
    )


def roc_curve(predictions: DataFrame, group=GROUP) -> DataFrame:
    """ROC points per group: (0, 0) first, then one point per distinct score,
    descending, without inner points collinear with both neighbours."""
    cum = store.checkpointed(cumulative_counts(predictions, group))
    nxt = cum.select(*group, (F.col("idx") - 1).alias("idx"), F.col("pos").alias("_next_pos"), F.col("neg").alias("_next_neg"))
    linked = cum.join(nxt, [*group, "idx"], "left")
    keep = (
        (F.col("idx") == 0)
        | F.col("_next_pos").isNull()
        | (F.col("_next_pos") != F.col("pos"))
        | (F.col("_next_neg") != F.col("neg"))
    )
    kept = linked.where(keep).withColumn("one", F.lit(1).cast("long"))
    numbered = running_totals(kept, list(group), [F.col("score").desc()], ["one"], chunk=score_chunk(cum))
    points = numbered.select(
        *group,
        (F.col("before_one") + 1).cast("int").alias("point"),
        F.col("score").alias("threshold"),
        F.col("fp"),
        F.col("tp"),
    )
    totals = cum.groupBy(*group).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    origin = totals.select(
        *group,
        F.lit(0).alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0).cast("long").alias("fp"),
        F.lit(0).cast("long").alias("tp"),
    )
    allpoints = points.unionByName(origin).join(totals, list(group), "inner")
    return allpoints.select(
        *group,
        "point",
        "threshold",
        F.when(F.col("negatives") > 0, _d("fp") / _d("negatives")).alias("fpr"),
        F.when(F.col("positives") > 0, _d("tp") / _d("positives")).alias("tpr"),
    )


def best_f1_threshold(predictions: DataFrame, group=GROUP) -> DataFrame:
    """The score threshold maximising F1 = 2PR / (P + R + 1e-8) per group.

    Candidates are the distinct scores from the highest down to the first
    at which recall reaches 1; ties go to the lowest threshold. Groups
    without a positive give NULL.
    """
    cum = cumulative_counts(predictions, group)
    totals = cum.groupBy(*group).agg(F.sum("pos").alias("_P"))
    joined = cum.join(totals, list(group), "inner")
    candidates = joined.where((F.col("_P") > 0) & (F.col("before_pos") < F.col("_P")))
    precision = _d("tp") / (_d("tp") + _d("fp"))
    recall = _d("tp") / _d("_P")
    f1 = F.lit(2.0) * (precision * recall) / (precision + recall + F.lit(1e-8))
    scoredc = candidates.withColumn("_f1", f1)
    best = scoredc.groupBy(*group).agg(
        F.max_by(F.struct(F.col("score").alias("threshold"), F.col("_f1").alias("f1")), F.struct(F.col("_f1"), -F.col("score"))).alias("b")
    )
    groups = scored(predictions).select(*group).distinct()
    return groups.join(best, list(group), "left").select(*group, F.col("b.threshold").alias("threshold"), F.col("b.f1").alias("f1"))


def threshold_metrics(predictions: DataFrame, thresholds: DataFrame, group) -> DataFrame:
    """binary_metrics with a per-group threshold taken from ``thresholds``."""
    joined = scored(predictions).join(thresholds.select(*group, "threshold"), list(group), "inner")
    counts = confusion_counts(joined, list(group) + ["threshold"], F.col("threshold"))
    m = metric_columns()
    return counts.select(*group, "threshold", F.col("n").cast("long").alias("n"), *[v.alias(k) for k, v in m.items()])


def oof_evaluation(predictions: DataFrame, val_split: str = "val") -> DataFrame:
    """Each model's pooled out-of-fold scores, evaluated at their own F1-best threshold."""
    pooled = predictions.where(F.col("split") == val_split)
    group = ["model"]
    best = best_f1_threshold(pooled, group)
    metrics = threshold_metrics(pooled, best, group)
    auc = roc_auc(pooled, group).select("model", "roc_auc")
    out = metrics.join(auc, "model", "left")
    return out.select(
        "model",
        F.concat(F.col("model"), F.lit("_OOF")).alias("name"),
        "threshold",
        "n",
        "accuracy",
        "precision",
        "recall",
        "f1",
        "mcc",
        "roc_auc",
    )


def holdout_evaluation(predictions: DataFrame, val_split: str = "val", test_split: str = "test") -> DataFrame:
    """Each model on the test samples, at the threshold that its out-of-fold scores give.

    A test sample's score is the mean over its rows of all folds, rounded to 6
    decimals, and its label the largest. Without a threshold there are no metrics but ``roc_auc``.
    """
    group = ["model"]
    thresholds = best_f1_threshold(predictions.where(F.col("split") == val_split), group).where("threshold IS NOT NULL")
    samples = scored(predictions.where(F.col("split") == test_split)).groupBy("model", "sample_id").agg(
        F.round(F.avg("score"), 6).alias("score"), F.max("y_true").alias("y_true")
    )
    judged = threshold_metrics(samples, thresholds, group).drop("n")
    ranked = roc_auc(samples, group).withColumn("n", F.col("positives") + F.col("negatives"))
    return ranked.join(judged, "model", "left").select(
        "model", "threshold", "n", "positives", "accuracy", "precision", "recall", "f1", "mcc", "roc_auc"
    )


def oof_predictions(predictions: DataFrame, thresholds: DataFrame, val_split: str = "val") -> DataFrame:
    """Pooled out-of-fold rows with their predicted class at the model's threshold."""
    pooled = scored(predictions.where(F.col("split") == val_split))
    joined = pooled.join(thresholds.select("model", "threshold"), "model", "inner")
    return joined.select(
        "model", "fold", "sample_id", "y_true", "score", _predicted(F.col("threshold")).alias("y_pred")
    )


def class_balance(df: DataFrame, group, label: str = "label") -> DataFrame:
    """Negatives, positives, total and positive ratio per group; an absent class counts 0."""
    counts = df.groupBy(*group).agg(
        F.count_if(F.col(label) == 0).alias("negatives"),
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count(F.lit(1)).alias("total"),
    )
    return counts.select(
        *group,
        F.col("negatives").cast("long"),
        F.col("positives").cast("long"),
        F.col("total").cast("long"),
        ratio("positives", "total").alias("positive_ratio"),
    )


def fold_report(predictions: DataFrame, group=GROUP, threshold=0.5) -> DataFrame:
    """Class balance, precision, recall, F1, ROC AUC and MCC per group."""
    base = scored(predictions)
    balance = class_balance(base, group, "y_true")
    metrics = binary_metrics(base, group, threshold).select(*group, "precision", "recall", "f1", "mcc")
    auc = roc_auc(base, group).select(*group, "roc_auc")
    out = balance.join(metrics, list(group), "inner").join(auc, list(group), "left")
    return out.select(
        *group, "negatives", "positives", "total", "positive_ratio", "precision", "recall", "f1", "roc_auc", "mcc"
    )


def compare_models(predictions: DataFrame) -> DataFrame:
    """For each pair of models, how their ROC AUC differs on the out-of-fold samples that both score.

    A sample's place is the share of the other class that it is ranked rightly against, ties counting half.
    A model's AUC is its positives' mean place, and the standard error of the difference follows
    from how much the two models' places for the same sample differ.
    """
    known = predictions.where("split = 'val' AND score IS NOT NULL")
    by_model = known.groupBy("sample_id", "model").agg(F.round(F.avg("score"), 6).alias("score"), F.max("y_true").alias("y_true"))
    scores = F.sort_array(F.collect_list(F.struct("model", "score")))
    samples = by_model.groupBy("sample_id").agg((F.max("y_true") == 1).cast("int").alias("y_true"), scores.alias("scores"))
    side = lambda a, b, name, x: F.struct(a["model"].alias("model_a"), b["model"].alias("model_b"), F.lit(name).alias("side"), x["score"].alias("score"))
    pairs = F.flatten(
        F.transform(
            "scores",
            lambda a, i: F.flatten(F.transform(F.slice("scores", i + 2, F.size("scores")), lambda b: F.array(side(a, b, "a", a), side(a, b, "b", b)))),
        )
    )
    pair, each = ["model_a", "model_b"], samples.select("sample_id", "y_true", F.inline(pairs))
    counts = cumulative_counts(each, (*pair, "side"))
    totals = counts.where("side = 'a'").groupBy(*pair).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    right = F.when(F.col("y_true") == 1, F.try_divide(F.col("negatives") - F.col("before_neg") - F.col("neg") / 2, F.col("negatives")))
    place = right.otherwise(F.try_divide(F.col("before_pos") + F.col("pos") / 2, F.col("positives")))
    placed = each.join(counts, [*pair, "side", "score"]).join(totals, pair).withColumn("place", place)
    by_side = {name: F.max(F.when(F.col("side") == name, F.col("place"))).alias(name) for name in ("a", "b")}
    both = placed.groupBy(*pair, "positives", "negatives", "sample_id", "y_true").agg(*by_side.values())
    of_class = lambda label, value: F.when(F.col("y_true") == label, value)
    spread = lambda label: F.var_samp(of_class(label, F.col("a") - F.col("b")))
    found = both.groupBy(*pair, "positives", "negatives").agg(
        F.avg(of_class(1, F.col("a"))).alias("auc_a"), F.avg(of_class(1, F.col("b"))).alias("auc_b"), spread(1).alias("_p"), spread(0).alias("_n")
    )
    error = F.sqrt(F.try_divide("_p", "positives") + F.try_divide("_n", "negatives"))
    return found.select(*pair, "positives", "negatives", "auc_a", "auc_b", (F.col("auc_a") - F.col("auc_b")).alias("difference"), error.alias("se"))
