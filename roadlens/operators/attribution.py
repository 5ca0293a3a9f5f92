"""Feature attribution of fixed models over a table of rows.

Model parameters (a weight table or a tree ensemble) are small and of fixed
size; they are size-checked, collected once and shipped with the tasks, as
are the background means (one value per feature).
The rows being explained stay distributed: linear attributions are plain
column expressions, tree attributions run vectorised over Arrow batches.

Tree attributions are the exact path-dependent Shapley values of
Lundberg et al. (2018). For a leaf ``l`` with value ``v`` reached through a
path whose distinct split features are ``U``, let ``o_j`` be 1 when the
row satisfies every split on ``j`` along the path and ``z_j`` the product of
the cover fractions of those splits. The expected score with known
features ``S`` is the sum over leaves of ``v * prod_{j in U} (o_j if j in S
else z_j)``, a product game per leaf whose Shapley value for ``i in U`` is

    v * (o_i - z_i) * sum_k  k! (d - k - 1)! / d!  *  e_k(U \\ {i})

with ``e_k`` the coefficient of ``t^k`` in ``prod_{j in U \\ {i}} (z_j + o_j t)``.
Summing over leaves gives the attribution of every feature; the values add
up to the score minus the cover-weighted mean score.
"""

from __future__ import annotations

from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

MAX_MODEL_ROWS = 1_000_000
INTERCEPT = "(intercept)"


def _collect_bounded(df: DataFrame, what: str, limit: int = MAX_MODEL_ROWS) -> list:
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; it is model parameters, not data")
    return rows


# ---------------------------------------------------------------- linear


def background_means(background: DataFrame, features: list[str]) -> dict[str, float]:
    """Mean of each feature over the background rows: one aggregate, one row back."""
    row = background.agg(*[F.avg(F.col(f)).alias(f"_m_{i}") for i, f in enumerate(features)]).first()
    return {f: (0.0 if row[f"_m_{i}"] is None else float(row[f"_m_{i}"])) for i, f in enumerate(features)}


def linear_attribution(rows: DataFrame, background: DataFrame, weights: DataFrame) -> DataFrame:
    """Mean absolute attribution ``coef_f * (x_f - mean_f)`` per (model, feature).

    ``mean_f`` is the background mean of each feature; the intercept gets
    no attribution. One aggregate pass over ``rows``.
    """
    w = _collect_bounded(weights.select("model", "feature", "coef").distinct(), "linear weight table")
    terms = [(r["model"], r["feature"], float(r["coef"])) for r in w if r["feature"] != INTERCEPT]
    features = sorted({f for _, f, _ in terms})
    missing = [f for f in features if f not in rows.columns or f not in background.columns]
    if missing:
        raise ValueError(f"weights name features absent from the rows: {', '.join(missing)}")
    means = background_means(background, features)
    aggs = [
        F.avg(F.abs(F.lit(coef) * (F.col(f) - F.lit(means[f])))).alias(f"_a_{k}") for k, (_, f, coef) in enumerate(terms)
    ]
    result = rows.select(*features).agg(*aggs)
    cells = F.array(
        *[
            F.struct(F.lit(m).alias("model"), F.lit(f).alias("feature"), F.col(f"_a_{k}").alias("mean_abs_shap_value"))
            for k, (m, f, _) in enumerate(terms)
        ]
    )
    return result.select(F.inline(cells))


def linear_row_attributions(rows: DataFrame, background: DataFrame, weights: DataFrame, model: str) -> DataFrame:
    """Per-row attributions of one linear model, one column per feature."""
    w = _collect_bounded(weights.where(F.col("model") == model).select("feature", "coef").distinct(), "linear weights")
    terms = [(r["feature"], float(r["coef"])) for r in w if r["feature"] != INTERCEPT]
    means = background_means(background, [f for f, _ in terms])
    return rows.select(*[(F.lit(c) * (F.col(f) - F.lit(means[f]))).alias(f) for f, c in terms])


# ---------------------------------------------------------------- trees


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and np.isnan(v))


def _leaf_paths(nodes: pd.DataFrame) -> list[dict]:
    """Every leaf of every tree with its path conditions, from a node table.

    A node splits only when it names a feature and a threshold, has a
    positive cover and two children that exist in its tree and are not on
    its own path; any other node is a leaf, worth its value (0 when it has
    none). So a damaged table still gives a well-defined model, and nothing
    below a damaged node is reached.
    """
    leaves = []
    for tree, t in nodes.groupby("tree"):
        by_id = {int(r.node): r for r in t.itertuples(index=False)}
        if 0 not in by_id:
            continue
        stack = [(0, [], frozenset([0]))]
        while stack:
            node_id, path, seen = stack.pop()
            node = by_id[node_id]
            left = None if _missing(node.left) else int(node.left)
            right = None if _missing(node.right) else int(node.right)
            cover = float(node.cover)
            splits = (
                not _missing(node.feature)
                and not _missing(node.threshold)
                and cover > 0
                and left in by_id
                and right in by_id
                and left not in seen
                and right not in seen
            )
            if not splits:
                value = 0.0 if _missing(node.value) else float(node.value)
                leaves.append({"tree": int(tree), "value": value, "path": path})
                continue
            threshold = float(node.threshold)
            stack.append((left, path + [(node.feature, threshold, True, float(by_id[left].cover) / cover)], seen | {left}))
            stack.append((right, path + [(node.feature, threshold, False, float(by_id[right].cover) / cover)], seen | {right}))
    return leaves


def _compile(leaves: list[dict], features: list[str]) -> list[tuple]:
    """Per leaf: value, and per distinct path feature its splits and zero fraction."""
    index = {f: i for i, f in enumerate(features)}
    compiled = []
    for leaf in leaves:
        per_feature: dict[str, list] = {}
        for feat, thr, goes_left, frac in leaf["path"]:
            per_feature.setdefault(feat, []).append((thr, goes_left, frac))
        items = []
        for feat, splits in per_feature.items():
            z = float(np.prod([s[2] for s in splits]))
            items.append((index[feat], [(s[0], s[1]) for s in splits], z))
        compiled.append((leaf["value"], items))
    return compiled


def _shapley_weights(d: int) -> np.ndarray:
    return np.array([factorial(k) * factorial(d - k - 1) / factorial(d) for k in range(d)])


def tree_shap_batch(x: np.ndarray, compiled: list[tuple], n_features: int) -> np.ndarray:
    """Exact path-dependent Shapley values for a batch of rows (rows x features)."""
    n = x.shape[0]
    phi = np.zeros((n, n_features))
    for value, items in compiled:
        d = len(items)
        if d == 0:
            continue
        o = np.empty((d, n))
        z = np.empty(d)
        for k, (fi, splits, zf) in enumerate(items):
            ok = np.ones(n, dtype=bool)
            col = x[:, fi]
            for thr, goes_left in splits:
                ok &= (col < thr) if goes_left else ~(col < thr)
            o[k] = ok
            z[k] = zf
        weights = _shapley_weights(d)
        for i in range(d):
            # polynomial prod_{j != i} (z_j + o_j t), coefficients by power of t
            poly = np.zeros((d, n))
            poly[0] = 1.0
            deg = 0
            for j in range(d):
                if j == i:
                    continue
                nxt = poly * z[j]
                nxt[1 : deg + 2] += poly[: deg + 1] * o[j]
                poly = nxt
                deg += 1
            total = weights @ poly
            phi[:, items[i][0]] += value * (o[i] - z[i]) * total
    return phi


def expected_value(leaves: list[dict]) -> float:
    """Sum over trees of the cover-weighted mean leaf value: each leaf weighted
    by the product of the cover shares along its path (its cover over the
    root's cover when every split's children add up to it)."""
    return float(sum(leaf["value"] * float(np.prod([step[3] for step in leaf["path"]])) for leaf in leaves))


def tree_predict_batch(x: np.ndarray, leaves: list[dict], features: list[str]) -> np.ndarray:
    index = {f: i for i, f in enumerate(features)}
    out = np.zeros(x.shape[0])
    for leaf in leaves:
        ok = np.ones(x.shape[0], dtype=bool)
        for feat, thr, goes_left, _ in leaf["path"]:
            col = x[:, index[feat]]
            ok &= (col < thr) if goes_left else ~(col < thr)
        out += np.where(ok, leaf["value"], 0.0)
    return out


def load_tree_model(tree_nodes: DataFrame) -> tuple[list[dict], list[str]]:
    """Size-checked node table to leaf paths and the sorted split-feature list."""
    rows = _collect_bounded(
        tree_nodes.select("tree", "node", "feature", "threshold", "left", "right", "value", "cover").distinct(),
        "tree node table",
    )
    pdf = pd.DataFrame([r.asDict() for r in rows], columns=["tree", "node", "feature", "threshold", "left", "right", "value", "cover"])
    pdf["feature"] = pdf["feature"].astype(object).where(pdf["feature"].notna(), None)
    features = sorted({f for f in pdf["feature"] if f is not None})
    return _leaf_paths(pdf), features


def tree_row_attributions(rows: DataFrame, tree_nodes: DataFrame) -> tuple[DataFrame, list[str]]:
    """Per-row Shapley values of the ensemble score: ``phi`` (array in feature
    order), ``score`` and ``base``. Returns the frame and the feature order."""
    leaves, features = load_tree_model(tree_nodes)
    missing = [f for f in features if f not in rows.columns]
    if missing:
        raise ValueError(f"tree splits on features absent from the rows: {', '.join(missing)}")
    compiled = _compile(leaves, features)
    base = expected_value(leaves)
    width = len(features)

    def explain(batches):
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=float)
            phi = tree_shap_batch(x, compiled, width)
            score = tree_predict_batch(x, leaves, features)
            yield pd.DataFrame({"phi": list(phi), "score": score, "base": np.full(len(pdf), base)})

    out = rows.select(*[F.col(f).cast("double") for f in features]).mapInPandas(
        explain, "phi array<double>, score double, base double"
    )
    return out, features


def tree_attribution(rows: DataFrame, tree_nodes: DataFrame) -> DataFrame:
    """Mean absolute Shapley value per feature named in the ensemble."""
    per_row, features = tree_row_attributions(rows, tree_nodes)
    means = per_row.agg(*[F.avg(F.abs(F.col("phi")[i])).alias(f"_a_{i}") for i in range(len(features))])
    cells = F.array(
        *[F.struct(F.lit(f).alias("feature"), F.col(f"_a_{i}").alias("mean_abs_shap_value")) for i, f in enumerate(features)]
    )
    return means.select(F.inline(cells))


def importance_table(spark, names: list[str], values: list[float]) -> DataFrame:
    """A (feature, mean_abs_shap_value) table from parallel name and value lists."""
    if len(names) != len(values):
        raise ValueError(f"{len(names)} names but {len(values)} values: each feature needs exactly one importance")
    return spark.createDataFrame(
        [(str(n), float(v)) for n, v in zip(names, values)], "feature string, mean_abs_shap_value double"
    )


def rank_importance(importance: DataFrame, value_col: str = "mean_abs_shap_value") -> DataFrame:
    """Rank features by importance, 1 for the largest, ties by name.

    The input has one row per model feature (tens of rows, fixed by the
    model), so one ordered window over it is cheap.
    """
    from pyspark.sql import Window

    w = Window.orderBy(F.col(value_col).desc(), F.col("feature"))
    return importance.select(
        "feature", F.col(value_col).alias("importance"), F.row_number().over(w).cast("int").alias("rank")
    )
