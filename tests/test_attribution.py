"""Tree and linear attributions against brute-force Shapley values on small models."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pandas as pd
import pytest

from roadlens.operators import attribution as at

NODE_SCHEMA = "tree int, node int, feature string, threshold double, left int, right int, value double, cover double"


def random_tree(rnd, tree, features, depth):
    """Nodes of a random full tree with consistent covers (invented for the test)."""
    nodes = []

    def grow(node_id, d, cover):
        if d == depth or rnd.random() < 0.2:
            nodes.append((tree, node_id, None, None, None, None, round(rnd.uniform(-1, 1), 3), float(cover)))
            return node_id + 1
        left_cover = rnd.randint(1, cover - 1)
        feat = rnd.choice(features)
        me = node_id
        nxt = grow(node_id + 1, d + 1, left_cover)
        right_id = nxt
        nxt = grow(right_id, d + 1, cover - left_cover)
        nodes.append((tree, me, feat, round(rnd.uniform(0, 10), 2), me + 1, right_id, None, float(cover)))
        return nxt

    grow(0, 0, 1000)
    return nodes


def expected_score(x, nodes_by_tree, known):
    total = 0.0
    for nodes in nodes_by_tree.values():
        def walk(i):
            n = nodes[i]
            if n["feature"] is None:
                return n["value"]
            if n["feature"] in known:
                return walk(n["left"] if x[n["feature"]] < n["threshold"] else n["right"])
            l, r = nodes[n["left"]], nodes[n["right"]]
            return (l["cover"] * walk(n["left"]) + r["cover"] * walk(n["right"])) / n["cover"]
        total += walk(0)
    return total


def brute_shapley(x, nodes_by_tree, features):
    d = len(features)
    phi = {}
    for f in features:
        others = [g for g in features if g != f]
        total = 0.0
        for k in range(d):
            for subset in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(d - k - 1) / math.factorial(d)
                s = set(subset)
                total += w * (expected_score(x, nodes_by_tree, s | {f}) - expected_score(x, nodes_by_tree, s))
        phi[f] = total
    return phi


@pytest.mark.parametrize("seed", [1, 2])
def test_tree_shap_equals_brute_force(spark, seed):
    rnd = random.Random(seed)
    features = ["SP1", "OTHLDIS", "VSC_GX0", "TNS"]
    rows = []
    for t in range(3):
        rows += random_tree(rnd, t, features, depth=4)
    nodes = spark.createDataFrame(rows, NODE_SCHEMA)
    data = [{f: round(rnd.uniform(0, 10), 2) for f in features} for _ in range(6)]
    data.append({f: 5.0 for f in features})
    df = spark.createDataFrame(pd.DataFrame(data))
    per_row, order = at.tree_row_attributions(df, nodes)
    got = per_row.collect()

    pdf = pd.DataFrame(rows, columns=["tree", "node", "feature", "threshold", "left", "right", "value", "cover"])
    by_tree = {}
    for tree, t in pdf.groupby("tree"):
        by_tree[tree] = {int(r.node): {"feature": r.feature if isinstance(r.feature, str) else None, "threshold": r.threshold,
                                       "left": None if pd.isna(r.left) else int(r.left),
                                       "right": None if pd.isna(r.right) else int(r.right),
                                       "value": r.value, "cover": r.cover} for r in t.itertuples()}
    used = sorted(set(pdf["feature"].dropna()))
    assert order == used
    base = expected_score({}, by_tree, set())
    # attributions of rows come back in input order within the one partition of a small frame
    for x, r in zip(data, got):
        want = brute_shapley(x, by_tree, used)
        assert np.allclose(r["phi"], [want[f] for f in used], atol=1e-9)
        assert r["base"] == pytest.approx(base)
        assert sum(r["phi"]) == pytest.approx(r["score"] - base)


def test_linear_attribution_mean_abs_and_additivity(spark):
    weights = spark.createDataFrame(
        [("lin", "SP1", 2.0), ("lin", "OTHLDIS", -1.0), ("lin", "(intercept)", 5.0)], "model string, feature string, coef double"
    )
    rows = spark.createDataFrame([(10.0, 1.0), (20.0, 3.0)], "SP1 double, OTHLDIS double")
    background = spark.createDataFrame([(0.0, 0.0), (10.0, 2.0)], "SP1 double, OTHLDIS double")
    out = {r["feature"]: r["mean_abs_shap_value"] for r in at.linear_attribution(rows, background, weights).collect()}
    assert out == {"SP1": pytest.approx((10 + 30) / 2), "OTHLDIS": pytest.approx((0 + 2) / 2)}
    per_row = at.linear_row_attributions(rows, background, weights, "lin").collect()
    for r, (sp, oth) in zip(per_row, [(10.0, 1.0), (20.0, 3.0)]):
        assert r["SP1"] + r["OTHLDIS"] == pytest.approx((2 * sp - oth) - (2 * 5 - 1))


def test_rank_importance_orders_and_breaks_ties_by_name(spark):
    imp = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", 3.0)], "feature string, mean_abs_shap_value double")
    out = [(r["feature"], r["rank"]) for r in at.rank_importance(imp).orderBy("rank").collect()]
    assert out == [("c", 1), ("a", 2), ("b", 3)]


def test_importance_table_needs_one_value_per_name(spark):
    with pytest.raises(ValueError, match="2 names but 1 values"):
        at.importance_table(spark, ["a", "b"], [1.0])
    assert at.importance_table(spark, ["a"], [0.5]).count() == 1


def test_damaged_trees_read_as_leaves(spark):
    # Made-up node table with damage: a split without its right child, a leaf
    # without a value, a child pointing back to the root and a split without threshold.
    rows = [
        (0, 0, "SP1", 50.0, 1, 2, None, 100.0),
        (0, 1, "OTHLDIS", 10.0, 3, 9, None, 60.0),
        (0, 2, None, None, None, None, None, 40.0),
        (0, 3, None, None, None, None, 2.0, 30.0),
        (1, 0, "SP1", 20.0, 1, 0, None, 100.0),
        (1, 1, None, None, None, None, 5.0, 50.0),
        (2, 0, "TNS", None, 1, 2, None, 100.0),
        (2, 1, None, None, None, None, 7.0, 50.0),
        (2, 2, None, None, None, None, 9.0, 50.0),
        (3, 0, "SP1", 30.0, 1, 2, None, 100.0),
        (3, 1, None, None, None, None, 1.0, 25.0),
        (3, 2, None, None, None, None, -1.0, 75.0),
    ]
    nodes = spark.createDataFrame(rows, NODE_SCHEMA)
    df = spark.createDataFrame([(10.0, 5.0, 3.0), (60.0, 20.0, 1.0)], "SP1 double, OTHLDIS double, TNS double")
    per_row, order = at.tree_row_attributions(df, nodes)
    got = per_row.collect()
    # tree 0: SP1 < 50 goes to node 1, a split missing a child, so a leaf worth 0
    # tree 1: the right child is the root itself, so the root is a leaf worth 0
    # tree 2: no threshold, so a leaf worth 0; tree 3 is intact
    assert [r["score"] for r in got] == [1.0, -1.0]
    assert got[0]["base"] == pytest.approx(0.25 * 1.0 + 0.75 * -1.0)
    for r in got:
        assert sum(r["phi"]) == pytest.approx(r["score"] - r["base"])
    assert set(order) == {"OTHLDIS", "SP1", "TNS"}
