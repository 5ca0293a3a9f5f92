"""Scores of a tree ensemble as one small expression.

All trees' nodes lie side by side in arrays, and a row walks down each tree by
looking up the next node. The expression has the same size for any ensemble.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODEL = "feature array<int>, threshold array<double>, left array<int>, right array<int>, value array<double>, root array<int>"


def tree_score(nodes: DataFrame, columns: list[str]) -> Column:
    """The sum over all trees of the value at the leaf that a row reaches from node 0.

    A row goes ``left`` where the feature is below the threshold, else ``right``. A node without
    a feature is a leaf; a leaf without a value, a child that is not there and a path that
    never ends add 0. A feature that is not among ``columns`` counts as 0. The model's nodes
    are held in memory, as the model itself.
    """
    rows = nodes.select("tree", "node", "feature", "threshold", "left", "right", "value").distinct().collect()
    place = {(r.tree, r.node): i for i, r in enumerate(rows, 1)}  # place 0 stands for what is not there
    names = {c: i for i, c in enumerate(columns, 1)}
    model = {"feature": [0], "threshold": [None], "left": [0], "right": [0], "value": [0.0]}
    below: dict[int, tuple[int, int]] = {}
    for i, r in enumerate(rows, 1):
        children = (i, i) if r.feature is None else (place.get((r.tree, r.left), 0), place.get((r.tree, r.right), 0))
        below[i] = children
        model["feature"].append(names.get(r.feature, 0))
        model["threshold"].append(r.threshold)
        model["left"].append(children[0])
        model["right"].append(children[1])
        model["value"].append(r.value or 0.0 if r.feature is None else 0.0)
    model["root"] = roots = sorted(i for (_, node), i in place.items() if node == 0)
    depth, level = 0, {i for i in roots if below[i] != (i, i)}
    while level and depth < len(rows):
        depth, level = depth + 1, {c for i in level for c in below[i] if c and below[c] != (c, c)}
    trees = F.from_json(F.lit(json.dumps(model)), MODEL)
    row = F.array(F.lit(0.0), *[F.col(c).cast("double") for c in columns])

    def step(node: Column, _: Column) -> Column:
        goes_left = F.get(row, F.get(trees["feature"], node)) < F.get(trees["threshold"], node)
        return F.when(goes_left, F.get(trees["left"], node)).otherwise(F.get(trees["right"], node))

    def leaf_value(root: Column) -> Column:
        leaf = F.aggregate(F.array_repeat(F.lit(0), depth), root, step) if depth else root
        return F.get(trees["value"], leaf)

    return F.aggregate(F.transform(trees["root"], leaf_value), F.lit(0.0), lambda total, value: total + value)
