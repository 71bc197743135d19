"""Decision-tree structure as data: node tables, readable rules, and scoring by rules alone.

A fitted MLlib tree is walked once into a small node table (bounded by
2^(depth+1) nodes). From it come (a) nested CASE expressions that score a
whole table JVM-side without the model, optionally truncated at a shallower
depth, and (b) one readable rule per leaf. One deep fit serves a whole grid of
depths and split sizes when it is a regression tree on a 0/1 label: it makes the
same splits as a classifier, which however merges leaves of the same class.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


@dataclass
class Node:
    id: int
    depth: int
    feature: int | None
    threshold: float | None
    left: int | None
    right: int | None
    prediction: float
    prob1: float
    rows: float


def tree_nodes(model) -> list[Node]:
    """Nodes of a fitted binary-classification or regression tree, root first (id 0)."""
    nodes: list[Node] = []

    def walk(jnode, depth):
        idx = len(nodes)
        stats = list(jnode.impurityStats().stats())
        # Classes have a count each; a regression tree has rows, sum and sum of squares.
        total = stats[0] if len(stats) == 3 else sum(stats)
        prob1 = (stats[1] / total) if len(stats) >= 2 and total > 0 else float(jnode.prediction())
        nodes.append(Node(idx, depth, None, None, None, None, float(jnode.prediction()), float(prob1), float(total)))
        if jnode.getClass().getSimpleName() == "InternalNode":
            split = jnode.split()
            nodes[idx].feature = int(split.featureIndex())
            nodes[idx].threshold = float(split.threshold())
            nodes[idx].left = walk(jnode.leftChild(), depth + 1)
            nodes[idx].right = walk(jnode.rightChild(), depth + 1)
        return idx

    walk(model._java_obj.rootNode(), 0)
    return nodes


def _is_leaf(node: Node, max_depth: int | None) -> bool:
    return node.feature is None or (max_depth is not None and node.depth >= max_depth)


def rule_sql(nodes: list[Node], features: list[str], attr: str, max_depth: int | None = None) -> str:
    """A nested SQL CASE giving the leaf id, predicted class or class-1 probability of a row."""
    def build(i: int) -> str:
        n = nodes[i]
        if _is_leaf(n, max_depth):
            v = {"leaf": n.id, "prediction": n.prediction, "prob": n.prob1}[attr]
            return repr(float(v)) if attr == "prob" else str(int(v))
        return (f"CASE WHEN `{features[n.feature]}` <= {n.threshold!r} THEN {build(n.left)} "
                f"ELSE {build(n.right)} END")

    return build(0)


def rule_columns(nodes: list[Node], features: list[str], max_depth: int | None = None):
    """(leaf id, predicted class, probability of class 1) as Column expressions built from the rules."""
    return (F.expr(rule_sql(nodes, features, "leaf", max_depth)).cast("int"),
            F.expr(rule_sql(nodes, features, "prediction", max_depth)).cast("int"),
            F.expr(rule_sql(nodes, features, "prob", max_depth)).cast("double"))


def rule_texts(nodes: list[Node], names: list[str], max_depth: int | None = None) -> dict[int, str]:
    """Leaf id -> the conjunction of split conditions on its path."""
    out: dict[int, str] = {}

    def walk(i: int, path: list[str]):
        n = nodes[i]
        if _is_leaf(n, max_depth):
            out[n.id] = " AND ".join(path) if path else "TRUE"
            return
        name = names[n.feature]
        walk(n.left, path + [f"{name} <= {n.threshold:.6g}"])
        walk(n.right, path + [f"{name} > {n.threshold:.6g}"])

    walk(0, [])
    return out


def cut_back(nodes: list[Node], max_depth: int, min_rows: int = 2) -> list[Node]:
    """The tree as it would be with no split below ``max_depth`` and none of fewer than ``min_rows`` rows."""
    return [replace(n, prediction=float(n.prob1 > 0.5),
                    feature=None if n.depth >= max_depth or n.rows < min_rows else n.feature) for n in nodes]


def covering_leaves(nodes: list[Node], cut: list[Node]) -> list[int]:
    """For each leaf of a tree, left to right as MLlib numbers them, the leaf of the cut-back tree it falls in."""
    out: list[int] = []

    def walk(i: int, cover: int | None):
        cover = i if cover is None and cut[i].feature is None else cover
        if nodes[i].feature is None:
            out.append(cover)
        else:
            walk(nodes[i].left, cover)
            walk(nodes[i].right, cover)

    walk(0, None)
    return out


@dataclass
class Forest:
    """The nodes of all trees of a forest as arrays; a leaf is its own child. ``roots`` has the place of each tree's first."""
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    gain: np.ndarray


def load_forest(spark: SparkSession, path: str) -> Forest:
    """A saved regression forest on numeric features; its size is bounded by trees and depth, not by rows."""
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").select(
        "treeID", "id", "prediction", "gain", "leftChild", "rightChild", F.col("split.featureIndex").alias("feature"),
        F.get("split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold")).toPandas().sort_values(["treeID", "id"])
    place = np.arange(len(nodes))
    roots = place[(nodes["id"] == 0).to_numpy()]
    first = roots[np.cumsum(nodes["id"] == 0) - 1]
    leaf = (nodes["leftChild"] < 0).to_numpy()
    child = lambda side: np.where(leaf, place, first + nodes[side].to_numpy())
    return Forest(roots, np.where(leaf, 0, nodes["feature"]), nodes["threshold"].fillna(0.0).to_numpy(), child("leftChild"),
                  child("rightChild"), nodes["prediction"].to_numpy(), nodes["gain"].to_numpy())


def forest_scores(forest: Forest, rows: np.ndarray, settings: list[tuple[int, int, float]]) -> np.ndarray:
    """Mean prediction by row and setting (trees, depth, least gain), as if the forest had been grown with it.

    Trees of a forest are independent, and a split is chosen without regard to
    those below it. So the first trees, cut back to a depth and to splits of a
    least gain, are a forest of that setting.
    """
    own = np.arange(len(forest.value))
    grown = {}
    for gain in {g for _, _, g in settings}:
        cut = forest.gain < gain
        grown[gain] = np.where(cut, own, forest.left), np.where(cut, own, forest.right)
    sums = {(d, g): np.zeros(len(rows)) for _, d, g in settings}
    out, line = np.zeros((len(rows), len(settings))), np.arange(len(rows))
    for n, root in enumerate(forest.roots, 1):
        for gain, (left, right) in grown.items():
            at = np.full(len(rows), root)
            for depth in range(max(d for d, g in sums if g == gain) + 1):
                if (depth, gain) in sums:
                    sums[depth, gain] += forest.value[at]
                at = np.where(rows[line, forest.feature[at]] <= forest.threshold[at], left[at], right[at])
        for i, (trees, depth, gain) in enumerate(settings):
            if trees == n:
                out[:, i] = sums[depth, gain] / n
    return out


def staged_scores(forest: Forest, weights: list[float], rows: np.ndarray) -> np.ndarray:
    """Sum of the weighted trees' outputs for every row after each tree; trees are added one at a time."""
    out, line = np.zeros((len(rows), len(forest.roots))), np.arange(len(rows))
    for tree, (root, weight) in enumerate(zip(forest.roots, weights)):
        at = np.full(len(rows), root)
        while True:
            down = np.where(rows[line, forest.feature[at]] <= forest.threshold[at], forest.left[at], forest.right[at])
            if (down == at).all():
                break
            at = down
        out[:, tree] = weight * forest.value[at]
    return np.cumsum(out, axis=1)
