"""Hard negatives for contrastive training, through cover trees.

An anchor's positives are the nearest rows of its label. Hard negatives are rows of
other labels that score just below a positive: near enough to be confused with it, but
not so near that they may be unlabelled positives.

Every shard becomes a cover tree. One added component gives all its vectors the length
of the longest, so they lie on a sphere and the greatest inner product belongs to the
smallest angle. A node's covering radius is then an angle, which bounds the products of
everything below it from both sides. A search for products in a window skips nodes that
lie wholly outside and compares the rest exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import saved
from ledgerlake.llm.inner_products import Node, Tree, best_products, whole_vectors

#: Vectors a leaf may hold, and how much smaller each level's covering radius is.
LEAF, SHRINK = 128, 1.1


class CoverTree(Tree):
    """Centres whose radius covers all vectors below them, smaller at every level."""

    def __init__(self, points: np.ndarray):
        squares = np.square(points).sum(axis=1)
        self.length = max(1.0, float(np.sqrt(squares.max(initial=0))))
        added = np.sqrt(np.maximum(self.length**2 - squares, 0))
        sphere = np.column_stack([points, added]) / self.length
        self.nodes, centres, angles = [], [], []
        everything = np.arange(len(points))
        todo = [(None, 0, everything, _chords(sphere, everything, 0))]
        while todo:
            parent, centre, rows, gaps = todo.pop()
            radius = float(gaps.max())
            node = len(self.nodes)
            centres.append(sphere[centre])
            angles.append(2 * np.arcsin(min(1.0, radius / 2)))
            if parent is not None:
                self.nodes[parent].parts.append(node)
            if len(rows) <= LEAF or radius < 1e-6:
                self.nodes.append(Node([], rows))
                continue
            self.nodes.append(Node([]))
            # The centre stays one of the next level; each further centre lies outside all before it.
            while len(rows):
                near = gaps <= radius / SHRINK
                todo.append((node, centre, rows[near], gaps[near]))
                rows = rows[~near]
                if len(rows):
                    centre = int(rows[0])
                    gaps = _chords(sphere, rows, centre)
        self.centres, self.angles = np.stack(centres), np.array(angles)

    def bounds(self, queries: np.ndarray, nodes: list[int]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.sqrt(np.square(queries).sum(axis=1, keepdims=True))
        cosines = queries @ self.centres[nodes, :-1].T / np.maximum(lengths, 1e-300)
        angle, spread = np.arccos(np.clip(cosines, -1, 1)), self.angles[nodes]
        reach = lengths * self.length
        slack = 1e-6 * reach + 1e-6  # wider than what the angles lose to rounding
        least, most = np.cos(np.minimum(angle + spread, np.pi)), np.cos(np.maximum(angle - spread, 0))
        return reach * least - slack, reach * most + slack


def _chords(sphere: np.ndarray, rows: np.ndarray, centre: int) -> np.ndarray:
    """Straight distances on the unit sphere from one vector to others; its own is zero."""
    gaps = np.sqrt(np.maximum(2 - 2 * (sphere[rows] @ sphere[centre]), 0))
    gaps[rows == centre] = 0
    return gaps


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """Hard negatives of every row for which ``anchors`` (a condition on the id column) holds.

    Scores are inner products of components taken as ``floor(scale * x)``; higher ones come
    first, ties to the smaller id. An anchor's positives are its first rows of the same
    label, and each positive's negatives the first rows of other labels whose score lies
    within ``window``, in percent of the positive's. Returns ``anchor_id``, ``positive_id``,
    ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``; a positive
    with an empty window, such as any with a negative score, gives no rows.

    Rows without an id or label take no part, nor do vectors that are NULL, empty or hold a
    NULL or non-finite component. A repeated id counts once. Labels are whole numbers. An
    empty table gives no rows.
    """
    rows = saved(whole_vectors(vectors.where(F.col(label).isNotNull()), key, vector, scale, F.col(label)))
    asking = rows.withColumnRenamed("id", key).where(anchors).withColumnRenamed(key, "id")
    near = best_products(rows, asking, positives, CoverTree, same_label=True).select(
        F.col("query_id").alias("id"), F.col("vec_id").alias("part"), F.col("score").alias("positive_score")
    )
    score, (least, most) = F.col("positive_score").cast("decimal(24,0)"), window
    limits = near.select(
        "*", F.ceil(score * least / 100).cast("long").alias("low"), F.floor(score * most / 100).cast("long").alias("high")
    )
    windows = asking.join(limits.where("low <= high"), "id").drop("positive_score")
    found = best_products(rows, windows, negatives, CoverTree, same_label=False)
    return found.withColumnsRenamed({"query_id": "id"}).join(near, ["id", "part"]).select(
        F.col("id").alias("anchor_id"),
        F.col("part").alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
