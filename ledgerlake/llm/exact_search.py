"""Exact top-k search by inner product, with a KD-tree per shard.

Median splits along the widest side give every node a tight bounding box. A query's
greatest product with any vector in a box takes the upper or the lower side of each
component, by the sign of the query's own; boxes are opened in that order.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import read_table, saved
from ledgerlake.llm.inner_products import Node, Tree, best_products, whole_vectors

#: Vectors that a leaf may hold.
LEAF = 256


class KDTree(Tree):
    """Halves of halves, each with its bounding box."""

    def __init__(self, points: np.ndarray):
        self.nodes, lowest, highest = [], [], []
        todo = [(None, np.arange(len(points)))]
        while todo:
            parent, rows = todo.pop()
            inside = points[rows]
            low, high = inside.min(axis=0), inside.max(axis=0)
            lowest.append(low)
            highest.append(high)
            if parent is not None:
                self.nodes[parent].parts.append(len(self.nodes))
            axis = int(np.argmax(high - low))
            if len(rows) <= LEAF or high[axis] == low[axis]:
                self.nodes.append(Node([], rows))
                continue
            half = len(rows) // 2
            order = np.argpartition(inside[:, axis], half)
            todo += [(len(self.nodes), rows[order[:half]]), (len(self.nodes), rows[order[half:]])]
            self.nodes.append(Node([]))
        self.lowest, self.highest = np.stack(lowest), np.stack(highest)

    def bounds(self, queries: np.ndarray, nodes: list[int]) -> tuple[np.ndarray, np.ndarray]:
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        low, high = self.lowest[nodes].T, self.highest[nodes].T
        least, most = up @ low + down @ high, up @ high + down @ low
        # Rounding in the sums must not close a box.
        slack = 1e-9 * (np.abs(least) + np.abs(most)) + 1e-9 * np.abs(queries).sum(axis=1, keepdims=True)
        return least - slack, most + slack


def top_products(
    vectors: DataFrame, queries: Column, key: str = "vec_id", vector: str = "embedding", k: int = 10, scale: int = 1024
) -> DataFrame:
    """The ``k`` other vectors with the highest inner product for each row where ``queries`` holds.

    ``queries`` is a condition on the id column. Components count as ``floor(scale * x)``, so
    scores are whole numbers. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``,
    ties to the smaller id. Rows without an id take no part, nor do vectors that are NULL,
    empty or hold a NULL or non-finite component; a repeated id counts once. An empty table
    gives no rows.
    """
    rows = saved(whole_vectors(vectors, key, vector, scale))
    asking = rows.withColumnRenamed("id", key).where(queries).withColumnRenamed(key, "id")
    return best_products(rows, asking, k, KDTree).select("query_id", "rank", "vec_id", "score")


def embedding_top_products(spark: SparkSession, root: str, every: int = 100) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    return top_products(read_table(spark, root, "embeddings"), F.col("vec_id") % every == 0)
