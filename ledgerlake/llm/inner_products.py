"""Exact searches by inner product over sharded vectors.

Vectors are whole numbers, so inner products are exact. A hash deals the candidates
over shards of bounded size; each task turns one shard into a tree and answers every
query there. A tree bounds the products of all vectors below a node, and a search
opens the most promising leaves first, until no bound left reaches the query's k-th
best product.

Shards are searched in waves of 1, 8, 64 and so on. After each wave, every query takes
its k-th best product along, so that later trees are pruned from the start and few rows
leave a task. Vectors that no bound can tell apart are all compared: the work then grows
with queries times candidates, in blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.llm.common import saved

#: Candidates in one shard, and shards of a wave for each one of the wave before.
SHARD, WIDEN = 8_192, 8
#: Products without a limit.
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
_FOUND = "query_id long, part long, vec_id long, score long"


def whole_vectors(rows: DataFrame, key: str, vector: str, scale: int, label: Column | None = None) -> DataFrame:
    """``id``, ``label`` and ``values``, every component ``x`` as ``floor(scale * x)``.

    Left out are rows without an id, and vectors that are NULL, empty or hold a NULL or
    non-finite component. An id counts once: with the smallest of its labels and vectors.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(key).isNotNull() & (F.size(vector) > 0) & F.coalesce(finite, F.lit(False))
    values = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    row = F.struct((F.lit(0) if label is None else label).cast("long").alias("label"), values.alias("values"))
    once = rows.where(usable).groupBy(F.col(key).cast("long").alias("id")).agg(F.min(row).alias("row"))
    return once.select("id", "row.label", "row.values")


def exact_types(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two sets of whole-number rows in the fastest type that keeps their inner products exact."""
    reach = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    kind = np.float64 if reach < 1 << 53 else np.int64 if reach < 1 << 62 else object
    return left.astype(kind), right.astype(kind)


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of rows in one of the exact types; those beyond 64 bits stop at the limit."""
    scores = left @ right.T
    return np.clip(scores, LOWEST, HIGHEST).astype(np.int64) if scores.dtype == object else scores


@dataclass
class Node:
    """A part of a shard: its parts, or the rows of a leaf."""

    parts: list[int]
    rows: np.ndarray | None = None


class Tree:
    """Nodes over the vectors of a shard; subclasses split them and bound their products."""

    nodes: list[Node]

    def bounds(self, queries: np.ndarray, nodes: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest product of each query (row) with any vector below each node (column)."""
        raise NotImplementedError

    def open_leaves(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[list[int], np.ndarray]:
        """Leaves that may hold products from ``low`` to ``high``, and each query's upper bound there.

        The bound is minus infinity where a leaf holds nothing for a query.
        """
        leaves, bounds, level = [], [], [0]
        while level:
            least, most = self.bounds(queries, level)
            may = (most >= low[:, None]) & (least <= high[:, None])
            following = []
            for column, node in enumerate(level):
                if not may[:, column].any():
                    continue
                if self.nodes[node].rows is None:
                    following += self.nodes[node].parts
                else:
                    leaves.append(node)
                    bounds.append(np.where(may[:, column], most[:, column], -np.inf))
            level = following
        return leaves, np.stack(bounds, axis=1) if leaves else np.zeros((len(queries), 0))


def _first_copies(ids: np.ndarray, labels: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    """Rows that can be among ``k`` best: of equal vectors with one label, the ``k + 1`` smallest ids."""
    whole = np.ascontiguousarray(np.column_stack([labels, values]))
    _, group = np.unique(whole.view(f"V{whole.shape[1] * 8}").ravel(), return_inverse=True)
    order = np.lexsort((ids, group))
    group = group[order]
    place = np.arange(len(ids)) - np.searchsorted(group, group)
    return np.sort(order[place <= k])


def _best(found: list[tuple], k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` highest scores of each query row, ties to smaller ids: row, id, score and place."""
    row, near, score = (np.concatenate(part) for part in zip(*found, strict=True))
    order = np.lexsort((near, ~score, row))
    row, near, score = row[order], near[order], score[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return tuple(part[place < k] for part in (row, near, score, place))


def _runs_of(rows: np.ndarray, keys: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """The rows of each key, from arrays sorted by key."""
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return zip(np.split(rows, starts[1:]), keys[starts].tolist(), strict=True)


class Shard:
    """The candidates of one shard, ready to be asked."""

    def __init__(self, rows: pd.DataFrame, build: Callable[[np.ndarray], Tree], k: int):
        ids, labels, values = rows["id"].to_numpy(), rows["label"].to_numpy(), np.stack(rows["values"])
        kept = _first_copies(ids, labels, values, k)
        self.ids, self.labels, self.values, self.k = ids[kept], labels[kept], values[kept], k
        self.tree = build(self.values.astype(np.float64))

    def ask(self, asked: pd.DataFrame, same_label: bool | None) -> pd.DataFrame:
        """Each query's ``k`` best candidates here, best-first over the leaves."""
        queries = np.stack(asked["values"])
        own, label = asked["id"].to_numpy(), asked["label"].to_numpy()
        low, high = asked["low"].to_numpy().copy(), asked["high"].to_numpy()
        leaves, reach = self.tree.open_leaves(queries.astype(np.float64), low, high)
        queries, values = exact_types(queries, self.values)
        order = np.argsort(-reach, axis=1, kind="stable")
        best = (np.zeros(0, np.int64),) * 4
        at, step = 0, 1
        while at < len(leaves):
            chosen = order[:, at : at + step]
            promising = np.take_along_axis(reach, chosen, axis=1)
            rows, columns = np.nonzero((promising >= low[:, None]) & (promising > -np.inf))
            if not len(rows):
                break
            opened, found = chosen[rows, columns], [best[:3]]
            by_leaf = np.argsort(opened, kind="stable")
            rows, opened = rows[by_leaf], opened[by_leaf]
            for asking, leaf in _runs_of(rows, opened):
                members = self.tree.nodes[leaves[leaf]].rows
                scores = products(queries[asking], values[members])
                fits = (scores >= low[asking, None]) & (scores <= high[asking, None])
                fits &= self.ids[members] != own[asking, None]
                if same_label is not None:
                    fits &= (self.labels[members] == label[asking, None]) == same_label
                query, member = np.nonzero(fits)
                found.append((asking[query], self.ids[members[member]], scores[query, member].astype(np.int64)))
            best = _best(found, self.k)
            full = best[3] == self.k - 1
            low[best[0][full]] = best[2][full]
            at, step = at + step, step * 2
        row, near, score, _ = best
        return pd.DataFrame(
            {"query_id": own[row], "part": asked["part"].to_numpy()[row], "vec_id": near, "score": score}
        )


def _search(build: Callable[[np.ndarray], Tree], k: int, same_label: bool | None):
    """Read sorted rows: the candidates of a shard, then the queries that ask it."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        here, held, shard = None, [], None
        for batch in batches:
            for (width, number, asking), rows in batch.groupby(["width", "shard", "asking"]):
                if (width, number) != here:
                    here, held, shard = (width, number), [], None
                if not asking:
                    held.append(rows)
                elif held:
                    shard, held = Shard(pd.concat(held), build, k), []
                if asking and shard is not None:
                    yield shard.ask(rows, same_label)

    return run


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id", "part").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def best_products(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    build: Callable[[np.ndarray], Tree],
    same_label: bool | None = None,
) -> DataFrame:
    """The ``k`` highest inner products of every query, ties to the smaller id.

    ``candidates`` come from :func:`whole_vectors`, checkpointed by the caller. ``queries``
    have the same columns and may add ``part`` (several questions of one id) and the limits
    ``low`` and ``high`` of the products wanted. A query never finds its own id; with
    ``same_label`` it finds only rows of its label (true) or of other labels (false).
    Vectors of different lengths don't meet. Returns ``query_id``, ``part``, ``vec_id``,
    ``score`` and ``rank`` from 1.
    """
    preset = {"part": 0, "low": LOWEST, "high": HIGHEST}
    queries = queries.withColumns({c: F.lit(v).cast("long") for c, v in preset.items() if c not in queries.columns})
    columns = ["width", "shard", "asking", "id", "part", "label", "low", "high", "values"]
    shards = max(1, ceil(candidates.count() / SHARD))
    width = F.size("values").alias("width")
    members = candidates.select(
        "*", width, F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asking"),
        *(F.lit(v).cast("long").alias(c) for c, v in preset.items()),
    )
    asked = saved(queries.select("id", "part", "label", "low", "high", "values", width, F.lit(True).alias("asking")))
    best, first, size = None, 0, 1
    while first < shards:
        last = min(shards, first + size) - 1
        asking = asked
        if best is not None:
            reached = best.where(F.col("rank") == k).select(F.col("query_id").alias("id"), "part", "score")
            asking = asked.join(reached, ["id", "part"], "left").withColumn("low", F.greatest("low", "score"))
        asking = asking.withColumn("shard", F.explode(F.sequence(F.lit(first), F.lit(last))))
        wave = members.where(F.col("shard").between(first, last)).select(columns).union(asking.select(columns))
        dealt = wave.repartition("width", "shard").sortWithinPartitions("width", "shard", "asking")
        found = dealt.mapInPandas(_search(build, k, same_label), _FOUND)
        best = saved(_top(found if best is None else best.drop("rank").union(found), k))
        first, size = last + 1, size * WIDEN
    return best
