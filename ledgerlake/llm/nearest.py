"""Approximate nearest neighbours through a hierarchical k-means tree.

The tree is fitted on a bounded sample and is small, so every task has it; every
vector is put into its leaf. A query walks the tree best-first: a priority queue
holds the branches seen, and the one with the nearest centre is opened next, so
leaves come out in order of promise. How many leaves a search visits is found by
widening: test queries with known neighbours are searched with more and more
leaves until their recall is reached.

Members and queries of a leaf meet in blocks of bounded size. A crowded leaf, such
as one of many equal vectors, spreads over as many groups of blocks as it needs.
Distances are exact for every pair compared.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.llm.common import read_table, saved

#: Vectors the tree is fitted on, branches of a node, and sample vectors a leaf may keep.
SAMPLE, BRANCHES, LEAF = 20_000, 8, 64
#: Test queries, and the recall they must reach.
TEST_QUERIES, RECALL = 200, 0.98
#: Vectors in one block of members, and queries in one block of queries.
MEMBERS, QUERIES = 2_000, 500
#: Member blocks of a leaf that meet its queries together; further ones form groups of their own.
TOGETHER = 32


@dataclass
class Tree:
    """Centres of all nodes; a node's children, or none for a leaf."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)

    def add(self, centre: np.ndarray) -> int:
        self.centres.append(centre)
        self.children.append([])
        return len(self.centres) - 1

    def leaves(self, query: np.ndarray, count: int, sizes: dict[int, int] | None = None, least: int = 0) -> list[int]:
        """The first ``count`` leaves in best-first order (all, if fewer).

        Where these hold fewer than ``least`` vectors by ``sizes``, further ones follow.
        """
        queue, found, held = [(0.0, 0)], [], 0
        while queue and (len(found) < count or held < least):
            _, node = heapq.heappop(queue)
            children = self.children[node]
            if not children:
                found.append(node)
                held += sizes.get(node, 0) if sizes else least
                continue
            gaps = np.square(self._stacked(node) - query).sum(axis=1)
            for gap, child in zip(gaps.tolist(), children, strict=True):
                heapq.heappush(queue, (gap, child))
        return found

    def _stacked(self, node: int) -> np.ndarray:
        cache = self.__dict__.setdefault("_centres_of", {})
        if node not in cache:
            cache[node] = np.stack([self.centres[c] for c in self.children[node]])
        return cache[node]

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: the nearest child at every level."""
        out = np.zeros(len(vectors), np.int64)
        todo = [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if not len(rows) or not self.children[node]:
                out[rows] = node
                continue
            nearest = _nearest(vectors[rows], self._stacked(node))
            for i, child in enumerate(self.children[node]):
                todo.append((child, rows[nearest == i]))
        return out


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin(np.square(centres).sum(axis=1) - 2 * vectors @ centres.T, axis=1)


def fit_tree(sample: np.ndarray, seed: int = 7) -> Tree:
    """Split the sample by k-means, and every part again, until parts are leaves.

    A part that k-means cannot split (equal vectors) stays a leaf of any size.
    """
    random, tree = np.random.default_rng(seed), Tree()
    tree.add(sample.mean(axis=0) if len(sample) else np.zeros(0))
    todo = [(0, sample)]
    while todo:
        node, rows = todo.pop()
        if len(rows) <= LEAF:
            continue
        centres = rows[random.choice(len(rows), BRANCHES, replace=False)]
        for _ in range(8):
            nearest = _nearest(rows, centres)
            used = np.unique(nearest)
            centres = np.stack([rows[nearest == i].mean(axis=0) for i in used])
        nearest = _nearest(rows, centres)
        used = np.unique(nearest)
        if len(used) < 2:
            continue
        for i in used:
            child = tree.add(centres[i])
            tree.children[node].append(child)
            todo.append((child, rows[nearest == i]))
    return tree


def usable(vector: str) -> Column:
    """Vectors with a length: not NULL, not all zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(rows) -> np.ndarray:
    rows = list(rows)
    return np.stack([np.asarray(r, np.float64) for r in rows]) if rows else np.zeros((0, 0))


def best_pairs(
    queries: np.ndarray, query_ids: np.ndarray, members: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` nearest members other than itself: row of the query, id, distance."""
    out = []
    for row, query in enumerate(queries):
        gaps = np.sqrt(np.square(members - query).sum(axis=1))
        gaps[ids == query_ids[row]] = np.inf
        if len(gaps) > k:
            near = np.flatnonzero(gaps <= np.partition(gaps, k - 1)[k - 1])
        else:
            near = np.arange(len(gaps))
        near = near[np.lexsort((ids[near], gaps[near]))][:k]
        near = near[np.isfinite(gaps[near])]
        out.append((np.full(len(near), row), ids[near], gaps[near]))
    return tuple(np.concatenate(part) for part in zip(*out, strict=True))


_PAIRS = "query_id long, vec_id long, score double, leaf long"


def _compare(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                query_ids = np.array([q["id"] for q in row.queries], np.int64)
                queries = _matrix(q["vector"] for q in row.queries)
                ids = np.array([m["id"] for m in row.members], np.int64)
                at, near, gaps = best_pairs(
                    queries, query_ids, _matrix(m["vector"] for m in row.members), ids, k
                )
                yield pd.DataFrame(
                    {"query_id": query_ids[at], "vec_id": near, "score": gaps, "leaf": row.leaf}
                )

    return run


def _block_counts(rows: DataFrame, size: int) -> DataFrame:
    """How many blocks of about ``size`` rows each leaf needs; the sample bounds the leaves."""
    return saved(rows.groupBy("leaf").agg(F.ceil(F.count("*") / size).cast("int").alias("blocks")))


def _packed(rows: DataFrame, counts: DataFrame, name: str) -> DataFrame:
    """The rows of each leaf in blocks, as many as ``counts`` says."""
    return (
        rows.join(F.broadcast(counts), "leaf")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
        .groupBy("leaf", "block")
        .agg(F.collect_list(F.struct("id", "vector")).alias(name))
    )


def _top(pairs: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(
    vectors: DataFrame, queries: Column, key: str = "vec_id", vector: str = "embedding", k: int = 10
) -> DataFrame:
    """The ``k`` nearest other vectors (Euclidean) of each row for which ``queries`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact distance in
    double precision; ties go to the smaller id. Rows whose id is NULL or whose
    vector is NULL, all zero or not finite take no part. Repeated ids count once.
    """
    spark = vectors.sparkSession
    rows = (
        vectors.where(F.col(key).isNotNull() & usable(vector))
        .withColumn("query", F.coalesce(queries, F.lit(False)))
        .select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), "query")
        .dropDuplicates(["id"])
    )
    count = rows.count()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    steps = 1_000_000
    draw = F.pmod(F.xxhash64("id", F.lit("tree")), F.lit(steps))
    sample = rows.where(draw < min(1.0, SAMPLE / count) * steps).orderBy("id")
    tree = fit_tree(_matrix(r["vector"] for r in sample.select("vector").collect()))
    shared = spark.sparkContext.broadcast(tree)

    def assigned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                batch["leaf"] = shared.value.assign(_matrix(batch["vector"]))
                yield batch

    indexed = saved(rows.mapInPandas(assigned, "id long, vector array<double>, query boolean, leaf long"))
    counts = _block_counts(indexed, MEMBERS)
    members = _packed(indexed.select("leaf", "id", "vector"), counts, "members")
    asking = indexed.where("query").select("id", "vector")
    visits = _visits(members, asking, shared, k)
    # One row for each leaf; a query's own vector is not among its neighbours.
    sizes = spark.sparkContext.broadcast(dict(map(tuple, indexed.groupBy("leaf").count().collect())))

    def visited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            leaves = [shared.value.leaves(np.asarray(v), visits, sizes.value, k + 1) for v in batch["vector"]]
            yield batch.assign(leaf=leaves).explode("leaf").astype({"leaf": "int64"})

    routed = saved(asking.mapInPandas(visited, "id long, vector array<double>, leaf long"))
    blocks = _packed(routed, _block_counts(routed, QUERIES), "queries").drop("block")
    groups = F.sequence(F.lit(0), F.floor((F.col("blocks") - 1) / TOGETHER).cast("int"))
    asked = blocks.join(F.broadcast(counts), "leaf").select("leaf", "queries", F.explode(groups).alias("group"))
    grouped = members.withColumn("group", F.floor(F.col("block") / TOGETHER).cast("int"))
    met = grouped.join(asked, ["leaf", "group"]).select("leaf", "members", "queries")
    pairs = met.mapInPandas(_compare(k), _PAIRS)
    return _top(pairs, k).select("query_id", "rank", "vec_id", "score")


def _visits(members: DataFrame, asking: DataFrame, tree, k: int) -> int:
    """Leaves a search must visit so that test queries reach the wanted recall.

    A bounded set of test queries is compared with every vector; the result says
    how far down each query's list of leaves its true neighbours lie.
    """
    tests = asking.orderBy(F.xxhash64("id")).limit(TEST_QUERIES).collect()
    if not tests:
        return 1
    spark = members.sparkSession
    sent = spark.sparkContext.broadcast(
        (np.array([r["id"] for r in tests], np.int64), _matrix(r["vector"] for r in tests))
    )

    def all_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        query_ids, queries = sent.value
        for batch in batches:
            for row in batch.itertuples():
                ids = np.array([m["id"] for m in row.members], np.int64)
                at, near, gaps = best_pairs(
                    queries, query_ids, _matrix(m["vector"] for m in row.members), ids, k
                )
                yield pd.DataFrame(
                    {"query_id": query_ids[at], "vec_id": near, "score": gaps, "leaf": row.leaf}
                )

    true = _top(members.mapInPandas(all_pairs, _PAIRS), k).select("query_id", "leaf").collect()
    everything = len(tree.value.centres)
    order = {
        r["id"]: {leaf: i for i, leaf in enumerate(tree.value.leaves(np.asarray(r["vector"]), everything))}
        for r in tests
    }
    depths = sorted(order[r["query_id"]][r["leaf"]] + 1 for r in true)
    visits = 1
    while depths and np.searchsorted(depths, visits, side="right") < RECALL * len(depths):
        visits = visits + max(1, visits // 8)
    return visits


def embedding_neighbours(spark: SparkSession, root: str, every: int = 100) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    return nearest_neighbours(
        read_table(spark, root, "embeddings"), F.col("vec_id") % every == 0
    )
