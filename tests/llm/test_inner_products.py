"""Searches by inner product against brute force, with ties, copies and unusable rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import exact_search, hard_negatives, inner_products

NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module", autouse=True)
def small_shards():
    """Several shards and waves, and trees of several levels, on small tables."""
    patch = pytest.MonkeyPatch()
    patch.setattr(inner_products, "SHARD", 40)
    patch.setattr(inner_products, "WIDEN", 3)
    patch.setattr(exact_search, "LEAF", 8)
    patch.setattr(hard_negatives, "LEAF", 8)
    yield
    patch.undo()


@pytest.fixture(scope="module")
def rows():
    """Clusters, ties, a third of equal vectors, uneven lengths, and rows that take no part."""
    random = np.random.default_rng(11)
    centres = random.normal(size=(6, 5))
    matrix = centres[random.integers(0, 6, 400)] * random.uniform(0.2, 2, (400, 1)) + random.normal(size=(400, 5)) * 0.1
    matrix[100:230] = matrix[100]
    matrix = np.round(matrix, 1)
    odd = [None, [], [NAN, 1, 1, 1, 1], [INF, 1, 1, 1, 1], [None, 1, 1, 1, 1], [0.0] * 5, [1.0, 2.0]]
    vectors = [(i, v.tolist(), int(random.integers(0, 4))) for i, v in enumerate(matrix)]
    vectors += [(1000 + 10 * i, None if v is None else [None if x is None else float(x) for x in v], 1) for i, v in enumerate(odd)]
    return vectors + [(None, [1.0] * 5, 1), (2000, [1.0] * 5, None), vectors[0], vectors[10]]


@pytest.fixture(scope="module")
def vectors(spark, rows):
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    return frame.withColumns({c: F.lit("own") for c in ("id", "values", "part", "shard", "score", "width")})


def _whole(rows, scale):
    usable = {i: (v, x) for i, v, x in rows if i is not None and v and all(c is not None and np.isfinite(c) for c in v)}
    return {i: (np.floor(np.array(v) * scale).astype(int), x) for i, (v, x) in usable.items()}


def _ranked(whole, query):
    """Every other vector of the same length by score, highest first."""
    vector = whole[query][0]
    scores = [(-int(vector @ v), i) for i, (v, _) in whole.items() if i != query and len(v) == len(vector)]
    return [(i, -score) for score, i in sorted(scores)]


def test_top_products(vectors, rows):
    found = exact_search.top_products(vectors, F.col("vec_id") % 10 == 0, k=7)
    whole = _whole(rows, 1024)
    wanted = [
        (query, rank, i, score)
        for query in whole
        if query % 10 == 0
        for rank, (i, score) in enumerate(_ranked(whole, query)[:7], 1)
    ]
    assert sorted(map(tuple, found.collect())) == sorted(wanted)


def test_hard_negatives(vectors, rows):
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 5 == 0)
    whole = _whole([r for r in rows if r[2] is not None], 256)
    wanted = []
    for anchor in (i for i in whole if i % 5 == 0):
        ranked, label = _ranked(whole, anchor), whole[anchor][1]
        for positive, high in [r for r in ranked if whole[r[0]][1] == label][:5]:
            fits = [r for r in ranked if whole[r[0]][1] != label and 50 * high <= 100 * r[1] <= 95 * high]
            wanted += [(anchor, positive, n, i, high, score) for n, (i, score) in enumerate(fits[:3], 1)]
    assert wanted and sorted(map(tuple, found.collect())) == sorted(wanted)


def test_empty_tables_give_no_rows(vectors):
    nothing = vectors.where("false")
    assert exact_search.top_products(nothing, F.col("vec_id") >= 0).count() == 0
    assert hard_negatives.hard_negatives(nothing, F.col("vec_id") >= 0).count() == 0


@pytest.mark.parametrize("size", [100, 1 << 28, 1 << 33])
def test_products_stay_exact_for_large_numbers(size):
    left = np.array([[size, -size + 1, 3], [1, 2, 3]])
    exact = left.astype(object) @ left.astype(object).T
    assert inner_products.products(*inner_products.exact_types(left, left)).tolist() == np.clip(exact, -(1 << 63), (1 << 63) - 1).tolist()


@pytest.mark.parametrize("build", [exact_search.KDTree, hard_negatives.CoverTree])
def test_bounds_hold_for_every_node(build):
    random = np.random.default_rng(3)
    points = np.round(random.normal(size=(300, 4)) * random.uniform(1, 900, (300, 1)))
    points[:90] = points[0]
    queries = np.vstack([points[::7], np.zeros((1, 4))])
    tree = build(points)

    def below(node):
        held = tree.nodes[node]
        return held.rows if held.rows is not None else np.concatenate([below(p) for p in held.parts])

    assert sorted(below(0)) == list(range(300))
    least, most = tree.bounds(queries, list(range(len(tree.nodes))))
    for node in range(len(tree.nodes)):
        scores = queries @ points[below(node)].T
        assert (scores.min(axis=1) >= least[:, node]).all() and (scores.max(axis=1) <= most[:, node]).all()
