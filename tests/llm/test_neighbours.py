"""Vantage-point trees against comparing everything with everything."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from recordflow.llm import neighbours

SCHEMA = "vec_id long, embedding array<double>, score string"


def all_compared(rows, k):
    kept = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v]
    kept = [(i, x) for i, x in kept if np.isfinite(x).all() and x.any()]
    found = set()
    for q, x in kept:
        if q % 20 == 0:
            best = sorted((-(x * y).sum(), i) for i, y in kept if i != q and len(y) == len(x))[:k]
            found |= {(q, n, i, -s) for n, (s, i) in enumerate(best, 1)}
    return found


def test_without_relaxing_all_neighbours_are_found(spark):
    rng = np.random.default_rng(5)
    # Different lengths, many equal vectors, and rows that take no part.
    rows = [(i, (rng.normal(size=6) * rng.choice([0.1, 1, 30])).round(2).tolist()) for i in range(1500)]
    rows += [(i, rows[7][1]) for i in range(1500, 1800)] + [(1800, [1.0, 2.0]), (1801, [3.0, 1.0])]
    rows += [(1820, None), (1840, [0.0] * 6), (1860, [1.0, None] * 3), (1880, [float("inf")] * 6), (1900, []), (None, [9.0] * 6)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    found = neighbours.search(neighbours.build_trees(vectors, 700), vectors.where("vec_id % 20 = 0"), 20)
    assert {tuple(r) for r in found.collect()} == all_compared(rows, 20)
    # The queries' copies for all parts must not pass through the driver.
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_trees_lose_nothing_unless_relaxed():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 5))
    vectors = np.concatenate([c + 0.05 * rng.normal(size=(50, 5)) for c in centres])
    ids = np.arange(len(vectors))
    order, radius = neighbours.plant(vectors, 16)
    products = vectors[:100] @ vectors.T
    products[np.arange(100), np.arange(100)] = -np.inf
    true = np.sort(products, 1)[:, :-11:-1]
    recall = []
    for relax in (1.0, 3.0, 1000.0):
        scores, _ = neighbours.search_tree(ids[order], vectors[order], radius, ids[:100], vectors[:100], 10, relax, 16)
        recall.append((scores >= true[:, -1:] - 1e-9).mean())
    assert recall[0] == 1 and recall[0] >= recall[1] > recall[2]


def test_few_vectors_and_none(spark):
    pair = spark.createDataFrame([(0, [1.0, 2.0], "x"), (0, [1.0, 2.0], "x"), (3, [2.0, 2.0], "x")], SCHEMA)
    assert [tuple(r) for r in neighbours.nearest(pair, F.col("vec_id") == 0).collect()] == [(0, 1, 3, 6.0)]
    assert neighbours.nearest(pair.limit(0), F.col("vec_id") == 0).count() == 0
