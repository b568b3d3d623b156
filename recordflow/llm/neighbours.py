"""Approximate nearest neighbours by inner product with vantage-point trees, one for each shard of the vectors.

Each node of a tree picks one vector as vantage point and parts the rest at
their median distance from it.  By the triangle inequality, a query whose own
distance lies far from the median finds nothing nearer than its best results
on the other side.  Sides are already left out when ``relax`` times that gap
exceeds the distance of the worst result so far; with 1, none is lost.

Inner products turn into distances by one more coordinate that makes all
vectors of a shard equally long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.common import stored
from recordflow.session import ship_package

SHARD = 1 << 13
"""Vectors of one tree."""
LEAF = 512
"""Vectors that are compared without parting them further."""


def _levelled(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more coordinate, so that all are as long as the longest."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    return np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))])


def _distances(squares: np.ndarray, products: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(squares - 2 * products, 0))


def plant(vectors: np.ndarray, leaf: int = LEAF) -> tuple[np.ndarray, np.ndarray]:
    """Order of the vectors in the tree, and the median distance at each vantage point.

    A node is a run of the order: its vantage point, the nearer half of the
    rest, then the farther half.
    """
    points = _levelled(vectors)
    length = points[0] @ points[0]
    order, radius = np.arange(len(points)), np.zeros(len(points))
    open_runs = [(0, len(points))]
    while open_runs:
        a, b = open_runs.pop()
        if b - a <= leaf:
            continue
        rest = order[a + 1:b]
        away = _distances(2 * length, points[rest] @ points[order[a]])
        half = (b - a - 1) // 2
        parted = np.argpartition(away, half)
        order[a + 1:b], radius[a] = rest[parted], away[parted[half]]
        open_runs += [(a + 1, a + 1 + half), (a + 1 + half, b)]
    return order, radius


class _Best:
    """The ``k`` best scores of each query so far."""

    def __init__(self, queries: int, k: int):
        self.scores, self.rows = np.full((queries, k), -np.inf), np.full((queries, k), -1)

    def add(self, asked: np.ndarray, scores: np.ndarray, rows: np.ndarray, ids: np.ndarray) -> None:
        k = self.scores.shape[1]
        scores = np.concatenate([self.scores[asked], scores], 1)
        rows = np.concatenate([self.rows[asked], np.broadcast_to(rows, (len(asked), len(rows)))], 1)
        worst = np.partition(scores, -k, 1)[:, -k]
        # Equal scores go to the smaller id, so all that reach the worst one are compared.
        width = int((scores >= worst[:, None]).sum(1).max())
        near = np.argpartition(-scores, width - 1, 1)[:, :width] if width < scores.shape[1] else np.arange(width)[None, :]
        scores, rows = np.take_along_axis(scores, near, 1), np.take_along_axis(rows, near, 1)
        kept = np.lexsort((ids[rows], -scores), axis=1)[:, :k]
        self.scores[asked], self.rows[asked] = np.take_along_axis(scores, kept, 1), np.take_along_axis(rows, kept, 1)


def search_tree(ids: np.ndarray, vectors: np.ndarray, radius: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                k: int, relax: float, leaf: int = LEAF) -> tuple[np.ndarray, np.ndarray]:
    """For each query its ``k`` best scores in one tree and their rows (-1: none); ``vectors`` are in tree order."""
    length = np.einsum("ij,ij->i", vectors, vectors).max()
    squares = np.einsum("ij,ij->i", queries, queries) + length
    # Products are rounded, so that equal vectors score the same wherever they stand in the matrix.
    grain = np.exp2(np.ceil(np.log2(squares)) - 44)[:, None]
    best = _Best(len(queries), k)

    def compare(asked: np.ndarray, a: int, b: int) -> np.ndarray:
        products = np.rint(queries[asked] @ vectors[a:b].T / grain[asked]) * grain[asked]
        own = query_ids[asked][:, None] == ids[None, a:b]
        best.add(asked, np.where(own, -np.inf, products), np.arange(a, b), ids)
        return products[:, 0]

    def visit(asked: np.ndarray, a: int, b: int) -> None:
        if not len(asked) or b <= a:
            return
        if b - a <= leaf:
            compare(asked, a, b)
            return
        away = _distances(squares[asked], compare(asked, a, a + 1))
        half = a + 1 + (b - a - 1) // 2
        gap = away - radius[a]
        near, far = (a + 1, half), (half, b)
        visit(asked[gap < 0], *near)
        visit(asked[gap >= 0], *far)
        worst = _distances(squares[asked], best.scores[asked, -1])
        # A little more than the bound, for what rounding took away.
        open_side = relax * np.abs(gap) <= worst + 1e-6 * np.sqrt(squares[asked])
        visit(asked[(gap < 0) & open_side], *far)
        visit(asked[(gap >= 0) & open_side], *near)

    visit(np.arange(len(queries)), 0, len(ids))
    return best.scores, np.where(best.scores > -np.inf, best.rows, -1)


def _matrices(vectors: DataFrame, size: int, as_tree: bool) -> DataFrame:
    """Up to ``size`` vectors of one width in each row, in tree order if asked for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list[int], list[np.ndarray]]] = {}

        def row(width: int) -> pa.RecordBatch:
            ids, data = held.pop(width)
            ids, data, radius = np.array(ids, np.int64), np.array(data), np.zeros(0)
            if as_tree:
                order, radius = plant(data)
                ids, data = ids[order], data[order]
            return pa.RecordBatch.from_arrays(
                [pa.array([x.tobytes()], pa.binary()) for x in (ids, data, radius)] + [pa.array([width], pa.int32())],
                ["ids", "data", "radius", "width"])

        for batch in batches:
            for i, v in zip(batch.column("vec_id").to_pylist(), batch.column("embedding")):
                x = np.array(v.as_py() if v.is_valid else [None], np.float64)
                if x.any() and np.isfinite(x).all():
                    ids, data = held.setdefault(len(x), ([], []))
                    ids.append(i)
                    data.append(x)
                    if len(ids) == size:
                        yield row(len(x))
        for width in list(held):
            yield row(width)

    ship_package(vectors.sparkSession)
    return (vectors.where(F.col("vec_id").isNotNull())
            .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
            .mapInArrow(run, "ids binary, data binary, radius binary, width int"))


def build_trees(vectors: DataFrame, shard: int = SHARD) -> DataFrame:
    """Trees over all vectors, ``shard`` in each: a table that any number of searches can use.

    Vectors that are null, zero or hold a null, infinite or undefined
    component take no part, nor do those without an id.
    """
    return _matrices(vectors, shard, True)


def search(trees: DataFrame, queries: DataFrame, k: int = 20, relax: float = 1.0) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query, itself left out.

    ``relax`` of 1 finds the true ones; larger values leave out more of each
    tree.  Returns ``query_id``, ``rank`` (from 1; equal scores by smaller
    id), ``vec_id`` and ``score``.  Queries and vectors of different width
    are not compared.  Repeated rows are found as often as they occur; of
    queries with one id, one is asked.  Every query visits every tree, in
    blocks of queries and, at the same time, in all parts of the trees.
    """
    parts = int(trees.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    held = trees.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)))
    asked = _matrices(queries.dropDuplicates(["vec_id"]), SHARD, False).select(
        F.col("ids").alias("query_ids"), F.col("data").alias("queries"), "width",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                ids, asked_ids = (np.frombuffer(r[c], np.int64) for c in ("ids", "query_ids"))
                vectors, queries = (np.frombuffer(r[c]).reshape(-1, r["width"]) for c in ("data", "queries"))
                _, rows = search_tree(ids, vectors, np.frombuffer(r["radius"]), asked_ids, queries, k, relax)
                q, place = np.nonzero(rows >= 0)
                found = rows[q, place]
                # Summed row by row, so that equal vectors score exactly the same.
                scores = (vectors[found] * queries[q]).sum(1)
                yield pa.RecordBatch.from_arrays([pa.array(asked_ids[q]), pa.array(ids[found]), pa.array(scores)],
                                                 ["query_id", "vec_id", "score"])

    # Merged, since a broadcast would hold the queries once for each part in the driver.
    found = held.join(asked.hint("merge"), ["part", "width"]).select("ids", "data", "radius", "width", "query_ids", "queries").mapInArrow(
        run, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, relax: float = 1.0) -> DataFrame:
    """Plant trees over ``vectors`` and search them for the rows that ``is_query`` picks."""
    return search(stored(build_trees(vectors), "vector-trees"), vectors.where(is_query), k, relax)
