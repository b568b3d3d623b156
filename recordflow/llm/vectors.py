"""Exact nearest neighbours by inner product with a vector-approximation file.

Vectors are stored in blocks.  In a block every component is known by its
cell, one of 16 between the component's smallest and largest value.  The
corners of the cells bound a vector's score from above and below; exact
vectors are read in order of their upper bound until no further one can reach
the best scores found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.session import ship_package

CELLS = 16
BLOCK = 4096


def _blocks(vectors: DataFrame, scale: float) -> DataFrame:
    """Blocks of whole-numbered vectors: ``ids`` (64-bit), ``data`` (doubles) and ``width``.

    A component x becomes ``floor(scale * x)``.  Vectors that are null or hold
    a null, infinite or undefined component are left out, and so are empty ones.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows: dict[int, tuple[list[int], list[np.ndarray]]] = {}
            for i, v in zip(b.column("vec_id").to_pylist(), b.column("embedding")):
                x = np.array(v.as_py() if v.is_valid else [None], np.float64)
                if len(x) and np.isfinite(x).all():
                    ids, data = rows.setdefault(len(x), ([], []))
                    ids.append(i)
                    data.append(np.floor(scale * x))
            for width, (ids, data) in rows.items():
                for a in range(0, len(ids), BLOCK):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([np.array(ids[a:a + BLOCK], np.int64).tobytes()], pa.binary()),
                         pa.array([np.array(data[a:a + BLOCK]).tobytes()], pa.binary()), pa.array([width], pa.int32())],
                        ["ids", "data", "width"])

    return vectors.where(F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(
        run, "ids binary, data binary, width int")


def _exact(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Integer inner products; sums too large for doubles are taken in whole numbers."""
    if np.abs(vectors).max(initial=0) * np.abs(query).sum() < 2 ** 53:
        return (vectors @ query).astype(np.int64)
    total = (np.array([list(map(int, v)) for v in vectors], object) * np.array(list(map(int, query)), object)).sum(1)
    return np.array([min(max(int(t), -2 ** 63), 2 ** 63 - 1) for t in total], np.int64)


def search_block(ids: np.ndarray, data: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int) -> list[tuple[int, int, int]]:
    """The ``k`` best (query, vector, score) in one block; equal scores go to the smaller id."""
    low, high = data.min(0), data.max(0)
    step = np.where(high > low, (high - low) / CELLS, 1)
    cell = np.clip((data - low) // step, 0, CELLS - 1).astype(np.uint8)
    # Corners a little outwards, so that rounding cannot cut a vector off.
    slack = 1e-9 * (np.abs(low) + np.abs(high) + 1)
    floor, ceiling = low + cell * step - slack, low + (cell + 1.0) * step + slack
    plus, minus = np.maximum(queries, 0), np.minimum(queries, 0)
    upper = plus @ ceiling.T + minus @ floor.T
    lower = plus @ floor.T + minus @ ceiling.T
    own = query_ids[:, None] == ids[None, :]
    upper[own] = lower[own] = -np.inf
    out = []
    for q, query in enumerate(queries):
        order = np.argsort(-upper[q], kind="stable")[:len(ids) - int(own[q].sum())]
        if not len(order):
            continue
        # At least k vectors score this much, so vectors bounded below it are never read.
        sure = np.partition(lower[q][order], -min(k, len(order)))[-min(k, len(order))]
        order = order[upper[q][order] >= sure]
        found = np.zeros((0, 2), np.int64)
        for a in range(0, len(order), 64):
            if len(found) == k and upper[q][order[a]] < -found[-1, 0]:
                break
            near = order[a:a + 64]
            found = np.concatenate([found, np.stack([-_exact(data[near], query), ids[near]], 1)])
            found = found[np.lexsort((found[:, 1], found[:, 0]))][:k]
        out += [(int(query_ids[q]), int(i), int(-s)) for s, i in found.tolist()]
    return out


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, itself left out.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; a query
    gets all others if there are fewer than ``k``.  Only vectors of equal width
    are compared.  A vector without an id takes no part; a repeated row is one
    query, and is found as often as it occurs.  Blocks of queries visit the parts that hold the blocks of
    vectors, so no part holds all of either.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    held = _blocks(vectors, scale).withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)))
    asked = _blocks(vectors.where(is_query).dropDuplicates(["vec_id"]), scale).select(
        F.col("ids").alias("query_ids"), F.col("data").alias("queries"), "width",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for r in b.to_pylist():
                matrix = lambda name: np.frombuffer(r[name], np.float64).reshape(-1, r["width"])
                rows = search_block(np.frombuffer(r["ids"], np.int64), matrix("data"),
                                    np.frombuffer(r["query_ids"], np.int64), matrix("queries"), k)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                     ["query_id", "vec_id", "score"])

    # Merged, since a broadcast would hold the queries once for each part in the driver.
    found = held.join(asked.hint("merge"), ["part", "width"]).select("ids", "data", "width", "query_ids", "queries").mapInArrow(
        run, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
