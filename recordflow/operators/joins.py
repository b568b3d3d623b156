"""Joins over keyed sources, re-expressed as Spark joins.

Null keys never match in a join (SQL rules) but form one group where rows are
grouped.  Multi-way joins are folds of two-way joins, so Catalyst and AQE pick
the strategy (sort-merge, broadcast, skew-split) per step.  No side is
forced to be broadcast, but for tables with one row per partition.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.operators.ordering import frozen_ranges
from recordflow.operators.sketches import hash_positions
from recordflow.session import ship_package


def inner_join(sources: Sequence[DataFrame], key: str) -> DataFrame:
    """Rows for keys present in every source; repeated keys give the cross product."""
    return reduce(lambda acc, s: acc.join(s, key, "inner"), sources)


def outer_join(sources: Sequence[DataFrame], key: str, value: str) -> DataFrame:
    """Full outer join of n keyed sources recording which sources had each key.

    Returns ``key`` and, per source i, ``has_i`` and ``value_i``; a source
    without the key contributes ``has_i = false`` and a null value, and the
    rows of the sources that have it form their cross product.  A null key
    matches nothing: each such row appears alone.

    Built as left joins from the set of all keys (combined per task before
    its shuffle) rather than as full outer joins: every source is joined once,
    and adaptive execution can split a hot key's growing left side over many
    tasks, which it cannot do for full outer joins.
    """
    k = F.col(key)
    acc = (reduce(DataFrame.unionByName, [s.select(key) for s in sources])
           .filter(k.isNotNull()).distinct())
    for i, s in enumerate(sources):
        real = s.filter(k.isNotNull()).select(key, F.lit(True).alias(f"_has{i}"),
                                              F.col(value).cast("string").alias(f"value_{i}"))
        acc = acc.join(real, key, "left")
    cols = []
    for i in range(len(sources)):
        cols += [F.coalesce(F.col(f"_has{i}"), F.lit(False)).alias(f"has_{i}"), F.col(f"value_{i}")]
    joined = acc.select(key, *cols)
    alone = []
    for i, s in enumerate(sources):
        per = []
        for j in range(len(sources)):
            per += [F.lit(i == j).alias(f"has_{j}"),
                    (F.col(value).cast("string") if i == j else F.lit(None).cast("string"))
                    .alias(f"value_{j}")]
        alone.append(s.filter(k.isNull()).select(key, *per))
    return reduce(DataFrame.unionByName, alone, joined)


def override_join(df: DataFrame, key: str, source: str) -> DataFrame:
    """Per key, all rows of the highest-numbered source that has it (null keys are one key)."""
    top = df.groupBy(key).agg(F.max(source).alias("_top"))
    cond = df[key].eqNullSafe(top[key]) & (df[source] == top["_top"])
    return df.join(top, cond, "left_semi")


def enrich(df: DataFrame, side: DataFrame, key: str) -> DataFrame:
    """Left join a side table to every row; Spark ships the side to all tasks if its bytes allow."""
    return df.join(side, key, "left")


def lookup(probes: DataFrame, table: DataFrame, key: str, value: str) -> DataFrame:
    """One value per probe key: the smallest non-null value, and whether the key exists."""
    best = table.groupBy(key).agg(F.min(value).alias("value"), F.lit(True).alias("found"))
    return (probes.join(best, key, "left")
            .select(key, F.coalesce("found", F.lit(False)).alias("found"), "value"))


def members(df: DataFrame, keys: DataFrame, key: str, name: str = "member") -> DataFrame:
    """Every row of ``df`` with ``name`` true when its non-null key is in ``keys``."""
    present = keys.filter(F.col(key).isNotNull()).groupBy(key).agg(F.lit(True).alias("_in"))
    return df.join(present, key, "left").withColumn(name, F.coalesce("_in", F.lit(False))).drop("_in")


def asof_keys(probes: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """For each distinct probe key: the nearest table key at or after it and at or before it.

    Probe and table keys are merged into one key-ordered set split into
    balanced ranges; each range finds neighbours locally and borrows the
    nearest table key of earlier or later ranges from a small per-range table.
    """
    merged = (probes.select(F.col(key).alias("k"), F.lit(True).alias("p"), F.lit(False).alias("t"))
              .unionByName(table.select(F.col(key).alias("k"), F.lit(False).alias("p"),
                                        F.lit(True).alias("t")))
              .filter(F.col("k").isNotNull())
              .groupBy("k").agg(F.max("p").alias("is_probe"), F.max("t").alias("is_table")))
    frozen = frozen_ranges(merged, ["k"])
    tkey = F.when(F.col("is_table"), F.col("k"))
    before = Window.partitionBy("_pid").orderBy("_seq").rowsBetween(Window.unboundedPreceding, 0)
    # Looking back in descending order keeps one running value; a window to the end is recomputed for each row.
    after = Window.partitionBy("_pid").orderBy(F.desc("_seq")).rowsBetween(Window.unboundedPreceding, 0)
    local = frozen.select("_pid", "k", "is_probe",
                          F.last(tkey, ignorenulls=True).over(before).alias("prev_local"),
                          F.last(tkey, ignorenulls=True).over(after).alias("next_local"))
    # One row per range partition: bounded by the partition count.
    per_range = frozen.groupBy("_pid").agg(F.max(tkey).alias("_max"), F.min(tkey).alias("_min"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.orderBy("_pid").rowsBetween(1, Window.unboundedFollowing)
    carry = per_range.select("_pid", F.max("_max").over(earlier).alias("carry_prev"),
                             F.min("_min").over(later).alias("carry_next"))
    return (local.filter("is_probe").join(F.broadcast(carry), "_pid")
            .select(F.col("k").alias("probe"),
                    F.coalesce("next_local", "carry_next").alias("next_key"),
                    F.coalesce("prev_local", "carry_prev").alias("prev_key")))


def bloom_parameters(n: int, fpp: float, max_bits: int) -> tuple[int, int]:
    """Bits and hash count for ``n`` keys at false-positive rate ``fpp``, bits capped."""
    n = max(n, 1)
    m = int(math.ceil(-n * math.log(fpp) / (math.log(2) ** 2)))
    m = max(64, min(m, max_bits))
    m = (m + 63) // 64 * 64
    k = max(1, int(round(m / n * math.log(2))))
    return m, min(k, 16)


def bloom_semi_join(df: DataFrame, keys: DataFrame, key: str, fpp: float = 0.005,
                    max_bits: int = 1 << 30, seed: int = 0) -> DataFrame:
    """Rows of ``df`` whose non-null key occurs in ``keys``, pre-filtered by a Bloom filter.

    The filter's bit table is built with a grouped bitwise OR over the key
    set and shipped to every task.  It has at most ``max_bits`` bits: 128 MB
    hold the rate for 97 million keys, and more keys only raise it.  Rows the filter rejects never reach
    the shuffle; the exact semi join then removes the false positives.
    """
    spark = df.sparkSession
    ship_package(spark)
    distinct = keys.select(key).filter(F.col(key).isNotNull()).distinct()
    n = distinct.count()
    m, k = bloom_parameters(n, fpp, max_bits)
    pos = F.explode(hash_positions(F.col(key), m, k, seed)).alias("_pos")
    words = (distinct.select(pos)
             .groupBy((F.col("_pos") / 64).cast("long").alias("_w"))
             .agg(F.bit_or(F.expr("shiftleft(1L, CAST(_pos % 64 AS INT))")).alias("_bits")))
    table = np.zeros(m // 64, dtype=np.uint64)
    found = words.toArrow()
    table[found.column("_w").to_numpy()] = found.column("_bits").to_numpy().view(np.uint64)
    shared = spark.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def might_contain(positions: pd.Series) -> pd.Series:
        arr = pa.array(positions, type=pa.list_(pa.int64()))
        flat = arr.flatten().to_numpy(zero_copy_only=False).astype(np.uint64)
        bits = (shared.value[flat >> np.uint64(6)] >> (flat & np.uint64(63))) & np.uint64(1)
        hit = bits.reshape(-1, k).all(axis=1) if len(arr) else np.zeros(0, dtype=bool)
        return pd.Series(hit)

    candidates = df.filter(F.col(key).isNotNull()).filter(
        might_contain(hash_positions(F.col(key), m, k, seed)))
    return candidates.join(distinct, key, "left_semi")


def bucketed_join(left: DataFrame, right: DataFrame, key: str, buckets: int, path: str,
                  how: str = "inner") -> DataFrame:
    """Store both sides bucketed and sorted by ``key``, then join them without an exchange.

    The tables are external (stored under ``path``) and registered under
    unique names in the session catalog.  Both sides must use the same bucket
    count; the join then reads bucket i of each side in the same task.
    """
    spark = left.sparkSession
    tag = uuid.uuid4().hex[:10]
    names = []
    for side, df in (("left", left), ("right", right)):
        name = f"bucketed_{side}_{tag}"
        # Dealt as the buckets are, so each bucket is one sorted file.
        (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", f"{path}/{side}")
         .mode("errorifexists").format("parquet").saveAsTable(name))
        names.append(name)
    # A merge hint keeps the bucket-by-bucket sort-merge join even when one
    # side is small enough that the planner would otherwise broadcast it.
    return spark.table(names[0]).hint("merge").join(spark.table(names[1]), key, how)
