"""Fixed-size probabilistic structures built as Spark aggregations.

The counting filter keeps ``m`` small counters; each key increments the
counters at ``k`` hashed positions and its estimated count is the smallest of
them.  Counts are pre-aggregated per key before hashing, so a hot key adds one
row per position instead of one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_positions(key: Column, m: int, k: int, seed: int = 0) -> Column:
    """Array of ``k`` positions in ``[0, m)`` from independently seeded 64-bit hashes."""
    return F.array(*[F.pmod(F.xxhash64(F.lit(seed + i), key), F.lit(m)) for i in range(k)])


def counting_filter_estimates(counts: DataFrame, key: str, count: str, m: int = 1 << 27,
                              k: int = 4, max_count: int = 15) -> DataFrame:
    """Estimate each key's count with a counting filter of ``m`` saturating counters.

    ``counts`` holds one row per key with its exact count.  Returns ``key``,
    the exact count and ``estimate``: the minimum over the key's ``k``
    counters, each counter capped at ``max_count``.
    """
    slots = counts.select(key, count, F.explode(hash_positions(F.col(key), m, k)).alias("_slot"))
    counters = (slots.groupBy("_slot")
                .agg(F.least(F.sum(count), F.lit(max_count)).cast("int").alias("_counter")))
    return (slots.join(counters, "_slot").groupBy(key)
            .agg(F.max(count).alias(count), F.min("_counter").alias("estimate")))


def change_counters(counters: DataFrame | None, counts: DataFrame, key: str, count: str, *, delete: bool = False,
                    m: int = 1 << 27, k: int = 4, max_count: int = 15) -> DataFrame:
    """Counters (``slot``, ``counter``) after adding or deleting a batch of ``counts`` per ``key``.

    Without ``counters`` they all start at 0; slots at 0 have no row, so there
    are never more than ``m``.  A counter that reaches ``max_count`` stays
    there, as it no longer tells how much it holds.
    """
    slots = counts.select(F.explode(hash_positions(F.col(key), m, k)).alias("slot"), F.col(count).cast("long").alias("change"),
                          F.lit(0).alias("counter"))
    if counters is not None:
        slots = slots.unionByName(counters.select("slot", F.lit(0).cast("long").alias("change"), "counter"))
    sums = slots.groupBy("slot").agg(F.sum("change").alias("change"), F.max("counter").alias("counter"))
    after = F.greatest(F.col("counter") - F.col("change"), F.lit(0)) if delete else F.least(F.col("counter") + F.col("change"), F.lit(max_count))
    return (sums.select("slot", F.when(F.col("counter") == max_count, max_count).otherwise(after).cast("int").alias("counter"))
            .where("counter > 0"))


def read_counters(counters: DataFrame, keys: DataFrame, key: str, m: int = 1 << 27, k: int = 4) -> DataFrame:
    """The estimate of each of ``keys``: the smallest of its counters."""
    slots = keys.select(key, F.explode(hash_positions(F.col(key), m, k)).alias("slot"))
    return (slots.join(counters, "slot", "left").groupBy(key)
            .agg(F.min(F.coalesce("counter", F.lit(0))).cast("int").alias("estimate")))
