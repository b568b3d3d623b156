"""Synthetic keyed records spread over a fixed number of input splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def generate_records(spark: SparkSession, splits: int = 3, rows_per_split: int = 10,
                     seed: int = 0) -> DataFrame:
    """``splits`` partitions of ``rows_per_split`` rows: (``key``, ``value``).

    The value is ``"Text"`` followed by a number below 999999 drawn from a
    seeded hash of the row id, so the same seed always gives the same rows.
    """
    ids = spark.range(0, splits * rows_per_split, numPartitions=splits)
    num = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(999999))
    return ids.select(F.col("id").alias("key"),
                      F.concat(F.lit("Text"), num.cast("string")).alias("value"))
