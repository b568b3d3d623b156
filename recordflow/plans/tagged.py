"""Declarative aggregation jobs over ``Type:id`` tagged values."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators import aggregates as agg
from recordflow.sources.tables import read_table

log = logging.getLogger("recordflow.tagged")


def _entries(spark: SparkSession, root: str) -> DataFrame:
    return agg.tagged_entries(read_table(spark, root, "tagged_values"))


def aggregate_tagged(spark: SparkSession, root: str) -> DataFrame:
    """All tagged aggregations in one job; unusable pairs are set aside and counted.

    The counts of set-aside pairs per reason (no colon, unknown type, bad
    value) are logged; there are at most three rows to bring back.
    """
    entries = _entries(spark, root)
    set_aside = {r["reason"]: r["count"] for r in
                 entries.filter(F.col("reason").isNotNull()).groupBy("reason").count().collect()}
    log.info("tagged pairs set aside: %s", set_aside)
    return agg.aggregate_entries(entries.filter(F.col("reason").isNull()))


def _of_kind(spark: SparkSession, root: str, kind: str) -> DataFrame:
    e = _entries(spark, root)
    return e.filter((F.col("kind") == kind) & F.col("reason").isNull())


def distinct_values_capped(spark: SparkSession, root: str, cap: int = 50) -> DataFrame:
    """Distinct values per ``UniqValueCount`` id, reported up to ``cap + 1``."""
    return agg.distinct_capped(_of_kind(spark, root, "UniqValueCount"), cap)


def value_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Weighted frequency of each value per ``ValueHistogram`` id."""
    return agg.value_histogram(_of_kind(spark, root, "ValueHistogram"))


def histogram_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per id: count, min, upper median, max, mean and deviation of value frequencies."""
    return agg.histogram_summary(agg.value_histogram(_of_kind(spark, root, "ValueHistogram")))
