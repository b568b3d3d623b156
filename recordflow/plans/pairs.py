"""Jobs over files of number pairs (``first\\tsecond[\\tthird]``).

A line is valid when, after splitting at tabs with trailing empty fields
dropped, fields 0 and 1 are plain signed 64-bit integers; invalid lines are
set aside.  Sorting jobs number rows with a distributed global ordinal, never
a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.hashing import uniform01
from recordflow.operators import fields as fieldops
from recordflow.operators.ordering import (
    range_partition_id,
    secondary_sort as secondary_sort_op,
    sort_pairs,
    split_points as split_points_op,
    with_ordinal,
)
from recordflow.operators.parse import parse_delimited, quarantine
from recordflow.session import new_run_dir
from recordflow.sinks.text import read_part_lines, write_lines
from recordflow.sources.tables import read_table

LINE_COLUMNS = ["file_path", "byte_offset", "line"]


def parse_pairs(lines: DataFrame) -> DataFrame:
    """``first`` and ``second`` from fields 0 and 1, plus a set-aside ``reason``."""
    return parse_delimited(lines, {}, {"first": 0, "second": 1}, sep="\t", min_fields=2)


def _valid_pairs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    valid, rejects = quarantine(parse_pairs(read_table(spark, root, "pair_lines")))
    if out is not None:
        # Set-aside lines go to their own output beside the job's result.
        write_lines(rejects.select(F.concat_ws("\t", "file_path", F.col("byte_offset").cast("string"),
                                               "reason", "line").alias("line")), f"{out}/rejects")
    return valid


def pair_sort(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct pairs in ascending order, written as text, with their 1-based position."""
    out = out or new_run_dir(spark, "pair_sort")
    numbered = sort_pairs(_valid_pairs(spark, root, out))
    write_lines(numbered.orderBy("position").select(
        F.concat_ws("\t", F.col("first").cast("string"), F.col("second").cast("string")).alias("line")),
        f"{out}/pairs")
    return numbered.select("first", "second", "position")


def group_min(spark: SparkSession, root: str) -> DataFrame:
    """Smallest second number per first number."""
    return _valid_pairs(spark, root).groupBy("first").agg(F.min("second").alias("min_second"))


def secondary_sort(spark: SparkSession, root: str) -> DataFrame:
    """Position of each pair inside its first-number group, by ascending second."""
    valid = _valid_pairs(spark, root).select("first", "second")
    return secondary_sort_op(valid, "first", ["second"]).select("first", "position", "second")


SORT_OPTIONS = "-k2,2nr -k1,1"


def sort_by_fields(spark: SparkSession, root: str, options: str = SORT_OPTIONS) -> DataFrame:
    """All lines ordered like Unix ``sort`` with the given key options."""
    lines = read_table(spark, root, "pair_lines").select("line")
    keys = fieldops.sort_key_columns(F.col("line"), options)
    return with_ordinal(lines, keys, "position", start=1).select("line", "position")


def field_selection(spark: SparkSession, root: str, spec: str = "2,0:1-") -> DataFrame:
    """Cut-style key and value fields of every line."""
    lines = read_table(spark, root, "pair_lines")
    key, value = fieldops.select_fields(F.col("line"), spec, "\t")
    return lines.select("file_path", "byte_offset", key.alias("key"), value.alias("value"))


def partition_by_fields(spark: SparkSession, root: str, n: int = 8) -> DataFrame:
    """Lines sharded by the hash of their first tab field."""
    lines = read_table(spark, root, "pair_lines")
    pid = fieldops.key_field_partition(F.col("line"), 1, 1, n)
    return lines.select(*LINE_COLUMNS, pid.alias("partition_id"))


def split_points(spark: SparkSession, root: str, partitions: int = 8) -> DataFrame:
    """Range boundaries for ``partitions`` from the sorted first numbers."""
    bounds = split_points_op(_valid_pairs(spark, root), "first", partitions)
    return spark.createDataFrame([(i + 1, b) for i, b in enumerate(bounds)],
                                 "boundary_index int, boundary bigint")


def total_order_sort(spark: SparkSession, root: str, out: str | None = None,
                     partitions: int = 8, freq: float = 0.1, max_samples: int = 10000,
                     seed: int = 7) -> DataFrame:
    """Globally sorted pairs in ``partitions`` outputs, split at sampled boundaries.

    Boundaries come from a seeded random sample (at most ``max_samples``
    keys), so only a bounded sample is ever ordered on its own.  Each output is
    sorted by first; outputs in partition order are globally sorted.
    """
    out = out or new_run_dir(spark, "total_order_sort")
    valid = _valid_pairs(spark, root).select("file_path", "byte_offset", "first", "second")
    u = uniform01(seed, F.col("file_path"), F.col("byte_offset"))
    sample = valid.filter(u < F.lit(freq)).orderBy(
        uniform01(seed + 1, F.col("file_path"), F.col("byte_offset"))).limit(max_samples)
    bounds = split_points_op(sample.select("first"), "first", partitions)
    pid = range_partition_id(F.col("first"), bounds)
    routed = valid.withColumn("partition_id", pid).repartitionById(partitions, F.col("partition_id"))
    write_lines(routed.sortWithinPartitions("first").select(
        F.concat_ws("\t", F.col("first").cast("string"), F.col("second").cast("string")).alias("line")),
        out)
    back = read_part_lines(spark, out)
    parts = F.split(F.col("line"), "\t")
    typed = back.select(parts.getItem(0).cast("bigint").alias("first"),
                        parts.getItem(1).cast("bigint").alias("second"), "partition_id")
    return with_ordinal(typed, ["first"], "position", start=1)
