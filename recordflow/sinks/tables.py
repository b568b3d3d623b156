"""Key-ordered tables with a per-file key index, for lookups and range scans.

Rows are range-partitioned on the key (nulls first; a random tiebreak lets a
hot key span files) and sorted inside each file, so part files are ordered by
key within and across files.  A small index of each file's key range is
stored beside the data in ``_ranges`` (hidden from readers of the table), so
a range scan opens only files that can hold matching keys, and Parquet
statistics skip row groups inside them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.ordering import with_ordinal
from recordflow.session import ship_package

INDEX = "_ranges"


def write_sorted_table(df: DataFrame, path: str, key: str, files: int | None = None) -> None:
    """Write ``df`` ordered by ``key`` (nulls first) and record each file's key range."""
    spark = df.sparkSession
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    order = F.col(key).asc_nulls_first()
    (df.repartitionByRange(n, order, F.rand(11)).sortWithinPartitions(order)
     .write.mode("errorifexists").parquet(path))
    _write_key_index(spark, path, key)


def _write_key_index(spark: SparkSession, path: str, key: str) -> None:
    index = (spark.read.parquet(path)
             .groupBy(F.col("_metadata.file_path").alias("file_path"))
             .agg(F.min(key).alias("min_key"), F.max(key).alias("max_key"),
                  F.count(F.lit(1)).alias("rows"), F.count(key).alias("keyed_rows")))
    index.coalesce(1).write.mode("errorifexists").parquet(f"{path}/{INDEX}")


def write_numbered_table(df: DataFrame, path: str, order: Sequence[Column | str], number: str = "ordinal") -> None:
    """Write ``df`` in ``order`` with each record's number (from 0), and record each file's range of numbers."""
    with_ordinal(df, order, number).write.mode("errorifexists").parquet(path)
    _write_key_index(df.sparkSession, path, number)


def scan_numbers(spark: SparkSession, path: str, begin: int, end: int, number: str = "ordinal") -> DataFrame:
    """Records numbered from ``begin`` up to but not including ``end``, reading only files that hold some.

    A negative ``begin`` means 0; a negative ``end``, or one beyond the last record, means all that follow.
    """
    return range_scan(spark, path, number, max(begin, 0), end if end >= 0 else None)


def count_records(spark: SparkSession, path: str) -> int:
    """Number of records of a table with an index, without reading it."""
    return read_key_index(spark, path).agg(F.sum("rows")).first()[0] or 0


def read_key_index(spark: SparkSession, path: str) -> DataFrame:
    """The per-file key ranges of a table written by :func:`write_sorted_table`."""
    return spark.read.parquet(f"{path}/{INDEX}")


def range_scan(spark: SparkSession, path: str, key: str, start=None, stop=None) -> DataFrame:
    """Rows with ``start <= key < stop`` (a None bound is open), reading only candidate files."""
    index = read_key_index(spark, path).filter(F.col("keyed_rows") > 0)
    cond = F.col(key).isNotNull()
    if start is not None:
        index = index.filter(F.col("max_key") >= F.lit(start))
        cond = cond & (F.col(key) >= F.lit(start))
    if stop is not None:
        index = index.filter(F.col("min_key") < F.lit(stop))
        cond = cond & (F.col(key) < F.lit(stop))
    # One row per file of the table: the list of files to open.
    files = [r["file_path"] for r in index.select("file_path").collect()]
    if not files:
        return spark.read.parquet(path).limit(0)
    return spark.read.parquet(*files).filter(cond)


def lookup_sorted(spark: SparkSession, path: str, key: str, probes: DataFrame) -> DataFrame:
    """Stored rows whose key equals a probe key, reading only files whose range can hold one.

    The files are ordered by key, so each task finds its probes' files by
    binary search in the list of ranges (one entry per file of the table).
    Only those files are scanned and semi-joined with the probes.
    """
    ship_package(spark)
    index = (read_key_index(spark, path).filter(F.col("keyed_rows") > 0)
             .orderBy("min_key", "max_key").select("min_key", "max_key", "file_path").collect())
    wanted = probes.select(key).filter(F.col(key).isNotNull())
    if not index:
        return spark.read.parquet(path).limit(0)
    ranges = spark.sparkContext.broadcast(([r.min_key for r in index], [r.max_key for r in index]))

    def files_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        low, high = map(pd.Series, ranges.value)
        change = np.zeros(len(low) + 1, np.int64)
        for batch in batches:
            first, end = high.searchsorted(batch[key], "left"), low.searchsorted(batch[key], "right")
            inside = first < end
            np.add.at(change, first[inside], 1)
            np.add.at(change, end[inside], -1)
        yield pd.DataFrame({"file": np.flatnonzero(np.cumsum(change) > 0)})

    hits = wanted.mapInPandas(files_of, "file long").distinct().collect()
    if not hits:
        return spark.read.parquet(path).limit(0)
    stored = spark.read.parquet(*(index[r.file].file_path for r in hits))
    return stored.join(wanted.distinct(), key, "left_semi")


def compact(df: DataFrame, path: str, files: int, sort_by: list[str] | None = None,
            fmt: str = "parquet") -> None:
    """Rewrite ``df`` into at most ``files`` files, optionally globally sorted by ``sort_by``."""
    out = (df.repartitionByRange(files, *sort_by).sortWithinPartitions(*sort_by) if sort_by
           else df.repartition(files))
    out.write.mode("errorifexists").format(fmt).save(path)
