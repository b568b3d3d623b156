"""Text line readers.

Lines end at LF, CR or CRLF by default, as the line reader of the original
jobs does; files written by this package use LF only and are read back with
``line_sep="\\n"`` so that carriage returns inside lines survive a round trip.
Names starting with ``_`` or ``.`` are skipped by Spark's file listing, as the
original input filter does; compressed files are decoded by their extension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.text import split_first


def read_lines(spark: SparkSession, paths: str | Sequence[str], *, line_sep: str | None = None,
               with_path: bool = False, max_len: int | None = None,
               path_glob: str | None = None) -> DataFrame:
    """One row per text line (``line``), optionally with the file it came from.

    ``max_len`` skips lines longer than that many UTF-8 bytes, as the line
    reader's maximum line length does.  ``path_glob`` keeps only matching file
    names.  A comma-separated string is a list of paths or globs; a path that
    matches nothing is an error.  Many small files are packed into few read
    tasks by Spark itself (``spark.sql.files.maxPartitionBytes`` and
    ``spark.sql.files.openCostInBytes`` set the task size).
    """
    if isinstance(paths, str):
        paths = [p for p in paths.split(",") if p]
    reader = spark.read.format("text")
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    if path_glob is not None:
        reader = reader.option("pathGlobFilter", path_glob)
    df = reader.load(list(paths)).withColumnRenamed("value", "line")
    if with_path:
        df = df.select(F.col("_metadata.file_path").alias("file_path"), "line")
    if max_len is not None:
        df = skip_long_lines(df, max_len)
    return df


def skip_long_lines(df: DataFrame, max_len: int, col: str = "line") -> DataFrame:
    """Drop rows whose ``col`` is longer than ``max_len`` UTF-8 bytes."""
    return df.filter(F.octet_length(F.col(col)) <= F.lit(max_len))


def read_key_value(df: DataFrame, col: str = "line", sep: str = "\t") -> DataFrame:
    """Key/value lines: split at the first ``sep``; no separator gives value ''."""
    key, value = split_first(F.col(col), sep)
    return df.withColumn("key", key).withColumn("value", value)


def with_line_tasks(df: DataFrame, file_col: str, offset_col: str, n: int = 2) -> DataFrame:
    """Number the tasks of ``n`` consecutive lines that every file consists of.

    Adds ``task_id`` (dense, 0-based, in file then offset order).  The last
    task of a file may be shorter.  All lines of a task are in one Spark
    partition, which holds many tasks: their number grows with the input, and
    the scheduler need not know them.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    from recordflow.operators.ordering import with_ordinal, with_running_sum

    numbered = with_ordinal(df, [F.col(file_col), F.col(offset_col)], "_line_no")
    per_file = (numbered.groupBy(file_col)
                .agg(F.min("_line_no").alias("_first"), F.count(F.lit(1)).alias("_lines"))
                .withColumn("_tasks", F.ceil(F.col("_lines") / F.lit(n)).cast("bigint")))
    per_file = with_running_sum(per_file, [file_col], "_tasks", "_task_base")
    task = F.col("_task_base") + F.floor((F.col("_line_no") - F.col("_first")) / F.lit(n))
    return (numbered.join(per_file.select(file_col, "_first", "_task_base"), file_col)
            .withColumn("task_id", task.cast("bigint"))
            .drop("_first", "_task_base", "_line_no").repartition("task_id"))

