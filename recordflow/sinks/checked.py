"""Loading records into a typed table, with the bad ones set aside and limited in number."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from recordflow.session import observed
from recordflow.sinks.text import write_lines
from recordflow.sources.files import file_system


class TooManyBadRecords(RuntimeError):
    """More records are bad than a load accepts."""


def load_table(records: DataFrame, path: str, bad_line: str, partition_by: str, max_bad: int | None = None) -> dict[str, int]:
    """Store ``records`` below ``path``: a table of the good ones, text lines of the bad ones.

    A record is bad if ``bad_line`` is not null; that line is written to
    ``<path>/rejects``.  Good records go to ``<path>/table`` as Parquet in one
    folder for each ``partition_by``.  Everything is written aside in one pass
    and published by renaming the folder once the counts are known: with more
    than ``max_bad`` bad records nothing is left, and :class:`TooManyBadRecords`
    is raised.  Returns the number of records in ``table`` and ``rejects``.
    """
    spark = records.sparkSession
    fs, target = file_system(path)
    aside = f"{path.rstrip('/')}-loading-{uuid.uuid4().hex[:12]}"
    seen, bad = Observation("load"), F.col(bad_line).isNotNull()
    rows = records.observe(seen, F.count_if(~bad).alias("table"), F.count_if(bad).alias("rejects"))
    try:
        (rows.withColumn("_kind", F.when(bad, "rejects").otherwise("table"))
         .write.partitionBy("_kind", partition_by).parquet(f"{aside}/rows"))
        counts = observed(seen, "table", "rejects")
        if max_bad is not None and counts["rejects"] > max_bad:
            raise TooManyBadRecords(f"{counts['rejects']} bad records, {max_bad} are accepted")
        stored = spark.read.schema(records.schema)
        if counts["rejects"]:
            write_lines(stored.parquet(f"{aside}/rows/_kind=rejects"), f"{aside}/done/rejects", bad_line)
        else:
            write_lines(records.limit(0), f"{aside}/done/rejects", bad_line)
        _, inner = file_system(aside)
        if counts["table"]:
            fs.move(f"{inner}/rows/_kind=table", f"{inner}/done/table")
        else:
            records.limit(0).write.parquet(f"{aside}/done/table")
        if fs.get_file_info(target).type.name != "NotFound":
            raise FileExistsError(path)
        fs.create_dir(target.rpartition("/")[0], recursive=True)
        fs.move(f"{inner}/done", target)
    finally:
        _, inner = file_system(aside)
        if fs.get_file_info(inner).type.name != "NotFound":
            fs.delete_dir(inner)
    return counts


def read_loaded(records: DataFrame, path: str, bad_line: str) -> DataFrame:
    """The good records that :func:`load_table` stored, with the columns of ``records``."""
    columns = [f for f in records.schema if f.name != bad_line]
    return records.sparkSession.read.schema(type(records.schema)(columns)).parquet(f"{path}/table")
