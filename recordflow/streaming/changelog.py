"""A keyed change-log table: one folder per micro-batch, latest row per key wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def upsert_batch(batch: DataFrame, table: str, batch_id: int) -> None:
    """Write the changed rows of one micro-batch; a replay of the batch overwrites them."""
    batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")


def read_latest(spark: SparkSession, table: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The current table: for every key, its row from the latest batch that changed it."""
    try:
        log = spark.read.schema(f"{schema}, batch long").parquet(table)
    except Exception as err:  # nothing written yet
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    values = [c for c in log.columns if c not in list(keys) + ["batch"]]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, table: str, keys: Sequence[str], schema: str, out: str) -> None:
    """Write the current table as one snapshot (for readers that do not merge the log)."""
    read_latest(spark, table, keys, schema).write.mode("errorifexists").parquet(out)
