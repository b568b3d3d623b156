"""Parquet tables stored one per name under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_glob(root: str, name: str) -> str:
    """A glob naming the table's files, usable where a folder is required (streams)."""
    return f"{root.rstrip('/')}/{name}.parque[t]"
