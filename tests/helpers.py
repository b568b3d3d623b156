"""Helpers for tests: write small tables and compare results as multisets."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def write_table(spark, root: str, name: str, rows, schema: str) -> None:
    """Store ``rows`` as table ``name`` under ``root``."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(root, f"{name}.parquet"))


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def sql_rows(root: str, sql: str, tables) -> list:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in tables:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con.sql(sql).fetchall()


TABLES = ["traffic_log", "word_lines", "pair_lines", "db_users", "cell_puts", "job_runs",
          "task_attempts", "tagged_values", "keyed_records", "fs_listing"]
