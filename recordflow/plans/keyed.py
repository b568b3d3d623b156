"""Jobs over keyed sources (``source_id``, ``rec_key``, ``rec_value``).

Sources are numbered 0 to 3; keys are skewed and repeated within a source.
Joins follow SQL null rules: a null key matches nothing, but nulls form one
group when rows are grouped by key.
"""

from __future__ import annotations

import logging

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators import joins
from recordflow.operators.join_tree import Inner, Node, Outer, Override, Source, join_tree
from recordflow.operators.ordering import with_ordinal
from recordflow.session import new_run_dir
from recordflow.sinks import sequence, tables
from recordflow.sinks.text import key_value_line, read_text_lines, write_lines
from recordflow.sources.tables import read_table

COLUMNS = ["source_id", "rec_key", "rec_value"]
log = logging.getLogger("recordflow.keyed")


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "keyed_records")


def _source(spark: SparkSession, root: str, i: int) -> DataFrame:
    return _records(spark, root).filter(F.col("source_id") == i).select("rec_key", "rec_value")


def sorted_table_write(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store all records ordered by key, with per-file key ranges; returns the stored rows."""
    out = out or new_run_dir(spark, "sorted_table_write")
    tables.write_sorted_table(_records(spark, root).select(*COLUMNS), out, "rec_key")
    return spark.read.parquet(out).select(*COLUMNS)


def range_scan(spark: SparkSession, root: str, start: int | None = 1000, stop: int | None = 5000,
               out: str | None = None) -> DataFrame:
    """Records with ``start <= rec_key < stop``, read from a key-ordered stored copy."""
    out = out or new_run_dir(spark, "range_scan")
    tables.write_sorted_table(_records(spark, root).select(*COLUMNS), out, "rec_key")
    return tables.range_scan(spark, out, "rec_key", start, stop).select(*COLUMNS)


def ordinal_numbering(spark: SparkSession, root: str) -> DataFrame:
    """Dense 0-based position of every record in (key, source, value) order, nulls first."""
    return with_ordinal(_records(spark, root).select(*COLUMNS), _record_order(), "ordinal").select(
        "ordinal", *COLUMNS)


def _record_order() -> list[Column]:
    return [F.asc_nulls_first(c) for c in ("rec_key", "source_id", "rec_value")]


def record_number_scan(spark: SparkSession, root: str, begin: int | None = None, end: int | None = None,
                       out: str | None = None) -> DataFrame:
    """Records numbered ``begin`` to ``end`` (exclusive) of a stored copy in key order; by default its second quarter."""
    out = out or new_run_dir(spark, "record_number_scan")
    tables.write_numbered_table(_records(spark, root).select(*COLUMNS), out, _record_order())
    total = tables.count_records(spark, out)
    return tables.scan_numbers(spark, out, total // 4 if begin is None else begin, total // 2 if end is None else end).select(
        "ordinal", *COLUMNS)


def _stored_pairs(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the records that have a key and a value as binary pairs and read these, with their bytes."""
    recs = _records(spark, root)
    storable = F.col("rec_key").isNotNull() & F.col("rec_value").isNotNull()
    log.info("binary pairs: %d rows with a null key or value set aside", recs.filter(~storable).count())
    sequence.write_long_text(recs.filter(storable), out, "rec_key", "rec_value")
    return sequence.typed(sequence.read_raw(spark, out))


def sequence_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write records as (long, text) sequence files and read them as text."""
    pairs = _stored_pairs(spark, root, out or new_run_dir(spark, "sequence_roundtrip"))
    return pairs.select(F.col("key").cast("string").alias("key_text"), F.col("value").alias("value_text"))


def binary_pair_bytes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Records stored as sequence files, read both as typed pairs and as the bytes of their keys and values."""
    pairs = _stored_pairs(spark, root, out or new_run_dir(spark, "binary_pair_bytes"))
    return pairs.select(F.col("key").alias("rec_key"), F.col("value").alias("rec_value"), "key_bytes", "value_bytes")


def keyed_text_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Text lines of value, tab, key; a null side drops the separator, two nulls drop the line."""
    out = out or new_run_dir(spark, "keyed_text_export")
    recs = _records(spark, root)
    write_lines(recs.select(key_value_line(F.col("rec_value"), F.col("rec_key")).alias("line")), out)
    return read_text_lines(spark, out)


def union_sources(spark: SparkSession, root: str) -> DataFrame:
    """Keyed records and SQL users mapped into common (origin, key, value) records."""
    recs = _records(spark, root).select(F.lit("records").alias("origin"),
                                        F.col("rec_key").alias("key"), F.col("rec_value").alias("value"))
    users = read_table(spark, root, "db_users").select(
        F.lit("users").alias("origin"), F.col("id").cast("bigint").alias("key"),
        F.col("name").alias("value"))
    return recs.unionByName(users)


def inner_join_sources(spark: SparkSession, root: str) -> DataFrame:
    """Three-way inner join of sources 0, 1 and 2 on rec_key."""
    srcs = [_source(spark, root, i).withColumnRenamed("rec_value", f"value_{i}") for i in range(3)]
    return joins.inner_join(srcs, "rec_key").select("rec_key", "value_0", "value_1", "value_2")


def outer_join_sources(spark: SparkSession, root: str) -> DataFrame:
    """Three-way full outer join recording which sources had each key."""
    srcs = [_source(spark, root, i) for i in range(3)]
    return joins.outer_join(srcs, "rec_key", "rec_value").select(
        "rec_key", "has_0", "value_0", "has_1", "value_1", "has_2", "value_2")


def override_join(spark: SparkSession, root: str) -> DataFrame:
    """Per key, every row of the highest-numbered source that has it."""
    return joins.override_join(_records(spark, root).select(*COLUMNS), "rec_key", "source_id")


def nested_join(spark: SparkSession, root: str) -> DataFrame:
    """inner(outer(source 0, source 1), source 2)."""
    outer = joins.outer_join([_source(spark, root, i) for i in range(2)], "rec_key", "rec_value")
    s2 = _source(spark, root, 2).withColumnRenamed("rec_value", "value_2")
    return joins.inner_join([outer, s2], "rec_key").select(
        "rec_key", "has_0", "value_0", "has_1", "value_1", "value_2")


def bucketed_join(spark: SparkSession, root: str, buckets: int = 16,
                  out: str | None = None) -> DataFrame:
    """Inner join of sources 0 and 1 stored in ``buckets`` key buckets, joined without a shuffle."""
    out = out or new_run_dir(spark, "bucketed_join")
    left = _source(spark, root, 0).withColumnRenamed("rec_value", "value_0")
    right = _source(spark, root, 1).withColumnRenamed("rec_value", "value_1")
    return joins.bucketed_join(left, right, "rec_key", buckets, out).select(
        "rec_key", "value_0", "value_1")


def lookup_value(spark: SparkSession, root: str) -> DataFrame:
    """For each distinct key of source 0, the smallest value of source 3 with that key."""
    probes = _source(spark, root, 0).select("rec_key").filter(F.col("rec_key").isNotNull()).distinct()
    return joins.lookup(probes, _source(spark, root, 3), "rec_key", "rec_value")


def closest_key(spark: SparkSession, root: str) -> DataFrame:
    """Nearest source 1 keys at or after and at or before each source 0 key."""
    return joins.asof_keys(_source(spark, root, 0).select("rec_key"),
                           _source(spark, root, 1).select("rec_key"), "rec_key")


def key_membership(spark: SparkSession, root: str) -> DataFrame:
    """Every source 0 record marked by whether its key occurs in source 1."""
    return joins.members(_source(spark, root, 0), _source(spark, root, 1).select("rec_key"),
                         "rec_key").select("rec_key", "rec_value", "member")


def bloom_semi_join(spark: SparkSession, root: str, fpp: float = 0.005) -> DataFrame:
    """Source 0 records whose key occurs in source 1, Bloom-filtered before the exact check."""
    return joins.bloom_semi_join(_source(spark, root, 0), _source(spark, root, 1).select("rec_key"),
                                 "rec_key", fpp).select("rec_key", "rec_value")


def keyed_lookup_sorted(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Source 3 records whose key is probed by source 0, read from a key-ordered stored copy.

    Source 3 is stored ordered by key with per-file key ranges; the distinct
    probe keys are matched against those ranges, so only files that can hold
    a probed key are opened.
    """
    out = out or new_run_dir(spark, "keyed_lookup_sorted")
    table = _records(spark, root).filter(F.col("source_id") == 3).select(*COLUMNS)
    tables.write_sorted_table(table, out, "rec_key")
    probes = _source(spark, root, 0).select("rec_key")
    return tables.lookup_sorted(spark, out, "rec_key", probes).select(*COLUMNS)


def _corrected_with_details(source: Callable[[int], Node]) -> Node:
    """Corrected records with their details, and what is known of excluded keys."""
    return Outer(Inner(Override(source(0), source(1)), source(2)), source(3))


def _not_excluded(found: Column) -> Column:
    return found["part0"].isNotNull() & found["part1"].isNull()


def join_with_tuple_rule(spark: SparkSession, root: str) -> DataFrame:
    """Records of source 0, as corrected by source 1, with details of source 2, but for the keys in source 3."""
    source = lambda i: Source(_records(spark, root).where(F.col("source_id") == i).select("rec_key", "source_id", "rec_value"))
    found = join_tree(_corrected_with_details(source), "rec_key", _not_excluded)
    record, detail = F.col("tuple.part0.part0"), F.col("tuple.part0.part1")
    return found.select("rec_key", record["source_id"].alias("origin"), record["rec_value"].alias("value"),
                        detail["rec_value"].alias("detail"))
