"""Streaming jobs across several micro-batches, stops and restarts.

Input rows are made up for the test and arrive as separate files.
"""

from __future__ import annotations

import os

from recordflow.streaming import jobs
from tests.helpers import bag

LOG = "log_file string, byte_offset long, line string"


def add_file(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def test_totals_resume_without_loss_or_double_count(spark, scratch):
    src, out = f"{scratch}/in", f"{scratch}/out"
    os.makedirs(src)
    line = "1\tA\t-\t-\t-\t-\t{0}\t1\t1\t1"
    add_file(spark, src, "b1", [("/l", 0, line.format(1)), ("/l", 9, line.format(2))], LOG)
    add_file(spark, src, "b2", [("/l", 20, line.format(4)), ("/l", 30, "bad")], LOG)
    first = jobs.traffic_totals_stream(spark, None, out=out, source=src, max_files_per_trigger=1)
    assert bag(first.collect()) == bag([("A", 7, 3, 3, 3)])
    # Restart on the same output: the same line text at a new offset counts again.
    add_file(spark, src, "b3", [("/l", 40, line.format(1)),
                                ("/l", 50, "1\tB\t-\t-\t-\t-\t5\t5\t5\t5")], LOG)
    second = jobs.traffic_totals_stream(spark, None, out=out, source=src, max_files_per_trigger=1)
    assert bag(second.collect()) == bag([("A", 8, 4, 4, 4), ("B", 5, 5, 5, 5)])
    # A restart with nothing new changes nothing.
    third = jobs.traffic_totals_stream(spark, None, out=out, source=src)
    assert bag(third.collect()) == bag(second.collect())


def test_word_counts_resume(spark, scratch):
    src, out = f"{scratch}/in", f"{scratch}/out"
    os.makedirs(src)
    schema = "file_path string, byte_offset long, line string"
    add_file(spark, src, "b1", [("/f", 0, "Hello hello\tWorld")], schema)
    jobs.word_count_stream(spark, None, out=out, source=src)
    add_file(spark, src, "b2", [("/f", 20, "world ΟΔΟΣ")], schema)
    got = jobs.word_count_stream(spark, None, out=out, source=src)
    assert bag(got.collect()) == bag([("hello", 2), ("world", 2), ("οδος", 1)])


def test_late_put_after_delete_stays_deleted(spark, scratch):
    src, out = f"{scratch}/in", f"{scratch}/out"
    os.makedirs(src)
    schema = "row_key string, family string, qualifier string, value string, version long, op string"
    add_file(spark, src, "b1", [("r", "cf", "a", "new", 10, "put"), ("r", None, None, None, 8, "delete")],
             schema)
    add_file(spark, src, "b2", [("r", "cf", "b", "late", 5, "put"), ("s", "cf", "a", "x", 1, "put")],
             schema)
    jobs.cell_merge_stream(spark, None, out=out, source=src, max_files_per_trigger=1)
    add_file(spark, src, "b3", [("s", "cf", "a", "y", 1, "put")], schema)
    got = jobs.cell_merge_stream(spark, None, out=out, source=src, max_files_per_trigger=1)
    assert bag(got.collect()) == bag([("r", "cf", "a", "new", 10), ("s", "cf", "a", "y", 1)])


def test_change_log_compaction_keeps_latest_rows(spark, scratch):
    from recordflow.streaming.changelog import compact, read_latest, upsert_batch

    table = f"{scratch}/log"
    upsert_batch(spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long"), table, 0)
    upsert_batch(spark.createDataFrame([("a", 5)], "k string, n long"), table, 1)
    # Replaying batch 1 replaces its own rows instead of adding to them.
    upsert_batch(spark.createDataFrame([("a", 6)], "k string, n long"), table, 1)
    compact(spark, table, ["k"], "k string, n long", f"{scratch}/snap")
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/snap").collect())
    assert got == [("a", 6), ("b", 2)]
    assert sorted(tuple(r) for r in read_latest(spark, table, ["k"], "k string, n long").collect()) == got
