"""User-code steps, generated records, file inventories and sorted-table lookups."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from recordflow.operators import fields as fieldops
from recordflow.operators.udx import combine_by_key, flat_map, reduce_groups
from recordflow.sinks import tables
from recordflow.sources.files import list_files
from recordflow.sources.generated import generate_records


def test_flat_map_with_setup_and_cleanup(spark):
    df = spark.createDataFrame([("a b",), ("",), ("c",)], "line string")
    got = flat_map(df, lambda row, st: [{"w": w, "n": st} for w in row["line"].split()],
                   "w string, n long", setup=lambda: 7, cleanup=lambda st: None).collect()
    assert sorted((r.w, r.n) for r in got) == [("a", 7), ("b", 7), ("c", 7)]


def test_reduce_groups_sees_ordered_values(spark):
    df = spark.createDataFrame([(1, 3), (1, 1), (1, 2), (2, 5)], "k long, v long")

    def firsts(key, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [key[0]], "vs": [",".join(map(str, rows["v"]))]})

    got = sorted(tuple(r) for r in reduce_groups(df, "k", firsts, "k long, vs string", ["v"]).collect())
    assert got == [(1, "1,2,3"), (2, "5")]


def test_combiner_runs_partial_then_final(spark):
    df = spark.createDataFrame([(k % 3, 1) for k in range(30)], "k long, v long").repartition(4)
    got = {r.k: r.v for r in combine_by_key(df, "k", "v", "sum", "sum", "long").collect()}
    assert got == {0: 10, 1: 10, 2: 10}


def test_generated_records_are_seeded(spark):
    a = generate_records(spark, 3, 10, seed=4)
    assert a.rdd.getNumPartitions() == 3 and a.count() == 30
    assert a.collect() == generate_records(spark, 3, 10, seed=4).collect()
    assert all(r.value.startswith("Text") and int(r.value[4:]) < 999999 for r in a.collect())


def test_project_and_swap(spark):
    df = spark.createDataFrame([("k", "v", 1)], "a string, b string, c long")
    assert tuple(fieldops.swap(df, "a", "b").first()) == ("v", "k")
    assert tuple(fieldops.project(df, "a", "b").first()) == ("k", "v")


def test_file_inventory_of_a_folder(spark, scratch):
    os.makedirs(f"{scratch}/in/sub")
    for name, body in [("a.txt", "x\ny\n"), ("sub/b.txt", "z\n"), ("_skip", "1\n"), (".skip", "1\n"),
                       ("empty.txt", "")]:
        with open(f"{scratch}/in/{name}", "w") as fh:
            fh.write(body)
    got = {os.path.basename(r.path): (r.length, r.md5) for r in
           list_files(spark, f"{scratch}/in", checksum=True).collect()}
    assert set(got) == {"a.txt", "b.txt", "empty.txt", "_skip", ".skip"}
    assert got["a.txt"][0] == 4


def test_sorted_table_point_lookups(spark, scratch):
    df = spark.range(0, 5000).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    tables.write_sorted_table(df, f"{scratch}/t", "k", files=10)
    probes = spark.createDataFrame([(7,), (4999,), (9999,), (None,)], "k long")
    got = tables.lookup_sorted(spark, f"{scratch}/t", "k", probes)
    assert sorted((r.k, r.v) for r in got.collect()) == [(7, 14), (4999, 9998)]
    assert len(got.inputFiles()) <= 2


def test_compact_sorted(spark, scratch):
    df = spark.range(0, 100).select((F.lit(99) - F.col("id")).alias("k"))
    tables.compact(df, f"{scratch}/c", 3, ["k"])
    files = sorted(f for f in os.listdir(f"{scratch}/c") if f.endswith(".parquet"))
    assert 1 <= len(files) <= 3
    parts = [pd.read_parquet(f"{scratch}/c/{f}")["k"].tolist() for f in files]
    flat = [x for p in parts for x in p]
    assert flat == sorted(flat) == list(range(100))


def test_fold_groups_streams_ordered_rows(spark):
    from recordflow.operators.udx import fold_groups

    df = spark.createDataFrame([(k % 3, v) for k, v in zip(range(3000), range(3000, 0, -1))],
                               "k long, v long").repartition(5)
    got = fold_groups(df, "k", ["v"], init=lambda k: [],
                      step=lambda st, row: (st + [row["v"]])[:2],
                      finish=lambda k, st: {"k": k, "smallest": st[0], "second": st[1]},
                      schema="k long, smallest long, second long").collect()
    want = {}
    for k in range(3):
        vals = sorted(v for kk, v in zip(range(3000), range(3000, 0, -1)) if kk % 3 == k)
        want[k] = (vals[0], vals[1])
    assert {r.k: (r.smallest, r.second) for r in got} == want


def test_command_line_runs_a_job(spark, small, scratch, capsys):
    from recordflow.__main__ import main

    main(["pairs.group_min", small, "--save", f"{scratch}/gm"])
    assert spark.read.parquet(f"{scratch}/gm").count() > 0


def test_hash_partition_text_and_long_keys(spark):
    from recordflow.operators.ordering import hash_partition

    def h31(data: bytes) -> int:
        h = 1
        for b in data:
            h = (31 * h + (b - 256 if b >= 128 else b)) & 0xFFFFFFFF
        return h

    words = spark.createDataFrame([("hello",), ("é",), ("",), ("zz",)], "w string")
    got = {r.w: (r.partition_id, pid) for pid, rows in
           enumerate(hash_partition(words, "w", 3).rdd.glom().collect()) for r in rows}
    for w, (assigned, where) in got.items():
        assert assigned == where == (h31(w.encode()) & 0x7FFFFFFF) % 3
    longs = spark.createDataFrame([(v,) for v in [0, 1, -1, 2**40 + 7, -(2**63)]], "k long")
    for r in hash_partition(longs, "k", 5).collect():
        v = r.k & 0xFFFFFFFFFFFFFFFF
        folded = (v ^ (v >> 32)) & 0xFFFFFFFF
        assert r.partition_id == (folded & 0x7FFFFFFF) % 5


def test_line_tasks_hold_consecutive_lines(spark):
    from recordflow.sources.text import with_line_tasks

    rows = [("/a", off, f"a{off}") for off in range(0, 70, 10)] + [("/b", off, f"b{off}") for off in range(0, 30, 10)]
    df = spark.createDataFrame(rows, "file_path string, byte_offset long, line string")
    for n in (1, 2, 3):
        tasks: dict[int, list] = {}
        for p in with_line_tasks(df, "file_path", "byte_offset", n).rdd.glom().collect():
            here = {r.task_id for r in p}
            assert not here & set(tasks)  # no task is spread over Spark partitions
            for r in p:
                tasks.setdefault(r.task_id, []).append((r.file_path, r.byte_offset))
        assert sorted(tasks) == list(range(len(tasks)))
        parts = [sorted(t) for t in tasks.values()]
        want = []
        for f, count in (("/a", 7), ("/b", 3)):
            offs = list(range(0, count * 10, 10))
            want += [[(f, o) for o in offs[i:i + n]] for i in range(0, count, n)]
        assert sorted(parts) == sorted(want)


def test_bloom_sizing():
    import math

    from recordflow.operators.joins import bloom_parameters

    m, k = bloom_parameters(1000, 0.005, 1 << 26)
    assert m % 64 == 0 and 11000 <= m <= 11100 and k == 8
    assert (1 - math.exp(-k * 1000 / m)) ** k <= 0.0051
    capped, _ = bloom_parameters(10**9, 0.005, 1 << 20)
    assert capped == 1 << 20
