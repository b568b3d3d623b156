"""Round trips through the writers, including awkward routes and binary layouts."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from recordflow.sinks import sequence, tables
from recordflow.sinks.binary import read_records, split_tab_count_records, write_records
from recordflow.sinks.text import (
    key_value_line,
    read_named,
    read_routed,
    read_text_lines,
    write_lines,
    write_named,
    write_routed,
)


def test_key_value_lines_drop_null_sides(spark, scratch):
    df = spark.createDataFrame([("k", "v"), (None, "v"), ("k", None), (None, None), ("", "v")],
                               "k string, v string")
    write_lines(df.select(key_value_line(F.col("k"), F.col("v")).alias("line")), f"{scratch}/o")
    got = sorted(r.line for r in read_text_lines(spark, f"{scratch}/o").collect())
    assert got == sorted(["k\tv", "v", "k", "\tv"])


def test_lines_keep_carriage_returns(spark, scratch):
    df = spark.createDataFrame([("a\rb",), ("",), ("c\r",)], "line string")
    write_lines(df, f"{scratch}/o", compression="gzip")
    assert glob.glob(f"{scratch}/o/*.gz") and os.path.exists(f"{scratch}/o/_SUCCESS")
    assert sorted(r.line for r in read_text_lines(spark, f"{scratch}/o").collect()) == ["", "a\rb", "c\r"]


def test_routes_survive_empty_slashes_and_length(spark, scratch):
    long_route = "w" * 400
    routes = ["", "a/b", "hello", "x%2F", long_route, "日志" * 60 + "/a", "日志" * 60 + "/b", "..", "é ü+"]
    df = spark.createDataFrame([(r, f"line-{i}") for i, r in enumerate(routes)], "r string, l string")
    write_routed(df, f"{scratch}/o", F.col("r"), F.col("l"))
    back = read_routed(spark, f"{scratch}/o").collect()
    got = {r.line: r.route for r in back}
    assert got == {f"line-{i}": r for i, r in enumerate(routes)}


def test_named_outputs_count_records(spark, scratch):
    a = spark.createDataFrame([("x",), ("y",)], "line string")
    b = spark.createDataFrame([("z",)], "line string")
    counts = write_named({"totals": a, "rejects": b}, f"{scratch}/o")
    assert counts == {"totals": 2, "rejects": 1}
    assert sorted(r.line for r in read_named(spark, f"{scratch}/o", "totals").collect()) == ["x", "y"]


def test_raw_records_back_to_back(spark, scratch):
    records = [b"ab\t" + bytes(8), b"c\t" + b"\n\r\t\t\x00\xff12", b"\t" + b"x" * 8] * 50
    df = spark.createDataFrame([(bytearray(r),) for r in records], "record binary")
    write_records(df.repartition(2), f"{scratch}/o")
    assert sorted(os.listdir(f"{scratch}/o")) == ["part-00000.bin", "part-00001.bin"]
    for chunk in (1, 10, 1 << 20):
        found = read_records(spark, f"{scratch}/o", split_tab_count_records, chunk)
        assert sorted(bytes(r.record) for r in found.collect()) == sorted(records)
    with pytest.raises(FileExistsError):
        write_records(df, f"{scratch}/o")


def test_sequence_file_bytes_and_pairs(spark, scratch):
    rows = [(-5, "é"), (2**40, ""), (7, "x" * 127), (8, "x" * 128), (9, "y" * 300), (1, "z" * 70_000)]
    sequence.write_long_text(spark.createDataFrame(rows, "k long, v string"), f"{scratch}/seq", "k", "v")
    found = sequence.typed(sequence.read_raw(spark, f"{scratch}/seq")).collect()
    assert sorted((r.key, r.value) for r in found) == sorted(rows)
    sizes = {127: b"\x7f", 128: b"\x8f\x80", 300: b"\x8e\x01\x2c", 70_000: b"\x8d\x01\x11\x70"}
    for r in found:
        text = r.value.encode()
        assert bytes(r.key_bytes) == r.key.to_bytes(8, "big", signed=True)
        assert bytes(r.value_bytes) == sizes.get(len(text), bytes([len(text) % 128])) + text


def test_large_routes_have_several_files(spark, scratch):
    df = spark.range(100).select(F.when(F.col("id") < 90, "big").otherwise("small").alias("r"), F.col("id").cast("string").alias("l"))
    write_routed(df, f"{scratch}/o", F.col("r"), F.col("l"), rows_per_file=20)
    files = sorted(len(glob.glob(f"{d}/*.txt")) for d in glob.glob(f"{scratch}/o/route=*"))
    assert files[0] == 1 and files[1] > 2 and read_routed(spark, f"{scratch}/o").count() == 100
    write_routed(df.limit(0), f"{scratch}/none", F.col("r"), F.col("l"))
    assert read_routed(spark, f"{scratch}/none").count() == 0


def test_a_route_costs_one_file_and_no_more(spark, scratch):
    df = spark.createDataFrame([(r, "same") for r in ["a", "b", None] * 30], "r string, l string")
    write_routed(df, f"{scratch}/o", F.col("r"), F.col("l"))
    assert [os.listdir(d) for d in glob.glob(f"{scratch}/o/route=*")] == [["part-00000.txt"]] * 3
    write_routed(df, f"{scratch}/dealt", F.col("r"), F.col("l"), rows_per_file=10)
    for out in ("o", "dealt"):
        assert sorted(map(str, read_routed(spark, f"{scratch}/{out}").collect())) == sorted(map(str, df.toDF("route", "line").collect()))
    with pytest.raises(FileExistsError):
        write_routed(df, f"{scratch}/o", F.col("r"), F.col("l"))


def test_sorted_table_scan_opens_only_candidate_files(spark, scratch):
    df = spark.range(0, 4000).select(F.col("id").alias("k"), F.col("id").cast("string").alias("v"))
    df = df.unionByName(spark.createDataFrame([(None, "n")], "k long, v string"))
    tables.write_sorted_table(df, f"{scratch}/t", "k", files=8)
    index = tables.read_key_index(spark, f"{scratch}/t").orderBy("min_key").collect()
    assert index[0].min_key is None or index[0].keyed_rows < index[0].rows or len(index) == 8
    keyed = [r for r in index if r.keyed_rows > 0]
    assert all(a.max_key <= b.min_key for a, b in zip(keyed, keyed[1:]))
    scan = tables.range_scan(spark, f"{scratch}/t", "k", 1000, 1010)
    assert sorted(r.k for r in scan.collect()) == list(range(1000, 1010))
    files = scan.inputFiles()
    assert 1 <= len(files) < 8


def test_range_scan_open_bounds(spark, scratch):
    df = spark.createDataFrame([(k, str(k)) for k in [None, -3, 0, 5, 9]], "k long, v string")
    tables.write_sorted_table(df, f"{scratch}/t", "k", files=3)
    below = sorted(r.k for r in tables.range_scan(spark, f"{scratch}/t", "k", None, 5).collect())
    above = sorted(r.k for r in tables.range_scan(spark, f"{scratch}/t", "k", 0, None).collect())
    everything = sorted(r.k for r in tables.range_scan(spark, f"{scratch}/t", "k").collect())
    assert below == [-3, 0] and above == [0, 5, 9] and everything == [-3, 0, 5, 9]
