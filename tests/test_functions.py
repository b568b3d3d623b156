"""Column expressions against the documented cases of the original jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recordflow.functions.hashing import bytes_hash31, md5_prefix_long, partition_of_hash
from recordflow.functions.text import (
    SINGLE_WHITESPACE,
    java_split,
    parse_double_literal,
    parse_long_strict,
    split_first,
    tokens,
)
from recordflow.functions.time import epoch_millis_utc_text, millis_between
from recordflow.operators.ordering import split_point_indexes


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("line,expected", [
    ("a\tb\t\t", ["a", "b"]),
    ("\ta", ["", "a"]),
    ("a\t\tb", ["a", "", "b"]),
    ("", [""]),
    ("\t\t", []),
    ("hello\tyou", ["hello", "you"]),
    ("x\r", ["x\r"]),
])
def test_tab_split_follows_java_split(spark, line, expected):
    assert one(spark, java_split(F.col("s"), "\t"), line) == expected


def test_single_whitespace_split_keeps_inner_empties(spark):
    got = one(spark, java_split(F.col("s"), SINGLE_WHITESPACE), "a  b\x0bc \n")
    assert got == ["a", "", "b", "c"]


@pytest.mark.parametrize("line,expected", [
    ("a\tb\t\t", ["a", "b"]), ("\ta", ["a"]), ("a\t\tb", ["a", "b"]), ("", []), ("\t\t", []),
    ("x,y　z\xa0w", ["x,y　z\xa0w"]),
])
def test_whitespace_tokens(spark, line, expected):
    assert one(spark, tokens(F.col("s")), line) == expected


def test_first_separator_split(spark):
    df = spark.createDataFrame([("hello\tyou\thello\tyou",), ("single",)], "s string")
    k, v = split_first(F.col("s"), "\t")
    assert [tuple(r) for r in df.select(k, v).collect()] == [
        ("hello", "you\thello\tyou"), ("single", "")]


@pytest.mark.parametrize("text,expected", [
    ("12", 12), ("+7", 7), ("-3", -3), (" 1", None), ("1.0", None), ("-", None), ("", None),
    ("9223372036854775807", 9223372036854775807), ("9223372036854775808", None),
    ("-9223372036854775808", -9223372036854775808), ("٣", None), ("x12", None),
])
def test_strict_long(spark, text, expected):
    assert one(spark, parse_long_strict(F.col("s")), text) == expected


@pytest.mark.parametrize("text,expected", [
    ("0.5", 0.5), (" 1.25 ", 1.25), ("1e3", 1000.0), ("-Infinity", float("-inf")),
    ("2d", 2.0), ("abc", None), ("", None), ("1,5", None),
])
def test_double_literal(spark, text, expected):
    assert one(spark, parse_double_literal(F.col("s")), text) == expected


@pytest.mark.parametrize("text,expected", [("hello", 127791473), ("é", 2147482631), ("", 1)])
def test_text_hash_matches_reference_values(spark, text, expected):
    h = bytes_hash31(F.encode(F.col("s"), "UTF-8"), 1)
    assert one(spark, partition_of_hash(h, 2147483647 + 1).cast("long"), text) == expected


def test_hash_reads_each_byte_once(spark):
    data = [bytes([b]) for b in range(256)] + [b"", b"\x00", bytes(range(255, -1, -1)), None]

    def hashed(data, h):
        for b in data:
            h = (31 * h + (b - 256 if b > 127 else b)) & 0xFFFFFFFF
        return h

    rows = spark.createDataFrame([(d,) for d in data], "d binary")
    for seed in (0, 1):
        found = rows.select(bytes_hash31(F.col("d"), seed).alias("h"))
        assert [r.h for r in found.collect()] == [None if d is None else hashed(d, seed) for d in data]
    # Reading the byte again in each place that needs it takes most of the time of long keys.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("ascii(") == 1


@pytest.mark.parametrize("text,expected", [
    ("hello", 6719722671305337462), ("me", -6086999854587781127)])
def test_md5_prefix(spark, text, expected):
    assert one(spark, md5_prefix_long(F.col("s")), text) == expected


@pytest.mark.parametrize("ms,expected", [
    (1704067207179, "20240101000007"), (0, "19700101000000"), (-1, "19691231235959"),
    (1709265372934, "20240301035612")])
def test_epoch_millis_formatting_ignores_session_zone(spark, ms, expected):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert one(spark, epoch_millis_utc_text(F.col("s")), ms, "s long") == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_millis_between_keeps_sign(spark):
    df = spark.sql("SELECT timestamp_ntz'2024-03-01 00:00:01.500' AS a, timestamp_ntz'2024-03-01 00:00:00' AS b")
    assert df.select(millis_between(F.col("a"), F.col("b"))).first()[0] == -1500


def test_millis_between_ignores_daylight_saving(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.sql("SELECT timestamp_ntz'2024-03-10 01:30:00' AS a, "
                       "timestamp_ntz'2024-03-10 03:30:00.250' AS b")
        assert df.select(millis_between(F.col("a"), F.col("b"))).first()[0] == 7200250
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_split_point_candidates():
    assert split_point_indexes(10, 4) == [3, 5, 8]


def test_full_unicode_lower_case(spark):
    # Final sigma and dotted capital I need the full mapping, not per-character rules.
    assert one(spark, F.lower(F.col("s")), "ΟΔΟΣ İ") == "ΟΔΟΣ İ".lower()


@pytest.mark.parametrize("value,text", [
    (4.0, "4.0"), (3767.4, "3767.4"), (12345678.5, "12345678.5"), (1e7, "10000000.0"),
    (0.0001, "0.0001"), (2126.351391468494, "2126.351391468494"), (float("nan"), "NaN")])
def test_plain_decimal_text(spark, value, text):
    from recordflow.operators.aggregates import plain_decimal_text

    assert one(spark, plain_decimal_text(F.col("s")), value, "s double") == text


def test_epoch_millis_in_another_zone(spark):
    got = one(spark, epoch_millis_utc_text(F.col("s"), zone="Asia/Kolkata"), 1704067207179, "s long")
    assert got == "20240101053007"


def test_split_sampler_quotas_make_up_shortfall():
    from recordflow.operators.sampling import split_sample_quotas

    assert split_sample_quotas([("a", 5), ("b", 1000)], 100) == [("a", 5), ("b", 95)]
    assert split_sample_quotas([("a", 80), ("b", 80), ("c", 80)], 100) == [("a", 33), ("b", 33), ("c", 33)]
    assert split_sample_quotas([], 100) == []
