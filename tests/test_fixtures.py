"""Whole jobs over tiny tables that reproduce the documented examples.

Rows are made up for the tests; the traffic lines and pairs follow the field
layouts of the original jobs.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recordflow.operators import fields as fieldops
from recordflow.operators.ordering import range_partition_id
from recordflow.plans import cells, keyed, pairs, tagged, traffic, words
from tests.helpers import write_table

LINES = "file_path string, byte_offset long, line string"


@pytest.fixture
def word_root(spark, scratch):
    write_table(spark, scratch, "word_lines",
                [("/in/a.txt", 0, "hello\tyou"), ("/in/a.txt", 10, "hello\tme"),
                 ("/in/b.csv", 0, "hello,me")], LINES)
    return scratch


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda t: tuple((v is not None, v) for v in t))


def test_tab_word_count(spark, word_root, scratch):
    got = dict(rows(words.word_count_tab(spark, word_root, out=f"{scratch}/o"), "word", "count"))
    assert got["hello"] == 2 and got["me"] == 1 and got["you"] == 1


def test_counters_count_lines_not_occurrences(spark, word_root, scratch):
    got = dict(rows(words.word_count_counters(spark, word_root, out=f"{scratch}/o"), "counter", "value"))
    assert got["lines_with_hello"] == 3 and got["input_lines"] == 3


def test_partition_rule(spark, word_root, scratch):
    got = rows(words.word_count_partitioned(spark, word_root, out=f"{scratch}/o"),
               "word", "partition_id")
    assert ("hello", 0) in got and ("me", 1) in got and ("you", 1) in got


def test_mixed_sources(spark, word_root):
    got = dict(rows(words.mixed_source_word_count(spark, word_root), "word", "count"))
    assert got == {"hello": 3, "me": 2, "you": 1}


def test_key_value_sides(spark, scratch):
    write_table(spark, scratch, "word_lines", [("/f", 0, "hello\tyou\thello\tyou")], LINES)
    got = rows(words.key_value_pairs(spark, scratch), "text", "one", "position")
    assert got == [("hello", 1, 1), ("you\thello\tyou", 1, 2)]


TRAFFIC = [
    ("/logs/h1.log", 0, "1704067207179\t13800000008\t-\t-\t-\t-\t1\t2\t100\t200"),
    ("/logs/h1.log", 60, "1704067207900\t13800000008\t-\t-\t-\t-\t3\t4\t300\t400"),
    ("/logs/h1.log", 120, "1704067208000\t84130005\t-\t-\t-\t-\t5\t6\t500\t600"),
    ("/logs/h1.log", 180, "1704067208000\t84130005\t-\t-\t-\t-\t5\t6\t500"),
    ("/logs/h1.log", 240, "1704067208000\t84130005\t-\t-\t-\t-\t 1\t6\t500\t600"),
    ("/logs/h1.log", 300, "1704067208000\t84130005\t-\t-\t-\t-\t1.0\t6\t500\t600"),
    ("/logs/h1.log", 360, "oops1\t84130005\t-\t-\t-\t-\t1\t6\t500\t600"),
    ("/logs/h1.log", 420, ""),
]


@pytest.fixture
def traffic_root(spark, scratch):
    write_table(spark, scratch, "traffic_log", TRAFFIC, "log_file string, byte_offset long, line string")
    return scratch


def test_traffic_totals(spark, traffic_root, scratch):
    got = rows(traffic.traffic_totals(spark, traffic_root, out=f"{scratch}/t"),
               "msisdn", "up_packets", "down_packets", "up_payload", "down_payload")
    assert got == [("13800000008", 4, 6, 400, 600), ("84130005", 6, 12, 1000, 1200)]


def test_traffic_classes(spark, traffic_root, scratch):
    got = rows(traffic.traffic_by_class(spark, traffic_root, out=f"{scratch}/c"), "msisdn", "id_class")
    assert got == [("13800000008", 0), ("84130005", 1)]


def test_bad_lines_have_reasons(spark, traffic_root, scratch):
    got = rows(traffic.traffic_bad_lines(spark, traffic_root, out=f"{scratch}/b"), "byte_offset", "reason")
    assert got == [(180, "too_few_fields"), (240, "bad_number"), (300, "bad_number"),
                   (420, "too_few_fields")]


def test_import_cells(spark, traffic_root, scratch):
    got = rows(traffic.traffic_import_cells(spark, traffic_root, out=f"{scratch}/cells"),
               "row_key", "qualifier", "value", "version")
    assert ("13800000008:20240101000007", "date", "1704067207900", 1704067207900) in got
    assert ("13800000008:20240101000007", "phonenum", "13800000008", 1704067207900) in got
    assert ("84130005:20240101000008", "date", "1704067208000", 1704067208000) in got
    assert not any(r[0].endswith(":") or "oops" in r[0] for r in got)


def test_counters_balance(spark, traffic_root):
    got = dict(rows(traffic.traffic_counters(spark, traffic_root), "counter", "value"))
    assert got == {"input_records": 8, "valid_records": 4, "invalid_records": 4, "output_records": 2}


PAIRS = "file_path string, byte_offset long, line string"


def test_pair_sort_drops_duplicates(spark, scratch):
    data = ["3\t3\t3", "3\t2\t4", "3\t2\t0", "2\t2\t1", "2\t1\t4", "1\t1\t0"]
    write_table(spark, scratch, "pair_lines", [("/p", i, s) for i, s in enumerate(data)], PAIRS)
    got = rows(pairs.pair_sort(spark, scratch, out=f"{scratch}/o"), "position", "first", "second")
    assert got == [(1, 1, 1), (2, 2, 1), (3, 2, 2), (4, 3, 2), (5, 3, 3)]


def test_group_minimum(spark, scratch):
    data = ["3\t3", "3\t2", "3\t1", "2\t2", "2\t1", "1\t1"]
    write_table(spark, scratch, "pair_lines", [("/p", i, s) for i, s in enumerate(data)], PAIRS)
    assert rows(pairs.group_min(spark, scratch), "first", "min_second") == [(1, 1), (2, 1), (3, 1)]


KEYED = "source_id int, rec_key long, rec_value string"
A = [(0, 1, "a1"), (0, 2, "a2"), (0, 2, "a3")]
B = [(1, 2, "b1"), (1, 2, "b2"), (1, 4, "b3")]


def test_override_join(spark, scratch):
    write_table(spark, scratch, "keyed_records", A + B, KEYED)
    got = rows(keyed.override_join(spark, scratch), "rec_key", "rec_value")
    assert got == [(1, "a1"), (2, "b1"), (2, "b2"), (4, "b3")]


def test_bucketed_inner_join(spark, scratch):
    write_table(spark, scratch, "keyed_records", A + B, KEYED)
    got = keyed.bucketed_join(spark, scratch, buckets=4, out=f"{scratch}/bk").collect()
    assert len(got) == 4 and {r.rec_key for r in got} == {2}


def test_closest_keys(spark, scratch):
    probes = [(0, k, "p") for k in (1, 2, 3, 5)]
    write_table(spark, scratch, "keyed_records", probes + B, KEYED)
    got = rows(keyed.closest_key(spark, scratch), "probe", "next_key", "prev_key")
    assert got == [(1, 2, None), (2, 2, 2), (3, 4, 2), (5, None, 4)]


def test_outer_join_marks_sources(spark, scratch):
    write_table(spark, scratch, "keyed_records", A + B + [(0, None, "n")], KEYED)
    got = rows(keyed.outer_join_sources(spark, scratch), "rec_key", "has_0", "has_1", "has_2")
    assert (1, True, False, False) in got and (4, False, True, False) in got
    assert (None, True, False, False) in got
    assert sum(1 for r in got if r[0] == 2) == 4


def test_cells_merge_with_late_delete(spark, scratch):
    schema = "row_key string, family string, qualifier string, value string, version long, op string"
    data = [("r1", "cf", "a", "x", 5, "put"), ("r1", "cf", "a", "y", 5, "put"),
            ("r1", "cf", "b", "old", 1, "put"), ("r1", None, None, None, 3, "delete"),
            ("r2", "cf", "a", None, 2, "put"), ("r2", "cf", "a", "z", 1, "put")]
    write_table(spark, scratch, "cell_puts", data, schema)
    got = rows(cells.cell_merge(spark, scratch, out=f"{scratch}/m"), "row_key", "qualifier", "value", "version")
    assert got == [("r1", "a", "y", 5), ("r2", "a", None, 2)]


def test_tagged_aggregates(spark, scratch):
    data = [("LongValueSum:k", "9"), ("LongValueSum:k", "10"), ("longvaluemin:k", "9"),
            ("LongValueMin:k", "10"), ("LONGVALUEMAX:k", "9"), ("LongValueMax:k", "10"),
            ("StringValueMin:k", "9"), ("StringValueMin:k", "10"), ("StringValueMax:k", "9"),
            ("StringValueMax:k", "10"), ("DoubleValueSum:k", "0.5"), ("DoubleValueSum:k", "1.25"),
            ("UniqValueCount:u", "a"), ("UniqValueCount:u", "b"), ("UniqValueCount:u", "c"),
            ("UniqValueCount:u", "d"), ("UniqValueCount:u", "a"),
            ("ValueHistogram:h", "a"), ("ValueHistogram:h", "b\t2"), ("ValueHistogram:h", "c\t3"),
            ("ValueHistogram:h", "d\t10"), ("Median:k", "1"), ("nocolon", "1"),
            ("LongValueSum:k", " 1")]
    write_table(spark, scratch, "tagged_values", data, "tag string, value string")
    got = {(r.kind, r.id): r for r in tagged.aggregate_tagged(spark, scratch).collect()}
    assert got[("LongValueSum", "k")].long_value == 19
    assert got[("LongValueMin", "k")].long_value == 9
    assert got[("LongValueMax", "k")].long_value == 10
    assert got[("StringValueMin", "k")].text_value == "10"
    assert got[("StringValueMax", "k")].text_value == "9"
    assert got[("DoubleValueSum", "k")].double_value == 1.75
    assert got[("UniqValueCount", "u")].long_value == 4
    assert got[("ValueHistogram", "h")].long_value == 4
    capped = tagged.distinct_values_capped(spark, scratch, cap=2).first()
    assert capped.distinct_count == 3
    s = tagged.histogram_summary(spark, scratch).first()
    assert (s.n_values, s.min_count, s.median_count, s.max_count) == (4, 1, 3, 10)
    assert s.mean_count == 4.0 and abs(s.stddev_count - 3.535534) < 1e-6


@pytest.mark.parametrize("line,spec,key,value", [
    ("a,b,c,d,e,f,g,h,i", "4,3,0,1:6,5,1-3,7-", "e,d,a,b", "g,f,b,c,d,h,i"),
    ("a,b", "0,5:1", "a,", "b"),
    ("a,b,c", ":1-", "b,c", ""),
])
def test_field_selection_specs(spark, line, spec, key, value):
    k, v = fieldops.select_fields(F.col("s"), spec, ",")
    r = spark.createDataFrame([(line,)], "s string").select(k, v).first()
    assert (r[0], r[1]) == (key, value)


@pytest.mark.parametrize("options,expected", [
    ("-k2,2", ["z", "x,10", "y,9"]),
    ("-k2,2n", ["z", "y,9", "x,10"]),
    ("-k2,2nr", ["x,10", "y,9", "z"]),
    ("-k2.2,2.2 -k1,1r", ["z", "y,9", "x,10"]),
    ("-r", ["z", "y,9", "x,10"]),
])
def test_sort_key_options(spark, options, expected):
    df = spark.createDataFrame([("x,10",), ("y,9",), ("z",)], "line string")
    keys = fieldops.sort_key_columns(F.col("line"), options, ",")
    assert [r.line for r in df.orderBy(*keys).collect()] == expected


def test_numeric_keys_keep_all_digits(spark):
    numbers = ["-" + "9" * 30, "-1.55", "-1.5", "-0.0", "0.00000000000001", "0.00000000000002", "007", "10", "9" * 30]
    df = spark.createDataFrame([(x,) for x in reversed(numbers)], "line string")
    assert [r.line for r in df.orderBy(*fieldops.sort_key_columns(F.col("line"), "-n")).collect()] == numbers


def test_total_order_partition_of_boundaries(spark):
    df = spark.createDataFrame([(9,), (10,), (19,), (20,)], "k long")
    got = [r[0] for r in df.select(range_partition_id(F.col("k"), [10, 20])).collect()]
    assert got == [0, 1, 1, 2]


def test_sum_overflow_fails_instead_of_wrapping(spark, scratch):
    big = "1\tX\t-\t-\t-\t-\t9000000000000000000\t1\t1\t1"
    write_table(spark, scratch, "traffic_log", [("/l", 0, big), ("/l", 60, big)],
                "log_file string, byte_offset long, line string")
    with pytest.raises(Exception, match="(?i)overflow"):
        traffic.traffic_totals(spark, scratch, out=f"{scratch}/o").collect()


def test_string_extremes_use_utf8_byte_order(spark, scratch):
    # U+FFFF sorts before U+10000 in UTF-8 bytes (but after it in UTF-16 units).
    data = [("StringValueMin:k", "￿"), ("StringValueMin:k", "\U00010000"),
            ("StringValueMax:k", "￿"), ("StringValueMax:k", "\U00010000")]
    write_table(spark, scratch, "tagged_values", data, "tag string, value string")
    got = {r.kind: r.text_value for r in tagged.aggregate_tagged(spark, scratch).collect()}
    assert got == {"StringValueMin": "￿", "StringValueMax": "\U00010000"}


def test_partition_rule_rejects_out_of_range_ids(spark):
    from recordflow.operators.ordering import partition_by_rule

    df = spark.createDataFrame([(0,), (1,), (5,)], "p int")
    with pytest.raises(Exception, match="out of range"):
        partition_by_rule(df, F.col("p"), 2).collect()


def test_lookup_found_with_only_null_values(spark, scratch):
    data = [(0, 1, "p"), (0, 2, "p"), (0, 3, "p"), (0, None, "p"),
            (3, 1, None), (3, 2, "zz"), (3, 2, "b"), (3, 2, None)]
    write_table(spark, scratch, "keyed_records", data, KEYED)
    got = rows(keyed.lookup_value(spark, scratch), "rec_key", "found", "value")
    assert got == [(1, True, None), (2, True, "b"), (3, False, None)]


def test_late_lines_need_hourly_file_names(spark, scratch):
    data = [("/logs/traffic/2024-03-01/traffic-05-c000-0000.log", 0, "1709262000000\tA"),
            ("/logs/traffic/2024-03-01/traffic-05-c000-0000.log", 20, "1709265600000\tA"),
            ("/logs/traffic/2024-03-01/traffic-05-c000-0000.log", 40, "oops\tA"),
            ("/elsewhere/log.txt", 0, "1\tB")]
    write_table(spark, scratch, "traffic_log", data, "log_file string, byte_offset long, line string")
    got = {r.log_file: r for r in traffic.traffic_late_lines(spark, scratch).collect()}
    hourly = got["/logs/traffic/2024-03-01/traffic-05-c000-0000.log"]
    assert (hourly.lines, hourly.timed_lines, hourly.late_lines, hourly.max_late_ms) == (3, 2, 2, 7200000)
    other = got["/elsewhere/log.txt"]
    assert other.file_hour is None and other.late_lines is None and other.timed_lines == 1


def traffic_table(spark, root, lines):
    write_table(spark, root, "traffic_log", [(f, i, line) for i, (f, line) in enumerate(lines)],
                "log_file string, byte_offset long, line string")


GOOD_LINE = "1709251200000\t13800000001\tAA:cmcc\t10.0.0.1\thost\tnews\t1\t2\t3\t4\t200"


def test_a_clean_log_has_no_bad_lines(spark, scratch):
    traffic_table(spark, scratch, [("/a", GOOD_LINE)])
    assert traffic.traffic_bad_lines(spark, scratch, f"{scratch}/out").collect() == []


def test_a_log_without_valid_lines_has_no_totals(spark, scratch):
    traffic_table(spark, scratch, [("/a", "oops")])
    assert traffic.traffic_totals(spark, scratch, f"{scratch}/totals").collect() == []
    classes = traffic.traffic_by_class(spark, scratch, f"{scratch}/classes")
    assert classes.collect() == [] and "id_class" in classes.columns


def test_late_lines_survive_impossible_dates(spark, scratch):
    traffic_table(spark, scratch, [("/logs/2024-13-45/traffic-05-c-0.log", GOOD_LINE),
                                   ("/logs/2024-03-01/traffic-31-c-0.log", GOOD_LINE)])
    assert [r.file_hour for r in traffic.traffic_late_lines(spark, scratch).collect()] == [None, None]


def test_report_times_over_the_whole_range(spark):
    from recordflow.functions.time import epoch_millis_utc_text

    times = {0: "19700101000000", 1709251199999: "20240229235959", 253402300800000: "100000101000000"}
    df = spark.createDataFrame([(t,) for t in [*times, 2 ** 53 + 1, -2 ** 63, 2 ** 63 - 1]], "t long")
    got = {r.t: r.text for r in df.select("t", epoch_millis_utc_text(F.col("t")).alias("text")).collect()}
    assert {t: got[t] for t in times} == times
    assert all(text and text.isdigit() for text in got.values())


def test_tiny_sampling_frequency_keeps_the_first_row(spark):
    from recordflow.operators.sampling import interval_sample

    df = spark.range(50)
    assert [r.id for r in interval_sample(df, "0.0000001", ["id"]).collect()] == [0]
    assert sorted(r.id for r in interval_sample(df, "0.3", ["id"]).collect()) == [
        i for i in range(50) if -(-(i + 1) * 3 // 10) > -(-i * 3 // 10)]


def test_range_conditions_quote_names_for_the_database():
    from recordflow.sources.jdbc import range_predicates

    assert range_predicates("id", 1, 1, 1, "`") == ["`id` = 1", "`id` IS NULL"]


def test_later_puts_do_not_bring_back_deleted_cells(spark, scratch):
    schema = "row_key string, family string, qualifier string, value string, version long, op string"
    write_table(spark, scratch, "cell_puts", [("r", "f", "q", "old", 1, "put"), ("r", None, None, None, 5, "delete")], schema)
    assert cells.cell_merge(spark, scratch, out=f"{scratch}/one").count() == 0
    write_table(spark, scratch, "cell_puts", [("r", "f", "q", "late", 4, "put"), ("r", "f", "p", "new", 6, "put")], schema)
    found = cells.cell_merge(spark, scratch, out=f"{scratch}/two", stored=f"{scratch}/one").collect()
    assert [(r.qualifier, r.value) for r in found] == [("p", "new")]


def test_jobs_report_empty_tables(spark, scratch):
    write_table(spark, scratch, "traffic_log", [], "log_file string, byte_offset long, line string")
    write_table(spark, scratch, "word_lines", [], "file_path string, byte_offset long, line string")
    for job in (traffic.traffic_counters, words.word_count_counters):
        rows = job(spark, scratch).collect()
        assert len(rows) == 4 and all(r.value == 0 for r in rows)
    for job in (words.word_count_routed, words.route_by_source_file, words.word_count_line_tasks, words.word_file_index,
                words.word_count_binary_records):
        assert job(spark, scratch).count() == 0
