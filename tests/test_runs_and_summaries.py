"""User code over ordered groups, mergeable summaries, join trees, checked loads and stored counters."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from recordflow.operators.join_tree import Inner, Outer, Override, Source, join_tree
from recordflow.operators.ordering import secondary_sort
from recordflow.operators.runs import reduce_runs
from recordflow.operators.sketches import change_counters, read_counters
from recordflow.operators.summaries import HeavyHitters, summarise
from recordflow.plans import traffic, words
from recordflow.session import session_conf
from recordflow.sinks import tables
from recordflow.sinks.checked import TooManyBadRecords
from tests.helpers import write_table
from tests.test_models import java_split, strict_long, table


def log_line(ms, user, payload=1, category="c"):
    """A made-up traffic line."""
    return "\t".join(map(str, [ms, user, "ap", "ip", "host", category, 1, 1, payload, 0, 200]))


def store_log(spark, root, lines):
    write_table(spark, root, "traffic_log", [("/f", i, line) for i, line in enumerate(lines)],
                "log_file string, byte_offset long, line string")


@pytest.mark.parametrize("ranges, batch", [(1, 3), (7, 2), (40, 10000)])
def test_sessions_do_not_depend_on_cuts(spark, ranges, batch):
    rng, gap = random.Random(ranges), traffic.SESSION_GAP_MS
    rows = []
    for user, n in (("hot", 400), ("a", 3), ("b", 1), (None, 5), ("c", 60)):
        ms = rng.randrange(10 ** 9)
        for _ in range(n):
            ms += rng.choice([0, 1, gap, gap + 1, gap // 2])
            rows.append((user, ms, rng.randrange(100)))
    rows += [("far", -2 ** 63, 1), ("far", 2 ** 63 - 1, 1)]
    expected = []
    for user, ms, payload in sorted(rows, key=lambda r: (r[0] or "", r[1])):
        if expected and expected[-1][0] == user and ms - expected[-1][2] <= gap:
            _, start, _, n, total = expected[-1]
            expected[-1] = (user, start, ms, n + 1, total + payload)
        else:
            expected.append((user, ms, ms, 1, payload))
    rng.shuffle(rows)
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = reduce_runs(spark.createDataFrame(rows, "msisdn string, ms long, payload long"), "msisdn", ["ms"],
                            traffic.cut_sessions, traffic.join_sessions,
                            "msisdn string, start_ms long, end_ms long, lines long, payload long", ranges).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    assert Counter(map(tuple, found)) == Counter(expected)


def test_one_bad_line_too_many_leaves_nothing(spark, scratch):
    store_log(spark, scratch, [log_line(5, "u"), log_line(6, "u"), "bad", log_line(2 ** 62, "u"), log_line("x", "u")])
    out = f"{scratch}/tables/t"
    with pytest.raises(TooManyBadRecords):
        traffic.traffic_table_load(spark, scratch, out, max_bad=2)
    assert os.listdir(f"{scratch}") == ["traffic_log.parquet"] or os.listdir(f"{scratch}/tables") == []
    assert traffic.traffic_table_load(spark, scratch, out, max_bad=3).count() == 2
    reasons = {r.value.split("\t")[2] for r in spark.read.text(f"{out}/rejects").collect()}
    assert reasons == {"too_few_fields", "bad_number", "bad_time"} and sorted(os.listdir(out)) == ["rejects", "table"]
    with pytest.raises(FileExistsError):
        traffic.traffic_table_load(spark, scratch, out)
    assert traffic.traffic_table_load(spark, scratch, f"{scratch}/again").count() == 2


def test_jobs_on_an_empty_log(spark, scratch):
    store_log(spark, scratch, [])
    for job in (traffic.traffic_table_load, traffic.traffic_sessions, traffic.traffic_hourly_report, traffic.traffic_shard_sort,
                traffic.category_heavy_subscribers, traffic.traffic_recent_frequency):
        assert job(spark, scratch).count() == 0


def test_heavy_subscribers_within_bounds(spark, small, scratch):
    counts = defaultdict(Counter)
    for (line,) in table(small, "traffic_log", "line"):
        f = java_split(line)
        if len(f) >= 10 and all(map(strict_long, f[6:10])):
            counts[f[5]][f[1]] += 1
    found = {(r.category, r.msisdn): r.lines for r in traffic.category_heavy_subscribers(spark, small).collect()}
    for category, users in counts.items():
        n = sum(users.values())
        for user, c in users.items():
            lines = found.pop((category, user), None)
            assert (c < n / 100 if lines is None else c >= 9 * n / 1000 and abs(lines - c) <= n / 1000)
    assert not found


def test_heavy_hitters_with_few_counters(spark):
    rng = random.Random(2)
    rows = [("k", str(int(rng.paretovariate(0.6)))) for _ in range(6000)] + [("l", "x"), (None, "y")]
    counts = Counter(i for k, i in rows if k == "k")
    df = spark.createDataFrame(rows, "key string, item string").repartition(9)
    found = summarise(df, "key", HeavyHitters("item", 20), fan_in=3).collect()
    kept = {r["item"]: r["count"] for r in found if r.key == "k" and r["item"]}
    assert len(kept) <= 20 and [r["rows"] for r in found if r.key == "k" and not r["item"]] == [6000]
    assert all(c - 6000 / 21 <= kept.get(i, 0) <= c for i, c in counts.items())


def test_shard_order(spark, odd):
    lines = [line for (line,) in table(odd, "traffic_log", "line")]

    def hashed(data):
        h = 0
        for b in data:
            h = (31 * h + (b - 256 if b > 127 else b)) & 0xFFFFFFFF
        return (h & 0x7FFFFFFF) % 16

    def place(line):
        import re
        from decimal import Decimal
        f = line.split("\t")
        third, tenth = "\t".join(f[2:]), "\t".join(f[9:])
        number = re.match(r"-?[0-9]+(\.[0-9]*)?", f[9]) if len(f) > 9 else None
        return (third.encode()[:8], tenth == "", -Decimal(number[0]) if number else 0, line.encode())

    shards = defaultdict(list)
    for line in lines:
        f = line.split("\t") + [""] * 5
        shards[hashed((f[1] + f[4]).encode())].append(line)
    expected = {(p, i, line) for p, rows in shards.items() for i, line in enumerate(sorted(rows, key=place), 1)}
    assert {tuple(r) for r in traffic.traffic_shard_sort(spark, odd).collect()} == expected
    # Files read in many pieces, several of them by one task, and outputs that consist of several files.
    with session_conf(spark, "spark.sql.files.maxPartitionBytes", "50000"), session_conf(spark, "spark.sql.files.openCostInBytes", "0"):
        with session_conf(spark, "spark.sql.files.maxRecordsPerFile", "700"):
            found = traffic.traffic_shard_sort(spark, odd)
        assert {tuple(r) for r in found.collect()} == expected
    # Sorted lines are not dealt out again to find their positions.
    assert "SortMergeJoin" not in found._jdf.queryExecution().toString()


def test_positions_of_rows_in_place(spark):
    rows = [(g, run, i) for g in (None, 1, 2) for run in (None, 5, 7) for i in range(3)]
    df = spark.createDataFrame(rows, "g int, run int, i int").coalesce(1)
    found = secondary_sort(df, "g", ["run"], in_place=True)
    assert found.columns == ["g", "i", "position"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        ((g, i, 3 * k + i + 1) for g in (None, 1, 2) for k in range(3) for i in range(3)), key=str)
    assert secondary_sort(df.limit(0), "g", ["run"], in_place=True).count() == 0


def test_word_index_adds_up(spark, odd):
    index = words.word_file_index(spark, odd).collect()
    totals = {r.word: r["count"] for r in words.word_count_lower(spark, odd).collect()}
    assert {r.word: sum(p.occurrences for p in r.postings) for r in index} == totals
    for r in index:
        paths = [p.file_path.encode() for p in r.postings]
        assert r.files == len(paths) == len(set(paths)) and paths == sorted(paths)


def test_join_trees(spark):
    rows = [[(1, "a"), (2, "b"), (3, "c"), (None, "n")], [(2, "d"), (None, "m")], [(1, "x"), (2, "y"), (2, "z"), (3, None)], [(3, "q")]]
    s = [Source(spark.createDataFrame(r, "k int, v string")) for r in rows]

    def found(tree, rule=None):
        def plain(value):
            return tuple(plain(x) for x in value) if isinstance(value, tuple) else value
        return Counter((r.k, plain(r["tuple"])) for r in join_tree(tree, "k", rule).collect())

    assert found(Outer(Inner(Override(s[0], s[1]), s[2]), s[3]), lambda t: t["part0"].isNotNull() & t["part1"].isNull()) == Counter(
        [(1, ((("a",), ("x",)), None)), (2, ((("d",), ("y",)), None)), (2, ((("d",), ("z",)), None))])
    assert found(Inner(Outer(s[0], s[1]), s[3])) == Counter([(3, ((("c",), None), ("q",)))])
    assert found(Override(s[2], s[3])) == Counter([(1, ("x",)), (2, ("y",)), (2, ("z",)), (3, ("q",))])
    assert found(Outer(s[0], s[1])) == Counter([(1, (("a",), None)), (2, (("b",), ("d",))), (3, (("c",), None)),
                                                (None, (("n",), None)), (None, (None, ("m",)))])


def test_deleting_a_batch_restores_the_counters(spark):
    first = spark.createDataFrame([(f"a{i}", i % 9 + 1) for i in range(200)], "key string, n long")
    second = spark.createDataFrame([(f"b{i}", i % 3 + 1) for i in range(200)] + [("a0", 2)], "key string, n long")
    size = {"m": 5000, "k": 3}
    one = change_counters(None, first, "key", "n", **size)
    both = change_counters(one, second, "key", "n", **size)
    back = change_counters(both, second, "key", "n", delete=True, **size)
    full = {r.slot for r in both.where("counter = 15").collect()}
    left = lambda df: {(r.slot, r.counter) for r in df.collect() if r.slot not in full}
    assert left(back) == left(one)
    estimates = {r.key: r.estimate for r in read_counters(both, first, "key", **size).collect()}
    assert all(min(r.n, 15) <= estimates[r.key] <= 15 for r in first.collect())


def test_latest_day_of_each_subscriber(spark, scratch):
    day = 86_400_000
    store_log(spark, scratch, [log_line(t, u) for t, u in [(0, "old"), (1, "old"), (day, "u"), (1, "u"), (day + 1, "v"), (2, "v")]]
              + [log_line(day, "hot")] * 20 + [f"{day}\tshort", " 5\tbad", "5"])
    found = {r.msisdn: r.estimate for r in traffic.traffic_recent_frequency(spark, scratch).collect()}
    assert found == {"old": 0, "u": 1, "v": 2, "hot": 15, "short": 1}


def test_ranges_of_numbers_open_few_files(spark, scratch):
    rows = spark.range(1000).select((F.col("id") % 7).alias("k"), "id")
    tables.write_numbered_table(rows, f"{scratch}/t", ["k", "id"])
    scan = lambda a, b: tables.scan_numbers(spark, f"{scratch}/t", a, b)
    assert [r.ordinal for r in scan(100, 120).orderBy("ordinal").collect()] == list(range(100, 120))
    assert scan(-5, -1).count() == 1000 and scan(990, 5000).count() == 10 and scan(5, 5).count() == 0
    assert len(scan(0, 10).inputFiles()) < len(scan(0, -1).inputFiles())
