"""Jobs without reference SQL, checked against brute-force Python models or their laws."""

from __future__ import annotations

import math
import re
import statistics
import struct
from collections import Counter, defaultdict

import duckdb

from recordflow.plans import pairs, traffic, words


def table(root, name, cols="*"):
    return duckdb.sql(f"SELECT {cols} FROM '{root}/{name}.parquet'").fetchall()


def java_split(line, sep="\t"):
    if line == "":
        return [""]
    parts = line.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def h31(data: bytes, seed: int) -> int:
    h = seed
    for b in data:
        h = (31 * h + (b - 256 if b >= 128 else b)) & 0xFFFFFFFF
    return h


def strict_long(s):
    return (s is not None and re.fullmatch(r"[+-]?[0-9]+", s) is not None
            and -2**63 <= int(s) < 2**63)


def valid_traffic(root):
    out = []
    for _f, _o, line in table(root, "traffic_log"):
        f = java_split(line)
        if len(f) >= 10 and all(strict_long(x) for x in f[6:10]):
            out.append(f)
    return out


def test_hash_shards_and_positions(spark, small):
    got = traffic.traffic_hash_shards(spark, small).collect()
    ids = {f[1] for f in valid_traffic(small)}
    assert {r.msisdn for r in got} == ids
    shards = defaultdict(list)
    for r in got:
        assert r.partition_id == (h31(r.msisdn.encode(), 1) & 0x7FFFFFFF) % 16
        shards[r.partition_id].append(r)
    for rows in shards.values():
        rows.sort(key=lambda r: r.msisdn.encode())
        assert [r.position for r in rows] == list(range(1, len(rows) + 1))


def test_byte_range_shards(spark, small):
    for r in traffic.traffic_byte_range_shards(spark, small).collect():
        b = r.msisdn.encode()
        n = len(b)
        part = b[(-4 + n) % n:(-1 + n) % n + 1] if n else b""
        assert r.partition_id == (h31(part, 1) & 0x7FFFFFFF) % 10


def test_key_field_partitions(spark, small):
    for r in pairs.partition_by_fields(spark, small).collect():
        want = 0 if r.line == "" else (h31(r.line.split("\t")[0].encode(), 0) & 0x7FFFFFFF) % 8
        assert r.partition_id == want


def test_split_points_follow_the_writer_rule(spark, small):
    firsts = []
    for (line,) in table(small, "pair_lines", "line"):
        f = java_split(line)
        if len(f) >= 2 and strict_long(f[0]) and strict_long(f[1]):
            firsts.append(int(f[0]))
    firsts.sort()
    m, last, want = len(firsts), -1, []
    for i in range(1, 8):
        k = (2 * i * m + 8) // 16
        while last >= k and firsts[last] == firsts[k]:
            k += 1
        want.append(firsts[k])
        last = k
    got = [r.boundary for r in pairs.split_points(spark, small).orderBy("boundary_index").collect()]
    assert got == want


def test_total_order_laws(spark, small, scratch):
    got = pairs.total_order_sort(spark, small, out=f"{scratch}/o").collect()
    by_part = defaultdict(list)
    for r in got:
        by_part[r.partition_id].append(r.first)
    parts = sorted(by_part)
    for a, b in zip(parts, parts[1:]):
        assert max(by_part[a]) < min(by_part[b])
    ordered = sorted(got, key=lambda r: r.position)
    assert [r.position for r in ordered] == list(range(1, len(got) + 1))
    assert all(x.first <= y.first for x, y in zip(ordered, ordered[1:]))


def test_random_sample_is_seeded_and_sized(spark, small):
    a = traffic.traffic_random_sample(spark, small, seed=3).collect()
    b = traffic.traffic_random_sample(spark, small, seed=3).collect()
    assert Counter(map(tuple, a)) == Counter(map(tuple, b))
    n = len(table(small, "traffic_log", "line"))
    mean, sd = n * 0.01, math.sqrt(n * 0.01 * 0.99)
    assert abs(len(a) - mean) <= 4 * sd
    assert len({(r.log_file, r.byte_offset) for r in a}) == len(a)


def test_random_sample_cap(spark, small):
    got = traffic.traffic_random_sample(spark, small, p=0.5, cap=100, seed=5).collect()
    assert len(got) == 100


def test_counting_filter_law(spark, small):
    got = traffic.traffic_approx_frequency(spark, small).collect()
    exact = sum(1 for r in got if r.estimate == min(r.true_count, 15))
    assert all(min(r.true_count, 15) <= r.estimate <= 15 for r in got)
    assert exact >= 0.99 * len(got)


def test_descriptor_reports(spark, small):
    rows = valid_traffic(small)
    got = {(r.kind, r.id): r.report for r in traffic.traffic_descriptor_aggregates(spark, small).collect()}
    assert got[("UniqValueCount", "hosts")] == str(len({f[4] for f in rows}))
    assert got[("LongValueMax", "max_down_payload")] == str(max(int(f[9]) for f in rows))
    sums = defaultdict(int)
    for f in rows:
        sums["up_payload:" + f[5]] += int(f[8])
    for k, v in sums.items():
        assert got[("LongValueSum", k)] == str(v)
    counts = sorted(Counter(f[10] if len(f) > 10 else "" for f in rows).values())
    n = len(counts)
    parts = got[("ValueHistogram", "status")].split("\t")
    assert [int(x) for x in parts[:4]] == [n, counts[0], counts[n // 2], counts[-1]]
    assert abs(float(parts[4]) - sum(counts) / n) < 1e-9
    assert abs(float(parts[5]) - statistics.pstdev(counts)) < 1e-6


def test_binary_records_layout(spark, small, scratch):
    got = words.word_count_binary_records(spark, small, out=f"{scratch}/bin").collect()
    counts = Counter(w for (line,) in table(small, "word_lines", "line") for w in java_split(line))
    assert len(got) == len(counts)
    for r in got:
        assert bytes(r.record) == r.word.encode() + b"\t" + struct.pack(">q", counts[r.word])


def test_udx_jobs_equal_native_ones(spark, small, scratch):
    lines = table(small, "word_lines", "line")
    piped = {r.word: r["count"] for r in words.pipe_rows_external(spark, small).collect()}
    want = Counter(w for (line,) in lines for w in line.split("\t"))
    assert piped == dict(want)
    chained = {r.word: r["count"] for r in words.chain_word_count(spark, small).collect()}
    want = Counter(w.lower() for (line,) in lines for w in java_split(line) if w.lower() != "")
    assert chained == dict(want)
    mapped = words.multithreaded_map(spark, small, threads=4).collect()
    assert len(mapped) == len(lines)


def test_late_lines_report(spark, small):
    import datetime

    got = {r.log_file: r for r in traffic.traffic_late_lines(spark, small).collect()}
    want = defaultdict(lambda: [0, 0, 0, None])
    starts = {}
    for log_file, _o, line in table(small, "traffic_log"):
        m = re.search(r"/(\d{4}-\d{2}-\d{2})/[^/]*?-(\d{2})-[^/]*$", log_file)
        start = None
        if m:
            day = datetime.datetime.strptime(m.group(1), "%Y-%m-%d").replace(tzinfo=datetime.timezone.utc)
            start = int(day.timestamp()) * 1000 + int(m.group(2)) * 3600000
        starts[log_file] = start
        w = want[log_file]
        w[0] += 1
        raw = java_split(line)[0].strip("".join(chr(c) for c in range(33))) if line else ""
        if strict_long(raw):
            w[1] += 1
            if start is not None and int(raw) < start:
                w[2] += 1
                w[3] = max(w[3] or 0, start - int(raw))
    assert set(got) == set(want)
    for f, (lines, timed, late, max_late) in want.items():
        r = got[f]
        assert (r.lines, r.timed_lines, r.late_lines, r.max_late_ms) == (lines, timed, late, max_late)
        assert r.file_hour == datetime.datetime.fromtimestamp(starts[f] / 1000, datetime.UTC).replace(tzinfo=None)


def test_random_sample_keeps_hot_share(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    got = traffic.traffic_random_sample(spark, root, seed=11).collect()
    rows = table(root, "traffic_log")

    def hot(line):
        f = java_split(line)
        return len(f) >= 2 and f[1] == "10000000777"

    share_in = sum(1 for _f, _o, line in rows if hot(line)) / len(rows)
    k = len(got)
    share_out = sum(1 for r in got if hot(r.line)) / k
    assert abs(share_out - share_in) <= 4 * math.sqrt(share_in * (1 - share_in) / k)
