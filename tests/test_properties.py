"""Property tests: operators against small Python models on generated inputs.

Each example is one Spark job over a batch of generated rows, so a few dozen
examples cover many shapes (empty strings, separators only, repeated keys).
"""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordflow.functions.text import java_split
from recordflow.operators import fields as fieldops
from recordflow.operators import joins
from recordflow.operators.ordering import with_ordinal

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
TEXT = st.text(alphabet=st.sampled_from(["a", "b", "\t", ",", " ", "é", "\r"]), max_size=8)


def model_split(s: str, sep: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_split_matches_model(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "s string")
    got = [r[0] for r in df.select(java_split(F.col("s"), "\t")).collect()]
    assert got == [model_split(x, "\t") for x in lines]


def model_select(line: str, spec: str, sep: str):
    fields = model_split(line, sep)

    def pick(part):
        listed, open_from = [], -1
        for item in [p for p in part.split(",") if p]:
            if item.endswith("-"):
                open_from = int(item[:-1])
            elif "-" in item:
                a, b = item.split("-")
                listed += list(range(int(a), int(b) + 1))
            else:
                listed.append(int(item))
        if not listed and open_from < 0:
            return None
        out = "".join((fields[i] if i < len(fields) else "") + sep for i in listed)
        if open_from >= 0:
            out += "".join(f + sep for f in fields[open_from:])
        return out[:-1] if out else ""

    key_spec, _, value_spec = spec.partition(":")
    key, value = pick(key_spec), pick(value_spec)
    if key is None:
        return value, ""
    return key, value or ""


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=20),
       st.sampled_from(["2,0:1-", "0:", ":1-", "1-2,0:3", "4,3,0,1:6,5,1-3,7-"]))
def test_field_selection_matches_model(spark, lines, spec):
    df = spark.createDataFrame([(x,) for x in lines], "s string")
    k, v = fieldops.select_fields(F.col("s"), spec, "\t")
    got = [(r[0], r[1]) for r in df.select(k, v).collect()]
    assert got == [model_select(x, spec, "\t") for x in lines]


def nulls_first(t):
    return tuple((x is not None, x) for x in t)


KEYS = st.one_of(st.none(), st.integers(min_value=-3, max_value=6))


@SETTINGS
@given(st.lists(st.tuples(KEYS, st.sampled_from(["x", "y", None])), min_size=1, max_size=40),
       st.integers(min_value=1, max_value=5))
def test_ordinals_are_dense_and_ordered(spark, rows, parts):
    df = spark.createDataFrame(rows, "k long, v string")
    got = with_ordinal(df, [F.col("k").asc_nulls_first(), F.col("v").asc_nulls_first()], "o",
                       n=parts).collect()
    assert sorted(r.o for r in got) == list(range(len(rows)))
    ordered = [(r.k, r.v) for r in sorted(got, key=lambda r: r.o)]
    assert ordered == sorted(ordered, key=nulls_first)


@SETTINGS
@given(st.lists(st.tuples(st.integers(min_value=0, max_value=3), KEYS), min_size=1, max_size=40))
def test_override_matches_model(spark, rows):
    df = spark.createDataFrame([(s, k, f"v{i}") for i, (s, k) in enumerate(rows)],
                               "source_id int, rec_key long, rec_value string")
    top = defaultdict(lambda: -1)
    for s, k in rows:
        top[k] = max(top[k], s)
    want = sorted(f"v{i}" for i, (s, k) in enumerate(rows) if s == top[k])
    got = sorted(r.rec_value for r in joins.override_join(df, "rec_key", "source_id").collect())
    assert got == want


@SETTINGS
@given(st.lists(KEYS, min_size=1, max_size=25), st.lists(KEYS, max_size=25))
def test_asof_matches_model(spark, probes, table):
    p = spark.createDataFrame([(k,) for k in probes], "k long")
    t = spark.createDataFrame([(k,) for k in table], "k long")
    got = {r.probe: (r.next_key, r.prev_key) for r in joins.asof_keys(p, t, "k").collect()}
    tk = [k for k in table if k is not None]
    want = {}
    for k in {x for x in probes if x is not None}:
        nxt = [x for x in tk if x >= k]
        prv = [x for x in tk if x <= k]
        want[k] = (min(nxt) if nxt else None, max(prv) if prv else None)
    assert got == want


def model_sort_key(line: str):
    import re
    from decimal import Decimal

    fields = line.split("\t")
    missing = len(fields) < 2
    value = Decimal(0)
    if not missing:
        prefix = re.match(r"-?[0-9]*(\.[0-9]*)?", fields[1]).group(0)
        try:
            value = Decimal(prefix) if prefix not in ("", "-", ".", "-.") else Decimal(0)
        except ArithmeticError:
            value = Decimal(0)
    return (missing, -value, fields[0].encode(), line.encode())


NUMBERISH = st.text(alphabet=st.sampled_from(["1", "2", "9", "-", ".", "\t", "x", " ", "é"]), max_size=7)


@SETTINGS
@given(st.lists(NUMBERISH, min_size=1, max_size=30))
def test_field_sort_matches_model(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    keys = fieldops.sort_key_columns(F.col("line"), "-k2,2nr -k1,1")
    got = [r.line for r in df.orderBy(*keys).collect()]
    assert got == sorted(lines, key=model_sort_key)


@SETTINGS
@given(st.lists(st.tuples(st.integers(min_value=0, max_value=2), KEYS), min_size=1, max_size=25))
def test_outer_join_matches_model(spark, rows):
    from collections import Counter

    data = [(s, k, f"v{i}") for i, (s, k) in enumerate(rows)]
    srcs = [spark.createDataFrame([(k, v) for s, k, v in data if s == i], "k long, v string")
            for i in range(3)]
    got = Counter(tuple(r) for r in joins.outer_join(srcs, "k", "v").select(
        "k", "has_0", "value_0", "has_1", "value_1", "has_2", "value_2").collect())
    want = Counter()
    keys = {k for _, k, _ in data if k is not None}
    for key in keys:
        per = [[v for s, k, v in data if s == i and k == key] or [None] for i in range(3)]
        for a in per[0]:
            for b in per[1]:
                for c in per[2]:
                    want[(key, a is not None, a, b is not None, b, c is not None, c)] += 1
    for s, k, v in data:
        if k is None:
            row = [None] + [x for i in range(3) for x in ((True, v) if i == s else (False, None))]
            want[tuple(row)] += 1
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(min_value=0, max_value=9), st.integers(min_value=0, max_value=100)),
                min_size=1, max_size=40, unique_by=lambda t: t[0] * 1000 + t[1]),
       st.integers(min_value=1, max_value=4))
def test_running_sum_matches_prefix_sums(spark, rows, parts):
    from recordflow.operators.ordering import with_running_sum

    df = spark.createDataFrame([(a, b, b % 7 + 1) for a, b in rows], "a long, b long, w long")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        got = {(r.a, r.b): r.before for r in with_running_sum(df, ["a", "b"], "w", "before").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    total, want = 0, {}
    for a, b in sorted(rows):
        want[(a, b)] = total
        total += b % 7 + 1
    assert got == want


SEGMENT = st.sampled_from(["a", "b", "_h", ".x", "c"])


def h31(data: bytes, seed: int) -> int:
    h = seed
    for b in data:
        h = (31 * h + (b - 256 if b >= 128 else b)) & 0xFFFFFFFF
    return h


@SETTINGS
@given(st.lists(st.text(alphabet=st.sampled_from(["a", "\t", "é", "中", "\U0001F600", "0", " "]),
                        max_size=10), min_size=1, max_size=30))
def test_hashes_match_model(spark, texts):
    from recordflow.operators.ordering import text_hash_partition

    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select(text_hash_partition(F.col("s"), 16).alias("p"),
                    fieldops.key_field_partition(F.col("s"), 1, 1, 8).alias("k")).collect()
    for t, r in zip(texts, got):
        assert r.p == (h31(t.encode(), 1) & 0x7FFFFFFF) % 16
        want_k = 0 if t == "" else (h31(t.split("\t")[0].encode(), 0) & 0x7FFFFFFF) % 8
        assert r.k == want_k


NUMBER_TEXT = st.one_of(
    st.text(alphabet=st.sampled_from(["0", "1", "9", "+", "-", " ", ".", "x"]), max_size=6),
    st.integers(min_value=-(2**64), max_value=2**64).map(str))


@SETTINGS
@given(st.lists(NUMBER_TEXT, min_size=1, max_size=40))
def test_strict_long_matches_model(spark, texts):
    import re

    from recordflow.functions.text import parse_long_strict

    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_long_strict(F.col("s"))).collect()]
    for t, g in zip(texts, got):
        ok = re.fullmatch(r"[+-]?[0-9]+", t) is not None and -2**63 <= int(t) < 2**63
        assert g == (int(t) if ok else None)


@SETTINGS
@given(st.integers(min_value=1, max_value=60), st.sampled_from(["0.3", "0.25", "0.07", "1", "0.5"]))
def test_interval_sample_keeps_model_rows(spark, n, freq):
    import math
    from decimal import Decimal

    from recordflow.operators.sampling import interval_sample

    df = spark.createDataFrame([(i,) for i in range(n)], "k long")
    got = sorted(r.k for r in interval_sample(df, freq, ["k"]).collect())
    f = Decimal(freq)
    want = [i - 1 for i in range(1, n + 1) if math.ceil(i * f) > math.ceil((i - 1) * f)]
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([1, 1, 1, 2, 3]), st.integers(min_value=-5, max_value=5)),
                min_size=1, max_size=40),
       st.integers(min_value=1, max_value=5))
def test_secondary_sort_positions(spark, rows, parts):
    from collections import defaultdict

    from recordflow.operators.ordering import secondary_sort

    df = spark.createDataFrame(rows, "first long, second long")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        got = secondary_sort(df, "first", ["second"]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    groups = defaultdict(list)
    for r in got:
        groups[r.first].append((r.position, r.second))
    for first, items in groups.items():
        items.sort()
        assert [p for p, _ in items] == list(range(1, len(items) + 1))
        assert [s for _, s in items] == sorted(s for f, s in rows if f == first)


@SETTINGS
@given(st.integers(min_value=1, max_value=50), st.integers(min_value=1, max_value=7))
def test_every_nth_keeps_model_rows(spark, rows, n):
    from recordflow.operators.sampling import every_nth

    df = spark.createDataFrame([(f"f{i % 3}", i) for i in range(rows)], "f string, o long")
    got = sorted((r.f, r.o) for r in every_nth(df, n, ["f", "o"]).collect())
    ordered = sorted((f"f{i % 3}", i) for i in range(rows))
    assert got == sorted(ordered[::n])
