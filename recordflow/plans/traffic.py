"""Mobile traffic log jobs.

Each traffic log line is tab-separated: 0 report time (epoch ms), 1 subscriber
id (msisdn), 2 access point, 3 client IP, 4 host, 5 category, 6 up packets,
7 down packets, 8 up payload bytes, 9 down payload bytes, 10 HTTP status.  A
line is valid when at least 10 fields remain after dropping trailing empty
ones and fields 6 to 9 are plain signed 64-bit integers.  Invalid lines are
set aside with a reason rather than failing a job.  Aggregations combine
partial sums before the shuffle, so the very hot subscriber costs no more than
any other key.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.hashing import bytes_hash31, partition_of_hash
from recordflow.functions.text import java_split
from recordflow.operators import cells as cellops
from recordflow.operators import sampling
from recordflow.operators.aggregates import aggregate_with, record_counts
from recordflow.operators.fields import numeric_order
from recordflow.operators.ordering import (
    byte_range_partition,
    secondary_sort,
    text_hash_partition,
)
from recordflow.operators.parse import parse_delimited, quarantine, with_derived
from recordflow.operators.runs import reduce_runs
from recordflow.operators.sketches import change_counters, counting_filter_estimates, read_counters
from recordflow.operators.summaries import HeavyHitters, summarise
from recordflow.operators.udx import flat_map
from recordflow.session import new_run_dir, observed
from recordflow.sinks.checked import load_table, read_loaded
from recordflow.sinks.text import (
    read_named,
    read_part_lines,
    read_text_lines,
    write_lines,
    write_outputs,
)
from recordflow.sources.tables import read_table

log = logging.getLogger("recordflow.traffic")

TEXT_FIELDS = {"report_time": 0, "msisdn": 1, "access_point": 2, "client_ip": 3,
               "host": 4, "category": 5, "status": 10}
COUNTERS = ["up_packets", "down_packets", "up_payload", "down_payload"]
LONG_FIELDS = dict(zip(COUNTERS, [6, 7, 8, 9]))
LOG_COLUMNS = ["log_file", "byte_offset", "line"]


def parse_traffic(log: DataFrame) -> DataFrame:
    """Typed traffic fields plus ``reason`` (null for valid lines)."""
    return parse_delimited(log, TEXT_FIELDS, LONG_FIELDS, sep="\t", min_fields=10)


def subscriber_totals(valid: DataFrame) -> DataFrame:
    """Per msisdn, exact sums of the four counters (overflow raises)."""
    return valid.groupBy("msisdn").agg(*[F.sum(c).alias(c) for c in COUNTERS])


def parse_totals_lines(lines: DataFrame) -> DataFrame:
    """Read back totals text lines into typed columns."""
    parts = F.split(F.col("line"), "\t", -1)
    return lines.select(parts.getItem(0).alias("msisdn"),
                        *[parts.getItem(i + 1).cast("bigint").alias(c)
                          for i, c in enumerate(COUNTERS)])


def parse_reject_lines(lines: DataFrame) -> DataFrame:
    """Read back quarantined lines as (log_file, byte_offset, line, reason)."""
    parts = F.split(F.col("line"), "\t", 4)
    return lines.select(parts.getItem(0).alias("log_file"),
                        parts.getItem(1).cast("bigint").alias("byte_offset"),
                        F.coalesce(F.get(parts, 3), F.lit("")).alias("line"),
                        parts.getItem(2).alias("reason"))


def totals_and_rejects(parsed: DataFrame) -> DataFrame:
    """The lines of both outputs, ``totals`` and ``rejects``, from one scan and one shuffle.

    Valid lines are grouped by subscriber; every rejected line is its own group
    (keyed by file and offset), so both outputs come out of the same
    aggregation and the input is read once.  Identical copies of a rejected
    line are all kept.
    """
    ok = F.col("reason").isNull()
    keyed = parsed.select(
        F.when(ok, F.lit("totals")).otherwise(F.lit("rejects")).alias("output"),
        F.when(ok, F.col("msisdn")).alias("_msisdn"),
        F.when(~ok, F.col("log_file")).alias("_file"),
        F.when(~ok, F.col("byte_offset")).alias("_offset"),
        *[F.when(ok, F.col(c)).alias(c) for c in COUNTERS],
        F.when(~ok, F.concat_ws("\t", "log_file", F.col("byte_offset").cast("string"),
                                "reason", "line")).alias("_reject"))
    # The reject line is part of the key (null for totals) so every aggregate
    # buffer is fixed-width and Spark can use a hash aggregate.
    groups = keyed.groupBy("output", "_msisdn", "_file", "_offset", "_reject").agg(
        *[F.sum(c).alias(c) for c in COUNTERS], F.count(F.lit(1)).alias("_n"))
    total = F.concat_ws("\t", "_msisdn", *[F.col(c).cast("string") for c in COUNTERS])
    line = F.when(F.col("output") == "totals", F.array(total)).otherwise(
        F.array_repeat(F.col("_reject"), F.col("_n").cast("int")))
    return groups.select("output", F.explode(line).alias("line"))


def run_totals_job(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """One pass: write ``totals`` and ``rejects`` as named text outputs under ``out``."""
    parsed = parse_traffic(read_table(spark, root, "traffic_log"))
    return write_outputs(totals_and_rejects(parsed), out, ["totals", "rejects"])


def traffic_totals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-subscriber traffic totals, written as tab-separated text and read back."""
    out = out or new_run_dir(spark, "traffic_totals")
    run_totals_job(spark, root, out)
    return parse_totals_lines(read_named(spark, out, "totals"))


def traffic_bad_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Lines the totals job cannot parse, with reason, file and offset."""
    out = out or new_run_dir(spark, "traffic_bad_lines")
    counts = run_totals_job(spark, root, out)
    log.info("quarantined traffic lines: %d (written to %s/output=rejects)", counts["rejects"], out)
    return parse_reject_lines(read_named(spark, out, "rejects"))


def traffic_named_outputs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Records written to the ``totals`` and ``rejects`` outputs of one job."""
    out = out or new_run_dir(spark, "traffic_named_outputs")
    counts = run_totals_job(spark, root, out)
    return spark.createDataFrame(sorted(counts.items()), "output_name string, record_count bigint")


def traffic_by_class(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Totals split into two outputs: 11-character ids (class 0) and all others (class 1)."""
    out = out or new_run_dir(spark, "traffic_by_class")
    valid, _ = quarantine(parse_traffic(read_table(spark, root, "traffic_log")))
    totals = subscriber_totals(valid)
    id_class = F.when(F.length("msisdn") == 11, 0).otherwise(1)
    lines = totals.select(id_class.alias("id_class"),
                          F.concat_ws("\t", "msisdn", *[F.col(c).cast("string") for c in COUNTERS])
                          .alias("value"))
    lines.write.mode("errorifexists").option("lineSep", "\n").partitionBy("id_class").text(out)
    back = spark.read.option("lineSep", "\n").text(out)
    if "id_class" not in back.columns:  # no valid line, so no output folder
        back = back.withColumn("id_class", F.lit(0))
    parts = F.split(F.col("value"), "\t", -1)
    return back.select(parts.getItem(0).alias("msisdn"), F.col("id_class").cast("int").alias("id_class"),
                       *[parts.getItem(i + 1).cast("bigint").alias(c) for i, c in enumerate(COUNTERS)])


def traffic_counters(spark: SparkSession, root: str) -> DataFrame:
    """Counters of the totals job run with its data output discarded."""
    from pyspark.sql import Observation

    parsed = parse_traffic(read_table(spark, root, "traffic_log"))
    seen = Observation("traffic_input")
    parsed = parsed.observe(seen, F.count(F.lit(1)).alias("input_records"),
                            F.count_if(F.col("reason").isNull()).alias("valid_records"),
                            F.count_if(F.col("reason").isNotNull()).alias("invalid_records"))
    valid, _ = quarantine(parsed)
    emitted = Observation("traffic_output")
    totals = subscriber_totals(valid).observe(emitted, F.count(F.lit(1)).alias("output_records"))
    totals.write.format("noop").mode("overwrite").save()
    counts = (observed(seen, "input_records", "valid_records", "invalid_records") | observed(emitted, "output_records"))
    rows = list(counts.items())
    return spark.createDataFrame(rows, "counter string, value bigint")


def host_download_totals(spark: SparkSession, root: str) -> DataFrame:
    """Downloaded payload bytes and valid line count per host."""
    valid, _ = quarantine(parse_traffic(read_table(spark, root, "traffic_log")))
    return valid.groupBy("host").agg(F.sum("down_payload").alias("down_payload"),
                                     F.count(F.lit(1)).alias("line_count"))


def _parent_domains(row: dict) -> Iterator[dict]:
    """A host's traffic once for the host and once for each domain above it."""
    labels = row["host"].split(".")
    for i in range(len(labels)):
        yield {"domain": ".".join(labels[i:]), "level": len(labels) - i, "down_payload": row["down_payload"]}


def domain_download_totals(spark: SparkSession, root: str) -> DataFrame:
    """Downloaded payload bytes and hosts of every domain: each host counts for all domains above it.

    Lines are summed by host first, so user code sees every host only once.
    """
    hosts = host_download_totals(spark, root).filter(F.col("host").isNotNull())
    rows = flat_map(hosts.select("host", "down_payload"), _parent_domains, "domain string, level int, down_payload long")
    return rows.groupBy("domain", "level").agg(F.sum("down_payload").alias("down_payload"), F.count(F.lit(1)).alias("hosts"))


def _valid_msisdns(spark: SparkSession, root: str) -> DataFrame:
    valid, _ = quarantine(parse_traffic(read_table(spark, root, "traffic_log")))
    return valid.select("msisdn").distinct()


def traffic_hash_shards(spark: SparkSession, root: str, out: str | None = None,
                        shards: int = 16) -> DataFrame:
    """Subscribers in ``shards`` outputs by the 31-multiplier text hash, sorted in each."""
    out = out or new_run_dir(spark, "traffic_hash_shards")
    ids = _valid_msisdns(spark, root).withColumn("partition_id",
                                                  text_hash_partition(F.col("msisdn"), shards))
    (ids.repartitionById(shards, F.col("partition_id")).sortWithinPartitions("msisdn")
     .select(F.col("msisdn").alias("value"))
     .write.mode("errorifexists").option("lineSep", "\n").text(out))
    back = read_part_lines(spark, out).withColumnRenamed("line", "msisdn")
    # Positions inside each shard come from a global ordinal, so no shard is
    # numbered by a single task.
    return secondary_sort(back, "partition_id", ["msisdn"]).select("msisdn", "partition_id", "position")


def traffic_byte_range_shards(spark: SparkSession, root: str, partitions: int = 10) -> DataFrame:
    """Subscribers sharded by the hash of their last four bytes."""
    return _valid_msisdns(spark, root).select(
        "msisdn", byte_range_partition(F.col("msisdn"), -4, -1, partitions).alias("partition_id"))


def traffic_descriptor_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Several declared aggregations over valid lines in one pass."""
    valid, _ = quarantine(parse_traffic(read_table(spark, root, "traffic_log")))
    return aggregate_with(valid, [
        (F.lit("LongValueSum"), F.concat(F.lit("up_payload:"), F.coalesce("category", F.lit(""))),
         F.col("up_payload")),
        (F.lit("UniqValueCount"), F.lit("hosts"), F.col("host")),
        (F.lit("ValueHistogram"), F.lit("status"), F.coalesce("status", F.lit(""))),
        (F.lit("LongValueMax"), F.lit("max_down_payload"), F.col("down_payload")),
    ])


def traffic_every_nth(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Records 0, n, 2n, ... in (log_file, byte_offset) order."""
    log = read_table(spark, root, "traffic_log")
    return sampling.every_nth(log, n, ["log_file", "byte_offset"]).select(*LOG_COLUMNS)


def traffic_interval_sample(spark: SparkSession, root: str, freq: str = "0.001") -> DataFrame:
    """Interval sample: keep row i (1-based) when ceil(i*f) > ceil((i-1)*f), f exact."""
    log = read_table(spark, root, "traffic_log")
    return sampling.interval_sample(log, freq, ["log_file", "byte_offset"]).select(*LOG_COLUMNS)


def _key_field(log: DataFrame) -> DataFrame:
    f = log.select("*", java_split(F.col("line"), "\t").alias("_f"))
    return with_derived(f, _n=F.size("_f"), _key=F.get(F.col("_f"), 1)).drop("_f")


def traffic_md5_sample(spark: SparkSession, root: str, freq: int = 10) -> DataFrame:
    """Records whose subscriber id's MD5 prefix is divisible by ``freq``."""
    keyed = _key_field(read_table(spark, root, "traffic_log")).filter(F.col("_n") >= 2)
    return sampling.hash_sample(keyed, F.col("_key"), freq).select(*LOG_COLUMNS)


def traffic_regex_filter(spark: SparkSession, root: str, pattern: str = "1[0-9]{10}") -> DataFrame:
    """Records whose whole subscriber id matches ``pattern``."""
    keyed = _key_field(read_table(spark, root, "traffic_log")).filter(F.col("_n") >= 2)
    return sampling.filter_keys(keyed, F.col("_key"), pattern).select(*LOG_COLUMNS)


def traffic_random_sample(spark: SparkSession, root: str, p: float = 0.01, cap: int = 10000,
                          seed: int = 42) -> DataFrame:
    """Seeded Bernoulli sample at probability ``p``, capped at ``cap`` rows.

    Each row draws a hash-based uniform number from its file and offset, so
    the sample does not depend on partitioning.  Above the cap, the ``cap``
    rows with the smallest second draw are kept: a uniformly random subset.
    """
    log = read_table(spark, root, "traffic_log")
    identity = [F.col("log_file"), F.col("byte_offset")]
    return sampling.random_sample(log, p, cap, seed, identity).select(*LOG_COLUMNS)


def traffic_approx_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Exact line count per subscriber and its counting-filter estimate."""
    keyed = _key_field(read_table(spark, root, "traffic_log")).filter(F.col("_n") >= 2)
    counts = keyed.groupBy(F.col("_key").alias("msisdn")).agg(F.count(F.lit(1)).alias("true_count"))
    return counting_filter_estimates(counts, "msisdn", "true_count").select(
        "msisdn", "true_count", "estimate")


def traffic_compact(spark: SparkSession, root: str, out: str | None = None,
                    files: int = 8) -> DataFrame:
    """Merge the log lines into at most ``files`` text files; returns the lines written."""
    out = out or new_run_dir(spark, "traffic_compact")
    log = read_table(spark, root, "traffic_log")
    write_lines(log.repartition(files), out)
    return read_text_lines(spark, out)


def traffic_record_counts(spark: SparkSession, root: str) -> DataFrame:
    """Total records and records per log file."""
    return record_counts(read_table(spark, root, "traffic_log"), "log_file")


def traffic_import_cells(spark: SparkSession, root: str, out: str | None = None,
                         stored: str | None = None) -> DataFrame:
    """Load log lines into a cell table keyed by ``msisdn:yyyyMMddHHmmss`` (UTC).

    Lines with a bad timestamp are counted as format errors; lines with fewer
    than two fields are set aside.  Where lines share a row key the newest
    timestamp wins for both cells.  With ``stored`` (an existing cell table)
    the new cells replace older versions in it and the merged table is written.
    """
    from pyspark.sql import Observation

    out = out or new_run_dir(spark, "traffic_import_cells")
    cells = cellops.log_line_cells(read_table(spark, root, "traffic_log"))
    obs = Observation("import_cells")
    cells = cells.observe(obs, (F.count_if(F.col("reason") == "bad_timestamp") / 2)
                          .cast("bigint").alias("format_errors"),
                          (F.count_if(F.col("reason") == "too_few_fields") / 2)
                          .cast("bigint").alias("set_aside"))
    good = cells.filter(F.col("reason").isNull()).select(*cellops.CELL_COLUMNS)
    if stored:
        good = good.unionByName(spark.read.parquet(stored).select(*cellops.CELL_COLUMNS))
    cellops.write_cell_table(cellops.latest_cells(good), out)
    counts = observed(obs, "format_errors", "set_aside")
    log.info("cell import: %d format errors, %d short lines set aside", counts["format_errors"], counts["set_aside"])
    return spark.read.parquet(out).select(*cellops.CELL_COLUMNS)


CODECS = {"gzip": ".gz", "bzip2": ".bz2", "deflate": ".deflate", "snappy": ".snappy"}


def compressed_text_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the log lines with each codec and read them back by file extension.

    The four writes are independent jobs and are submitted concurrently, so
    a slow codec (bzip2) does not hold up the others.
    """
    from concurrent.futures import ThreadPoolExecutor

    out = out or new_run_dir(spark, "compressed_text_roundtrip")
    log = read_table(spark, root, "traffic_log").select("line")
    with ThreadPoolExecutor(max_workers=len(CODECS)) as pool:
        for job in [pool.submit(write_lines, log, f"{out}/{codec}", compression=codec)
                    for codec in CODECS]:
            job.result()
    backs = [read_text_lines(spark, f"{out}/{codec}").select(F.lit(codec).alias("codec"), "line")
             for codec in CODECS]
    result = backs[0]
    for b in backs[1:]:
        result = result.unionByName(b)
    return result


def skip_long_lines(spark: SparkSession, root: str, max_len: int = 1024) -> DataFrame:
    """Log records whose line is at most ``max_len`` UTF-8 bytes."""
    from recordflow.sources.text import skip_long_lines as skip

    return skip(read_table(spark, root, "traffic_log"), max_len).select(*LOG_COLUMNS)


# Hourly collector files are named .../<yyyy-MM-dd>/<name>-<HH>-<rest>; the
# date folder and the hour field give the hour the file covers.
FILE_HOUR_PATTERN = r"/(\d{4}-\d{2}-\d{2})/[^/]*?-(\d{2})-[^/]*$"


def traffic_late_lines(spark: SparkSession, root: str) -> DataFrame:
    """Late-delivery report per log file.

    For each file: its hour (from the path; null when the path does not follow
    the hourly naming), all lines, lines with a readable report time (field 0,
    a 64-bit integer after trimming blanks), lines reported before the file's
    hour began, and the largest such delay in milliseconds.
    """
    log = read_table(spark, root, "traffic_log")
    f = log.select("log_file", java_split(F.col("line"), "\t").alias("_f"))
    ts = cellops.trimmed_long(F.get(F.col("_f"), 0))
    day = F.regexp_extract(F.col("log_file"), FILE_HOUR_PATTERN, 1)
    hour = F.regexp_extract(F.col("log_file"), FILE_HOUR_PATTERN, 2)
    start_ms = F.when((day != "") & (hour < "24"), F.unix_date(F.call_function("try_to_date", day, F.lit("yyyy-MM-dd"))).cast("bigint") * 86400000
                      + hour.cast("bigint") * 3600000)
    hour_text = F.when(start_ms.isNotNull(), F.concat(day, F.lit(" "), hour, F.lit(":00:00")))
    rows = with_derived(f, _ts=ts, _start=start_ms, _hour=F.to_timestamp_ntz(hour_text))
    delay = F.when(F.col("_ts") < F.col("_start"), F.col("_start") - F.col("_ts"))
    per_file = rows.groupBy("log_file").agg(
        F.first("_start").alias("_start"),
        F.first("_hour").alias("file_hour"),
        F.count(F.lit(1)).alias("lines"),
        F.count("_ts").alias("timed_lines"),
        F.count(delay).alias("late_lines"),
        F.max(delay).alias("max_late_ms"))
    return per_file.select(
        "log_file", "file_hour", "lines", "timed_lines",
        F.when(F.col("_start").isNotNull(), F.col("late_lines")).alias("late_lines"),
        "max_late_ms")


def parse_timed_traffic(log: DataFrame) -> DataFrame:
    """As :func:`parse_traffic`, with field 0 as a number ``ms`` that a valid line needs, too."""
    return parse_delimited(log, TEXT_FIELDS, {"ms": 0, **LONG_FIELDS}, sep="\t", min_fields=10)


# Epoch milliseconds of the years 1 to 9999.
FIRST_MS, LAST_MS = -62135596800000, 253402300799999


def traffic_table_load(spark: SparkSession, root: str, out: str | None = None, max_bad: int | None = None) -> DataFrame:
    """Load the log into a typed table stored by report day; fail if more than ``max_bad`` lines are bad.

    Bad lines are written as text with their file, offset and reason.
    """
    out = out or new_run_dir(spark, "traffic_table_load")
    parsed = parse_timed_traffic(read_table(spark, root, "traffic_log"))
    reason = F.coalesce("reason", F.when(~F.col("ms").between(FIRST_MS, LAST_MS), "bad_time"))
    good = reason.isNull()
    ms = F.when(good, F.col("ms"))
    rows = parsed.select(
        "log_file", "byte_offset", F.date_from_unix_date(F.floor(ms / 86400000).cast("int")).alias("report_date"),
        F.timestamp_millis(ms).alias("report_time"), "msisdn", "access_point", "client_ip", "host", "category", *COUNTERS, "status",
        F.when(~good, F.concat_ws("\t", "log_file", F.col("byte_offset").cast("string"), reason, "line")).alias("bad_line"))
    counts = load_table(rows, out, "bad_line", "report_date", max_bad)
    log.info("traffic table: %d lines loaded, %d set aside in %s/rejects", counts["table"], counts["rejects"], out)
    return read_loaded(rows, out, "bad_line").select(*(c for c in rows.columns if c != "bad_line"))


SESSION_GAP_MS = 1_800_000


def cut_sessions(lines: pd.DataFrame) -> pd.DataFrame:
    """Sessions of consecutive lines: a new one starts after a gap of more than half an hour."""
    ms = lines["ms"].to_numpy()
    # Times may lie a whole 64-bit range apart, which only unsigned numbers hold.
    gap = ms[1:].astype(np.uint64) - ms[:-1].astype(np.uint64)
    starts = np.append(True, (lines["msisdn"].to_numpy()[1:] != lines["msisdn"].to_numpy()[:-1]) | (gap > SESSION_GAP_MS))
    return lines.groupby(np.cumsum(starts), sort=False).agg(
        msisdn=("msisdn", "first"), start_ms=("ms", "first"), end_ms=("ms", "last"), lines=("ms", "size"), payload=("payload", "sum"))


def join_sessions(earlier: dict, later: dict) -> dict | None:
    """One session of two parts, or None if the gap between them parts them."""
    if later["start_ms"] - earlier["end_ms"] > SESSION_GAP_MS:
        return None
    return earlier | {"end_ms": later["end_ms"], "lines": earlier["lines"] + later["lines"],
                      "payload": earlier["payload"] + later["payload"]}


def traffic_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of activity of each subscriber: first and last time, lines and payload bytes."""
    valid, _ = quarantine(parse_timed_traffic(read_table(spark, root, "traffic_log")))
    lines = valid.select("msisdn", "ms", (F.col("up_payload") + F.col("down_payload")).alias("payload"))
    return reduce_runs(lines, "msisdn", ["ms"], cut_sessions, join_sessions,
                       "msisdn string, start_ms long, end_ms long, lines long, payload long")


def traffic_hourly_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines, subscribers and payload of each report hour, for every category and (category null) in all.

    Lines are first counted for each hour, category and subscriber, so a busy
    subscriber costs one row for each task.
    """
    valid, _ = quarantine(parse_timed_traffic(read_table(spark, root, "traffic_log")))
    hour = F.timestamp_millis(F.floor(F.col("ms") / 3600000) * 3600000)
    sums = {"lines": F.count(F.lit(1)), "up_payload": F.sum("up_payload"), "down_payload": F.sum("down_payload")}
    users = (valid.where(F.col("ms").between(FIRST_MS, LAST_MS)).groupBy(hour.alias("hour"), "category", "msisdn")
             .agg(*(c.alias(n) for n, c in sums.items())))
    again = [F.sum(n).alias(n) for n in sums]
    whole = users.groupBy("hour", "msisdn").agg(*again).withColumn("category", F.lit(None).cast("string"))
    report = lambda rows: rows.groupBy("hour", "category").agg(F.count(F.lit(1)).alias("subscribers"), *again)
    return report(users).unionByName(report(whole)).select("hour", "category", "lines", "subscribers", "up_payload", "down_payload")


def _with_sort_keys(lines: DataFrame) -> DataFrame:
    """Add what decides the shard of a line (``access``) and its place there (``address``, ``download``).

    Step by step, as each step is computed once however often the next one names it.
    """
    rows = with_derived(lines, fields=F.split("line", "\t", -1))
    size, fields = F.size("fields"), F.col("fields")
    rest = lambda field: F.array_join(F.slice(fields, field, F.greatest(size - field + 1, F.lit(0))), "\t")
    field = lambda i: F.coalesce(F.get(fields, F.lit(i - 1)), F.lit(""))
    rows = with_derived(rows, address=F.substring(F.encode(rest(3), "UTF-8"), 1, 8), access=F.encode(F.concat(field(2), field(5)), "UTF-8"),
                        tenth=F.when((size > 10) | (field(10) != ""), field(10)))
    number = F.when(F.col("tenth").isNotNull(), numeric_order(F.col("tenth")))
    return rows.withColumn("download", number).drop("fields", "tenth")


def traffic_shard_sort(spark: SparkSession, root: str, out: str | None = None, shards: int = 16) -> DataFrame:
    """Lines in ``shards`` outputs by client access (fields 2 and 5), ordered by address and download.

    Each output is sorted like ``sort -k3.1,3.8 -k10,10nr``: by the 8 bytes
    from the start of field 3, then by field 10 as a number, largest first; a
    line without the field comes first by the one and last by the other.
    """
    out = out or new_run_dir(spark, "traffic_shard_sort")
    order = [F.asc("address"), F.desc_nulls_last("download"), F.asc("line")]
    shard = partition_of_hash(bytes_hash31(F.col("access"), seed=0), shards)
    lines = with_derived(_with_sort_keys(read_table(spark, root, "traffic_log").select("line")), partition_id=shard)
    write_lines(lines.repartitionById(shards, F.col("partition_id")).sortWithinPartitions(*order), out)
    # The outputs are sorted, so their lines only need counting.
    back = read_part_lines(spark, out, with_piece=True)
    return secondary_sort(back, "partition_id", ["piece"], in_place=True).select("partition_id", "position", "line")


def category_heavy_subscribers(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Subscribers that cause about ``share`` of a category's lines or more, with nearly exact counts.

    Counts fall short by a twentieth of the share at most, so a subscriber
    with the whole share is always found.
    """
    valid, _ = quarantine(parse_traffic(read_table(spark, root, "traffic_log")))
    found = summarise(valid.select("category", "msisdn"), "category", HeavyHitters("msisdn", round(20 / share)))
    sizes = found.groupBy("category").agg(F.sum("rows").alias("all_lines"))
    return (found.where(F.col("item").isNotNull()).join(sizes, "category").where(F.col("count") >= F.col("all_lines") * (share * 0.95))
            .select("category", F.col("item").alias("msisdn"), F.col("count").alias("lines")))


def traffic_recent_frequency(spark: SparkSession, root: str, out: str | None = None, window_ms: int = 86_400_000) -> DataFrame:
    """Estimated lines of each subscriber in the latest day, from stored counters.

    All lines are added first; then the lines that have left the window are
    deleted, which reads the counters but not the lines that stay.
    """
    out = out or new_run_dir(spark, "traffic_recent_frequency")
    lines = (parse_delimited(read_table(spark, root, "traffic_log"), {"msisdn": 1}, {"ms": 0}, min_fields=2)
             .where(F.col("reason").isNull()).select("msisdn", "ms"))
    latest = lines.agg(F.max("ms")).first()[0]
    expired = F.lit(False) if latest is None else F.col("ms") <= latest - window_ms
    counts = lines.groupBy("msisdn").agg(F.count(F.lit(1)).alias("added"), F.count_if(expired).alias("expired"))
    counts.write.parquet(f"{out}/batches")
    counts = spark.read.parquet(f"{out}/batches")
    change_counters(None, counts, "msisdn", "added").write.parquet(f"{out}/added")
    change_counters(spark.read.parquet(f"{out}/added"), counts.where("expired > 0"), "msisdn", "expired",
                    delete=True).write.parquet(f"{out}/current")
    return read_counters(spark.read.parquet(f"{out}/current"), counts, "msisdn")
