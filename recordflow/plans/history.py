"""Job-history reports over task attempts and jobs.

Durations are ``finish - start`` in milliseconds on zone-free timestamps;
clock skew can make them negative and they are kept.  Per-group top-k uses a
ranking window with a limit, which Spark evaluates as a partial top-k before
the shuffle, so jobs with very many tasks stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions.time import millis_between, utc_micros
from recordflow.operators.joins import enrich
from recordflow.operators.ordering import with_running_sum
from recordflow.operators.udx import flat_map
from recordflow.sources.tables import read_table


def _attempts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "task_attempts")


def slowest_tasks(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per successful job and phase: the fastest task, the ``k`` slowest and the mean."""
    jobs = read_table(spark, root, "job_runs").filter(F.col("job_status") == "SUCCESS").select("job_id")
    ok = (_attempts(spark, root).filter((F.col("status") == "SUCCESS")
                                        & F.col("task_type").isin("MAP", "REDUCE"))
          .join(jobs, "job_id", "left_semi"))
    one = ok.groupBy("job_id", "task_id", "task_type").agg(
        F.min_by(F.struct("start_time", "shuffle_finished", "finish_time"),
                 F.struct("start_time", "attempt_id")).alias("a"))
    start, shuffled, finish = F.col("a.start_time"), F.col("a.shuffle_finished"), F.col("a.finish_time")

    def phase(name, a, b):
        return F.struct(F.lit(name).alias("phase"), millis_between(a, b).alias("duration_ms"))

    # One pass over the tasks: a map task gives one phase, a reduce task two.
    per_type = (F.when(F.col("task_type") == "MAP", F.array(phase("map", start, finish)))
                .otherwise(F.array(phase("shuffle", start, shuffled), phase("reduce", shuffled, finish))))
    phases = (one.select("job_id", "task_id", F.inline(per_type))
              .filter(F.col("duration_ms").isNotNull()))
    stats = phases.groupBy("job_id", "phase").agg(
        F.expr("sum(duration_ms) div count(1)").cast("bigint").alias("mean_ms"),
        F.min_by(F.struct("task_id", "duration_ms"), F.struct("duration_ms", "task_id")).alias("b"))
    best = stats.select("job_id", "phase", F.lit("best").alias("kind"), F.lit(0).alias("rank"),
                        F.col("b.task_id").alias("task_id"), F.col("b.duration_ms").alias("duration_ms"),
                        "mean_ms")
    w = Window.partitionBy("job_id", "phase").orderBy(F.desc("duration_ms"), F.asc("task_id"))
    worst = (phases.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
             .join(stats.select("job_id", "phase", "mean_ms"), ["job_id", "phase"])
             .select("job_id", "phase", F.lit("worst").alias("kind"), F.col("rank").cast("int"),
                     "task_id", "duration_ms", "mean_ms"))
    return best.unionByName(worst)


def task_type_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per job and task type: tasks by final status, attempts, first start and last finish."""
    per_task = _attempts(spark, root).groupBy("job_id", "task_type", "task_id").agg(
        F.bool_or(F.col("status") == "SUCCESS").alias("_ok"),
        F.bool_or(F.col("status") == "FAILED").alias("_failed"),
        F.count(F.lit(1)).alias("_attempts"),
        F.min("start_time").alias("_start"), F.max("finish_time").alias("_finish"))
    status = F.when(F.col("_ok"), "SUCCESS").when(F.col("_failed"), "FAILED").otherwise("KILLED")
    return per_task.withColumn("_status", status).groupBy("job_id", "task_type").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(F.col("_status") == "SUCCESS").alias("succeeded"),
        F.count_if(F.col("_status") == "FAILED").alias("failed"),
        F.count_if(F.col("_status") == "KILLED").alias("killed"),
        F.sum("_attempts").cast("bigint").alias("attempts"),
        F.min("_start").alias("first_start"), F.max("_finish").alias("last_finish"))


def failed_attempt_report(spark: SparkSession, root: str) -> DataFrame:
    """Failed and killed attempts with host, finish time and the first line of the error."""
    return _attempts(spark, root).filter(F.col("status").isin("FAILED", "KILLED")).select(
        "attempt_id", "job_id", "task_type", "task_id", "status", "host", "finish_time",
        F.substring_index(F.col("error"), "\n", 1).alias("error_head"))


def attempts_with_job_info(spark: SparkSession, root: str) -> DataFrame:
    """Every attempt with its job's name, user and priority, and its duration."""
    jobs = read_table(spark, root, "job_runs").select("job_id", "job_name", "user_name", "priority")
    att = _attempts(spark, root).select(
        "attempt_id", "job_id", millis_between(F.col("start_time"), F.col("finish_time")).alias("duration_ms"))
    return enrich(att, jobs, "job_id").select("attempt_id", "job_id", "job_name", "user_name",
                                              "priority", "duration_ms")


def task_final_attempt(spark: SparkSession, root: str) -> DataFrame:
    """Per task: attempts, the final attempt and status in start order, and retries before success."""
    att = _attempts(spark, root)
    order = F.struct("start_time", "attempt_id")
    # A window per task holds that task's few attempts.
    first_ok = F.min(F.when(F.col("status") == "SUCCESS", order)).over(Window.partitionBy("task_id"))
    marked = att.withColumn("_first_ok", first_ok)
    return marked.groupBy("task_id").agg(
        F.max("job_id").alias("job_id"),
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("attempt_id", order).alias("final_attempt_id"),
        F.max_by("status", order).alias("final_status"),
        F.bool_or(F.col("status") == "SUCCESS").alias("succeeded"),
        F.when(F.bool_or(F.col("status") == "SUCCESS"),
               F.count_if(order < F.col("_first_ok"))).cast("bigint").alias("retries_before_success"))


def host_attempt_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per host (nulls together): attempts by outcome and duration mean and maximum."""
    att = _attempts(spark, root).withColumn(
        "_d", millis_between(F.col("start_time"), F.col("finish_time")))
    return att.groupBy("host").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.count_if(F.col("status") == "KILLED").alias("killed"),
        F.count("finish_time").alias("timed"),
        F.avg("_d").alias("mean_duration_ms"),
        F.max("_d").alias("max_duration_ms"))


def job_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per job: name, user, priority, status, run time, planned tasks and attempt outcomes.

    Attempts are counted per job with partial counts before the shuffle, so a
    job with a very large share of the attempts costs one row per task.
    Jobs without attempts report zero attempts.
    """
    att = _attempts(spark, root).groupBy("job_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "FAILED").alias("failed_attempts"),
        F.count_if(F.col("status") == "KILLED").alias("killed_attempts"))
    jobs = read_table(spark, root, "job_runs")
    return jobs.join(att, "job_id", "left").select(
        "job_id", "job_name", "user_name", "priority", "job_status",
        millis_between(F.col("submit_time"), F.col("finish_time")).alias("runtime_ms"),
        "total_maps", "total_reduces",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ["attempts", "failed_attempts", "killed_attempts"]])


def job_peak_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Per job: timed attempts and the most of them that ran at the same moment.

    All starts and ends are put in one order, in which a running sum tells how
    many attempts run; a job's own changes add up to nothing, so the sum over
    all jobs before it does not matter.  Attempts without a positive duration
    never run; an end counts before a start at the same moment.
    """
    timed = _attempts(spark, root).filter(F.col("finish_time") > F.col("start_time"))
    moment = lambda at, change: F.struct(utc_micros(F.col(at)).alias("at"), F.lit(change).cast("bigint").alias("change"))
    events = timed.select("job_id", F.inline(F.array(moment("start_time", 1), moment("finish_time", -1))))
    running = with_running_sum(events, ["job_id", "at", "change"], "change", "before")
    return running.groupBy("job_id").agg(
        F.count_if(F.col("change") > 0).alias("attempts"), F.max(F.col("before") + F.col("change")).alias("peak_running"))


_HOUR_US = 3_600_000_000


def _hours_of_attempt(row: dict) -> Iterator[dict]:
    """The clock hours an attempt ran in, with the time it ran in each."""
    at = row["start_us"]
    while at < row["finish_us"]:
        end = min(at - at % _HOUR_US + _HOUR_US, row["finish_us"])
        yield {"host": row["host"], "hour_us": at - at % _HOUR_US, "busy_us": end - at}
        at = end


def host_hourly_load(spark: SparkSession, root: str) -> DataFrame:
    """Attempts and their running time on each host in each clock hour (UTC)."""
    attempts = _attempts(spark, root).select(
        "host", utc_micros(F.col("start_time")).alias("start_us"), utc_micros(F.col("finish_time")).alias("finish_us"))
    hours = flat_map(attempts.where(F.col("finish_us") > F.col("start_us")), _hours_of_attempt, "host string, hour_us long, busy_us long")
    return hours.groupBy("host", F.timestamp_micros("hour_us").alias("hour")).agg(
        F.count(F.lit(1)).alias("attempts"), F.sum("busy_us").alias("busy_us"))


def user_cluster_usage(spark: SparkSession, root: str) -> DataFrame:
    """Cluster time of each user's jobs by submit day: map, reduce, all and wasted work, in microseconds.

    Attempts are summed for each job before they meet the table of jobs.
    """
    time = F.coalesce(utc_micros(F.col("finish_time")) - utc_micros(F.col("start_time")), F.lit(0))
    share = lambda condition: F.sum(F.when(condition, time).otherwise(0))
    sums = {"attempts": F.count(F.lit(1)), "map_us": share(F.col("task_type") == "MAP"), "reduce_us": share(F.col("task_type") == "REDUCE"),
            "total_us": F.sum(time), "wasted_us": share(F.col("status") != "SUCCESS")}
    per_job = _attempts(spark, root).groupBy("job_id").agg(*(c.alias(n) for n, c in sums.items()))
    jobs = read_table(spark, root, "job_runs").select("job_id", "user_name", F.to_date("submit_time").alias("submit_date"))
    return jobs.join(per_job, "job_id", "left").groupBy("user_name", "submit_date").agg(
        F.count(F.lit(1)).alias("jobs"), *(F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in sums))


HISTORY_FIELDS = {"TASK_ATTEMPT_ID": "attempt_id", "JOBID": "job_id", "TASKID": "task_id", "TASK_TYPE": "task_type",
                  "TASK_STATUS": "status", "HOSTNAME": "host", "START_TIME": "start_time", "SHUFFLE_FINISHED": "shuffle_finished",
                  "SORT_FINISHED": "sort_finished", "FINISH_TIME": "finish_time", "ERROR": "error"}
_TIMES = {"START_TIME", "SHUFFLE_FINISHED", "SORT_FINISHED", "FINISH_TIME"}
_START_FIELDS = {"TASK_ATTEMPT_ID", "JOBID", "TASKID", "TASK_TYPE", "START_TIME"}


def load_history_logs(spark: SparkSession, paths: str) -> DataFrame:
    """One typed row for each task attempt from job history logs, which hold its start and end apart.

    A record is a type and pairs ``KEY="value"``, and ends with a blank, a
    full stop and a line end.  In values a backslash stands before each
    backslash, quote, equals sign and full stop, so no value can hold the end
    of a record.  Times are epoch milliseconds.
    """
    record = spark.read.option("lineSep", " .\n").text(paths).select(F.col("value").alias("record"))
    pair = r'(?s)([A-Z_]+)="((?:[^"\\]++|\\.)*+)"'
    found = lambda group: F.regexp_extract_all("record", F.lit(pair), F.lit(group))
    values = record.select(F.map_from_arrays(found(1), found(2)).alias("values"))

    def field(key: str) -> Column:
        text = F.regexp_replace(F.col("values")[key], r"(?s)\\(.)", "$1")
        return (F.timestamp_millis(text.cast("bigint")) if key in _TIMES else text).alias(HISTORY_FIELDS[key])

    starts = values.where(F.col("values")["START_TIME"].isNotNull()).select(*(field(k) for k in HISTORY_FIELDS if k in _START_FIELDS))
    ends = values.where(F.col("values")["START_TIME"].isNull()).select(
        field("TASK_ATTEMPT_ID"), *(field(k) for k in HISTORY_FIELDS if k not in _START_FIELDS))
    return starts.join(ends, "attempt_id", "left").select(*HISTORY_FIELDS.values())
