"""Reference SQL (DuckDB dialect) for the job-history reports, used by the tests."""

_MS = "(epoch_ms({b}) - epoch_ms({a}))"

SLOWEST_TASKS_SQL = f"""WITH ok AS (
  SELECT a.* FROM task_attempts a JOIN job_runs j USING (job_id)
  WHERE j.job_status = 'SUCCESS' AND a.status = 'SUCCESS' AND a.task_type IN ('MAP', 'REDUCE')),
one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY start_time, attempt_id) AS r FROM ok) WHERE r = 1),
d AS (
  SELECT job_id, task_id, 'map' AS phase, {_MS.format(a='start_time', b='finish_time')} AS ms FROM one WHERE task_type = 'MAP'
  UNION ALL SELECT job_id, task_id, 'shuffle', {_MS.format(a='start_time', b='shuffle_finished')} FROM one WHERE task_type = 'REDUCE'
  UNION ALL SELECT job_id, task_id, 'reduce', {_MS.format(a='shuffle_finished', b='finish_time')} FROM one WHERE task_type = 'REDUCE'),
dd AS (SELECT * FROM d WHERE ms IS NOT NULL),
m AS (SELECT job_id, phase, trunc(sum(ms) / count(*))::BIGINT AS mean_ms FROM dd GROUP BY job_id, phase),
best AS (SELECT job_id, phase, 'best' AS kind, 0 AS rank, task_id, ms FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id, phase ORDER BY ms, task_id) AS r FROM dd) WHERE r = 1),
worst AS (SELECT job_id, phase, 'worst' AS kind, r AS rank, task_id, ms FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id, phase ORDER BY ms DESC, task_id) AS r FROM dd) WHERE r <= 10)
SELECT x.job_id, x.phase, x.kind, x.rank::INTEGER AS rank, x.task_id, x.ms::BIGINT AS duration_ms, m.mean_ms
FROM (SELECT * FROM best UNION ALL SELECT * FROM worst) x JOIN m USING (job_id, phase)"""

TYPE_SUMMARY_SQL = """WITH t AS (
  SELECT job_id, task_type, task_id, bool_or(status = 'SUCCESS') AS ok, bool_or(status = 'FAILED') AS failed,
         count(*) AS n, min(start_time) AS s, max(finish_time) AS f
  FROM task_attempts GROUP BY job_id, task_type, task_id)
SELECT job_id, task_type, count(*)::BIGINT AS tasks, count(*) FILTER (WHERE ok)::BIGINT AS succeeded,
       count(*) FILTER (WHERE NOT ok AND failed)::BIGINT AS failed,
       count(*) FILTER (WHERE NOT ok AND NOT failed)::BIGINT AS killed,
       sum(n)::BIGINT AS attempts, min(s) AS first_start, max(f) AS last_finish
FROM t GROUP BY job_id, task_type"""

FAILED_ATTEMPTS_SQL = """SELECT attempt_id, job_id, task_type, task_id, status, host, finish_time,
  CASE WHEN strpos(error, chr(10)) > 0 THEN substr(error, 1, strpos(error, chr(10)) - 1) ELSE error END AS error_head
FROM task_attempts WHERE status IN ('FAILED', 'KILLED')"""

ENRICHED_ATTEMPTS_SQL = f"""SELECT a.attempt_id, a.job_id, j.job_name, j.user_name, j.priority,
  {_MS.format(a='a.start_time', b='a.finish_time')}::BIGINT AS duration_ms
FROM task_attempts a LEFT JOIN job_runs j USING (job_id)"""

FINAL_ATTEMPTS_SQL = """WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY start_time, attempt_id) AS i,
         count(*) OVER (PARTITION BY task_id) AS n FROM task_attempts),
f AS (SELECT task_id, min(i) FILTER (WHERE status = 'SUCCESS') AS first_ok FROM o GROUP BY task_id)
SELECT o.task_id, o.job_id, o.n::BIGINT AS attempts, o.attempt_id AS final_attempt_id, o.status AS final_status,
       f.first_ok IS NOT NULL AS succeeded, (f.first_ok - 1)::BIGINT AS retries_before_success
FROM o JOIN f USING (task_id) WHERE o.i = o.n"""

HOST_STATS_SQL = f"""SELECT host, count(*)::BIGINT AS attempts, count(*) FILTER (WHERE status = 'FAILED')::BIGINT AS failed,
  count(*) FILTER (WHERE status = 'KILLED')::BIGINT AS killed, count(finish_time)::BIGINT AS timed,
  avg({_MS.format(a='start_time', b='finish_time')})::DOUBLE AS mean_duration_ms,
  max({_MS.format(a='start_time', b='finish_time')})::BIGINT AS max_duration_ms
FROM task_attempts GROUP BY host"""

JOB_SUMMARY_SQL = f"""SELECT j.job_id, j.job_name, j.user_name, j.priority, j.job_status,
  {_MS.format(a='j.submit_time', b='j.finish_time')}::BIGINT AS runtime_ms, j.total_maps, j.total_reduces,
  coalesce(a.n, 0)::BIGINT AS attempts, coalesce(a.f, 0)::BIGINT AS failed_attempts,
  coalesce(a.k, 0)::BIGINT AS killed_attempts
FROM job_runs j LEFT JOIN (
  SELECT job_id, count(*) AS n, count(*) FILTER (WHERE status = 'FAILED') AS f,
         count(*) FILTER (WHERE status = 'KILLED') AS k FROM task_attempts GROUP BY job_id) a USING (job_id)"""

PEAK_ATTEMPTS_SQL = """WITH timed AS (SELECT * FROM task_attempts WHERE finish_time > start_time),
e AS (SELECT job_id, start_time AS moment, 1 AS change FROM timed
      UNION ALL SELECT job_id, finish_time, -1 FROM timed),
r AS (SELECT job_id, change,
        sum(change) OVER (PARTITION BY job_id ORDER BY moment, change ROWS UNBOUNDED PRECEDING) AS running FROM e)
SELECT job_id, count(*) FILTER (WHERE change = 1)::BIGINT AS attempts, max(running)::BIGINT AS peak_running
FROM r GROUP BY job_id"""

HOST_HOURS_SQL = """WITH ran AS (SELECT host, start_time, finish_time, unnest(generate_series(
    date_trunc('hour', start_time), finish_time - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour
  FROM task_attempts WHERE finish_time > start_time)
SELECT host, hour, count(*)::BIGINT AS attempts,
       sum(epoch_us(least(finish_time, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(start_time, hour)))::BIGINT AS busy_us
FROM ran GROUP BY host, hour"""

USER_USAGE_SQL = """WITH a AS (SELECT job_id, task_type, status, coalesce(epoch_us(finish_time) - epoch_us(start_time), 0) AS us FROM task_attempts)
SELECT user_name, submit_time::DATE AS submit_date, count(DISTINCT j.job_id)::BIGINT AS jobs, count(a.job_id)::BIGINT AS attempts,
       coalesce(sum(us) FILTER (task_type = 'MAP'), 0)::BIGINT AS map_us, coalesce(sum(us) FILTER (task_type = 'REDUCE'), 0)::BIGINT AS reduce_us,
       coalesce(sum(us), 0)::BIGINT AS total_us, coalesce(sum(us) FILTER (status <> 'SUCCESS'), 0)::BIGINT AS wasted_us
FROM job_runs j LEFT JOIN a USING (job_id) GROUP BY ALL"""
