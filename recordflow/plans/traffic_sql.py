"""Reference SQL (DuckDB dialect) for the traffic jobs, used by the tests.

Each statement runs over views named after the tables and states what the
job returns in plain SQL: lines are split at tabs with trailing empty fields
dropped, and counters must be plain signed 64-bit integers.
"""

_FIELDS = """traffic_f AS (
  SELECT *, CASE WHEN line = '' THEN ['']
                 WHEN regexp_replace(line, '\\t+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(line, '\\t+$', ''), chr(9)) END AS f
  FROM traffic_log)"""

_LONG_OK = " AND ".join(
    f"regexp_full_match(f[{i}], '[+-]?[0-9]+') AND TRY_CAST(f[{i}] AS BIGINT) IS NOT NULL"
    for i in (7, 8, 9, 10))

_VALID = f"""{_FIELDS},
valid AS (
  SELECT log_file, byte_offset, f[2] AS msisdn, f[5] AS host,
         TRY_CAST(f[7] AS BIGINT) AS up_packets, TRY_CAST(f[8] AS BIGINT) AS down_packets,
         TRY_CAST(f[9] AS BIGINT) AS up_payload, TRY_CAST(f[10] AS BIGINT) AS down_payload
  FROM traffic_f WHERE len(f) >= 10 AND {_LONG_OK})"""

SUBSCRIBER_TOTALS_SQL = f"""WITH {_VALID}
SELECT msisdn, sum(up_packets)::BIGINT AS up_packets, sum(down_packets)::BIGINT AS down_packets,
       sum(up_payload)::BIGINT AS up_payload, sum(down_payload)::BIGINT AS down_payload
FROM valid GROUP BY msisdn"""

TOTALS_BY_CLASS_SQL = f"""WITH {_VALID}
SELECT msisdn, CASE WHEN length(msisdn) = 11 THEN 0 ELSE 1 END::INTEGER AS id_class,
       sum(up_packets)::BIGINT AS up_packets, sum(down_packets)::BIGINT AS down_packets,
       sum(up_payload)::BIGINT AS up_payload, sum(down_payload)::BIGINT AS down_payload
FROM valid GROUP BY msisdn"""

QUARANTINED_LINES_SQL = f"""WITH {_FIELDS}
SELECT log_file, byte_offset, line,
       CASE WHEN len(f) < 10 THEN 'too_few_fields' ELSE 'bad_number' END AS reason
FROM traffic_f WHERE NOT (len(f) >= 10 AND {_LONG_OK})"""

HOST_DOWNLOADS_SQL = f"""WITH {_VALID}
SELECT host, sum(down_payload)::BIGINT AS down_payload, count(*)::BIGINT AS line_count
FROM valid GROUP BY host"""

DOMAIN_DOWNLOADS_SQL = f"""WITH {_VALID},
h AS (SELECT string_split(host, '.') AS labels, sum(down_payload) AS bytes FROM valid WHERE host IS NOT NULL GROUP BY host),
d AS (SELECT labels, bytes, unnest(range(1, len(labels) + 1)) AS i FROM h)
SELECT array_to_string(labels[i:], '.') AS domain, (len(labels) - i + 1)::INTEGER AS level,
       sum(bytes)::BIGINT AS down_payload, count(*)::BIGINT AS hosts
FROM d GROUP BY ALL"""

JOB_COUNTERS_SQL = f"""WITH {_VALID}
SELECT 'input_records' AS counter, (SELECT count(*) FROM traffic_log)::BIGINT AS value
UNION ALL SELECT 'valid_records', (SELECT count(*) FROM valid)::BIGINT
UNION ALL SELECT 'invalid_records', ((SELECT count(*) FROM traffic_log) - (SELECT count(*) FROM valid))::BIGINT
UNION ALL SELECT 'output_records', (SELECT count(DISTINCT msisdn) FROM valid)::BIGINT"""

NAMED_OUTPUT_COUNTS_SQL = f"""WITH {_VALID}
SELECT 'rejects' AS output_name, ((SELECT count(*) FROM traffic_log) - (SELECT count(*) FROM valid))::BIGINT AS record_count
UNION ALL SELECT 'totals', (SELECT count(DISTINCT msisdn) FROM valid)::BIGINT"""

RECORD_COUNTS_SQL = """SELECT 'record_count' AS id, count(*)::BIGINT AS record_count FROM traffic_log
UNION ALL SELECT log_file, count(*)::BIGINT FROM traffic_log GROUP BY log_file"""

EVERY_TENTH_SQL = """SELECT log_file, byte_offset, line FROM (
  SELECT *, row_number() OVER (ORDER BY log_file, byte_offset) - 1 AS i FROM traffic_log)
WHERE i % 10 = 0"""

INTERVAL_SAMPLE_SQL = """SELECT log_file, byte_offset, line FROM (
  SELECT *, row_number() OVER (ORDER BY log_file, byte_offset) AS i FROM traffic_log)
WHERE ceil(i * 0.001::DECIMAL(18,3)) > ceil((i - 1) * 0.001::DECIMAL(18,3))"""

MOBILE_ID_FILTER_SQL = f"""WITH {_FIELDS}
SELECT log_file, byte_offset, line FROM traffic_f
WHERE len(f) >= 2 AND regexp_full_match(f[2], '1[0-9]{{10}}')"""

MD5_SAMPLE_SQL = f"""WITH {_FIELDS}, h AS (
  SELECT *, ('0x' || substr(md5(f[2]), 1, 16))::UBIGINT::HUGEINT AS u FROM traffic_f WHERE len(f) >= 2)
SELECT log_file, byte_offset, line FROM h
WHERE (CASE WHEN u >= 9223372036854775808 THEN u - 18446744073709551616 ELSE u END) % 10 = 0"""

ALL_LINES_SQL = "SELECT line FROM traffic_log"

SHORT_LINES_SQL = "SELECT log_file, byte_offset, line FROM traffic_log WHERE strlen(line) <= 1024"

CODEC_ROUNDTRIP_SQL = """SELECT c.codec, t.line FROM traffic_log t,
  (VALUES ('gzip'), ('bzip2'), ('deflate'), ('snappy')) c(codec)"""

IMPORTED_CELLS_SQL = f"""WITH {_FIELDS}, p AS (
  SELECT f[1] AS raw_ts, f[2] AS msisdn,
         TRY_CAST(CASE WHEN regexp_full_match(trim(f[1]), '[+-]?[0-9]+') THEN trim(f[1]) END AS BIGINT) AS ts
  FROM traffic_f WHERE len(f) >= 2),
k AS (
  SELECT msisdn || ':' || strftime(make_timestamp(ts * 1000), '%Y%m%d%H%M%S') AS row_key, raw_ts, msisdn, ts
  FROM p WHERE ts IS NOT NULL),
c AS (
  SELECT row_key, 'cf' AS family, 'date' AS qualifier, raw_ts AS value, ts AS version FROM k
  UNION ALL SELECT row_key, 'cf', 'phonenum', msisdn, ts FROM k)
SELECT row_key, family, qualifier, arg_max(value, (version, value)) AS value, max(version) AS version
FROM c GROUP BY row_key, family, qualifier"""

_TIMED = f"""{_FIELDS},
timed AS (
  SELECT log_file, byte_offset, f, TRY_CAST(f[1] AS BIGINT) AS ms,
         f[9]::BIGINT AS up_payload, f[10]::BIGINT AS down_payload
  FROM traffic_f WHERE len(f) >= 10 AND {_LONG_OK}
    AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL),
dated AS (SELECT * FROM timed WHERE ms BETWEEN -62135596800000 AND 253402300799999)"""

LOADED_LINES_SQL = f"""WITH {_TIMED}
SELECT log_file, byte_offset, make_timestamp(ms * 1000)::DATE AS report_date, make_timestamp(ms * 1000) AS report_time,
       f[2] AS msisdn, f[3] AS access_point, f[4] AS client_ip, f[5] AS host, f[6] AS category,
       f[7]::BIGINT AS up_packets, f[8]::BIGINT AS down_packets, up_payload, down_payload, f[11] AS status
FROM dated"""

HOURLY_REPORT_SQL = f"""WITH {_TIMED},
hours AS (SELECT date_trunc('hour', make_timestamp(ms * 1000)) AS hour, f[6] AS category, f[2] AS msisdn, * EXCLUDE f FROM dated)
SELECT hour, category, count(*)::BIGINT AS lines, count(DISTINCT msisdn)::BIGINT AS subscribers,
       sum(up_payload)::BIGINT AS up_payload, sum(down_payload)::BIGINT AS down_payload
FROM hours GROUP BY GROUPING SETS ((hour, category), (hour))"""

SESSIONS_SQL = f"""WITH {_TIMED},
gaps AS (SELECT f[2] AS msisdn, ms, up_payload + down_payload AS payload,
                ms::HUGEINT - lag(ms) OVER (PARTITION BY f[2] ORDER BY ms) > 1800000 AS starts FROM timed),
numbered AS (SELECT *, count_if(coalesce(starts, false)) OVER (PARTITION BY msisdn ORDER BY ms) AS session FROM gaps)
SELECT msisdn, min(ms) AS start_ms, max(ms) AS end_ms, count(*)::BIGINT AS lines, sum(payload)::BIGINT AS payload
FROM numbered GROUP BY msisdn, session"""
