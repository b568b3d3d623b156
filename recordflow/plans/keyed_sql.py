"""Reference SQL (DuckDB dialect) for the keyed-record jobs, used by the tests."""

ALL_RECORDS_SQL = "SELECT source_id, rec_key, rec_value FROM keyed_records"

KEY_RANGE_SQL = """SELECT source_id, rec_key, rec_value FROM keyed_records
WHERE rec_key >= 1000 AND rec_key < 5000"""

ORDINALS_SQL = """SELECT (row_number() OVER (ORDER BY rec_key NULLS FIRST, source_id NULLS FIRST,
  rec_value NULLS FIRST) - 1)::BIGINT AS ordinal, source_id, rec_key, rec_value FROM keyed_records"""

SEQUENCE_TEXT_SQL = """SELECT rec_key::VARCHAR AS key_text, rec_value AS value_text FROM keyed_records
WHERE rec_key IS NOT NULL AND rec_value IS NOT NULL"""

EXPORT_LINES_SQL = """SELECT CASE WHEN rec_value IS NOT NULL AND rec_key IS NOT NULL THEN rec_value || chr(9) || rec_key::VARCHAR
  WHEN rec_value IS NOT NULL THEN rec_value ELSE rec_key::VARCHAR END AS line
FROM keyed_records WHERE rec_value IS NOT NULL OR rec_key IS NOT NULL"""

UNIONED_SOURCES_SQL = """SELECT 'records' AS origin, rec_key AS key, rec_value AS value FROM keyed_records
UNION ALL SELECT 'users', id, name FROM db_users"""

_S = "(SELECT rec_key, rec_value FROM keyed_records WHERE source_id = {i})"

THREE_WAY_INNER_SQL = f"""SELECT s0.rec_key, s0.rec_value AS value_0, s1.rec_value AS value_1, s2.rec_value AS value_2
FROM {_S.format(i=0)} s0 JOIN {_S.format(i=1)} s1 ON s0.rec_key = s1.rec_key
JOIN {_S.format(i=2)} s2 ON s0.rec_key = s2.rec_key"""

THREE_WAY_OUTER_SQL = f"""WITH a AS (SELECT rec_key, true AS h, rec_value FROM {_S.format(i=0)}),
b AS (SELECT rec_key, true AS h, rec_value FROM {_S.format(i=1)}),
c AS (SELECT rec_key, true AS h, rec_value FROM {_S.format(i=2)}),
ab AS (SELECT coalesce(a.rec_key, b.rec_key) AS rec_key, a.h AS h0, a.rec_value AS v0, b.h AS h1, b.rec_value AS v1
       FROM a FULL OUTER JOIN b ON a.rec_key = b.rec_key)
SELECT coalesce(ab.rec_key, c.rec_key) AS rec_key, coalesce(h0, false) AS has_0, v0 AS value_0,
       coalesce(h1, false) AS has_1, v1 AS value_1, coalesce(c.h, false) AS has_2, c.rec_value AS value_2
FROM ab FULL OUTER JOIN c ON ab.rec_key = c.rec_key"""

NESTED_JOIN_SQL = f"""WITH a AS (SELECT rec_key, true AS h, rec_value FROM {_S.format(i=0)}),
b AS (SELECT rec_key, true AS h, rec_value FROM {_S.format(i=1)}),
ab AS (SELECT coalesce(a.rec_key, b.rec_key) AS rec_key, a.h AS h0, a.rec_value AS v0, b.h AS h1, b.rec_value AS v1
       FROM a FULL OUTER JOIN b ON a.rec_key = b.rec_key)
SELECT ab.rec_key, coalesce(h0, false) AS has_0, v0 AS value_0, coalesce(h1, false) AS has_1, v1 AS value_1,
       c.rec_value AS value_2
FROM ab JOIN {_S.format(i=2)} c ON ab.rec_key = c.rec_key"""

OVERRIDE_SQL = """SELECT r.source_id, r.rec_key, r.rec_value FROM keyed_records r
JOIN (SELECT rec_key, max(source_id) AS m FROM keyed_records GROUP BY rec_key) t
  ON r.rec_key IS NOT DISTINCT FROM t.rec_key AND r.source_id = t.m"""

BUCKETED_PAIRS_SQL = f"""SELECT s0.rec_key, s0.rec_value AS value_0, s1.rec_value AS value_1
FROM {_S.format(i=0)} s0 JOIN {_S.format(i=1)} s1 ON s0.rec_key = s1.rec_key"""

LOOKUP_SQL = f"""SELECT p.rec_key, t.rec_key IS NOT NULL AS found, t.v AS value
FROM (SELECT DISTINCT rec_key FROM {_S.format(i=0)} WHERE rec_key IS NOT NULL) p
LEFT JOIN (SELECT rec_key, min(rec_value) AS v FROM {_S.format(i=3)} GROUP BY rec_key) t ON p.rec_key = t.rec_key"""

CLOSEST_KEYS_SQL = f"""WITH p AS (SELECT DISTINCT rec_key FROM {_S.format(i=0)} WHERE rec_key IS NOT NULL),
t AS (SELECT DISTINCT rec_key FROM {_S.format(i=1)} WHERE rec_key IS NOT NULL)
SELECT p.rec_key AS probe, (SELECT min(t.rec_key) FROM t WHERE t.rec_key >= p.rec_key) AS next_key,
       (SELECT max(t.rec_key) FROM t WHERE t.rec_key <= p.rec_key) AS prev_key FROM p"""

MEMBERSHIP_SQL = f"""SELECT s0.rec_key, s0.rec_value,
  s0.rec_key IN (SELECT rec_key FROM {_S.format(i=1)} WHERE rec_key IS NOT NULL) IS TRUE AS member
FROM {_S.format(i=0)} s0"""

SEMI_JOIN_SQL = f"""SELECT rec_key, rec_value FROM {_S.format(i=0)}
WHERE rec_key IN (SELECT rec_key FROM {_S.format(i=1)} WHERE rec_key IS NOT NULL)"""

PROBED_RECORDS_SQL = """SELECT source_id, rec_key, rec_value FROM keyed_records
WHERE source_id = 3 AND rec_key IN (SELECT rec_key FROM keyed_records WHERE source_id = 0 AND rec_key IS NOT NULL)"""

SECOND_QUARTER_SQL = f"""WITH numbered AS ({ORDINALS_SQL}), n AS (SELECT count(*) AS n FROM keyed_records)
SELECT ordinal, source_id, rec_key, rec_value FROM numbered, n WHERE ordinal >= n // 4 AND ordinal < n // 2"""

CORRECTED_WITH_DETAILS_SQL = """WITH corrected AS (
  SELECT * FROM keyed_records WHERE source_id = 1 OR (source_id = 0 AND rec_key NOT IN (
    SELECT rec_key FROM keyed_records WHERE source_id = 1 AND rec_key IS NOT NULL)))
SELECT c.rec_key, c.source_id AS origin, c.rec_value AS value, d.rec_value AS detail
FROM corrected c JOIN keyed_records d ON c.rec_key = d.rec_key AND d.source_id = 2
WHERE NOT EXISTS (SELECT 1 FROM keyed_records x WHERE x.source_id = 3 AND x.rec_key = c.rec_key)"""
