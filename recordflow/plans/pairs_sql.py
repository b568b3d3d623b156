"""Reference SQL (DuckDB dialect) for the pair-file jobs, used by the tests."""

_VALID = """pairs_f AS (
  SELECT *, CASE WHEN line = '' THEN ['']
                 WHEN regexp_replace(line, '\\t+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(line, '\\t+$', ''), chr(9)) END AS f
  FROM pair_lines),
valid AS (
  SELECT file_path, byte_offset, line, TRY_CAST(f[1] AS BIGINT) AS first, TRY_CAST(f[2] AS BIGINT) AS second
  FROM pairs_f
  WHERE len(f) >= 2 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+')
    AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL)"""

DISTINCT_SORTED_PAIRS_SQL = f"""WITH {_VALID}
SELECT first, second, row_number() OVER (ORDER BY first, second)::BIGINT AS position
FROM (SELECT DISTINCT first, second FROM valid)"""

GROUP_MINIMA_SQL = f"""WITH {_VALID}
SELECT first, min(second) AS min_second FROM valid GROUP BY first"""

SECONDARY_ORDER_SQL = f"""WITH {_VALID}
SELECT first, row_number() OVER (PARTITION BY first ORDER BY second)::BIGINT AS position, second
FROM valid"""

SELECTED_FIELDS_SQL = """WITH p AS (
  SELECT *, CASE WHEN line = '' THEN ['']
                 WHEN regexp_replace(line, '\\t+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(line, '\\t+$', ''), chr(9)) END AS f
  FROM pair_lines)
SELECT file_path, byte_offset, coalesce(f[3], '') || chr(9) || coalesce(f[1], '') AS key,
       array_to_string(f[2:], chr(9)) AS value
FROM p"""

FIELD_SORT_SQL = """WITH p AS (
  SELECT line, string_split(line, chr(9)) AS f FROM pair_lines),
k AS (
  SELECT line, len(f) < 2 AS missing,
         coalesce(TRY_CAST(regexp_extract(f[2], '^(-?[0-9]*(\\.[0-9]*)?)', 1) AS DECIMAL(38,10)), 0) AS v,
         f[1] AS f1
  FROM p)
SELECT line, row_number() OVER (ORDER BY missing, v DESC, f1, line)::BIGINT AS position FROM k"""
