"""Reference SQL (DuckDB dialect) for the word and text-line jobs, used by the tests.

Tab fields follow Java ``split``: trailing empty fields dropped, an empty line
gives one empty field, a line of separators only gives none.
"""


def _split(col: str, sep_class: str) -> str:
    return (f"CASE WHEN {col} = '' THEN [''] "
            f"WHEN regexp_replace({col}, '{sep_class}+$', '') = '' THEN []::VARCHAR[] "
            f"ELSE regexp_split_to_array(regexp_replace({col}, '{sep_class}+$', ''), '{sep_class}') END")


_TAB_WORDS = f"SELECT unnest({_split('line', '\\t')}) AS word FROM word_lines"

TAB_WORD_COUNTS_SQL = f"SELECT word, count(*)::BIGINT AS count FROM ({_TAB_WORDS}) GROUP BY word"

WORD_COUNTERS_SQL = f"""WITH w AS ({_TAB_WORDS})
SELECT 'lines_with_hello' AS counter, (SELECT count(*) FROM word_lines WHERE contains(line, 'hello'))::BIGINT AS value
UNION ALL SELECT 'input_lines', (SELECT count(*) FROM word_lines)::BIGINT
UNION ALL SELECT 'output_words', (SELECT count(*) FROM w)::BIGINT
UNION ALL SELECT 'distinct_words', (SELECT count(DISTINCT word) FROM w)::BIGINT"""

WHITESPACE_WORD_PARTITIONS_SQL = f"""SELECT word, count(*)::BIGINT AS count,
  CASE WHEN word = 'hello' THEN 0 ELSE 1 END::INTEGER AS partition_id
FROM (SELECT unnest({_split('line', '[ \\t\\n\\x0B\\f\\r]')}) AS word FROM word_lines) GROUP BY word"""

ROUTED_WORD_COUNTS_SQL = f"""SELECT word, count(*)::BIGINT AS count,
  CASE WHEN starts_with(word, 'hello') THEN 'hello' ELSE word END AS route
FROM ({_TAB_WORDS}) GROUP BY word"""

KEY_VALUE_SIDES_SQL = """WITH s AS (
  SELECT CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS k,
         CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END AS v
  FROM word_lines),
t AS (SELECT k AS text FROM s UNION ALL SELECT v FROM s)
SELECT text, 1::BIGINT AS one, row_number() OVER (ORDER BY text)::BIGINT AS position FROM t"""

MIXED_SOURCE_COUNTS_SQL = f"""WITH csv AS (
  SELECT unnest({_split('line', ',')}) AS word FROM word_lines WHERE ends_with(file_path, '.csv')),
kv AS (
  SELECT CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS k,
         CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END AS v
  FROM word_lines WHERE NOT ends_with(file_path, '.csv'))
SELECT word, count(*)::BIGINT AS count FROM (
  SELECT word FROM csv UNION ALL SELECT k FROM kv UNION ALL SELECT v FROM kv) GROUP BY word"""

GREP_COUNTS_SQL = """WITH m AS (SELECT unnest(regexp_extract_all(line, '[a-z]*ll[a-z]*')) AS match FROM word_lines),
c AS (SELECT match, count(*)::BIGINT AS count FROM m GROUP BY match)
SELECT match, count, rank() OVER (ORDER BY count DESC)::BIGINT AS rank FROM c"""

CAPITALIZED_MATCHES_SQL = """SELECT file_path, byte_offset, (i - 1)::INTEGER AS match_index, m[i] AS match FROM (
  SELECT file_path, byte_offset, regexp_extract_all(line, '[A-Z][a-z]+') AS m FROM word_lines),
  LATERAL generate_series(1, len(m)) g(i) WHERE len(m) > 0"""

DUPLICATE_CANONICAL_SQL = """SELECT file_path, byte_offset,
  first_value(file_path) OVER w AS canonical_path, first_value(byte_offset) OVER w AS canonical_offset,
  (count(*) OVER (PARTITION BY line))::BIGINT AS copies
FROM word_lines WINDOW w AS (PARTITION BY line ORDER BY file_path, byte_offset)"""

ROUTE_TOTALS_SQL = """SELECT array_to_string(string_split(file_path, '/')[-2:], '/') AS route,
  count(*)::BIGINT AS records, sum(strlen(line) + 1)::BIGINT AS bytes
FROM word_lines GROUP BY route"""

SPLIT_SAMPLE_SQL = """WITH files AS (
  SELECT file_path, count(*) AS n, row_number() OVER (ORDER BY file_path) - 1 AS i
  FROM word_lines GROUP BY file_path ORDER BY file_path LIMIT 10)
SELECT l.file_path, l.byte_offset, l.line FROM (
  SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY byte_offset) AS rn FROM word_lines) l
JOIN (
  SELECT file_path, i, n, (SELECT 1000 // count(*) FROM files) AS s,
         sum(n) OVER (ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM files) f USING (file_path)
WHERE l.rn <= least(f.n, greatest(0, (f.i + 1) * f.s - least(coalesce(f.before, 0), f.i * f.s)))"""

LOWER_WORD_COUNTS_SQL = """SELECT word, count(*)::BIGINT AS count FROM (
  SELECT unnest(regexp_extract_all(lower(line), '[^ \\t\\n\\r\\f]+')) AS word FROM word_lines) GROUP BY word"""

LOWER_TOKENS_SQL = """SELECT file_path, byte_offset, (i - 1)::INTEGER AS token_index, t[i] AS token FROM (
  SELECT file_path, byte_offset, regexp_extract_all(lower(line), '[^ \\t\\n\\r\\f]+') AS t FROM word_lines),
  LATERAL generate_series(1, len(t)) g(i) WHERE len(t) > 0"""
