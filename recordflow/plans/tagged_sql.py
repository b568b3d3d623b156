"""Reference SQL (DuckDB dialect) for the tagged aggregation jobs, used by the tests."""

_ENTRIES = """e AS (
  SELECT CASE lower(split_part(tag, ':', 1))
           WHEN 'longvaluesum' THEN 'LongValueSum' WHEN 'longvaluemin' THEN 'LongValueMin'
           WHEN 'longvaluemax' THEN 'LongValueMax' WHEN 'doublevaluesum' THEN 'DoubleValueSum'
           WHEN 'stringvaluemin' THEN 'StringValueMin' WHEN 'stringvaluemax' THEN 'StringValueMax'
           WHEN 'uniqvaluecount' THEN 'UniqValueCount' WHEN 'valuehistogram' THEN 'ValueHistogram' END AS kind,
         substr(tag, strpos(tag, ':') + 1) AS id, value,
         CASE WHEN strpos(value, chr(9)) > 0 THEN regexp_extract(value, '^(?s)(.*)\\t[^\\t]*$', 1) ELSE value END AS htext,
         CASE WHEN strpos(value, chr(9)) > 0 THEN regexp_extract(value, '\\t([^\\t]*)$', 1) ELSE '1' END AS hcount
  FROM tagged_values WHERE strpos(tag, ':') > 0),
v AS (
  SELECT * FROM e WHERE kind IS NOT NULL AND (
    (kind LIKE 'Long%' AND regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL)
    OR (kind = 'DoubleValueSum' AND TRY_CAST(value AS DOUBLE) IS NOT NULL
        AND regexp_full_match(value, '[\\x00-\\x20]*[+-]?(NaN|Infinity|([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\\x00-\\x20]*'))
    OR (kind = 'ValueHistogram' AND regexp_full_match(hcount, '[+-]?[0-9]+') AND TRY_CAST(hcount AS BIGINT) IS NOT NULL)
    OR kind IN ('StringValueMin', 'StringValueMax', 'UniqValueCount')))"""

CAPPED_DISTINCT_SQL = f"""WITH {_ENTRIES}
SELECT id, least(count(DISTINCT value), 51)::BIGINT AS distinct_count FROM v
WHERE kind = 'UniqValueCount' GROUP BY id"""

WEIGHTED_HISTOGRAM_SQL = f"""WITH {_ENTRIES}
SELECT id, htext AS text, sum(TRY_CAST(hcount AS BIGINT))::BIGINT AS frequency FROM v
WHERE kind = 'ValueHistogram' GROUP BY id, htext"""

HISTOGRAM_STATS_SQL = f"""WITH {_ENTRIES},
h AS (SELECT id, htext, sum(TRY_CAST(hcount AS BIGINT)) AS c FROM v WHERE kind = 'ValueHistogram' GROUP BY id, htext),
r AS (SELECT id, c, row_number() OVER (PARTITION BY id ORDER BY c) - 1 AS i, count(*) OVER (PARTITION BY id) AS n FROM h)
SELECT id, count(*)::BIGINT AS n_values, min(c)::BIGINT AS min_count,
       max(CASE WHEN i = n // 2 THEN c END)::BIGINT AS median_count, max(c)::BIGINT AS max_count,
       avg(c)::DOUBLE AS mean_count, stddev_pop(c)::DOUBLE AS stddev_count
FROM r GROUP BY id"""

TAGGED_AGGREGATES_SQL = f"""WITH {_ENTRIES}
SELECT kind, id,
  (CASE kind WHEN 'LongValueSum' THEN sum(TRY_CAST(value AS BIGINT))
             WHEN 'LongValueMin' THEN min(TRY_CAST(value AS BIGINT))
             WHEN 'LongValueMax' THEN max(TRY_CAST(value AS BIGINT))
             WHEN 'UniqValueCount' THEN count(DISTINCT value)
             WHEN 'ValueHistogram' THEN count(DISTINCT htext) END)::BIGINT AS long_value,
  CASE WHEN kind = 'DoubleValueSum' THEN sum(TRY_CAST(trim(value) AS DOUBLE)) END AS double_value,
  CASE kind WHEN 'StringValueMin' THEN min(value) WHEN 'StringValueMax' THEN max(value) END AS text_value
FROM v GROUP BY kind, id"""
