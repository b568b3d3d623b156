"""Reference SQL (DuckDB dialect) for the cell jobs, used by the tests."""

MERGED_CELLS_SQL = """WITH win AS (
  SELECT row_key, family, qualifier, value, version FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                                 ORDER BY version DESC, value DESC NULLS LAST) AS r
    FROM cell_puts WHERE op = 'put') WHERE r = 1),
dels AS (SELECT row_key, max(version) AS dv FROM cell_puts WHERE op = 'delete' GROUP BY row_key)
SELECT w.row_key, w.family, w.qualifier, w.value, w.version FROM win w LEFT JOIN dels d USING (row_key)
WHERE d.dv IS NULL OR w.version > d.dv"""

SCANNED_ROWS_SQL = f"""WITH m AS ({MERGED_CELLS_SQL})
SELECT row_key, max(CASE WHEN qualifier = 'date' THEN value END) AS date,
       max(CASE WHEN qualifier = 'phonenum' THEN value END) AS phonenum
FROM m WHERE row_key >= '1' AND row_key < '6' AND family = 'cf' AND qualifier IN ('date', 'phonenum')
GROUP BY row_key"""
