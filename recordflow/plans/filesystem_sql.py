"""Reference SQL (DuckDB dialect) for the file-listing jobs, used by the tests."""

SELECTED_INPUTS_SQL = """WITH m AS (
  SELECT * FROM fs_listing WHERE regexp_full_match(path, '/warehouse/zone[^/]*/logs[^/]*')),
c AS (
  SELECT l.* FROM fs_listing l JOIN m ON m.is_dir AND
    (CASE WHEN regexp_extract(l.path, '^(.*)/[^/]*$', 1) = '' THEN '/' ELSE regexp_extract(l.path, '^(.*)/[^/]*$', 1) END) = m.path)
SELECT DISTINCT path, length FROM (SELECT * FROM m UNION ALL SELECT * FROM c)
WHERE NOT is_dir AND NOT regexp_matches(string_split(path, '/')[-1], '^[_.]')"""

VISIBLE_FILES_SQL = """SELECT path, length, modification_time FROM fs_listing
WHERE starts_with(path, '/warehouse/') AND NOT is_dir AND length > 0
  AND NOT regexp_matches(substr(path, 12), '(^|/)[_.]')"""

_PARENT = "CASE WHEN regexp_extract({x}, '^(.*)/[^/]*$', 1) = '' THEN '/' ELSE regexp_extract({x}, '^(.*)/[^/]*$', 1) END"

USAGE_SQL = f"""WITH RECURSIVE up(p, is_dir, length, a) AS (
  SELECT path, is_dir, length, {_PARENT.format(x='path')} FROM fs_listing WHERE path <> '/'
  UNION ALL SELECT p, is_dir, length, {_PARENT.format(x='a')} FROM up WHERE a <> '/'),
dirs AS (SELECT path AS directory FROM fs_listing WHERE is_dir UNION SELECT a FROM up),
dup(d, a) AS (
  SELECT directory, {_PARENT.format(x='directory')} FROM dirs WHERE directory <> '/'
  UNION ALL SELECT d, {_PARENT.format(x='a')} FROM dup WHERE a <> '/'),
f AS (SELECT a AS directory, count(*) AS files, sum(length) AS bytes FROM up WHERE NOT is_dir GROUP BY a),
g AS (SELECT a AS directory, count(DISTINCT d) AS dirs FROM dup GROUP BY a)
SELECT directory, coalesce(f.files, 0)::BIGINT AS files, coalesce(g.dirs, 0)::BIGINT AS dirs,
       coalesce(f.bytes, 0)::BIGINT AS bytes
FROM dirs LEFT JOIN f USING (directory) LEFT JOIN g USING (directory)"""
