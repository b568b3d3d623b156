"""Reference SQL (DuckDB dialect) for the SQL user table jobs, used by the tests."""

EXPORT_LINES_SQL = """SELECT coalesce(id::VARCHAR, '0') || chr(9) || coalesce(name, 'null') AS line FROM db_users"""

ALL_USERS_SQL = """SELECT id, name, age, balance, score, active, joined, updated_at FROM db_users"""

ACTIVE_USERS_SQL = """SELECT id, name FROM db_users WHERE active ORDER BY id"""
