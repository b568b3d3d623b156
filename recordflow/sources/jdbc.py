"""SQL database readers: whole tables, pushed-down queries and parallel range reads.

Range reads split the key column between its minimum and maximum into
``n`` ranges, each read by its own task, plus one more range for rows whose
key is null (a plain range split would lose them).
"""

from __future__ import annotations

import datetime
import decimal
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _literal(v) -> str:
    if isinstance(v, bool):
        return "TRUE" if v else "FALSE"
    if isinstance(v, (datetime.datetime,)):
        return f"TIMESTAMP '{v.isoformat(sep=' ')}'"
    if isinstance(v, datetime.date):
        return f"DATE '{v.isoformat()}'"
    if isinstance(v, str):
        return "'" + v.replace("'", "''") + "'"
    return repr(v) if isinstance(v, float) else str(v)


def _bounds(lo, hi, n: int) -> list:
    """``n + 1`` increasing split points from ``lo`` to ``hi`` (ends included)."""
    if isinstance(lo, bool):
        return [lo, hi]
    if isinstance(lo, int):
        n = max(1, min(n, hi - lo + 1))
        return [lo + (hi - lo) * i // n for i in range(n)] + [hi]
    if isinstance(lo, (float, decimal.Decimal)):
        pts = [lo + (hi - lo) * i / n for i in range(n)] + [hi]
        return sorted(set(pts))
    if isinstance(lo, datetime.datetime):
        step = (hi - lo) / n
        return sorted(set([lo + step * i for i in range(n)] + [hi]))
    if isinstance(lo, datetime.date):
        days = (hi - lo).days
        n = max(1, min(n, days + 1))
        return sorted(set([lo + datetime.timedelta(days=days * i // n) for i in range(n)] + [hi]))
    if isinstance(lo, str):
        # Split between the first characters of the smallest and largest text.
        a, b = ord(lo[:1] or "\0"), ord(hi[:1] or "\0")
        n = max(1, min(n, b - a + 1))
        inner = sorted({chr(a + (b - a) * i // n) for i in range(1, n)} - {lo[:1]})
        return [lo] + [c for c in inner if lo < c <= hi] + [hi]
    raise TypeError(f"cannot split on values of type {type(lo).__name__}")


def range_predicates(column: str, lo, hi, n: int, quote: str = '"') -> list[str]:
    """WHERE clauses that cover ``[lo, hi]`` in at most ``n`` ranges, plus ``column IS NULL``.

    Works for integer, decimal and float, date and timestamp, boolean and text
    columns.  Every non-null value between ``lo`` and ``hi`` falls in exactly
    one clause, and rows with a null key get a clause of their own.  ``quote``
    encloses the column's name: a backtick for MySQL, where double quotes mean
    text, and double quotes for databases that follow the standard.
    """
    quoted = f"{quote}{column}{quote}"
    preds: list[str] = []
    if lo is not None and hi is not None:
        if isinstance(lo, bool):
            preds += [f"{quoted} = FALSE", f"{quoted} = TRUE"]
        else:
            pts = _bounds(lo, hi, n)
            if len(pts) == 1 or pts[0] == pts[-1]:
                preds.append(f"{quoted} = {_literal(pts[0])}")
            else:
                for i in range(len(pts) - 1):
                    upper = "<=" if i == len(pts) - 2 else "<"
                    preds.append(f"{quoted} >= {_literal(pts[i])} AND {quoted} {upper} {_literal(pts[i + 1])}")
    preds.append(f"{quoted} IS NULL")
    return preds


def select_statement(table: str, columns: Sequence[str], where: str | None = None,
                     order_by: str | None = None) -> str:
    """``SELECT columns FROM table [WHERE ...] [ORDER BY ...]``: the query sent to the database."""
    sql = f"SELECT {', '.join(columns)} FROM {table}"
    if where:
        sql += f" WHERE {where}"
    if order_by:
        sql += f" ORDER BY {order_by}"
    return sql


def read_query(spark: SparkSession, url: str, table: str, columns: Sequence[str],
               where: str | None = None, order_by: str | None = None,
               properties: dict | None = None, fetch_size: int = 1000) -> DataFrame:
    """Run ``SELECT columns FROM table [WHERE ...] [ORDER BY ...]`` in the database."""
    sql = select_statement(table, columns, where, order_by)
    reader = spark.read.format("jdbc").option("url", url).option("query", sql) \
        .option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_ranges(spark: SparkSession, url: str, table: str, column: str, n: int,
                properties: dict | None = None) -> DataFrame:
    """Read a whole table in ``n`` parallel key ranges plus a range of null keys."""
    quote = "`" if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'
    bounds = read_query(spark, url, table, [f"MIN({column}) AS lo", f"MAX({column}) AS hi"],
                        properties=properties).first()
    lo, hi = (bounds[0], bounds[1]) if bounds else (None, None)
    preds = range_predicates(column, lo, hi, n, quote)
    return spark.read.jdbc(url, table, predicates=preds, properties=properties or {})


def write_table(df: DataFrame, url: str, table: str, batch_size: int = 1000,
                properties: dict | None = None) -> None:
    """Append rows with batched INSERTs; each task commits its rows in one transaction."""
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table) \
        .option("batchsize", batch_size).option("isolationLevel", "READ_COMMITTED")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
