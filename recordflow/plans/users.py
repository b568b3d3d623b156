"""Jobs over a SQL user table.

Each job reads the table from a database over JDBC when ``jdbc_url`` is
given; otherwise it reads the stored copy ``<root>/db_users.parquet``, which
holds the rows as the database returns them.  Conditions, column lists and
orderings are pushed into the database query or, for the stored copy, into
the Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.session import new_run_dir
from recordflow.sinks.text import read_text_lines, write_lines
from recordflow.sources import jdbc
from recordflow.sources.tables import read_table

USER_COLUMNS = ["id", "name", "age", "balance", "score", "active", "joined", "updated_at"]


def db_export_text(spark: SparkSession, root: str, out: str | None = None,
                   jdbc_url: str | None = None, table: str = "db_users") -> DataFrame:
    """Dump ``id`` and ``name`` as text lines ``id\\tname`` (null id prints 0, null name 'null')."""
    out = out or new_run_dir(spark, "db_export_text")
    users = (jdbc.read_query(spark, jdbc_url, table, ["id", "name"]) if jdbc_url
             else read_table(spark, root, table).select("id", "name"))
    line = F.concat(F.coalesce(F.col("id").cast("string"), F.lit("0")), F.lit("\t"),
                    F.coalesce(F.col("name"), F.lit("null")))
    write_lines(users.select(line.alias("line")), out)
    return read_text_lines(spark, out)


def db_parallel_read(spark: SparkSession, root: str, ranges: int = 4,
                     jdbc_url: str | None = None, table: str = "db_users") -> DataFrame:
    """Every row, read in ``ranges`` id ranges between MIN and MAX plus one range of null ids."""
    if jdbc_url:
        return jdbc.read_ranges(spark, jdbc_url, table, "id", ranges)
    users = read_table(spark, root, table)
    bounds = users.agg(F.min("id"), F.max("id")).first()
    preds = jdbc.range_predicates("id", bounds[0], bounds[1], ranges)
    parts = [users.filter(F.expr(p.replace('"id"', "id"))) for p in preds]
    return reduce(DataFrame.unionByName, parts).select(*USER_COLUMNS)


def db_filtered_read(spark: SparkSession, root: str, jdbc_url: str | None = None,
                     table: str = "db_users") -> DataFrame:
    """``id`` and ``name`` of active users ordered by id, condition and order pushed down."""
    if jdbc_url:
        return jdbc.read_query(spark, jdbc_url, table, ["id", "name"], where="active = TRUE",
                               order_by="id")
    return (read_table(spark, root, table).filter(F.col("active") == F.lit(True))
            .select("id", "name").orderBy("id"))
