"""Range predicates for parallel SQL reads cover every row exactly once, nulls included."""

from __future__ import annotations

from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.sources.jdbc import range_predicates
from recordflow.sources.tables import read_table


@pytest.mark.parametrize("column", ["id", "age", "balance", "score", "active", "joined", "updated_at", "name"])
@pytest.mark.parametrize("ranges", [1, 4, 7])
def test_predicates_partition_the_table(spark, odd, column, ranges):
    users = read_table(spark, odd, "db_users")
    lo, hi = users.agg(F.min(column), F.max(column)).first()
    preds = range_predicates(column, lo, hi, ranges)
    parts = [users.filter(F.expr(p.replace(f'"{column}"', f"`{column}`"))) for p in preds]
    back = reduce(DataFrame.unionByName, parts)
    assert back.count() == users.count()
    assert back.exceptAll(users).count() == 0 and users.exceptAll(back).count() == 0


def test_null_range_always_present():
    assert range_predicates("id", None, None, 4) == ['"id" IS NULL']
    assert range_predicates("id", 5, 5, 4) == ['"id" = 5', '"id" IS NULL']


def test_condition_columns_and_order_go_into_the_query():
    from recordflow.sources.jdbc import select_statement

    assert select_statement("db_users", ["id", "name"], "active = TRUE", "id") == \
        "SELECT id, name FROM db_users WHERE active = TRUE ORDER BY id"
    assert select_statement("t", ["a"]) == "SELECT a FROM t"
