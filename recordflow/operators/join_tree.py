"""Nested join expressions over keyed sources, with a user's rule that drops tuples.

An expression is built from :class:`Source`, :class:`Inner`, :class:`Outer`
and :class:`Override` and becomes one plan of Spark joins, in which every
source stands once.  The rule is a column expression, so Spark sees through
it: a rule that wants one side present turns an outer join into a cheaper one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Node:
    """A part of a join expression; its tuples are structs, null where the part is absent."""

    def __init__(self, *parts: Node):
        if not parts:
            raise ValueError("a join needs at least one part")
        self.parts = parts

    def tuples(self, key: str) -> DataFrame:
        """Rows of ``key`` and ``tuple``."""
        raise NotImplementedError


class Source(Node):
    """The rows of a table; a tuple holds the row's other columns."""

    def __init__(self, rows: DataFrame):
        self.rows = rows

    def tuples(self, key: str) -> DataFrame:
        return self.rows.select(key, F.struct(*(c for c in self.rows.columns if c != key)).alias("tuple"))


class _Joined(Node):
    how = ""

    def tuples(self, key: str) -> DataFrame:
        sides = [p.tuples(key).withColumnRenamed("tuple", f"_{i}") for i, p in enumerate(self.parts)]
        joined = reduce(lambda a, b: a.join(b, key, self.how), sides)
        return joined.select(key, F.struct(*(F.col(f"_{i}").alias(f"part{i}") for i in range(len(sides)))).alias("tuple"))


class Inner(_Joined):
    """Every combination of the parts' tuples of one key; a tuple has the fields ``part0``, ``part1`` and so on."""

    how = "inner"


class Outer(_Joined):
    """As :class:`Inner`, with keys that only some parts have; the others' fields are null. A null key stays alone."""

    how = "full"


class Override(Node):
    """For each key, all tuples of the last part that has it. Parts must have tuples of one type."""

    def tuples(self, key: str) -> DataFrame:
        ranked = [p.tuples(key).withColumn("_rank", F.lit(i)) for i, p in enumerate(self.parts)]
        rows = reduce(DataFrame.unionByName, ranked)
        return (rows.withColumn("_top", F.max("_rank").over(Window.partitionBy(key)))
                .where(F.col("_rank") == F.col("_top")).select(key, "tuple"))


def join_tree(expression: Node, key: str, rule: Callable[[Column], Column] | None = None) -> DataFrame:
    """Evaluate ``expression``: ``key`` and ``tuple`` for every tuple that ``rule`` (given the tuple) accepts."""
    found = expression.tuples(key)
    return found if rule is None else found.where(rule(F.col("tuple")))
