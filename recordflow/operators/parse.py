"""Positional parsing of delimited lines, with bad records set aside.

A line is split like Java's ``split`` (trailing empty fields dropped); numeric
fields follow ``Long.parseLong``.  Instead of failing the job on a bad record,
the parser adds a ``reason`` column, and :func:`quarantine` splits the rows
into the valid ones and the ones set aside.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.text import java_split, parse_long_strict, quote_literal


def parse_delimited(df: DataFrame, text_fields: Mapping[str, int], long_fields: Mapping[str, int],
                    *, col: str = "line", sep: str = "\t", min_fields: int = 0) -> DataFrame:
    """Add typed columns taken by position from ``col``, plus ``n_fields`` and ``reason``.

    ``reason`` is null for a good line, ``too_few_fields`` when fewer than
    ``min_fields`` fields remain, otherwise ``bad_number`` when a long field is
    not a plain signed 64-bit decimal integer.  A missing text field is null.
    """
    fields = java_split(F.col(col), quote_literal(sep), sep if len(sep) == 1 else None)
    # All parsed values come out of one struct emitted by a one-row ``inline``:
    # a later filter on them cannot be pushed below it and re-split the line
    # once per field, and the split itself is shared within the struct.
    parts = df.select("*", fields.alias("_f"))
    values = [F.get(F.col("_f"), idx).alias(name) for name, idx in text_fields.items()]
    longs = {name: parse_long_strict(F.get(F.col("_f"), idx)) for name, idx in long_fields.items()}
    bad_number = F.lit(False)
    for expr in longs.values():
        bad_number = bad_number | expr.isNull()
    n = F.size(F.col("_f"))
    reason = (F.when(n < F.lit(min_fields), F.lit("too_few_fields"))
              .when(bad_number, F.lit("bad_number")))
    parsed = F.struct(*values, *[e.alias(k) for k, e in longs.items()],
                      n.alias("n_fields"), reason.alias("reason"))
    return parts.select(*df.columns, F.inline(F.array(parsed)))


def with_derived(df: DataFrame, **columns) -> DataFrame:
    """Add computed columns that later filters cannot re-evaluate below this point.

    The columns are emitted by a one-row ``inline``, so a filter on them stays
    above it instead of being pushed down with each column's expression
    copied into the condition.
    """
    struct = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(struct)))


def quarantine(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed rows into (valid, set aside) by their ``reason`` column."""
    return parsed.filter(F.col("reason").isNull()), parsed.filter(F.col("reason").isNotNull())
