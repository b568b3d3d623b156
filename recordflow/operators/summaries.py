"""User aggregates made of small partial results that can be merged in any order.

A task folds its rows into one summary for each key before anything is
shuffled; summaries of one key are then merged in two steps, so that even a
key found in every task never meets all of its summaries at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.operators.udx import whole_columns
from recordflow.session import ship_package


class Summary(Protocol):
    """A partial result: rows of ``columns`` whose number is bounded."""

    columns: str

    def partial(self, rows: pd.DataFrame) -> pd.DataFrame:
        """The summary of some input rows of one key."""

    def merge(self, summaries: pd.DataFrame) -> pd.DataFrame:
        """One summary of the rows of several ones."""


def summarise(df: DataFrame, key: str, summary: Summary, fan_in: int = 64) -> DataFrame:
    """The summary of each key's rows: ``key`` and the summary's columns.

    ``fan_in`` is the number of groups in which a key's partial results are merged first.
    """
    ship_package(df.sparkSession)
    schema = f"{key} {df.schema[key].dataType.simpleString()}, {summary.columns}"
    values = [c.split()[0] for c in summary.columns.split(",")]

    def each(rows: pd.DataFrame, step: Callable[[pd.DataFrame], pd.DataFrame]) -> pd.DataFrame:
        found = [step(part).assign(**{key: None if pd.isna(k) else k}) for k, part in rows.groupby(key, dropna=False, sort=False)]
        return whole_columns(pd.concat(found, ignore_index=True)[[key, *values]])

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            if len(batch):
                part = each(batch, summary.partial)
                held = part if held is None else each(pd.concat([held, part], ignore_index=True), summary.merge)
        if held is not None:
            yield held

    def merged(rows: pd.DataFrame) -> pd.DataFrame:
        return each(rows, summary.merge)

    parts = df.mapInPandas(fold, schema).withColumn("_group", F.pmod(F.spark_partition_id(), F.lit(fan_in)))
    return (parts.groupBy(key, "_group").applyInPandas(lambda rows: merged(rows), schema)
            .groupBy(key).applyInPandas(lambda rows: merged(rows), schema))


class HeavyHitters:
    """The most frequent items of a column, with counts that fall short by ``1 / (size + 1)`` of all rows at most.

    Keeps ``size`` counters.  When there are more items, the count of the next
    one is taken off all, which removes at least as many rows from each of
    ``size + 1`` items.
    """

    columns = "item string, count long, rows long"

    def __init__(self, item: str, size: int):
        self.item, self.size = item, size

    def _kept(self, counts: pd.Series, rows: int) -> pd.DataFrame:
        if len(counts) > self.size:
            values = counts.to_numpy()
            counts = counts - np.partition(values, len(values) - self.size - 1)[len(values) - self.size - 1]
            counts = counts[counts > 0]
        found = pd.DataFrame({"item": counts.index.to_numpy(object), "count": counts.to_numpy(np.int64), "rows": 0})
        # The number of rows stands in a line of its own.
        return pd.concat([pd.DataFrame({"item": [None], "count": [0], "rows": [rows]}), found], ignore_index=True)

    def partial(self, rows: pd.DataFrame) -> pd.DataFrame:
        return self._kept(rows[self.item].value_counts(), len(rows))

    def merge(self, summaries: pd.DataFrame) -> pd.DataFrame:
        return self._kept(summaries.groupby("item")["count"].sum(), int(summaries["rows"].sum()))
