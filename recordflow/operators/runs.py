"""User code over the ordered rows of groups, with large groups spread over many tasks.

All rows are put in one global order and cut into ranges of equal size,
whatever the groups.  User code turns consecutive rows into results; where a
cut between ranges or batches parts a group, it is asked to join the results
on both sides.  Only the first and the last result of a range can have a
neighbour elsewhere, so few rows are left to be joined in the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.operators.ordering import frozen_ranges
from recordflow.operators.udx import whole_columns
from recordflow.session import ship_package

Join = Callable[[dict, dict], dict | None]


def _neighbours(left: dict, right: dict, key: str, join: Join) -> dict | None:
    a, b = left[key], right[key]
    return join(left, right) if a == b or (pd.isna(a) and pd.isna(b)) else None


def reduce_runs(df: DataFrame, key: str, order: Sequence[str | Column], reduce: Callable[[pd.DataFrame], pd.DataFrame],
                join: Join, schema: str, ranges: int | None = None) -> DataFrame:
    """Results of user code for the rows of each ``key``, taken in ``order``.

    ``reduce`` gets consecutive rows, of one or more keys, and returns at
    least one result for each of these keys, in order; ``schema`` describes
    the results, the key among them.  ``join`` gets two results of one key
    that a cut has parted and returns the one they make up, or None if they
    stay apart.  So the outcome must not depend on where rows are cut.  Null
    keys form one group, which comes first.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            if not len(batch):
                continue
            found = reduce(batch.drop(columns="_pid")).assign(_range=int(batch["_pid"].iloc[0]), _place=1)
            if last is None:
                found.iloc[0, -1] = 0
            else:
                first = found.head(1).to_dict("records")[0]
                joined = _neighbours(last, first, key, join)
                before = [last, first] if joined is None else [joined | {"_range": last["_range"], "_place": last["_place"]}]
                found = pd.concat([pd.DataFrame(before), found.iloc[1:]], ignore_index=True)
            last = found.tail(1).to_dict("records")[0]
            yield whole_columns(found.iloc[:-1])
        if last is not None:
            yield pd.DataFrame([last | {"_place": 2 if last["_place"] else 0}])

    rows = df.select("*", *(c.alias(f"_order{i}") for i, c in enumerate(order) if isinstance(c, Column)))
    keys = [f"_order{i}" if isinstance(c, Column) else c for i, c in enumerate(order)]
    ranged = frozen_ranges(rows, [F.asc_nulls_first(key), *keys], ranges).select(*df.columns, "_pid")
    results = ranged.mapInPandas(run, f"{schema}, _range int, _place int").checkpoint()

    def stitch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            done = []
            for result in batch.to_dict("records"):
                joined = None if last is None or result["_place"] else _neighbours(last, result, key, join)
                if joined is None and last is not None:
                    done.append(last)
                last = joined or result
            if done:
                yield pd.DataFrame(done).drop(columns=["_range", "_place"], errors="ignore")
        if last is not None:
            yield pd.DataFrame([last]).drop(columns=["_range", "_place"], errors="ignore")

    # Two rows for each range at most.
    edges = results.where("_place <> 1").repartition(1).sortWithinPartitions("_range", "_place")
    inner = results.where("_place = 1").drop("_range", "_place")
    return inner.union(edges.mapInPandas(stitch, schema))
