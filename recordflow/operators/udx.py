"""User code inside Spark jobs: chained steps, threaded per-row functions, external programs.

These are the extension points of the original job model (mapper and reducer
chains, multithreaded mappers, executables as mappers).  Chains are plain
DataFrame transformations and stay inside Spark's optimizer; Python runs only
where the user's function is Python, batched through Arrow.
"""

from __future__ import annotations

import shlex
import subprocess
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.session import ship_package

Step = Callable[[DataFrame], DataFrame]


def whole_columns(frame: pd.DataFrame) -> pd.DataFrame:
    """``frame`` with text as plain objects: joined frames may hold it in pieces, which Spark does not take."""
    return frame.astype({c: object for c in frame.columns if not pd.api.types.is_numeric_dtype(frame[c])})


def chain(df: DataFrame, *steps: Step) -> DataFrame:
    """Run mappers, a reducer and further mappers as one job: function composition.

    Catalyst sees the whole chain, so map-only steps are pipelined into the
    same stages, as chained mappers are.
    """
    return reduce(lambda acc, step: acc.transform(step), steps, df)


def threaded_map(df: DataFrame, fn: Callable[[dict], dict], schema: str,
                 threads: int = 8) -> DataFrame:
    """Apply a slow, I/O-bound ``fn`` to every row with ``threads`` threads per task.

    ``fn`` takes a row as a dict and returns a dict matching ``schema``.  Rows
    arrive in Arrow batches; within a batch they are mapped concurrently with
    order preserved, so at most ``threads`` calls are in flight per task.
    """
    ship_package(df.sparkSession)
    out_cols = [f.split()[0] for f in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for pdf in batches:
                rows = pdf.to_dict("records")
                results = list(pool.map(fn, rows))
                yield pd.DataFrame(results, columns=out_cols)

    return df.mapInPandas(run, schema)


def flat_map(df: DataFrame, fn: Callable[[dict], Iterator[dict]], schema: str,
             setup: Callable[[], object] | None = None,
             cleanup: Callable[[object], None] | None = None) -> DataFrame:
    """Zero or more output rows per input row, with per-task setup and cleanup.

    ``setup()`` runs once per task before the first row and its result is
    passed to ``fn(row, state)`` when given (else ``fn(row)``); ``cleanup(state)``
    runs after the last row.  Rows travel in Arrow batches.
    """
    ship_package(df.sparkSession)
    out_cols = [f.split()[0] for f in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = setup() if setup else None
        try:
            for pdf in batches:
                out = []
                for row in pdf.to_dict("records"):
                    out.extend(fn(row, state) if setup else fn(row))
                yield pd.DataFrame(out, columns=out_cols)
        finally:
            if cleanup:
                cleanup(state)

    return df.mapInPandas(run, schema)


def reduce_groups(df: DataFrame, key: list[str] | str, fn: Callable[[object, pd.DataFrame], pd.DataFrame],
                  schema: str, order_by: list[str] | None = None) -> DataFrame:
    """Zero or more rows per group from the group's rows in ``order_by`` order.

    ``fn(key, rows)`` receives the group key and a pandas frame of its rows.
    A group is held in memory by one task, so use this for bounded groups; for
    unbounded ones, prefer the built-in aggregations.
    """
    ship_package(df.sparkSession)
    keys = [key] if isinstance(key, str) else list(key)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        if order_by:
            pdf = pdf.sort_values(order_by, kind="mergesort")
        k = tuple(pdf[c].iloc[0] for c in keys) if len(pdf) else None
        return fn(k, pdf.reset_index(drop=True))

    return df.groupBy(*keys).applyInPandas(run, schema)


def fold_groups(df: DataFrame, key: str, order_by: list[str], init: Callable[[object], object],
                step: Callable[[object, dict], object], finish: Callable[[object, object], dict],
                schema: str) -> DataFrame:
    """Reduce each group by folding over its rows in order, one row at a time.

    Rows are hash-partitioned by ``key`` and sorted by ``key`` then
    ``order_by`` inside each partition; the fold carries its state across
    Arrow batches, so a group larger than memory is streamed instead of being
    held whole.  ``init(key)`` starts a group, ``step(state, row)`` returns the
    new state and ``finish(key, state)`` returns the group's output row.
    """
    ship_package(df.sparkSession)
    out_cols = [f.split()[0] for f in schema.split(",")]
    ordered = df.repartition(key).sortWithinPartitions(key, *order_by)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, have = None, None, False
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                k = row[key]
                if not have or k != current:
                    if have:
                        out.append(finish(current, state))
                    current, state, have = k, init(k), True
                state = step(state, row)
            if out:
                yield pd.DataFrame(out, columns=out_cols)
        if have:
            yield pd.DataFrame([finish(current, state)], columns=out_cols)

    return ordered.mapInPandas(run, schema)


def pipe_rows(df: DataFrame, command: str, col: str = "line") -> DataFrame:
    """Feed ``col`` as text lines to an external program and read its output lines.

    The program runs once per partition (as a mapper, or as a reducer after the
    caller groups and sorts the rows) and gets whole Arrow batches; a non-zero
    exit fails the task.  Null lines are empty.
    """
    args = shlex.split(command)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with subprocess.Popen(args, stdin=subprocess.PIPE, stdout=subprocess.PIPE) as program, ThreadPoolExecutor(1) as feeder:
            def feed() -> None:
                try:
                    with program.stdin as stdin:
                        for batch in batches:
                            stdin.write("".join(f"{line or ''}\n" for line in batch.column(0).to_pylist()).encode())
                except BrokenPipeError:
                    pass  # The program has read all it wants; its exit code says whether that is right.

            fed = feeder.submit(feed)
            while lines := program.stdout.readlines(1 << 20):
                yield pa.RecordBatch.from_arrays([pa.array([x.removesuffix(b"\n").decode() for x in lines], pa.string())], ["line"])
            fed.result()
            if program.wait():
                raise subprocess.CalledProcessError(program.returncode, args)

    return df.select(F.col(col).cast("string").alias("line")).mapInArrow(run, "line string")


def combine_by_key(df: DataFrame, key: str, value: str, partial: Callable[[pd.Series], object] | str,
                   merge: Callable[[pd.Series], object] | str, out_type: str) -> DataFrame:
    """A user aggregate with a partial step run on each task before the shuffle.

    ``partial`` reduces the values of one key inside a task; ``merge`` reduces
    the partial results of a key after the shuffle.  Both see pandas Series
    and may also be pandas aggregation names such as ``"sum"``; a ``sum``,
    ``min`` or ``max`` merge runs as Spark's built-in aggregate.
    """
    ship_package(df.sparkSession)

    def pre(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # One partial result per key and Arrow batch: memory stays bounded by a batch.
        for pdf in batches:
            yield pdf.groupby(key, dropna=False)[value].agg(partial).reset_index()

    partial_df = df.select(key, value).mapInPandas(pre, f"{key} {_type_of(df, key)}, {value} {out_type}")
    native = {"sum": F.sum, "min": F.min, "max": F.max}
    if isinstance(merge, str) and merge in native:
        # A standard merge runs as Spark's own aggregate, itself combined per task.
        return partial_df.groupBy(key).agg(native[merge](value).cast(out_type).alias(value))

    def fin(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({key: [pdf[key].iloc[0]], value: [pdf[value].agg(merge)]})

    return partial_df.groupBy(key).applyInPandas(fin, f"{key} {_type_of(df, key)}, {value} {out_type}")


def _type_of(df: DataFrame, col: str) -> str:
    return df.schema[col].dataType.simpleString()
