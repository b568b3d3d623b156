"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.session import new_run_dir

T = TypeVar("T")


def read_table(spark, root: str, name: str) -> DataFrame:
    """The table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_json(path: str | None = None) -> str:
    """The vocabulary file's content; by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can reach, so a
    lost executor costs a read instead of the whole computation.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_held: dict[object, object] = {}


def worker_cache(name: object, make: Callable[[], T]) -> T:
    """What a Python worker keeps from one task to the next.

    Workers serve one job after another, so only the latest name's object
    stays: memory is that of one operator, not of all that ran before.
    """
    if name not in _held:
        _held.clear()
        _held[name] = make()
    return _held[name]


def text_of(docs: DataFrame) -> Column:
    """The text column, with null read as the empty text."""
    return F.coalesce(docs["text"].cast("string"), F.lit(""))


def fold_of(doc_id: Column) -> Column:
    """``crc32`` of the id's decimal text modulo 3; fold 1 is held out from all training."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(3)).cast("int")


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is in the held-out fold; one without an id is not."""
    return F.coalesce(fold_of(doc_id) == 1, F.lit(False))


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_chars: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``max_chars`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0))
        part = np.cumsum(sizes) // max_chars
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
