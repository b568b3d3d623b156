"""Streaming jobs: traffic totals, word counts and wide-column cell merges.

Each job reads new rows of its source folder as a stream, runs until every
available row is processed (``availableNow``), and can be started again on
the same output folder to resume where it stopped.  ``max_files_per_trigger``
spreads the input over several micro-batches.  A source folder is read
recursively, so producers may drop new files in sub-folders.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators import cells as cellops
from recordflow.plans.traffic import COUNTERS, parse_traffic, subscriber_totals
from recordflow.plans.words import count_words, lower_words
from recordflow.session import new_run_dir
from recordflow.sources.tables import table_glob
from recordflow.streaming.changelog import read_latest, upsert_batch

TRAFFIC_SCHEMA = "log_file string, byte_offset long, line string"
LINES_SCHEMA = "file_path string, byte_offset long, line string"
CELL_PUTS_SCHEMA = ("row_key string, family string, qualifier string, value string, "
                    "version long, op string")
TOTALS_SCHEMA = "msisdn string, " + ", ".join(f"{c} long" for c in COUNTERS)


def _stream(spark: SparkSession, path: str, schema: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _run(query_builder, out: str, name: str):
    return (query_builder.option("checkpointLocation", f"{out}/_checkpoints/{name}")
            .trigger(availableNow=True).start())


def traffic_totals_stream(spark: SparkSession, root: str, out: str | None = None,
                          source: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-subscriber totals kept current from a stream of log lines; invalid lines set aside."""
    out = out or new_run_dir(spark, "traffic_totals_stream")
    parsed = parse_traffic(_stream(spark, source or table_glob(root, "traffic_log"),
                                   TRAFFIC_SCHEMA, max_files_per_trigger))
    totals = subscriber_totals(parsed.filter(F.col("reason").isNull()))
    rejects = parsed.filter(F.col("reason").isNotNull()).select("log_file", "byte_offset", "line",
                                                                "reason")
    q1 = _run(totals.writeStream.outputMode("update")
              .foreachBatch(partial(_upsert, table=f"{out}/totals")), out, "totals")
    q2 = _run(rejects.writeStream.format("parquet").option("path", f"{out}/rejects"), out, "rejects")
    q1.awaitTermination()
    q2.awaitTermination()
    return read_latest(spark, f"{out}/totals", ["msisdn"], TOTALS_SCHEMA)


def word_count_stream(spark: SparkSession, root: str, out: str | None = None,
                      source: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Lower-casing word counts kept current from a stream of text lines."""
    out = out or new_run_dir(spark, "word_count_stream")
    lines = _stream(spark, source or table_glob(root, "word_lines"), LINES_SCHEMA,
                    max_files_per_trigger)
    counts = count_words(lower_words(lines))
    q = _run(counts.writeStream.outputMode("update")
             .foreachBatch(partial(_upsert, table=f"{out}/counts")), out, "counts")
    q.awaitTermination()
    return read_latest(spark, f"{out}/counts", ["word"], "word string, count long")


CELL_STATE_SCHEMA = ("row_key string, kind string, family string, qualifier string, "
                     "value string, version long")


def cell_merge_stream(spark: SparkSession, root: str, out: str | None = None,
                      source: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The current cell table from a stream of puts and row deletes, late rows included.

    State per cell is its best put; state per row is its latest delete
    marker.  Both are kept, so a put arriving after a newer delete of its row
    stays deleted.
    """
    out = out or new_run_dir(spark, "cell_merge_stream")
    muts = _stream(spark, source or table_glob(root, "cell_puts"), CELL_PUTS_SCHEMA,
                   max_files_per_trigger)
    is_put = F.col("op") == "put"
    keyed = muts.select("row_key", F.when(is_put, "put").otherwise("delete").alias("kind"),
                        F.when(is_put, F.col("family")).alias("family"),
                        F.when(is_put, F.col("qualifier")).alias("qualifier"),
                        F.when(is_put, F.col("value")).alias("value"), "version")
    state = keyed.groupBy("row_key", "kind", "family", "qualifier").agg(
        F.max(F.struct("version", "value")).alias("_b"))
    changed = state.select("row_key", "kind", "family", "qualifier",
                           F.col("_b.value").alias("value"), F.col("_b.version").alias("version"))
    q = _run(changed.writeStream.outputMode("update")
             .foreachBatch(partial(_upsert, table=f"{out}/cells")), out, "cells")
    q.awaitTermination()
    current = read_latest(spark, f"{out}/cells", ["row_key", "kind", "family", "qualifier"],
                          CELL_STATE_SCHEMA)
    puts = current.filter(F.col("kind") == "put").select(*cellops.CELL_COLUMNS)
    tombs = (current.filter(F.col("kind") == "delete")
             .select("row_key", F.col("version").alias("delete_version")))
    return cellops.surviving(puts, tombs)


def _upsert(batch: DataFrame, batch_id: int, table: str) -> None:
    upsert_batch(batch, table, batch_id)
