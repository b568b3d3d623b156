"""Wide-column cell jobs over a batch of puts and row deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.operators import cells as cellops
from recordflow.session import new_run_dir
from recordflow.sources.tables import read_table


def cell_merge(spark: SparkSession, root: str, out: str | None = None,
               stored: str | None = None) -> DataFrame:
    """Apply the mutation batch to the stored cell table and write its new version.

    ``stored`` names an existing cell table to merge into (none: empty).  The
    row deletes seen so far are stored beside a table, in ``<table>-deletes``,
    so a later batch cannot bring back what they removed.  Returns the new
    table, read back.
    """
    out = out or new_run_dir(spark, "cell_merge")
    puts = read_table(spark, root, "cell_puts")
    base = spark.read.parquet(stored) if stored else None
    deletes = spark.read.parquet(f"{stored}-deletes") if stored else None
    cellops.merge_deletes(puts, deletes).write.parquet(f"{out}-deletes")
    cellops.write_cell_table(cellops.merge_mutations(puts, base, deletes), out)
    return spark.read.parquet(out).select(*cellops.CELL_COLUMNS)


def cell_scan(spark: SparkSession, root: str, start_row: str | None = "1",
              stop_row: str | None = "6") -> DataFrame:
    """Rows in ``[start_row, stop_row)`` of the merged cells, with columns cf:date and cf:phonenum."""
    merged = cellops.merge_mutations(read_table(spark, root, "cell_puts"))
    return cellops.scan_cells(merged, start_row, stop_row, [("cf", "date"), ("cf", "phonenum")]) \
        .select("row_key", "date", "phonenum")
