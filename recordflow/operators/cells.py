"""Wide-column cells: import from log lines, merge mutations, scan row ranges.

A cell is (row_key, family, qualifier) with a value and a version.  A put
writes a value at a version; a row delete at version v removes every put of
that row with a version up to v.  The current value of a cell is its put with
the greatest version (ties: greater value in UTF-8 byte order, null lowest)
among those no delete removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.text import java_split, parse_long_strict
from recordflow.functions.time import epoch_millis_utc_text

CELL_KEY = ["row_key", "family", "qualifier"]
CELL_COLUMNS = CELL_KEY + ["value", "version"]


def _trim_blanks(col):
    """Strip leading and trailing characters up to U+0020, as Java's ``trim`` does."""
    return F.regexp_replace(col, r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def trimmed_long(col):
    """A 64-bit integer from text after trimming blanks; null when it is not one."""
    return parse_long_strict(_trim_blanks(col))


def log_line_cells(log: DataFrame, line_col: str = "line", zone: str = "UTC") -> DataFrame:
    """Cells from traffic log lines, keyed by subscriber and report second in ``zone``.

    Adds ``reason``: ``too_few_fields`` for lines with fewer than two fields,
    ``bad_timestamp`` when field 0 is not a 64-bit integer after trimming.
    Good lines give the cells ``cf:date`` (field 0 as written) and
    ``cf:phonenum`` (field 1), versioned by the timestamp.
    """
    f = java_split(F.col(line_col), "\t")
    raw_ts = F.get(f, 0)
    ts = parse_long_strict(_trim_blanks(raw_ts))
    parsed = log.select("*", F.size(f).alias("_n"), raw_ts.alias("_raw_ts"),
                        F.get(f, 1).alias("_msisdn"), ts.alias("_ts"))
    reason = (F.when(F.col("_n") < 2, F.lit("too_few_fields"))
              .when(F.col("_ts").isNull(), F.lit("bad_timestamp")))
    row_key = F.concat(F.col("_msisdn"), F.lit(":"), epoch_millis_utc_text(F.col("_ts"), zone=zone))
    return parsed.select(
        "*", reason.alias("reason"), row_key.alias("row_key"),
        F.explode(F.array(
            F.struct(F.lit("cf").alias("family"), F.lit("date").alias("qualifier"),
                     F.col("_raw_ts").alias("value")),
            F.struct(F.lit("cf").alias("family"), F.lit("phonenum").alias("qualifier"),
                     F.col("_msisdn").alias("value")))).alias("_cell")
    ).select(*[c for c in log.columns], "reason", "row_key", "_cell.family", "_cell.qualifier",
             "_cell.value", F.col("_ts").alias("version"))


def latest_cells(puts: DataFrame) -> DataFrame:
    """The winning put per cell: greatest version, then greatest value (null lowest)."""
    best = puts.groupBy(*CELL_KEY).agg(F.max(F.struct("version", "value")).alias("_b"))
    return best.select(*CELL_KEY, F.col("_b.value").alias("value"),
                       F.col("_b.version").alias("version"))


def row_tombstones(deletes: DataFrame) -> DataFrame:
    """The highest delete version per row key."""
    return deletes.groupBy("row_key").agg(F.max("version").alias("delete_version"))


def surviving(cells: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Cells whose winning put is newer than the row's latest delete."""
    return (cells.join(tombstones, "row_key", "left")
            .filter(F.col("delete_version").isNull()
                    | (F.col("version") > F.col("delete_version")))
            .select(*CELL_COLUMNS))


def merge_mutations(mutations: DataFrame, stored: DataFrame | None = None, deletes: DataFrame | None = None) -> DataFrame:
    """Apply puts and row deletes (``op`` column) on top of a stored cell table.

    Stored cells take part as puts at their versions, so deletes also remove
    stored cells at or below their version.  ``deletes`` are the markers of
    earlier batches (:func:`merge_deletes`): with them a put that arrives
    after a newer delete stays deleted, so the order of arrival never matters.
    One aggregation keyed by (row key, kind, family, qualifier) yields both the
    best put of every cell and the latest delete of every row.
    """
    is_put = F.col("op") == "put"
    keyed = mutations.select("row_key", F.when(is_put, "put").otherwise("delete").alias("kind"),
                             F.when(is_put, F.col("family")).alias("family"),
                             F.when(is_put, F.col("qualifier")).alias("qualifier"),
                             F.when(is_put, F.col("value")).alias("value"), "version")
    if stored is not None:
        keyed = keyed.unionByName(stored.select("row_key", F.lit("put").alias("kind"), "family",
                                                "qualifier", "value", "version"))
    if deletes is not None:
        none = F.lit(None).cast("string")
        keyed = keyed.unionByName(deletes.select(
            "row_key", F.lit("delete").alias("kind"), *(none.alias(c) for c in ("family", "qualifier", "value")),
            F.col("delete_version").alias("version")))
    best = keyed.groupBy("row_key", "kind", "family", "qualifier").agg(
        F.max(F.struct("version", "value")).alias("_b"))
    puts = best.filter(F.col("kind") == "put").select(
        *CELL_KEY, F.col("_b.value").alias("value"), F.col("_b.version").alias("version"))
    tombs = best.filter(F.col("kind") == "delete").select(
        "row_key", F.col("_b.version").alias("delete_version"))
    return surviving(puts, tombs)


def merge_deletes(mutations: DataFrame, deletes: DataFrame | None = None) -> DataFrame:
    """Delete markers to keep beside the cells: the highest delete version of every row key so far."""
    new = row_tombstones(mutations.filter(F.col("op") == "delete"))
    return new if deletes is None else row_tombstones(
        new.unionByName(deletes).withColumnRenamed("delete_version", "version"))


def scan_cells(cells: DataFrame, start_row: str | None, stop_row: str | None,
               columns: list[tuple[str, str]]) -> DataFrame:
    """Rows with ``start_row <= row_key < stop_row`` (byte order) and the chosen columns.

    ``columns`` lists (family, qualifier) pairs; each becomes a column named
    after the qualifier, null when the cell is absent.  A null bound is open.
    """
    cond = F.lit(True)
    if start_row is not None:
        cond = cond & (F.col("row_key") >= F.lit(start_row))
    if stop_row is not None:
        cond = cond & (F.col("row_key") < F.lit(stop_row))
    wanted = F.lit(False)
    for fam, qual in columns:
        wanted = wanted | ((F.col("family") == fam) & (F.col("qualifier") == qual))
    picked = cells.filter(cond & wanted)
    return picked.groupBy("row_key").agg(*[
        F.max(F.when((F.col("family") == fam) & (F.col("qualifier") == qual), F.col("value")))
        .alias(qual) for fam, qual in columns])


def write_cell_table(cells: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store cells ordered by row key so row-range scans skip unrelated files."""
    (cells.repartitionByRange("row_key").sortWithinPartitions(*CELL_KEY)
     .write.mode(mode).parquet(path))
