"""Remove lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def drop_site_lines(docs: DataFrame, host: str = "source", max_ratio: float = 0.08, least: int = 5) -> DataFrame:
    """Drop each line found on more than ``max_ratio`` of its host's pages.

    Lines are compared without outer blanks; a page counts once however often
    it repeats a line, and so do all copies of its text on the host: a text
    that is copied often is no boilerplate.  Lines on fewer than ``least`` pages, blank lines and
    pages without a host or text stay as they are.  Returns the input's
    columns with the new ``text``, and ``n_lines`` and ``n_dropped``.

    A host has at most (mean lines per page / ``max_ratio``) such lines, so
    the list joined to its pages is short whatever the number of pages.
    """
    lines = F.split(F.col("text").cast("string"), "\n", -1)
    written = F.filter(lines, lambda x: F.trim(x) != "")
    pages = (docs.where(F.col(host).isNotNull())
             .select(F.col(host).alias("_host"), F.xxhash64("text").alias("_page"),
                     F.array_distinct(F.transform(written, _line_key)).alias("_keys")).distinct())
    counts = (pages.select("_host", F.explode("_keys").alias("_key"))
              .groupBy("_host", "_key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= least))
    pages = pages.groupBy("_host").agg(F.count(F.lit(1)).alias("_pages"))
    repeated = (counts.join(pages, "_host").where(F.col("_n") > max_ratio * F.col("_pages"))
                .groupBy("_host").agg(F.collect_list("_key").alias("_drop")))
    joined = docs.join(repeated, docs[host] == repeated["_host"], "left")
    drop = repeated["_drop"]
    kept = F.filter(lines, lambda x: (F.trim(x) == "") | ~F.array_contains(drop, _line_key(x)))
    text = F.when(drop.isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    n_lines = F.coalesce(F.size(lines), F.lit(0))
    n_kept = F.when(drop.isNull() | F.col("text").isNull(), n_lines).otherwise(F.size(kept))
    own = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(*(text.alias(c) if c == "text" else docs[c] for c in own),
                         n_lines.alias("n_lines"), (n_lines - n_kept).alias("n_dropped"))
