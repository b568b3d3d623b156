"""Declarative aggregation over (type, id, value) entries, and related reports.

An entry's type names the aggregation applied to all values of its id: long
sum, minimum and maximum, double sum, string minimum and maximum (UTF-8 byte
order), distinct value count and value histogram.  All types are computed by
one grouped aggregation keyed by (kind, id); the histogram summary adds a
second level over per-value frequencies.  Partial aggregation runs before
every shuffle, so hot ids do not concentrate raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.text import parse_double_literal, parse_long_strict
from recordflow.operators.parse import with_derived

# The aggregation types a tag may name, in their canonical spelling.
KINDS = ["LongValueSum", "LongValueMin", "LongValueMax", "DoubleValueSum",
         "StringValueMin", "StringValueMax", "UniqValueCount", "ValueHistogram"]
LONG_KINDS = ["LongValueSum", "LongValueMin", "LongValueMax"]


def canonical_kind(raw: Column) -> Column:
    """The canonical type name matching ``raw`` ignoring case, else null."""
    low = F.lower(raw)
    out = None
    for k in KINDS:
        cond = low == F.lit(k.lower())
        out = F.when(cond, F.lit(k)) if out is None else out.when(cond, F.lit(k))
    return out


def split_tag(df: DataFrame, tag_col: str = "tag") -> DataFrame:
    """Split ``Type:id`` at its first colon into ``type_name`` and ``id``."""
    tag = F.col(tag_col)
    has_colon = F.instr(tag, ":") > 0
    return (df.withColumn("type_name", F.when(has_colon, F.substring_index(tag, ":", 1)))
              .withColumn("id", F.when(has_colon, F.substr(tag, F.instr(tag, ":") + 1))))


def histogram_parts(value: Column) -> tuple[Column, Column]:
    """(text, count) of a histogram value: ``text\\tcount`` splits at the last tab."""
    has_tab = F.instr(value, "\t") > 0
    text = F.when(has_tab, F.regexp_extract(value, r"(?s)^(.*)\t[^\t]*\z", 1)).otherwise(value)
    count = F.when(has_tab, parse_long_strict(F.substring_index(value, "\t", -1))) \
        .otherwise(F.lit(1).cast("bigint"))
    return text, count


def typed_entries(df: DataFrame, kind_col: str = "kind", value_col: str = "value") -> DataFrame:
    """Parse each entry's value for its kind; adds ``reason`` for entries set aside.

    Adds ``long_in`` (long kinds), ``double_in`` (double sum), ``hist_text`` and
    ``hist_count`` (histograms).  ``reason`` is ``unknown_type`` or ``bad_value``.
    """
    kind, value = F.col(kind_col), F.col(value_col)
    text, count = histogram_parts(value)
    out = with_derived(df,
                       long_in=F.when(kind.isin(LONG_KINDS), parse_long_strict(value)),
                       double_in=F.when(kind == "DoubleValueSum", parse_double_literal(value)),
                       hist_text=F.when(kind == "ValueHistogram", text),
                       hist_count=F.when(kind == "ValueHistogram", count))
    bad = ((kind.isin(LONG_KINDS) & F.col("long_in").isNull())
           | ((kind == "DoubleValueSum") & F.col("double_in").isNull())
           | ((kind == "ValueHistogram") & F.col("hist_count").isNull()))
    reason = F.when(kind.isNull(), F.lit("unknown_type")).when(bad, F.lit("bad_value"))
    return out.withColumn("reason", reason)


def tagged_entries(df: DataFrame, tag_col: str = "tag", value_col: str = "value") -> DataFrame:
    """Entries from ``Type:id`` tags: kind, id, value and a set-aside ``reason``.

    Tags without a colon get reason ``no_colon``; unknown types ``unknown_type``.
    """
    tag = F.col(tag_col)
    has_colon = F.instr(tag, ":") > 0
    type_name = F.when(has_colon, F.substring_index(tag, ":", 1))
    split = with_derived(df, type_name=type_name,
                         id=F.when(has_colon, F.substr(tag, F.instr(tag, ":") + 1)),
                         kind=canonical_kind(type_name))
    typed = typed_entries(split.withColumnRenamed(value_col, "value") if value_col != "value"
                          else split)
    reason = F.when(F.col("id").isNull(), F.lit("no_colon")).otherwise(F.col("reason"))
    return typed.withColumn("reason", reason)


def _two_level(valid: DataFrame, histogram_stats: bool) -> DataFrame:
    """Partial results per (kind, id) from two aggregation levels over one scan.

    Level one groups by (kind, id, value key), where the value key is the
    value itself for distinct counts and string extremes and the histogram
    text for histograms, so every level-one buffer is fixed-width (a hash
    aggregate) and each distinct value is one row.  Level two groups by
    (kind, id) and compares strings and histogram frequencies over those
    distinct rows only.  Both levels combine partial results per task.
    """
    kind = F.col("kind")
    value_key = (F.when(kind.isin("UniqValueCount", "StringValueMin", "StringValueMax"), F.col("value"))
                 .when(kind == "ValueHistogram", F.col("hist_text")))
    first = valid.groupBy("kind", "id", value_key.alias("_d")).agg(
        F.sum(F.when(kind == "LongValueSum", F.col("long_in"))).alias("_lsum"),
        F.min(F.when(kind == "LongValueMin", F.col("long_in"))).alias("_lmin"),
        F.max(F.when(kind == "LongValueMax", F.col("long_in"))).alias("_lmax"),
        F.sum(F.when(kind == "DoubleValueSum", F.col("double_in"))).alias("_dsum"),
        F.sum(F.when(kind == "ValueHistogram", F.col("hist_count"))).alias("_freq"))
    counted = kind.isin("UniqValueCount", "ValueHistogram")
    aggs = [F.sum("_lsum").alias("_lsum"), F.min("_lmin").alias("_lmin"), F.max("_lmax").alias("_lmax"),
            F.sum("_dsum").alias("_dsum"),
            F.min(F.when(kind == "StringValueMin", F.col("_d"))).alias("_smin"),
            F.max(F.when(kind == "StringValueMax", F.col("_d"))).alias("_smax"),
            F.count(F.when(counted, F.col("_d"))).alias("_n")]
    if histogram_stats:
        median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _freq DESC)")
        aggs += [F.min("_freq").alias("_fmin"), median.cast("bigint").alias("_fmed"),
                 F.max("_freq").alias("_fmax"), F.avg(F.col("_freq").cast("double")).alias("_fmean"),
                 F.stddev_pop(F.col("_freq").cast("double")).alias("_fsd")]
    return first.groupBy("kind", "id").agg(*aggs)


def aggregate_entries(valid: DataFrame) -> DataFrame:
    """One row per (kind, id): long_value, double_value and text_value.

    ``long_value`` holds long sums, minima and maxima, the distinct value
    count of ``UniqValueCount`` and the number of distinct values of a
    histogram; ``double_value`` the double sum; ``text_value`` string extremes.
    """
    kind = F.col("kind")
    both = _two_level(valid, histogram_stats=False)
    long_value = (F.when(kind == "LongValueSum", F.col("_lsum"))
                  .when(kind == "LongValueMin", F.col("_lmin"))
                  .when(kind == "LongValueMax", F.col("_lmax"))
                  .when(kind.isin("UniqValueCount", "ValueHistogram"), F.col("_n")))
    text_value = (F.when(kind == "StringValueMin", F.col("_smin"))
                  .when(kind == "StringValueMax", F.col("_smax")))
    return both.select("kind", "id", long_value.cast("bigint").alias("long_value"),
                       F.when(kind == "DoubleValueSum", F.col("_dsum")).alias("double_value"),
                       text_value.alias("text_value"))


def distinct_capped(entries: DataFrame, cap: int, id_col: str = "id",
                    value_col: str = "value") -> DataFrame:
    """Distinct value count per id; a positive ``cap`` reports at most ``cap + 1``.

    The cap is checked before each insert in the original aggregator, so a
    result of ``cap + 1`` means "more than cap".  A cap of 0 or less means none.
    """
    d = F.count_distinct(F.col(value_col))
    out = d if cap <= 0 else F.least(d, F.lit(cap + 1))
    return entries.groupBy(id_col).agg(out.cast("bigint").alias("distinct_count"))


def value_histogram(entries: DataFrame, id_col: str = "id") -> DataFrame:
    """Weighted frequency of each (id, text): the sum of its counts."""
    return (entries.groupBy(id_col, F.col("hist_text").alias("text"))
            .agg(F.sum("hist_count").alias("frequency")))


def histogram_summary(hist: DataFrame, id_col: str = "id", freq_col: str = "frequency") -> DataFrame:
    """Per id: number of values and min, median, max, mean and population deviation.

    The median is the upper middle frequency (index ``n div 2`` of the
    ascending list), found as the discrete 0.5 percentile of the descending
    order.  Frequencies are per distinct value, so the percentile buffer per id
    holds at most one entry per distinct frequency.
    """
    median = F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{freq_col}` DESC)")
    return hist.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("n_values"),
        F.min(freq_col).cast("bigint").alias("min_count"),
        median.cast("bigint").alias("median_count"),
        F.max(freq_col).cast("bigint").alias("max_count"),
        F.avg(F.col(freq_col).cast("double")).alias("mean_count"),
        F.stddev_pop(F.col(freq_col).cast("double")).alias("stddev_count"))


def plain_decimal_text(d: Column) -> Column:
    """A double as the shortest decimal that reads back to it, never in exponent form.

    At least one fractional digit is kept (``4.0``); NaN and infinities print
    as ``NaN``, ``Infinity`` and ``-Infinity``.
    """
    exact = F.regexp_replace(d.try_cast("decimal(38,18)").cast("string"), r"0+$", "")
    plain = F.when(exact.endswith("."), F.concat(exact, F.lit("0"))).otherwise(exact)
    special = (F.when(F.isnan(d), F.lit("NaN"))
               .when(d == float("inf"), F.lit("Infinity"))
               .when(d == float("-inf"), F.lit("-Infinity")))
    return F.coalesce(special, plain, d.cast("string"))


def report_entries(valid: DataFrame) -> DataFrame:
    """Text reports per (kind, id), as the aggregation reducer prints them.

    Histograms report ``n, min, median, max, mean, deviation`` separated by
    tabs; other kinds report their single value.
    """
    kind = F.col("kind")
    both = _two_level(valid, histogram_stats=True)
    hist = F.concat_ws("\t", *[F.col(c).cast("string") for c in ["_n", "_fmin", "_fmed", "_fmax"]],
                       plain_decimal_text(F.col("_fmean")), plain_decimal_text(F.col("_fsd")))
    report = (F.when(kind == "LongValueSum", F.col("_lsum").cast("string"))
              .when(kind == "LongValueMin", F.col("_lmin").cast("string"))
              .when(kind == "LongValueMax", F.col("_lmax").cast("string"))
              .when(kind == "DoubleValueSum", F.col("_dsum").cast("string"))
              .when(kind == "StringValueMin", F.col("_smin"))
              .when(kind == "StringValueMax", F.col("_smax"))
              .when(kind == "UniqValueCount", F.col("_n").cast("string"))
              .when(kind == "ValueHistogram", hist))
    return both.select("kind", "id", report.alias("report"))


def record_counts(df: DataFrame, file_col: str, total_id: str = "record_count") -> DataFrame:
    """Total rows under id ``total_id`` plus rows per input file (one rollup pass)."""
    return (df.rollup(file_col).agg(F.count(F.lit(1)).alias("record_count"),
                                     F.grouping(file_col).alias("_g"))
            .select(F.when(F.col("_g") == 1, F.lit(total_id)).otherwise(F.col(file_col)).alias("id"),
                    "record_count"))


def canonicalize(df: DataFrame, content: str, rank: list[str]) -> DataFrame:
    """Tag every row with the best-ranked row among those with identical ``content``.

    Adds ``canonical`` (a struct of the ``rank`` columns of the copy that
    sorts first) and ``copies``.  The per-content minimum is combined per task
    before the shuffle, and joined back by content, so a content repeated
    very many times is never gathered in one group.
    """
    best = df.groupBy(content).agg(F.min(F.struct(*rank)).alias("canonical"),
                                   F.count(F.lit(1)).alias("copies"))
    return df.join(best, content)


def aggregate_with(df: DataFrame, descriptors: list[tuple[Column, Column, Column]]) -> DataFrame:
    """Run declared aggregations in one pass and return text reports per (kind, id).

    Each descriptor gives (kind, id, value) expressions evaluated on every
    row; the entries of all descriptors feed one tagged aggregation.
    """
    entries = df.select(F.inline(F.array(*[
        F.struct(k.alias("kind"), i.alias("id"), v.cast("string").alias("value"))
        for k, i, v in descriptors])))
    typed = typed_entries(entries)
    return report_entries(typed.filter(F.col("reason").isNull()))
