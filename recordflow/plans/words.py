"""Word-count and text-line jobs over lines of text files.

Lines come from the ``word_lines`` table (``file_path``, ``byte_offset``,
``line``).  Words are either whitespace tokens (maximal runs of characters
other than space, tab, LF, CR and FF, lower-cased with the full Unicode
mapping) or the fields between single separators with Java ``split`` rules
(trailing empty fields dropped, an empty line gives one empty word).  Counts
are combined per task before the shuffle, so the very frequent word costs one
row per task.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions.text import (
    SINGLE_WHITESPACE,
    java_split,
    split_first,
    tokens,
)
from recordflow.operators import sampling
from recordflow.operators.ordering import partition_by_rule, with_ordinal
from recordflow.operators.aggregates import canonicalize
from recordflow.operators.udx import chain, combine_by_key, pipe_rows, threaded_map
from recordflow.session import new_run_dir, observed
from recordflow.sinks import binary
from recordflow.sinks.text import (
    read_part_lines,
    read_routed,
    read_text_lines,
    write_lines,
    write_routed,
)
from recordflow.sources.tables import read_table
from recordflow.sources.text import with_line_tasks

LINE_COLUMNS = ["file_path", "byte_offset", "line"]


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "word_lines")


def lower_words(lines: DataFrame) -> DataFrame:
    """One row per lower-cased whitespace token."""
    return lines.select(F.explode(tokens(F.lower(F.col("line")))).alias("word"))


def tab_words(lines: DataFrame) -> DataFrame:
    """One row per tab-separated field, Java split rules."""
    return lines.select(F.explode(java_split(F.col("line"), "\t")).alias("word"))


def count_words(words: DataFrame) -> DataFrame:
    """Occurrences per distinct word."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def count_line(counts: DataFrame) -> DataFrame:
    """``word``, tab, ``count`` as a text line."""
    return counts.select(F.concat(F.col("word"), F.lit("\t"), F.col("count").cast("string"))
                         .alias("line"))


def parse_count_lines(lines: DataFrame) -> DataFrame:
    """Read ``word\tcount`` lines back (the count follows the last tab), keeping other columns."""
    cnt = F.substring_index(F.col("line"), "\t", -1)
    word = F.substr(F.col("line"), F.lit(1), F.length("line") - F.length(cnt) - 1)
    rest = [c for c in lines.columns if c != "line"]
    return lines.select(word.alias("word"), cnt.cast("bigint").alias("count"), *rest)

def _write_and_read_counts(spark: SparkSession, counts: DataFrame, out: str) -> DataFrame:
    write_lines(count_line(counts), out)
    return parse_count_lines(read_text_lines(spark, out))


def word_count_lower(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Lower-casing word count over whitespace tokens, written as text."""
    out = out or new_run_dir(spark, "word_count_lower")
    return _write_and_read_counts(spark, count_words(lower_words(_lines(spark, root))), out)


def word_count_tab(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Case-preserving count of tab-separated fields, written as text."""
    out = out or new_run_dir(spark, "word_count_tab")
    return _write_and_read_counts(spark, count_words(tab_words(_lines(spark, root))), out)


def word_count_counters(spark: SparkSession, root: str, out: str | None = None,
                        word: str = "hello") -> DataFrame:
    """Tab word count plus counters, among them lines containing ``word``."""
    out = out or new_run_dir(spark, "word_count_counters")
    seen = Observation("lines")
    lines = _lines(spark, root).observe(
        seen, F.count(F.lit(1)).alias("input_lines"),
        F.count_if(F.col("line").contains(word)).alias("lines_with_hello"))
    done = Observation("words")
    counts = count_words(tab_words(lines)).observe(
        done, F.count(F.lit(1)).alias("distinct_words"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("output_words"))
    write_lines(count_line(counts), out)
    counts = observed(seen, "lines_with_hello", "input_lines") | observed(done, "output_words", "distinct_words")
    rows = list(counts.items())
    return spark.createDataFrame(rows, "counter string, value bigint")


def word_count_partitioned(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Single-whitespace word count written to two partitions: 'hello' to 0, the rest to 1."""
    out = out or new_run_dir(spark, "word_count_partitioned")
    words = _lines(spark, root).select(
        F.explode(java_split(F.col("line"), SINGLE_WHITESPACE)).alias("word"))
    counts = count_words(words)
    rule = F.when(F.col("word") == "hello", 0).otherwise(1)
    write_lines(count_line(partition_by_rule(counts, rule, 2).sortWithinPartitions("word")), out)
    back = read_part_lines(spark, out)
    return parse_count_lines(back)


def word_count_routed(spark: SparkSession, root: str, out: str | None = None,
                      prefix: str = "hello") -> DataFrame:
    """Tab word count routed per word: words starting with ``prefix`` share one output."""
    out = out or new_run_dir(spark, "word_count_routed")
    counts = count_words(tab_words(_lines(spark, root)))
    route = F.when(F.col("word").startswith(prefix), F.lit(prefix)).otherwise(F.col("word"))
    write_routed(counts, out, route,
                 F.concat(F.col("word"), F.lit("\t"), F.col("count").cast("string")))
    return parse_count_lines(read_routed(spark, out)).select("word", "count", "route")


def word_count_binary_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Tab word count written as ``word, tab, 8-byte big-endian count`` records."""
    out = out or new_run_dir(spark, "word_count_binary_records")
    counts = count_words(tab_words(_lines(spark, root)))
    record = F.concat(F.encode(F.col("word"), "UTF-8"), F.unhex(F.lit("09")),
                      F.unhex(F.lpad(F.hex(F.col("count")), 16, "0")))
    binary.write_records(counts.select(record.alias("record")), out)
    found = binary.read_records(spark, out, binary.split_tab_count_records)
    word = F.substring(F.col("record"), F.lit(1), F.octet_length("record") - 9)
    return found.select(F.decode(word, "UTF-8").alias("word"), "record")


def key_value_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each line's key and value (split at the first tab) with count 1, ranked by text."""
    key, value = split_first(F.col("line"), "\t")
    sides = _lines(spark, root).select(F.explode(F.array(key, value)).alias("text"),
                                       F.lit(1).cast("bigint").alias("one"))
    return with_ordinal(sides, ["text"], "position", start=1)


def mixed_source_word_count(spark: SparkSession, root: str) -> DataFrame:
    """One count over tab key/value files and comma-separated files, each with its reader.

    Comma files (paths ending in ``.csv``) split at every comma; other files
    split each line at its first tab into key and value.  Both readers run in
    the same scan, each word counting 1.
    """
    lines = _lines(spark, root)
    key, value = split_first(F.col("line"), "\t")
    words = F.when(F.col("file_path").endswith(".csv"), java_split(F.col("line"), ",")) \
        .otherwise(F.array(key, value))
    return (lines.select(F.explode(words).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def word_count_line_tasks(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """Tab word count over tasks of exactly ``n`` consecutive lines of a file."""
    tasks = with_line_tasks(_lines(spark, root), "file_path", "byte_offset", n)
    return count_words(tab_words(tasks))


GREP_PATTERN = "[a-z]*ll[a-z]*"


def grep_count_sorted(spark: SparkSession, root: str, out: str | None = None,
                      pattern: str = GREP_PATTERN) -> DataFrame:
    """Counts of every regex match, written by decreasing count, with their rank."""
    out = out or new_run_dir(spark, "grep_count_sorted")
    matches = _lines(spark, root).select(F.explode(tokens(F.col("line"), pattern)).alias("match"))
    counts = matches.groupBy("match").agg(F.count(F.lit(1)).alias("count"))
    write_lines(counts.orderBy(F.desc("count"), "match")
                .select(F.concat(F.col("match"), F.lit("\t"), F.col("count").cast("string"))
                        .alias("line")), out)
    back = parse_count_lines(read_text_lines(spark, out)).withColumnRenamed("word", "match")
    # Ranks come from the distinct counts, at most sqrt(2 * matches) of them.
    per_count = back.groupBy("count").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.desc("count")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_count.select("count", (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1)
                             .cast("bigint").alias("rank"))
    return back.join(F.broadcast(ranks), "count").select("match", "count", "rank")


def extract_matches(spark: SparkSession, root: str, pattern: str = "[A-Z][a-z]+") -> DataFrame:
    """One row per regex match in each line, with its index in the line."""
    return _lines(spark, root).select(
        "file_path", "byte_offset",
        F.posexplode(tokens(F.col("line"), pattern)).alias("match_index", "match")
    ).withColumn("match_index", F.col("match_index").cast("int"))


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per lower-cased whitespace token with its index in the line."""
    return _lines(spark, root).select(
        "file_path", "byte_offset",
        F.posexplode(tokens(F.lower(F.col("line")))).alias("token_index", "token")
    ).withColumn("token_index", F.col("token_index").cast("int"))


def duplicate_line_canonical(spark: SparkSession, root: str) -> DataFrame:
    """Every line tagged with the first (path, offset) of its identical copies."""
    tagged = canonicalize(_lines(spark, root), "line", ["file_path", "byte_offset"])
    return tagged.select("file_path", "byte_offset",
                         F.col("canonical.file_path").alias("canonical_path"),
                         F.col("canonical.byte_offset").alias("canonical_offset"), "copies")


def head_sample_lines(spark: SparkSession, root: str, samples: int = 1000,
                      max_splits: int = 10) -> DataFrame:
    """Leading records of the first splits (files) until a running quota is met."""
    return sampling.head_sample(_lines(spark, root), "file_path", "byte_offset", samples,
                                max_splits).select(*LINE_COLUMNS)


def route_by_source_file(spark: SparkSession, root: str, out: str | None = None,
                         legs: int = 2) -> DataFrame:
    """Copy lines into outputs named after the last ``legs`` segments of their file path."""
    out = out or new_run_dir(spark, "route_by_source_file")
    lines = _lines(spark, root)
    write_routed(lines, out, F.substring_index(F.col("file_path"), "/", -legs), F.col("line"))
    back = read_routed(spark, out)
    return back.groupBy("route").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes"))


def chain_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Mappers (split, lower-case, drop empties), a counting reducer and a mapper after it.

    The final mapper keeps the count and adds the word's length in characters.
    """
    return chain(
        _lines(spark, root),
        lambda d: d.select(F.explode(java_split(F.col("line"), "\t")).alias("word")),
        lambda d: d.select(F.lower("word").alias("word")),
        lambda d: d.filter(F.col("word") != ""),
        count_words,
        lambda d: d.withColumn("length", F.length("word")),
    )


def line_fingerprint(row: dict) -> dict:
    """Per-line work: token count and SHA-1 of the UTF-8 text (a stand-in for a remote lookup)."""
    text = row["line"] or ""
    return {"file_path": row["file_path"], "byte_offset": row["byte_offset"],
            "tokens": len(text.split()), "sha1": hashlib.sha1(text.encode("utf-8")).hexdigest()}


def multithreaded_map(spark: SparkSession, root: str, threads: int = 8) -> DataFrame:
    """Apply a per-line function with several threads inside each task."""
    return threaded_map(_lines(spark, root).select(*LINE_COLUMNS), line_fingerprint,
                        "file_path string, byte_offset long, tokens long, sha1 string", threads)


def pipe_rows_external(spark: SparkSession, root: str, command: str = "tr '\\t' '\\n'") -> DataFrame:
    """Word count whose mapper is an external program: ``tr`` puts each field on its own line."""
    fields = pipe_rows(_lines(spark, root), command)
    return fields.groupBy(F.col("line").alias("word")).agg(F.count(F.lit(1)).alias("count"))


def word_count_combiner(spark: SparkSession, root: str) -> DataFrame:
    """Tab word count whose partial sums run as user code in each task before the shuffle.

    The combiner sums the ones of each word within an Arrow batch; the
    reducer sums the partial counts of a word.  The result equals the
    tab-separated word count.
    """
    ones = tab_words(_lines(spark, root)).select("word", F.lit(1).cast("bigint").alias("count"))
    return combine_by_key(ones, "word", "count", "sum", "sum", "bigint")


def word_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Inverted index: for every lower-cased word the files that hold it, and how often.

    Words are counted for each file first, so a word's entries are its files, not its occurrences.
    """
    words = _lines(spark, root).select("file_path", F.explode(tokens(F.lower("line"))).alias("word"))
    counts = words.groupBy("word", "file_path").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"), F.sort_array(F.collect_list(F.struct("file_path", "occurrences"))).alias("postings"))
