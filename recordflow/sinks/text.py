"""Text sinks.

Lines are written with LF endings and read back splitting at LF only, so the
text between two line feeds (carriage returns included) survives unchanged.
Writes fail if the output exists, unless a mode is given, and every finished
output is marked with ``_SUCCESS``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from recordflow.session import observed, ship_package
from recordflow.sinks.files import write_files
from recordflow.sources.files import CHUNK, file_system
from recordflow.sources.text import read_lines

_SEP = "\n"


def key_value_line(key: Column | None, value: Column | None, sep: str = "\t") -> Column:
    """A text output line: key, separator, value.

    A null side drops the separator and prints the other side alone; two null
    sides give null, meaning that no line is written.
    """
    k = key if key is not None else F.lit(None).cast("string")
    v = value if value is not None else F.lit(None).cast("string")
    k, v = k.cast("string"), v.cast("string")
    return (F.when(k.isNotNull() & v.isNotNull(), F.concat(k, F.lit(sep), v))
            .when(k.isNotNull(), k)
            .otherwise(v))


def write_lines(df: DataFrame, path: str, col: str = "line", *, compression: str | None = None,
                mode: str = "errorifexists") -> None:
    """Write one text line per row of ``col``; null lines are skipped."""
    out = df.select(F.col(col).cast("string").alias("value")).filter(F.col("value").isNotNull())
    writer = out.write.mode(mode).option("lineSep", _SEP)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines written by :func:`write_lines` (any compression) as column ``line``."""
    return read_lines(spark, [path], line_sep=_SEP)


def write_named(outputs: dict[str, DataFrame], path: str, col: str = "line") -> dict[str, int]:
    """Write several named text outputs in one job and return their record counts.

    Each output goes to ``<path>/output=<name>``.  Names must be alphanumeric
    and not ``part``.  The inputs are unioned, so one pass over the shared
    input feeds all outputs.
    """
    parts = [df.select(F.lit(name).alias("output"), F.col(col).cast("string").alias("line"))
             for name, df in outputs.items()]
    return write_outputs(reduce(DataFrame.unionByName, parts), path, list(outputs))


def write_outputs(lines: DataFrame, path: str, names: list[str]) -> dict[str, int]:
    """Write a frame of (``output``, ``line``) rows as named text outputs; return counts.

    Use this when one plan already produces the lines of every output, so the
    input is read once for all of them.
    """
    for name in names:
        if not name.isalnum() or name == "part":
            raise ValueError(f"bad output name: {name!r}")
    out = lines.select("output", F.col("line").alias("value")).filter(F.col("value").isNotNull())
    obs = Observation("named_outputs")
    out = out.observe(obs, *[F.count_if(F.col("output") == F.lit(n)).alias(n) for n in names])
    out.write.mode("errorifexists").option("lineSep", _SEP).partitionBy("output").text(path)
    counts = observed(obs, *names)
    for name in (n for n, count in counts.items() if not count):
        # An output without records exists, too, so that it can be read.
        lines.limit(0).select(F.col("line").cast("string")).write.mode("ignore").text(f"{path}/output={name}")
    return counts


def read_named(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one named output written by :func:`write_named`."""
    return read_text_lines(spark, f"{path}/output={name}")


def route_label(route: Column) -> Column:
    """The folder name of a route: a digest, so any route of any length, and none, has a legal one."""
    return F.coalesce(F.sha2(route, 256), F.lit("none"))


def _route_table(path: str) -> str:
    return f"{path.rstrip('/')}-routes"


def _route_file(label: str, file: str) -> Column:
    return F.format_string("route=%s/part-%05d.txt", F.col(label), F.col(file))


def write_routed(df: DataFrame, path: str, route: Column, line: Column, rows_per_file: int = 5_000_000) -> None:
    """Write ``line`` into one output folder per distinct ``route``.

    The rows of a route are gathered in one task, which writes one file; a
    route of more than ``rows_per_file`` rows is dealt out to several files.
    The table beside the output, ``<path>-routes``, says which folder belongs
    to which route, and how many files it has.

    Most routes may be tiny, so the time goes to making files.  They are made
    through pyarrow: on local and mounted folders Spark's own writer starts a
    process for each to set its permissions.
    """
    spark = df.sparkSession
    fs, root = file_system(path)
    if fs.get_file_info(root).type != FileType.NotFound:
        raise FileExistsError(path)
    rows = df.select(route.alias("route"), line.cast("string").alias("value")).filter(F.col("value").isNotNull())
    files = F.ceil(F.count(F.lit(1)) / rows_per_file).cast("int")
    rows.groupBy("route").agg(files.alias("files")).select(
        route_label(F.col("route")).alias("route_label"), "route", "files").write.parquet(_route_table(path))
    # As many routes at most as there are full files.
    large = spark.read.parquet(_route_table(path)).filter("files > 1").select("route_label", "files")
    dealt = rows.select(route_label(F.col("route")).alias("route_label"), "value").join(large, "route_label", "left").select(
        "route_label", F.when(F.col("files") > 1, F.pmod(F.xxhash64("value"), F.col("files"))).otherwise(0).cast("int").alias("file"),
        F.concat("value", F.lit(_SEP)).cast("binary").alias("data"))
    # Files of large routes exist even if no line falls to them.
    empty = large.select("route_label", F.explode(F.sequence(F.lit(0), F.col("files") - 1)).alias("file"),
                         F.lit(None).cast("binary").alias("data"))
    write_files(dealt.union(empty).select(_route_file("route_label", "file").alias("name"), "data"), path, "name", [], "data",
                tasks=int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    fs.open_output_stream(f"{root}/_SUCCESS").close()


def read_routed(spark: SparkSession, path: str) -> DataFrame:
    """Read routed output as (``route``, ``line``).

    The table of routes names every file, so no folder is listed.
    """
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = file_system(path)
        routes, lines, size = [], [], 0

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(routes, pa.string()), pa.array(lines, pa.binary())], ["route", "line"])

        for batch in batches:
            for route, name in zip(batch.column("route").to_pylist(), batch.column("name").to_pylist()):
                with fs.open_input_stream(f"{root}/{name}") as stream:
                    held = b""
                    while data := stream.read(CHUNK):
                        *whole, held = (held + data).split(b"\n")
                        routes += [route] * len(whole)
                        lines += whole
                        size += len(data) + 64 * len(whole)
                        if size > 8 * CHUNK:
                            yield rows()
                            routes, lines, size = [], [], 0
                if held:
                    raise EOFError(f"{name} ends within a line")
        yield rows()

    files = spark.read.parquet(_route_table(path)).select(
        "route", "route_label", F.explode(F.sequence(F.lit(0), F.col("files") - 1)).alias("file"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return (files.select("route", _route_file("route_label", "file").alias("name")).repartition(tasks, "name")
            .mapInArrow(run, "route string, line binary").select("route", F.col("line").cast("string")))


def read_part_lines(spark: SparkSession, path: str, with_piece: bool = False) -> DataFrame:
    """Read text output as (``partition_id``, ``line``), the id taken from ``part-NNNNN``.

    ``with_piece`` adds ``piece``: the file of the part, and the place in it,
    from which a task read the line together with those around it.  Pieces
    ascend in the order in which the lines were written.
    """
    name = F.col("_metadata.file_name")
    piece = F.struct(F.regexp_extract(name, r"-c(\d+)\.[^-]*$", 1).cast("int").alias("file"),
                     F.col("_metadata.file_block_start").alias("start"))
    return (spark.read.option("lineSep", _SEP).text(path)
            .select(F.regexp_extract(name, r"^part-(\d+)", 1).cast("int").alias("partition_id"),
                    F.col("value").alias("line"), *([piece.alias("piece")] if with_piece else [])))
