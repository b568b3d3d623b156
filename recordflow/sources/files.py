"""Real folder trees as tables: files with size, time and digest, and their lines with offsets.

Folders are listed and files are read by Spark tasks through pyarrow's file
systems, so names that Spark's own listing hides are seen as well, and a file
is never held whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.session import local_path, ship_package

CHUNK = 1 << 20
"""Bytes read at a time."""

_LINE_END = re.compile(rb"\r\n|\r|\n")


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    fs, inner = pafs.FileSystem.from_uri(local_path(path))
    return fs, inner.rstrip("/")


def list_tree(spark: SparkSession, path: str) -> DataFrame:
    """Every file below ``path``, hidden ones too: relative ``path``, ``length``, ``modification_time``.

    One Spark job lists all folders of a level at once.
    """
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = file_system(path)
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                found = fs.get_file_info(pafs.FileSelector(f"{root}/{folder}".rstrip("/")))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f"{folder}/{i.base_name}".lstrip("/") for i in found], pa.string()),
                     pa.array([i.type == pafs.FileType.Directory for i in found], pa.bool_()),
                     pa.array([i.size for i in found], pa.int64()),
                     pa.array([i.mtime for i in found], pa.timestamp("us", "UTC"))],
                    ["path", "is_dir", "length", "modification_time"])

    level, levels = spark.createDataFrame([("",)], "path string"), []
    while not levels or not level.isEmpty():
        levels.append(level.mapInArrow(run, "path string, is_dir boolean, length long, modification_time timestamp").checkpoint())
        level = levels[-1].where("is_dir").select("path").repartition("path")
    return reduce(DataFrame.union, levels).where("NOT is_dir").drop("is_dir")


def digest_parts(spark: SparkSession, path: str, parts: DataFrame) -> DataFrame:
    """Add ``md5`` of the bytes from ``start`` (``length`` of them) of each row's ``file`` below ``path``."""
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = file_system(path)
        for batch in batches:
            digests = []
            for file, start, left in zip(*(batch.column(c).to_pylist() for c in ("file", "start", "length"))):
                digest = hashlib.md5()
                if left:
                    with fs.open_input_file(f"{root}/{file}") as stream:
                        stream.seek(start)
                        while left:
                            data = stream.read(min(CHUNK, left))
                            if not data:
                                raise EOFError(f"{file} ends before byte {start + left}")
                            digest.update(data)
                            left -= len(data)
                digests.append(digest.hexdigest())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(digests, pa.string())], [*batch.schema.names, "md5"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in parts.schema)
    return parts.mapInArrow(run, f"{schema}, md5 string")


def list_files(spark: SparkSession, path: str, checksum: bool = False) -> DataFrame:
    """:func:`list_tree`, with the MD5 digest of each file's bytes if ``checksum``."""
    files = list_tree(spark, path)
    if not checksum:
        return files
    parts = files.select("*", F.col("path").alias("file"), F.lit(0).cast("long").alias("start")).repartition("path")
    return digest_parts(spark, path, parts).drop("file", "start")


def lines_of_range(stream, start: int, stop: int, chunk: int = CHUNK) -> Iterator[tuple[int, bytes]]:
    """Offset and bytes of every line that starts in ``[start, stop)``, whole even if it ends later.

    Lines end at LF, CR or CR LF.  Reading begins one byte early: whether a
    line starts at ``start`` depends on it, and a CR LF pair may lie across.
    """
    at = max(start - 1, 0)
    stream.seek(at)
    held, inside, ended = b"", start == 0, False
    while not ended:
        data = stream.read(chunk)
        ended = not data
        held += data
        done = 0
        for end in _LINE_END.finditer(held):
            if end.end() == len(held) and held.endswith(b"\r") and not ended:
                break  # The next byte may be the LF of this line end.
            if inside:
                if at + done >= stop:
                    return
                yield at + done, held[done:end.start()]
            inside, done = True, end.end()
        held, at = held[done:], at + done
        if inside and at >= stop:
            return
    if inside and held:
        yield at, held


def read_file_lines(spark: SparkSession, path: str, range_bytes: int = 1 << 26, chunk: int = CHUNK) -> DataFrame:
    """Lines of the text files below ``path``: relative ``path``, ``byte_offset`` and ``line`` (its bytes).

    Files with a part of their path that starts with ``_`` or ``.`` are left
    out.  Files are read in ranges of ``range_bytes``, each by a task of its
    own; where they are cut makes no difference to the lines.
    """
    files = list_tree(spark, path).where(~F.col("path").rlike("(^|/)[_.]") & (F.col("length") > 0))
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long")))
    ranges = files.select("path", starts.alias("start")).repartition("path", "start")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = file_system(path)
        for batch in batches:
            for file, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                with fs.open_input_file(f"{root}/{file}") as stream:
                    offsets, lines, size = [], [], 0

                    def rows() -> pa.RecordBatch:
                        return pa.RecordBatch.from_arrays(
                            [pa.array([file] * len(lines), pa.string()), pa.array(offsets, pa.int64()), pa.array(lines, pa.binary())],
                            ["path", "byte_offset", "line"])

                    for offset, line in lines_of_range(stream, start, start + range_bytes, chunk):
                        offsets.append(offset)
                        lines.append(line)
                        size += len(line) + 64
                        if size > 8 * CHUNK:
                            yield rows()
                            offsets, lines, size = [], [], 0
                    yield rows()

    return ranges.mapInArrow(run, "path string, byte_offset long, line binary")
