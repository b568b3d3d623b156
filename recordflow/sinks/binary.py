"""Raw binary record files: each row's bytes written back to back, one file per partition.

Files are written and read through pyarrow's file systems, so the folder may
lie on any of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.session import ship_package
from recordflow.sinks.files import write_files
from recordflow.sources.files import CHUNK, file_system, list_tree


def write_records(df: DataFrame, path: str, col: str = "record") -> int:
    """Write the bytes of ``col`` back to back into files ``path/part-NNNNN.bin``; returns their number."""
    fs, target = file_system(path)
    if fs.get_file_info(target).type.name != "NotFound":
        raise FileExistsError(path)
    name = F.format_string("part-%05d.bin", F.spark_partition_id())
    return write_files(df.select(name.alias("file"), F.col(col).alias("record")), path, "file", [], "record")


def read_records(spark: SparkSession, path: str, split: Callable[[bytes], tuple[list[bytes], int]],
                 chunk: int = CHUNK) -> DataFrame:
    """The records (column ``record``) of the ``.bin`` files below ``path``, read a chunk at a time.

    ``split`` gets some bytes that begin with a record and returns the whole
    records in them and the number of bytes that these take up.
    """
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = file_system(path)
        for batch in batches:
            for file in batch.column("path").to_pylist():
                held = b""
                with fs.open_input_stream(f"{root}/{file}") as stream:
                    while data := stream.read(chunk):
                        held += data
                        records, used = split(held)
                        held = held[used:]
                        yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])
                if held:
                    raise EOFError(f"{file} ends within a record")

    return list_tree(spark, path).where(F.col("path").endswith(".bin")).select("path").repartition("path").mapInArrow(
        run, "record binary")


def split_tab_count_records(data: bytes) -> tuple[list[bytes], int]:
    """Records of a word, a tab and an 8-byte count; words never hold a tab."""
    records, at = [], 0
    while (tab := data.find(b"\t", at)) >= 0 and tab + 9 <= len(data):
        records.append(data[at:tab + 9])
        at = tab + 9
    return records, at
