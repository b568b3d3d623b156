"""Files with exact names and bytes, written from rows that hold their blocks.

Works on every file system pyarrow can open: local folders, HDFS and the
common object stores.  A file is streamed block by block, so it may be larger
than memory.  Each is written under a temporary name and then moved into
place, so a task that is lost and run again leaves no half-written file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.session import ship_package
from recordflow.sources.files import file_system


def write_files(blocks: DataFrame, path: str, name: str, order: Sequence[str | Column], data: str,
                tasks: int | None = None) -> int:
    """Write one file below ``path`` for each ``name``: its ``data`` values joined in ``order``.

    Names are relative paths; one with an empty, ``.`` or ``..`` part is an
    error, as another name could stand for the same file.  Null data add
    nothing, so a file may be empty.  Many small files are little data, which
    Spark would give to few tasks; ``tasks`` sets their number.  Returns the
    number of files.
    """
    ship_package(blocks.sparkSession)
    parts = f"{path.rstrip('/')}-parts-{uuid.uuid4().hex[:12]}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, root), (_, parts_root) = file_system(path), file_system(parts)
        fs.create_dir(parts_root, recursive=True)
        current, stream, part, files = None, None, None, 0

        def finish() -> None:
            stream.close()
            target = f"{root}/{current}"
            fs.create_dir(target.rpartition("/")[0], recursive=True)
            fs.move(part, target)

        for batch in batches:
            for file, block in zip(batch.column("name").to_pylist(), batch.column("data")):
                if file != current:
                    if stream is not None:
                        finish()
                    if {"", ".", ".."} & set(file.split("/")):
                        raise ValueError(f"not a plain relative file name: {file!r}")
                    part = f"{parts_root}/{uuid.uuid4().hex}"
                    current, stream, files = file, fs.open_output_stream(part), files + 1
                if block.is_valid:
                    stream.write(block.as_buffer())
        if stream is not None:
            finish()
        yield pa.RecordBatch.from_arrays([pa.array([files], pa.int64())], ["files"])

    keys = [F.col(c) if isinstance(c, str) else c for c in order]
    dealt = (blocks.select(F.col(name).alias("name"), *(k.alias(f"_{i}") for i, k in enumerate(keys)), F.col(data).alias("data"))
             .repartition(*([tasks] if tasks else []), "name").sortWithinPartitions("name", *(f"_{i}" for i in range(len(keys)))))
    files = dealt.select("name", "data").mapInArrow(run, "files long").agg(F.sum("files")).first()[0] or 0
    fs, parts_root = file_system(parts)
    fs.create_dir(parts_root, recursive=True)
    fs.delete_dir(parts_root)
    fs.create_dir(file_system(path)[1], recursive=True)
    return files
