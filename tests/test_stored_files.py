"""Files restored from their blocks: bytes, digests, archives, and lines however the files are cut."""

from __future__ import annotations

import hashlib
import io
import random
import re
from collections import defaultdict

import pytest
from recordflow.sources.files import lines_of_range


def plain_lines(data: bytes) -> list[tuple[int, bytes]]:
    found, at = [], 0
    for end in re.finditer(rb"\r\n|\r|\n", data):
        found.append((at, data[at:end.start()]))
        at = end.end()
    return found + ([(at, data[at:])] if at < len(data) else [])


def contents(spark, root) -> dict[str, bytes]:
    blocks = defaultdict(dict)
    for r in spark.read.parquet(f"{root}/file_blocks.parquet").collect():
        blocks[r.path][r.block_index] = bytes(r.data)
    return {p: b"".join(b[i] for i in sorted(b)) for p, b in blocks.items()}


@pytest.mark.parametrize("size", [1, 2, 3, 7, 100])
def test_ranges_give_every_line_once(size):
    rng = random.Random(size)
    for _ in range(60):
        data = b"".join(rng.choice([b"\r", b"\n", b"\r\n", b"a", b"\xff", b""]) for _ in range(rng.randrange(30)))
        for chunk in (1, 2, 50):
            found = [x for a in range(0, len(data), size) for x in lines_of_range(io.BytesIO(data), a, a + size, chunk)]
            assert found == plain_lines(data)
