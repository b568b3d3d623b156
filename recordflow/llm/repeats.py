"""Remove passages that recur anywhere in the corpus, exactly, by suffix sorting.

A passage is a string of ``length`` bytes that starts at two or more places.
The corpus is too large for one suffix array, so its windows of that length
are first grouped such that equal windows always meet: a window belongs to
the ``ANCHOR``-byte string in it with the smallest hash.  Consecutive windows
with one anchor form a stretch of text.  Stretches that recur as a whole need
no sorting.  Different stretches around one anchor are sorted together by
suffix, and neighbours that agree on ``length`` bytes are repeated windows.

Sorting takes two stages: only suffixes smaller than their successor are
compared; all others follow from scanning the buckets of first bytes in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.common import slices, stored, text_of
from recordflow.llm.near import _mix
from recordflow.session import ship_package

ANCHOR = 64
_BASE = 1099511628211
_PLACE = np.uint64(2 ** 24 - 1)
_INVERSE = pow(_BASE, -1, 2 ** 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def stretches(text: bytes, length: int, up: np.ndarray, down: np.ndarray) -> tuple[np.ndarray, ...]:
    """First byte, end, anchor hash and content hash of each stretch of windows with one anchor."""
    n = len(text)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)) * up[:n], out=sums[1:])
    hashes = _mix((sums[ANCHOR:] - sums[:-ANCHOR]) * down[:n - ANCHOR + 1])
    # The place in the lower bits makes the first of equal anchors win, so a stretch has one anchor only.
    low = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64) & _PLACE
    span, wide = length - ANCHOR + 1, 1
    while 2 * wide <= span:
        low, wide = np.minimum(low[:-wide], low[wide:]), 2 * wide
    if span > wide:
        low = np.minimum(low[:wide - span], low[span - wide:])
    first = np.concatenate([[0], np.flatnonzero(low[1:] != low[:-1]) + 1])
    end = np.concatenate([first[1:], [len(low)]]) - 1 + length
    anchor = hashes[first + ((low[first] - first.astype(np.uint64)) & _PLACE).astype(np.int64)]
    content = _mix((sums[end] - sums[first]) * down[first] + (end - first).astype(np.uint64))
    return first, end, anchor, content


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes of ``text`` sorted by at least their first ``depth`` bytes, in two stages."""
    n = len(text)
    padded = np.concatenate([text, np.zeros(depth + 8, np.uint8)])
    # A suffix is smaller than its successor if the next different byte is larger.
    change = np.flatnonzero(padded[:n] != padded[1:n + 1])
    nxt = change[np.minimum(np.searchsorted(change, np.arange(n)), len(change) - 1)] if len(change) else np.zeros(n, int)
    small = padded[nxt + 1] > padded[nxt]
    # Stage one: compare the smaller ones eight bytes at a time, as long as they tie.
    words = padded[:n + depth].astype(np.uint64)
    for shift in (1, 2, 4):
        words = words[:len(words) - shift] << np.uint64(8 * shift) | words[shift:]
    rows = np.flatnonzero(small)
    rows = rows[np.argsort(words[rows], kind="stable")]
    value = words[rows]
    tie = np.zeros(len(rows) + 1, bool)
    tie[1:-1] = value[1:] == value[:-1]
    for at in range(8, depth, 8):
        live = np.flatnonzero(tie[:-1] | tie[1:])
        if not len(live):
            break
        group = np.cumsum(~tie[live])
        value = words[np.minimum(rows[live] + at, len(words) - 1)]
        order = np.lexsort((value, group))
        rows[live] = rows[live][order]
        value = value[order]
        tie[live[1:]] &= value[1:] == value[:-1]
    # Stage two: each bucket holds its larger suffixes first; they are found by scanning what precedes them.
    first = padded[rows]
    larger: list[list[np.ndarray]] = [[] for _ in range(256)]
    if not small[n - 1]:
        larger[text[n - 1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        sorted_small = rows[slice(*np.searchsorted(first, [byte, byte + 1]))]
        queue = larger[byte]
        done = 0
        while done < len(queue):
            found = queue[done] - 1
            found = found[found >= 0]
            found = found[(text[found] == byte) & ~small[found]]
            if len(found):
                queue.append(found)
            done += 1
        bucket = np.concatenate([*queue, sorted_small])
        out.append(bucket)
        before = bucket - 1
        before = before[before >= 0]
        before = before[(text[before] > byte) & ~small[before]]
        order = np.argsort(text[before], kind="stable")
        before = before[order]
        kinds, starts = np.unique(text[before], return_index=True)
        for kind, part in zip(kinds.tolist(), np.split(before, starts[1:])):
            larger[kind].append(part)
    return np.concatenate(out).astype(np.int64)


def repeated_windows(strings: list[bytes], length: int) -> list[np.ndarray]:
    """For each of several different strings, the starts of windows that also start elsewhere in them."""
    size = np.array([len(s) for s in strings])
    first = np.concatenate([[0], np.cumsum(size + 1)[:-1]])
    text = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8)
    room = np.repeat(first + size, size + 1) - np.arange(len(text))
    order = suffix_order(text, length)
    order = order[room[order] >= length]
    # Common prefixes of neighbours, eight bytes at a time; only full matches count.
    a, b = order[:-1], order[1:]
    pair = np.arange(len(a))
    for at in [*range(0, length - 7, 8), length - 8]:
        same = np.ones(len(pair), bool)
        for j in range(8):
            same &= text[a[pair] + at + j] == text[b[pair] + at + j]
        pair = pair[same]
    starts = np.unique(np.concatenate([a[pair], b[pair]]))
    owner = np.searchsorted(first, starts, "right") - 1
    return [starts[slice(*np.searchsorted(owner, [i, i + 1]))] - first[i] for i in range(len(strings))]


_ROW = ["doc_id", "twin"]


def _texts(docs: DataFrame) -> DataFrame:
    text = text_of(docs)
    return docs.select("doc_id", F.xxhash64(text).alias("twin"), text.alias("text"))


def _join_rows(texts: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join what was found to its texts, those without an id, too."""
    same = texts["doc_id"].eqNullSafe(found["doc_id"]) & (texts["twin"] == found["twin"])
    return texts.join(found, same, how).drop(found["doc_id"], found["twin"])


def _stretches(texts: DataFrame, length: int) -> DataFrame:
    """One row per stretch of every text: ``doc_id``, ``twin``, ``first``, ``end``, ``anchor``, ``content``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        up, down = _powers(_BASE, 1 << 16), _powers(_INVERSE, 1 << 16)
        for b in slices(batches):
            rows, owner = [], []
            for i, text in enumerate(b.column("text").cast(pa.binary()).to_pylist()):
                if len(text) < length:
                    continue
                if len(text) >= len(up):
                    up, down = _powers(_BASE, 2 * len(text)), _powers(_INVERSE, 2 * len(text))
                rows.append(stretches(text, length, up, down))
                owner.append(np.full(len(rows[-1][0]), i))
            if rows:
                first, end, anchor, content = map(np.concatenate, zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [*(b.column(c).take(pa.array(np.concatenate(owner))) for c in _ROW), pa.array(first.astype(np.int32)),
                     pa.array(end.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
                    [*_ROW, "first", "end", "anchor", "content"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, twin long, first int, end int, anchor long, content long")


def _runs(starts: np.ndarray, length: int) -> list[dict[str, int]]:
    """The bytes that windows at ``starts`` cover, as ranges."""
    if not len(starts):
        return []
    gap = np.flatnonzero(np.diff(starts) > length)
    return [{"a": int(a), "b": int(b) + length} for a, b in
            zip(starts[np.concatenate([[0], gap + 1])], starts[np.concatenate([gap, [len(starts) - 1]])])]


def _sorted_repeats(strings: DataFrame, length: int, batch: int = 1 << 21) -> DataFrame:
    """Which parts of the ``strings`` around each anchor recur in another one of the same anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answer(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
            found = [_runs(w, length) for w in repeated_windows([r[2] for r in rows], length)]
            return pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                 pa.array(found, pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())])))],
                ["anchor", "content", "parts"])
        rows, held = [], 0
        for b in batches:
            for anchor, content, text in zip(*(b.column(c).to_pylist() for c in ("anchor", "content", "string"))):
                if held >= batch and anchor != rows[-1][0]:
                    yield answer(rows)
                    rows, held = [], 0
                rows.append((anchor, content, text))
                held += len(text)
        if rows:
            yield answer(rows)

    return strings.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        run, "anchor long, content long, parts array<struct<a:int,b:int>>")


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """``doc_id``, ``twin`` and ``spans``: the byte ranges of its text covered by repeated passages, unmerged.

    ``twin``, a hash of the text, tells different texts with one id apart.
    """
    ship_package(docs.sparkSession)
    texts = _texts(docs)
    every = stored(_stretches(texts, length), "stretches")
    # Stored, so that both sides of the join are shuffled for it and a frequent anchor can be split.
    again = stored(every.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("anchor"), "anchors")
    common = stored(every.join(again, "anchor"), "common-stretches")
    kinds = common.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(*_ROW, "first", "end")).alias("at"))
    varied = (common.groupBy("anchor").agg(F.min("content").alias("a"), F.max("content").alias("b"))
              .where(F.col("a") != F.col("b")).select("anchor"))
    spots = kinds.join(varied, "anchor", "left_semi").groupBy("at.doc_id", "at.twin").agg(
        F.collect_list(F.struct("anchor", "content", "at.first", "at.end")).alias("spots"))
    strings = (_join_rows(texts, spots, "inner").select(F.col("text").cast("binary").alias("text"), F.explode("spots").alias("s"))
               .select("s.anchor", "s.content", F.expr("substring(text, s.first + 1, s.end - s.first)").alias("string"))
               .dropDuplicates(["anchor", "content"]))  # Repeated rows give the same strings again.
    parts = stored(_sorted_repeats(strings, length), "sorted").where(F.size("parts") > 0)
    whole = kinds.where(F.col("n") > 1).select("anchor", "content")
    covered = common.join(whole, ["anchor", "content"], "left_semi").select(
        *_ROW, F.col("first").alias("a"), F.col("end").alias("b"))
    partly = (common.join(parts, ["anchor", "content"]).select(*_ROW, "first", F.inline("parts"))
              .select(*_ROW, (F.col("first") + F.col("a")).alias("a"), (F.col("first") + F.col("b")).alias("b")))
    return covered.unionByName(partly).groupBy(*_ROW).agg(F.collect_list(F.struct("a", "b")).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Cut every byte that a passage of ``length`` bytes found elsewhere, too, covers.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal cut
    ranges) and ``kept`` (binary, since a cut may fall inside a character).
    No copy of a passage is spared; a null text counts as empty.  Repeated
    rows repeat each other's passages, and so do texts that share an id or have none.
    """
    texts = _texts(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            rows = []
            for text, spans in zip(b.column("text").cast(pa.binary()).to_pylist(), b.column("spans").to_pylist()):
                kept, end, cuts, removed = [], 0, 0, 0
                for s in sorted((s["a"], s["b"]) for s in spans or ()):
                    if s[0] > end or not cuts:
                        kept.append(text[end:s[0]])
                        cuts, end = cuts + 1, s[0]
                    removed += max(0, s[1] - end)
                    end = max(end, s[1])
                rows.append((len(text), removed, cuts, b"".join([*kept, text[end:]])))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), *map(pa.array, zip(*rows))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return _join_rows(texts, repeated_spans(docs, length), "left").mapInArrow(
        run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
