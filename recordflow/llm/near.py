"""Near-duplicate documents by weighted minwise hashing with darts.

Every five-word shingle of a text is a region as high as the number of times
it occurs.  Hashed darts hit a region at random times that depend only on the
shingle; each signature coordinate keeps the earliest dart that names it.
The fewer darts a text needs, the more shingles it has, so a signature costs
about one pass over the text whatever its length.

Texts that agree on a band of coordinates may be similar.  In each such
bucket one text is first compared, exactly, with all others, which joins the
copies of a text in one class.  Then only texts of different classes are
compared, in blocks, so that a large bucket is spread over many tasks and no
pair of texts that could join two classes is left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.common import slices, stored, text_of, worker_cache
from recordflow.session import early_join_filter, ship_package

SHINGLE = 5
_WORD = re.compile(r"\w+")
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]


def _mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers (the last steps of a common integer hash)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, kept for reuse."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingles(texts: list[str], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all shingles with their text's number, and a hash of each text's words.

    The n-th occurrence of a shingle in a text has a hash of its own.  A text
    of one to four words is one shingle; a text without words has none.
    """
    words = [_WORD.findall(t.lower()) for t in texts]
    size = np.fromiter(map(len, words), np.int64, len(words))
    flat = np.fromiter((h for w in words for h in map(hashes.__getitem__, w)), np.uint64, int(size.sum()))
    first = np.concatenate([[0], np.cumsum(size)[:-1]]).astype(np.int64)
    place = np.arange(len(flat)) - np.repeat(first, size)
    whole = np.zeros(len(texts), np.uint64)
    np.add.at(whole, np.repeat(np.arange(len(texts)), size), _mix(flat + place.astype(np.uint64) * _ODD[0]))
    padded = np.concatenate([flat, np.zeros(SHINGLE, np.uint64)])
    value = sum(padded[j:len(flat) + j] * odd for j, odd in enumerate(_ODD))
    full = place + SHINGLE <= np.repeat(size, size)
    text = np.repeat(np.arange(len(texts)), size)
    short = np.flatnonzero((size > 0) & (size < SHINGLE))
    text, value = np.concatenate([text[full], short]), _mix(np.concatenate([value[full], whole[short]]))
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(new)
    nth = np.arange(len(value)) - np.repeat(start, np.diff(np.append(start, len(value))))
    return _mix(value + nth.astype(np.uint64) * _ODD[1]), text, whole


def dart_signatures(regions: np.ndarray, text: np.ndarray, texts: int, size: int) -> np.ndarray:
    """The earliest dart for each of ``size`` coordinates of each text (rows); texts need a region.

    Times of darts at a unit of region are a Poisson process drawn from its
    hash.  A text throws all its darts up to a time at which most coordinates
    are hit; the rare texts with an open coordinate go on for twice as long.
    """
    best = np.full(texts * size, np.iinfo(np.uint64).max, np.uint64)
    until = size * (np.log(size) + 2) / np.maximum(np.bincount(text, minlength=texts), 1)
    regions, text = regions.copy(), text.copy()
    while len(text):
        unit, own, end = regions, text, until[text]
        time, throw = np.zeros(len(unit)), 0
        while len(unit):
            throw += 1
            draw = _mix(unit + np.uint64(throw * int(_ODD[2]) % 2 ** 64))
            time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53)
            hit = time < end
            unit, own, end, time, draw = unit[hit], own[hit], end[hit], time[hit], _mix(draw[hit])
            # Times in the upper half order the darts, hashes in the lower half tell them apart.
            dart = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | draw >> np.uint64(32)
            np.minimum.at(best, own * size + (draw % np.uint64(size)).astype(np.int64), dart)
        open_ = (best.reshape(texts, size) == np.iinfo(np.uint64).max).any(1)[text]
        regions, text = regions[open_], text[open_]
        until *= 2
    return best.reshape(texts, size)


def signatures(docs: DataFrame, bands: int = 32, rows: int = 8) -> DataFrame:
    """``doc_id``, ``words`` (a hash of the whole word sequence) and the text's ``bands`` keys."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = worker_cache("word hashes", WordHashes)
        for b in slices(batches, max_chars=1 << 22):
            value, text, whole = shingles(b.column("text").to_pylist(), hashes)
            found = dart_signatures(value, text, b.num_rows, bands * rows).reshape(-1, bands, rows)
            keys = np.zeros((b.num_rows, bands), np.uint64)
            for r in range(rows):
                keys = _mix(keys * _ODD[3] + found[:, :, r])
            filled = np.bincount(text, minlength=b.num_rows) > 0
            flat = pa.array(keys[filled].view(np.int64).ravel())
            ends = pa.array(np.concatenate([[0], np.cumsum(filled * bands)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(whole.view(np.int64)),
                                              pa.ListArray.from_arrays(ends, flat)], ["doc_id", "words", "bands"])

    texts = docs.select("doc_id", text_of(docs).alias("text"))
    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, words long, bands array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and all shingles of its text, as 32-bit hashes.

    The lists are sent around to be compared, so they are kept short.  Two
    different shingles share a number once in four billion times, which moves
    the similarity of texts of a million shingles by a few ten-thousandths.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = worker_cache("word hashes", WordHashes)
        for b in slices(batches, max_chars=1 << 22):
            value, text, _ = shingles(b.column("text").to_pylist(), hashes)
            ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=b.num_rows))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array((value >> np.uint64(32)).astype(np.uint32).view(np.int32)))],
                ["doc_id", "shingles"])

    texts = docs.select("doc_id", text_of(docs).alias("text"))
    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, shingles array<int>")


def merge_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Join the classes that ``links`` (``a``, ``b``: classes) connect; the smallest id names a class.

    Each step gives every class the smallest class beside it and then follows
    that choice once more, until nothing changes.
    """
    ends = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    label = ends.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("to"))
    while True:
        label = stored(label, "labels")
        near = (ends.join(label.select(F.col("a").alias("b"), "to"), "b").groupBy("a").agg(F.min("to").alias("near")))
        step = label.join(near, "a").select("a", F.least("to", "near").alias("to"), F.col("to").alias("was"))
        jump = label.select(F.col("a").alias("to"), F.col("to").alias("next"))
        step = stored(step.join(jump, "to", "left").select(
            "a", F.least("to", F.coalesce("next", "to")).alias("to"), "was"), "labels")
        if not step.where(F.col("to") != F.col("was")).limit(1).count():
            break
        label = step.select("a", "to")
    moved = step.select(F.col("a").alias("class"), "to")
    return stored(classes.join(moved, "class", "left").select("doc_id", F.coalesce("to", "class").alias("class")), "classes")


def _similar_classes(group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Pairs of classes with a similar pair of texts, one of them marked as ``probe``."""
    sizes = group["shingles"].map(len).to_numpy()
    text = np.repeat(np.arange(len(group)), sizes)
    value = np.concatenate(group["shingles"].to_numpy())
    _, column, n = np.unique(value, return_inverse=True, return_counts=True)
    text, column = text[n[column] > 1], column[n[column] > 1]
    _, column = np.unique(column, return_inverse=True)
    probes = np.flatnonzero(group["probe"])
    common = np.zeros((len(probes), len(group)), np.float32)
    order = np.argsort(column, kind="stable")
    text, column = text[order], column[order]
    columns = int(column[-1]) + 1 if len(column) else 0
    width = max(1, min(columns, 8192))
    for first in range(0, columns, width):
        part = slice(*np.searchsorted(column, [first, first + width]))
        block = np.zeros((len(group), width), np.float32)
        block[text[part], column[part] - first] = 1
        common += block[probes] @ block.T
    classes = group["class"].to_numpy()
    i, j = np.nonzero(common >= threshold * (sizes[probes][:, None] + sizes[None, :] - common) - 1e-3)
    a, b = classes[probes[i]], classes[j]
    return pd.DataFrame({"a": a[a != b], "b": b[a != b]}).drop_duplicates()


def _links_across(placed: DataFrame, sets: DataFrame, threshold: float, block: int = 512) -> DataFrame:
    """Links between the classes that still share a bucket of ``placed`` (``doc_id``, ``class``, ``band``, ``key``).

    A bucket's texts are dealt into blocks, and each block meets the texts
    outside the main class, ``block`` of them at a time, in a task of its own.
    """
    by_class = placed.groupBy("band", "key", "class").agg(F.count(F.lit(1)).alias("n"))
    buckets = (by_class.groupBy("band", "key").agg(
        F.count(F.lit(1)).alias("classes"), F.sum("n").alias("n"), F.max(F.struct("n", "class")).alias("main"))
        .where(F.col("classes") > 1)
        .select("band", "key", F.col("main.class").alias("main"), F.ceil(F.col("n") / block).alias("blocks"),
                F.ceil((F.col("n") - F.col("main.n")) / block).alias("turns")))
    rows = placed.join(buckets, ["band", "key"])
    spot = lambda parts: F.pmod(F.xxhash64("doc_id"), parts)
    each = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))
    targets = rows.select("*", F.lit(False).alias("probe"), spot(F.col("blocks")).alias("block"), each("turns").alias("turn"))
    probes = rows.where(F.col("class") != F.col("main")).select(
        "*", F.lit(True).alias("probe"), each("blocks").alias("block"), spot(F.col("turns")).alias("turn"))
    kind = placed.schema["class"].dataType.simpleString()
    return (targets.unionByName(probes).select("doc_id", "class", "band", "key", "block", "turn", "probe")
            .join(sets, "doc_id").groupBy("band", "key", "block", "turn")
            .applyInPandas(lambda g: _similar_classes(g, threshold), f"a {kind}, b {kind}"))


def duplicate_classes(docs: DataFrame, threshold: float = 0.8, bands: int = 32, rows: int = 8) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest ``doc_id`` of its near-duplicates.

    Texts are near-duplicates if their shingles' weighted Jaccard similarity
    is at least ``threshold``, or through a chain of such texts.  Texts with
    the same words are always in one class; null and wordless texts count as
    the same.  With 32 bands of 8 a pair at 0.8 is found with probability
    0.997, and nearer pairs more surely.
    """
    marks = stored(signatures(docs, bands, rows), "signatures")
    copies = stored(marks.groupBy("words").agg(F.min("doc_id").alias("doc_id")), "copies")
    keyed = (marks.join(copies, ["words", "doc_id"], "left_semi")
             .select("doc_id", F.posexplode("bands").alias("band", "key")))
    shared = keyed.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    members = stored(keyed.join(shared, ["band", "key"]).select("doc_id", "band", "key", "n"), "buckets")
    classes = stored(members.select("doc_id").distinct().withColumn("class", F.col("doc_id")), "classes")
    with early_join_filter(docs.sparkSession):
        sets = stored(shingle_sets(docs.join(members.where(F.col("n") > 1), "doc_id", "left_semi")), "shingles")
    members = members.drop("n")

    # First the bucket's text with the smallest hash faces the others: this joins large groups of copies.
    centre = members.groupBy("band", "key").agg(
        F.min(F.struct(F.xxhash64("doc_id").alias("_h"), F.col("doc_id").alias("c")))["c"].alias("c"))
    pairs = (members.join(centre, ["band", "key"]).where(F.col("doc_id") != F.col("c"))
             .select(F.col("doc_id").alias("a"), F.col("c").alias("b")).distinct())
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("s"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("t"))
    common = F.size(F.array_intersect("s", "t"))
    similar = common >= threshold * (F.size("s") + F.size("t") - common)
    classes = merge_classes(classes, pairs.join(one, "a").join(two, "b").where(similar).select("a", "b"))
    # Then every text outside its bucket's main class faces all texts of other classes there.
    classes = merge_classes(classes, _links_across(members.join(classes, "doc_id"), sets, threshold))
    near = copies.join(classes, "doc_id", "left").select("words", F.coalesce("class", "doc_id").alias("class_id"))
    return marks.join(near, "words").select("doc_id", "class_id")


def keep_one(docs: DataFrame) -> DataFrame:
    """Only the document with the smallest id of every class of near-duplicates.

    Repeated rows share an id, so they stay or go together; a document without
    an id stays.
    """
    others = duplicate_classes(docs).where(F.col("doc_id") != F.col("class_id")).select("doc_id")
    return docs.join(others, "doc_id", "left_anti")
