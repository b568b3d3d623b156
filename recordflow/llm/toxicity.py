"""Toxicity scores from two smoothed language models, one per class.

Both are bigram models over all words and word pairs of the labelled texts,
with absolute discounts as Kneser-Ney takes them: what is taken off each count goes to
expressions that the class has not shown.  A word pair backs off to its last
word, so rare pairs say little more than their words do, and a word found in
neither class says nothing.  A document is as toxic as its most toxic passage:
windows of ``WINDOW`` words are compared by the difference of the two
log-likelihoods per word.

Texts are cut into chunks of bounded size.  A chunk sends each of its words
and pairs once, with its own counts, to the part of the vocabulary they belong
to; the part adds up the counts of all chunks and answers with the sums.  Parts
hold a bounded number of words each, so their number grows with the corpus.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.common import fold_of, slices, stored, text_of, worker_cache
from recordflow.session import new_run_dir, ship_package

WINDOW = 12
DISCOUNT = 0.75
#: How many texts the word's own evidence weighs in that of a pair.
BACKOFF = 5
#: Words of text for each part of the vocabulary.
PART_WORDS = 1 << 22
#: Bits that name a term within its part: about one pair in 5,000 shares its name with a pair of a labelled text.
NAME_BITS = 32
#: The highest of these bits tells pairs from words.
PAIR = 1 << (NAME_BITS - 1)
#: An odd number, the golden ratio of the 64-bit range, that spreads names over all bits.
_SPREAD = np.int64(-0x61C8864680B583EB)
_EDGES = string.punctuation + string.whitespace


class Names(dict):
    """The 48-bit name of each word, by the word as written."""

    def __init__(self, most: int = 500_000):
        self.most = most

    def __missing__(self, written: str) -> int:
        if len(self) > self.most:
            self.clear()
        word = written.lower().strip(_EDGES).encode("utf-8", "surrogatepass")
        name = self[written] = int.from_bytes(blake2b(word, digest_size=6).digest(), "little")
        return name

    def of(self, text: str) -> np.ndarray:
        words = text.split()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers from 0 in as few bytes each as the largest needs, compressed byte by byte: first all lowest bytes."""
    narrow = numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))
    width = narrow.itemsize
    planes = narrow.view(np.uint8).reshape(-1, width).T.tobytes()
    return bytes([width]) + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that ``_packed`` wrote."""
    whole = np.zeros((count, 8), np.uint8)
    if count:
        planes = pa.decompress(data[1:], data[0] * count, "zstd", asbytes=True)
        whole[:, :data[0]] = np.frombuffer(planes, np.uint8).reshape(data[0], count).T
    return whole.view(np.int64).ravel()


def _labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All texts, with their label if it may be learnt from; a document's repeated labels count once."""
    # Once stored, their size is known: few labels then go to the texts, not the texts to the labels.
    own = stored(labels.where(F.col("toxic").isin(0, 1) & (fold_of(F.col("doc_id")) != 1))
                 .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")), "labels")
    return docs.select("doc_id", text_of(docs).alias("text")).join(own, "doc_id", "left")


def _chunks(rows: DataFrame) -> str:
    """The name of a table of texts in chunks: the names of a chunk's words in order, and each text as numbers of these words."""
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, chunk = worker_cache("word names", Names), TaskContext.get().partitionId() << 32
        for b in slices(batches):
            chunk += 1
            texts = [names.of(t) for t in b.column("text").to_pylist()]
            words, places, found = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
            order = np.argsort(-found)  # Frequent words get small numbers.
            rank = np.empty_like(order)
            rank[order] = np.arange(len(order))
            whole = [pa.ListArray.from_arrays(pa.array([0, b.num_rows], pa.int32()), c) for c in (
                b.column("doc_id"), b.column("toxic"), pa.array([len(t) for t in texts], pa.int32()))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk]), pa.array([len(places)]), pa.array([len(words)]),
                 pa.array([_packed(words[order])]), pa.array([_packed(rank[places])]), *whole],
                ["chunk", "n_words", "kinds", "words", "places", "doc_id", "toxic", "size"])

    found = rows.select("doc_id", "toxic", "text").mapInArrow(
        run, f"chunk long, n_words long, kinds long, words binary, places binary, doc_id array<{id_type}>, toxic array<int>, size array<int>")
    # In buckets by chunk, so that the counts come to the chunks and these stay where they are.
    spark, table = rows.sparkSession, f"text_chunks_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found.write.bucketBy(buckets, "chunk").option("compression", "zstd").option("path", new_run_dir(spark, table)).saveAsTable(table)
    return table


class Terms:
    """The distinct words and word pairs of a chunk: first the words, then the pairs.

    ``later`` are the places where a word follows another of its text, and
    ``pair`` the numbers of the pairs found there.
    """

    def __init__(self, chunk: dict, parts: int):
        self.words = _unpacked(chunk["words"], chunk["kinds"])
        self.places = _unpacked(chunk["places"], chunk["n_words"])
        self.sizes = np.array(chunk["size"], np.int64)
        self.toxic = np.array([-1 if t is None else t for t in chunk["toxic"]])
        follows = np.ones(len(self.places), bool)
        follows[(np.cumsum(self.sizes) - self.sizes)[self.sizes > 0]] = False
        self.later = np.flatnonzero(follows)
        pairs, self.pair = np.unique(self.places[self.later - 1] * len(self.words) + self.places[self.later], return_inverse=True)
        self.first, self.last = np.divmod(pairs, max(len(self.words), 1))
        names = np.concatenate([self.words, self.words[self.first] * _SPREAD + self.words[self.last]]) * _SPREAD
        # Within a part, words sort before pairs: their larger counts then stand together and pack well.
        names = names & ~PAIR | np.where(np.arange(len(names)) < len(self.words), 0, PAIR)
        # The upper bits choose the part, the lower ones are the name there.
        part, name = np.divmod(names.view(np.uint64), np.uint64(1 << NAME_BITS))
        place = part % np.uint64(parts) << np.uint64(NAME_BITS) | name
        self.order = np.argsort(place)
        part, self.names = np.divmod(place[self.order].view(np.int64), 1 << NAME_BITS)
        self.parts, starts = np.unique(part, return_index=True)
        self.cuts = [*starts.tolist(), len(names)]

    def counts(self) -> np.ndarray:
        """For each term, in how many ordinary and toxic texts it occurs; for words also the sums over the pairs they begin.

        Counting texts keeps one that repeats itself from speaking for its class.
        """
        n_words, n_terms = len(self.words), len(self.names)
        text = np.repeat(np.arange(len(self.sizes)), self.sizes)
        term = np.concatenate([self.places, n_words + self.pair])
        text = np.concatenate([text, text[self.later]])
        known = self.toxic[text] >= 0
        text, term = np.divmod(np.unique(text[known] * n_terms + term[known]), max(n_terms, 1))
        n = np.zeros((4, n_terms), np.int64)
        for c in (0, 1):
            n[c] = np.bincount(term[self.toxic[text] == c], minlength=n_terms)
            n[2 + c, :n_words] = np.bincount(self.first, n[c, n_words:], n_words)
        return n


def _sums(chunks: DataFrame, parts: int) -> DataFrame:
    """For each chunk and part of the vocabulary, the counts of its terms over the whole corpus.

    One row of each part also holds what the part adds to the totals of the models.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
            terms = Terms(row, parts)
            n, cuts = terms.counts()[:, terms.order], list(zip(terms.cuts, terms.cuts[1:]))
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(terms.parts), "chunk": pa.array([row["chunk"]] * len(cuts), pa.int64()),
                "size": pa.array([b - a for a, b in cuts], pa.int64()),
                "steps": pa.array([_packed(np.diff(terms.names[a:b], prepend=0)) for a, b in cuts], pa.binary()),
                "counts": pa.array([_packed(n[:, a:b].ravel()) for a, b in cuts], pa.binary())})

    def add(part: pa.Table) -> pa.Table:
        sizes = part.column("size").to_pylist()
        names = np.concatenate([np.cumsum(_unpacked(x, s)) for x, s in zip(part.column("steps").to_pylist(), sizes)])
        n = np.concatenate([_unpacked(x, 4 * s).reshape(4, s) for x, s in zip(part.column("counts").to_pylist(), sizes)], axis=1)
        kinds, found = np.unique(names, return_inverse=True)
        total = np.stack([np.bincount(found, row, len(kinds)) for row in n]).astype(np.int64)
        words = total[:2, (kinds < PAIR) & (total[:2].sum(0) > 0)]
        own = [words.shape[1], *words.sum(1).tolist(), *(words > 0).sum(1).tolist()]
        ends = np.cumsum(sizes).tolist()
        return pa.table({
            "part": part.column("part"), "chunk": part.column("chunk"),
            "counts": pa.array([_packed(total[:, found[a:b]].ravel()) for a, b in zip([0, *ends], ends)], pa.binary()),
            **{c: pa.array([x] + [0] * (len(sizes) - 1), pa.int64()) for c, x in zip(("words", "n0", "n1", "kinds0", "kinds1"), own)}})

    sent = chunks.mapInArrow(send, "part long, chunk long, size long, steps binary, counts binary")
    return stored(sent.groupBy("part").applyInArrow(
        add, "part long, chunk long, counts binary, words long, n0 long, n1 long, kinds0 long, kinds1 long"), "term-counts")


@dataclass(frozen=True)
class Smoothing:
    """For each class, the sum of its words' counts, and the part of each word in what the discounts took off."""

    total: tuple[float, float]
    spare: tuple[float, float]

    def words(self, n: np.ndarray, own: int | None) -> np.ndarray:
        """Log-likelihood differences of words with the counts ``n``; a text of class ``own`` is left out."""
        n = n[:, :2] - [own == 0, own == 1]
        p = (np.maximum(n - DISCOUNT, 0) + self.spare) / self.total
        return np.where(n.sum(1) > 0, np.log(p[:, 1] / p[:, 0]), 0)

    def pairs(self, n: np.ndarray, first: np.ndarray, word: np.ndarray, own: int | None) -> np.ndarray:
        """The same for pairs, from the counts of their first words and the differences of their last ones.

        A class's count is compared with its share of the first word's pairs.
        """
        whole = np.maximum(n[:, :2].sum(1) - (own is not None) - DISCOUNT, 0)
        share = first[:, 2:] / np.maximum(first[:, 2:].sum(1), 1)[:, None]
        seen = np.maximum(n[:, :2] - [own == 0, own == 1] - DISCOUNT, 0)
        p = (seen + BACKOFF * np.exp(word[:, None] * [-0.5, 0.5])) / (whole[:, None] * share + BACKOFF)
        return np.log(p[:, 1] / p[:, 0])


def passage(gain: np.ndarray, w: np.ndarray) -> float:
    """The highest mean difference per word over all windows of the words ``w``; 0 for an empty text."""
    if not len(w):
        return 0.0
    # An expression counts once in a window, however often it is repeated there.
    order = np.argsort(w, kind="stable")
    again = (w[order[1:]] == w[order[:-1]]) & (order[1:] - order[:-1] < WINDOW)
    gain[order[1:][again]] = 0
    sums = np.concatenate([[0], np.cumsum(gain, dtype=np.float64)])
    size = min(WINDOW, len(w))
    return float((sums[size:] - sums[:-size]).max() / WINDOW)


def _scale(value: np.ndarray, ordinary: np.ndarray, toxic: np.ndarray, steps: int = 60) -> tuple[float, float]:
    """Slope and offset of a logistic regression on counts of each class by passage value (Newton steps, small ridge)."""
    x = np.stack([value, np.ones_like(value)])
    weight, w = ordinary + toxic, np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(w @ x, -50, 50)))
        slope = x @ (toxic - weight * p) - 0.01 * w
        curve = (x * (weight * p * (1 - p))) @ x.T + 0.01 * np.eye(2)
        w = w + np.clip(np.linalg.solve(curve, slope), -5, 5)
    return float(max(w[0], 0.0)), float(w[1])


def _passages(parts: int, smoothing: Smoothing, chunk: pa.Table, sums: pa.Table) -> pa.Table:
    """The passage value of every text of a chunk, for labelled texts also without their own share in the counts."""
    terms = Terms(chunk.to_pylist()[0], parts)
    n, n_words = np.zeros((len(terms.names), 4)), len(terms.words)
    for a, b, counts in zip(terms.cuts, terms.cuts[1:], sums.sort_by("part").column("counts").to_pylist()):
        n[terms.order[a:b]] = _unpacked(counts, 4 * (b - a)).reshape(4, b - a).T

    def gains(own: int | None) -> np.ndarray:
        single = smoothing.words(n[:n_words], own)
        found = single[terms.places]
        found[terms.later] = smoothing.pairs(n[n_words:], n[terms.first], single[terms.last], own)[terms.pair]
        return found

    by_class = {c: gains(None if c < 0 else c) for c in {-1, *terms.toxic.tolist()}}
    ends = np.cumsum(terms.sizes).tolist()
    value = lambda c, a, b: passage(by_class[c][a:b].copy(), terms.places[a:b])
    spans = list(zip(terms.toxic.tolist(), [0, *ends], ends))
    return pa.table({"doc_id": chunk.column("doc_id").combine_chunks().flatten(),
                     "toxic": chunk.column("toxic").combine_chunks().flatten(),
                     "passage": pa.array([value(-1, a, b) for _, a, b in spans], pa.float64()),
                     "left_out": pa.array([None if c < 0 else value(c, a, b) for c, a, b in spans], pa.float64())})


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text, learnt from the labelled ones outside the held-out fold.

    The scale of the scores is fitted on all labelled texts, each judged
    without its own share in the counts.  A null text counts as empty, each
    repeated row and each row without an id gets a score of its own, and
    without words of both classes every score is 0.
    """
    ship_package(docs.sparkSession)
    table = _chunks(_labelled(docs, labels))
    chunks = docs.sparkSession.table(table)
    parts = (chunks.agg(F.sum("n_words")).first()[0] or 0) // PART_WORDS + 1
    sums = _sums(chunks, parts)
    s = sums.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("words", "n0", "n1", "kinds0", "kinds1"))).first()
    if not (s.n0 and s.n1):
        docs.sparkSession.sql(f"DROP TABLE {table}")
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    smoothing = Smoothing((s.n0 + 1.0, s.n1 + 1.0), tuple((DISCOUNT * kinds + 1) / s.words for kinds in (s.kinds0, s.kinds1)))
    found = stored(chunks.groupBy("chunk").cogroup(sums.select("part", "chunk", "counts").groupBy("chunk")).applyInArrow(
        partial(_passages, parts, smoothing),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, toxic int, passage double, left_out double"), "passages")
    docs.sparkSession.sql(f"DROP TABLE {table}")
    bins = (found.where("toxic is not null").groupBy(F.round("left_out", 2).alias("value"))
            .agg(F.sum(1 - F.col("toxic")).alias("n0"), F.sum("toxic").alias("n1")).collect())
    slope, offset = _scale(*np.array(bins, float).T)
    value = F.greatest(F.lit(-50.0), F.least(F.lit(50.0), F.lit(slope) * F.col("passage") + F.lit(offset)))
    return found.select("doc_id", (1 / (1 + F.exp(-value))).alias("score"))
