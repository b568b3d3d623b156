"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a word's bytes in both directions and gives every position
a distribution over the languages; a document's distribution is the mean over
all positions of its whole text.  Since the state starts anew at each word,
a word's positions are labelled once per task and then reused.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.common import fold_of, slices, worker_cache
from recordflow.session import ship_package

#: Longer words are read in parts of this many bytes.
SPAN = 24


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _parts(word: bytes) -> Iterator[bytes]:
    """A word in parts of up to ``SPAN`` bytes, cut between characters."""
    while len(word) > SPAN:
        end = next(i for i in range(SPAN, 0, -1) if word[i] & 0xC0 != 0x80)
        yield word[:end]
        word = word[end:]
    if word:
        yield word


def _rows(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' bytes plus one as rows padded with 0, their lengths, and the word of each row."""
    data = [w.encode("utf-8", "replace") for w in words]
    parts = [(i, part) for i, d in enumerate(data) for part in _parts(d)]
    size = np.array([len(p) for _, p in parts], np.int64)
    flat = np.frombuffer(b"".join([p.ljust(SPAN, b"\0") for _, p in parts]), np.uint8).reshape(-1, SPAN)
    inside = np.arange(SPAN) < size[:, None]
    return np.where(inside, flat.astype(np.int64) + 1, 0), size, np.array([i for i, _ in parts], np.int64)


class ByteGru:
    """Two GRU layers side by side (forward, backward) under one softmax per position."""

    def __init__(self, classes: int, hidden: int = 16, seed: int = 7):
        rng, h = np.random.default_rng(seed), hidden
        self.hidden = h
        # Per direction: input rows by byte (256 and padding), recurrent weights, candidate bias.
        self.p = {f"{d}{k}": v for d in "fb" for k, v in (
            ("x", rng.normal(0, 0.3, (257, 3 * h))), ("u", rng.normal(0, 0.5 / np.sqrt(h), (h, 2 * h))),
            ("c", rng.normal(0, 0.5 / np.sqrt(h), (h, h))))}
        self.p |= {"o": rng.normal(0, 0.3, (2 * h, classes)), "ob": np.zeros(classes)}
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _scan(self, d: str, x: np.ndarray, steps: int, keep: list | None = None) -> np.ndarray:
        """States of one direction at every position; padding leaves the state at zero."""
        h, p = self.hidden, self.p
        state, out = np.zeros((len(x), h), np.float32), np.zeros((steps, len(x), h), np.float32)
        for t in range(steps) if d == "f" else range(steps - 1, -1, -1):
            inside = (x[:, t] > 0)[:, None]
            a = p[d + "x"][x[:, t]]
            gates = _sigmoid(a[:, :2 * h] + state @ p[d + "u"])
            z, r = gates[:, :h], gates[:, h:]
            c = np.tanh(a[:, 2 * h:] + (r * state) @ p[d + "c"])
            if keep is not None:
                keep.append((t, state, z, r, c, inside))
            state = (state + z * (c - state)) * inside
            out[t] = state
        return out

    def positions(self, x: np.ndarray, steps: int, keep: dict | None = None) -> np.ndarray:
        """Class probabilities of every position, as (steps, rows, classes)."""
        both = np.concatenate([self._scan(d, x, steps, None if keep is None else keep.setdefault(d, []))
                               for d in "fb"], axis=2)
        logits = both @ self.p["o"] + self.p["ob"]
        e = np.exp(logits - logits.max(2, keepdims=True))
        if keep is not None:
            keep["both"] = both
        return e / e.sum(2, keepdims=True)

    def gradients(self, x: np.ndarray, size: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagation through time of the mean cross-entropy over all positions."""
        keep: dict = {}
        h, p, steps = self.hidden, self.p, int(size.max())
        error = self.positions(x, steps, keep)
        error[:, np.arange(len(x)), labels] -= 1
        error *= (x[:, :steps].T > 0)[:, :, None] / np.float32(size.sum())
        flat = keep["both"].reshape(-1, 2 * h)
        g = {"o": flat.T @ error.reshape(len(flat), -1), "ob": error.sum((0, 1))}
        above = error @ p["o"].T
        for k, d in enumerate("fb"):
            g |= {d + n: np.zeros_like(p[d + n]) for n in "xuc"}
            back = np.zeros((len(x), h), np.float32)
            for t, state, z, r, c, inside in reversed(keep[d]):
                back = (back + above[t, :, k * h:(k + 1) * h]) * inside
                dc = back * z * (1 - c * c)
                reset = dc @ p[d + "c"].T
                gates = np.concatenate([back * (c - state) * z * (1 - z), reset * state * r * (1 - r)], 1)
                g[d + "u"] += state.T @ gates
                g[d + "c"] += (r * state).T @ dc
                np.add.at(g[d + "x"], x[:, t], np.concatenate([gates, dc], 1))
                back = back * (1 - z) + reset * r + gates @ p[d + "u"].T
        return g

    def fit(self, words: list[str], labels: np.ndarray, epochs: int = 5, batch: int = 512, rate: float = 0.01) -> None:
        """Train with Adam on words labelled by their document's language."""
        x, size, word = _rows(words)
        labels, rng = labels[word], np.random.default_rng(11)
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second, step = {k: np.zeros_like(v) for k, v in self.p.items()}, 0
        for epoch in range(epochs):
            order = rng.permutation(len(x))
            for at in range(0, len(x), batch):
                rows, step = order[at:at + batch], step + 1
                for k, g in self.gradients(x[rows], size[rows], labels[rows]).items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.001 * (g * g - second[k])
                    scale = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
                    self.p[k] -= scale * first[k] / (np.sqrt(second[k]) + 1e-8)

    def pooled(self, words: list[str]) -> np.ndarray:
        """Each word's probabilities summed over its positions; these sum to its bytes."""
        out = np.zeros((len(words), len(self.p["ob"])), np.float32)
        x, size, word = _rows(words)
        order = np.argsort(size, kind="stable")
        for at in range(0, len(x), 4096):
            rows = order[at:at + 4096]
            steps = int(size[rows].max())
            probabilities = self.positions(x[rows], steps) * (x[rows, :steps].T > 0)[:, :, None]
            np.add.at(out, word[rows], probabilities.sum(0))
        return out


def train(docs: DataFrame, per_language: int = 120, words_each: int = 5_000) -> tuple[list[str], ByteGru | None]:
    """Fit the network on a bounded sample: ``per_language`` labelled documents of each language.

    Only documents outside the held-out fold are used, and of them at most
    ``words_each`` different words a language.  Returns the languages and the
    network, which is None if no document has a label.
    """
    pool = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (fold_of(F.col("doc_id")) != 1))
    draw = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = [r.doc_id for r in pool.select("doc_id", "lang").withColumn("_n", F.row_number().over(draw))
              .where(F.col("_n") <= per_language).collect()]
    words: dict[str, dict[str, None]] = {}
    for lang, text in pool.where(F.col("doc_id").isin(chosen)).select("lang", "text").collect() if chosen else ():
        words.setdefault(lang, {}).update(dict.fromkeys(text.lower().split()))
    names = sorted(words)
    if not names:
        return [], None
    rng = np.random.default_rng(5)
    listed = [sorted(words[n]) for n in names]
    listed = [[w[i] for i in rng.permutation(len(w))[:words_each]] for w in listed]
    model = ByteGru(len(names))
    model.fit([w for ws in listed for w in ws], np.repeat(np.arange(len(names)), [len(w) for w in listed]))
    return names, model


class WordLabels:
    """The pooled probabilities of the words met so far, up to ``most`` of them."""

    def __init__(self, names: list[str], model: ByteGru, most: int = 500_000):
        self.names, self.model, self.most = names, model, most
        self.known: dict[str, int] = {}
        self.table = np.zeros((0, len(names)), np.float32)

    def of(self, texts: list[list[str]]) -> Iterator[tuple[str, float]]:
        """Each text's language and its share of all positions, given the text's words."""
        if len(self.known) > self.most:
            self.known, self.table = {}, self.table[:0].copy()
        new = list({w for words in texts for w in words if w not in self.known})
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.table = np.concatenate([self.table, self.model.pooled(new)])
        for words in texts:
            if words:
                rows = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
                total = self.table[rows].sum(0, dtype=np.float64)
                yield self.names[total.argmax()], min(1.0, float(total.max() / total.sum()))
            else:
                yield "und", 0.0


def identify(docs: DataFrame, names: list[str], model: ByteGru | None) -> DataFrame:
    """Label whole texts: ``doc_id``, ``lang_pred`` and ``score``, the language's share of all positions.

    A null text, one without a letter, or any text when nothing was learnt is
    ``und`` with score 0.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((names, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, model = shared.value
        labels = worker_cache(("language", id(model)), lambda: WordLabels(names, model))
        for b in slices(batches):
            found = labels.of([t.lower().split() if t is not None and model and any(map(str.isalpha, t)) else []
                               for t in b.column("text").to_pylist()])
            languages, scores = zip(*found)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(languages, pa.string()),
                                              pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
