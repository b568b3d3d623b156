"""Phrases whose words occur together more often than apart, mined with FM-indexes over word numbers.

The corpus is cut into shards.  Each shard's words are numbered, its suffixes
sorted by their first words, and only the word before every suffix is stored
(the Burrows-Wheeler transform).  The suffixes that start with one phrase form
an interval.  Putting a word in front of the phrase leads to another interval,
found by ranking that word among the stored ones; putting a word behind it
narrows the interval.

Phrases grow by a word at a time.  A shard reports a longer phrase only if the
phrases without its first and without its last word are frequent in the whole
corpus, so the counts that Spark adds up across shards stay few, and exact.
Most of them belong to rare phrases and are only added up once, so they travel
packed by column, dealt by phrase to groups that each fit a task.

A frequent phrase is one row, however many shards it occurs in.  Shards learn
of the frequent phrases by one bit table, which may let a rare phrase pass;
that costs some more counts and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.common import slices, stored, text_of
from recordflow.session import ship_package

SHARD = 5 << 20
"""Words after which a shard is closed; fewer and larger shards report fewer counts of their own."""
GROUP = 5 << 19
"""Words of the corpus for each group of phrases whose counts are added up together."""
CHUNK = 1 << 20
"""Characters of a long text that are split into words at a time."""
PLACE_BITS = 28
"""Bits of a place that number the word in its shard; those above number the shard."""
TABLE_BITS = 28
"""Logarithm of the most bits in a table of frequent phrases (32 MB); with more phrases more rare ones pass."""

_END, _NOTHING = 0, 1
_BREAKS = str.maketrans({c: "\n" for c in ".,;:!?\x0a\x0b\x0c\x0d"} | {"\t": " "}
                        | {chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


class _Numbers(dict):
    """Numbers words in the order they are first met."""

    def __init__(self, following: Iterator[int]):
        super().__init__({"\n": _END, "": _NOTHING})
        self.following = following

    def __missing__(self, word: str) -> int:
        self[word] = number = next(self.following)
        return number


def suffix_order(words: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes of ``words`` sorted by at least their first ``depth`` words."""
    rank, width = words, 1
    while True:
        key = rank * (np.int64(rank.max()) + 2)
        key[:-width] += rank[width:] + 1
        order = np.argsort(key, kind="stable")
        width *= 2
        if width >= depth:
            return order
        key = key[order]
        rank = np.zeros(len(key), np.int32)
        rank[order[1:]] = np.cumsum(key[1:] != key[:-1], dtype=np.int32)


class _Shard:
    def __init__(self) -> None:
        self.parts, self.size = [np.zeros(1, np.int32)], 1
        self.following = count(2)
        self.numbers: dict[str, _Numbers] = {}

    def add(self, lang: str, text: str) -> None:
        numbers = self.numbers.setdefault(lang, _Numbers(self.following))
        found = np.fromiter(map(numbers.__getitem__, text.replace("\n", " \n ").split(" ")), np.int32)
        found = np.append(found[found != _NOTHING], np.int32(_END))
        self.parts.append(found)
        self.size += len(found)

    def index(self, shard: int, depth: int) -> pa.RecordBatch:
        words = np.concatenate(self.parts)
        before = words[suffix_order(words, depth) - 1].astype(np.uint32)
        counts = np.bincount(words, minlength=2)
        langs, names, numbers = [], [], []
        for lang, known in self.numbers.items():
            met = [(w, i) for w, i in known.items() if i > _NOTHING]
            langs += [lang] * len(met)
            names += [w for w, _ in met]
            numbers += [i for _, i in met]
        numbers = np.array(numbers, np.int64)
        places = (shard << PLACE_BITS) + numbers
        packed = pa.compress(before.tobytes(), codec="zstd", asbytes=True)
        columns = [pa.array([shard]), pa.array([len(words)]), pa.array([packed], pa.binary()),
                   pa.array([langs], pa.list_(pa.string())), pa.array([names], pa.list_(pa.string())),
                   pa.array([places], pa.list_(pa.int64())), pa.array([counts[numbers]], pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays(columns, ["shard", "size", "before", "langs", "words", "places", "counts"])


def build_index(docs: DataFrame, depth: int, shard_words: int = SHARD) -> DataFrame:
    """One row for each shard: the word before every suffix, and its words with their counts.

    ``depth`` is the number of words of the longest phrase that can be looked for.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 13)
        shard = _Shard()
        for batch in slices(batches):
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                text = text.translate(_BREAKS)
                # Cut long texts where a piece ends.
                cuts, end = [0], CHUNK
                while (end := text.find("\n", end)) >= 0:
                    cuts.append(end)
                    end += CHUNK
                for a, b in pairwise([*cuts, len(text)]):
                    shard.add(lang, text[a:b])
                    if shard.size >= shard_words:
                        yield shard.index(next(numbers), depth)
                        shard = _Shard()
        if shard.size > 1:
            yield shard.index(next(numbers), depth)

    ship_package(docs.sparkSession)
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und")) if "lang" in docs.columns else F.lit("und")
    return docs.select(lang.alias("lang"), text_of(docs).alias("text")).mapInArrow(
        run, "shard long, size long, before binary, langs array<string>, words array<string>, "
             "places array<long>, counts array<long>")


def longer_phrases(following: np.ndarray, place: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Intervals of phrases one word longer than the given ones.

    ``following`` holds for each suffix the one that starts a word later; given
    are the first suffix and the size of each interval.  Returns the first
    suffix and the size of the longer ones, and which of the given phrases
    they are without their last and without their first word.
    """
    head = np.full(len(following), -1, np.int32)
    inside = np.arange(n.sum()) + np.repeat(place - (np.cumsum(n) - n), n)
    head[inside] = np.repeat(np.arange(len(n), dtype=np.int32), n)
    rest = head[following]
    known = np.flatnonzero((head >= 0) & (rest >= 0))
    if not len(known):
        return known, known, known, known
    starts = np.ones(len(known), bool)
    starts[1:] = ((head[known[1:]] != head[known[:-1]]) | (rest[known[1:]] != rest[known[:-1]]))
    at = np.flatnonzero(starts)
    first = known[at]
    return first, np.diff(np.append(at, len(known))), head[first], rest[first]


def _marks(words: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each phrase; ``words`` has a row for each of its words."""
    mark = np.zeros(words.shape[1], np.uint64)
    for word in words.astype(np.uint64):
        mark = (mark ^ word) * np.uint64(0x9e3779b97f4a7c15)
        mark = (mark ^ (mark >> np.uint64(32))) * np.uint64(0xd6e8feb86659fd93)
    return mark


def _table(found: DataFrame) -> Broadcast:
    """A bit table of the found phrases, with about 32 bits for each."""
    bits = min(TABLE_BITS, max(6, (32 * found.count()).bit_length()))
    cells = (found.select(F.shiftrightunsigned("mark", 64 - bits).alias("at")).groupBy(F.shiftright("at", 6).alias("cell"))
             .agg(F.expr("bit_or(shiftleft(1L, CAST(at % 64 AS INT)))").alias("bits")).toArrow())
    table = np.zeros(1 << bits - 6, np.uint64)
    table[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy().view(np.uint64)
    return found.sparkSession.sparkContext.broadcast(table)


def _may_hold(table: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Whether the phrases with these marks may be in the table: true for all that are."""
    at = marks >> np.uint64(64 - 5 - len(table).bit_length())
    return (table[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def pack_counts(rows: np.ndarray) -> bytes:
    """Pack columns of whole numbers: bytes of equal weight lie together.

    The first column ascends or repeats, so only its steps are kept.
    """
    steps = rows.astype("<i8", order="C")
    steps[0] = np.diff(rows[0], prepend=0)
    return pa.compress(steps.view(np.uint8).reshape(*steps.shape, 8).transpose(0, 2, 1).tobytes(), codec="zstd", asbytes=True)


def unpack_counts(packed: bytes, size: int, columns: int = 4) -> np.ndarray:
    """The columns of ``size`` rows that ``pack_counts`` was given."""
    data = np.frombuffer(pa.decompress(packed, 8 * columns * size, "zstd", asbytes=True), np.uint8)
    rows = data.reshape(columns, 8, size).transpose(0, 2, 1).copy().view("<i8")[:, :, 0]
    rows[0] = np.cumsum(rows[0])
    return rows


def _extended(index: DataFrame, words: DataFrame, tables: list[Broadcast], groups: int) -> DataFrame:
    """Each shard's count of every phrase whose shorter parts are frequent, packed for each group.

    ``words`` are the places of the frequent words, ``tables`` hold the
    frequent phrases of two words, of three and so on; those counted are one
    word longer than the last.
    """
    def run(shards: pa.Table, known: pa.Table) -> pa.Table:
        if not shards.num_rows or not known.num_rows:
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.binary())], ["group", "size", "packed"])
        shard, size = shards.column("shard")[0].as_py(), shards.column("size")[0].as_py()
        before = np.frombuffer(pa.decompress(shards.column("before")[0].as_py(), size * 4, "zstd", asbytes=True), np.uint32)
        # Suffixes in order are the stored words in order, each put before the suffix it was stored with.
        following = np.argsort(before, kind="stable")
        number = known.column("place").to_numpy() - (shard << PLACE_BITS)
        counts = np.bincount(before)
        place, n = (np.cumsum(counts) - counts)[number], counts[number]
        phrase = known.column("phrase").to_numpy()[np.newaxis]
        for table in [*tables, None]:
            place, n, head, rest = longer_phrases(following, place, n)
            phrase = np.concatenate([phrase[:, head], phrase[-1:, rest]])
            marks = _marks(phrase)
            if table is not None:
                kept = _may_hold(table.value, marks)
                place, n, phrase = place[kept], n[kept], phrase[:, kept]
        group = (marks % np.uint64(groups)).astype(np.min_scalar_type(groups))
        # In order of the first word each group packs to about half the size.
        rows = np.concatenate([phrase, n[np.newaxis]])[:, np.lexsort((phrase[0], group))]
        sizes = np.bincount(group, minlength=groups)
        ends = np.cumsum(sizes)
        met = np.flatnonzero(sizes)
        packed = [pack_counts(rows[:, a:b]) for a, b in zip((ends - sizes)[met].tolist(), ends[met].tolist())]
        return pa.table([pa.array(met), pa.array(sizes[met]), pa.array(packed, pa.binary())], ["group", "size", "packed"])

    places = words.select(F.shiftright("place", PLACE_BITS).alias("in_shard"), "place", "phrase")
    return index.select("shard", "size", "before").groupBy("shard").cogroup(places.groupBy("in_shard")).applyInArrow(
        run, "group long, size long, packed binary")


def _frequent_phrases(counts: DataFrame, length: int, least: int) -> DataFrame:
    """The phrases of ``length`` words whose packed counts add up to at least ``least``: their words' numbers, total and mark."""
    def run(parts: pa.Table) -> pa.Table:
        rows = np.concatenate([unpack_counts(p.as_py(), size.as_py(), length + 1)
                               for p, size in zip(parts.column("packed"), parts.column("size"))], axis=1)
        rows = rows[:, np.lexsort(rows[-2::-1])]
        phrase, n = rows[:-1], rows[-1]
        starts = np.flatnonzero(np.append(True, (phrase[:, 1:] != phrase[:, :-1]).any(axis=0)))
        total = np.add.reduceat(n, starts)
        kept = total >= least
        phrase = phrase[:, starts[kept]]
        lists = pa.ListArray.from_arrays(np.arange(phrase.shape[1] + 1, dtype=np.int32) * length, phrase.T.ravel())
        return pa.table([lists, total[kept], _marks(phrase).view(np.int64)], ["phrase", "total", "mark"])

    return counts.groupBy("group").applyInArrow(run, "phrase array<long>, total long, mark long")


def _frequent(counts: DataFrame, key: list[str], least: int) -> DataFrame:
    """The shards' counts whose total is at least ``least``, with ``total`` and the number of the ``phrase``.

    A phrase is numbered by the first place that has it.
    """
    everywhere = Window.partitionBy(*key)
    return (counts.withColumn("total", F.sum("n").over(everywhere)).withColumn("phrase", F.min("place").over(everywhere))
            .where(F.col("total") >= least))


def _phrases(found: DataFrame, shorter: DataFrame) -> DataFrame:
    """Words of the found phrases, and the counts of what each starts and ends with."""
    head = shorter.select(F.col("phrase").alias("head"), "lang", F.col("words").alias("first_words"), "starts")
    rest = shorter.select(F.col("phrase").alias("rest"), F.element_at("words", -1).alias("last_word"), "ends")
    a, length = F.array("total"), F.size("phrase") - 1
    return (found.withColumn("head", F.slice("phrase", 1, length)).withColumn("rest", F.slice("phrase", 2, length))
            .join(head, "head").join(rest, "rest")
            .select("phrase", "lang", "head", "rest", F.col("total").alias("a"),
                    F.concat("first_words", F.array("last_word")).alias("words"),
                    F.concat("starts", a).alias("starts"), F.concat(a, "ends").alias("ends")))


def _weakest_cut() -> Column:
    """The lowest score over all cuts of a phrase in two, with the counts of both parts."""
    def cut(k: Column) -> Column:
        left, right = F.element_at("starts", k), F.element_at("ends", k + 1)
        wide = lambda c: c.cast("decimal(20,0)")
        score = F.call_function("div", F.lit(2_000_000).cast("decimal(7,0)") * wide(F.col("a")), wide(left) + wide(right))
        return F.struct(score.alias("score"), k.alias("k"), left.alias("l"), right.alias("r"))

    return F.array_min(F.transform(F.sequence(F.lit(1), F.size("words") - 1), cut))


def mine_phrases(docs: DataFrame, longest: int = 4, least: int = 30, covered: int = 80, top: int = 2000,
                 shard_words: int = SHARD) -> DataFrame:
    """The ``top`` phrases of each language by how strongly their words belong together.

    Texts are lower-cased (A to Z only), cut into pieces at ``.,;:!?`` and line
    ends, and the pieces into words at blanks and tabs.  Phrases have 2 to
    ``longest`` words of one piece and occur at least ``least`` times in their
    language.  A phrase that occurs ``a`` times, cut into parts that occur
    ``l`` and ``r`` times, scores ``floor(2000000 * a / (l + r))``; its weakest
    cut counts, the first of equal ones.  A phrase is left out if at least
    ``covered`` percent of its occurrences lie in one longer phrase.

    Returns ``lang``, ``rank`` (from 1; equal scores by count, then by text),
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and
    ``score``.  Texts without a language are of language ``und``; null texts
    are empty; repeated rows count every time; ids are not used.
    """
    index = stored(build_index(docs, longest, shard_words), "phrase-index")
    words = index.select(F.inline(F.arrays_zip("langs", "words", "places", "counts"))).toDF("lang", "word", "place", "n")
    known = stored(_frequent(words, ["lang", "word"], least), "phrase-words")
    total = F.array("total")
    level = known.where(F.col("place") == F.col("phrase")).select(
        F.array("phrase").alias("phrase"), "lang", F.array("word").alias("words"), total.alias("starts"), total.alias("ends"))
    groups = -(-(index.agg(F.sum("size")).first()[0] or 1) // GROUP)
    levels, tables = [], []
    for size in range(2, longest + 1):
        if size > 2:
            tables.append(_table(found))
        found = stored(_frequent_phrases(_extended(index, known, tables, groups), size, least), f"phrases-found-{size}")
        level = stored(_phrases(found, level), f"phrases-{size}")
        levels.append(level)

    judged = None
    for shorter, longer in zip(levels, [*levels[1:], None]):
        if longer is not None:
            inside = (longer.select(F.explode(F.array("head", "rest")).alias("phrase"), F.col("a").cast("decimal(20,0)").alias("within"))
                      .groupBy("phrase").agg(F.max("within").alias("within")))
            shorter = (shorter.join(inside, "phrase", "left")
                       .where(F.coalesce(F.col("within") * 100 < F.col("a").cast("decimal(20,0)") * covered, F.lit(True)))
                       .select(*shorter.columns))
        judged = shorter if judged is None else judged.unionByName(shorter)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    scored = (judged.withColumn("cut", _weakest_cut())
              .select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(F.broadcast(sizes), "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))
