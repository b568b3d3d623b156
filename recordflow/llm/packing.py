"""Pack token pieces into as few fixed-length sequences as possible.

Where a piece goes depends only on its length, so the packing is planned on
the histogram of lengths (one count per possible length, whatever the number
of documents) and then applied to all pieces in parallel:

1. Large lengths are rounded up within groups that hold equally many pieces.
2. A linear program over configurations, each the few rounded sizes that fit
   one sequence, says how many sequences to fill each way.
3. The pieces' true lengths take the places of the rounded ones, and the last
   place of a sequence goes to the longest piece that fits.
4. Small pieces, and large ones left by rounding the program's solution, go
   to the fullest sequence that still has room (best fit).

The plan is a short table of runs: pieces of one length with consecutive
ranks fill the same place in consecutive sequences.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.bpe import load
from recordflow.llm.common import slices, stored, text_of
from recordflow.session import ship_package

#: Pieces of one length are ranked in this many parts, so that a frequent length has no single task.
RANK_PARTS = 1024


def token_pieces(docs: DataFrame, spec: str, capacity: int = 2048, separator: int = 0,
                 with_ids: bool = False) -> DataFrame:
    """Every document's token ids and one ``separator``, cut into pieces of ``capacity``.

    Only documents longer than ``capacity`` are cut.  Returns ``doc_id``,
    ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, the
    ``ids`` (binary: little-endian unsigned 32-bit).  A null text counts as
    empty and gives one piece with the separator alone.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(spec)
    end = np.array([separator], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load(shared.value)
        for b in slices(batches):
            rows, pieces = [], []
            for i, ids in enumerate(model.encode(b.column("text").to_pylist())):
                ids += end
                for start in range(0, len(ids), 4 * capacity):
                    part = ids[start:start + 4 * capacity]
                    rows.append((i, start // (4 * capacity), start // 4, len(part) // 4, zlib.crc32(part)))
                    pieces.append(part)
            at, *numbers = map(np.array, zip(*rows))
            columns = [b.column("doc_id").take(pa.array(at)), pa.array(numbers[0], pa.int32()),
                       *(pa.array(x, pa.int64()) for x in numbers[1:])]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns, names = [*columns, pa.array(pieces, pa.binary())], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select("doc_id", text_of(docs).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, piece int, start long, "
                                "length long, ids_crc32 long" + ", ids binary" * with_ids)


def _best_configuration(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """How often to take each size so that they fit ``capacity`` and their values add up highest."""
    room = np.arange(capacity + 1)
    left = room[None, :] - sizes[:, None]
    layers, best = [], np.zeros(capacity + 1)
    for _ in range(capacity // int(sizes.min())):
        gain = np.where(left >= 0, values[:, None] + best[np.maximum(left, 0)], -1.0)
        pick = gain.argmax(0)
        top = gain[pick, room]
        layers.append(np.where(top > best + 1e-12, pick, -1))
        best = np.maximum(best, top)
    counts, c = np.zeros(len(sizes)), capacity
    for pick in reversed(layers):
        if pick[c] >= 0:
            counts[pick[c]] += 1
            c -= sizes[pick[c]]
    return counts


def _configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """Solve the linear program by column generation; whole numbers of sequences, rounded down."""
    m = len(sizes)
    basis = np.diag((capacity // sizes).astype(float))
    amounts = demand / np.diag(basis)
    for _ in range(40 * m):
        prices = np.linalg.solve(basis.T, np.ones(m))
        column = _best_configuration(sizes, prices, capacity)
        if column @ prices <= 1 + 1e-7:
            break
        step = np.linalg.solve(basis, column)
        ratio = np.where(step > 1e-9, amounts / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratio.argmin())
        amounts = np.maximum(amounts - ratio[out] * step, 0)
        amounts[out] = ratio[out]
        basis[:, out] = column
    return [(int(n + 1e-6), basis[:, j].astype(int)) for j, n in enumerate(amounts) if n >= 1 - 1e-6]


def plan(histogram: np.ndarray, capacity: int, groups: int = 160, small: float = 0.25) -> np.ndarray:
    """Plan the packing of ``histogram[n]`` pieces of each length ``n`` up to ``capacity``.

    Returns rows (length, first rank, pieces in each sequence, first sequence,
    first offset), sorted by length and rank: the piece of rank ``r`` goes to
    sequence ``first + (r - rank) // each`` at ``offset + (r - rank) % each * length``.
    """
    left = histogram.astype(np.int64).copy()
    rank = np.zeros(capacity + 1, np.int64)
    bins: dict[int, list[tuple[int, list[tuple[int, int, int]]]]] = {}  # by free room: (sequences, contents)

    def take(length: int, pieces: int) -> int:
        first = int(rank[length])
        rank[length] += pieces
        left[length] -= pieces
        return first

    def add(room: int, sequences: int, contents: list[tuple[int, int, int]]) -> None:
        if sequences:
            bins.setdefault(room, []).append((sequences, contents))

    def longest(upto: int, chosen: list[int]) -> int:
        while upto and left[upto] <= chosen.count(upto):
            upto -= 1
        return upto

    large = np.flatnonzero(left)[::-1]
    large = large[large > small * capacity]
    if len(large):
        # Each length rounds up to the longest of its group; a frequent one may fill several groups.
        ends = np.cumsum(left[large])
        group = (ends - left[large]) // -(-ends[-1] // groups)
        heads = np.flatnonzero(np.diff(group, prepend=-1))
        sizes, demand = large[heads], np.add.reduceat(left[large], heads)
        for amount, column in _configurations(sizes, demand.astype(float), capacity):
            while amount:
                # True lengths take the places of rounded ones; the last place goes to the best fit.
                chosen: list[int] = []
                for size in np.repeat(sizes, column).tolist():
                    room = capacity - sum(chosen)
                    chosen.append(longest(room if len(chosen) == column.sum() - 1 else size, chosen))
                if min(chosen) <= small * capacity:
                    break  # too few are left; best fit below takes them
                tally = Counter(chosen)
                many = min([amount, *(int(left[x]) // n for x, n in tally.items())])
                add(capacity - sum(chosen), many, [(x, take(x, n * many), n) for x, n in tally.items()])
                amount -= many
    for length in np.flatnonzero(left)[::-1].tolist():
        while left[length]:
            room = min((r for r in bins if r >= length), default=0)
            if room:
                sequences, contents = bins[room].pop()
                if not bins[room]:
                    del bins[room]
            else:
                room, contents = capacity, []
                sequences = -(-int(left[length]) // (capacity // length))
            each = room // length
            full = min(sequences, int(left[length]) // each)
            rest = 0 if full == sequences else int(left[length]) % each
            # Splitting a run of sequences splits the runs of pieces in it.
            parts, at = [(full, each), (int(rest > 0), rest), (sequences - full - (rest > 0), 0)], 0
            for n, put in parts:
                if n:
                    own = [(x, first + at * k, k) for x, first, k in contents]
                    add(room - put * length, n, own + [(length, take(length, put * n), put)] * (put > 0))
                    at += n
    rows, sequence = [], 0
    for _, found in sorted(bins.items()):
        for n, contents in found:
            offset = 0
            for length, first, each in contents:
                rows.append((length, first, each, sequence, offset))
                offset += each * length
            sequence += n
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, keys: list[str], capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, given their ``length`` (1 to ``capacity``).

    ``keys`` identify a piece.  Pieces are read several times, so they should
    come from a stored table.  An empty table gives an empty result.
    """
    ship_package(pieces.sparkSession)
    parted = pieces.withColumn("_part", F.pmod(F.xxhash64(*keys), F.lit(RANK_PARTS)))
    sizes = parted.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    # At most one row per length reaches the driver.
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("_n")).collect():
        histogram[length] = n
    runs = plan(histogram, capacity)
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy("length", "_part").orderBy(*keys)
    ranked = (parted.withColumn("_row", F.row_number().over(within)).join(first, ["length", "_part"])
              .withColumn("_rank", F.col("_first") + F.col("_row") - 1))
    starts = (runs[:, 0] << 44) + runs[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        r = runs[np.searchsorted(starts, (length.to_numpy() << 44) + rank.to_numpy(), "right") - 1]
        i = rank.to_numpy() - r[:, 1]
        return pd.DataFrame({"sequence_id": r[:, 3] + i // r[:, 2], "offset": r[:, 4] + i % r[:, 2] * r[:, 0]})

    return (ranked.withColumn("_at", place("length", "_rank"))
            .select(*pieces.columns, "_at.sequence_id", "_at.offset"))


def pack_documents(docs: DataFrame, spec: str, capacity: int = 2048) -> DataFrame:
    """Tokenise ``docs`` and place every piece in a training sequence."""
    return pack(stored(token_pieces(docs, spec, capacity), "pieces"), ["doc_id", "piece"], capacity)


def sequences(pieces: DataFrame, placed: DataFrame) -> DataFrame:
    """The training sequences themselves: ``sequence_id`` and its pieces' ``ids`` in order.

    ``pieces`` comes from ``token_pieces(..., with_ids=True)``, ``placed`` from
    ``pack`` over the same documents.
    """
    rows = placed.select("doc_id", "piece", "sequence_id", "offset").join(
        pieces.select("doc_id", "piece", "ids"), ["doc_id", "piece"])
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return rows.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.expr("aggregate(parts, X'', (a, p) -> concat(a, p.ids))").alias("ids"))
