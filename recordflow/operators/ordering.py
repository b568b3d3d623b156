"""Global order, positions, range boundaries and partitioning rules.

Global positions are computed without a single-partition window: rows are
range-partitioned on the sort key plus a random tiebreak (so one hot key is
spread over many ranges), frozen with a reliable checkpoint so that the
sampled range boundaries cannot change between passes, counted per range, and
offset by the cumulative size of earlier ranges.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.hashing import bytes_hash31, partition_of_hash


def _cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _num_ranges(df: DataFrame, n: int | None) -> int:
    if n is not None:
        return n
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def frozen_ranges(df: DataFrame, order: Sequence[Column | str], n: int | None = None,
                  seed: int = 17) -> DataFrame:
    """Range-partition and sort ``df`` by ``order``, then checkpoint it.

    Adds ``_pid`` (the range) and ``_seq`` (a position id increasing with the
    order inside the range).  Equal keys may span ranges thanks to a random
    tiebreak, which keeps a hot key from landing in one task.
    """
    keys = _cols(order) + [F.col("_tie")]
    ranged = (df.withColumn("_tie", F.rand(seed))
              .repartitionByRange(_num_ranges(df, n), *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_seq", F.monotonically_increasing_id()))
    return ranged.checkpoint(eager=True)


def _range_offsets(frozen: DataFrame, weight: Column) -> DataFrame:
    """Per range: the total weight of all earlier ranges (one row per range)."""
    sizes = frozen.groupBy("_pid").agg(F.sum(weight).alias("_w"))
    # One row per range partition: bounded by the partition count.
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("_pid", F.coalesce(F.sum("_w").over(w), F.lit(0)).alias("_base"))


def with_ordinal(df: DataFrame, order: Sequence[Column | str], name: str = "ordinal",
                 start: int = 0, n: int | None = None) -> DataFrame:
    """Number rows densely in ``order`` from ``start``; ties get consecutive numbers."""
    frozen = frozen_ranges(df, order, n)
    offsets = _range_offsets(frozen, F.lit(1).cast("bigint"))
    local = F.col("_seq") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (frozen.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_base") + local + F.lit(start)).cast("bigint"))
            .drop("_pid", "_seq", "_tie", "_base"))


def with_running_sum(df: DataFrame, order: Sequence[Column | str], weight: str,
                     name: str = "running") -> DataFrame:
    """Add the sum of ``weight`` over all rows strictly before each row in ``order``."""
    frozen = frozen_ranges(df, order)
    offsets = _range_offsets(frozen, F.col(weight))
    w = Window.partitionBy("_pid").orderBy("_seq").rowsBetween(Window.unboundedPreceding, -1)
    local = F.coalesce(F.sum(weight).over(w), F.lit(0))
    return (frozen.withColumn("_local", local)
            .join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_base") + F.col("_local")).cast("bigint"))
            .drop("_pid", "_seq", "_tie", "_base", "_local"))


def sort_pairs(df: DataFrame, first: str = "first", second: str = "second",
               name: str = "position") -> DataFrame:
    """Distinct (first, second) pairs with their 1-based rank in ascending order."""
    pairs = df.select(first, second).distinct()
    return with_ordinal(pairs, [first, second], name, start=1)


def _count_in_place(df: DataFrame, group: str, runs: Sequence[str], name: str) -> DataFrame:
    """Positions of rows that stand in order in each of the ``runs`` of their ``group``."""
    # Frozen, as reading a file again may cut it into other pieces.
    frozen = df.withColumn("_seq", F.monotonically_increasing_id()).checkpoint(eager=True)
    keys = [group, *runs]
    earlier = Window.partitionBy(group).orderBy(*runs).rowsBetween(Window.unboundedPreceding, -1)
    starts = (frozen.groupBy(*keys).agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_rows"))
              .select(F.struct(*keys).alias("_run"), (F.col("_first") - F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).alias("_start")))
    # One row per run: bounded by the pieces that the files are read in.
    return (frozen.withColumn("_run", F.struct(*keys)).join(F.broadcast(starts), "_run")
            .withColumn(name, F.col("_seq") - F.col("_start") + 1)
            .drop("_run", "_seq", "_start", *runs))


def secondary_sort(df: DataFrame, group: str, order: Sequence[Column | str],
                   name: str = "position", in_place: bool = False) -> DataFrame:
    """1-based position of each row inside its ``group`` under ``order``.

    Computed from a global ordinal and each group's first ordinal, so a hot
    group is spread over many tasks instead of one window partition.

    With ``in_place`` the rows are sorted already, as those of a sorted file
    are.  ``order`` then names the columns that tell apart the few runs of
    rows that stand together, and the rows are counted instead of sorted again.
    """
    if in_place:
        return _count_in_place(df, group, order, name)
    numbered = with_ordinal(df, [F.col(group)] + _cols(order), "_ord")
    firsts = numbered.groupBy(group).agg(F.min("_ord").alias("_first"))
    return (numbered.join(firsts, numbered[group].eqNullSafe(firsts[group]))
            .drop(firsts[group])
            .withColumn(name, F.col("_ord") - F.col("_first") + 1)
            .drop("_ord", "_first"))


def split_point_indexes(m: int, partitions: int) -> list[int]:
    """Candidate sample indexes ``round(i*m/partitions)`` (halves up) for i = 1..p-1."""
    return [(2 * i * m + partitions) // (2 * partitions) for i in range(1, partitions)]


def split_points(sample: DataFrame, key: str, partitions: int) -> list:
    """Range boundaries from a sample, as the partition-file writer chooses them.

    The sample is sorted (``key`` ascending); boundary i is the value at index
    ``round(i*m/p)``, moved past the previous boundary's index while the two
    values are equal.  The sorted sample is never materialized: values are
    counted per distinct key, a running count gives each value's index range,
    and only the values next to the candidate indexes reach the driver.
    """
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    ranges = with_running_sum(counts, [key], "_c", "_before")
    m = ranges.agg(F.sum("_c")).first()[0] or 0
    if m == 0:
        return []
    # A boundary may move past those before it, by less than there are partitions.
    # So only values near a multiple of m / partitions are wanted: one job fetches them all.
    step = F.lit(partitions) / F.lit(float(m))
    first, end = F.col("_before") - partitions - 1, F.col("_before") + F.col("_c") + 1
    near = ranges.filter(F.floor(end * step) > F.floor(first * step)).select("_before", key).orderBy("_before").collect()
    starts = [r["_before"] for r in near]

    def value_at(k: int):
        return near[bisect_right(starts, k) - 1][key]

    cands = split_point_indexes(m, partitions)
    out, last = [], -1
    for k in cands:
        k = min(k, m - 1)
        if last >= k and value_at(last) == value_at(k):
            # All samples from k to last are equal, so the scan ends just past last.
            k = last + 1
        out.append(value_at(min(k, m - 1)))
        last = k
    return out


def range_partition_id(key: Column, boundaries: Sequence) -> Column:
    """Number of boundaries ``<= key``: the total-order partition of ``key``."""
    if not boundaries:
        return F.lit(0)
    total = None
    for b in boundaries:
        term = F.when(key >= F.lit(b), 1).otherwise(0)
        total = term if total is None else total + term
    return total.cast("int")


def text_hash_partition(text: Column, n: int, seed: int = 1) -> Column:
    """Partition of a text key by the 31-multiplier hash of its UTF-8 bytes."""
    return partition_of_hash(bytes_hash31(F.encode(text, "UTF-8"), seed), n)


def long_hash_partition(key: Column, n: int) -> Column:
    """Partition of a long key by its 32-bit hash: the high and low halves XORed."""
    v = key.cast("bigint")
    folded = F.pmod(v.bitwiseXOR(F.shiftrightunsigned(v, 32)), F.lit(1 << 32))
    return partition_of_hash(folded, n)


def hash_partition(df: DataFrame, key: str, n: int) -> DataFrame:
    """Shard rows into ``n`` partitions by the compatible hash of ``key``, sorted inside each.

    Text keys hash their UTF-8 bytes; integer keys fold their 64 bits to 32.
    Adds ``partition_id``.
    """
    dtype = df.schema[key].dataType.simpleString()
    pid = (long_hash_partition(F.col(key), n) if dtype in ("bigint", "int", "smallint", "tinyint")
           else text_hash_partition(F.col(key).cast("string"), n))
    return (df.withColumn("partition_id", pid)
            .repartitionById(n, F.col("partition_id")).sortWithinPartitions(key))


def byte_range_partition(text: Column, left: int, right: int, n: int) -> Column:
    """Partition by the hash of an inclusive byte range; negative offsets count from the end."""
    data = F.encode(text, "UTF-8")
    length = F.octet_length(data)
    lo = F.pmod(F.lit(left) + length, length)
    hi = F.pmod(F.lit(right) + length, length)
    part = F.when(length > 0, F.substr(data, lo + 1, hi - lo + 1)).otherwise(F.unhex(F.lit("")))
    return partition_of_hash(bytes_hash31(part, 1), n)


def partition_by_rule(df: DataFrame, rule: Column, n: int) -> DataFrame:
    """Send each row to the partition its ``rule`` names; an id outside 0..n-1 fails."""
    checked = F.when((rule >= 0) & (rule < n), rule).otherwise(
        F.raise_error(F.concat(F.lit("partition id out of range: "), rule.cast("string"))))
    return df.repartitionById(n, checked.cast("int"))
