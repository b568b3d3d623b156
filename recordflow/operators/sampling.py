"""Samplers and key filters.

Positional samplers need an explicit order (the original ones depended on how
input happened to be split); random samplers take a seed and draw from a hash
of each row's identity, so a sample does not change with partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.hashing import md5_prefix_long, uniform01
from recordflow.operators.ordering import with_ordinal


def filter_keys(df: DataFrame, key: Column, pattern: str) -> DataFrame:
    """Rows whose whole ``key`` matches ``pattern`` (not just a substring)."""
    return df.filter(key.rlike(f"^(?:{pattern})\\z"))


def _by_position(df: DataFrame, order: Sequence[str], keep: Callable[[Column], Column]) -> DataFrame:
    """Rows whose position (from 0) in ``order`` meets ``keep``.

    Only the ``order`` columns are numbered and stored; whole rows are picked
    by them afterwards.  Of rows that share these columns, as many stay as
    have a chosen position.
    """
    chosen = (with_ordinal(df.select(*order), order, "_position").filter(keep(F.col("_position")))
              .groupBy(*(F.col(c).alias(f"_{i}") for i, c in enumerate(order))).agg(F.count(F.lit(1)).alias("_take")))
    same = reduce(Column.__and__, (df[c].eqNullSafe(chosen[f"_{i}"]) for i, c in enumerate(order)))
    copy = F.row_number().over(Window.partitionBy(*order).orderBy(*order))
    return (df.join(chosen, same).withColumn("_copy", copy).filter(F.col("_copy") <= F.col("_take"))
            .select(*df.columns))


def every_nth(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """Rows 0, n, 2n, ... in ``order``."""
    return _by_position(df, order, lambda i: i % n == 0)


def interval_sample(df: DataFrame, freq: str, order: Sequence[str]) -> DataFrame:
    """Keep 1-based row i when ``ceil(i*f) > ceil((i-1)*f)``, with ``f`` an exact decimal."""
    f = Fraction(freq)

    def keep(before: Column) -> Column:
        # Whole numbers only: what the rows before leave over, in units of the frequency's denominator.
        left = before.cast("decimal(19,0)") * F.lit(f.numerator).cast("decimal(18,0)") % F.lit(Decimal(f.denominator))
        return (left == 0) | (left + f.numerator > f.denominator)
    return _by_position(df, order, keep)


def hash_sample(df: DataFrame, key: Column, n: int) -> DataFrame:
    """Rows whose key's MD5 prefix (signed 64-bit) is divisible by ``n``."""
    return df.filter(md5_prefix_long(key) % F.lit(n) == 0)


def random_sample(df: DataFrame, p: float, cap: int | None, seed: int,
                  identity: Sequence[Column]) -> DataFrame:
    """Bernoulli sample at probability ``p``, reduced to a uniform ``cap`` rows when larger.

    ``identity`` columns must identify a row (for example file and offset).
    Above the cap, the rows with the ``cap`` smallest second draws are kept.
    The second draw is uniform, so a threshold near ``cap / kept`` first cuts
    the candidates to about ``cap`` rows (widened until it holds at least
    ``cap``); only those are ordered, so no task ever gathers more than a few
    times ``cap`` rows.
    """
    kept = df.filter(uniform01(seed, *identity) < F.lit(p))
    if cap is None:
        return kept
    n = kept.count()
    if n <= cap:
        return kept
    u2 = uniform01(seed + 1, *identity)
    t = min(1.0, 1.1 * cap / n + 5.0 / n ** 0.5)
    while True:
        cand = kept.filter(u2 < F.lit(t))
        if t >= 1.0 or cand.count() >= cap:
            return cand.withColumn("_u", u2).orderBy("_u").limit(cap).drop("_u")
        t = min(1.0, t * 2)


def split_sample_quotas(sizes: list[tuple[str, int]], samples: int) -> list[tuple[str, int]]:
    """Records kept from each sampled split, in split order, by the split sampler's rule."""
    if not sizes:
        return []
    per_split = samples // len(sizes)
    kept, out = 0, []
    for i, (name, size) in enumerate(sizes):
        take = max(0, min(size, (i + 1) * per_split - kept))
        out.append((name, take))
        kept += take
    return out


def head_sample(df: DataFrame, split: str, order: str, samples: int, max_splits: int) -> DataFrame:
    """Leading records of the first ``max_splits`` splits until a running quota is met.

    Only the per-split record counts of the first splits (at most
    ``max_splits`` rows) reach the driver; the top rows of each split are found
    with a ranking window whose limit Spark applies before the shuffle.
    """
    spark = df.sparkSession
    names = [r[0] for r in df.select(split).distinct().orderBy(split).limit(max_splits).collect()]
    first = (df.filter(F.col(split).isin(names)).groupBy(split)
             .agg(F.count(F.lit(1)).alias("_n")).orderBy(split).collect())
    quotas = split_sample_quotas([(r[split], r["_n"]) for r in first], samples)
    if not quotas:
        return df.limit(0)
    quota_df = spark.createDataFrame(quotas, f"{split} string, _quota long")
    top = max(q for _, q in quotas)
    w = Window.partitionBy(split).orderBy(order)
    ranked = (df.join(F.broadcast(quota_df), split)
              .withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") <= F.lit(top)))
    return ranked.filter(F.col("_rn") <= F.col("_quota")).drop("_rn", "_quota")
