"""Binary key/value (sequence) files of 64-bit keys and text values.

A key is stored as its 8 big-endian bytes and a value as its size, in a
variable-length number, and its UTF-8 bytes.  Both are encoded and decoded by
Spark expressions; Python only hands the pairs to the file writer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def long_bytes(col: Column) -> Column:
    """A long as 8 big-endian bytes (two's complement)."""
    return F.unhex(F.lpad(F.hex(col.cast("bigint")), 16, "0"))


def vint_bytes(n: Column) -> Column:
    """A non-negative int in the variable-length layout of text sizes."""
    nbytes = (F.when(n < 256, 1).when(n < 65536, 2).when(n < 16777216, 3).otherwise(4))
    long_form = F.concat(F.lpad(F.hex(F.lit(144) - nbytes), 2, "0"),
                         F.lpad(F.hex(n), nbytes * 2, "0"))
    return F.unhex(F.when(n <= 127, F.lpad(F.hex(n), 2, "0")).otherwise(long_form))


def text_bytes(col: Column) -> Column:
    """A string in the text layout: size, then UTF-8 bytes."""
    data = F.encode(col, "UTF-8")
    return F.concat(vint_bytes(F.octet_length(data)), data)


def write_long_text(df: DataFrame, path: str, key: str, value: str) -> None:
    """Write (long key, text value) pairs as a sequence file; null keys or values must be removed first."""
    raw = df.select(long_bytes(F.col(key)), text_bytes(F.col(value)))
    raw.rdd.map(lambda r: (bytearray(r[0]), bytearray(r[1]))).saveAsSequenceFile(path)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """The stored bytes of every pair: ``key_bytes`` and ``value_bytes``."""
    pairs = spark.sparkContext.sequenceFile(path)
    return pairs.map(lambda kv: (bytes(kv[0]), bytes(kv[1]))).toDF("key_bytes binary, value_bytes binary")


def typed(raw: DataFrame) -> DataFrame:
    """Add the pair that the stored bytes stand for: ``key`` (long) and ``value`` (text)."""
    first = F.ascii(F.substring(F.hex("value_bytes"), 1, 1))
    size = F.when(first < 56, 1).otherwise(F.lit(145) - F.conv(F.substring(F.hex("value_bytes"), 1, 2), 16, 10).cast("int"))
    value = F.substring(F.col("value_bytes"), size + 1, F.octet_length("value_bytes"))
    return raw.select("*", F.conv(F.hex("key_bytes"), 16, -10).cast("bigint").alias("key"), F.decode(value, "UTF-8").alias("value"))
