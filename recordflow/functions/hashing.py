"""Hashes with the exact arithmetic of the original partitioners and filters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def bytes_hash31(data: Column, seed: int = 1) -> Column:
    """``h = 31*h + b`` over the bytes of a binary column, bytes signed, 32-bit wrapping.

    Returns the hash as its unsigned 32-bit value (0 to 2^32-1) in a bigint, so
    ``pmod(h, 2^31)`` equals ``h & Integer.MAX_VALUE`` of the 32-bit result.
    Seed 1 is the text/bytes hash; seed 0 is the key-field partitioner's hash.
    """
    def step(acc: Column, char: Column) -> Column:
        # 0 to 127 stay, 128 to 255 become -128 to -1; the byte is read once.
        byte = F.ascii(char).bitwiseXOR(F.lit(128)) - 128
        return (acc * 31 + byte).bitwiseAND(F.lit(_TWO_32 - 1))

    # Latin-1 has one character for each byte.  Splitting no bytes gives one empty text, which is no byte.
    chars = F.array_remove(F.split(F.decode(data, "ISO-8859-1"), ""), "")
    return F.aggregate(chars, F.lit(seed % _TWO_32).cast("bigint"), step)


def partition_of_hash(h: Column, n: int) -> Column:
    """``(h & Integer.MAX_VALUE) % n`` for an unsigned 32-bit hash value ``h``."""
    return F.pmod(F.pmod(h, F.lit(_TWO_31)), F.lit(n)).cast("int")


def md5_prefix_long(col: Column) -> Column:
    """First 8 bytes of the MD5 digest of ``col``'s UTF-8 bytes as a signed big-endian long."""
    return F.conv(F.substring(F.md5(col), 1, 16), 16, -10).cast("bigint")


def uniform01(seed: int, *cols: Column) -> Column:
    """A deterministic uniform number in [0, 1) from a seeded 64-bit hash of ``cols``."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))
