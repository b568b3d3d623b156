"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from recordflow.functions.text import (
    WHITESPACE_TOKEN,
    java_split,
    parse_long_strict,
    parse_double_literal,
    split_first,
    tokens,
)
from recordflow.functions.hashing import (
    bytes_hash31,
    md5_prefix_long,
    partition_of_hash,
    uniform01,
)
from recordflow.functions.time import epoch_millis_utc_text, millis_between

__all__ = [
    "WHITESPACE_TOKEN", "java_split", "parse_long_strict", "parse_double_literal",
    "split_first", "tokens", "bytes_hash31", "md5_prefix_long", "partition_of_hash",
    "uniform01", "epoch_millis_utc_text", "millis_between",
]
