"""Field selection, sort keys and key-field partitioning on delimited lines.

Specs are the command-line shorthands of the original tools, turned into
Column expressions once on the driver:

* ``select_fields``: ``"2,0:1-"`` picks 0-based key fields and value fields,
  ``n-m`` ranges and an open ``n-`` range (values only); a missing field is ''.
* ``sort_key_columns``: Unix ``sort`` keys such as ``-k2,2nr -k1,1`` on
  1-based fields, with numeric (``n``) and reverse (``r``) flags.
* ``key_field_partition``: shards by the hash of the chosen key fields.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordflow.functions.hashing import bytes_hash31, partition_of_hash
from recordflow.functions.text import java_split, quote_literal


def _parse_field_list(spec: str) -> tuple[list[int], int]:
    """Fields listed in ``spec`` and the start of an open range (-1 when none)."""
    fields: list[int] = []
    open_from = -1
    for item in [s.strip() for s in spec.split(",") if s.strip()]:
        if item.endswith("-"):
            open_from = int(item[:-1])
        elif "-" in item:
            lo, hi = item.split("-", 1)
            fields.extend(range(int(lo), int(hi) + 1))
        else:
            fields.append(int(item))
    return fields, open_from


def _select(parts: Column, fields: list[int], open_from: int, sep: str) -> Column:
    if not fields and open_from < 0:
        return F.lit(None).cast("string")
    listed = [F.coalesce(F.get(parts, i), F.lit("")) for i in fields]
    pieces = F.array(*listed) if listed else F.array().cast("array<string>")
    if open_from >= 0:
        rest = F.slice(parts, open_from + 1, F.greatest(F.size(parts) - open_from, F.lit(0)))
        pieces = F.concat(pieces, rest)
    return F.array_join(pieces, sep)


def select_fields(line: Column, spec: str, sep: str = "\t") -> tuple[Column, Column]:
    """(key, value) picked from ``line`` by a ``key_fields:value_fields`` spec.

    Without key fields the selected value becomes the key and the value is
    empty, as the map side does.  The separator is a literal.
    """
    key_spec, _, value_spec = spec.partition(":")
    parts = java_split(line, quote_literal(sep), sep if len(sep) == 1 else None)
    key_fields, key_open = _parse_field_list(key_spec)
    val_fields, val_open = _parse_field_list(value_spec)
    key = _select(parts, key_fields, key_open, sep)
    value = _select(parts, val_fields, val_open, sep)
    if not key_fields and key_open < 0:
        return value, F.lit("")
    return key, F.coalesce(value, F.lit(""))


def project(df, key: str, value: str):
    """Keep only the key and value columns (the identity map)."""
    return df.select(F.col(key).alias("key"), F.col(value).alias("value"))


def swap(df, key: str, value: str):
    """Exchange key and value (the inverse map)."""
    return df.select(F.col(value).alias("key"), F.col(key).alias("value"))


@dataclass
class SortKey:
    """A key from a character of one field to a character (0: the end) of another field."""

    start_field: int
    end_field: int | None
    numeric: bool
    reverse: bool
    start_char: int = 1
    end_char: int = 0


_KEY = re.compile(r"^(\d+)(?:\.(\d+))?([nr]*)(?:,(\d+)(?:\.(\d+))?([nr]*))?$")


def parse_sort_keys(options: str) -> list[SortKey]:
    """Parse ``-kA[.C][flags][,B[.D][flags]]`` options.

    Global ``-n`` and ``-r`` apply to keys without flags; without any ``-k``
    they apply to the whole line.
    """
    tokens = options.split()
    keys, global_flags, i = [], "", 0
    while i < len(tokens):
        tok = tokens[i]
        if tok == "-k":
            i += 1
            tok = "-k" + tokens[i]
        if tok.startswith("-k"):
            m = _KEY.match(tok[2:])
            if not m:
                raise ValueError(f"unsupported sort key: {tok}")
            a, c, before, b, d, after = m.groups()
            keys.append((int(a), int(b) if b else None, before + (after or ""), int(c or 1), int(d or 0)))
        elif re.fullmatch("-[nr]+", tok):
            global_flags += tok[1:]
        else:
            raise ValueError(f"unsupported sort option: {tok}")
        i += 1
    return [SortKey(a, b, "n" in (f or global_flags), "r" in (f or global_flags), c, d)
            for a, b, f, c, d in keys or [(1, None, "", 1, 0)]]


def _key_text(parts: Column, key: SortKey, sep: str) -> Column:
    """Text from the start of field A to the end of field B (or of the line); null if A is missing."""
    a = key.start_field
    length = (F.greatest(F.least(F.size(parts), F.lit(key.end_field)) - (a - 1), F.lit(0))
              if key.end_field is not None else F.greatest(F.size(parts) - (a - 1), F.lit(0)))
    text = F.array_join(F.slice(parts, a, length), sep)
    if key.start_char > 1 or key.end_char:
        beyond = F.lit(0)
        if key.end_char:
            last = F.coalesce(F.length(F.get(parts, F.lit(key.end_field - 1))), F.lit(0))
            beyond = F.greatest(last - key.end_char, F.lit(0))
        text = F.substr(text, F.lit(key.start_char),
                        F.greatest(F.length(text) - beyond - (key.start_char - 1), F.lit(0)))
    return F.when(F.size(parts) >= a, text)


def numeric_order(text: Column) -> Column:
    """A value that sorts like the leading ``-?digits[.digits]`` of ``text``; no digits sort as 0.

    Numbers of any length keep all their digits: they compare by sign, by how
    many digits stand before the point, and then digit by digit.
    """
    text = F.coalesce(text, F.lit(""))
    whole = F.regexp_extract(text, "^-?0*([0-9]*)", 1)
    digits = F.concat(whole, F.rtrim(F.regexp_extract(text, r"^-?[0-9]*\.([0-9]*)", 1), F.lit("0")))
    size = F.length(whole) + 1
    # Below zero more digits come first; the mark at the end puts -1.5 after -1.55.
    mirrored = F.concat(F.translate(digits, "0123456789", "9876543210"), F.lit("~"))
    order = lambda n, d: F.struct(n.alias("size"), d.alias("digits"))
    return (F.when(digits == "", order(F.lit(0), F.lit("")))
            .when(text.startswith("-"), order(-size, mirrored)).otherwise(order(size, digits)))


def sort_key_columns(line: Column, options: str, sep: str = "\t") -> list[Column]:
    """Sort expressions for Unix ``sort`` key options, ending with the whole line.

    Fields split at every separator.  A missing field sorts first, or last
    when reversed; numeric keys compare their leading decimal.
    """
    parts = F.split(line, quote_literal(sep), -1)
    out: list[Column] = []
    for key in parse_sort_keys(options):
        text = _key_text(parts, key, sep)
        missing = text.isNull()
        value = numeric_order(text) if key.numeric else text
        if key.reverse:
            out += [missing.asc(), value.desc()]
        else:
            out += [missing.desc(), value.asc()]
    out.append(line.asc())
    return out


def key_field_partition(line: Column, start_field: int, end_field: int, n: int,
                        sep: str = "\t", more: Sequence[tuple[int, int]] = ()) -> Column:
    """Partition of ``line`` by the seed-0 hash of fields ``start..end`` (1-based bytes).

    ``more`` lists further field ranges that are hashed after the first.  An
    empty line goes to partition 0; a range without its start field adds nothing.
    """
    parts = F.split(line, quote_literal(sep), -1)
    texts = [F.coalesce(_key_text(parts, SortKey(a, b, False, False), sep), F.lit(""))
             for a, b in [(start_field, end_field), *more]]
    h = bytes_hash31(F.encode(F.concat(*texts), "UTF-8"), seed=0)
    return F.when(line == "", F.lit(0)).otherwise(partition_of_hash(h, n))
