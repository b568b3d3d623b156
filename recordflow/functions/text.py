"""Text splitting and strict number parsing with the semantics of the original jobs.

The original jobs split lines with Java's ``String.split(regex)`` and parse
numbers with ``Long.parseLong``; these helpers reproduce those rules with
built-in Spark expressions so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters other than space, tab, line feed,
# carriage return and form feed (the JDK StringTokenizer default delimiters).
WHITESPACE_TOKEN = r"[^ \t\n\r\f]+"

# Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
SINGLE_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"

# Separator patterns that are a set of single characters, with those characters.
_CHAR_CLASSES = {SINGLE_WHITESPACE: " \t\n\x0b\f\r", "\\t": "\t", ",": ","}


def _empty_array() -> Column:
    return F.array().cast("array<string>")


def java_split(col: Column, sep_regex: str, sep_chars: str | None = None) -> Column:
    """Split ``col`` at every match of ``sep_regex`` like Java's ``split`` with limit 0.

    Leading and inner empty fields stay, trailing empty fields are dropped, an
    empty string gives ``[""]`` and a string made only of separators gives ``[]``.
    ``sep_chars`` lists the characters the separator consists of (each match
    is one of them); it lets the trailing separators be trimmed without a
    regular expression.  It defaults to ``sep_regex`` when that is one plain
    character.
    """
    if sep_chars is None and len(sep_regex) == 1:
        sep_chars = sep_regex
    if sep_chars is None and sep_regex in _CHAR_CLASSES:
        sep_chars = _CHAR_CLASSES[sep_regex]
    if sep_chars is not None:
        stripped = F.rtrim(col, F.lit(sep_chars))
    else:
        stripped = F.regexp_replace(col, f"(?:{sep_regex})+\\z", "")
    return (F.when(col == "", F.array(F.lit("")))
            .when(stripped == "", _empty_array())
            .otherwise(F.split(stripped, sep_regex, -1)))


def split_first(col: Column, sep: str = "\t") -> tuple[Column, Column]:
    """Split at the first literal ``sep``: (key, value); no separator gives value ''."""
    parts = F.split(col, _quote(sep), 2)
    return parts.getItem(0), F.coalesce(F.get(parts, 1), F.lit(""))


def tokens(col: Column, pattern: str = WHITESPACE_TOKEN) -> Column:
    """All non-overlapping matches of ``pattern`` in ``col`` (group 0), left to right."""
    return F.regexp_extract_all(col, F.lit(pattern), 0)


def parse_long_strict(col: Column) -> Column:
    """``Long.parseLong`` rules: optional sign then ASCII digits, within 64 bits.

    Anything else (blanks, decimal points, overflow) gives null instead of failing.
    """
    return F.when(col.rlike(r"^[+-]?[0-9]+\z"), col.try_cast("bigint"))


# Decimal floating-point literal as accepted by Double.parseDouble: optional
# blanks (chars up to U+0020) around an optional sign and either NaN, Infinity
# or digits with an optional fraction and exponent and an optional type suffix.
_DOUBLE_LITERAL = (r"^[\x00-\x20]*[+-]?(?:NaN|Infinity|"
                   r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*\z")


def parse_double_literal(col: Column) -> Column:
    """Parse a decimal floating-point literal; null when ``col`` is not one."""
    body = F.regexp_replace(F.regexp_replace(col, r"^[\x00-\x20]+|[\x00-\x20]+\z", ""),
                            r"[fFdD]\z", "")
    return F.when(col.rlike(_DOUBLE_LITERAL), body.try_cast("double"))


def _quote(literal: str) -> str:
    """Regex that matches ``literal`` exactly."""
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in literal)


def quote_literal(literal: str) -> str:
    """Public form of the literal-to-regex quoting used for separators."""
    return _quote(literal)
