"""Merkle-tree fingerprints of texts.

A text is a tree: sections of ``SECTION`` paragraphs, paragraphs (lines), and
in each paragraph leaves that end with a sentence or after ``LEAF``
characters.  Every node's digest covers its children's, so equal roots mean
equal texts, and an edit changes only the branches above it.

A fingerprint is written as ``root;section:leaf.leaf,leaf;section:...``:
semicolons part sections, commas paragraphs and dots leaves.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECTION = 8
LEAF = 64
_LEAVES = "[^.!?]{1,%d}+[.!?]*+|[.!?]++" % LEAF


def _short(digest: Column) -> Column:
    """The first 64 bits of a digest in 11 characters."""
    return F.substring(F.base64(F.unhex(F.substring(digest, 1, 16))), 1, 11)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; the empty text has one paragraph without leaves."""
    digests = lambda p: F.transform(F.regexp_extract_all(p, F.lit(_LEAVES), F.lit(0)), F.md5)
    paragraph = lambda d: F.struct(
        F.md5(F.array_join(d, "")).alias("digest"),
        F.array_join(F.transform(d, _short), ".").alias("leaves"))
    paragraphs = F.transform(F.transform(F.split(text, "\n", -1), digests), paragraph)

    def sections(ps: Column) -> Column:
        def section(i: Column) -> Column:
            own = F.slice(ps, i * SECTION + 1, F.lit(SECTION))
            return F.struct(F.md5(F.array_join(own["digest"], "")).alias("digest"),
                            F.array_join(own["leaves"], ",").alias("leaves"))
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(ps) - 1) / SECTION).cast("int")), section)

    def written(ss: Column) -> Column:
        branch = F.transform(ss, lambda s: F.concat(F.substring(s["digest"], 1, 8), F.lit(":"), s["leaves"]))
        return F.concat_ws(";", F.md5(F.array_join(ss["digest"], "")), F.array_join(branch, ";"))

    # One-element arrays name a value once, so that no level is computed again.
    named = lambda value, use: F.transform(F.array(value), use)[0]
    return named(paragraphs, lambda ps: named(sections(ps), written))


def leaves(mark: Column) -> Column:
    """The different leaf digests of a fingerprint."""
    sections = F.slice(F.split(mark, ";"), F.lit(2), F.length(mark))
    listed = F.flatten(F.transform(sections, lambda s: F.split(F.substring_index(s, ":", -1), "[,.]")))
    return F.array_distinct(F.filter(listed, lambda x: x != ""))


def likeness(a: Column, b: Column) -> Column:
    """Twice the common leaves over all leaves of both; 1 for equal roots, 0 if only one has leaves."""
    both = F.transform(F.array(F.struct(leaves(a).alias("a"), leaves(b).alias("b"))), lambda x: F.when(
        F.size(x["a"]) + F.size(x["b"]) == 0, F.lit(0.0)).otherwise(
        2.0 * F.size(F.array_intersect(x["a"], x["b"])) / (F.size(x["a"]) + F.size(x["b"]))))[0]
    return F.when(F.substring_index(a, ";", 1) == F.substring_index(b, ";", 1), F.lit(1.0)).otherwise(both)


def changed_sections(a: Column, b: Column) -> Column:
    """Numbers (from 0) of the sections of ``a`` whose branch differs from that of ``b``."""
    branch = lambda mark: F.transform(F.split(mark, ";"), lambda s: F.substring_index(s, ":", 1))
    pairs = F.transform(branch(a), lambda s, i: F.when(~s.eqNullSafe(F.get(branch(b), i)), i - 1))
    return F.filter(pairs, lambda i: i >= 0)

