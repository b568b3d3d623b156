"""Find and redact personal data: generators propose, boosted trees choose.

For each kind of personal data a strict pattern gives spans that are always
kept if they pass the kind's rule (octets, Luhn sum, digit counts).  Looser
patterns propose further spans: card numbers of other lengths, phone numbers
without a country code, mail addresses written with ``(at)``.  Boosted trees
over yes/no features of a span's format and context score the proposals, and
those above a threshold calibrated for their kind are added unless they
overlap a kept span.

All text work is column expressions.  The trees are fitted on how often each
combination of features occurs among the strict matches, a table of bounded
size, with the kind's rule as the label.  A match that fails its rule but may
be personal data of another format or kind has no label.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm.common import fold_of, stored, text_of

KINDS = ("email", "ip", "card", "phone")
# Possessive forms of [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+ and the like: the same matches without
# deep recursion.  A match starts where a run of its characters starts, or where the last match ended.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "card": r"(?<![0-9])[0-9]{4}[\x20-]?[0-9]{6}[\x20-]?[0-9]{4,5}(?![0-9])",
    "phone": r"(?<![0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
}
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_CONTEXT = "(?i)(?:mail|write|contact|phone|tel|call|mobile|fax|card|visa|pay|server|host|address)[^\\n]*$"
#: Characters before a span that count as its context.
BEFORE = 24


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _rule(kind: str, value: Column) -> Column:
    """What a strict match must meet to be kept."""
    digits = _digits(value)
    if kind == "ip":
        return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


#: Yes/no questions about a span: its text and what stands before and after it.  They ask for what a kind's
#: strict and looser formats have in common, since only strict matches have labels.
FEATURES: tuple[tuple[str, Callable[[Column, Column, Column], Column]], ...] = (
    ("has an at sign", lambda v, b, a: v.rlike(r"@|[(\[]at[)\]]")),
    ("passes the Luhn sum", lambda v, b, a: F.length(_digits(v)).between(14, 19) & _luhn(_digits(v))),
    ("four small numbers", lambda v, b, a: v.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")),
    ("8 to 13 digits", lambda v, b, a: F.length(_digits(v)).between(8, 13)),
    ("14 to 19 digits", lambda v, b, a: F.length(_digits(v)).between(14, 19)),
    ("ends in three, three and four digits",
     lambda v, b, a: v.rlike(r"(?:^|[^0-9])[0-9]{3}[)\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}$")),
    ("grouped digits", lambda v, b, a: v.rlike(r"[0-9][\x20().-]+[0-9]")),
    ("telling word before", lambda v, b, a: b.rlike(_CONTEXT)),
    ("stands alone", lambda v, b, a: ~b.rlike(r"[\w.-]$") & ~a.rlike(r"^\w")),
)


#: Typical right and wrong matches of the kinds with looser formats.  They count as ``PRIOR`` matches each, with and
#: without a telling word, so that small inputs and rare kinds are judged as well; many matches outweigh them.
TYPICAL = (
    ("email", True, ("has an at sign",)),
    ("card", True, ("passes the Luhn sum", "14 to 19 digits")),
    ("card", True, ("passes the Luhn sum", "14 to 19 digits", "grouped digits")),
    ("card", False, ("14 to 19 digits",)),
    ("card", False, ("14 to 19 digits", "grouped digits")),
    ("card", False, ("8 to 13 digits",)),
    ("card", False, ("8 to 13 digits", "grouped digits")),
    ("card", False, ()),
    ("phone", True, ("8 to 13 digits", "ends in three, three and four digits", "grouped digits")),
)
PRIOR = 20


def _typical() -> list[tuple[int, int, int, int]]:
    """The typical matches as (rank, features, wrong, right)."""
    bit = {name: 1 << i for i, (name, _) in enumerate(FEATURES)}
    return [(KINDS.index(kind), sum(bit[n] for n in (*names, *more)), PRIOR * (not right), PRIOR * right)
            for kind, right, names in TYPICAL for more in (("stands alone",), ("stands alone", "telling word before"))]


def _matches(text: Column, kind: str, pattern: str, strict: bool) -> Column:
    """All matches as an array of (rank, kind, start, end, strict, valid, features)."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    empty = F.array().cast("array<struct<start:int,end:int,value:string,before:string,after:string>>")

    def place(done: Column, pair: Column) -> Column:
        start = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + F.length(pair["gap"])
        return F.concat(done, F.array(F.struct(
            start.cast("int").alias("start"), (start + F.length(pair["value"])).cast("int").alias("end"),
            pair["value"].alias("value"), F.right(pair["gap"], F.lit(BEFORE)).alias("before"),
            pair["after"].alias("after"))))

    pairs = F.transform(found, lambda v, i: F.struct(
        v.alias("value"), F.get(between, i).alias("gap"), F.left(F.get(between, i + 1), F.lit(1)).alias("after")))
    spans = F.aggregate(pairs, empty, place)

    def described(s: Column) -> Column:
        bits = sum((ask(s["value"], s["before"], s["after"]).cast("int") * (1 << i)
                    for i, (_, ask) in enumerate(FEATURES)), F.lit(0))
        return F.struct(F.lit(KINDS.index(kind)).alias("rank"), s["start"].alias("start"), s["end"].alias("end"),
                        F.lit(strict).alias("strict"), (F.lit(strict) & _rule(kind, s["value"])).alias("valid"),
                        bits.alias("features"))
    return F.transform(spans, described)


def candidates(text: Column) -> Column:
    """Every proposed span of a text, by kind and start."""
    found = [_matches(text, k, p, True) for k, p in STRICT.items()] + [_matches(text, k, p, False) for k, p in LOOSE.items()]
    none = F.array().cast("array<struct<rank:int,start:int,end:int,strict:boolean,valid:boolean,features:int>>")
    return F.when(text.rlike(r"[0-9@]|[(\[]at[)\]]"), F.array_sort(F.concat(*found))).otherwise(none)


class BoostedTrees:
    """Trees of two questions each, fitted to counts by feature combination."""

    def __init__(self) -> None:
        self.base = 0.0
        self.trees: list[tuple[int, int, int, list[float]]] = []  # root, question if no, question if yes, four leaves
        self.thresholds = dict.fromkeys(range(len(KINDS)), float("inf"))

    def value(self, features: np.ndarray) -> np.ndarray:
        out = np.full(len(features), self.base)
        for root, no, yes, leaf in self.trees:
            r = features >> root & 1
            out += np.array(leaf)[2 * r + (features >> np.where(r, yes, no) & 1)]
        return out

    def fit(self, features: np.ndarray, bad: np.ndarray, good: np.ndarray, rounds: int = 30, rate: float = 0.4) -> None:
        bits = features[:, None] >> np.arange(len(FEATURES)) & 1
        self.base = float(np.log((good.sum() + 1) / (bad.sum() + 1)))
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-self.value(features)))
            slope, weight = good - (good + bad) * p, (good + bad) * p * (1 - p)

            def best(rows: np.ndarray) -> tuple[float, int, list[float]]:
                options = []
                for q in range(bits.shape[1]):
                    sides = [rows & (bits[:, q] == v) for v in (0, 1)]
                    g, h = [slope[s].sum() for s in sides], [weight[s].sum() + 1 for s in sides]
                    options.append((sum(x * x / y for x, y in zip(g, h)), q, [rate * x / y for x, y in zip(g, h)]))
                return max(options, key=lambda o: o[0])

            splits = []
            for root in range(bits.shape[1]):
                no, yes = best(bits[:, root] == 0), best(bits[:, root] == 1)
                splits.append((no[0] + yes[0], root, no[1], yes[1], no[2] + yes[2]))
            self.trees.append(max(splits, key=lambda s: s[0])[1:])

    def column(self, features: Column) -> Column:
        """The score of a feature combination: a literal table, one entry for each."""
        table = self.value(np.arange(1 << len(FEATURES)))
        return F.element_at(F.array(*map(F.lit, table.round(4).tolist())), features + 1)


def _labelled(found: Column) -> Column:
    """The strict matches that are valid, and those that are surely wrong.

    Not sure are parts of a valid span and what a looser pattern proposes,
    except for card numbers with a wrong Luhn sum.
    """
    luhn = 1 << [name for name, _ in FEATURES].index("passes the Luhn sum")

    def unsure(s: Column, o: Column) -> Column:
        wrong = (o["rank"] == KINDS.index("card")) & (o["features"].bitwiseAND(luhn) == 0)
        return (o["valid"] | ~wrong) & (o["start"] < s["end"]) & (s["start"] < o["end"])

    firm = F.filter(found, lambda s: s["valid"] | ~s["strict"])
    return F.transform(F.array(F.struct(found.alias("all"), firm.alias("firm"))), lambda x: F.filter(
        x["all"], lambda s: s["strict"] & (s["valid"] | ~F.exists(x["firm"], lambda o: unsure(s, o)))))[0]


def train(spans: DataFrame, precision: float = 0.98) -> BoostedTrees:
    """Fit the trees on the strict matches in ``spans`` (``doc_id``, ``found``) that have a label.

    A kind's threshold is the lowest score at which its matches outside the
    training folds, and the typical ones, are valid with the given ``precision``.
    """
    rows = (spans.select(fold_of(F.col("doc_id")).alias("fold"), F.explode(_labelled(F.col("found"))).alias("s"))
            .groupBy("fold", "s.rank", "s.features").agg(F.count_if(~F.col("s.valid")), F.count_if("s.valid")).collect())
    rows += [(fold, *typical) for fold in (0, 1) for typical in _typical()]
    table, trees = np.array(rows, np.int64), BoostedTrees()
    fitted = table[table[:, 0] != 1]
    trees.fit(fitted[:, 2], fitted[:, 3].astype(float), fitted[:, 4].astype(float))
    for rank in trees.thresholds:
        held = table[(table[:, 0] == 1) & (table[:, 1] == rank)]
        score = trees.value(held[:, 2]).round(4)  # as in the table of scores
        for t in sorted(set(score.tolist())):
            bad, good = held[score >= t][:, 3:].sum(0)
            if good >= precision * (bad + good) and t > 0:
                trees.thresholds[rank] = t
                break
    return trees


def selected(found: Column, trees: BoostedTrees) -> Column:
    """The valid strict spans, and the proposals above their threshold that overlap none of them."""
    limits = F.array(*(F.lit(float(min(t, 1e9))) for t in trees.thresholds.values()))
    base = F.filter(found, lambda s: s["valid"])
    more = F.filter(found, lambda s: ~s["strict"] & (trees.column(s["features"]) >= F.element_at(limits, s["rank"] + 1))
                    & ~F.exists(found, lambda o: o["valid"] & (o["start"] < s["end"]) & (s["start"] < o["end"])))
    return F.array_sort(F.concat(base, more))


def _written(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every whole text; a null text counts as empty.

    Returns ``doc_id``, the number of strict spans of each kind, ``base`` and
    ``spans``: the strict and all spans, written ``kind:start:end`` with
    positions in code points, the end exclusive.
    """
    spans = stored(docs.select("doc_id", candidates(text_of(docs)).alias("found")), "spans")
    trees = train(spans)
    base = F.filter("found", lambda s: s["valid"])

    def count(rank: int) -> Column:
        # The function takes the span alone: as a second argument Spark would pass the span's place in the array.
        return F.size(F.filter("found", lambda s: s["valid"] & (s["rank"] == rank))).cast("long")

    counts = [count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return spans.select("doc_id", *counts, _written(base).alias("base"), _written(selected(F.col("found"), trees)).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """Replace every span of personal data by its kind in angle brackets; all columns stay.

    Of overlapping spans the first is replaced and the rest of the other is
    removed with it.  A null text stays null.
    """
    spans = stored(docs.select("doc_id", candidates(text_of(docs)).alias("found")), "spans")
    trees = train(spans)
    names = F.array(*(F.lit(f"<{k}>") for k in KINDS))
    chosen = F.array_sort(F.transform(selected(candidates(text_of(docs)), trees), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["rank"].alias("rank"))))

    def rewritten(text: Column, spans: Column) -> Column:
        def piece(s: Column, i: Column) -> Column:
            # What earlier spans cover ends at the furthest of their ends.
            done = F.coalesce(F.array_max(F.slice(spans, F.lit(1), i)["end"]), F.lit(0))
            gap = F.substring(text, done + 1, F.greatest(s["start"] - done, F.lit(0)))
            return F.when(s["start"] < done, F.lit("")).otherwise(F.concat(gap, F.element_at(names, s["rank"] + 1)))
        return F.concat(F.array_join(F.transform(spans, piece), ""),
                        F.substring(text, F.array_max(spans["end"]) + 1, F.length(text)))

    text = F.transform(F.array(F.struct(docs["text"].cast("string").alias("text"), chosen.alias("spans"))), lambda x: F.when(
        F.size(x["spans"]) > 0, rewritten(x["text"], x["spans"])).otherwise(x["text"]))[0]
    return docs.withColumn("text", text)
