"""Phrase mining against counting every phrase of small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from recordflow.llm import phrases


def counted(rows, longest, least, covered, top):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, size = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            size[lang] += len(words)
            for m in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + m]) for i in range(len(words) - m + 1))
    found = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q[i:j] for q, b in frequent.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                  if j - i < len(q) and 100 * b >= covered * frequent[q[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, rank, text.decode(), -a, left, right, size[lang], -score)
                  for rank, (score, a, text, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("shard_words, longest", [(200, 4), (10 ** 6, 5)])
def test_phrases_equal_plain_counting(spark, shard_words, longest):
    rng = random.Random(1)
    words = ["A", "b", "the", "c.", "d\t", "é!", "\n", " ", ",x", "a", "\xa0", "\x00"]
    rows = [(rng.choice(["en", "de", None]), " ".join(rng.choice(words) for _ in range(rng.randrange(60))), 1)
            for _ in range(200)]
    rows += [("en", None, 2), ("en", "", 2), (None, "a a a a a", 2), ("xx", "a b c " * 20, 3), ("yy", None, 3)]
    docs = spark.createDataFrame(rows, "lang string, text string, place long").repartition(3)
    found = phrases.mine_phrases(docs, longest, 5, 80, 40, shard_words)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == counted([r[:2] for r in rows], longest, 5, 80, 40)


def test_long_texts_are_cut_between_pieces(spark, monkeypatch):
    text = "one two three. " * 150_000
    found = phrases.mine_phrases(spark.createDataFrame([("en", text)], "lang string, text string"))
    assert [tuple(r) for r in found.collect()] == [("en", 1, "one two three", *[150_000] * 3, 450_000, 1_000_000)]


def test_no_texts_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_phrases_are_counted_in_groups(spark, monkeypatch):
    monkeypatch.setattr(phrases, "GROUP", 50)
    rng = random.Random(2)
    rows = [("en", " ".join(rng.choice("abcdefgh") for _ in range(40))) for _ in range(60)]
    found = phrases.mine_phrases(spark.createDataFrame(rows, "lang string, text string").repartition(2), 4, 5, 80, 90, 300)
    assert sorted(map(tuple, found.collect())) == counted(rows, 4, 5, 80, 90)


def test_each_frequent_phrase_is_one_row_however_many_shards(spark, monkeypatch):
    made, stored = {}, phrases.stored

    def counted_rows(df, name):
        table = stored(df, name)
        made[name] = table.count()
        return table

    monkeypatch.setattr(phrases, "stored", counted_rows)
    rng = random.Random(3)
    docs = spark.createDataFrame([("en", " ".join(rng.choice("abcdefgh") for _ in range(40))) for _ in range(100)],
                                 "lang string, text string").coalesce(1)
    sizes = []
    for shard_words in (10 ** 6, 200):
        made.clear()
        phrases.mine_phrases(docs, 4, 5, 80, 90, shard_words)
        sizes.append((made.pop("phrase-index"), made.pop("phrase-words"), dict(made)))
    assert sizes[0][0] == 1 and sizes[1][0] > 10
    assert sizes[0][2] == sizes[1][2] and all(sizes[0][2].values())


def test_a_full_table_of_frequent_phrases_changes_no_result(spark, monkeypatch):
    monkeypatch.setattr(phrases, "TABLE_BITS", 6)
    rng = random.Random(4)
    rows = [("en", " ".join(rng.choice("abcdefghij") for _ in range(40))) for _ in range(60)]
    found = phrases.mine_phrases(spark.createDataFrame(rows, "lang string, text string").repartition(2), 5, 3, 80, 90, 300)
    assert sorted(map(tuple, found.collect())) == counted(rows, 5, 3, 80, 90)


def test_counts_travel_packed():
    rng = np.random.default_rng(1)
    n = 20_000
    rows = np.stack([np.cumsum(rng.integers(1, 100, n)) + (3 << phrases.PLACE_BITS), rng.geometric(0.8, n),
                     np.sort(rng.integers(0, 1 << 28, 500)[rng.integers(0, 500, n)]), rng.integers(0, 1 << 28, 9000)[rng.integers(0, 9000, n)]])
    packed = phrases.pack_counts(rows)
    assert (phrases.unpack_counts(packed, n) == rows).all()
    assert len(packed) < 8 * n


def test_counts_of_a_group_are_in_order_of_the_first_word(spark, monkeypatch):
    # Only then do they pack well, as most of what a large corpus shuffles are these counts.
    seen, frequent_phrases = [], phrases._frequent_phrases

    def look(counts, length, least):
        seen.extend((length, phrases.unpack_counts(r.packed, r["size"], length + 1)) for r in counts.collect())
        return frequent_phrases(counts, length, least)

    monkeypatch.setattr(phrases, "_frequent_phrases", look)
    monkeypatch.setattr(phrases, "GROUP", 500)
    rng = random.Random(5)
    docs = spark.createDataFrame([("en", " ".join(rng.choice("abcdefghijkl") for _ in range(40))) for _ in range(60)],
                                 "lang string, text string").coalesce(1)
    phrases.mine_phrases(docs, 3, 3, 80, 90, 600)
    assert {length for length, _ in seen} == {2, 3} and len(seen) > 20
    for _, rows in seen:
        assert (np.diff(rows[0]) >= 0).all()
        # A shard's words are numbered one after the other.
        assert (rows[:-1] % (1 << phrases.PLACE_BITS) < 2 + 12).all()


def test_suffixes_are_in_order():
    words = np.random.default_rng(0).integers(0, 4, 500)
    order = phrases.suffix_order(words, 6)
    padded = np.append(words, [-1] * 6).tolist()
    keys = [padded[i:i + 6] for i in order]
    assert sorted(order) == list(range(500)) and keys == sorted(keys)
