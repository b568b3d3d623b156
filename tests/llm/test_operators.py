"""Corpus operators against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordflow.llm import (
    boilerplate,
    fingerprints,
    language,
    near,
    packing,
    personal,
    repeats,
    toxicity,
    vectors,
)
from recordflow.llm.common import tokenizer_json

ODD_TEXTS = [None, "", "   ", "\n\n", "One line.", "One line.", "é́ ΑΣ 漢字 <|endoftext|>x", "word " * 3000, "\x00\x1c a"]


def test_packing_places_every_piece_once(documents):
    texts = ODD_TEXTS + ["some more words here " * n for n in range(0, 90, 3)]
    pieces = packing.token_pieces(documents(texts), tokenizer_json(), 64, with_ids=True).cache()
    placed = packing.pack(pieces.drop("ids"), ["doc_id", "piece"], 64)
    rows = sorted((r.sequence_id, r.offset, r.length) for r in placed.collect())
    assert len(rows) == pieces.count()
    end = {}
    for sequence, offset, length in rows:
        assert offset == end.get(sequence, 0)
        end[sequence] = offset + length
    assert max(end.values()) <= 64
    assert len(end) <= -(-sum(end.values()) // 64) + 1
    whole = {r.sequence_id: len(r.ids) // 4 for r in packing.sequences(pieces, placed).collect()}
    assert whole == end


def test_plan_handles_any_histogram():
    rng = np.random.default_rng(0)
    for _ in range(100):
        counts = np.bincount(rng.integers(1, 21, rng.integers(0, 60)), minlength=21)
        runs = packing.plan(counts, 20)
        assert set(runs[:, 0]) == set(np.flatnonzero(counts))


def test_site_lines_are_dropped(documents):
    pages = [f"Menu\nText {i}\n Menu \n\n" for i in range(10)] + ["Menu\nalone"] + [None, ""]
    docs = documents(pages, source=["a"] * 10 + ["b", "a", None])
    out = {r.doc_id: r for r in boilerplate.drop_site_lines(docs, max_ratio=0.5).collect()}
    assert out[3].text == "Text 3\n\n" and out[3].n_dropped == 2
    assert (out[10].text, out[11].text, out[12].text) == ("Menu\nalone", None, "")


def test_copies_of_a_page_count_once(documents):
    pages = ["Menu\nA story\nin two lines"] * 8 + [f"Menu\nText {i}" for i in range(12)]
    docs = documents(pages, source=["a"] * 20)
    out = {r.doc_id: r.text for r in boilerplate.drop_site_lines(docs).collect()}
    assert out == {i: t.removeprefix("Menu\n") for i, t in enumerate(pages)}


def test_near_duplicates_equal_brute_force(documents):
    rng = random.Random(5)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        words = [f"w{rng.randrange(10 ** 6)}" for _ in range(120)]
        for edits in (0, 0, 1, 2, 12, 60):
            copy = list(words)
            for at in rng.sample(range(120), edits):
                copy[at] = f"x{rng.randrange(10 ** 6)}"
            texts.append(" ".join(copy))
    found = {r.doc_id: r.class_id for r in near.duplicate_classes(documents(texts)).collect()}

    def cells(text):
        words = re.findall(r"\w+", (text or "").lower())
        return Counter(zip(*(words[i:] for i in range(5)))) if len(words) > 4 else Counter([tuple(words)])
    sets, names = [cells(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (sets[i] & sets[j]).total() >= 0.8 * (sets[i] | sets[j]).total() and names[i] != names[j]:
                low, high = sorted((names[i], names[j]))
                names = [low if n == high else n for n in names]
    assert [found[i] for i in range(len(texts))] == names


def test_personal_data_equals_the_patterns(documents):
    # Made-up contact data, glued together at random.
    parts = ["a@b.c_d@e.f", "x@b@c.d", "é", "1.2.3.4.5", "256.1.1.1", "4111 1111 1111 1111", "4111111111111112",
             "+1 (443) 555-5793", "+12", " ", "\n", ".", "5", "99999999999999999999999"]
    rng = random.Random(4)
    texts = ODD_TEXTS + ["".join(rng.choices(parts, k=9)) for _ in range(300)] + ["7 " * 9000]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def right(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        luhn = sum(d * (1 + i % 2) - 9 * (d * (1 + i % 2) > 9) for i, d in enumerate(reversed(digits)))
        return {"email": True, "ip": kind != "ip" or all(int(x) < 256 for x in value.split(".")),
                "card": 16 <= len(digits) <= 19 and luhn % 10 == 0, "phone": 8 <= len(digits) <= 15}[kind]
    docs = documents(texts)
    for r in personal.find_personal_data(docs).collect():
        expected = [f"{k}:{m.start()}:{m.end()}" for k, p in plain.items()
                    for m in re.finditer(p, texts[r.doc_id] or "") if right(k, m[0])]
        assert r.base == ",".join(expected)
        assert [r[f"n_{k}"] for k in plain] == [sum(s.startswith(f"{k}:") for s in expected) for k in plain]
        assert set(expected) <= set(r.spans.split(",")) | {""}
    clean = {r.doc_id: r.text for r in personal.redact(documents(["Mail a@b.org or 1.2.3.4!", None])).collect()}
    assert clean == {0: "Mail <email> or <ip>!", 1: None}


def test_looser_formats_of_personal_data_are_added(documents):
    # Made-up numbers: the looser formats are more frequent than the strict ones.
    added = {"card": "378282246310005", "phone": "555-123-4567"}
    others = ["card 4111 1111 1111 1111", "4111111111111111", "4111111111111112", "card 4111 1111 1111 1112", "378282246310006",
              "call +1 (443) 555-5793", "+1 443 555 5793", "on 2024-03-01", "call in 1999", "mail a@b.org"]
    texts = [f"Text {i}, {t}, end" for i in range(900) for t in (others[i % 10], *added.values(), others[i * 3 % 10])]
    for r in personal.find_personal_data(documents(texts)).collect():
        for kind, value in added.items():
            at = texts[r.doc_id].find(value)
            assert at < 0 or r.spans == f"{kind}:{at}:{at + len(value)}"
        assert not re.search("2024|1112|1999|0006", texts[r.doc_id]) or r.spans == ""


def test_looser_formats_are_added_in_a_single_document(documents):
    # Made-up contact data.
    text = "Pay with 378282246310005, not 378282246310006, call 555-123-4567 or write to a.b (at) c.org"
    assert personal.redact(documents([text])).first().text == (
        "Pay with <card>, not 378282246310006, call <phone> or write to <email>")


def test_repeats_equal_brute_force(documents):
    rng = random.Random(8)
    shared = "".join(rng.choice("abcdef ") for _ in range(500))
    texts = ODD_TEXTS + [shared[a:a + n] + str(a) * 9 + shared[b:b + n] for a, b, n in
                         [(rng.randrange(300), rng.randrange(300), rng.randrange(80, 260)) for _ in range(40)]]
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 100] for d in data for i in range(len(d) - 99))
    for r in repeats.remove_repeats(documents(texts), 100).collect():
        d = data[r.doc_id]
        cut = {j for i in range(len(d) - 99) if seen[d[i:i + 100]] > 1 for j in range(i, i + 100)}
        assert bytes(r.kept) == bytes(c for i, c in enumerate(d) if i not in cut)
        assert (r.n_bytes, r.n_removed) == (len(d), len(cut))


def test_fingerprints_find_edits(documents, spark):
    texts = ODD_TEXTS + ["\n".join(f"Paragraph {i}. It has two sentences." for i in range(30))]
    marks = {r.doc_id: r.mark for r in documents(texts).select(
        "doc_id", fingerprints.fingerprint(F.coalesce("text", F.lit(""))).alias("mark")).collect()}
    assert marks[4] == marks[5] and marks[0] == marks[1] and len(set(marks.values())) == len(texts) - 2
    changed = texts[-1].replace("Paragraph 9.", "Another 9.")
    a, b = (fingerprints.fingerprint(F.lit(t)) for t in (texts[-1], changed))
    where, alike = spark.range(1).select(fingerprints.changed_sections(a, b), fingerprints.likeness(a, b)).first()
    assert where == [1] and 0.9 < alike < 1


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).round(1).tolist()) for i in range(300)]
    odd = [(300, None), (301, [1.0, None] * 4), (302, [float("nan")] * 8), (303, rows[0][1]), (304, [1e9] * 8)]
    found = vectors.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    whole = [(i, [int(np.floor(256 * x)) for x in v]) for i, v in rows + odd[3:]]
    expected = set()
    for q, x in whole:
        if q % 50 == 0:
            best = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in whole if i != q)[:5]
            expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert {tuple(r) for r in found.collect()} == expected
    # The queries' copies for all parts must not pass through the driver.
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def stored_documents(spark, small):
    return spark.read.parquet(f"{small}/documents.parquet")


def test_languages_of_held_out_documents(stored_documents):
    found = language.identify(stored_documents, *language.train(stored_documents, 40, 1500))
    right = found.join(stored_documents.where("crc32(string(doc_id)) % 3 = 1"), "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_toxicity_of_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    rows = toxicity.score(docs, labels).join(
        labels.where("crc32(string(doc_id)) % 3 = 1"), "doc_id").select("toxic", "score").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == c] for c in (1, 0))
    assert np.mean([a > b for a in toxic for b in clean]) > 0.9


def test_toxicity_of_rare_words(spark):
    # Made-up words: "grolk" stands in 1% of the toxic training texts, "mirva" in as many ordinary ones.
    rng = random.Random(6)
    plain = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(plain, k=30) + ["vexil"] * (i % 2) * (i % 20 > 1)) for i in range(3000)]
    texts = [f"{t} grolk" if i % 200 in (1, 61) else f"{t} mirva" if i % 200 in (0, 60) else t for i, t in enumerate(texts)]
    new = [" ".join(plain[:20] + [w]) for w in ("grolk", "mirva", "unseen")]
    docs = spark.createDataFrame(list(enumerate(texts + new)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(3000)], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in toxicity.score(docs, labels).collect()}
    assert found[3000] > found[3002] + 0.1 and found[3002] >= found[3001]


def test_toxicity_of_odd_rows(spark):
    # Made-up words; both classes have texts outside the held-out fold.
    texts = [(i, "kind words for all" if i % 2 else "vexil grolk for all") for i in range(40)]
    odd = [(50, None), (50, None), (None, ""), (None, "vexil grolk"), (51, "all " * 50_000)]
    docs = spark.createDataFrame(texts + odd, "doc_id long, text string").withColumn("toxic", F.lit("x")).withColumn("chunk", F.lit(1))
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(40)] + [(None, 1), (50, None)], "doc_id long, toxic int")
    found = toxicity.score(docs, labels).collect()
    assert Counter(r.doc_id for r in found) == Counter(i for i, _ in texts + odd)
    assert all(0 <= r.score <= 1 for r in found)
    empty, toxic = sorted(r.score for r in found if r.doc_id is None)
    assert toxic > empty


def test_vectors_without_id_or_components(spark):
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (None, [9.0, 9.0]), (3, None), (4, []), (5, [2.0, 2.0])]
    found = vectors.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, scale=1)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 5, 6)]


def test_repeats_of_texts_without_ids_of_their_own(spark):
    shared, single = "".join(chr(97 + i * i % 23) for i in range(300)), "".join(chr(65 + i * 7 % 26 + i // 26 % 6) for i in range(300))
    rows = [(1, shared), (1, single), (None, shared), (2, "short"), (2, "short")]
    cut = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed) for r in cut) == Counter(
        [(1, 300, 300), (1, 300, 0), (None, 300, 300), (2, 5, 0), (2, 5, 0)])


def test_numbers_and_signs_are_no_language(documents):
    texts = ["the cat sat on the mat " * 5, "le chat est sur la table " * 5, "½ ² ①", "12 _ 5", "漢" * 30, None]
    docs = documents(texts, lang=["en", "fr", None, None, None, None])
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, *language.train(docs)).collect()}
    assert [found[i] for i in (2, 3, 5)] == ["und"] * 3
    parts = list(language._parts(("漢" * 30).encode()))
    assert "".join(p.decode() for p in parts) == "漢" * 30 and max(map(len, parts)) <= language.SPAN
