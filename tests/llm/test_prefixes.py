"""The prefix trie against a plain walk over small made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from recordflow.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def walked(conversations):
    members, following = defaultdict(list), defaultdict(set)
    for c in sorted(conversations):
        turns = tuple(conversations[c])
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                following[turns[:d - 1]].add(turns[:d])
    leaves, saved, rows = {}, {}, set()
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[q] for q in following[p]) if following[p] else 1
        saved[p] = sum(saved[q] for q in following[p]) + ((len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0)
        ends = ",".join(str(c) for c in members[p] if len(conversations[c]) == len(p))
        rows.add((members[p][0], len(p), members[p[:-1]][0] if p else None, len(members[p]), len(following[p]),
                  leaves[p], saved[p], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_trie_equals_a_walk(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "ENDS_BITS", 3)
    rng = random.Random(4)
    conversations = {}
    for c in range(-20, 150):
        turns = [(rng.choice(["user", "assistant"]), rng.choice(["yes", "é", ""])) for _ in range(rng.randrange(4))]
        long = [("user", str(i)) for i in range(rng.choice([0, 0, 5, 8, 16, 17, 40]))]
        conversations[c] = long + turns if c % 2 else turns + long
    conversations |= {c: [("user", "copy")] * 9 for c in range(200, 300)}
    rows = [(c, t, role or None, text or None, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows += [(None, 0, "user", "no id", "x")]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefixes.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), ids).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == walked(conversations)


def test_turns_go_by_number_with_null_first(spark):
    rows = [(1, 2, "b", "2", ""), (1, None, None, None, ""), (1, 1, "a", "1", ""), (1, 1, "a", "1", "")]
    found = prefixes.prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert {tuple(r) for r in found.collect()} == walked({1: [("", ""), ("a", "1"), ("a", "1"), ("b", "2")]})


def test_no_conversations(spark):
    assert prefixes.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
