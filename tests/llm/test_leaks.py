"""Leaked items against a comparison at every offset, on texts made up for the test."""

from __future__ import annotations

import random
from itertools import combinations

from martflow.llm.leaks import MASKS, RUN, SHARE, leaked_items, without_leaks


def test_two_replaced_words_leave_a_seed():
    for gone in combinations(range(RUN), 2):
        assert any(all(g - s not in m for g in gone) for m in MASKS for s in range(RUN - m[-1]))


def _plain(doc, item):
    doc, item = ((t or "").lower().split() for t in (doc, item))
    run = min(RUN, len(item))
    for s in range(len(item) - run + 1):
        for d in range(len(doc) - run + 1):
            if sum(a == b for a, b in zip(item[s : s + run], doc[d : d + run], strict=True)) >= SHARE * run:
                return True
    return False


def test_equals_plain_comparison(spark):
    draw = random.Random(3)
    text = lambda n: [f"w{draw.randrange(500)}" for _ in range(n)]
    items = {i: text(draw.choice([12, 13, 20, 45])) for i in range(12)}
    docs = {}
    for i in range(120):
        part = list(items[draw.randrange(12)])
        part = part[draw.randrange(4) :] if i % 3 else part[: draw.randrange(5, 14)]
        for _ in range(draw.randrange(5)):
            part[draw.randrange(len(part))] = "other"
        docs[i] = " ".join(text(draw.randrange(30)) + part + text(draw.randrange(30))).title()
    docs |= {200: None, 201: "", 202: "w1", 203: "a " * 50}
    items = {i: " ".join(t) for i, t in items.items()}
    rows = spark.createDataFrame([(i, t, "x") for i, t in docs.items()], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([*items.items(), (99, items[4]), (98, None), (97, "a b")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in leaked_items(rows, bench).collect()}
    plain = {(d, i) for d, t in docs.items() for i, x in items.items() if _plain(t, x)}
    long = {p for p in plain if len(items[p[1]].split()) >= RUN}
    assert found <= plain and long <= found
    assert {r.doc_id for r in without_leaks(rows, bench).collect()} == set(docs) - {d for d, _ in found}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert leaked_items(docs, bench).count() == 0 == leaked_items(one, bench).count()
