"""Removed passages against a search over all windows, on texts made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from martflow.llm.passages import without_repeated_passages


def _plain(texts, window):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for s in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][s : s + window]), i)
    out = {}
    for i, own in words.items():
        gone = {s + k for s in range(len(own) - window + 1) if first[tuple(own[s : s + window])] < i for k in range(window)}
        out[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    return out


@pytest.mark.parametrize("window", [5, 12, 50])
def test_equals_plain_search(spark, window):
    draw = random.Random(window)
    text = lambda n, kinds=40: [f"w{draw.randrange(kinds)}" for _ in range(n)]
    shared = [text(window + k) for k in (0, 1, 7, 3 * window)]
    texts = {i: " ".join(text(draw.randrange(90)) + draw.choice([*shared, []]) + text(draw.randrange(9))) for i in range(60)}
    texts |= {60: None, 61: "", 62: "a " * 3 * window, 63: "a\n" * 4 * window, 64: texts[3], 65: texts[3] + " é", 66: " ".join(shared[0]), 67: " ".join(shared[0][:-1])}
    docs = spark.createDataFrame([(t, i, 1) for i, t in texts.items()], "text string, doc_id long, start int").repartition(5)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in without_repeated_passages(docs, window).collect()}
    assert found == _plain(texts, window)


def test_no_id_keeps_all_words(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (None, None)], "doc_id long, text string")
    found = without_repeated_passages(docs, 4).collect()
    assert sorted((r.n_words, r.n_removed) for r in found) == [(0, 0), (6, 0), (6, 0)]


def test_different_texts_with_one_id(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "x y z a b c d e f"), (2, "x y"), (2, "x y")], "doc_id long, text string")
    found = without_repeated_passages(docs, 4).collect()
    assert sorted((r.n_words, r.n_removed) for r in found) == [(2, 0), (2, 0), (6, 0), (9, 6)]


def test_empty_table(spark):
    assert without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
