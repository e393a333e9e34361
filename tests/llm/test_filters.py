"""The audit of filters against a plain run of all orders, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest

from martflow.llm import transducer
from martflow.llm.filters import interactions

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = ["", None, " \t\n", "É日本語   x y \x1c z", "a" * 30 + " " + "a" * 31 + " " + "a" * 30, "\x0b\x0c$", "日" * 9 + " " + "日" * 8 + "月"]


def test_counts_equal_a_plain_count():
    draw = random.Random(3)
    texts = ODD + ["".join(draw.choice("aAbé語😀 #\n") for _ in range(draw.randrange(80))) for _ in range(300)] + ["ab " * 50_000 + "abc"]
    found = transducer.counts_of(pa.array(texts))
    for k, text in enumerate(t or "" for t in texts):
        words = WORD.findall(text)
        assert tuple(n[k] for n in found) == (len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text)))


def test_equal_hashes_do_not_make_equal_words(monkeypatch):
    real = transducer.words_of
    monkeypatch.setattr(transducer, "words_of", lambda column: real(column)._replace(hashes=real(column).hashes & 1))
    assert transducer.counts_of(pa.array(["one two three two", "one", "longer words than eight bytes longer"])).distinct.tolist() == [3, 1, 5]


def _plain(docs, labels):
    fails, first = {}, {}
    for i, text, _ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    for i, text, part in docs:
        text, words = text or "", WORD.findall(text or "")
        bad = [len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), bool(re.search(r"[#$%&*|]", text)), first[text] < i]
        fails[i] = (part or "", {f for f, b in zip("ABCDE", bad, strict=True) if b})
    out, all_orders = {}, Counter()
    for order in permutations("ABCDE"):
        for part in {p for p, _ in fails.values()}:
            left = {i for i, (p, _) in fails.items() if p == part}
            for step, f in enumerate(order, 1):
                failing = {i for i, (p, bad) in fails.items() if p == part and f in bad}
                removed = left & failing
                left = left - removed
                only = sum(fails[i][1] == {f} for i in failing)
                lost = [sum(labels.get(i, (0, 0))[k] == 1 for i in removed) for k in (0, 1)]
                out[part, "".join(order), step] = [len(left), len(removed), len(failing - removed), only, *lost]
                all_orders[part, f] += len(removed)
    return {k: (*v, all_orders[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_all_orders(spark):
    draw = random.Random(5)
    texts = [" ".join(draw.choice(["word", "Word", "CAPS", "a#b", *(f"w{k}" for k in range(60))]) for _ in range(draw.choice([3, 45, 60, 90]))) for _ in range(60)]
    texts += [" ".join(f"w{k}" for k in range(n)) for n in (49, 50, 51)] + ODD
    docs = [(i, draw.choice(texts), draw.choice(["web", "books", None])) for i in range(400)]
    labels = {i: (draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 400, 2)}
    # Columns named like those that the audit adds must not get in its way.
    rows = spark.createDataFrame([(*d, 7, 8) for d in docs], "doc_id long, text string, source string, fails int, part int")
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] * 2, "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley) for r in interactions(rows, marks).collect()}
    assert found == _plain(docs, labels)


@pytest.mark.parametrize("rows, kept", [([], []), ([(None, None, None), (1, None, None), (1, None, None)], [3, 3, 3])])
def test_no_rows_and_repeated_ids(spark, rows, kept):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = interactions(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    steps = found.where("filter_order = 'CDBEA'").orderBy("step").collect()
    assert [r.kept for r in steps][:3] == kept
    if kept:  # one of three equal texts is the original
        assert [r.removed for r in steps] == [0, 0, 0, 2, 1]
