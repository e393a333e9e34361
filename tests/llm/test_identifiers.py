"""Identifiers against plain expressions. All addresses and numbers are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from martflow.llm.identifiers import KINDS, _luhn, disguised_spans, identifiers, masked, plain_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _expected(text):
    for n, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or (kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")))
                or (kind == "card" and 16 <= len(digits) <= 19 and _luhn(digits))
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield n, *m.span()


def test_openly_written_equal_plain_expressions():
    draw = random.Random(5)
    bits = ["@", ".", "-", " ", "+", "a", "b1", "(", ")", "1", "25", "300", "é", "４", "4111111111111111", "+1 (555) 555-0100", "10.0.0.1", "x@y.example"]
    for _ in range(20000):
        text = "".join(draw.choice(bits) for _ in range(draw.randrange(14)))
        assert plain_spans(text) == list(_expected(text)), text


DISGUISED = [
    ("é write to jo (at) site [dot] example now", "email", "jo (at) site [dot] example"),
    ("write jo at site dot example now", "email", "jo at site dot example"),
    ("to jо@sіte.example", "email", "jо@sіte.example"),
    ("from 10 dot 0 dot zero dot 1 today", "ip", "10 dot 0 dot zero dot 1"),
    ("pay " + "four " + "one " * 15 + "now", "card", "four " + "one " * 14 + "one"),
    ("call plus one five five five 5550100!", "phone", "plus one five five five 5550100"),
    ("call ＋１ 555 555 0100!", "phone", "＋１ 555 555 0100"),
    ("call plus 1 555 555 0100!", "phone", "plus 1 555 555 0100"),
    ("call +1 555 five five 5 0100!", "phone", "+1 555 five five 5 0100"),
    ("call +one (555) 555 0100!", "phone", "+one (555) 555 0100"),
    ("call +1 555 010 - zero 5!", "phone", "+1 555 010 - zero 5"),
    ("call +1 555 010 ſix!", "phone", "+1 555 010 ſix"),
    ("pay 4111 1111 1111 111 one now", "card", "4111 1111 1111 111 one"),
    ("write jo\u3000at\u3000site\u3000dot\u3000example now", "email", "jo\u3000at\u3000site\u3000dot\u3000example"),
]


@pytest.mark.parametrize(("text", "kind", "part"), DISGUISED)
def test_disguises_map_back(text, kind, part):
    known = plain_spans(text)
    found = {(KINDS[k], text[s:e]) for k, s, e in disguised_spans(text, known) + known}
    assert (kind, part) in found or (kind == "email" and any(k == kind and p in part for k, p in found))


def test_disguises_in_tables(spark):
    docs = spark.createDataFrame([(i, text) for i, (text, _, _) in enumerate(DISGUISED)], "doc_id long, text string")
    found = {r.doc_id: {(s.kind, s.start, s.end) for s in r.spans} for r in identifiers(docs).collect()}
    hidden = {r.doc_id: r.text for r in masked(docs).collect()}
    for i, (text, kind, _) in enumerate(DISGUISED):
        known = plain_spans(text)
        assert found[i] == {(KINDS[k], s, e) for k, s, e in disguised_spans(text, known) + known}, text
        assert f"<{kind}>" in hidden[i], text


def test_plain_talk_has_no_identifiers():
    assert disguised_spans("Look at example.com, one dot or two dot dot dot. Meet at noon, six of one.", []) == []


def test_tables(spark):
    rows = [(1, None, "a"), (2, "", "b"), (3, "é jo@site.example or jo (at) site (dot) example", None), (4, "1" * 100000, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = {r.doc_id: [(s.kind, s.start, s.end, s.disguised) for s in r.spans] for r in identifiers(docs).collect()}
    assert found == {1: [], 2: [], 3: [("email", 2, 17, False), ("email", 21, 47, True)], 4: []}
    hidden = {r.doc_id: (r.text, r.spans) for r in masked(docs).collect()}
    assert hidden[3] == ("é <email> or <email>", None) and hidden[1] == (None, "a") and hidden[4][0] == "1" * 100000
    assert identifiers(docs.limit(0)).count() == 0 == masked(docs.limit(0)).count()
