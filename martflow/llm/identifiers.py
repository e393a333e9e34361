"""Personal identifiers in text: e-mail and IP addresses, card and phone numbers.

They are searched twice: in the text as it is, and in a normal form in which disguises are
undone (lookalike letters, spelled digits, "name (at) site (dot) com"). Every character of the
normal form remembers which characters of the text it stands for, so what is found there is
reported, and can be masked, at its place in the text.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Digits as words: English, German, French, Spanish.
DIGIT_WORDS = {
    "zero": 0, "one": 1, "two": 2, "three": 3, "four": 4, "five": 5, "six": 6, "seven": 7, "eight": 8, "nine": 9,
    "null": 0, "eins": 1, "zwei": 2, "drei": 3, "vier": 4, "fünf": 5, "sechs": 6, "sieben": 7, "acht": 8, "neun": 9,
    "zéro": 0, "un": 1, "deux": 2, "trois": 3, "quatre": 4, "cinq": 5, "sept": 7, "huit": 8, "neuf": 9,
    "cero": 0, "uno": 1, "dos": 2, "tres": 3, "cuatro": 4, "cinco": 5, "seis": 6, "siete": 7, "ocho": 8, "nueve": 9,
}
# Cyrillic and Greek letters that look like the Latin letters below them; dashes and spaces.
LOOKALIKES = str.maketrans(
    "авеікмнорсѕтухјԁԛԝАВЕІКМНОРСЅТУХЈαενορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ‐‑‒–—−   ",
    "abeikmhopcstyxjdqwABEIKMHOPCSTYXJaevoptuxABEZHIKMNOPTYX------   ",
)
# Other forms of s and i, which expressions that ignore case take for these letters.
LOOKALIKES |= str.maketrans("ſıİ", "siI")
# Full-width forms and styled mathematical letters and digits stand for one plain character each.
LOOKALIKES |= {c: n for c in (*range(0xFF01, 0xFF5F), *range(0x1D400, 0x1D800)) if len(n := unicodedata.normalize("NFKC", chr(c))) == 1 and n.isascii()}

_OPEN, _CLOSE = r"\s*[\[({<]\s*", r"\s*[\])}>]\s*"
_DIGIT = "(?:" + "|".join(DIGIT_WORDS) + ")"
_DOT = rf"(?:{_OPEN}(?:dot|\.){_CLOSE}|\s+dot\s+)"
REWRITES = re.compile(
    rf"(?P<at>{_OPEN}(?:at|@){_CLOSE}|\s+at\s+(?=[a-z0-9-]+{_DOT}[a-z0-9]))"
    rf"|(?P<dot>{_DOT})|(?P<plus>\bplus\s+(?=[0-9]|{_DIGIT}\b))|(?P<digit>\b{_DIGIT}\b)|(?P<hidden>[­​-‍⁠﻿])",
    re.IGNORECASE,
)
SIGNS = {"at": "@", "dot": ".", "plus": "+", "hidden": ""}
# Python's white space in the syntax of Arrow's expressions, whose own \s is narrower.
_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
_APART = r"[ ().-]+"
#: What a text with a disguise has at least, in the syntax of Arrow's expressions: all that REWRITES
#: changes, but a digit word only beside a digit or another one, as every number found has more digits.
SUSPECT = (
    rf"(?i:[\[({{<]{_SPACE}*(?:at|@|dot|\.){_SPACE}*[\])}}>]|{_SPACE}dot{_SPACE}|\bplus{_SPACE}+(?:[0-9]|{_DIGIT}\b)"
    rf"|[0-9]{_APART}{_DIGIT}\b|\b{_DIGIT}{_APART}(?:[0-9]|{_DIGIT}\b))|[\x{{ad}}\x{{200b}}-\x{{200d}}\x{{2060}}\x{{feff}}]|["
    + "".join(rf"\x{{{c:x}}}" for c in LOOKALIKES)
    + "]"
)


def _luhn(digits: str) -> bool:
    own = [int(d) for d in reversed(digits)]
    return (sum(own[::2]) + sum(2 * d - 9 * (d > 4) for d in own[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Looks from each @ to both sides, so that a long word costs no more than its length."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at)):
            last = domain.end()
            yield start, last
        at = text.find("@", max(at + 1, last))


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the identifiers written openly, by kind, then start."""
    found = [(0, *s) for s in _emails(text)]
    for kind, pattern in ((1, IP), (2, CARD), (3, PHONE)):
        for m in pattern.finditer(text):
            if kind == 1:
                good = all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split(".")))
            else:
                digits = re.sub("[^0-9]", "", m[0])
                good = 16 <= len(digits) <= 19 and _luhn(digits) if kind == 2 else 8 <= len(digits) <= 15
            if good:
                found.append((kind, *m.span()))
    return found


def normal_form(text: str) -> tuple[str, list[int], list[int]]:
    """The text without disguises, and where the source of each of its characters starts and ends."""
    text = text.translate(LOOKALIKES)
    parts, starts, ends, at = [], [], [], 0
    for m in REWRITES.finditer(text):
        sign = str(DIGIT_WORDS[m[0].lower()]) if m.lastgroup == "digit" else SIGNS[m.lastgroup]
        parts += text[at : m.start()], sign
        starts += range(at, m.start())
        ends += range(at + 1, m.start() + 1)
        starts += [m.start()] * len(sign)
        ends += [m.end()] * len(sign)
        at = m.end()
    starts += range(at, len(text))
    ends += range(at + 1, len(text) + 1)
    return "".join((*parts, text[at:])), starts, ends


def disguised_spans(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(kind, start, end) of what only the normal form shows; no span meets a known one of its kind."""
    normal, starts, ends = normal_form(text)
    found = ((k, starts[s], ends[e - 1]) for k, s, e in plain_spans(normal))
    taken: dict[int, list[tuple[int, int]]] = {k: [(s, e) for kind, s, e in known if kind == k] for k in range(len(KINDS))}
    return [(k, s, e) for k, s, e in found if all(e <= a or s >= b for a, b in taken[k])]


def _spans(texts: pa.Array) -> Iterator[list[tuple[int, int, int, bool]]]:
    """(kind, start, end, disguised) for each text, by kind, then start."""
    openly = pc.match_substring_regex(texts, "[@0-9]").to_pylist()
    maybe = pc.match_substring_regex(texts, SUSPECT).to_pylist()
    for k, (a, b) in enumerate(zip(openly, maybe, strict=True)):
        text = texts[k].as_py() if a or b else ""
        known = plain_spans(text) if a else []
        hidden = disguised_spans(text, known) if b else []
        yield sorted([(*s, False) for s in known] + [(*s, True) for s in hidden])


def _span_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "disguised": pa.bool_()}))
    for batch in slices(batches, "text"):
        rows = [[{"kind": KINDS[k], "start": s, "end": e, "disguised": d} for k, s, e, d in own] for own in _spans(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(rows, kind)], ["id", "spans"])


def identifiers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of every document and its `spans`: kind, start, end (exclusive) and disguised.

    Positions count code points. Spans come by kind in the order of KINDS, then by start. Those
    written openly never overlap within their kind; a disguised one is added only where it
    meets none of them. Null and empty texts have no spans.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_span_rows, f"id {kind}, spans array<struct<kind:string,start:int,end:int,disguised:boolean>>").withColumnRenamed("id", id_col)


def masked(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, in which `<kind>` replaces every identifier."""

    def rows(batches):
        for batch in slices(batches, text_col):
            texts = batch.column(text_col)
            out = []
            for text, own in zip(texts, _spans(texts), strict=True):
                text, parts, at = text.as_py(), [], 0
                for start, end, kind in sorted((s, e, k) for k, s, e, _ in own):
                    if start >= at:
                        parts += text[at:start], f"<{KINDS[kind]}>"
                    at = max(at, end)
                out.append("".join((*parts, text[at:])) if own else text)
            yield batch.set_column(batch.schema.get_field_index(text_col), batch.schema.field(text_col), pa.array(out, texts.type))

    return docs.mapInArrow(rows, docs.schema)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_identifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identifiers of all documents: counts and digest of those written openly, and all spans."""
    found = identifiers(spark.read.parquet(f"{base_dir}/documents.parquet"))
    openly = F.filter("spans", lambda s: ~s.disguised)
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}' and not s.disguised)) as long) as n_{k}") for k in KINDS]
    hidden = F.size(F.filter("spans", lambda s: s.disguised)).cast("long")
    return found.select("doc_id", *counts, F.sha2(_joined(openly), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"), hidden.alias("n_disguised"))
