"""Hashed words against plain splitting, on texts made up for the test."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from martflow.llm import words

TEXTS = ["a b  c", None, "", " \t", "été\nÉtÉ a", "abc", "x" * 300 + " b", "A a", "c c b a b a b"]


@pytest.mark.parametrize("piece", [7, 1 << 10])
def test_equal_words_have_equal_hashes(monkeypatch, piece):
    monkeypatch.setattr(words, "PIECE", piece)
    monkeypatch.setattr(words, "_UP", words.powers(words._ODD, piece))
    for lower in (False, True):
        found = words.words_of(pa.array(["skipped", *TEXTS])[1:], lower)
        plain = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in TEXTS]
        if lower:
            plain = [[re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in t] for t in plain]
        assert np.diff(found.first).tolist() == [len(t) for t in plain]
        flat = sum(plain, [])
        seen = dict(zip(flat, found.hashes.tolist(), strict=True))
        assert [seen[w] for w in flat] == found.hashes.tolist() and len(set(seen.values())) == len(seen)


def test_runs_tell_sequences_apart():
    hashes = words.mix(np.random.default_rng(1).integers(0, 3, 400).astype(np.uint64))
    for length in (1, 2, 5, 25, 50, 401):
        found = words.runs(hashes, length).tolist()
        plain = [tuple(hashes[i : i + length].tolist()) for i in range(400 - length + 1)]
        assert len(found) == len(plain)
        assert len(set(zip(found, plain, strict=True))) == len(set(found)) == len(set(plain))


def test_signs_are_words_of_their_own():
    found = words.words_of(pa.array(["Ab!! c%d", None, "!!", "e-mail é"]), lower=True, signs=True)
    parts = [bytes(found.data[a:b]).decode() for a, b in zip(found.starts, found.ends, strict=True)]
    assert parts == ["Ab", "!!", "c", "%", "d", "!!", "e", "-", "mail", "é"]
    assert np.diff(found.first).tolist() == [5, 0, 1, 4] and found.hashes[1] == found.hashes[5]
