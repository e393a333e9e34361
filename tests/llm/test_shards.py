"""Shards against a search over all capacities, on texts made up for the test."""

from __future__ import annotations

import random
import zlib

import pytest

from martflow.llm import shards


def _smallest(sizes, count):
    for capacity in range(max(sizes), sum(sizes) + 1):
        used, left = 1, capacity
        for s in sizes:
            if s > left:
                used, left = used + 1, capacity
            left -= s
        if used <= count:
            return capacity


@pytest.mark.parametrize("seed", range(3))
def test_capacity_is_smallest(spark, seed, monkeypatch):
    monkeypatch.setattr(shards, "RANGE_BITS", 3)  # so that ranges must be counted again
    draw = random.Random(seed)
    rows = sorted({draw.getrandbits(64) - 2**63: draw.choice([1, 5, 30, 200]) for _ in range(60)}.items())
    cuts = shards.cut_points(spark.createDataFrame(rows, "key long, size long"), 5)
    sizes = [0] * 5
    for key, size in rows:
        sizes[sum(key >= c for c in cuts)] += size
    assert max(sizes) == _smallest([s for _, s in rows], 5)


def test_odd_rows(spark):
    texts = ["same text"] * 40 + [None, None, "", "é", "x" * 5000] + [f"text {i}" for i in range(50)]
    docs = spark.createDataFrame([(i, t, 7, 8) for i, t in enumerate(texts)], "doc_id long, text string, size int, shard int")
    out = shards.balanced_shards(docs, 4).collect()
    assert sorted(r.doc_id for r in out) == list(range(len(texts)))
    for r in out:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
    assert len({r.shard for r in out if r.doc_id < 40}) == 1
    for s in {r.shard for r in out}:
        assert sorted(r.slot for r in out if r.shard == s) == list(range(sum(r.shard == s for r in out)))


def test_empty_table(spark):
    assert shards.balanced_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0
