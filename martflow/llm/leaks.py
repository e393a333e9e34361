"""Benchmark items that leaked into documents, found even where words were replaced.

Spaced seeds: a mask picks some words of a short span and ignores the others. A seed is the
hash of the picked words, so a replaced word spoils only the seeds that pick it. The masks are
such that a run of 13 words with any two of them replaced keeps at least one seed.

Seeds of documents are first tested against a bitmap of fixed size that holds the benchmark's
seeds; those that pass are joined with them. Around each common seed the words of item and
document are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.bitmap import bitmap_of, held
from martflow.llm.words import mix, slices, words_of

MASKS = ((0, 1, 2, 3, 5, 6), (0, 1, 2, 4, 7, 8))
RUN = 13
SHARE = 0.8


def _seeds(hashes: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """The seed of each start at which the whole mask fits; masks with other gaps differ."""
    count = max(0, len(hashes) - mask[-1])
    total = np.full(count, sum(1 << k for k in mask), np.uint64)
    for k in mask:
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + count]
    return mix(total)


def _seed_rows(run: int, bitmap: np.ndarray | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (seed, id, at, near): near has the words from run before `at` to 2 * run after it,
    with 0 where the text has none. bitmap: only seeds whose bit is set."""

    def rows(batches):
        for batch in slices(batches, "text"):
            found = words_of(batch.column("text"), lower=True)
            owner = np.repeat(np.arange(len(batch)), np.diff(found.first))
            for mask in MASKS:
                seeds = _seeds(found.hashes, mask)
                passed = owner[: len(seeds)] == owner[mask[-1] :]
                if bitmap is not None:
                    passed &= held(bitmap, seeds)
                at = np.flatnonzero(passed)
                if not len(at):
                    continue
                near = at[:, None] + np.arange(-run, 2 * run)
                text, inside = owner[at], np.clip(near, 0, len(found.hashes) - 1)
                words = np.where((near == inside) & (owner[inside] == text[:, None]), found.hashes[inside] | np.uint64(1), np.uint64(0))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(seeds[at].view(np.int64)),
                        batch.column("id").take(pa.array(text)),
                        pa.array(at - found.first[text]),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * 3 * run), pa.array(words.view(np.int64).ravel())),
                    ],
                    ["seed", "id", "at", "near"],
                )

    return rows


def _compared(run: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (id, item, start, same) for common seeds around which enough words agree."""

    def rows(batches):
        for batch in batches:
            near, item = (batch.column(c).flatten().to_numpy().reshape(-1, 3 * run) for c in ("near", "item_near"))
            same = np.cumsum(np.pad((near == item) & (item != 0), ((0, 0), (1, 0))), axis=1)
            same = same[:, run:] - same[:, :-run]
            best = same.argmax(axis=1)
            most = same[np.arange(len(same)), best]
            enough = pa.array(most >= SHARE * np.minimum(run, batch.column("item_words").to_numpy()))
            start = np.maximum(batch.column("at").to_numpy() - run + best, 0)
            out = pa.RecordBatch.from_arrays([batch.column("id"), batch.column("item"), pa.array(start), pa.array(most.astype(np.int32))], ["id", "item", "start", "same"])
            yield out.filter(enough)

    return rows


def leaked_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds a passage.

    A passage is a run of 13 words of the item (all its words, if fewer) of which the document
    has at least 80 % at the same places in a row, ignoring the case of A-Z. Returns the
    document's id, the item's id, `first_word` (where the earliest such run starts) and `same`
    (the most equal words in one run). Of items with equal texts the least id stands for all.
    Items of 7 to 12 words are sure to be found only where none of their words was replaced.
    Items of fewer than 7 words are no evidence and are never found; nor are null texts or
    documents without an id.
    """
    kind, item_kind = (df.schema[c].dataType.simpleString() for df, c in ((docs, id_col), (benchmark, item_col)))
    items = benchmark.groupBy(F.col(item_text_col).alias("text")).agg(F.min(item_col).alias("id"))
    words = items.select("id", F.size(F.array_remove(F.split("text", r"[ \t\n\x0B\f\r]+"), "")).alias("item_words"))
    seeds = items.mapInArrow(_seed_rows(RUN), f"seed long, id {item_kind}, at long, near array<long>")
    item_seeds = seeds.join(words, "id").select("seed", F.col("id").alias("item"), F.col("near").alias("item_near"), "item_words")

    bitmap = bitmap_of(seeds, "seed")
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    hits = texts.mapInArrow(_seed_rows(RUN, bitmap), f"seed long, id {kind}, at long, near array<long>").join(item_seeds, "seed")
    found = hits.drop("seed").mapInArrow(_compared(RUN), f"id {kind}, item {item_kind}, start long, same int")
    return found.groupBy(F.col("id").alias(id_col), F.col("item").alias(item_col)).agg(F.min("start").alias("first_word"), F.max("same").alias("same"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents, with all their columns, that hold no passage of the benchmark."""
    return docs.join(leaked_items(docs, benchmark, id_col).select(id_col).distinct(), id_col, "left_anti")


def documents_with_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pairs of a document and a benchmark item that leaked into it."""
    return leaked_items(*(spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "benchmark")))
