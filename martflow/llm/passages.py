"""Removal of passages that an earlier document already holds.

Windows are compared level by level. At the first level they have half the length, and a
window of half the length counts only if it is repeated in another document; only those are
extended to twice that length and compared again.

The first level needs few of all half windows: of the half windows inside a full one, the one
with the least hash. Equal full windows agree on it wherever they stand, so no repeat is lost,
while about one word in thirteen sends a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.words import runs, slices, words_of
from martflow.sources.storage import stored

WINDOW = 50


def _over(values: np.ndarray, width: int, least: Callable) -> np.ndarray:
    """`least` (a minimum or maximum) of every `width` consecutive values."""
    done = 1
    while done * 2 <= width:
        values, done = least(values[:-done], values[done:]), done * 2
    return least(values[: len(values) - (width - done)], values[width - done :]) if width > done else values


def _anchors(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (anchor, id): for each full window, the least hash among its half windows."""
    half = (window + 1) // 2
    width = window - half + 1

    def rows(batches):
        for batch in slices(batches, "text"):
            found = words_of(batch.column("text"))
            if len(found.hashes) < window:
                continue
            counts = np.diff(found.first)
            owner = np.repeat(np.arange(len(counts)), counts)
            halves = runs(found.hashes, half)
            least = _over(halves, width, np.minimum)
            least[np.arange(len(least)) + window > found.first[1:][owner[: len(least)]]] = 0  # crosses into the next text
            edge = np.zeros(width - 1, np.uint64)
            chosen = np.flatnonzero((_over(np.concatenate([edge, least, edge]), width, np.maximum) == halves) & (halves > 0))
            ids = batch.column("id").take(pa.array(owner[chosen]))
            yield pa.RecordBatch.from_arrays([pa.array(halves[chosen].view(np.int64)), ids], ["anchor", "id"])

    return rows


def _windows(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (hash, id, start) of the full windows that hold one of the text's given anchors."""
    half = (window + 1) // 2
    width = window - half + 1

    def rows(batches):
        for batch in slices(batches, "text"):
            found = words_of(batch.column("text"))
            ids, hashes, starts = [], [], []
            for k, anchors in enumerate(batch.column("anchors")):
                own = found.hashes[found.first[k] : found.first[k + 1]]
                at = np.flatnonzero(np.isin(runs(own, half), anchors.values.to_numpy().view(np.uint64)))
                held = np.zeros(len(own) + 1, np.int64)
                np.add.at(held, np.maximum(at - width + 1, 0), 1)
                np.add.at(held, at + 1, -1)
                full = runs(own, window)
                start = np.flatnonzero(np.cumsum(held)[: len(full)] > 0)
                ids.append(np.full(len(start), k))
                starts.append(start)
                hashes.append(full[start])
            owner = batch.column("id").take(pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(hashes).view(np.int64)), owner, pa.array(np.concatenate(starts).astype(np.int32))], ["hash", "id", "start"]
            )

    return rows


def _without(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The texts without the words that the given windows cover."""

    def rows(batches):
        for batch in slices(batches, "text"):
            counts, removed, kept = [], [], []
            for text, starts in zip(batch.column("text"), batch.column("starts"), strict=True):
                words = (text.as_py() or "").encode().split()
                counts.append(len(words))
                removed.append(0)
                if starts.is_valid:
                    at = starts.values.to_numpy()
                    at = at[at + window <= len(words)]  # others belong to a different text with this id
                    change = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + window, minlength=len(words) + 1)
                    keep = np.cumsum(change)[:-1] == 0
                    removed[-1] = len(words) - int(keep.sum())
                    words = compress(words, keep.tolist())
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["id", "n_words", "n_removed", "kept"],
            )

    return rows


def without_repeated_passages(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the words of passages that a document with a smaller id holds.

    A word goes if any run of `window` words that covers it also stands in a document with a
    smaller id; runs are compared in the documents as given. Words are parted by ASCII white
    space and compared as they are. Returns the id, `n_words`, `n_removed` and `kept`, the
    words left, joined by one space. A null text has no words. A document without an id keeps
    all its words. Ids should differ: where different texts share one, each loses the words at the places
    found in any of them. Other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = texts.where("id is not null")  # the same in every join, so that the texts are shuffled once
    anchors = known.mapInArrow(_anchors(window), f"anchor long, id {kind}")
    repeated = stored(anchors.groupBy("anchor").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last"))
    held = anchors.join(repeated, "anchor")

    def windows(of: DataFrame) -> DataFrame:
        own = of.groupBy("id").agg(F.collect_set("anchor").alias("anchors"))
        return known.join(own.hint("shuffle_hash"), "id").select("id", "text", "anchors").mapInArrow(_windows(window), f"hash long, id {kind}, start int")

    earliest = windows(held.where("id < last")).groupBy("hash").agg(F.min("id").alias("first"))
    # A changed key makes Spark deal both sides out for the join; it can split only such sides
    # where many documents ask for one window.
    earliest = earliest.select(F.bitwise_not("hash").alias("key"), "first")
    later = windows(held.where("id > first")).withColumn("key", F.bitwise_not("hash")).join(earliest, "key").where("id > first")
    starts = later.groupBy("id").agg(F.collect_set("start").alias("starts"))
    found = known.join(starts.hint("shuffle_hash"), "id", "left").select("id", "text", "starts")
    unknown = texts.where("id is null").withColumn("starts", F.lit(None).cast("array<int>"))
    kept = [df.mapInArrow(_without(window), f"id {kind}, n_words long, n_removed long, kept string") for df in (found, unknown)]
    return kept[0].union(kept[1]).withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts of all documents before and after the removal, with a digest of what is kept."""
    kept = without_repeated_passages(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
