"""Hard negatives: for an anchor and a near row of its label, rows of other labels that score almost as high.

Anchors are taken in blocks small enough for every task, and all rows are searched for each block where they
lie, so no vector is shuffled to meet another. A search asks for a window of best rows below a ceiling. It
starts with a high threshold, for which few pairs need to be scored, and lowers it for those
windows that are not full, down to a floor.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.threshold_join import Index
from martflow.sources.storage import stored

BLOCK = 1 << 15
ROWS = 1 << 13
STEPS = 256


class Windows(NamedTuple):
    """What is asked: for anchor number `anchor`, the best rows with `floor` <= score <= `ceiling`."""

    anchor: np.ndarray
    floor: np.ndarray
    ceiling: np.ndarray


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy().reshape(len(values), -1).astype(np.float64) if len(values) else np.zeros((0, 1))


def _best(window: np.ndarray, score: np.ndarray, row: np.ndarray, most: int) -> np.ndarray:
    """Places of the first `most` rows of each window: high scores, then small ids."""
    order = np.lexsort((row, -score, window))
    start = np.searchsorted(window[order], window[order])
    return order[np.arange(len(order)) - start < most]


def _searched(anchors: pa.Table, windows: Windows, most: int, same_label: bool):
    """A function that finds the best rows of every window among the rows of one task."""
    ids, labels, vectors = anchors.column("id").to_numpy(), anchors.column("label").to_numpy(), _matrix(anchors.column("v"))
    lengths = np.linalg.norm(vectors, axis=1)

    def search(batches):
        window, score, row = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                rows = batch.slice(at, ROWS)
                index, own_ids, own_labels = Index(_matrix(rows.column("v"))), rows.column("id").to_numpy(), rows.column("label").to_numpy()
                highest = np.minimum(windows.ceiling, lengths[windows.anchor] * index.upto[:, -1].max())
                full = np.bincount(window, minlength=len(windows.anchor)) >= most
                worst = np.full(len(windows.anchor), np.inf)
                np.minimum.at(worst, window, score)
                threshold = np.where(full, np.maximum(worst, windows.floor), np.maximum(windows.floor, np.where(np.isfinite(windows.floor), 0.95, 0.5) * highest))
                todo = np.flatnonzero(highest >= threshold)
                while len(todo):
                    asked, place = np.unique(windows.anchor[todo], return_inverse=True)
                    least = np.full(len(asked), np.inf)
                    np.minimum.at(least, place, threshold[todo])
                    query, found, value = index.reaching(vectors[asked], least)
                    good = ((own_labels[found] == labels[asked[query]]) == same_label) & (own_ids[found] != ids[asked[query]])
                    query, found, value = query[good], found[good], value[good]
                    # Pairs are sorted by query; each goes to all windows of its anchor.
                    first, last = np.searchsorted(query, place), np.searchsorted(query, place, "right")
                    count = last - first
                    pair = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                    asking = np.repeat(todo, count)
                    fits = (value[pair] >= threshold[asking]) & (value[pair] <= windows.ceiling[asking])
                    pair, asking = pair[fits], asking[fits]
                    done = (np.bincount(asking, minlength=len(full)) >= most) | full | (threshold <= windows.floor)
                    final = done[asking]
                    window, score, row = np.concatenate((window, asking[final])), np.concatenate((score, value[pair[final]])), np.concatenate((row, own_ids[found[pair[final]]]))
                    kept = _best(window, score, row, most)
                    window, score, row = window[kept], score[kept], row[kept]
                    todo = todo[~done[todo]]
                    lower = np.where(threshold > highest / 16, threshold / 2, -np.inf) if same_label else threshold - (highest - threshold) * 2
                    threshold = np.maximum(windows.floor, np.where(done, threshold, lower))
        for at in range(0, len(window), 1 << 16):
            some = slice(at, at + (1 << 16))
            anchor = ids[windows.anchor[window[some]]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor, windows.ceiling[window[some]], row[some], score[some].astype(np.int64))], ["anchor_id", "ceiling", "id", "score"])

    return search


def _ranked(rows: DataFrame, by: list[str], most: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5, least_percent: int = 80,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """For every anchor and each of its best `positives` of the same label, the best `negatives` of other labels.

    is_anchor: an SQL condition on the column `id`. Scores are inner products of the vectors rounded down to
    1/256, times 256 squared, so they are whole numbers whatever order they are summed in. A
    negative scores at most as high as the positive and at least `least_percent` of it; so a positive with a
    score below 0 has none. Higher scores come first, then smaller ids. If there are fewer rows, all are returned.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score. Rows take no part
    if their id, label or vector is null, a component is null or not finite, or the length is not that of
    most vectors. Rows that repeat an id count once. Other columns are ignored. Scores are exact below 2**53.
    """
    v = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), v.alias("v"))
    rows = rows.where("id is not null and label is not null and forall(v, x -> x is not null and abs(x) < double('infinity'))")
    lengths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("v") == (lengths.n if lengths else 1)).withColumn("v", F.transform("v", lambda x: F.floor(x * STEPS).cast("double")))
    # Of equal vectors with one label only the least ids can be among the best, so a frequent vector costs no more than others.
    place = F.row_number().over(Window.partitionBy("label", F.xxhash64("v"), "v").orderBy("id"))
    searched = stored(rows.dropDuplicates(["id"]).withColumn("place", place).where(F.col("place") <= max(positives, negatives) + 1).drop("place"))
    anchors = stored(rows.where(is_anchor).dropDuplicates(["id"]).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(1 << 30))))

    near, found = [], []
    blocks = max(1, -(-anchors.count() // BLOCK))  # of about that many anchors each
    for k in range(blocks):
        block = anchors.where(F.pmod("block", F.lit(blocks)) == k).drop("block").toArrow()
        every = np.arange(len(block))
        asked = Windows(every, np.full(len(every), -np.inf), np.full(len(every), np.inf))
        best = searched.mapInArrow(_searched(block, asked, positives, True), "anchor_id long, ceiling double, id long, score long")
        best = stored(_ranked(best, ["anchor_id"], positives).select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
        # Positives with one score share a window.
        pairs = best.where("positive_score >= 0").select("anchor_id", "positive_score").distinct().toArrow()
        own = np.argsort(block.column("id").to_numpy())
        anchor = own[np.searchsorted(block.column("id").to_numpy()[own], pairs.column("anchor_id").to_numpy())] if len(pairs) else np.empty(0, np.int64)
        ceiling = pairs.column("positive_score").to_numpy()
        asked = Windows(anchor, -(-least_percent * ceiling // 100).astype(np.float64), ceiling.astype(np.float64))
        below = searched.mapInArrow(_searched(block, asked, negatives, False), "anchor_id long, ceiling double, id long, score long")
        near.append(best)
        found.append(stored(_ranked(below, ["anchor_id", "ceiling"], negatives)))
    for more in near[1:]:
        near[0] = near[0].union(more)
    for more in found[1:]:
        found[0] = found[0].union(more)
    windows = found[0].select("anchor_id", F.col("ceiling").cast("long").alias("positive_score"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return near[0].join(windows, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
