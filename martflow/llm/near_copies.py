"""Near copies: documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

The overlaps of all documents are the product of the document-by-shingle matrix with its own
transpose. Only the part that can matter is computed, in blocks of shingles:

* A document enters with its rarest shingles only. If two sets are similar enough, they share
  one of the first n - ceil(0.8 n) + 1 shingles in any common order of all shingles.
* Documents with equal sets are one row.
* Where three or more documents share a shingle, each is compared with one leader of another
  component, the one it shares most with. Leaders are the documents with the fewest shingles of
  their own, as an original is among its copies. This goes on while it finds links.
  Only pairs that are left in different components are then formed, their overlaps summed over
  the blocks, and those whose overlap and sizes rule out a link discarded.

All pairs that remain are compared on their whole sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.bitmap import bitmap_of, held
from martflow.llm.words import distinct, mix, runs, slices, words_of
from martflow.operators.components import connected
from martflow.sources.storage import stored

SHINGLE = 5
PERCENT = 80
_TOP = np.uint64(1 << 47)


def _sets(batch: pa.RecordBatch, common: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of all texts, text by text, those marked as common last; where each
    text's begin, and how many it has. A shingle is a hash of 47 bits, shifted to the top."""
    found = words_of(batch.column("text"), lower=True)
    counts = np.diff(found.first)
    owner = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    hashes = runs(found.hashes, SHINGLE)
    whole = owner[: len(hashes)] == owner[SHINGLE - 1 :]
    hashes, owner = [hashes[whole]], [owner[: len(whole)][whole]]
    for n in range(1, SHINGLE):  # a shorter text is one shingle
        short = np.flatnonzero(counts == n)
        hashes.append(runs(found.hashes, n)[found.first[short]] if len(short) else np.empty(0, np.uint64))
        owner.append(short.astype(np.uint64))
    hashes, owner = np.concatenate(hashes) & ~np.uint64(0x1FFFF), np.concatenate(owner)
    late = held(common, hashes) if common is not None else np.zeros(len(hashes), bool)
    keys = distinct(owner << np.uint64(48) | late * _TOP | hashes >> np.uint64(17))
    counts = np.bincount((keys >> np.uint64(48)).astype(np.int64), minlength=len(batch))
    return keys << np.uint64(17), np.cumsum(counts) - counts, counts


def _signature(shingles: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A hash of each set, whatever its order; 0 for an empty one."""
    out = np.zeros(len(counts), np.uint64)
    if len(shingles):
        out[counts > 0] = mix(np.add.reduceat(mix(shingles), first[counts > 0]))
    return out.view(np.int64)


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(values.view(np.int64)))


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that several texts of a stretch share; what many texts share is among them."""
    kept, size = [], 0

    def shared() -> pa.RecordBatch:
        values = np.sort(np.concatenate(kept))
        return pa.RecordBatch.from_arrays([pa.array(distinct(values[1:][values[1:] == values[:-1]]).view(np.int64))], ["shingle"])

    for batch in slices(batches, "text"):
        kept.append(_sets(batch, None)[0])
        size += len(kept[-1])
        if size > 1 << 21:
            yield shared()
            kept, size = [], 0
    if kept:
        yield shared()


def _prefixes(common: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (id, n, signature, prefix) of all texts."""

    def rows(batches):
        for batch in slices(batches, "text"):
            shingles, first, counts = _sets(batch, common)
            size = np.where(counts > 0, counts - -(-PERCENT * counts // 100) + 1, 0)
            place = np.arange(len(shingles)) - np.repeat(first, counts)
            prefix = shingles[place < np.repeat(size, counts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(_signature(shingles, first, counts)), _lists(prefix, size)],
                ["id", "n", "signature", "prefix"],
            )

    return rows


def _whole_sets(common: np.ndarray, wanted: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (signature, shingles) of the texts whose key is in the bitmap."""

    def rows(batches):
        for batch in slices(batches, "text"):
            batch = batch.filter(pa.array(held(wanted, batch.column("key").to_numpy().view(np.uint64))))
            shingles, first, counts = _sets(batch, common)
            yield pa.RecordBatch.from_arrays([pa.array(_signature(shingles, first, counts)), _lists(shingles, counts)], ["signature", "shingles"])

    return rows


def _least_overlap(n_a: str, n_b: str) -> Column:
    """The overlap from which sets of these sizes are similar enough."""
    return F.ceil(F.lit(PERCENT) * (F.col(n_a) + F.col(n_b)) / (100 + PERCENT))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of every document, `n_shingles` and `component_id`, the least id that links lead to.

    Two documents are linked if their sets of distinct five-word shingles have a Jaccard
    similarity of at least 0.8. Words are parted by ASCII white space and compared without
    regard to the case of A-Z. A shorter text is one shingle; an empty or null one has none and is
    linked with nothing. A document without an id is left out. Ids must be whole numbers.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    common = bitmap_of(texts.mapInArrow(_frequent, "shingle long"), "shingle")
    rows = stored(texts.mapInArrow(_prefixes(common), "id long, n long, signature long, prefix array<long>"))
    nodes = stored(rows.where("n > 0").groupBy("signature", "n").agg(F.min("id").alias("id")))

    cells = rows.select("signature", F.explode("prefix").alias("shingle"))
    blocks = stored(cells.groupBy("shingle").agg(F.min("signature").alias("a"), F.max("signature").alias("b"), F.count("*").alias("many")).where("a < b"))
    crowded = blocks.where("many > 2").select("shingle")
    some = bitmap_of(crowded, "shingle")

    def in_crowds(batches):
        for batch in batches:
            own = batch.column("prefix")
            good = held(some, own.flatten().to_numpy().view(np.uint64))
            owner = np.repeat(np.arange(len(batch)), own.value_lengths().to_numpy())[good]
            lengths = own.value_lengths().to_numpy()
            place = np.arange(len(good)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            crowds = np.bincount(owner, minlength=len(batch))
            alone = np.round(1000 * (1 - crowds / np.maximum(lengths, 1))).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("signature").take(pa.array(owner)), own.flatten().filter(pa.array(good)), *(pa.array(x) for x in (place[good], crowds[owner], alone[owner]))],
                ["signature", "shingle", "place", "crowds", "alone"],
            )

    members = stored(rows.select("signature", "prefix").mapInArrow(in_crowds, "signature long, shingle long, place long, crowds long, alone long").distinct().join(crowded, "shingle"))
    def linked(pairs: DataFrame) -> DataFrame:
        sizes = nodes.select("signature", "n")
        for side in ("a", "b"):
            pairs = pairs.join(sizes.toDF(side, f"n_{side}"), side)
        pairs = stored(pairs.where(F.least("n_a", "n_b") >= _least_overlap("n_a", "n_b")))
        # One document for each set; a few more slip through the bitmap and change nothing.
        keys = pairs.select("a").union(pairs.select("b")).distinct().join(nodes.withColumnRenamed("signature", "a"), "a").select(F.xxhash64("id").alias("key"))
        keyed = texts.select("text", F.xxhash64("id").alias("key"))
        sets = keyed.mapInArrow(_whole_sets(common, bitmap_of(keys, "key")), "signature long, shingles array<long>")
        both = pairs.join(sets.toDF("b", "of_b"), "b").join(sets.toDF("a", "of_a"), "a")
        return stored(both.where(F.size(F.array_intersect("of_a", "of_b")) >= _least_overlap("n_a", "n_b")).select("a", "b"))

    def apart(groups: DataFrame | None, order: int) -> DataFrame:
        """Members of crowded shingles whose documents are in several components, each with a leader."""
        own = members.withColumn("group", F.col("signature"))
        if groups is not None:
            own = members.join(groups.withColumnRenamed("node", "signature"), "signature", "left").withColumn("group", F.coalesce("component", "signature")).drop("component")
        place = F.shiftleft("alone", 50) + F.shiftrightunsigned(F.xxhash64("signature", F.lit(order)), 14)
        leaders = own.groupBy("shingle").agg(
            F.min("group").alias("low"), F.max("group").alias("high"), F.min_by("signature", place).alias("leader"), F.min_by("group", place).alias("led")
        )
        return stored(own.join(stored(leaders.where("low < high").drop("low", "high")), "shingle"))

    pairs, links, groups, order = blocks.where("many = 2").select("a", "b").distinct(), None, None, 0
    while True:
        shared = apart(groups, order).where("group != led").groupBy("signature", "leader").count()
        chosen = stored(shared.groupBy(F.col("signature").alias("a")).agg(F.max_by("leader", "count").alias("b")))
        found = linked(chosen if links else pairs.union(chosen))
        links = links.union(found) if links else found
        groups = connected(links)
        if order and found.count() * 10 <= chosen.count():
            break
        order += 1

    # Similar sets have their first common shingle where enough of both are still to come, and
    # share enough of the crowded shingles in front to make up for what can lie behind.
    last = apart(groups, 0).join(nodes.select("signature", "n"), "signature")
    left, right = (last.select("shingle", *(F.col(c).alias(f"{c}_{s}") for c in ("signature", "group", "n", "place", "crowds"))) for s in "ab")
    least, behind = _least_overlap("n_a", "n_b"), F.floor(F.lit(PERCENT) * F.greatest("n_a", "n_b") / 100)
    fits = (F.col("n_a") - F.col("place_a") >= least) & (F.col("n_b") - F.col("place_b") >= least) & (F.least("crowds_a", "crowds_b") + behind >= least)
    more = left.join(right, (left.shingle == right.shingle) & (F.col("group_a") < F.col("group_b")) & fits)
    more = stored(more.select(F.col("signature_a").alias("a"), F.col("signature_b").alias("b")).distinct())
    if not more.isEmpty():
        groups = connected(links.union(linked(more)))

    grouped = nodes.join(groups.withColumnRenamed("node", "signature"), "signature", "left").withColumn("component", F.coalesce("component", "signature"))
    least = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    found = grouped.join(least, "component").select("signature", "n", "component_id")
    return rows.join(found, ["signature", "n"], "left").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def without_near_copies(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents, with all their columns, that have the least id of their component or no id."""
    ids = near_copies(docs, id_col).groupBy(id_col).agg(F.max("component_id").alias("component_id"))
    return docs.join(ids.where(F.col(id_col) != F.col("component_id")).select(id_col), id_col, "left_anti")


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with the component of near copies that they belong to."""
    return near_copies(spark.read.parquet(f"{base_dir}/documents.parquet"))
