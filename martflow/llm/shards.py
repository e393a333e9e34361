"""Shards of nearly equal size: the smallest capacity into which contiguous groups fit.

Documents with equal text form a group that is never split. Groups are ordered by a hash of
their text, so a shard is a mix of the whole corpus. A binary search finds the smallest shard
capacity for which filling one shard after the other places all groups; the cuts of that
filling are the shards.

The order can hold billions of groups, so the search runs over a histogram of it: the sizes
of some ten thousand hash ranges. Filling is tried twice for each capacity, once cutting only
between ranges and once as if a range could be cut anywhere. Where both agree the result is
exact; otherwise only the ranges that a cut can fall into are counted again, finer.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.sources.storage import stored

RANGE_BITS = 16
SLOT_BLOCKS = 4096


class Range(NamedTuple):
    """Groups whose hash starts with the `bits` leading bits of `low`, the least such hash."""

    low: int
    bits: int
    size: int
    groups: int


def _counted(groups: DataFrame, within: list[Range], bits: int) -> list[Range]:
    """The ranges of `bits` leading bits inside the given ones; at most 2**RANGE_BITS or so."""
    rows = groups
    if within:
        same = within[0].bits
        rows = rows.where(F.shiftright("key", 64 - same).isin([r.low >> (64 - same) for r in within]))
    prefix = F.shiftright("key", 64 - bits)
    found = rows.groupBy(prefix.alias("prefix")).agg(F.sum("size").alias("size"), F.count("*").alias("groups")).collect()
    return [Range(r.prefix << (64 - bits), bits, r.size, r.groups) for r in found]


def _filled(ends: list[int], whole: list[bool], shards: int, capacity: int, anywhere: bool) -> list[int]:
    """Where each shard ends when it takes all that fits. anywhere: ranges can be cut inside."""
    at, cuts = 0, []
    for _ in range(shards):
        k = bisect_right(ends, at + capacity)
        inside = anywhere and k < len(ends) and not whole[k]
        at = max(at, at + capacity if inside else ends[k - 1] if k else 0)
        cuts.append(at)
    return cuts


def cut_points(groups: DataFrame, shards: int) -> list[int]:
    """The least hash of every shard but the first, for groups of columns key and size.

    The largest shard is as small as it can be without splitting a group or changing the order.
    Shards that are left without a group get no cut point.
    """
    ranges = sorted(_counted(groups, [], RANGE_BITS))
    while ranges:
        ends, whole = list(accumulate(r.size for r in ranges)), [r.groups == 1 for r in ranges]

        def least(anywhere: bool) -> int:
            low, high = -(-ends[-1] // shards), ends[-1]
            while low < high:
                middle = (low + high) // 2
                if _filled(ends, whole, shards, middle, anywhere)[-1] >= ends[-1]:
                    high = middle
                else:
                    low = middle + 1
            return low

        capacity, bound = least(False), least(True)
        cuts = _filled(ends, whole, shards, capacity, False)
        if capacity == bound:
            return [ranges[k].low for k in sorted({bisect_right(ends, c) for c in cuts}) if k < len(ranges)]
        spans = list(zip(_filled(ends, whole, shards, bound, False), _filled(ends, whole, shards, capacity, True), strict=True))
        open_ranges = [r for r, end in zip(ranges, ends, strict=True) if r.groups > 1 and any(a < end and b >= end - r.size for a, b in spans)]
        coarsest = min(r.bits for r in open_ranges)
        again = [r for r in open_ranges if r.bits == coarsest]
        finer = min(64, coarsest + max(1, RANGE_BITS - len(again).bit_length()))
        ranges = sorted([r for r in ranges if r not in set(again)] + _counted(groups, again, finer))
    return []


def balanced_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its shard and its place there.

    Returns the id, `size` (UTF-8 bytes of the text plus 1), `text_crc32`, `shard` from 0 and
    `slot`, gapless from 0 in each shard. Documents with equal text share a shard. A null text
    counts as an empty one. Other columns are ignored, and an empty table gives an empty one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(
        docs.select(
            F.col(id_col),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
        )
    )
    groups = stored(rows.groupBy("key").agg(F.sum("size").alias("size")))
    shard = F.lit(0)
    for low in cut_points(groups, shards):
        shard = shard + (F.col("key") >= low).cast("int")
    placed = rows.withColumn("shard", shard).withColumn("block", F.pmod(F.xxhash64(id_col), F.lit(SLOT_BLOCKS)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "block").count().select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy(id_col, "key"))
    return (
        placed.withColumn("place", place)
        .join(offsets, ["shard", "block"])
        .select(id_col, "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot"))
    )


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in eight shards whose numbers of bytes are nearly equal."""
    shards = balanced_shards(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
