"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.sources.storage import stored


def connected(links: DataFrame) -> DataFrame:
    """`component`, the least node that can be reached, for every `node` that is not the least itself.

    links: columns a and b, numbers or text. Stars are alternately formed around each node's least
    neighbour, first for the larger neighbours and then for the smaller ones, until every node
    hangs on the least of its component. That takes about the logarithm of the longest path in
    rounds; no node's neighbours are ever gathered in one place.
    """
    stars = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = stored(small.union(least).distinct())
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
