"""Choice of documents that resemble a target, by importance resampling.

Two simple generative models, one of the target and one of all texts, draw hashed one- and two-word
sequences independently. A document's weight is the ratio of its probabilities under them. Adding Gumbel noise to the
logarithm of the weight and taking the k largest sums draws k documents without replacement,
each in proportion to its weight.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.bitmap import bitmap_of, held
from martflow.llm.linear import grams
from martflow.llm.words import slices
from martflow.sources.storage import stored

BITS = 14
SIZES = (1, 2)
SEED = 7


def bucket_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often the n-grams of each bucket occur; summed in Spark, 2**BITS numbers in all."""

    def rows(batches):
        total = np.zeros(1 << BITS, np.int64)
        for batch in slices(batches, "text"):
            total += np.bincount(grams(batch.column("text"), SIZES, BITS, repeats=True)[1], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "times"])

    counts = docs.select(F.col(text_col).alias("text")).mapInArrow(rows, "bucket long, times long").groupBy("bucket").agg(F.sum("times").alias("times")).toPandas()
    out = np.zeros(1 << BITS, np.int64)
    out[counts["bucket"].to_numpy(np.int64)] = counts["times"].to_numpy(np.int64)
    return out


def kth_largest(rows: DataFrame, column: str, k: int) -> int | None:
    """The k-th largest value of a column of longs, found by counting ever smaller ranges."""
    low, bits, step = None, 64, 16
    while bits:
        inside = rows if low is None else rows.where(F.shiftright(column, bits) == low)
        bits -= step
        for value, count in inside.groupBy(F.shiftright(column, bits).alias("range")).count().orderBy(F.desc("range")).toLocalIterator():
            low = value
            if k <= count:
                break
            k -= count
    return low


def resampled(docs: DataFrame, target: DataFrame, share: float, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and `log_weight` of the chosen documents: `share` of them all, rounded up.

    target: texts of the wanted kind. The noise depends on the id alone, so a repeated run
    chooses the same. Of documents that tie for the last place, all are chosen. A null text
    counts as empty and has weight one.
    """
    wanted, raw = (bucket_counts(df, text_col) + 1.0 for df in (target, docs))
    weights = np.log(wanted / wanted.sum()) - np.log(raw / raw.sum())

    def rows(batches):
        for batch in slices(batches, "text"):
            owner, bucket = grams(batch.column("text"), SIZES, BITS, repeats=True)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.bincount(owner, weights[bucket], len(batch)).astype(float))], ["id", "log_weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    even = (F.shiftrightunsigned(F.xxhash64("id", F.lit(SEED)), 11) + 0.5) / float(1 << 53)
    place = ((F.col("log_weight") - F.log(-F.log(even))) * 1e6).cast("long")
    found = stored(texts.mapInArrow(rows, f"id {kind}, log_weight double").withColumn("place", place))
    wanted_rows = -int(-share * found.count() // 1)
    last = kth_largest(found, "place", wanted_rows) if wanted_rows else None  # a comparison with null keeps nothing
    return found.where(F.col("place") >= F.lit(last).cast("long")).select(F.col("id").alias(id_col), "log_weight")


def labelled_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and text of every document with a label of quality 1."""
    good = labels.where("quality = 1").select(id_col)
    marked = bitmap_of(good.select(F.xxhash64(id_col).alias("key")), "key")

    def rows(batches):
        """Leaves out most other texts before the join moves them."""
        for batch in batches:
            yield batch.filter(pa.array(held(marked, batch.column("key").to_numpy().view(np.uint64)))).select([id_col, text_col])

    texts = docs.select(id_col, text_col)
    return texts.withColumn("key", F.xxhash64(id_col)).mapInArrow(rows, texts.schema).join(good, id_col, "left_semi")


def good_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that resemble those labelled as good: the same share of all as of the labelled."""
    docs, labels = (spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "labels"))
    return resampled(docs, labelled_good(docs, labels), labels.select(F.coalesce(F.avg("quality"), F.lit(1.0))).first()[0])
