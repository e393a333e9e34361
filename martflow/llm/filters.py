"""How the filters of a cleaning chain interact: what each removes in every order they can run in.

Five filters judge a text: A it is short, B it repeats its words, C it has many capitals, D it holds
symbols of markup or code, E an earlier document has the same text. Filters in front of a chain hide
what those behind them would remove, so the audit reports every step of all 120 orders.

The texts are read once. What is left of a part of the corpus after a set of filters does not depend on
their order, so 32 sums for each part are enough to tell every step of every order.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.transducer import counts_of
from martflow.llm.words import slices
from martflow.sources.storage import stored

FILTERS = "ABCDE"
LEAST_WORDS = 50
LEAST_DISTINCT = 65
MOST_CAPITALS = 5
_SETS = 1 << len(FILTERS)
_COPY = 1 << FILTERS.index("E")


def _judged(batches):
    """Rows with `fails`, one bit for each filter but the last, in place of the text."""
    for batch in slices(batches, "text"):
        n = counts_of(batch.column("text"))
        fails = [n.words < LEAST_WORDS, 100 * n.distinct < LEAST_DISTINCT * n.words, 100 * n.capitals > MOST_CAPITALS * n.points, n.symbols > 0]
        bits = sum(f.astype(np.int32) << k for k, f in enumerate(fails))
        rows = batch.drop_columns(["text"])
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(bits, pa.int32())], [*rows.schema.names, "fails"])


def failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """For each document its `id`, `part` and `fails` (bit 0 for A to bit 3 for D), and `copy_of`,
    a digest by which copies can be found."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("copy_of"), text.alias("text")
    )
    return rows.mapInArrow(_judged, "id long, part string, copy_of binary, fails int")


def _steps() -> Column:
    """Every step of every order, with the set of filters in front of it."""
    found = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            found.append((f'"{"".join(order)}"', step, bit, before))
            before |= bit
    rows = ",".join(f'{{"filter_order":{o},"step":{s},"bit":{b},"before":{p}}}' for o, s, b, p in found)
    return F.from_json(F.lit(f"[{rows}]"), "array<struct<filter_order string, step int, bit int, before int>>")


def _orders_with(before: int) -> int:
    """How many orders have exactly these filters, and then a given one, in front."""
    count, first = 1, before.bit_count()
    for k in (*range(2, first + 1), *range(2, len(FILTERS) - first)):
        count *= k
    return count


def interactions(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """One row for every value of `part_col` (null counts as ""), order of the filters and step.

    `kept` and `removed` are documents after and by this step; `redundant` ones fail its filter but went
    earlier; `unique_fails` fail no other filter. `good_lost` and `toxic_lost` are removed ones that
    `labels` (the id, quality, toxic) mark with a 1. `shapley` sums what the filter removes over all orders.

    A null text is an empty one. Ids should differ; of rows that share both id and text one counts as the
    original and the others as copies, and a null id is less than all others. An id that is labelled twice is good
    or toxic if one of its labels says so. Further columns are ignored; no documents give no rows.
    """
    own = labels.groupBy(F.col(id_col).cast("long").alias("id")).agg(*(F.max((F.col(c) == 1).cast("int")).alias(c) for c in ("quality", "toxic")))
    rows = failures(docs, id_col, text_col, part_col).join(own, "id", "left").fillna(0, ["quality", "toxic"])
    what = ["part", "fails", "quality", "toxic"]
    # Each text has one original, and whatever else there is fails the last filter: copies are counted, never brought together.
    texts = stored(rows.groupBy("copy_of", *what).agg(F.min("id").alias("id"), F.count("*").alias("n")))
    originals = texts.groupBy("copy_of").agg(F.min(F.struct("id", *what)).alias("first")).select("first.*").groupBy(*what).agg(F.count("*").alias("n"))
    copied, minus = F.col("fails") + _COPY, originals.withColumn("n", -F.col("n"))
    copies = texts.groupBy(*what).agg(F.sum("n").alias("n")).unionByName(minus).withColumn("fails", copied).unionByName(originals)

    # What passes all filters of a set, for every set.
    passing = copies.withColumn("passed", F.explode(F.filter(F.sequence(F.lit(0), F.lit(_SETS - 1)), lambda s: s.bitwiseAND(F.col("fails")) == 0)))
    sums = [F.sum("n").alias("n"), F.sum(F.col("n") * F.col("quality")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")]
    sums = passing.groupBy("part", "passed").agg(*sums)
    parts = sums.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("passed", F.struct("n", "good", "toxic")))).alias("left"))

    def left(passed: Column, value: str = "n") -> Column:
        return F.coalesce(F.try_element_at("left", passed)[value], F.lit(0).cast("long"))

    bit, before, whole = F.col("bit"), F.col("before"), F.lit(_SETS - 1)
    after, fails = before + bit, left(F.lit(0)) - left(F.col("bit"))
    removed = left(before) - left(after)
    shapley = sum(F.when(F.lit(s).bitwiseAND(bit) == 0, (left(F.lit(s)) - left(F.lit(s) + bit)) * _orders_with(s)).otherwise(0) for s in range(_SETS - 1))
    return parts.select("part", "left", F.inline(_steps())).select(
        "part", "filter_order", "step",
        left(after).alias("kept"), removed.alias("removed"), (fails - removed).alias("redundant"), (left(whole - bit) - left(whole)).alias("unique_fails"),
        (left(before, "good") - left(after, "good")).alias("good_lost"), (left(before, "toxic") - left(after, "toxic")).alias("toxic_lost"), shapley.alias("shapley"),
    )


def document_filters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The interactions of the filters on all documents, for each source."""
    docs, labels = (spark.read.parquet(f"{base_dir}/{name}.parquet") for name in ("documents", "labels"))
    return interactions(docs, labels)
