"""Approximate nearest neighbours with a forest of prefix trees.

In each tree a vector's string holds one bit for each of some random directions: the side of a
cut on which it lies. Every cut halves the vectors that share the string so far, also inside a
tight cluster, and each tree has directions of its own. A query goes down to the vectors with the
longest common prefix. From there it climbs in all trees together, one bit at a time, until the
prefixes it has reached hold enough vectors; how many each holds is counted beforehand. It is
compared exactly with all vectors below: in an array sorted by string, they are neighbours.

Strings tell which vectors are near, but the largest inner product can belong to a long vector
farther off. Each vector therefore gets one more coordinate that brings all to the same length,
and each query is stretched to that length: then the largest inner product is the nearest.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.sources.storage import stored

TREES = 16
MOST_FITTED = 20_000
MOST_VALUES = 1 << 21
QUERY_STEP = 20
NEIGHBOURS = 20


def _lifted(vectors: np.ndarray, length: float, asking: bool) -> np.ndarray:
    """Vectors with one more coordinate, all of this length. Those that are longer keep theirs."""
    own = np.linalg.norm(vectors, axis=1)
    if asking:
        return np.column_stack((vectors * (length / own)[:, None], np.zeros(len(own))))
    return np.column_stack((vectors, np.sqrt(np.maximum(0, length**2 - own**2))))


class Forest:
    """The trees: where each string is cut in halves, fitted on some vectors.

    Strings have `bits` bits. `top`: how many of them tell the vectors apart that are put into different groups.
    """

    def __init__(self, points: np.ndarray, length: float, top: int) -> None:
        self.length, self.top = length, top
        self.bits = max(top, min(top + 4, int(np.log2(max(1, len(points) / 16)))))
        points = _lifted(points, length, False)
        self.directions = np.random.default_rng(0).normal(size=(self.bits, points.shape[1], TREES))
        self.cuts: list[np.ndarray] = []
        strings = np.zeros((TREES, len(points)), np.int64)
        for bit in range(self.bits):
            places, cut = (points @ self.directions[bit]).T, np.zeros((TREES, 1 << bit))
            for tree, (own, place) in enumerate(zip(strings, places, strict=True)):
                order = np.lexsort((place, own))
                ends = np.searchsorted(own[order], np.arange((1 << bit) + 1))
                filled = ends[1:] > ends[:-1]
                cut[tree, filled] = place[order[((ends[:-1] + ends[1:] - 1) // 2)[filled]]]
            self.cuts.append(cut)
            strings = 2 * strings + (places > np.take_along_axis(cut, strings, 1))

    def strings(self, vectors: np.ndarray, asking: bool) -> np.ndarray:
        """(tree, vector): the string as a number."""
        points = _lifted(vectors, self.length, asking)
        found = np.zeros((TREES, len(points)), np.int64)
        for direction, cut in zip(self.directions, self.cuts, strict=True):
            found = 2 * found + ((points @ direction).T > np.take_along_axis(cut, found, 1))
        return found

    def climbed(self, strings: np.ndarray, held: np.ndarray, enough: float) -> np.ndarray:
        """How many bits each query's prefixes have left when they hold `enough` vectors in all trees together."""
        level = np.zeros(strings.shape[1], np.int64)
        for bits in range(1, self.bits + 1):
            below = held.reshape(TREES, 1 << bits, -1).sum(2)
            level[np.take_along_axis(below, strings >> (self.bits - bits), 1).sum(0) >= enough] = bits
        return level

    def groups(self, strings: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The groups that hold vectors below the prefixes of one tree: places in `strings`, and the group of each."""
        above = np.maximum(self.top - level, 0)
        place = np.repeat(np.arange(len(strings)), 1 << above)
        first = np.cumsum(1 << above) - (1 << above)
        return place, ((strings >> (self.bits - self.top) >> above) << above)[place] + np.arange(len(place)) - first[place]


def _counted(rows: DataFrame, size: int, codes: Callable[[np.ndarray], np.ndarray], kinds: int) -> np.ndarray:
    """How often each code from 0 to before `kinds` occurs among those that `codes` gives for the vectors."""

    def tally(batches):
        found = np.zeros(kinds, np.int64)
        for batch in batches:
            found += np.bincount(codes(_values(batch, size)), minlength=kinds)
        code = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(found[code])], ["code", "n"])

    sums = rows.select("v").mapInArrow(tally, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(kinds, np.int64)
    found[sums.column("code").to_numpy()] = sums.column("n").to_numpy()
    return found


def _values(rows: pa.RecordBatch, size: int) -> np.ndarray:
    return rows.column("v").flatten().to_numpy().reshape(-1, size)


def nearest(vectors: DataFrame, is_query: str, neighbours: int = NEIGHBOURS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For every query its nearest other vectors by inner product, ties to the smaller id.

    is_query: an SQL condition on the column `id` that tells the queries. Returns query_id,
    rank (from 1), the id and score, the exact inner product in double precision. Vectors that
    are null or zero, hold a null or a value that is not finite, or differ in length from most
    take no part. Directions are random; where to cut is fitted on about MOST_FITTED vectors. The
    number of vectors looked at grows with the table's size to the power of 3/4. Groups of vectors
    or queries with more than MOST_VALUES components are split, so that no task holds more.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    rows = rows.where("id is not null and forall(v, x -> x is not null and abs(x) < double('infinity')) and exists(v, x -> x != 0)")
    lengths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = lengths.n if lengths else 1
    rows = rows.where(F.size("v") == size).withColumn("key", F.xxhash64("v"))

    # Equal vectors are searched once, and only the least ids among them can be results.
    place = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    kept = stored(rows.withColumn("place", place).where(F.col("place") <= neighbours + 1))
    asked = stored(rows.where(is_query).select("id", "key"))
    items = kept.where("place = 1").select("key", "v").join(asked.select("key").distinct().withColumn("ask", F.lit(True)), "key", "left")

    count = kept.where("place = 1").count()
    top = int(np.log2(max(1.0, count**0.25 / 1.6)))
    share = int(min(1.0, MOST_FITTED / max(1, count)) * 1_000_000)
    sample = kept.where("place = 1").where(F.pmod("key", F.lit(1_000_000)) < share).select("v").toArrow()
    some = sample.column("v").combine_chunks().flatten().to_numpy().reshape(-1, size)
    # A few far longer vectors must not make all others look alike.
    forest = Forest(some, float(np.quantile(np.linalg.norm(some, axis=1), 0.99)) if len(some) else 1.0, top)
    # Single precision is exact where the table has it, and halves what is shuffled.
    kind = "float" if dict(vectors.dtypes)[vector_col] == "array<float>" else "double"
    vector = pa.list_(pa.float32() if kind == "float" else pa.float64())
    trees, enough = np.arange(TREES)[:, None], 0.75 * TREES * count / 2**top

    held = _counted(items, size, lambda v: ((trees << forest.bits) + forest.strings(v, False)).ravel(), TREES << forest.bits)

    def visited(vectors: np.ndarray) -> np.ndarray:
        strings = forest.strings(vectors, True)
        level = forest.climbed(strings, held, enough)
        return np.concatenate([(tree << top) + forest.groups(own, level)[1] for tree, own in enumerate(strings)])

    most = max(1, MOST_VALUES // size)
    blocks = 1 + held.reshape(TREES, 1 << top, -1).sum(2) // most
    turns = 1 + _counted(items.where("ask"), size, visited, TREES << top).reshape(TREES, -1) // most

    def spread(batches):
        """Every vector in its group of each tree, and where it asks, in all groups below its prefixes.

        A group is a block of vectors that meets one part of the queries.
        """
        for batch in batches:
            for ask in (False, True):
                rows = batch.filter(batch.column("ask").fill_null(False)) if ask else batch
                strings = forest.strings(_values(rows, size), ask)
                level = forest.climbed(strings, held, enough) if ask else np.full(len(rows), forest.bits)
                part = rows.column("key").to_numpy().view(np.uint64) >> np.uint64(8)
                for tree, own in enumerate(strings):
                    place, group = forest.groups(own, level)
                    mine, others = (turns, blocks) if ask else (blocks, turns)
                    for other in range(others[tree, group].max(initial=0)):
                        met = others[tree, group] > other
                        at, to = place[met], group[met]
                        part_of = (part[at] % mine[tree, to].astype(np.uint64)).astype(np.int64)
                        block, turn = (np.full(len(at), other), part_of) if ask else (part_of, np.full(len(at), other))
                        numbers = [np.full(len(at), tree), to, block, turn, own[at], level[at] if ask else np.full(len(at), -1)]
                        kept_rows = rows.take(pa.array(at))
                        yield pa.RecordBatch.from_arrays(
                            [*(pa.array(x.astype(np.int32)) for x in numbers), kept_rows.column("key"), kept_rows.column("v").cast(vector)],
                            ["tree", "group", "block", "turn", "string", "level", "key", "v"],
                        )

    def compared(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        keys, values = table.column("key").to_numpy(), table.column("v").combine_chunks().flatten().to_numpy().astype(np.float64).reshape(-1, size)
        strings, level = table.column("string").to_numpy().astype(np.int64), table.column("level").to_numpy()
        asking, others = np.flatnonzero(level >= 0), np.flatnonzero(level < 0)
        others = others[np.argsort(strings[others], kind="stable")]
        met, placed = values[others], strings[others]
        above = forest.bits - level[asking]
        first = strings[asking] >> above << above
        reach = np.column_stack((np.searchsorted(placed, first), np.searchsorted(placed, first + (1 << above))))
        found = [pa.table({"asker": keys[:0], "key": keys[:0], "score": values[:0, 0]})]
        for start, end in np.unique(reach, axis=0):
            own = asking[(reach == (start, end)).all(1)]
            nearest_few = min(neighbours + 1, end - start)
            for some in np.array_split(own, len(own) // 256 + 1):
                best = some[:, None]  # its own vector, which others can have too
                if nearest_few:
                    score = values[some] @ met[start:end].T
                    best = np.column_stack((best, others[start + np.argpartition(-score, nearest_few - 1, axis=1)[:, :nearest_few]]))
                asker, best = np.repeat(some, best.shape[1]), best.ravel()
                exact = np.cumsum(values[asker] * values[best], axis=1)[:, -1]  # always summed in the same order
                found.append(pa.table({"asker": keys[asker], "key": keys[best], "score": exact}))
        return pa.concat_tables(found)

    placed = items.mapInArrow(spread, f"tree int, group int, block int, turn int, string int, level int, key long, v array<{kind}>")
    near = placed.groupBy("tree", "group", "block", "turn").applyInArrow(compared, "asker long, key long, score double")
    order = [F.desc("score"), F.col("id")]
    ranked = near.distinct().join(kept.select("key", "id"), "key")
    ranked = ranked.withColumn("place", F.row_number().over(Window.partitionBy("asker").orderBy(*order))).where(F.col("place") <= neighbours + 1)
    answers = asked.toDF("query_id", "asker").join(ranked.select("asker", "id", "score"), "asker").where("query_id != id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return answers.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest 20 embeddings of every twentieth one."""
    return nearest(spark.read.parquet(f"{base_dir}/embeddings.parquet"), f"id % {QUERY_STEP} = 0")
