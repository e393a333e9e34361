"""Tables that a stream keeps in step.

A micro-batch adds a small file of new or changed rows to each of its tables, and a commit once all of
them are written. Readers go by the newest commit, so they see all of a batch or nothing of it, also when
a job stops between two writes. A batch that comes again after its commit is passed over; one that comes
again before it replaces what it had written.

Rows that belong together, such as the changes of one order, are merged when they are read. Every ten
batches their files are merged into one, every hundred batches ten of those, and so on. So a
batch writes about as much as it changes, whatever the size of a table, and a reader opens few files.
Merged files lie beside those they were made of; a retention job can delete the smaller ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martflow.streaming import sinks

MERGED = 10


class Table(NamedTuple):
    """schema: of the columns. merge: makes one row of those that belong together; None if each stays. by: a column that
    is never null, such as the day, whose values get folders of their own."""

    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    by: str | None = None


def one_each(keep: Callable[[Column], Column], *key: str) -> Callable[[DataFrame], DataFrame]:
    """Keep one row for each key: the least or greatest (F.min or F.max) by the other columns, compared in their order."""

    def merge(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in key]
        return rows.groupBy(*key).agg(keep(F.struct(*values)).alias("_kept")).select(*key, "_kept.*")

    return merge


def _runs(first: int, end: int) -> Iterator[tuple[int, int]]:
    """The largest merged runs (first batch, how many) that make up the batches from `first` to before `end`."""
    while first < end:
        size = 1
        while first % (size * MERGED) == 0 and first + size * MERGED <= end:
            size *= MERGED
        yield first, size
        first += size


class Outputs:
    def __init__(self, spark: SparkSession, folder: str, tables: dict[str, Table]) -> None:
        self.spark, self.folder, self.tables = spark, folder, tables

    def batches(self) -> int:
        """How many batches are committed; they are numbered from 0."""
        try:
            last = self.spark.read.schema("rows long, batch long").parquet(f"{self.folder}/commits").agg(F.max("batch")).first()[0]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0
        return 0 if last is None else last + 1

    def read(self, name: str, parts: list | None = None) -> DataFrame:
        """The rows of a table as of the newest commit. parts: only these values of its column `by`."""
        return self._read(name, _runs(0, self.batches()), parts)

    def _read(self, name: str, runs: Iterable[tuple[int, int]], parts: list | None = None) -> DataFrame:
        table, root = self.tables[name], f"{self.folder}/{name}"
        paths = [f"{root}/run={first}-{first + size - 1}" for first, size in runs]
        if not paths:
            return self.spark.createDataFrame([], table.schema)
        rows = self.spark.read.schema(f"{table.schema}, run string").option("basePath", root).parquet(*paths).select(*StructType.fromDDL(table.schema).names)
        if parts is not None:
            rows = rows.where(F.col(table.by).isin(parts))
        return table.merge(rows) if table.merge and len(paths) > 1 else rows

    def _write(self, name: str, rows: DataFrame, first: int, size: int) -> None:
        table = self.tables[name]
        rows = rows.select(*StructType.fromDDL(table.schema).names)
        if table.by:  # else every task would write a file for each value
            rows = rows.hint("rebalance", table.by)
        writer = rows.write.mode("overwrite")
        (writer.partitionBy(table.by) if table.by else writer).parquet(f"{self.folder}/{name}/run={first}-{first + size - 1}")

    def batch(self, number: int) -> Batch:
        return Batch(self, number)

    def follow(self, rows: DataFrame, step: Callable[[DataFrame, Batch], None], checkpoint: str) -> None:
        """Run a stream until its input is consumed; `step` adds the rows of each micro-batch to the tables."""

        def write(part: DataFrame, number: int) -> None:
            if number >= self.batches():
                with self.batch(number) as batch:
                    step(part, batch)

        sinks.write_batches(rows, write, checkpoint)


class Batch:
    """One batch: committed when its `with` block ends without an error."""

    def __init__(self, outputs: Outputs, number: int) -> None:
        self.outputs, self.number, self.added = outputs, number, set()

    def known(self, name: str, parts: list | None = None) -> DataFrame:
        """The rows of a table before this batch."""
        return self.outputs._read(name, _runs(0, self.number), parts)

    def so_far(self, name: str) -> DataFrame:
        """The rows of a table with those that this batch has added."""
        return self.outputs._read(name, [*_runs(0, self.number), (self.number, 1)])

    def add(self, name: str, rows: DataFrame) -> DataFrame:
        """Write rows to a table, merged among themselves, and return them as they were written."""
        table = self.outputs.tables[name]
        own = rows.select(*StructType.fromDDL(table.schema).names)
        self.outputs._write(name, table.merge(own) if table.merge else own, self.number, 1)
        self.added.add(name)
        return self.outputs._read(name, [(self.number, 1)])

    def __enter__(self) -> Batch:
        return self

    def __exit__(self, failed: type | None, *_: object) -> None:
        if failed:
            return
        out, end = self.outputs, self.number + 1
        for name, table in out.tables.items():
            if name not in self.added:
                out._write(name, out.spark.createDataFrame([], table.schema), self.number, 1)
            size = MERGED
            while end % size == 0:
                smaller = [(first, size // MERGED) for first in range(end - size, end, size // MERGED)]
                out._write(name, out._read(name, smaller), end - size, size)
                size *= MERGED
        commit = out.spark.range(1).select(F.lit(len(self.added)).cast("long").alias("rows"))
        commit.coalesce(1).write.mode("overwrite").parquet(f"{out.folder}/commits/batch={self.number}")
