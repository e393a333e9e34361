"""Tables that batches change together, on rows made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martflow.streaming.outputs import Outputs, Table, one_each

TABLES = {"least": Table("name string, value int, dt int", one_each(F.min, "name"), "dt"), "all": Table("value int")}


def _add(out: Outputs, number: int, rows: list) -> None:
    with out.batch(number) as batch:
        written = batch.add("least", out.spark.createDataFrame([(*r, r[1] % 2) for r in rows], "name string, value int, dt int"))
        batch.add("all", written)


def _found(out: Outputs) -> tuple:
    return {r.name: r.value for r in out.read("least").collect()}, sorted(r.value for r in out.read("all").collect())


def test_a_batch_is_seen_as_a_whole_or_not_at_all(spark, tmp_path):
    out = Outputs(spark, str(tmp_path), TABLES)
    assert (out.batches(), *_found(out)) == (0, {}, [])
    _add(out, 0, [("a", 5), ("a", 4), ("b", 7)])
    with pytest.raises(RuntimeError), out.batch(1) as batch:
        batch.add("least", spark.createDataFrame([("a", 1, 1)], TABLES["least"].schema))
        raise RuntimeError("stopped between two writes")
    assert (out.batches(), *_found(out)) == (1, {"a": 4, "b": 7}, [4, 7])
    _add(out, 1, [("a", 6), ("c", 2)])
    assert (out.batches(), *_found(out)) == (2, {"a": 4, "b": 7, "c": 2}, [2, 4, 6, 7])
    assert {r.name for r in out.read("least", [1]).collect()} == {"b"}


def test_files_are_merged_and_batches_stay_small(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("martflow.streaming.outputs.MERGED", 3)
    out = Outputs(spark, str(tmp_path), TABLES)
    for k in range(10):
        _add(out, k, [("a", 100 - k), (f"n{k}", k)])
    assert _found(out) == ({"a": 91} | {f"n{k}": k for k in range(10)}, sorted([*range(10), *range(91, 101)]))
    runs = {p.name for p in (tmp_path / "least").iterdir()}
    assert {"run=0-8", "run=3-5", "run=9-9"} <= runs
    assert out.read("all").inputFiles() and all("run=0-8" in f or "run=9-9" in f for f in out.read("all").inputFiles())
    assert spark.read.parquet(str(tmp_path / "least" / "run=9-9")).count() == 2
