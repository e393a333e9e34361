"""Toxicity, licences and resampling: accuracy on rows kept back, and odd rows made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martflow.llm import licences, resampling, toxicity


@pytest.fixture(scope="module")
def tables(spark, sf01):
    return tuple(spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))


def test_toxicity_on_rows_kept_back(tables):
    docs, labels = tables
    unseen = F.col("doc_id") % 4 == 0
    found = toxicity.toxicity(docs, labels.where(~unseen)).join(labels.where(unseen).withColumnRenamed("toxic", "truth"), "doc_id")
    n = {(r.truth, r.is_toxic): r["count"] for r in found.groupBy("truth", "is_toxic").count().collect()}
    assert n.get((0, True), 0) <= 1 and n.get((1, True), 0) >= 0.7 * (n.get((1, True), 0) + n.get((1, False), 0)) > 0


def test_resampling_keeps_good_documents(tables):
    docs, labels = tables
    unseen = F.col("doc_id") % 4 == 0
    target = docs.join(labels.where(~unseen & (F.col("quality") == 1)), "doc_id")
    kept = resampling.resampled(docs, target, 0.85)
    assert kept.count() == 850
    rates = {r.quality: r[1] for r in labels.where(unseen).join(kept, "doc_id", "left").groupBy("quality").agg(F.avg(F.col("log_weight").isNotNull().cast("int"))).collect()}
    assert rates[1] > 0.9 and rates[0] < 0.4


def test_target_has_all_documents_labelled_good(spark, tmp_path):
    docs = spark.range(12000).selectExpr("id as doc_id", "'word' as text")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "cast(doc_id % 12 > 0 as int) as quality").write.parquet(f"{tmp_path}/labels.parquet")
    target = resampling.labelled_good(*(spark.read.parquet(f"{tmp_path}/{t}.parquet") for t in ("documents", "labels")))
    assert target.count() == 11000 == resampling.bucket_counts(target).sum()
    assert target.where("doc_id % 12 = 0").isEmpty()
    assert resampling.good_documents(spark, str(tmp_path)).count() == 11000


def test_kth_largest(spark):
    values = [5, -3, 5, 2**62, -(2**63), 0, 7, 7]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    assert [resampling.kth_largest(rows, "v", k + 1) for k in range(8)] == sorted(values, reverse=True)


def test_licences_match_the_notices_in_documents(tables):
    docs, _ = tables
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "line"))
    plain = {
        "apache": "Licensed under the Apache License, Version 2.0.",
        "mit": "Released under the MIT License.",
        "gpl": "This work is licensed under the GNU General Public License, version 3.",
        "cc-by-nc": "Licensed under CC BY-NC 4.0.",
        "reserved": "All rights reserved.",
    }
    truth = {(r.doc_id, r.paragraph): f for f, n in plain.items() for r in lines.where(F.col("line") == n).collect()}
    found = {(r.doc_id, r.paragraph): r.family for r in licences.licence_notices(docs).collect()}
    assert truth and sum(found.get(k) == f for k, f in truth.items()) >= 0.95 * len(truth)
    assert len(set(found) - set(truth)) <= 0.05 * len(truth)


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", None), (3, "All rights reserved.\n\nAll rights reserved.", "x"), (None, "word " * 9000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(3, 0, 1)], "doc_id long, toxic int, quality int")
    assert {r.doc_id: r.is_toxic for r in toxicity.toxicity(docs, labels).collect()} == {1: False, 2: False, 3: False, None: False}
    assert toxicity.without_toxic(docs, labels).columns == docs.columns
    assert {(r.doc_id, r.paragraph) for r in licences.licence_notices(docs).collect()} == {(3, 0), (3, 2)}
    assert [resampling.resampled(docs, docs.where("doc_id = 3"), share).count() for share in (0.0, 1.0)] == [0, 4]
    none = docs.limit(0)
    assert toxicity.toxicity(none, labels.limit(0)).count() == licences.licence_notices(none).count() == resampling.resampled(none, none, 0.5).count() == 0
    assert not any(r.is_toxic for r in toxicity.toxicity(docs, labels.limit(0)).collect())
