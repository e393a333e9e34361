"""Toxicity by a chain of classifiers.

One linear model for each category, in a fixed order. A later model also sees the
probabilities that the earlier ones gave. For training, those come from models that did not
see the row (the rows are dealt into folds), so that later models learn how far to trust them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.linear import Model, fitted, grams, predicted
from martflow.llm.words import slices

MOST_ROWS = 10_000
FOLDS = 3
THRESHOLD = 0.4
# English words that tell the two kinds of toxic text apart.
INSULTS = ("clown", "idiot", "loser", "moron", "scum", "stupid")
CONTEMPT = ("disgusting", "pathetic", "trash", "worthless")


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = MOST_ROWS, id_col: str = "doc_id") -> DataFrame:
    """About `most` labelled documents at the most, drawn by a hash of their id."""
    share = min(1.0, most / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.join(F.broadcast(drawn), id_col)


def trained_chain(sample: DataFrame, categories: dict[str, Column], text_col: str = "text") -> list[Model]:
    """A model for each category. sample: a bounded number of rows, whose n-grams are collected."""

    names = list(categories)

    def features(batches):
        for batch in slices(batches, "text"):
            owner, bucket = grams(batch.column("text"))
            ends = np.searchsorted(owner, np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends), pa.array(bucket.astype(np.int32))), *batch.columns[1:]], ["buckets", *names])

    truth = [F.coalesce(c.cast("double"), F.lit(0.0)).alias(name) for name, c in categories.items()]
    columns = ", ".join(f"`{name}` double" for name in names)
    rows = sample.select(F.col(text_col).alias("text"), *truth).mapInArrow(features, f"buckets array<int>, {columns}").toArrow()
    lists = rows.column("buckets").combine_chunks()
    owner = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy(zero_copy_only=False))
    bucket, fold = lists.flatten().to_numpy().astype(np.int64), np.arange(len(rows)) % FOLDS
    models, earlier = [], np.zeros((len(rows), 0))
    for name in names:
        known, unseen = rows.column(name).to_numpy(), np.zeros(len(rows))
        for k in range(FOLDS if name != names[-1] else 0):
            rest, own = (np.flatnonzero(fold != k), np.flatnonzero(fold == k))
            place = np.zeros(len(rows), np.int64)
            place[rest], place[own] = np.arange(len(rest)), np.arange(len(own))
            within = fold[owner] == k
            model = fitted(place[owner[~within]], bucket[~within], earlier[rest], known[rest])
            unseen[own] = predicted(model, place[owner[within]], bucket[within], earlier[own])
        models.append(fitted(owner, bucket, earlier, known))
        earlier = np.column_stack([earlier, unseen])
    return models


def scored(docs: DataFrame, models: list[Model], names: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of every document and a probability for each category; a null text counts as empty."""

    def rows(batches):
        for batch in slices(batches, "text"):
            owner, bucket = grams(batch.column("text"))
            columns = np.zeros((len(batch), 0))
            for model in models:
                columns = np.column_stack([columns, predicted(model, owner, bucket, columns)])
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c) for c in columns.T)], ["id", *names])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(rows, f"id {kind}, " + ", ".join(f"`{n}` double" for n in names)).withColumnRenamed("id", id_col)


def toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's probabilities `insult`, `contempt` and `toxic`, and `is_toxic`.

    The models are fitted on at most about MOST_ROWS rows of labels (id and `toxic`, 0 or 1).
    A toxic row also counts for the two finer categories if it has one of their words. Without
    labels no document is toxic.
    """
    sample = labelled_sample(docs.select(id_col, text_col), labels.where("toxic is not null").select(id_col, "toxic"), id_col=id_col)
    has = lambda words: (F.col("toxic") == 1) & F.lower(text_col).rlike(rf"\b({'|'.join(words)})\b")
    chain = {"insult": has(INSULTS), "contempt": has(CONTEMPT), "toxic": F.col("toxic") == 1}
    found = scored(docs, trained_chain(sample, chain, text_col), list(chain), id_col, text_col)
    return found.withColumn("is_toxic", F.col("toxic") > THRESHOLD)


def without_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents, with all their columns, that are not toxic."""
    return docs.join(toxicity(docs, labels, id_col).where("is_toxic").select(id_col), id_col, "left_anti")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labelled ones."""
    return toxicity(*(spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "labels")))
