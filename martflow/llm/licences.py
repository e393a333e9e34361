"""Licence notices in documents, by paragraph.

A linear model on one- and two-word sequences says whether a paragraph is a licence notice,
and one for each family which licence it names. The models are trained here, on altered
copies of the notices below and on paragraphs of the corpus. Scores are turned into
probabilities on rows kept back from training. A family is named only if its probability is
high enough and the paragraph also resembles one of the family's notices; otherwise the notice
is reported as unknown, or dropped if it resembles none at all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.linear import Model, fitted, grams, predicted
from martflow.llm.words import slices

# Short forms of public licence notices, by family.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0.", "You may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org/licenses/LICENSE-2.0"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "Released under the BSD 3-Clause License."],
    "cc-by": ["This work is licensed under a Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0."],
    "cc-by-nc": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "Licensed under CC BY-NC 4.0."],
    "cc-by-sa": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "Licensed under CC BY-SA 4.0."],
    "cc0": ["To the extent possible under law, the author has waived all copyright and related rights to this work.", "Dedicated to the public domain under CC0 1.0."],
    "gpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation", "This work is licensed under the GNU General Public License, version 3."],
    "lgpl": ["This library is free software; you can redistribute it under the terms of the GNU Lesser General Public License."],
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "Released under the MIT License."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "reserved": ["All rights reserved.", "Copyright. All rights reserved. No part of this publication may be reproduced without permission."],
}
SIZES = (1, 2)
COPIES = 60
MOST_DOCUMENTS = 2_000
LIKELY = 0.5
ALIKE = 0.5
FAINT = 0.2


def _sets(texts: list[str]) -> list[set[int]]:
    owner, bucket = grams(pa.array(texts, pa.string()), SIZES)
    return [set(x.tolist()) for x in np.split(bucket, np.searchsorted(owner, np.arange(1, len(texts))))[: len(texts)]]


def _likeness(texts: list[str]) -> np.ndarray:
    """For each text and family, how much of the best notice the text has."""
    notices = {f: _sets(n) for f, n in NOTICES.items()}
    return np.array([[max(len(own & n) / len(n) for n in notices[f]) for f in NOTICES] for own in _sets(texts)]).reshape(len(texts), len(NOTICES))


def trained(other: list[str], seed: int = 0) -> list[tuple[Model, Model]]:
    """A model and its calibration for `is a notice` and for each family. other: ordinary paragraphs."""
    draw, texts, family = np.random.default_rng(seed), [], []
    plain = [p for p, best in zip(other, _likeness(other).max(axis=1, initial=0), strict=True) if best < ALIKE] or ["the"]
    for k, notices in enumerate(NOTICES.values()):
        for notice in notices:
            for _ in range(COPIES):
                words = [w for w in notice.split() if draw.random() > 0.1]
                around = plain[draw.integers(len(plain))].split()[: draw.integers(6)]
                texts.append(" ".join(around + words if draw.random() < 0.5 else words + around))
                family.append(k)
    texts, family = texts + plain, np.array(family + [-1] * len(plain))
    owner, bucket = grams(pa.array(texts, pa.string()), SIZES)
    kept = np.arange(len(texts)) % 4 == 0  # for the calibration
    models = []
    for k in range(-1, len(NOTICES)):
        truth = (family >= 0 if k < 0 else family == k).astype(float)
        use = ~kept if k < 0 else ~kept & (family >= 0)
        place, within = np.cumsum(use) - 1, use[owner]
        model = fitted(place[owner[within]], bucket[within], np.zeros((use.sum(), 0)), truth[use], prior=2.0, least=0.5)
        score = _logit(predicted(model, owner, bucket, np.zeros((len(texts), 0))))
        use = kept if k < 0 else kept & (family >= 0)
        models.append((model, fitted(np.empty(0, int), np.empty(0, int), score[use, None], truth[use], size=1, steps=300)))
    return models


def _logit(p: np.ndarray) -> np.ndarray:
    return np.log(p / (1 - p))


def _probability(models: tuple[Model, Model], owner: np.ndarray, bucket: np.ndarray, count: int) -> np.ndarray:
    score = _logit(predicted(models[0], owner, bucket, np.zeros((count, 0))))
    return predicted(models[1], np.empty(0, int), np.empty(0, int), score[:, None])


def licence_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each paragraph (line) that is a licence notice.

    Returns the document's id, `paragraph` (from 0), `family` (a key of NOTICES, or `unknown`),
    its `probability` and `likeness` (how much of the family's closest notice the paragraph
    has). For training, the paragraphs of at most about MOST_DOCUMENTS documents are collected.
    Null and empty texts have no paragraphs.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    share = min(1.0, MOST_DOCUMENTS / max(1, texts.count()))
    drawn = texts.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000)).where("text is not null")
    models = trained([r[0] for r in drawn.select(F.explode(F.split("text", "\n"))).where("trim(col) != ''").toLocalIterator()])
    names = list(NOTICES)

    def rows(batches):
        for batch in slices(batches, "text"):
            lists = pc.split_pattern(batch.column("text"), "\n")
            parent, lines = pc.list_parent_indices(lists), pc.list_flatten(lists)
            owner, bucket = grams(lines, SIZES)
            found = np.flatnonzero((np.bincount(owner, minlength=len(lines)) > 0) & (_probability(models[0], owner, bucket, len(lines)) >= LIKELY))
            lines = lines.take(pa.array(found))
            owner, bucket = grams(lines, SIZES)
            chance = np.column_stack([_probability(m, owner, bucket, len(lines)) for m in models[1:]])
            likeness = _likeness(lines.to_pylist())
            best, at = chance.argmax(axis=1), np.arange(len(lines))
            sure = (chance[at, best] >= LIKELY) & (likeness[at, best] >= ALIKE)
            parent = parent.to_numpy()
            notice = pa.array(likeness.max(axis=1, initial=0) >= FAINT)
            out = pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(parent[found])),
                    pa.array((found - np.searchsorted(parent, parent[found])).astype(np.int32)),
                    pa.array([names[b] if s else "unknown" for b, s in zip(best, sure, strict=True)], pa.string()),
                    pa.array(chance[at, best]),
                    pa.array(likeness[at, best]),
                ],
                ["id", "paragraph", "family", "probability", "likeness"],
            )
            yield out.filter(notice)

    kind = docs.schema[id_col].dataType.simpleString()
    return texts.mapInArrow(rows, f"id {kind}, paragraph int, family string, probability double, likeness double").withColumnRenamed("id", id_col)


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices of all documents."""
    return licence_notices(spark.read.parquet(f"{base_dir}/documents.parquet"))
