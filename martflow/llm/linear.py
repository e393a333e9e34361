"""Logistic regression on hashed word n-grams, for models small enough to ship to every task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from martflow.llm.words import distinct, runs, words_of

BITS = 18


def grams(texts: pa.Array, sizes: tuple[int, ...] = (1,), bits: int = BITS, repeats: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of the different n-grams of each text, by text. repeats: of every occurrence."""
    found = words_of(texts, lower=True, signs=True)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(found.first))
    keys = []
    for n in sizes:
        hashes = runs(found.hashes, n)
        keys.append((owner[: len(hashes)] << np.uint64(32) | hashes >> np.uint64(64 - bits))[owner[: len(hashes)] == owner[n - 1 :]])
    keys = np.concatenate(keys) if repeats else distinct(np.concatenate(keys))
    return (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)


class Model(NamedTuple):
    """Weights of the buckets, of further columns, and a constant."""

    buckets: np.ndarray
    columns: np.ndarray
    constant: float


def predicted(model: Model, owner: np.ndarray, bucket: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """The probability for each row of `columns`, whose n-grams are (owner, bucket)."""
    score = np.bincount(owner, model.buckets[bucket], len(columns)) + columns @ model.columns + model.constant
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fitted(owner: np.ndarray, bucket: np.ndarray, columns: np.ndarray, truth: np.ndarray, size: int = 1 << BITS, steps: int = 100, rate: float = 0.1, prior: float = 20.0, least: float = 1.0) -> Model:
    """A regression fitted by gradient steps, each weight with its own rate.

    An n-gram enters with the logarithm of how much likelier it is in one class than in the
    other, so that thousands of common words, which tell nothing, cannot drown a telling one.
    `prior` texts of average kind are added for each n-gram; rare ones then say little. N-grams
    whose logarithm is below `least` on either side are left out.
    """
    used, place = np.unique(bucket, return_inverse=True)
    true, every, share = np.bincount(place, truth[owner], len(used)), np.bincount(place, minlength=len(used)), np.clip(truth.mean() if len(truth) else 0, 1e-6, 1 - 1e-6)
    ratio = np.log((true + prior * share) / share) - np.log((every - true + prior * (1 - share)) / (1 - share))
    telling = np.abs(ratio) >= least
    rank, inside = np.cumsum(telling) - 1, telling[place]
    owner, place, used, ratio = owner[inside], rank[place[inside]], used[telling], ratio[telling]
    weights, squares = np.concatenate([np.full(len(used), 0.1), np.zeros(columns.shape[1]), [np.log(share / (1 - share))]]), np.full(len(used) + columns.shape[1] + 1, 1e-8)
    for _ in range(steps):
        model = Model(ratio * weights[: len(used)], weights[len(used) : -1], weights[-1])
        error = (predicted(model, owner, place, columns) - truth) / max(1, len(truth))
        slope = np.concatenate([ratio * np.bincount(place, error[owner], len(used)), error @ columns, [error.sum()]])
        squares += slope**2
        weights = weights - rate * slope / np.sqrt(squares)
    buckets = np.zeros(size)
    buckets[used] = ratio * weights[: len(used)]
    return Model(buckets, weights[len(used) : -1], float(weights[-1]))
