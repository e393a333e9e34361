"""All pairs of vectors whose inner product reaches a threshold, one threshold for each query.

Vectors are indexed by dimension. A vector's first dimensions are left out for as long as their norm,
times that of any query, stays below the least threshold: a pair that shares nothing else cannot reach it.
Scores are added up over the index, pairs that the norms of the rest cannot lift to their threshold
are dropped, and only what remains is scored exactly.
"""

from __future__ import annotations

import numpy as np

GROUP = 8
QUERIES = 256


def _norms_upto(vectors: np.ndarray) -> np.ndarray:
    """(vector, group): the norm of all dimensions before that group."""
    squares = np.add.reduceat(vectors * vectors, np.arange(0, vectors.shape[1], GROUP), axis=1)
    return np.sqrt(np.column_stack((np.zeros(len(vectors)), np.cumsum(squares, axis=1))))


class Index:
    """An index over the rows of a matrix of whole numbers."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.order = np.argsort(np.square(vectors).sum(axis=0), kind="stable")  # weak dimensions first, as they can be left out
        self.vectors = vectors[:, self.order]
        self.upto = _norms_upto(self.vectors)

    def reaching(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, row, score) of every pair whose score is at least the query's threshold."""
        parts = [self._reaching(queries[at : at + QUERIES, self.order], least[at : at + QUERIES], at) for at in range(0, len(queries), QUERIES)]
        parts = parts or [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        return tuple(np.concatenate(p) for p in zip(*parts, strict=True))

    def _reaching(self, queries: np.ndarray, least: np.ndarray, at: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        upto = _norms_upto(queries)
        # left_out[row]: how many groups the index omits. Rows are sorted by it, so a group lists the rows up to some place.
        reach = self.upto[:, :, None] * upto.max(axis=0)[None, :, None]
        left_out = np.maximum(0, (reach[:, :, 0] < least.min()).sum(axis=1) - 1)
        rows = np.argsort(left_out, kind="stable")
        listed = np.searchsorted(left_out[rows], np.arange(self.upto.shape[1]), "right")
        partial = np.zeros((len(queries), len(rows)))
        start = 0
        while start < len(listed) - 1:  # groups that list the same rows are added up together
            end = start + 1
            while end < len(listed) - 1 and listed[end] == listed[start]:
                end += 1
            own, dims = rows[: listed[start]], slice(start * GROUP, end * GROUP)
            partial[:, : len(own)] += queries[:, dims] @ self.vectors[own, dims].T
            start = end
        # What the omitted groups can add at most. Half a unit covers rounding, as scores are whole.
        rest = np.take_along_axis(self.upto[rows], left_out[rows, None], 1).T * upto[:, left_out[rows]]
        query, place = np.nonzero(partial + rest >= least[:, None] - 0.5)
        row, score = rows[place], partial[query, place]
        open_ = np.flatnonzero(left_out[row])
        for some in np.array_split(open_, len(open_) // (1 << 17) + 1):
            score[some] = np.einsum("ij,ij->i", queries[query[some]], self.vectors[row[some]])
        good = score >= least[query]
        return query[good] + at, row[good], score[good]
