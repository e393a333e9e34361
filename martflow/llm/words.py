"""Words of a whole Arrow column as numpy arrays of 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. UTF-8 never uses those bytes inside a character, so the column's buffer is
cut without decoding it. No Python code runs for a single word or text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GAPS = b" \t\n\v\f\r"
PIECE = 1 << 19
ROWS = 1 << 16
_ODD = 0x9E3779B97F4A7C15
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(GAPS)] = False


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of unsigned 64-bit values in which every bit counts."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count - 1), modulo 2**64."""
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
_VALUES[list(GAPS)] = 0
_LOWERED = _VALUES.copy()
_LOWERED[65:91] = _VALUES[97:123]
_KINDS = np.array([0 if c in GAPS else 1 if c > 127 or chr(c).isalnum() else 2 for c in range(256)], np.uint8)
_UP, _DOWN = powers(_ODD, PIECE), powers(pow(_ODD, -1, 1 << 64), PIECE)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order; far faster than numpy's own search for them."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


class Words(NamedTuple):
    """hashes: of all words in order. first: for each text the index of its first word, then
    their number. starts, ends: of each word in data. texts: where each text starts in data."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    texts: np.ndarray


def words_of(column: pa.Array, lower: bool = False, signs: bool = False) -> Words:
    """The words of a string column; a null has none. `lower` ignores the case of A-Z; `signs`
    parts letters and digits from runs of other ASCII characters, which are words of their own."""
    column = column.cast(pa.large_string()).fill_null("")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    texts = offsets - offsets[0]
    inside = _IS_WORD.take(data)
    opens, closes = inside.copy(), inside.copy()
    change = np.diff(_KINDS.take(data)) != 0 if signs else inside[1:] != inside[:-1]
    opens[1:] &= change
    closes[:-1] &= change
    cuts = texts[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    opens[cuts], closes[cuts - 1] = inside[cuts], inside[cuts - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    values = _LOWERED if lower else _VALUES
    hashes, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + PIECE, "right")))
        own, size = starts[at:to] - low, int(ends[to - 1] - low)
        up, down = (_UP, _DOWN) if size <= PIECE else (powers(_ODD, size), _DOWN)
        hashes[at:to] = np.add.reduceat(values.take(data[low : low + size]) * up[:size], own) * down[own]
        at = to
    return Words(mix(hashes), np.searchsorted(starts, texts), starts, ends, data, texts)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every `length` consecutive hashes, one for each start."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total, done = np.zeros(count, np.uint64), 0
    part, width, base = hashes, 1, _ODD  # part: of `width` consecutive ones; doubled as needed
    while True:
        if length & width:
            total = total * np.uint64(base) + part[done : done + count]
            done += width
        if width * 2 > length:
            return mix(total)
        part = part[:-width] * np.uint64(base) + part[width:]
        width, base = width * 2, base * base % (1 << 64)


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = PIECE) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about `most` bytes of text, with 1 to ROWS rows each, so that the
    arrays made for a slice stay small whatever the size of a batch."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        at, ends = 0, np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        while at < len(ends):
            to = max(at + 1, int(np.searchsorted(ends[: at + ROWS], (ends[at - 1] if at else 0) + most, "right")))
            yield batch.slice(at, to - at)
            at = to
