"""One pass over the UTF-8 bytes of many texts: words, different words, capitals, code points, symbols.

The pass is a finite-state transducer with two states, outside a word and inside one. A table says
for each state and byte what to count; the state before a byte is known from the byte in front of it,
so all steps are looked up at once. The words it finds go into a hash table whose entries are
compared byte by byte, so two words count as one only if they are equal.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from martflow.llm.words import GAPS, mix, words_of

SYMBOLS = b"#$%&*|"
_WORD, _CAPITAL, _POINT, _SYMBOL = 1, 2, 4, 8


def _table() -> np.ndarray:
    """(state, byte): what is counted there. State 1 is inside a word."""
    steps = np.zeros((2, 256), np.uint8)
    for byte in range(256):
        counted = (_CAPITAL if 65 <= byte <= 90 else 0) | (_SYMBOL if byte in SYMBOLS else 0)
        if byte & 0xC0 != 0x80:  # continuation bytes belong to the code point before them
            counted |= _POINT
        steps[:, byte] = counted
        if byte not in GAPS:
            steps[0, byte] |= _WORD
    return steps


_STEPS = _table()
_INSIDE = np.array([byte not in GAPS for byte in range(256)], np.uint8)


class Counts(NamedTuple):
    """One number for each text."""

    words: np.ndarray
    distinct: np.ndarray
    capitals: np.ndarray
    points: np.ndarray
    symbols: np.ndarray


def _same(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words a and b are the same bytes; eight of them are compared at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    same = sizes[a] == sizes[b]
    left, done = np.flatnonzero(same), 0
    while len(left):
        rest = np.minimum(sizes[a[left]] - done, 8).astype(np.uint64)
        differs = (eight[starts[a[left]] + done] ^ eight[starts[b[left]] + done]) << (np.uint64(64) - np.uint64(8) * rest)
        same[left[differs != 0]] = False
        done += 8
        left = left[(differs == 0) & (sizes[a[left]] > done)]
    return same


def _first_seen(data: np.ndarray, owner: np.ndarray, hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether each word took a place of its own in the table, as one word of each kind and text does."""
    size = 1 << (2 * len(hashes)).bit_length()
    table = np.full(size, -1, np.int64)
    own = np.zeros(len(hashes), bool)
    place = (mix(hashes + owner.astype(np.uint64)) & np.uint64(size - 1)).astype(np.int64)
    left = np.arange(len(hashes))
    while len(left):
        at = place[left]
        free = table[at] < 0
        table[at[free]] = left[free]  # where several words want a free place, one of them stays
        there = table[at]
        own[there[there == left]] = True
        known = (owner[there] == owner[left]) & _same(data, starts, sizes, there, left)
        left = left[~known]
        place[left] = (place[left] + 1) & (size - 1)
    return own


def counts_of(column: pa.Array) -> Counts:
    """The counts of every text of a string column; a null has none of anything."""
    found = words_of(column)
    texts, data = found.texts, found.data
    state = np.zeros(len(data), np.uint8)
    state[1:] = _INSIDE.take(data[:-1])
    state[texts[:-1][texts[:-1] < len(data)]] = 0  # every text starts outside a word
    counted = _STEPS.ravel().take(state.astype(np.intp) << 8 | data)

    def per_text(what: int) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(counted & what), texts))

    words = per_text(_WORD)
    owner = np.repeat(np.arange(len(words)), words)
    own = _first_seen(data, owner, found.hashes, found.starts, found.ends - found.starts)
    return Counts(words, np.bincount(owner[own], minlength=len(words)), per_text(_CAPITAL), per_text(_POINT), per_text(_SYMBOL))
