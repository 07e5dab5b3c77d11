"""Word hashes of whole text columns, computed on Arrow buffers with numpy.

Words are runs of ASCII letters and digits and of any non-ASCII bytes; ASCII
letters are folded to lower case.  Hashing works on the bytes of many texts at
once, so no text is ever split into Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes hashed at a time: bounds the temporary arrays of a worker.
SLICE_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_FOLD = np.zeros(256, np.uint8)
for _byte in range(256):
    _char = chr(_byte)
    if _byte >= 128 or _char.isalnum():
        _FOLD[_byte] = ord(_char.lower()) if _byte < 128 else _byte

_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


class Words(NamedTuple):
    """The words of some texts, in order.  ``counts`` has the words of each text;
    ``start`` and ``end`` are byte offsets in the word's own text."""

    hashes: np.ndarray
    counts: np.ndarray
    start: np.ndarray
    end: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finalizer of MurmurHash3)."""
    values = values.astype(np.uint64, copy=True)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(33)
    return values


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``length`` of each."""
    global _powers
    if len(_powers[0]) < length:
        tables = []
        for base in (_BASE, _INVERSE):
            table = np.full(length, base, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers = tuple(tables)
    return _powers


def hash_runs(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Hashes of the byte runs that begin at ``start`` and reach to the next one; none is empty.

    A run's hash is a polynomial in its bytes.  Terms are weighted by their place in
    ``data``, summed per run, and divided by the weight of the run's start.  Zeros add nothing.
    """
    if not len(start):
        return np.zeros(0, np.uint64)
    powers, inverses = _power_tables(len(data))
    return mix(np.add.reduceat(data * powers[:len(data)], start) * inverses[start])


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``slice_bytes`` of text each; a longer text has a range of its own."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64))
    row = 0
    while row < len(texts):
        before = ends[row - 1] if row else 0
        upto = max(row + 1, int(np.searchsorted(ends, before + slice_bytes, side="right")))
        yield row, upto
        row = upto


def hash_words(texts: pa.Array) -> Words:
    """Hash every word of ``texts``; a null text has no words."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    first, last = int(offsets[0]), int(offsets[-1])
    if first == last:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(texts), np.int64), none, none)
    folded = _FOLD[np.frombuffer(data, np.uint8, last - first, first)]
    offsets = offsets - first
    inside = folded != 0
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    bounds = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(folded))]
    begins[bounds] = inside[bounds]
    stops[bounds - 1] = inside[bounds - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    if not len(start):
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts), np.int64), start, end)
    counts = np.diff(np.searchsorted(start, offsets))
    own = np.repeat(offsets[:-1], counts)
    return Words(hash_runs(folded, start), counts, start - own, end - own)


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a text, the index of each run's
    first word, and how many runs each text has.  A text with fewer words, but at
    least one, has one run holding all of them."""
    counts = np.where(words.counts >= size, words.counts - size + 1, np.minimum(words.counts, 1))
    first = np.cumsum(words.counts) - words.counts
    at = np.repeat(first, counts) + ranges(counts)
    stop = np.repeat(first + words.counts, counts)
    hashes = np.zeros(len(at), np.uint64)
    for step in range(size):
        place = at + step
        inside = place < stop
        word = words.hashes[np.minimum(place, max(len(words.hashes) - 1, 0))] if len(at) else hashes
        hashes = hashes * np.uint64(_BASE) + np.where(inside, word, np.uint64(1))
    return mix(hashes), at, counts


def ranges(counts: np.ndarray) -> np.ndarray:
    """0..count-1 for each count, one after another."""
    total = int(counts.sum())
    return np.arange(total) - np.repeat(np.cumsum(counts) - counts, counts)
