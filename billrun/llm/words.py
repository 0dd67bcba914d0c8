"""Word splitting and hashing over whole Arrow text columns.

A text column is one buffer of UTF-8 bytes with offsets, so all texts of a
batch are split and hashed by a few NumPy passes, without a Python object per
text or word. Both word rules below are rules on bytes: every byte of a
non-ASCII character is at least 0x80 and belongs to a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are processed in slices of whole texts of about this many bytes.
SLICE_BYTES = 2_000_000

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_SPACE = np.ones(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = False
_ALNUM = np.zeros(256, dtype=bool)
_ALNUM[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_MASK = np.array([(1 << 8 * k) - 1 for k in range(9)], dtype=np.uint64)
_K1, _K2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * _K2
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive texts: byte ranges in ``data``, hashes, and each text's first word."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def phrase(self, lo: int, hi: int) -> bytes:
        """The words ``lo`` to ``hi`` (exclusive) joined by single spaces."""
        return b" ".join(self.data[s:e].tobytes() for s, e in zip(self.starts[lo:hi], self.ends[lo:hi]))

    def shingles(self, k: int) -> np.ndarray:
        """Hash of the ``k`` words from each position on; those that cross a text's end are meaningless."""
        n = len(self.hashes) - k + 1
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        out = np.zeros(n, dtype=np.uint64)
        with np.errstate(over="ignore"):
            for j in range(k):
                out = out * _K1 + self.hashes[j:j + n]
            return mix(out + np.uint64(k))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and text offsets of a string column; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    n = len(column)
    if n == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows holding about ``limit`` bytes of text."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, offsets = text_bytes(batch.column(text))
        lo = 0
        while lo < batch.num_rows:
            hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, side="right")) - 1)
            yield batch.slice(lo, hi - lo)
            lo = hi


def split_words(column: pa.Array, alphanumeric: bool, fold: bool = True) -> Words:
    """Words of every text, with ASCII letters in lower case unless ``fold`` is false.

    ``alphanumeric``: words are runs of ASCII letters, digits and non-ASCII
    characters; otherwise runs of anything but ASCII white space.
    """
    data, offsets = text_bytes(column)
    n = len(data)
    padded = np.zeros(n + 8, dtype=np.uint8)
    padded[:n] = _FOLD[data] if fold else data
    inside = (_ALNUM if alphanumeric else _SPACE)[padded[:n + 1]]
    inside[n] = False
    begins, stops = inside[:n].copy(), inside[:n].copy()
    begins[1:] &= ~inside[:n - 1]
    stops &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < n]
    begins[edges] = inside[edges]
    edges = offsets[1:][offsets[1:] > 0] - 1
    stops[edges] = inside[edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    words = np.ndarray((n + 1,), dtype="<u8", buffer=padded, strides=(1,))
    size = ends - starts
    with np.errstate(over="ignore"):
        hashes = size.astype(np.uint64) * _K2
        todo, at = np.arange(len(starts)), 0
        while len(todo):
            part = words[starts[todo] + at] & _MASK[np.minimum(size[todo] - at, 8)]
            hashes[todo] = mix((hashes[todo] ^ part) * _K1)
            at += 8
            todo = todo[size[todo] > at]
    return Words(padded[:n], offsets, starts, ends, hashes, np.searchsorted(starts, offsets))
