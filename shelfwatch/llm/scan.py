"""Whole-text scanning inside Arrow tasks: words and their hashes as numpy arrays.

The text operators look at every byte of every text.  They read a text column
straight from its Arrow buffer, so no Python string is made per row, and work on
slices of a few megabytes, so a task's memory does not depend on how many rows
Spark puts in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SLICE_ROWS = 2048
BASE = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

#: Bytes between words: ASCII white space, or everything but ASCII letters and non-ASCII.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
NO_LETTER = np.ones(256, dtype=bool)
NO_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * _FIRST
    x = (x ^ (x >> np.uint64(27))) * _SECOND
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in runs of at most ``limit`` text bytes (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_bytes(batch.column(column))[1][1:]
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = int(np.searchsorted(ends, before + limit, side="right"))
            stop = min(max(start + 1, stop), start + SLICE_ROWS)
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row (null: none), and where each begins (one more at the end)."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    held = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)
    return held[at[0]:at[-1]], at - at[0]


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each range, none of them empty, read eight at a time."""
    if not len(start):
        return np.zeros(0, np.uint64)
    length = end - start
    blocks = (length + 7) >> 3
    first = np.cumsum(blocks) - blocks
    place = np.arange(first[-1] + blocks[-1]) - np.repeat(first, blocks)
    eights = np.ndarray(len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    held = eights[np.repeat(start, blocks) + (place << 3)]
    over = (-length & 7).astype(np.uint64) << np.uint64(3)
    last = first + blocks - 1
    held[last] &= np.uint64(0xFFFFFFFFFFFFFFFF) >> over
    held = mix(held + (place + 1).astype(np.uint64) * BASE)
    return mix(np.add.reduceat(held, first) + length.astype(np.uint64))


class Words:
    """Words of a slice of texts: maximal runs of bytes outside ``between``.

    ``data``: the bytes scanned (A-Z lower-cased if asked for); ``start``, ``end``: byte
    range of each word; ``doc``: its text's place in the slice; ``count``: words per
    text; ``first``: index of each text's first word (one more at the end).
    """

    def __init__(self, texts: pa.Array, lower: bool = False, between: np.ndarray = SPACE):
        raw, self.offsets = text_bytes(texts)
        self.data = _LOWER[raw] if lower else raw
        self.size = len(texts)
        inside = ~between[self.data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        bounds = self.offsets[1:-1]
        bounds = bounds[(bounds > 0) & (bounds < len(inside))]
        opens[bounds] = inside[bounds]
        closes[bounds - 1] = inside[bounds - 1]
        self.start = np.flatnonzero(opens)
        self.end = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        self.count = np.diff(self.first)
        self.doc = np.repeat(np.arange(self.size), self.count)

    def hashes(self) -> np.ndarray:
        return range_hashes(self.data, self.start, self.end)


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive bounds in ``first`` (0 for an empty range)."""
    total = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind in "fu" else np.int64),
                            np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]


def shingles(words: Words, size: int, short: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words inside one text, the run's text and its first word.

    With ``short``, a text of fewer words gives its whole sequence as one run.
    """
    hashes = words.hashes()
    width = np.minimum(words.count, size) if short else np.full(words.size, size)
    runs = np.where(words.count > 0, np.maximum(words.count - width + 1, 0), 0)
    doc = np.repeat(np.arange(words.size), runs)
    at = np.arange(len(doc)) - np.repeat(np.cumsum(runs) - runs, runs) + words.first[doc]
    out = np.zeros(len(doc), np.uint64)
    last = max(len(hashes) - 1, 0)
    few = width[doc] if (width < size).any() else None
    for i in range(size):
        new = mix(out * BASE + hashes[np.minimum(at + i, last)] + np.uint64(1)) if len(doc) else out
        out = new if few is None else np.where(i < few, new, out)
    return out, doc, at
