"""Splitting Arrow columns of text into words with array arithmetic.

A word is a longest run of characters other than space and the control
characters tab to carriage return. All work is on UTF-8 bytes; these six
separators are single bytes, so no character is ever cut.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class Texts:
    """UTF-8 bytes of many texts end to end; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass(frozen=True)
class Words:
    """The words of many texts: text i has words[offsets[i]:offsets[i + 1]].

    `codes` numbers equal words alike, `vocabulary` holds the word of each
    number; `starts` and `ends` are byte places in the texts.
    """

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray
    ends: np.ndarray


def as_texts(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The bytes behind an Arrow column of strings or bytes; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return Texts(data, offsets - offsets[0])


def release_memory() -> None:
    """Give freed memory back to the system: idle workers live on and would hold it while other tasks need it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most `limit` bytes of `column`, or one row.

    Array arithmetic on a text needs many times its bytes; this keeps a
    worker's memory to a multiple of `limit` or of the longest text.
    """
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        total, start = np.cumsum(size), 0
        while start < batch.num_rows:
            done = total[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(total, done + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    release_memory()


def split_words(texts: Texts, lower: bool = False) -> Words:
    """Every word of every text; `lower` first lower-cases A to Z."""
    inside = ~IS_SPACE[texts.data]
    first = np.zeros(len(inside) + 1, dtype=bool)
    first[texts.offsets] = True
    before, after = np.ones(len(inside), dtype=bool), np.ones(len(inside), dtype=bool)
    before[1:] = ~inside[:-1]
    after[:-1] = ~inside[1:]
    starts = np.flatnonzero(inside & (before | first[:-1]))
    ends = np.flatnonzero(inside & (after | first[1:])) + 1
    letters = texts.data[inside]
    if lower:
        letters = LOWER[letters]
    bounds = np.zeros(len(starts) + 1, dtype=np.int64)
    np.cumsum(ends - starts, out=bounds[1:])
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
    coded = words.dictionary_encode()
    return Words(coded.indices.to_numpy(), np.searchsorted(starts, texts.offsets), coded.dictionary, starts, ends)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of values[offsets[i]:offsets[i + 1]] for each i, empty ranges included."""
    total = np.zeros(len(values) + 1, dtype=np.int64 if values.dtype.kind in "bui" else np.float64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]

