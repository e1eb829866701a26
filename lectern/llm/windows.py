"""Removing word sequences that an earlier document already holds.

Every run of `length` consecutive words, a window, gets a Rabin-Karp hash.
A row for each window would need many times the text's size in shuffles, so
tasks sort the windows of a portion of documents and send them in compressed
runs, one for each range of hashes. Spark groups the runs by range. There,
equal windows stand together; they go from every document but the one with
the smallest doc_id, and overlapping windows merge into maximal spans.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.llm.repetition import covered
from lectern.llm.suffixes import mixed
from lectern.llm.words import Words, as_texts, release_memory, slices, split_words

_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_SLICE = 1 << 20
#: Bytes of text whose windows a task sorts at once.
PORTION = 8 << 20
#: Bytes of text for each range of hashes, which one task compares: about 4 million windows.
RANGE = 16 << 20
_LAST = np.iinfo(np.int64).max  # stands for a null doc_id

ADDED = ["n_words", "removed", "kept"]


def window_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and 72 bits of hash, in two parts, of every window; none reaches over two texts."""
    n = len(words.codes) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint8)
    digests = b"".join(map(xxhash.xxh3_128_digest, words.vocabulary.to_pylist()))
    values = np.frombuffer(digests, dtype=np.uint64).reshape(-1, 2)[words.codes]
    found = []
    for base, each in zip(_BASES, values.T, strict=True):
        h = np.zeros(n, dtype=np.uint64)
        for i in range(length):
            h = h * np.uint64(base) + each[i : i + n]
        found.append(mixed(h))
    size = np.diff(words.offsets)
    start = np.flatnonzero(np.arange(n) + length <= np.repeat(words.offsets[1:], size)[:n])
    return start, found[0][start], (found[1][start] >> np.uint64(56)).astype(np.uint8)


def _planes(values: np.ndarray) -> bytes:
    """64-bit numbers with all their first bytes first, then all second ones: high bytes that are alike compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


def pack_run(h: np.ndarray, check: np.ndarray, doc: np.ndarray) -> bytes:
    """A run of windows in the order of their hashes, as differences."""
    return zstandard.compress(doc[:1].tobytes() + _planes(np.diff(h, prepend=h.dtype.type(0))) + _planes(doc - doc[0]) + check.tobytes(), 1)


def read_run(run: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = zstandard.decompress(run)
    n = (len(data) - 8) // 17
    h, doc = _from_planes(data[8 : 8 + 8 * n], np.uint64), _from_planes(data[8 + 8 * n : 8 + 16 * n], np.int64)
    return np.cumsum(h, dtype=np.uint64), np.frombuffer(data[8 + 16 * n :], np.uint8), doc + np.frombuffer(data[:8], np.int64)


def first_and_later(h: np.ndarray, check: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the smallest doc of each window, in the order of hashes, and those of its other docs, once each."""
    order = np.lexsort((doc, check, h))
    h, check, doc = h[order], check[order], doc[order]
    new = np.append(True, (h[1:] != h[:-1]) | (check[1:] != check[:-1]))[: len(h)]
    other = np.append(True, doc[1:] != doc[:-1])[: len(h)]
    return order[new], order[~new & other]


def _by_doc(doc: np.ndarray, h: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Each doc with the list of its hashes."""
    order = np.argsort(doc, kind="stable")
    each, start = np.unique(doc[order], return_index=True)
    hashes = pa.array(h[order].view(np.int64))
    return pa.array(each), pa.ListArray.from_arrays(pa.array(np.append(start, len(doc)).astype(np.int32)), hashes)


def repeated_windows(texts: DataFrame, length: int) -> DataFrame:
    """(doc, hash) of the windows of texts (doc, text) that also start in a text with a smaller doc."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = np.uint64(min(1 << 30, math.ceil(size / RANGE) or 1))
    names = ["range", "run", "doc", "gone"]

    def close(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        h, check, doc = (np.concatenate(x) for x in zip(*found, strict=True))
        first, later = first_and_later(h, check, doc)
        docs, gone = _by_doc(doc[later], h[later])  # known already; these only travel on
        h, check, doc = h[first], check[first], doc[first]
        place = ((h >> np.uint64(32)) * ranges >> np.uint64(32)).astype(np.int32)
        each, start = np.unique(place, return_index=True)
        stop = np.append(start[1:], len(h))
        runs = [pack_run(h[a:b], check[a:b], doc[a:b]) for a, b in zip(start, stop, strict=True)]
        n, m = len(runs), len(docs)
        spread = (mixed(docs.to_numpy().astype(np.uint64)) % ranges).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.append(each, spread)), pa.array(runs + [None] * m, pa.binary()), pa.concat_arrays([pa.nulls(n, pa.int64()), docs]), pa.concat_arrays([pa.nulls(n, gone.type), gone])],
            names,
        )

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in slices(batches, limit=_SLICE):
            words = split_words(as_texts(batch.column("text")))
            start, h, check = window_hashes(words, length)
            found.append((h, check, np.repeat(batch.column("doc").to_numpy(), np.diff(words.offsets))[start]))
            held += batch.nbytes
            if held >= PORTION:
                yield close(found)
                found, held = [], 0
        if found:
            yield close(found)
        release_memory()

    def compare(table: pa.Table) -> pa.Table:
        runs = [read_run(r) for r in table.column("run").drop_null().to_pylist()]
        settled = table.select(["doc", "gone"]).drop_null().combine_chunks()
        gone = settled.column("gone").combine_chunks()
        found = pa.table([settled.column("doc").take(pc.list_parent_indices(gone)), gone.flatten()], names=["doc", "hash"])
        if not runs:
            return found
        h, check, doc = (np.concatenate(x) for x in zip(*runs, strict=True))
        _, later = first_and_later(h, check, doc)
        later = later[np.argsort(doc[later], kind="stable")]
        return pa.concat_tables([found, pa.table([doc[later], h[later].view(np.int64)], schema=found.schema)])

    runs = texts.mapInArrow(sort, "range int, run binary, doc long, gone array<long>")
    return runs.groupBy("range").applyInArrow(compare, "doc long, hash long")


def remove_repeated_windows(docs: DataFrame, length: int = 13) -> DataFrame:
    """Remove each word covered by a window of `length` words that also starts in a document with a smaller doc_id.

    Words are compared as they are, and no window reaches over two
    documents. Null text has no words. Rows with equal doc_id are one
    document and take nothing from each other; a null doc_id counts as the
    largest. Windows are equal if 72 bits of hash are: among 10^13 different
    ones, some ten thousand would be taken for repeated. Returns the other columns of `docs` and, in place of text,
    n_words, removed (maximal runs of word numbers as structs of start and
    stop) and kept (the remaining words, joined by one space). Columns
    already called like these are replaced.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=_SLICE):
            texts, gone = as_texts(batch.column("text")), batch.column("gone")
            words = split_words(texts)
            size = np.diff(words.offsets)
            row = np.repeat(np.arange(len(size)), size)
            start, h, _ = window_hashes(words, length)
            asked = gone.flatten().to_numpy().view(np.uint64)
            each = np.unique(asked)
            codes = np.searchsorted(each, h)
            codes[codes == len(each)] = 0
            match = np.flatnonzero(each[codes] == h) if len(each) else np.zeros(0, np.int64)
            pairs = pc.list_parent_indices(gone).to_numpy() * len(each) + np.searchsorted(each, asked)
            match = match[np.isin(row[start[match]] * len(each) + codes[match], pairs)]
            out = covered(start[match], np.full(len(match), length), len(row))

            edge = np.flatnonzero(np.diff(np.concatenate([[0], out * (row + 1), [0]])))  # runs end with their text
            padded = np.append(out, False)
            begins, ends = edge[padded[edge]], edge[padded[edge - 1]]
            runs = pa.StructArray.from_arrays([pa.array(x - words.offsets[row[begins]]) for x in (begins, ends)], ["start", "stop"])
            removed = pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, words.offsets).astype(np.int32)), runs)

            left = np.flatnonzero(~out)
            last = np.append(row[left[1:]] != row[left[:-1]], True)[: len(left)]
            inside = covered(words.starts[left], words.ends[left] - words.starts[left] + ~last, len(texts.data))
            data = texts.data.copy()
            data[words.ends[left[~last]]] = 32
            bounds = np.append(0, np.cumsum(inside))[texts.offsets]
            kept = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(bounds), pa.py_buffer(data[inside])).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(size), removed, kept], ["row", *ADDED])

    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", *ADDED)]
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(_LAST))).alias("doc"), "text", F.struct(*others).alias("row"))
    # Lists are made after the shuffle: before it, each document would have one in every range.
    gone = repeated_windows(rows.select("doc", "text"), length).repartition("doc").groupBy("doc").agg(F.collect_list("hash").alias("gone"))
    having = rows.join(gone, "doc", "left").select("row", "text", F.coalesce("gone", F.array().cast("array<long>")).alias("gone"))
    run = T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())])
    schema = T.StructType([rows.schema["row"], T.StructField("n_words", T.LongType()), T.StructField("removed", T.ArrayType(run)), T.StructField("kept", T.StringType())])
    return having.mapInArrow(cut, schema).select("row.*", *ADDED)
