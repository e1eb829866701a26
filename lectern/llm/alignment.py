"""Aligning the tokens of two tokenizers, and counting which of them stand for each other.

Both tokenizers cut a text wherever a space follows a visible character, so
the words between such places are aligned one by one, and a worker keeps what
it found for them.

How many documents link a pair of ids is counted outside of memory. Tasks work
through their documents in portions. A portion's pair-document records are
radix-partitioned by the id of side A and go into runs, sorted by pair and
compressed. Runs of one radix are merged through a heap, a bounded number at a
time. As the order is by side A first, the highest count of an A id is known
when its last pair has passed. The counts then return to the portions, which
hold the records of their documents.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.llm.words import Texts, as_texts, release_memory, slices, sums
from lectern.session import ensure_checkpoint_dir

RADIX = 256
#: Runs that one merge reads.
FAN_IN = 512
#: Bytes of text in a portion, whose records a worker holds in memory.
PORTION = 16 << 20
#: Words that a worker keeps with their alignment.
KEPT_WORDS = 200_000
_SLICE = 1 << 20

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def _expand(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """first[i], first[i] + 1, ... with count[i] numbers for each i, end to end."""
    return np.repeat(first - (np.cumsum(count) - count), count) + np.arange(int(count.sum()))


def _pack(*arrays: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(np.ascontiguousarray(a).tobytes() for a in arrays), 1)


def words_of(texts: Texts) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Pieces of " " + text for every text, each beginning with a space, and where each text's pieces begin.

    A cut is before a space that follows a visible ASCII character or an
    accented Latin letter. Neither tokenizer has a token across such a place.
    """
    size = np.diff(texts.offsets)
    bounds = texts.offsets + np.arange(len(texts.offsets))
    data = np.full(len(texts.data) + len(size), 32, dtype=np.uint8)
    inside = np.ones(len(data), dtype=bool)
    inside[bounds[:-1]] = False
    data[inside] = texts.data
    visible = (data > 32) & (data < 127)
    visible[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80)
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[1:-1] = visible[:-1] & (data[1:] == 32)
    cut[bounds[1:] - 1] = False  # not before a text's last space: alone it would be an empty text to B
    cut[bounds] = True
    edges = np.flatnonzero(cut)
    pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
    return pieces.dictionary_encode(), np.searchsorted(edges, bounds)


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Aligner:
    """Tokens of words by a byte-level `tokenizers` file (A) and a `sentencepiece` model (B), and their links.

    For each word it holds the counts of COUNTS, the linked id pairs (A's id
    in the upper half) and the groups as text.
    """

    def __init__(self, a_file: str, b_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file)
        self.a.encode_special_tokens = True
        alphabet = _byte_alphabet()
        special = self.a.get_added_tokens_decoder()
        entries = [self.a.id_to_token(i) for i in range(self.a.get_vocab_size())]
        self.a_bytes = [e.encode() if i in special else bytes(alphabet[c] for c in e) for i, e in enumerate(entries)]
        pieces = [(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(self.b.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p, _ in pieces):
            raise ValueError(f"{b_file} has pieces that reach over two words, so words can't be aligned one by one")
        self.b_bytes = [bytes([int(p[3:5], 16)]) if byte else p.replace("▁", " ").encode() for p, byte in pieces]
        self.a_size, self.b_size = (np.array([len(x) for x in table]) for table in (self.a_bytes, self.b_bytes))
        # Each id with the sign that follows it in the groups' text: within a side, after A's, after B's.
        self.shown = [f"{i}{sign}".encode() for table, end in ((self.a_bytes, "|"), (self.b_bytes, ";")) for sign in (",", end) for i in range(len(table))]
        self.shown_size = np.array([len(x) for x in self.shown])
        self.kept: dict[bytes, tuple | None] = {}

    def _align(self, words: list[bytes]) -> list[tuple | None]:
        """What is held for each word; None where a tokenizer doesn't give back its bytes."""
        texts = [w.decode() for w in words]
        a = [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        b = self.b.encode([t[1:] for t in texts], num_threads=1)  # this model puts a space before every text

        def whole(ids: list[list[int]], table: list[bytes], size: np.ndarray) -> np.ndarray:
            """Which words their tokens give back."""
            flat, at = list(chain.from_iterable(ids)), np.cumsum([0, *map(len, ids)])
            same = sums(size[np.array(flat, dtype=np.int64)], at) == [len(w) for w in words]
            if same.all() and b"".join([table[i] for i in flat]) == b"".join(words):
                return same
            return np.array([b"".join([table[i] for i in x]) == w for x, w in zip(ids, words, strict=True)], dtype=bool)

        good = whole(a, self.a_bytes, self.a_size) & whole(b, self.b_bytes, self.b_size)
        if not good.all():
            found = iter(self._align(list(compress(words, good))) if good.any() else [])
            return [next(found) if g else None for g in good]

        a_at, b_at = (np.cumsum([0, *map(len, ids)]) for ids in (a, b))
        a_ids, b_ids = (np.array(list(chain.from_iterable(ids)), dtype=np.int64) for ids in (a, b))
        a_end, b_end = np.cumsum(self.a_size[a_ids]), np.cumsum(self.b_size[b_ids])  # the words' bytes end to end, the same for both
        a_start, b_start = a_end - self.a_size[a_ids], b_end - self.b_size[b_ids]
        first = np.searchsorted(b_end, a_start, side="right")
        links = np.searchsorted(b_start, a_end, side="left") - first
        pairs = (np.repeat(a_ids, links) << 32 | b_ids[_expand(first, links)]).tobytes()
        common = np.intersect1d(a_end, b_end, assume_unique=True)
        a_group, b_group = (np.searchsorted(common, x) for x in (a_end, b_end))
        a_last, b_last = (np.append(x[1:] != x[:-1], True) for x in (a_group, b_group))
        # Groups follow each other, A's ids before B's; B's group g comes after all of A's up to g.
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        n_a, n_b = len(self.a_bytes), len(self.b_bytes)
        shown = np.concatenate([a_ids + n_a * a_last, 2 * n_a + b_ids + n_b * b_last])[order]
        text = b"".join([self.shown[i] for i in shown.tolist()])
        link_at = np.append(0, np.cumsum(links))[a_at]
        text_at = np.append(0, np.cumsum(self.shown_size[shown]))[a_at + b_at].tolist()
        groups = np.append(0, np.cumsum(a_last))[a_at]
        counts = np.column_stack([np.diff(x) for x in (a_at, b_at, groups, link_at)]).astype(np.int64).tobytes()
        width, link_at = 8 * len(COUNTS), (8 * link_at).tolist()
        return [
            (counts[width * i : width * (i + 1)], pairs[link_at[i] : link_at[i + 1]], text[text_at[i] : text_at[i + 1]])
            for i in range(len(words))
        ]

    def align(self, words: list[bytes]) -> list[tuple | None]:
        """The same, keeping what was found for further texts."""
        new = [w for w in words if w not in self.kept]
        found = dict(zip(new, self._align(new), strict=True)) if new else {}
        out = [self.kept[w] if w in self.kept else found[w] for w in words]
        if len(self.kept) < KEPT_WORDS:
            self.kept |= {w: v for w, v in found.items() if len(w) < 64}
        return out


@lru_cache(maxsize=2)
def aligner(a_file: str, b_file: str) -> Aligner:
    """One aligner for each pair of files and worker."""
    return Aligner(a_file, b_file)


def align_texts(texts: Texts, tool: Aligner) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Counts and group digest of every text, and its linked pairs: text number, pair, and how often it is linked."""
    pieces, first = words_of(texts)
    size = np.diff(first)
    text = np.repeat(np.arange(len(size)), size)
    codes = pieces.indices.to_numpy()
    found = tool.align(pieces.dictionary.to_pylist())
    bad = np.array([f is None for f in found], dtype=bool)
    empty = np.diff(texts.offsets) == 0
    empty |= np.bincount(text, bad[codes], minlength=len(size)) > 0
    codes, text = codes[~empty[text]], text[~empty[text]]
    blank = (bytes(8 * len(COUNTS)), b"", b"")
    found = [f or blank for f in found]
    counts = np.frombuffer(b"".join(f[0] for f in found), np.int64).reshape(-1, len(COUNTS))
    first = np.searchsorted(text, np.arange(len(size) + 1))
    totals = np.column_stack([sums(counts[codes, i], first) for i in range(len(COUNTS))])
    shown = [f[2] for f in found]
    digests = []
    for i in range(len(size)):
        groups = b"".join([shown[c] for c in codes[first[i] : first[i + 1]].tolist()])
        digests.append(hashlib.sha256(groups[:-1]).hexdigest() if groups else "")
    links = counts[:, 3]
    each, number = np.unique(np.frombuffer(b"".join(f[1] for f in found), np.int64), return_inverse=True)
    held = number[_expand((np.cumsum(links) - links)[codes], links[codes])]
    records, times = np.unique(np.repeat(text, links[codes]) * max(1, len(each)) + held, return_counts=True)
    row, code = np.divmod(records, max(1, len(each)))
    return totals, digests, row, each[code], times


def _by_radix(pairs: np.ndarray) -> np.ndarray:
    """A pair's place in the order of runs: radix, then A's id, then B's."""
    return (pairs >> 32) % RADIX << 56 | pairs


class Portion:
    """The documents that a worker has aligned since the last portion, and their pair-document records."""

    def __init__(self) -> None:
        self.size, self.docs, self.records = 0, [], []

    def add(self, ids: pa.Array, texts: Texts, tool: Aligner) -> None:
        totals, digests, row, pairs, times = align_texts(texts, tool)
        before = sum(len(d) for d in self.docs)
        columns = [ids, *(pa.array(totals[:, i]) for i in range(len(COUNTS))), pa.array(digests, pa.string())]
        self.docs.append(pa.StructArray.from_arrays(columns, ["doc_id", *COUNTS, "groups_sha256"]))
        self.records.append((_by_radix(pairs), (row + before).astype(np.int32), times.astype(np.int32)))
        self.size += len(texts.data)

    def close(self, number: int) -> pa.RecordBatch:
        """One row: its number, documents, records by pair, and a run of pairs with their document counts for each radix."""
        keys, row, times = (np.concatenate(x) for x in zip(*self.records, strict=True))
        order = np.argsort(keys, kind="stable")
        pairs, documents = np.unique(keys, return_counts=True)
        radix, start = np.unique(pairs >> 56, return_index=True)
        runs = [_pack(p & (1 << 56) - 1, d) for p, d in zip(np.split(pairs, start[1:]), np.split(documents, start[1:]), strict=True)] if len(pairs) else []
        runs = pa.StructArray.from_arrays([pa.array(radix.astype(np.int32)), pa.array(runs, pa.binary())], ["radix", "run"])
        docs = pa.concat_arrays(self.docs)
        lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (docs, runs)]
        records = _pack(documents, row[order], times[order])
        self.__init__()
        return pa.RecordBatch.from_arrays([pa.array([number]), lists[0], pa.array([records], pa.binary()), pa.array([len(pairs)]), lists[1]], ["portion", "docs", "records", "pairs", "runs"])


def _read_run(run: bytes) -> np.ndarray:
    """Pairs and their counts, as two rows."""
    return np.frombuffer(zstandard.decompress(run), np.int64).reshape(2, -1)


def merge_runs(runs: list[bytes]) -> np.ndarray:
    """Pairs in order and the sum of their counts, from sorted runs, through a heap."""
    merged = heapq.merge(*(zip(*_read_run(r).tolist(), strict=True) for r in runs))
    out = [(pair, sum(n for _, n in same)) for pair, same in groupby(merged, key=itemgetter(0))]
    return np.array(out, dtype=np.int64).reshape(-1, 2).T


def highest(pairs: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Whether a pair has the highest count of its A id; pairs are in order, so each id's stand together."""
    a = pairs >> 32
    new = np.flatnonzero(np.append(True, a[1:] != a[:-1])[: len(a)])
    return count == np.repeat(np.maximum.reduceat(count, new), np.diff(np.append(new, len(a)))) if len(a) else np.zeros(0, dtype=bool)


def _count_pairs(portions: DataFrame) -> DataFrame:
    """(radix, run): every linked pair with the number of its documents."""
    runs = portions.select("portion", F.inline("runs"))
    groups = portions.count()

    def merge(table: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"portion": table["group"][:1], "radix": table["radix"][:1], "run": [_pack(*merge_runs(table["run"].tolist()))]})

    while True:
        groups = -(-groups // FAN_IN)
        group = F.pmod(F.xxhash64("portion"), F.lit(groups)) if groups > 1 else F.lit(0).cast("long")
        runs = runs.withColumn("group", group).groupBy("radix", "group").applyInPandas(merge, "portion long, radix int, run binary")
        if groups <= 1:
            return runs.select("radix", "run")


def align_tokens(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Align the tokens of every document by two tokenizers over the same bytes.

    A is a byte-level `tokenizers` file and reads a space and the text; B is
    a `sentencepiece` model, which adds that space itself. Special tokens are
    neither added nor found. Places where tokens of both end cut the text
    into groups; an A and a B token that share a byte are linked.

    Returns for every row: doc_id, n_a and n_b (tokens), n_groups, n_links,
    n_best (links whose id pair is the one that most documents have for its A
    id, ties included), count_sum (documents that have the pair, summed over
    the links) and groups_sha256, the digest of the groups as text
    (`a1,a2|b1;a3|b2`). Null and empty texts, and those that a tokenizer
    doesn't give back byte by byte, have no tokens: zeros and an empty
    digest. Repeated rows count as documents of their own. Other columns are
    ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, portion, count = aligner(a_file, b_file), Portion(), TaskContext.get().partitionId() << 32
        for batch in slices(batches, limit=_SLICE):
            portion.add(batch.column("doc_id"), as_texts(batch.column("text")), tool)
            if portion.size >= PORTION:
                yield portion.close(count)
                count += 1
        if portion.docs:
            yield portion.close(count)
        release_memory()

    doc = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), *(T.StructField(c, T.LongType()) for c in COUNTS), T.StructField("groups_sha256", T.StringType())])
    run = T.StructType([T.StructField("radix", T.IntegerType()), T.StructField("run", T.BinaryType())])
    schema = T.StructType([T.StructField("portion", T.LongType()), T.StructField("docs", T.ArrayType(doc)), T.StructField("records", T.BinaryType()), T.StructField("pairs", T.LongType()), T.StructField("runs", T.ArrayType(run))])
    portions = docs.select("doc_id", "text").mapInArrow(read, schema).checkpoint()

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each run of a portion, the counts in the whole corpus, negative unless the highest."""
        for batch in batches:
            for portion, radix, run, total in zip(*(batch.column(c) for c in ("portion", "radix", "run", "total")), strict=True):
                pairs, count = _read_run(total.as_py())
                place = np.searchsorted(pairs, _read_run(run.as_py())[0])
                found = np.where(highest(pairs, count), count, -count)[place]
                yield pa.RecordBatch.from_arrays([pa.array([portion.as_py()]), pa.array([radix.as_py()], pa.int32()), pa.array([_pack(found)], pa.binary())], ["portion", "radix", "found"])

    totals = _count_pairs(portions).withColumnRenamed("run", "total")
    found = portions.select("portion", F.inline("runs")).join(totals, "radix").mapInArrow(look_up, "portion long, radix int, found binary")
    found = found.groupBy("portion").agg(F.array_sort(F.collect_list(F.struct("radix", "found"))).alias("found"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                docs, records, n, found = (batch.column(c)[i] for c in ("docs", "records", "pairs", "found"))
                n, records = n.as_py(), zstandard.decompress(records.as_py())
                documents = np.frombuffer(records[: 8 * n], np.int64)
                row, times = np.frombuffer(records[8 * n :], np.int32).reshape(2, -1)
                count = np.frombuffer(b"".join(zstandard.decompress(f["found"]) for f in found.as_py() or []), np.int64)
                count = np.repeat(count, documents)
                size = len(docs)
                best = np.bincount(row, times * (count > 0), minlength=size)
                total = np.zeros(size, dtype=np.int64)
                np.add.at(total, row, times * np.abs(count))
                columns = dict(zip(names, docs.values.flatten(), strict=True)) | {"n_best": pa.array(best.astype(np.int64)), "count_sum": pa.array(total)}
                yield pa.RecordBatch.from_arrays([columns[c] for c in out.names], out.names)

    names = doc.names
    out = T.StructType([*doc.fields[:-1], T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType()), doc.fields[-1]])
    return portions.select("portion", "docs", "records", "pairs").join(found, "portion", "left").mapInArrow(finish, out)
