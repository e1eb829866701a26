"""Groups of near-duplicate documents by 64-bit SimHash fingerprints.

Two fingerprints that differ in at most d bits share at least 8 - d of their
8 bytes, in place. An inverted index lists the distinct fingerprints under
their bytes at each choice of 8 - d places, so every posting list holds
exactly the pairs whose tally of shared bytes reaches the guaranteed minimum,
and at most 256^d members. Bits are then compared inside the lists. Members
are chained, not paired, so a list's links grow with its length only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from lectern.llm.components import components
from lectern.llm.words import IS_SPACE, LOWER, Texts, as_texts, slices, split_words
from lectern.session import ensure_checkpoint_dir

#: Members of posting lists that are compared at once, or one list's.
MEMBERS_AT_ONCE = 100_000

_LANES = np.uint64(0x0001000100010001)
_LANE_ROWS = 65_535  # ones that a 16-bit lane can count


def fingerprints(texts: Texts, shingle: int = 3, seed: int = 42) -> np.ndarray:
    """SimHash of each text over all its `shingle`-word sequences, repeats included, A to Z in lower case.

    A bit is set if it is set in over half the XXH64 hashes. A text of fewer
    words is one sequence; a text without words gets 0.
    """
    words = split_words(texts)
    n = np.diff(words.offsets)
    # Each word's letters, then one space.
    size = words.ends - words.starts
    begin = np.cumsum(size + 1) - size - 1
    joined = np.full(int(size.sum()) + len(size), 32, dtype=np.uint8)
    letter = np.ones(len(joined), dtype=bool)
    letter[begin + size] = False
    joined[letter] = LOWER[texts.data[~IS_SPACE[texts.data]]]
    count = np.where(n > 0, np.maximum(n - shingle + 1, 1), 0)
    first = np.cumsum(count) - count
    start = np.repeat(words.offsets[:-1], count) + np.arange(int(count.sum())) - np.repeat(first, count)
    stop = np.minimum(start + shingle, np.repeat(words.offsets[1:], count)) - 1
    data = joined.tobytes()
    hashes = np.fromiter((xxh64_intdigest(data[a:b], seed) for a, b in zip(begin[start].tolist(), (begin + size)[stop].tolist(), strict=True)), np.uint64, len(start))

    out = np.zeros(len(texts), dtype=np.uint64)
    rows = np.flatnonzero(count)
    if not len(rows):
        return out
    blocks = np.concatenate([np.arange(f, f + c, _LANE_ROWS) for f, c in zip(first[rows].tolist(), count[rows].tolist(), strict=True)]) if count.max() > _LANE_ROWS else first[rows]
    own = np.searchsorted(blocks, first[rows])
    for bit in range(16):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, blocks)
        for lane in range(0, 64, 16):
            ones = np.add.reduceat((lanes >> np.uint64(lane)).astype(np.int64) & 0xFFFF, own)
            out[rows] |= (2 * ones > count[rows]).astype(np.uint64) << np.uint64(bit + lane)
    return out


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that join all distinct `fingerprint`s (long) within `max_bits`, an even number, of each other.

    Every link is within that distance; of a set that is mutually close, only
    a chain is given, which connects it.
    """
    if max_bits % 2 or not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be 0, 2 or 4")

    def key(places: tuple[int, ...]) -> F.Column:
        mask = sum(0xFF << 8 * p for p in places)
        return F.struct(F.lit(sum(1 << p for p in places)).alias("places"), F.col("fingerprint").bitwiseAND(F.lit(mask - (1 << 64) * (mask >> 63))).alias("shared"))

    postings = prints.where("fingerprint is not null").select("fingerprint").distinct()
    postings = postings.select("fingerprint", F.explode(F.array(*map(key, combinations(range(8), 8 - max_bits)))).alias("key"))
    postings = postings.groupBy("key").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    # Two values within max_bits have a common neighbour within half of that, and all neighbours of one value are within max_bits.
    near = np.array([sum(1 << b for b in bits) for k in range(max_bits // 2 + 1) for bits in combinations(range(64), k)], dtype=np.uint64)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.diff(batch.column("members").offsets.to_numpy())
            values = batch.column("members").flatten().to_numpy().view(np.uint64)
            lists = np.repeat(np.arange(len(size)), size)
            part = np.cumsum(size) // MEMBERS_AT_ONCE
            shared = pc.struct_field(batch.column("key"), "places").to_numpy()
            for places, k in sorted(set(zip(shared.tolist(), part.tolist(), strict=True))):
                free = sum(0xFF << 8 * p for p in range(8) if not places >> p & 1)
                flips = near[(near & np.uint64(free)) == near]
                rows = np.flatnonzero(((shared == places) & (part == k))[lists])
                centre = (values[rows, None] ^ flips).ravel()
                member, of = np.repeat(values[rows], len(flips)), np.repeat(lists[rows], len(flips))
                order = np.lexsort((member, centre, of))
                met = (of[order][1:] == of[order][:-1]) & (centre[order][1:] == centre[order][:-1])
                pairs = np.stack([member[order][:-1][met], member[order][1:][met]], axis=1)
                pairs = np.unique(pairs, axis=0).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return postings.mapInArrow(link, "a long, b long")


def simhash_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most `max_bits` differing bits.

    Returns doc_id, fingerprint (16 lowercase hex digits) and component_id,
    the smallest doc_id of the group, one row for each input row. A null text
    counts as empty; texts without words have fingerprint 0 and are linked
    like others. Other columns are ignored.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = fingerprints(as_texts(batch.column("text")), shingle)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    ensure_checkpoint_dir(docs.sparkSession)
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("fingerprint", T.LongType())])
    prints = docs.select("doc_id", "text").mapInArrow(read, schema).checkpoint()
    # Copies meet in one row before anything is compared.
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    linked = components(near_links(distinct, max_bits))
    rooted = distinct.join(linked, distinct["fingerprint"] == linked["node"], "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row, with all its columns, of each near-duplicate group: the one with the smallest doc_id.

    Null ids come last. Rows that share a doc_id are told apart by their
    texts, so each may belong to a group of its own; of equal rows one stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", F.xxhash64("text").alias("text")).alias("doc_id")
    firsts = simhash_groups(docs.select(key, "text"), shingle, max_bits).where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    rows = docs.select(key.alias("key"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    nth = F.row_number().over(Window.partitionBy("key").orderBy(F.lit(0)))
    return rows.join(firsts, "key", "left_semi").withColumn("nth", nth).where("nth = 1").select("row.*")
