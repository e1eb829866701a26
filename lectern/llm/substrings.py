"""Removing every byte string of a given length that occurs more than once.

Comparing all suffixes of a corpus would move many times its size, so each
string is found through its anchor: the place in it where a short hash is
smallest. Equal strings have their anchor at the same offset. Neighbouring
strings with one anchor form a unit, and units are compared first:

1. a unit whose core, the part that all its strings share, occurs once holds
   no repeated string;
2. a unit that occurs again as a whole holds nothing else;
3. the rest, mostly where a repeated passage begins or ends, bring their
   bytes to the others with the same core, and their suffixes are sorted by
   hash-compared merge sort. Suffixes that share the whole length with a
   neighbour are repeated.

A core that very many different units share is not gathered in one task: its
strings are counted by hash instead, each in its own group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.llm.repetition import covered
from lectern.llm.suffixes import Prefixes, mixed, repeated_starts
from lectern.llm.words import Texts, as_texts, release_memory, slices

_GRAM = 16  # bytes that an anchor's hash reads
#: Different units of one core that one task may gather: about 6 MB of bytes and 100 MB of work on them.
GATHERED = 20_000
_SLICE = 1 << 19

OPEN = ["core", "start", "stop", "anchor", "different", "asked"]
ADDED = ["n_bytes", "removed", "kept"]


def _span(length: int) -> int:
    """Places in a string where its anchor may be."""
    return length * 3 // 5


def find_units(texts: Texts, hashes: Prefixes, length: int) -> dict[str, np.ndarray]:
    """All units: their text, first string's start, last string's end, anchor, and hashes of core and whole."""
    span, n = _span(length), len(texts.data)
    size = np.diff(texts.offsets)
    count = np.maximum(size - length + 1, 0)
    if not count.any():
        return {k: np.zeros(0, np.uint64 if k in ("core", "whole") else np.int64) for k in ("text", "start", "stop", "anchor", "core", "whole")}
    grams = np.arange(n - _GRAM + 1)
    rank = mixed(hashes.hash(grams, grams + _GRAM))
    bits = np.uint64((1 << 30) - 1)  # a slice's places; ties go to the first place
    padded = np.full((len(rank) // span + 2) * span, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(rank)] = (rank & ~bits) | grams.astype(np.uint64)
    blocks = padded.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    text = np.repeat(np.arange(len(size)), count)
    string = np.repeat(texts.offsets[:-1] - (np.cumsum(count) - count), count) + np.arange(int(count.sum()))
    anchor = (np.minimum(behind[string], ahead[string + span - 1]) & bits).astype(np.int64)
    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])))
    start, stop, anchor = string[new], string[np.append(new[1:], len(string)) - 1] + length, anchor[new]
    return {
        "text": text[new],
        "start": start,
        "stop": stop,
        "anchor": anchor,
        "core": mixed(hashes.hash(anchor, anchor + length - span + 1)),
        # The anchor's offset is part of what has to be equal.
        "whole": mixed(hashes.hash(start, stop) + (anchor - start).astype(np.uint64)),
    }


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Re-cut batches that are sorted by the integer column `key` so that no group is divided."""
    held: list[pa.RecordBatch] = []

    def joined() -> pa.RecordBatch:
        return pa.Table.from_batches(held).combine_chunks().to_batches()[0]

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield joined()
            held = []
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            held.append(batch.slice(0, cut))
            yield joined()
            held = []
        held.append(batch.slice(cut))
    if held:
        yield joined()
    release_memory()


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """(id, start, stop) spans that cover exactly the repeated strings of texts (id, text).

    Rows with equal id must hold the same text; they count as copies.
    """

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=_SLICE):
            read = as_texts(batch.column("text"))
            found = find_units(read, Prefixes(read.data), length)
            order = np.lexsort((found["whole"], found["core"]))
            core, whole = found["core"][order], found["whole"][order]
            new = np.ones(len(order) + 1, dtype=bool)
            new[1:-1] = (core[1:] != core[:-1]) | (whole[1:] != whole[:-1])
            first, again = np.empty(len(order), dtype=bool), np.empty(len(order), dtype=bool)
            first[order], again[order] = new[:-1], ~(new[:-1] & new[1:])
            start = found["start"] - read.offsets[:-1][found["text"]]
            place = start << 32 | (found["anchor"] - found["start"]) << 16 | (found["stop"] - found["start"] - length) << 1 | again
            ids = batch.column("id").take(pa.array(found["text"]))
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(found[k].view(np.int64)) for k in ("core", "whole")), pa.array(place), pa.array(first)], ["id", "core", "whole", "place", "first"])

    # One number for a unit's places keeps rows short and alike for all readers, so that they share one shuffle.
    found = texts.select("id", "text").mapInArrow(units, "id long, core long, whole long, place long, first boolean")
    again = F.col("place").bitwiseAND(1) == 1
    start = F.shiftright("place", 32).cast("int")
    stop = start + length + F.shiftright("place", 1).bitwiseAND((1 << 15) - 1).cast("int")
    anchor = start + F.shiftright("place", 16).bitwiseAND((1 << 16) - 1).cast("int")
    # Of units that a slice of the input holds twice, one goes on for all; they are known to be repeated.
    known = found.where(again).select("id", start.alias("start"), stop.alias("stop"))
    sent = found.where("first").select("id", "core", "whole", "place").repartition("core")
    by_core, by_whole = Window.partitionBy("core"), Window.partitionBy("core", "whole")
    sent = sent.withColumn("nth", F.row_number().over(by_whole.orderBy("id", "place"))).withColumn("wholes", F.count("*").over(by_whole))
    sent = sent.withColumn("different", F.count(F.when(F.col("nth") == 1, 1)).over(by_core))
    settled = again | (F.col("wholes") > 1)
    open_ = sent.where("different > 1 and nth = 1").select("id", "core", start.alias("start"), stop.alias("stop"), anchor.alias("anchor"), "different", (~settled).alias("asked"))

    def bring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The open units of each text with their bytes."""
        for batch in slices(batches, limit=_SLICE):
            units = batch.column("units")
            size = np.diff(units.offsets.to_numpy())
            read, row, unit = as_texts(batch.column("text")), np.repeat(np.arange(len(size)), size), units.flatten()
            start, stop = (pc.struct_field(unit, k).to_numpy() for k in ("start", "stop"))
            data = read.data.tobytes()
            begin = read.offsets[:-1][row]
            parts = pa.array([data[a:b] for a, b in zip((begin + start).tolist(), (begin + stop).tolist(), strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(row)), *(pc.struct_field(unit, k) for k in OPEN), parts], ["id", *OPEN, "bytes"])

    held = open_.groupBy("id").agg(F.collect_list(F.struct(*OPEN)).alias("units"))
    having = texts.join(held, "id")
    brought = having.mapInArrow(bring, "id long, core long, start int, stop int, anchor int, different long, asked boolean, bytes binary")

    def strings(units: pa.RecordBatch) -> tuple[Prefixes, np.ndarray, pa.RecordBatch]:
        """All strings of the units: prefix hashes of the units' bytes, places in these, and id, core, start, anchor and asked of each."""
        read = as_texts(units.column("bytes"))
        count = np.diff(read.offsets) - length + 1
        unit = np.repeat(np.arange(len(count)), count)
        step = np.arange(len(unit)) - np.repeat(np.cumsum(count) - count, count)
        each = units.select(["id", "core", "asked"]).take(pa.array(unit))
        start = units.column("start").to_numpy()[unit] + step
        anchor = units.column("anchor").to_numpy()[unit] - start
        for name, values in (("start", start), ("anchor", anchor)):
            each = each.append_column(name, pa.array(values.astype(np.int32)))
        return Prefixes(read.data), read.offsets[:-1][unit] + step, each

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for units in whole_groups(batches, "core"):
            hashes, place, each = strings(units)
            core, anchor = each.column("core").to_numpy(), each.column("anchor").to_numpy()
            order = np.lexsort((anchor, core))
            new = np.append(False, (np.diff(core[order]) != 0) | (np.diff(anchor[order]) != 0))
            found = order[repeated_starts(hashes, place[order], np.cumsum(new), length)]
            each = each.take(pa.array(found)).filter(pc.field("asked"))
            yield pa.RecordBatch.from_arrays([each.column("id"), each.column("start"), pc.add(each.column("start"), pa.scalar(length, pa.int32()))], ["id", "start", "stop"])

    def count_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for units in bring(batches):
            units = units.filter(pc.field("different") > GATHERED)
            hashes, place, each = strings(units)
            whole = mixed(hashes.hash(place, place + length) + each.column("anchor").to_numpy().astype(np.uint64))
            yield each.drop_columns(["anchor"]).append_column("whole", pa.array(whole.view(np.int64)))

    few = brought.where(F.col("different") <= GATHERED).repartition("core").sortWithinPartitions("core").mapInArrow(compare, "id long, start int, stop int")
    many = having.mapInArrow(count_apart, "id long, core long, asked boolean, start int, whole long")
    again = many.groupBy("core", "whole").count().where("count > 1").select("core", "whole")
    many = many.where("asked").join(again, ["core", "whole"]).select("id", "start", (F.col("start") + length).alias("stop"))
    return known.union(sent.where(settled).select("id", start.alias("start"), stop.alias("stop"))).union(few).union(many)


def remove_repeated(docs: DataFrame, length: int = 200, characters: bool = False) -> DataFrame:
    """Remove each byte covered by a string of `length` bytes that also starts anywhere else in the texts.

    Texts are UTF-8 bytes and null counts as empty; no string reaches over
    two documents. Repeated rows are copies of each other. Returns the other
    columns of `docs` and, in place of text, n_bytes, removed (maximal runs
    as structs of start and stop) and kept (the remaining bytes, which may
    break off within a character). With `characters`, a character goes whole
    if any of its bytes does, so that kept is text again. Columns already
    called like these are replaced.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=_SLICE):
            read, spans = as_texts(batch.column("text")), batch.column("spans")
            size = np.diff(spans.offsets.to_numpy())
            begin = np.repeat(read.offsets[:-1], size)
            start, stop = (begin + pc.struct_field(spans.flatten(), k).to_numpy() for k in ("start", "stop"))
            gone = covered(start, stop - start, len(read.data))
            if characters:
                character = np.cumsum((read.data & 0xC0) != 0x80)
                gone = (np.bincount(character, gone) > 0)[character]
            edge = np.diff(np.concatenate([[0], gone.astype(np.int8), [0]]))
            first = np.zeros(len(read.data) + 1, dtype=bool)
            first[read.offsets] = True
            both = first[1:-1] & gone[1:] & gone[:-1]  # runs end with their text
            starts = np.union1d(np.flatnonzero(edge == 1), np.flatnonzero(both) + 1)
            stops = np.union1d(np.flatnonzero(edge == -1), np.flatnonzero(both) + 1)
            row = np.searchsorted(read.offsets, starts, side="right") - 1
            runs = pa.StructArray.from_arrays([pa.array(starts - read.offsets[row]), pa.array(stops - read.offsets[row])], ["start", "stop"])
            removed = pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, read.offsets).astype(np.int32)), runs)
            left = np.append(0, np.cumsum(~gone))[read.offsets]
            kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(read), [None, pa.py_buffer(left), pa.py_buffer(read.data[~gone])]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(np.diff(read.offsets)), removed, kept], ["row", *ADDED])

    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", *ADDED)]
    rows = docs.select(F.xxhash64("doc_id", "text").alias("id"), "text", F.struct(*others).alias("row"))
    spans = repeated_spans(rows, length).groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    run = T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())])
    schema = T.StructType([rows.schema["row"], T.StructField("n_bytes", T.LongType()), T.StructField("removed", T.ArrayType(run)), T.StructField("kept", T.BinaryType())])
    return rows.join(spans, "id", "left").mapInArrow(cut, schema).select("row.*", *ADDED)
