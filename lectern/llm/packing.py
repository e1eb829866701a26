"""Packing pieces of documents into sequences of fixed capacity.

Best fit, longest pieces first, in bulk-synchronous steps. Pieces are
range-sorted by length, which ranks those of one length. Each step takes all
pieces of one length and sweeps to the successor, the smallest gap that holds
them; the k-th piece by rank gets the k-th such gap, and all gaps shrink
together. Pieces of equal length and gaps of equal size are interchangeable,
so the steps run on counts: at most `capacity` lengths and gap sizes,
however many rows there are. Each task then places its own rows by rank.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.llm.tokens import text_encoder
from lectern.llm.words import as_texts, slices
from lectern.session import ensure_checkpoint_dir

_PART = "_packing_part"
_RANKS = 1 << 45  # more than the rows of any length; length * _RANKS + rank orders all pieces


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Encode each document and cut it into pieces of at most `capacity` ids.

    Returns doc_id, piece (from 0), start (ids of the document before it),
    length and ids (little-endian unsigned 32-bit). Every document ends with
    `end_id`, so a null or empty text gives one piece of one id. Only
    documents longer than `capacity` are cut, and only their last piece may
    be shorter. Rows with equal doc_id are separate documents; other columns
    are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in slices(batches):
            ids, first = encoder.encode(as_texts(batch.column("text")))
            ids = np.insert(ids, first[1:], end_id).astype("<u4")
            first = first + np.arange(len(first))
            size = np.diff(first)
            count = -(-size // capacity)
            row = np.repeat(np.arange(len(size)), count)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            start = piece * capacity
            bounds = np.append(first[row] + start, first[-1])
            data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(bounds * 4), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(np.diff(bounds)), data.cast(pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    kind = docs.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("doc_id", kind), T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType())])
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Place counts[l] pieces of each length l; runs of pieces that fill runs of gaps.

    Each row is (length, first rank, pieces, first sequence, offset): piece
    `first rank + i` goes to sequence `first sequence + i` at that offset.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # size: runs of sequences
    sizes: list[int] = []
    runs: list[tuple[int, int, int, int, int]] = []
    opened = 0

    def leave(size: int, sequence: int, count: int) -> None:
        if size and count:
            if not gaps[size]:
                insort(sizes, size)
            gaps[size].append((sequence, count))

    for length in sorted(counts, reverse=True):
        rank, rest = 0, counts[length]
        while rest and (at := bisect_left(sizes, length)) < len(sizes):
            size = sizes[at]
            sequence, count = gaps[size].pop()
            if not gaps[size]:
                sizes.pop(at)
            met = min(count, rest)
            runs.append((length, rank, met, sequence, capacity - size))
            leave(size, sequence + met, count - met)
            leave(size - length, sequence, met)
            rank, rest = rank + met, rest - met
        each = capacity // length
        for sequences, pieces in ((rest // each, each), (1, rest % each)):
            if sequences and pieces:
                for k in range(pieces):
                    runs.append((length, rank, sequences, opened, k * length))
                    rank += sequences
                leave(capacity - pieces * length, opened, sequences)
                opened += sequences
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add sequence_id and offset to rows with a `length` of 1 to `capacity`.

    Offsets in a sequence run gapless from 0. Repeated rows are separate
    pieces. Columns already called sequence_id or offset are replaced. A
    length that is null or out of range stops the job, since its row would
    have no place.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    refused = F.raise_error(F.concat(F.lit("no sequence can hold length "), F.coalesce(F.col("length").cast("string"), F.lit("null"))))
    length = F.when(F.col("length").between(1, capacity), F.col("length").cast("long")).otherwise(refused)
    pieces = pieces.drop("sequence_id", "offset").withColumn("length", length)
    # Stored twice, narrow both times: range bounds come from a sample and must not encode again, and ranks need fixed partitions.
    stored = pieces.checkpoint()
    spread = F.xxhash64(F.monotonically_increasing_id())
    ranked = stored.repartitionByRange(F.col("length").desc(), spread).sortWithinPartitions(F.col("length").desc())
    ranked = ranked.withColumn(_PART, F.spark_partition_id()).checkpoint()  # later steps may join or move partitions

    # A range partition holds neighbouring lengths: partitions plus `capacity` rows at most.
    found = ranked.groupBy(_PART, "length").count().collect()
    total: dict[int, int] = defaultdict(int)
    first: dict[int, dict[int, int]] = defaultdict(dict)
    for part, length, count in sorted(found):
        first[part][length] = total[length]
        total[length] += count
    plan = ranked.sparkSession.sparkContext.broadcast((dict(first), best_fit(total, capacity)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, runs = plan.value
        seen = {part: dict(lengths) for part, lengths in starts.items()}
        keys = runs[:, 0] * _RANKS + runs[:, 1]
        for batch in batches:
            length, parts = batch.column("length").to_numpy(), batch.column(_PART).to_numpy()
            rank = np.empty(len(length), dtype=np.int64)
            for part, value in np.unique(np.stack([parts, length]), axis=1).T.tolist():
                rows = np.flatnonzero((length == value) & (parts == part))
                rank[rows] = seen[part][value] + np.arange(len(rows))
                seen[part][value] += len(rows)
            run = np.searchsorted(keys, length * _RANKS + rank, side="right") - 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(runs[run, 3] + rank - runs[run, 1]), pa.array(runs[run, 4])], [*batch.schema.names, "sequence_id", "offset"])

    schema = T.StructType([*ranked.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return ranked.mapInArrow(place, schema).drop(_PART)
