"""Near-duplicate vectors by cross-polytope hashing.

A pseudo-random rotation, three rounds of sign flips and fast Hadamard
transforms, takes a vector near one corner of the cross-polytope: the axis
with its largest coordinate, and that one's sign. A few rotations together
make a bucket. Each vector also goes to the buckets that its second-largest
coordinates name, and every pair that meets is verified by its cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.vectors import has_bad_value, is_zero_vector
from lectern.llm.components import components
from lectern.llm.substrings import whole_groups
from lectern.session import ensure_checkpoint_dir

#: Vectors of a bucket that are compared at once; larger buckets are cut into blocks, and the blocks paired.
BLOCK = 512


def rotate(x: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Rotate rows by three rounds of random signs and Hadamard transforms; zeros fill up to a power of two from 2 on."""
    width = 1 << max(1, (x.shape[1] - 1).bit_length())  # a single dimension has no next-best corner
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    for _ in range(3):
        x = x * rng.choice([-1.0, 1.0], width)
        half = 1
        while half < width:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), width)
            half *= 2
        x = x / np.sqrt(width)
    return x


def polytope_buckets(x: np.ndarray, tables: int, rotations: int, seed: int) -> np.ndarray:
    """Buckets of each row in each table: its own, then one for each rotation with the next-best corner there."""
    rng = np.random.default_rng(seed)
    out = np.empty((len(x), tables, rotations + 1), dtype=np.int64)
    rows = np.arange(len(x))
    for table in range(tables):
        corners = []
        for _ in range(rotations):
            y = rotate(x, rng)
            order = np.argpartition(-np.abs(y), 1, axis=1)[:, :2]
            swap = np.abs(y[rows, order[:, 0]]) < np.abs(y[rows, order[:, 1]])
            order[swap] = order[swap][:, ::-1]
            corners.append(2 * order + (np.take_along_axis(y, order, axis=1) < 0))
        base = 2 * y.shape[1]
        for probe in range(rotations + 1):
            out[:, table, probe] = sum(c[:, int(probe == k + 1)] * base**k for k, c in enumerate(corners))
    return out


def _unit(vectors: pa.Array) -> np.ndarray:
    x = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return x / np.linalg.norm(x / np.abs(x).max(axis=1, keepdims=True), axis=1, keepdims=True) / np.abs(x).max(axis=1, keepdims=True)


def _roots(linked: np.ndarray) -> np.ndarray:
    """The first member that each can reach over the links."""
    roots = np.arange(len(linked))
    while True:
        near = np.minimum(roots, np.where(linked, roots, len(roots)).min(axis=1, initial=len(roots)))
        near = near[near]
        if (near == roots).all():
            return roots
        roots = near


def vector_groups(vectors: DataFrame, threshold: float = 0.93, tables: int = 10, rotations: int = 2, seed: int = 5) -> DataFrame:
    """Link vectors of equal label whose cosine, in double precision, is `threshold` or more.

    Takes vec_id, label and embedding; other columns are ignored. Returns
    vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable by links) and kept (it is that vector), one row
    for each input row. No link lies below the threshold; pairs that share
    no bucket are missed. Vectors that are null, zero or hold a null or
    non-finite value, or whose label is null, link with nothing; neither do
    vectors of different lengths. Equal vectors are compared once for all.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    usable = F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~has_bad_value("embedding") & ~is_zero_vector("embedding")
    element = vectors.schema["embedding"].dataType.elementType
    plain = F.transform("embedding", lambda x: x + F.lit(0).cast(element))  # no negative zeros, so that equal vectors have equal bits
    rows = vectors.select("vec_id", "label", F.when(usable, plain).alias("embedding"))
    distinct = rows.where("embedding is not null").groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = pc.list_value_length(batch.column("embedding")).to_numpy()
            for width in np.unique(size).tolist():
                same = batch.take(pa.array(np.flatnonzero(size == width)))
                codes = polytope_buckets(_unit(same.column("embedding")), tables, rotations, seed).reshape(same.num_rows, -1)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, codes.size + 1, codes.shape[1], dtype=np.int32)), pa.array(codes.ravel()))
                yield pa.RecordBatch.from_arrays([*same.columns, lists], [*same.schema.names, "codes"])

    kind = vectors.schema["label"].dataType.simpleString()
    signed = distinct.mapInArrow(sign, f"label {kind}, embedding array<{element.simpleString()}>, id long, copies long, codes array<long>").checkpoint()
    postings = signed.select("label", "id", F.size("embedding").alias("width"), F.posexplode("codes").alias("slot", "code"))
    postings = postings.withColumn("slot", F.floor(F.col("slot") / (rotations + 1)).cast("int"))
    bucket = ["label", "width", "slot", "code"]
    sizes = postings.groupBy(*bucket).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("members")).where("members > 1")
    # Each member goes to every pair of blocks that has its own.
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    met = postings.join(sizes, bucket).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select("id", "slot", "code", "own", F.xxhash64(*bucket, F.least("own", "other"), F.greatest("own", "other")).alias("meeting"), (F.col("own") != F.col("other")).alias("crossed"))
    met = met.join(signed.select("id", "embedding", "copies", "codes"), "id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "meeting"):
            meeting = batch.column("meeting").to_numpy()
            first = np.flatnonzero(np.append(True, meeting[1:] != meeting[:-1]))
            for a, b in zip(first.tolist(), [*first[1:].tolist(), len(meeting)], strict=True):
                if b - a < 2:
                    continue
                group = batch.slice(a, b - a)
                x, ids = _unit(group.column("embedding")), group.column("id").to_numpy()
                linked = x @ x.T >= threshold
                np.fill_diagonal(linked, False)
                own, crossed = group.column("own").to_numpy(), group.column("crossed").to_numpy(zero_copy_only=False)
                if crossed[0]:
                    linked &= own[:, None] != own
                if not linked.any():
                    continue
                roots = _roots(linked)
                i, j = np.nonzero(linked)
                codes = group.column("codes").flatten().to_numpy().reshape(len(ids), tables, rotations + 1)
                slot, code = group.column("slot")[0].as_py(), group.column("code")[0].as_py()
                counted = np.ones(len(i), dtype=bool)  # a pair counts in the first bucket that it shares
                for table in range(slot + 1):
                    for p in range(rotations + 1):
                        mine = codes[i, table, p]
                        both = (codes[j, table] == mine[:, None]).any(axis=1)
                        counted &= ~(both & ((mine < code) if table == slot else True))
                links = np.bincount(i[counted], group.column("copies").to_numpy()[j[counted]], minlength=len(ids)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[roots]), pa.array(links)], ["a", "b", "links"])

    found = met.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(compare, "a long, b long, links long").checkpoint()
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    roots = components(found).withColumnRenamed("node", "id")
    named = distinct.join(links, "id", "left").join(roots, "id", "left").select("label", "embedding", F.coalesce("root", "id").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(named, ["label", "embedding"], "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
