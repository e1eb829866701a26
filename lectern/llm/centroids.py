"""Lloyd's k-means on integer vectors, sharded by dimension.

Vectors are cut into tiles of a bounded number of rows, and each tile into
blocks of neighbouring dimensions. A round has two halves. Tasks on blocks
give the exact distances within their dimensions to their slices of the
centroids; added up per tile, these decide the nearest centroid. The
assignments then go back to the blocks, and each slice of the centroids is
moved to the mean of its own dimensions. No task needs whole vectors, and
only the centroids, k times the dimensions, pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.session import ensure_checkpoint_dir, spread

TILE = 4096
#: Integer components beyond this have squared distances that 64 bits can't hold.
LARGEST = 1 << 27


def usable(vector: Column, dim: int, scale: int) -> Column:
    """Whether a vector has `dim` components, all of them finite and small enough to be measured."""
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < LARGEST))
    return F.coalesce((F.size(vector) == dim) & fits, F.lit(False))


def _block_distances(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer rows x to integer rows c."""
    # Whole numbers below 2^53 are exact as doubles, which multiply much faster.
    small = max(np.abs(x).max(initial=0), np.abs(c).max(initial=0)) ** 2 * x.shape[1] < 1 << 51
    kind = np.float64 if small else np.int64
    x, c = x.astype(kind), c.astype(kind)
    return ((x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)).astype(np.int64)


def _tiles(vectors: DataFrame, dim: int, width: int, scale: int) -> DataFrame:
    """(tile, block, ids, x): the components of block's dimensions for up to TILE vectors."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = 0
        for batch in batches:
            for start in range(0, batch.num_rows, TILE):
                part = batch.slice(start, TILE)
                x = part.column("vector").flatten().to_numpy().astype(np.float64).reshape(-1, dim)
                x = np.floor(scale * x).astype(np.int32)
                tile, count = (TaskContext.get().partitionId() << 32) + count, count + 1
                blocks = [x[:, i : i + width].tobytes() for i in range(0, dim, width)]
                ids = [part.column("vec_id").to_pylist()] + [None] * (len(blocks) - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([tile] * len(blocks)), pa.array(range(len(blocks)), pa.int32()), pa.array(ids, pa.list_(pa.int64())), pa.array(blocks, pa.binary())],
                    ["tile", "block", "ids", "x"],
                )

    return vectors.mapInArrow(cut, "tile long, block int, ids array<long>, x binary")


def _assign(tiles: DataFrame, centroids: np.ndarray, width: int) -> DataFrame:
    """(tile, cluster, distance): the nearest centroid of every vector of a tile (ties: the first one)."""
    k = len(centroids)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile, block, x in zip(*(batch.column(c).to_pylist() for c in ("tile", "block", "x")), strict=True):
                c = centroids[:, block * width : (block + 1) * width]
                found = _block_distances(np.frombuffer(x, np.int32).astype(np.int64).reshape(-1, c.shape[1]), c)
                yield pa.RecordBatch.from_arrays([pa.array([tile]), pa.array([found.tobytes()], pa.binary())], ["tile", "distances"])

    def nearest(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(d, np.int64) for d in parts["distances"]).reshape(-1, k)
        cluster = total.argmin(axis=1)
        return pd.DataFrame({"tile": parts["tile"][:1], "cluster": [cluster.astype(np.int32)], "distance": [total[np.arange(len(total)), cluster]]})

    parts = tiles.select("tile", "block", "x").mapInArrow(partial, "tile long, distances binary")
    return parts.groupBy("tile").applyInPandas(nearest, "tile long, cluster array<int>, distance array<long>")


def _move(tiles: DataFrame, assigned: DataFrame, centroids: np.ndarray, width: int) -> np.ndarray:
    """Centroids at the rounded-down mean of their vectors, each block of dimensions on its own; empty ones stay."""
    k, dim = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, x, cluster in zip(*(batch.column(c) for c in ("block", "x", "cluster")), strict=True):
                block, cluster = block.as_py(), cluster.values.to_numpy()
                x = np.frombuffer(x.as_py(), np.int32).astype(np.int64).reshape(len(cluster), -1)
                total = sums.setdefault(block, np.zeros((k, x.shape[1] + 1), np.int64))
                np.add.at(total, cluster, np.column_stack([x, np.ones(len(x), np.int64)]))
        for block, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([block] * k, pa.int32()), pa.array(range(k), pa.int32()), pa.array(list(total))], ["block", "cluster", "total"])

    sums = tiles.select("tile", "block", "x").join(assigned.select("tile", "cluster"), "tile").mapInArrow(add, "block int, cluster int, total array<long>")
    each = sums.select("block", "cluster", F.posexplode("total").alias("place", "value")).groupBy("block", "cluster", "place").agg(F.sum("value").alias("value"))
    shards = each.groupBy("block", "cluster").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "value"))), lambda s: s["value"]).alias("total"))
    moved = centroids.copy()
    for block, cluster, total in shards.collect():
        if total[-1]:
            moved[cluster, block * width : (block + 1) * width] = np.array(total[:-1]) // total[-1]
    return moved


def cluster_vectors(vectors: DataFrame, k: int, dim: int, rounds: int, scale: int = 64, width: int = 16, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """Cluster the vectors (vec_id, vector) around k centroids in a fixed number of rounds.

    A component x counts as the integer floor(scale * x), so that all sums
    are exact and no order of tasks changes the result. Vectors that aren't
    `usable` are left out: null ones, those of another length, and those
    with a null, non-finite or huge component. The centroids start at the k
    vectors whose SHA-256 of `seed:vec_id` is smallest (null ids last; equal
    ids by vector). Repeated rows count each. Fewer than k vectors give
    fewer centroids, and none give no rows.

    Returns (vec_id, cluster, distance), the distance being squared, and the
    centroids as a matrix of integers.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector").where(usable(F.col("vector"), dim, scale))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = kept.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()
    centroids = np.floor(scale * np.array([r["vector"] for r in start], np.float64).reshape(-1, dim)).astype(np.int64)
    if not start:
        return vectors.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long"), centroids
    tiles = _tiles(spread(kept), dim, width, scale).repartition("tile", "block").checkpoint()
    for _ in range(rounds):
        centroids = _move(tiles, _assign(tiles, centroids, width), centroids, width)
    found = tiles.where("block = 0").select("tile", "ids").join(_assign(tiles, centroids, width), "tile")
    return found.select(F.inline(F.arrays_zip(F.col("ids").alias("vec_id"), "cluster", "distance"))), centroids
