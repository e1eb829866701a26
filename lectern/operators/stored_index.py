"""A search index that is stored with its collection and grows with it.

The index is a tree of two levels of cells, each with a unit centroid. About
sqrt(n) cells hold n points and are grouped under about n^(1/4) top cells, so
placing a point or a question takes some 2 n^(1/4) comparisons, and no table
of all centroids is ever gathered. A folder holds

- `tops` and `cells-*`: the centroids, trained once on a sample;
- `lists`: the points, partitioned by top cell and sorted by cell.

Loading appends new points to the lists of their cells. Searching reads only
the lists of cells near a question and trains nothing. Plain Parquet has no
transactions: run one writer per index at a time.
"""

from __future__ import annotations

import math
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.operators.ivf import SLICE_POINTS, SLICE_QUERIES, score_cells, unit_rows
from lectern.operators.search import rank_hits
from lectern.session import ensure_checkpoint_dir, path_exists, spread

#: Points per cell that centroids are trained on.
TRAIN_PER_CELL = 128
#: A top cell has at most this many times as many cells as there are top cells, so that one task can train them.
CELLS_PER_TOP = 4
#: Training ends once no centroid moves further than this.
TOLERANCE = 1e-4
MAX_PASSES = 50

CELLS = "top int, cell int, centroid array<double>"


def train(u: np.ndarray, k: int) -> np.ndarray:
    """At most k unit centroids of unit vectors by spherical k-means, from the first k different vectors."""
    _, first = np.unique(u, axis=0, return_index=True)
    cents = u[np.sort(first)[:k]]
    for _ in range(MAX_PASSES):
        near = np.argmax(u @ cents.T, axis=1)
        sums = np.zeros_like(cents)
        np.add.at(sums, near, u)
        norms = np.linalg.norm(sums, axis=1)
        moved = np.where(norms[:, None] > 0, sums / np.where(norms > 0, norms, 1)[:, None], cents)
        done = np.abs(moved - cents).max() <= TOLERANCE
        cents = moved
        if done:
            break
    return cents[np.unique(np.argmax(u @ cents.T, axis=1))]


def _matrix(cells: pa.Table) -> np.ndarray:
    return np.stack(cells.column("centroid").to_numpy()) if cells.num_rows else np.zeros((0, 0))


def _share(points: DataFrame, share: Column | float, seed: int) -> DataFrame:
    """About that share of the points, by a hash of the id: the same ones after a retried task."""
    scale = 1 << 30
    return points.where(F.pmod(F.xxhash64("point_id", F.lit(seed)), F.lit(scale)) < F.lit(scale) * share)


def _place(rows: DataFrame, numbers: np.ndarray, tops: np.ndarray, dim: int, vector: str, near: int = 1) -> DataFrame:
    """Rows with each of their `near` most similar top cells as `top`."""
    shared = rows.sparkSession.sparkContext.broadcast((numbers.astype(np.int32), tops))  # n^(1/4) rows

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            numbers, tops = shared.value
            sims = unit_rows(batch.column(vector), dim) @ tops.T
            best = np.argsort(-sims, axis=1, kind="stable")[:, :near]
            rows = batch.take(pa.array(np.repeat(np.arange(batch.num_rows), best.shape[1])))
            yield rows.append_column("top", pa.array(numbers[best.ravel()]))

    return rows.mapInArrow(run, rows.withColumn("top", F.lit(0)).schema)


def _in_slices(cells: DataFrame, sizes: DataFrame, rows: DataFrame, per_slice: int, key: str) -> tuple:
    """Both sides grouped by top cell and slice, so that a hot top cell spreads over many tasks."""
    slices = sizes.select("top", F.ceil(F.col("count") / per_slice).cast("int").alias("slices"))
    rows = rows.join(F.broadcast(slices), "top").withColumn("slice", F.pmod(F.xxhash64(key), F.col("slices")).cast("int")).drop("slices")
    cells = cells.join(F.broadcast(slices), "top").withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).drop("slices")
    return rows, rows.groupBy("top", "slice").cogroup(cells.groupBy("top", "slice"))


def build(spark: SparkSession, path: str, points: DataFrame, dim: int, seed: int = 42) -> bool:
    """Train the cells of a new index at `path` on points (point_id, vector); False if it has some already."""
    if path_exists(spark, f"{path}/tops/_SUCCESS"):
        return False
    points = spread(points.select("point_id", "vector"))
    n = points.count()
    if not n:
        raise ValueError("an index needs at least one point to be trained on")
    leaves = math.ceil(math.sqrt(n))
    k = math.ceil(math.sqrt(leaves))

    def train_tops(table: pa.Table) -> pa.Table:
        cents = train(unit_rows(table.sort_by("point_id").column("vector"), dim), k)
        return pa.table([pa.array(range(len(cents)), pa.int32()), pa.array(list(cents))], names=["top", "centroid"])

    sample = _share(points, min(1.0, TRAIN_PER_CELL * k / n), seed)
    trained = sample.groupBy().applyInArrow(train_tops, "top int, centroid array<double>").orderBy("top").collect()  # n^(1/4) rows
    tops = np.array([r["centroid"] for r in trained])

    placed = _place(_share(points, min(1.0, TRAIN_PER_CELL * leaves / n), seed + 1), np.arange(len(tops)), tops, dim, "vector")
    # A number for each top cell: how many cells it gets, and which share of its sample trains them.
    counts = dict(placed.groupBy("top").count().collect())
    total = sum(counts.values())
    plan = {top: min(math.ceil(leaves * c / total), CELLS_PER_TOP * k) for top, c in counts.items()}
    shares = spark.createDataFrame([(t, min(1.0, TRAIN_PER_CELL * plan[t] / counts[t])) for t in plan], "top int, share double")
    placed = _share(placed.join(F.broadcast(shares), "top"), F.col("share"), seed + 2)

    def train_cells(table: pa.Table) -> pa.Table:
        top = table.column("top")[0].as_py()
        cents = train(unit_rows(table.sort_by("point_id").column("vector"), dim), plan[top])
        cell = top * CELLS_PER_TOP * k + np.arange(len(cents))  # numbers of its own
        return pa.table([pa.array([top] * len(cents), pa.int32()), pa.array(cell.astype(np.int32)), pa.array(list(cents))], names=["top", "cell", "centroid"])

    cells = placed.select("top", "point_id", "vector").groupBy("top").applyInArrow(train_cells, CELLS)
    place = f"{path}/cells-{uuid.uuid4().hex}"
    cells.write.parquet(place)
    # Written last and as one file: with it the index is there. It names the cells, so leftovers of a stopped run don't count.
    filled = [r["top"] for r in spark.read.parquet(place).select("top").distinct().collect()]
    rows = [(top, tops[top].tolist(), place) for top in sorted(filled)]
    spark.createDataFrame(rows, "top int, centroid array<double>, cells string").coalesce(1).write.mode("append").parquet(f"{path}/tops")
    return True


def read_tree(spark: SparkSession, path: str) -> tuple[np.ndarray, np.ndarray, DataFrame]:
    """Numbers and centroids of the top cells, n^(1/4) of them, and the table of all cells."""
    rows = spark.read.parquet(f"{path}/tops").orderBy("top").collect()
    return np.array([r["top"] for r in rows]), np.array([r["centroid"] for r in rows]), spark.read.schema(CELLS).parquet(rows[0]["cells"])


def read_lists(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(f"{path}/lists") if path_exists(spark, f"{path}/lists") else None


def add(spark: SparkSession, path: str, points: DataFrame, dim: int) -> None:
    """Append the points (point_id, vector and any other columns) that the index lacks to the lists of their cells."""
    held = read_lists(spark, path)
    if held is not None:
        points = points.join(held.select("point_id"), "point_id", "left_anti")
    numbers, tops, cells = read_tree(spark, path)
    placed = _place(spread(points), numbers, tops, dim, "vector")
    placed, groups = _in_slices(cells, placed.groupBy("top").count(), placed, SLICE_POINTS, "point_id")
    schema = placed.withColumn("cell", F.lit(0)).drop("slice").schema

    def assign(table: pa.Table, cells: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({f: pa.array([], t) for f, t in zip(table.schema.names, table.schema.types, strict=True)} | {"cell": pa.array([], pa.int32())}).drop_columns(["slice"])
        cells = cells.sort_by("cell")
        near = np.argmax(unit_rows(table.column("vector"), dim) @ _matrix(cells).T, axis=1)
        return table.drop_columns(["slice"]).append_column("cell", cells.column("cell").take(pa.array(near)))

    assigned = groups.applyInArrow(assign, schema)
    assigned.repartition("top", F.pmod(F.xxhash64("cell"), F.lit(8))).sortWithinPartitions("top", "cell").write.mode("append").partitionBy("top").parquet(f"{path}/lists")


def probe(spark: SparkSession, path: str, questions: DataFrame, dim: int, nprobe: int, near_tops: int) -> DataFrame:
    """(question_id, top, cell) of each question's `nprobe` most similar cells, sought under its `near_tops` best top cells."""
    numbers, tops, cells = read_tree(spark, path)
    placed = _place(questions.select("question_id", "embedding"), numbers, tops, dim, "embedding", near_tops)
    placed, groups = _in_slices(cells, placed.groupBy("top").count(), placed, SLICE_QUERIES, "question_id")

    def nearest(asked: pa.Table, cells: pa.Table) -> pa.Table:
        names = ["question_id", "top", "cell", "sim"]
        if not asked.num_rows or not cells.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int32(), pa.int32(), pa.float64())], names=names)
        cells = cells.sort_by("cell")
        sims = unit_rows(asked.column("embedding"), dim) @ _matrix(cells).T
        best = np.argsort(-sims, axis=1, kind="stable")[:, :nprobe]
        row = pa.array(np.repeat(np.arange(len(sims)), best.shape[1]))
        return pa.table(
            [asked.column("question_id").take(row), asked.column("top").take(row), cells.column("cell").take(pa.array(best.ravel())), pa.array(np.take_along_axis(sims, best, axis=1).ravel())],
            names=names,
        )

    found = groups.applyInArrow(nearest, "question_id long, top int, cell int, sim double")
    place = F.row_number().over(Window.partitionBy("question_id").orderBy(F.col("sim").desc(), "cell"))
    return found.withColumn("place", place).where(F.col("place") <= nprobe).select("question_id", "top", "cell")


def search(spark: SparkSession, path: str, questions: DataFrame, dim: int, k: int = 7, nprobe: int = 8, near_tops: int = 4) -> tuple[DataFrame, DataFrame]:
    """Approximate top k points of the stored index for questions (question_id, embedding).

    Returns the hits (question_id, rank, point_id, score and the columns
    stored with the point) and the probes. Scores are exact cosines. A
    question gets fewer than k hits only if its cells hold fewer points.
    """
    ensure_checkpoint_dir(spark)
    probes = probe(spark, path, questions, dim, nprobe, near_tops).checkpoint()
    near = [r["top"] for r in probes.select("top").distinct().collect()]  # as many as there are top cells
    lists = read_lists(spark, path).where(F.col("top").isin(near))
    scored = score_cells(questions, probes.drop("top"), lists.select("cell", "point_id", "vector"), lists.groupBy("cell").count(), k)
    hits = rank_hits(scored, k)
    return hits.join(lists.drop("top", "cell", "vector"), "point_id"), probes
