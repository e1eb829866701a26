"""The stored search index: recall, growth without training, and how much of a collection a search reads."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from lectern.operators import stored_index
from lectern.operators.search import knn_join
from lectern.session import new_output_dir

DIM = 12


def clustered(spark, n: int, seed: int, prefix: str = "p"):
    """Vectors around 40 directions, a third of them around the first."""
    centers = np.random.default_rng(3).normal(size=(40, DIM))
    rng = np.random.default_rng(seed)
    own = np.where(rng.random(n) < 1 / 3, 0, rng.integers(0, 40, n))
    rows = [(f"{prefix}{i:05d}", (centers[c] + 0.2 * rng.normal(size=DIM)).astype(np.float32).tolist(), f"text {i}") for i, c in enumerate(own)]
    return spark.createDataFrame(rows, "point_id string, vector array<float>, chunk string").repartition(4)


def questions_of(points, n: int = 40):
    return points.orderBy(F.xxhash64("point_id")).limit(n).select(F.xxhash64("point_id").alias("question_id"), F.col("vector").alias("embedding"))


def recall(hits, exact) -> float:
    both = hits.join(exact.select("question_id", "point_id"), ["question_id", "point_id"]).count()
    return both / exact.count()


def files(spark, path: str) -> set[str]:
    return set(spark.read.parquet(path).inputFiles())


def test_new_points_join_a_stored_index_without_training(spark):
    path = new_output_dir(spark, "test_index")
    first, later = clustered(spark, 900, 1), clustered(spark, 300, 2, "q")
    assert stored_index.build(spark, path, first, DIM)
    stored_index.add(spark, path, first, DIM)
    tree = files(spark, f"{path}/tops") | files(spark, stored_index.read_tree(spark, path)[2].inputFiles()[0])
    before = files(spark, f"{path}/lists")

    both = first.unionByName(later)
    assert not stored_index.build(spark, path, both, DIM)
    stored_index.add(spark, path, both, DIM)
    stored_index.add(spark, path, both, DIM)  # a repeated load adds nothing
    lists = stored_index.read_lists(spark, path)
    assert before < files(spark, f"{path}/lists")
    assert lists.count() == lists.select("point_id").distinct().count() == 1200
    assert tree == files(spark, f"{path}/tops") | files(spark, stored_index.read_tree(spark, path)[2].inputFiles()[0])

    asked = questions_of(both).cache()
    hits, _ = stored_index.search(spark, path, asked, DIM)
    assert recall(hits, knn_join(asked, both, DIM, 7)) >= 0.9
    assert hits.columns == ["point_id", "question_id", "rank", "score", "chunk"] and hits.count() == 7 * asked.count()
    again, _ = stored_index.search(spark, path, asked, DIM)
    assert sorted(map(tuple, hits.collect())) == sorted(map(tuple, again.collect()))


def test_every_cell_probed_equals_exact_search(spark, monkeypatch):
    monkeypatch.setattr(stored_index, "SLICE_POINTS", 50)  # the large top cell is cut into slices
    path, points = new_output_dir(spark, "test_index"), clustered(spark, 500, 4)
    stored_index.build(spark, path, points, DIM)
    stored_index.add(spark, path, points, DIM)
    asked = questions_of(points).cache()
    hits, _ = stored_index.search(spark, path, asked, DIM, nprobe=1000, near_tops=1000)
    columns = ["question_id", "rank", "point_id", "score"]
    assert sorted(map(tuple, hits.select(columns).collect())) == sorted(map(tuple, knn_join(asked, points, DIM, 7).select(columns).collect()))


def test_share_of_points_read_falls_as_the_collection_grows(spark):
    shares = []
    for n in (300, 4800):
        path, points = new_output_dir(spark, "test_index"), clustered(spark, n, 5)
        stored_index.build(spark, path, points, DIM)
        stored_index.add(spark, path, points, DIM)
        asked = questions_of(points, 20)
        _, probes = stored_index.search(spark, path, asked, DIM, nprobe=4)
        sizes = stored_index.read_lists(spark, path).groupBy("cell").count()
        shares.append(probes.join(sizes, "cell").agg(F.sum("count")).first()[0] / (20 * n))
    assert shares[1] < shares[0] / 2
