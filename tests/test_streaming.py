"""Streaming jobs survive a restart without losing or repeating rows."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from lectern.operators.chunks import growth, summarize_loads
from lectern.operators.papers import chunk_documents, filter_category, latest_papers
from lectern.plans import vectors
from lectern.session import new_output_dir
from lectern.sources.schemas import PAPERS
from lectern.sources.tables import read_table

A = "Sparse models scale to large corpora."
B = "Do they also transfer across domains?"


def _papers(spark, ids):
    return spark.createDataFrame(
        [(i, None, "x", "t", None, None, None, None, "cs.AI", None, f"{A} {B} {A}", None, "2024-01-01", None) for i in ids], PAPERS
    )


def arriving(spark, table, folder: str, seed: int, parts: int = 3):
    """Yield after each of `parts` files is written to `folder`; rows are dealt by `seed`, some to two files."""
    dealt = F.pmod(F.xxhash64(F.struct("*"), F.lit(seed)), F.lit(parts))
    for part in range(parts):
        again = F.pmod(dealt + 1, F.lit(parts)) == part
        rows = table.where((dealt == part) | again & (F.pmod(F.xxhash64(F.struct("*")), F.lit(10)) == 0))
        rows.coalesce(1).write.parquet(f"{folder}/file{part}")
        yield part


def test_growth_adds_a_load_without_reading_earlier_points(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    points = read_table(spark, root, "points")
    rows = points.select("collection", F.to_date("loaded_at").alias("day"), "payload.chunk").collect()
    found = {(r["collection"], r["day"]): r for r in vectors.collection_growth(spark, root, new_output_dir(spark, "test_growth")).collect()}
    assert set(found) == {(r["collection"], r["day"]) for r in rows}
    for (collection, day), r in found.items():
        texts = [x["chunk"] for x in rows if x["collection"] == collection and x["day"] <= day]
        lengths = sorted(len(t) for t in texts if t is not None)
        assert r["total_points"] == len(texts)
        assert abs(r["distinct_chunks"] - len({t for t in texts if t is not None})) <= 0.05 * len(texts)
        for q, value in ((0.5, r["p50_chars"]), (0.99, r["p99_chars"])):
            assert value in lengths and sum(x < value for x in lengths) <= (q + 0.01) * len(lengths) and sum(x <= value for x in lengths) >= (q - 0.01) * len(lengths)
    # The summaries of two halves of the time give what those of the whole give.
    middle = F.lit(datetime.datetime(2026, 4, 1))
    parts = summarize_loads(points.where(F.col("loaded_at") < middle)).unionByName(summarize_loads(points.where(F.col("loaded_at") >= middle)))
    assert {(r["collection"], r["day"]): r["total_points"] for r in growth(parts).collect()} == {k: r["total_points"] for k, r in found.items()}


def test_later_loads_are_appended_to_stored_summaries(spark, tmp_path):
    def load(day: int, texts: list[str | None]):
        at = datetime.datetime(2026, 1, day, 12)
        rows = [(f"{day}-{i}", "c", [1.0], ("1", "t", "a", "y", t), at) for i, t in enumerate(texts)]
        schema = "point_id string, collection string, vector array<float>, payload struct<id:string,title:string,authors:string,year:string,chunk:string>, loaded_at timestamp"
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/points.parquet")

    stored = new_output_dir(spark, "test_growth")
    run = lambda: [tuple(r)[2:] for r in vectors.collection_growth(spark, str(tmp_path), stored).orderBy("day").collect()]
    load(1, [None])
    assert run() == [(1, 1, 0, None, None)]
    load(1, ["aa", "aa"])  # the last day was not over
    load(2, ["b", "dddd", "dddd"])
    assert run() == [(3, 3, 1, 2, 2), (3, 6, 3, 2, 4)]
    assert run() == [(3, 3, 1, 2, 2), (3, 6, 3, 2, 4)]
