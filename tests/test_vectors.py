"""Cosine similarity, the hashing encoder and the exact top-k kernel."""

from __future__ import annotations

import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F
from lectern.functions.vectors import cosine_similarity
from lectern.operators import search
from lectern.operators.embedding import HashingEncoder, embed, encode_group
from lectern.operators.search import knn_join, rank_hits, search_vector, topk_kernel


def test_cosine_cases(spark):
    vecs = [[2.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [-1.0, 0.0], [0.0, 0.0]]
    df = spark.createDataFrame([(v,) for v in vecs], "v array<double>")
    got = [r[0] for r in df.select(cosine_similarity(F.col("v"), F.array(F.lit(1.0), F.lit(0.0)))).collect()]
    assert [None if g is None else round(g, 6) for g in got] == [1.0, 1.0, 0.707107, 0.0, -1.0, None]


def _brute(queries, points, k):
    out = []
    for qid, q in queries:
        scored = []
        for pid, p in points:
            q64, p64 = np.asarray(q, np.float64), np.asarray(p, np.float64)
            dot = np.cumsum(q64 * p64)[-1]
            s = dot / (np.sqrt(np.cumsum(q64 * q64)[-1]) * np.sqrt(np.cumsum(p64 * p64)[-1]))
            scored.append((round(s, 6), pid, s))
        scored.sort(key=lambda x: (-x[0], x[1]))
        out += [(qid, r + 1, pid, s) for r, (_, pid, s) in enumerate(scored[:k])]
    return sorted(out)


def test_knn_matches_brute_force_with_ties_and_copies(spark):
    rng = random.Random(7)
    dim = 8
    base = [[rng.gauss(0, 1) for _ in range(dim)] for _ in range(40)]
    # Exact copies of one vector, under many ids, force ties at every rank.
    points = [(f"p{i:03d}", base[i % 40]) for i in range(60)] + [(f"c{i:03d}", base[0]) for i in range(20)]
    queries = [(q, base[q] if q < 5 else [rng.gauss(0, 1) for _ in range(dim)]) for q in range(12)]
    pdf = spark.createDataFrame(points, "point_id string, vector array<float>").repartition(5)
    qdf = spark.createDataFrame(queries, "question_id bigint, embedding array<float>")
    f32 = lambda rows: [(a, np.float32(np.array(v, np.float32)).tolist()) for a, v in rows]
    expected = _brute(f32(queries), f32(points), 7)
    for block_bytes in (1 << 20, dim * 8 * 3):
        got = sorted(tuple(r) for r in knn_join(qdf, pdf, dim, 7, block_bytes=block_bytes).collect())
        assert [(a, b, c) for a, b, c, _ in got] == [(a, b, c) for a, b, c, _ in expected]
        assert all(abs(x[3] - y[3]) <= 1e-12 for x, y in zip(got, expected))


def test_knn_fewer_points_than_k(spark):
    pdf = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 1.0])], "point_id string, vector array<float>")
    qdf = spark.createDataFrame([(1, [1.0, 0.0])], "question_id bigint, embedding array<float>")
    assert [r["point_id"] for r in knn_join(qdf, pdf, 2, 7).orderBy("rank").collect()] == ["a", "b"]


def test_search_vector_rejects_bad_queries(spark):
    pdf = spark.createDataFrame(
        [("a", [1.0, 0.0], ("i", None, None, None, "x"))],
        "point_id string, vector array<float>, payload struct<id:string,title:string,authors:string,year:string,chunk:string>",
    )
    assert search_vector(pdf, [0.0, 0.0], 2).count() == 0
    assert search_vector(pdf, [1.0], 2).count() == 0
    assert search_vector(pdf, [1.0, 1.0], 2).first()["id"] == "i"


def test_rank_hits_orders_ties_by_point_id(spark):
    df = spark.createDataFrame([(1, "b", 0.5), (1, "a", 0.5), (1, "c", 0.4999999)], "question_id bigint, point_id string, score double")
    assert [r["point_id"] for r in rank_hits(df, 2).orderBy("rank").collect()] == ["a", "b"]


class OneBadText(HashingEncoder):
    """A fake encoder that fails whenever a certain text is in the group."""

    def encode(self, texts):
        if "bad" in texts:
            raise RuntimeError("cannot encode this")
        return super().encode(texts)


def test_one_failing_text_costs_only_its_row():
    texts = ["bad" if i == 17 else f"text {i}" for i in range(64)]
    found = encode_group(OneBadText(16), texts, 16, "skip")
    assert [i for i, v in enumerate(found) if v is None] == [17]
    assert found[3] == HashingEncoder(16).encode(["text 3"])[0].tolist()
    with pytest.raises(RuntimeError):
        encode_group(OneBadText(16), texts, 16, "raise")


def test_copies_tie_without_laying_out_their_vectors():
    rng = np.random.default_rng(3)
    q, p = rng.normal(size=(40, 64)), np.tile(rng.normal(size=(1, 64)), (3000, 1))
    batch = pa.RecordBatch.from_arrays([pa.array([f"{i:04d}" for i in range(3000)]), pa.array(p.tolist())], ["point_id", "vector"])
    block = type("Block", (), {"value": (np.arange(40), q)})()
    tracemalloc.start()
    hits = pa.Table.from_batches(topk_kernel(block, 7, 64, "point_id", "vector")([batch, batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(set(hits.column("point_id").to_pylist())) == ["0000", "0001", "0002", "0003"] and hits.num_rows == 280
    assert peak < 40 * 3000 * 64 * 8 * 2.5  # the pairs' vectors alone, both sides and their product, would take 3 times as much


def test_few_pairs_are_scored_exactly(monkeypatch):
    rng = np.random.default_rng(5)
    q, p = ((rng.random((n, 64)) < 0.08) + np.eye(n, 64, k=-3) + (np.arange(64) == 9) for n in (300, 3000))
    scored = []
    dots = search.pair_dots
    monkeypatch.setattr(search, "pair_dots", lambda a, b, i, j: scored.append(len(i)) or dots(a, b, i, j))
    monkeypatch.setattr(search, "SCORE_CELLS", 300 * 20)
    ids = [f"{i * 7919 % 3000:04d}" for i in range(3000)]
    batch = pa.RecordBatch.from_arrays([pa.array(ids), pa.array(p.tolist())], ["point_id", "vector"])
    hits = pa.Table.from_batches(topk_kernel(type("Block", (), {"value": (np.arange(300), q)})(), 7, 64, "point_id", "vector")([batch])).to_pylist()
    cosines = np.round(q @ p.T / np.outer(np.linalg.norm(q, axis=1), np.linalg.norm(p, axis=1)), 6)
    for i in range(300):
        want = sorted(zip(-cosines[i], ids))[:7]
        assert [(h["point_id"], round(h["score"], 6)) for h in hits if h["question_id"] == i] == [(n, -c) for c, n in want]
    assert sum(scored) < 300 * 7 * 4 + 3300  # ties and the norms included


def test_search_takes_little_more_memory_than_the_single_precision_vectors():
    rng = np.random.default_rng(7)
    q, p = rng.normal(size=(1000, 384)).astype(np.float32), rng.normal(size=(4000, 384)).astype(np.float32)
    vectors = pa.ListArray.from_arrays(np.arange(0, p.size + 1, 384, dtype=np.int32), p.ravel())
    batch = pa.RecordBatch.from_arrays([pa.array([f"{i:04d}" for i in range(4000)]), vectors], ["point_id", "vector"])
    tracemalloc.start()
    hits = pa.Table.from_batches(topk_kernel(type("Block", (), {"value": (np.arange(1000), q)})(), 7, 384, "point_id", "vector")([batch])).to_pylist()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    cosines = q.astype(float) @ p.T.astype(float) / np.outer(np.linalg.norm(q.astype(float), axis=1), np.linalg.norm(p.astype(float), axis=1))
    best = np.argsort(-np.round(cosines, 6), axis=1, kind="stable")[:, :7]
    assert [int(h["point_id"]) for h in hits] == best.ravel().tolist()
    assert np.allclose([h["score"] for h in hits], np.take_along_axis(cosines, best, 1).ravel(), rtol=0, atol=1e-14)
    assert peak < 10 * p.nbytes  # double precision took 15 times the points' vectors
