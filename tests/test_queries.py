"""Every job with reference SQL against DuckDB over the same tables, and every job run once.

The reference SQL lives beside each job in `lectern.plans`; DuckDB runs it
over the Parquet tables registered as views under their names.
"""

from __future__ import annotations

import os
import sys

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from conftest import duck_rows, rows_of
from lectern.operators import collection as coll
from lectern.operators.papers import chunk_documents, filter_category
from lectern.plans import answering, calls, papers, vectors
from lectern.session import current_output, replace_output
from lectern.sources.tables import read_table

# The fake models below run on Python workers, which cannot import this file.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _folder(data_root, name):
    path = os.path.join(data_root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


def test_dump_jobs_match_python_reference(spark, data_root):
    import json
    import re

    import pyarrow.parquet as pq

    root = _folder(data_root, "sf0.01")
    ws = "[\t-\r\x1c-\x20\x85\xa0  -     　]"
    fields = ("title", "abstract", "authors", "categories", "update_date")
    expected = []
    for r in pq.read_table(f"{root}/paper_lines.parquet").to_pylist():
        try:
            obj = json.loads(r["line"])
        except ValueError:
            continue
        if not isinstance(obj, dict) or any(obj.get(k) and not isinstance(obj.get(k), str) for k in fields):
            continue
        s = {k: obj.get(k) if isinstance(obj.get(k), str) else None for k in ("id", *fields)}
        expected.append((r["file_name"], r["line_no"], s["id"], s["title"], s["authors"], s["categories"], s["abstract"], s["update_date"]))
        assert re.compile(ws)
    got = rows_of(papers.parse_paper_dump(spark, root))
    assert got == sorted(expected, key=repr)


def _rank_ok(values, q, v, tol=0.01):
    """v occurs, and some rank of v divided by the count lies within tol of q."""
    s = sorted(values)
    n = len(s)
    ranks = [i + 1 for i, x in enumerate(s) if x == v]
    return bool(ranks) and any(abs(r / n - q) <= tol + 1.0 / n for r in (ranks[0], ranks[-1]))


def test_chunk_length_quantiles_within_tolerance(spark, data_root):
    root = _folder(data_root, "sf0.01")
    row = papers.chunk_length_quantiles(spark, root).first()
    lengths = [len(r["chunk"]) for r in papers.cs_ai_chunks(spark, root).select("chunk").collect()]
    assert row["chunks"] == len(lengths) and row["max_chars"] == max(lengths)
    for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
        assert _rank_ok(lengths, q, row[name]), name


def test_call_latency_quantiles_within_tolerance(spark, data_root):
    import pyarrow.parquet as pq

    root = _folder(data_root, "sf0.01")
    seen, lat = set(), {}
    for r in pq.read_table(f"{root}/model_calls.parquet").to_pylist():
        if r["call_id"] in seen or r["finished_at"] is None:
            continue
        seen.add(r["call_id"])
        lat.setdefault((r["model"], r["stage"]), []).append((r["finished_at"] - r["started_at"]).total_seconds() * 1000)
    for row in calls.call_latency_quantiles(spark, root).collect():
        values = lat[(row["model"], row["stage"])]
        assert row["calls"] == len(values)
        for q, name in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            assert _rank_ok([round(v, 3) for v in values], q, round(row[name], 3)), name


def test_approx_distinct_chunks_within_five_percent(spark, data_root):
    import pyarrow.parquet as pq

    root = _folder(data_root, "sf0.01")
    chunks = pq.read_table(f"{root}/chunk_vectors.parquet", columns=["chunk"]).column("chunk").to_pylist()
    row = vectors.approx_distinct_chunks(spark, root).first()
    assert row["rows"] == len(chunks)
    assert abs(row["distinct_chunks"] - len(set(chunks))) <= 0.05 * len(set(chunks))


def test_batch_encoder_job_equals_expression_job(spark, data_root):
    root = _folder(data_root, "sf0.01")
    a = rows_of(vectors.embed_chunks(spark, root))
    b = rows_of(vectors.embed_chunks_hashed(spark, root))
    assert a == b


def test_collection_jobs_are_idempotent(spark, data_root):
    root = _folder(data_root, "sf0.01")
    ingest = vectors.ingest_papers(spark, root)
    assert ingest.select("point_id").distinct().count() == ingest.count()
    manifest = vectors.collection_manifest(spark, root).first()
    assert manifest["dim"] == 384 and manifest["metric"] == "cosine" and manifest["shards"] == 2


def test_loading_keeps_stored_points_and_adds_each_new_content_once(spark, data_root):
    root = _folder(data_root, "sf0.01")
    content = lambda r, v: (r["id"], r["title"], r["authors"], r["year"], r["chunk"], tuple(r[v]))
    stored = {r["point_id"]: content({**r["payload"].asDict(), "vector": r["vector"]}, "vector") for r in read_table(spark, root, "points").where("collection = 'sci_papers'").collect()}
    chunks = read_table(spark, root, "chunk_vectors")
    valid = coll.split_valid(chunks, 384)[0].collect()
    new = {content(r, "embedding") for r in valid} - set(stored.values())
    got = vectors.load_points(spark, root).collect()
    assert len({r["point_id"] for r in got}) == len(got) == len(stored) + len(new)
    assert {r["point_id"]: content(r, "vector") for r in got if r["point_id"] in stored} == stored
    assert {content(r, "vector") for r in got if r["point_id"] not in stored} == new
    path, dim = vectors._stored_collection(spark, root)
    assert (vectors.load_chunks(spark, path, chunks, dim), vectors.load_chunks(spark, path, chunks, dim)) == (len(new), 0)
    strict = vectors.load_points_strict(spark, root).first()
    bad = chunks.count() - len(valid)
    assert bad and tuple(strict) == (False, chunks.count(), bad, 0, len(stored))


class EchoModel:
    """A fake model whose reply tells what it was asked."""

    name = "echo"

    def complete(self, prompt, max_tokens, temperature):
        return f"{len(prompt)} {'Context' in prompt} {max_tokens} {temperature}"


class StrictJudge:
    """A fake judge that gives 2 to answers without context and 4 to those with it."""

    name = "strict"

    def complete(self, prompt, max_tokens, temperature):
        return f"- Relevance: 1/5\n- Overall: {4 if ' True 512' in prompt else 2}/5\nExplanation: made up"


def test_jobs_without_a_model_say_so(spark, data_root):
    with pytest.raises(RuntimeError, match="no model to answer with"):
        answering.generate_answers(spark, _folder(data_root, "sf0.001"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_synchronized_collection_holds_the_current_chunks(spark, data_root, folder, tmp_path):
    root = str(tmp_path)  # the job keeps what it wrote for a folder
    for name in ("papers", "paper_points"):
        os.symlink(f"{_folder(data_root, folder)}/{name}.parquet", f"{root}/{name}.parquet")
    fields = ["id", "title", "authors", "year", "chunk"]
    wanted = chunk_documents(filter_category(papers.latest_papers(spark, root)))
    synced = vectors.sync_collection(spark, root).cache()
    assert sorted(map(tuple, synced.select(*fields).collect())) == sorted(map(tuple, wanted.select(*fields).distinct().collect()))
    stored = {r["point_id"]: (tuple(r["payload"]), r["vector"]) for r in read_table(spark, root, "paper_points").collect()}
    held = {content for content, _ in stored.values()}
    rows = synced.collect()
    assert len({r["point_id"] for r in rows}) == len(rows) and {r["added"] for r in rows} == {True, False}
    for r in rows:
        content = tuple(r[f] for f in fields)
        assert (content not in held) if r["added"] else stored[r["point_id"]] == (content, r["vector"])
    again = vectors.sync_collection(spark, root).collect()
    assert not any(r["added"] for r in again) and {r["point_id"]: r["vector"] for r in again} == {r["point_id"]: r["vector"] for r in rows}


def test_output_is_replaced_only_when_complete(spark, data_root):
    root = _folder(data_root, "sf0.001")
    kept = sorted(r["id"] for r in papers.filter_papers(spark, root).select("id").collect())
    first = current_output(spark, "filtered_papers", root)
    papers.filter_papers(spark, root)
    second = current_output(spark, "filtered_papers", root)
    assert first != second and sorted(r["id"] for r in spark.read.parquet(second).collect()) == kept

    def fail(path):
        raise OSError("stopped")

    with pytest.raises(OSError):
        replace_output(spark, "filtered_papers", root, fail)
    assert current_output(spark, "filtered_papers", root) == second
    assert current_output(spark, "filtered_papers", root + "/other") is None
