"""Tolerant dump parsing, strict stage reads, and collection loading rules."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from lectern.operators import collection as coll
from lectern.operators.dump import chunk_dump, parse_dump
from lectern.session import new_output_dir
from lectern.sources.files import read_stage
from lectern.sources.schemas import EMBEDDED_CHUNKS

A = "Sparse models scale to large corpora."
B = "Do they also transfer across domains?"


def _lines(spark, lines):
    return spark.createDataFrame([("f.jsonl", i + 1, l) for i, l in enumerate(lines)], "file_name string, line_no bigint, line string")


def test_parse_rules(spark):
    # Made-up dump lines: well-formed, malformed and oddly typed records.
    lines = [
        json.dumps({"id": "1", "title": "T", "abstract": f"{A} {B}"}),
        '{"id": "2", "title": "first", "title": "second"}',
        "﻿" + json.dumps({"id": "3"}),
        "[1, 2]", "12", '"text"', "null", "", "   ", '{"id": "4", "title": ',
        json.dumps({"id": "5", "authors": ["a", "b"]}),
        json.dumps({"id": "6", "authors": [], "title": 0, "categories": {}, "update_date": False}),
        json.dumps({"id": 7, "title": True}),
        json.dumps({"id": 8, "extra": {"x": 1}}),
    ]
    got = {r["line_no"]: r for r in parse_dump(_lines(spark, lines)).collect()}
    assert sorted(got) == [1, 2, 12, 14]
    assert got[2]["title"] == "second"
    assert got[12]["title"] is None and got[12]["authors"] is None
    assert got[14]["id"] is None
    chunks = {r["line_no"]: r for r in chunk_dump(_lines(spark, lines)).collect()}
    assert chunks[1]["chunk"] == f"{A} {B}" and chunks[1]["year"] == "unknown"
    assert sorted(chunks) == [1]


def test_strict_stage_read_fails_on_bad_line(spark, tmp_path):
    good = tmp_path / "good.jsonl"
    good.write_text(json.dumps({"id": "1", "title": "t", "authors": "a", "year": "2020", "chunk": "c", "embedding": [1.0]}) + "\n\n")
    assert read_stage(spark, str(good), EMBEDDED_CHUNKS).count() == 1
    bad = tmp_path / "bad.jsonl"
    bad.write_text('{"id": "1", "chunk": \n')
    with pytest.raises(Exception):
        read_stage(spark, str(bad), EMBEDDED_CHUNKS).collect()


def _chunks(spark, rows):
    return spark.createDataFrame(rows, EMBEDDED_CHUNKS)


def test_validate_reasons(spark):
    rows = [
        ("a", "t", "au", "2020", "ok", [1.0, 0.0]),
        ("b", None, "au", "2020", " ", [0.0, 0.0, 0.0]),
        ("c", "t", "au", "2020", "x", None),
        ("d", "t", "au", "2020", "x", [float("nan"), 1.0]),
    ]
    got = sorted((r["id"], r["reason"], r["dim_found"]) for r in coll.validate_vectors(_chunks(spark, rows), 2).collect())
    assert got == [
        ("b", "bad_dim", 3), ("b", "blank_chunk", 3), ("b", "null_field", 3), ("b", "zero_vector", 3),
        ("c", "null_vector", None), ("d", "bad_value", 2),
    ]


def test_reload_adds_nothing_and_random_ids_duplicate(spark):
    rows = [("a", "t", None, "2020", "x", [1.0, 0.0]), ("a", "t", None, "2020", "x", [1.0, 0.0]), ("b", "t", "u", "2021", "y", [0.0, 1.0])]
    path = new_output_dir(spark, "test_collection")
    assert coll.create_collection(spark, path, "c", 2, "enc", shards=2)
    assert not coll.create_collection(spark, path, "c", 2, "enc", shards=2)
    pts = coll.to_points(_chunks(spark, rows), "c")
    assert coll.add_points(spark, path, pts) == 2
    assert coll.add_points(spark, path, pts) == 0
    stored = coll.read_points(spark, path)
    assert stored.count() == 2 and stored.select("shard").distinct().count() <= 2
    rand = coll.to_points(_chunks(spark, rows), "c", ids="random").collect()
    assert len({r["point_id"] for r in rand}) == 3
    assert os.path.basename(path)


def test_dedupe_keeps_first_loaded(spark):
    schema = "point_id string, collection string, vector array<float>, payload struct<id:string,title:string,authors:string,year:string,chunk:string>, loaded_at timestamp"
    import datetime as dt

    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    rows = [
        ("z", "c", [1.0], ("i", None, "a", "y", "x"), t0),
        ("a", "c", [1.0], ("i", None, "a", "y", "x"), t1),
        ("b", "c", [1.0], ("i", None, "a", "y", "x"), t0),
        ("q", "c", [2.0], ("i", None, "a", "y", "x"), t1),
    ]
    df = spark.createDataFrame(rows, schema)
    assert sorted(r["point_id"] for r in coll.dedupe_points(df).collect()) == ["b", "q"]
    dup = coll.duplicate_points(df).first()
    assert (dup["keep_point_id"], dup["copies"]) == ("b", 3)
    assert F is not None
