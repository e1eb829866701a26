"""Cleaning, sentence splitting, chunking and years on small hand-built rows."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lectern.functions.text import clean_text, has_text, truncate_text, year_of
from lectern.operators.papers import chunk_documents, filter_category, paper_sentences
from lectern.session import spread
from lectern.sources.schemas import PAPERS

A = "Sparse models scale to large corpora."
B = "Do they also transfer across domains?"
C = "We show that they often do not!"

PY_WS = "[\t-\r\x1c-\x20\x85\xa0  -     　]"


def _papers(spark, rows):
    full = [(i, None, None, None, None, None, None, None, cat, None, abstract, None, "2023-05-17", None) for i, cat, abstract in rows]
    return spark.createDataFrame(full, PAPERS)


CASES = [
    ("p01", "cs.AI", f"{A} {B}"),
    ("p02", "cs.LG cs.AI", f"{A} {B} {C}"),
    ("p03", "cs.AI", A),
    ("p04", "cs.AI", f"{A} Too short. {B}"),
    ("p05", "cs.AI", f"\t {A}\n {B}\x1f"),
    ("p06", "cs.AI", f"Exactly twenty char. Exactly twenty chars. {A}"),
    ("p07", "cs.AI", "We compare several baselines, e.g. linear probes and trees."),
    ("p08", "cs.AI", A + B),
    ("p09", "cs.AI", None),
    ("p10", "physics.AI", f"{A} {B}"),
    ("p11", "cs.ai", f"{A} {B}"),
    ("p12", None, f"{A} {B}"),
]


def test_filter_and_chunk_edge_cases(spark):
    chunks = chunk_documents(filter_category(_papers(spark, CASES)))
    got = sorted((r["id"], r["chunk_idx"], r["chunk"]) for r in chunks.collect())
    assert got == [
        ("p01", 0, f"{A} {B}"),
        ("p02", 0, f"{A} {B}"),
        ("p02", 1, C),
        ("p04", 0, f"{A} {B}"),
        ("p05", 0, f"{A} {B}"),
        ("p06", 0, f"Exactly twenty chars. {A}"),
        ("p07", 0, "We compare several baselines, e.g. linear probes and trees."),
        ("p10", 0, f"{A} {B}"),
    ]
    assert filter_category(_papers(spark, CASES)).count() == 10


def test_year_of(spark):
    dates = ["2023-05-17", "2023", "", None, "17/05/2023", "-05"]
    df = spark.createDataFrame([(d,) for d in dates], "d string")
    assert [r[0] for r in df.select(year_of("d")).collect()] == ["2023", "2023", "unknown", "unknown", "17/05/2023", ""]


def test_clean_text_unicode_whitespace(spark):
    # Made-up text with tabs, no-break and ideographic spaces, a unit separator and CR LF.
    raw = "\t a  b 　c\x1f\r\nd  "
    df = spark.createDataFrame([(raw,), (None,), ("",)], "t string")
    assert [r[0] for r in df.select(clean_text("t")).collect()] == ["a b c d", "", ""]


def test_truncate_counts_code_points(spark):
    df = spark.createDataFrame([("\U0001F600" * 3,), ("abc",)], "t string")
    got = [r[0] for r in df.select(truncate_text(F.col("t"), 2)).collect()]
    assert got == ["\U0001F600\U0001F600...", "ab..."]


def test_has_text(spark):
    df = spark.createDataFrame([(" 　\t",), (None,), ("",), (" x ",)], "t string")
    assert [r[0] for r in df.select(has_text("t")).collect()] == [False, False, False, True]


def _py_chunks(text):
    cleaned = re.sub(PY_WS + "+", " ", text or "").strip(" ")
    sents = [s for s in re.split(r"(?<=[.!?]) ", cleaned) if len(s) > 20]
    if len(sents) < 2:
        return []
    return [" ".join(sents[i : i + 2]) for i in range(0, len(sents), 2)]


words = st.sampled_from(["alpha", "beta", "gamma", "e.g.", "delta!", "eps?", "zeta.", " ", "\t", "  ", "　", "x"])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(words, min_size=0, max_size=12).map(" ".join), min_size=1, max_size=6))
def test_chunks_match_python_and_count(spark, texts):
    rows = [(f"d{i}", "cs.AI", t) for i, t in enumerate(texts)]
    got = {}
    for r in chunk_documents(_papers(spark, rows)).collect():
        got.setdefault(r["id"], []).append((r["chunk_idx"], r["chunk"]))
    for i, t in enumerate(texts):
        expected = _py_chunks(t)
        assert [c for _, c in sorted(got.get(f"d{i}", []))] == expected
        n = len([s for s in re.split(r"(?<=[.!?]) ", re.sub(PY_WS + "+", " ", t).strip(" ")) if len(s) > 20])
        assert len(expected) == (math.ceil(n / 2) if n >= 2 else 0)


@settings(max_examples=20, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("ab. \t  　\x1c!")), max_size=40))
def test_clean_is_idempotent(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    once = df.select(clean_text("t").alias("t"))
    assert once.select(clean_text("t")).first()[0] == once.first()[0]


def test_sentences_numbered(spark):
    df = _papers(spark, [("s1", "cs.AI", f"{A} tiny. {B} {C}")])
    got = [(r["sentence_idx"], r["sentence"]) for r in paper_sentences(df).orderBy("sentence_idx").collect()]
    assert got == [(0, A), (1, B), (2, C)]


def test_chunking_plan_has_no_shuffle_and_pushes_filter(spark, tmp_path):
    path = str(tmp_path / "papers")
    _papers(spark, CASES).write.parquet(path)
    df = chunk_documents(filter_category(spark.read.schema(PAPERS).parquet(path)), spread_input=False)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "StringContains(categories,cs.AI)" in plan
    assert plan.count("regexp_replace(coalesce(abstract") == 1


def test_spread_adds_no_shuffle_to_well_partitioned_input(spark, tmp_path):
    n = spark.sparkContext.defaultParallelism
    path = str(tmp_path / "many")
    _papers(spark, CASES * n).repartition(n).write.parquet(path)
    many = spark.read.schema(PAPERS).parquet(path)
    assert many.rdd.getNumPartitions() >= n
    plan = chunk_documents(many)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    one = chunk_documents(many.coalesce(1))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange RoundRobinPartitioning" in one


def test_spread_runs_no_job_for_shuffled_input(spark, tmp_path):
    path = str(tmp_path / "dup")
    _papers(spark, CASES + CASES).coalesce(1).write.parquet(path)
    deduped = spark.read.schema(PAPERS).parquet(path).dropDuplicates(["id"])
    sc = spark.sparkContext
    sc.setJobGroup("spread-probe", "spread of a shuffled frame")
    try:
        out = spread(deduped)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sc.statusTracker().getJobIdsForGroup("spread-probe") == []
    assert out is deduped
