"""Keyword search against plain loops over made-up texts."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from lectern.operators import keywords

CHUNKS = ["Graphs of graphs, and trees", "trees", "Trees.", None, "", "...", "a graph has nodes", "nodes nodes nodes and GRAPHS " * 40]
QUESTIONS = [(1, "graphs and trees?"), (2, "nodes nodes"), (3, None), (4, "unheard-of"), (5, "A graph")]


def _tokens(text):
    return re.findall(r"[a-z]+", (text or "").lower())


def _brute_force(k):
    texts = {f"p{i}": _tokens(c) for i, c in enumerate(CHUNKS)}
    mean = sum(map(len, texts.values())) / len(texts)
    rows = []
    for q, question in QUESTIONS:
        scored = []
        for p, tokens in texts.items():
            score, times = 0.0, Counter(tokens)
            for t in set(_tokens(question)) & set(tokens):
                n = sum(t in other for other in texts.values())
                score += math.log(1 + (len(texts) - n + 0.5) / (n + 0.5)) * 2.2 * times[t] / (times[t] + 0.3 + 0.9 * len(tokens) / mean)
            if score > 0:
                scored.append((-round(score, 6), p))
        rows += [(q, rank, p, -s) for rank, (s, p) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


def test_keyword_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(keywords, "BLOCK_QUESTIONS", 2)  # several blocks
    points = spark.createDataFrame([(f"p{i}", c) for i, c in enumerate(CHUNKS)], "point_id string, chunk string")
    questions = spark.createDataFrame(QUESTIONS, "question_id bigint, question string")
    for k in (2, 50):
        got = keywords.keyword_search(questions, points, k).collect()
        assert sorted((*r[:3], round(r["score"], 6)) for r in got) == _brute_force(k)
    assert keywords.keyword_search(questions, points.limit(0), 2).count() == 0
    assert keywords.keyword_search(questions.limit(0), points, 2).count() == 0


def test_only_questions_with_new_points_are_ranked_again(monkeypatch):
    ranked, lexsort = [], np.lexsort
    monkeypatch.setattr(np, "lexsort", lambda keys: ranked.append(len(keys[0])) or lexsort(keys))
    monkeypatch.setattr(keywords, "SCORE_CELLS", 200 * 10)
    texts = [["all"]] * 10 + [["one"]] * 1000  # made up: 200 questions ask for "all", the first one for "one" as well
    batch = pa.RecordBatch.from_arrays([pa.array([f"{1010 - i:04d}" for i in range(1010)]), pa.array(texts)], ["point_id", "tokens"])
    terms = pa.array(["all", "one"]), np.array([0, 200, 201]), np.array([*range(200), 0]), np.array([1.0, 2.0])
    block = type("Block", (), {"value": (np.arange(200), *terms)})()
    hits = pa.Table.from_batches(keywords._kernel(block, 5, 1.0)([batch])).to_pylist()
    assert [h["point_id"] for h in hits if h["question_id"] == 0] == ["0001", "0002", "0003", "0004", "0005"]
    assert [h["point_id"] for h in hits if h["question_id"] == 199] == ["1001", "1002", "1003", "1004", "1005"]
    assert sum(ranked) < 200 * 10 + 1000 * 2
