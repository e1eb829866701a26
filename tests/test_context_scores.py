"""Context assembly, references, prompts and verdict score parsing on hand-built rows."""

from __future__ import annotations
from lectern.operators import scoring
from lectern.operators.context import build_context, citations, expand_arms, references

HIT = "question_id bigint, rank int, point_id string, score double, id string, title string, authors string, year string, chunk string"


def _hits(spark, chunks, qid=1):
    return spark.createDataFrame(
        [(qid, i + 1, f"p{i}", 1.0 - i / 10, f"id{i}", None, "A", "2020", c) for i, c in enumerate(chunks)], HIT
    )


def test_context_cases(spark):
    assert build_context(_hits(spark, ["aaa", "", "bb"]), 7).first()[1:] == ("aaa\n\nbb", 2, False)
    assert build_context(_hits(spark, ["aaa", "", "bb"]), 6).first()[1:] == ("aaa\n\nb...", 2, True)
    assert build_context(_hits(spark, ["\U0001F600" * 3]), 2).first()[1] == "\U0001F600\U0001F600..."
    assert build_context(_hits(spark, [None, ""]), 7).count() == 0


def test_whitespace_chunk_is_usable_and_no_refill(spark):
    row = build_context(_hits(spark, [" ", None, "x"]), 100).first()
    assert row["context"] == " \n\nx" and row["n_chunks"] == 2


def test_references_not_deduplicated_and_na(spark):
    refs = references(_hits(spark, ["a", "", "b"])).orderBy("ref_idx").collect()
    assert [(r["ref_idx"], r["id"], r["title"]) for r in refs] == [(1, "id0", "N/A"), (2, "id2", "N/A")]
    cit = citations(references(_hits(spark, ["a"]))).first()["citation"]
    assert cit == "- **N/A** (2020) — *A* — `ID: id0`"


def _verdicts(spark, texts, arm="no_context"):
    return spark.createDataFrame([(i, arm, t) for i, t in enumerate(texts)], "run_id bigint, arm string, evaluation string")


def test_score_line_rules(spark):
    # Made-up judge verdicts covering the line and match rules.
    texts = [
        "- Relevance: 2/5   ",
        "   - Accuracy: 0/5 poor",
        "- Clarity: 9/5",
        "- Overall: 3/50",
        "- overall: 4/5",
        "- Qualità: 4/5",
        "- Overall: 4.5/5\n- Overall: 10/5\n- **Overall**: 4/5\n- Overall Score: 4/5\n* Clarity: 3/5",
        "Explanation: - Clarity: 1/5",
        "- Relevance: 2/5\r\n- Accuracy: 3/5 - Relevance: 4/5",
        "- Overall: ٣/5",
    ]
    keys = ("run_id",)
    ext = scoring.extract_scores(_verdicts(spark, texts), keys)
    got = sorted((r["run_id"], r["line_idx"], r["metric"], r["score"]) for r in ext.collect())
    assert got == [
        (0, 0, "Relevance", 2), (1, 0, "Accuracy", 0), (2, 0, "Clarity", 9), (3, 0, "Overall", 3),
        (4, 0, "overall", 4), (5, 0, "Qualità", 4), (8, 0, "Relevance", 2), (8, 1, "Accuracy", 3),
        (8, 2, "Relevance", 4), (9, 0, "Overall", 3),
    ]
    col = scoring.collect_scores(ext, keys).filter("run_id = 8").orderBy("metric_order").collect()
    assert [(r["metric"], r["score"], r["metric_order"]) for r in col] == [("Relevance", 4, 1), ("Accuracy", 3, 2)]


def test_compare_scores_no_context_decides(spark):
    keys = ("run_id",)
    v = spark.createDataFrame(
        [(1, "no_context", "- Relevance: 2/5\n- Accuracy: 3/5"), (1, "with_context", "- Relevance: 5/5\n- Clarity: 4/5"),
         (2, "no_context", "no scores here"), (2, "with_context", "- Overall: 5/5")],
        "run_id bigint, arm string, evaluation string",
    )
    cmp = scoring.compare_scores(scoring.collect_scores(scoring.extract_scores(v, keys), keys), keys)
    got = sorted((r["run_id"], r["metric"], r["no_context"], r["with_context"]) for r in cmp.collect())
    assert got == [(1, "Accuracy", 3, 0), (1, "Relevance", 2, 5)]


def test_unscored_reasons(spark):
    reports = spark.createDataFrame(
        [(1, 0, None, ("a", "no score")), (1, 1, ("a", None), ("b", "- Overall: 3/5"))],
        "run_id bigint, position int, no_context struct<answer:string,evaluation:string>, with_context struct<answer:string,evaluation:string>",
    )
    keys = ("run_id", "position")
    v = scoring.report_verdicts(reports, keys)
    got = sorted(tuple(r) for r in scoring.unscored_verdicts(v, scoring.extract_scores(v, keys), keys).collect())
    assert got == [(1, 0, "no_context", "missing"), (1, 0, "with_context", "no_score_line"), (1, 1, "no_context", "missing")]
