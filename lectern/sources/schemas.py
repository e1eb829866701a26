"""Declared schemas of the tables and files the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

VERSION = T.StructType([T.StructField("version", T.StringType()), T.StructField("created", T.StringType())])

# Paper metadata snapshot: the fourteen fields of the metadata dump.
PAPERS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("submitter", T.StringType()),
        T.StructField("authors", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("comments", T.StringType()),
        T.StructField("journal_ref", T.StringType()),
        T.StructField("doi", T.StringType()),
        T.StructField("report_no", T.StringType()),
        T.StructField("categories", T.StringType()),
        T.StructField("license", T.StringType()),
        T.StructField("abstract", T.StringType()),
        T.StructField("versions", T.ArrayType(VERSION)),
        T.StructField("update_date", T.StringType()),
        T.StructField("authors_parsed", T.ArrayType(T.ArrayType(T.StringType()))),
    ]
)
PAPER_COLUMNS = [f.name for f in PAPERS.fields]

CHUNKS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("authors", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("chunk", T.StringType()),
        T.StructField("chunk_idx", T.IntegerType()),
    ]
)

# Embedded chunks as the embedding stage writes them (no chunk position).
EMBEDDED_CHUNKS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("authors", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("chunk", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
    ]
)
CONTENT_FIELDS = ["id", "title", "authors", "year", "chunk"]

PAYLOAD = T.StructType([T.StructField(n, T.StringType()) for n in CONTENT_FIELDS])

POINTS = T.StructType(
    [
        T.StructField("point_id", T.StringType()),
        T.StructField("collection", T.StringType()),
        T.StructField("vector", T.ArrayType(T.FloatType())),
        T.StructField("payload", PAYLOAD),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

COLLECTIONS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("dim", T.IntegerType()),
        T.StructField("metric", T.StringType()),
        T.StructField("shards", T.IntegerType()),
        T.StructField("encoder", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

QUESTIONS = T.StructType(
    [
        T.StructField("question_id", T.LongType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("question", T.StringType()),
        T.StructField("encoder", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
    ]
)

ARM = T.StructType([T.StructField("answer", T.StringType()), T.StructField("evaluation", T.StringType())])

REPORTS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("question_id", T.LongType()),
        T.StructField("question", T.StringType()),
        T.StructField("no_context", ARM),
        T.StructField("with_context", ARM),
        T.StructField("saved_at", T.TimestampType()),
    ]
)

MODEL_CALLS = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("question_id", T.LongType()),
        T.StructField("arm", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("model", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("reply", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("prompt_chars", T.IntegerType()),
    ]
)

PAPER_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

TAXONOMY = T.StructType(
    [T.StructField("code", T.StringType()), T.StructField("archive", T.StringType()), T.StructField("name", T.StringType())]
)

TABLES = {
    "papers": PAPERS,
    "paper_lines": PAPER_LINES,
    "chunk_vectors": EMBEDDED_CHUNKS,
    "points": POINTS,
    "questions": QUESTIONS,
    "reports": REPORTS,
    "model_calls": MODEL_CALLS,
    "collections": COLLECTIONS,
    "taxonomy": TAXONOMY,
}

ARMS = ("no_context", "with_context")
STAGES = ("answer", "judge")
