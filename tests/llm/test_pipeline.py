"""The stages of the corpus pipeline on odd rows, with columns named like those that operators add."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import near_duplicates, packed_sequences, quality_rules, repeated_strings, source_mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")
CLASHING = ["size", "target", "shard", "copy", "taken", "n_bytes", "removed", "row", "own", "kept", "spans", "nth", "key"]


def texts(docs) -> Counter:
    return Counter((r.doc_id, r.text) for r in docs.collect())


def test_every_stage_accounts_for_every_document(spark, documents, tokenizers):
    docs = documents.select("*", *(F.lit(c).alias(c) for c in CLASHING if c not in documents.columns))
    given = texts(docs)

    ruled = quality_rules(spark, docs, "")
    assert ruled.columns == docs.columns and texts(ruled) <= given
    assert all(len(WORD.findall(t or "")) >= 50 for _, t in texts(ruled))

    unique = near_duplicates(spark, docs, "")
    assert unique.columns == docs.columns and texts(unique) <= given
    assert {t for _, t in given if t and len(WORD.findall(t)) > 50} == {t for _, t in texts(unique) if t and len(WORD.findall(t)) > 50}

    cut = repeated_strings(spark, docs, "")
    assert cut.columns == docs.columns
    whole = {i: t for i, t in given if i != 12}
    assert all(len(r.text) <= len(whole[r.doc_id]) and r.n_chars == len(r.text) for r in cut.collect() if r.doc_id != 12)
    assert {r.size for r in cut.collect()} == {"size"} and {r.n_bytes for r in cut.collect()} == {"n_bytes"}

    mixed = source_mix(spark, docs, "")
    assert mixed.columns == docs.columns
    assert set(texts(mixed)) <= set(given) and {r.target for r in mixed.collect()} == {"target"}

    packed = packed_sequences(spark, docs, "").groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert all(r.n == r.end <= 4096 for r in packed.collect())


def test_stages_take_empty_tables(spark, documents, tokenizers):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents.limit(0), "").count() == 0
