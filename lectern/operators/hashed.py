"""Offline retrieval with the feature-hashing encoder, from papers and questions to contexts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.hashing import hashed_embedding
from lectern.functions.text import has_text
from lectern.functions.vectors import sq_norm
from lectern.operators.context import attach_context, build_context
from lectern.operators.papers import chunk_documents, filter_category
from lectern.operators.search import knn_join
from lectern.session import ensure_checkpoint_dir


def hashed_chunk_contexts(
    papers: DataFrame,
    questions: DataFrame,
    category: str | None = "cs.AI",
    dim: int = 64,
    k: int = 7,
    max_chars: int = 4000,
) -> DataFrame:
    """Each question's k closest chunks of the papers in `category` (None: all), as one bounded context.

    Chunks and questions are embedded with the hashing encoder of `dim`
    buckets; ties on the rounded score go to the chunk key `id:chunk_idx`,
    then a 64-bit hash of the chunk text. Every chunk row stays a point of
    its own, repeats of a paper included, under a unique key (chunk key,
    text hash, row number; NUL sorts first, so the order of the chunk keys
    is kept). The key stays short because the search kernel reads it for
    every point on every pass; the text is fetched for the hits only. The embedded
    chunks are checkpointed once to the shared folder with their keys, so
    the search and the join that fetches the texts of the hits both read
    them without chunking again, and the join matches each hit to exactly
    one chunk. Questions with no token or no text are skipped.
    """
    spark = papers.sparkSession
    ensure_checkpoint_dir(spark)
    chunks = chunk_documents(papers if category is None else filter_category(papers, category))
    sep = F.lit("\u0000")
    key = F.concat(
        F.concat_ws(":", F.col("id"), F.col("chunk_idx").cast("string")), sep,
        F.lpad(F.hex(F.xxhash64(F.col("chunk"))), 16, "0"), sep,
        F.lpad(F.monotonically_increasing_id().cast("string"), 20, "0"),
    )
    points = chunks.select(key.alias("point_id"), "chunk", hashed_embedding(F.col("chunk"), dim).alias("vector"))
    points = points.filter(sq_norm("vector") > 0).checkpoint()
    q = questions.filter(has_text("question")).select("question_id", hashed_embedding(F.col("question"), dim).alias("embedding"))
    q = q.filter(sq_norm("embedding") > 0)
    hits = knn_join(q, points, dim, k).join(points.select("point_id", "chunk"), "point_id")
    return attach_context(q.select("question_id"), build_context(hits, max_chars))
