"""Keyword search over passages (Okapi BM25), and its fusion with vector search.

As in the exact vector search, pairs of questions and points never become
rows. The questions' tokens are broadcast in blocks of bounded size to a
`mapInArrow` kernel, which adds up the scores of a slice of points and keeps
the k best per question and task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.hashing import tokens_of
from lectern.operators.search import DEFAULT_BLOCK_BYTES, HITS_SCHEMA, SCORE_CELLS, BestPoints, knn_join, rank_hits
from lectern.session import ensure_checkpoint_dir, spread

#: How soon further occurrences of a token stop counting, and how much a text's length does.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75
#: Questions of one block; more of them would leave a slice only few points.
BLOCK_QUESTIONS = 16_384
#: Reciprocal rank fusion: a place p in a list is worth 1 / (FUSION + p).
FUSION = 60


def keyword_scores(tokens: pa.Array, vocabulary: pa.Array, starts: np.ndarray, askers: np.ndarray, rarity: np.ndarray, questions: int, mean_length: float) -> np.ndarray:
    """The score of every question (rows) for every text (columns).

    `tokens` holds each text's tokens. Token i of the vocabulary has weight
    rarity[i] and is asked for by the questions askers[starts[i]:starts[i + 1]].
    Equal texts get equal scores, since tokens add up in the same order.
    """
    n = len(tokens)
    scores = np.zeros((questions, n))
    lengths = pc.list_value_length(tokens).to_numpy(zero_copy_only=False).astype(np.int64)
    ids = pc.fill_null(pc.index_in(tokens.flatten(), value_set=vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    asked = ids >= 0
    if not asked.any():
        return scores
    pairs, times = np.unique(ids[asked] * n + np.repeat(np.arange(n), lengths)[asked], return_counts=True)
    token, text = np.divmod(pairs, n)
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * lengths[text] / mean_length
    weight = rarity[token] * (SATURATION + 1) * times / (times + SATURATION * length)
    bounds = np.flatnonzero(np.r_[True, token[1:] != token[:-1], True])
    for a, b in zip(bounds[:-1], bounds[1:]):
        scores[np.ix_(askers[starts[token[a]] : starts[token[a] + 1]], text[a:b])] += weight[a:b]
    return scores


def _kernel(block, k: int, mean_length: float):
    """The mapInArrow function for one broadcast block of questions; yields at most k points per question and task."""

    def run(batches):
        qids, *terms = block.value
        nq = len(qids)
        held = BestPoints(nq, k)
        step = max(1, SCORE_CELLS // nq)
        for batch in batches:
            ids = held.enter(batch.column("point_id"))
            for s in range(0, batch.num_rows, step):
                found = keyword_scores(batch.column("tokens").slice(s, step), *terms, nq, mean_length)
                rows = np.flatnonzero(found.max(axis=1) >= np.maximum(held.worst - 2e-6, np.finfo(float).tiny))
                found, n = found[rows], found.shape[1]
                least = held.worst[rows]
                if n > k and np.isinf(least).any():
                    least = np.maximum(least, np.partition(found, n - k, axis=1)[:, n - k])
                qi, pj = np.nonzero((found > 0) & (found >= (least - 2e-6)[:, None]))
                if len(qi):
                    held.add(rows[qi], ids[s + pj], found[qi, pj])
        yield from held.hits(qids)

    return run


def keyword_search(questions: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Each question's k best points by BM25, of those that hold one of its tokens.

    `questions` has question_id and question, `points` point_id and chunk.
    A null text has no tokens. Returns (question_id, rank, point_id, score),
    ranked by the score rounded to 6 decimals, then by point_id.
    """
    spark = questions.sparkSession
    ensure_checkpoint_dir(spark)
    texts = spread(points.select("point_id", "chunk")).select("point_id", tokens_of("chunk").alias("tokens"))
    n, mean_length = texts.agg(F.count(F.lit(1)), F.avg(F.size("tokens"))).first()
    asked = questions.select("question_id", F.explode(F.array_distinct(tokens_of("question"))).alias("token"))
    held = texts.select(F.explode(F.array_distinct("tokens")).alias("token")).join(asked.select("token").distinct(), "token", "left_semi")
    held = held.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (F.lit(n) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    terms = asked.join(held, "token").select("question_id", "token", rarity.alias("rarity")).checkpoint()
    asking, size = terms.agg(F.count_distinct("question_id"), F.sum(F.octet_length("token") + 24)).first()
    blocks = max(math.ceil(asking / BLOCK_QUESTIONS), math.ceil((size or 0) / DEFAULT_BLOCK_BYTES))
    scored = spark.createDataFrame([], HITS_SCHEMA)
    for b in range(blocks):
        table = terms.where(F.pmod(F.xxhash64("question_id"), F.lit(blocks)) == b).toArrow().combine_chunks().sort_by("token")
        if not table.num_rows:
            continue
        qids, askers = np.unique(table["question_id"].to_numpy(), return_inverse=True)
        token = table["token"].combine_chunks()
        vocabulary = token.unique()
        starts = np.searchsorted(pc.index_in(token, value_set=vocabulary).to_numpy(), np.arange(len(vocabulary) + 1))
        block = spark.sparkContext.broadcast((qids, vocabulary, starts, askers, table["rarity"].to_numpy()[starts[:-1]]))
        scored = scored.unionByName(texts.mapInArrow(_kernel(block, k, mean_length), HITS_SCHEMA))
    return rank_hits(scored, k)


def hybrid_search(questions: DataFrame, points: DataFrame, dim: int, k: int = 7, depth: int = 50) -> DataFrame:
    """Each question's k best points by their places among the `depth` best by keywords and by vectors.

    `questions` has question_id, question and embedding, `points` point_id,
    chunk and vector; both hold only searchable vectors of length `dim`.
    """
    places = knn_join(questions, points, dim, depth).unionByName(keyword_search(questions, points, depth))
    fused = places.groupBy("question_id", "point_id").agg(F.sum(1 / (FUSION + F.col("rank"))).alias("score"))
    return rank_hits(fused, k, digits=12)
