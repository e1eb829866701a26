"""Exact cosine search: eligibility, the top-k kernel, payloads and hit lists.

The exact join scores every (question, point) pair, but never as rows. The
questions are cut into blocks of bounded size; each block is broadcast to a
`mapInArrow` kernel that streams the points, multiplies a block of unit
question vectors by a slice of unit point vectors with NumPy, and keeps only
the k best points per question in each task. Only those k rows per question
and task are shuffled, on question_id, for the final ranking. Peak memory
per task is bounded by the block and slice sizes, not by the data.

The products are in single precision and only tell which pairs can be among
the k best, with room for their largest possible error. Those pairs are scored
again with a left-to-right sum in double precision, which gives exactly the
value of the column expression `functions.vectors.cosine_similarity`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.vectors import has_bad_value, sq_norm
from lectern.session import ensure_checkpoint_dir, spread

HITS_SCHEMA = "question_id bigint, point_id string, score double"

# Bytes of question vectors (as float64) broadcast to the kernel at a time.
DEFAULT_BLOCK_BYTES = 64 << 20
# Cells of the question-by-point score matrix computed at once in a task.
SCORE_CELLS = 4 << 20
# Vector elements of pairs that are multiplied exactly at once.
PAIR_CELLS = 500_000
# Query vectors with fewer than one element in SPARSE other than zero are multiplied without their zeros.
SPARSE = 12


def read_manifest(collections: DataFrame, name: str) -> dict | None:
    """The manifest row of one collection as a dict, or None if it is absent.

    Names are unique, so at most one row reaches the driver.
    """
    rows = collections.filter(F.col("name") == name).limit(2).collect()
    if len(rows) > 1:
        raise ValueError(f"collection {name!r} has more than one manifest row")
    return rows[0].asDict() if rows else None


def question_status(questions: DataFrame, manifest: dict | None) -> DataFrame:
    """Adds `reason`: why a question cannot be searched, null when it can.

    Reasons in order: no_embedding, encoder_mismatch, bad_dim, bad_value,
    zero_vector. The manifest values are literals, so no join is needed.
    """
    enc = manifest["encoder"] if manifest else None
    dim = manifest["dim"] if manifest else -1
    e = F.col("embedding")
    encoder_ok = F.lit(False) if enc is None else F.coalesce(F.col("encoder") == F.lit(enc), F.lit(False))
    reason = (
        F.when(e.isNull(), F.lit("no_embedding"))
        .when(~encoder_ok, F.lit("encoder_mismatch"))
        .when(F.size(e) != F.lit(dim), F.lit("bad_dim"))
        .when(has_bad_value(e), F.lit("bad_value"))
        .when(sq_norm(e) == 0, F.lit("zero_vector"))
    )
    return questions.withColumn("reason", reason)


def eligible_questions(questions: DataFrame, manifest: dict | None) -> DataFrame:
    """Questions whose vector can be searched in the collection of `manifest`."""
    return question_status(questions, manifest).filter(F.col("reason").isNull()).drop("reason")


def collection_points(points: DataFrame, name: str) -> DataFrame:
    """Points of one collection; the filter reaches the Parquet scan."""
    return points.filter(F.col("collection") == name)


def searchable(points: DataFrame, dim: int, vector: str = "vector") -> DataFrame:
    """Points that can be scored: right length, finite elements, non-zero norm."""
    v = F.col(vector)
    return points.filter(v.isNotNull() & (F.size(v) == dim) & ~has_bad_value(v) & (sq_norm(v) > 0))


def _spark_round6(x: np.ndarray) -> np.ndarray:
    """Round to 6 decimals half-up on the shortest decimal text, as Spark's round does."""
    r = np.round(x, 6)
    frac = np.abs(x * 1e6 - np.floor(x * 1e6) - 0.5)
    for i in np.flatnonzero(frac < 1e-6):
        r[i] = float(Decimal(repr(float(x[i]))).quantize(Decimal("1e-6"), ROUND_HALF_UP))
    return r


def _best_per_group(group: np.ndarray, key: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Indices of the k best rows per group by (key desc, id asc)."""
    if len(group) == 0:
        return np.zeros(0, dtype=np.int64)
    id_rank = np.unique(ids, return_inverse=True)[1] if ids.dtype == object else ids
    order = np.lexsort((id_rank, -key, group))
    g = group[order]
    starts = np.r_[0, np.flatnonzero(g[1:] != g[:-1]) + 1]
    sizes = np.diff(np.r_[starts, len(g)])
    rank = np.arange(len(g)) - np.repeat(starts, sizes)
    return order[rank < k]


def _stored_matrix(arr: pa.Array, dim: int) -> np.ndarray:
    """The vectors in the precision they are stored in, without a copy where Arrow allows it."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    return arr.flatten().to_numpy(zero_copy_only=False).reshape(len(arr), dim)


def _list_matrix(arr: pa.Array, dim: int) -> np.ndarray:
    return _stored_matrix(arr, dim).astype(np.float64)


def _seq_dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row-wise dot products summed left to right (matches Spark's aggregate)."""
    return np.cumsum(a * b, axis=1)[:, -1]


def pair_dots(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """`_seq_dot` of a[i] and b[j] in double precision, a bounded number of pairs at a time.

    Many pairs can tie for a rank when a collection holds copies; their
    vectors are never all laid out at once.
    """
    out = np.empty(len(i))
    step = max(1, PAIR_CELLS // a.shape[1])
    for s in range(0, len(i), step):
        left, right = a[i[s : s + step]], b[j[s : s + step]]
        out[s : s + step] = _seq_dot(left.astype(np.float64, copy=False), right.astype(np.float64, copy=False))
    return out


def _unit(vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """The vectors divided by their norms, in single precision."""
    return np.divide(vectors, norms[:, None], out=np.empty(vectors.shape, np.float32), casting="same_kind")


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b; where rows of `a` are mostly zeros, as those of hashed short texts, only the others are multiplied."""
    if np.count_nonzero(a) * SPARSE > a.size:
        return a @ b
    out = np.empty((len(a), b.shape[1]), a.dtype)
    for i, row in enumerate(a):
        used = np.flatnonzero(row)
        np.dot(row[used], b[used], out=out[i])
    return out


def _at_least(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's best score, and one that at least k of its scores reach (-inf if it has fewer).

    The k-th best of the maxima of many column groups is such a score, close
    to the k-th best of all and much cheaper to find.
    """
    n = scores.shape[1]
    size = max(1, n // (8 * k))
    groups = n // size
    tops = scores[:, : groups * size].reshape(len(scores), size, groups).max(axis=1)
    if n > groups * size:
        tops[:, 0] = np.maximum(tops[:, 0], scores[:, groups * size :].max(axis=1))
    if groups < k:
        return tops.max(axis=1), np.full(len(scores), -np.inf)
    return tops.max(axis=1), np.partition(tops, groups - k, axis=1)[:, groups - k]


class BestPoints:
    """The k best points of each of `queries` queries among those seen so far, by rounded score and then id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.names = np.array([""], dtype=object)  # sorted, so that places in it compare like the ids
        self.point = np.zeros((queries, k), np.int64)
        self.score = np.zeros((queries, k))
        self.key = np.full((queries, k), -np.inf)
        self.worst = self.key[:, -1]  # -inf for a query with fewer than k points

    def enter(self, ids: pa.Array) -> np.ndarray:
        """Make the points of the next batch known; returns the numbers that `add` takes for them."""
        used, held = np.unique(np.append(0, self.point), return_inverse=True)  # 0 is the empty name
        self.point[:] = held[1:].reshape(self.point.shape)
        names = np.concatenate([self.names[used], np.asarray(ids.to_pylist(), dtype=object)])
        self.names, place = np.unique(names, return_inverse=True)
        self.point[:] = place[self.point]
        return place[len(used) :]

    def add(self, query: np.ndarray, point: np.ndarray, score: np.ndarray) -> None:
        """Take in scored points; `query` ascends."""
        changed = np.unique(query)
        old = self.key[changed] > -np.inf
        group = np.concatenate([np.repeat(changed, old.sum(axis=1)), query])
        point = np.concatenate([self.point[changed][old], point])
        key = np.concatenate([self.key[changed][old], _spark_round6(score)])
        score = np.concatenate([self.score[changed][old], score])
        keep = _best_per_group(group, key, point, self.k)
        group = group[keep]
        rank = np.arange(len(group)) - np.searchsorted(group, group)
        self.point[group, rank], self.score[group, rank], self.key[group, rank] = point[keep], score[keep], key[keep]

    def hits(self, query_ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        query, rank = np.nonzero(self.key > -np.inf)
        if len(query):
            ids = pa.array(self.names[self.point[query, rank]].tolist(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(query_ids[query], pa.int64()), ids, pa.array(self.score[query, rank], pa.float64())],
                names=["question_id", "point_id", "score"],
            )


def topk_kernel(block, k: int, dim: int, id_col: str, vec_col: str):
    """Build the mapInArrow function for one broadcast block of query vectors.

    `block` is a broadcast of (query ids, query matrix) or of these and query times.
    Yields, per task, at most k rows per query: its best points in that task.
    With times, a query sees only points whose `_since` isn't after its own.
    """

    def run(batches):
        qids, q, until = (*block.value, None)[:3]
        nq = len(qids)
        every = np.arange(nq)
        q_norm = np.sqrt(pair_dots(q, q, every, every))
        held = BestPoints(nq, k)
        # A product of unit vectors is off by less than half of this; the 2e-6 are for scores rounded to 6 decimals.
        slack = 2e-6 + (dim + 8) * float(np.finfo(np.float32).eps)
        for batch in batches:
            n = batch.num_rows
            if n == 0 or nq == 0:
                continue
            ids = held.enter(batch.column(id_col))
            p = _stored_matrix(batch.column(vec_col), dim)
            points = np.arange(n)
            p_norm = np.sqrt(pair_dots(p, p, points, points))
            p_unit = np.ascontiguousarray(_unit(p, p_norm).T)
            since = None if until is None else batch.column("_since").to_numpy(zero_copy_only=False)
            step = max(1, SCORE_CELLS // n)
            for s in range(0, nq, step):
                tile = slice(s, s + step)
                sims = _products(_unit(q[tile], q_norm[tile]), p_unit)
                if until is not None:
                    sims[since[None, :] > until[tile, None]] = -np.inf
                best, least = _at_least(sims, k)
                least = (np.maximum(least, held.worst[tile]) - slack).astype(np.float32)
                rows = np.flatnonzero((best >= least) & (best > -np.inf))
                near = (sims if len(rows) == len(sims) else sims[rows]) >= np.maximum(least[rows], np.float32(-2))[:, None]
                qi, pj = np.divmod(np.flatnonzero(near), n)
                if not len(qi):
                    continue
                qi = rows[qi] + s
                held.add(qi, ids[pj], pair_dots(q, p, qi, pj) / (q_norm[qi] * p_norm[pj]))
        yield from held.hits(qids)

    return run


def rank_hits(scored: DataFrame, k: int, group: str = "question_id", digits: int = 6) -> DataFrame:
    """Top k per group by score rounded to `digits` decimals (desc), then point_id (asc).

    Planned as a window with a group limit, which trims each task's rows to
    k per group before the shuffle as well as after it.
    """
    w = Window.partitionBy(group).orderBy(F.round("score", digits).desc(), F.col("point_id").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select(group, "rank", "point_id", "score")


def knn_join(
    queries: DataFrame,
    points: DataFrame,
    dim: int,
    k: int = 7,
    query_id: str = "question_id",
    query_vec: str = "embedding",
    point_id: str = "point_id",
    point_vec: str = "vector",
    block_bytes: int = DEFAULT_BLOCK_BYTES,
    as_of: str | None = None,
) -> DataFrame:
    """Exact cosine top-k points for every query vector, best first.

    `queries` and `points` must already hold only searchable vectors of
    length `dim` (see `eligible_questions` and `searchable`). Returns
    (question_id, rank, point_id, score), one row per question and rank.
    The query side is collected in blocks of at most `block_bytes`, so the
    broadcast size is checked; more queries mean more blocks, each one pass
    over the points, never a bigger broadcast. With `as_of`, a timestamp
    column of the queries, each query searches the points as they were then:
    those whose `loaded_at` isn't later.
    """
    spark = queries.sparkSession
    q = queries.select(F.col(query_id).cast("long").alias("_qid"), F.col(query_vec).alias("_qv"), *([F.unix_micros(as_of).alias("_until")] if as_of else []))
    n_queries = q.count()
    if n_queries == 0:
        return spark.createDataFrame([], "question_id bigint, rank int, point_id string, score double")
    n_blocks = max(1, math.ceil(n_queries * dim * 8 / block_bytes))
    if n_blocks > 1:
        # Each block rescans the queries: store them once rather than rederive them per block.
        ensure_checkpoint_dir(spark)
        q = q.checkpoint()
    since = [F.unix_micros("loaded_at").alias("_since")] if as_of else []
    cand = spread(points.select(F.col(point_id).alias("point_id"), F.col(point_vec).alias("vector"), *since))
    parts = []
    for b in range(n_blocks):
        part = q if n_blocks == 1 else q.filter(F.pmod(F.xxhash64("_qid"), F.lit(n_blocks)) == b)
        table = part.toArrow()
        qids = table.column("_qid").to_numpy()
        if len(qids) == 0:
            continue
        mat = _stored_matrix(table.column("_qv"), dim)
        block = spark.sparkContext.broadcast((qids, mat, *([table.column("_until").to_numpy()] if as_of else [])))
        parts.append(cand.mapInArrow(topk_kernel(block, k, dim, "point_id", "vector"), HITS_SCHEMA))
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    return rank_hits(scored, k)


def search_vector(points: DataFrame, vector: list[float] | None, dim: int, k: int = 7) -> DataFrame:
    """Top-k cosine search for one query vector over a collection's points.

    Returns (rank, point_id, score, id, title, authors, year, chunk). A
    zero, null, non-finite or wrong-length query returns no rows.
    """
    spark = points.sparkSession
    ok = (
        vector is not None
        and len(vector) == dim
        and all(v is not None and math.isfinite(v) for v in vector)
        and any(v != 0 for v in vector)
    )
    qids = np.array([0] if ok else [], dtype=np.int64)
    mat = np.asarray([vector] if ok else np.zeros((0, dim)), dtype=np.float32).astype(np.float64)
    block = spark.sparkContext.broadcast((qids, mat))
    cand = searchable(points, dim).select("point_id", "vector")
    scored = cand.mapInArrow(topk_kernel(block, k, dim, "point_id", "vector"), HITS_SCHEMA)
    return attach_payload(rank_hits(scored, k), points).drop("question_id")


def attach_payload(hits: DataFrame, points: DataFrame) -> DataFrame:
    """Each hit with its point's payload fields, nulls included.

    Hits are few (k per question) and narrow; the join shuffles only the
    points' payload or, when AQE sees the hits are small, broadcasts them.
    """
    payload = points.select(
        "point_id",
        F.col("payload.id").alias("id"),
        F.col("payload.title").alias("title"),
        F.col("payload.authors").alias("authors"),
        F.col("payload.year").alias("year"),
        F.col("payload.chunk").alias("chunk"),
    )
    return hits.join(payload, "point_id").select(
        "question_id", "rank", "point_id", "score", "id", "title", "authors", "year", "chunk"
    )
