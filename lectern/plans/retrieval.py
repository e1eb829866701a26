"""Retrieval jobs: eligible questions, exact top-7 search, hit lists, contexts and prompts.

All jobs search collection `sci_papers`, whose manifest row gives the
dimension and the encoder a question vector must come from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.text import WS, has_text
from lectern.operators import context as ctx
from lectern.operators import keywords
from lectern.operators import questions as qops
from lectern.operators import search
from lectern.session import ensure_checkpoint_dir
from lectern.sources.tables import read_table

COLLECTION = "sci_papers"
TOP_K = 7
BATCH_CONTEXT_CHARS = 4000
APP_CONTEXT_CHARS = 6000


def _setup(spark: SparkSession, root: str, collection: str = COLLECTION):
    manifest = search.read_manifest(read_table(spark, root, "collections"), collection)
    if manifest is None:
        raise ValueError(f"collection {collection!r} has no manifest row")
    questions = read_table(spark, root, "questions")
    points = search.collection_points(read_table(spark, root, "points"), collection)
    return manifest, questions, points


def _knn(manifest: dict, questions: DataFrame, points: DataFrame, k: int = TOP_K) -> DataFrame:
    eligible = search.eligible_questions(questions, manifest)
    cands = search.searchable(points, manifest["dim"])
    return search.knn_join(eligible, cands, manifest["dim"], k)


def knn_join(spark: SparkSession, root: str) -> DataFrame:
    """Exact cosine top-7 points of sci_papers for every eligible question."""
    manifest, questions, points = _setup(spark, root)
    return _knn(manifest, questions, points)


def hybrid_search(spark: SparkSession, root: str) -> DataFrame:
    """Each eligible question's seven best points by keywords and vectors together."""
    manifest, questions, points = _setup(spark, root)
    candidates = search.searchable(points, manifest["dim"]).select("point_id", "vector", "payload.chunk")
    return keywords.hybrid_search(search.eligible_questions(questions, manifest), candidates, manifest["dim"], TOP_K)


def _hits(spark: SparkSession, root: str, questions_filter=None) -> tuple[DataFrame, DataFrame]:
    manifest, questions, points = _setup(spark, root)
    if questions_filter is not None:
        questions = questions.filter(questions_filter)
    hits = search.attach_payload(_knn(manifest, questions, points), points)
    return search.eligible_questions(questions, manifest), hits


def retrieve_hits(spark: SparkSession, root: str) -> DataFrame:
    """Every eligible question's seven nearest points with their payload."""
    return _hits(spark, root)[1]


def _contexts(spark: SparkSession, root: str, max_chars: int, questions_filter=None) -> DataFrame:
    eligible, hits = _hits(spark, root, questions_filter)
    contexts = ctx.build_context(hits, max_chars)
    return ctx.attach_context(eligible.select("question_id"), contexts)


def retrieve_contexts(spark: SparkSession, root: str) -> DataFrame:
    """Batch retrieval: each eligible question's context, cut at 4000 code points."""
    return _contexts(spark, root, BATCH_CONTEXT_CHARS)


def unchanged_contexts(spark: SparkSession, root: str, asked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All contexts as they are now, and the rows of `asked` whose context was the same at their started_at.

    `asked` has question_id and started_at. Points of later loads matter
    only if they are among a question's hits, so only such questions are
    searched again, over the points of their time.
    """
    manifest, questions, points = _setup(spark, root)
    ensure_checkpoint_dir(spark)
    eligible = search.eligible_questions(questions, manifest)
    hits = _knn(manifest, questions, points).join(points.select("point_id", "payload.chunk", "loaded_at"), "point_id").checkpoint()
    now = ctx.attach_context(eligible.select("question_id"), ctx.build_context(hits, BATCH_CONTEXT_CHARS)).checkpoint()
    newer = asked.join(hits.groupBy("question_id").agg(F.max("loaded_at").alias("newest")), "question_id").where(F.col("newest") > F.col("started_at"))
    again = eligible.join(newer.select("question_id", "started_at"), "question_id").checkpoint()
    past = search.knn_join(again, search.searchable(points, manifest["dim"]), manifest["dim"], TOP_K, as_of="started_at")
    past = ctx.build_context(past.join(points.select("point_id", "payload.chunk"), "point_id"), BATCH_CONTEXT_CHARS)
    then = ctx.attach_context(again.select("question_id"), past).select("question_id", F.col("context").alias("then"))
    changed = then.join(now, "question_id").where(F.col("then") != F.col("context"))
    return now, asked.join(changed.select("question_id"), "question_id", "left_anti")


def app_contexts(spark: SparkSession, root: str) -> DataFrame:
    """Interactive retrieval: contexts of non-blank eligible questions, cut at 6000."""
    return _contexts(spark, root, APP_CONTEXT_CHARS, has_text("question"))


def search_vector(spark: SparkSession, root: str, vector: list[float] | None = None) -> DataFrame:
    """Top-7 search for one query vector; by default the first eligible question's."""
    manifest, questions, points = _setup(spark, root)
    if vector is None:
        first = search.eligible_questions(questions, manifest).orderBy("question_id").select("embedding").first()
        vector = list(first["embedding"]) if first else None
    return search.search_vector(points, vector, manifest["dim"], TOP_K)


def hit_counts_by_paper(spark: SparkSession, root: str) -> DataFrame:
    """How often each paper id appears in the exact top-7 lists."""
    hits = retrieve_hits(spark, root)
    return hits.groupBy("id").agg(
        F.count(F.lit(1)).alias("hits"),
        F.countDistinct("question_id").alias("questions"),
        F.min("rank").cast("int").alias("best_rank"),
    )


def question_references(spark: SparkSession, root: str) -> DataFrame:
    """The reference list of each answer: usable hits in rank order, N/A for nulls."""
    return ctx.references(retrieve_hits(spark, root))


def citations(spark: SparkSession, root: str) -> DataFrame:
    """Each reference rendered as one Markdown list item."""
    return ctx.citations(question_references(spark, root))


def rag_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Both answer requests per eligible question, from one retrieval."""
    contexts = retrieve_contexts(spark, root)
    questions = read_table(spark, root, "questions").select("question_id", "question")
    return ctx.expand_arms(contexts.join(questions, "question_id"))


def valid_questions(spark: SparkSession, root: str) -> DataFrame:
    """Questions that are not blank, unchanged."""
    return qops.valid_questions(read_table(spark, root, "questions")).select("question_id", "question")


def repeated_questions(spark: SparkSession, root: str) -> DataFrame:
    """Questions that repeat apart from case and whitespace."""
    return qops.repeated_questions(read_table(spark, root, "questions"))


def context_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Passages that questions asked both in the app and by batch runs have in common."""
    manifest, questions, points = _setup(spark, root)
    more = read_table(spark, root, "repeat_questions").join(questions.select("question_id"), "question_id", "left_anti")
    asked = search.eligible_questions(questions.unionByName(more), manifest).where(has_text("question"))
    return qops.context_overlap(asked, _knn(manifest, asked, points))


def ineligible_questions(spark: SparkSession, root: str) -> DataFrame:
    """Questions that cannot be searched against sci_papers, with the first reason."""
    manifest = search.read_manifest(read_table(spark, root, "collections"), COLLECTION)
    status = search.question_status(read_table(spark, root, "questions"), manifest)
    return status.filter(F.col("reason").isNotNull()).select("question_id", "reason")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). Cosine scores are sums of double products in
# element order, over the product of the two Euclidean norms.

_DOT = "list_reduce(list_transform(list_zip({a}, {b}), lambda x: x[1]::DOUBLE * x[2]::DOUBLE), lambda s, x: s + x, 0::DOUBLE)"
_SQ = "list_reduce(list_transform({a}, lambda x: x::DOUBLE * x::DOUBLE), lambda s, x: s + x, 0::DOUBLE)"
_BAD = "len(list_filter({a}, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0"


def _dot(a: str, b: str) -> str:
    return _DOT.replace("{a}", a).replace("{b}", b)


def _sq(a: str) -> str:
    return _SQ.replace("{a}", a)


def _bad(a: str) -> str:
    return _BAD.replace("{a}", a)


_ELIGIBLE = f"""
m AS (SELECT dim, encoder FROM collections WHERE name = 'sci_papers'),
q AS (
  SELECT question_id, question, embedding FROM questions, m
  WHERE embedding IS NOT NULL AND questions.encoder = m.encoder AND len(embedding) = m.dim
    AND NOT ({_bad('embedding')}) AND {_sq('embedding')} > 0
),
p AS (
  SELECT point_id, vector, payload FROM points, m
  WHERE collection = 'sci_papers' AND len(vector) = m.dim AND NOT ({_bad('vector')}) AND {_sq('vector')} > 0
)"""

KNN_JOIN_SQL = f"""
WITH {_ELIGIBLE},
s AS (
  SELECT q.question_id, p.point_id,
         {_dot('q.embedding', 'p.vector')} / (sqrt({_sq('q.embedding')}) * sqrt({_sq('p.vector')})) AS score
  FROM q, p
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY question_id ORDER BY round(score, 6) DESC, point_id) AS INTEGER) AS rank
  FROM s
)
SELECT question_id, rank, point_id, score FROM r WHERE rank <= 7
"""

# The tokens of a text, as the keyword search reads them.
_TOKENS = "regexp_extract_all(lower(coalesce({text}, '')), '[\\p{L}\\p{N}]+')"

HYBRID_SEARCH_SQL = f"""
WITH v AS ({KNN_JOIN_SQL.strip().replace("rank <= 7", "rank <= 50")}),
{_ELIGIBLE.strip()},
t AS (SELECT point_id, {_TOKENS.replace("{text}", "payload.chunk")} AS tokens FROM p),
a AS (SELECT count(*) AS points, avg(len(tokens)) AS mean FROM t),
f AS (
  SELECT point_id, token, length, count(*) AS times
  FROM (SELECT point_id, len(tokens) AS length, unnest(tokens) AS token FROM t) GROUP BY ALL
),
d AS (SELECT token, count(*) AS held FROM f GROUP BY token),
w AS (SELECT DISTINCT question_id, unnest({_TOKENS.replace("{text}", "question")}) AS token FROM q),
b AS (
  SELECT question_id, point_id,
         sum(ln(1 + (points - held + 0.5) / (held + 0.5)) * 2.2 * times / (times + 0.3 + 0.9 * length / mean)) AS score
  FROM w JOIN f USING (token) JOIN d USING (token), a GROUP BY ALL
),
k AS (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY round(score, 6) DESC, point_id) AS rank FROM b),
u AS (
  SELECT question_id, point_id, sum(1 / (60 + rank)) AS score
  FROM (SELECT question_id, point_id, rank FROM v UNION ALL SELECT question_id, point_id, rank FROM k WHERE rank <= 50)
  GROUP BY ALL
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY question_id ORDER BY round(score, 12) DESC, point_id) AS INTEGER) AS rank FROM u
)
SELECT question_id, rank, point_id, score FROM r WHERE rank <= 7
"""

RETRIEVE_HITS_SQL = f"""
WITH h AS ({KNN_JOIN_SQL.strip()})
SELECT h.question_id, h.rank, h.point_id, h.score, p.payload.id AS id, p.payload.title AS title,
       p.payload.authors AS authors, p.payload.year AS year, p.payload.chunk AS chunk
FROM h JOIN points p USING (point_id)
"""


def _contexts_sql(max_chars: int, blank_filter: bool) -> str:
    extra = f"AND regexp_matches(q.question, '[^{WS[1:-1]}]')" if blank_filter else ""
    return f"""
WITH h AS ({RETRIEVE_HITS_SQL.strip()}),
u AS (SELECT * FROM h WHERE chunk IS NOT NULL AND chunk <> ''),
c AS (
  SELECT question_id, string_agg(chunk, chr(10) || chr(10) ORDER BY rank) AS context, count(*) AS n
  FROM u GROUP BY question_id
),
{_ELIGIBLE.strip()}
SELECT q.question_id,
       CASE WHEN length(coalesce(c.context, '')) > {max_chars}
            THEN substring(c.context, 1, {max_chars}) || '...' ELSE coalesce(c.context, '') END AS context,
       CAST(coalesce(c.n, 0) AS INTEGER) AS n_chunks,
       length(coalesce(c.context, '')) > {max_chars} AS truncated
FROM q LEFT JOIN c USING (question_id)
WHERE TRUE {extra}
"""


RETRIEVE_CONTEXTS_SQL = _contexts_sql(BATCH_CONTEXT_CHARS, False)
APP_CONTEXTS_SQL = _contexts_sql(APP_CONTEXT_CHARS, True)

HIT_COUNTS_BY_PAPER_SQL = f"""
WITH h AS ({RETRIEVE_HITS_SQL.strip()})
SELECT id, count(*) AS hits, count(DISTINCT question_id) AS questions, CAST(min(rank) AS INTEGER) AS best_rank
FROM h GROUP BY id
"""

QUESTION_REFERENCES_SQL = f"""
WITH h AS ({RETRIEVE_HITS_SQL.strip()})
SELECT question_id, CAST(row_number() OVER (PARTITION BY question_id ORDER BY rank) AS INTEGER) AS ref_idx,
       coalesce(id, 'N/A') AS id, coalesce(title, 'N/A') AS title, coalesce(authors, 'N/A') AS authors,
       coalesce(year, 'N/A') AS year
FROM h WHERE chunk IS NOT NULL AND chunk <> ''
"""

CITATIONS_SQL = f"""
WITH r AS ({QUESTION_REFERENCES_SQL.strip()})
SELECT question_id, ref_idx,
       '- **' || title || '** (' || year || ') — *' || authors || '* — `ID: ' || id || '`' AS citation
FROM r
"""

VALID_QUESTIONS_SQL = f"SELECT question_id, question FROM questions WHERE regexp_matches(question, '[^{WS[1:-1]}]')"

REPEATED_QUESTIONS_SQL = f"""
WITH k AS (
  SELECT lower(trim(regexp_replace(question, '{WS}+', ' ', 'g'))) AS key, question_id, asked_at FROM questions
)
SELECT key, count(*) AS questions, arg_min(question_id, (asked_at, question_id)) AS first_question_id,
       min(asked_at) AS first_asked
FROM k WHERE key IS NOT NULL AND key <> '' GROUP BY key HAVING count(*) >= 2
"""

INELIGIBLE_QUESTIONS_SQL = f"""
WITH m AS (SELECT dim, encoder FROM collections WHERE name = 'sci_papers'),
r AS (
  SELECT question_id,
    CASE WHEN embedding IS NULL THEN 'no_embedding'
         WHEN encoder IS NULL OR encoder IS DISTINCT FROM (SELECT encoder FROM m) THEN 'encoder_mismatch'
         WHEN len(embedding) <> (SELECT dim FROM m) THEN 'bad_dim'
         WHEN {_bad('embedding')} THEN 'bad_value'
         WHEN {_sq('embedding')} = 0 THEN 'zero_vector' END AS reason
  FROM questions
)
SELECT question_id, reason FROM r WHERE reason IS NOT NULL
"""

SEARCH_VECTOR_SQL = f"""
WITH h AS ({RETRIEVE_HITS_SQL.strip()})
SELECT rank, point_id, score, id, title, authors, year, chunk FROM h
WHERE question_id = (SELECT min(question_id) FROM h)
"""

RAG_PROMPTS_SQL = f"""
WITH c AS ({RETRIEVE_CONTEXTS_SQL.strip()})
SELECT c.question_id, 'no_context' AS arm, coalesce(q.question, '') AS prompt
FROM c JOIN questions q USING (question_id)
UNION ALL
SELECT c.question_id, 'with_context',
  'You answer questions about scientific papers. Use only the context below; if it lacks the answer, say that the '
  || 'information is missing. Do not invent facts.' || chr(10) || chr(10) || 'Context:' || chr(10) || c.context
  || chr(10) || chr(10) || 'Question:' || chr(10) || coalesce(q.question, '') || chr(10) || chr(10) || 'Answer:'
FROM c JOIN questions q USING (question_id)
"""

# KNN_JOIN_SQL reads `questions`, which here are the non-blank rows of both question tables.
CONTEXT_OVERLAP_SQL = f"""
WITH asked AS (
  SELECT question_id, channel, question, encoder, embedding FROM questions
  UNION ALL
  SELECT question_id, channel, question, encoder, embedding FROM repeat_questions
  WHERE question_id NOT IN (SELECT question_id FROM questions)
),
h AS ({KNN_JOIN_SQL.strip().replace("FROM questions, m", "FROM asked AS questions, m")}),
k AS (
  SELECT question_id, channel, lower(trim(regexp_replace(question, '{WS}+', ' ', 'g'))) AS key
  FROM asked WHERE question_id IN (SELECT question_id FROM h)
),
pairs AS (
  SELECT a.key, a.question_id AS a, b.question_id AS b,
         (SELECT count(*) FROM h x JOIN h y USING (point_id) WHERE x.question_id = a.question_id AND y.question_id = b.question_id) AS shared
  FROM k a JOIN k b ON a.key = b.key AND a.channel = 'app' AND b.channel = 'batch' WHERE a.key <> ''
)
SELECT key, count(DISTINCT a) AS app_questions, count(DISTINCT b) AS batch_questions, avg(shared) AS mean_shared
FROM pairs GROUP BY key
"""
