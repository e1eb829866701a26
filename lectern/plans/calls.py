"""Jobs over the model-call log: replies, failures, rates, latency, owed work, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.prompts import JUDGE_ANSWER, JUDGE_CONTEXT, JUDGE_FORMAT, JUDGE_INTRO
from lectern.functions.text import LINE_BREAK, WS
from lectern.operators import calls as ops
from lectern.operators import context as ctx
from lectern.operators import scoring, search
from lectern.plans import retrieval
from lectern.session import replace_output
from lectern.sources.files import write_jsonl
from lectern.sources.tables import read_table


def _calls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_calls")


def latest_replies(spark: SparkSession, root: str) -> DataFrame:
    """The last successful reply per question, arm and stage."""
    return ops.latest_replies(_calls(spark, root))


def inference_errors(spark: SparkSession, root: str) -> DataFrame:
    """Logged failures and errors returned in place of a reply."""
    return ops.inference_errors(_calls(spark, root))


def call_error_rates(spark: SparkSession, root: str) -> DataFrame:
    """Outcome counts and failure share per model and stage."""
    return ops.call_error_rates(_calls(spark, root))


def call_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate latency quantiles per model and stage."""
    return ops.call_latency_quantiles(_calls(spark, root))


def call_rate_peaks(spark: SparkSession, root: str) -> DataFrame:
    """The busiest minute of call starts per model."""
    return ops.call_rate_peaks(_calls(spark, root))


def resume_model_calls(spark: SparkSession, root: str) -> DataFrame:
    """The (question, arm, stage) items that still need a successful call."""
    return ops.resume_model_calls(_calls(spark, root))


def build_report(spark: SparkSession, root: str) -> DataFrame:
    """Evaluation records from the winning replies, saved as JSON lines by question_id."""
    report = ops.build_report(ops.latest_replies(_calls(spark, root)), read_table(spark, root, "questions"))
    out = replace_output(spark, "report", root, lambda path: write_jsonl(report.orderBy("question_id"), path))
    schema = (
        "question_id bigint, question string, no_context struct<answer:string,evaluation:string>, "
        "with_context struct<answer:string,evaluation:string>"
    )
    return spark.read.schema(schema).json(out)


def log_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores parsed from the winning judge replies of the call log."""
    keys = ("question_id",)
    judged = ops.latest_replies(_calls(spark, root)).filter(F.col("stage") == "judge")
    verdicts = judged.select("question_id", "arm", F.col("reply").alias("evaluation"))
    collected = scoring.collect_scores(scoring.extract_scores(verdicts, keys), keys)
    return collected.select("question_id", "arm", "metric", "score", "metric_order")


def judge_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Rubric prompts for every logged winning answer, judged against the retrieved context."""
    answers = ops.latest_replies(_calls(spark, root)).filter(F.col("stage") == "answer")
    questions = read_table(spark, root, "questions").select("question_id", "question")
    contexts = retrieval.retrieve_contexts(spark, root).select("question_id", "context")
    rows = answers.select("question_id", "arm", F.col("reply").alias("answer")).join(questions, "question_id", "left")
    rows = rows.join(contexts, "question_id", "left")
    return ctx.judge_requests(rows)


def judged_passages(spark: SparkSession, root: str) -> DataFrame:
    """The passages each verdict was judged against, and which points of sci_papers still hold them."""
    verdicts = ops.latest_replies(read_table(spark, root, "traced_calls"), ("prompt",)).where("stage = 'judge'")
    passages = ctx.judged_passages(verdicts, retrieval.BATCH_CONTEXT_CHARS)
    points = search.collection_points(read_table(spark, root, "points"), retrieval.COLLECTION)
    return ctx.trace_passages(passages, points.select("point_id", "payload.chunk", "loaded_at")).drop("cut")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

SCORE_RE = r"^- ([\p{L}\p{N}_]+): ([0-9])/5"

_DISTINCT = "(SELECT DISTINCT * FROM model_calls)"

LATEST_REPLIES_SQL = f"""
SELECT question_id, arm, stage, call_id, attempt, reply FROM (
  SELECT *, row_number() OVER (PARTITION BY question_id, arm, stage
                               ORDER BY attempt DESC, finished_at DESC NULLS LAST, call_id) AS rn
  FROM {_DISTINCT} WHERE status = 'ok' AND reply IS NOT NULL
) WHERE rn = 1
"""

INFERENCE_ERRORS_SQL = f"""
SELECT call_id, question_id, arm, stage, attempt,
       CASE WHEN status IN ('error', 'timeout') THEN 'status' ELSE 'inline' END AS kind,
       CASE WHEN status IN ('error', 'timeout') THEN error ELSE reply END AS message
FROM {_DISTINCT}
WHERE status IN ('error', 'timeout')
   OR (status = 'ok' AND (starts_with(reply, 'Error:') OR starts_with(reply, 'Evaluation error')))
"""

CALL_ERROR_RATES_SQL = f"""
WITH c AS (
  SELECT model, stage, count(*) AS calls, count(*) FILTER (WHERE status = 'ok') AS ok,
         count(*) FILTER (WHERE status = 'error') AS error, count(*) FILTER (WHERE status = 'timeout') AS timeout,
         count(*) FILTER (WHERE status IS NULL) AS running
  FROM {_DISTINCT} GROUP BY model, stage
)
SELECT *, CASE WHEN calls - running > 0 THEN CAST((error + timeout) AS DOUBLE) / (calls - running) END AS failure_share
FROM c
"""

CALL_RATE_PEAKS_SQL = f"""
WITH m AS (
  SELECT model, date_trunc('minute', started_at) AS minute, count(*) AS n FROM {_DISTINCT} GROUP BY ALL
)
SELECT model, arg_max(minute, (n, -epoch_us(minute))) AS minute, max(n) AS peak_calls, count(*) AS minutes
FROM m GROUP BY model
"""

RESUME_MODEL_CALLS_SQL = f"""
WITH d AS {_DISTINCT},
items AS (
  SELECT q.question_id, a.arm, s.stage
  FROM (SELECT DISTINCT question_id FROM d) q,
       (VALUES ('no_context'), ('with_context')) a(arm), (VALUES ('answer'), ('judge')) s(stage)
),
per AS (
  SELECT question_id, arm, stage, count(DISTINCT call_id) AS attempts,
         arg_max(status, (attempt, started_at, call_id)) AS last_status,
         bool_or(status = 'ok' AND reply IS NOT NULL) AS done
  FROM d GROUP BY ALL
)
SELECT i.question_id, i.arm, i.stage, CAST(coalesce(p.attempts, 0) AS INTEGER) AS attempts, p.last_status
FROM items i LEFT JOIN per p USING (question_id, arm, stage)
WHERE NOT coalesce(p.done, false)
"""

BUILD_REPORT_SQL = f"""
WITH w AS ({LATEST_REPLIES_SQL.strip()}),
p AS (
  SELECT question_id,
    max(reply) FILTER (WHERE arm = 'no_context' AND stage = 'answer') AS na,
    max(reply) FILTER (WHERE arm = 'no_context' AND stage = 'judge') AS nj,
    max(reply) FILTER (WHERE arm = 'with_context' AND stage = 'answer') AS wa,
    max(reply) FILTER (WHERE arm = 'with_context' AND stage = 'judge') AS wj
  FROM w GROUP BY question_id
)
SELECT p.question_id, q.question,
  CASE WHEN na IS NULL AND nj IS NULL THEN NULL ELSE {{'answer': na, 'evaluation': nj}} END AS no_context,
  CASE WHEN wa IS NULL AND wj IS NULL THEN NULL ELSE {{'answer': wa, 'evaluation': wj}} END AS with_context
FROM p LEFT JOIN questions q USING (question_id)
"""


def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


JUDGE_PROMPTS_SQL = f"""
WITH w AS ({LATEST_REPLIES_SQL.strip()}),
c AS ({retrieval.RETRIEVE_CONTEXTS_SQL.strip()})
SELECT w.question_id, w.arm,
  {_sql_text(JUDGE_INTRO)} || coalesce(q.question, '') || {_sql_text(JUDGE_CONTEXT)} || coalesce(c.context, '')
  || {_sql_text(JUDGE_ANSWER)} || w.reply || {_sql_text(JUDGE_FORMAT)} AS prompt
FROM w LEFT JOIN questions q USING (question_id) LEFT JOIN c USING (question_id)
WHERE w.stage = 'answer'
"""

LOG_SCORES_SQL = f"""
WITH w AS ({LATEST_REPLIES_SQL.strip()}),
l AS (
  SELECT question_id, arm, string_split_regex(reply, '{LINE_BREAK}') AS lines FROM w WHERE stage = 'judge'
),
e AS (
  SELECT question_id, arm, i - 1 AS line_idx, regexp_replace(lines[i], '^{WS}+|{WS}+$', '', 'g') AS line
  FROM (SELECT *, unnest(range(1, len(lines) + 1)) AS i FROM l)
),
m AS (
  SELECT question_id, arm, regexp_extract(line, '{SCORE_RE}', 1) AS metric,
         arg_max(CAST(regexp_extract(line, '{SCORE_RE}', 2) AS INTEGER), line_idx) AS score, min(line_idx) AS first_idx
  FROM e WHERE regexp_matches(line, '{SCORE_RE}') GROUP BY ALL
)
SELECT question_id, arm, metric, score,
       CAST(row_number() OVER (PARTITION BY question_id, arm ORDER BY first_idx) AS INTEGER) AS metric_order
FROM m
"""
