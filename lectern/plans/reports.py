"""Jobs over saved batch evaluation reports: score extraction and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.functions.text import LINE_BREAK, WS
from lectern.operators import scoring
from lectern.sources.tables import read_table

KEYS = ("run_id", "position")


def _reports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reports")


def _extracted(spark: SparkSession, root: str) -> DataFrame:
    return scoring.extract_scores(scoring.report_verdicts(_reports(spark, root), KEYS), KEYS)


def _collected(spark: SparkSession, root: str) -> DataFrame:
    return scoring.collect_scores(_extracted(spark, root), KEYS)


def extract_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every '- Name: d/5' line of every saved verdict."""
    return _extracted(spark, root)


def collect_scores(spark: SparkSession, root: str) -> DataFrame:
    """One score per metric per saved verdict."""
    return _collected(spark, root)


def compare_scores(spark: SparkSession, root: str) -> DataFrame:
    """Both arms aligned by metric for every report record."""
    return scoring.compare_scores(_collected(spark, root), KEYS)


def scores_by_question(spark: SparkSession, root: str) -> DataFrame:
    """Both arms' Overall score per report record (bar chart data)."""
    return scoring.scores_by_question(_reports(spark, root), _collected(spark, root), KEYS)


def scores_by_metric(spark: SparkSession, root: str) -> DataFrame:
    """Each arm's mean score per metric (radar chart data)."""
    return scoring.scores_by_metric(_collected(spark, root))


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each score value per arm and metric."""
    return scoring.score_histogram(_collected(spark, root))


def context_win_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per metric: how often the grounded answer beats, ties or loses."""
    return scoring.context_win_rate(_collected(spark, root), KEYS)


def unscored_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Report arms whose verdict yields no score, to rerun the judge."""
    verdicts = scoring.report_verdicts(_reports(spark, root), KEYS)
    return scoring.unscored_verdicts(verdicts, scoring.extract_scores(verdicts, KEYS), KEYS)


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per batch run: records, unscored arms and each arm's mean Overall."""
    reports = _reports(spark, root)
    verdicts = scoring.report_verdicts(reports, KEYS)
    extracted = scoring.extract_scores(verdicts, KEYS)
    collected = scoring.collect_scores(extracted, KEYS)
    unscored = scoring.unscored_verdicts(verdicts, extracted, KEYS)
    return scoring.run_summary(reports, collected, unscored)


def score_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each question's Overall score against the run before, to spot regressions."""
    return scoring.score_changes(_reports(spark, root), _collected(spark, root))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). Only ASCII score digits are valued here, which is
# all the stored verdicts hold.

_SCORE_RE = r"^- ([\p{L}\p{N}_]+): ([0-9])/5"

EXTRACT_SCORES_SQL = f"""
WITH v AS (
  SELECT run_id, position, 'no_context' AS arm, no_context.evaluation AS evaluation FROM reports
  UNION ALL
  SELECT run_id, position, 'with_context', with_context.evaluation FROM reports
),
l AS (
  SELECT run_id, position, arm, string_split_regex(evaluation, '{LINE_BREAK}') AS lines FROM v WHERE evaluation IS NOT NULL
),
e AS (
  SELECT run_id, position, arm, CAST(i - 1 AS INTEGER) AS line_idx,
         regexp_replace(lines[i], '^{WS}+|{WS}+$', '', 'g') AS line
  FROM (SELECT *, unnest(range(1, len(lines) + 1)) AS i FROM l)
)
SELECT run_id, position, arm, line_idx, regexp_extract(line, '{_SCORE_RE}', 1) AS metric,
       CAST(regexp_extract(line, '{_SCORE_RE}', 2) AS INTEGER) AS score
FROM e WHERE regexp_matches(line, '{_SCORE_RE}')
"""

COLLECT_SCORES_SQL = f"""
WITH e AS ({EXTRACT_SCORES_SQL.strip()}),
m AS (
  SELECT run_id, position, arm, metric, arg_max(score, line_idx) AS score, min(line_idx) AS first_idx
  FROM e GROUP BY ALL
)
SELECT run_id, position, arm, metric, score,
       CAST(row_number() OVER (PARTITION BY run_id, position, arm ORDER BY first_idx) AS INTEGER) AS metric_order
FROM m
"""

_C = COLLECT_SCORES_SQL.strip()

COMPARE_SCORES_SQL = f"""
WITH c AS ({_C})
SELECT n.run_id, n.position, n.metric, n.metric_order, n.score AS no_context,
       CAST(coalesce(w.score, 0) AS INTEGER) AS with_context
FROM c n LEFT JOIN c w
  ON w.arm = 'with_context' AND w.run_id = n.run_id AND w.position = n.position AND w.metric = n.metric
WHERE n.arm = 'no_context'
"""

SCORES_BY_QUESTION_SQL = f"""
WITH c AS ({_C})
SELECT r.run_id, r.position, r.question,
       (SELECT score FROM c WHERE c.run_id = r.run_id AND c.position = r.position AND arm = 'no_context' AND metric = 'Overall') AS no_context,
       (SELECT score FROM c WHERE c.run_id = r.run_id AND c.position = r.position AND arm = 'with_context' AND metric = 'Overall') AS with_context
FROM reports r
"""

SCORES_BY_METRIC_SQL = f"""
WITH c AS ({_C})
SELECT metric, arm, CAST(avg(score) AS DOUBLE) AS mean_score, count(*) AS n FROM c GROUP BY metric, arm
"""

SCORE_HISTOGRAM_SQL = f"""
WITH c AS ({_C})
SELECT arm, metric, score, count(*) AS records FROM c GROUP BY arm, metric, score
"""

CONTEXT_WIN_RATE_SQL = f"""
WITH c AS ({_C}),
b AS (
  SELECT n.metric, n.score AS a, w.score AS b FROM c n JOIN c w
    ON n.arm = 'no_context' AND w.arm = 'with_context' AND w.run_id = n.run_id AND w.position = n.position
   AND w.metric = n.metric
)
SELECT metric, count(*) AS n, count(*) FILTER (WHERE b > a) AS wins, count(*) FILTER (WHERE b = a) AS ties,
       count(*) FILTER (WHERE b < a) AS losses
FROM b GROUP BY metric
"""

UNSCORED_VERDICTS_SQL = f"""
WITH e AS ({EXTRACT_SCORES_SQL.strip()}),
v AS (
  SELECT run_id, position, 'no_context' AS arm, no_context IS NULL OR no_context.evaluation IS NULL AS missing FROM reports
  UNION ALL
  SELECT run_id, position, 'with_context', with_context IS NULL OR with_context.evaluation IS NULL FROM reports
)
SELECT run_id, position, arm, CASE WHEN missing THEN 'missing' ELSE 'no_score_line' END AS reason
FROM v WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.run_id = v.run_id AND e.position = v.position AND e.arm = v.arm)
"""

RUN_SUMMARY_SQL = f"""
WITH c AS ({_C}),
u AS ({UNSCORED_VERDICTS_SQL.strip()}),
o AS (SELECT * FROM c WHERE metric = 'Overall')
SELECT r.run_id, max(r.saved_at) AS saved_at, count(*) AS records,
  (SELECT count(*) FROM o WHERE o.run_id = r.run_id AND arm = 'no_context') AS no_context_n,
  (SELECT CAST(avg(score) AS DOUBLE) FROM o WHERE o.run_id = r.run_id AND arm = 'no_context') AS no_context_mean,
  (SELECT count(*) FROM o WHERE o.run_id = r.run_id AND arm = 'with_context') AS with_context_n,
  (SELECT CAST(avg(score) AS DOUBLE) FROM o WHERE o.run_id = r.run_id AND arm = 'with_context') AS with_context_mean,
  (SELECT count(*) FROM u WHERE u.run_id = r.run_id) AS unscored
FROM reports r GROUP BY r.run_id
"""

SCORE_CHANGES_SQL = f"""
WITH s AS (
  SELECT c.run_id, r.question, c.arm, avg(c.score) AS score
  FROM ({COLLECT_SCORES_SQL}) c JOIN reports r USING (run_id, position) WHERE c.metric = 'Overall' GROUP BY ALL
),
t AS (SELECT run_id, max(saved_at) AS saved_at FROM reports GROUP BY 1),
l AS (
  SELECT s.*, lag(run_id) OVER w AS previous_run_id, lag(score) OVER w AS previous_score
  FROM s JOIN t USING (run_id) WINDOW w AS (PARTITION BY question, arm ORDER BY saved_at, run_id)
)
SELECT run_id, question, arm, score, previous_run_id, previous_score, score - previous_score AS change
FROM l WHERE previous_run_id IS NOT NULL
"""
