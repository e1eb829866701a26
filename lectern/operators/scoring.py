"""Judge verdict parsing and score tables.

A verdict is free text; a score line is '- Name: d/5' at the start of a
line once whitespace is stripped from both ends. Parsing is a generator over
the lines plus a regex, all native; every later table is a small aggregate.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.text import LINE_BREAK, strip_ws
from lectern.sources.schemas import ARMS

SCORE_LINE = r"^- ([\p{L}\p{N}_]+): (\p{Nd})/5"


def _digit_zeros() -> list[int]:
    """Code points of every decimal digit zero; digits run 0-9 contiguously after each."""
    return [cp for cp in range(sys.maxunicode + 1) if unicodedata.category(chr(cp)) == "Nd" and unicodedata.digit(chr(cp)) == 0]


_ZEROS = _digit_zeros()


def digit_value(d: Column) -> Column:
    """Numeric value of one decimal digit of any script."""
    cp = F.ascii(d)
    zero = F.aggregate(F.array(*[F.lit(z) for z in _ZEROS]), F.lit(0), lambda acc, z: F.when(z <= cp, z).otherwise(acc))
    return F.when((cp >= 48) & (cp <= 57), cp - 48).otherwise(cp - zero).cast("int")


def score_lines(evaluation: str) -> Column:
    """array<struct<metric, score>> of a verdict's score lines in order, by the rules of `extract_scores`."""
    lines = F.transform(F.split(evaluation, LINE_BREAK), strip_ws)
    matched = F.filter(lines, lambda line: line.rlike(SCORE_LINE))
    return F.transform(
        matched, lambda line: F.struct(F.regexp_extract(line, SCORE_LINE, 1).alias("metric"), digit_value(F.regexp_extract(line, SCORE_LINE, 2)).alias("score"))
    )


def report_verdicts(reports: DataFrame, keys: tuple[str, ...] = ("run_id", "position")) -> DataFrame:
    """One row per report and arm with the arm's evaluation (null when missing)."""
    arms = F.array(
        *[
            F.struct(F.lit(a).alias("arm"), F.col(a).isNull().alias("arm_missing"), F.col(a)["evaluation"].alias("evaluation"))
            for a in ARMS
        ]
    )
    return reports.select(*keys, F.inline(arms))


def extract_scores(verdicts: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Every score line of every verdict: keys, arm, line_idx, metric, score.

    Lines split at CR LF and at each of U+000A-000D, 001C-001E, 0085, 2028,
    2029; line_idx is the position in that split. The name keeps its case;
    the digit may be of any script.
    """
    lines = verdicts.select(*keys, "arm", F.posexplode(F.split(F.col("evaluation"), LINE_BREAK)).alias("line_idx", "line"))
    stripped = lines.select(*keys, "arm", F.col("line_idx").cast("int"), strip_ws("line").alias("line"))
    matched = stripped.filter(F.col("line").rlike(SCORE_LINE))
    return matched.select(
        *keys,
        "arm",
        "line_idx",
        F.regexp_extract("line", SCORE_LINE, 1).alias("metric"),
        digit_value(F.regexp_extract("line", SCORE_LINE, 2)).alias("score"),
    )


def collect_scores(extracted: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One score per metric per verdict: the last line wins, the first position orders.

    Groups are single verdicts, so the reduction and the window are small.
    """
    per_metric = extracted.groupBy(*keys, "arm", "metric").agg(
        F.max_by("score", "line_idx").alias("score"), F.min("line_idx").alias("_first")
    )
    w = Window.partitionBy(*keys, "arm").orderBy("_first")
    return per_metric.select(*keys, "arm", "metric", "score", F.row_number().over(w).cast("int").alias("metric_order"))


def compare_scores(collected: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Both arms per metric; the no-context arm decides the metrics and their order.

    A metric missing from the with-context arm scores 0 there.
    """
    no = collected.filter(F.col("arm") == "no_context").select(*keys, "metric", "metric_order", F.col("score").alias("no_context"))
    with_ = collected.filter(F.col("arm") == "with_context").select(*keys, "metric", F.col("score").alias("with_context"))
    j = no.join(with_, [*keys, "metric"], "left")
    return j.select(*keys, "metric", "metric_order", "no_context", F.coalesce("with_context", F.lit(0)).cast("int").alias("with_context"))


def metric_by_arm(collected: DataFrame, keys: tuple[str, ...], metric: str = "Overall") -> DataFrame:
    """keys + one column per arm holding that arm's score for `metric`."""
    picked = collected.filter(F.col("metric") == metric)
    return picked.groupBy(*keys).agg(
        *[F.max(F.when(F.col("arm") == a, F.col("score"))).alias(a) for a in ARMS]
    )


def scores_by_question(reports: DataFrame, collected: DataFrame, keys: tuple[str, ...] = ("run_id", "position")) -> DataFrame:
    """Both arms' Overall score for every report row; null where missing."""
    overall = metric_by_arm(collected, keys)
    return reports.select(*keys, "question").join(overall, list(keys), "left").select(
        *keys, "question", F.col("no_context").cast("int"), F.col("with_context").cast("int")
    )


def scores_by_metric(collected: DataFrame) -> DataFrame:
    """Mean score and count per (metric, arm); missing scores are absent, not zero."""
    return collected.groupBy("metric", "arm").agg(
        F.avg("score").cast("double").alias("mean_score"), F.count(F.lit(1)).alias("n")
    )


def score_histogram(collected: DataFrame) -> DataFrame:
    """How often each score value occurs per arm and metric."""
    return collected.groupBy("arm", "metric", "score").agg(F.count(F.lit(1)).alias("records"))


def context_win_rate(collected: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Per metric: records where retrieval helped, tied or hurt (both arms scored)."""
    no = collected.filter(F.col("arm") == "no_context").select(*keys, "metric", F.col("score").alias("a"))
    with_ = collected.filter(F.col("arm") == "with_context").select(*keys, "metric", F.col("score").alias("b"))
    both = no.join(with_, [*keys, "metric"])
    return both.groupBy("metric").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("b") > F.col("a")).alias("wins"),
        F.count_if(F.col("b") == F.col("a")).alias("ties"),
        F.count_if(F.col("b") < F.col("a")).alias("losses"),
    )


def unscored_verdicts(verdicts: DataFrame, extracted: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Arms whose verdict yields no score line: 'missing' or 'no_score_line'."""
    scored = extracted.select(*keys, "arm").distinct()
    none = verdicts.join(scored, [*keys, "arm"], "left_anti")
    reason = F.when(F.col("arm_missing") | F.col("evaluation").isNull(), F.lit("missing")).otherwise(F.lit("no_score_line"))
    return none.select(*keys, "arm", reason.alias("reason"))


def run_summary(reports: DataFrame, collected: DataFrame, unscored: DataFrame) -> DataFrame:
    """Per batch run: records, mean Overall per arm with counts, and unscored arms."""
    runs = reports.groupBy("run_id").agg(F.count(F.lit(1)).alias("records"), F.max("saved_at").alias("saved_at"))
    overall = collected.filter(F.col("metric") == "Overall").groupBy("run_id").agg(
        *[
            agg
            for a in ARMS
            for agg in (
                F.count(F.when(F.col("arm") == a, F.col("score"))).alias(f"{a}_n"),
                F.avg(F.when(F.col("arm") == a, F.col("score"))).cast("double").alias(f"{a}_mean"),
            )
        ]
    )
    missing = unscored.groupBy("run_id").agg(F.count(F.lit(1)).alias("unscored"))
    j = runs.join(overall, "run_id", "left").join(missing, "run_id", "left")
    return j.select(
        "run_id",
        "saved_at",
        "records",
        F.coalesce("no_context_n", F.lit(0)).alias("no_context_n"),
        "no_context_mean",
        F.coalesce("with_context_n", F.lit(0)).alias("with_context_n"),
        "with_context_mean",
        F.coalesce("unscored", F.lit(0)).alias("unscored"),
    )


def score_changes(reports: DataFrame, collected: DataFrame) -> DataFrame:
    """How each question's mean Overall score in a run differs from the last earlier run that has one, per arm.

    Runs are ordered by the latest saved_at of their rows, ties by run_id.
    """
    scores = collected.where(F.col("metric") == "Overall").join(reports.select("run_id", "position", "question"), ["run_id", "position"])
    scores = scores.groupBy("run_id", "question", "arm").agg(F.avg("score").alias("score"))
    runs = reports.groupBy("run_id").agg(F.max("saved_at").alias("saved_at"))
    earlier = Window.partitionBy("question", "arm").orderBy("saved_at", "run_id")
    last = F.lag(F.struct("run_id", "score")).over(earlier)
    found = scores.join(runs, "run_id").withColumn("last", last).where("last is not null")
    return found.select(
        "run_id", "question", "arm", "score", F.col("last.run_id").alias("previous_run_id"), F.col("last.score").alias("previous_score"), (F.col("score") - F.col("last.score")).alias("change")
    )
