"""The model-call log: winning replies, failures, rates, latency and owed work.

The log is at-least-once: a call may be written twice, identically, and
failed calls are retried under new call ids. Picks of one row per key are
partially aggregated `max` reductions over a struct that encodes the
tie-break order, so duplicates collapse for free and a hot key stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.sources.schemas import ARMS, STAGES

ITEM = ("question_id", "arm", "stage")


def distinct_calls(calls: DataFrame) -> DataFrame:
    """One row per call_id (repeated log rows are identical copies)."""
    return calls.dropDuplicates(["call_id"])


def successful(calls: DataFrame) -> DataFrame:
    return calls.filter((F.col("status") == "ok") & F.col("reply").isNotNull())


def latest_replies(calls: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The winning reply per (question_id, arm, stage): greatest attempt, then
    latest finished_at, then smallest call_id. Columns in `keep` come with it."""
    best = successful(calls).groupBy(*ITEM).agg(
        F.max(
            F.struct(
                F.col("attempt"),
                F.col("finished_at"),
                (-F.col("call_id")).alias("_neg_call"),
                F.col("call_id"),
                F.col("reply"),
                *keep,
            )
        ).alias("w")
    )
    return best.select(*ITEM, F.col("w.call_id").alias("call_id"), F.col("w.attempt").alias("attempt"), F.col("w.reply").alias("reply"), *(F.col(f"w.{c}").alias(c) for c in keep))


def inference_errors(calls: DataFrame) -> DataFrame:
    """Failed calls: logged errors and timeouts, and errors returned as replies."""
    status_fail = F.col("status").isin("error", "timeout")
    inline = (F.col("status") == "ok") & (
        F.col("reply").startswith("Error:") | F.col("reply").startswith("Evaluation error")
    )
    failed = distinct_calls(calls.filter(status_fail | F.coalesce(inline, F.lit(False))))
    return failed.select(
        "call_id",
        "question_id",
        "arm",
        "stage",
        "attempt",
        F.when(status_fail, F.lit("status")).otherwise(F.lit("inline")).alias("kind"),
        F.when(status_fail, F.col("error")).otherwise(F.col("reply")).alias("message"),
    )


def call_error_rates(calls: DataFrame) -> DataFrame:
    """Outcome counts per (model, stage) and the failure share of finished calls."""
    s = F.col("status")
    counts = distinct_calls(calls.select("call_id", "model", "stage", "status")).groupBy("model", "stage").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(s == "ok").alias("ok"),
        F.count_if(s == "error").alias("error"),
        F.count_if(s == "timeout").alias("timeout"),
        F.count_if(s.isNull()).alias("running"),
    )
    finished = F.col("calls") - F.col("running")
    return counts.select(
        "*", F.when(finished > 0, (F.col("error") + F.col("timeout")) / finished).cast("double").alias("failure_share")
    )


def latency_ms(calls: DataFrame) -> DataFrame:
    return calls.filter(F.col("finished_at").isNotNull()).withColumn(
        "latency_ms", ((F.unix_micros("finished_at") - F.unix_micros("started_at")) / 1000.0).cast("double")
    )


def call_latency_quantiles(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact call counts and approximate p50, p95, p99 latency per (model, stage)."""
    lat = latency_ms(distinct_calls(calls.select("call_id", "model", "stage", "started_at", "finished_at")))
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    out = lat.groupBy("model", "stage").agg(F.count(F.lit(1)).alias("calls"), q.alias("q"))
    return out.select("model", "stage", "calls", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p95", "p99"])])


def call_rate_peaks(calls: DataFrame) -> DataFrame:
    """Busiest UTC minute of call starts per model (ties: earliest) and active minutes."""
    per_minute = (
        distinct_calls(calls.select("call_id", "model", "started_at"))
        .select("model", F.date_trunc("minute", "started_at").alias("minute"))
        .groupBy("model", "minute")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    peak = per_minute.groupBy("model").agg(
        F.max(F.struct("n", (-F.unix_micros("minute")).alias("_neg"), "minute")).alias("p"),
        F.count(F.lit(1)).alias("minutes"),
    )
    return peak.select("model", F.col("p.minute").alias("minute"), F.col("p.n").alias("peak_calls"), "minutes")


def work_items(calls: DataFrame) -> DataFrame:
    """The four (arm, stage) items of every question in the log, by a generator, not a join."""
    items = F.array(*[F.struct(F.lit(a).alias("arm"), F.lit(s).alias("stage")) for a in ARMS for s in STAGES])
    return calls.select("question_id").distinct().select("question_id", F.inline(items))


def resume_model_calls(calls: DataFrame) -> DataFrame:
    """Items with no successful reply yet, with their attempts and last status."""
    per_item = calls.groupBy(*ITEM).agg(
        F.countDistinct("call_id").cast("int").alias("attempts"),
        F.max(F.struct("attempt", "started_at", "call_id", "status")).alias("_last"),
        F.max((F.col("status") == "ok") & F.col("reply").isNotNull()).alias("_done"),
    )
    j = work_items(calls).join(per_item, list(ITEM), "left")
    return j.filter(~F.coalesce(F.col("_done"), F.lit(False))).select(
        *ITEM, F.coalesce("attempts", F.lit(0)).cast("int").alias("attempts"), F.col("_last.status").alias("last_status")
    )


def build_report(replies: DataFrame, questions: DataFrame) -> DataFrame:
    """One evaluation record per question from winning replies, both arms nested.

    An arm with neither an answer nor a verdict is a null struct.
    """
    def pick(arm: str, stage: str):
        return F.max(F.when((F.col("arm") == arm) & (F.col("stage") == stage), F.col("reply")))

    per_q = replies.groupBy("question_id").agg(
        *[pick(a, s).alias(f"{a}_{s}") for a in ARMS for s in STAGES]
    )
    arms = []
    for a in ARMS:
        ans, ev = F.col(f"{a}_answer"), F.col(f"{a}_judge")
        arms.append(
            F.when(ans.isNull() & ev.isNull(), F.lit(None).cast("struct<answer:string,evaluation:string>"))
            .otherwise(F.struct(ans.alias("answer"), ev.alias("evaluation")))
            .alias(a)
        )
    q = questions.select("question_id", "question")
    return per_q.join(q, "question_id", "left").select("question_id", "question", *arms)
