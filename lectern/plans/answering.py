"""Answering and evaluation jobs: generation, judging, pacing and the end-to-end flows.

The caller passes the models. By default they are the chat-completions
endpoints that the session names in `spark.lectern.model.<role>.baseUrl`,
`.name` and `.apiKeyEnv` for the roles answer and judge.
"""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.functions.prompts import judge_prompt
from lectern.functions.text import has_text
from lectern.operators import calls as call_ops
from lectern.operators import context as ctx
from lectern.operators import inference as inf
from lectern.operators import scoring
from lectern.operators import search
from lectern.operators.questions import question_groups
from lectern.plans import calls as call_jobs
from lectern.plans import retrieval
from lectern.session import ensure_checkpoint_dir, kept_output_dir, new_output_dir, replace_output
from lectern.sources.files import write_jsonl
from lectern.sources.schemas import ARMS
from lectern.sources.tables import read_table

log = logging.getLogger(__name__)

MAX_TOKENS = 512
TEMPERATURE = 0.7
# The batch run pauses about two seconds per question, i.e. four calls.
BATCH_CALLS_PER_SECOND = 2.0
PACED_TASKS = 4


def configured_models(spark: SparkSession) -> inf.Models:
    """The endpoints that the session names for both roles."""

    def endpoint(role: str) -> inf.LanguageModel:
        base = spark.conf.get(f"spark.lectern.model.{role}.baseUrl", None)
        if not base:
            raise RuntimeError(f"no model to {role} with: set spark.lectern.model.{role}.baseUrl or pass one")
        name = spark.conf.get(f"spark.lectern.model.{role}.name")
        return inf.ChatCompletionsModel(base, name, spark.conf.get(f"spark.lectern.model.{role}.apiKeyEnv", None))

    return inf.Models(endpoint("answer"), endpoint("judge"))


def _answer(spark: SparkSession, prompts: DataFrame, path: str, models: inf.Models) -> DataFrame:
    return inf.resume_calls(
        spark, prompts, ["question_id", "arm"], path,
        lambda todo: inf.generate(todo, models.answer, max_tokens=MAX_TOKENS, temperature=TEMPERATURE, on_error="inline"),
        seconds_per_commit=inf.SECONDS_PER_COMMIT,
    )


def _judge(spark: SparkSession, prompts: DataFrame, path: str, models: inf.Models) -> DataFrame:
    return inf.resume_calls(
        spark, prompts, ["question_id", "arm"], path, lambda todo: inf.judge(todo, models.judge, on_error="inline"),
        seconds_per_commit=inf.SECONDS_PER_COMMIT,
    )


def generate_answers(spark: SparkSession, root: str, models: inf.Models | None = None) -> DataFrame:
    """Both answer requests of every eligible question sent to the answer model."""
    prompts = retrieval.rag_prompts(spark, root)
    out = _answer(spark, prompts, new_output_dir(spark, "answers") + "/replies", models or configured_models(spark))
    return out.select("question_id", "arm", "model", "reply", "error")


def judge_answers(spark: SparkSession, root: str, models: inf.Models | None = None) -> DataFrame:
    """Every logged winning answer scored by the judge model against the retrieved context."""
    prompts = call_jobs.judge_prompts(spark, root)
    out = _judge(spark, prompts, new_output_dir(spark, "verdicts") + "/replies", models or configured_models(spark))
    return out.select("question_id", "arm", "model", F.col("reply").alias("verdict"), "error")


def _asked(spark: SparkSession, root: str, todo: DataFrame, contexts: DataFrame) -> DataFrame:
    """Question and context for each question in `todo`; one without text or retrieved context has an empty one."""
    questions = read_table(spark, root, "questions").select("question_id", "question")
    asked = todo.select("question_id").distinct().join(questions, "question_id", "left").join(contexts.select("question_id", "context"), "question_id", "left")
    return asked.withColumn("context", F.coalesce("context", F.lit(""))).checkpoint()


def _make_calls(
    spark: SparkSession, todo: DataFrame, asked: DataFrame, known: DataFrame, path: str, models: inf.Models, calls_per_second: float | None = None
) -> DataFrame:
    """Make the calls for the items in `todo`, answers before verdicts, and store the replies at `path`.

    Verdicts are asked for new answers and the `known` ones (question_id,
    arm, reply) alike; one whose answer failed waits for the next run.
    Returns the stored replies.
    """
    tasks = min(PACED_TASKS, spark.sparkContext.defaultParallelism) if calls_per_second else None

    def call(stage: str, prompts: DataFrame, model: inf.LanguageModel, **options) -> DataFrame:
        owed = todo.where(F.col("stage") == stage).join(prompts, ["question_id", "arm"]).select(*call_ops.ITEM, "prompt")
        run = lambda rows: inf.call_model(rows, "prompt", model, calls_per_second=calls_per_second, tasks=tasks, **options)
        return inf.resume_calls(spark, owed, list(call_ops.ITEM), f"{path}/{stage}", run, tasks)

    answers = call("answer", ctx.expand_arms(asked), models.answer, max_tokens=MAX_TOKENS, temperature=TEMPERATURE)
    judged = known.unionByName(answers.where("reply is not null").select("question_id", "arm", "reply"))
    judged = judged.withColumnRenamed("reply", "answer").join(asked, "question_id")
    return answers.unionByName(call("judge", ctx.judge_requests(judged), models.judge, temperature=None))


def _owed_calls(spark: SparkSession, root: str, path: str, models: inf.Models, calls_per_second: float | None = None) -> DataFrame:
    """Make every call that the log still owes and return the replies stored at `path`."""
    logged = read_table(spark, root, "model_calls")
    ensure_checkpoint_dir(spark)
    todo = call_ops.resume_model_calls(logged).checkpoint()
    known = call_ops.latest_replies(logged).where(F.col("stage") == "answer").select("question_id", "arm", "reply")
    return _make_calls(spark, todo, _asked(spark, root, todo, retrieval.retrieve_contexts(spark, root)), known, path, models, calls_per_second)


def _calls_place(spark: SparkSession, root: str, name: str, models: inf.Models, *tables: str) -> str:
    """Where a job keeps its replies: the same place until a table or a model changes."""
    return f"{kept_output_dir(spark, name, root, *tables)}/{models.answer.name}/{models.judge.name}".replace(":", "-")


def rate_limited_calls(
    spark: SparkSession, root: str, models: inf.Models | None = None, calls_per_second: float = BATCH_CALLS_PER_SECOND, path: str | None = None
) -> DataFrame:
    """Make every call that the log still owes at `calls_per_second` overall; a restart goes on where the last run stopped."""
    models = models or configured_models(spark)
    path = path or _calls_place(spark, root, "paced_calls", models, "model_calls", "questions", "points", "collections")
    replies = _owed_calls(spark, root, path, models, calls_per_second)
    return replies.select("question_id", "arm", "stage", "model", "started_at", "finished_at", "reply", "error")


def continue_evaluation(spark: SparkSession, root: str, models: inf.Models | None = None, path: str | None = None) -> DataFrame:
    """Complete a stopped evaluation: logged replies are reused, owed calls made, and the report and its scores saved.

    One row for each question, arm and stage. New replies are stored at
    `path` as they come, by default in a place of their own for these tables
    and models, so a restart repeats none. A failed call leaves a null reply
    and stays owed.
    """
    models = models or configured_models(spark)
    path = path or _calls_place(spark, root, "evaluation", models, "model_calls", "questions", "points", "collections")
    logged = read_table(spark, root, "model_calls")
    items, reused = call_ops.work_items(logged), call_ops.latest_replies(logged).select(*call_ops.ITEM, F.col("reply").alias("logged"))
    made = None if call_ops.resume_model_calls(logged).isEmpty() else _owed_calls(spark, root, path, models)
    found = items.join(reused, list(call_ops.ITEM), "left")
    if made is None:
        found = found.withColumn("reply", F.lit(None).cast("string"))
    else:
        found = found.join(made.select(*call_ops.ITEM, "reply"), list(call_ops.ITEM), "left")
        log.info("calls made or kept from earlier runs: %d", made.count())
    found = found.select(*call_ops.ITEM, F.col("logged").isNotNull().alias("reused"), F.coalesce("logged", "reply").alias("reply")).checkpoint()
    questions = read_table(spark, root, "questions")
    replace_output(spark, "evaluation_report", root, lambda out: save_evaluation(found.where("reply is not null"), questions, out))
    return found


def refresh_evaluation(spark: SparkSession, root: str, models: inf.Models | None = None, path: str | None = None) -> DataFrame:
    """Evaluate again where the collection's growth changed a question's context, and reuse all other logged replies.

    One row for each question, arm and stage. New replies are stored at
    `path`, and the report and its scores saved, as in
    `continue_evaluation`; next to the replies, `savings` tells per run the
    calls made and those saved. A failed call leaves a null reply.
    """
    models = models or configured_models(spark)
    path = path or _calls_place(spark, root, "refreshed_evaluation", models, "model_calls", "questions", "points", "collections")
    ensure_checkpoint_dir(spark)
    calls = read_table(spark, root, "model_calls")
    logged = call_ops.latest_replies(calls, ("started_at",)).select(*call_ops.ITEM, F.col("reply").alias("logged"), "started_at")
    answered = logged.where("arm = 'with_context' and stage = 'answer'").select("question_id", "started_at")
    contexts, unchanged = retrieval.unchanged_contexts(spark, root, answered)
    items = call_ops.work_items(calls).join(logged, list(call_ops.ITEM), "left")
    items = items.join(unchanged.select("question_id", F.lit(True).alias("same")), "question_id", "left")
    found = items.withColumn("answered", F.max(F.col("logged").isNotNull() & (F.col("stage") == "answer")).over(Window.partitionBy("question_id", "arm")))
    free = (F.col("stage") == "answer") & (F.col("arm") == "no_context")  # no context went into these
    reused = F.col("logged").isNotNull() & (free | (F.coalesce("same", F.lit(False)) & F.col("answered")))
    found = found.select(*call_ops.ITEM, reused.alias("reused"), F.when(reused, F.col("logged")).alias("logged")).checkpoint()

    began = F.lit(datetime.datetime.now(datetime.timezone.utc))
    todo = found.where("not reused")
    known = found.where("reused and stage = 'answer'").select("question_id", "arm", F.col("logged").alias("reply"))
    made = _make_calls(spark, todo, _asked(spark, root, todo, contexts), known, path, models)
    _save_savings(spark, path, made.where(F.col("started_at") >= began).count(), found.count())
    found = found.join(made.select(*call_ops.ITEM, "reply"), list(call_ops.ITEM), "left")
    found = found.select(*call_ops.ITEM, "reused", F.coalesce("logged", "reply").alias("reply")).checkpoint()
    questions = read_table(spark, root, "questions")
    replace_output(spark, "refreshed_report", root, lambda out: save_evaluation(found.where("reply is not null"), questions, out))
    return found


def _save_savings(spark: SparkSession, path: str, made: int, asked_for: int) -> None:
    """Add the calls that a run made, and those it saved of `asked_for`, to the table `savings` at `path`."""
    row = (datetime.datetime.now(datetime.timezone.utc), made, asked_for - made)
    spark.createDataFrame([row], "at timestamp, calls_made long, calls_saved long").coalesce(1).write.mode("append").parquet(f"{path}/savings")
    log.info("calls made: %d, saved: %d", made, asked_for - made)


def shared_answers(spark: SparkSession, root: str, models: inf.Models | None = None, path: str | None = None) -> DataFrame:
    """Answer each group of repeated questions once in both arms and give every member the replies.

    Groups span both question tables. Replies are stored at `path` (as in
    `continue_evaluation`); next to them, `savings` tells per run the calls
    made and those saved against one call for each question and arm.
    """
    models = models or configured_models(spark)
    path = path or _calls_place(spark, root, "shared_answers", models, "questions", "repeat_questions", "points", "collections")
    manifest, questions, points = retrieval._setup(spark, root)
    ensure_checkpoint_dir(spark)
    more = read_table(spark, root, "repeat_questions").join(questions.select("question_id"), "question_id", "left_anti")
    asked = search.question_status(questions.unionByName(more), manifest).withColumn("eligible", F.col("reason").isNull())
    members = question_groups(asked.select("question_id", "question", "asked_at", "eligible")).checkpoint()
    sources = asked.join(members.select(F.col("source_question_id").alias("question_id")).distinct(), "question_id").drop("reason", "eligible").checkpoint()
    hits = search.attach_payload(retrieval._knn(manifest, sources, points), points)
    contexts = ctx.attach_context(sources.select("question_id", "question"), ctx.build_context(hits, retrieval.BATCH_CONTEXT_CHARS))

    def answer(rows: DataFrame) -> DataFrame:
        return inf.generate(rows, models.answer, max_tokens=MAX_TOKENS, temperature=TEMPERATURE)

    began = F.lit(datetime.datetime.now(datetime.timezone.utc))
    replies = inf.resume_calls(spark, ctx.expand_arms(contexts), ["question_id", "arm"], f"{path}/replies", answer)
    _save_savings(spark, path, replies.where(F.col("started_at") >= began).count(), len(ARMS) * members.count())
    replies = replies.select(F.col("question_id").alias("source_question_id"), "arm", "reply")
    return members.join(replies, "source_question_id").select("question_id", "arm", "source_question_id", "reply")


def _answer_and_judge(spark: SparkSession, with_context: DataFrame, out: str, models: inf.Models) -> DataFrame:
    """Generate both arms, judge both against the same retrieved context.

    `with_context` holds question_id, question and context. Returns
    (question_id, arm, answer, verdict) from stored replies.
    """
    prompts = ctx.expand_arms(with_context)
    answers = _answer(spark, prompts, f"{out}/answers", models).select("question_id", "arm", F.col("reply").alias("answer"))
    rows = answers.join(with_context.select("question_id", "question", "context"), "question_id")
    jp = rows.select("question_id", "arm", judge_prompt(F.col("question"), F.col("context"), F.col("answer")).alias("prompt"))
    verdicts = _judge(spark, jp, f"{out}/verdicts", models).select("question_id", "arm", F.col("reply").alias("verdict"))
    return answers.join(verdicts, ["question_id", "arm"], "left")


def _eligible_with_context(spark: SparkSession, root: str, max_chars: int, interactive: bool) -> tuple[DataFrame, DataFrame]:
    manifest, questions, points = retrieval._setup(spark, root)
    if interactive:
        questions = questions.filter(has_text("question"))
    eligible = search.eligible_questions(questions, manifest)
    ensure_checkpoint_dir(spark)
    hits = search.attach_payload(retrieval._knn(manifest, questions, points), points).checkpoint()  # searched once for all steps
    contexts = ctx.attach_context(eligible.select("question_id", "question"), ctx.build_context(hits, max_chars))
    return contexts, hits


def answer_questions(spark: SparkSession, root: str, models: inf.Models | None = None) -> DataFrame:
    """The question page for every non-blank eligible question, as one table.

    Answers with and without context, both judged against the context,
    scores aligned by metric (no-context arm decides) and the reference list.
    """
    contexts, hits = _eligible_with_context(spark, root, retrieval.APP_CONTEXT_CHARS, True)
    results = _answer_and_judge(spark, contexts, new_output_dir(spark, "answer_questions"), models or configured_models(spark))
    keys = ("question_id",)
    verdicts = results.select("question_id", "arm", F.col("verdict").alias("evaluation"))
    compared = scoring.compare_scores(scoring.collect_scores(scoring.extract_scores(verdicts, keys), keys), keys)
    scores = compared.groupBy("question_id").agg(
        F.array_sort(F.collect_list(F.struct("metric_order", "metric", "no_context", "with_context"))).alias("scores")
    )
    refs = ctx.references(hits).groupBy("question_id").agg(
        F.array_sort(F.collect_list(F.struct("ref_idx", "id", "title", "authors", "year"))).alias("references")
    )
    arms = results.groupBy("question_id").agg(
        F.max(F.when(F.col("arm") == "no_context", F.col("answer"))).alias("no_context_answer"),
        F.max(F.when(F.col("arm") == "with_context", F.col("answer"))).alias("with_context_answer"),
    )
    base = contexts.select("question_id", "question")
    return (
        base.join(arms, "question_id", "left")
        .join(scores, "question_id", "left")
        .join(refs, "question_id", "left")
        .select("question_id", "question", "no_context_answer", "with_context_answer", "scores", "references")
    )


def save_evaluation(replies: DataFrame, questions: DataFrame, out: str) -> None:
    """Write the report by question_id, and the scores by metric and by question, to the new folder `out`."""
    write_jsonl(call_ops.build_report(replies, questions).orderBy("question_id"), f"{out}/report")
    keys = ("question_id",)
    verdicts = replies.where(F.col("stage") == "judge").select("question_id", "arm", F.col("reply").alias("evaluation"))
    collected = scoring.collect_scores(scoring.extract_scores(verdicts, keys), keys)
    scoring.scores_by_metric(collected).write.parquet(f"{out}/scores_by_metric")
    scoring.metric_by_arm(collected, keys).write.parquet(f"{out}/scores_by_question")


def evaluate_questions(spark: SparkSession, root: str, models: inf.Models | None = None) -> DataFrame:
    """Batch evaluation of every eligible question: nested report saved as JSON lines.

    Contexts are cut at 4000 code points. The report (one record per
    question, both arms with answer and verdict) is written ordered by
    question_id, with the scores per metric and per question next to it.
    """
    out = new_output_dir(spark, "evaluate_questions")
    contexts, _ = _eligible_with_context(spark, root, retrieval.BATCH_CONTEXT_CHARS, False)
    results = _answer_and_judge(spark, contexts, out, models or configured_models(spark))
    replies = results.select(
        "question_id", "arm", F.lit("answer").alias("stage"), F.col("answer").alias("reply")
    ).unionByName(results.select("question_id", "arm", F.lit("judge").alias("stage"), F.col("verdict").alias("reply")))
    save_evaluation(replies, contexts, out)
    schema = (
        "question_id bigint, question string, no_context struct<answer:string,evaluation:string>, "
        "with_context struct<answer:string,evaluation:string>"
    )
    return spark.read.schema(schema).json(f"{out}/report")
