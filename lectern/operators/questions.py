"""Question-log operators: blank filtering and grouping of repeated questions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.text import has_text, normalize_key


def valid_questions(questions: DataFrame) -> DataFrame:
    """Questions holding a non-whitespace character, unchanged, duplicates kept."""
    return questions.filter(has_text("question"))


def repeated_questions(questions: DataFrame) -> DataFrame:
    """Questions equal apart from case and whitespace, grouped by their key.

    One partially aggregated reduction per key: the count and the earliest
    (asked_at, question_id), so a very frequent question costs no more than
    a rare one.
    """
    keyed = questions.select(normalize_key("question").alias("key"), "question_id", "asked_at").filter(
        F.col("key").isNotNull() & (F.col("key") != "")
    )
    grouped = keyed.groupBy("key").agg(
        F.count(F.lit(1)).alias("questions"),
        F.min(F.struct("asked_at", "question_id")).alias("_first"),
    )
    return grouped.filter(F.col("questions") >= 2).select(
        "key", "questions", F.col("_first.question_id").alias("first_question_id"), F.col("_first.asked_at").alias("first_asked")
    )


def as_questions(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Any table as a question table (question_id, question), keeping order and duplicates."""
    return df.select(F.col(id_col).cast("long").alias("question_id"), F.col(text_col).alias("question"))


def context_overlap(questions: DataFrame, hits: DataFrame) -> DataFrame:
    """For questions asked in both channels, how many retrieved passages an app and a batch question share on average.

    `questions` holds question_id, channel and question; `hits` question_id
    and point_id. Questions equal apart from case and whitespace belong
    together. The mean over all pairs is the sum over passages of the share
    of app questions times the share of batch questions that have it, so no
    pairs are formed.
    """
    keyed = questions.select("question_id", "channel", normalize_key("question").alias("key")).where("key is not null and key != ''")
    app, batch = (F.count_if(F.col("channel") == c) for c in ("app", "batch"))
    asked = keyed.groupBy("key").agg(app.alias("app_questions"), batch.alias("batch_questions")).where("app_questions > 0 and batch_questions > 0")
    passages = keyed.join(hits.select("question_id", "point_id"), "question_id").groupBy("key", "point_id").agg(app.alias("in_app"), batch.alias("in_batch"))
    shared = passages.groupBy("key").agg(F.sum(F.col("in_app") * F.col("in_batch")).alias("shared"))
    mean = F.coalesce("shared", F.lit(0)) / (F.col("app_questions") * F.col("batch_questions"))
    return asked.join(shared, "key", "left").select("key", "app_questions", "batch_questions", mean.alias("mean_shared"))


def question_groups(questions: DataFrame) -> DataFrame:
    """(question_id, source_question_id): the question whose answer a group of repeated questions shares.

    `questions` holds question_id, question, asked_at and `eligible` (it can
    be searched). Questions equal apart from case and whitespace form a
    group; blank ones are left out. The source is the first asked eligible
    member (ties: smallest question_id), or the first of all if none is.
    """
    keyed = questions.withColumn("key", normalize_key("question")).where("key is not null and key != ''")
    first = F.min(F.struct((~F.col("eligible")).alias("last"), "asked_at", "question_id"))
    sources = keyed.groupBy("key").agg(first.alias("first")).select("key", F.col("first.question_id").alias("source_question_id"))
    return keyed.select("key", "question_id").join(sources, "key").select("question_id", "source_question_id")
