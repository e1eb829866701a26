"""Context assembly: usable hits, bounded contexts, references and prompts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.prompts import JUDGE_ANSWER, JUDGE_CONTEXT, judge_prompt, rag_prompt
from lectern.functions.text import truncate_text


def usable_hits(hits: DataFrame) -> DataFrame:
    """Hits whose chunk is non-null and not empty, after ranking (no refill).

    A whitespace-only chunk stays usable.
    """
    return hits.filter(F.col("chunk").isNotNull() & (F.col("chunk") != ""))


def build_context(hits: DataFrame, max_chars: int) -> DataFrame:
    """One context per question: usable chunks in rank order, joined by two line feeds.

    Each question has at most k hits, so every group is small and bounded.
    A context longer than `max_chars` code points is cut there and gets '...'.
    """
    grouped = usable_hits(hits).groupBy("question_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "chunk"))).alias("_hits")
    )
    joined = grouped.select(
        "question_id",
        F.array_join(F.transform("_hits", lambda h: h["chunk"]), "\n\n").alias("_context"),
        F.size("_hits").cast("int").alias("n_chunks"),
    )
    return joined.select(
        "question_id",
        truncate_text("_context", max_chars).alias("context"),
        "n_chunks",
        (F.length("_context") > max_chars).alias("truncated"),
    )


def attach_context(questions: DataFrame, contexts: DataFrame) -> DataFrame:
    """Every question with its context; a question without usable hits gets ''."""
    return questions.join(contexts, "question_id", "left").select(
        *questions.columns,
        F.coalesce(F.col("context"), F.lit("")).alias("context"),
        F.coalesce(F.col("n_chunks"), F.lit(0)).cast("int").alias("n_chunks"),
        F.coalesce(F.col("truncated"), F.lit(False)).alias("truncated"),
    )


def references(hits: DataFrame) -> DataFrame:
    """One reference per usable hit, numbered 1.. per question in rank order.

    Missing fields read 'N/A'; empty strings stay empty; no deduplication.
    """
    w = Window.partitionBy("question_id").orderBy("rank")
    refs = usable_hits(hits).withColumn("ref_idx", F.row_number().over(w).cast("int"))
    return refs.select(
        "question_id",
        "ref_idx",
        *[F.coalesce(F.col(c), F.lit("N/A")).alias(c) for c in ("id", "title", "authors", "year")],
    )


def citations(refs: DataFrame) -> DataFrame:
    """Each reference as one Markdown list item: bold title, year, italic authors, id."""
    text = F.concat(
        F.lit("- **"), F.col("title"), F.lit("** ("), F.col("year"), F.lit(") — *"),
        F.col("authors"), F.lit("* — `ID: "), F.col("id"), F.lit("`"),
    )
    return refs.select("question_id", "ref_idx", text.alias("citation"))


def expand_arms(questions_with_context: DataFrame, question_col: str = "question") -> DataFrame:
    """Two answer requests per question from one retrieval: bare and grounded.

    A UNION ALL written as one generator over each row, so the context is
    computed once for both arms.
    """
    q = F.coalesce(F.col(question_col), F.lit(""))
    arms = F.array(
        F.struct(F.lit("no_context").alias("arm"), q.alias("prompt")),
        F.struct(F.lit("with_context").alias("arm"), rag_prompt(F.col("context"), q).alias("prompt")),
    )
    return questions_with_context.select("question_id", F.inline(arms))


def judge_requests(answers: DataFrame) -> DataFrame:
    """Rubric prompts for (question_id, arm, question, context, answer) rows."""
    return answers.select(
        "question_id", "arm", judge_prompt(F.col("question"), F.col("context"), F.col("answer")).alias("prompt")
    )


def judged_passages(verdicts: DataFrame, max_chars: int) -> DataFrame:
    """Each passage of the context that a judge prompt holds, in order from 1; `cut` marks one that lost its end.

    `verdicts` holds question_id, arm, call_id and prompt. A context longer
    than `max_chars` was cut within its last passage. A prompt without a
    context, or with an empty one, gives no row.
    """
    after = F.substring("prompt", F.locate(JUDGE_CONTEXT, F.col("prompt")) + len(JUDGE_CONTEXT), F.length("prompt"))
    found = verdicts.where(F.col("prompt").contains(JUDGE_CONTEXT)).withColumn("_after", after).where(F.col("_after").contains(JUDGE_ANSWER))
    context = F.substring_index("_after", JUDGE_ANSWER, 1)
    found = found.select("question_id", "arm", "call_id", context.alias("_context"), (F.length(context) > max_chars).alias("_cut"))
    whole = F.when(F.col("_cut"), F.regexp_replace(F.regexp_replace("_context", r"\.\.\.\z", ""), r"\n+\z", "")).otherwise(F.col("_context"))
    pieces = F.filter(F.split(whole, "\n\n"), lambda p: p != "")
    found = found.select("question_id", "arm", "call_id", "_cut", F.size(pieces).alias("_n"), F.posexplode(pieces).alias("_i", "passage"))
    return found.select("question_id", "arm", "call_id", (F.col("_i") + 1).alias("passage_idx"), "passage", (F.col("_cut") & (F.col("_i") == F.col("_n") - 1)).alias("cut"))


def trace_passages(passages: DataFrame, points: DataFrame) -> DataFrame:
    """Add how many points hold each passage, and the first loaded of them (ties: smallest point_id).

    `passages` holds passage and cut, `points` point_id, chunk and
    loaded_at. A whole passage must equal the chunk; one that was cut must
    begin it. Both meet on their first characters, as many as the largest
    power of two that a cut passage fills, so no pair of others is formed.
    """
    distinct = passages.select("passage", "cut").distinct()
    width = F.when(F.col("cut"), F.pow(F.lit(2), F.floor(F.log2(F.length("passage")))).cast("int")).otherwise(0)
    distinct = distinct.withColumn("width", width).withColumn("key", F.when(F.col("cut"), F.left("passage", width)).otherwise(F.col("passage")))
    widths = [r["width"] for r in distinct.select("width").distinct().collect()]  # one for each power of two at most
    keys = F.array(*(F.struct(F.lit(w).alias("width"), (F.left("chunk", F.lit(w)) if w else F.col("chunk")).alias("key")) for w in widths or [0]))
    held = points.where("chunk is not null").select("point_id", "chunk", "loaded_at", F.inline(keys))
    met = distinct.join(held, ["width", "key"]).where(F.col("chunk").startswith(F.col("passage")))
    first = F.min(F.struct("loaded_at", "point_id"))
    found = met.groupBy("passage", "cut").agg(F.count(F.lit(1)).alias("points"), first.alias("first"))
    return passages.join(found, ["passage", "cut"], "left").select(*passages.columns, F.coalesce("points", F.lit(0)).cast("long").alias("points"), F.col("first.point_id").alias("point_id"))
