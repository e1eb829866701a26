"""Paper metadata operators: filtering, cleaning, chunking and snapshot upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.text import WS, chunk_texts, clean_text, contains_text, split_sentences, year_of
from lectern.session import spread
from lectern.sources.schemas import PAPER_COLUMNS


def filter_category(papers: DataFrame, value: str = "cs.AI", column: str = "categories") -> DataFrame:
    """Rows whose category text contains `value` literally, case-sensitive.

    A substring test, not a token test: 'cs.AI' matches 'xcs.AIy' and not
    'cs.ai'. Null categories never match. Catalyst pushes the test into the
    Parquet scan as StringContains.
    """
    return papers.filter(F.col(column).contains(value))


def normalize_papers(papers: DataFrame) -> DataFrame:
    """Cleaned title, authors and abstract and the derived year; id unchanged."""
    return papers.select(
        F.col("id"),
        clean_text("title").alias("title"),
        clean_text("authors").alias("authors"),
        clean_text("abstract").alias("abstract"),
        year_of("update_date").alias("year"),
    )


def _materialized(expr, name: str):
    """A one-row generator that computes `expr` once and exposes it as column `name`.

    Catalyst does not inline expressions through a Generate, so later
    projections that use the column several times read it instead of
    re-running the regex pipeline; the outer form adds no inferred filter.
    """
    return F.explode_outer(F.array(expr)).alias(name)


def paper_sentences(papers: DataFrame, longer_than: int = 20) -> DataFrame:
    """One row per kept sentence of every cleaned abstract, numbered from 0."""
    s = spread(papers).select(F.col("id"), split_sentences(clean_text("abstract"), longer_than).alias("_s"))
    exploded = s.select("id", F.posexplode_outer("_s").alias("sentence_idx", "sentence"))
    return exploded.filter(F.col("sentence").isNotNull()).select("id", F.col("sentence_idx").cast("int"), "sentence")


def chunk_documents(
    papers: DataFrame,
    min_sentences: int = 2,
    longer_than: int = 20,
    keep: tuple[str, ...] = (),
    spread_input: bool = True,
) -> DataFrame:
    """Cut each paper's cleaned abstract into chunks of two sentences.

    Sentences are the pieces of more than `longer_than` code points; a
    paper with fewer than `min_sentences` of them gives no chunk. Chunks
    carry the cleaned title and authors, the year and `chunk_idx` from 0.
    Narrow: generators over each partition. With `spread_input`, an input
    with fewer partitions than cores (one row group read by one task) is
    first spread round-robin; well-partitioned input is left alone. Columns
    in `keep` are carried through unchanged.
    """
    if spread_input:
        papers = spread(papers)
    meta = [
        *[F.col(c) for c in keep],
        F.col("id"),
        clean_text("title").alias("title"),
        clean_text("authors").alias("authors"),
        year_of("update_date").alias("year"),
    ]
    sentences = papers.select(*meta, _materialized(split_sentences(clean_text("abstract"), longer_than), "_s"))
    cols = [*keep, "id", "title", "authors", "year"]
    exploded = sentences.select(*cols, F.posexplode_outer(chunk_texts("_s", min_sentences)).alias("chunk_idx", "chunk"))
    return exploded.filter(F.col("chunk").isNotNull()).select(*cols, "chunk", F.col("chunk_idx").cast("int"))


def latest_papers(papers: DataFrame, columns: tuple[str, ...] = tuple(PAPER_COLUMNS)) -> DataFrame:
    """One current record per paper id, with the given columns; others are neither read nor shuffled.

    The record with the most versions wins; ties go to the greatest
    update_date (null and empty lowest), then the greatest title, then
    abstract, then the columns asked for. A
    single `max` over a struct is a partially aggregated reduction: each
    task keeps one record per id before the shuffle, so a hot id costs no
    more than a cold one.
    """
    ranked = F.struct(
        F.size(F.coalesce(F.col("versions"), F.array())).alias("_n_versions"),
        F.coalesce(F.col("update_date"), F.lit("")).alias("_ud"),
        F.col("title").alias("_t"),
        F.col("abstract").alias("_a"),
        *columns,
    )
    best = papers.groupBy("id").agg(F.max(ranked).alias("r"))
    return best.select(*[F.col("r")[c].alias(c) for c in columns])


def paper_contents(papers: DataFrame, category: str = "cs.AI") -> DataFrame:
    """Every record with its rank among its paper's records and the distinct chunks that it gives.

    Returns id, n_versions, update_date, title, abstract (the order in which
    `latest_papers` compares) and chunks, each with the cleaned title and
    authors and the year; none for papers outside of `category`.
    """
    kept = F.coalesce(F.col("categories").contains(category), F.lit(False))
    sentences = F.when(kept, split_sentences(clean_text("abstract"))).otherwise(F.array().cast("array<string>"))
    meta = F.struct(clean_text("title").alias("title"), clean_text("authors").alias("authors"), year_of("update_date").alias("year"))
    rank = [F.size(F.coalesce("versions", F.array())).alias("n_versions"), F.coalesce("update_date", F.lit("")).alias("update_date"), "title", "abstract"]
    once = papers.select("id", *rank, _materialized(F.struct(meta.alias("meta"), sentences.alias("sentences")), "_m"))
    return once.select("id", "n_versions", "update_date", "title", "abstract", "_m.meta", F.array_distinct(chunk_texts("_m.sentences")).alias("chunks"))


def category_codes(papers: DataFrame) -> DataFrame:
    """(id, code) rows from whitespace-separated category lists, each code once per row."""
    codes = papers.select("id", F.explode(F.array_distinct(F.split(F.col("categories"), WS + "+"))).alias("code"))
    return codes.filter(F.col("code") != "")


def category_counts(latest: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Papers per category code with the taxonomy name (exact, case-sensitive codes).

    `latest` holds one record per id, so counting rows per code counts
    distinct papers; the aggregation combines map-side before its shuffle.
    """
    counts = category_codes(latest).groupBy("code").agg(F.count(F.lit(1)).alias("papers"))
    names = taxonomy.select("code", "name")
    return counts.join(names, "code", "left").select("code", "papers", "name")


def papers_per_year(latest: DataFrame, category: str = "cs.AI") -> DataFrame:
    """Current papers per derived year and how many of them the category filter keeps."""
    return (
        latest.select(year_of("update_date").alias("year"), contains_text(F.col("categories"), category).alias("hit"))
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("papers"), F.count_if("hit").alias("cs_ai"))
    )


def top_submitters(latest: DataFrame, n: int = 10) -> DataFrame:
    """The `n` submitters with the most current papers.

    `latest` holds one record per id, so a row count is the distinct-paper
    count, and a plain partial count keeps a bulk uploader holding a tenth
    of the rows as cheap as any other submitter.
    """
    counts = (
        latest.filter(F.col("submitter").isNotNull())
        .groupBy("submitter")
        .agg(F.count(F.lit(1)).alias("papers"))
    )
    top = counts.orderBy(F.desc("papers"), F.asc("submitter")).limit(n)
    w = F.row_number().over(_global_order())
    return top.select(w.cast("int").alias("rank"), "submitter", "papers")


def _global_order():
    from pyspark.sql import Window

    return Window.orderBy(F.desc("papers"), F.asc("submitter"))


def merge_snapshot(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming records into the current table by id; newer update dates win.

    `incoming` must hold id, title, authors, categories, abstract,
    update_date, file_name and line_no. Per id the incoming record with the
    greatest update_date (null and empty lowest) wins, ties to the greatest
    (file_name, line_no); it replaces the current record when its date is
    greater or equal. One full outer join on id, no per-key Python.
    """
    fields = ["title", "authors", "categories", "abstract", "update_date"]
    inc = (
        incoming.filter(F.coalesce(F.col("id"), F.lit("")) != "")
        .groupBy("id")
        .agg(
            F.max_by(
                F.struct(*fields),
                F.struct(F.coalesce(F.col("update_date"), F.lit("")), F.col("file_name"), F.col("line_no")),
            ).alias("i")
        )
    )
    cur = current.select("id", F.struct(*fields).alias("c"))
    j = cur.join(inc, "id", "full_outer")
    take_incoming = F.col("i").isNotNull() & (
        F.col("c").isNull()
        | (F.coalesce(F.col("i.update_date"), F.lit("")) >= F.coalesce(F.col("c.update_date"), F.lit("")))
    )
    chosen = F.when(take_incoming, F.col("i")).otherwise(F.col("c"))
    return j.select(
        "id",
        *[chosen[f].alias(f) for f in fields],
        F.when(take_incoming, F.lit("incoming")).otherwise(F.lit("current")).alias("source"),
    )


def stale_points(points: DataFrame, latest: DataFrame) -> DataFrame:
    """Stored points whose title, authors or year differ from the current record of their paper, or that have none.

    `latest` holds one record per paper; its fields are cleaned as they are
    before chunking. A null payload field counts as empty. For points
    without a record, in_snapshot is false and the flags are null.
    """
    fields = ["title", "authors", "year"]
    current = normalize_papers(latest.select("id", "title", "authors", "abstract", "update_date")).select("id", *fields).withColumn("there", F.lit(True))
    stored = points.select("point_id", "payload")
    joined = stored.join(current, F.col("payload.id") == F.col("id"), "left").withColumn("in_snapshot", F.coalesce("there", F.lit(False)))
    changed = [F.when(F.col("in_snapshot"), F.coalesce(f"payload.{f}", F.lit("")) != F.col(f)).alias(f"{f}_changed") for f in fields]
    found = joined.select("point_id", F.col("payload.id").alias("id"), "in_snapshot", *changed)
    return found.where("not in_snapshot or title_changed or authors_changed or year_changed")
