"""Jobs over the paper metadata snapshot and raw metadata dumps.

Each job takes a SparkSession and the folder that holds the tables, and
returns a DataFrame. Jobs that the indexing flow defines as writing files do
so below the shared folder named by `spark.checkpoint.dir`, and return the
written result read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lectern.functions.text import WS
from lectern.operators import chunks as chunk_ops
from lectern.operators import dump as dump_ops
from lectern.operators import papers as ops
from lectern.session import new_output_dir, replace_output
from lectern.sources.files import read_papers, write_jsonl
from lectern.sources.schemas import CHUNKS, PAPERS
from lectern.sources.tables import read_table

log = logging.getLogger(__name__)


def filter_papers(spark: SparkSession, root: str) -> DataFrame:
    """Keep the cs.AI papers, write them in place of the earlier filtered table, and log how many.

    The count is taken with an observation while the rows are written, so
    the input is scanned once.
    """
    kept = ops.filter_category(read_table(spark, root, "papers"))
    seen = Observation("filtered_papers")
    out = replace_output(spark, "filtered_papers", root, kept.observe(seen, F.count(F.lit(1)).alias("kept")).write.parquet)
    log.info("papers kept: %d", seen.get["kept"])
    return read_papers(spark, out, PAPERS, "parquet")


def normalize_papers(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot row with cleaned title, authors, abstract and its year."""
    return ops.normalize_papers(read_table(spark, root, "papers"))


def split_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Every kept sentence of every cleaned abstract."""
    return ops.paper_sentences(read_table(spark, root, "papers"))


def cs_ai_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Chunks of the cs.AI papers, as a lazy plan (no files written)."""
    return ops.chunk_documents(ops.filter_category(read_table(spark, root, "papers")))


def chunk_papers(spark: SparkSession, root: str) -> DataFrame:
    """Filter to cs.AI, write the filtered table, chunk it and write the chunks as JSON lines.

    The chunk output goes to a fresh folder and is written in
    "errorifexists" mode, so a rerun never mixes with earlier output.
    """
    filtered = filter_papers(spark, root)
    chunked = ops.chunk_documents(filtered)
    out = new_output_dir(spark, "chunks")
    write_jsonl(chunked, out, "errorifexists")
    return spark.read.schema(CHUNKS).json(out)


def latest_papers(spark: SparkSession, root: str) -> DataFrame:
    """One current record per paper id."""
    return ops.latest_papers(read_table(spark, root, "papers"))


def stale_points(spark: SparkSession, root: str) -> DataFrame:
    """Points of an earlier load that no longer match the current record of their paper."""
    return ops.stale_points(read_table(spark, root, "paper_points"), latest_papers(spark, root))


def parse_paper_dump(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed records of the raw metadata dump; the dropped lines are counted."""
    seen = Observation("dump_lines")
    parsed = dump_ops.parse_dump(read_table(spark, root, "paper_lines"), seen)
    out = new_output_dir(spark, "parsed_dump")
    parsed.write.mode("overwrite").parquet(out)
    log.info("dump lines read: %d, dropped: %d", seen.get["lines"], seen.get["dropped"])
    return spark.read.parquet(out)


def chunk_paper_dump(spark: SparkSession, root: str) -> DataFrame:
    """The preprocessing job on raw dump lines, writing chunks as JSON lines."""
    seen = Observation("dump_chunks")
    chunked = dump_ops.chunk_dump(read_table(spark, root, "paper_lines"), seen)
    out = new_output_dir(spark, "dump_chunks")
    write_jsonl(chunked, out, "errorifexists")
    log.info("dump lines read: %d, dropped: %d", seen.get["lines"], seen.get["dropped"])
    schema = "file_name string, line_no bigint, id string, title string, authors string, year string, chunk string, chunk_idx int"
    return spark.read.schema(schema).json(out)


def merge_paper_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the dump's records into the current papers and write the merged table."""
    current = ops.latest_papers(read_table(spark, root, "papers"))
    incoming = dump_ops.parse_dump(read_table(spark, root, "paper_lines"))
    merged = ops.merge_snapshot(current, incoming)
    return spark.read.parquet(replace_output(spark, "merged_papers", root, merged.write.parquet))


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current papers per category code with the taxonomy name."""
    latest = ops.latest_papers(read_table(spark, root, "papers"), ("id", "categories"))
    return ops.category_counts(latest, read_table(spark, root, "taxonomy"))


def papers_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Current papers per derived year, and how many are cs.AI."""
    return ops.papers_per_year(ops.latest_papers(read_table(spark, root, "papers"), ("id", "update_date", "categories")))


def top_submitters(spark: SparkSession, root: str) -> DataFrame:
    """The ten submitters with the most current papers."""
    return ops.top_submitters(ops.latest_papers(read_table(spark, root, "papers"), ("id", "submitter")))


def chunk_stats(spark: SparkSession, root: str) -> DataFrame:
    """Chunk volume and length per year of the cs.AI chunking output."""
    return chunk_ops.chunk_stats(cs_ai_chunks(spark, root))


def chunk_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of cs.AI chunk lengths."""
    return chunk_ops.chunk_length_quantiles(cs_ai_chunks(spark, root))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs whose result is exactly defined. Tables
# are views under their own names. DuckDB has no regex lookbehind, so
# sentences are cut by inserting a line feed after each end mark.



def _clean(x: str) -> str:
    return "trim(regexp_replace(coalesce(" + x + ", ''), '" + WS + "+', ' ', 'g'))"


_YEAR = "CASE WHEN coalesce(update_date, '') = '' THEN 'unknown' ELSE split_part(update_date, '-', 1) END"
_SENTENCES = (
    "list_filter(string_split(regexp_replace(" + _clean("abstract") + ", '([.!?]) ', '\\1' || chr(10), 'g'),"
    " chr(10)), lambda x: length(x) > 20)"
)

FILTER_PAPERS_SQL = "SELECT * FROM papers WHERE contains(categories, 'cs.AI')"

NORMALIZE_PAPERS_SQL = f"""
SELECT id, {_clean('title')} AS title, {_clean('authors')} AS authors,
       {_clean('abstract')} AS abstract, {_YEAR} AS year
FROM papers
"""

SPLIT_SENTENCES_SQL = f"""
WITH s AS (SELECT id, {_SENTENCES} AS s FROM papers)
SELECT id, CAST(i - 1 AS INTEGER) AS sentence_idx, s[i] AS sentence
FROM (SELECT id, s, unnest(range(1, len(s) + 1)) AS i FROM s)
"""

CHUNK_PAPERS_SQL = f"""
WITH f AS (SELECT * FROM papers WHERE contains(categories, 'cs.AI')),
s AS (
  SELECT id, {_clean('title')} AS title, {_clean('authors')} AS authors, {_YEAR} AS year,
         {_SENTENCES} AS s
  FROM f
),
c AS (SELECT *, unnest(range(0, len(s), 2)) AS i FROM s WHERE len(s) >= 2)
SELECT id, title, authors, year, array_to_string(s[i + 1:i + 2], ' ') AS chunk, CAST(i // 2 AS INTEGER) AS chunk_idx
FROM c
"""

LATEST_PAPERS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY len(coalesce(versions, [])) DESC, coalesce(update_date, '') DESC,
             title DESC NULLS LAST, abstract DESC NULLS LAST, submitter DESC NULLS LAST, authors DESC NULLS LAST
  ) AS rn
  FROM papers
) WHERE rn = 1
"""

_LATEST = LATEST_PAPERS_SQL.strip()

CATEGORY_COUNTS_SQL = f"""
WITH latest AS ({_LATEST}),
codes AS (
  SELECT DISTINCT id, unnest(string_split_regex(categories, '{WS}+')) AS code FROM latest
)
SELECT c.code, count(*) AS papers, t.name
FROM codes c LEFT JOIN taxonomy t ON t.code = c.code
WHERE c.code <> ''
GROUP BY c.code, t.name
"""

PAPERS_PER_YEAR_SQL = f"""
WITH latest AS ({_LATEST})
SELECT {_YEAR} AS year, count(*) AS papers, count(*) FILTER (WHERE contains(categories, 'cs.AI')) AS cs_ai
FROM latest GROUP BY 1
"""

TOP_SUBMITTERS_SQL = f"""
WITH latest AS ({_LATEST}),
c AS (SELECT submitter, count(DISTINCT id) AS papers FROM latest WHERE submitter IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY papers DESC, submitter) AS INTEGER) AS rank, submitter, papers
FROM c ORDER BY papers DESC, submitter LIMIT 10
"""

CHUNK_STATS_SQL = f"""
WITH c AS ({CHUNK_PAPERS_SQL.strip()})
SELECT year, count(*) AS chunks, count(DISTINCT id) AS papers,
       CAST(avg(length(chunk)) AS DOUBLE) AS avg_chars, CAST(max(length(chunk)) AS INTEGER) AS max_chars
FROM c GROUP BY year
"""

STALE_POINTS_SQL = f"""
WITH l AS (
  SELECT id, {_clean('title')} AS title, {_clean('authors')} AS authors, {_YEAR} AS year FROM ({_LATEST})
),
j AS (
  SELECT p.point_id, p.payload.id AS id, l.id IS NOT NULL AS in_snapshot,
         CASE WHEN l.id IS NOT NULL THEN coalesce(p.payload.title, '') <> l.title END AS title_changed,
         CASE WHEN l.id IS NOT NULL THEN coalesce(p.payload.authors, '') <> l.authors END AS authors_changed,
         CASE WHEN l.id IS NOT NULL THEN coalesce(p.payload.year, '') <> l.year END AS year_changed
  FROM paper_points p LEFT JOIN l ON p.payload.id = l.id
)
SELECT * FROM j WHERE NOT in_snapshot OR title_changed OR authors_changed OR year_changed
"""
