"""Raw metadata dump records: tolerant parsing and chunking of JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lectern.operators.papers import chunk_documents
from lectern.sources.files import DUMP_FIELDS, as_text, parse_records


def parse_dump(lines: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Well-formed dump records with their documented fields as raw strings.

    Keeps `file_name` and `line_no`; non-string values of the documented
    fields are null, and `id` is the JSON id when it is a string.
    """
    parsed = parse_records(lines, "line", observation)
    return parsed.select("file_name", "line_no", *DUMP_FIELDS)


def chunk_dump(lines: DataFrame, observation: Observation | None = None) -> DataFrame:
    """The preprocessing job over raw dump lines: parse, clean, year, chunks.

    Bad lines vanish without failing the job. Absent, null or falsy fields
    count as empty; `id` is the JSON id as text, '' when absent. No
    category filter is applied.
    """
    parsed = parse_records(lines, "line", observation)
    records = parsed.select(
        "file_name",
        "line_no",
        F.coalesce(as_text(F.try_variant_get(F.col("record"), "$['id']", "variant")), F.lit("")).alias("id"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("title", "authors", "abstract", "update_date")],
    )
    return chunk_documents(records, keep=("file_name", "line_no"))
