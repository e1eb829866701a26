"""JSON Lines sources and sinks: metadata dumps, stage files and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lectern.sources.schemas import PAPERS

# Fields of a dump record whose truthy non-string value rejects the record.
CHECKED_FIELDS = ("title", "abstract", "authors", "categories", "update_date")
# Fields a dump record keeps.
DUMP_FIELDS = ("id", "title", "authors", "categories", "abstract", "update_date")


def read_papers(spark: SparkSession, path: str, schema: StructType = PAPERS, fmt: str = "json") -> DataFrame:
    """Scan a metadata snapshot with a declared schema, keeping every field."""
    return spark.read.schema(schema).format(fmt).load(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text lines of JSON Lines files, one row per line with its file."""
    return spark.read.text(path).select(F.input_file_name().alias("file_name"), F.col("value").alias("line"))


def read_stage(spark: SparkSession, path: str, schema: StructType, required: tuple[str, ...] = ()) -> DataFrame:
    """Strict scan of a stage's JSON Lines files: a malformed line fails the job.

    Blank lines are skipped, as Spark's JSON reader does. A missing required
    field raises as well, so a broken file never loads half-way.
    """
    df = spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    for name in required:
        df = df.withColumn(
            name,
            F.when(F.col(name).isNull(), F.raise_error(F.lit(f"required field {name} is missing"))).otherwise(
                F.col(name)
            ),
        )
    return df


def write_jsonl(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write JSON Lines; the default mode fails if the path exists, "overwrite" replaces it."""
    df.write.mode(mode).json(path)


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$['{name}']", "variant")


def _kind(fv: Column) -> Column:
    return F.schema_of_variant(fv)


def _truthy_non_string(fv: Column) -> Column:
    """True for a JSON value that is not a string and is truthy in Python terms."""
    kind = _kind(fv)
    as_array = F.try_variant_get(fv, "$", "array<variant>")
    as_object = F.try_variant_get(fv, "$", "map<string,variant>")
    as_number = F.try_variant_get(fv, "$", "double")
    return (
        F.when(fv.isNull() | kind.isin("STRING", "VOID"), F.lit(False))
        .when(kind == "BOOLEAN", F.coalesce(F.try_variant_get(fv, "$", "boolean"), F.lit(False)))
        .when(kind.startswith("ARRAY"), F.coalesce(F.size(as_array) > 0, F.lit(False)))
        .when(kind.startswith("OBJECT"), F.coalesce(F.size(as_object) > 0, F.lit(False)))
        .otherwise(F.coalesce(as_number != 0, F.lit(True)))
    )


def string_value(fv: Column) -> Column:
    """The value if it is a JSON string, else null."""
    return F.when(_kind(fv) == "STRING", F.try_variant_get(fv, "$", "string"))


def as_text(fv: Column) -> Column:
    """A JSON value as text: strings unquoted, other values as their JSON text, null as null."""
    return F.when(_kind(fv) == "STRING", F.try_variant_get(fv, "$", "string")).otherwise(
        F.when(_kind(fv) != "VOID", F.to_json(fv))
    )


def parse_records(lines: DataFrame, line_col: str = "line", observation: Observation | None = None) -> DataFrame:
    """Tolerant parse of metadata dump lines.

    A line is kept when it is a JSON object whose title, abstract, authors,
    categories and update_date are strings, null, absent or falsy. Blank,
    truncated, BOM-prefixed and non-object lines are dropped. A repeated key
    keeps its last value. Adds `record` (the parsed variant) and the raw
    string values of the documented fields; non-string values become null.

    With an `observation`, the number of lines read and dropped is recorded
    as the rows are filtered, without another scan.
    """
    spark = lines.sparkSession
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    v = F.try_parse_json(F.col(line_col))
    parsed = lines.withColumn("record", v)
    is_object = F.coalesce(_kind(F.col("record")).startswith("OBJECT"), F.lit(False))
    bad = F.lit(False)
    for name in CHECKED_FIELDS:
        bad = bad | _truthy_non_string(_field(F.col("record"), name))
    flagged = parsed.withColumn("_kept", is_object & ~bad)
    if observation is not None:
        flagged = flagged.observe(
            observation,
            F.count(F.lit(1)).alias("lines"),
            F.count_if(~F.col("_kept")).alias("dropped"),
        )
    kept = flagged.filter(F.col("_kept")).drop("_kept")
    return kept.select(
        "*", *[string_value(_field(F.col("record"), name)).alias(name) for name in DUMP_FIELDS]
    )
