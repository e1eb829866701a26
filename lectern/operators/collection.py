"""Vector collections stored as Parquet: validation, creation, loading, upkeep.

A collection is a folder holding a `manifest` table (name, dim, metric,
shards, encoder, created_at) and a `points` table partitioned by `shard`,
where shard = pmod(xxhash64(point_id), shards). Loading appends only new
content, found with an anti-join on the content, so a rerun adds nothing.
Point ids are derived from the content, so a retried task recomputes the
same ids and never mints duplicates.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.functions.text import strip_ws
from lectern.functions.vectors import has_bad_value, is_zero_vector, norm
from lectern.session import path_exists as _exists
from lectern.sources.schemas import CONTENT_FIELDS

CHUNK_CONTENT = [*CONTENT_FIELDS, "embedding"]
GROUP_KEY = ["collection", "payload", "vector"]


def vector_problems(chunks: DataFrame, dim: int) -> Column:
    """array<string> of every reason a chunk row would break a collection of `dim`."""
    e = F.col("embedding")
    null_field = F.lit(False)
    for c in CONTENT_FIELDS:
        null_field = null_field | F.col(c).isNull()
    checks = [
        F.when(null_field, F.lit("null_field")),
        F.when(e.isNull(), F.lit("null_vector")),
        F.when(e.isNotNull() & (F.size(e) != dim), F.lit("bad_dim")),
        F.when(e.isNotNull() & has_bad_value(e), F.lit("bad_value")),
        F.when(e.isNotNull() & is_zero_vector(e), F.lit("zero_vector")),
        F.when(F.col("chunk").isNotNull() & (strip_ws("chunk") == ""), F.lit("blank_chunk")),
    ]
    return F.filter(F.array(*checks), lambda r: r.isNotNull())


def validate_vectors(chunks: DataFrame, dim: int) -> DataFrame:
    """One row per failing chunk row and reason: id, chunk, dim_found, reason."""
    flagged = chunks.select("id", "chunk", F.size("embedding").alias("_n"), F.col("embedding").isNull().alias("_null"), vector_problems(chunks, dim).alias("_r"))
    return flagged.select(
        "id", "chunk", F.when(~F.col("_null"), F.col("_n")).cast("int").alias("dim_found"), F.explode("_r").alias("reason")
    )


def split_valid(chunks: DataFrame, dim: int) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with their reasons as an array)."""
    flagged = chunks.withColumn("reasons", vector_problems(chunks, dim))
    valid = flagged.filter(F.size("reasons") == 0).drop("reasons")
    return valid, flagged.filter(F.size("reasons") > 0)


def require_valid(chunks: DataFrame, dim: int) -> DataFrame:
    """The rows unchanged, or an error naming the first bad row if any row fails."""
    bad = validate_vectors(chunks, dim).limit(1).collect()
    if bad:
        r = bad[0]
        raise ValueError(f"invalid embedded chunk (id={r['id']!r}): {r['reason']}, dim_found={r['dim_found']}")
    return chunks


def most_common_dim(chunks: DataFrame) -> int:
    """The most frequent embedding length (ties: the larger); error if there is none."""
    row = (
        chunks.filter(F.col("embedding").isNotNull())
        .groupBy(F.size("embedding").alias("n"))
        .agg(F.count(F.lit(1)).alias("c"))
        .agg(F.max(F.struct("c", "n")).alias("m"))
        .first()
    )
    if row is None or row["m"] is None:
        raise ValueError("cannot create a collection from no embedded rows: pass the dimension explicitly")
    return int(row["m"]["n"])


def content_id(cols: list[Column]) -> Column:
    """A deterministic point id from content: SHA-256 of its JSON, laid out as a UUID."""
    h = F.sha2(F.to_json(F.struct(*cols)), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12))


def to_points(
    chunks: DataFrame,
    collection: str,
    ids: str = "content",
    vector: str = "embedding",
    fields: tuple[str, ...] = tuple(CONTENT_FIELDS),
) -> DataFrame:
    """Chunks as points: point_id, collection, vector, payload struct, loaded_at.

    `ids="content"` derives the id from the payload (and the vector, which
    the payload determines); `ids="random"` draws a UUID per row, as a
    loader with random ids does: a reload then duplicates every point, and
    the plan must be materialized once before reuse.
    """
    payload = F.struct(*[F.col(c) for c in fields])
    pid = content_id([F.lit(collection), payload, F.col(vector)]) if ids == "content" else F.expr("uuid()")
    return chunks.select(
        pid.alias("point_id"),
        F.lit(collection).alias("collection"),
        F.col(vector).cast("array<float>").alias("vector"),
        payload.alias("payload"),
        F.current_timestamp().alias("loaded_at"),
    )


def manifest_row(spark: SparkSession, name: str, dim: int, shards: int, encoder: str, metric: str = "cosine") -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("name", T.StringType()),
            T.StructField("dim", T.IntegerType()),
            T.StructField("metric", T.StringType()),
            T.StructField("shards", T.IntegerType()),
            T.StructField("encoder", T.StringType()),
            T.StructField("created_at", T.TimestampType()),
        ]
    )
    now = datetime.datetime.now(datetime.timezone.utc)
    return spark.createDataFrame([(name, dim, metric, shards, encoder, now)], schema)


def create_collection(
    spark: SparkSession, path: str, name: str, dim: int, encoder: str, shards: int = 2, metric: str = "cosine"
) -> bool:
    """Create the collection folder with its manifest, only if absent. True if created."""
    if _exists(spark, f"{path}/manifest"):
        return False
    manifest_row(spark, name, dim, shards, encoder, metric).coalesce(1).write.mode("errorifexists").parquet(f"{path}/manifest")
    return True


def read_collection_manifest(spark: SparkSession, path: str) -> dict:
    return spark.read.parquet(f"{path}/manifest").first().asDict()


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """All points of a stored collection (empty if none were added yet)."""
    if not _exists(spark, f"{path}/points"):
        schema = "point_id string, collection string, vector array<float>, payload struct<id:string,title:string,authors:string,year:string,chunk:string>, loaded_at timestamp, shard int"
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{path}/points")


def new_points(candidates: DataFrame, existing: DataFrame, by_id: bool = False) -> DataFrame:
    """Candidate points whose content (collection, payload, vector) is not stored yet.

    Repeated candidate contents keep one row. Struct and array equality in
    Spark treat nested nulls as equal, and the top-level comparison is
    null-safe, so a null title matches a null title. With `by_id`, point ids
    are content-derived, and comparing the ids alone is the same test on a
    much narrower key.
    """
    if by_id:
        return candidates.dropDuplicates(["point_id"]).join(existing.select("point_id"), "point_id", "left_anti")
    cand = candidates.dropDuplicates(["collection", "payload", "vector"])
    # Both sides hold each content once, so many stored copies of one content
    # cannot pile into a single join partition.
    old = (
        existing.select(F.col("collection").alias("_c"), F.col("payload").alias("_p"), F.col("vector").alias("_v"))
        .dropDuplicates()
    )
    cond = [
        cand["collection"].eqNullSafe(old["_c"]),
        cand["payload"].eqNullSafe(old["_p"]),
        cand["vector"].eqNullSafe(old["_v"]),
    ]
    return cand.join(old, cond, "left_anti")


def _with_shard(points: DataFrame, shards: int) -> DataFrame:
    return points.withColumn("shard", F.pmod(F.xxhash64("point_id"), F.lit(shards)).cast("int"))


def seed_points(spark: SparkSession, path: str, points: DataFrame) -> None:
    """Write existing points into a new collection as they are, copies of one content included."""
    shards = read_collection_manifest(spark, path)["shards"]
    _with_shard(points, shards).write.mode("errorifexists").partitionBy("shard").parquet(f"{path}/points")


def add_points(spark: SparkSession, path: str, candidates: DataFrame, by_id: bool = False) -> int:
    """Append the candidates whose content the collection lacks; returns how many.

    `by_id` compares content-derived point ids instead of whole contents.
    Plain Parquet has no transactions: run one writer per collection at a time.
    """
    manifest = read_collection_manifest(spark, path)
    shards = manifest["shards"]
    if _exists(spark, f"{path}/points"):
        fresh = new_points(candidates, read_points(spark, path).drop("shard"), by_id)
    elif by_id:
        fresh = candidates.dropDuplicates(["point_id"])
    else:
        fresh = candidates.dropDuplicates(["collection", "payload", "vector"])
    fresh = _with_shard(fresh, shards)
    from pyspark.sql import Observation

    seen = Observation("points_added")
    fresh.observe(seen, F.count(F.lit(1)).alias("added")).write.mode("append").partitionBy("shard").parquet(f"{path}/points")
    return int(seen.get["added"])


def flatten_points(points: DataFrame) -> DataFrame:
    """point_id, id, title, authors, year, chunk, vector."""
    return points.select("point_id", *[F.col(f"payload.{c}").alias(c) for c in CONTENT_FIELDS], "vector")


def content_groups(points: DataFrame) -> DataFrame:
    """Points grouped by content: copies and the first-loaded point of each group.

    `min` over (loaded_at, point_id, ...) is partially aggregated, so a group
    of many copies reduces inside each task before the shuffle.
    """
    rest = [c for c in points.columns if c not in ("loaded_at", "point_id", *GROUP_KEY)]
    keep = F.min(F.struct("loaded_at", "point_id", *rest))  # what the key holds isn't carried twice
    return points.groupBy(*GROUP_KEY).agg(F.count(F.lit(1)).alias("copies"), keep.alias("keep"))


def sync_points(stored: DataFrame, wanted: DataFrame, embedding: Column) -> DataFrame:
    """The stored points that hold a wanted content, and a new point for each content that none holds.

    `stored` has point_id, vector, payload and loaded_at; `wanted` the
    payload fields. Of several points with one content the first loaded
    stays (ties: smallest point_id). A null payload field equals nothing.
    `embedding` gives the vector of a wanted row, and only new ones compute
    it. Returns point_id, the payload fields, vector and added.
    """
    wanted = wanted.select(*CONTENT_FIELDS).distinct()
    held = stored.select(*[F.col(f"payload.{c}").alias(c) for c in CONTENT_FIELDS], F.struct("loaded_at", "point_id").alias("first"), "vector").dropna(subset=CONTENT_FIELDS)
    held = held.groupBy(*CONTENT_FIELDS).agg(F.min(F.struct("first", "vector")).alias("point"))
    kept = wanted.join(held, CONTENT_FIELDS).select(F.col("point.first.point_id").alias("point_id"), *CONTENT_FIELDS, "point.vector", F.lit(False).alias("added"))
    new = wanted.join(held, CONTENT_FIELDS, "left_anti")
    new = new.select(content_id([F.struct(*CONTENT_FIELDS)]).alias("point_id"), *CONTENT_FIELDS, embedding.cast("array<float>").alias("vector"), F.lit(True).alias("added"))
    return kept.unionByName(new)


def duplicate_points(points: DataFrame) -> DataFrame:
    """Content loaded more than once: the point to keep and the number of copies."""
    g = content_groups(points).filter(F.col("copies") >= 2)
    return g.select(
        "collection", F.col("keep.point_id").alias("keep_point_id"), F.col("payload.id").alias("id"), F.col("payload.chunk").alias("chunk"), "copies"
    )


def dedupe_points(points: DataFrame) -> DataFrame:
    """One point per content, the first loaded (ties: smallest point_id), columns unchanged."""
    kept = content_groups(points).select("keep.*", *GROUP_KEY)
    return kept.select(*points.columns)


def vector_quality(points: DataFrame, collections: DataFrame) -> DataFrame:
    """Per collection: rows, wrong-dimension, zero and off-unit vectors, extra copies."""
    dims = collections.select(F.col("name").alias("collection"), F.col("dim").alias("_dim"))
    p = points.join(dims, "collection", "left")
    v = F.col("vector")
    n = norm(v)
    per_content = p.groupBy("collection", "payload", "vector").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_dim").isNull() | (F.size(v) != F.col("_dim"))).alias("bad_dim"),
        F.count_if(is_zero_vector(v)).alias("zero_norm"),
        F.count_if((n < 0.99) | (n > 1.01)).alias("off_unit"),
    )
    return per_content.groupBy("collection").agg(
        F.sum("rows").alias("points"),
        F.sum("bad_dim").alias("bad_dim"),
        F.sum("zero_norm").alias("zero_norm"),
        F.sum("off_unit").alias("off_unit"),
        (F.sum("rows") - F.count(F.lit(1))).alias("extra_copies"),
    )
