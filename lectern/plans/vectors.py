"""Jobs over embedded chunks and vector collections: validation, loading, upkeep,
embedding, and the offline indexing flow with the hashing encoder."""

from __future__ import annotations

import datetime
import logging
import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lectern.functions.hashing import HASHING_ENCODER, hashed_embedding
from lectern.functions.text import WS, clean_text, has_text, strip_ws
from lectern.functions.vectors import has_bad_value, is_zero_vector, sq_norm
from lectern.operators import chunks as chunk_ops
from lectern.operators import collection as coll
from lectern.operators import embedding as emb
from lectern.operators import papers as paper_ops
from lectern.operators import search
from lectern.session import current_output, ensure_checkpoint_dir, kept_output_dir, new_output_dir, path_exists, replace_output, spread
from lectern.sources.schemas import CONTENT_FIELDS
from lectern.sources.tables import read_table

log = logging.getLogger(__name__)

COLLECTION = "sci_papers"
NEW_COLLECTION = "sci_papers_new"
HASHED_COLLECTION = "sci_papers_hashed"
DIM = 384
SHARDS = 2
PAYLOAD_WITH_POSITION = (*CONTENT_FIELDS, "chunk_idx")


def _chunk_vectors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chunk_vectors")


def _target_dim(spark: SparkSession, root: str, name: str = COLLECTION) -> int:
    manifest = search.read_manifest(read_table(spark, root, "collections"), name)
    return manifest["dim"] if manifest else coll.most_common_dim(_chunk_vectors(spark, root))


def validate_chunk_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedded chunk row that would break sci_papers, once per reason."""
    return coll.validate_vectors(_chunk_vectors(spark, root), _target_dim(spark, root))


def collection_manifest(spark: SparkSession, root: str, name: str = NEW_COLLECTION) -> DataFrame:
    """Create a cosine collection from the embedded chunks (only if absent) and describe it.

    The dimension is the most frequent embedding length. Valid rows (that
    length, finite, not all zeros) become points with content ids; the
    manifest is written next to the points.
    """
    chunks = _chunk_vectors(spark, root)
    dim = coll.most_common_dim(chunks)
    source = search.read_manifest(read_table(spark, root, "collections"), COLLECTION)
    encoder = source["encoder"] if source else "unknown"
    path = new_output_dir(spark, "collections", name)
    e = F.col("embedding")
    ok = e.isNotNull() & (F.size(e) == dim) & ~has_bad_value(e) & ~is_zero_vector(e)
    flagged = chunks.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    rejected = Observation("rejected")
    flagged = flagged.observe(rejected, F.count_if(~F.col("_ok")).alias("rejected"))
    if coll.create_collection(spark, path, name, dim, encoder, SHARDS):
        coll.add_points(spark, path, coll.to_points(flagged.filter("_ok"), name))
    stored = coll.read_points(spark, path)
    m = spark.read.parquet(f"{path}/manifest")
    points = stored.count()
    return m.select(
        "name", "dim", "metric", "shards",
        F.lit(points).cast("long").alias("points"),
        F.lit(rejected.get["rejected"]).cast("long").alias("rejected"),
    )


def _stored_collection(spark: SparkSession, root: str) -> tuple[str, int]:
    """A new collection folder holding the sci_papers points exactly as stored, and its dimension."""
    manifest = search.read_manifest(read_table(spark, root, "collections"), COLLECTION)
    dim = manifest["dim"] if manifest else coll.most_common_dim(_chunk_vectors(spark, root))
    path = new_output_dir(spark, "collections", COLLECTION)
    coll.create_collection(spark, path, COLLECTION, dim, manifest["encoder"] if manifest else "unknown", SHARDS)
    coll.seed_points(spark, path, search.collection_points(read_table(spark, root, "points"), COLLECTION))
    return path, dim


def load_chunks(spark: SparkSession, path: str, chunks: DataFrame, dim: int) -> int:
    """Add the new contents among valid chunks to the collection at `path`; returns how many.

    Invalid rows go to its quarantine table with their reasons. Loading the
    same chunks again adds nothing.
    """
    valid, quarantined = coll.split_valid(chunks, dim)
    quarantined.write.mode("append").parquet(f"{path}/quarantine")
    added = coll.add_points(spark, path, coll.to_points(valid, COLLECTION))
    log.info("points added to %s: %d", COLLECTION, added)
    return added


def load_points(spark: SparkSession, root: str) -> DataFrame:
    """Add the new embedded chunks to collection sci_papers.

    Returns every point of the collection afterwards: those from before,
    unchanged, and one for each new content.
    """
    path, dim = _stored_collection(spark, root)
    load_chunks(spark, path, _chunk_vectors(spark, root), dim)
    return coll.flatten_points(coll.read_points(spark, path))


def load_points_strict(spark: SparkSession, root: str) -> DataFrame:
    """Load the embedded chunks all or nothing: every row is checked before the first write.

    One row says whether the load went ahead and what it did. All invalid
    rows and their reasons go to a table whose place is logged.
    """
    path, dim = _stored_collection(spark, root)
    chunks = _chunk_vectors(spark, root)
    rows, invalid = chunks.agg(F.count(F.lit(1)), F.count_if(F.size(coll.vector_problems(chunks, dim)) > 0)).first()
    if invalid:
        coll.validate_vectors(chunks, dim).write.parquet(f"{path}/invalid")
        log.error("nothing loaded: %d rows are invalid; they and their reasons are in %s/invalid", invalid, path)
    added = 0 if invalid else load_chunks(spark, path, chunks, dim)
    points = coll.read_points(spark, path).count()
    return spark.createDataFrame([(not invalid, rows, invalid, added, points)], "loaded boolean, rows_read bigint, invalid_rows bigint, points_added bigint, points bigint")


def sync_collection(spark: SparkSession, root: str) -> DataFrame:
    """Bring the indexed papers in line with the current snapshot, embedding only what is new.

    Starts from the last collection that it wrote for this paper_points
    table, writes the collection as it should now be and returns it.
    """
    place = kept_output_dir(spark, "paper_points", root, "paper_points")
    latest = paper_ops.latest_papers(read_table(spark, root, "papers"))
    wanted = paper_ops.chunk_documents(paper_ops.filter_category(latest))
    last = current_output(spark, "paper_points", place)
    if last:
        stored = spark.read.parquet(last).select("point_id", "vector", F.struct(*CONTENT_FIELDS).alias("payload"), F.lit(0).alias("loaded_at"))
    else:
        stored = read_table(spark, root, "paper_points")
    points = coll.sync_points(stored, wanted, hashed_embedding(F.col("chunk"), DIM))
    synced = spark.read.parquet(replace_output(spark, "paper_points", place, points.write.parquet))
    kept, added = synced.agg(F.count_if(~F.col("added")), F.count_if("added")).first()
    log.info("points kept: %d, removed: %d, added: %d", kept, stored.count() - kept, added)
    return synced


def reencode_collection(spark: SparkSession, root: str, encoder: emb.Encoder | None = None, path: str | None = None) -> DataFrame:
    """Move sci_papers to another encoder, by default the hashing encoder, and return its points.

    Every distinct text is embedded once, and its vector saved at `path`, by
    default a place of this encoder's own, so a restart goes on from there.
    The new collection becomes the one that `current_collection` gives when
    all of it is written. Points without text leave it and are listed in its
    table `not_embedded`.
    """
    encoder = encoder or emb.HashingEncoder(DIM)
    path = path or f"{kept_output_dir(spark, 'text_vectors', root)}/{encoder.name}-{encoder.dim}".replace(":", "-")
    settings = read_table(spark, root, "collections").where(F.col("name") == COLLECTION)
    if settings.isEmpty():
        raise ValueError(f"collection {COLLECTION!r} has no manifest row")
    points = search.collection_points(read_table(spark, root, "points"), COLLECTION)
    text = F.coalesce(strip_ws(F.col("payload.chunk")), F.lit(""))
    vectors = emb.embed_once(spark, points.select(text.alias("text")).where("text <> ''"), encoder, path)
    moved = points.where(text != "").withColumn("key", F.sha2(text, 256)).drop("vector").join(vectors, "key")
    moved = moved.withColumnRenamed("embedding", "vector").select(*points.columns)

    def write(out: str) -> None:
        manifest = settings.withColumn("encoder", F.lit(encoder.name)).withColumn("dim", F.lit(encoder.dim))
        manifest.coalesce(1).write.parquet(f"{out}/manifest")
        points.where(text == "").select("point_id", "payload").write.parquet(f"{out}/not_embedded")
        coll.seed_points(spark, out, moved)

    return coll.flatten_points(coll.read_points(spark, replace_output(spark, "reencoded", root, write)))


def current_collection(spark: SparkSession, root: str) -> tuple[dict, DataFrame]:
    """Manifest and points of sci_papers as it was last moved to another encoder, or else as stored in `root`."""
    path = current_output(spark, "reencoded", root)
    if path:
        return coll.read_collection_manifest(spark, path), coll.read_points(spark, path)
    manifest = search.read_manifest(read_table(spark, root, "collections"), COLLECTION)
    return manifest, search.collection_points(read_table(spark, root, "points"), COLLECTION)


def title_search(spark: SparkSession, root: str) -> DataFrame:
    """How high one of a paper's own passages ranks when the indexed papers are searched for its title.

    One row for each current paper that has points; rank, point_id and score
    are null if none of its points is among the seven best. The share of
    papers found and the mean of 1 / rank are logged.
    """
    ensure_checkpoint_dir(spark)
    points = read_table(spark, root, "paper_points")
    papers = paper_ops.latest_papers(read_table(spark, root, "papers"), ("id", "title"))
    papers = papers.join(points.select(F.col("payload.id").alias("id")).distinct(), "id", "left_semi")
    asked = papers.select("id", F.monotonically_increasing_id().alias("question_id"), hashed_embedding(clean_text("title"), DIM).alias("embedding")).checkpoint()
    hits = search.knn_join(asked.where(sq_norm("embedding") > 0), search.searchable(points, DIM), DIM, 7)
    own = hits.join(points.select("point_id", F.col("payload.id").alias("id")), "point_id").join(asked.select("question_id", "id"), ["question_id", "id"])
    best = own.groupBy("id").agg(F.min(F.struct("rank", "point_id", "score")).alias("hit"))
    found = asked.select("id").join(best, "id", "left").select("id", "hit.rank", "hit.point_id", "hit.score").checkpoint()
    share, reciprocal = found.agg(F.avg(F.col("rank").isNotNull().cast("int")), F.avg(F.coalesce(1 / F.col("rank"), F.lit(0.0)))).first()
    log.info("papers found by title: %s, mean reciprocal rank: %s", share, reciprocal)
    return found


def vector_quality(spark: SparkSession, root: str) -> DataFrame:
    """Health of each stored collection."""
    return coll.vector_quality(read_table(spark, root, "points"), read_table(spark, root, "collections"))


def duplicate_points(spark: SparkSession, root: str) -> DataFrame:
    """Content stored more than once under different point ids."""
    return coll.duplicate_points(read_table(spark, root, "points"))


def dedupe_collection(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the points without duplicate content, keeping the first-loaded copy."""
    kept = coll.dedupe_points(read_table(spark, root, "points"))
    sharded = kept.withColumn("shard", F.pmod(F.xxhash64("point_id"), F.lit(SHARDS)).cast("int"))
    out = replace_output(spark, "points", root, sharded.write.partitionBy("collection", "shard").parquet)
    return spark.read.parquet(out).select("point_id", "collection")


def duplicate_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Chunk texts held by two or more papers."""
    return chunk_ops.duplicate_chunks(_chunk_vectors(spark, root))


def approx_distinct_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Rows and approximate distinct chunk texts of the embedded chunks."""
    return chunk_ops.approx_distinct_chunks(_chunk_vectors(spark, root))


def collection_growth(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """How each collection grew load by load, from summaries stored at `path`.

    A run reads the points from the last stored day on, which may have been
    incomplete, and appends their summaries; earlier loads are not read
    again. By default the summaries have a place of their own for this table.
    """
    path = path or kept_output_dir(spark, "load_summaries", root, "points")
    points, now = read_table(spark, root, "points"), F.lit(time.time_ns()).alias("at")
    if path_exists(spark, path):
        last = spark.read.parquet(path).agg(F.max("day")).first()[0]
        if last:
            points = points.where(F.col("loaded_at") >= F.lit(datetime.datetime.combine(last, datetime.time(), datetime.timezone.utc)))
    chunk_ops.summarize_loads(points).select("*", now).write.mode("append").parquet(path)
    stored = spark.read.parquet(path)
    latest = stored.groupBy("collection", "day").agg(F.max_by(F.struct("points", "texts", "lengths"), "at").alias("load"))
    return chunk_ops.growth(latest.select("collection", "day", "load.*"))


def _chunks_to_embed(spark: SparkSession, root: str) -> DataFrame:
    text = strip_ws("chunk")
    rows = spread(_chunk_vectors(spark, root)).select(*[c for c in CONTENT_FIELDS if c != "chunk"], text.alias("chunk"))
    rows = rows.filter(F.col("chunk").isNotNull() & (F.col("chunk") != ""))
    return rows.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in CONTENT_FIELDS])


def embed_chunks_hashed(spark: SparkSession, root: str) -> DataFrame:
    """Hashing-encoder vectors for every non-blank chunk (native tokenizing and hashing)."""
    rows = _chunks_to_embed(spark, root)
    return rows.select(*CONTENT_FIELDS, hashed_embedding(F.col("chunk"), DIM).alias("embedding"))


def configured_encoder(spark: SparkSession, name: str, dim: int) -> emb.Encoder | None:
    """The encoder registered for `name` in `spark.lectern.encoder.<name>.modelDir`, if any."""
    model_dir = spark.conf.get(f"spark.lectern.encoder.{name}.modelDir", None)
    return emb.OnnxSentenceEncoder(model_dir, name, dim) if model_dir else None


def _corpus_encoder(spark: SparkSession, root: str) -> emb.Encoder:
    manifest = search.read_manifest(read_table(spark, root, "collections"), COLLECTION)
    name = manifest["encoder"] if manifest else HASHING_ENCODER
    dim = manifest["dim"] if manifest else DIM
    encoder = configured_encoder(spark, name, dim)
    if encoder is None:
        log.warning("no model configured for encoder %s; using the %d-dimension hashing encoder", name, dim)
        encoder = emb.HashingEncoder(dim)
    return encoder


def embed_chunks(spark: SparkSession, root: str) -> DataFrame:
    """The corpus embedding job: a batch encoder over every non-blank chunk.

    Uses the collection's sentence encoder when one is configured, else the
    hashing encoder; encoding runs in groups of 64 texts per call.
    """
    return emb.embed(_chunks_to_embed(spark, root), "chunk", _corpus_encoder(spark, root), batch_size=64)


def embed_questions_hashed(spark: SparkSession, root: str) -> DataFrame:
    """Hashing-encoder vectors of every question text (zeros when it has no token)."""
    q = read_table(spark, root, "questions")
    return q.select("question_id", hashed_embedding(F.col("question"), DIM).alias("embedding"))


def embed_questions(spark: SparkSession, root: str) -> DataFrame:
    """Question vectors from the encoder the sci_papers manifest names.

    The manifest is read first: queries must be embedded by the same model
    as the corpus. Reports which encoder produced each vector.
    """
    encoder = _corpus_encoder(spark, root)
    q = read_table(spark, root, "questions").select("question_id", F.coalesce("question", F.lit("")).alias("question"))
    out = emb.embed(q, "question", encoder, batch_size=64)
    return out.select("question_id", F.lit(encoder.name).alias("encoder"), "embedding")


def hashed_points(chunks: DataFrame, collection: str = HASHED_COLLECTION) -> DataFrame:
    """One hashing-encoder point per distinct chunk payload, with a content id."""
    embedded = chunks.withColumn("embedding", hashed_embedding(F.col("chunk"), DIM))
    return coll.to_points(embedded, collection, fields=PAYLOAD_WITH_POSITION)


def ingest_papers(spark: SparkSession, root: str) -> DataFrame:
    """Index the snapshot end to end into a new hashing-encoder cosine collection.

    cs.AI filter, chunking, hashing embedding, content-derived point ids; a
    manifest row and the points table split into shards. Row counts per
    stage are observed during the single write. A rerun adds nothing.
    """
    path = new_output_dir(spark, "collections", HASHED_COLLECTION)
    coll.create_collection(spark, path, HASHED_COLLECTION, DIM, HASHING_ENCODER, SHARDS)
    seen_papers, seen_chunks = Observation("papers"), Observation("chunks")
    papers = read_table(spark, root, "papers")
    kept = paper_ops.filter_category(papers).observe(seen_papers, F.count(F.lit(1)).alias("papers_kept"))
    chunks = paper_ops.chunk_documents(kept).observe(seen_chunks, F.count(F.lit(1)).alias("chunks"))
    added = coll.add_points(spark, path, hashed_points(chunks), by_id=True)
    log.info(
        "papers kept: %d, chunks: %d, points added: %d", seen_papers.get["papers_kept"], seen_chunks.get["chunks"], added
    )
    points = coll.read_points(spark, path)
    return points.select(
        "point_id", *[F.col(f"payload.{c}").alias(c) for c in PAYLOAD_WITH_POSITION], "vector"
    )


def _tie_key() -> F.Column:
    """A string whose binary order is (id, chunk_idx, year, title, authors, chunk)."""
    sep = F.lit("\u0000")
    return F.concat(
        F.col("payload.id"), sep, F.lpad(F.col("payload.chunk_idx").cast("string"), 10, "0"), sep,
        F.col("payload.year"), sep, F.col("payload.title"), sep, F.col("payload.authors"), sep, F.col("payload.chunk"),
    )


def hashed_retrieval(spark: SparkSession, root: str) -> DataFrame:
    """Offline retrieval: hashing vectors for cs.AI chunks and questions, exact top 7.

    Ties on the rounded score go to (id, chunk_idx, year, title, authors,
    chunk) in binary order, through a composite string key. The points are
    checkpointed once to the shared folder: the search and the join that
    fetches the payloads of the hits both read them, without chunking,
    hashing and deduplicating twice.
    """
    ensure_checkpoint_dir(spark)
    chunks = paper_ops.chunk_documents(paper_ops.filter_category(read_table(spark, root, "papers")))
    points = hashed_points(chunks).dropDuplicates(["point_id"]).filter(sq_norm("vector") > 0).withColumn("key", _tie_key())
    points = points.select("key", "vector", "payload").checkpoint()
    q = read_table(spark, root, "questions").filter(has_text("question"))
    q = q.select("question_id", hashed_embedding(F.col("question"), DIM).alias("embedding"))
    q = q.filter(sq_norm("embedding") > 0)
    hits = search.knn_join(q, points, DIM, 7, point_id="key", point_vec="vector")
    payload = points.select(F.col("key").alias("point_id"), "payload")
    j = hits.join(payload, "point_id")
    return j.select(
        "question_id", "rank", *[F.col(f"payload.{c}").alias(c) for c in ("id", "chunk_idx", "year", "title", "authors", "chunk")], "score"
    )


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of each indexing stage: papers read and kept, chunks, vectors read, valid, new."""
    papers = read_table(spark, root, "papers")
    kept = paper_ops.filter_category(papers)
    chunks = paper_ops.chunk_documents(kept)
    vectors = _chunk_vectors(spark, root)
    dim = _target_dim(spark, root)
    valid, _ = coll.split_valid(vectors, dim)
    existing = search.collection_points(read_table(spark, root, "points"), COLLECTION)
    added = coll.new_points(coll.to_points(valid, COLLECTION), existing)

    def count(df: DataFrame, stage: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(stage).alias("stage"), "rows")

    parts = [
        count(papers, "papers_read"),
        count(kept, "papers_kept"),
        count(chunks, "chunks"),
        count(vectors, "vectors_read"),
        count(valid, "vectors_valid"),
        count(added, "points_added"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_NOT_ALL_ZERO = "len(list_filter({a}, lambda x: x <> 0)) > 0"
_BAD = "len(list_filter({a}, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0"

VALIDATE_CHUNK_VECTORS_SQL = f"""
WITH m AS (SELECT dim FROM collections WHERE name = 'sci_papers'),
r AS (
  SELECT id, chunk, CAST(len(embedding) AS INTEGER) AS dim_found, [
    CASE WHEN id IS NULL OR title IS NULL OR authors IS NULL OR year IS NULL OR chunk IS NULL THEN 'null_field' END,
    CASE WHEN embedding IS NULL THEN 'null_vector' END,
    CASE WHEN embedding IS NOT NULL AND len(embedding) <> (SELECT dim FROM m) THEN 'bad_dim' END,
    CASE WHEN embedding IS NOT NULL AND {_BAD.replace('{a}', 'embedding')} THEN 'bad_value' END,
    CASE WHEN embedding IS NOT NULL AND NOT ({_NOT_ALL_ZERO.replace('{a}', 'embedding')}) THEN 'zero_vector' END,
    CASE WHEN chunk IS NOT NULL AND regexp_replace(chunk, '^{WS}+|{WS}+$', '', 'g') = '' THEN 'blank_chunk' END
  ] AS reasons
  FROM chunk_vectors
)
SELECT id, chunk, dim_found, reason FROM (SELECT id, chunk, dim_found, unnest(reasons) AS reason FROM r)
WHERE reason IS NOT NULL
"""

DUPLICATE_POINTS_SQL = """
SELECT collection, arg_min(point_id, (loaded_at, point_id)) AS keep_point_id, payload.id AS id,
       payload.chunk AS chunk, count(*) AS copies
FROM points GROUP BY collection, payload, vector HAVING count(*) >= 2
"""

DEDUPE_COLLECTION_SQL = """
SELECT arg_min(point_id, (loaded_at, point_id)) AS point_id, collection
FROM points GROUP BY collection, payload, vector
"""

VECTOR_QUALITY_SQL = """
WITH p AS (
  SELECT p.*, c.dim,
         sqrt(list_reduce(list_transform(vector, lambda x: x::DOUBLE * x::DOUBLE), lambda s, x: s + x, 0::DOUBLE)) AS nrm
  FROM points p LEFT JOIN collections c ON c.name = p.collection
)
SELECT collection, count(*) AS points,
       count(*) FILTER (WHERE dim IS NULL OR len(vector) <> dim) AS bad_dim,
       count(*) FILTER (WHERE len(list_filter(vector, lambda x: x <> 0)) = 0) AS zero_norm,
       count(*) FILTER (WHERE nrm < 0.99 OR nrm > 1.01) AS off_unit,
       count(*) - count(DISTINCT (payload, vector)) AS extra_copies
FROM p GROUP BY collection
"""

DUPLICATE_CHUNKS_SQL = """
SELECT chunk, count(DISTINCT id) AS papers, count(*) AS rows
FROM chunk_vectors GROUP BY chunk HAVING count(DISTINCT id) >= 2
"""


def _hash_vector_sql(text: str) -> str:
    """DuckDB expression of the hashing encoder's 384 counts for a text expression."""
    buckets = (
        f"list_transform(regexp_extract_all(lower(coalesce({text}, '')), '[\\p{{L}}\\p{{N}}]+'), "
        "lambda tok: CAST(CAST('0x' || left(md5(tok), 8) AS UBIGINT) % 384 AS INTEGER))"
    )
    return f"list_transform(range(384), lambda i: CAST(len(list_filter({buckets}, lambda x: x = i)) AS FLOAT))"


EMBED_QUESTIONS_HASHED_SQL = f"SELECT question_id, {_hash_vector_sql('question')} AS embedding FROM questions"

EMBED_CHUNKS_HASHED_SQL = f"""
WITH t AS (
  SELECT id, title, authors, year, regexp_replace(chunk, '^{WS}+|{WS}+$', '', 'g') AS chunk FROM chunk_vectors
)
SELECT coalesce(id, '') AS id, coalesce(title, '') AS title, coalesce(authors, '') AS authors,
       coalesce(year, '') AS year, chunk, {_hash_vector_sql('chunk')} AS embedding
FROM t WHERE chunk IS NOT NULL AND chunk <> ''
"""


REENCODE_COLLECTION_SQL = f"""
WITH t AS (
  SELECT point_id, payload, regexp_replace(payload.chunk, '^{WS}+|{WS}+$', '', 'g') AS text
  FROM points WHERE collection = 'sci_papers'
)
SELECT point_id, payload.id AS id, payload.title AS title, payload.authors AS authors, payload.year AS year,
       payload.chunk AS chunk, {_hash_vector_sql('text')} AS vector
FROM t WHERE text <> ''
"""


def _hashed_retrieval_sql() -> str:
    from lectern.plans.papers import CHUNK_PAPERS_SQL

    dot = "list_reduce(list_transform(list_zip(q.v, c.v), lambda x: x[1]::DOUBLE * x[2]::DOUBLE), lambda s, x: s + x, 0::DOUBLE)"
    sq = "list_reduce(list_transform({v}, lambda x: x::DOUBLE * x::DOUBLE), lambda s, x: s + x, 0::DOUBLE)"
    return f"""
WITH ch AS (SELECT DISTINCT * FROM ({CHUNK_PAPERS_SQL.strip()})),
c AS (SELECT *, {_hash_vector_sql('chunk')} AS v FROM ch),
c2 AS (SELECT *, {sq.format(v='v')} AS n FROM c),
q AS (
  SELECT question_id, {_hash_vector_sql('question')} AS v FROM questions
  WHERE regexp_matches(question, '[^{WS[1:-1]}]')
),
q2 AS (SELECT *, {sq.format(v='v')} AS n FROM q),
s AS (
  SELECT q.question_id, c.id, c.chunk_idx, c.year, c.title, c.authors, c.chunk,
         {dot} / (sqrt(q.n) * sqrt(c.n)) AS score
  FROM q2 q, c2 c WHERE q.n > 0 AND c.n > 0
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY question_id
         ORDER BY round(score, 6) DESC, id, chunk_idx, year, title, authors, chunk) AS INTEGER) AS rank
  FROM s
)
SELECT question_id, rank, id, chunk_idx, year, title, authors, chunk, score FROM r WHERE rank <= 7
"""


HASHED_RETRIEVAL_SQL = _hashed_retrieval_sql()


def _stage_counts_sql() -> str:
    from lectern.plans.papers import CHUNK_PAPERS_SQL

    valid = VALIDATE_CHUNK_VECTORS_SQL.strip()
    return f"""
WITH v AS (SELECT * FROM ({valid})),
cv AS (SELECT *, row_number() OVER () AS rid FROM chunk_vectors),
bad AS (
  SELECT DISTINCT rid FROM cv JOIN (SELECT DISTINCT id, chunk FROM v) b
  ON cv.id IS NOT DISTINCT FROM b.id AND cv.chunk IS NOT DISTINCT FROM b.chunk
),
ok AS (SELECT * FROM cv WHERE rid NOT IN (SELECT rid FROM bad)),
new AS (
  SELECT DISTINCT id, title, authors, year, chunk, embedding FROM ok o
  WHERE NOT EXISTS (
    SELECT 1 FROM points p WHERE p.collection = 'sci_papers'
      AND p.payload.id IS NOT DISTINCT FROM o.id AND p.payload.title IS NOT DISTINCT FROM o.title
      AND p.payload.authors IS NOT DISTINCT FROM o.authors AND p.payload.year IS NOT DISTINCT FROM o.year
      AND p.payload.chunk IS NOT DISTINCT FROM o.chunk AND p.vector IS NOT DISTINCT FROM o.embedding
  )
)
SELECT 'papers_read' AS stage, count(*) AS rows FROM papers
UNION ALL SELECT 'papers_kept', count(*) FROM papers WHERE contains(categories, 'cs.AI')
UNION ALL SELECT 'chunks', count(*) FROM ({CHUNK_PAPERS_SQL.strip()})
UNION ALL SELECT 'vectors_read', count(*) FROM chunk_vectors
UNION ALL SELECT 'vectors_valid', count(*) FROM ok
UNION ALL SELECT 'points_added', count(*) FROM new
"""


STAGE_COUNTS_SQL = _stage_counts_sql()
