"""Statistics over chunk tables: volume, lengths and repeated texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def chunk_stats(chunks: DataFrame) -> DataFrame:
    """Per year: chunks, distinct papers, mean and longest chunk length in code points."""
    return chunks.groupBy("year").agg(
        F.count(F.lit(1)).alias("chunks"),
        F.countDistinct("id").alias("papers"),
        F.avg(F.length("chunk")).cast("double").alias("avg_chars"),
        F.max(F.length("chunk")).cast("int").alias("max_chars"),
    )


def chunk_length_quantiles(chunks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and longest chunk, approximate quartiles and 99th percentile.

    `percentile_approx` keeps a bounded sketch per task and merges sketches,
    so the cost is one pass and no sort of the lengths.
    """
    n = F.length("chunk")
    q = F.percentile_approx(n, [0.25, 0.5, 0.75, 0.99], accuracy)
    out = chunks.agg(F.count(F.lit(1)).alias("chunks"), F.max(n).cast("int").alias("max_chars"), q.alias("q"))
    return out.select(
        "chunks",
        "max_chars",
        *[F.col("q")[i].cast("int").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])],
    )


def approx_distinct_chunks(chunks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ estimate of distinct chunk texts."""
    return chunks.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("chunk", rsd).alias("distinct_chunks"),
    )


def duplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Chunk texts held by two or more distinct paper ids, with paper and row counts."""
    per_pair = chunks.groupBy("chunk", "id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_pair.groupBy("chunk")
        .agg(F.count(F.lit(1)).alias("papers"), F.sum("n").alias("rows"))
        .filter(F.col("papers") >= 2)
    )


def summarize_loads(points: DataFrame) -> DataFrame:
    """One mergeable summary per load: all points of a collection loaded on the same UTC day.

    `texts` is a HyperLogLog sketch of the distinct chunks (standard error
    under 1 %), `lengths` a KLL sketch of their lengths in code points (rank
    error under half a percent). Both have a fixed size, whatever the load's.
    """
    day = F.to_date(F.to_utc_timestamp("loaded_at", F.current_timezone())).alias("day")
    chunk = F.col("payload.chunk")
    return points.select("collection", day, chunk.alias("chunk")).groupBy("collection", "day").agg(
        F.count(F.lit(1)).alias("points"), F.hll_sketch_agg("chunk", F.lit(14)).alias("texts"), F.kll_sketch_agg_bigint(F.length("chunk").cast("long"), F.lit(1000)).alias("lengths")
    )


def growth(loads: DataFrame) -> DataFrame:
    """What each collection held after every load, from the summaries alone (one row for each load)."""
    so_far = Window.partitionBy("collection").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    merged = loads.select(
        "collection", "day", "points",
        F.sum("points").over(so_far).alias("total_points"),
        F.hll_sketch_estimate(F.hll_union_agg("texts").over(so_far)).alias("distinct_chunks"),
        F.kll_merge_agg_bigint("lengths").over(so_far).alias("lengths"),
    )
    some = F.kll_sketch_get_n_bigint("lengths") > 0
    quantiles = [F.when(some, F.kll_sketch_get_quantile_bigint("lengths", F.lit(q))).cast("int").alias(name) for q, name in ((0.5, "p50_chars"), (0.99, "p99_chars"))]
    return merged.select("collection", "day", "points", "total_points", "distinct_chunks", *quantiles)
