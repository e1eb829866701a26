"""Mixing sources to target weights, with DataFrame functions alone.

Each source is a stream of its documents in a random but repeatable order. A
source below its target runs through them again, up to a limit, and the last
document taken may be cut. The mix consists of blocks, runs of these streams
with about equal words. A splitting tree deals them to output shards: every
node draws half of its blocks without replacement for its left child, so that
how many each source sends there follows the multivariate hypergeometric
distribution and every quota is met exactly. Documents are then shuffled
within their shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.words import WORD
from lectern.session import ensure_checkpoint_dir

#: Runs that a source's order is summed in; their places bound what a cut has to sort.
RUNS = 1 << 16

ADDED = ["source_size", "target", "taken", "shards"]


def word_count(text: str = "text") -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """Add `target` to rows of source and source_size: shares of all words by weight.

    Weights repeat over the sources by code point, null last. No target
    exceeds `most` times its source; what lies above goes to the others by
    weight. In order of limit by weight, the common level is the largest that
    results from closing the sources before each one.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    later = by_limit.rowsBetween(0, Window.unboundedFollowing)
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    given = F.array(*(F.lit(float(w)) for w in weights))
    sources = sources.withColumn("weight", F.element_at(given, ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int")))
    sources = sources.withColumn("limit", (most * F.col("source_size")).cast("double"))
    open_words = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    sources = sources.withColumn("level", open_words / F.sum("weight").over(later))
    level = F.greatest(F.max("level").over(everything), F.lit(0.0))
    return sources.withColumn("target", F.least("limit", F.col("weight") * level)).drop("weight", "limit", "level")


def deal_blocks(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """(source, dealt): the shard of each of a source's `blocks`, from the splitting tree.

    `shards` is a power of two. The blocks are a fixed number for each shard,
    whatever the size of the data.
    """
    one = F.transform(F.sequence(F.lit(1), F.col("blocks")), lambda b: F.struct(F.col("source").alias("source"), b.alias("block")))
    tree = sources.where("blocks > 0").agg(F.flatten(F.collect_list(one)).alias("held")).select(F.lit(0).alias("shard"), "held")
    for level in range(shards.bit_length() - 1):
        drawn = F.array_sort(F.transform("held", lambda b: F.struct(F.xxhash64(F.lit(seed), F.lit(level), "shard", b).alias("key"), b.alias("block"))))
        half = (F.size("held") / 2).cast("int")
        children = F.array(F.slice(drawn, 1, half), F.slice(drawn, half + 1, F.size("held")))
        tree = tree.select("shard", F.posexplode(children).alias("side", "held"))
        tree = tree.select((2 * F.col("shard") + F.col("side")).alias("shard"), F.col("held.block").alias("held"))
    leaves = tree.select("shard", F.explode("held").alias("b"))
    dealt = F.transform(F.array_sort(F.collect_list(F.struct("b.block", "shard"))), lambda x: x["shard"])
    return leaves.groupBy(F.col("b.source").alias("source")).agg(dealt.alias("dealt"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, shards: int = 64, blocks_per_shard: int = 16, seed: int = 7) -> DataFrame:
    """Plan a mix as large as all documents, in words, with each source near its target.

    Takes documents with doc_id, source and `size` in words (null: 0).
    Returns every row with size, source_size, target (its source's words in
    the mix), taken (words that the mix takes of this document, repeats
    counted, at most `most` times its size) and shards (the output shard of each copy; the last copy may be a part). A
    source's taken words add up to its target, rounded. Null is a source of
    its own. If documents repeat a doc_id, which copy is cut is arbitrary.
    Columns already called like those added are replaced. Depends on the
    rows and `seed` only, so reruns agree.
    """
    if shards < 1 or shards & (shards - 1):
        raise ValueError("shards must be a power of two")
    ensure_checkpoint_dir(docs.sparkSession)
    place = F.xxhash64(F.lit(seed), "doc_id")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("size", *ADDED)]
    size = F.coalesce(F.col("size"), F.lit(0)).cast("long")
    docs = docs.select(F.struct(*kept).alias("row"), "source", size.alias("size"), place.alias("place"), F.pmod(place, F.lit(RUNS)).alias("run"))

    runs = docs.groupBy("source", "run").agg(F.sum("size").alias("run_size")).checkpoint()  # bounded: RUNS for each source
    sources = source_targets(runs.groupBy("source").agg(F.sum("run_size").alias("source_size")), weights, most)
    wanted = F.round("target").cast("long")
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    quota = F.greatest(F.round(shards * blocks_per_shard * F.col("wanted") / F.sum("wanted").over(everything)), F.lit(1))
    sources = sources.withColumn("wanted", wanted).withColumn("blocks", F.when(F.col("wanted") > 0, quota).otherwise(0).cast("int")).checkpoint()
    dealt = deal_blocks(sources, shards, seed)
    sources = sources.alias("s").join(dealt.alias("d"), F.col("s.source").eqNullSafe(F.col("d.source")), "left").select("s.*", "dealt")

    # Where each run begins in its source's stream decides the shards of all its copies.
    before = F.sum("run_size").over(Window.partitionBy("source").orderBy("run")) - F.col("run_size")
    runs = runs.withColumn("begin", before).alias("r").join(sources.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")))
    copies = F.when(F.col("wanted") > F.col("begin"), F.ceil((F.col("wanted") - F.col("begin")) / F.col("source_size"))).otherwise(0).cast("int")
    passes = F.sequence(F.lit(0), copies - 1)

    def shard(copy: Column) -> Column:
        place = copy * F.col("source_size") + F.col("begin")
        return F.col("dealt")[F.floor(place * F.col("blocks") / F.col("wanted")).cast("int")]

    runs = runs.select("r.source", "run", "begin", "source_size", "target", "wanted", F.when(copies > 0, F.transform(passes, shard)).otherwise(F.array().cast("array<int>")).alias("run_shards"))

    planned = docs.alias("d").join(runs.alias("r"), F.col("d.source").eqNullSafe(F.col("r.source")) & (F.col("d.run") == F.col("r.run")))
    within = Window.partitionBy("r.source", "r.run").orderBy("place", "row.doc_id").rowsBetween(Window.unboundedPreceding, 0)
    first = F.col("begin") + F.sum("size").over(within) - F.col("size")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("wanted") / F.col("source_size"))).otherwise(0)
    planned = planned.withColumn("whole", whole).withColumn("first", first)
    part = F.greatest(F.lit(0), F.least("size", F.col("wanted") - F.col("whole") * F.col("source_size") - F.col("first")))
    planned = planned.withColumn("taken", (F.col("whole") * F.col("size") + part).cast("long"))
    count = F.when(F.col("size") > 0, F.ceil(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    return planned.select("row.*", "size", "source_size", "target", "taken", F.slice("run_shards", 1, count).alias("shards"))


def draw_mix(mixed: DataFrame) -> DataFrame:
    """The documents of a planned mix, one row for each copy taken, shuffled within their shards.

    Takes what `mix_sources` returns and gives the documents' own columns
    and `shard`. No text is cut: a copy of which the plan takes a part comes
    whole if that is half of its words or more, and else not at all.
    """
    copies = mixed.select("*", F.posexplode("shards").alias("copy", "shard"))
    drawn = copies.where(2 * (F.col("taken") - F.col("copy") * F.col("size")) >= F.col("size"))
    return drawn.repartition("shard").sortWithinPartitions("shard", F.xxhash64("doc_id", "copy", "shard")).drop("size", *ADDED, "copy")
