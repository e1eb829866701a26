"""The operators applied to the stored tables, one function of (spark, tables_folder) each."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.alignment import align_tokens
from lectern.llm.centroids import cluster_vectors
from lectern.llm.language import fit_languages, identify_languages
from lectern.llm.mixing import mix_sources, word_count
from lectern.llm.packing import pack, token_pieces
from lectern.llm.repetition import repetition_rules
from lectern.llm.simhash import simhash_groups
from lectern.llm.substrings import remove_repeated
from lectern.llm.suffix_tree import score_texts
from lectern.llm.token_counts import token_counts
from lectern.llm.toxicity import fit_severity, grade_toxicity
from lectern.llm.vector_groups import vector_groups
from lectern.llm.windows import remove_repeated_windows
from lectern.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names, which every machine has."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_repetition(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures and the verdict of the quality rules for every document."""
    return repetition_rules(read_table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens, with a checksum of its ids."""
    pieces = token_pieces(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def simhash_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_groups(read_table(spark, root, "documents"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and if it exceeds a context of 4096."""
    return token_counts(read_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources takes of every document, by sources weighed 5, 2, 1 in turn."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", word_count().alias("size"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "shards")


def deduplicated_texts(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated strings of 200 bytes leaves of every document, with a checksum of the rest."""
    found = remove_repeated(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def id_remainder(n: int) -> F.Column:
    """CRC-32 of a doc_id as text, modulo n: a fixed split into folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a third of them is held out of the training."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(id_remainder(3) == 1, F.lit(False))
    found = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity grade of every document, learned from the labelled ones."""
    docs = read_table(spark, root, "documents")
    return grade_toxicity(docs, fit_severity(docs, read_table(spark, root, "labels")))


def vector_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the embeddings, within each label."""
    return vector_groups(read_table(spark, root, "embeddings"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """The language-model score of every document; a tenth of them is held out of the training."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(id_remainder(10) == 0, F.lit(False))
    found = score_texts(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), *(c for c in found.columns if c != "doc_id"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary match in every document."""
    return align_tokens(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What every document keeps once runs of 13 words that an earlier one holds are removed."""
    found = remove_repeated_windows(read_table(spark, root, "documents").select("doc_id", "text"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["stop"] - run["start"])
    return found.select("doc_id", "n_words", n_removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def clustered_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 64-dimension embeddings around 16 centroids after three rounds, with the spread of each cluster."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    found, centroids = cluster_vectors(vectors, k=16, dim=64, rounds=3)
    found = found.checkpoint()
    spread = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())  # a number for each centroid
    rows = [(i, spread[i], sum(spread.values()), hashlib.sha256(",".join(map(str, centroids[i])).encode()).hexdigest()) for i in spread]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", *clusters.columns[1:])
