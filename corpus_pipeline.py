"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, tables_folder). Its result is
written as Parquet, and the next stage reads that. All but the last return
the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.jobs import tokenizer_file
from lectern.llm.mixing import draw_mix, mix_sources, word_count
from lectern.llm.packing import pack, token_pieces
from lectern.llm.repetition import keep_varied
from lectern.llm.simhash import keep_one_of_each
from lectern.llm.substrings import remove_repeated
from lectern.session import new_output_dir
from lectern.sources.tables import read_table


def with_own_columns(docs: DataFrame) -> DataFrame:
    """doc_id, source, text, and all columns but the text as `own`, so that none clashes with what an operator adds."""
    return docs.select("doc_id", "source", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("own"))


def with_new_texts(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of `docs` with the texts of `found` and their lengths."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*(new.get(c, F.col(f"own.`{c}`")).alias(c) for c in docs.columns))


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are short or repeat themselves."""
    return keep_varied(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def repeated_strings(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut what documents share, from 200 bytes on; those with no word left go."""
    found = remove_repeated(with_own_columns(docs), characters=True).withColumn("text", F.col("kept").cast("string"))
    return with_new_texts(found.where(word_count() > 0), docs)


def source_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mix the sources to their weights; a document has a row for each copy taken."""
    return with_new_texts(draw_mix(mix_sources(with_own_columns(docs).withColumn("size", word_count()))), docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place every document in sequences of 4096 tokens."""
    pieces = token_pieces(docs, tokenizer_file("word_bpe_49k.json"))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("repeated strings", repeated_strings),
    ("source mix", source_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; every stage's result stays in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_output_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
