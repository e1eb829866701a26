"""Embedding text columns with a pluggable batch encoder.

An encoder maps a list of texts to a float32 matrix and has a `name` and a
`dim`. `embed` runs it with `mapInArrow`: each task loads the encoder once
per Python worker (cached), slices every Arrow batch into groups of
`batch_size` texts and encodes each group in one call. The offline default is
feature hashing, which also exists as a native column expression
(`functions.hashing.hashed_embedding`).
"""

from __future__ import annotations

import logging
import math
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.functions.hashing import HASHING_ENCODER, hash_tokens_py
from lectern.session import ensure_checkpoint_dir, path_exists, spread

log = logging.getLogger(__name__)

#: Texts that one task embeds and saves, which a lost executor or a stop can cost at most.
TEXTS_PER_COMMIT = 4096


class Encoder(Protocol):
    name: str
    dim: int

    def encode(self, texts: list[str]) -> np.ndarray: ...


class HashingEncoder:
    """Feature-hashing bag of tokens, the same vectors as the column expression."""

    def __init__(self, dim: int = 384, name: str = HASHING_ENCODER):
        self.dim = dim
        self.name = name

    def encode(self, texts: list[str]) -> np.ndarray:
        return np.stack([hash_tokens_py(t, self.dim) for t in texts]) if texts else np.zeros((0, self.dim), np.float32)


class OnnxSentenceEncoder:
    """A sentence encoder exported to ONNX (such as a MiniLM model), mean-pooled and normalized.

    A text of more than `max_length` tokens is read in windows of that
    length, and the mean runs over the tokens of all of them.

    `model_dir` holds `model.onnx` and `tokenizer.json` on a path every
    executor can read. The runtime and tokenizer are imported lazily on the
    executors, once per worker.
    """

    def __init__(self, model_dir: str, name: str, dim: int = 384, max_length: int = 256):
        self.model_dir = model_dir.rstrip("/")
        self.name = name
        self.dim = dim
        self.max_length = max_length
        self._session = None
        self._tokenizer = None

    def _load(self):
        import onnxruntime
        from tokenizers import Tokenizer

        tok = Tokenizer.from_file(f"{self.model_dir}/tokenizer.json")
        tok.enable_truncation(self.max_length)  # the rest of a longer text comes as further windows
        tok.enable_padding()
        self._tokenizer = tok
        self._session = onnxruntime.InferenceSession(f"{self.model_dir}/model.onnx", providers=["CPUExecutionProvider"])

    def encode(self, texts: list[str]) -> np.ndarray:
        if self._session is None:
            self._load()
        texts_enc = self._tokenizer.encode_batch(texts)
        owner = np.array([i for i, e in enumerate(texts_enc) for _ in range(1 + len(e.overflowing))])
        enc = [w for e in texts_enc for w in (e, *e.overflowing)]
        ids = np.array([e.ids for e in enc], dtype=np.int64)
        mask = np.array([e.attention_mask for e in enc], dtype=np.int64)
        feeds = {"input_ids": ids, "attention_mask": mask}
        names = {i.name for i in self._session.get_inputs()}
        if "token_type_ids" in names:
            feeds["token_type_ids"] = np.zeros_like(ids)
        hidden = self._session.run(None, {k: v for k, v in feeds.items() if k in names})[0]
        summed, tokens = np.zeros((len(texts), hidden.shape[2])), np.zeros((len(texts), 1))
        np.add.at(summed, owner, (hidden * mask[:, :, None]).sum(axis=1))
        np.add.at(tokens, owner, mask.sum(axis=1, keepdims=True))
        pooled = summed / np.maximum(tokens, 1)
        pooled /= np.maximum(np.linalg.norm(pooled, axis=1, keepdims=True), 1e-12)
        return pooled.astype(np.float32)


def _cached(encoder: Encoder) -> Encoder:
    """One live encoder per Python worker, reused by every later task on that worker.

    The cache hangs off the `sys` module, which outlives single tasks in a
    reused worker, so a model is loaded once per worker, not once per task.
    """
    import sys

    cache = sys.__dict__.setdefault("_lectern_encoders", {})
    key = (type(encoder).__name__, encoder.name, encoder.dim, getattr(encoder, "model_dir", None))
    if key not in cache:
        cache[key] = encoder
    return cache[key]


def encode_group(encoder: Encoder, texts: list[str], dim: int, on_error: str) -> list[list[float] | None]:
    """The vectors of `texts` from one call; if it fails, from one call each, with None for texts that fail alone."""
    try:
        mat = np.asarray(encoder.encode(texts), dtype=np.float32)
        if mat.shape != (len(texts), dim):
            raise ValueError(f"encoder returned shape {mat.shape}, expected {(len(texts), dim)}")
        return mat.tolist()
    except Exception as exc:
        if on_error == "raise":
            raise
        if len(texts) > 1:
            return [v for t in texts for v in encode_group(encoder, [t], dim, on_error)]
        log.warning("embedding failed for one text: %s", exc)
        return [None]


def embed(
    df: DataFrame,
    text_col: str,
    encoder: Encoder,
    out_col: str = "embedding",
    batch_size: int = 64,
    on_error: str = "skip",
) -> DataFrame:
    """Add `out_col` (array<float>) with the encoder's vector of `text_col`.

    Metadata columns pass through. `on_error`: "skip" drops the rows whose
    text cannot be encoded even alone (logged on the executor), "null" keeps
    them with a null vector, "raise" fails the task.
    """
    schema = T.StructType([*df.schema.fields, T.StructField(out_col, T.ArrayType(T.FloatType()))])
    dim = encoder.dim
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])

    def run(batches):
        enc = _cached(encoder)
        for batch in batches:
            texts = batch.column(text_col).to_pylist()
            vectors: list = []
            keep = np.ones(batch.num_rows, dtype=bool)
            for s in range(0, batch.num_rows, batch_size):
                found = encode_group(enc, [t or "" for t in texts[s : s + batch_size]], dim, on_error)
                vectors.extend(found)
                if on_error == "skip":
                    keep[s : s + len(found)] = [v is not None for v in found]
            cols = [batch.column(i) for i in range(batch.num_columns)]
            cols.append(pa.array(vectors, type=pa.list_(pa.float32())))
            out = pa.RecordBatch.from_arrays(cols, schema=arrow_schema)
            yield out.filter(pa.array(keep)) if not keep.all() else out

    return spread(df).mapInArrow(run, schema)


def embed_once(spark: SparkSession, texts: DataFrame, encoder: Encoder, path: str) -> DataFrame:
    """The vector of each distinct text as (key, embedding), where key is the text's SHA-256 in hex.

    `texts` has one column, text. Vectors are saved at `path` as they are
    made, and texts that have one there are not embedded again. Raises an
    error if texts are left that the encoder fails on.
    """
    ensure_checkpoint_dir(spark)
    schema = "key string, embedding array<float>"
    wanted = texts.select(F.sha2("text", 256).alias("key"), "text").dropDuplicates(["key"])
    if path_exists(spark, path):
        wanted = wanted.join(spark.read.schema(schema).parquet(path), "key", "left_anti")
    owed = wanted.checkpoint()  # what is owed changes as vectors come in
    count = owed.count()
    made = embed(owed.repartition(math.ceil(count / TEXTS_PER_COMMIT) or 1), "text", encoder).select("key", "embedding")
    # With this version a task's output is in place once the task is committed.
    made.write.option("mapreduce.fileoutputcommitter.algorithm.version", "2").mode("append").parquet(path)
    saved = spark.read.schema(schema).parquet(path)
    left = owed.join(saved, "key", "left_anti").count()
    if left:
        raise RuntimeError(f"{left} of {count} texts could not be embedded; the vectors of the others are saved")
    log.info("texts embedded: %d", count)
    return saved.dropDuplicates(["key"]).checkpoint()  # a task that was tried twice may have saved twice


def _arrow_type(dt: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(dt)
