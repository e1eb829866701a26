"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit, a binary classifier over
byte trigrams tells the languages with a 1 from those with a 0. A text's
bits are decoded to the language whose codeword loses least, so that some
wrong bits do no harm; bits count by how well they tell their sides apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.llm.words import LOWER, Texts, as_texts, slices, sums

GRAMS = 1 << 16
UNDETERMINED = "und"

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[c for c in range(128) if chr(c).isalpha()]] = True
_PLAIN = np.where(_LETTER | (np.arange(256) > 127), LOWER, 32).astype(np.uint8)


def plain_letters(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A to Z in lower case and a space for what in ASCII is no letter."""
    return _PLAIN[data]


def trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Numbers below GRAMS of all byte trigrams, each text between spaces, and where each text's begin."""
    offsets = texts.offsets + np.arange(len(texts) + 1)
    data = np.full(int(offsets[-1]) + 2, 32, dtype=np.uint32)
    inside = np.ones(len(data), dtype=bool)
    inside[offsets] = False
    inside[-1] = False
    data[inside] = plain_letters(texts.data)
    code = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1)
    return (code >> 16).astype(np.uint16), offsets


def codewords(n: int, seed: int = 3) -> np.ndarray:
    """n codewords of +1 and -1: all ways to part up to 5 languages, else the random code whose rows differ most."""
    if n <= 5:
        ways = range(1, max(2, 1 << (n - 1)))
        return np.array([[1 if way >> i & 1 else -1 for way in ways] for i in range(n)])
    rng, length = np.random.default_rng(seed), 10 * int(np.ceil(np.log2(n)))
    halves = np.where(np.arange(n) < n // 2, 1, -1)
    tried = [np.stack([rng.permutation(halves) for _ in range(length)], axis=1) for _ in range(100)]
    return max(tried, key=lambda c: -(c @ c.T - length * np.eye(n)).max())


@dataclass(frozen=True)
class LanguageCode:
    """Languages, their codewords, and each trigram's evidence for each bit."""

    languages: list[str]
    words: np.ndarray
    evidence: np.ndarray
    weights: np.ndarray

    def decode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The nearest language of each text, and its share of certainty among all."""
        grams, offsets = trigrams(texts)
        bits = np.stack([sums(column[grams], np.minimum(offsets, len(grams))) for column in self.evidence.T], axis=1)
        loss = np.logaddexp(0, -bits[:, None, :] * self.words) @ self.weights
        near = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return loss.argmin(axis=1), 1 / near.sum(axis=1)


def fit_languages(labelled: DataFrame) -> LanguageCode:
    """Learn from all rows with text and lang. Tasks send counts of trigrams, so the driver gets GRAMS rows a language at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            grams, offsets = trigrams(as_texts(batch.column("text")))
            langs = batch.column("lang").dictionary_encode()
            row = np.repeat(langs.indices.to_numpy().astype(np.int64), np.diff(offsets))
            found = np.bincount(row * GRAMS + grams[: len(row)], minlength=len(langs.dictionary) * GRAMS).reshape(-1, GRAMS)
            for lang, counts in zip(langs.dictionary.to_pylist(), found, strict=True):
                total[lang] = total.get(lang, 0) + counts
        for lang, counts in total.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])], ["lang", "gram", "n"])

    known = labelled.where("text is not null and lang is not null").select("text", "lang")
    rows = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    if not languages:
        return LanguageCode([], np.zeros((0, 0)), np.zeros((GRAMS, 0), np.float32), np.zeros(0))
    counts = np.full((len(languages), GRAMS), 0.5)
    np.add.at(counts, (np.searchsorted(languages, rows["lang"]), rows["gram"]), rows["n"])
    share = counts / counts.sum(axis=1, keepdims=True)
    words = codewords(len(languages))
    one, zero = words > 0, words < 0
    sides = [share.T @ side / np.maximum(side.sum(axis=0), 1) for side in (one, zero)]
    evidence = np.log(np.maximum(sides[0], 1e-12) / np.maximum(sides[1], 1e-12))
    apart = ((sides[0] - sides[1]) * evidence).sum(axis=0)
    return LanguageCode(languages, words, evidence.astype(np.float32), apart / max(apart.sum(), 1e-12) * len(apart))


def identify_languages(docs: DataFrame, model: LanguageCode, ambiguous_below: float = 0.9) -> DataFrame:
    """Predict the language of every document from its text alone.

    Returns doc_id, lang_pred, score (0 to 1) and ambiguous (a score under
    `ambiguous_below`). A text that is null or has no letter is `und` with
    score 0, and so is every text if nothing was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = shared.value
        for batch in slices(batches):
            texts = as_texts(batch.column("text"))
            lettered = sums(_LETTER[texts.data], texts.offsets) > 0
            for i in np.flatnonzero(~lettered & (sums(texts.data > 127, texts.offsets) > 0)).tolist():
                lettered[i] = any(c.isalpha() for c in batch.column("text")[i].as_py())
            if code.languages:
                best, score = code.decode(texts)
                langs = pa.array(code.languages).take(pa.array(best))
            else:
                langs, score, lettered = pa.nulls(len(texts), pa.string()), np.zeros(len(texts)), np.zeros(len(texts), dtype=bool)
            score = np.where(lettered, score, 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.if_else(pa.array(lettered), langs, UNDETERMINED), pa.array(score), pa.array(score < ambiguous_below)], ["doc_id", "lang_pred", "score", "ambiguous"]
            )

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("ambiguous", T.BooleanType())])
    return docs.select("doc_id", "text").mapInArrow(predict, schema)
