"""Toxicity grades by cumulative-link ordinal regression.

One weight for each text feature serves all ordered thresholds: the chance of
a grade above k is the logistic of the weighted features less threshold k.
Features are words and word beginnings that the labelled toxic documents use
far more often than the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.llm.language import plain_letters
from lectern.llm.suffixes import Prefixes, mixed
from lectern.llm.words import Texts, as_texts, slices, split_words

#: Bytes of the word beginnings that are features; 0 stands for the whole word.
BEGINNINGS = (0, 4, 5, 6)


def text_features(texts: Texts, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, place) for each different feature that a text has, and the features that these are places in.

    Those are `known`, if given, which is sorted, or else all that occur.
    """
    words = split_words(Texts(plain_letters(texts.data), texts.offsets))
    letters = as_texts(words.vocabulary)
    hashes, start, size = Prefixes(letters.data), letters.offsets[:-1], np.diff(letters.offsets)
    each = np.stack([mixed(hashes.hash(start, start + (np.minimum(size, k) if k else size)) + np.uint64(k)) for k in BEGINNINGS])
    each = (each >> np.uint64(1)).astype(np.int64)
    if known is None:
        known = np.unique(each)
    place = np.minimum(np.searchsorted(known, each), max(len(known) - 1, 0))
    has = (known[place] == each) if len(known) else np.zeros(each.shape, dtype=bool)
    has &= size >= np.array(BEGINNINGS)[:, None]
    token = np.flatnonzero(has.any(axis=0)[words.codes])  # few words have known features
    code = words.codes[token]
    row = np.searchsorted(words.offsets, token, side="right") - 1
    pairs = np.unique(np.concatenate([(row * len(known) + place[k, code])[has[k, code]] for k in range(len(BEGINNINGS))]))
    return pairs // max(len(known), 1), pairs % max(len(known), 1), known


@dataclass(frozen=True)
class SeverityModel:
    """Sorted features, their weights, and the thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, texts: Texts) -> np.ndarray:
        """Chance of each text to lie above each threshold."""
        row, at, _ = text_features(texts, self.features)
        score = np.bincount(row, self.weights[at], minlength=len(texts))
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -50, 50)))


def fit_ordinal(row: np.ndarray, column: np.ndarray, grade: np.ndarray, width: int, grades: int, penalty: float = 1e-5, steps: int = 800) -> tuple[np.ndarray, np.ndarray]:
    """Weights and increasing thresholds of the greatest likelihood, less a penalty on the squared weights.

    Row `row[i]` has feature `column[i]`; `grade` is each row's, from 0.
    """
    above = grade[:, None] > np.arange(grades - 1)
    share = np.clip(above.mean(axis=0), 1e-4, 1 - 1e-4)
    start = np.maximum.accumulate(np.log(1 / share - 1) + 1e-3 * np.arange(grades - 1))
    # Every feature was chosen as a sign of higher grades. Gaps between thresholds are exponentials, so they stay in order.
    x = np.concatenate([np.ones(width), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    each = np.arange(len(grade))
    for step in range(1, steps + 1):
        weights, gaps = x[:width], np.exp(x[width + 1 :])
        limits = np.cumsum(np.append(x[width], gaps))
        score = np.bincount(row, weights[column], minlength=len(grade))
        chance = 1 / (1 + np.exp(np.clip(limits - score[:, None], -50, 50)))
        edges = np.concatenate([np.ones((len(grade), 1)), chance, np.zeros((len(grade), 1))], axis=1)
        own = np.maximum(edges[each, grade] - edges[each, grade + 1], 1e-12)
        slope = edges * (1 - edges)
        upper, lower = slope[each, grade] / own, slope[each, grade + 1] / own
        by_score = -(upper - lower) / len(grade)
        by_limit = np.zeros((len(grade), grades + 1))
        by_limit[each, grade] += upper / len(grade)
        by_limit[each, grade + 1] -= lower / len(grade)
        by_limit = by_limit.sum(axis=0)[1:-1]
        tail = np.cumsum(by_limit[::-1])[::-1]
        gradient = np.concatenate([np.bincount(column, by_score[row], minlength=width) + penalty * weights, tail[:1], tail[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        x = x - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return x[:width], np.cumsum(np.append(x[width], np.exp(x[width + 1 :])))


def fit_severity(docs: DataFrame, labels: DataFrame, sample: int = 20_000, features: int = 4096, seed: int = 11) -> SeverityModel:
    """Learn grades from labels (doc_id, toxic 0 or 1), using at most about `sample` labelled documents.

    The labels say whether a document is toxic, not how badly. Toxic ones get
    grade 1, 2 or 3 by how many different features they have: under 8, under
    24, or more; one word can have several. Up to `features` features are kept, of those in
    3 toxic documents or more and 20 times as common there as in others.
    """
    labels = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = sample / max(labels.count(), sample)
    drawn = labels.where(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # About `sample` rows of two numbers, so that only their texts leave the scan.
    chosen = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").where("text is not null").select("text", "toxic")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, place, found = text_features(as_texts(batch.column("text")))
            toxic = batch.column("toxic").to_numpy()[row] > 0
            bad = np.bincount(place, toxic, minlength=len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(bad), pa.array(np.bincount(place, minlength=len(found)) - bad)], ["feature", "bad", "good"])

    texts = chosen.groupBy((F.col("toxic") > 0).alias("toxic")).count().collect()
    bad, good = (max(sum(r["count"] for r in texts if r["toxic"] == side), 1) for side in (True, False))
    seen = chosen.mapInArrow(count, "feature long, bad long, good long").groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    often = seen.where((F.col("bad") >= 3) & (F.col("bad") / bad >= 20 * (F.col("good") + 0.5) / good))
    top = often.orderBy(F.col("bad").desc(), "feature").limit(features).select("feature").toPandas()["feature"].to_numpy(np.int64)
    top = np.sort(top)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, at, _ = text_features(as_texts(batch.column("text")), top)
            order = np.argsort(row, kind="stable")
            first = np.searchsorted(row[order], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("toxic").cast(pa.int32()), pa.ListArray.from_arrays(pa.array(first), pa.array(at[order]))], ["toxic", "at"])

    rows = chosen.mapInArrow(read, "toxic int, at array<long>").toPandas()
    if not len(rows):
        return SeverityModel(np.zeros(0, np.int64), np.zeros(0), np.array([5.0, 6.0, 7.0]))
    size = rows["at"].map(len).to_numpy()
    at = np.concatenate([np.zeros(0, np.int64), *rows["at"]]).astype(np.int64)
    grade = np.where(rows["toxic"] > 0, 1 + (size >= 8) + (size >= 24), 0)
    return SeverityModel(top, *fit_ordinal(np.repeat(np.arange(len(rows)), size), at, grade, len(top), 4))


def grade_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Grade every document from its whole text.

    Returns doc_id, severity (the number of thresholds that it is likelier
    above than below, 0 for clean), expected_severity (the mean grade) and
    toxic (severity over 0), one row for each input row. A null or empty
    text has no features and is graded like other texts without any.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            above = shared.value.above(as_texts(batch.column("text")))
            severity = (above > 0.5).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(severity.astype(np.int32)), pa.array(above.sum(axis=1)), pa.array(severity > 0)], ["doc_id", "severity", "expected_severity", "toxic"]
            )

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("severity", T.IntegerType()), T.StructField("expected_severity", T.DoubleType()), T.StructField("toxic", T.BooleanType())])
    return docs.select("doc_id", "text").mapInArrow(grade, schema)
