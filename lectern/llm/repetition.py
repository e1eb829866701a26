"""Quality rules on the repetition inside each document.

The words of every text are put in suffix order by prefix doubling. Common
prefixes of neighbours in that order bound the repeated word sequences; the
spans of those of `min_repeat` words or more are united. A document is
rejected when they cover too much of it, or when one repeat is too long.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lectern.llm.words import IS_SPACE, Texts, Words, as_texts, slices, split_words, sums

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True

FIELDS = {
    "n_words": T.LongType(),
    "word_chars": T.LongType(),
    "n_symbols": T.LongType(),
    "n_dup_lines": T.LongType(),
    "n_repeat_words": T.LongType(),
    "repeat_covered": T.LongType(),
    "longest_repeat": T.LongType(),
    "base_failed": T.BooleanType(),
    "kept": T.BooleanType(),
}


def _sorted_groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of the keys, where each one's group begins in that order, and if the group has others."""
    order = np.argsort(keys)
    new = np.ones(len(keys) + 1, dtype=bool)
    new[1:-1] = keys[order[1:]] != keys[order[:-1]]
    begin = np.maximum.accumulate(np.where(new[:-1], np.arange(len(keys)), 0))
    return order, begin, ~(new[:-1] & new[1:])


def repeats(codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word, the longest sequence from here that also starts elsewhere in its text, and if three words do.

    `codes` are the words of many texts, `offsets` where each text begins.
    Sequences of a single word count as 0. A rank is the place of a word's
    suffix in suffix order, shared by suffixes that are equal so far; ranks
    are kept for each doubling, so that the common prefix of two neighbours
    is found by descending through them.
    """
    n = len(codes)
    longest, triple = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=bool)
    if n < 2:
        return longest, triple
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    last = offsets[1:][text]

    def after(ranks: np.ndarray, step: int, rows: np.ndarray) -> np.ndarray:
        """Rank `step` words later; 0 past the end of the text."""
        return np.where(rows + step < last[rows], ranks[np.minimum(rows + step, n - 1)], 0)

    every = np.arange(n)
    words = np.empty(n, dtype=np.int64)
    order, begin, _ = _sorted_groups(text * (int(codes.max()) + 1) + codes)
    words[order] = begin + 1
    ranks = np.empty(n, dtype=np.int64)
    order, begin, shared = _sorted_groups(words * (n + 1) + after(words, 1, every))
    ranks[order] = begin + 1
    levels = [(1, words), (2, ranks)]
    open_ = repeated = np.sort(order[shared])  # all others are alone already
    order, _, shared = _sorted_groups(ranks[open_] * (n + 1) + after(words, 2, open_))
    triple[open_[order[shared]]] = True
    triple &= every + 3 <= last

    step = 2
    while len(open_):
        old = ranks[open_]
        order, begin, shared = _sorted_groups(old * (n + 1) + after(ranks, step, open_))
        _, group = np.unique(old[order], return_index=True)
        first = np.repeat(group, np.diff(np.append(group, len(order))))
        ranks = ranks.copy()
        ranks[open_[order]] = old[order] + begin - first
        open_ = open_[order[shared]]
        step *= 2
        levels.append((step, ranks))

    order = repeated[np.argsort(ranks[repeated])]
    a, b = order[:-1], order[1:]
    near = text[a] == text[b]
    a, b = a[near], b[near]
    common = np.zeros(len(a), dtype=np.int64)
    for width, level in reversed(levels):
        x, y = a + common, b + common
        inside = (x < last[a]) & (y < last[b])
        common += width * (inside & (level[np.minimum(x, n - 1)] == level[np.minimum(y, n - 1)]))
    common[common < 2] = 0
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest, triple


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of n places lie in at least one span."""
    edge = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(edge[:n]) > 0


def repeated_lines(texts: Texts, words: Words) -> np.ndarray:
    """Lines of each text that have a word and equal an earlier line of it; line feeds end lines."""
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.unique(np.concatenate([texts.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(texts.data)]
    ends = np.append(starts[1:], len(texts.data))
    ends = ends - (texts.data[ends - 1] == 10)
    worded = np.searchsorted(words.starts, starts) < np.searchsorted(words.starts, ends)
    starts, ends = starts[worded], ends[worded]
    row = np.searchsorted(texts.offsets, starts, side="right") - 1
    bounds = np.cumsum(np.append(0, ends - starts))
    inside = covered(starts, ends - starts, len(texts.data))
    lines = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(texts.data[inside])])
    codes = lines.dictionary_encode().indices.to_numpy()
    order = np.lexsort((codes, row))
    again = (row[order][1:] == row[order][:-1]) & (codes[order][1:] == codes[order][:-1])
    return np.bincount(row[order][1:][again], minlength=len(texts))


@dataclass(frozen=True)
class RepetitionLimits:
    """Repeats of `min_repeat` words or more may cover `max_covered` of a text, and the longest may have `max_repeat` words."""

    min_repeat: int = 10
    max_covered: float = 0.4
    max_repeat: int = 100

    def measure(self, column: pa.Array) -> dict[str, np.ndarray]:
        """Every value of FIELDS for each text."""
        texts = as_texts(column)
        words = split_words(texts)
        n = np.diff(words.offsets)
        longest, triple = repeats(words.codes, words.offsets)
        windows = triple.copy()
        windows[1:] |= triple[:-1]
        windows[2:] |= triple[:-2]
        starts = np.flatnonzero(longest >= self.min_repeat)
        spans = covered(starts, longest[starts], len(longest))
        most = np.zeros(len(texts), dtype=np.int64)
        np.maximum.at(most, np.searchsorted(words.offsets, starts, side="right") - 1, longest[starts])
        character = (texts.data & 0xC0) != 0x80
        found = {
            "n_words": n,
            "word_chars": sums(character & ~IS_SPACE[texts.data], texts.offsets),
            "n_symbols": sums(SYMBOLS[texts.data], texts.offsets),
            "n_dup_lines": repeated_lines(texts, words),
            "n_repeat_words": sums(windows, words.offsets),
            "repeat_covered": sums(spans, words.offsets),
            "longest_repeat": most,
        }
        failed = (n < 50) | (100 * found["n_repeat_words"] > 50 * n)
        return found | {"base_failed": failed, "kept": ~failed & (found["repeat_covered"] <= self.max_covered * n) & (most <= self.max_repeat)}


def repetition_rules(docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """Measure every document's repetition and decide if it is kept.

    Returns doc_id and, as counts over the whole text: n_words, word_chars
    (code points in words), n_symbols (characters # * $ % & | < >),
    n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words (words in 3-word windows that occur twice or more),
    repeat_covered (words in repeated sequences of `min_repeat` words or
    more) and longest_repeat (words in the longest such sequence).
    base_failed: under 50 words, or over half of them in repeated windows.
    kept: not failed, and within the limits. A null text has no words and
    fails. Repeated rows are measured alike; other columns are ignored.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = limits.measure(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, found.values())], ["doc_id", *found])

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), *(T.StructField(k, v) for k, v in FIELDS.items())])
    return docs.select("doc_id", "text").mapInArrow(measure, schema)


def keep_varied(docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """The documents, with all their columns, that `repetition_rules` keeps."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(limits.measure(batch.column("text"))["kept"]))

    return docs.mapInArrow(keep, docs.schema)
