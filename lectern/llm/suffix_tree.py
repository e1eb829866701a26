"""Scoring texts with a probabilistic suffix tree.

The symbols are the bytes of a text, with one space after each word and an
end. A context is what comes before a symbol: the last two bytes, the place
in the word, and up to three bytes more. It is kept if it is seen often enough
and predicts its training symbols better than its longest kept suffix, by
which its distribution is smoothed. Every symbol of a text, also of a word
that training lacks, is scored from its longest kept context.

The tree grows with the corpus, so it stays in Spark, in branches by the last
two bytes. Only what one byte says of the next is small enough to send along.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.llm.suffixes import Prefixes, mixed
from lectern.llm.words import IS_SPACE, LOWER, Texts, Words, as_texts, slices, split_words, sums
from lectern.session import ensure_checkpoint_dir

END = 10  # a line feed, which no word holds
BYTES = 5
DEPTH = BYTES + 1  # with the place in the word
#: Text that is scored together; its words and contexts are looked up once.
PART_BYTES = 16 << 20
SLICE_BYTES = 2 << 20
#: Parts that share one copy of a branch.
SHARED_BY = 256
SMOOTHING = 4.0  # symbols' worth of the shorter context's distribution


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different numbers in order, and how often each occurs; plain sorting is several times faster than hashing here."""
    values = np.sort(values)
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
    return values[first], np.diff(np.append(first, len(values)))


class Tally:
    """Counts of numbers from many slices, merged whenever they have doubled."""

    def __init__(self) -> None:
        self.parts, self.held, self.limit = [], 0, 1 << 20

    def add(self, keys: np.ndarray, n: np.ndarray) -> None:
        self.parts.append((keys, n))
        self.held += len(keys)
        if self.held > self.limit:
            self.limit = 2 * len(self.merge()[0]) + (1 << 20)

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        """The different numbers in order with their total counts."""
        keys, n = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*self.parts, strict=True)) if self.parts else (np.zeros(0, np.int64),) * 2
        order = np.argsort(keys, kind="stable")
        keys, n = keys[order], n[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        merged = keys[first], np.add.reduceat(n, first) if len(first) else n
        self.parts, self.held = [merged], len(first)
        return merged


def symbols(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Every symbol with its context as one number, and where each text begins.

    From the lowest byte: the symbol, the two before it, the place in the
    word, and three more. Ends stand before each text.
    """
    size = words.ends - words.starts
    n = np.diff(words.offsets)
    letters = np.append(0, np.cumsum(size))[words.offsets]
    offsets = letters + words.offsets + np.arange(len(texts) + 1)
    data = np.full(BYTES + int(offsets[-1]), END, dtype=np.uint8)
    text = np.repeat(np.arange(len(n)), n)
    space = BYTES + np.cumsum(size) + np.arange(len(size)) + text
    data[space] = 32
    letter = np.ones(len(data), dtype=bool)
    letter[:BYTES] = letter[space] = letter[BYTES + offsets[1:] - 1] = False
    data[letter] = LOWER[texts.data[~IS_SPACE[texts.data]]]
    here = np.arange(len(data))
    place = here[BYTES:] - 1 - np.maximum.accumulate(np.where(letter, 0, here))[BYTES - 1 : -1]
    out = data[BYTES:].astype(np.int64) | np.minimum(place, 255) << 24
    for back, shift in zip(range(1, BYTES + 1), (8, 16, 32, 40, 48), strict=True):
        before = data[BYTES - back : len(data) - back].copy()
        for i in range(back):
            before[np.minimum(offsets[:-1] + i, offsets[1:] - 1)[offsets[:-1] + i < offsets[1:]]] = END
        out |= before.astype(np.int64) << shift
    return out, offsets


def word_keys(words: Words) -> np.ndarray:
    """64-bit hashes of the vocabulary."""
    letters = as_texts(words.vocabulary)
    size = np.diff(letters.offsets).astype(np.uint64)
    return mixed(Prefixes(letters.data).hash(letters.offsets[:-1], letters.offsets[1:]) + size).view(np.int64)


def count_corpus(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(gram, n): every symbol with its context, and (word, n) with every word's hash.

    Each task adds up what it has read before anything is shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {kind: Tally() for kind in ("gram", "word")}
        for batch in slices(batches, limit=SLICE_BYTES):
            texts = as_texts(batch.column("text"))
            words = split_words(texts, lower=True)
            total["gram"].add(*distinct(symbols(texts, words)[0]))
            total["word"].add(word_keys(words), np.bincount(words.codes, minlength=len(words.vocabulary)))
        for kind, tally in total.items():
            keys, n = tally.merge()
            for part in np.array_split(np.arange(len(keys)), 1 + len(keys) // 100_000):
                yield pa.RecordBatch.from_arrays([pa.array([kind] * len(part), pa.string()), pa.array(keys[part]), pa.array(n[part])], ["kind", "key", "n"])

    counted = docs.select("text").mapInArrow(count, "kind string, key long, n long").repartition("kind", "key").groupBy("kind", "key").agg(F.sum("n").alias("n")).checkpoint()
    return tuple(counted.where(F.col("kind") == kind).select(F.col("key").alias(kind), "n") for kind in ("gram", "word"))


def first_chances(grams: DataFrame) -> np.ndarray:
    """Chance of each byte (second index) after each byte."""
    pair = F.col("gram").bitwiseAND(0xFFFF).cast("int").alias("pair")
    count = np.zeros(1 << 16)
    for r in grams.groupBy(pair).agg(F.sum("n").alias("n")).collect():
        count[r["pair"]] = r["n"]
    count = count.reshape(256, 256)
    every = (count.sum(axis=0) + SMOOTHING / 256) / (count.sum() + SMOOTHING)
    return (count + SMOOTHING * every) / (count.sum(axis=1, keepdims=True) + SMOOTHING)


def keys(grams: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Names in the tree of the symbols after their contexts of `depth`, and of these contexts."""
    symbol = grams & ((1 << 8 * (depth + 1)) - 1) | depth << 56
    return symbol, symbol & ~255 | 1 << 60


def grow_tree(grams: DataFrame, first: np.ndarray, least: int = 20, gain: float = 1.0) -> DataFrame:
    """(branch, key, chance): each kept context's symbols, and its weight for the shorter context's chance.

    A context is kept if it is seen `least` times and makes its training
    symbols likelier by `gain` nats for each different one. Both are fixed,
    so a larger corpus keeps more contexts.
    """

    def grow(table: pa.Table) -> pa.Table:
        gram, n = table.column("gram").to_numpy(), table.column("n").to_numpy()
        chance = first[gram >> 8 & 255, gram & 255]
        out = []
        for depth in range(2, DEPTH + 1):
            symbol, one, back = np.unique(keys(gram, depth)[0], return_index=True, return_inverse=True)
            count, shorter = np.bincount(back, n), chance[one]
            context, of = np.unique(keys(symbol, depth)[1], return_inverse=True)
            total = np.bincount(of, count)
            own = (count + SMOOTHING * shorter) / (total[of] + SMOOTHING)
            kept = (total >= least) & (np.bincount(of, count * np.log(own / shorter)) >= gain * np.bincount(of))
            out += [(symbol[kept[of]], own[kept[of]]), (context[kept], SMOOTHING / (total[kept] + SMOOTHING))]
            chance = np.where(kept[of], own, shorter)[back]
        key, value = (np.concatenate(x) for x in zip(*out, strict=True))
        return pa.table({"branch": pa.array(np.full(len(key), table.column("branch")[0].as_py(), np.int32)), "key": key, "chance": value})

    branch = F.shiftright("gram", 8).bitwiseAND(0xFFFF).cast("int").alias("branch")
    return grams.select(branch, "gram", "n").groupBy("branch").applyInArrow(grow, "branch int, key long, chance double")


def look_up(grams: np.ndarray, first: np.ndarray, key: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Chance of each symbol after its longest context in one branch, whose keys are sorted."""
    chance = first[grams >> 8 & 255, grams & 255]
    for depth in range(2, DEPTH + 1) if len(key) else ():
        (seen, own), (kept, weight) = ((key[at] == k, value[at]) for k in keys(grams, depth) for at in [np.minimum(np.searchsorted(key, k), len(key) - 1)])
        chance = np.where(seen, own, np.where(kept, weight * chance, chance))
    return chance


def find_chances(texts: DataFrame, tree: DataFrame, first: np.ndarray, parts: int) -> DataFrame:
    """(part, grams, chances): the different symbols with context of each part of `texts`, packed by branch."""

    def list_grams(table: pa.Table) -> pa.Table:
        found = []
        for b in slices(table.to_batches(), limit=SLICE_BYTES):
            read = as_texts(b.column("text"))
            found.append(distinct(symbols(read, split_words(read, lower=True))[0])[0])
        found, _ = distinct(np.concatenate(found))
        branch = found >> 8 & 0xFFFF
        order = np.argsort(branch, kind="stable")
        found, (branch, start) = found[order], np.unique(branch[order], return_index=True)
        packed = [x.tobytes() for x in np.split(found, start[1:])]
        part = np.full(len(branch), table.column("part")[0].as_py())
        return pa.table({"part": part, "branch": branch.astype(np.int32), "grams": pa.array(packed, pa.binary())})

    def find(asked: pa.Table, branch: pa.Table) -> pa.Table:
        if not asked.num_rows:
            return pa.table({"part": pa.array([], pa.int64()), "grams": pa.array([], pa.binary()), "chances": pa.array([], pa.binary())})
        key, value = (branch.column(c).to_numpy() if branch.num_rows else np.zeros(0, np.int64) for c in ("key", "chance"))
        order = np.argsort(key)
        key, value = key[order], value[order]
        chances = [look_up(np.frombuffer(g.as_py(), np.int64), first, key, value).astype(np.float32).tobytes() for g in asked.column("grams")]
        return pa.table({"part": asked.column("part"), "grams": asked.column("grams"), "chances": pa.array(chances, pa.binary())})

    asked = texts.groupBy("part").applyInArrow(list_grams, "part long, branch int, grams binary").withColumn("block", F.floor(F.col("part") / SHARED_BY))
    copies = tree.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit((parts - 1) // SHARED_BY).cast("long"))))
    return asked.groupBy("block", "branch").cogroup(copies.groupBy("block", "branch")).applyInArrow(find, "part long, grams binary, chances binary")


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every text by a suffix tree and by word frequencies, both learned from `training`.

    Texts are lower-cased from A to Z. Their tokens are words and one end.
    Returns doc_id, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 by word counts with 0.1 added to each,
    and one unknown word) and score (log10 by the tree, over all bytes), one
    row for each input row. A null text counts as empty and is an end alone; without
    training rows every token is unknown. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    grams, words = count_corpus(training)
    # Every training text has one end.
    ends, (found, kinds) = training.count(), words.agg(F.sum("n"), F.count("*")).first()
    tokens, kinds = ends + (found or 0), kinds + (ends > 0)
    first = first_chances(grams)

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    texts = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).alias("part"), "doc_id", "text").repartition(parts, "part")

    def list_words(table: pa.Table) -> pa.Table:
        found = [word_keys(split_words(as_texts(b.column("text")), lower=True)) for b in slices(table.to_batches(), limit=SLICE_BYTES)]
        found = np.unique(np.concatenate(found))
        return pa.table({"part": pa.array(np.full(len(found), table.column("part")[0].as_py())), "word": pa.array(found)})

    known = texts.groupBy("part").applyInArrow(list_words, "part long, word long").join(words, "word").select("part", "word", "n")
    learned = known.unionByName(find_chances(texts, grow_tree(grams, first), first, parts), allowMissingColumns=True)
    unknown = float(np.log10(tokens + 0.1 * (kinds + 1)))

    def score(table: pa.Table, learned: pa.Table) -> pa.Table:
        counts = learned.select(["word", "n"]).drop_null()
        known, n = counts.column("word").to_numpy(), counts.column("n").to_numpy()
        order = np.argsort(known)
        known, n = np.append(known[order], np.iinfo(np.int64).max), np.append(n[order], 0)
        grams, chances = (np.frombuffer(b"".join(learned.column(c).drop_null().to_pylist()), kind) for c, kind in (("grams", np.int64), ("chances", np.float32)))
        grams, chances = pa.array(grams), np.log10(chances.astype(np.float64))
        out = []
        for batch in slices(table.to_batches(), limit=SLICE_BYTES):
            read = as_texts(batch.column("text"))
            found = split_words(read, lower=True)
            own = word_keys(found)
            at = np.searchsorted(known, own)
            count = np.insert(np.where(known[at] == own, n[at], 0)[found.codes], found.offsets[1:], ends)
            first = found.offsets + np.arange(len(read) + 1)
            base = sums(np.log10(count + 0.1) - unknown, first)
            spelled, begin = symbols(read, found)
            model = sums(chances[pc.index_in(pa.array(spelled), grams).to_numpy()], begin)
            columns = [pa.array(np.diff(first)), pa.array(sums(count > 0, first)), pa.array(np.full(len(read), tokens)), pa.array(base), pa.array(model)]
            out.append(pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], schema.names))
        return pa.Table.from_batches(out)

    fields = {"n_tokens": T.LongType(), "n_known": T.LongType(), "train_tokens": T.LongType(), "base_score": T.DoubleType(), "score": T.DoubleType()}
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), *(T.StructField(k, v) for k, v in fields.items())])
    return texts.groupBy("part").cogroup(learned.groupBy("part")).applyInArrow(score, schema)
