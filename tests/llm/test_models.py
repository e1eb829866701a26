"""Learned operators, packing, mixing, token counts and vectors, on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lectern.llm.language import codewords, fit_languages, identify_languages
from lectern.llm.mixing import draw_mix, mix_sources, word_count
from lectern.llm.packing import best_fit, pack, token_pieces
from lectern.llm.suffix_tree import score_texts
from lectern.llm.token_counts import chunked_counter, token_counts
from lectern.llm.tokens import text_encoder
from lectern.llm.toxicity import fit_severity, grade_toxicity
from lectern.llm.vector_groups import vector_groups
from lectern.llm.words import as_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_cut_parts_encode_like_whole_texts(tokenizers):
    encoder = text_encoder(os.path.join(tokenizers, "word_bpe_49k.json"))
    rng = random.Random(4)
    signs = ["'", "s", "'s", "a", "É", "é", "×", "1", "2", ".", " ", "\n", "_", "“", "́", "̈", "̸", "=", "ll", "'ll", "ß", "中", " ", "٣", "T"]
    texts = ["".join(rng.choice(signs) for _ in range(30)) for _ in range(400)] + [""]
    for rows in (texts, [*texts, "a <|endoftext|> b"]):
        ids, first = encoder.encode(as_texts(pa.array(rows)))
        whole = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in rows]
        assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:], strict=True)] == whole


def test_packing_places_every_piece(documents, odd_texts, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    pieces = token_pieces(documents, path, capacity=100).withColumn("offset", F.lit("replaced"))
    rows = pack(pieces, capacity=100).collect()
    ids = defaultdict(list)
    for r in sorted(rows, key=lambda r: (str(r.doc_id), r.piece)):
        ids[r.doc_id].append(np.frombuffer(r.ids, "<u4").tolist())
        assert r.start == 100 * r.piece and len(ids[r.doc_id][-1]) == r.length
    encode = text_encoder(path).tokenizer.encode
    for i, text in odd_texts:
        whole = encode(text or "", add_special_tokens=False).ids + [1]
        assert sum(ids[i], []) == whole * (2 if i == 12 and len(whole) <= 100 else 1) or i == 12
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for held in by_sequence.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 100
    assert len(by_sequence) <= 1.05 * sum(r.length for r in rows) / 100 + 1


def test_best_fit_runs_cover_all_pieces():
    rng = random.Random(5)
    for _ in range(50):
        counts = {rng.randint(1, 40): rng.randint(1, 30) for _ in range(rng.randint(0, 12))}
        used, seen = defaultdict(int), Counter()
        for length, rank, pieces, sequence, offset in sorted(best_fit(counts, 40).tolist(), key=lambda r: (-r[0], r[1])):
            assert rank == seen[length]
            seen[length] += pieces
            for k in range(pieces):
                assert used[sequence + k] == offset
                used[sequence + k] += length
        assert seen == Counter(counts) and all(u <= 40 for u in used.values())


def test_length_without_room_is_refused(spark):
    with pytest.raises(Exception, match="no sequence can hold length 9"):
        pack(spark.createDataFrame([(9,)], "length long"), capacity=8).collect()


def test_packed_partitions_may_move_later(spark):
    pieces = spark.createDataFrame([(i, 1 + i % 7) for i in range(60)], "doc_id long, length long").repartition(5)

    def gapless(rows) -> bool:
        held = defaultdict(list)
        for r in rows:
            held[r.sequence_id].append((r.offset, r.length))
        return all(sum(n for _, n in sorted(x)[:k]) == sorted(x)[k][0] for x in held.values() for k in range(len(x))) and sum(map(len, held.values())) == 60

    packed = pack(pieces, capacity=10)
    assert gapless(packed.coalesce(1).collect())
    other = packed.select("*").where("doc_id < 0")
    assert gapless(other.unionByName(packed).collect())


def test_token_counts_match_whole_texts(documents, odd_texts, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    model = chunked_counter(path).model
    want = sorted(((i, len((t or "").encode()), n := len(model.encode(t or "")), n > 50) for i, t in odd_texts), key=str)
    for chunk in (1 << 16, 40):
        assert sorted(map(tuple, token_counts(documents, path, limit=50, chunk=chunk, overlap=3).collect()), key=str) == want
    odd = ["a" * 500, " " * 500, "▁ x" * 200, " ▁x a▁ " * 200, "x\n y\t z " * 100, "word " * 10, "word " * 11]
    assert chunked_counter(path).count(odd, 50, 3) == [len(model.encode(t)) for t in odd]


def shares(sizes: list[int], weights: tuple[float, ...]) -> list[float]:
    """Share all words by weight, again and again, until no source is above three times its size."""
    target, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        level = left / sum(weights[i % len(weights)] for i in open_)
        above = {i for i in open_ if weights[i % len(weights)] * level > 3 * sizes[i]}
        for i in above or open_:
            target[i] = 3.0 * sizes[i] if above else weights[i % len(weights)] * level
        left -= sum(3 * sizes[i] for i in above)
        open_ -= above or open_
    return target


def test_mix_meets_targets(spark):
    rng = random.Random(6)
    names = ["a", "B", "é", "z", "", None]
    rows = [(i, rng.choice(names[:3] if i % 3 else names), " ".join(f"w{k}" for k in range(rng.choice([0, 1, 7, 40])))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("size", word_count())
    mixed = mix_sources(docs).cache()
    got = mixed.collect()
    size, taken, target = Counter(), Counter(), {}
    for r in got:
        size[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r["size"] and r["size"] == len(WORD.findall(r.text))
    order = sorted((s for s in size if s is not None), key=lambda s: s.encode()) + [None]
    assert [target[s] for s in order] == pytest.approx(shares([size[s] for s in order], (5, 2, 1)))
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in order)
    assert {r.doc_id: r.taken for r in got} == {r.doc_id: r.taken for r in mix_sources(docs.repartition(7)).collect()}
    drawn = draw_mix(mixed)
    assert drawn.columns == ["doc_id", "source", "text", "shard"]
    whole = {r.doc_id: r.text for r in mixed.select("doc_id", "text").collect()}
    copies = Counter()
    for r in drawn.collect():
        assert r.text == whole[r.doc_id]
        copies[r.doc_id] += 1
    assert copies == Counter({r.doc_id: (2 * r.taken + r.size) // (2 * r.size) for r in got if 2 * r.taken >= r.size > 0})


def test_mix_of_odd_and_no_rows(documents):
    sized = documents.withColumn("size", word_count())
    assert mix_sources(sized).count() == documents.count()
    assert draw_mix(mix_sources(sized.limit(0))).count() == 0


def test_codewords_differ():
    for n in (2, 3, 5, 12, 40):
        code = codewords(n)
        apart = (code[:, None] != code).sum(axis=2) + code.shape[1] * np.eye(n, dtype=int)
        assert apart.min() >= (1 if n < 3 else 2)


#: Made-up sentences in the style of four languages.
STYLES = {
    "en": "the and that with this from they have which would there their what about".split(),
    "de": "der und das nicht mit auch sich eine über für schon können größer würde".split(),
    "fr": "les des une pour dans avec était été où même très français leçon être".split(),
    "es": "los las una para con está también más año según había señor después qué".split(),
}


def test_languages_of_held_out_texts(spark, documents):
    rng = random.Random(7)
    rows = [(i, " ".join(rng.choice(STYLES[lang]) for _ in range(rng.choice([4, 12, 60]))), lang) for i in range(400) for lang in STYLES]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs.where("doc_id % 3 != 1"))
    held_out = docs.where("doc_id % 3 = 1").select("doc_id", F.concat("lang", F.lit(":"), "doc_id").alias("key"), "text", "lang")
    got = identify_languages(held_out.select(F.col("key").alias("doc_id"), "text"), model).collect()
    assert sum(r.doc_id[:2] == r.lang_pred for r in got) >= 0.99 * len(got)
    odd = identify_languages(documents, model).collect()
    assert all(0 <= r.score <= 1 for r in odd) and {r.lang_pred for r in odd if r.doc_id in (1, 2, 3)} == {"und"}
    assert {r.lang_pred for r in identify_languages(documents, fit_languages(docs.limit(0))).collect()} == {"und"}


def test_toxicity_of_unseen_texts(spark, documents):
    """Toxic texts hold invented insults; more of them are worse."""
    rng, bad = random.Random(8), ["grobblehead", "snivelwort", "mudgullet", "blatherskunk"]
    rows = []
    for i in range(900):
        words = [rng.choice(STYLES["en"]) for _ in range(rng.choice([10, 60, 200]))]
        worse = 0 if i % 4 else rng.choice([1, 2, 4])
        for w in rng.sample(bad, worse):
            words.insert(rng.randrange(len(words)), w + rng.choice(["", ".", "s"]))
        rows.append((i, " ".join(words), worse))
    docs = spark.createDataFrame(rows, "doc_id long, text string, worse int")
    labels = docs.where("doc_id < 600").select("doc_id", (F.col("worse") > 0).cast("int").alias("toxic"))
    model = fit_severity(docs, labels)
    got = {r.doc_id: r for r in grade_toxicity(docs, model).collect()}
    fresh = [r for r in rows if r[0] >= 600]
    assert sum(got[i].toxic == (worse > 0) for i, _, worse in fresh) >= 0.98 * len(fresh)
    mean = [np.mean([got[i].expected_severity for i, _, worse in fresh if worse == w]) for w in (0, 1, 2, 4)]
    assert mean == sorted(mean) and all(0 <= r.expected_severity <= 3 for r in got.values())
    assert not any(r.toxic for r in grade_toxicity(documents, model).collect())
    assert not any(r.toxic for r in grade_toxicity(documents, fit_severity(docs, labels.limit(0))).collect())


def test_scores_of_texts(spark, documents, odd_texts):
    def tokens(text):
        return [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]

    training = documents.where("doc_id % 4 != 0")
    counts = Counter(w for i, t in odd_texts if i and i % 4 for w in tokens(t))
    total, kinds = sum(counts.values()), len(counts)
    want = []
    for i, t in odd_texts:
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in tokens(t))
        want.append((i, len(tokens(t)), sum(w in counts for w in tokens(t)), total, round(base, 4)))
    got = score_texts(documents, training).collect()
    assert sorted(((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got), key=str) == sorted(want, key=str)
    assert all(r.score < 0 for r in got)
    assert all(r.n_known == 0 and r.score < 0 for r in score_texts(documents, documents.limit(0)).collect())


def test_model_beats_word_counts_on_held_out_texts(spark):
    rng = random.Random(9)
    parts = "ba co di fu ge hi jo ku la me".split()
    rows = [(i, " ".join("".join(rng.choice(parts) for _ in range(rng.choice([1, 2, 4]))) for _ in range(60))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    r = score_texts(docs.where("doc_id >= 150"), docs.where("doc_id < 150")).agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert r.score > r.base


def test_unknown_words_are_scored_by_their_spelling(spark):
    """Made-up words: "zqxjk" is rare beside millions of other symbols, yet what follows its letters is learned."""
    rows = [(i, "some other words stand here " * 1000) for i in range(100)] + [(100 + i, f"zqxjk{i}") for i in range(60)]
    training = spark.createDataFrame(rows, "doc_id long, text string")
    asked = spark.createDataFrame([(1, "zqxjkk"), (2, "zqxjqq"), (3, "here stand"), (4, "ehre dnsta")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_texts(asked, training).collect()}
    assert score[1] > score[2] + 1 and score[3] > score[4] + 1
    alone = {r.doc_id: r.score for i in score for r in score_texts(asked.where(F.col("doc_id") == i), training).collect()}
    assert alone == pytest.approx(score)


def test_vector_groups(spark):
    rng = np.random.default_rng(10)
    rows, centres = [], rng.normal(size=(6, 48))
    for i in range(600):
        near = centres[i % 6] + rng.normal(size=48) * rng.choice([0.05, 0.2, 0.3])
        rows.append((i, [float(x) for x in (near if i % 3 else rng.normal(size=48))], i % 2))
    rows += [(1000 + i, rows[1][1], 1) for i in range(5)] + [(2000, None, 1), (2001, [0.0] * 48, 1), (2002, [1.0, None], 1), (2003, [float("nan")] * 48, 1), (2004, rows[1][1], None), (2005, rows[1][1][:20], 1), (2006, [], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("id", F.lit(1))
    got = {r.vec_id: r for r in vector_groups(vectors).collect()}
    assert len(got) == len(rows)
    usable = {i: (np.array(v), lab) for i, v, lab in rows if i < 2000}
    links = {i: {j for j, (w, b) in usable.items() if i != j and a == b and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93} for i, (v, a) in usable.items()}
    assert all(got[i].n_links <= len(links[i]) for i in links)
    assert sum(got[i].n_links for i in links) >= 0.95 * sum(map(len, links.values())) > 0
    for i in links:
        assert got[got[i].component_id].kept and all(got[j].n_links for j in links[i]) or not got[i].n_links
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(2000, 2007))
    assert vector_groups(vectors.limit(0)).count() == 0


def test_folds_follow_the_id(spark):
    from lectern.llm.jobs import id_remainder

    got = spark.range(50).select(F.col("id").alias("doc_id")).select("doc_id", id_remainder(10).alias("r")).collect()
    assert all(r.r == zlib.crc32(str(r.doc_id).encode()) % 10 for r in got)


def test_vectors_of_one_dimension(spark):
    vectors = spark.createDataFrame([(1, [1.0], 0), (2, [2.0], 0), (3, [-1.0], 0)], "vec_id long, embedding array<double>, label int")
    assert sorted(tuple(r) for r in vector_groups(vectors).collect()) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
