"""Operators on single documents and on strings that documents share, against plain versions of them."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lectern.llm import substrings
from lectern.llm.repetition import keep_varied, repeats, repetition_rules
from lectern.llm.simhash import keep_one_of_each, near_links, simhash_groups
from lectern.llm.substrings import remove_repeated
from lectern.llm.suffixes import Prefixes, repeated_starts, sort_suffixes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def groups_of(values: dict, near) -> dict:
    """Smallest key that each key reaches over pairs of near values."""
    root = {k: k for k in values}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in values:
        for b in values:
            if a < b and near(values[a], values[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {k: find(k) for k in values}


def test_repeats_match_all_pairs_of_suffixes():
    rng = random.Random(1)
    for _ in range(150):
        docs = [[rng.choice("abc") for _ in range(rng.choice([0, 1, 2, 3, 9, 20]))] for _ in range(4)]
        codes = np.array([ord(c) for d in docs for c in d], dtype=np.int64)
        offsets = np.cumsum([0] + [len(d) for d in docs])
        longest, triple = repeats(codes, offsets)
        for doc, a, b in zip(docs, offsets[:-1], offsets[1:], strict=True):
            best = [max((next((k for k in range(len(doc)) if max(i, j) + k >= len(doc) or doc[i + k] != doc[j + k]), 0) for j in range(len(doc)) if j != i), default=0) for i in range(len(doc))]
            assert longest[a:b].tolist() == [x if x > 1 else 0 for x in best]
            assert triple[a:b].tolist() == [x > 2 for x in best]


def test_repetition_measures(documents, odd_texts):
    got = {(r.doc_id, r.n_words): r for r in repetition_rules(documents).collect()}
    for i, text in odd_texts:
        words = WORD.findall(text or "")
        r = got[i, len(words)]
        windows = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        inside = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (r.word_chars, r.n_repeat_words, r.n_dup_lines) == (sum(map(len, words)), len(inside), len(lines) - len(set(lines)))
        assert r.n_symbols == sum((text or "").count(c) for c in "#*$%&|<>")
        assert r.base_failed == (len(words) < 50 or 100 * len(inside) > 50 * len(words))
        assert not (r.kept and r.base_failed)
    assert got[5, 120].kept and not got[11, 120].kept


def test_long_repeat_is_rejected(spark):
    fresh, again = (" ".join(f"{p}{i}" for i in range(400)) for p in "ab")
    passage = " ".join(f"p{i}" for i in range(110))
    docs = spark.createDataFrame([(1, f"{fresh} {passage} {again} {passage}"), (2, f"{fresh} {passage} {again}")], "doc_id long, text string")
    got = {r.doc_id: r for r in repetition_rules(docs).collect()}
    assert (got[1].longest_repeat, got[1].repeat_covered, got[1].base_failed, got[1].kept) == (110, 220, False, False)
    assert got[2].kept and [r.doc_id for r in keep_varied(docs).collect()] == [2]


def test_kept_documents_keep_their_columns(documents):
    kept = keep_varied(documents)
    assert kept.schema == documents.schema
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(r.doc_id) for r in repetition_rules(documents).where("kept").collect())


def fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(documents, odd_texts):
    want = {i: fingerprint(t) for i, t in odd_texts if i is not None}
    roots = groups_of(want, lambda a, b: (a ^ b).bit_count() <= 2)
    rows = simhash_groups(documents).collect()
    assert len(rows) == len(odd_texts)
    for r in rows:
        if r.doc_id is not None:
            assert (r.fingerprint, r.component_id) == (format(want[r.doc_id], "016x"), roots[r.doc_id])


def test_every_near_fingerprint_is_reached(spark):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(12)] + [0, (1 << 64) - 1]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for c in centres for _ in range(15)}
    signed = [p - (1 << 64) * (p >> 63) for p in sorted(prints)]
    links = near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    unsigned = {(r.a % (1 << 64), r.b % (1 << 64)) for r in links}
    assert all((a ^ b).bit_count() <= 2 for a, b in unsigned)
    values = {p: p for p in prints}
    linked = groups_of(values, lambda a, b: (a, b) in unsigned or (b, a) in unsigned)
    assert linked == groups_of(values, lambda a, b: (a ^ b).bit_count() <= 2)
    with pytest.raises(ValueError):
        near_links(spark.createDataFrame([(1,)], "fingerprint long"), 3)


def test_one_document_of_each_group_stays(documents):
    kept = keep_one_of_each(documents)
    assert kept.columns == documents.columns
    ids = sorted(-1 if r.doc_id is None else r.doc_id for r in kept.collect())
    assert ids == [-1, 1, 4, 5, 7, 8, 9, 10, 11, 12]


def test_rows_that_share_an_id_are_told_apart(spark):
    a, b = "one two three four five six", "seven eight nine ten eleven twelve"
    docs = spark.createDataFrame([(5, a), (5, b), (3, b), (None, a), (None, "quite another text stands here now")], "doc_id long, text string")
    kept = {(r.doc_id, r.text) for r in keep_one_of_each(docs).collect()}
    assert kept == {(5, a), (3, b), (None, "quite another text stands here now")}


def test_suffix_sort_matches_sorted_strings():
    rng = random.Random(3)
    for _ in range(100):
        data = bytes(rng.choice(b"ab") for _ in range(60))
        limit, n = rng.choice([1, 3, 8, 13]), rng.randint(0, 40)
        start = np.array([rng.randint(0, 60 - limit) for _ in range(n)], dtype=np.int64)
        group = np.array(sorted(rng.randint(0, 3) for _ in range(n)), dtype=np.int64)
        text = Prefixes(np.frombuffer(data, np.uint8))
        keys = [(group[i], data[start[i] : start[i] + limit]) for i in range(n)]
        assert sort_suffixes(text, start, group, limit).tolist() == sorted(range(n), key=lambda i: (keys[i], i))
        assert repeated_starts(text, start, group, limit).tolist() == [Counter(keys)[k] > 1 for k in keys]


def removed_from(texts: list[str | None], length: int) -> list[tuple[int, int, str]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, dtype=bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        runs = sum(1 for i in range(len(d)) if gone[i] and (i == 0 or not gone[i - 1]))
        kept = bytes(x for x, g in zip(d, gone, strict=False) if not g)
        out.append((len(d), runs, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("gathered", [20_000, 1])
def test_repeated_strings_go(documents, odd_texts, monkeypatch, gathered):
    monkeypatch.setattr(substrings, "GATHERED", gathered)  # 1: strings of every shared core are counted apart
    found = remove_repeated(documents).select("doc_id", "n_bytes", F.size("removed").alias("runs"), F.sha2("kept", 256).alias("sum"))
    want = [(i, *x) for (i, _), x in zip(odd_texts, removed_from([t for _, t in odd_texts], 200), strict=True)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)


def test_whole_characters_go(spark):
    shared = "ä" * 150
    docs = spark.createDataFrame([(1, "é" + shared + "é"), (2, "è" + shared + "è"), (3, "plain")], "doc_id long, text string")
    kept = {r.doc_id: bytes(r.kept).decode() for r in remove_repeated(docs, characters=True).collect()}
    assert kept[3] == "plain" and set(kept[1]) <= set("é") and set(kept[2]) <= set("è")
