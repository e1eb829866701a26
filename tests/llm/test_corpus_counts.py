"""Token alignment, repeated word windows and sharded k-means, against plain versions of them."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np

from lectern.llm import alignment, windows
from lectern.llm.alignment import align_tokens
from lectern.llm.centroids import cluster_vectors
from lectern.llm.windows import remove_repeated_windows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def spans_of(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return list(zip([0, *ends[:-1]], ends, strict=True)) if tokens else []


def plain_alignment(rows, a_file: str, b_file: str) -> list[tuple]:
    """Whole texts encoded at once, every link listed, all pairs counted in memory."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file)
    a.encode_special_tokens = True
    alphabet = alignment._byte_alphabet()
    found, count = [], Counter()
    for doc, text in rows:
        whole = f" {text}".encode() if text else b""
        a_ids, b_ids = (a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        a_bytes = [bytes(alphabet[c] for c in a.id_to_token(i)) for i in a_ids]
        b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            a_ids, b_ids, a_bytes, b_bytes = [], [], [], []
        x, y = spans_of(a_bytes), spans_of(b_bytes)
        links, groups, start, low = [], [], 0, 0
        for i, (begin, end) in enumerate(x):
            low = next(j for j in range(low, len(y)) if y[j][1] > begin)
            j = low
            while j < len(y) and y[j][0] < end:
                links.append((a_ids[i], b_ids[j]))
                j += 1
        i = j = 0
        for stop in sorted({e for _, e in x} & {e for _, e in y}):
            sides = []
            for ids, spans, k in ((a_ids, x, i), (b_ids, y, j)):
                side = []
                while k < len(spans) and start <= spans[k][0] < stop:
                    side.append(str(ids[k]))
                    k += 1
                sides.append(",".join(side))
                i, j = (k, j) if ids is a_ids else (i, k)
            groups.append("|".join(sides))
            start = stop
        count.update(set(links))
        found.append((doc, a_ids, b_ids, groups, links))
    best: dict[int, int] = {}
    for (i, _), n in count.items():
        best[i] = max(best.get(i, 0), n)
    return sorted(
        (
            (d, len(x), len(y), len(g), len(p), sum(count[q] == best[q[0]] for q in p), sum(count[q] for q in p), hashlib.sha256(";".join(g).encode()).hexdigest() if g else "")
            for d, x, y, g, p in found
        ),
        key=repr,
    )


def test_alignment_equals_plain_version(spark, documents, odd_texts, tokenizers, monkeypatch):
    a_file, b_file = (os.path.join(tokenizers, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    more = ["a▁b", "<|endoftext|> <s> </s> <0x0A>  don't 1234 \x00 \t q ", "  two\n\n lines  ", "x" * 3000, "é T̈    b 　", "the cat", "the cat sat"]
    rows = odd_texts + [(100 + i, t) for i, t in enumerate(more)]
    docs = documents.select("doc_id", "text", "kept").unionByName(spark.createDataFrame(rows[len(odd_texts) :], "doc_id long, text string"), allowMissingColumns=True)
    expected = plain_alignment(rows, a_file, b_file)
    assert sorted(map(tuple, align_tokens(docs, a_file, b_file).collect()), key=repr) == expected
    # Small portions and merges of few runs take more steps to the same counts.
    monkeypatch.setattr(alignment, "PORTION", 3000)
    monkeypatch.setattr(alignment, "FAN_IN", 2)
    assert sorted(map(tuple, align_tokens(docs.repartition(5), a_file, b_file).collect()), key=repr) == expected
    assert align_tokens(docs.limit(0), a_file, b_file).collect() == []


def plain_windows(rows, length: int) -> list[tuple]:
    """The same by a dictionary of all windows."""
    read = [(1 << 70 if i is None else i, WORD.findall(t or "")) for i, t in rows]
    first: dict[tuple, int] = {}
    for doc, words in read:
        for k in range(len(words) - length + 1):
            window = tuple(words[k : k + length])
            first[window] = min(first.get(window, doc), doc)
    out = []
    for (doc, words), (i, _) in zip(read, rows, strict=True):
        gone = {k + j for k in range(len(words) - length + 1) if first[tuple(words[k : k + length])] < doc for j in range(length)}
        starts, stops = ([k for k in sorted(gone) if k + step not in gone] for step in (-1, 1))
        out.append((i, len(words), tuple((a, b + 1) for a, b in zip(starts, stops, strict=True)), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out, key=repr)


def test_repeated_windows_equal_plain_version(spark, documents, odd_texts, monkeypatch):
    def found(docs, length):
        return sorted(((r.doc_id, r.n_words, tuple(map(tuple, r.removed)), r.kept) for r in remove_repeated_windows(docs, length).collect()), key=repr)

    assert found(documents, 13) == plain_windows(odd_texts, 13)
    assert {"lang", "source", "part"} < set(remove_repeated_windows(documents).columns)
    rng = random.Random(1)
    rows = [(rng.choice([None, i, i, 7]), rng.choice([None, "", *[" ".join(rng.choices("a b c d é".split(), k=rng.randrange(60)))] * 9])) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(docs.repartition(1), 4) == plain_windows(rows, 4)
    monkeypatch.setattr(windows, "_SLICE", 300)  # many portions a task, and many ranges
    monkeypatch.setattr(windows, "PORTION", 700)
    monkeypatch.setattr(windows, "RANGE", 500)
    assert found(docs.repartition(2), 4) == plain_windows(rows, 4)
    assert found(docs.limit(0), 4) == []


def test_sharded_centroids_equal_plain_lloyd(spark):
    rng = np.random.default_rng(4)
    vectors = [(i if i != 40 else None, rng.normal(size=10).astype(np.float32).tolist()) for i in range(90)]
    vectors += [vectors[3], (3, vectors[4][1])]  # a repeated row and a repeated id
    odd = [(200, None), (201, [1.0] * 9), (202, [None] + [1.0] * 9), (203, [float("nan")] * 10), (204, [1e30] * 10)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, vector array<float>").repartition(3)
    found, centroids = cluster_vectors(table, k=5, dim=10, rounds=3, width=4)

    x = np.floor(64 * np.array([v for _, v in vectors])).astype(int)
    order = sorted(range(len(vectors)), key=lambda i: (vectors[i][0] is None, hashlib.sha256(f"1:{vectors[i][0]}".encode()).hexdigest(), vectors[i][1]))
    c = x[order[:5]]
    for _ in range(3):
        nearest = ((x[:, None] - c) ** 2).sum(axis=2).argmin(axis=1)
        c = np.array([x[nearest == i].sum(axis=0) // (nearest == i).sum() if (nearest == i).any() else c[i] for i in range(5)])
    distance = ((x[:, None] - c) ** 2).sum(axis=2)
    expected = [(i, int(d.argmin()), int(d.min())) for (i, _), d in zip(vectors, distance, strict=True)]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    assert np.array_equal(centroids, c)
    few, centroids = cluster_vectors(table.where("vec_id < 2"), k=5, dim=10, rounds=1)
    assert few.count() == 2 and len(centroids) == 2
    assert cluster_vectors(table.limit(0), k=5, dim=10, rounds=1)[0].collect() == []
