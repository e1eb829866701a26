"""Small made-up documents that every operator has to handle."""

from __future__ import annotations

import os

import pytest

WORDS = "the old river runs past a quiet mill where seven grey herons wait for fish near wet stones under tall dark trees in autumn rain".split()


def prose(seed: int, n: int) -> str:
    """`n` words in an order that `seed` fixes."""
    out, state = [], seed * 7919 + 13
    for _ in range(n):
        state = (state * 1103515245 + 12345) % (1 << 31)
        out.append(WORDS[(state >> 12) % len(WORDS)] + ("" if state >> 20 & 3 else str(state >> 24)))
    return " ".join(out)


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    """(doc_id, text): null, empty, blank, one word, very long, copies, non-ASCII, and a repeated row."""
    shared = prose(99, 60)
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, "word"),
        (5, prose(1, 120)),
        (6, prose(1, 120)),
        (7, prose(2, 9000)),
        (8, f"{prose(3, 70)} {shared} {prose(4, 70)}"),
        (9, f"{shared}\n{prose(5, 80)}"),
        (10, "Ünïcödé ßtraße 漢字かな交じり文 🙂 " * 20),
        (11, "same line here\n" * 40),
        (12, prose(6, 55).upper()),
        (12, prose(6, 55).upper()),
        (None, prose(7, 60)),
    ]


@pytest.fixture(scope="session")
def documents(spark, odd_texts):
    """The same with null and clashing columns."""
    rows = [(i, t, None, "b" if i and i % 3 else None, 0, "x", 1, "y") for i, t in odd_texts]
    schema = "doc_id long, text string, lang string, source string, n_chars long, kept string, id long, `part` string"
    return spark.createDataFrame(rows, schema).repartition(3)


@pytest.fixture(scope="session")
def tokenizers() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of vocabulary files")
    return folder
