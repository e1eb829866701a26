"""Text column expressions: cleaning, sentence splitting, chunk assembly, years.

Everything here is a native Spark column expression, so it stays inside the
JVM and whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters Python's str.split()/str.strip() treat as whitespace, as a
# Java regex character class: U+0009-000D, 001C-0020, 0085, 00A0, 1680,
# 2000-200A, 2028, 2029, 202F, 205F, 3000.
WS = r"[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
NOT_WS = r"[^\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

# Line boundaries of Python's str.splitlines(): CR LF as one break, then
# U+000A-000D, 001C-001E, 0085, 2028, 2029.
LINE_BREAK = r"\r\n|[\n\x{0b}\x{0c}\r\x{1c}-\x{1e}\x{85}\x{2028}\x{2029}]"

# A sentence ends at '.', '!' or '?' followed by a space (after cleaning).
SENTENCE_BREAK = r"(?<=[.!?]) "


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Null becomes ''; each run of whitespace becomes one space; ends trimmed.

    Collapsing first means the only whitespace left at the ends is a single
    space, which Spark's trim removes. The result is idempotent.
    """
    return F.trim(F.regexp_replace(F.coalesce(_col(c), F.lit("")), WS + "+", " "))


def strip_ws(c) -> Column:
    """Remove whitespace from both ends, keeping inner runs as they are."""
    return F.regexp_replace(_col(c), "^" + WS + "+|" + WS + "+$", "")


def has_text(c) -> Column:
    """True when the text holds a character that is not whitespace (null is False)."""
    return F.coalesce(_col(c).rlike(NOT_WS), F.lit(False))


def normalize_key(c) -> Column:
    """Lower-cased, whitespace-collapsed, trimmed text, for grouping repeats."""
    return F.lower(F.trim(F.regexp_replace(_col(c), WS + "+", " ")))


def split_sentences(cleaned, longer_than: int = 20) -> Column:
    """Sentences of an already cleaned text that are longer than `longer_than`.

    Splits at each space that directly follows '.', '!' or '?', keeping the
    mark. Abbreviations such as 'e.g.' split too; a mark with no following
    space does not. Lengths count code points.
    """
    return F.filter(F.split(_col(cleaned), SENTENCE_BREAK), lambda s: F.length(s) > longer_than)


def chunk_texts(sentences, min_sentences: int = 2) -> Column:
    """Non-overlapping pairs of sentences joined by one space; an odd last one stands alone.

    A text with fewer than `min_sentences` kept sentences gives an empty
    array. The sentence array is only ever the source of `filter`, never
    referenced inside a lambda body, so Spark evaluates it per row, not
    once per element. Pass a column that is already materialized (see
    `operators.papers.chunk_documents`).
    """
    s = _col(sentences)
    evens = F.filter(s, lambda x, i: i % 2 == 0)
    odds = F.filter(s, lambda x, i: i % 2 == 1)
    pairs = F.zip_with(evens, odds, lambda a, b: F.when(b.isNull(), a).otherwise(F.concat(a, F.lit(" "), b)))
    return F.when(F.size(s) >= min_sentences, pairs).otherwise(F.array().cast("array<string>"))


def year_of(c) -> Column:
    """Text before the first '-' of a date, unvalidated; 'unknown' if null or empty."""
    d = _col(c)
    return F.when(F.coalesce(d, F.lit("")) == "", F.lit("unknown")).otherwise(F.substring_index(d, "-", 1))


def truncate_text(c, max_chars: int) -> Column:
    """Cut at `max_chars` code points, even mid-word, and append '...' when cut."""
    t = _col(c)
    return F.when(F.length(t) > max_chars, F.concat(F.substring(t, 1, max_chars), F.lit("..."))).otherwise(t)


def contains_text(c, value: str) -> Column:
    """Literal, case-sensitive substring test; null never matches."""
    return F.coalesce(_col(c).contains(value), F.lit(False))
