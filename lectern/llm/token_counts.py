"""Token counts of whole documents, huge ones in overlapping chunks.

Neighbouring chunks of a long text are encoded with an overlap, and joined at
a place where both have a token boundary that is proven stable: a letter
before a space. No piece of the vocabulary holds a space after another
character (checked when the file is loaded), so no merge, and no token, can
ever cross such a place, and what stands on one side doesn't change the other.
Where an overlap has no such place, it is widened until it has one or the
text ends.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lectern.llm.words import slices

SPACE_PIECE = "▁"


class ChunkedCounter:
    """Counts the tokens of a `sentencepiece` model file, without begin or end tokens."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        self.stable = not any(SPACE_PIECE in p.lstrip(SPACE_PIECE) for p in pieces)

    def bounds(self, text: str, start: int, stop: int) -> list[int]:
        """Where the tokens of text[start:stop] begin, as places in the text; `start` is 0 or at a space."""
        # The model puts a space before each text, which here stands for the one at `start`.
        skip = start + (start > 0)
        found = self.model.encode(text[skip:stop], return_type="offset_mapping")["offsets"]
        return [skip + begin for begin, _ in found]

    def long(self, text: str, chunk: int, overlap: int) -> int:
        """Tokens of one text, encoding about `chunk` characters at a time."""
        total, start = 0, 0
        while start + chunk < len(text):
            stop, width = start + chunk, overlap
            while True:
                left = self.bounds(text, start, stop + width)
                common = next((i for i in left if stop <= i < len(text) - 1 and text[i] == " " and text[i - 1] not in (" ", SPACE_PIECE)), None)
                if common is not None or stop + width >= len(text):
                    break
                width *= 2
            if common is None:  # the last chunk reached the end of the text
                return total + len(left)
            total += bisect_left(left, common)
            start = common
        return total + len(self.bounds(text, start, len(text)))

    def count(self, texts: list[str], chunk: int, overlap: int) -> list[int]:
        whole = [i for i, t in enumerate(texts) if len(t) <= chunk or not self.stable]
        out = [0] * len(texts)
        for i, ids in zip(whole, self.model.encode([texts[i] for i in whole], num_threads=1, return_type="numpy"), strict=True):
            out[i] = len(ids)
        for i in set(range(len(texts))).difference(whole):
            out[i] = self.long(texts[i], chunk, overlap)
        return out


@lru_cache(maxsize=4)
def chunked_counter(path: str) -> ChunkedCounter:
    """One counter for each file and worker."""
    return ChunkedCounter(path)


def token_counts(docs: DataFrame, model: str, limit: int = 4096, chunk: int = 1 << 16, overlap: int = 256) -> DataFrame:
    """Count the UTF-8 bytes and tokens of every document.

    Returns doc_id, n_bytes, n_tokens and over_limit (n_tokens > limit), one
    row for each input row; null text counts as empty and has no tokens.
    Texts of over `chunk` characters are encoded in chunks that overlap by
    `overlap` characters or more. Other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = chunked_counter(model)
        for batch in slices(batches, limit=1 << 21):
            texts = pc.fill_null(batch.column("text"), "")
            tokens = pa.array(counter.count(texts.to_pylist(), chunk, overlap), pa.int64())
            size = pc.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), size, tokens, pc.greater(tokens, limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("over_limit", T.BooleanType())])
    return docs.select("doc_id", "text").mapInArrow(count, schema)
