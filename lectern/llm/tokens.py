"""Token ids of whole texts, encoding each distinct word part once per worker.

The tokenizer splits a text into runs of letters, single digits and runs of
symbols before it merges anything, and drops white space. Text may therefore
be cut beforehand wherever it would cut in any case; equal parts then have
equal ids, and a worker keeps those that it has seen.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa

from lectern.llm.words import IS_SPACE, LOWER, Texts, sums

#: Parts that a worker keeps with their ids; further ones are encoded again each time.
KEPT_PARTS = 400_000

_LETTER, _SYMBOL, _DIGIT = 1, 2, 3
_KIND = np.zeros(256, dtype=np.uint8)
for _c in range(33, 127):
    _KIND[_c] = _LETTER if chr(_c).isalpha() else _DIGIT if chr(_c).isdigit() else _SYMBOL
_KIND[ord("'")] = 0  # opens endings such as 's, which stay with it


def _parts(texts: Texts) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Lower-cased parts of the texts, and where each text's parts begin."""
    # A letter before a non-ASCII byte may be composed with it first, so it stays as it is.
    data = np.where(np.append(texts.data[1:] < 0x80, True)[: len(texts.data)], LOWER[texts.data], texts.data)
    kind = _KIND[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)  # accented Latin letters, but for the signs of multiplication and division
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    kind[lead] = kind[lead + 1] = _LETTER
    inside = ~IS_SPACE[data]
    cut = np.ones(len(data) + 1, dtype=bool)
    a, b = kind[:-1], kind[1:]
    cut[1:-1] = ((a != b) & (a > 0) & (b > 0)) | ((a == _DIGIT) & (b == _DIGIT)) | ~inside[:-1] | ~inside[1:]
    cut[texts.offsets] = True
    starts, ends = np.flatnonzero(cut[:-1] & inside), np.flatnonzero(cut[1:] & inside) + 1
    bounds = np.zeros(len(starts) + 1, dtype=np.int64)
    np.cumsum(ends - starts, out=bounds[1:])
    parts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data[inside])])
    return parts.dictionary_encode(), np.searchsorted(starts, texts.offsets)


class TextEncoder:
    """Ids by a lower-casing, space-dropping `tokenizers` file, without added special tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.kept: dict[bytes, bytes] = {}

    def _ids(self, parts: list[bytes]) -> list[bytes]:
        """The ids of each part, 4 bytes each."""
        new = [p for p in parts if p not in self.kept]
        encoded = self.tokenizer.encode_batch_fast([p.decode() for p in new], add_special_tokens=False)
        found = {p: array("I", e.ids).tobytes() for p, e in zip(new, encoded, strict=True)}
        out = [self.kept[p] if p in self.kept else found[p] for p in parts]
        if len(self.kept) < KEPT_PARTS:
            self.kept |= found
        return out

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's ids begin."""
        whole = texts.data.tobytes()
        if any(s in whole for s in self.special):  # found before any other rule, so such texts are not cut
            rows = [whole[a:b].decode() for a, b in zip(texts.offsets[:-1], texts.offsets[1:], strict=True)]
            each = [np.array(self.tokenizer.encode(r, add_special_tokens=False).ids, dtype=np.uint32) for r in rows]
            return np.concatenate([np.zeros(0, np.uint32), *each]), np.cumsum([0, *map(len, each)])
        parts, first = _parts(texts)
        ids = self._ids(parts.dictionary.to_pylist())
        length = np.array([len(x) for x in ids], dtype=np.int64) // 4
        begin = np.cumsum(length) - length
        flat = np.frombuffer(b"".join(ids), dtype=np.uint32)
        codes = parts.indices.to_numpy()
        count = length[codes]
        offsets = np.concatenate([[0], np.cumsum(sums(count, first))])
        step = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
        return flat[np.repeat(begin[codes], count) + step], offsets


@lru_cache(maxsize=4)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each file and worker."""
    return TextEncoder(path)
