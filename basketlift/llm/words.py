"""Words of many documents at once, as numpy arrays over one byte buffer.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return: ``[^\\x20\\x09-\\x0D]+``. All of these are single
bytes in UTF-8, so words can be found in the bytes that Arrow hands over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"
CHUNK_BYTES = 2 << 20
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def word_array(text: Column) -> Column:
    """The words of a text as an array; empty for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def word_count(text: Column) -> Column:
    return F.size(word_array(text)).cast("long")


def word_places(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of one UTF-8 text begins, and where it ends."""
    codes = np.frombuffer(text, np.uint8)
    inside = np.concatenate(([False], (codes != 32) & ((codes < 9) | (codes > 13)), [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each starts (one more entry at
    the end). A null text counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def chunks(batches: Iterator[pa.RecordBatch], column: str, size: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut record batches into slices of about ``size`` bytes of text, so that
    memory does not depend on how Arrow batches were cut. Yields the slice, the
    same as ``text_bytes``."""
    for batch in batches:
        data, at = text_bytes(batch.column(column))
        first = 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
            yield batch.slice(first, last - first), data[at[first] : at[last]], at[first : last + 1] - at[first]
            first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class Words:
    """The words of the texts in one chunk.

    ``data``: the words, each followed by one space; ``starts[i]``: where word i
    begins (one more entry at the end); ``first[d]``: the first word of text d
    (one more entry at the end); ``hashes[i]``: a 64-bit hash of word i.
    """

    _power: tuple[np.ndarray, np.ndarray] = (powers(BASE, 1), powers(BASE_INVERSE, 1))

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        texts = len(offsets) - 1
        padded = np.full(len(data) + texts, 32, np.uint8)  # a space after each text ends its last word
        inside = np.ones(len(padded), bool)
        inside[offsets[1:] + np.arange(texts)] = False
        padded[inside] = data
        if lower:
            padded[(padded >= 65) & (padded <= 90)] += 32
        blank = (padded == 32) | ((padded >= 9) & (padded <= 13))
        ends = blank.copy()
        ends[1:] &= ~blank[:-1]
        ends[:1] = False
        keep = ~blank | ends
        self.data = np.where(blank, np.uint8(32), padded)[keep]
        last = np.flatnonzero(ends[keep])
        self.starts = np.concatenate(([0], last + 1))
        self.first = np.concatenate(([0], np.cumsum(ends)[offsets[1:] + np.arange(texts)])).astype(np.int64)
        self.hashes = self._hash()

    def __len__(self) -> int:
        return len(self.starts) - 1

    def _hash(self) -> np.ndarray:
        n = len(self.data)
        if len(Words._power[0]) <= n:
            Words._power = (powers(BASE, n + 1), powers(BASE_INVERSE, n + 1))
        up, down = Words._power
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(self.data * up[:n], out=total[1:])
        return mix((total[self.starts[1:]] - total[self.starts[:-1]]) * down[self.starts[:-1]])

    def text_of(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def sequence_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * np.uint64(BASE) + hashes[i : i + count]
    return mix(out)
