"""Vectorised word and shingle hashing over the raw UTF-8 bytes of Arrow string columns.

A word is a run of bytes other than space and the control characters 9 to 13,
with A-Z lower-cased. Hashes are 64 bits wide and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MULTIPLIER = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(MULTIPLIER, -1, 1 << 64)

# Documents are handled in groups of about this many bytes, which bounds the working arrays.
GROUP_BYTES = 1 << 20


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text`` of the documents, as a bigint and a string."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offset of each value (one more than rows); NULL is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, starts, data = column.buffers()
    offsets = np.frombuffer(starts, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def groups(offsets: np.ndarray, size: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges holding about ``size`` bytes each; a longer row makes a range of its own."""
    row, n = 0, len(offsets) - 1
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        end = min(max(end, row + 1), n)
        yield row, end
        row = end


class WordHasher:
    """Finds and hashes the words of documents; keeps the powers that the rolling hash needs.

    ``breaks`` are further bytes that part words, such as punctuation.
    """

    def __init__(self, breaks: bytes = b""):
        self._up = self._down = np.ones(1, np.uint64)
        lower = np.arange(256, dtype=np.uint64) + np.uint64(1)
        lower[65:91] = lower[97:123]
        self._lower = lower
        self._space = np.zeros(256, bool)
        self._space[[32, *range(9, 14), *breaks]] = True

    def _powers(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._up) < n:
            n = max(n, GROUP_BYTES + 1)
            steps = np.full(n, MULTIPLIER, np.uint64)
            steps[0] = 1
            self._up = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = INVERSE
            self._down = np.cumprod(steps, dtype=np.uint64)
        return self._up, self._down

    def lower(self, data: np.ndarray) -> np.ndarray:
        """The bytes with A-Z lower-cased."""
        return (self._lower[data] - np.uint64(1)).astype(np.uint8)

    def spans(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word."""
        inside = ~self._space[data]
        first = np.zeros(len(data) + 1, bool)
        first[offsets] = True  # a document border also ends a word
        starts = np.nonzero(inside & (first[:-1] | ~np.r_[False, inside[:-1]]))[0]
        ends = np.nonzero(inside & (first[1:] | ~np.r_[inside[1:], False]))[0] + 1
        return starts, ends

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every word, and for each document the index of its first word (one more than documents)."""
        if not len(data):
            return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
        return self.hash_spans(data, offsets, *self.spans(data, offsets))

    def hash_spans(self, data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for words whose places are known."""
        n = len(data)
        up, down = self._powers(n)
        sums = np.cumsum(self._lower[data] * up[:n], dtype=np.uint64)
        before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
        hashes = (sums[ends - 1] - before) * down[starts] + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        return mix(hashes), np.searchsorted(starts, offsets)

    def shingles(self, data: np.ndarray, offsets: np.ndarray, width: int = 5) -> Iterator[np.ndarray]:
        """Sorted distinct hashes of each document's runs of ``width`` words.

        A document with fewer words has its whole sequence as its only run, one without words has none.
        """
        words, first = self.words(data, offsets)
        rolled = np.zeros(max(len(words) - width + 1, 0), np.uint64)
        for k in range(width):
            rolled = mix(rolled + words[k : k + len(rolled)] + np.uint64(k + 1))
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= width:
                yield np.unique(rolled[a : b - width + 1])
            elif b > a:
                h = np.array([b - a], np.uint64) * np.uint64(0xA0761D6478BD642F)
                for w in words[a:b]:
                    h = mix(h + w)
                yield h
            else:
                yield np.zeros(0, np.uint64)


def document_groups(batch: pa.RecordBatch, text: str = "text") -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """The batch in groups of bounded size: rows, bytes of their texts, offsets."""
    data, offsets = utf8(batch.column(batch.schema.get_field_index(text)))
    for a, b in groups(offsets):
        yield slice(a, b), data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
