"""Removes passages that occur more than once, in the same or another document.

Every byte is removed that a string of ``LEAST`` bytes covers which also starts elsewhere.

* Each string of ``LEAST`` bytes names one short part of itself, its anchor: the one with the smallest
  hash. Equal strings name equal anchors, so strings need to be compared only within an anchor's group.
  The strings of one anchor overlap and form one stretch of text.
* Stretches that are equal as a whole are counted and kept once; all their strings repeat.
* What is left differs somewhere. The stretches of each anchor are joined to one text, whose
  Burrows-Wheeler transform is expanded breadth first: extending the boundaries found for common prefixes
  of length l backwards gives those of length l + 1. The expansion stops at ``LEAST``; suffixes not
  separated by then share at least that much.
* Anchors with very many different stretches are not gathered in one task: their strings are counted one by one.

Defined cases: NULL is an empty text; shorter texts than ``LEAST`` bytes lose nothing; in texts that
occur more than once everything is removed; extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.sizes import small_side
from dimforge.llm.textbytes import INVERSE, MULTIPLIER, document_groups, id_and_text, mix
from dimforge.plans.runtime import materialize, scratch_root

LEAST = 400
ANCHOR = 200
# Different stretches of one anchor that one task may gather; about 500 bytes each.
MOST_TOGETHER = 500
# Bytes that are transformed at once, if an anchor does not need more.
BUNDLE_BYTES = 1 << 15

# Anchor and key together identify a stretch by 128 bits.
STRETCH = "doc_id bigint, start bigint, stop bigint, anchor bigint, key bigint"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, in columns: less than half the size of a checkpoint's rows."""
    path = scratch_root(df.sparkSession, "repeats")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Hasher:
    """Hashes of substrings of a text from running sums."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def load(self, data: np.ndarray) -> None:
        n = len(data) + 1
        if len(self.up) < n:
            steps = np.full(max(n, 1 << 20), MULTIPLIER, np.uint64)
            steps[0] = 1
            self.up = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = INVERSE
            self.down = np.cumprod(steps, dtype=np.uint64)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[: n - 1], dtype=np.uint64, out=self.sums[1:])

    def of(self, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.down[start])


def stretches(data: np.ndarray, offsets: np.ndarray, hasher: Hasher, least: int = LEAST, anchor: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """Start and stop of every stretch, the hash of its anchor, and the document it lies in."""
    n = len(data)
    if n < least:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    hasher.load(data)
    parts = hasher.of(slice(0, n - anchor + 1), slice(anchor, n + 1))
    place_bits = np.uint64(max(n.bit_length(), 1))
    low = (parts >> place_bits << place_bits) | np.arange(len(parts), dtype=np.uint64)  # ties go to the first
    width, step = least - anchor + 1, 1
    while step * 2 <= width:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    if width > step:
        low = np.minimum(low[: len(low) - (width - step)], low[width - step :])
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = doc[: n - least + 1] == doc[least - 1 :]
    at = (low & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
    new = np.r_[True, (at[1:] != at[:-1]) | (doc[1 : len(at)] != doc[: len(at) - 1])] if len(at) else np.zeros(0, bool)
    start = np.nonzero(inside & (new | ~np.r_[False, inside[:-1]]))[0]
    last = np.nonzero(inside & np.r_[new[1:] | ~inside[1:], True])[0]
    return start, last + least, parts[at[start]], doc[start]


def all_stretches(docs: DataFrame, least: int, anchor: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for rows, data, offsets in document_groups(batch):
                start, stop, part, doc = stretches(data, offsets, hasher, least, anchor)
                if not len(start):
                    continue
                key = mix(hasher.of(start, stop) ^ (stop - start).astype(np.uint64))
                columns = [ids[rows][doc], start - offsets[doc], stop - offsets[doc], part.view(np.int64), key.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "start", "stop", "anchor", "key"])

    return docs.mapInArrow(run, STRETCH)


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Order of all suffixes, by sorting ever longer prefixes; no two suffixes may be equal."""
    n, bits = len(symbols), int(symbols.max() + 2).bit_length()
    length = max(62 // bits, 1)
    pair = np.zeros(n, np.int64)
    for k in range(length):
        pair <<= bits
        pair[: n - k] += symbols[k:] + 1
    while True:
        order = np.argsort(pair)
        pair = pair[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.r_[0, np.cumsum(pair[1:] != pair[:-1])]
        if rank[order[-1]] == n - 1:
            return order
        pair = rank * (n + 1)
        pair[: n - length] += rank[length:] + 1
        length *= 2


def repeated_starts(texts: list[bytes], least: int = LEAST) -> list[np.ndarray]:
    """For each text, where strings of ``least`` bytes start that also start elsewhere in ``texts``.

    Boundaries between neighbours in suffix order appear by increasing length of the prefix the two have in
    common. A boundary of length l, seen through the transform from each preceding symbol, gives one of length l + 1.
    """
    # Each text ends in a symbol of its own, which keeps matches within texts.
    symbols = np.concatenate([np.r_[np.frombuffer(t, np.uint8).astype(np.int64) + len(texts), k] for k, t in enumerate(texts)])
    n = len(symbols)
    order = suffix_order(symbols)
    before = symbols[order - 1].astype(np.int32)
    letters = np.unique(symbols[symbols >= len(texts)])
    first = np.searchsorted(symbols[order], letters)
    # follow[c, j]: where the suffixes at j and after go when letter c is put before them.
    follow = np.empty((len(letters), n + 1), np.int32)
    for k, letter in enumerate(letters):
        follow[k, 0] = first[k]
        np.cumsum(before == letter, dtype=np.int32, out=follow[k, 1:])
        follow[k, 1:] += first[k]
    apart = np.zeros(n + 1, bool)
    leading = symbols[order]
    apart[0] = apart[n] = True
    apart[1:n] = leading[1:] != leading[:-1]
    border = np.nonzero(apart)[0]
    seen = np.empty(n + 1, np.int32)
    for _ in range(1, least):
        border = follow.take(border, axis=1).ravel()
        border = border[~apart.take(border)]
        if not len(border):
            break
        place = np.arange(len(border), dtype=np.int32)
        seen[border] = place
        border = border[seen[border] == place]  # each once
        apart[border] = True
    together = np.zeros(n, bool)
    together[order] = ~apart[:-1] | ~apart[1:]
    ends = np.cumsum([len(t) + 1 for t in texts])
    return [np.nonzero(together[e - len(t) - 1 : e - 1])[0] for e, t in zip(ends, texts)]


def runs(starts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and stops of the bytes that strings of ``least`` bytes at the sorted ``starts`` cover."""
    cut = np.nonzero(np.diff(starts) > least)[0]
    return starts[np.r_[0, cut + 1]], starts[np.r_[cut, len(starts) - 1]] + least


def differing(docs: DataFrame, wanted: DataFrame, least: int) -> DataFrame:
    """``(doc_id, start, stop)`` of repeated bytes in the ``wanted`` stretches, by expanding each anchor's transform."""
    by_document = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop", "anchor")).alias("wanted"))  # bounded by the text

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, asked in zip(*(c.to_pylist() for c in batch.columns)):
                data = text.encode()
                columns = [doc_id] * len(asked), [w["start"] for w in asked], [w["anchor"] for w in asked], [data[w["start"] : w["stop"]] for w in asked]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], names=["doc_id", "start", "anchor", "data"])

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, int, bytes]] = []
        size = 0

        def solved() -> pa.RecordBatch:
            out = []
            for (doc_id, start, _, _), starts in zip(held, repeated_starts([h[3] for h in held], least)):
                if len(starts):
                    out += [(doc_id, start + int(a), start + int(b)) for a, b in zip(*runs(starts, least))]
            return pa.RecordBatch.from_arrays([pa.array([o[k] for o in out], pa.int64()) for k in range(3)], names=["doc_id", "start", "stop"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= BUNDLE_BYTES and held[-1][2] != row[2]:  # an anchor's stretches stay together
                    yield solved()
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield solved()

    texts = docs.join(by_document, "doc_id").select("doc_id", "text", "wanted").mapInArrow(cut, "doc_id bigint, start bigint, anchor bigint, data binary")
    return texts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(expand, "doc_id bigint, start bigint, stop bigint")


def one_by_one(docs: DataFrame, wanted: DataFrame, least: int) -> DataFrame:
    """The same for anchors with very many stretches: every string of ``least`` bytes is a row and is counted."""
    by_document = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("wanted"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for doc_id, text, asked in zip(*(c.to_pylist() for c in batch.columns)):
                hasher.load(np.frombuffer(text.encode(), np.uint8))
                at = np.concatenate([np.arange(w["start"], w["stop"] - least + 1) for w in asked])
                keys = hasher.of(at, at + least), hasher.of(at + least // 3, at + least)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), doc_id)), pa.array(at), *(pa.array(k.view(np.int64)) for k in keys)], names=["doc_id", "start", "key_a", "key_b"]
                )

    rows = docs.join(by_document, "doc_id").select("doc_id", "text", "wanted").mapInArrow(run, "doc_id bigint, start bigint, key_a bigint, key_b bigint")
    often = rows.groupBy("key_a", "key_b").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return rows.join(often, ["key_a", "key_b"], "left_semi").select("doc_id", "start", (F.col("start") + least).alias("stop"))


def remove_repeats(docs: DataFrame, least: int = LEAST, anchor: int = ANCHOR) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)``: every text without the passages that occur elsewhere."""
    docs = id_and_text(docs).withColumn("text", F.coalesce("text", F.lit("")))
    keyed = docs.select("doc_id", F.octet_length("text").alias("size"), F.xxhash64("text").alias("text_a"), F.xxhash64(F.lit(1), F.reverse("text")).alias("text_b"))
    copies = materialize(keyed.where(F.col("size") >= least).groupBy("size", "text_a", "text_b").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n")))
    single = docs.join(small_side(copies.select("doc_id")), "doc_id", "left_semi")

    found = stored(all_stretches(single, least, anchor))
    kinds = found.groupBy("anchor", "key").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "start", "stop")).alias("one"))
    kinds = stored(kinds)
    whole = found.join(kinds.where("n > 1").select("anchor", "key"), ["anchor", "key"], "left_semi").select("doc_id", "start", "stop")
    groups = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    # One stretch stands for all equal ones: what it shares with a different stretch, they have had removed already.
    rest = stored(kinds.join(groups, "anchor").select("one.doc_id", "one.start", "one.stop", "anchor", "kinds"))
    spans = whole.union(differing(single, rest.where(F.col("kinds") <= MOST_TOGETHER), least))
    if not rest.where(F.col("kinds") > MOST_TOGETHER).isEmpty():
        spans = spans.union(one_by_one(single, rest.where(F.col("kinds") > MOST_TOGETHER), least))
    by_document = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))  # bounded by the text
    repeated = copies.where("n > 1").select("size", "text_a", "text_b", F.lit(True).alias("all"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, everything, covered in zip(*(c.to_pylist() for c in batch.columns)):
                data = (text or "").encode()
                kept, done, removed, n = [], 0, 0, 0
                for span in [{"start": 0, "stop": len(data)}] if everything else sorted(covered or (), key=lambda s: (s["start"], s["stop"])):
                    a, b = span["start"], span["stop"]
                    if a > done or not n:
                        kept.append(data[done:a])
                        n += 1
                    removed += max(b - max(a, done), 0)
                    done = max(done, b)
                out.append((doc_id, len(data), removed, n, b"".join([*kept, data[done:]])))
            types = (pa.int64(),) * 4 + (pa.binary(),)
            yield pa.RecordBatch.from_arrays([pa.array([o[k] for o in out], t) for k, t in enumerate(types)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    everything = keyed.join(repeated, ["size", "text_a", "text_b"]).select("doc_id", "all")
    marks = by_document.join(everything, "doc_id", "full")
    return docs.join(marks, "doc_id", "left").select("doc_id", "text", "all", "spans").mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
