"""Similarity join of documents on the Jaccard similarity of their word shingles.

Prefix filter with adaptive multi-match prefixes. The distinct shingles of a
document are put in one global order, rare ones first. Two documents of similarity
``s`` or more share at least ``l`` shingles among the first ``n - ceil(s n) + l`` of
each, for any ``l``. Every document picks its own ``l``: a longer prefix costs more
postings, but leaves fewer candidates to verify. A pair must share as many prefix
shingles as the smaller ``l`` of the two.

Copies of one shingle set are joined as one class. Large groups of near copies are not
expanded into pairs: their documents are first verified against the most typical document
that shares a prefix shingle with them, and pairs are then formed only between documents
that are not connected yet and whose sketches of all shingles, a few words each, allow the similarity.

Defined cases: NULL and empty texts have no shingles and no links; a text shorter than
a shingle is one shingle; equal texts are one class; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.sizes import small_side
from dimforge.llm.textbytes import WordHasher, document_groups, id_and_text, mix
from dimforge.operators.components import connected_components
from dimforge.plans.runtime import materialize

# Counters of the frequency table that orders shingles, and how many travel in one row. Its size is fixed.
COUNTERS = 1 << 19
BLOCK = 1 << 13
# Bits of the sketch that tells most unlike pairs apart before any text is read.
SKETCH_BITS = 512
# Longest extension of a prefix that is considered.
MOST_MATCHES = 6
# Documents that share a token with more than this many are first compared with the most typical one.
LARGE_GROUP = 8


def shingle_keys(docs: DataFrame, width: int = 5) -> DataFrame:
    """``(doc_id, n_shingles, key_a, key_b)``: the two keys are equal only for equal shingle sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            sizes, keys = [], []
            for _, data, offsets in document_groups(batch):
                for s in hasher.shingles(data, offsets, width):
                    sizes.append(len(s))
                    keys.append((s.sum(dtype=np.uint64), mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)))
            both = np.array(keys, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(both[:, 0].copy()), pa.array(both[:, 1].copy())],
                names=["doc_id", "n_shingles", "key_a", "key_b"],
            )

    return id_and_text(docs).mapInArrow(run, "doc_id bigint, n_shingles bigint, key_a bigint, key_b bigint")


def shingle_counts(docs: DataFrame, width: int = 5) -> np.ndarray:
    """How many documents hold a shingle, in a hashed table of fixed size: an estimate from above."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, table = WordHasher(), np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, data, offsets in document_groups(batch):
                found = [(s % np.uint64(COUNTERS)).astype(np.int64) for s in hasher.shingles(data, offsets, width)]
                if found:
                    table += np.bincount(np.concatenate(found), minlength=COUNTERS)
        if table.any():
            yield from rows({k: table[k * BLOCK : (k + 1) * BLOCK] for k in range(COUNTERS // BLOCK)})

    def rows(blocks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for k, v in blocks.items():
            packed = np.minimum(v, np.iinfo(np.int32).max).astype(np.int32).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([packed], pa.binary())], names=["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                blocks[k] = blocks.get(k, 0) + np.frombuffer(v, np.int32).astype(np.int64)
        yield from rows(blocks)

    schema = "block bigint, counts binary"
    parts = docs.select("text").mapInArrow(count, schema).repartition(COUNTERS // BLOCK, "block").mapInArrow(add, schema)
    table = np.zeros(COUNTERS, np.int32)
    for k, v in parts.collect():  # COUNTERS / BLOCK rows, whatever the input
        table[k * BLOCK : (k + 1) * BLOCK] = np.frombuffer(v, np.int32)
    return table


def prefix_matches(counts: np.ndarray, n: int, base: int) -> int:
    """How many shared shingles to ask for, by the estimated cost of postings read and pairs verified.

    ``counts`` are the frequencies of the shingles of one document in global order.
    A prefix asking for ``l`` matches reads all its postings, and at most one in ``l``
    of them can be left as a candidate, each costing as much as the document is long.
    """
    most = min(MOST_MATCHES, n - base + 1)
    if most <= 1:
        return 1
    postings = np.cumsum(counts[: base + most - 1], dtype=np.float64)[base - 1 :]
    asked = np.arange(1, most + 1)
    return int(np.argmin(postings * (1 + n / 16 / asked)) + 1)


def parity_sketch(shingles: np.ndarray) -> bytes:
    """For each of ``SKETCH_BITS`` hashed places, whether an odd number of shingles falls there.

    Two sketches differ in at most as many bits as the sets differ in shingles.
    """
    places = (mix(shingles) >> np.uint64(32)) % np.uint64(SKETCH_BITS)
    return np.packbits(np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1).tobytes()


def prefixes(docs: DataFrame, counts: np.ndarray, percent: int = 80, width: int = 5) -> DataFrame:
    """``(doc_id, n, matches, tokens, sketch)``: the prefix of each document's shingles in global order, and its sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, table = WordHasher(), counts
        for batch in batches:
            for rows, data, offsets in document_groups(batch):
                sizes, matches, tokens, sketches = [], [], [], []
                for s in hasher.shingles(data, offsets, width):
                    n = len(s)
                    often = table[(s % np.uint64(COUNTERS)).astype(np.int64)]
                    order = np.argsort(often, kind="stable")  # equal counts stay in hash order
                    base = n - (percent * n + 99) // 100 + 1
                    ask = prefix_matches(often[order[: base + MOST_MATCHES]], n, base) if n else 0
                    sizes.append(n)
                    matches.append(ask)
                    sketches.append(parity_sketch(s))
                    tokens.append(s[order[: base + ask - 1]].view(np.int64) if n else np.zeros(0, np.int64))
                ends = np.cumsum([0, *map(len, tokens)]).astype(np.int32)
                flat = np.concatenate(tokens) if tokens else np.zeros(0, np.int64)
                bits = np.frombuffer(b"".join(sketches), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[rows],
                        pa.array(sizes, pa.int32()),
                        pa.array(matches, pa.int32()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                        pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * (SKETCH_BITS // 64), bits),
                    ],
                    names=["doc_id", "n", "matches", "tokens", "sketch"],
                )

    return id_and_text(docs).mapInArrow(run, "doc_id bigint, n int, matches int, tokens array<bigint>, sketch array<bigint>")


def verified(pairs: DataFrame, docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Those of ``pairs(a, b)`` whose shingle sets have at least ``percent`` of their union in common."""
    pairs = materialize(pairs)
    texts = id_and_text(docs)
    seconds = texts.join(small_side(pairs.select(F.col("b").alias("doc_id")).distinct()), "doc_id", "left_semi")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        last: tuple[int | None, np.ndarray] = (None, np.zeros(0, np.uint64))
        for batch in batches:
            left = (s for _, data, offsets in document_groups(batch, "text_a") for s in hasher.shingles(data, offsets, width))
            keep, ids = [], batch.column(1).to_pylist()
            right = batch.column(batch.schema.get_field_index("text_b"))
            for i, x in enumerate(left):
                if last[0] != ids[i]:
                    one = pa.RecordBatch.from_arrays([right[i : i + 1]], names=["text"])
                    last = (ids[i], next(s for _, data, offsets in document_groups(one) for s in hasher.shingles(data, offsets, width)))
                y = last[1]
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = (
        texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
        .join(small_side(pairs), "a")
        .join(seconds.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
    )
    return both.mapInArrow(run, "a bigint, b bigint")


def jaccard_components(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: documents linked, directly or not, by similar shingle sets.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the document itself included.
    """
    docs = id_and_text(docs)
    keys = materialize(shingle_keys(docs, width))
    classes = keys.where("n_shingles > 0").groupBy("n_shingles", "key_a", "key_b").agg(F.min("doc_id").alias("first_id"))
    firsts = materialize(classes.select(F.col("first_id").alias("doc_id")))

    marked = materialize(prefixes(docs, shingle_counts(docs, width), percent, width).join(small_side(firsts), "doc_id", "left_semi"))
    postings = marked.select("doc_id", "n", "matches", F.posexplode("tokens").alias("place", "token"))
    # Most tokens have one holder. They are found by half of the token, which may keep a few of them.
    half = F.shiftright("token", 32).cast("int")
    repeated = postings.groupBy(half.alias("half")).agg(F.count(F.lit(1)).alias("holders")).where("holders > 1").select("half")
    held = materialize(postings.join(repeated, half == F.col("half"), "left_semi"))
    # The most typical document of a token's postings is the one with the fewest rarer shingles.
    low = F.lit(1 << 32)
    tokens = held.groupBy("token").agg(
        F.count(F.lit(1)).alias("holders"), F.min_by("doc_id", F.col("place") * low + F.pmod("doc_id", low)).alias("typical"), F.min("place").alias("typical_place")
    )
    shared = held.join(tokens.where(F.col("holders") > LARGE_GROUP).drop("holders"), "token")

    stars = (
        shared.where("typical <> doc_id")
        .groupBy(F.col("doc_id").alias("a"))
        .agg(F.min_by("typical", F.col("typical_place") * low + F.pmod("typical", low)).alias("b"))
    )
    links = materialize(verified(stars, docs, percent, width))
    known = connected_components(links)

    placed = held.join(known.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "token", "doc_id", "n", "matches", "place", F.coalesce("component", "doc_id").alias("part")
    )
    open_tokens = placed.groupBy("token").agg(F.min("part").alias("low"), F.max("part").alias("high"), (F.count(F.lit(1)) > LARGE_GROUP).alias("large"))
    met = placed.join(open_tokens.where("low < high").select("token", "large"), "token")
    # Only large groups form so many pairs that sketches are worth moving.
    sketched = met.where("large").join(marked.select("doc_id", "sketch"), "doc_id")
    mixed = materialize(met.where("not large").withColumn("sketch", F.lit(None).cast("array<bigint>")).unionByName(sketched).drop("large"))
    x, y = mixed.alias("x"), mixed.alias("y")
    ask = F.least("x.matches", "y.matches")
    # Earlier matches, of which l - 1 count, and what follows this place must reach the overlap the pair needs.
    reach = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place")) + F.least(ask - 1, "x.place", "y.place")
    # Sets as similar as asked for differ in few shingles, and their sketches in no more bits than that.
    apart = sum(F.bit_count(F.col("x.sketch")[k].bitwiseXOR(F.col("y.sketch")[k])) for k in range(SKETCH_BITS // 64))
    pairs = (
        x.join(
            y,
            (F.col("x.token") == F.col("y.token"))
            & (F.col("x.doc_id") < F.col("y.doc_id"))
            & (F.col("x.part") != F.col("y.part"))
            & (F.least("x.n", "y.n") * 100 >= F.greatest("x.n", "y.n") * percent)
            & (reach * (100 + percent) >= (F.col("x.n") + F.col("y.n")) * percent)
            & (F.coalesce(apart, F.lit(0)) * (100 + percent) <= (F.col("x.n") + F.col("y.n")) * (100 - percent)),
        )
        .groupBy(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
        .agg(F.count(F.lit(1)).alias("found"), F.min(ask).alias("ask"))
        .where("found >= ask")
        .select("a", "b")
    )
    more = verified(pairs, docs, percent, width)
    groups = connected_components(links.union(more))

    named = classes.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "n_shingles", "key_a", "key_b", F.coalesce("component", "first_id").alias("component_id")
    )
    return keys.join(named, ["n_shingles", "key_a", "key_b"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
