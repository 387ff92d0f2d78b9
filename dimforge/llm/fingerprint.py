"""Order-sensitive fingerprints of texts: texts at a small edit distance share many of their parts.

An order MinHash. Runs of ``WIDTH`` words are numbered by occurrence, so that a repeated run
counts as often as it occurs, and hashed. The hash values are dealt into ``PARTS`` ranges. In each
range the two smallest are selected, put back in text order and hashed together: a part
survives only if both runs are still there and in the same order.

Everything is built from column functions and stays in the JVM.

Defined cases: NULL is an empty text; empty texts have a fingerprint and are equal to each other;
texts with hardly any spaces are read by character; the text after the last one is the first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.operators.ordering import assign_surrogate_keys
from dimforge.plans.runtime import materialize

WIDTH = 3
# A power of two: the leading bits of a hash name its part.
PARTS = 32
# A packed number holds 40 bits of a hash above 24 bits of the place in the text.
PLACE_BITS = 24
# Ids per task when documents are numbered.
IDS_PER_RANGE = 1 << 14


def _packed(value: Column, place: Column) -> Column:
    low = F.lit((1 << PLACE_BITS) - 1)
    return value.bitwiseAND(F.bitwise_not(low.cast("bigint"))).bitwiseOR(place.cast("bigint").bitwiseAND(low.cast("bigint")))


def _value(packed: Column) -> Column:
    return F.shiftright(packed, PLACE_BITS)


def _indices(n: Column) -> Column:
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def with_fingerprint(df: DataFrame, text: str, out: str) -> DataFrame:
    """``df`` with the parts of the fingerprint of column ``text``, an array of strings, in column ``out``."""
    keep = [c for c in df.columns if c != out]
    words = F.split(text, " ", -1)
    by_character = F.size(words) * 64 < F.length(text)
    df = df.withColumn("__words", F.when(by_character, F.split(text, "", -1)).otherwise(words))
    # Hash every run of words; a text shorter than a run is one run.
    df = df.withColumn(
        "__runs",
        F.sort_array(
            F.transform(
                F.sequence(F.lit(0), F.greatest(F.size("__words") - WIDTH, F.lit(0))),
                lambda i: _packed(F.xxhash64(*[F.get("__words", i + k) for k in range(WIDTH)]), i),
            )
        ),
    )
    runs = F.col("__runs")
    # Equal runs are neighbours now. All but the first of them are few, and get their number from their own neighbours.
    again = F.filter(_indices(F.size(runs)), lambda i: (i > 0) & (_value(F.get(runs, i)) == _value(F.get(runs, i - 1))))
    df = df.withColumn("__again", again)
    starts = F.filter(_indices(F.size("__again")), lambda j: (j == 0) | (F.get("__again", j) != F.get("__again", j - 1) + 1) | (_value(F.get(runs, F.get("__again", j))) != _value(F.get(runs, F.get("__again", j - 1)))))
    df = df.withColumn("__starts", starts)

    def numbered(j: Column) -> Column:
        # Entries of __again from one start to the next belong to one run of words, with numbers 1, 2, ...
        first = F.get("__starts", j)
        last = F.coalesce(F.get("__starts", j + 1), F.size("__again")) - 1
        return F.transform(F.sequence(first, last), lambda i: _packed(F.xxhash64(_value(F.get(runs, F.get("__again", i))), i - first + 1), F.get(runs, F.get("__again", i))))

    fresh = F.filter(runs, lambda x, i: (i == 0) | (_value(x) != _value(F.get(runs, i - 1))))
    df = df.withColumn(
        "__order",
        F.sort_array(
            F.concat(
                F.transform(fresh, lambda x: _packed(F.xxhash64(_value(x), F.lit(0)), x)),
                F.flatten(F.transform(_indices(F.size("__starts")), numbered)),
            )
        ),
    )
    order, part_bits = F.col("__order"), 64 - PARTS.bit_length() + 1
    place = lambda x: x.bitwiseAND(F.lit((1 << PLACE_BITS) - 1).cast("bigint"))
    part = lambda x: F.shiftright(x, part_bits)

    def selected(i: Column) -> Column:
        a, b = F.get(order, i), F.get(order, i + 1)
        alone = b.isNull() | (part(a) != part(b))
        pair = F.when(alone, F.xxhash64(_value(a))).when(place(a) < place(b), F.xxhash64(_value(a), _value(b))).otherwise(F.xxhash64(_value(b), _value(a)))
        return F.concat(F.hex(part(a) + PARTS // 2), F.lit("-"), F.substring(F.lpad(F.hex(pair), 16, "0"), 9, 8))

    smallest = F.filter(_indices(F.size(order)), lambda i: (i == 0) | (part(F.get(order, i)) != part(F.get(order, i - 1))))
    return df.withColumn("__smallest", smallest).select(*keep, F.transform("__smallest", selected).alias(out))


def likeness(a: str, b: str) -> Column:
    """Share of parts that two fingerprints have in common, 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.greatest(F.size(a), F.size(b))


def followed(docs: DataFrame) -> DataFrame:
    """``(doc_id, next_id, quarter)``: the next document by id and a quarter of the length of the text."""
    lengths = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.floor(F.length(F.coalesce("text", F.lit(""))) / 4).cast("int").alias("quarter"))
    placed = materialize(assign_surrogate_keys(lengths, ["doc_id", "quarter"], "place", range_width=IDS_PER_RANGE))
    n = placed.count()
    after = placed.select((F.when(F.col("place") == 1, F.lit(n)).otherwise(F.col("place") - 1)).alias("place"), F.col("doc_id").alias("next_id"))
    return placed.join(after, "place").select("doc_id", "next_id", "quarter")


def edited_texts(docs: DataFrame) -> DataFrame:
    """``(doc_id, next_id, text, edited)``: the last quarter of each text replaced by the start of the next document's."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    pairs = materialize(followed(docs))
    heads = texts.join(pairs.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("for_id"), "quarter"), "doc_id").select(
        F.col("for_id").alias("doc_id"), F.col("doc_id").alias("next_id"), "quarter", F.expr("substring(text, 1, quarter)").alias("head")
    )
    kept = F.expr("substring(text, 1, length(text) - quarter)")
    return texts.join(heads, "doc_id").select("doc_id", "next_id", "text", F.concat(kept, "head").alias("edited"))


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited form, with their likeness and that to the next document's."""
    both = with_fingerprint(with_fingerprint(edited_texts(docs), "text", "parts"), "edited", "edited_parts")
    rows = materialize(
        both.select("doc_id", "next_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "parts", "edited_parts")
    )
    following = rows.select(F.col("doc_id").alias("next_id"), F.col("parts").alias("next_parts"))
    return rows.join(following, "next_id").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        F.array_join("parts", " ").alias("fingerprint"),
        F.array_join("edited_parts", " ").alias("edited_fingerprint"),
        likeness("parts", "edited_parts").alias("near_edited"),
        likeness("parts", "next_parts").alias("near_next"),
    )
