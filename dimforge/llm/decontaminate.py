"""Finds benchmark questions in documents, also when their numbers, names or units were changed.

Words are made canonical: numbers, names (capitalised words within a sentence) and units after a
number become typed placeholders, the rest is lower-cased without punctuation. Windows of
``WIDTH`` canonical words of every document are joined by hash with those of the benchmark. Where
a shared window has placeholders, their fillings are compared: one filling in the question must
stand for one filling in the document, else the window is a chance likeness of form.

Everything is built from column functions and stays in the JVM.

Defined cases: NULL and empty texts match nothing; questions shorter than a window are one window
of their own length; repeated benchmark rows count once per ``item_id``; extra columns are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.llm.sizes import small_side
from dimforge.plans.runtime import materialize

WIDTH = 8
# Share of a question's placeholders that must stand for one filling each.
CONSISTENT = 0.5
UNITS = ["%", "$", "€", "£", "kg", "g", "mg", "lb", "km", "m", "cm", "mm", "mi", "ft", "in", "l", "ml", "s", "min", "h", "hours", "days", "years", "dollars", "euros", "percent", "miles", "meters", "kilograms"]
PUNCTUATION = ".,;:!?()[]{}\"'«»“”„"
ENDS = [".", "!", "?", ":"]


def with_words(df: DataFrame) -> DataFrame:
    """Add ``words`` (as written, without punctuation) and ``forms`` (canonical) of column ``text``."""
    df = df.withColumn("__raw", F.split(F.trim(F.translate("text", "\t\n\x0b\f\r", "     ")), " +"))
    df = df.withColumn("words", F.filter(F.transform("__raw", lambda w: F.btrim(w, F.lit(PUNCTUATION))), lambda w: w != ""))
    # A word after the end of a sentence is capitalised anyway; without punctuation that is seen only in the raw words.
    number = lambda w: F.substring(w, 1, 1).between("0", "9")
    capital = lambda w: F.substring(w, 1, 1) != F.lower(F.substring(w, 1, 1))
    df = df.withColumn("__after", F.transform(F.filter("__raw", lambda w: F.btrim(w, F.lit(PUNCTUATION)) != ""), lambda w: F.substring(w, -1, 1).isin(ENDS)))

    def form(w: Column, i: Column) -> Column:
        starts = (i == 0) | F.get("__after", i - 1)
        return (
            F.when(number(w), "<number>")
            .when(w.isin(UNITS) & (i > 0) & number(F.get("words", i - 1)), "<unit>")
            .when(capital(w) & ~starts & (w != F.upper(w)), "<name>")
            .otherwise(F.lower(w))
        )

    return df.withColumn("forms", F.transform("words", form)).drop("__raw", "__after")


def windows(df: DataFrame, width: int, *keep: str) -> DataFrame:
    """One row per run of ``width`` canonical words with its hash and place."""
    size = F.size("forms")
    places = F.when(size >= width, F.sequence(F.lit(0), size - width)).otherwise(F.array().cast("array<int>"))
    return df.select(*keep, "forms", F.explode(places).alias("at")).select(*keep, "at", F.xxhash64(*[F.get("forms", F.col("at") + k) for k in range(width)]).alias("hash"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """``(doc_id, item_id, n_shared, n_windows, consistent)`` for documents that share windows with a question.

    ``n_windows`` is how many distinct windows the question has, ``n_shared`` how many of them the document
    holds, ``consistent`` the share of placeholder fillings that stand for one filling, where the question occurs
    most consistently.
    """
    items = materialize(
        with_words(benchmark.select("item_id", "text").where("item_id IS NOT NULL").dropDuplicates(["item_id", "text"])).where(F.size("forms") > 0)
    )
    items = items.withColumn("width", F.least(F.size("forms"), F.lit(width)))
    widths = sorted(r.width for r in items.select("width").distinct().collect())  # at most ``width`` numbers
    if not widths:
        widths = [width]
    asked = materialize(reduce(DataFrame.unionByName, [windows(items.where(F.col("width") == w), w, "item_id", "width") for w in widths]).dropDuplicates(["item_id", "hash"]))
    totals = asked.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_windows"))
    known = asked.select("hash", "width").distinct()

    texts = with_words(docs.select("doc_id", "text").where("text IS NOT NULL"))
    found = reduce(DataFrame.unionByName, [windows(texts, w, "doc_id").join(small_side(known.where(F.col("width") == w).select("hash")), "hash", "left_semi") for w in widths])
    # A question's words keep their distances, so windows at the same shift belong to one occurrence of it.
    pairs = materialize(
        found.distinct().join(asked.select("item_id", "hash", "width", F.col("at").alias("item_at")), "hash").withColumn("shift", F.col("at") - F.col("item_at"))
    )
    place = ["doc_id", "item_id", "shift"]

    # Only windows with placeholders need the words as they were written.
    slots = items.select("item_id", F.col("forms").alias("item_forms"), F.col("words").alias("item_words"))
    open_pairs = pairs.join(slots.where(F.exists("item_forms", lambda f: f.startswith("<"))), "item_id").withColumn(
        "offsets", F.filter(F.sequence(F.lit(0), F.col("width") - 1), lambda k: F.get("item_forms", F.col("item_at") + k).startswith("<"))
    )
    asked_slots = open_pairs.select(*place, "at", "item_at", "item_words", F.explode("offsets").alias("k")).select(
        *place, (F.col("at") + F.col("k")).alias("at"), F.get("item_words", F.col("item_at") + F.col("k")).alias("asked")
    ).distinct()
    written = with_words(docs.select("doc_id", "text").join(asked_slots.select("doc_id").distinct(), "doc_id", "left_semi")).select("doc_id", "words")
    fillings = asked_slots.join(written, "doc_id").select(*place, "asked", F.lower(F.get("words", "at")).alias("filled"))
    consistent = fillings.groupBy(*place, "asked").agg(F.count_distinct("filled").alias("n")).groupBy(*place).agg(F.avg(F.when(F.col("n") == 1, 1.0).otherwise(0.0)).alias("consistent"))
    # Occurrences whose fillings contradict each other don't count, unless there are no others.
    shown = pairs.join(consistent, place, "left").withColumn("consistent", F.coalesce("consistent", F.lit(1.0)))
    good = F.col("consistent") >= CONSISTENT
    return (
        shown.groupBy("doc_id", "item_id")
        .agg(
            F.count_distinct(F.when(good, F.col("hash"))).alias("n_good"),
            F.count_distinct("hash").alias("n_all"),
            F.max("consistent").alias("consistent"),
        )
        .join(totals, "item_id")
        .select("doc_id", "item_id", F.when(F.col("n_good") > 0, F.col("n_good")).otherwise(F.col("n_all")).alias("n_shared"), "n_windows", "consistent")
    )


def leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.5, width: int = WIDTH) -> DataFrame:
    """The hits that hold at least ``share`` of a question's windows, with mostly consistent fillings."""
    return benchmark_hits(docs, benchmark, width).where((F.col("n_shared") >= share * F.col("n_windows")) & (F.col("consistent") >= CONSISTENT))
