"""Cleans a corpus for language-model training, one stage after the other.

Each stage takes the documents that the one before kept and returns a table; ``run`` stores
every result as Parquet in the shared checkpoint folder, so a lost executor costs no
finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm import decontaminate, jaccard_join, pieces, secrets, toxicity
from dimforge.llm.queries import CUT, table, vocabulary
from dimforge.plans.runtime import scratch_root

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = toxicity.learn_toxicity(docs, table(spark, folder, "labels"), cut=CUT)
    rejected = toxicity.score_toxicity(docs, model).where(F.col("score") >= CUT)
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(COLUMNS)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    groups = jaccard_join.jaccard_components(docs)
    dropped = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark questions."""
    found = decontaminate.leaks(docs, table(spark, folder, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials replaced by a mark."""
    clean = secrets.redact_secrets(docs, secrets.infer_formats(docs))
    return clean.withColumn("n_chars", F.length("text").cast("bigint")).select(COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with the ids of their SentencePiece pieces."""
    return pieces.encode(docs.select(COLUMNS), vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_similar),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of all stages over the documents of a folder."""
    docs, root = table(spark, folder, "documents"), scratch_root(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
