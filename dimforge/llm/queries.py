"""Named jobs over the tables of a folder: each takes the Spark session and the folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm import decontaminate, fingerprint, jaccard_join, labelled, language_model, licences, pieces, quality, repeats, secrets, toxicity, vector_codes
from dimforge.llm.sizes import small_side

# A score of this much or more counts as label 1.
CUT = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary() -> pieces.Pieces:
    """The SentencePiece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return pieces.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of every text, and whether joining them gives the text again."""
    known = vocabulary()
    rows = pieces.decode(pieces.encode(table(spark, folder, "documents").select("doc_id", "text"), known), known)
    return rows.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), F.expr("decoded <=> text").alias("restored"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every text."""
    return pieces.piece_counts(table(spark, folder, "documents"), vocabulary())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every text, learned from four fifths of the labels."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    scores = quality.score_quality(docs, quality.learn_quality(docs, labels, 5, 0))
    return scores.select("doc_id", labelled.held_out(5, 0).alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by similar sets of five-word shingles."""
    return jaccard_join.jaccard_components(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every text, learned from the confirmed labels of three quarters of the rows."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    scores = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels, 4, 2, CUT))
    return scores.select("doc_id", labelled.held_out(4, 2).alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Order-sensitive fingerprints of every text and of an edited form of it."""
    return fingerprint.fingerprints(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every text without passages of 400 bytes or more that occur elsewhere."""
    rows = repeats.remove_repeats(table(spark, folder, "documents"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all texts with the family each names."""
    docs = table(spark, folder, "documents")
    return licences.licence_notices(docs, licences.learn_licences(docs))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark questions, also with changed numbers, names or units."""
    return decontaminate.leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every text, by fixed patterns and by inferred formats."""
    docs = table(spark, folder, "documents")
    rows = secrets.scan_secrets(docs, secrets.infer_formats(docs))
    return rows.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every text under a word model learned from six sevenths of the rows."""
    rows = language_model.score_texts(table(spark, folder, "documents"), ~labelled.held_out(7, 2))
    return rows.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as eight codes of four bits, with its error and that of its label."""
    rows, books = vector_codes.compress_vectors(table(spark, folder, "embeddings"))
    by_label = rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return rows.join(small_side(by_label), F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
