"""Typed staging of the raw sources: declared schemas, key validation, repeats and conflicts.

Per table, rows with a NULL key column are quarantined; exact copies are kept
once; rows that share a key but differ in any column are all quarantined,
because no rule can say which of them is right.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.plans.runtime import materialize
from dimforge.sources.reader import read_source
from dimforge.sources.schemas import SOURCE_KEYS
from dimforge.sources.store import TableStore


def classify_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct rows with ``__copies`` (multiplicity) and ``__status``: kept, null_key or conflicting_key.

    Exact copies are collapsed by one aggregate over all columns (partially
    aggregated before the shuffle); conflicts are found by counting distinct
    rows per key.
    """
    cols = df.columns
    null_key = None
    for k in keys:
        c = F.col(k).isNull()
        null_key = c if null_key is None else null_key | c
    distinct_rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    variants = (
        distinct_rows.where(~null_key)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("__variants"))
    )
    joined = distinct_rows.join(variants, keys, "left")
    status = (
        F.when(null_key, F.lit("null_key"))
        .when(F.col("__variants") > 1, F.lit("conflicting_key"))
        .otherwise(F.lit("kept"))
    )
    return joined.withColumn("__status", status).drop("__variants")


def ingest_table(spark: SparkSession, location: str, table: str, store: TableStore) -> DataFrame:
    """Stage one source table and return its one-row summary."""
    df = read_source(spark, location, table)
    classified = materialize(classify_rows(df, SOURCE_KEYS[table]))
    cols = df.columns
    store.publish(table, classified.where(F.col("__status") == "kept").select(*cols))
    quarantined = classified.where(F.col("__status") != "kept")
    copies = F.col("__copies")
    rows = quarantined.select(
        F.lit(table).alias("table_name"),
        F.col("__status").alias("reason"),
        F.to_json(F.struct(*[F.col(c) for c in cols])).alias("row_json"),
        F.explode(F.sequence(F.lit(1), copies.cast("int"))).alias("copy"),
    ).drop("copy")
    store.publish(f"quarantine_{table}", rows)
    kept = F.col("__status") == "kept"
    return classified.agg(
        F.lit(table).alias("table_name"),
        F.sum(copies).cast("bigint").alias("rows_read"),
        F.count_if(kept).cast("bigint").alias("rows_kept"),
        F.coalesce(F.sum(F.when(kept, copies - 1)), F.lit(0)).cast("bigint").alias("rows_repeated"),
        F.coalesce(F.sum(F.when(~kept, copies)), F.lit(0)).cast("bigint").alias("rows_quarantined"),
    )


def ingest_sources(spark: SparkSession, location: str, staging_root: str) -> DataFrame:
    """Stage all twelve source tables under ``staging_root``; one summary row per table.

    Law: ``rows_read = rows_kept + rows_repeated + rows_quarantined``.
    """
    store = TableStore(spark, staging_root)
    parts = [ingest_table(spark, location, t, store) for t in SOURCE_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
