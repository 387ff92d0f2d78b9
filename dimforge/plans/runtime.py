"""Session-level helpers: where stored data goes and how intermediate results are materialised."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    return spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)


def materialize(df: DataFrame) -> DataFrame:
    """Store ``df`` once in the shared checkpoint folder and cut its lineage."""
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()


def scratch_root(spark: SparkSession, name: str) -> str:
    """A new folder for stored tables under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``),
    which a cluster points at shared storage that survives losing an executor.
    """
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return f"{base.rstrip('/')}/dimforge-{name}-{uuid.uuid4().hex[:12]}"


def store_columns(df: DataFrame) -> DataFrame:
    """Store ``df`` once as Parquet in the shared checkpoint folder, for large rows of which each reader needs few columns."""
    folder = scratch_root(df.sparkSession, "rows")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
