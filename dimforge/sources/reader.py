"""Reading the raw source tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.sources.schemas import SOURCE_SCHEMAS


def source_path(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, location: str, table: str, columns: list[str] | None = None) -> DataFrame:
    """Read one source table with its declared schema and keep ``columns`` (all by default).

    The schema is given, not inferred, and the column list is pruned at the scan.
    """
    df = spark.read.schema(SOURCE_SCHEMAS[table]).parquet(source_path(location, table))
    return df.select(*columns) if columns else df


class Sources:
    """The source tables of one extract, by name.

    ``Sources(spark, location)`` reads ``<location>/<table>.parquet``;
    ``Sources.from_frames`` wraps frames built in memory or by an earlier step.
    """

    def __init__(self, spark: SparkSession, location: str | None = None, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.location = location
        self._frames = dict(frames or {})

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> Sources:
        return cls(spark, None, frames)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            if self.location is None:
                raise KeyError(table)
            self._frames[table] = read_source(self.spark, self.location, table)
        return self._frames[table]

    def replace(self, **frames: DataFrame) -> Sources:
        """A copy with some tables swapped, e.g. a filtered first cut of the orders."""
        out = Sources(self.spark, self.location, self._frames)
        out._frames.update(frames)
        return out

    def country(self) -> DataFrame:
        """Countries as ``(country_id, country_name)`` from the nation table."""
        return self["nation"].select(
            F.col("n_nationkey").cast("bigint").alias("country_id"), F.col("n_name").alias("country_name")
        )
