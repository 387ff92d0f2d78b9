"""Streaming jobs over the status-event stream and the order-line stream.

Sources are folders of Parquet files read with ``readStream`` (declared
schema, files taken in arrival order). Every sink is restart-safe: the file
sink commits through its own log, and ``foreachBatch`` sinks overwrite one
folder per batch id, so a replayed batch replaces its own output instead of
adding to it. Results are read back with ordinary batch reads.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from dimforge.functions.keys import CALENDAR_END, CALENDAR_START, fixed_time, hour_start, in_calendar
from dimforge.operators.snapshot import milestone_keys
from dimforge.plans.runtime import materialize
from dimforge.sources.schemas import MILESTONE_STATUS, SOURCE_SCHEMAS


def read_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A stream of the Parquet files in ``folder``, with the source table's declared schema.

    A batch takes all files that have arrived. Files written together have no order among them, so taking them one by
    one would let a watermark pass events that wait in the next file, and leave all but one task idle.
    """
    return spark.readStream.schema(SOURCE_SCHEMAS[table]).parquet(folder)


def _run(query) -> None:
    query.processAllAvailable()
    query.stop()


def _write_batch(folder: str):
    """A ``foreachBatch`` writer that overwrites one folder per batch id (idempotent on replay)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{folder}/batch_id={batch_id}"
        )

    return write


def latest_per_key(spark: SparkSession, folder: str, keys: list[str], schema: StructType, before: int | None = None) -> DataFrame:
    """The last emitted row per key across all batch folders written by ``_write_batch``, or those of batches before ``before``."""
    cols = [f.name for f in schema.fields]
    rows = spark.read.schema(StructType([*schema.fields, StructField("batch_id", LongType())])).parquet(folder)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    value = F.max_by(F.struct(*[F.col(c) for c in cols if c not in keys]), F.col("batch_id"))
    latest = rows.groupBy(*keys).agg(value.alias("__v"))
    return latest.select(*keys, *[F.col("__v")[c].alias(c) for c in cols if c not in keys]).select(*cols)


# --- deduplication ------------------------------------------------------------------------


def history_stream_dedup(spark: SparkSession, source_folder: str, out_folder: str, checkpoint: str) -> DataFrame:
    """Write each ``history_id`` of the event stream once; returns the table after the stream has been consumed.

    Copies are exact, so a copy of a stored event has the same ``recorded_at``. Each batch is
    compared with the stored events of its own months only, however late it arrives, and
    no state is kept.
    """
    schema = SOURCE_SCHEMAS["order_history"]
    stored_schema = StructType([*schema.fields, StructField("batch_id", LongType()), StructField("recorded_month", LongType())])

    def write(batch: DataFrame, batch_id: int) -> None:
        events = batch.dropDuplicates(["history_id"]).withColumn("recorded_month", F.date_format("recorded_at", "yyyyMM").cast("bigint"))
        if batch_id:
            months = [r[0] for r in events.select("recorded_month").distinct().collect()]
            stored = batch.sparkSession.read.schema(stored_schema).parquet(out_folder)
            known = stored.where((F.col("batch_id") < batch_id) & F.col("recorded_month").isin(months)).select("history_id")
            events = events.join(known, "history_id", "left_anti")
        events.hint("rebalance", "recorded_month").write.mode("overwrite").partitionBy("recorded_month").parquet(f"{out_folder}/batch_id={batch_id}")

    _run(read_stream(spark, source_folder, "order_history").writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).start())
    return spark.read.schema(stored_schema).parquet(out_folder).select([f.name for f in schema.fields])


# --- hourly status counts --------------------------------------------------------------------

_HOURLY_OUT = "window_start timestamp_ntz, status_id bigint, events bigint"
_RECENT = "history_id bigint, recorded_at timestamp_ntz"


def status_event_hourly_stream(
    spark: SparkSession, source_folder: str, out_folder: str, checkpoint: str, late_hours: int = 48
) -> DataFrame:
    """Hourly event counts per status; events recorded more than ``late_hours`` after their hour ends are dropped.

    Files may arrive out of order by up to an hour of ``recorded_at``; what is older still is dropped.
    So each batch needs little from the one before, and stores as little for the next: the ids of the
    last hour, as copies of these may follow, and the counts of hours that can still receive events.
    """
    counts_schema, recent_schema = StructType.fromDDL(_HOURLY_OUT), StructType.fromDDL(_RECENT)
    deadline = F.col("window_start") + F.expr(f"INTERVAL {late_hours + 1} HOURS")
    recent_folder = f"{checkpoint}/recent_events"
    write_counts, write_recent = _write_batch(out_folder), _write_batch(recent_folder)

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        recent, running = session.createDataFrame([], recent_schema), session.createDataFrame([], counts_schema)
        if batch_id:
            recent = session.read.schema(recent_schema).parquet(f"{recent_folder}/batch_id={batch_id - 1}")
            running = session.read.schema(counts_schema).parquet(f"{out_folder}/batch_id={batch_id - 1}")
        before = recent.agg(F.max("recorded_at")).first()[0]
        if before is not None:
            oldest = fixed_time(before - _dt.timedelta(hours=1))
            batch, running = batch.where(F.col("recorded_at") > oldest), running.where(deadline > oldest)
        on_time = batch.withColumn("window_start", hour_start("status_date")).where(F.col("recorded_at") <= deadline)
        new = on_time.select("history_id", "window_start", "status_id").dropDuplicates(["history_id"]).join(recent, "history_id", "left_anti")
        counted = new.groupBy("window_start", "status_id").agg(F.count(F.lit(1)).alias("events"))
        write_counts(counted.unionByName(running).groupBy("window_start", "status_id").agg(F.sum("events").alias("events")), batch_id)

        newest = max((t for t in (before, batch.agg(F.max("recorded_at")).first()[0]) if t is not None), default=None)
        if newest is not None:
            arrived = batch.select("history_id", "recorded_at").unionByName(recent)
            recent = arrived.where(F.col("recorded_at") > fixed_time(newest - _dt.timedelta(hours=1))).distinct()
        write_recent(recent, batch_id)

    _run(read_stream(spark, source_folder, "order_history").writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).start())
    return latest_per_key(spark, out_folder, ["window_start", "status_id"], counts_schema)


# --- hourly sales --------------------------------------------------------------------------------

_SALES_OUT = "order_id bigint, window_start timestamp_ntz, lines bigint, revenue decimal(20,2)"


def sales_stream_hourly(
    spark: SparkSession, line_folder: str, orders: DataFrame, out_folder: str, checkpoint: str
) -> DataFrame:
    """Hourly lines, orders and revenue from the line stream joined to the (static) orders.

    The stream keeps one running total per order (its hour never changes);
    the sink writes each batch's updated totals, and the result takes the
    latest total per order and sums them per hour, which equals the same
    aggregate computed in one batch.
    """
    lines = read_stream(spark, line_folder, "order_line")
    hours = orders.select("order_id", hour_start("order_date").alias("window_start"))
    joined = lines.join(hours, "order_id")
    per_order = joined.groupBy("order_id", "window_start").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").cast("decimal(20,2)").alias("revenue")
    )
    query = (
        per_order.writeStream.foreachBatch(_write_batch(out_folder))
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .start()
    )
    _run(query)
    schema = spark.createDataFrame([], _SALES_OUT).schema
    totals = latest_per_key(spark, out_folder, ["order_id"], schema)
    return totals.groupBy("window_start").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
    )


# --- lifecycle snapshot ---------------------------------------------------------------------------

_MILESTONES = list(MILESTONE_STATUS)
_RECEIVED, *_LATER = _MILESTONES
_TIMES = [f"{m}_ts" for m in _MILESTONES]
# What is stored per order: the time of each milestone or, before a received event has opened the
# order, of the earliest event of that status.
_SNAPSHOT_STATE = "order_bk bigint, fk_customer bigint, fk_shipping_method bigint, " + ", ".join(f"{t} timestamp_ntz" for t in _TIMES)


def _arrived_milestones(events: DataFrame) -> DataFrame:
    """One row per order of a batch, with what its events can set, arrival by arrival (equal ``recorded_at``).

    ``early_<m>`` is the earliest event of a status up to the arrival that opens the order, ``late_<m>`` that of
    the first later arrival with one, and ``next_<m>`` that of the first arrival of all, for orders already open.
    """
    received = F.col("status_id") == MILESTONE_STATUS[_RECEIVED]
    opening = F.min(F.when(received, F.col("recorded_at"))).over(Window.partitionBy("order_id"))
    first = lambda test: F.min(F.when(test, F.struct("recorded_at", "status_date")))["status_date"]
    before = F.col("opening").isNull() | (F.col("recorded_at") <= F.col("opening"))
    aggs = [first(received).alias(f"next_{_RECEIVED}")]
    for m in _LATER:
        own = F.col("status_id") == MILESTONE_STATUS[m]
        aggs += [
            F.min(F.when(own & before, F.col("status_date"))).alias(f"early_{m}"),
            first(own & ~before).alias(f"late_{m}"),
            first(own).alias(f"next_{m}"),
        ]
    return events.withColumn("opening", opening).groupBy(F.col("order_id").alias("order_bk")).agg(*aggs)


def _advance_snapshot(arrived: DataFrame, stored: DataFrame) -> DataFrame:
    """The stored rows of the orders in ``arrived`` after these events; filled milestones of open orders stay."""
    is_open = F.col(f"{_RECEIVED}_ts").isNotNull()
    times = [F.coalesce(f"{_RECEIVED}_ts", f"next_{_RECEIVED}").alias(f"{_RECEIVED}_ts")]
    for m in _LATER:
        opened_now = F.coalesce(F.least(f"{m}_ts", f"early_{m}"), F.col(f"late_{m}"))
        times.append(F.when(is_open, F.coalesce(f"{m}_ts", f"next_{m}")).otherwise(opened_now).alias(f"{m}_ts"))
    return arrived.join(stored.select("order_bk", *_TIMES), "order_bk", "left").select("order_bk", "fk_customer", "fk_shipping_method", *times)


def lifecycle_stream(
    spark: SparkSession,
    source_folder: str,
    eligible_orders: DataFrame,
    out_folder: str,
    checkpoint: str,
) -> DataFrame:
    """Keep the lifecycle snapshot up to date from the event stream; stored milestones never change.

    ``eligible_orders`` (order_id, fk_customer, fk_shipping_method) is static:
    orders whose customer and ship method are in their dimensions. Each batch
    stores new rows of the orders it has events of, made from their rows in earlier
    batches, so a restart resumes from the checkpoint and the stored snapshot.
    """
    schema = StructType.fromDDL(_SNAPSHOT_STATE)
    orders = materialize(eligible_orders.withColumnRenamed("order_id", "order_bk").dropDuplicates(["order_bk"]))
    write_rows = _write_batch(out_folder)

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        stored = session.createDataFrame([], schema)
        if batch_id:
            stored = latest_per_key(session, out_folder, ["order_bk"], schema, before=batch_id)
        write_rows(_advance_snapshot(_arrived_milestones(batch).join(orders, "order_bk"), stored), batch_id)

    events = read_stream(spark, source_folder, "order_history")
    qualifying = events.where(
        F.col("status_id").isin(*MILESTONE_STATUS.values())
        & F.col("status_date").isNotNull()
        & in_calendar("status_date", CALENDAR_START, CALENDAR_END)
    )
    _run(qualifying.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).start())
    snapshot = latest_per_key(spark, out_folder, ["order_bk"], schema).where(F.col(f"{_RECEIVED}_ts").isNotNull())
    return milestone_keys(snapshot, _MILESTONES)
