"""Streaming jobs survive a stop and restart: the result equals the known snapshot, nothing doubled."""

import datetime as dt
import tempfile


import fixture
from dimforge.plans import facts as FCT
from dimforge.plans.build import build_dimensions
from dimforge.sources.schemas import SOURCE_SCHEMAS
from dimforge.streaming import history as S


def _arrive(spark, folder, rows):
    spark.createDataFrame(rows, SOURCE_SCHEMAS["order_history"]).coalesce(1).write.mode("append").parquet(folder)


def test_lifecycle_stream_restarts_from_its_checkpoint(spark):
    root = tempfile.mkdtemp(prefix="/tmp/run-")
    src = fixture.sources(spark)
    eligible = FCT.eligible_orders(src, build_dimensions(src)).select("order_id", "fk_customer", "fk_shipping_method")
    folder, out, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    _arrive(spark, folder, fixture.HISTORY_RUN1)
    first = {r.order_bk for r in S.lifecycle_stream(spark, folder, eligible, out, ckpt).collect()}
    assert first == {1, 2, 3}
    _arrive(spark, folder, fixture.HISTORY_ADDED)
    snap = {r.order_bk: r for r in S.lifecycle_stream(spark, folder, eligible, out, ckpt).collect()}
    assert sorted(snap) == [1, 2, 3, 4]
    assert (snap[1].fk_date_pending, snap[1].fk_time_pending) == (20240229, 82800)
    assert (snap[1].fk_date_delivery_in_progress, snap[1].fk_time_delivery_in_progress) == (20240302, 21600)
    assert (snap[1].fk_date_returned, snap[1].fk_time_returned) == (20240305, 36000)
    assert (snap[2].fk_date_ordered_received, snap[2].fk_time_ordered_received) == (20240301, 5)
    assert (snap[2].fk_date_cancelled, snap[2].fk_time_cancelled) == (20240301, 32400)
    assert (snap[3].fk_time_ordered_received, snap[3].fk_date_delivered) == (28801, None)
    assert (snap[4].fk_time_ordered_received, snap[4].fk_time_pending) == (43200, 46800)


def test_dedup_stream_restart_neither_loses_nor_repeats(spark):
    root = tempfile.mkdtemp(prefix="/tmp/run-")
    folder, out, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    first = fixture.HISTORY_RUN1 + fixture.HISTORY_RUN1[:3]
    _arrive(spark, folder, first)
    S.history_stream_dedup(spark, folder, out, ckpt)
    _arrive(spark, folder, fixture.HISTORY_ADDED + fixture.HISTORY_ADDED[:1])
    table = S.history_stream_dedup(spark, folder, out, ckpt)
    ids = [r.history_id for r in table.collect()]
    assert sorted(ids) == list(range(1, 16))


def test_hourly_counts_drop_late_events(spark):
    import datetime as dt

    root = tempfile.mkdtemp(prefix="/tmp/run-")
    folder, out, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    t = dt.datetime.fromisoformat
    # Made-up status events: two on time, one exactly at the deadline, one a second late.
    rows = [
        (1, 1, 1, t("2024-01-01 10:15:00"), t("2024-01-01 10:16:00")),
        (2, 2, 1, t("2024-01-01 10:45:00"), t("2024-01-01 10:46:00")),
        (3, 3, 2, t("2024-01-01 10:20:00"), t("2024-01-03 11:00:00")),
        (4, 4, 2, t("2024-01-01 10:50:00"), t("2024-01-03 11:00:01")),
    ]
    _arrive(spark, folder, rows[:2])
    S.status_event_hourly_stream(spark, folder, out, ckpt)
    _arrive(spark, folder, rows[2:])
    got = {(r.window_start, r.status_id): r.events for r in S.status_event_hourly_stream(spark, folder, out, ckpt).collect()}
    assert got == {(t("2024-01-01 10:00:00"), 1): 2, (t("2024-01-01 10:00:00"), 2): 1}


def test_files_written_together_are_one_batch(spark, tmp_path):
    # Made-up events: two files arrive at once, and the first holds the later event.
    when = lambda day: dt.datetime(2024, 3, day, 12)
    for row in [(1, 1, 1, when(9), when(9)), (2, 1, 2, when(3), when(3)), (3, 1, 2, when(3), when(3))]:
        _arrive(spark, str(tmp_path / "in"), [row])
    counts = S.status_event_hourly_stream(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert sorted((r.window_start, r.events) for r in counts.collect()) == [(when(3), 2), (when(9), 1)]


def test_events_that_arrive_days_late_are_kept_once(spark, tmp_path):
    # Made-up events: the second file holds a copy of the first event and one recorded six days earlier.
    when = lambda day: dt.datetime(2024, 3, day, 12)
    columns = "history_id bigint, order_id bigint, status_id bigint, status_date timestamp_ntz, recorded_at timestamp_ntz"
    for rows in ([(1, 1, 1, when(9), when(9))], [(1, 1, 1, when(9), when(9)), (2, 1, 2, when(3), when(3))]):
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        table = S.history_stream_dedup(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert sorted(r.history_id for r in table.collect()) == [1, 2]


def test_lifecycle_stream_takes_arrivals_in_turn_and_keeps_no_state_in_memory(spark, tmp_path):
    # Made-up events of one order: what arrives up to the received event counts by its earliest time, later events by arrival.
    when = lambda day, hour=12: dt.datetime(2024, 3, day, hour)
    eligible = spark.createDataFrame([(1, 7, 8), (2, 7, 8)], "order_id bigint, fk_customer bigint, fk_shipping_method bigint")
    arrivals = [
        [(1, 1, 2, when(5), when(5)), (2, 2, 4, when(9), when(5))],
        [(3, 1, 2, when(4), when(6)), (4, 1, 1, when(3), when(7)), (5, 1, 2, when(1), when(8)), (6, 1, 4, when(8), when(8)), (7, 1, 4, when(2), when(9))],
        [(8, 1, 4, when(1), when(10)), (9, 1, 6, when(12), when(12)), (10, 1, 6, when(11), when(13))],
    ]
    for rows in arrivals:
        _arrive(spark, str(tmp_path / "in"), rows)
        snapshot = S.lifecycle_stream(spark, str(tmp_path / "in"), eligible, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    (row,) = snapshot.collect()
    assert (row.order_bk, row.fk_customer, row.fk_shipping_method) == (1, 7, 8)
    assert (row.fk_date_ordered_received, row.fk_date_pending, row.fk_date_delivered, row.fk_date_returned) == (20240303, 20240304, 20240308, 20240312)
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_hourly_counts_keep_only_the_last_hour_of_ids_and_open_hours(spark, tmp_path):
    # Made-up events: a copy of event 2 follows in the next file, and then come events weeks later.
    when = lambda day, minute=0: dt.datetime(2024, 3, day, 12, minute)
    arrivals = [
        [(1, 1, 1, when(1), when(1)), (2, 1, 2, when(1, 50), when(1, 50))],
        [(2, 1, 2, when(1, 50), when(1, 50)), (3, 2, 2, when(1, 55), when(1, 55))],
        [(4, 3, 1, when(20), when(20))],
        [(5, 4, 1, when(20, 1), when(20, 1)), (6, 4, 1, when(1), when(1, 59))],
    ]
    for rows in arrivals:
        _arrive(spark, str(tmp_path / "in"), rows)
        counts = S.status_event_hourly_stream(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert sorted((r.window_start, r.status_id, r.events) for r in counts.collect()) == [(when(1), 1, 1), (when(1), 2, 2), (when(20), 1, 2)]
    kept = lambda folder: spark.read.parquet(str(tmp_path / folder / "batch_id=3"))
    assert sorted(r.history_id for r in kept("checkpoint/recent_events").collect()) == [4, 5]
    assert [r.window_start for r in kept("out").collect()] == [when(20)]
    assert not (tmp_path / "checkpoint" / "state").exists()
