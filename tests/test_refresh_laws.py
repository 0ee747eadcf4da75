"""Laws of the daily refresh and its streams, on small readings built here:
arrival order and batch sizes do not change the streamed daily table, a
restart from the checkpoint does not count a batch twice, applying an upsert
twice changes nothing, and resuming a finished run changes nothing."""

from __future__ import annotations

import datetime as dt

from fleetspark.operators import telemetry
from fleetspark.plans import daily_refresh as dr
from fleetspark.sources import schemas
from fleetspark.sources.store import TableStore
from fleetspark.streaming.sources import table_files_stream
from fleetspark.streaming.telemetry_stream import DailyTableStream
from tests.conftest import assert_same_rows, rows_of_spark

T = dt.datetime


def readings():
    """Made-up readings of two vehicles with odd rows: a repeated row, a tie
    on timestamp, a falling odometer, a missing timestamp and a day that
    arrives between two others."""
    return [
        (1, 10, T(2024, 6, 1, 8), 100.0, True, 30.0),
        (2, 10, T(2024, 6, 1, 9), 110.0, True, 50.0),
        (2, 10, T(2024, 6, 1, 9), 110.0, True, 50.0),
        (3, 10, T(2024, 6, 3, 8), 130.0, True, 40.0),
        (4, 10, T(2024, 6, 3, 8), 125.0, True, None),
        (5, 10, T(2024, 6, 2, 12), 120.0, False, 0.0),
        (6, 10, None, 140.0, True, 10.0),
        (7, 11, T(2024, 6, 2, 7), 5.0, True, 20.0),
        (8, 11, T(2024, 6, 2, 8), 4.0, True, 25.0),
        (9, 11, T(2024, 6, 4, 8), 9.0, None, 30.0),
        (10, 11, T(2024, 6, 1, 23, 59), 1.0, True, 60.0),
    ]


def write_files(spark, folder, name, chunks):
    for i, rows in enumerate(chunks):
        (spark.createDataFrame(rows, schemas.RAW_TELEMETRY).coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/{name}.parquet/part={i}"))


def expected_daily(spark, rows):
    return rows_of_spark(telemetry.telemetry_daily(
        spark.createDataFrame(rows, schemas.RAW_TELEMETRY)))


def run_stream(spark, source, store_root):
    store = TableStore(spark, store_root)
    stream = table_files_stream(spark, source, ["raw_telemetry", "late_telemetry"],
                                schemas.RAW_TELEMETRY)
    DailyTableStream(store).start(stream, f"{store_root}/checkpoint").awaitTermination()
    return dr.read_daily(store)


def test_stream_matches_rebuild_whatever_the_arrival_order(spark, scratch_dir):
    rows = readings()
    # Later days first, earlier days late, single rows per batch at the end.
    write_files(spark, scratch_dir, "raw_telemetry", [rows[3:6], rows[8:9], rows[0:1]])
    write_files(spark, scratch_dir, "late_telemetry",
                [rows[6:8], rows[1:3], rows[9:10], rows[10:11]])
    daily = run_stream(spark, scratch_dir, f"{scratch_dir}/store")
    assert_same_rows(rows_of_spark(daily), expected_daily(spark, rows))


def test_stream_restart_counts_each_batch_once(spark, scratch_dir):
    rows = readings()
    source, store_root = f"{scratch_dir}/source", f"{scratch_dir}/store"
    write_files(spark, source, "raw_telemetry", [rows[0:4]])
    write_files(spark, source, "late_telemetry", [rows[4:6]])
    run_stream(spark, source, store_root)
    # More files arrive; the query restarts from the same checkpoint.
    (spark.createDataFrame(rows[6:], schemas.RAW_TELEMETRY).coalesce(1)
     .write.parquet(f"{source}/late_telemetry.parquet/part=9"))
    daily = run_stream(spark, source, store_root)
    assert_same_rows(rows_of_spark(daily), expected_daily(spark, rows))


def test_upsert_twice_and_finished_run_change_nothing(spark, scratch_dir):
    rows = readings()
    store = TableStore(spark, scratch_dir)
    dr.store_readings(store, spark.createDataFrame(rows[:6], schemas.RAW_TELEMETRY))
    dr.build_daily(store, dr.read_readings(store).drop("event_date"))
    batch = telemetry.telemetry_daily(spark.createDataFrame(rows[6:], schemas.RAW_TELEMETRY))
    once = rows_of_spark(dr.upsert_daily(store, batch, "first"))
    twice = rows_of_spark(dr.upsert_daily(store, batch, "second"))
    assert once == twice
    keys = [(r[0], r[1]) for r in once]
    assert len(keys) == len(set(keys))

    dr.append_readings(store, spark.createDataFrame(rows[6:], schemas.RAW_TELEMETRY))
    run = dr.DailyRefresh(store, dt.date(2024, 6, 5), 7, run_name="night")
    after = rows_of_spark(run.run())
    again = rows_of_spark(dr.DailyRefresh(store, dt.date(2024, 6, 5), 7, run_name="night").run())
    assert after == again
