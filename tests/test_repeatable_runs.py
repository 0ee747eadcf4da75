"""Stored runs can be repeated, and failed or empty writes lose nothing.

The readings are made up for the test: one vehicle that drives 50 km a day.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetspark.plans import daily_refresh as dr
from fleetspark.sources import schemas
from fleetspark.sources.store import TableStore
from fleetspark.streaming.telemetry_stream import ReadingsStream

AS_OF = dt.date(2024, 6, 5)


def readings(spark, days, first_id=1):
    """Two readings a day, an hour and 50 km apart."""
    rows = []
    for n, day in enumerate(days):
        start = dt.datetime.combine(day, dt.time(8))
        rows += [(first_id + 2 * n, 7, start, 1000.0 + 50 * day.day, True, 50.0),
                 (first_id + 2 * n + 1, 7, start + dt.timedelta(hours=1), 1050.0 + 50 * day.day, True, 50.0)]
    return spark.createDataFrame(rows, schemas.RAW_TELEMETRY)


def km(daily):
    return {row.date: row.total_km_driven for row in daily.collect()}


@pytest.fixture
def store(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    dr.store_readings(store, readings(spark, [dt.date(2024, 6, d) for d in range(1, 6)]))
    return store


def test_same_night_again_changes_nothing(store):
    first = km(dr.DailyRefresh(store, AS_OF, run_name="night").run())
    assert first == {dt.date(2024, 6, d): 50.0 for d in range(1, 6)}
    assert km(dr.DailyRefresh(store, AS_OF, run_name="night").run()) == first


def test_run_over_a_rebuilt_table_is_a_new_run(spark, store):
    late = readings(spark, [dt.date(2024, 6, 5)], first_id=100).withColumn(
        "timestamp", F.col("timestamp") + F.expr("interval 5 hours"))
    counts = []
    for _ in range(2):
        dr.store_readings(store, readings(spark, [dt.date(2024, 6, d) for d in range(1, 6)]))
        dr.build_daily(store, dr.read_readings(store).drop("event_date"))
        dr.append_readings(store, late)
        counts.append(sorted(map(str, dr.DailyRefresh(store, AS_OF).run().collect())))
    assert counts[0] == counts[1]
    assert any("2024, 6, 5" in row for row in counts[0])


def test_failed_write_keeps_the_old_table(spark, store):
    store.replace(spark.range(3), "marts", "numbers")
    broken = spark.range(3).select(F.expr("if(id = 2, raise_error('made to fail'), id)").cast("long").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        store.replace(broken, "marts", "numbers")
    assert store.read("marts", "numbers").count() == 3


def test_windows_and_tables_without_readings(spark, store):
    dr.append_readings(store, readings(spark, [dt.date(2024, 8, 1)], first_id=50))
    dr.build_daily(store, dr.read_readings(store).drop("event_date"), track_state=True)
    before = km(dr.read_daily(store))
    assert km(dr.DailyRefresh(store, AS_OF).run()) == before
    assert km(dr.backfill_daily(store, dt.date(2024, 7, 1), dt.date(2024, 7, 3))) == before
    assert dr.store_readings(store, readings(spark, []).limit(0)).count() == 0


def test_backfill_takes_away_days_without_readings(spark, store):
    dr.build_daily(store, dr.read_readings(store).drop("event_date"), track_state=True)
    dr.store_readings(store, readings(spark, [dt.date(2024, 6, d) for d in (1, 2, 4, 5)]))
    days = km(dr.backfill_daily(store, dt.date(2024, 6, 2), dt.date(2024, 6, 4)))
    assert sorted(day.day for day in days) == [1, 2, 4, 5]


def test_loads_appends_and_two_streams_share_one_table(spark, store, scratch_dir):
    dr.append_readings(store, readings(spark, [dt.date(2024, 6, 2)], first_id=20))
    for number in range(2):
        source = f"{scratch_dir}/arrivals-{number}"
        readings(spark, [dt.date(2024, 6, 3)], first_id=30 + 10 * number).write.parquet(source)
        stream = spark.readStream.schema(schemas.RAW_TELEMETRY).parquet(source)
        ReadingsStream(store).start(stream, f"{scratch_dir}/checkpoint-{number}").awaitTermination()
    ids = [row.event_id for row in dr.read_readings(store).collect()]
    assert sorted(ids) == [*range(1, 11), 20, 21, 30, 31, 40, 41]
    between = dr.read_readings_between(store, dt.date(2024, 6, 3), dt.date(2024, 6, 3))
    assert sorted(row.event_id for row in between.collect()) == [5, 6, 30, 31, 40, 41]
