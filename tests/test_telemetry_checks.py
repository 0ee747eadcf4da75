"""Nightly checks of stored readings find what a check of all history finds. The readings are made up for the test."""

from __future__ import annotations

import datetime as dt

from fleetspark.operators import quality
from fleetspark.plans import daily_refresh as dr
from fleetspark.plans import telemetry_checks as tc
from fleetspark.sources import compaction, schemas
from fleetspark.sources.store import TableStore


def test_summaries_find_the_same_failures(spark, scratch_dir, monkeypatch):
    store = TableStore(spark, scratch_dir)
    vehicles = spark.createDataFrame([(1, "P", "Car", "Active"), (None, "Q", "Car", "Active")], schemas.RAW_VEHICLES)
    summed_up = []

    def counted(summarise):
        def act(readings):
            summed_up.append({row[0] for row in readings.select("event_date").distinct().collect()})
            return summarise(readings)
        return act

    monkeypatch.setattr(tc, "_by_vehicle", counted(tc._by_vehicle))
    monkeypatch.setattr(tc, "_event_ids", counted(tc._event_ids))

    def reading(event, day, vehicle=1, odometer=1.0):
        time = day and dt.datetime(2024, 6, day, 8)
        return event, vehicle, time, odometer, True, 1.0

    def check(rows, dates):
        """Append rows; only ``dates`` may be summed up again."""
        summed_up.clear()
        if rows:
            dr.append_readings(store, spark.createDataFrame(rows, schemas.RAW_TELEMETRY))
        tables = {"raw_telemetry": dr.read_readings(store), "raw_vehicles": vehicles}
        expected = sorted(map(tuple, quality.run_checks(tables, tc.CHECKS).collect()))
        assert sorted(map(tuple, tc.run_telemetry_checks(store, vehicles).collect())) == expected
        days = {day and dt.date(2024, 6, day) for day in dates}
        assert summed_up == ([days, days] if days else [])
        return {row[1:3]: row[3] for row in expected}

    found = check([reading(1, 1), reading(2, 1), reading(2, 1), reading(40_000, 2, 9), reading(-7, 2, None), reading(None, 3), reading(None, 3)], [1, 2, 3])
    assert found["event_id", "unique"] == 1 and found["vehicle_id", "relationships"] == 1 and found["event_id", "not_null"] == 2
    assert check([], []) == found
    assert check([reading(1, 4), reading(3, 4, odometer=None)], [4])["event_id", "unique"] == 2  # 1 is now on two dates
    assert check([reading(40_000, None, 8), reading(2, None)], [None])["event_id", "unique"] == 3
    compaction.compact(store, *dr.RAW_TELEMETRY, "event_date", dr.READINGS_SCHEMA)
    store.replace(dr.read_readings(store).filter("event_date > DATE '2024-06-01'"), *dr.RAW_TELEMETRY, partition_by=("event_date",))
    assert check([], [2, 3, 4])["event_id", "unique"] == 0
    dr.store_readings(store, spark.createDataFrame([], schemas.RAW_TELEMETRY))
    assert {row.failures for row in tc.run_telemetry_checks(store, vehicles).collect()} == {0}
