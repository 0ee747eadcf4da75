"""Tables that nightly jobs keep up to date: landed readings, vehicle history, restated months and SQL names.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetspark.operators import vehicle_history as vh
from fleetspark.operators.trips import trips
from fleetspark.plans import daily_refresh as dr
from fleetspark.plans import exports, landing
from fleetspark.plans.refresh import FleetRefresh, load_raw, read_model, store_model
from fleetspark.plans.restatement import restate_cost_per_km, take_in_late_readings
from fleetspark.plans.warehouse import named_relations, open_warehouse, publish_names
from fleetspark.sources import schemas
from fleetspark.sources.store import TableStore

AS_OF = dt.date(2024, 7, 1)


@pytest.fixture
def store(spark, scratch_dir):
    return TableStore(spark, scratch_dir)


def at(day, hour=8, minute=0, month=6):
    return dt.datetime(2024, month, day, hour, minute)


def test_a_reading_is_landed_once(spark, store):
    ids = [-40_000, -1, 0, 1, 32_768, 32_769, 10**12]
    stored = [(k, 1, at(1), 5.0, True, 1.0) for k in ids]
    dr.store_readings(store, spark.createDataFrame(stored + stored[:1], schemas.RAW_TELEMETRY))
    landing.build_known_ids(store)
    drop = [(*stored[0], at(3)), (*stored[4][:3], 9.0, True, 1.0, at(3)), (2, 1, at(2), 6.0, True, 1.0, at(3, 9)),
            (2, 1, at(2), 7.0, True, 1.0, at(3, 8)), (2, 1, None, 7.0, True, 1.0, at(3, 8)), (32_770, 1, None, None, None, None, at(3))]
    drop = spark.createDataFrame(drop, schemas.TELEMETRY_DROPS)
    assert {row.event_id for row in landing.with_known(store, drop).filter("known").collect()} == {-40_000, 32_768}
    for night in (1, 1, 2):  # the first night runs twice, then everything is sent again
        landing.land_once(store, drop, night)
    landed = landing.landed_readings(store, [1, 2]).collect()
    assert sorted((row.event_id, row.odometer_value) for row in landed) == [(2, 7.0), (32_770, None)]
    assert dr.read_readings(store).count() == len(stored) + 3
    aside = store.read("quarantine", landing.RESENDS).collect()
    first = sorted((row.event_id, row.odometer_value, row.differs) for row in aside if row.night == 1)
    assert first == [(-40_000, 5.0, False), (2, 6.0, True), (2, 7.0, True), (32_768, 9.0, True)]
    assert sum(row.night == 2 for row in aside) == 6


def test_exports_one_by_one_equal_all_at_once(spark, store):
    days = [dt.date(2024, 1, d) for d in (1, 8, 15, 29, 30)]
    rows = [(0, 1, "A"), (0, 2, None), (0, 2, "B"), (1, 1, "A"), (1, 2, "B"), (2, 2, "C"), (2, 3, "D"), (3, 1, "A"), (3, 2, "C"), (3, 3, "d"), (4, 9, None)]
    table = spark.createDataFrame([(k, days[n], vehicle, plate, None, "Active") for k, (n, vehicle, plate) in enumerate(rows)],
                                  schemas.VEHICLE_EXPORTS)
    exports.build_history(store, table.filter(F.col("export_date") == days[0]))
    for day in days[1:]:
        closed = {tuple(row) for row in exports.read_history(store).collect() if row.valid_to}
        for _ in range(2):
            exports.take_in_export(store, table.filter(F.col("export_date") == day), day)
            seen = table.filter(F.col("export_date") <= day)
            found = exports.read_history(store).collect()
            assert sorted(map(str, found)) == sorted(map(str, vh.vehicle_versions(seen).collect()))
            assert closed <= {tuple(row) for row in found}
    exports.take_in_export(store, table.limit(0), dt.date(2024, 2, 1))
    assert exports.read_history(store).filter("valid_to IS NULL").count() == 0


def fleet(spark, store):
    vehicles = spark.createDataFrame([(1, "P1", "Car", "Active"), (1, "P2", "Car", "Active"), (2, "P3", "Van", "Active")], schemas.RAW_VEHICLES)
    jobs = spark.createDataFrame([(k, vehicle, "Corretiva", 100.0, at(3, month=month), at(4, month=month))
                                  for k, (vehicle, month) in enumerate([(1, 4), (1, 5), (2, 5), (2, 6)])], schemas.RAW_MAINTENANCE)
    readings = [(10 * vehicle + month, vehicle, at(10, month=month), 1000.0 * month, True, 1.0) for vehicle in (1, 2) for month in (4, 5, 6)]
    load_raw(store, vehicles, jobs, spark.createDataFrame(readings, schemas.RAW_TELEMETRY))


def test_only_changed_months_are_restated(spark, store):
    fleet(spark, store)
    dr.build_daily(store, dr.read_readings(store).drop("event_date"), track_state=True)
    nightly = FleetRefresh(store, AS_OF)
    for name in ("raw_vehicles", "raw_maintenance_costs", "dim_vehicles", "maintenance_facts", "cost_per_km"):
        nightly.build(name)

    def files():
        root = store.path("marts", "cost_per_km")
        return {part: sorted(os.listdir(f"{root}/{part}")) for part in os.listdir(root) if "=" in part}

    before, late = files(), spark.createDataFrame([(90, 1, at(30, month=4), 4600.0, True, 1.0)], schemas.RAW_TELEMETRY)
    months = take_in_late_readings(store, late, "late")
    report = restate_cost_per_km(store, months).collect()
    # Of the 1,000 km between April and May, 600 now belong to April.
    assert sorted((row.period_start.month, row.old_km, row.new_km, row.new_cost_per_km) for row in report) == [
        (4, 0.0, 600.0, 100 / 600), (5, 1000.0, 400.0, 0.25)]
    changed = {part for part, names in files().items() if names != before[part]}
    assert changed == {"period_start=2024-04-01", "period_start=2024-05-01"} and len(before) == 3
    rebuilt = nightly.build("cost_per_km").collect
    stored = sorted(map(str, read_model(store, "cost_per_km").collect()))
    assert stored == sorted(map(str, rebuilt()))
    assert restate_cost_per_km(store, months).count() == 0


def test_names_lead_to_the_stored_rows(spark, store):
    fleet(spark, store)
    nightly = FleetRefresh(store, AS_OF)
    for name in ("raw_vehicles", "raw_maintenance_costs", "raw_telemetry", "dim_vehicles", "maintenance_facts", "telemetry_daily", "cost_per_km"):
        nightly.build(name)
    named = publish_names(store)
    session = spark.newSession()
    counts = {(row.schema_name, row.relation_name): row.row_count for row in named_relations(session, named).collect()}
    assert counts["marts", "cost_per_km"] == 6 and counts["staging", "stage_telemetry"] == 6 and len(counts) == 10
    joined = session.sql("SELECT sum(c.total_costs) AS s FROM marts.cost_per_km c JOIN raw.raw_vehicles v USING (vehicle_id, plate)")
    assert joined.first().s == 600
    dr.append_readings(store, spark.createDataFrame([(91, 1, at(1, month=7), 1.0, True, 1.0)], schemas.RAW_TELEMETRY))
    assert session.sql("SELECT count(*) FROM staging.stage_telemetry").first()[0] == 7
    store_model(store, "cost_per_km", read_model(store, "cost_per_km").limit(0))
    assert open_warehouse(session, store.root) == named
    assert session.sql("SELECT count(*) FROM marts.cost_per_km").first()[0] == 0
    os.rename(store.path("raw", "raw_vehicles"), f"{store.root}/lost")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        session.sql("SELECT count(*) FROM raw.raw_vehicles").collect()


def test_trips_over_midnight_and_pauses(spark):
    rows = [(1, at(1, 23, 58), 10.0, True), (2, at(2, 0, 2), 12.0, True), (3, at(2, 0, 7), 13.0, True), (4, at(2, 0, 13), 20.0, True),
            (5, at(2, 0, 14), 21.0, None), (6, at(2, 0, 15), 25.0, True), (7, None, 90.0, True), (8, at(4), 26.0, False)]
    readings = spark.createDataFrame([(k, 7, time, km, engine, 1.0) for k, time, km, engine in rows], schemas.RAW_TELEMETRY)
    found = sorted((row.trip_start, row.trip_end, row.readings, row.km, row.unseen_km) for row in trips(readings).collect())
    assert found == [(at(1, 23, 58), at(2, 0, 7), 3, 3.0, 0.0), (at(2, 0, 13), at(2, 0, 13), 1, 0.0, 7.0), (at(2, 0, 15), at(2, 0, 15), 1, 0.0, 4.0)]
    assert trips(readings.limit(0)).count() == 0
