"""Repairs, single builds and the build from clean rows on a small fleet.

All readings, vehicles and jobs are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetspark.operators import telemetry
from fleetspark.plans import daily_refresh as dr
from fleetspark.plans import jobs, repairs
from fleetspark.plans.refresh import FleetRefresh, load_raw, read_model
from fleetspark.sources import schemas
from fleetspark.sources.store import TableStore
from tests.test_repeatable_runs import km, readings

DAYS = [dt.date(2024, 6, day) for day in range(1, 6)]


def test_stopped_rollover_repair_moves_nothing_twice(spark, scratch_dir, monkeypatch):
    true = readings(spark, DAYS)
    rolled = F.col("event_id").isin(5, 6)
    store = TableStore(spark, scratch_dir)
    dr.store_readings(store, true.withColumn("timestamp", F.when(
        rolled, F.col("timestamp") - F.make_dt_interval(F.lit(7168))).otherwise(F.col("timestamp"))))
    dr.build_daily(store, dr.read_readings(store).drop("event_date"), track_state=True)
    assert DAYS[2] - dt.timedelta(days=7168) in km(dr.read_daily(store))

    with monkeypatch.context() as patch:
        patch.setattr(repairs, "_next_days", lambda *_: pytest.fail("stopped half-way"))
        with pytest.raises(pytest.fail.Exception):
            repairs.repair_rollover(store)
    for _ in range(2):
        assert km(repairs.repair_rollover(store)) == km(telemetry.telemetry_daily(true))
    assert (sorted(row.timestamp for row in dr.read_readings(store).collect())
            == sorted(row.timestamp for row in true.collect()))


@pytest.fixture
def raw(spark):
    vehicles = [(7, "AAA1A11", "Truck", "Active"), (8, "BBB2B22", "Van", "Active"), (9, "CCC3C33", "Bike", "Active")]
    visits = [(1, 7, "Corretiva", 500.0, dt.datetime(2024, 6, 3, 8), dt.datetime(2024, 6, 4, 8)),
              (2, 9, "Corretiva", 70.0, dt.datetime(2024, 6, 3, 8), dt.datetime(2024, 6, 4, 8)),
              (3, 7, None, 90.0, dt.datetime(2024, 6, 3, 8), dt.datetime(2024, 6, 4, 8))]
    return {"raw_vehicles": spark.createDataFrame(vehicles, schemas.RAW_VEHICLES),
            "raw_maintenance_costs": spark.createDataFrame(visits, schemas.RAW_MAINTENANCE),
            "raw_telemetry": readings(spark, DAYS)}


def test_bad_rows_are_set_aside_and_the_marts_built(spark, scratch_dir, tmp_path, raw):
    for name, table in raw.items():
        table.union(table).write.parquet(f"{tmp_path}/{name}.parquet")
    spark.conf.set("fleetspark.warehouse", scratch_dir)
    try:
        mart = {row.vehicle_id: row for row in jobs.refresh_clean_fleet(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.unset("fleetspark.warehouse")
    assert sorted(mart) == [7, 8]
    assert (mart[7].total_costs, mart[7].total_km_driven, mart[7].cost_per_km) == (Decimal("500.00"), 250.0, 2.0)
    aside = TableStore(spark, scratch_dir).read("quarantine", "raw_maintenance_costs").collect()
    assert {row.maintenance_id: row.broken_checks for row in aside} == {
        2: ["vehicle_id relationships"], 3: ["cost_type not_null"]}


def test_one_model_is_built_from_stored_tables_and_views_last(spark, scratch_dir, raw):
    store = TableStore(spark, scratch_dir)
    load_raw(store, *raw.values())
    night = FleetRefresh(store, DAYS[-1])
    for name in ("raw_vehicles", "raw_maintenance_costs", "raw_telemetry", "dim_vehicles", "maintenance_facts",
                 "telemetry_daily", "cost_per_km"):
        night.build(name)
    store.replace(raw["raw_vehicles"].filter("vehicle_id = 7"), "raw", "raw_vehicles")
    FleetRefresh(store, DAYS[-1]).build("dim_vehicles")
    later = TableStore(spark.newSession(), scratch_dir)
    assert read_model(later, "raw_vehicles").count() == read_model(later, "dim_vehicles").count() == 1
    assert read_model(later, "cost_per_km").select("vehicle_id").distinct().count() == 3
