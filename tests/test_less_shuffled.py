"""Jobs over many readings shuffle only the rows that need it. The rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from fleetspark.operators import quality
from fleetspark.plans import daily_refresh as dr
from fleetspark.plans import landing
from fleetspark.plans import telemetry_checks as tc
from fleetspark.sources import schemas
from fleetspark.sources.store import TableStore


def reading(event, day, speed=1.0, vehicle=1):
    return event, vehicle, dt.datetime(2024, 6, day, 8), 1.0, True, speed


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_write_empties_many_dates(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    dr.store_readings(store, spark.createDataFrame([reading(day, day) for day in (1, 2, 3)], schemas.RAW_TELEMETRY))
    dates = ["event_date=2024-06-01", "event_date=2024-06-02"]
    store.empty_partitions(*dr.RAW_TELEMETRY, dates)
    assert [row.event_id for row in dr.read_readings(store).collect()] == [3]
    first, second = ({path.name for path in Path(store.path(*dr.RAW_TELEMETRY), date).glob("*.parquet")} for date in dates)
    assert first == second and len(first) == 1


def test_rows_with_ids_of_their_own_are_not_shuffled(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)

    def stored(rows, name):
        store.replace(rows, "state", name)
        return store.read("state", name)

    rows = [reading(1, 1), reading(2, 1), reading(2, 1), reading(3, 1), reading(3, 2), reading(None, 1), reading(None, 1),
            reading(4, 1, vehicle=9)]
    raw = stored(spark.createDataFrame(rows, schemas.RAW_TELEMETRY), "raw")
    vehicles = spark.createDataFrame([(1, "P", "Car", "Active")], schemas.RAW_VEHICLES)
    checked = quality.with_broken_checks(raw, "raw_telemetry", {"raw_vehicles": vehicles}, stored)
    assert sorted((row.event_id or 0, row.broken_checks) for row in checked.collect()) == [
        (0, ["event_id not_null"]), (1, []), (2, []), (3, ["event_id unique"]), (3, ["event_id unique"]),
        (4, ["vehicle_id relationships"])]
    assert "hashpartitioning(event_id" not in plan_of(checked)


def test_only_stored_readings_that_were_sent_again_are_shuffled(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    dr.store_readings(store, spark.createDataFrame([reading(1, 1), reading(2, 1), reading(None, 1)], schemas.RAW_TELEMETRY))
    landing.build_known_ids(store)
    drop = [(*row, dt.datetime(2024, 7, 1, hour)) for hour, row in enumerate(
        [reading(1, 1), reading(2, 1, speed=5.0), reading(3, 1), reading(3, 1)])]
    landing.land_once(store, spark.createDataFrame(drop, schemas.TELEMETRY_DROPS), 1)
    resends = store.read("quarantine", f"{landing.RESENDS}/night=1")
    assert sorted((row.event_id, row.differs) for row in resends.collect()) == [(1, False), (2, True), (3, False)]
    copies = landing._stored_copies(store, store.read("state", "landings/1/resent"))
    assert sorted(row[0].event_id for row in copies.collect()) == [1, 2, 3]
    assert "hashpartitioning" not in plan_of(copies).split("LeftSemi")[1]


def test_ids_meet_before_their_bitmap_is_made(spark):
    readings = dr.with_event_date(spark.createDataFrame([reading(1, 1), reading(2, 1)], schemas.RAW_TELEMETRY))
    _, below_whole, *_ = plan_of(tc._event_ids(readings)).split("bitmap_construct_agg(")
    assert "Exchange" not in below_whole
