"""Golden answers on a tiny hand-made fleet, worked out by hand.

The fleet (made up for the test): two Active vehicles and a sold one; a
closed Truck job of three workshop days overlapping a same-day job, an open
Van job that runs into as_of (2024-07-01), and a handful of readings with the
engine switched off in between.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fleetspark.plans import jobs, reports
from fleetspark.sources import schemas

T = dt.datetime
D = dt.date


@pytest.fixture(scope="module")
def fleet(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("fleet"))
    tables = {
        "raw_vehicles": ([(1, "AAA1A11", "Truck", "Active"), (2, "BBB2B22", "Van", "Active"),
                          (3, "CCC3C33", "Car", "Sold")], schemas.RAW_VEHICLES),
        "raw_maintenance_costs": ([
            (100, 1, "Corretiva", 300.0, T(2024, 6, 10, 8), T(2024, 6, 12, 17)),
            (101, 1, "Preventiva", 200.0, T(2024, 6, 11, 9), T(2024, 6, 11, 15)),
            (102, 2, "Corretiva", 50.0, T(2024, 6, 29, 10), None),
        ], schemas.RAW_MAINTENANCE),
        "raw_telemetry": ([
            (1, 1, T(2024, 6, 5, 8), 1000.0, True, 40.0),
            (2, 1, T(2024, 6, 5, 9), 1100.0, True, 80.0),
            (3, 1, T(2024, 6, 5, 10), 1150.0, False, 0.0),
            (4, 1, T(2024, 6, 5, 11), 1200.0, True, 60.0),
            (5, 2, T(2024, 6, 20, 8), 500.0, True, 30.0),
            (6, 2, T(2024, 6, 20, 9), 520.0, True, 50.0),
        ], schemas.RAW_TELEMETRY),
        "late_telemetry": ([], schemas.RAW_TELEMETRY),
        "availability_probes": ([(1, 1, D(2024, 6, 10)), (2, 1, D(2024, 6, 11)),
                                 (3, 2, D(2024, 7, 1)), (4, 3, D(2024, 6, 11))],
                                schemas.AVAILABILITY_PROBES),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_daily_km_skip_engine_off_reading(spark, fleet):
    rows = {(r.vehicle_id, r.date): r for r in jobs.telemetry_daily(spark, fleet).collect()}
    # 1000 -> 1100 on (100 km), 1150 engine off (0), 1200 on (50 km).
    assert rows[(1, D(2024, 6, 5))].total_km_driven == 150.0
    assert rows[(1, D(2024, 6, 5))].engine_on_events == 3
    assert rows[(2, D(2024, 6, 20))].total_km_driven == 20.0


def test_cost_per_km_counts_closed_jobs_only(spark, fleet):
    rows = {r.vehicle_id: tuple(r) for r in jobs.cost_per_km(spark, fleet).collect()}
    assert set(rows) == {1, 2}
    vehicle, plate, vtype, start, end, cost, km, cpk = rows[1]
    assert (plate, vtype, start, end) == ("AAA1A11", "Truck", D(2024, 6, 1), D(2024, 6, 30))
    assert cost == Decimal("500.00") and km == 150.0
    assert cpk == pytest.approx(500 / 150)
    # The Van's only job is open, so it has no cost month: one row with no
    # period, no cost and no km, even though it drove 20 km in June.
    assert rows[2] == (2, "BBB2B22", "Van", None, None, Decimal("0.00"), 0.0, 0.0)


def test_type_report_of_last_closed_month(spark, fleet):
    rows = [tuple(r) for r in reports.cpk_by_type(spark, fleet).collect()]
    assert len(rows) == 1
    assert rows[0][0] == "Truck" and rows[0][1] == pytest.approx(500 / 150)
    assert rows[0][2:] == (Decimal("500.00"), 150.0, 1)


def test_availability_counts_overlapping_days_once(spark, fleet):
    rows = {(r.vehicle_id, r.period_start): r
            for r in jobs.fleet_availability(spark, fleet).collect()}
    june_truck = rows[(1, D(2024, 6, 1))]
    # Jobs 100 (June 10-12) and 101 (June 11) overlap: 3 distinct days.
    assert (june_truck.total_days, june_truck.maintenance_days,
            june_truck.available_days) == (30, 3, 27)
    assert june_truck.availability_rate == pytest.approx(90.0)
    june_van = rows[(2, D(2024, 6, 1))]
    assert (june_van.maintenance_days, june_van.available_days) == (2, 28)
    july_van = rows[(2, D(2024, 7, 1))]
    # The open job runs to as_of: July 1 is down.
    assert (july_van.total_days, july_van.maintenance_days) == (31, 1)
    assert rows[(1, D(2024, 7, 1))].availability_rate == pytest.approx(100.0)
    assert {v for v, _ in rows} == {1, 2}


def test_point_availability_by_midnight_rule(spark, fleet):
    answers = {r.probe_id: (r.is_available, r.maintenance_id)
               for r in reports.availability_check(spark, fleet).collect()}
    # Entered 08:00 on June 10: the vehicle was still free at that midnight.
    assert answers[1] == (True, None)
    assert answers[2] == (False, 100)
    assert answers[3] == (False, 102)
    assert answers[4] == (True, None)
