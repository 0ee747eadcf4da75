"""Impossible odometer rises per vehicle-day, on hand-made readings.

The readings are made up for the test: normal driving, a rise of 10 km in
one minute, a rise at a repeated timestamp, a big rise with the engine off, a
rise just after midnight whose predecessor is the day before, an odometer
fall, an undated reading, and a rise at exactly 200 km/h, which is allowed.
"""

from __future__ import annotations

import datetime as dt

import pytest

from fleetspark.plans import jobs, reports
from fleetspark.sources import schemas

T = dt.datetime
D = dt.date


@pytest.fixture(scope="module")
def readings_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("glitches"))
    telemetry = [
        (1, 1, T(2024, 6, 5, 8, 0), 1000.0, True, 40.0),
        (2, 1, T(2024, 6, 5, 9, 0), 1100.0, True, 90.0),     # 100 km/h
        (3, 1, T(2024, 6, 5, 9, 1), 1110.0, True, 90.0),     # 600 km/h
        (4, 1, T(2024, 6, 5, 9, 1), 1115.0, True, 90.0),     # no time elapsed
        (5, 1, T(2024, 6, 5, 10, 0), 1300.0, False, 0.0),    # engine off
        (6, 1, T(2024, 6, 5, 23, 58), 1301.0, True, 10.0),
        (7, 1, T(2024, 6, 6, 0, 1), 1351.0, True, 50.0),     # 1,000 km/h over midnight
        (8, 1, T(2024, 6, 6, 1, 1), 1340.0, True, 50.0),     # odometer fell
        (9, 1, None, 2000.0, True, 50.0),                    # undated
        (10, 2, T(2024, 6, 5, 8, 0), 10.0, True, 0.0),
        (11, 2, T(2024, 6, 5, 8, 30), 110.0, True, 120.0),   # exactly 200 km/h
    ]
    tables = {
        "raw_vehicles": ([(1, "AAA1A11", "Truck", "Active"), (2, "BBB2B22", "Van", "Active")],
                         schemas.RAW_VEHICLES),
        "raw_maintenance_costs": ([], schemas.RAW_MAINTENANCE),
        "raw_telemetry": (telemetry, schemas.RAW_TELEMETRY),
        "late_telemetry": ([], schemas.RAW_TELEMETRY),
        "availability_probes": ([], schemas.AVAILABILITY_PROBES),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_impossible_rises_per_day(spark, readings_folder):
    got = sorted(tuple(r) for r in reports.daily_km_outliers(spark, readings_folder).collect())
    assert got == [
        (1, D(2024, 6, 5), 116.0, 2, 15.0),
        (1, D(2024, 6, 6), 50.0, 1, 50.0),
    ]


def test_outlier_days_keep_the_daily_km(spark, readings_folder):
    daily = {(r.vehicle_id, r.date): r.total_km_driven
             for r in jobs.telemetry_daily(spark, readings_folder).collect()}
    for r in reports.daily_km_outliers(spark, readings_folder).collect():
        assert r.total_km_driven == daily[(r.vehicle_id, r.date)]
        assert 0 < r.implausible_km <= r.total_km_driven
