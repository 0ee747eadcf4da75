"""Workshop backlog by vehicle type and age band, on a hand-made fleet.

The fleet is made up for the test: a vehicle listed twice with the same type,
one listed with two types, a job of an unlisted vehicle, jobs on each band
edge, an undated job, one entered after as_of (2024-07-01) and a closed job
that must not count.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fleetspark.plans import reports
from fleetspark.sources import schemas

T = dt.datetime


@pytest.fixture(scope="module")
def backlog(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("backlog"))
    tables = {
        "raw_vehicles": ([(1, "AAA1A11", "Truck", "Active"), (2, "BBB2B22", "Van", "Active"),
                          (2, "BBB2B22", "Van", "Active"), (3, "CCC3C33", "Car", "Sold"),
                          (3, "CCC3C34", "Truck", "Active")], schemas.RAW_VEHICLES),
        "raw_maintenance_costs": ([
            (200, 1, "Corretiva", 10.0, T(2024, 6, 24, 9), None),     # 7 days
            (210, 1, "Corretiva", 5.0, T(2024, 6, 26, 9), None),      # 5 days
            (201, 1, "Preventiva", 20.0, T(2024, 6, 23, 9), None),    # 8 days
            (202, 2, "Corretiva", 30.0, T(2023, 7, 2, 9), None),      # 365 days
            (203, 2, "Corretiva", 40.0, T(2023, 7, 1, 9), None),      # 366 days
            (209, 2, "Preventiva", 1.005, T(2024, 6, 30, 9), None),   # 1 day
            (204, 3, "Corretiva", 50.0, T(2024, 6, 1, 9), None),      # 30 days, two types
            (205, 9, "Corretiva", 60.0, T(2024, 5, 2, 9), None),      # unlisted vehicle
            (206, 1, "Corretiva", 70.0, None, None),                  # no entry date
            (207, 1, "Corretiva", 80.0, T(2024, 7, 5, 9), None),      # after as_of
            (208, 1, "Corretiva", 90.0, T(2024, 6, 1, 9), T(2024, 6, 5, 9)),  # closed
        ], schemas.RAW_MAINTENANCE),
        "raw_telemetry": ([], schemas.RAW_TELEMETRY),
        "late_telemetry": ([], schemas.RAW_TELEMETRY),
        "availability_probes": ([], schemas.AVAILABILITY_PROBES),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_backlog_bands_by_type(spark, backlog):
    got = sorted((tuple(r) for r in reports.open_job_aging_by_type(spark, backlog).collect()),
                 key=lambda r: (r[0] or "", r[2]))
    assert got == [
        (None, "31-90", 3, 1, Decimal("60.00"), 60),
        ("Car", "8-30", 2, 1, Decimal("50.00"), 30),
        ("Truck", "not yet entered", 0, 1, Decimal("80.00"), -4),
        ("Truck", "0-7", 1, 2, Decimal("15.00"), 7),
        ("Truck", "8-30", 2, 2, Decimal("70.00"), 30),
        ("Truck", "undated", 99, 1, Decimal("70.00"), None),
        ("Van", "0-7", 1, 1, Decimal("1.01"), 1),
        ("Van", "91-365", 4, 1, Decimal("30.00"), 365),
        ("Van", "over 365", 5, 1, Decimal("40.00"), 366),
    ]


def test_backlog_matches_open_jobs_when_types_are_unique(spark, backlog):
    # Vehicles 1, 2 and 9 have at most one type, so their jobs add up to the
    # open-job list exactly; vehicle 3's job counts once per type it carries.
    aging = reports.open_job_aging_by_type(spark, backlog)
    total = sum(r.open_jobs for r in aging.collect())
    open_ids = [r.vehicle_id for r in reports.open_jobs(spark, backlog).collect()]
    assert total == len(open_ids) + open_ids.count(3)
