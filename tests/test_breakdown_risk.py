"""The risk of corrective repairs: what counts as known, and how well it ranks vehicles.

The small fleet is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math

from fleetspark.operators.breakdowns import FEATURES, LEARNED_MONTHS, vehicle_months
from fleetspark.plans import breakdown_model, jobs
from fleetspark.sources import schemas
from fleetspark.sources.store import TableStore
from tests.conftest import folder

JUNE = dt.date(2024, 6, 1)


def day(month, number=10):
    return dt.datetime(2024, month, number)


def months_of(spark, job_rows, daily_rows=()):
    vehicles = spark.createDataFrame([(1, "A", "Car", "Active"), (1, "B", "Car", "Active"), (2, "C", "Van", "Active"), (3, "D", "Van", "Sold")],
                                     schemas.RAW_VEHICLES)
    daily = spark.createDataFrame(list(daily_rows), "vehicle_id long, date date, total_km_driven double")
    return vehicle_months(vehicles, spark.createDataFrame(job_rows, schemas.RAW_MAINTENANCE), daily, JUNE)


def test_what_was_known_when_the_month_began(spark):
    job_rows = [(1, 1, "Corretiva", 5.0, day(5), day(6, 3)), (1, 1, "Corretiva", 5.0, day(5), day(6, 3)), (2, 1, "Corretiva", 5.0, day(3), day(3, 12)),
                (3, 1, "Preventiva", None, day(4), day(5, 1)), (4, 3, "Corretiva", 5.0, day(5), None), (5, 2, None, 5.0, None, None),
                (6, 2, "Corretiva", 5.0, dt.datetime(2020, 1, 1), None)]
    rows = {(row.vehicle_id, row.month.month): row for row in months_of(
        spark, job_rows, [(1, dt.date(2024, 5, 31), 9.0), (1, dt.date(2024, 5, 1), 0.0), (1, JUNE, 99.0), (1, None, 1.0)]).collect()}
    assert len(rows) == 2 * (LEARNED_MONTHS + 1)

    def counts(*key):
        return [round(math.expm1(rows[key][name]), 6) for name in FEATURES]

    assert counts(1, 6) == [1, 2, 2, 1, 1, 1, 9, 1] and counts(1, 5) == [0, 1, 1, 1, 1, 1, 0, 0]
    assert counts(2, 6) == [0, 0, 0, 0, 0, 1, 0, 0]
    assert [rows[1, month].broke_down for month in (3, 4, 5, 6)] == [True, False, True, False]


def test_later_rows_change_no_risk(spark, scratch_dir):
    job_rows = [(k, 1 + k % 2, "Corretiva", 5.0, day(month), day(month, 20)) for k, month in enumerate([1, 2, 3, 5])]
    later = [(8, 2, "Corretiva", 5.0, day(6), None), (9, 1, "Corretiva", 5.0, day(7), None)]
    store = TableStore(spark, scratch_dir)
    known = months_of(spark, job_rows)
    breakdown_model.train(store, known, JUNE)
    before = {row.vehicle_id: row for row in breakdown_model.score(store, known, JUNE).collect()}
    more = months_of(spark, job_rows + later, [(1, dt.date(2024, 6, 2), 50.0)])
    breakdown_model.train(store, more, JUNE)
    after = {row.vehicle_id: row for row in breakdown_model.score(TableStore(spark, scratch_dir), more, JUNE).collect()}
    assert {k: round(row.risk, 9) for k, row in before.items()} == {k: round(row.risk, 9) for k, row in after.items()}
    assert [after[k].broke_down for k in (1, 2)] == [False, True] and not before[2].broke_down


def test_a_fleet_without_jobs_has_no_risk(spark, scratch_dir):
    store, months = TableStore(spark, scratch_dir), months_of(spark, [(1, 9, None, None, None, None)])
    breakdown_model.train(store, months, JUNE)
    assert {row.risk for row in breakdown_model.score(store, months, JUNE).collect()} == {0.0}


def test_vehicles_that_broke_down_rank_higher(spark):
    rows = jobs.breakdown_risk(spark, folder("sf0.1")).collect()
    broken, sound = ([row.risk for row in rows if row.broke_down == kind] for kind in (True, False))
    right = sum((a > b) + (a == b) / 2 for a in broken for b in sound)
    assert right >= 0.58 * len(broken) * len(sound)
    assert abs(sum(broken + sound) / len(rows) - len(broken) / len(rows)) <= 0.1
