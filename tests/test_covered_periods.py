"""Point availability equals a day-by-day check of jobs made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from fleetspark.operators import availability as av
from fleetspark.plans.model import FleetModel
from fleetspark.sources import schemas

AS_OF = dt.date(2024, 7, 1)


def made_up_jobs():
    draw = random.Random(5)
    jobs = []
    for job in range(60):
        entry = dt.datetime(2023, 11, 1) + dt.timedelta(days=draw.randrange(240), hours=draw.choice([0, 8]))
        days = draw.choice([-2, 0, 1, 20, 31, 45, 100, 200])
        back = None if job % 9 == 0 else entry + dt.timedelta(days=days, hours=draw.choice([0, 5]))
        jobs.append((job, job % 4, "Corretiva", 1.0, entry, back))
    return jobs + [(90, 1, None, None, None, None), (91, 3, None, None, dt.datetime(2020, 2, 29), None)]


def test_answers_equal_a_check_of_every_day(spark):
    jobs = made_up_jobs()
    days = [dt.date(2023, 10, 30) + dt.timedelta(days=i) for i in range(0, 280, 3)]
    days += [dt.date(1970, 1, 1), dt.date(2020, 2, 29), dt.date(2020, 3, 1), dt.date(2090, 1, 1)]
    asked = [(vehicle, day) for vehicle in [0, 1, 2, 3, None] for day in days]
    probes = spark.createDataFrame([(i, *question) for i, question in enumerate(asked)], schemas.AVAILABILITY_PROBES)
    maintenance = spark.createDataFrame(jobs, schemas.RAW_MAINTENANCE)

    def covering(vehicle, day):
        midnight = dt.datetime.combine(day, dt.time())
        return [j[0] for j in jobs if j[1] == vehicle and j[4] and
                j[4] <= midnight <= (j[5] or dt.datetime.combine(AS_OF, dt.time()))]

    expected = {i: covering(*question) for i, question in enumerate(asked)}
    answers = av.availability_check(probes, maintenance, AS_OF).collect()
    assert {r.probe_id: r.maintenance_id for r in answers} == {i: min(j, default=None) for i, j in expected.items()}
    assert len(answers) == len(asked)
    pairs = av.covering_jobs(probes, maintenance, AS_OF).collect()
    assert sorted((r.probe_id, r.maintenance_id) for r in pairs) == sorted((i, j) for i in expected for j in expected[i])


def test_a_long_job_gives_few_periods(spark):
    job = [(1, 1, None, 1.0, dt.datetime(2000, 1, 15), None)]
    periods = av.covered_periods(spark.createDataFrame(job, schemas.RAW_MAINTENANCE), AS_OF)
    # 17 days of January 2000, 293 months and July 1, 2024.
    assert periods.count() == 17 + 293 + 1


def test_downtime_limit_can_be_lifted(spark, tmp_path):
    job = [(1, 1, None, 1.0, dt.datetime(2020, 1, 1), None)]
    spark.createDataFrame(job, schemas.RAW_MAINTENANCE).write.parquet(f"{tmp_path}/raw_maintenance_costs.parquet")
    assert FleetModel(spark, str(tmp_path), AS_OF).downtime.count() == 1000
    every_day = (AS_OF - dt.date(2020, 1, 1)).days + 1
    assert FleetModel(spark, str(tmp_path), AS_OF, max_downtime_days=None).downtime.count() == every_day
