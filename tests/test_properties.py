"""Properties of the reports and their plans: km are never negative, the
days of a month add up, reading order does not matter, the lookback read is
a partition filter, and no plan runs Python code per row."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetspark.operators import incremental as inc
from fleetspark.operators import telemetry
from fleetspark.plans import daily_refresh as dr
from fleetspark.plans import jobs, reports
from fleetspark.plans.model import FleetModel
from fleetspark.plans.sql import names
from fleetspark.sources.store import TableStore
from tests.conftest import folder, rows_of_spark


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_km_never_negative(spark, scale):
    daily = jobs.telemetry_daily(spark, folder(scale))
    assert daily.filter(F.col("total_km_driven") < 0).count() == 0
    per_reading = reports.event_km(spark, folder(scale))
    assert per_reading.filter(F.col("km_driven") < 0).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_month_days_add_up(spark, scale):
    avail = jobs.fleet_availability(spark, folder(scale))
    bad = avail.filter((F.col("available_days") + F.col("maintenance_days") != F.col("total_days"))
                       | (F.col("total_days") != F.dayofmonth(F.last_day("period_start"))))
    assert bad.count() == 0


def test_reading_order_does_not_matter(spark):
    m = FleetModel(spark, folder("odd"))
    shuffled = m.readings.repartition(7).orderBy(F.xxhash64("event_id", "speed").desc())
    assert (rows_of_spark(telemetry.telemetry_daily(shuffled))
            == rows_of_spark(telemetry.telemetry_daily(m.readings)))


def test_lookback_read_prunes_date_partitions(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    dr.store_readings(store, FleetModel(spark, folder("sf0.001")).raw_telemetry)
    sliced = inc.lookback_slice(dr.read_readings(store), dt.date(2024, 6, 23), dt.date(2024, 7, 1))
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert ">= 2024-06-23" in plan and "<= 2024-07-01" in plan


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("name", [n for n in names() if hasattr(reports, n)])
def test_reports_run_no_python_per_row(spark, name):
    df = getattr(reports, name)(spark, folder("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), name
