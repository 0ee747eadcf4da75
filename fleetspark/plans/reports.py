"""Read-only reports over a folder of loaded fleet tables.

Reports on cost per km build and store that mart first, and read only it.
Each function takes a session and the folder holding the loaded tables
(``raw_vehicles``, ``raw_maintenance_costs``, ``raw_telemetry``,
``late_telemetry``, ``availability_probes``) and returns a lazy DataFrame.
The reference date is ``fleetspark.asOf``, or today.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetspark.operators import availability as av
from fleetspark.operators import maintenance as mnt
from fleetspark.operators import incremental, marts, quality, service, staging, telemetry
from fleetspark.operators.trips import trips as find_trips
from fleetspark.plans.jobs import cost_per_km
from fleetspark.plans.model import FleetModel


def _model(spark: SparkSession, folder: str) -> FleetModel:
    return FleetModel(spark, folder)


# Telemetry
def event_km(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading, its predecessor's odometer and the km credited."""
    return telemetry.event_km(_model(spark, folder).readings)


def odometer_falls(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose odometer fell below the previous reading's."""
    return telemetry.odometer_falls(_model(spark, folder).readings)


def daily_km_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle-days whose credited km include physically impossible rises."""
    return telemetry.daily_km_outliers(_model(spark, folder).readings)


def trips(spark: SparkSession, folder: str) -> DataFrame:
    """Each vehicle's trips with their km, and the km gained unseen before them."""
    return find_trips(_model(spark, folder).readings)


def tied_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of one vehicle sharing a timestamp (undefined order)."""
    return telemetry.tied_readings(_model(spark, folder).readings)


def fleet_daily_km(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet-wide driving per day."""
    return telemetry.fleet_daily_km(_model(spark, folder).daily)


def vehicle_idle_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of engine-on readings at speed 0 per vehicle-day."""
    return telemetry.idle_share(_model(spark, folder).readings)


def late_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of arrival, how many readings came late and by how many days."""
    return telemetry.late_arrival_lag(_model(spark, folder).tables.telemetry_drops)


def lookback_tradeoff(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that nightly runs would read and miss, for each lookback."""
    m = _model(spark, folder)
    return incremental.lookback_tradeoff(m.raw_telemetry, m.tables.telemetry_drops)


def monthly_km(spark: SparkSession, folder: str) -> DataFrame:
    """Km per vehicle and calendar month."""
    return marts.monthly_km(_model(spark, folder).daily)


# Staging and dimension
def active_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    return staging.active_vehicles(_model(spark, folder).vehicles)


# Workshop jobs
def open_jobs(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return mnt.open_jobs(m.raw_maintenance, m.as_of)


def km_while_in_workshop(spark: SparkSession, folder: str) -> DataFrame:
    """Days a vehicle drove although a workshop job held it all day."""
    m = _model(spark, folder)
    return mnt.km_while_in_workshop(m.raw_maintenance, m.daily, m.as_of)


def service_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Days and km between one workshop entry of a vehicle and the next."""
    m = _model(spark, folder)
    return service.service_intervals(m.raw_maintenance, m.raw_telemetry, m.as_of)


def open_job_aging_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Workshop backlog per vehicle type, banded by days open at as_of."""
    m = _model(spark, folder)
    return mnt.open_job_aging_by_type(m.raw_maintenance, m.vehicles, m.as_of)


def reversed_jobs(spark: SparkSession, folder: str) -> DataFrame:
    return mnt.reversed_jobs(_model(spark, folder).raw_maintenance)


def downtime_cap_hits(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return mnt.downtime_cap_hits(m.raw_maintenance, m.as_of)


def downtime_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return mnt.downtime_day_counts(m.raw_maintenance, m.as_of)


def overlapping_downtime_days(spark: SparkSession, folder: str) -> DataFrame:
    return mnt.overlapping_downtime_days(_model(spark, folder).downtime)


def workshop_stays(spark: SparkSession, folder: str) -> DataFrame:
    return mnt.workshop_stays(_model(spark, folder).downtime)


def monthly_costs_by_cost_type(spark: SparkSession, folder: str) -> DataFrame:
    return mnt.monthly_costs_by_cost_type(_model(spark, folder).maintenance)


def monthly_downtime_days(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return mnt.monthly_days_down(m.raw_maintenance, m.as_of)


def downtime_months(spark: SparkSession, folder: str) -> DataFrame:
    return marts.downtime_months(_model(spark, folder).downtime)


# Cost per km
def monthly_costs(spark: SparkSession, folder: str) -> DataFrame:
    return marts.monthly_costs(_model(spark, folder).facts)


def cost_per_km_full(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return marts.cost_per_km_full(m.dim, m.facts, m.daily)


def km_only_months(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return marts.km_only_months(m.dim, m.raw_maintenance, m.daily)


def last_closed_month(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return marts.last_closed_month(m.cpk, m.as_of)


def cpk_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Headline report: mean cost per km by vehicle type, last closed month."""
    m = _model(spark, folder)
    return marts.cpk_by_type(cost_per_km(spark, folder), m.as_of)


def cpk_by_type_weighted(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return marts.cpk_by_type(cost_per_km(spark, folder), m.as_of, weighted=True)


def cpk_by_type_monthly(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return marts.cpk_by_type_monthly(cost_per_km(spark, folder), m.as_of)


def costliest_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return marts.costliest_vehicles(cost_per_km(spark, folder), m.as_of, k=10)


def mart_preview(spark: SparkSession, folder: str) -> DataFrame:
    return marts.mart_preview(_model(spark, folder).cpk, 10)


# Availability
def vehicle_month_spine(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return marts.vehicle_month_spine(m.dim, m.downtime)


def availability_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return marts.availability_by_type(_model(spark, folder).availability)


def daily_fleet_downtime(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return marts.daily_fleet_downtime(m.dim, m.downtime, m.as_of)


def vehicle_month_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return marts.vehicle_month_scorecard(m.dim, m.cpk, m.availability)


def vehicle_totals(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return marts.vehicle_totals(m.dim, m.maintenance, m.daily, m.downtime)


def availability_check(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return av.availability_check(m.probes, m.raw_maintenance, m.as_of)


def covering_jobs(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return av.covering_jobs(m.probes, m.raw_maintenance, m.as_of)


def downtime_lookup(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return av.downtime_lookup(m.probes, m.downtime)


def available_probes(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return av.available_probes(m.probes, m.downtime)


def availability_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return av.availability_disagreements(m.probes, m.raw_maintenance, m.downtime, m.as_of)


# Default question of the ad-hoc availability report; callers pass their own.
ADHOC_VEHICLE = 1
ADHOC_DAY = dt.date(2024, 3, 15)


def vehicle_day_available(spark: SparkSession, folder: str,
                          vehicle_id: int = ADHOC_VEHICLE,
                          day: dt.date = ADHOC_DAY) -> DataFrame:
    m = _model(spark, folder)
    return av.vehicle_day_available(m.raw_maintenance, vehicle_id, day, m.as_of)


# Quality
def null_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_violations(_model(spark, folder).raw_tables())


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_keys(_model(spark, folder).raw_tables())


def unaccepted_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unaccepted_values(_model(spark, folder).raw_tables())


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_references(_model(spark, folder).raw_tables())


def recent_duplicate_events(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return quality.recent_duplicate_events(m.raw_telemetry, m.as_of, 7)


def future_dated_rows(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return quality.future_dated_rows(
        [("raw_telemetry", "timestamp", m.raw_telemetry.select("timestamp")),
         ("late_telemetry", "timestamp", m.late_telemetry.select("timestamp")),
         ("raw_maintenance_costs", "entry_date", m.raw_maintenance.select("entry_date")),
         ("raw_maintenance_costs", "return_date", m.raw_maintenance.select("return_date"))],
        m.as_of)
