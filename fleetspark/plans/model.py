"""The fleet model over one folder of loaded tables.

``FleetModel`` wires the operators into the layers of the nightly build
(staged views, intermediate tables, marts) lazily: nothing runs until a
result is written or collected, so Catalyst sees each report as a single
plan and prunes and pushes down across layers.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fleetspark.operators import maintenance as mnt
from fleetspark.operators import marts, staging, telemetry
from fleetspark.session import resolve_as_of
from fleetspark.sources.tables import FleetTables


class FleetModel:
    """Layers of the fleet model over the tables in ``folder``.

    A job counts at most ``max_downtime_days`` days of downtime; None lifts
    the limit.
    """

    def __init__(self, spark: SparkSession, folder: str, as_of: dt.date | str | None = None,
                 max_downtime_days: int | None = mnt.MAX_DOWNTIME_DAYS):
        self.spark = spark
        self.tables = FleetTables(spark, folder)
        self.max_downtime_days = max_downtime_days
        self.as_of = resolve_as_of(spark, as_of)

    # Raw layer
    @property
    def raw_vehicles(self) -> DataFrame:
        return self.tables.raw_vehicles

    @property
    def raw_maintenance(self) -> DataFrame:
        return self.tables.raw_maintenance_costs

    @property
    def raw_telemetry(self) -> DataFrame:
        return self.tables.raw_telemetry

    @property
    def late_telemetry(self) -> DataFrame:
        return self.tables.late_telemetry

    @property
    def probes(self) -> DataFrame:
        return self.tables.availability_probes

    # Staging
    @cached_property
    def vehicles(self) -> DataFrame:
        return staging.stage_vehicles(self.raw_vehicles)

    @cached_property
    def maintenance(self) -> DataFrame:
        return staging.stage_maintenance(self.raw_maintenance)

    @cached_property
    def readings(self) -> DataFrame:
        return staging.stage_telemetry(self.raw_telemetry)

    # Intermediate
    @cached_property
    def dim(self) -> DataFrame:
        return staging.dim_vehicles(self.vehicles)

    @cached_property
    def facts(self) -> DataFrame:
        return mnt.maintenance_facts(self.maintenance, self.as_of)

    @cached_property
    def daily(self) -> DataFrame:
        return telemetry.telemetry_daily(self.readings)

    @cached_property
    def downtime(self) -> DataFrame:
        return mnt.downtime_days(self.raw_maintenance, self.as_of, self.max_downtime_days)

    # Marts
    @cached_property
    def cpk(self) -> DataFrame:
        return marts.cost_per_km(self.dim, self.facts, self.daily)

    @cached_property
    def availability(self) -> DataFrame:
        return marts.fleet_availability(self.dim, self.downtime)

    def raw_tables(self) -> dict[str, DataFrame]:
        return {"raw_vehicles": self.raw_vehicles,
                "raw_maintenance_costs": self.raw_maintenance,
                "raw_telemetry": self.raw_telemetry}
