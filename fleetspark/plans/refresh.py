"""The nightly build: raw tables to both marts, checked layer by layer.

Models are built in dependency order. After each model is written, the data
checks declared on it run over the stored rows; a model is built only when
every check of every model it reads passed, otherwise it and its checks are
skipped. The staged models are views over the raw tables, and their checks
are reported under the raw table names.

Every table write is a full replace (static overwrite), except the daily
driving table, which is refreshed incrementally once it exists (see
``fleetspark.plans.daily_refresh``). A rerun after a stop therefore rewrites
the same tables and resumes the same daily run. ``as_of`` is resolved once by
the caller and passed to every model.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fleetspark.operators import maintenance as mnt
from fleetspark.operators import marts, quality, staging, telemetry
from fleetspark.plans import daily_refresh as dr
from fleetspark.plans.telemetry_checks import run_telemetry_checks
from fleetspark.sources import schemas
from fleetspark.sources.store import TableStore

REFRESH_REPORT_SCHEMA = ("table_name string, column_name string, check_name string, "
                         "status string, failures bigint")


@dataclass(frozen=True)
class Model:
    name: str                       # name of its checks in the quality report
    reads: tuple[str, ...]          # models it is built from
    layer: str                      # store layer, or "staging" for a view


# Build order; staged models carry their checks under the raw table names.
MODELS = (
    Model("raw_vehicles", (), "staging"),
    Model("raw_maintenance_costs", (), "staging"),
    Model("raw_telemetry", (), "staging"),
    Model("dim_vehicles", ("raw_vehicles",), "intermediate"),
    Model("maintenance_facts", ("raw_maintenance_costs",), "intermediate"),
    Model("telemetry_daily", ("raw_telemetry",), "intermediate"),
    Model("downtime_days", ("raw_maintenance_costs",), "intermediate"),
    Model("cost_per_km", ("dim_vehicles", "maintenance_facts", "telemetry_daily"), "marts"),
    Model("fleet_availability", ("dim_vehicles", "downtime_days"), "marts"),
)


# How each stored model is computed from as_of and the models that it reads.
RECIPES: dict[str, Callable[..., DataFrame]] = {
    "dim_vehicles": lambda as_of, vehicles: staging.dim_vehicles(vehicles),
    "maintenance_facts": lambda as_of, jobs: mnt.maintenance_facts(jobs, as_of),
    "telemetry_daily": lambda as_of, readings: telemetry.telemetry_daily(readings),
    "downtime_days": lambda as_of, jobs: mnt.downtime_days(jobs, as_of),
    "cost_per_km": lambda as_of, vehicles, facts, daily: marts.cost_per_km(vehicles, facts, daily),
    "fleet_availability": lambda as_of, vehicles, downtime: marts.fleet_availability(vehicles, downtime),
}
BY_NAME = {model.name: model for model in MODELS}
STORED_MODELS = [model.name for model in MODELS if model.layer != "staging"]


def store_model(store: TableStore, name: str, rows: DataFrame) -> DataFrame:
    """Replace one stored model by ``rows`` and return it as read back."""
    if name == "telemetry_daily":
        dr.replace_daily(store, rows)
    elif name == "cost_per_km":  # by month, so that later corrections rewrite only some of it
        store.replace(rows, BY_NAME[name].layer, name, partition_by=("period_start",))
    else:
        store.replace(rows, BY_NAME[name].layer, name)
    return read_model(store, name)


def read_model(store: TableStore, name: str) -> DataFrame:
    """A stored table, or the staged view over a raw table."""
    if name == "telemetry_daily":
        return dr.read_daily(store)
    if BY_NAME[name].layer == "staging":
        return store.read_view(staging.view_name(name))
    if name == "cost_per_km" and store.exists("marts", name):
        return store.spark.read.schema(schemas.COST_PER_KM).parquet(store.path("marts", name)).select(*marts.CPK_COLUMNS)
    return store.read(BY_NAME[name].layer, name)


class FleetRefresh:
    """One nightly build over the raw tables held in ``store``.

    ``store`` holds ``raw/raw_vehicles``, ``raw/raw_maintenance_costs`` and
    ``raw/raw_telemetry`` (the last partitioned by ``event_date``). Builds of
    the same night that should each update the daily table need names of
    their own; repeating a name finishes or keeps that build.
    """

    def __init__(self, store: TableStore, as_of: dt.date, lookback_days: int = 7, name: str = "refresh"):
        self.store = store
        self.as_of = as_of
        self.lookback_days = lookback_days
        self.name = name
        self.tables: dict[str, DataFrame] = {}

    def build(self, name: str) -> DataFrame:
        """Build one model alone from stored tables, and leave all others as they are."""
        model = BY_NAME[name]
        if model.layer == "staging":
            path = self.store.path("raw", name)
            return self.store.publish_view(staging.view_name(name), staging.view_sql(name, path),
                                           staging.STAGED[name](self.store.read("raw", name)).schema, path)
        if name == "telemetry_daily":
            return dr.DailyRefresh(self.store, self.as_of, self.lookback_days,
                                   run_name=f"{self.name}-{self.as_of.isoformat()}").run()
        inputs = [read_model(self.store, read) for read in model.reads]
        return store_model(self.store, name, RECIPES[name](self.as_of, *inputs))

    def run(self) -> DataFrame:
        """Build every model whose inputs passed; return the check report."""
        passed: dict[str, bool] = {}
        rows: list[tuple] = []
        for model in MODELS:
            checks = quality.checks_of(model.name)
            if not all(passed.get(r, False) for r in model.reads):
                passed[model.name] = False
                rows += [(c.table, c.column, c.kind, "skipped", None) for c in checks]
                continue
            self.tables[model.name] = self.build(model.name)
            # One small row per check: the failure counts are what decides
            # which models run next, so they are brought to the driver.
            found = (run_telemetry_checks(self.store, self.tables["raw_vehicles"]) if model.name == "raw_telemetry"
                     else quality.run_checks(self.tables, checks))
            counts = {(r["table_name"], r["column_name"], r["check_name"]): r["failures"] for r in found.collect()}
            failures = [counts[(c.table, c.column, c.kind)] for c in checks]
            passed[model.name] = all(f == 0 for f in failures)
            rows += [(c.table, c.column, c.kind, "pass" if f == 0 else "fail", f)
                     for c, f in zip(checks, failures)]
        return self.store.spark.createDataFrame(rows, REFRESH_REPORT_SCHEMA)


def load_raw(store: TableStore, vehicles: DataFrame, maintenance: DataFrame,
             readings: DataFrame) -> None:
    """Replace the three raw tables of ``store`` (telemetry by event date)."""
    store.replace(vehicles, "raw", "raw_vehicles")
    store.replace(maintenance, "raw", "raw_maintenance_costs")
    dr.store_readings(store, readings)
