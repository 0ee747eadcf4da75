"""Writing jobs over a folder of loaded fleet tables.

Each function takes a session and the folder holding the loaded tables,
runs a job that writes to a table store, and returns the resulting table as
read back. The store is a fresh folder under the session's warehouse root
(``fleetspark.warehouse``, else the shared checkpoint folder), so runs never
touch each other's tables. The reference date is ``fleetspark.asOf``, or today.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.operators import incremental as inc
from fleetspark.operators import marts, quality, staging, telemetry
from fleetspark.operators import vehicle_history as history
from fleetspark.operators.breakdowns import vehicle_months
from fleetspark.plans import breakdown_model
from fleetspark.plans import daily_refresh as dr
from fleetspark.plans import landing
from fleetspark.plans.exports import build_history, read_history, take_in_export
from fleetspark.plans.model import FleetModel
from fleetspark.plans.refresh import (
    BY_NAME, RECIPES, STORED_MODELS, FleetRefresh, load_raw, read_model, store_model)
from fleetspark.plans.repairs import repair_rollover
from fleetspark.plans.restatement import restate_cost_per_km, take_in_late_readings
from fleetspark.plans.warehouse import REPORT_SCHEMA, named_relations, publish_names
from fleetspark.session import warehouse_root
from fleetspark.sources import compaction, feeds, workshop_files
from fleetspark.sources.store import TableStore
from fleetspark.sources.tables import read_table

LOOKBACK_CONF = "fleetspark.lookbackDays"


def lookback_days(spark: SparkSession) -> int:
    """Days that a lookback run goes back: ``fleetspark.lookbackDays``, or 7."""
    return int(spark.conf.get(LOOKBACK_CONF, "7"))


def new_store(spark: SparkSession, root: str | None = None) -> TableStore:
    return TableStore(spark, warehouse_root(spark, root))


def _drops(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {f.name: read_table(spark, folder, f.name) for f in feeds.FEEDS}


# Loading
def _ingest(spark: SparkSession, folder: str, feed: feeds.Feed) -> DataFrame:
    store = new_store(spark)
    feeds.load(store, feed, read_table(spark, folder, feed.name))
    columns = [f.name for f in feed.fields] + list(feed.partition_by)
    return store.read("raw", feed.table).select(*columns)


def ingest_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """The vehicle drop typed into the raw vehicle table."""
    return _ingest(spark, folder, feeds.VEHICLE_FEED)


def ingest_maintenance(spark: SparkSession, folder: str) -> DataFrame:
    """The workshop-job drop typed into the raw maintenance table."""
    return _ingest(spark, folder, feeds.MAINTENANCE_FEED)


def ingest_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """The telemetry drop typed into the raw telemetry table, by event date."""
    return _ingest(spark, folder, feeds.TELEMETRY_FEED)


def load_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Load the three drops in order and report the rows each table holds."""
    return feeds.load_feeds(new_store(spark), _drops(spark, folder))


def feed_parse_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine table of the drops' unreadable fields."""
    return feeds.write_quarantine(new_store(spark), _drops(spark, folder))


def merge_workshop_files(spark: SparkSession, folder: str) -> DataFrame:
    """The current row of every job in the CSV files that workshops sent."""
    return workshop_files.merge_workshop_files(new_store(spark), read_table(spark, folder, "workshop_files"))


def store_raw_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Raw telemetry stored by event date and read back."""
    m = FleetModel(spark, folder)
    return dr.store_readings(new_store(spark), m.raw_telemetry)


# Single models, stored in their layer
def _staged_view(spark: SparkSession, folder: str, table: str) -> DataFrame:
    path = FleetModel(spark, folder).tables.path(table)
    schema = staging.STAGED[table](read_table(spark, folder, table)).schema
    return new_store(spark).publish_view(staging.view_name(table), staging.view_sql(table, path), schema, path)


def stage_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """The staged view of the vehicle list."""
    return _staged_view(spark, folder, "raw_vehicles")


def stage_maintenance(spark: SparkSession, folder: str) -> DataFrame:
    """The staged view of workshop jobs."""
    return _staged_view(spark, folder, "raw_maintenance_costs")


def stage_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """The staged view of readings."""
    return _staged_view(spark, folder, "raw_telemetry")


def dim_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """The vehicle dimension."""
    return store_model(new_store(spark), "dim_vehicles", FleetModel(spark, folder).dim)


def maintenance_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Workshop jobs with their days in the workshop."""
    return store_model(new_store(spark), "maintenance_facts", FleetModel(spark, folder).facts)


def telemetry_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily driving per vehicle rebuilt from all readings."""
    return store_model(new_store(spark), "telemetry_daily", FleetModel(spark, folder).daily)


def downtime_days(spark: SparkSession, folder: str) -> DataFrame:
    """One row per workshop job and day."""
    return store_model(new_store(spark), "downtime_days", FleetModel(spark, folder).downtime)


def cost_per_km(spark: SparkSession, folder: str) -> DataFrame:
    """The mart of monthly cost per km."""
    return store_model(new_store(spark), "cost_per_km", FleetModel(spark, folder).cpk)


def fleet_availability(spark: SparkSession, folder: str) -> DataFrame:
    """The mart of monthly availability."""
    return store_model(new_store(spark), "fleet_availability", FleetModel(spark, folder).availability)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store every model from the one before, then run all checks on what is stored."""
    m, store = FleetModel(spark, folder), new_store(spark)
    tables = {"raw_vehicles": m.vehicles, "raw_maintenance_costs": m.maintenance, "raw_telemetry": m.readings}
    for name in STORED_MODELS:
        inputs = [tables[read] for read in BY_NAME[name].reads]
        tables[name] = store_model(store, name, RECIPES[name](m.as_of, *inputs))
    return quality.quality_report({**tables, **m.raw_tables()})


# Incremental daily table
def _first_build(spark: SparkSession, folder: str, track_state: bool = False):
    """Store raw telemetry and build the daily table over all of it."""
    m = FleetModel(spark, folder)
    store = new_store(spark)
    dr.store_readings(store, m.raw_telemetry)
    dr.build_daily(store, dr.read_readings(store).drop("event_date"), track_state)
    return m, store


def lookback_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Readings the next lookback run reprocesses, read by date partition."""
    m, store = _first_build(spark, folder)
    dr.append_readings(store, m.late_telemetry)
    last = inc.last_stored_date(dr.read_daily(store))
    first, end = inc.lookback_window(last, m.as_of, lookback_days(spark))
    return inc.lookback_slice(dr.read_readings(store), first, end)


def incremental_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily table after a first build and one lookback run over late data."""
    m, store = _first_build(spark, folder)
    dr.append_readings(store, m.late_telemetry)
    return dr.DailyRefresh(store, m.as_of, lookback_days(spark)).run()


def rerun_incremental_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The lookback run stopped after replacing its first date, then resumed.

    The stop is simulated by publishing only the earliest staged date before
    the run is started again under the same name; the resumed run reuses the
    recorded window and staged rows and ends as an uninterrupted run would.
    """
    m, store = _first_build(spark, folder)
    dr.append_readings(store, m.late_telemetry)
    stopped = dr.DailyRefresh(store, m.as_of, lookback_days(spark), run_name="nightly")
    staged = store.spark.read.parquet(stopped.stage())
    first_date = staged.agg(F.min("date")).first()[0]
    dr.replace_daily_dates(store, staged.filter(F.col("date") == F.lit(first_date)))
    return dr.DailyRefresh(store, m.as_of, lookback_days(spark), run_name="nightly").run()


def seeded_incremental_daily(spark: SparkSession, folder: str) -> DataFrame:
    """As incremental_daily, each window's first reading seeded from state."""
    m, store = _first_build(spark, folder, track_state=True)
    dr.append_readings(store, m.late_telemetry, track_state=True)
    return dr.DailyRefresh(store, m.as_of, lookback_days(spark), seeded=True).run()


def incremental_vs_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Keys where the incremental daily table departs from a full rebuild."""
    m = FleetModel(spark, folder)
    rebuild = telemetry.telemetry_daily(m.raw_telemetry.unionByName(m.late_telemetry))
    return inc.daily_drift(incremental_daily(spark, folder), rebuild)


def ignored_late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Late readings the next lookback run will never pick up."""
    m = FleetModel(spark, folder)
    # The daily table has a row for every reading's date, so its last date
    # is the readings' last date.
    last = m.raw_telemetry.agg(F.max(F.to_date("timestamp"))).first()[0]
    return inc.ignored_late_events(m.late_telemetry, last, m.as_of, lookback_days(spark))


def upsert_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The daily table over raw telemetry merged with the late batch's days."""
    m, store = _first_build(spark, folder)
    batch = telemetry.telemetry_daily(m.late_telemetry)
    return dr.upsert_daily(store, batch, "late-batch")


def append_new_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert of a late batch that adds ``min_speed`` to the daily table."""
    m, store = _first_build(spark, folder)
    batch = telemetry.daily_from_scored(telemetry.scored_readings(m.late_telemetry),
                                        extra=[F.min("speed").alias("min_speed")])
    return dr.upsert_daily(store, batch, "late-batch-min-speed")


# Days of the month repaired by the backfill job.
BACKFILL_FIRST = dt.date(2024, 6, 1)
BACKFILL_LAST = dt.date(2024, 6, 30)


def backfill_daily_range(spark: SparkSession, folder: str,
                         first: dt.date = BACKFILL_FIRST,
                         last: dt.date = BACKFILL_LAST) -> DataFrame:
    """Daily table with a date range recomputed from full history."""
    m, store = _first_build(spark, folder, track_state=True)
    dr.append_readings(store, m.late_telemetry, track_state=True)
    return dr.backfill_daily(store, first, last)


# Nightly runs replayed by replay_daily_runs: the table starts with the days
# up to REPLAY_START - 1 day, then one run per night through REPLAY_END.
REPLAY_START = dt.date(2024, 6, 1)
REPLAY_END = dt.date(2024, 7, 1)


def replay_daily_runs(spark: SparkSession, folder: str,
                      start: dt.date = REPLAY_START, end: dt.date = REPLAY_END) -> DataFrame:
    """The daily table as a month of nightly lookback runs leaves it, after
    a last run over the late readings."""
    m = FleetModel(spark, folder)
    store = new_store(spark)
    readings = dr.store_readings(store, m.raw_telemetry)
    first_days = readings.filter(F.col("event_date") < F.lit(start)).drop("event_date")
    dr.build_daily(store, first_days)
    night = start
    while night <= end:
        dr.DailyRefresh(store, night, lookback_days(spark)).run()
        night += dt.timedelta(days=1)
    dr.append_readings(store, m.late_telemetry)
    return dr.DailyRefresh(store, end, lookback_days(spark), run_name=f"{end}-late").run()


# Nightly build
def refresh_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """Raw tables to staged views, intermediate tables and both marts, with
    the checks of each model; models downstream of a failed check are
    skipped."""
    m = FleetModel(spark, folder)
    store = new_store(spark)
    load_raw(store, m.raw_vehicles, m.raw_maintenance, m.raw_telemetry)
    return FleetRefresh(store, m.as_of, lookback_days(spark)).run()


def publish_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build every model in full and name all layers in SQL, then count the rows of each name from a new session.

    Failed checks stop nothing here: the names show what there is.
    """
    m, store = FleetModel(spark, folder), new_store(spark)
    load_raw(store, m.raw_vehicles, m.raw_maintenance, m.raw_telemetry)
    nightly = FleetRefresh(store, m.as_of, lookback_days(spark))
    for name in BY_NAME:
        nightly.build(name)
    found = named_relations(spark.newSession(), publish_names(store)).collect()
    return spark.createDataFrame(found, REPORT_SCHEMA)


def restated_months(spark: SparkSession, folder: str) -> DataFrame:
    """Months of the stored cost-per-km mart that late telemetry changes, old figures beside new ones."""
    m, store = _first_build(spark, folder, track_state=True)
    store_model(store, "cost_per_km", marts.cost_per_km(m.dim, m.facts, dr.read_daily(store)))
    return restate_cost_per_km(store, take_in_late_readings(store, m.late_telemetry, "late-telemetry"))


def run_selected_model(spark: SparkSession, folder: str, model: str = "telemetry_daily",
                       lookback: int = 14) -> DataFrame:
    """Build one model alone after late readings arrived.

    All models are stored first. Then only ``model`` is built, from the stored
    tables that it reads. One row per stored table tells what it holds.
    """
    m, store = FleetModel(spark, folder), new_store(spark)
    load_raw(store, m.raw_vehicles, m.raw_maintenance, m.raw_telemetry)
    nightly = FleetRefresh(store, m.as_of, lookback_days(spark))
    for name in BY_NAME:
        nightly.build(name)
    dr.append_readings(store, m.late_telemetry)
    FleetRefresh(store, m.as_of, lookback, name="selected").build(model)

    def size(name: str) -> DataFrame:
        table = read_model(store, name)
        km = F.coalesce(F.sum("total_km_driven"), F.lit(0.0)) if "total_km_driven" in table.columns else F.lit(None)
        return table.agg(F.count(F.lit(1)).alias("row_count"), km.cast("double").alias("total_km_driven")).select(
            F.lit(name).alias("model_name"), F.lit(name == model).alias("rebuilt"), "row_count", "total_km_driven")

    return reduce(DataFrame.unionByName, map(size, STORED_MODELS))


def refresh_clean_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """The nightly build over the raw rows that pass their checks.

    Other rows go to quarantine tables with the checks that they broke, so
    that they don't stop the build. Returns the mart of cost per km.
    """
    m, store = FleetModel(spark, folder), new_store(spark)
    kept: dict[str, DataFrame] = {}

    def stored(rows: DataFrame, name: str) -> DataFrame:
        store.replace(rows, "state", f"checking/{name}")
        return store.read("state", f"checking/{name}")

    for name, raw in m.raw_tables().items():
        store.replace(quality.with_broken_checks(raw, name, kept, stored), "state", f"checked/{name}")
        checked = store.read("state", f"checked/{name}")
        store.replace(checked.filter(F.size("broken_checks") > 0), "quarantine", name)
        kept[name] = checked.filter(F.size("broken_checks") == 0).drop("broken_checks")
    load_raw(store, kept["raw_vehicles"], kept["raw_maintenance_costs"], kept["raw_telemetry"])
    failed = FleetRefresh(store, m.as_of, lookback_days(spark)).run().filter("status <> 'pass'").collect()
    if failed:
        raise RuntimeError(f"checks failed on rows that were kept: {failed}")
    return read_model(store, "cost_per_km")


# Nights of refresh_from_drops; the last run looks back further, for stragglers.
DROPS_START = dt.date(2024, 7, 1)
DROPS_END = dt.date(2024, 7, 14)
CATCH_UP_DAYS = 14


def refresh_from_drops(spark: SparkSession, folder: str, start: dt.date = DROPS_START, end: dt.date = DROPS_END,
                       catch_up_days: int = CATCH_UP_DAYS) -> DataFrame:
    """The daily table after nightly runs over readings as they arrive.

    Each night lands the readings that arrived that day, then runs. Landing
    or running a night again changes nothing.
    """
    m, store = _first_build(spark, folder)
    drops = m.tables.telemetry_drops
    for night in (start + dt.timedelta(days=n) for n in range((end - start).days + 1)):
        arrived = drops.filter(F.to_date("arrived_at") == F.lit(night))
        dr.land_batch(store, arrived, "drops", night.toordinal())
        lookback = catch_up_days if night == end else lookback_days(spark)
        dr.DailyRefresh(store, night, lookback).run()
    return dr.read_daily(store)


def land_drops_once(spark: SparkSession, folder: str, start: dt.date = DROPS_START, end: dt.date = DROPS_END) -> DataFrame:
    """The readings that nightly drops add to the raw store, each one once however often it was sent."""
    m, store = FleetModel(spark, folder), new_store(spark)
    store.replace(dr.with_event_date(m.raw_telemetry), *dr.RAW_TELEMETRY, partition_by=("event_date",))
    landing.build_known_ids(store)
    nights = [start + dt.timedelta(days=n) for n in range((end - start).days + 1)]
    for night in nights:
        landing.land_once(store, m.tables.telemetry_drops.filter(F.to_date("arrived_at") == F.lit(night)), night.toordinal())
    return landing.landed_readings(store, [night.toordinal() for night in nights])


def compact_raw_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and files of each date of the raw store, before and after the files that nightly drops left are merged."""
    m, store = FleetModel(spark, folder), new_store(spark)
    dr.store_readings(store, m.raw_telemetry)
    drops = m.tables.telemetry_drops.withColumn("night", F.to_date("arrived_at"))
    for night in sorted(dr.dates_of(drops, "night")):
        dr.append_readings(store, drops.filter(F.col("night") == F.lit(night)))
    table = (store, *dr.RAW_TELEMETRY, "event_date", dr.READINGS_SCHEMA)
    store.replace(compaction.partition_files(*table), "state", "files_before")
    compaction.compact(*table)
    before, after = store.read("state", "files_before"), compaction.partition_files(*table)
    return (after.alias("a").join(before.alias("b"), F.col("a.event_date").eqNullSafe(F.col("b.event_date")))
            .select("a.event_date", F.col("a.rows").alias("readings"), F.col("b.files").alias("files_before"),
                    F.col("a.files").alias("files_after")))


# Exports that vehicle_history takes in one by one, after all earlier ones at once.
SINGLE_EXPORTS = 3


def vehicle_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of the vehicle list's rows, from exports taken in one after the other."""
    exports, store = FleetModel(spark, folder).tables.vehicle_exports, new_store(spark)
    dates = sorted(dr.dates_of(exports, "export_date"))
    first, later = dates[:-SINGLE_EXPORTS] or dates[:1], dates[-SINGLE_EXPORTS:] if len(dates) > SINGLE_EXPORTS else dates[1:]
    build_history(store, dr.on_dates(exports, first, "export_date"))
    for date in later:
        take_in_export(store, dr.on_dates(exports, [date], "export_date"), date)
    return read_history(store)


def costs_by_type_as_listed(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cost per km by type over the vehicles that were Active at the end of the month."""
    m = FleetModel(spark, folder)
    return history.costs_by_type_as_listed(history.vehicle_versions(m.tables.vehicle_exports), marts.monthly_costs(m.facts),
                                           marts.monthly_km(m.daily), m.as_of)


def repair_rollover_days(spark: SparkSession, folder: str) -> DataFrame:
    """The daily table after readings of rolled-over trackers got their true dates."""
    _, store = _first_build(spark, folder, track_state=True)
    return repair_rollover(store)


def breakdown_risk(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each Active vehicle was to need a corrective repair in the last month, by what was known when it began.

    The model is stored, and a store that has one for the month scores without training.
    """
    m, store = FleetModel(spark, folder), new_store(spark)
    month = (m.as_of.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    daily = telemetry.telemetry_daily(m.readings.filter(F.col("timestamp") < F.lit(month)))
    months = vehicle_months(m.vehicles, m.raw_maintenance, daily, month)
    store.replace(months, "state", f"vehicle_months/{month}")
    months = store.read("state", f"vehicle_months/{month}")
    if months.isEmpty():
        return months.select("vehicle_id", F.lit(0.0).alias("risk"), "broke_down")
    if not breakdown_model.is_trained(store, month):
        breakdown_model.train(store, months, month)
    return breakdown_model.score(store, months, month)
