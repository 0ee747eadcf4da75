"""Repair of stored readings whose tracker lost count of the weeks.

Satellite time counts weeks up to 1,024. A tracker that doesn't know of the
last rollover dates its readings 1,024 weeks too early.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.operators import incremental as inc
from fleetspark.operators import telemetry
from fleetspark.plans import daily_refresh as dr
from fleetspark.sources import compaction
from fleetspark.sources.schemas import TELEMETRY_COLUMNS
from fleetspark.sources.store import TableStore

ROLLOVER_DAYS = 1024 * 7
# No tracker of the fleet was in use before this day.
FIRST_TRUE_DAY = dt.date(2010, 1, 1)


def repair_rollover(store: TableStore, before: dt.date = FIRST_TRUE_DAY, days: int = ROLLOVER_DAYS,
                    run_name: str = "rollover") -> DataFrame:
    """Move stored readings dated before ``before`` by ``days`` days, and repair the daily table.

    The table and its day-last state must have been built with
    ``track_state``. Only dates that lose or gain readings, or on which a
    vehicle's first reading gets another predecessor, are written. The moved
    readings are staged first, so a repair that is run again under its name
    finishes what is left and moves nothing twice. Readings that streams
    landed are not moved.
    """
    job = f"repairs/{dr.daily_version(store)}/{run_name}"
    moved, readings, daily = (("state", f"{job}/{name}") for name in ("moved", "readings", "daily"))
    if store.has_marker("state", f"{job}/published"):
        return dr.read_daily(store)
    compaction.finish(store, *dr.RAW_TELEMETRY)
    if not store.has_marker("state", f"{job}/staged"):
        _stage(store, moved, readings, before, days)
        store.put_marker("state", f"{job}/staged")
    changes = store.read(*moved)
    old_dates = dr.dates_of(changes, "old_date")
    touched = sorted({*old_dates, *dr.dates_of(changes, "event_date")})
    _replace_dates(store, dr.RAW_TELEMETRY, readings, "event_date", old_dates)

    last = ("state", f"{job}/day_last")
    rows = dr.on_dates(dr.read_readings(store), touched, "event_date").select(*TELEMETRY_COLUMNS)
    store.replace(telemetry.last_of_day(rows), *last, partition_by=("date",))
    _replace_dates(store, dr.DAY_LAST, last, "date", old_dates)
    dr.forget_seeds(store)

    affected = sorted({*touched, *_next_days(store, changes)}, key=lambda day: (day is None, day))
    rows = dr.on_dates(dr.read_readings(store), affected, "event_date").select(*TELEMETRY_COLUMNS)
    store.replace(inc.daily_for_days(rows, dr.day_carries(store)), *daily, partition_by=("date",))
    _replace_dates(store, dr.DAILY, daily, "date", old_dates)
    store.put_marker("state", f"{job}/published")
    return dr.read_daily(store)


def _stage(store: TableStore, moved: tuple[str, str], corrected: tuple[str, str], before: dt.date, days: int) -> None:
    """Write the moved readings, and all readings of the dates that they leave or reach."""
    stored = store.spark.read.schema(dr.READINGS_SCHEMA).parquet(store.path(*dr.RAW_TELEMETRY))
    early = F.col("event_date") < F.lit(before)
    store.replace(stored.filter(early).withColumn("old_date", F.col("event_date"))
                  .withColumn("timestamp", F.col("timestamp") + F.make_dt_interval(F.lit(days)))
                  .withColumn("event_date", F.to_date("timestamp")), *moved)
    changes = store.read(*moved)
    reached = dr.on_dates(stored, dr.dates_of(changes, "event_date"), "event_date").filter(~early)
    store.replace(reached.unionByName(changes.drop("old_date")), *corrected, partition_by=("event_date",))


def _replace_dates(store: TableStore, table: tuple[str, str], staged: tuple[str, str], column: str,
                   old_dates: list[dt.date]) -> None:
    """Take over the staged dates, and empty old ones that have no rows any more."""
    if table == dr.DAILY:
        dr.publish_daily_dates(store, staged)
    else:
        store.replace_partitions(store.read(*staged), *table, column)
    stays = store.partition_values(*staged, column)
    store.empty_partitions(*table, [f"{column}={day.isoformat()}" for day in old_dates if day.isoformat() not in stays])


def _next_days(store: TableStore, changes: DataFrame) -> list[dt.date | None]:
    """Dates on which a vehicle has its first readings after a day that changed."""
    keys = (changes.select("vehicle_id", F.col("old_date").alias("date"))
            .union(changes.select("vehicle_id", "event_date")).withColumn("changed", F.lit(True)))
    days = (store.read(*dr.DAY_LAST).select("vehicle_id", "date", F.lit(False).alias("changed")).union(keys)
            .groupBy("vehicle_id", "date").agg(F.max("changed").alias("changed")))
    by_vehicle = Window.partitionBy("vehicle_id").orderBy(F.col("date").asc_nulls_last())
    return dr.dates_of(days.withColumn("after", F.lag("changed").over(by_vehicle)).filter("after"))
