"""Bring the stored cost-per-km mart up to date after readings arrived late.

The mart is stored by month. Late readings change the km of some vehicle-days;
only the months in which a vehicle's km really changed are written again, and
each such vehicle and month is reported with its old and new figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.expressions import month_start, safe_ratio
from fleetspark.operators import marts
from fleetspark.plans import daily_refresh as dr
from fleetspark.plans.refresh import read_model
from fleetspark.sources.store import TableStore
from fleetspark.streaming.telemetry_stream import recompute_days

MART = ("marts", "cost_per_km")
REPORT = ("marts", "restated_months")
LEAST_KM = 0.001
MONTH_KEYS = ["vehicle_id", "period_start"]


def take_in_late_readings(store: TableStore, late: DataFrame, run_name: str) -> DataFrame:
    """Store late readings and correct the vehicle-days that they change.

    The daily table must have been built with its state. Returns vehicle_id and
    period_start of every month that may have changed.
    """
    dr.append_readings(store, late, track_state=True)
    days = recompute_days(store, late.select("vehicle_id", F.to_date("timestamp").alias("date")).distinct())
    changed = ("state", f"late_readings/{run_name}")
    store.replace(days, *changed)
    dr.upsert_daily(store, store.read(*changed), run_name)
    return (store.read(*changed).filter(F.col("date").isNotNull())
            .select("vehicle_id", month_start("date").alias("period_start")).distinct())


def restate_cost_per_km(store: TableStore, months: DataFrame, least_km: float = LEAST_KM) -> DataFrame:
    """Update the stored mart for the given vehicles and months, and return the report of what changed.

    Months without a change of more than ``least_km`` stay as they are, and so
    do their files. The report is stored beside the mart. Both are staged
    first, so that a restatement that was stopped is finished by the next one,
    which then reports the same changes.
    """
    attempt = dr.unfinished_attempt(store, "restatements")
    rows = ("state", f"{attempt}/mart")
    if not store.has_marker("state", f"{attempt}/staged"):
        mart = read_model(store, "cost_per_km")
        dates = dr.dates_of(months, "period_start")
        daily = dr.read_daily(store).filter(month_start("date").isin(dates)) if dates else dr.read_daily(store).limit(0)
        km = (marts.monthly_km(daily).join(months, MONTH_KEYS, "left_semi")
              .withColumnRenamed("total_km_driven", "new_km"))
        compared = mart.join(km, MONTH_KEYS, "left").withColumn(
            "changed", F.coalesce(F.abs(F.col("new_km") - F.col("total_km_driven")) > least_km, F.lit(False)))
        new_ratio = safe_ratio(F.col("total_costs"), F.col("new_km"))
        store.replace(compared.filter("changed").select(
            *MONTH_KEYS, "total_costs", F.col("total_km_driven").alias("old_km"), "new_km",
            F.col("cost_per_km").alias("old_cost_per_km"), new_ratio.alias("new_cost_per_km")).distinct(), *REPORT)
        touched = [day for day in dr.dates_of(store.read(*REPORT), "period_start")]
        updated = (compared.filter(F.col("period_start").isin(touched) if touched else F.lit(False))
                   .withColumn("cost_per_km", F.when(F.col("changed"), new_ratio).otherwise(F.col("cost_per_km")))
                   .withColumn("total_km_driven", F.when(F.col("changed"), F.col("new_km")).otherwise(F.col("total_km_driven"))))
        store.replace(updated.select(*mart.columns), *rows, partition_by=("period_start",))
        store.put_marker("state", f"{attempt}/staged")
    store.replace_partitions(store.read(*rows), *MART, "period_start")
    store.put_marker("state", f"{attempt}/published")
    return store.read(*REPORT)
