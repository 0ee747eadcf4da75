"""What is known of a vehicle at the start of a month, to tell how likely it needs a corrective repair in it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.expressions import month_start
from fleetspark.operators.staging import active_vehicles

CORRECTIVE, PREVENTIVE = "Corretiva", "Preventiva"
# Months that a model learns from, and how many before each of them count as its history.
LEARNED_MONTHS = 6
HISTORY_MONTHS = 6
FEATURES = ["corrective_1", "corrective_3", "corrective_6", "preventive_3", "preventive_6", "open_jobs", "km", "days_driven"]


def _months_after(month: dt.date, count: int) -> Column:
    return F.add_months(F.lit(month), count)


def vehicle_months(vehicles: DataFrame, maintenance: DataFrame, daily: DataFrame, month: dt.date) -> DataFrame:
    """One row per Active vehicle and month, for ``month`` and the LEARNED_MONTHS before it.

    ``FEATURES`` are counts on a log scale of what was known when the month
    began: corrective and preventive jobs entered in the months before, jobs
    open at that time, and last month's km and days driven; 0 where nothing is
    known. ``broke_down`` tells whether a corrective job was entered in the month. Rows dated ``month``
    or later change none of this but ``broke_down`` of ``month``: a return from
    then on counts as none. Repeated rows count once.
    """
    first = _months_after(month, -LEARNED_MONTHS - HISTORY_MONTHS)
    spine = (active_vehicles(vehicles).select("vehicle_id").distinct()
             .withColumn("month", F.explode(F.sequence(first, F.lit(month), F.expr("INTERVAL 1 MONTH")))))
    returned = F.when(F.col("return_date") < F.lit(month), F.to_date("return_date"))
    jobs = (maintenance.filter(F.to_date("entry_date") < _months_after(month, 1))
            .select("maintenance_id", "vehicle_id", "cost_type", month_start("entry_date").alias("month"),
                    month_start(returned).alias("returned")).distinct())
    entered = jobs.groupBy("vehicle_id", "month").agg(
        F.count_if(F.col("cost_type") == CORRECTIVE).alias("corrective"),
        F.count_if(F.col("cost_type") == PREVENTIVE).alias("preventive"))
    since = F.greatest(F.add_months("month", 1), first)
    until = F.coalesce("returned", F.lit(month))
    still_open = (jobs.filter(since <= until)
                  .select("vehicle_id", F.explode(F.sequence(since, until, F.expr("INTERVAL 1 MONTH"))).alias("month"))
                  .groupBy("vehicle_id", "month").agg(F.count("*").alias("open_jobs")))
    driven = (daily.filter(F.col("date") < F.lit(month))
              .groupBy("vehicle_id", F.add_months(month_start("date"), 1).alias("month"))
              .agg(F.sum("total_km_driven").alias("km"), F.count_if(F.col("total_km_driven") > 0).alias("days_driven")))
    by_vehicle = Window.partitionBy("vehicle_id").orderBy("month")

    def before(column: str, months: int) -> Column:
        return F.sum(F.coalesce(column, F.lit(0))).over(by_vehicle.rowsBetween(-months, -1))

    known = spine.join(entered, ["vehicle_id", "month"], "left").join(still_open, ["vehicle_id", "month"], "left").join(
        driven, ["vehicle_id", "month"], "left")
    counted = known.select(
        "vehicle_id", "month", (F.coalesce("corrective", F.lit(0)) > 0).alias("broke_down"),
        *[before(kind, months).alias(f"{kind}_{months}") for kind, months in
          (("corrective", 1), ("corrective", 3), ("corrective", 6), ("preventive", 3), ("preventive", 6))],
        "open_jobs", "km", "days_driven")
    return (counted.filter(F.col("month") >= _months_after(month, -LEARNED_MONTHS))
            .select("vehicle_id", "month", "broke_down",
                    *[F.log1p(F.coalesce(F.col(name).cast("double"), F.lit(0.0))).alias(name) for name in FEATURES]))
