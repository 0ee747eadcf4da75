"""Service intervals: what a vehicle drove between two workshop entries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.expressions import as_of_literal, days_between
from fleetspark.operators import telemetry


def service_intervals(maintenance: DataFrame, readings: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per workshop visit with the days and km since the visit before.

    Jobs of a vehicle entered at the same moment are one visit. The km are
    unknown (NULL) when the vehicle has no reading up to the visit before.

    Readings are scored and summed by vehicle and day, and a day with visits is
    split at them. Only these sums, one row per vehicle-day and visit, are then
    ordered by vehicle to find the visit that each stretch leads to.
    """
    visits = (maintenance.filter(F.to_date("entry_date") <= as_of_literal(as_of))
              .groupBy("vehicle_id", "entry_date")
              .agg(F.count_distinct("maintenance_id").alias("jobs"),
                   F.max(F.coalesce(F.col("cost_type") == "Corretiva", F.lit(False))).alias("corrective"))
              .withColumn("date", F.to_date("entry_date")))
    entries = visits.groupBy("vehicle_id", "date").agg(F.collect_list("entry_date").alias("entries"))
    reached = F.array_min(F.filter("entries", lambda entry: entry >= F.col("timestamp")))
    stretches = (telemetry.scored_readings(readings).filter(F.col("timestamp").isNotNull())
                 .join(entries, ["vehicle_id", "date"], "left")
                 .groupBy("vehicle_id", "date", reached.alias("entry_date"))
                 .agg(F.sum("km_driven").alias("km")))

    # Read backwards, the last entry seen is the next visit of a stretch.
    backwards = (Window.partitionBy("vehicle_id")
                 .orderBy(F.col("date").desc(), F.col("entry_date").desc_nulls_first())
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    in_order = Window.partitionBy("vehicle_id").orderBy("entry_date")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    driven_before = F.count("km").over(earlier) > 0
    return (stretches.unionByName(visits, allowMissingColumns=True)
            .withColumn("entry_date", F.last("entry_date", ignorenulls=True).over(backwards))
            .filter(F.col("entry_date").isNotNull())
            .groupBy("vehicle_id", "entry_date")
            .agg(F.max("jobs").alias("jobs"), F.max("corrective").alias("corrective"), F.sum("km").alias("km"))
            .withColumn("prev_entry_date", F.lag("entry_date").over(in_order))
            .select("vehicle_id", "entry_date", "jobs", "corrective", "prev_entry_date",
                    days_between(F.to_date("prev_entry_date"), F.to_date("entry_date")).alias("days_since"),
                    F.when(driven_before, F.coalesce("km", F.lit(0.0))).alias("km_since")))
