"""The history of the vehicle list, from full exports of it.

A version of a vehicle holds from the first export that lists it with certain
values to the first one that doesn't. If an export lists a vehicle more than
once, the row with the highest ``row_id`` counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.expressions import MONEY_SUM, as_of_literal, month_start, safe_ratio

VALUES = ["plate", "type", "status"]
VERSION_COLUMNS = ["vehicle_id", *VALUES, "valid_from", "valid_to"]


def listed_vehicles(exports: DataFrame) -> DataFrame:
    """One row per export and vehicle."""
    values = F.max_by(F.struct(*VALUES), "row_id").alias("_v")
    return (exports.groupBy("export_date", "vehicle_id").agg(values)
            .select("export_date", "vehicle_id", *[F.col("_v")[name].alias(name) for name in VALUES]))


def vehicle_versions(exports: DataFrame) -> DataFrame:
    """All versions from all exports at once; the latest export leaves its versions open (valid_to null)."""
    by_date = Window.partitionBy(F.lit(0)).orderBy("export_date")  # one row per export
    dates = exports.select("export_date").distinct().select(
        "export_date", F.row_number().over(by_date).alias("nth"), F.lead("export_date").over(by_date).alias("next_export"))
    by_vehicle = Window.partitionBy("vehicle_id").orderBy("nth")
    values = F.struct(*VALUES)
    listed = listed_vehicles(exports).join(F.broadcast(dates), "export_date")
    same = (F.lag("nth").over(by_vehicle) == F.col("nth") - 1) & F.lag(values).over(by_vehicle).eqNullSafe(values)
    return (listed.withColumn("changed", ~F.coalesce(same, F.lit(False)))
            .withColumn("version", F.count_if("changed").over(by_vehicle))
            .groupBy("vehicle_id", "version", *VALUES)
            .agg(F.min("export_date").alias("valid_from"), F.max_by("next_export", "nth").alias("valid_to"))
            .select(*VERSION_COLUMNS))


def next_versions(open_versions: DataFrame, export: DataFrame, export_date: dt.date) -> DataFrame:
    """The versions that one more export closes, opens and leaves open.

    ``open_versions`` are those without an end; closed ones aren't needed.
    """
    old = open_versions.select("vehicle_id", F.struct(*VALUES).alias("old"), "valid_from")
    new = listed_vehicles(export).select("vehicle_id", F.struct(*VALUES).alias("new"))
    both = old.join(new, "vehicle_id", "full")
    stays = F.col("old").isNotNull() & F.col("new").isNotNull() & F.col("old").eqNullSafe(F.col("new"))
    day = as_of_literal(export_date)

    def version(values: str, valid_from: Column, valid_to: Column) -> Column:
        return F.struct(F.col(values).alias("values"), valid_from.alias("valid_from"), valid_to.cast("date").alias("valid_to"))

    versions = F.when(stays, F.array(version("old", F.col("valid_from"), F.lit(None)))).otherwise(F.filter(F.array(
        version("old", F.col("valid_from"), day), version("new", day, F.lit(None))), lambda v: v["values"].isNotNull()))
    return (both.select("vehicle_id", F.explode(versions).alias("_v"))
            .select("vehicle_id", *[F.col("_v.values")[name].alias(name) for name in VALUES], "_v.valid_from", "_v.valid_to"))


def costs_by_type_as_listed(history: DataFrame, costs: DataFrame, km: DataFrame, as_of: dt.date) -> DataFrame:
    """Monthly cost per km by type, over the vehicles that were Active when the month ended.

    ``history`` holds vehicle versions, ``costs`` and ``km`` one row per vehicle
    and month. Months run from the first export to the last one that ended
    before ``as_of``. A version holds on few month ends, so each is paired with
    those alone.
    """
    first_end, last_end = F.last_day(F.min("valid_from")), F.last_day(F.add_months(as_of_literal(as_of), -1))
    span = history.agg(first_end.alias("first_end"), last_end.alias("last_end"))
    start = F.greatest("first_end", F.last_day("valid_from"))
    end = F.least("last_end", F.coalesce(F.last_day(F.date_sub("valid_to", 1)), "last_end"))
    months = F.when(start <= end, F.sequence(month_start(start), month_start(end), F.expr("interval 1 month")))
    holds = F.coalesce(F.last_day("period_start") < F.col("valid_to"), F.lit(True))
    listed = (history.filter("status = 'Active'").join(F.broadcast(span))
              .select("vehicle_id", "type", "valid_to", F.explode(months).alias("period_start")).filter(holds))
    joined = (listed.join(costs.select("vehicle_id", "period_start", "total_costs"), ["vehicle_id", "period_start"], "left")
              .join(km, ["vehicle_id", "period_start"], "left"))
    total_km = F.coalesce(F.sum("total_km_driven"), F.lit(0.0))
    total = F.coalesce(F.sum("total_costs"), F.lit(0).cast(MONEY_SUM)).cast("decimal(30,2)")
    return (joined.groupBy("period_start", "type")
            .agg(F.count(F.lit(1)).alias("vehicles"), total.alias("total_costs"), total_km.alias("total_km_driven"))
            .withColumn("cost_per_km", safe_ratio(F.col("total_costs"), F.col("total_km_driven"))))
