"""Marts: monthly cost per km and monthly availability, and their roll-ups.

Both facts are aggregated to the (vehicle, month) grain before any join, so
the joins pair one row per vehicle-month at most and nothing is counted
twice. Joins to the vehicle dimension are plain equi-joins; adaptive
execution broadcasts the dimension only when its measured size is under the
broadcast threshold and falls back to a sort-merge join otherwise.

Semantics kept on purpose:

* costs land in the entry month of a closed job; km join on that cost month,
  so km of months without a closed job are not in ``cost_per_km`` (see
  ``cost_per_km_full`` and ``km_only_months``); an Active vehicle without
  closed jobs gets one row with no period and zeros;
* the type report's average is the plain mean of per-vehicle ratios;
  ``weighted_cost_per_km`` adds total cost over total km;
* the availability months are those with any downtime of any vehicle, and
  today's status applies to all history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.expressions import (
    MONEY_SUM, as_of_literal, days_in_month, month_start, percentage, safe_ratio)
from fleetspark.operators.staging import active_vehicle_ids, active_vehicles, one_row_per_vehicle

CPK_COLUMNS = ["vehicle_id", "plate", "type", "period_start", "period_end",
               "total_costs", "total_km_driven", "cost_per_km"]
AVAILABILITY_COLUMNS = ["vehicle_id", "plate", "type", "period_start", "period_end",
                        "total_days", "available_days", "maintenance_days",
                        "availability_rate"]


def _zero_money():
    return F.lit(0).cast(MONEY_SUM)


def monthly_costs(facts: DataFrame) -> DataFrame:
    """Exact spend of closed jobs per vehicle and entry month."""
    closed = facts.filter(F.col("return_date").isNotNull())
    return (closed.groupBy("vehicle_id",
                           month_start(F.to_date("entry_date")).alias("period_start"))
            .agg(F.sum("amount").cast(MONEY_SUM).alias("total_costs"))
            .select("vehicle_id", "period_start",
                    F.last_day("period_start").alias("period_end"), "total_costs"))


def monthly_km(daily: DataFrame) -> DataFrame:
    """Km per vehicle and calendar month from the daily table."""
    return (daily.groupBy("vehicle_id", month_start("date").alias("period_start"))
            .agg(F.sum("total_km_driven").alias("total_km_driven")))


def cost_per_km(vehicles: DataFrame, facts: DataFrame, daily: DataFrame) -> DataFrame:
    """Monthly cost per km of each Active vehicle row, by cost month."""
    costs = monthly_costs(facts)
    km = monthly_km(daily)
    joined = (active_vehicles(vehicles).select("vehicle_id", "plate", "type")
              .join(costs, "vehicle_id", "left")
              .join(km, ["vehicle_id", "period_start"], "left"))
    total_costs = F.coalesce("total_costs", _zero_money())
    total_km = F.coalesce("total_km_driven", F.lit(0.0))
    return joined.select(
        "vehicle_id", "plate", "type", "period_start", "period_end",
        total_costs.alias("total_costs"), total_km.alias("total_km_driven"),
        safe_ratio(total_costs, total_km).alias("cost_per_km"))


def cost_per_km_full(vehicles: DataFrame, facts: DataFrame, daily: DataFrame) -> DataFrame:
    """Cost per km over every month with a closed cost or with km."""
    costs = monthly_costs(facts).filter(F.col("period_start").isNotNull()) \
        .select("vehicle_id", "period_start", "total_costs")
    km = monthly_km(daily).filter(F.col("period_start").isNotNull())
    months = costs.join(km, ["vehicle_id", "period_start"], "full")
    total_costs = F.coalesce("total_costs", _zero_money())
    total_km = F.coalesce("total_km_driven", F.lit(0.0))
    return (active_vehicles(vehicles).select("vehicle_id", "plate", "type")
            .join(months, "vehicle_id")
            .select("vehicle_id", "plate", "type", "period_start",
                    F.last_day("period_start").alias("period_end"),
                    total_costs.alias("total_costs"), total_km.alias("total_km_driven"),
                    safe_ratio(total_costs, total_km).alias("cost_per_km")))


def km_only_months(vehicles: DataFrame, maintenance: DataFrame, daily: DataFrame) -> DataFrame:
    """Months an Active vehicle drove without a closed job entered that month."""
    cost_months = (maintenance
                   .filter(F.col("return_date").isNotNull() & F.col("entry_date").isNotNull())
                   .select("vehicle_id",
                           month_start(F.to_date("entry_date")).alias("period_start")))
    return (monthly_km(daily).filter(F.col("total_km_driven") > 0)
            .join(active_vehicle_ids(vehicles), "vehicle_id", "left_semi")
            .join(cost_months, ["vehicle_id", "period_start"], "left_anti")
            .select("vehicle_id", "period_start", "total_km_driven"))


def last_closed_month(cpk: DataFrame, as_of: dt.date) -> DataFrame:
    """One row: the latest period_end strictly before as_of (NULL if none)."""
    return (cpk.filter(F.col("period_end") < as_of_literal(as_of))
            .agg(F.max("period_end").alias("last_month_end")))


def _last_month_rows(cpk: DataFrame, as_of: dt.date) -> DataFrame:
    """Rows of the last closed month with km; joined to a one-row aggregate."""
    last = last_closed_month(cpk, as_of)
    return (cpk.join(F.broadcast(last), cpk["period_end"] == last["last_month_end"])
            .filter(F.col("total_km_driven") > 0)
            .drop("last_month_end"))


def _type_measures():
    return [F.avg("cost_per_km").alias("avg_cost_per_km"),
            F.sum("total_costs").cast("decimal(30,2)").alias("total_costs"),
            F.sum("total_km_driven").alias("total_km_driven"),
            F.count_distinct("vehicle_id").alias("vehicle_count")]


def cpk_by_type(cpk: DataFrame, as_of: dt.date, weighted: bool = False) -> DataFrame:
    """Mean cost per km, totals and vehicle count by type, last closed month."""
    report = _last_month_rows(cpk, as_of).groupBy("type").agg(*_type_measures())
    if weighted:
        report = report.withColumn(
            "weighted_cost_per_km",
            F.col("total_costs").cast("double") / F.col("total_km_driven"))
    return report.orderBy(F.col("type").asc_nulls_last())


def cpk_by_type_monthly(cpk: DataFrame, as_of: dt.date) -> DataFrame:
    """The type report for every closed month."""
    return (cpk.filter(F.col("period_end").isNotNull()
                       & (F.col("period_end") < as_of_literal(as_of))
                       & (F.col("total_km_driven") > 0))
            .groupBy("period_start", "type").agg(*_type_measures()))


def costliest_vehicles(cpk: DataFrame, as_of: dt.date, k: int = 10) -> DataFrame:
    """The k Active vehicles with the highest cost per km in the last closed month.

    Spark plans the ordered limit as a per-partition top-k followed by a merge
    of k rows per partition, so no task sorts the whole month.
    """
    rows = _last_month_rows(cpk, as_of)
    # Repeated vehicle rows carry equal figures; keep the one with the
    # smallest (plate, type).
    candidates = (rows.groupBy("vehicle_id")
                  .agg(F.min(F.struct(*[c for c in CPK_COLUMNS if c != "vehicle_id"])).alias("_r"))
                  .select("vehicle_id", "_r.*"))
    top = candidates.orderBy(F.col("cost_per_km").desc(), F.col("vehicle_id").asc()).limit(k)
    ranked = Window.orderBy(F.col("cost_per_km").desc(), F.col("vehicle_id").asc())
    return top.select(F.row_number().over(ranked).alias("rank"),
                      *[c for c in CPK_COLUMNS if c != "period_end"])


def mart_preview(mart: DataFrame, n: int = 10) -> DataFrame:
    """Any n rows of a mart, for a look at its contents."""
    return mart.limit(n)


def monthly_downtime_days(downtime: DataFrame) -> DataFrame:
    """Distinct down days per vehicle and month (overlapping jobs count once)."""
    days = downtime.select("vehicle_id", "date").distinct()
    return (days.groupBy("vehicle_id", month_start("date").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("maintenance_days")))


def downtime_months(downtime: DataFrame) -> DataFrame:
    """Every month holding a down day of any vehicle."""
    return downtime.select(month_start("date").alias("month_start")).distinct()


def _month_values(months: DataFrame) -> list[dt.date]:
    """The distinct months, on the driver. They are bounded by the calendar
    (at most twelve per year of downtime history), not by the data volume."""
    return sorted(r["month_start"] for r in months.collect())


def _pair_with_months(rows: DataFrame, months: list[dt.date]) -> DataFrame:
    """Every row once per month: a narrow explode of one constant array."""
    if not months:
        return rows.withColumn("period_start", F.lit(None).cast("date")).limit(0)
    dates = F.split(F.lit(",".join(m.isoformat() for m in months)), ",").cast("array<date>")
    return rows.withColumn("period_start", F.explode(dates))


def vehicle_month_spine(vehicles: DataFrame, downtime: DataFrame) -> DataFrame:
    """Every Active vehicle row paired with every month that has downtime."""
    months = _month_values(downtime_months(downtime))
    spine = _pair_with_months(active_vehicles(vehicles).select("vehicle_id"), months)
    return spine.select("vehicle_id", "period_start",
                        F.last_day("period_start").alias("period_end"))


def fleet_availability(vehicles: DataFrame, downtime: DataFrame) -> DataFrame:
    """Monthly availability of each Active vehicle row over the downtime months."""
    down = monthly_downtime_days(downtime)
    months = _month_values(down.select("month_start").distinct())
    spine = _pair_with_months(
        active_vehicles(vehicles).select("vehicle_id", "plate", "type"), months)
    joined = spine.join(down.withColumnRenamed("month_start", "period_start"),
                        ["vehicle_id", "period_start"], "left")
    total = days_in_month("period_start")
    down_days = F.coalesce("maintenance_days", F.lit(0).cast("long"))
    return (joined
            .select("vehicle_id", "plate", "type", "period_start",
                    F.last_day("period_start").alias("period_end"),
                    total.alias("total_days"), down_days.alias("maintenance_days"))
            .withColumn("available_days", F.col("total_days") - F.col("maintenance_days"))
            .withColumn("availability_rate", percentage("available_days", "total_days"))
            .select(*AVAILABILITY_COLUMNS))


def availability_by_type(availability: DataFrame) -> DataFrame:
    """Monthly availability rolled up by vehicle type."""
    return (availability.groupBy("type", "period_start")
            .agg(F.avg("availability_rate").alias("avg_availability_rate"),
                 F.sum("maintenance_days").alias("maintenance_days"),
                 F.sum("available_days").alias("available_days"),
                 F.count_distinct("vehicle_id").alias("vehicle_count")))


def daily_fleet_downtime(vehicles: DataFrame, downtime: DataFrame, as_of: dt.date) -> DataFrame:
    """Active vehicles down and available on every day from the first down day."""
    spark = vehicles.sparkSession
    active = active_vehicle_ids(vehicles)
    down = (downtime.select("vehicle_id", "date").distinct()
            .join(active, "vehicle_id", "left_semi"))
    per_day = down.groupBy("date").agg(F.count(F.lit(1)).alias("vehicles_down"))
    bounds = per_day.agg(F.min("date").alias("first")).first()
    n_active = active.count()
    first = bounds["first"]
    if first is None or n_active == 0:
        return spark.createDataFrame(
            [], "date date, active_vehicles bigint, vehicles_down bigint, "
                "vehicles_available bigint, availability_rate double")
    n_days = (as_of - first).days + 1
    calendar = spark.range(0, n_days).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("date"))
    down_count = F.coalesce("vehicles_down", F.lit(0).cast("long"))
    return (calendar.join(per_day, "date", "left")
            .select("date", F.lit(n_active).cast("long").alias("active_vehicles"),
                    down_count.alias("vehicles_down"))
            .withColumn("vehicles_available", F.col("active_vehicles") - F.col("vehicles_down"))
            .withColumn("availability_rate",
                        F.col("vehicles_available") / F.col("active_vehicles") * 100.0))


def vehicle_month_scorecard(vehicles: DataFrame, cpk: DataFrame,
                            availability: DataFrame) -> DataFrame:
    """One row per Active vehicle and month with its cost per km and availability."""
    attrs = one_row_per_vehicle(active_vehicles(vehicles), "plate", "type")
    cost = (cpk.filter(F.col("period_start").isNotNull())
            .groupBy("vehicle_id", "period_start")
            .agg(F.max("total_costs").alias("total_costs"),
                 F.max("total_km_driven").alias("total_km_driven"),
                 F.max("cost_per_km").alias("cost_per_km")))
    avail = (availability.groupBy("vehicle_id", "period_start")
             .agg(F.max("maintenance_days").alias("maintenance_days"),
                  F.max("availability_rate").alias("availability_rate")))
    months = cost.join(avail, ["vehicle_id", "period_start"], "full")
    return (attrs.join(months, "vehicle_id")
            .select("vehicle_id", "plate", "type", "period_start", "total_costs",
                    "total_km_driven", "cost_per_km", "maintenance_days",
                    "availability_rate"))


def vehicle_totals(vehicles: DataFrame, staged: DataFrame, daily: DataFrame,
                   downtime: DataFrame) -> DataFrame:
    """Lifetime totals per registered vehicle (any status); absent data reads 0."""
    closed = F.col("return_date").isNotNull()
    km = daily.groupBy("vehicle_id").agg(F.sum("total_km_driven").alias("total_km"))
    jobs = (staged.groupBy("vehicle_id")
            .agg(F.count_if(closed).alias("closed_jobs"),
                 F.count_if(~closed).alias("open_jobs"),
                 F.sum(F.when(closed, F.col("amount"))).alias("total_costs")))
    down = (downtime.select("vehicle_id", "date").distinct()
            .groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("days_down")))
    joined = (one_row_per_vehicle(vehicles, "status")
              .join(km, "vehicle_id", "left")
              .join(jobs, "vehicle_id", "left")
              .join(down, "vehicle_id", "left"))
    zero = F.lit(0).cast("long")
    total_km = F.coalesce("total_km", F.lit(0.0))
    total_costs = F.coalesce(F.col("total_costs").cast(MONEY_SUM), _zero_money())
    return joined.select(
        "vehicle_id", "status", total_km.alias("total_km"),
        F.coalesce("closed_jobs", zero).alias("closed_jobs"),
        F.coalesce("open_jobs", zero).alias("open_jobs"),
        total_costs.alias("total_costs"),
        F.coalesce("days_down", zero).alias("days_down"),
        safe_ratio(total_costs, total_km).alias("cost_per_km"))
