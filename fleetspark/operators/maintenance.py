"""Workshop jobs: facts, downtime days and job-level diagnostics.

A job runs from ``entry_date`` to ``return_date``; a missing return means the
job is still open at the reference date ``as_of``. Two day counts exist: the
facts count calendar days between entry and return (May 10 to May 20 is 10),
while downtime lists every calendar day in the workshop, both ends included
(11 rows), never past ``as_of`` and at most ``max_days`` per job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.expressions import MONEY_SUM, as_of_literal, days_between, month_start
from fleetspark.operators.availability import covered_periods
from fleetspark.operators.staging import money

MAX_DOWNTIME_DAYS = 1000


def maintenance_facts(maintenance: DataFrame, as_of: dt.date) -> DataFrame:
    """Jobs with days in the workshop (to as_of while open) and a closed flag."""
    end = F.coalesce(F.to_date("return_date"), as_of_literal(as_of))
    return maintenance.select(
        "maintenance_id", "vehicle_id", "cost_type", "amount", "entry_date", "return_date",
        days_between(F.to_date("entry_date"), end).alias("maintenance_days"),
        F.col("return_date").isNotNull().alias("is_closed"))


def _downtime_bounds(as_of: dt.date, max_days: int | None) -> tuple[Column, Column, Column]:
    """(first day, uncapped last day, capped last day) of a job's downtime."""
    lo = F.to_date("entry_date")
    end = F.least(F.coalesce(F.to_date("return_date"), as_of_literal(as_of)),
                  as_of_literal(as_of))
    hi = end if max_days is None else F.least(end, F.date_add(lo, max_days - 1))
    return lo, end, hi


def downtime_days(maintenance: DataFrame, as_of: dt.date,
                  max_days: int | None = MAX_DOWNTIME_DAYS) -> DataFrame:
    """One row per job row per calendar day in the workshop.

    Days run from the entry date to the return date (as_of while open), both
    included, never past as_of and at most ``max_days`` per job (None: no limit). Reversed
    jobs and jobs entered after as_of give no row. The range is filtered
    before ``sequence`` (which would count backwards on reversed bounds), and
    each row expands on its own, so no join or shuffle is involved.
    """
    lo, _, hi = _downtime_bounds(as_of, max_days)
    return (maintenance
            .select("vehicle_id", "maintenance_id", lo.alias("_lo"), hi.alias("_hi"))
            .filter(F.col("_lo").isNotNull() & (F.col("_hi") >= F.col("_lo")))
            .select("vehicle_id",
                    F.explode(F.sequence("_lo", "_hi", F.expr("interval 1 day"))).alias("date"),
                    F.lit(False).alias("is_available"),
                    "maintenance_id"))


def downtime_day_counts(maintenance: DataFrame, as_of: dt.date,
                        max_days: int = MAX_DOWNTIME_DAYS) -> DataFrame:
    """Per job row: the facts' day count next to the downtime rows it yields."""
    lo, end, hi = _downtime_bounds(as_of, max_days)
    facts_end = F.coalesce(F.to_date("return_date"), as_of_literal(as_of))
    rows = F.when(hi >= lo, days_between(lo, hi) + 1).otherwise(F.lit(0).cast("long"))
    return (maintenance.filter(F.col("entry_date").isNotNull())
            .select("maintenance_id", "vehicle_id",
                    days_between(lo, facts_end).alias("days_in_workshop"),
                    rows.alias("downtime_rows"),
                    (end > F.date_add(lo, max_days - 1)).alias("capped")))


def downtime_cap_hits(maintenance: DataFrame, as_of: dt.date,
                      max_days: int = MAX_DOWNTIME_DAYS) -> DataFrame:
    """Jobs whose downtime is cut by the day limit, with the days dropped."""
    lo, end, _ = _downtime_bounds(as_of, max_days)
    last_kept = F.date_add(lo, max_days - 1)
    return (maintenance
            .filter(end > last_kept)
            .select("maintenance_id", "vehicle_id", "entry_date",
                    days_between(last_kept, end).alias("days_dropped"))
            .distinct())


def monthly_days_down(maintenance: DataFrame, as_of: dt.date,
                      max_days: int | None = MAX_DOWNTIME_DAYS) -> DataFrame:
    """Distinct days in the workshop per vehicle and month, from the jobs themselves.

    The jobs of a vehicle are merged into periods without overlap: a job begins
    a new one if it starts after all earlier jobs have ended. Periods are then
    cut at the ends of months, so nothing is expanded into days.
    """
    lo, _, hi = _downtime_bounds(as_of, max_days)
    jobs = (maintenance.select("vehicle_id", lo.alias("_lo"), hi.alias("_hi")).filter("_hi >= _lo")
            .groupBy("vehicle_id", "_lo").agg(F.max("_hi").alias("_hi")))
    by_vehicle = Window.partitionBy("vehicle_id").orderBy("_lo")
    earlier = F.max("_hi").over(by_vehicle.rowsBetween(Window.unboundedPreceding, -1))
    periods = (jobs.withColumn("_begins", F.coalesce(F.col("_lo") > earlier, F.lit(True)))
               .withColumn("_period", F.count_if("_begins").over(by_vehicle))
               .groupBy("vehicle_id", "_period").agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi")))
    months = F.sequence(month_start("_lo"), month_start("_hi"), F.expr("interval 1 month"))
    days = days_between(F.greatest("month_start", "_lo"), F.least(F.last_day("month_start"), "_hi")) + 1
    return (periods.select("vehicle_id", "_lo", "_hi", F.explode(months).alias("month_start"))
            .groupBy("vehicle_id", "month_start").agg(F.sum(days).alias("maintenance_days")))


def km_while_in_workshop(maintenance: DataFrame, daily: DataFrame, as_of: dt.date) -> DataFrame:
    """Days on which a vehicle drove although a job held it all day.

    A job holds its vehicle all day between the entry and return dates, both
    left out, and before as_of. Such days point at return dates that nobody
    entered and at trackers that sit in another vehicle. Jobs are cut into
    whole months and single days, so one that is never closed stays small.
    """
    first = F.date_add(F.to_date("entry_date"), 1)
    last = F.date_sub(F.least(F.to_date("return_date"), as_of_literal(as_of)), 1)
    held = covered_periods(
        maintenance.select("vehicle_id", "maintenance_id", F.col("return_date").isNull().alias("open"),
                           first.cast("timestamp_ntz").alias("entry_date"), last.cast("timestamp_ntz").alias("return_date")),
        as_of, keep=("open",)).select("vehicle_id", "start", "whole_month", "maintenance_id", "open")
    driven = daily.filter((F.col("total_km_driven") > 0) & F.col("date").isNotNull())
    starts = F.array(F.struct(F.col("date").alias("start"), F.lit(False).alias("whole_month")),
                     F.struct(month_start("date").alias("start"), F.lit(True).alias("whole_month")))
    return (driven.select("vehicle_id", "date", "total_km_driven", F.inline(starts))
            .join(held, ["vehicle_id", "start", "whole_month"])
            .groupBy("vehicle_id", "date", "total_km_driven")
            .agg(F.count_distinct("maintenance_id").alias("jobs"),
                 F.min("maintenance_id").alias("maintenance_id"), F.bool_or("open").alias("open_job")))


def open_jobs(maintenance: DataFrame, as_of: dt.date) -> DataFrame:
    """Jobs without a return date and how long each has been open at as_of."""
    return (maintenance.filter(F.col("return_date").isNull())
            .select("maintenance_id", "vehicle_id", "cost_type",
                    money().alias("amount"), "entry_date",
                    days_between(F.to_date("entry_date"), as_of_literal(as_of)).alias("days_open")))


# Age bands of the workshop backlog: (label, first day, last day) of days
# open at as_of, both ends included; the last band has no upper end.
OPEN_AGE_BANDS = [("0-7", 0, 7), ("8-30", 8, 30), ("31-90", 31, 90),
                  ("91-365", 91, 365), ("over 365", 366, None)]


def _age_band(days: Column) -> tuple[Column, Column]:
    """Band label and order of a days-open value. Jobs entered after as_of
    fall in 'not yet entered' (order 0); jobs without an entry date in
    'undated' (order 99)."""
    label = F.when(days.isNull(), F.lit("undated")).when(days < 0, F.lit("not yet entered"))
    order = F.when(days.isNull(), F.lit(99)).when(days < 0, F.lit(0))
    for i, (name, lo, hi) in enumerate(OPEN_AGE_BANDS, start=1):
        inside = days >= lo if hi is None else days.between(lo, hi)
        label, order = label.when(inside, F.lit(name)), order.when(inside, F.lit(i))
    return label, order


def open_job_aging_by_type(maintenance: DataFrame, vehicles: DataFrame,
                           as_of: dt.date) -> DataFrame:
    """Open jobs per vehicle type and age band of days open at as_of.

    A job counts under every distinct type its vehicle is listed with, and
    under a NULL type when the vehicle is not listed. Jobs are reduced to
    one row per (vehicle, band) before the join, so the join carries at most
    one row per vehicle and band whatever the backlog's size.
    """
    days = days_between(F.to_date("entry_date"), as_of_literal(as_of))
    band, order = _age_band(days)
    per_vehicle = (maintenance.filter(F.col("return_date").isNull())
                   .select("vehicle_id", band.alias("age_band"), order.alias("band_order"),
                           money().alias("amount"), days.alias("days_open"))
                   .groupBy("vehicle_id", "age_band", "band_order")
                   .agg(F.count(F.lit(1)).alias("jobs"),
                        F.sum("amount").alias("amount"),
                        F.max("days_open").alias("oldest")))
    types = vehicles.select("vehicle_id", "type").distinct()
    return (per_vehicle.join(types, "vehicle_id", "left")
            .groupBy("type", "age_band", "band_order")
            .agg(F.sum("jobs").alias("open_jobs"),
                 F.sum("amount").cast(MONEY_SUM).alias("open_amount"),
                 F.max("oldest").alias("max_days_open")))


def reversed_jobs(maintenance: DataFrame) -> DataFrame:
    """Jobs returned before they entered (negative days, no downtime)."""
    return (maintenance
            .filter(F.col("entry_date").isNotNull() & F.col("return_date").isNotNull()
                    & (F.col("return_date") < F.col("entry_date")))
            .select("maintenance_id", "vehicle_id", "entry_date", "return_date",
                    days_between(F.to_date("entry_date"), F.to_date("return_date")).alias("days")))


def overlapping_downtime_days(downtime: DataFrame) -> DataFrame:
    """Vehicle-days covered by two or more different jobs."""
    return (downtime.groupBy("vehicle_id", "date")
            .agg(F.count_distinct("maintenance_id").alias("jobs"))
            .filter(F.col("jobs") >= 2))


def workshop_stays(downtime: DataFrame) -> DataFrame:
    """Merge each vehicle's down days into stays of consecutive dates.

    Down dates are first made distinct per vehicle (combined map-side), so a
    vehicle's window holds at most one row per calendar day however many
    jobs it has. A run of consecutive dates has a constant
    ``date - row_number``; that is the stay key.
    """
    from pyspark.sql import Window

    days = downtime.select("vehicle_id", "date").distinct()
    ordered = Window.partitionBy("vehicle_id").orderBy("date")
    islands = days.withColumn(
        "_stay", F.date_sub(F.col("date"), F.row_number().over(ordered).cast("int")))
    stays = (islands.groupBy("vehicle_id", "_stay")
             .agg(F.min("date").alias("stay_start"), F.max("date").alias("stay_end"),
                  F.count(F.lit(1)).alias("days")))
    jobs = (downtime.select("vehicle_id", "date", "maintenance_id").distinct()
            .join(islands, ["vehicle_id", "date"])
            .groupBy("vehicle_id", "_stay")
            .agg(F.count_distinct("maintenance_id").alias("jobs")))
    return (stays.join(jobs, ["vehicle_id", "_stay"], "left")
            .select("vehicle_id", "stay_start", "stay_end", "days",
                    F.coalesce("jobs", F.lit(0)).cast("long").alias("jobs")))


def monthly_costs_by_cost_type(staged: DataFrame) -> DataFrame:
    """Spend per entry month and cost type, open and closed jobs (staged money)."""
    closed = F.col("return_date").isNotNull()
    return (staged.filter(F.col("entry_date").isNotNull())
            .groupBy(month_start(F.to_date("entry_date")).alias("period_start"), "cost_type")
            .agg(F.count(F.lit(1)).alias("jobs"),
                 F.count_if(closed).alias("closed_jobs"),
                 F.sum("amount").alias("total_costs"),
                 F.sum(F.when(closed, F.col("amount"))).alias("closed_costs")))
