"""Point availability: was vehicle V available on day D?

Two answers exist and can disagree:

* the job check compares midnight of D with the raw entry and return
  timestamps (an open job ends at midnight of ``as_of``), with no day limit,
  so a job entered at 08:00 does not cover its own entry day;
* the downtime lookup asks whether the stored downtime table has a row for
  (V, D), with calendar dates, the 1,000-day limit and nothing past as_of.

The job check is a range condition. Joining probes to jobs on the vehicle
alone and filtering would pair every probe of a busy vehicle with every one
of its jobs. Instead each job is cut into the whole months it covers and the
single days before and after them, and probes are equi-joined on both. A job
gives at most 60 days and one row per whole month, whatever days are asked
about. For the yes/no answer the periods are first reduced to the lowest job
id each, so a probe meets at most one day and one month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.expressions import as_of_literal, month_start


def _dates(first: Column, last: Column, step: str = "1 day") -> Column:
    """Dates from first to last, or none when last comes before first."""
    return (F.when(first <= last, F.sequence(first, last, F.expr(f"interval {step}")))
            .otherwise(F.array().cast("array<date>")))


def covered_periods(maintenance: DataFrame, as_of: dt.date, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per job row, the months and days whose midnights all lie in the job.

    ``start`` is a day or, where ``whole_month`` is true, a month's first day;
    no date is covered twice by one row. The first covered day is the entry
    date when the job entered at midnight and the next date otherwise; the
    last is the date of the return (midnight of as_of while open). Columns in
    ``keep`` stay.
    """
    entry_day = F.to_date("entry_date")
    first = (F.when(F.col("entry_date") == entry_day.cast("timestamp_ntz"), entry_day)
             .otherwise(F.date_add(entry_day, 1)))
    last = F.coalesce(F.to_date("return_date"), as_of_literal(as_of))
    lo, hi = F.col("_lo"), F.col("_hi")
    # Whole months start from _from on and before _to.
    jobs = (maintenance.withColumns({"_lo": first, "_hi": last})
            .filter(F.col("vehicle_id").isNotNull() & F.col("entry_date").isNotNull() & (hi >= lo))
            .withColumns({"_from": F.add_months(month_start(F.date_sub(lo, 1)), 1),
                          "_to": month_start(F.date_add(hi, 1))}))
    start, end = F.col("_from"), F.col("_to")
    days = (F.when(start < end, F.concat(_dates(lo, F.date_sub(start, 1)), _dates(end, hi)))
            .otherwise(_dates(lo, hi)))
    months = _dates(start, F.add_months(end, -1), "1 month")
    periods = F.concat(*[F.transform(dates, lambda d: F.struct(d.alias("start"), F.lit(whole).alias("whole_month")))
                         for dates, whole in ((days, False), (months, True))])
    return (jobs.select("vehicle_id", "maintenance_id", "entry_date", "return_date", *keep,
                        F.explode(periods).alias("_period"))
            .select("vehicle_id", "_period.*", "maintenance_id", "entry_date", "return_date", *keep))


def availability_check(probes: DataFrame, maintenance: DataFrame, as_of: dt.date) -> DataFrame:
    """One answer per probe: available, or the lowest covering job id."""
    held = (covered_periods(maintenance, as_of).groupBy("vehicle_id", "start", "whole_month")
            .agg(F.min("maintenance_id").alias("job")))
    days = held.filter(~F.col("whole_month")).select(
        "vehicle_id", F.col("start").alias("check_date"), F.col("job").alias("_day_job"))
    months = held.filter("whole_month").select(
        "vehicle_id", F.col("start").alias("_month"), F.col("job").alias("_month_job"))
    answers = (probes.withColumn("_month", month_start("check_date"))
               .join(days, ["vehicle_id", "check_date"], "left")
               .join(months, ["vehicle_id", "_month"], "left")
               .withColumn("maintenance_id", F.least("_day_job", "_month_job")))
    return answers.select("probe_id", "vehicle_id", "check_date",
                          F.col("maintenance_id").isNull().alias("is_available"),
                          "maintenance_id")


def covering_jobs(probes: DataFrame, maintenance: DataFrame, as_of: dt.date) -> DataFrame:
    """Every (probe, job) pair where the job covers the probe's vehicle and day."""
    asked = F.array(F.struct(F.col("check_date").alias("start"), F.lit(False).alias("whole_month")),
                    F.struct(month_start("check_date").alias("start"), F.lit(True).alias("whole_month")))
    return (probes.select("probe_id", "vehicle_id", "check_date", F.explode(asked).alias("_asked"))
            .select("probe_id", "vehicle_id", "check_date", "_asked.*")
            .join(covered_periods(maintenance, as_of), ["vehicle_id", "start", "whole_month"])
            .select("probe_id", "vehicle_id", "check_date", "maintenance_id",
                    "entry_date", "return_date"))


def downtime_lookup(probes: DataFrame, downtime: DataFrame) -> DataFrame:
    """The downtime rows of each probe's vehicle and day; none means available."""
    return (probes.join(downtime.withColumnRenamed("date", "check_date"),
                        ["vehicle_id", "check_date"])
            .select("probe_id", "vehicle_id", F.col("check_date").alias("date"),
                    "is_available", "maintenance_id"))


def available_probes(probes: DataFrame, downtime: DataFrame) -> DataFrame:
    """Probes with no downtime row on the asked day (null vehicles included)."""
    down = downtime.select("vehicle_id", F.col("date").alias("check_date"))
    return (probes.join(down, ["vehicle_id", "check_date"], "left_anti")
            .select("probe_id", "vehicle_id", "check_date"))


def availability_disagreements(probes: DataFrame, maintenance: DataFrame,
                               downtime: DataFrame, as_of: dt.date) -> DataFrame:
    """Probes on which the job check and the downtime lookup disagree."""
    down = (downtime.select("vehicle_id", F.col("date").alias("check_date")).distinct()
            .withColumn("_down", F.lit(True)))
    checked = availability_check(probes, maintenance, as_of)
    both = checked.join(down, ["vehicle_id", "check_date"], "left")
    return (both.select("probe_id", "vehicle_id", "check_date",
                        F.col("is_available").alias("check_available"),
                        F.col("_down").isNull().alias("lookup_available"))
            .filter(F.col("check_available") != F.col("lookup_available")))


def single_probe(spark, vehicle_id: int, day: dt.date) -> DataFrame:
    """A one-question probe table for an ad-hoc check."""
    return spark.range(1).select(F.lit(0).cast("long").alias("probe_id"),
                                 F.lit(vehicle_id).cast("long").alias("vehicle_id"),
                                 F.lit(day).cast("date").alias("check_date"))


def vehicle_day_available(maintenance: DataFrame, vehicle_id: int, day: dt.date,
                          as_of: dt.date) -> DataFrame:
    """The ad-hoc answer for one vehicle and one day."""
    probe = single_probe(maintenance.sparkSession, vehicle_id, day)
    jobs = maintenance.filter(F.col("vehicle_id") == F.lit(vehicle_id))
    return (availability_check(probe, jobs, as_of)
            .select("vehicle_id", "check_date", "is_available", "maintenance_id"))
