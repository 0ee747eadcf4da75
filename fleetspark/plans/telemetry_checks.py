"""Data checks of the stored readings that don't read all of history every night.

Two small tables sum up each date's readings and name the files they were made
from, so only dates whose files changed are read again. Event ids are kept as
bitmaps, one bit for each id. If an id can be on several dates, its bitmaps
overlap; only readings whose ids share such a bitmap are compared.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections import defaultdict
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.operators import quality
from fleetspark.plans import daily_refresh as dr
from fleetspark.sources import compaction
from fleetspark.sources.store import TableStore

CHECKS = quality.checks_of("raw_telemetry")
FILLED = [check.column for check in CHECKS if check.kind == "not_null"]


def _by_vehicle(readings: DataFrame) -> DataFrame:
    """Readings of each vehicle and date, and how many lack a value."""
    return readings.groupBy("event_date", "vehicle_id").agg(
        F.count("*").alias("occurrences"), *[F.count_if(F.col(name).isNull()).alias(f"no_{name}") for name in FILLED])


def _event_ids(readings: DataFrame) -> DataFrame:
    """Bitmaps of each date's event ids, and how many of these ids the date has more than once.

    The ids of a bitmap are brought together first. Tasks that each made their own
    bitmaps of a few ids would send far more, and sort it all in memory.
    """
    seen = readings.groupBy("event_date", "event_id").count().withColumn("bucket", F.bitmap_bucket_number("event_id"))
    return seen.repartition("event_date", "bucket").groupBy("event_date", "bucket").agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("event_id")).alias("ids"), F.count_if(F.expr("event_id IS NOT NULL AND count > 1")).alias("repeated"))


def _stored(store: TableStore) -> DataFrame:
    return compaction.read_settled(store, *dr.RAW_TELEMETRY, dr.READINGS_SCHEMA)


def files_by_date(store: TableStore) -> dict[dt.date | None, str]:
    """A digest of the names of each date's files, which are never used twice."""
    names = defaultdict(list)
    for path in _stored(store).inputFiles():
        day = re.search("event_date=([^/]+)/", path)[1]
        names[None if day.startswith("__") else dt.date.fromisoformat(day)].append(path.rsplit("/", 1)[1])
    return {day: hashlib.sha256(",".join(sorted(files)).encode()).hexdigest() for day, files in names.items()}


def kept_summary(store: TableStore, name: str, summarise: Callable[[DataFrame], DataFrame],
                 files: dict[dt.date | None, str]) -> DataFrame:
    """``summarise`` over the stored readings, where only dates with other files than last time are read."""
    table = ("state", f"telemetry_summaries/{name}")
    old = store.read(*table) if store.exists(*table) else None
    known = {row.event_date: row.files for row in old.select("event_date", "files").distinct().collect()} if old else {}
    changed = [day for day in files if files[day] != known.get(day)]
    if old is not None and not changed and known.keys() <= files.keys():
        return old
    named = F.broadcast(store.spark.createDataFrame(list(files.items()), "_date date, _files string"))
    rows = summarise(dr.on_dates(_stored(store), changed, "event_date"))
    rows = rows.join(named, F.col("event_date").eqNullSafe(F.col("_date"))).drop("_date").withColumnRenamed("_files", "files")
    if old is not None:
        same = F.col("event_date").eqNullSafe(F.col("_date")) & (F.col("files") == F.col("_files"))
        rows = rows.unionByName(old.join(named, same, "left_semi"))
    store.replace(rows, *table)
    return store.read(*table)


def repeated_ids(store: TableStore, files: dict[dt.date | None, str]) -> DataFrame:
    """How many event ids several stored readings have: one row with ``failures``."""
    ids = kept_summary(store, "event_ids", _event_ids, files)
    buckets = ids.groupBy("bucket").agg(
        F.sum(F.bitmap_count("ids")).alias("each"), F.bitmap_count(F.bitmap_or_agg("ids")).alias("together"), F.sum("repeated").alias("repeated"))
    shared = buckets.filter("each > together").select("bucket")
    days = dr.dates_of(ids.join(shared, "bucket", "left_semi"), "event_date")
    apart = buckets.filter("each = together").agg(F.coalesce(F.sum("repeated"), F.lit(0)).alias("failures"))
    if not days:
        return apart
    readings = dr.on_dates(_stored(store), days, "event_date")
    suspects = (readings.select("event_id", F.bitmap_bucket_number("event_id").alias("bucket"))
                .join(shared, "bucket", "left_semi"))
    across = quality.check_unique(suspects, "event_id").agg(F.count("*").alias("failures"))
    return apart.unionByName(across).agg(F.sum("failures").alias("failures"))


def run_telemetry_checks(store: TableStore, vehicles: DataFrame) -> DataFrame:
    """Failure counts of the checks on raw telemetry, the same as those of ``quality.run_checks``."""
    files = files_by_date(store)
    by_vehicle = kept_summary(store, "by_vehicle", _by_vehicle, files)

    def failures(check: quality.Check) -> DataFrame:
        if (check.kind, check.column) == ("unique", "event_id"):
            found = repeated_ids(store, files)
        elif (check.kind, check.column) == ("relationships", "vehicle_id"):
            known = vehicles.select(F.col(check.parent_column).alias("vehicle_id")).distinct()
            found = (by_vehicle.filter("vehicle_id IS NOT NULL").join(known, "vehicle_id", "left_anti")
                     .agg(F.coalesce(F.sum("occurrences"), F.lit(0)).alias("failures")))
        else:
            raise ValueError(f"no summary for {check}")
        return found.select(F.lit(check.table).alias("table_name"), F.lit(check.column).alias("column_name"),
                            F.lit(check.kind).alias("check_name"), F.col("failures").cast("long"))

    counts = ", ".join(f"'{name}', coalesce(sum(no_{name}), 0)" for name in FILLED)
    nulls = (by_vehicle.selectExpr(f"explode(map({counts})) AS (column_name, failures)")
             .select(F.lit("raw_telemetry").alias("table_name"), "column_name", F.lit("not_null").alias("check_name"), "failures"))
    return reduce(DataFrame.unionByName, map(failures, [check for check in CHECKS if check.kind != "not_null"]), nulls)
