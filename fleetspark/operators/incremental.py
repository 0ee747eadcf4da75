"""DataFrame steps of the incremental daily refresh.

The daily table is keyed by (vehicle_id, date). A refresh recomputes the
recent dates from the readings of a lookback window and merges the result
into the stored table: rows whose key was recomputed are replaced, all other
rows stay. These steps are pure DataFrame functions; the store-level runs
that write and resume them live in ``fleetspark.plans.daily_refresh``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.expressions import as_of_literal
from fleetspark.operators import telemetry
from fleetspark.sources.schemas import DAILY_COLUMNS, TELEMETRY_COLUMNS

DAILY_KEYS = ["vehicle_id", "date"]


def last_stored_date(daily: DataFrame) -> dt.date | None:
    """Largest date of the stored daily table (one fleet-wide value)."""
    return daily.agg(F.max("date")).first()[0]


def lookback_window(last_date: dt.date | None, as_of: dt.date,
                    lookback_days: int = 7) -> tuple[dt.date, dt.date]:
    """(first, last) date an incremental run reprocesses, both included.

    It starts ``lookback_days`` before the stored table's last date, or
    before ``as_of`` when the table is empty, and ends at ``as_of``.
    """
    start = (last_date or as_of) - dt.timedelta(days=lookback_days)
    return start, as_of


def lookback_slice(readings: DataFrame, first: dt.date, last: dt.date,
                   date_column: str = "event_date") -> DataFrame:
    """Readings dated from ``first`` to ``last``, both included.

    ``readings`` is the raw store, partitioned by ``event_date``; the filter
    on that column prunes partitions, so only the window's files are read.
    Readings without a timestamp have no date and are left out.
    """
    part = F.col(date_column)
    return (readings.filter((part >= as_of_literal(first)) & (part <= as_of_literal(last)))
            .select(*TELEMETRY_COLUMNS))


def upsert_by_key(target: DataFrame, batch: DataFrame,
                  keys: list[str] | None = None) -> DataFrame:
    """Target rows whose key is not in the batch, plus every batch row.

    Columns the batch adds come after the target's, NULL in kept rows; no
    column is dropped.
    """
    keys = keys or DAILY_KEYS
    found = batch.select(*[F.col(k).alias(f"_b_{k}") for k in keys]).distinct()
    # Null-safe keys: a row without a date is one key, not a fresh one each time.
    same = [target[k].eqNullSafe(found[f"_b_{k}"]) for k in keys]
    kept = target.join(found, same, "left_anti")
    merged = kept.unionByName(batch, allowMissingColumns=True)
    extra = [c for c in batch.columns if c not in target.columns]
    return merged.select(*target.columns, *extra)


def daily_order(df: DataFrame) -> DataFrame:
    """The daily columns in their declared order, then any added ones."""
    extra = [c for c in df.columns if c not in DAILY_COLUMNS]
    return df.select(*DAILY_COLUMNS, *extra)


def lookback_tradeoff(stored: DataFrame, drops: DataFrame, longest: int = 30) -> DataFrame:
    """What each lookback from 0 to ``longest`` days would read and miss.

    A run takes place on every date from the first to the last arrival in
    ``drops``; the ``stored`` readings were there before. A reading is first
    read some days after its own date, which is the lookback it needs. Only
    counts by date and by needed lookback are paired with the lookbacks.
    """
    day, arrived = F.to_date("timestamp").alias("day"), F.to_date("arrived_at")
    runs = drops.agg(F.min(arrived).alias("first_run"), F.max(arrived).alias("last_run"))
    late = drops.select("vehicle_id", day, arrived.alias("arrived"), F.lit(True).alias("new"))
    early = stored.select("vehicle_id", day, F.lit(None).cast("date").alias("arrived"), F.lit(False).alias("new"))
    readings = (late.unionByName(early).join(F.broadcast(runs), F.col("day") <= F.col("last_run"))
                .withColumn("seen", F.greatest("day", "arrived", "first_run"))
                .withColumn("needed", F.datediff("seen", "day")))
    lookbacks = F.explode(F.sequence(F.lit(0), F.lit(longest))).alias("lookback_days")
    times = F.greatest(F.datediff(F.least(F.expr("date_add(day, lookback_days)"), "last_run"), "seen") + 1, F.lit(0))
    missed = F.col("needed") > F.col("lookback_days")
    counts = (readings.groupBy("day", "seen", "last_run", "needed", "new").agg(F.count(F.lit(1)).alias("rows"))
              .select("*", lookbacks).groupBy("lookback_days")
              .agg(F.sum(F.col("rows") * times).alias("readings_read"),
                   F.sum(F.when(missed & F.col("new"), F.col("rows")).otherwise(0)).alias("missed_readings")))
    days = (readings.filter("new").groupBy("vehicle_id", "day").agg(F.max("needed").alias("needed"))
            .groupBy("needed").agg(F.count(F.lit(1)).alias("days"))
            .select("*", lookbacks).filter(missed)
            .groupBy("lookback_days").agg(F.sum("days").alias("missed_vehicle_days")))
    every = stored.sparkSession.range(longest + 1).select(F.col("id").cast("int").alias("lookback_days"))
    return (every.join(counts, "lookback_days", "left").join(days, "lookback_days", "left")
            .na.fill(0))


def ignored_late_events(late: DataFrame, last_date: dt.date | None, as_of: dt.date,
                        lookback_days: int = 7) -> DataFrame:
    """Late readings the next lookback run cannot see, with the reason.

    'too_late' rows are dated before the window (lag_days = days before its
    start), 'after_as_of' rows after as_of (lag_days = days after it) and
    'no_timestamp' rows have no date.
    """
    first, _ = lookback_window(last_date, as_of, lookback_days)
    d = F.to_date("timestamp")
    start, end = as_of_literal(first), as_of_literal(as_of)
    reason = (F.when(d.isNull(), F.lit("no_timestamp"))
              .when(d < start, F.lit("too_late"))
              .when(d > end, F.lit("after_as_of")))
    lag = (F.when(d < start, F.datediff(start, d))
           .when(d > end, F.datediff(d, end))).cast("long")
    return (late.select("event_id", "vehicle_id", "timestamp",
                        reason.alias("reason"), lag.alias("lag_days"))
            .filter(F.col("reason").isNotNull()))


def daily_drift(incremental: DataFrame, rebuild: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Keys where the incremental table departs from a full rebuild.

    A key differs when its row is missing on one side, its event count
    differs, or its km differ by more than ``rel_tol`` relative.
    """
    inc = incremental.select(*[F.col(k).alias(f"_i_{k}") for k in DAILY_KEYS],
                             F.col("total_km_driven").alias("incremental_km"),
                             F.col("total_events").alias("_inc_events"), F.lit(True).alias("_i"))
    reb = rebuild.select(*[F.col(k).alias(f"_r_{k}") for k in DAILY_KEYS],
                         F.col("total_km_driven").alias("rebuild_km"),
                         F.col("total_events").alias("_reb_events"), F.lit(True).alias("_r"))
    # Null-safe keys: the rows of readings without a date pair up too.
    on = [F.col(f"_i_{k}").eqNullSafe(F.col(f"_r_{k}")) for k in DAILY_KEYS]
    both = (inc.join(reb, on, "full")
            .select("*", *[F.coalesce(f"_i_{k}", f"_r_{k}").alias(k) for k in DAILY_KEYS]))
    a, b = F.col("incremental_km"), F.col("rebuild_km")
    scale = F.greatest(F.abs(a), F.abs(b))
    km_differ = ~a.eqNullSafe(b) & (a.isNull() | b.isNull() | (F.abs(a - b) > scale * rel_tol))
    differs = (F.col("_i").isNull() | F.col("_r").isNull()
               | ~F.col("_inc_events").eqNullSafe(F.col("_reb_events")) | km_differ)
    return (both.filter(differs)
            .select(*DAILY_KEYS, "incremental_km", "rebuild_km",
                    (b - a).alias("difference")))


def daily_for_days(readings: DataFrame, carries: DataFrame) -> DataFrame:
    """Daily rows of the vehicle-days present in ``readings``, each day's
    first reading taking its predecessor from ``carries``
    (``vehicle_id, date, odometer_value``)."""
    dated = readings.withColumn("date", F.to_date("timestamp"))
    scored = (telemetry.with_carries(dated, carries)
              .withColumn("km_driven", telemetry.counter_delta()))
    return telemetry.daily_from_scored(scored)


def merge_day_last(state: DataFrame, update: DataFrame) -> DataFrame:
    """Merge two last-reading-of-day tables: per key, the later reading wins.

    Taking the larger sort key is idempotent, so merging a batch twice
    changes nothing.
    """
    both = state.select("vehicle_id", "date", "last_key", "last_value").unionByName(
        update.select("vehicle_id", "date", "last_key", "last_value"))
    best = F.max(F.struct(F.col("last_key").alias("k"), F.col("last_value").alias("v")))
    return (both.groupBy("vehicle_id", "date").agg(best.alias("_b"))
            .select("vehicle_id", "date", F.col("_b.k").alias("last_key"),
                    F.col("_b.v").alias("last_value")))
