"""Telemetry streams: landing raw readings and keeping the daily table current.

``ReadingsStream`` lands arriving readings in the raw store, in a folder for
each stream and batch, partitioned by ``event_date``. A batch that is replayed
after a restart replaces its own folder, and another stream has other folders,
so every reading is stored exactly once.

``DailyTableStream`` maintains the daily table from the stream. Each
micro-batch:

1. lands its readings as above;
2. folds the batch's last reading per vehicle-day into the day-last state
   (the later reading wins, so a replay changes nothing);
3. recomputes the vehicle-days it touches, plus each such vehicle's next day
   with readings, whose first km depend on the touched day's last reading;
4. merges the recomputed rows into the daily table by (vehicle_id, date),
   staged under the stream's and batch's names, rewriting only the affected date partitions.

Each recomputed day takes its first reading's predecessor from the state,
however old, so after the stream is consumed the table equals a full rebuild
over every reading, whatever the arrival order.

``LookbackRefreshStream`` runs the nightly lookback refresh once per batch.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetspark.operators import incremental as inc
from fleetspark.plans import daily_refresh as dr
from fleetspark.sources.schemas import TELEMETRY_COLUMNS
from fleetspark.sources.store import TableStore

# Up to so many vehicle-days are sent to every task, to leave out the readings of others.
FEW_DAYS = 100_000


def _keys_on(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose (vehicle_id, date) is one of ``keys``; a NULL
    date is a key of its own."""
    k = keys.select(F.col("vehicle_id").alias("_k_vehicle"), F.col("date").alias("_k_date"))
    cond = (df["vehicle_id"] == k["_k_vehicle"]) & df["date"].eqNullSafe(k["_k_date"])
    return df.join(k, cond, "left_semi")


def _min_date(dates: list[dt.date | None]) -> dt.date | None:
    known = [d for d in dates if d is not None]
    return min(known) if known else None


def _recent_state(state: DataFrame, vehicles: DataFrame, lo: dt.date | None) -> DataFrame:
    """The state of the given vehicles from ``lo`` on, plus one row per
    vehicle standing for everything before ``lo``: its latest earlier day.

    The window that pairs days with their neighbours then sorts only the
    recent days of each vehicle, however long its history.
    """
    st = state.join(vehicles, "vehicle_id", "left_semi")
    if lo is None:
        older, recent = st.filter(F.col("date").isNotNull()), st.filter(F.col("date").isNull())
    else:
        older = st.filter(F.col("date") < F.lit(lo))
        recent = st.filter((F.col("date") >= F.lit(lo)) | F.col("date").isNull())
    latest = F.max(F.struct("date", "last_key", "last_value")).alias("_m")
    summary = (older.groupBy("vehicle_id").agg(latest)
               .select("vehicle_id", "_m.date", "_m.last_key", "_m.last_value"))
    return recent.select("vehicle_id", "date", "last_key", "last_value").unionByName(summary)


def days_to_recompute(state: DataFrame, keys: DataFrame) -> DataFrame:
    """The keys and each one's next day with readings of the vehicle (the
    undated readings count as the last day), with the odometer before each day.

    ``has_previous`` is false on a vehicle's first day. Every key is a day of ``state``.
    """
    k = keys.select(F.col("vehicle_id").alias("_k_vehicle"), F.col("date").alias("_k_date"), F.lit(True).alias("_touched"))
    same = (state["vehicle_id"] == k["_k_vehicle"]) & state["date"].eqNullSafe(k["_k_date"])
    by_vehicle = Window.partitionBy("vehicle_id").orderBy(F.col("date").asc_nulls_last())
    return (state.join(k, same, "left")
            .select("vehicle_id", "date", "_touched", F.lag("_touched").over(by_vehicle).alias("_after_touched"),
                    F.lag("last_value").over(by_vehicle).alias("odometer_value"),
                    F.lag(F.lit(True), 1, False).over(by_vehicle).alias("has_previous"))
            .filter(F.coalesce("_touched", "_after_touched"))
            .drop("_touched", "_after_touched"))


def recompute_days(store: TableStore, keys: DataFrame) -> DataFrame:
    """Daily rows of the given vehicle-days and the next reading day of each,
    from the stored readings and the day-last state.

    If these days are few, only their readings are shuffled; if they are many,
    so are most readings of their dates, and the other days are dropped from the
    small daily rows instead.
    """
    vehicles = keys.select("vehicle_id").distinct()
    state = _recent_state(store.read(*dr.DAY_LAST), vehicles, _min_date(dr.dates_of(keys)))
    kept = ("state", "days_to_recompute")
    store.replace(days_to_recompute(state, keys), *kept)
    days = store.read(*kept)
    readings = dr.on_dates(dr.read_readings(store), dr.dates_of(days), "event_date").withColumn("date", F.col("event_date"))
    few = days.count() <= FEW_DAYS
    if few:
        readings = _keys_on(readings, F.broadcast(days))
    daily = inc.daily_for_days(readings.select(*TELEMETRY_COLUMNS), days.filter("has_previous"))
    return daily if few else _keys_on(daily, days)


class ReadingsStream:
    """Lands a stream of readings in ``store``; nothing is deduplicated or dropped."""

    def __init__(self, store: TableStore):
        self.store = store
        self.name = "direct"

    def _land(self, batch: DataFrame, batch_id: int) -> DataFrame:
        return dr.land_batch(self.store, batch.select(*TELEMETRY_COLUMNS), self.name, batch_id)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._land(batch, batch_id)

    def start(self, stream: DataFrame, checkpoint: str,
              available_now: bool = True) -> StreamingQuery:
        """Start the stream; its checkpoint folder tells it from other streams."""
        self.name = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]
        writer = (stream.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", checkpoint))
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()


class DailyTableStream(ReadingsStream):
    """Maintains ``intermediate/telemetry_daily`` of ``store`` from a stream
    of readings (see the module notes)."""

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        landed = self._land(batch, batch_id)
        keys = dr.update_day_last(self.store, landed).select("vehicle_id", "date")
        rows = recompute_days(self.store, keys)
        if dr.daily_exists(self.store):
            dr.upsert_daily(self.store, rows, f"stream-{self.name}-{batch_id}")
        else:
            dr.replace_daily(self.store, rows)


class LookbackRefreshStream(ReadingsStream):
    """Lands each batch of readings, then runs the lookback refresh for
    ``as_of`` (the first batch builds the table from all stored readings)."""

    def __init__(self, store: TableStore, as_of: dt.date, lookback_days: int = 7):
        super().__init__(store)
        self.as_of = as_of
        self.lookback_days = lookback_days

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._land(batch, batch_id)
        dr.DailyRefresh(self.store, self.as_of, self.lookback_days,
                        run_name=f"stream-{self.name}-{batch_id}").run()
