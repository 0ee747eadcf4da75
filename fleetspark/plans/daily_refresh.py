"""Keeping the stored daily driving table current.

Tables in the store (``fleetspark.sources.store.TableStore``):

* ``raw/raw_telemetry``: readings, partitioned by ``event_date``, so a date
  filter reads only that date's files;
* ``intermediate/telemetry_daily``: the daily table, partitioned by ``date``;
* ``state/telemetry_day_last``: the last reading of every vehicle-day, kept
  for the seeded refresh and the backfill, partitioned by ``date``;
* ``raw/raw_telemetry_batches``: readings that streams landed, by stream and
  batch; every read of the readings covers both raw tables;
* ``state/daily_runs/<version>/<run>``: what one refresh run chose and staged.
  The version names the whole build of the daily table that the run started
  from, so a rebuilt table is never taken for one that the run has updated.

A lookback run (``DailyRefresh``) goes in three recorded steps, so a run
stopped anywhere can be resumed and ends as an uninterrupted run would:

1. *window*: the dates to reprocess, from the stored table's last date minus
   the lookback through ``as_of``; recorded before anything else, so a
   resumed run keeps it even when the partly written table now ends later;
2. *stage*: the merged rows of every date the run rewrites (stored rows whose
   key was not recomputed, plus the recomputed rows), written to the run's
   folder; the stored table is untouched until this step is complete;
3. *publish*: those dates' partitions are replaced from the staged rows by a
   dynamic partition overwrite. Until that is done, and after a stop until the
   next run finishes it, ``read_daily`` takes those dates from the staged rows,
   so no date is ever missing.

A first build is recorded when it starts and when it is complete; one that was
stopped is built again, never taken for an old table to update.

The plain run recomputes the window from its readings alone: each
vehicle's first reading in the window has no predecessor and scores 0, so
the table drifts from a full rebuild (see ``daily_drift``). The seeded run takes that predecessor
from the day-last state and matches a rebuild inside the window. So as not to
read the whole state every night, the last reading of each vehicle before some
date is kept by itself (*seeds*), and only later days are read besides.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetspark.functions.expressions import as_of_literal
from fleetspark.operators import incremental as inc
from fleetspark.operators import telemetry
from fleetspark.sources import compaction, schemas
from fleetspark.sources.schemas import TELEMETRY_COLUMNS
from fleetspark.sources.store import TableStore

RAW_TELEMETRY = ("raw", "raw_telemetry")
DAILY = ("intermediate", "telemetry_daily")
DAY_LAST = ("state", "telemetry_day_last")
SEEDS_DATE = ("state", "telemetry_seeds_date")
SEEDS_AGE = dt.timedelta(days=31)


# Readings
def with_event_date(readings: DataFrame) -> DataFrame:
    return readings.select(*TELEMETRY_COLUMNS, F.to_date("timestamp").alias("event_date"))


def store_readings(store: TableStore, readings: DataFrame,
                   table: tuple[str, str] = RAW_TELEMETRY) -> DataFrame:
    """Replace the stored readings (every row, values unchanged), partitioned
    by ``event_date``, and return the table as read back."""
    compaction.finish(store, *table)
    store.replace(with_event_date(readings), *table, partition_by=("event_date",))
    return read_readings(store, table)


def read_readings(store: TableStore, table: tuple[str, str] = RAW_TELEMETRY) -> DataFrame:
    found = [compaction.read_settled(store, *name, READINGS_SCHEMA)
             .select(*TELEMETRY_COLUMNS, "event_date") for name in (table, batches_of(table)) if store.exists(*name)]
    if not found:
        raise FileNotFoundError(f"no readings at {store.path(*table)}")
    return reduce(DataFrame.unionByName, found)


def batches_of(table: tuple[str, str]) -> tuple[str, str]:
    """Where streams land readings that belong to a raw table."""
    return table[0], f"{table[1]}_batches"


def land_batch(store: TableStore, batch: DataFrame, stream: str, batch_id: int,
               table: tuple[str, str] = RAW_TELEMETRY) -> DataFrame:
    """Store one batch of a stream's readings; landing it again replaces it."""
    name = f"{batches_of(table)[1]}/stream={stream}/batch_id={batch_id}"
    store.replace(with_event_date(batch), table[0], name, partition_by=("event_date",))
    return store.read(table[0], name).select(*TELEMETRY_COLUMNS)


def _days(first: dt.date, last: dt.date) -> list[str]:
    return [(first + dt.timedelta(days=i)).isoformat() for i in range((last - first).days + 1)]


READINGS_SCHEMA = T.StructType(schemas.RAW_TELEMETRY.fields
                               + [T.StructField("event_date", T.DateType())])


def read_readings_between(store: TableStore, first: dt.date, last: dt.date,
                          table: tuple[str, str] = RAW_TELEMETRY) -> DataFrame:
    """Stored readings dated ``first`` to ``last``: only those dates'
    partition folders are listed and read."""
    if compaction.is_waiting(store, *table):
        return read_readings(store, table).filter(F.col("event_date").between(first, last))
    days = _days(first, last)
    found = [store.read_partitions(*table, "event_date", days, READINGS_SCHEMA),
             store.read_partitions(*batches_of(table), "event_date", days, READINGS_SCHEMA, levels_above=2)]
    found = [df.select(*TELEMETRY_COLUMNS, "event_date") for df in found if df is not None]
    if not found:
        return store.spark.createDataFrame([], READINGS_SCHEMA)
    return reduce(DataFrame.unionByName, found)


def append_readings(store: TableStore, batch: DataFrame, track_state: bool = False,
                    table: tuple[str, str] = RAW_TELEMETRY) -> None:
    """Append arriving readings to the raw store; with ``track_state``, also
    fold them into the day-last state (idempotent: the later reading wins)."""
    compaction.finish(store, *table)
    store.append(with_event_date(batch), *table, partition_by=("event_date",))
    if track_state:
        update_day_last(store, batch)


# Daily table and its state
DAILY_SCHEMA = ("state", "telemetry_daily_schema")
DAILY_VERSION = ("state", "telemetry_daily_version")
FIRST_BUILD = ("state", "telemetry_daily_first_build")
PUBLISHING = ("state", "telemetry_daily_publishing")


def read_daily(store: TableStore) -> DataFrame:
    """The stored daily table; columns added by later runs read NULL in
    older partitions.

    Every write of the table records its schema (the union of the columns of
    all partitions), so a read needs no pass over the files' footers; a
    table written without that record is read by merging the footers.
    """
    reader = store.spark.read
    schema = _daily_schema(store)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("mergeSchema", "true")
    stored = inc.daily_order(reader.parquet(store.path(*DAILY)))
    staged = _being_published(store)
    if staged is None:
        return stored
    rows = store.read(*staged)
    others = stored.filter(~F.coalesce(_is_on(dates_of(rows), "date"), F.lit(False)))
    return inc.daily_order(others.unionByName(rows, allowMissingColumns=True))


def _being_published(store: TableStore) -> tuple[str, str] | None:
    """The staged rows whose publishing has begun and not ended."""
    name = store.get_marker(*PUBLISHING) if store.has_marker(*PUBLISHING) else ""
    return ("state", name) if name and store.exists("state", name) else None


def _daily_schema(store: TableStore) -> T.StructType | None:
    """The recorded schema of the daily table, or None when there is no
    readable record (then the files' footers are merged)."""
    if not store.has_marker(*DAILY_SCHEMA):
        return None
    try:
        return T.StructType.fromJson(json.loads(store.get_marker(*DAILY_SCHEMA)))
    except (ValueError, KeyError, TypeError):
        return None


def _record_daily_schema(store: TableStore, df: DataFrame, whole: bool) -> None:
    """Record the table's schema after ``df`` was written: its own columns
    when it replaced the whole table, else the stored ones plus any it adds."""
    schema = df.schema
    if not whole:
        stored = _daily_schema(store)
        if stored is None:
            stored = store.spark.read.option("mergeSchema", "true").parquet(
                store.path(*DAILY)).schema
        known = set(stored.fieldNames())
        schema = T.StructType(stored.fields + [f for f in df.schema.fields
                                               if f.name not in known])
    store.put_marker(*DAILY_SCHEMA, schema.json(), replace=True)


def replace_daily(store: TableStore, rows: DataFrame) -> None:
    """Write ``rows`` as the whole daily table, partitioned by date."""
    store.replace(rows, *DAILY, partition_by=("date",))
    _record_daily_schema(store, rows, whole=True)
    store.put_marker(*DAILY_VERSION, uuid.uuid4().hex, replace=True)


def daily_version(store: TableStore) -> str:
    """The name of the last whole build of the daily table."""
    return store.get_marker(*DAILY_VERSION) if store.has_marker(*DAILY_VERSION) else "first"


def unfinished_attempt(store: TableStore, job: str) -> str:
    """The folder of a job's unfinished attempt, or of a new one if all are finished."""
    number = 0
    while store.has_marker("state", f"{job}/{number}/published"):
        number += 1
    return f"{job}/{number}"


def publish_daily_dates(store: TableStore, staged: tuple[str, str]) -> None:
    """Rewrite the daily table's partitions of the dates in a staged table."""
    store.put_marker(*PUBLISHING, staged[1], replace=True)
    replace_daily_dates(store, store.read(*staged))
    store.put_marker(*PUBLISHING, "", replace=True)


def finish_publishing(store: TableStore) -> None:
    """Publish what a stopped run had begun to publish. Every writer does so first."""
    staged = _being_published(store)
    if staged is not None:
        publish_daily_dates(store, staged)


def replace_daily_dates(store: TableStore, rows: DataFrame) -> None:
    """Rewrite the daily table's partitions of the dates in ``rows``."""
    store.replace_partitions(rows, *DAILY)
    _record_daily_schema(store, rows, whole=False)


def read_daily_between(store: TableStore, first: dt.date, last: dt.date) -> DataFrame:
    """Stored daily rows dated ``first`` to ``last``, listing only those
    dates' partitions."""
    df = store.read_partitions(*DAILY, "date", _days(first, last), _daily_schema(store))
    if df is None:
        df = read_daily(store)
    df = inc.daily_order(df)
    return df.filter((F.col("date") >= as_of_literal(first)) & (F.col("date") <= as_of_literal(last)))


def last_daily_date(store: TableStore) -> dt.date | None:
    """Largest date of the stored daily table, from its partition folders."""
    values = store.partition_values(*DAILY, "date")
    return max(dt.date.fromisoformat(v) for v in values) if values else None


def daily_exists(store: TableStore) -> bool:
    """Whether the daily table has been built; one whose first build was stopped hasn't."""
    stopped = store.has_marker(*FIRST_BUILD) and store.get_marker(*FIRST_BUILD) == "started"
    return store.exists(*DAILY) and not stopped


def build_daily(store: TableStore, readings: DataFrame, track_state: bool = False,
                at_end: Callable[[], None] = lambda: None) -> DataFrame:
    """First build: the daily table over all readings, no date bound.

    ``at_end`` runs when the tables are complete, before the build counts as done.
    """
    store.put_marker(*FIRST_BUILD, "started", replace=True)
    if track_state:
        build_day_last(store, readings)
    replace_daily(store, telemetry.telemetry_daily(readings))
    at_end()
    store.put_marker(*FIRST_BUILD, "done", replace=True)
    return read_daily(store)


def build_day_last(store: TableStore, readings: DataFrame) -> None:
    """Build the day-last state over all readings."""
    store.replace(telemetry.last_of_day(readings), *DAY_LAST, partition_by=("date",))
    forget_seeds(store)


# The last reading of each vehicle before a date
def _seeds_of(day: dt.date) -> tuple[str, str]:
    return "state", f"telemetry_seeds/{day.isoformat()}"


def _seeds_date(store: TableStore) -> dt.date | None:
    kept = store.get_marker(*SEEDS_DATE) if store.has_marker(*SEEDS_DATE) else ""
    return dt.date.fromisoformat(kept) if kept else None


def forget_seeds(store: TableStore) -> None:
    """After readings were taken away the seeds are made again from the whole state."""
    store.put_marker(*SEEDS_DATE, "", replace=True)


def _latest_days(days: DataFrame) -> DataFrame:
    """The last day with readings of each vehicle, as a row of the day-last state."""
    latest = F.max(F.struct("date", "last_key", "last_value")).alias("_d")
    return (days.groupBy("vehicle_id").agg(latest)
            .select("vehicle_id", "_d.date", "_d.last_key", "_d.last_value"))


def _state_since(store: TableStore, first: dt.date, last: dt.date) -> DataFrame:
    """What the day-last state tells from ``first`` to ``last``, with one earlier row per vehicle.

    Reads the seeds and the partitions after them. Seeds move on once they are
    ``SEEDS_AGE`` old; for a start before them the whole state is read.
    """
    columns = ["vehicle_id", "date", "last_key", "last_value"]
    state, cut = store.read(*DAY_LAST).select(*columns), _seeds_date(store)
    if cut is not None and first < cut:
        return state.filter(F.col("date") <= as_of_literal(last))
    if cut is None or first - cut > SEEDS_AGE:
        older = state.filter(F.col("date") < as_of_literal(first))
        if cut is not None:
            older = older.filter(F.col("date") >= as_of_literal(cut)).unionByName(store.read(*_seeds_of(cut)))
        store.replace(_latest_days(older), *_seeds_of(first))
        store.put_marker(*SEEDS_DATE, first.isoformat(), replace=True)
        cut = first
    days = store.read_partitions(*DAY_LAST, "date", _days(cut, last), state.schema)
    seeds = store.read(*_seeds_of(cut))
    return seeds if days is None else seeds.unionByName(days.select(*columns))


def update_day_last(store: TableStore, batch: DataFrame) -> DataFrame:
    """Merge a batch's last readings per vehicle-day into the state, and return them.

    They are kept by themselves first, so that the batch is read once. Only the
    dates the batch touches are read and rewritten; the merge is staged in its
    own folder because a partition cannot be read and overwritten by one job.
    """
    own = ("state", "day_last_batch")
    store.replace(telemetry.last_of_day(batch), *own)
    update = store.read(*own)
    dates = dates_of(update)
    if not dates:
        return update
    merged = update
    if store.exists(*DAY_LAST):
        staging = _fresh(store, "state", "day_last_merge")
        inc.merge_day_last(on_dates(store.read(*DAY_LAST), dates), update).write.parquet(staging)
        merged = store.spark.read.parquet(staging)
    cut = _seeds_date(store)
    if cut is not None and any(day is not None and day < cut for day in dates):
        older = merged.filter(F.col("date") < as_of_literal(cut)).select(*store.read(*_seeds_of(cut)).columns)
        store.replace(_latest_days(store.read(*_seeds_of(cut)).unionByName(older)), *_seeds_of(cut))
    store.replace_partitions(merged, *DAY_LAST)
    return update


def day_carries(store: TableStore, first: dt.date | None = None,
                last: dt.date | None = None) -> DataFrame:
    """Predecessor of each vehicle-day's first reading, from the state:
    the last reading of the vehicle's previous day with readings. With a range
    of days only theirs, read without the history before them."""
    if first is None or last is None:
        return telemetry.previous_day_carries(
            store.read(*DAY_LAST).select("vehicle_id", "date", "last_key", "last_value"))
    carries = telemetry.previous_day_carries(_state_since(store, first, last))
    return carries.filter(F.col("date") >= as_of_literal(first))


class DailyRefresh:
    """One lookback run of the daily table for ``as_of``, resumable.

    ``run_name`` names the run's folder; the default is the as_of date, so
    calling ``run`` again for the same night resumes (or, after it finished,
    leaves the table as it is).
    """

    def __init__(self, store: TableStore, as_of: dt.date, lookback_days: int = 7,
                 seeded: bool = False, run_name: str | None = None,
                 readings: tuple[str, str] = RAW_TELEMETRY):
        self.store = store
        self.as_of = as_of
        self.lookback_days = lookback_days
        self.seeded = seeded
        self.readings_table = readings
        kind = "seeded" if seeded else "lookback"
        self.run_name = f"{run_name or as_of.isoformat()}-{kind}-{lookback_days}"

    # Recorded steps
    def _marker(self, step: str) -> tuple[str, str]:
        return ("state", f"daily_runs/{daily_version(self.store)}/{self.run_name}/{step}")

    def window(self) -> tuple[dt.date, dt.date]:
        """The run's window, recorded on first use and reused afterwards."""
        marker = self._marker("window")
        if self.store.has_marker(*marker):
            first, end = self.store.get_marker(*marker).split()
            return dt.date.fromisoformat(first), dt.date.fromisoformat(end)
        # The window is recorded before anything is staged or published.
        first, end = inc.lookback_window(last_daily_date(self.store), self.as_of,
                                         self.lookback_days)
        self.store.put_marker(*marker, f"{first.isoformat()} {end.isoformat()}")
        return first, end

    def batch(self, first: dt.date, last: dt.date) -> DataFrame:
        """Recomputed daily rows of the window."""
        readings = inc.lookback_slice(
            read_readings_between(self.store, first, last, self.readings_table), first, last)
        if self.seeded:
            return inc.daily_for_days(readings, day_carries(self.store, first, last))
        return telemetry.telemetry_daily(readings)

    def stage(self, batch_columns: list[F.Column] | None = None) -> str:
        """Write the merged rows of the window's dates to the run's folder."""
        staged, done = self._marker("staged"), self._marker("staged_done")
        if not self.store.has_marker(*done):
            first, last = self.window()
            batch = self.batch(first, last)
            if batch_columns:
                batch = batch.select("*", *batch_columns)
            stored = read_daily_between(self.store, first, last)
            merged = inc.upsert_by_key(stored, batch)
            self.store.replace(merged, *staged, partition_by=("date",))
            self.store.put_marker(*done)
        return self.store.path(*staged)

    def publish(self) -> None:
        """Replace the staged dates' partitions of the daily table."""
        publish_daily_dates(self.store, self._marker("staged"))
        self.store.put_marker(*self._marker("published"))

    def finished(self) -> bool:
        return self.store.has_marker(*self._marker("published"))

    def run(self) -> DataFrame:
        """Run (or resume) the refresh and return the stored daily table.

        With no stored table yet this is the first build over all readings.
        That counts as this run, so running it again changes nothing.
        """
        def all_readings() -> DataFrame:
            return read_readings(self.store, self.readings_table).drop("event_date")

        if not daily_exists(self.store):
            return build_daily(self.store, all_readings(), track_state=self.seeded,
                               at_end=lambda: self.store.put_marker(*self._marker("published")))
        finish_publishing(self.store)
        if not self.finished():
            if self.seeded and not self.store.exists(*DAY_LAST):
                build_day_last(self.store, all_readings())
            self.stage()
            self.publish()
        return read_daily(self.store)


def upsert_daily(store: TableStore, batch: DataFrame, run_name: str) -> DataFrame:
    """Merge a batch of daily rows into the stored table by (vehicle_id, date).

    Only the batch's dates are rewritten; the batch and the merged rows are
    staged under ``run_name`` first, so the batch is computed once and a retry
    after a stop finishes the same merge. Columns the batch adds are added to the table.
    """
    attempt = unfinished_attempt(store, f"daily_upserts/{daily_version(store)}/{run_name}")
    staged, done = ("state", f"{attempt}/staged"), ("state", f"{attempt}/staged_done")
    finish_publishing(store)
    if not store.has_marker(*done):
        arrived = ("state", f"{attempt}/batch")
        store.replace(batch, *arrived)
        batch = store.read(*arrived)
        dates = dates_of(batch)
        stored = on_dates(read_daily(store), dates)
        store.replace(inc.upsert_by_key(stored, batch), *staged, partition_by=("date",))
        store.put_marker(*done)
    publish_daily_dates(store, staged)
    store.put_marker("state", f"{attempt}/published")
    return read_daily(store)


def backfill_daily(store: TableStore, first: dt.date, last: dt.date,
                   run_name: str | None = None) -> DataFrame:
    """Recompute the daily rows of ``first``..``last`` from full history.

    Each day's first reading takes its true predecessor from the day-last
    state, however old, so the range matches a full rebuild. The range's
    partitions are replaced by the recomputed rows, staged first, so that a
    stopped run can be resumed; stored dates of the range that have no
    readings any more lose their rows. Other dates stay as they were.
    """
    name = run_name or f"{first.isoformat()}-{last.isoformat()}"
    attempt = unfinished_attempt(store, f"daily_backfills/{daily_version(store)}/{name}")
    staged, done = ("state", f"{attempt}/staged"), ("state", f"{attempt}/staged_done")
    finish_publishing(store)
    if not store.has_marker(*done):
        readings = inc.lookback_slice(read_readings_between(store, first, last), first, last)
        rows = inc.daily_for_days(readings, day_carries(store, first, last))
        store.replace(rows, *staged, partition_by=("date",))
        store.put_marker(*done)
    publish_daily_dates(store, staged)
    kept = store.partition_values(*staged, "date")
    store.empty_partitions(*DAILY, [f"date={date}" for date in store.partition_values(*DAILY, "date")
                                    if first.isoformat() <= date <= last.isoformat() and date not in kept])
    store.put_marker("state", f"{attempt}/published")
    return read_daily(store)


def dates_of(df: DataFrame, column: str = "date") -> list[dt.date | None]:
    """Distinct dates of a batch, None included when some rows have none
    (one value per calendar day, so the list is bounded by the days a batch
    spans, not by its rows)."""
    return [r[0] for r in df.select(column).distinct().collect()]


def on_dates(df: DataFrame, dates: list[dt.date | None], column: str = "date") -> DataFrame:
    return df.filter(_is_on(dates, column))


def _is_on(dates: list[dt.date | None], column: str) -> Column:
    known = [d for d in dates if d is not None]
    cond = F.col(column).isin(known) if known else F.lit(False)
    return cond | F.col(column).isNull() if len(known) < len(dates) else cond


def _fresh(store: TableStore, layer: str, name: str) -> str:
    return store.path(layer, f"{name}-{uuid.uuid4().hex}")
