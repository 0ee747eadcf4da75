"""Runs that stop at any step leave readable tables, and running them again gives the same ones.

The readings are made up for the test: one vehicle that drives 50 km a day and
10 km more between its last reading of a day and its first of the next.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from fleetspark.plans import daily_refresh as dr
from fleetspark.sources import schemas
from fleetspark.sources.store import TableStore

AS_OF = dt.date(2024, 6, 5)


class Stopped(Exception):
    """Stands for a lost driver."""


class StoppingStore(TableStore):
    """A store whose process ends at the given step that changes something."""

    def __init__(self, spark, root, steps):
        super().__init__(spark, root)
        self.steps = steps

    def _step(self):
        self.steps -= 1
        if self.steps < 0:
            raise Stopped

    def put_marker(self, *args, **kwargs):
        self._step()
        super().put_marker(*args, **kwargs)

    def _move(self, *args):
        self._step()
        super()._move(*args)

    def replace_partitions(self, df, layer, name, partition_by="date"):
        """The first partition is gone before the step ends."""
        if self.steps == 0:
            first = sorted(self.partition_values(layer, name, partition_by))[-1]
            os.rename(f"{self.path(layer, name)}/{partition_by}={first}", f"{self.root}/taken-away-{self.steps}")
        self._step()
        return super().replace_partitions(df, layer, name, partition_by)


def readings(spark, days, first_id=1):
    rows = []
    for day in days:
        start, odometer = dt.datetime(2024, 6, day, 8), 1000.0 + 60 * day
        rows += [(first_id + 2 * day, 7, start, odometer, True, 50.0),
                 (first_id + 2 * day + 1, 7, start + dt.timedelta(hours=1), odometer + 50, True, 50.0)]
    return spark.createDataFrame(rows, schemas.RAW_TELEMETRY)


def km(daily):
    return {row.date.day: row.total_km_driven for row in daily.collect()}


def all_steps(spark, scratch_dir, prepare, act, check_between=lambda store: None):
    """Stop ``act`` at each of its steps in turn, and run it again: every end must equal the unbroken one."""
    def attempt(number, steps):
        root = f"{scratch_dir}/{number}"
        prepare(TableStore(spark, root))
        try:
            return act(StoppingStore(spark, root, steps)), False
        except Stopped:
            check_between(TableStore(spark, root))
            return act(TableStore(spark, root)), True

    whole, _ = attempt("whole", 10**6)
    for steps in range(1000):
        result, stopped = attempt(steps, steps)
        assert result == whole, f"stopped at step {steps}"
        if not stopped:
            return steps
    raise AssertionError("never came to an end")


@pytest.mark.parametrize("seeded", [False, True])
def test_first_build(spark, scratch_dir, seeded):
    assert all_steps(spark, scratch_dir, lambda store: dr.store_readings(store, readings(spark, [1, 2, 3])),
                     lambda store: km(dr.DailyRefresh(store, AS_OF, lookback_days=1, seeded=seeded).run())) > 4


def test_lookback_run_and_its_readers(spark, scratch_dir):
    def prepare(store):
        dr.store_readings(store, readings(spark, [1, 2, 3, 4]))
        dr.build_daily(store, dr.read_readings(store).drop("event_date"), track_state=True)
        dr.append_readings(store, readings(spark, [5]), track_state=True)

    def no_day_is_missing(store):
        days = km(dr.read_daily(store))
        assert {1: 50.0, 2: 60.0, 3: 60.0}.items() <= days.items() and 4 in days

    steps = all_steps(spark, scratch_dir, prepare,
                      lambda store: km(dr.DailyRefresh(store, AS_OF, lookback_days=1, seeded=True).run()), no_day_is_missing)
    assert steps > 6


def test_swapping_a_table(spark, scratch_dir):
    def old_or_new(store):
        assert store.read("marts", "numbers").count() in (3, 5)

    def write(store):
        store.replace(spark.range(5), "marts", "numbers")
        return store.read("marts", "numbers").count()

    assert all_steps(spark, scratch_dir, lambda store: store.replace(spark.range(3), "marts", "numbers"), write, old_or_new) >= 2


def test_a_lost_table_is_an_error(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    with pytest.raises(FileNotFoundError):
        store.read("marts", "numbers")
    assert not store.exists("marts", "numbers")
    store.replace(spark.range(3).where("id > 5").selectExpr("id", "id AS part"), "marts", "numbers", partition_by=("part",))
    assert store.exists("marts", "numbers") and store.read("marts", "numbers").columns == ["id", "part"]
    dr.store_readings(store, readings(spark, [1]))
    for table in (("marts", "numbers"), dr.RAW_TELEMETRY):
        os.rename(store.path(*table), f"{scratch_dir}/lost-{table[1]}")
        for use in (store.read, store.exists, lambda *name: store.append(spark.range(1), *name)):
            with pytest.raises(FileNotFoundError):
                use(*table)
    with pytest.raises(FileNotFoundError):
        dr.read_readings(store)


def test_seeded_runs_read_their_window_and_one_row_per_vehicle(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    dr.store_readings(store, readings(spark, [1, 2, 3]))
    dr.build_daily(store, dr.read_readings(store).drop("event_date"), track_state=True)
    carries = {row.date.day: row.odometer_value for row in dr.day_carries(store, dt.date(2024, 6, 3), AS_OF).collect()}
    assert carries == {3: 1170.0}
    # Day 2 is read again, later that day: the seed before day 3 changes.
    late = spark.createDataFrame([(90, 7, dt.datetime(2024, 6, 2, 20), 1175.0, True, 1.0)], schemas.RAW_TELEMETRY)
    dr.append_readings(store, late.unionByName(readings(spark, [4], 100)), track_state=True)
    between = dr.day_carries(store, dt.date(2024, 6, 3), AS_OF)
    assert {row.date.day: row.odometer_value for row in between.collect()} == {3: 1175.0, 4: 1230.0}
    assert not any("date=2024-06-01" in file or "date=2024-06-02" in file for file in between.inputFiles())
    earlier = dr.day_carries(store, dt.date(2024, 6, 2), AS_OF).collect()
    assert {row.date.day for row in earlier} == {2, 3, 4}
