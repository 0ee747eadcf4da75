"""Merging small files keeps every reading and can stop at any step. The readings are made up for the test."""

from __future__ import annotations

import datetime as dt

from fleetspark.plans import daily_refresh as dr
from fleetspark.sources import compaction, schemas
from fleetspark.sources.store import TableStore
from tests.test_stopped_runs import all_steps, readings

TABLE = (*dr.RAW_TELEMETRY, "event_date", dr.READINGS_SCHEMA)


def prepare(store):
    """Days 1 and 2 have three files, one of them with resent readings, day 3 has one, and two files have no date."""
    undated = store.spark.createDataFrame([(1, 7, None, None, None, None)], schemas.RAW_TELEMETRY)
    dr.store_readings(store, readings(store.spark, [1, 2, 3]).unionByName(undated))
    dr.append_readings(store, readings(store.spark, [1, 2]))
    dr.append_readings(store, readings(store.spark, [1, 2], 50).unionByName(undated))


def contents(rows):
    return sorted(map(str, rows.collect()))


def data_files(store):
    return set(dr.read_readings(store).inputFiles())


def test_compaction_stopped_anywhere(spark, scratch_dir):
    before = TableStore(spark, f"{scratch_dir}/before")
    prepare(before)
    expected = contents(dr.read_readings(before))

    def act(store):
        compaction.compact(store, *TABLE)
        files = data_files(store)
        compaction.compact(store, *TABLE)
        assert data_files(store) == files and len(files) == 4
        assert not any(store.folders(f"{store.path('state', 'compacted')}/raw/raw_telemetry/{left}")
                       for left in store.folders(store.path("state", "compacted/raw/raw_telemetry")))
        return contents(dr.read_readings(store))

    def nothing_is_missing(store):
        assert contents(dr.read_readings(store)) == expected
        days = dr.read_readings_between(store, dt.date(2024, 6, 2), dt.date(2024, 6, 3))
        assert days.count() == 8

    assert all_steps(spark, scratch_dir, prepare, act, nothing_is_missing) >= 4
    assert contents(dr.read_readings(TableStore(spark, f"{scratch_dir}/whole"))) == expected


def test_appending_finishes_a_stopped_compaction(spark, scratch_dir):
    def append(store):
        compaction.compact(store, *TABLE)
        return True

    def late_rows_stay(store):
        count = dr.read_readings(store).count()
        dr.append_readings(store, readings(spark, [1], 80))
        assert dr.read_readings(store).count() == count + 2

    all_steps(spark, scratch_dir, prepare, append, late_rows_stay)


def test_a_large_date_keeps_several_files(spark, scratch_dir):
    rows = 20_000
    store = TableStore(spark, scratch_dir)
    row = "id AS event_id, id % 9 AS vehicle_id, TIMESTAMP_NTZ '2024-06-01 08:00:00' AS timestamp, sqrt(id) AS odometer_value, true AS engine_status, 1D AS speed"
    for part in range(8):
        dr.append_readings(store, spark.range(part * rows, (part + 1) * rows, 1, 1).selectExpr(*row.split(", ")))
    before = compaction.partition_files(store, *TABLE).first()
    compaction.compact(store, *TABLE, file_bytes=before.bytes // 2)
    after = compaction.partition_files(store, *TABLE).first()
    assert before.files == 8 and after.files <= 3 and after.rows == 8 * rows
    files = data_files(store)
    compaction.compact(store, *TABLE, file_bytes=before.bytes // 2)
    assert data_files(store) == files
