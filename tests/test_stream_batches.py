"""Streams read a backlog in few batches, and each batch once. The rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetspark.operators import incremental as inc
from fleetspark.operators import telemetry
from fleetspark.plans import daily_refresh as dr
from fleetspark.plans import streams
from fleetspark.sources import schemas
from fleetspark.sources.store import TableStore
from fleetspark.streaming import telemetry_stream as ts
from tests.conftest import rows_of_spark


def write_files(spark, folder, name, schema, rows):
    """A table with one file for each row."""
    for number, row in enumerate(rows):
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet/part={number}")


def run(spark, monkeypatch, job, folder, root, batch_size):
    """The number of batches that the job read, and its rows."""
    store = TableStore(spark, root)
    monkeypatch.setattr(streams, "new_store", lambda _: store)
    monkeypatch.setattr(streams, "BATCH_SIZE", batch_size)
    rows = rows_of_spark(job(spark, folder))
    return len(list(Path(root).glob("state/checkpoints/*/commits/[0-9]*"))), rows


def check_batches(spark, monkeypatch, job, folder, files):
    few, rows = run(spark, monkeypatch, job, folder, f"{folder}/few", streams.BATCH_SIZE)
    many, same = run(spark, monkeypatch, job, folder, f"{folder}/many", 1)
    assert (few, many) == (1, files)
    assert rows == same and rows


@pytest.mark.parametrize("job", [streams.incremental_daily_stream, streams.telemetry_daily_stream, streams.raw_telemetry_append_stream])
def test_small_files_of_readings_share_a_batch(spark, scratch_dir, monkeypatch, job):
    for name, first in (("raw_telemetry", 1), ("late_telemetry", 11)):
        write_files(spark, scratch_dir, name, schemas.RAW_TELEMETRY, [
            (event, 1, dt.datetime(2024, 6, 20, event), 10.0 * event, True, 30.0) for event in range(first, first + 2)])
    check_batches(spark, monkeypatch, job, scratch_dir, 2)


def test_small_files_of_questions_share_a_batch(spark, scratch_dir, monkeypatch):
    write_files(spark, scratch_dir, "availability_probes", schemas.AVAILABILITY_PROBES,
                [(number, 1, dt.date(2024, 6, number)) for number in (1, 2)])
    write_files(spark, scratch_dir, "raw_maintenance_costs", schemas.RAW_MAINTENANCE, [
        (5, 1, "Preventive", 1.0, dt.datetime(2024, 6, 2), dt.datetime(2024, 6, 3))])
    check_batches(spark, monkeypatch, streams.availability_check_stream, scratch_dir, 2)


def write_large_file(path, rows, size):
    """A Parquet file with an empty stretch between its rows and its footer, which takes no disk space."""
    columns = dict(zip(schemas.RAW_TELEMETRY.fieldNames(), map(list, zip(*rows))))
    columns["timestamp"] = pa.array(columns["timestamp"], pa.timestamp("us"))
    path.parent.mkdir(exist_ok=True)
    pq.write_table(pa.table(columns), path)
    data = path.read_bytes()
    footer = len(data) - 8 - int.from_bytes(data[-8:-4], "little")
    with path.open("wb") as file:
        file.write(data[:footer])
        file.seek(size, 1)
        file.write(data[footer:])


@pytest.mark.parametrize("job", [streams.telemetry_daily_stream, streams.raw_telemetry_append_stream])
def test_a_backlog_of_gigabytes_is_one_batch(spark, scratch_dir, monkeypatch, job):
    for event in (1, 2, 3):
        name = "late_telemetry" if event == 3 else "raw_telemetry"
        write_large_file(Path(scratch_dir, f"{name}.parquet", f"{event}.parquet"),
                         [(event, 1, dt.datetime(2024, 6, 20, event), 10.0 * event, True, 30.0)], 10 ** 9)
    batches, rows = run(spark, monkeypatch, job, scratch_dir, f"{scratch_dir}/store", streams.BATCH_SIZE)
    assert batches == 1 and rows


@pytest.mark.parametrize("few", [0, ts.FEW_DAYS])
def test_late_readings_correct_their_day_and_the_next(spark, scratch_dir, monkeypatch, few):
    monkeypatch.setattr(ts, "FEW_DAYS", few)
    store = TableStore(spark, scratch_dir)
    stream = ts.DailyTableStream(store)
    day = [dt.datetime(2024, 6, n, 8) for n in range(1, 6)]
    batches = [[(n + 10 * vehicle, vehicle, day[n], 100.0 * n, True, 30.0) for n in (0, 2, 4) for vehicle in (1, 2)],
               [(50, 1, day[1], 150.0, True, 20.0), (51, 1, None, 900.0, True, 20.0)],
               [(60, 2, day[3], 390.0, True, 20.0), (61, 1, day[0].replace(hour=9), 40.0, True, None)]]
    for number, rows in enumerate(batches):
        stream.process_batch(spark.createDataFrame(rows, schemas.RAW_TELEMETRY), number)
    whole = telemetry.telemetry_daily(spark.createDataFrame(sum(batches, []), schemas.RAW_TELEMETRY))
    assert rows_of_spark(dr.read_daily(store)) == rows_of_spark(inc.daily_order(whole))


def test_rows_to_merge_are_computed_once(spark, scratch_dir):
    store, computed = TableStore(spark, scratch_dir), spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(_):
        computed.add(1)
        return True

    readings = spark.createDataFrame([(n, 1, dt.datetime(2024, 6, n), 1.0, True, 1.0) for n in (1, 2, 3)], schemas.RAW_TELEMETRY)
    daily = telemetry.telemetry_daily(readings)
    dr.replace_daily(store, daily)
    dr.upsert_daily(store, daily.filter(counted("total_events")), "again")
    assert computed.value == 3
    dr.update_day_last(store, readings.filter(counted("event_id")))
    assert computed.value == 6
