"""Streaming jobs over a folder of loaded fleet tables.

Each function reads the folder's tables as a stream (micro-batches of up to
``BATCH_SIZE`` of each table, readings of ``raw_telemetry`` and ``late_telemetry``,
or the ``availability_probes`` questions), runs the streaming job to the end of the
available input, and returns the resulting table as read back. Stores and
checkpoints live in a fresh folder under the session's warehouse root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetspark.plans import daily_refresh as dr
from fleetspark.plans.jobs import lookback_days, new_store
from fleetspark.plans.model import FleetModel
from fleetspark.sources import schemas
from fleetspark.streaming.availability_stream import AvailabilityAnswers
from fleetspark.streaming.sources import table_files_stream
from fleetspark.streaming.telemetry_stream import (
    DailyTableStream,
    LookbackRefreshStream,
    ReadingsStream,
)

READING_TABLES = ["raw_telemetry", "late_telemetry"]
# Bytes of each table's files. Every batch writes a folder for each of its dates and computes the days that it
# touches anew from all stored readings, so a backlog is taken in one batch rather than in many.
BATCH_SIZE = 1024 ** 4
# The lookback refresh runs once per batch, so its batches are smaller.
REFRESH_SIZE = 1024 ** 3


def _readings(spark: SparkSession, folder: str, size: int) -> DataFrame:
    return table_files_stream(spark, folder, READING_TABLES, schemas.RAW_TELEMETRY, bytes_per_batch=size)


def raw_telemetry_append_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving readings appended to the raw store by event date."""
    store = new_store(spark)
    ReadingsStream(store).start(
        _readings(spark, folder, BATCH_SIZE), store.path("state", "checkpoints/raw_append")
    ).awaitTermination()
    return dr.read_readings(store)


def telemetry_daily_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The daily table kept current from the reading stream."""
    store = new_store(spark)
    DailyTableStream(store).start(
        _readings(spark, folder, BATCH_SIZE), store.path("state", "checkpoints/daily_stream")
    ).awaitTermination()
    return dr.read_daily(store)


def incremental_daily_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The daily table after one lookback refresh per arriving batch."""
    m = FleetModel(spark, folder)
    store = new_store(spark)
    LookbackRefreshStream(store, m.as_of, lookback_days(spark)).start(
        _readings(spark, folder, min(BATCH_SIZE, REFRESH_SIZE)), store.path("state", "checkpoints/lookback_stream")
    ).awaitTermination()
    return dr.read_daily(store)


def availability_check_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Availability questions answered as they arrive."""
    m = FleetModel(spark, folder)
    store = new_store(spark)
    probes = table_files_stream(spark, folder, ["availability_probes"],
                                schemas.AVAILABILITY_PROBES, bytes_per_batch=BATCH_SIZE)
    answers = AvailabilityAnswers(m.raw_maintenance, store.path("marts", "availability_answers"),
                                  m.as_of)
    answers.start(probes, store.path("state", "checkpoints/availability")).awaitTermination()
    return answers.answers()
