"""The stored history of the vehicle list, kept current by one export after the other.

The table is partitioned by ``valid_to``. An export closes versions, which go
to a partition of their own, and replaces the open ones; partitions that were
closed before are neither read nor written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetspark.operators import vehicle_history as vh
from fleetspark.sources.schemas import RAW_VEHICLES
from fleetspark.sources.store import TableStore

HISTORY = ("intermediate", "vehicle_history")
LATEST = ("state", "vehicle_history_latest")
OPEN = "__HIVE_DEFAULT_PARTITION__"
SCHEMA = T.StructType([*RAW_VEHICLES.fields, T.StructField("valid_from", T.DateType()), T.StructField("valid_to", T.DateType())])


def read_history(store: TableStore) -> DataFrame:
    """All versions; those that still hold have no ``valid_to``."""
    if not store.exists(*HISTORY):
        raise FileNotFoundError(f"no history at {store.path(*HISTORY)}")
    return store.spark.read.schema(SCHEMA).parquet(store.path(*HISTORY)).select(*vh.VERSION_COLUMNS)


def build_history(store: TableStore, exports: DataFrame) -> None:
    """Build the history from many exports at once."""
    store.replace(vh.vehicle_versions(exports), *HISTORY, partition_by=("valid_to",))
    latest = exports.agg(F.max("export_date")).first()[0]
    store.put_marker(*LATEST, latest.isoformat() if latest else "", replace=True)


def take_in_export(store: TableStore, export: DataFrame, export_date: dt.date) -> None:
    """Add the export of ``export_date``. One that was taken in before, or is older than the latest, changes nothing.

    The new versions are staged first, so that an interrupted run can be repeated.
    """
    latest = store.get_marker(*LATEST)
    if latest and export_date.isoformat() <= latest:
        return
    staged, done = ("state", f"vehicle_exports/{export_date}/versions"), ("state", f"vehicle_exports/{export_date}/staged")
    if not store.has_marker(*done):
        still_open = store.read_partitions(*HISTORY, "valid_to", [OPEN], SCHEMA)
        if still_open is None:
            still_open = read_history(store).limit(0)
        store.replace(vh.next_versions(still_open, export, export_date), *staged, partition_by=("valid_to",))
        store.put_marker(*done)
    versions = store.spark.read.schema(SCHEMA).parquet(store.path(*staged))
    store.replace_partitions(versions, *HISTORY, "valid_to")
    if store.read_partitions(*staged, "valid_to", [OPEN], SCHEMA) is None:
        store.empty_partitions(*HISTORY, [f"valid_to={OPEN}"])
    store.put_marker(*LATEST, export_date.isoformat(), replace=True)
