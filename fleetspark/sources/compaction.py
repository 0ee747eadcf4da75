"""Merging the small files of a table that is partitioned by one column.

Each partition due is written anew into few files, beside the table. Once all
are complete they are named as *waiting*, and then take the old folders'
places one by one. Until a partition has moved, ``read_settled`` takes it from
the waiting ones, so a reader gets its old files or its new ones. A reader
that was planned before a partition moved fails on a missing file and can be
repeated. Nothing else may write the table during a compaction; writers call
``finish`` first, which completes one that was stopped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetspark.sources.store import TableStore

FILE_BYTES = 128 << 20


def _waiting_marker(layer: str, name: str) -> tuple[str, str]:
    return "state", f"compacting/{layer}/{name}"


def _waiting(store: TableStore, layer: str, name: str) -> tuple[str, list[str]]:
    """Where compacted partitions lie that have yet to take their places, and their folder names."""
    marker = _waiting_marker(layer, name)
    fresh = store.get_marker(*marker) if store.has_marker(*marker) else ""
    return fresh, store.folders(fresh) if fresh else []


def read_settled(store: TableStore, layer: str, name: str, schema: StructType) -> DataFrame:
    """The table, with each waiting partition in place of its old one."""
    path = store.path(layer, name)
    fresh, waiting = _waiting(store, layer, name)
    if not waiting:
        return store.spark.read.schema(schema).parquet(path)
    new = store.spark.read.schema(schema).option("basePath", fresh).parquet(*[f"{fresh}/{part}" for part in waiting])
    others = [f"{path}/{part}" for part in store.folders(path) if part not in waiting]
    return store.spark.read.schema(schema).option("basePath", path).parquet(*others).unionByName(new) if others else new


def is_waiting(store: TableStore, layer: str, name: str) -> bool:
    return bool(_waiting(store, layer, name)[1])


def finish(store: TableStore, layer: str, name: str) -> None:
    """Move waiting partitions to their places."""
    fresh, waiting = _waiting(store, layer, name)
    for part in waiting:
        store.take_place(f"{fresh}/{part}", f"{store.path(layer, name)}/{part}", f"{layer}/{name}/{part}")
    if fresh:
        store.put_marker(*_waiting_marker(layer, name), replace=True)


def partition_files(store: TableStore, layer: str, name: str, column: str, schema: StructType) -> DataFrame:
    """One row per partition: the column's value, rows, files and bytes."""
    rows = store.spark.read.schema(schema).parquet(store.path(layer, name))
    by_file = rows.groupBy(column, "_metadata.file_path", "_metadata.file_size").agg(F.count("*").alias("rows"))
    return by_file.groupBy(column).agg(F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("file_size").alias("bytes"))


def compact(store: TableStore, layer: str, name: str, column: str, schema: StructType, file_bytes: int = FILE_BYTES) -> None:
    """Merge the files of each partition that has more than it needs.

    A partition of less than ``file_bytes`` ends as one file. A larger one is
    left alone until it has over twice as many files as that size asks for,
    so that a few late rows don't rewrite a full day. Rows keep their values and
    repeats. Passes follow until no partition is due, as merged files can be
    smaller together; each takes files away from every partition due, so they end.
    """
    finish(store, layer, name)
    unused = store.path("state", f"compacted/{layer}/{name}")
    for left in store.folders(unused):  # by runs that were stopped, or moved out completely
        store.set_aside(f"{unused}/{left}", f"compacted/{left}")
    wanted = F.ceil(F.col("bytes") / file_bytes)
    surplus = F.when(F.col("bytes") < file_bytes, F.col("files") > 1).otherwise(F.col("files") > 2 * wanted)
    while due := (partition_files(store, layer, name, column, schema).filter(surplus)
                  .select(F.col(column).alias("_value"), wanted.alias("_files")).collect()):
        fresh, path = f"{unused}/{uuid.uuid4().hex}", store.path(layer, name)
        folders = [f"{path}/{column}={'__HIVE_DEFAULT_PARTITION__' if row[0] is None else row[0]}" for row in due]
        rows = store.spark.read.schema(schema).option("basePath", path).parquet(*folders)
        sizes = store.spark.createDataFrame(due, StructType().add("_value", schema[column].dataType).add("_files", "long"))
        parts = rows.join(F.broadcast(sizes), F.col(column).eqNullSafe(F.col("_value")))
        part = F.pmod(F.xxhash64(*rows.columns), F.col("_files")).alias("_part")
        (parts.select(*rows.columns, part).repartition(column, "_part").drop("_part")
         .write.option("maxRecordsPerFile", 0).partitionBy(column).parquet(fresh))
        store.put_marker(*_waiting_marker(layer, name), fresh, replace=True)
        finish(store, layer, name)
