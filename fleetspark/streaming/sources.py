"""Streaming reads of table files.

A folder of loaded tables holds one ``<name>.parquet`` per table, either a
single Parquet file or a folder of them. The file source reads the chosen
tables as one stream, a bounded number of files or bytes per micro-batch and
table, with the declared schema (a stream never infers one). Every micro-batch
takes time of its own, so a backlog of many small files is best read by bytes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def table_stream(spark: SparkSession, folder: str, name: str, schema: StructType,
                 files_per_batch: int = 1, bytes_per_batch: int | None = None) -> DataFrame:
    """The table ``name`` of ``folder`` as a stream of rows; files added to a
    folder table later arrive in later micro-batches. With ``bytes_per_batch``
    a micro-batch holds files up to that size, however many."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    limit = ("maxBytesPerTrigger", bytes_per_batch) if bytes_per_batch else ("maxFilesPerTrigger", files_per_batch)
    reader = spark.readStream.schema(schema).option(*limit)
    if _is_folder(spark, path):
        return reader.parquet(path)
    # A single file: read the folder, keeping only that file.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def table_files_stream(spark: SparkSession, folder: str, names: list[str],
                       schema: StructType, files_per_batch: int = 1,
                       bytes_per_batch: int | None = None) -> DataFrame:
    """The tables ``names`` of ``folder`` as one stream of rows."""
    streams = [table_stream(spark, folder, n, schema, files_per_batch, bytes_per_batch) for n in names]
    return reduce(DataFrame.unionByName, streams)
