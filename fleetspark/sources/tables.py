"""Reading the loaded fleet tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table (``raw_vehicles``,
``raw_maintenance_costs``, ``raw_telemetry``, ``late_telemetry``,
``availability_probes``, the text feeds and more). Reads are lazy, so
Catalyst prunes the columns each job uses and pushes its filters into the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetspark.sources import schemas

RAW_TABLES = {
    "raw_vehicles": schemas.RAW_VEHICLES,
    "raw_maintenance_costs": schemas.RAW_MAINTENANCE,
    "raw_telemetry": schemas.RAW_TELEMETRY,
    "late_telemetry": schemas.RAW_TELEMETRY,
    "telemetry_drops": schemas.TELEMETRY_DROPS,
    "availability_probes": schemas.AVAILABILITY_PROBES,
    "vehicle_exports": schemas.VEHICLE_EXPORTS,
    "workshop_files": schemas.WORKSHOP_FILES,
    "vehicle_feed": schemas.VEHICLE_FEED,
    "maintenance_feed": schemas.MAINTENANCE_FEED,
    "telemetry_feed": schemas.TELEMETRY_FEED,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One loaded table, with its declared column order and types."""
    df = spark.read.parquet(table_path(folder, name))
    schema = RAW_TABLES.get(name)
    if schema is None:
        return df
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class FleetTables:
    """The loaded tables of one snapshot folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)
