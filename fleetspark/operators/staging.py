"""Staging and the vehicle dimension.

Staging keeps the declared columns as loaded: nothing is renamed, trimmed,
case-folded or deduplicated, so the quality checks see the data as it came.
Only money is fixed, to decimal(10,2).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.expressions import MONEY
from fleetspark.sources import schemas

VEHICLE_COLUMNS = ["vehicle_id", "plate", "type", "status"]
MAINTENANCE_COLUMNS = ["maintenance_id", "vehicle_id", "cost_type", "amount",
                       "entry_date", "return_date"]
TELEMETRY_COLUMNS = ["event_id", "vehicle_id", "timestamp", "odometer_value",
                     "engine_status", "speed"]

# The money type holds less than 10^8 reais.
MONEY_LIMIT = 10 ** 8


def stage_vehicles(raw: DataFrame) -> DataFrame:
    return raw.select(*VEHICLE_COLUMNS)


# Cents rounded half away from zero, from the double's shortest decimal form
# (1.005 -> 1.01). The check stops the job even when ANSI mode is off.
MONEY_SQL = f"""CAST(CASE WHEN abs(CAST(amount AS DECIMAL(38,2))) >= {MONEY_LIMIT}
    THEN raise_error(concat('amount does not fit decimal(10,2): ', CAST(amount AS STRING)))
    ELSE CAST(amount AS DECIMAL(38,2)) END AS {MONEY})"""


def money() -> Column:
    """The ``amount`` of a workshop job as staged."""
    return F.expr(MONEY_SQL)


def stage_maintenance(raw: DataFrame) -> DataFrame:
    return raw.select("maintenance_id", "vehicle_id", "cost_type",
                      money().alias("amount"), "entry_date", "return_date")


def stage_telemetry(raw: DataFrame) -> DataFrame:
    return raw.select(*TELEMETRY_COLUMNS)


STAGED = {"raw_vehicles": stage_vehicles, "raw_maintenance_costs": stage_maintenance,
          "raw_telemetry": stage_telemetry}
_SCHEMAS = {"raw_vehicles": schemas.RAW_VEHICLES, "raw_maintenance_costs": schemas.RAW_MAINTENANCE,
            "raw_telemetry": schemas.RAW_TELEMETRY}


def view_name(table: str) -> str:
    """The name of the staged view over a raw table."""
    return STAGED[table].__name__


def view_sql(table: str, source: str) -> str:
    """The staged view over a raw table, as SQL; ``source`` is a folder or a query in brackets."""
    columns = [f"{MONEY_SQL if field.name == 'amount' else f'CAST(`{field.name}` AS {field.dataType.simpleString()})'}"
               f" AS `{field.name}`" for field in _SCHEMAS[table]]
    return f"SELECT {', '.join(columns)} FROM {source if source.startswith('(') else f'parquet.`{source}`'}"


def dim_vehicles(vehicles: DataFrame) -> DataFrame:
    """One current row per loaded vehicle row, every status kept."""
    return vehicles.select(*VEHICLE_COLUMNS)


def active_vehicles(vehicles: DataFrame) -> DataFrame:
    """Vehicle rows whose status is exactly 'Active' (case and spaces matter)."""
    return vehicles.filter(F.col("status") == F.lit("Active"))


def active_vehicle_ids(vehicles: DataFrame) -> DataFrame:
    """Distinct ids of Active vehicles."""
    return active_vehicles(vehicles).select("vehicle_id").distinct()


def one_row_per_vehicle(vehicles: DataFrame, *columns: str) -> DataFrame:
    """One row per vehicle_id with the given columns taken from a single row
    (the smallest of its rows), for ids that were registered twice."""
    picked = F.min(F.struct(*columns)).alias("_row")
    return (vehicles.groupBy("vehicle_id").agg(picked)
            .select("vehicle_id", *[F.col("_row")[c].alias(c) for c in columns]))
