"""Declared schemas of the fleet relations.

Rules of the source (not null, unique, accepted values, known vehicle) are
checked after loading by ``fleetspark.operators.quality``, so every field is
declared nullable here.
"""

from pyspark.sql import types as T

RAW_VEHICLES = T.StructType([
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("plate", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("status", T.StringType()),
])

RAW_MAINTENANCE = T.StructType([
    T.StructField("maintenance_id", T.LongType()),
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("cost_type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("entry_date", T.TimestampNTZType()),
    T.StructField("return_date", T.TimestampNTZType()),
])

RAW_TELEMETRY = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("odometer_value", T.DoubleType()),
    T.StructField("engine_status", T.BooleanType()),
    T.StructField("speed", T.DoubleType()),
])

TELEMETRY_DROPS = T.StructType(RAW_TELEMETRY.fields + [T.StructField("arrived_at", T.TimestampNTZType())])

AVAILABILITY_PROBES = T.StructType([
    T.StructField("probe_id", T.LongType()),
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("check_date", T.DateType()),
])

VEHICLE_EXPORTS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("export_date", T.DateType()),
    *RAW_VEHICLES.fields,
])

WORKSHOP_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("content", T.StringType()),
])

COST_PER_KM = T.StructType([
    *RAW_VEHICLES.fields[:3],
    T.StructField("period_start", T.DateType()),
    T.StructField("period_end", T.DateType()),
    T.StructField("total_costs", T.DecimalType(20, 2)),
    T.StructField("total_km_driven", T.DoubleType()),
    T.StructField("cost_per_km", T.DoubleType()),
])

TELEMETRY_DAILY = T.StructType([
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("total_km_driven", T.DoubleType()),
    T.StructField("total_events", T.LongType()),
    T.StructField("avg_speed", T.DoubleType()),
    T.StructField("max_speed", T.DoubleType()),
    T.StructField("engine_on_events", T.LongType()),
])


def text_schema(schema: T.StructType) -> T.StructType:
    """The same column names with every field as text, as a CSV drop holds them."""
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


VEHICLE_FEED = text_schema(RAW_VEHICLES)
MAINTENANCE_FEED = text_schema(RAW_MAINTENANCE)
TELEMETRY_FEED = text_schema(RAW_TELEMETRY)

TELEMETRY_COLUMNS = [f.name for f in RAW_TELEMETRY.fields]
DAILY_COLUMNS = [f.name for f in TELEMETRY_DAILY.fields]
