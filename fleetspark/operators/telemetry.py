"""Telemetry: odometer deltas per reading and daily driving per vehicle.

Readings of a vehicle are ordered by timestamp (missing timestamps last), ties
broken by event_id; copies of one reading that disagree are ordered by their
values (missing values first) so that every run credits the same km. A reading is credited the rise of the odometer since the
vehicle's previous reading when its engine is on and the counter did not fall;
otherwise 0. Every reading, even one scoring 0, is the baseline of the next.

Skew. One vehicle may hold a large share of all readings, so the ordering
window is never partitioned by vehicle alone. It is partitioned by vehicle
and calendar day, the grain of the daily table. The only state that crosses
midnight, each day's last odometer reading, comes from a small per-vehicle-day
aggregate (map-side combined) and is handed to the next day as a carry row
that sorts before that day's readings. The result equals a per-vehicle window
exactly, while no task holds more than one vehicle-day of readings. Readings
without a timestamp have no day; ranges of their event ids take its place. The daily
table needs no carry rows: it scans and shuffles the readings once and credits
the km across midnight on its own rows (see ``telemetry_daily``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CARRY = "_carry"


# Values that order copies of one reading (same timestamp and event_id).
TIE_COLUMNS = ["odometer_value", "speed", "engine_status"]


def _order_key() -> Column:
    """Sort key of a reading within its vehicle: timestamp
    (missing last), event_id, then the tie columns (missing first)."""
    parts = [F.col("timestamp").isNull(), F.col("timestamp"), F.col("event_id")]
    for c in TIE_COLUMNS:
        parts += [F.col(c).isNotNull(), F.col(c)]
    return F.struct(*parts)


def reading_order() -> list[Column]:
    """The same order as window sort expressions."""
    return ([F.col("timestamp").asc_nulls_last(), F.col("event_id").asc_nulls_last()]
            + [F.col(c).asc_nulls_first() for c in TIE_COLUMNS])


# The readings of a vehicle without a timestamp are split into ranges of 2^16 event ids.
UNDATED_BITS = 16
STRETCH = "_stretch"


def _stretch() -> Column:
    """The stretch of a vehicle's readings that a row belongs to: a day, or a
    range of event ids. Stretches sort as the readings do."""
    undated = F.col("timestamp").isNull()
    ids = F.coalesce(F.shiftright("event_id", UNDATED_BITS), F.lit(2 ** 63 - 1))
    return F.struct(undated.alias("undated"), F.to_date("timestamp").alias("date"),
                    F.when(undated, ids).alias("ids"))


def last_of_day(readings: DataFrame, value: str = "odometer_value",
                day: str = "date") -> DataFrame:
    """The last reading of each vehicle-day: ``(vehicle_id, day, last_key,
    last_value)``. ``last_key`` is the reading's sort key, so two partial
    results merge exactly by taking the larger key; the aggregate combines
    map-side, so a hot vehicle costs one row per day and task."""
    return _last_of_each(readings.withColumn(day, F.to_date("timestamp")), value, day)


def _last_of_each(dated: DataFrame, value: str, day: str) -> DataFrame:
    last = F.max(F.struct(_order_key().alias("k"), F.col(value).alias("v")))
    return (dated.groupBy("vehicle_id", day).agg(last.alias("_l"))
            .select("vehicle_id", day, F.col("_l.k").alias("last_key"),
                    F.col("_l.v").alias("last_value")))


def previous_day_carries(day_last: DataFrame, value: str = "odometer_value",
                         day: str = "date") -> DataFrame:
    """For every vehicle-day of ``day_last`` but the first, the last value of
    the vehicle's previous day with readings: ``(vehicle_id, day, value)``.

    The window holds one row per vehicle-day, so even a hot vehicle sorts
    only its day count here.
    """
    by_vehicle = Window.partitionBy("vehicle_id").orderBy(F.col(day).asc_nulls_last())
    return (day_last
            .select("vehicle_id", day,
                    F.lag(F.col("last_value")).over(by_vehicle).alias(value),
                    F.lag(F.lit(True)).over(by_vehicle).alias("_has_prev"))
            .filter(F.col("_has_prev").isNotNull())
            .drop("_has_prev"))


def with_carries(dated: DataFrame, carries: DataFrame, value: str = "odometer_value",
                 day: str = "date") -> DataFrame:
    """Add ``prev_<value>`` to dated readings, given each day's carry.

    ``carries`` holds ``(vehicle_id, day, value)``: the value that precedes
    the first reading of that vehicle-day. Days without a carry start with
    no predecessor. The window is partitioned by vehicle and day.
    """
    prev = f"prev_{value}"
    stream = (dated.withColumn(CARRY, F.lit(False))
              .unionByName(carries.select("vehicle_id", day, value)
                           .withColumn(CARRY, F.lit(True)), allowMissingColumns=True))
    in_day = (Window.partitionBy("vehicle_id", day)
              .orderBy(F.col(CARRY).desc(), *reading_order()))
    return (stream.withColumn(prev, F.lag(value).over(in_day))
            .filter(~F.col(CARRY)).drop(CARRY))


def with_previous(readings: DataFrame, value: str = "odometer_value",
                  day: str = "date") -> DataFrame:
    """Add ``prev_<value>``: the value of the vehicle's previous reading.

    Also adds ``day`` (the calendar date of the timestamp, NULL when it is
    missing); callers keep or drop it.
    """
    dated = readings.withColumn(day, F.to_date("timestamp")).withColumn(STRETCH, _stretch())
    carries = previous_day_carries(_last_of_each(dated, value, STRETCH), value, STRETCH)
    return with_carries(dated, carries, value, STRETCH).drop(STRETCH)


def counter_delta(counter: str = "odometer_value", gate: str = "engine_status",
                  prev: str | None = None) -> Column:
    """Rise of a cumulative counter since the previous reading, gated by a flag.

    0 when the gate is off or missing, there is no previous reading, either
    value is missing, or the counter fell.
    """
    prev = prev or f"prev_{counter}"
    cur, before = F.col(counter), F.col(prev)
    credited = F.col(gate) & before.isNotNull() & (cur >= before)
    return F.when(credited, cur - before).otherwise(F.lit(0.0))


def scored_readings(readings: DataFrame) -> DataFrame:
    """Readings with ``date``, ``prev_odometer_value`` and ``km_driven``."""
    return (with_previous(readings)
            .withColumn("km_driven", counter_delta()))


def event_km(readings: DataFrame) -> DataFrame:
    """Per reading: the previous odometer reading and the km credited to it."""
    return scored_readings(readings).select(
        "event_id", "vehicle_id", "timestamp", "odometer_value",
        "prev_odometer_value", "km_driven")


def daily_from_scored(scored: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """Daily measures per vehicle and date from scored readings."""
    return (scored.groupBy("vehicle_id", "date")
            .agg(F.sum("km_driven").alias("total_km_driven"),
                 F.count(F.lit(1)).alias("total_events"),
                 F.avg("speed").alias("avg_speed"),
                 F.max("speed").alias("max_speed"),
                 F.count_if(F.col("engine_status")).alias("engine_on_events"),
                 *(extra or [])))


def telemetry_daily(readings: DataFrame) -> DataFrame:
    """Daily driving per vehicle: km, readings, mean and top speed, engine-on readings.

    One pass over the readings scores each stretch (see ``_stretch``) on its
    own and keeps its first and last odometer. The km between the last reading
    of one stretch and the first of the next are then credited on these small
    sums, before they are added up by date.
    """
    in_stretch = Window.partitionBy("vehicle_id", STRETCH).orderBy(*reading_order())
    scored = (readings.withColumn(STRETCH, _stretch())
              .select("*", F.lag("odometer_value").over(in_stretch).alias("prev_odometer_value"),
                      F.row_number().over(in_stretch).alias("_position"),
                      F.lead(F.lit(True)).over(in_stretch).isNull().alias("_is_last"))
              .withColumn("km_driven", counter_delta()))
    is_first = F.col("_position") == 1
    sums = scored.groupBy("vehicle_id", STRETCH).agg(
        F.sum("km_driven").alias("km"), F.count(F.lit(1)).alias("events"),
        F.sum("speed").alias("speeds"), F.count("speed").alias("with_speed"), F.max("speed").alias("top"),
        F.count_if(F.col("engine_status")).alias("engine_on"),
        F.max(F.when(is_first, F.col("odometer_value"))).alias("first_odometer"),
        F.max(F.when(is_first, F.col("engine_status"))).alias("first_engine"),
        F.max(F.when(F.col("_is_last"), F.col("odometer_value"))).alias("last_odometer"))
    by_vehicle = Window.partitionBy("vehicle_id").orderBy(STRETCH)
    return (sums.withColumn("before", F.lag("last_odometer").over(by_vehicle))
            .withColumn("km", F.col("km") + counter_delta("first_odometer", "first_engine", "before"))
            .groupBy("vehicle_id", F.col(STRETCH)["date"].alias("date"))
            .agg(F.sum("km").alias("total_km_driven"), F.sum("events").alias("total_events"),
                 F.try_divide(F.sum("speeds"), F.sum("with_speed")).alias("avg_speed"),
                 F.max("top").alias("max_speed"), F.sum("engine_on").alias("engine_on_events")))


# Fastest plausible average speed between two readings, in km/h; an odometer
# rise implying more is a counter glitch rather than driving.
MAX_PLAUSIBLE_KMH = 200.0


def daily_km_outliers(readings: DataFrame, max_kmh: float = MAX_PLAUSIBLE_KMH) -> DataFrame:
    """Vehicle-days crediting km that no vehicle could drive.

    A credited reading is implausible when its odometer rise, over the time
    since the vehicle's previous reading, implies more than ``max_kmh``, or
    when km are credited with no time elapsed. One row per vehicle-day with
    at least one such reading: the day's km, the implausible readings and the
    km they credit. The previous reading's odometer and timestamp travel
    together through the same skew-safe predecessor step as the daily km.
    """
    state = "_state"
    prev = F.col(f"prev_{state}")
    scored = (with_previous(readings.withColumn(
                  state, F.struct("odometer_value", "timestamp")), state)
              .withColumn("prev_odometer_value", prev["odometer_value"])
              .withColumn("km_driven", counter_delta()))
    micros = F.timestamp_diff("MICROSECOND", prev["timestamp"], F.col("timestamp"))
    credited = F.col("km_driven") > 0
    implausible = credited & ((micros == 0)
                              | (F.col("km_driven") * F.lit(3.6e9) > F.lit(max_kmh) * micros))
    return (scored.groupBy("vehicle_id", "date")
            .agg(F.sum("km_driven").alias("total_km_driven"),
                 F.count_if(implausible).alias("implausible_readings"),
                 F.sum(F.when(implausible, F.col("km_driven")).otherwise(F.lit(0.0)))
                 .alias("implausible_km"))
            .filter(F.col("implausible_readings") > 0))


def odometer_falls(readings: DataFrame) -> DataFrame:
    """Readings whose odometer is below the previous reading's (scored 0 km)."""
    return (with_previous(readings)
            .filter(F.col("odometer_value") < F.col("prev_odometer_value"))
            .select("event_id", "vehicle_id", "timestamp", "odometer_value",
                    "prev_odometer_value",
                    (F.col("prev_odometer_value") - F.col("odometer_value")).alias("drop_km")))


def tied_readings(readings: DataFrame) -> DataFrame:
    """Groups of readings of one vehicle sharing a timestamp.

    ``conflicting`` is true when the rows disagree in odometer, engine flag or
    speed (a missing value agrees only with a missing value); it compares the
    smallest and largest value triple, so it combines map-side.
    """
    values = F.struct("odometer_value", "engine_status", "speed")
    return (readings.filter(F.col("timestamp").isNotNull())
            .groupBy("vehicle_id", "timestamp")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_distinct("event_id").alias("distinct_event_ids"),
                 F.min(values).alias("_lo"), F.max(values).alias("_hi"))
            .filter(F.col("readings") >= 2)
            .select("vehicle_id", "timestamp", "readings", "distinct_event_ids",
                    (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting")))


def fleet_daily_km(daily: DataFrame) -> DataFrame:
    """Fleet-wide driving per day from the daily table (one row per vehicle-day)."""
    return (daily.groupBy("date")
            .agg(F.count(F.lit(1)).alias("vehicles"),
                 F.count_if(F.col("total_km_driven") > 0).alias("vehicles_moving"),
                 F.sum("total_km_driven").alias("total_km"),
                 F.sum("total_events").alias("total_events")))


def late_arrival_lag(drops: DataFrame) -> DataFrame:
    """Per day of arrival, the readings dated on an earlier day and their lag.

    The lags show how far back a daily run must look to pick up most late
    readings. Median and 95th percentile are lags that occur; days without
    late readings have none.
    """
    lag = F.datediff(F.to_date("arrived_at"), F.to_date("timestamp"))
    share = [F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY lag)").cast("long") for p in (0.5, 0.95)]
    return (drops.select(F.to_date("arrived_at").alias("arrival_date"), F.when(lag >= 1, lag).alias("lag"))
            .groupBy("arrival_date")
            .agg(F.count(F.lit(1)).alias("readings"), F.count("lag").alias("late_readings"),
                 share[0].alias("median_lag_days"), share[1].alias("p95_lag_days"),
                 F.max("lag").cast("long").alias("max_lag_days")))


def idle_share(readings: DataFrame) -> DataFrame:
    """Idling per vehicle-day: readings with the engine on and speed 0.

    ``idle_share`` is idle readings over engine-on readings (NULL when the
    engine was never on). Readings without a timestamp have no day and are
    left out. One hash aggregate, combined map-side.
    """
    engine_on = F.col("engine_status")
    idle = engine_on & (F.col("speed") == 0)
    return (readings.filter(F.col("timestamp").isNotNull())
            .groupBy("vehicle_id", F.to_date("timestamp").alias("date"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(engine_on).alias("engine_on_readings"),
                 F.count_if(idle).alias("idle_readings"))
            .withColumn("idle_share",
                        F.when(F.col("engine_on_readings") > 0,
                               F.col("idle_readings") / F.col("engine_on_readings"))))
