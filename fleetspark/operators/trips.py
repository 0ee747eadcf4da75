"""Trips: stretches of driving between two stops of the engine or long pauses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.operators import telemetry

LONGEST_PAUSE_MINUTES = 5


def trips(readings: DataFrame, longest_pause_minutes: float = LONGEST_PAUSE_MINUTES) -> DataFrame:
    """Cut the readings of each vehicle into trips.

    A trip is a run of readings with the engine on, each at most
    ``longest_pause_minutes`` after the one before. ``km`` are driven within
    the trip; ``unseen_km`` were gained since the reading before it. Readings
    without a timestamp belong to no trip.

    Readings are cut into trips day by day, so that a vehicle with very many of
    them is spread over tasks. Only these pieces meet per vehicle, where a
    piece that began the day before joins the trip it belongs to.
    """
    state = "_state"
    dated = (readings.filter(F.col("timestamp").isNotNull())
             .withColumn(state, F.struct("odometer_value", "timestamp", "engine_status")).withColumn("date", F.to_date("timestamp")))
    carries = telemetry.previous_day_carries(telemetry.last_of_day(dated, state), state)
    before = F.col(f"prev_{state}")
    pause = F.timestamp_diff("MICROSECOND", before["timestamp"], F.col("timestamp"))
    goes_on = F.coalesce(before["engine_status"] & (pause <= int(longest_pause_minutes * 60_000_000)), F.lit(False))
    in_day = Window.partitionBy("vehicle_id", "date").orderBy(*telemetry.reading_order())
    driven = (telemetry.with_carries(dated, carries, state)
              .withColumn("prev_odometer_value", before["odometer_value"])
              .withColumn("km_driven", telemetry.counter_delta())
              .withColumn("begins", F.coalesce(F.col("engine_status"), F.lit(False)) & ~goes_on)
              .withColumn("nth", F.count_if("begins").over(in_day))
              .filter("engine_status"))
    pieces = driven.groupBy("vehicle_id", "date", "nth").agg(
        F.min("timestamp").alias("start"), F.max("timestamp").alias("end"), F.count(F.lit(1)).alias("readings"),
        F.max("begins").alias("begins"), F.sum(F.when(F.col("begins"), F.lit(0.0)).otherwise(F.col("km_driven"))).alias("km"),
        F.sum(F.when(F.col("begins"), F.col("km_driven")).otherwise(F.lit(0.0))).alias("unseen_km"))
    by_vehicle = Window.partitionBy("vehicle_id").orderBy("date", "nth")
    return (pieces.withColumn("trip", F.count_if("begins").over(by_vehicle)).groupBy("vehicle_id", "trip")
            .agg(F.min("start").alias("trip_start"), F.max("end").alias("trip_end"), F.sum("readings").alias("readings"),
                 F.sum("km").alias("km"), F.sum("unseen_km").alias("unseen_km"))
            .drop("trip"))
