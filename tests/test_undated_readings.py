"""Readings without a timestamp are split by event id and still follow one another.

The readings are made up for the test: a tracker with a dead clock.
"""

from __future__ import annotations

import datetime as dt

from fleetspark.operators import telemetry
from fleetspark.sources import schemas


def test_undated_readings_follow_the_dated_ones_in_order_of_their_ids(spark):
    step = 1 << telemetry.UNDATED_BITS
    rows = [(1, 7, dt.datetime(2024, 6, 1, 8), 100.0, True, 50.0)]
    rows += [(2 + n * step, 7, None, 110.0 + 10 * n, True, None) for n in range(5)]
    readings = spark.createDataFrame(rows, schemas.RAW_TELEMETRY)
    daily = {row.date: row for row in telemetry.telemetry_daily(readings).collect()}
    assert (daily[None].total_km_driven, daily[None].total_events, daily[None].avg_speed) == (50.0, 5, None)
    assert daily[dt.date(2024, 6, 1)].total_km_driven == 0.0
    before = {row.event_id: row.prev_odometer_value for row in telemetry.event_km(readings).collect()}
    assert [before[row[0]] for row in rows] == [None, 100.0, 110.0, 120.0, 130.0, 140.0]
