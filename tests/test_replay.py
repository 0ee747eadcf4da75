"""A month of nightly lookback runs, replayed, equals the same nights run
one by one in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt

from fleetspark.plans import jobs
from tests.conftest import assert_same_rows, duck, folder, rows_of_duck, rows_of_spark

DAILY = """
    SELECT vehicle_id, CAST("timestamp" AS DATE) AS "date",
           CAST(SUM(CASE WHEN engine_status AND prev IS NOT NULL AND odometer_value >= prev
                         THEN odometer_value - prev ELSE 0.0 END) AS DOUBLE) AS total_km_driven,
           CAST(COUNT(*) AS BIGINT) AS total_events, AVG(speed) AS avg_speed,
           MAX(speed) AS max_speed,
           CAST(COUNT(*) FILTER (WHERE engine_status) AS BIGINT) AS engine_on_events
    FROM (SELECT *, LAG(odometer_value) OVER (
                 PARTITION BY vehicle_id ORDER BY "timestamp" ASC NULLS LAST, event_id,
                 odometer_value ASC NULLS FIRST, speed ASC NULLS FIRST,
                 engine_status ASC NULLS FIRST) AS prev
          FROM ({source}))
    GROUP BY 1, 2
"""


def night(con, readings: str, as_of: dt.date) -> None:
    """One lookback run: recompute the window alone, replace its keys."""
    lo = con.execute("SELECT MAX(\"date\") - 7 FROM stored").fetchone()[0]
    window = (f"SELECT * FROM {readings} WHERE CAST(\"timestamp\" AS DATE) "
              f"BETWEEN DATE '{lo}' AND DATE '{as_of}'")
    con.execute(f"CREATE OR REPLACE TEMP TABLE batch AS {DAILY.format(source=window)}")
    con.execute("""CREATE OR REPLACE TEMP TABLE stored AS
        SELECT * FROM stored s WHERE NOT EXISTS (
            SELECT 1 FROM batch b WHERE b.vehicle_id = s.vehicle_id
              AND b."date" IS NOT DISTINCT FROM s."date")
        UNION ALL SELECT * FROM batch""")


def test_replay_matches_nights_run_one_by_one(spark):
    scale = "sf0.001"
    con = duck(scale)
    first = "SELECT * FROM raw_telemetry WHERE CAST(\"timestamp\" AS DATE) < DATE '2024-06-01'"
    con.execute(f"CREATE TEMP TABLE stored AS {DAILY.format(source=first)}")
    day = dt.date(2024, 6, 1)
    while day <= dt.date(2024, 7, 1):
        night(con, "raw_telemetry", day)
        day += dt.timedelta(days=1)
    con.execute("CREATE TEMP VIEW all_readings AS "
                "SELECT * FROM raw_telemetry UNION ALL SELECT * FROM late_telemetry")
    night(con, "all_readings", dt.date(2024, 7, 1))
    expected = rows_of_duck(con, "SELECT * FROM stored")
    assert_same_rows(rows_of_spark(jobs.replay_daily_runs(spark, folder(scale))), expected)
