"""Jobs whose results have no reference SQL, checked by what must hold for them."""

from __future__ import annotations

from fleetspark.operators.telemetry import telemetry_daily
from fleetspark.plans import jobs, reports, streams
from fleetspark.sources.tables import read_table
from tests.conftest import assert_same_rows, folder, rows_of_spark


def test_preview_shows_rows_of_the_mart(spark):
    shown = {str(row) for row in reports.mart_preview(spark, folder("sf0.001")).collect()}
    assert shown and shown <= {str(row) for row in jobs.cost_per_km(spark, folder("sf0.001")).collect()}


def test_first_batch_builds_the_whole_table(spark):
    """The first batch holds a file of each table, so the build knows the late readings too."""
    by_batch = rows_of_spark(streams.incremental_daily_stream(spark, folder("sf0.001")))
    readings = [read_table(spark, folder("sf0.001"), name) for name in ("raw_telemetry", "late_telemetry")]
    assert_same_rows(by_batch, rows_of_spark(telemetry_daily(readings[0].unionByName(readings[1]))))


def test_loads_report_every_row(spark):
    loaded = {row.table_name: row.rows_loaded for row in jobs.load_feeds(spark, folder("sf0.001")).collect()}
    feeds = {"raw_vehicles": "vehicle_feed", "raw_maintenance_costs": "maintenance_feed", "raw_telemetry": "telemetry_feed"}
    assert loaded == {table: read_table(spark, folder("sf0.001"), feed).count() for table, feed in feeds.items()}


def test_unreadable_fields_are_reported_as_they_came(spark):
    found = jobs.feed_parse_errors(spark, folder("sf0.01"))
    dates = found.filter("table_name = 'maintenance_feed' AND column_name = 'return_date'").select("row_id", "value")
    feed = read_table(spark, folder("sf0.01"), "maintenance_feed")
    unreadable = feed.filter("return_date IS NOT NULL AND try_cast(return_date AS timestamp_ntz) IS NULL")
    expected = unreadable.select("maintenance_id", "return_date")
    assert dates.count() and sorted(map(tuple, dates.collect())) == sorted(map(tuple, expected.collect()))


def test_one_model_is_built_alone(spark):
    rows = {row.model_name: row for row in jobs.run_selected_model(spark, folder("sf0.001")).collect()}
    assert {name for name, row in rows.items() if row.rebuilt} == {"telemetry_daily"}
    assert rows["cost_per_km"].row_count == jobs.cost_per_km(spark, folder("sf0.001")).count()
