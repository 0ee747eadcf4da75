"""Loading text drops: typing rules, rejected loads, absent files and the
quarantine report, on small drops built here."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetspark.sources import feeds
from fleetspark.sources.store import TableStore


def drop(spark, feed, rows):
    return spark.createDataFrame(rows, feed.text_schema)


def test_ids_are_trimmed_decimals_truncated(spark):
    # Made-up vehicle rows: padded, fractional and negative ids.
    text = drop(spark, feeds.VEHICLE_FEED, [("7", "P1", "Car", "Active"),
                                            (" 7.0 ", " P2", "car", None),
                                            ("-3.9", None, None, "Sold")])
    rows = feeds.typed(feeds.VEHICLE_FEED, text).collect()
    assert [r.vehicle_id for r in rows] == [7, 7, -3]
    assert [r.plate for r in rows] == ["P1", " P2", None]
    assert rows[1].type == "car"


def test_job_dates_and_amounts(spark):
    # Made-up workshop jobs: date alone, 'T' separator, unreadable return dates.
    text = drop(spark, feeds.MAINTENANCE_FEED, [
        ("1", "10", "Corretiva", "12.5", "2024-05-10", "soon"),
        ("2", "10", "Preventiva", "3", "2024-05-10T08:30:00", "2024-02-30"),
        ("3", "11", None, None, "2024-05-10 08:30", "2024-05-12 17:00:00"),
        ("4", "11", "Corretiva", "1.25", None, None)])
    rows = {r.maintenance_id: r for r in feeds.typed(feeds.MAINTENANCE_FEED, text).collect()}
    assert rows[1].entry_date == dt.datetime(2024, 5, 10)
    assert rows[1].return_date is None
    assert rows[2].entry_date == dt.datetime(2024, 5, 10, 8, 30)
    assert rows[2].return_date is None
    assert rows[3].return_date == dt.datetime(2024, 5, 12, 17)
    assert rows[3].amount is None and rows[1].amount == 12.5
    assert rows[4].entry_date is None
    feeds.validate(feeds.MAINTENANCE_FEED, text)


def test_telemetry_flags_numbers_and_event_date(spark):
    # Made-up readings: mixed-case flags, an unreadable flag and odometer.
    text = drop(spark, feeds.TELEMETRY_FEED, [
        ("1", "10", "2024-06-30 23:59:59", "100.5", "TRUE", "10"),
        ("2", "10", "2024-07-01", "abc", "False", None),
        ("3", "10", None, None, "yes", "5.5")])
    rows = {r.event_id: r for r in feeds.typed(feeds.TELEMETRY_FEED, text).collect()}
    assert rows[1].engine_status is True and rows[1].event_date == dt.date(2024, 6, 30)
    assert rows[2].engine_status is False and rows[2].odometer_value is None
    assert rows[3].engine_status is None and rows[3].event_date is None
    assert rows[3].speed == 5.5


@pytest.mark.parametrize("feed,bad_row", [
    (feeds.VEHICLE_FEED, (None, "P", "Car", "Active")),
    (feeds.VEHICLE_FEED, ("x7", "P", "Car", "Active")),
    (feeds.MAINTENANCE_FEED, ("1", "2", "Corretiva", "ten", "2024-01-01", None)),
    (feeds.MAINTENANCE_FEED, ("1", "2", "Corretiva", "10", "yesterday", None)),
    (feeds.TELEMETRY_FEED, ("1", "2", "2024-13-01 00:00:00", "1", "true", "1")),
])
def test_bad_load_fails_and_keeps_stored_table(spark, scratch_dir, feed, bad_row):
    store = TableStore(spark, scratch_dir)
    good = tuple("1" if i < 2 else None for i in range(len(feed.fields)))
    assert feeds.load(store, feed, drop(spark, feed, [good])) == 1
    with pytest.raises(feeds.FeedLoadError):
        feeds.load(store, feed, drop(spark, feed, [good, bad_row]))
    assert store.read("raw", feed.table).count() == 1


def test_absent_file_keeps_table_and_csv_round_trip(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/store")
    # Made-up vehicle list written as a CSV drop with a header.
    rows = [("1", "ABC1D23", "Truck", "Active"), ("2", "XYZ9K88", "Van", "Sold"),
            ("2", "XYZ9K88", "Van", "Sold"), ("3", None, "Car", " Active ")]
    path = f"{scratch_dir}/vehicles_csv"
    (drop(spark, feeds.VEHICLE_FEED, rows).coalesce(1).write.option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    report = feeds.load_feed_files(store, {"vehicle_feed": path,
                                           "maintenance_feed": f"{scratch_dir}/missing.csv"})
    got = {r.table_name: (r.status, r.rows_loaded) for r in report.collect()}
    assert got["raw_vehicles"] == ("replaced", 4)
    assert got["raw_maintenance_costs"] == ("kept", None)
    assert got["raw_telemetry"] == ("kept", None)
    loaded = sorted(tuple(r) for r in store.read("raw", "raw_vehicles").collect())
    assert loaded == sorted((int(a), b, c, d) for a, b, c, d in rows)


def test_parse_errors_name_each_unreadable_field(spark):
    # Made-up drop rows with one or more unreadable fields each.
    vehicles = drop(spark, feeds.VEHICLE_FEED, [(None, "P", "Car", "Active"),
                                                ("5", "Q", "Bus", "Active")])
    jobs = drop(spark, feeds.MAINTENANCE_FEED, [
        ("9", "x", "Corretiva", "1,5", "2024-01-01", "soon"),
        ("10", "1", "Corretiva", "2", "2024-01-01", None)])
    readings = drop(spark, feeds.TELEMETRY_FEED, [("1", "1", "noon", "1", "Yes", "fast")])
    report = feeds.all_parse_errors({"vehicle_feed": vehicles, "maintenance_feed": jobs,
                                     "telemetry_feed": readings})
    got = sorted((r.table_name, r.row_id, r.column_name, r.value) for r in report.collect())
    assert got == sorted([
        ("vehicle_feed", None, "vehicle_id", None),
        ("maintenance_feed", "9", "vehicle_id", "x"),
        ("maintenance_feed", "9", "amount", "1,5"),
        ("maintenance_feed", "9", "return_date", "soon"),
        ("telemetry_feed", "1", "timestamp", "noon"),
        ("telemetry_feed", "1", "engine_status", "Yes"),
        ("telemetry_feed", "1", "speed", "fast"),
    ])


def csv(folder, name, text):
    path = f"{folder}/{name}.csv"
    with open(path, "w", newline="") as file:
        file.write(text)
    return path


def test_columns_go_by_their_names(spark, scratch_dir):
    # Made-up vehicles, with the columns in another order and one more.
    path = csv(scratch_dir, "vehicles", "type,note,status,vehicle_id,plate\nTruck,x,Active,7,ABC1D23\nVan,,Sold,8,\n")
    store = TableStore(spark, scratch_dir)
    assert feeds.load_file(store, feeds.VEHICLE_FEED, path) == 2
    rows = {tuple(row) for row in store.read("raw", "raw_vehicles").collect()}
    assert rows == {(7, "ABC1D23", "Truck", "Active"), (8, None, "Van", "Sold")}


@pytest.mark.parametrize("header", ["vehicle_id,plate,type", "vehicle_id,plate,type,type,status"])
def test_missing_and_doubled_columns_stop_a_load(spark, scratch_dir, header):
    path = csv(scratch_dir, "vehicles", f"{header}\n7,P,Car,Car,Sold\n")
    store = TableStore(spark, scratch_dir)
    with pytest.raises(feeds.FeedLoadError):
        feeds.load_file(store, feeds.VEHICLE_FEED, path)
    assert not store.exists("raw", "raw_vehicles")


def test_broken_lines_keep_their_text(spark, scratch_dir):
    # Made-up vehicles; the second line is cut off and the third has a field too many.
    path = csv(scratch_dir, "vehicles", "vehicle_id,plate,type,status\n7,P1,Car,Sold\n8,P2\n9,P3,Car,Sold,x\n10,P4,Car,Sold\n")
    store = TableStore(spark, scratch_dir)
    assert feeds.load_file(store, feeds.VEHICLE_FEED, path) == 2
    aside = store.read("quarantine", "vehicle_feed_broken_lines").collect()
    assert sorted(row.line for row in aside) == ["8,P2", "9,P3,Car,Sold,x"]
