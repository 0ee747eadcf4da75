"""Merging workshop files, against Python's CSV reader and on small files made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

import pytest

from fleetspark.plans import jobs
from fleetspark.sources import schemas
from fleetspark.sources.store import TableStore
from fleetspark.sources.workshop_files import ASIDE, COLUMNS, merge_workshop_files
from tests.conftest import folder

HEADER = ",".join(COLUMNS)


def merged(spark, scratch_dir, *contents):
    files = [(k, dt.datetime(2024, 1, 1 + k), text) for k, text in enumerate(contents)]
    store = TableStore(spark, scratch_dir)
    rows = merge_workshop_files(store, spark.createDataFrame(files, schemas.WORKSHOP_FILES)).collect()
    return {row.maintenance_id: row for row in rows}, sorted((row.file_id, row.text, row.reason[:6]) for row in store.read(*ASIDE).collect())


def test_quotes_layouts_and_records_set_aside(spark, scratch_dir):
    turned = 'notes,return_date,amount,"cost_type",entry_date,vehicle_id,maintenance_id\r\n'
    rows, aside = merged(
        spark, scratch_dir, HEADER + "\n1,7,Corretiva,10.5,2024-01-01,\n\n2,7,,,,\n3,x,,1,,\n4,7\n5,7,A,1,2024-01-02,soon,9\n",
        turned + '"said ""no"",\nthen yes",2024-01-05,12,"a ""b"", c",2024-01-01,7,1\r\n,,1,,2024-01-01,8,1\r\n',
        "maintenance_id,vehicle_id\n9,9\n", HEADER + "\n", "", turned + "," * 6)
    assert (rows[1].vehicle_id, rows[1].amount, rows[1].return_date, rows[1].file_id) == (8, 1.0, None, 1)
    assert rows[2].amount is None and sorted(rows) == [1, 2]
    assert aside == [(0, "3,x,,1,,", "unread"), (0, "4,7", "fields"), (0, "5,7,A,1,2024-01-02,soon,9", "fields"),
                     (2, "maintenance_id,vehicle_id\n9,9\n", "file l"), (4, "", "file l"), (5, ",,,,,,", "unread")]


def test_long_quoted_text_and_no_files(spark, scratch_dir):
    note = 'a "quoted"\nline, ' * 20_000
    rows, _ = merged(spark, f"{scratch_dir}/a", f'{HEADER},notes\n1,2,C,3,2024-01-01,,"{note.replace(chr(34), chr(34) * 2)}"')
    assert rows[1].vehicle_id == 2
    assert merged(spark, f"{scratch_dir}/b", "") == ({}, [(0, "", "file l")])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equal_to_the_csv_reader(spark, scale):
    number, time = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)\s*"), re.compile(r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d)?)?")
    best, seen = {}, set()
    for file in sorted(spark.read.parquet(f"{folder(scale)}/workshop_files.parquet").collect(), key=lambda f: (f.received_at, f.file_id)):
        header, *records = [row for row in csv.reader(io.StringIO(file.content, newline="")) if row]
        if file.content in seen or not set(COLUMNS) <= set(header):
            continue
        seen.add(file.content)
        for record in records:
            row = dict(zip(header, record))
            good = len(record) == len(header) and all(number.fullmatch(row[name]) for name in COLUMNS[:2])
            if good and (not row["amount"] or number.fullmatch(row["amount"])) and (not row["entry_date"] or time.fullmatch(row["entry_date"])):
                best[int(float(row["maintenance_id"]))] = (int(float(row["vehicle_id"])), row["cost_type"] or None,
                                                           float(row["amount"]) if row["amount"] else None, file.file_id)
    found = {row.maintenance_id: (row.vehicle_id, row.cost_type, row.amount, row.file_id)
             for row in jobs.merge_workshop_files(spark, folder(scale)).collect()}
    assert found == best and found
