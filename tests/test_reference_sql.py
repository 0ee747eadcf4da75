"""Every report and job with reference SQL returns what its SQL returns, on
the snapshot tables and on the small table copy with nulls and repeated
keys."""

from __future__ import annotations

import pytest

from fleetspark.plans import jobs, reports, streams
from fleetspark.plans.sql import names, reference_sql
from fleetspark.sources.feeds import FeedLoadError
from tests.conftest import assert_same_rows, duck, folder, rows_of_duck, rows_of_spark


def query(name):
    for module in (reports, jobs, streams):
        if hasattr(module, name):
            return getattr(module, name)
    raise AttributeError(name)


# Loaders and the id columns whose unreadable values stop a load.
LOADER_IDS = {"ingest_vehicles": [0], "ingest_maintenance": [0, 1], "ingest_telemetry": [0, 1]}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", names())
def test_report_matches_reference_sql(spark, name, scale):
    expected = rows_of_duck(duck(scale), reference_sql(name))
    ids = LOADER_IDS.get(name, [])
    if any(row[i] is None for row in expected for i in ids):
        with pytest.raises(FeedLoadError):
            query(name)(spark, folder(scale))
        return
    assert_same_rows(rows_of_spark(query(name)(spark, folder(scale))), expected)


@pytest.mark.parametrize("name", names())
def test_report_columns_match_reference_sql(spark, name):
    df = query(name)(spark, folder("sf0.001"))
    con = duck("sf0.001")
    cols = [d[0] for d in con.execute(reference_sql(name)).description]
    assert df.columns == cols
