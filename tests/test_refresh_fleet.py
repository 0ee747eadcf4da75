"""The nightly build reports the failure counts of the quality report for
every model it builds, and skips exactly the models downstream of a failed
check."""

from __future__ import annotations

import pytest

from fleetspark.plans import jobs
from fleetspark.plans.refresh import MODELS
from tests.conftest import folder


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refresh_matches_quality_report_and_skips_downstream(spark, scale):
    report = {(r.table_name, r.column_name, r.check_name): r
              for r in jobs.refresh_fleet(spark, folder(scale)).collect()}
    quality = {(r.table_name, r.column_name, r.check_name): r.failures
               for r in jobs.quality_report(spark, folder(scale)).collect()}
    assert set(report) == set(quality)

    passed = {}
    for model in MODELS:
        rows = [r for k, r in report.items() if k[0] == model.name]
        built = all(passed.get(dep, False) for dep in model.reads)
        for r in rows:
            key = (r.table_name, r.column_name, r.check_name)
            if built:
                assert r.failures == quality[key], key
                assert r.status == ("pass" if r.failures == 0 else "fail"), key
            else:
                assert (r.status, r.failures) == ("skipped", None), key
        passed[model.name] = built and all(r.status == "pass" for r in rows)
