"""Each job with a DuckDB statement returns the statement's rows."""

from __future__ import annotations

import pytest

from tests.compare import assert_ordered, assert_same_rows, rows_of
from tests.conftest import duck
from zonekit.plans import jobs
from zonekit.plans.duckdb_sql import BY_JOB
from zonekit.streaming import jobs as streaming_jobs

# Jobs whose output is ordered: (column index, descending).
ORDERED = {
    "severity_counts": (0, False),
    "high_severity_lag": (4, True),
    "study_profile": (0, False),
    "error_summary": (1, True),
    "quality_ratio": (0, True),
    "quality_ratio_daily": (0, True),
    "life_threatening_events": (4, False),
    "recent_records": (6, True),
    "quarantine_audit": (7, True),
}


@pytest.mark.parametrize("name", sorted(BY_JOB))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_duckdb(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    job = getattr(jobs, name, None) or getattr(streaming_jobs, name, None)
    if job is None:
        pytest.skip("runs over zone folders; covered by the zone-folder tests")
    df = job(spark, tables)
    actual = rows_of(df)
    expected = duck(tables).execute(BY_JOB[name]).fetchall()
    assert_same_rows(actual, expected)
    if name in ORDERED:
        assert_ordered(actual, *ORDERED[name])
    if name in ("recent_records", "quarantine_audit"):
        assert actual == [tuple(r) for r in rows_of_expected(expected)]


def rows_of_expected(rows):
    from tests.compare import norm

    return [tuple(norm(x) for x in r) for r in rows]
