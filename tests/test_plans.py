"""Physical plans: native validation, pushed filters, partition pruning and top-k."""

from __future__ import annotations

import tempfile

from zonekit.plans import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_validation_runs_without_python(spark, small_dir):
    plan = plan_of(jobs.validate_records(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_recent_records_is_a_top_k(spark, small_dir):
    assert "TakeOrderedAndProject" in plan_of(jobs.recent_records(spark, small_dir))
    assert "TakeOrderedAndProject" in plan_of(jobs.quarantine_audit(spark, small_dir))


def test_scans_are_pruned(spark, small_dir):
    plan = plan_of(jobs.severity_counts(spark, small_dir))
    assert "ReadSchema: struct<severity:string,study_id:string>" in plan
    plan = plan_of(jobs.life_threatening_events(spark, small_dir))
    assert "PushedFilters: [IsNotNull(severity), EqualTo(severity,LIFE_THREATENING)]" in plan
