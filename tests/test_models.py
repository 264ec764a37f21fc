"""Learned checks, judged on held-out rows and on the listed fixes."""

from __future__ import annotations

from pyspark.sql import functions as F

from zonekit.plans import models as M
from zonekit.sources.tables import read_table


def test_severity_model_reports_holdout_and_flags_only_when_informative(spark, small_dir):
    processed = read_table(spark, small_dir, "ae_processed")
    model = M.fit_severity_model(processed)
    assert 0.0 <= model.holdout_accuracy <= 1.0 and 0.0 < model.majority_rate <= 1.0
    flagged = M.flag_severities(model, read_table(spark, small_dir, "ae_landed"))
    landed_allowed = read_table(spark, small_dir, "ae_landed").where(
        F.col("severity").isin("MILD", "MODERATE", "SEVERE", "LIFE_THREATENING")
    )
    assert flagged.count() == landed_allowed.count()
    if model.holdout_accuracy <= model.majority_rate:
        assert flagged.where("implausible").count() == 0


def test_severity_model_learns_a_planted_signal(spark):
    # made-up rows where the event term decides the severity
    terms = {"headache": "MILD", "rash": "MODERATE", "sepsis": "SEVERE", "cardiac arrest": "LIFE_THREATENING"}
    rows = [(t, s) for i in range(60) for t, s in terms.items()]
    df = spark.createDataFrame(rows, "adverse_event string, severity string")
    model = M.fit_severity_model(df, seed=3)
    assert model.holdout_accuracy > 0.95 > model.majority_rate


def test_fix_suggestions_reproduce_listed_study_fixes(spark, small_dir):
    fixes = read_table(spark, small_dir, "value_fixes")
    processed = read_table(spark, small_dir, "ae_processed")
    acc = {(r.column_name, r.method): r.accuracy for r in M.method_accuracy(fixes, processed, ["study_id"]).collect()}
    assert acc[("study_id", "case_and_space")] == 1.0
    out = M.fix_suggestions(read_table(spark, small_dir, "ae_quarantine"), fixes, processed)
    listed = {(r.column_name, r.bad_value) for r in fixes.collect()}
    rows = out.collect()
    assert rows and all((r.column_name, r.bad_value) not in listed for r in rows)
    suggested = [r for r in rows if r.suggested_value is not None]
    assert all(r.suggested_value != r.bad_value for r in suggested)


def test_value_index_keeps_only_the_keys_of_bad_values(spark):
    stored = spark.createDataFrame([("S-1",), ("S-1",), ("s-1",), ("S-2",)], "study_id string")
    bad = spark.createDataFrame([("study_id", " s-1"), ("study_id", None)], "column_name string, bad_value string")
    index = M.valid_value_index(stored, ["study_id"], bad).collect()
    assert {(r.method, r.key, r.value, r.support) for r in index} == {
        ("exact_trimmed", "s-1", "s-1", 1), ("case_and_space", "S-1", "S-1", 2), ("case_space_separator", "S_1", "S-1", 2), ("ascii_digits", "S-1", "S-1", 2)
    }
