"""Approximate reports against exact results, and the laws of the review sample."""

from __future__ import annotations

from pyspark.sql import functions as F

from zonekit.functions.text import normalised_term
from zonekit.plans import approx, jobs
from zonekit.sources.tables import read_table


def test_distinct_subjects_are_near_the_exact_number(spark, small_dir):
    processed = read_table(spark, small_dir, "ae_processed")
    exact = {r.study_id: r.n for r in processed.groupBy("study_id").agg(F.countDistinct("subject_id").alias("n")).collect()}
    rows = jobs.approx_distinct_subjects(spark, small_dir).collect()
    assert {r.study_id for r in rows} == set(exact)
    assert all(abs(r.subjects_estimate - exact[r.study_id]) <= max(1, 0.05 * exact[r.study_id]) for r in rows)


def test_lag_quantiles_are_near_the_exact_rank(spark, small_dir):
    processed = read_table(spark, small_dir, "ae_processed")
    lag = F.datediff(F.expr("try_to_date(report_date, 'yyyy-MM-dd')"), F.expr("try_to_date(onset_date, 'yyyy-MM-dd')"))
    rows = processed.where("report_date RLIKE '^[0-9-]+$' AND onset_date RLIKE '^[0-9-]+$'").select("severity", lag.alias("lag")).collect()
    for r in jobs.approx_lag_quantiles(spark, small_dir).collect():
        lags = [x.lag for x in rows if x.severity == r.severity and x.lag is not None]
        assert r.reports == len(lags)
        for value, share in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            below, up_to = sum(x < value for x in lags), sum(x <= value for x in lags)
            assert below - 0.01 * len(lags) - 1 <= share * len(lags) <= up_to + 0.01 * len(lags) + 1


def test_top_terms_keep_their_bounds(spark, small_dir):
    processed = read_table(spark, small_dir, "ae_processed")
    exact = {r.term: r.n for r in processed.groupBy(normalised_term(F.col("adverse_event")).alias("term")).agg(F.count("*").alias("n")).collect()}
    n = sum(exact.values())
    found = {r.term: r.event_count for r in approx.approx_top_adverse_events(processed).collect()}
    assert {t for t, c in exact.items() if c >= 0.005 * n} <= set(found)
    assert all(exact[t] >= 0.0025 * n and abs(exact[t] - c) <= 0.001 * n for t, c in found.items())


def test_review_sample_has_up_to_five_stored_rows_per_failure(spark, small_dir):
    quarantine = read_table(spark, small_dir, "ae_quarantine")
    sizes = {r.validation_error: r["count"] for r in quarantine.groupBy("validation_error").count().collect()}
    sample = jobs.sampled_quarantine_review(spark, small_dir)
    rows = sample.collect()
    got = {}
    for r in rows:
        got[r.validation_error] = got.get(r.validation_error, 0) + 1
    assert got == {error: min(5, n) for error, n in sizes.items()}
    assert {tuple(r) for r in rows} <= {tuple(r) for r in quarantine.select(*sample.columns).collect()}
