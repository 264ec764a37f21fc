"""Approximate reports for very large zones.

Sketches merge map-side, so each task ships one small state per group
instead of the rows or the distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonekit.functions.dates import parse_iso_date
from zonekit.functions.text import normalised_term
from zonekit.operators.sampling import sample_per_group


def approx_distinct_subjects(processed: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct subject_id strings per study (HyperLogLog++)."""
    return processed.groupBy("study_id").agg(
        F.approx_count_distinct("subject_id", rsd=relative_error).cast("double").alias("subjects_estimate")
    )


def approx_lag_quantiles(processed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of reporting lag per severity.

    Rows whose dates are not ASCII ISO dates have no lag and are left out.
    ``percentile_approx`` returns values that occur in the data, with rank
    error at most 1/accuracy of the group's row count.
    """
    lag = F.datediff(parse_iso_date(F.col("report_date")), parse_iso_date(F.col("onset_date")))
    lags = processed.select("severity", lag.alias("lag")).where(F.col("lag").isNotNull())
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return lags.groupBy("severity").agg(F.count(F.lit(1)).alias("reports"), q.alias("_q")).select(
        "severity",
        "reports",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def approx_top_adverse_events(
    processed: DataFrame, report_share: float = 0.00375, most_terms: int = 400, counters: int = 10_000
) -> DataFrame:
    """Heavy-hitter normalised terms with approximate counts.

    One frequent-items sketch with ``counters`` counters. Terms whose estimate is at
    least ``report_share`` of the rows are reported: with the default this includes
    every term above 0.5% of rows and excludes every term below 0.25%. At most
    1 / ``report_share`` terms can qualify, which is less than ``most_terms``.
    """
    summary = processed.select(normalised_term(F.col("adverse_event")).alias("term")).agg(
        F.expr(f"approx_top_k(term, {most_terms}, {counters})").alias("top"), F.count(F.lit(1)).alias("n")
    )
    return (
        summary.select(F.explode("top").alias("top"), "n")
        .where(F.col("top.count") >= F.col("n") * report_share)
        .select(F.col("top.item").alias("term"), F.col("top.count").alias("event_count"))
    )


def sampled_quarantine_review(quarantine: DataFrame, m: int = 5, seed: int = 17) -> DataFrame:
    """Up to m random quarantined rows per whole failure text, with every stored column."""
    cols = [
        "subject_id", "study_id", "adverse_event", "severity", "onset_date", "report_date",
        "patient_name", "validation_error", "ingestion_timestamp",
    ]
    return sample_per_group(quarantine.select(*cols), ["validation_error"], m, seed)
