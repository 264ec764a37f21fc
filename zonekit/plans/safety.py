"""Trial safety tables: how many subjects had an event, exactly and from stored sketches."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.functions.dates import parse_iso_date
from zonekit.functions.text import normalised_term
from zonekit.plans.adverse_events import SEVERITIES

Period = tuple[dt.date, dt.date]
# The quarters of 2025 and the whole year.
PERIODS_2025: tuple[Period, ...] = (
    *((dt.date(2025, m, 1), dt.date(2025, m + 2, d)) for m, d in ((1, 31), (4, 30), (7, 30), (10, 31))),
    (dt.date(2025, 1, 1), dt.date(2025, 12, 31)),
)
SKETCH_BITS = 14
SUMMARY_SCHEMA = "study_id string, onset_day date, subjects binary"


def event_incidence(processed: DataFrame) -> DataFrame:
    """Subjects per study and event term, each counted once at the worst severity they had.

    The row with a NULL term counts subjects with any event, and subject_share is relative to
    it. Reports without a known severity are left out; one without a term counts for any event
    only. Each step aggregates before it shuffles, so a large study is no large group."""
    level = F.array_position(F.array(*map(F.lit, SEVERITIES)), F.col("severity")).alias("level")
    known = processed.where(F.col("severity").isin(*SEVERITIES) & F.col("subject_id").isNotNull())
    per_term = known.select("study_id", "subject_id", normalised_term(F.col("adverse_event")).alias("term"), level)
    per_term = per_term.groupBy("study_id", "term", "subject_id").agg(F.max("level").alias("worst"))
    any_event = per_term.groupBy("study_id", F.lit(None).cast("string").alias("term"), "subject_id").agg(F.max("worst").alias("worst"))
    counted = per_term.where("term IS NOT NULL").union(any_event).groupBy("study_id", "term").agg(
        F.count("*").alias("subjects"), *[F.count_if(F.col("worst") == i).alias(s.lower()) for i, s in enumerate(SEVERITIES, 1)]
    )
    totals = any_event.groupBy(F.col("study_id").alias("_study")).agg(F.count("*").alias("_all"))
    shared = counted.join(totals, F.col("study_id").eqNullSafe(F.col("_study")))
    return shared.select(*counted.columns, (F.col("subjects") / F.col("_all")).alias("subject_share"))


def subject_summaries(rows: DataFrame) -> DataFrame:
    """A sketch of the subjects per study and onset day. Rows without a real onset date are in none."""
    day = parse_iso_date(F.col("onset_date")).alias("onset_day")
    dated = rows.select("study_id", day, "subject_id").where("onset_day IS NOT NULL AND subject_id IS NOT NULL")
    return dated.groupBy("study_id", "onset_day").agg(F.hll_sketch_agg("subject_id", SKETCH_BITS).alias("subjects"))


def add_summaries(rows: DataFrame, path: str) -> None:
    """Store the summaries of one load beside those of earlier ones, which aren't read."""
    subject_summaries(rows).write.mode("append").parquet(path)


def subjects_in_period(spark: SparkSession, path: str, periods: Sequence[Period] = PERIODS_2025) -> DataFrame:
    """Estimated subjects with an event per study and period, from stored summaries alone.

    Sketches of several days and loads are merged, so a subject counts once in a period. The
    standard error is below one per cent."""
    listed = F.array(*[F.struct(F.lit(a).alias("first_day"), F.lit(b).alias("last_day")) for a, b in periods])
    summaries = spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    inside = F.filter(listed, lambda p: F.col("onset_day").between(p["first_day"], p["last_day"]))
    merged = summaries.select("study_id", "subjects", F.inline(inside)).groupBy("study_id", "first_day", "last_day").agg(
        F.hll_union_agg("subjects").alias("subjects")
    )
    return merged.select("study_id", "first_day", "last_day", F.hll_sketch_estimate("subjects").cast("double").alias("subjects_estimate"))
