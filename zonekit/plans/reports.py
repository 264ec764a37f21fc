"""Reports over the processed and quarantine zones.

``processed`` is the processed zone (valid rows, partitioned by study_id) and
``quarantine`` the quarantine zone (rejected rows with ``validation_error``).
Each report is a DataFrame plan: filters and column selections reach the Parquet
scan, aggregates combine map-side before the shuffle, and top-k reports plan as
``TakeOrderedAndProject`` so no global sort is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonekit.functions.dates import parse_iso_date
from zonekit.functions.numbers import percent_half_up
from zonekit.functions.text import canonical_code, is_blank, normalised_term
from zonekit.functions.time import utc_date, utc_minute
from zonekit.operators import rules as R
from zonekit.operators.topk import top_k_per_group, top_n
from zonekit.plans.adverse_events import FIELDS, SERIOUS, adverse_event_rules, format_rules

TS = "ingestion_timestamp"


def _lag_days(df_onset: Column, df_report: Column) -> Column:
    """report minus onset in days; NULL unless both are real ASCII ISO dates."""
    return F.datediff(parse_iso_date(df_report), parse_iso_date(df_onset))


def recent_records(processed: DataFrame, n: int = 100) -> DataFrame:
    """The n most recently ingested valid rows, ties broken on the six fields."""
    return top_n(processed.select(*FIELDS, TS), [F.col(TS).desc(), *[F.col(f).asc_nulls_last() for f in FIELDS]], n)


def severity_counts(processed: DataFrame) -> DataFrame:
    """Event counts per exact (study_id, severity)."""
    return (
        processed.groupBy("study_id", "severity")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .orderBy(F.col("study_id").asc(), F.col("event_count").desc())
    )


def high_severity_lag(processed: DataFrame, levels: Sequence[str] = SERIOUS) -> DataFrame:
    """Rows of the given severities with days from onset to report, newest onset first."""
    return (
        processed.where(F.col("severity").isin(list(levels)))
        .select(*FIELDS, _lag_days(F.col("onset_date"), F.col("report_date")).cast("long").alias("days_to_report"))
        .orderBy(F.col("onset_date").desc())
    )


def late_high_severity_reports(
    processed: DataFrame, max_days: int = 15, levels: Sequence[str] = SERIOUS
) -> DataFrame:
    """Serious events reported more than ``max_days`` days after onset."""
    lag = _lag_days(F.col("onset_date"), F.col("report_date")).cast("long")
    return (
        processed.where(F.col("severity").isin(list(levels)))
        .select(*FIELDS, lag.alias("days_to_report"), TS)
        .where(F.col("days_to_report") > F.lit(max_days))
    )


def study_profile(processed: DataFrame) -> DataFrame:
    """Per study: record count, onset range (as text) and ingestion range."""
    return (
        processed.groupBy("study_id")
        .agg(
            F.count(F.lit(1)).alias("total_records"),
            F.min("onset_date").alias("earliest_onset"),
            F.max("onset_date").alias("latest_onset"),
            F.min(TS).alias("first_ingested"),
            F.max(TS).alias("last_ingested"),
        )
        .orderBy("study_id")
    )


def quarantine_audit(quarantine: DataFrame, n: int = 200) -> DataFrame:
    """The n most recently quarantined rows with their reasons."""
    cols = [*FIELDS, "validation_error"]
    order = [F.col(TS).desc(), *[F.col(c).asc_nulls_last() for c in cols]]
    return top_n(quarantine.select(*cols, TS), order, n)


def error_summary(quarantine: DataFrame) -> DataFrame:
    """Rows per whole failure text, most frequent first."""
    return (
        quarantine.groupBy("validation_error")
        .agg(F.count(F.lit(1)).alias("record_count"))
        .orderBy(F.col("record_count").desc())
    )


def error_summary_by_study(quarantine: DataFrame) -> DataFrame:
    """Rows per (raw study code, whole failure text)."""
    return quarantine.groupBy("study_id", "validation_error").agg(F.count(F.lit(1)).alias("record_count"))


def _zone_flags(processed: DataFrame, quarantine: DataFrame, bucket: Column, name: str) -> DataFrame:
    """Both zones as (bucket, valid flag) rows: one union, one aggregate.

    Valid and invalid counts per bucket are the full outer join of two grouped
    counts; counting a union of the two narrow projections gives the same rows
    with a single shuffle of partial counts and no join.
    """
    p = processed.select(bucket.alias(name), F.lit(True).alias("_valid"))
    q = quarantine.select(bucket.alias(name), F.lit(False).alias("_valid"))
    return p.unionByName(q)


def _ratio(flags: DataFrame, name: str) -> DataFrame:
    counts = flags.groupBy(name).agg(
        F.count_if(F.col("_valid")).alias("valid_records"),
        F.count_if(~F.col("_valid")).alias("invalid_records"),
    )
    return counts.select(
        name,
        "valid_records",
        "invalid_records",
        (F.col("valid_records") + F.col("invalid_records")).alias("total_records"),
        percent_half_up(F.col("valid_records"), F.col("valid_records") + F.col("invalid_records")).alias("valid_pct"),
    ).orderBy(F.col(name).desc())


def quality_ratio(processed: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Valid and invalid counts and valid share per UTC ingestion minute."""
    return _ratio(_zone_flags(processed, quarantine, utc_minute(F.col(TS)), "run_window"), "run_window")


def quality_ratio_daily(processed: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Valid and invalid counts and valid share per UTC ingestion day."""
    return _ratio(_zone_flags(processed, quarantine, utc_date(F.col(TS)), "run_day"), "run_day")


def events_with_severity(processed: DataFrame, level: str = "LIFE_THREATENING") -> DataFrame:
    """Every stored column of the rows with one severity, oldest onset first."""
    cols = [*FIELDS, "patient_name", TS]
    return processed.where(F.col("severity") == F.lit(level)).select(*cols).orderBy(F.col("onset_date").asc())


def study_records(processed: DataFrame, study: str) -> DataFrame:
    """All stored rows of one study. On a partitioned zone the equality filter on
    the partition column prunes the scan to that study's folder."""
    cols = [*FIELDS, "patient_name", TS]
    return processed.where(F.col("study_id") == F.lit(study)).select(*cols)


def rule_failure_summary(quarantine: DataFrame) -> DataFrame:
    """Rows failing each rule per column, by re-evaluating today's rules."""
    return R.failure_counts(quarantine, adverse_event_rules()).select("rule", "column_name", "record_count")


def monthly_onset_counts(processed: DataFrame) -> DataFrame:
    """Events per (study, onset month 'YYYY-MM', severity)."""
    return processed.groupBy(
        "study_id", F.substring("onset_date", 1, 7).alias("onset_month"), "severity"
    ).agg(F.count(F.lit(1)).alias("event_count"))


def reporting_lag_by_severity(processed: DataFrame) -> DataFrame:
    """Lag statistics per (study, severity); rows without a lag count in reports only."""
    lag = _lag_days(F.col("onset_date"), F.col("report_date"))
    return processed.select("study_id", "severity", lag.alias("_lag")).groupBy("study_id", "severity").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("_lag").cast("long").alias("min_days"),
        F.max("_lag").cast("long").alias("max_days"),
        F.avg("_lag").cast("double").alias("avg_days"),
    )


def top_adverse_events(processed: DataFrame, k: int = 10) -> DataFrame:
    """Per study, the terms ranked at most k by count (ties share a rank).

    Only the distinct counts of a study are ranked, so one with very many distinct
    terms (narratives are nearly all distinct) is no burden to a single task.
    """
    counts = (
        processed.select("study_id", normalised_term(F.col("adverse_event")).alias("term"))
        .groupBy("study_id", "term")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )
    ranked = top_k_per_group(counts, ["study_id"], "event_count", k, rank_name="term_rank")
    return ranked.select("study_id", "term", "event_count", "term_rank")


def adverse_event_term_counts(processed: DataFrame) -> DataFrame:
    """Every normalised term: rows, distinct studies and share of serious rows.

    Distinct studies per term come from a (term, study) pre-aggregate, so no
    per-term set of studies is ever held in memory.
    """
    per_study = (
        processed.select(
            normalised_term(F.col("adverse_event")).alias("term"),
            "study_id",
            F.col("severity").isin(list(SERIOUS)).alias("_serious"),
        )
        .groupBy("term", "study_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if("_serious").alias("_s"))
    )
    return per_study.groupBy("term").agg(
        F.sum("_n").cast("long").alias("event_count"),
        F.count("study_id").cast("long").alias("studies"),
        (F.sum("_s") / F.sum("_n")).cast("double").alias("severe_share"),
    )


def subject_event_counts(processed: DataFrame) -> DataFrame:
    """Per (study, subject): events, serious events and onset range."""
    return processed.groupBy("study_id", "subject_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("severity").isin(list(SERIOUS))).alias("serious_events"),
        F.min("onset_date").alias("first_onset"),
        F.max("onset_date").alias("last_onset"),
    )


def future_dated_reports(processed: DataFrame) -> DataFrame:
    """Rows whose report date lies after the UTC day they were ingested."""
    ahead = F.datediff(parse_iso_date(F.col("report_date")), utc_date(F.col(TS)))
    return (
        processed.select(*FIELDS, TS, ahead.alias("days_ahead"))
        .where(F.col("days_ahead") > 0)
        .withColumn("days_ahead", F.col("days_ahead").cast("int"))
    )


def cross_study_subjects(processed: DataFrame) -> DataFrame:
    """Subjects seen under two or more studies, with those studies.

    Pre-aggregates to one row per (subject, study) before grouping by subject,
    so the study list per subject is bounded by the number of studies.
    """
    pairs = processed.groupBy("subject_id", "study_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        pairs.groupBy("subject_id")
        .agg(
            F.count("study_id").alias("study_count"),
            F.array_sort(F.collect_list("study_id")).alias("studies"),
            F.sum("_n").cast("long").alias("events"),
        )
        .where(F.col("study_count") >= 2)
    )


def study_id_variants(processed: DataFrame) -> DataFrame:
    """Canonical study codes written in two or more ways, with the variants."""
    per_code = processed.groupBy("study_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_code.groupBy(canonical_code(F.col("study_id")).alias("canonical"))
        .agg(
            F.array_sort(F.collect_list("study_id")).alias("variants"),
            F.sum("_n").cast("long").alias("records"),
        )
        .where(F.size("variants") >= 2)
    )


def duplicate_report_groups(processed: DataFrame) -> DataFrame:
    """Reports stored two or more times with all six fields equal."""
    return (
        processed.groupBy(*FIELDS)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(TS).alias("loads"))
        .where(F.col("copies") >= 2)
    )


def pii_audit(processed: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Loads (zone, ingestion timestamp) that stored a non-blank patient name."""
    def named(df: DataFrame, zone: str) -> DataFrame:
        return df.where(~is_blank(F.col("patient_name"))).select(F.lit(zone).alias("zone"), TS, "study_id")

    rows = named(processed, "processed").unionByName(named(quarantine, "quarantine"))
    return rows.groupBy("zone", TS).agg(
        F.count(F.lit(1)).alias("rows_with_name"), F.count_distinct("study_id").alias("studies")
    )


def processed_revalidation(processed: DataFrame) -> DataFrame:
    """Stored valid rows that today's rules would reject, with the reasons."""
    return R.rejected(processed.select(*FIELDS, TS), adverse_event_rules())


def invalid_values(quarantine: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Each value that fails the format rule of its column, with the ``keep`` columns of its row."""
    rules = format_rules()
    entries = [
        F.when(r.fails, F.struct(F.lit(r.column).alias("column_name"), F.col(r.column).alias("bad_value")))
        for r in rules
    ]
    prepared, _ = R.with_rule_inputs(quarantine, rules)
    return prepared.select(*keep, F.inline(F.filter(F.array(*entries), lambda x: x.isNotNull())))


def invalid_value_profile(quarantine: DataFrame, fixes: DataFrame) -> DataFrame:
    """Distinct bad values per column with counts and whether a fix is listed.

    The fix table is joined after aggregation, so it meets one row per distinct
    bad value; AQE broadcasts it when its measured size is small.
    """
    counts = invalid_values(quarantine).groupBy("column_name", "bad_value").agg(F.count(F.lit(1)).alias("record_count"))
    listed = fixes.select("column_name", "bad_value").distinct().withColumn("has_fix", F.lit(True))
    return counts.join(listed, ["column_name", "bad_value"], "left").select(
        "column_name", "bad_value", "record_count", F.coalesce(F.col("has_fix"), F.lit(False)).alias("has_fix")
    )


def quarantine_backlog(quarantine: DataFrame) -> DataFrame:
    """Per rule and column, by today's rules: quarantined rows that fail it and
    the oldest and newest load they came from, to see how long each kind of
    defect has been waiting for a fix."""
    rows = R.failure_rows(quarantine, adverse_event_rules(), keep=[TS])
    return rows.groupBy("rule", "column_name").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.min(TS).alias("oldest_ingestion"),
        F.max(TS).alias("newest_ingestion"),
    )


def subject_event_timeline(processed: DataFrame) -> DataFrame:
    """Each subject's distinct reports in onset order, with the days since the one before.

    Reports stored several times are one report with that many copies. Those without a
    real onset date have no place in the order. Rows are dealt out by subject once,
    which serves both the removal of copies and the numbering.
    """
    subject = ("study_id", "subject_id")
    reports = processed.select(*FIELDS).repartition(*subject).groupBy(*FIELDS).agg(F.count(F.lit(1)).alias("copies"))
    reports = reports.withColumn("_onset", parse_iso_date(F.col("onset_date")))
    dated = F.col("_onset").isNotNull()
    order = Window.partitionBy(*subject, dated).orderBy("onset_date", "adverse_event", "severity", "report_date")
    return reports.select(
        *FIELDS,
        "copies",
        F.when(dated, F.row_number().over(order)).alias("event_no"),
        F.datediff("_onset", F.lag("_onset").over(order)).alias("days_since_previous"),
    )


def safety_signals(processed: DataFrame) -> DataFrame:
    """Per study and event term, how often the study reports it compared with all
    other studies (the proportional reporting ratio; NULL if no other study has it).

    All figures derive from one count per (study, term).
    """
    counts = (
        processed.select("study_id", normalised_term(F.col("adverse_event")).alias("term"))
        .groupBy("study_id", "term").agg(F.count(F.lit(1)).alias("reports"))
    )
    studies = counts.groupBy("study_id").agg(F.sum("reports").alias("_study"))
    everything = studies.agg(F.sum("_study")).scalar()
    other = F.sum("reports").over(Window.partitionBy("term")) - F.col("reports")
    compared = counts.withColumn("other_reports", other).join(studies.withColumn("_all", everything), "study_id")
    share, other_share = F.col("reports") / F.col("_study"), F.col("other_reports") / (F.col("_all") - F.col("_study"))
    ratio = F.when(F.col("other_reports") > 0, share / other_share)
    return compared.select("study_id", "term", "reports", "other_reports", ratio.alias("reporting_ratio"))


def rejected_report_followup(quarantine: DataFrame, processed: DataFrame) -> DataFrame:
    """Every quarantined row with the time at which it came back corrected, if it did.

    A later processed row answers it when both agree in every field that no rule
    objects to. Candidates are the reports of the same subject, so rows whose study or
    subject is in doubt cannot be followed up. Equal rows are looked up once.
    """
    rules = adverse_event_rules()
    columns = [*FIELDS, "validation_error", TS]
    rejected = quarantine.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    prepared, helpers = R.with_rule_inputs(rejected, rules)
    for field in FIELDS:
        faults = [r.fails for r in rules if r.column == field]
        prepared = prepared.withColumn(f"_sound_{field}", ~F.array_contains(F.array(*faults), True))
    known = F.col("_sound_subject_id") & F.col("_sound_study_id")
    judged = prepared.drop(*helpers)

    stored = processed.groupBy(*FIELDS, TS).agg(F.lit(1).alias("_one")).alias("p")
    same = [~F.col(f"_sound_{f}") | (F.col(f"q.{f}") == F.col(f"p.{f}")) for f in FIELDS if f not in ("subject_id", "study_id")]
    match = (F.col("q.study_id") == F.col("p.study_id")) & (F.col("q.subject_id") == F.col("p.subject_id"))
    for condition in [F.col(f"p.{TS}") > F.col(f"q.{TS}"), *same]:
        match = match & condition
    answered = (
        judged.where(known).alias("q").join(stored, match, "left")
        .groupBy(*[F.col(f"q.{c}") for c in columns], "_copies").agg(F.min(f"p.{TS}").alias("answered_at"))
    )
    lost = judged.where(~known).select(*columns, "_copies", F.lit(None).cast("timestamp").alias("answered_at"))
    rows = answered.unionByName(lost)
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_copy", "_copies")
