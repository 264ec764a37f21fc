"""Runnable jobs: each takes a SparkSession and the folder holding the stored
tables (``<tables_dir>/<table>.parquet``) and returns the job's DataFrame.

These are the entry points a scheduler or notebook calls. They only bind tables
to the report and check functions, which take DataFrames and can be reused on
any source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.plans import approx as A
from zonekit.plans import catalog as K
from zonekit.plans import corrections as C
from zonekit.plans import discovery as D
from zonekit.plans import landed as L
from zonekit.plans import linkage as N
from zonekit.plans import models as M
from zonekit.plans import narratives as T
from zonekit.plans import operations as O
from zonekit.plans import reports as Q
from zonekit.plans import safety as S
from zonekit.plans import uploads as U
from zonekit.plans.adverse_events import FIELDS
from zonekit.plans.ingest import Zones, load
from zonekit.session import new_work_dir
from zonekit.sources import zones as Z
from zonekit.sources.csv_files import read_uploads_csv, write_uploads_as_csv
from zonekit.sources.tables import read_table
from zonekit.streaming.arrivals import hourly_arrivals


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ae_landed")


def _processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ae_processed")


def _quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ae_quarantine")


# --- checks over landed rows -------------------------------------------------


def validate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.validation_results(_landed(spark, tables_dir))


def valid_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.valid_records(_landed(spark, tables_dir))


def invalid_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.invalid_records(_landed(spark, tables_dir))


def missing_field_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.missing_field_check(_landed(spark, tables_dir))


def subject_id_format_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.subject_id_format_check(_landed(spark, tables_dir))


def severity_value_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.severity_value_check(_landed(spark, tables_dir))


def date_format_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.date_format_check(_landed(spark, tables_dir))


def date_order_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.date_order_check(_landed(spark, tables_dir))


def run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.run_counts(_landed(spark, tables_dir))


def quality_by_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.quality_by_study(_landed(spark, tables_dir))


def rule_failures_by_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.rule_failures_by_upload(_landed(spark, tables_dir))


def repeated_landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.repeated_landed_lines(_landed(spark, tables_dir))


# --- reports over the zones --------------------------------------------------


def recent_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.recent_records(_processed(spark, tables_dir), n=100)


def severity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.severity_counts(_processed(spark, tables_dir))


def high_severity_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.high_severity_lag(_processed(spark, tables_dir))


def late_high_severity_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.late_high_severity_reports(_processed(spark, tables_dir), max_days=15)


def study_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.study_profile(_processed(spark, tables_dir))


def quarantine_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.quarantine_audit(_quarantine(spark, tables_dir), n=200)


def error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.error_summary(_quarantine(spark, tables_dir))


def error_summary_by_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.error_summary_by_study(_quarantine(spark, tables_dir))


def quality_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.quality_ratio(_processed(spark, tables_dir), _quarantine(spark, tables_dir))


def quality_ratio_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.quality_ratio_daily(_processed(spark, tables_dir), _quarantine(spark, tables_dir))


def life_threatening_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.events_with_severity(_processed(spark, tables_dir), level="LIFE_THREATENING")


def rule_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.rule_failure_summary(_quarantine(spark, tables_dir))


def monthly_onset_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.monthly_onset_counts(_processed(spark, tables_dir))


def reporting_lag_by_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.reporting_lag_by_severity(_processed(spark, tables_dir))


def top_adverse_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.top_adverse_events(_processed(spark, tables_dir), k=10)


def adverse_event_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.adverse_event_term_counts(_processed(spark, tables_dir))


def subject_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.subject_event_counts(_processed(spark, tables_dir))


def future_dated_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.future_dated_reports(_processed(spark, tables_dir))


def cross_study_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.cross_study_subjects(_processed(spark, tables_dir))


def study_id_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.study_id_variants(_processed(spark, tables_dir))


def duplicate_report_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.duplicate_report_groups(_processed(spark, tables_dir))


def pii_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.pii_audit(_processed(spark, tables_dir), _quarantine(spark, tables_dir))


def processed_revalidation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.processed_revalidation(_processed(spark, tables_dir))


def invalid_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.invalid_value_profile(_quarantine(spark, tables_dir), read_table(spark, tables_dir, "value_fixes"))


# --- uploads -----------------------------------------------------------------


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_files")


def header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.header_check(_files(spark, tables_dir))


def column_allow_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.column_allow_list(_files(spark, tables_dir), _landed(spark, tables_dir))


def reupload_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.reupload_detection(_files(spark, tables_dir))


# --- loads and file I/O ------------------------------------------------------


def _zones_in(work: str) -> Zones:
    return Zones(f"{work}/processed", f"{work}/quarantine")


def batch_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed upload into fresh zones and return the per-upload run report.

    Both zones are registered as catalog tables first, so each load refreshes
    their partitions after writing.
    """
    work = new_work_dir(spark, "batch-ingest")
    zones = _zones_in(work)
    db = f"ae_{work.rsplit('-', 1)[-1][:12]}"
    p, q = Z.register_zones(spark, zones.processed_path, zones.quarantine_path, db, f"{work}/catalog")
    zones = Zones(zones.processed_path, zones.quarantine_path, p, q)
    return load(
        spark, _files(spark, tables_dir), _landed(spark, tables_dir), zones, run_log_path=f"{work}/runs"
    )


def first_landed_upload(files: DataFrame) -> int:
    """The upload that landed first (ties by id): the default object to load."""
    return files.orderBy("landed_at", "upload_id").select("upload_id").first()[0]


def load_one_upload(spark: SparkSession, tables_dir: str, upload_id: int | None = None) -> DataFrame:
    """Load one named upload (by default the first landed) into fresh zones."""
    files = _files(spark, tables_dir)
    uid = upload_id if upload_id is not None else first_landed_upload(files)
    work = new_work_dir(spark, "load-one")
    one = files.where(F.col("upload_id") == F.lit(uid))
    rows = _landed(spark, tables_dir).where(F.col("upload_id") == F.lit(uid))
    return load(spark, one, rows, _zones_in(work), run_log_path=f"{work}/runs")


def landed_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every non-empty upload as a CSV file, then read all files back by header."""
    work = new_work_dir(spark, "csv-scan")
    files = _files(spark, tables_dir)
    write_uploads_as_csv(files, _landed(spark, tables_dir), f"{work}/raw")
    return read_uploads_csv(spark, f"{work}/raw", [*FIELDS, "patient_name"])


# --- corrections -------------------------------------------------------------


def _fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "value_fixes")


def fix_chain_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.fix_chain_closure(_fixes(spark, tables_dir))


def reprocess_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.reprocess_quarantine(_quarantine(spark, tables_dir), _fixes(spark, tables_dir))


def fix_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.fix_coverage(_quarantine(spark, tables_dir), _fixes(spark, tables_dir))


# --- operations --------------------------------------------------------------


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pipeline_events")


def etl_run_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.etl_run_outcomes(_events(spark, tables_dir))


def trigger_dispatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.trigger_dispatch(_events(spark, tables_dir))


def unloaded_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.unloaded_uploads(_files(spark, tables_dir), _events(spark, tables_dir))


def hourly_object_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the streaming hourly arrivals."""
    return hourly_arrivals(_events(spark, tables_dir))


# --- approximate reports and samples -----------------------------------------


def approx_distinct_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_distinct_subjects(_processed(spark, tables_dir))


def approx_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_lag_quantiles(_processed(spark, tables_dir))


def approx_top_adverse_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_top_adverse_events(_processed(spark, tables_dir))


def sampled_quarantine_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.sampled_quarantine_review(_quarantine(spark, tables_dir), m=5)


# --- catalog, exports and per-site reports -----------------------------------


def saved_report_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.saved_report_views(spark, _processed(spark, tables_dir), _quarantine(spark, tables_dir))


def report_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "export")
    return K.report_export(spark, _processed(spark, tables_dir), f"{work}/severity_counts")


def site_rejection_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "site-rejections")
    return K.site_rejection_report(spark, _files(spark, tables_dir), _landed(spark, tables_dir), f"{work}/sites")


# --- learned checks ----------------------------------------------------------


def severity_from_text_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit severity-from-text on the processed zone and flag landed rows."""
    return M.severity_from_text(_processed(spark, tables_dir), _landed(spark, tables_dir))


def fix_suggestion_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest corrections for quarantined bad values that have no listed fix."""
    return M.fix_suggestions(_quarantine(spark, tables_dir), _fixes(spark, tables_dir), _processed(spark, tables_dir))


def study_records(spark: SparkSession, tables_dir: str, study: str = "KVB-0417") -> DataFrame:
    """All processed rows of one study. Over a partitioned zone folder the same
    report reads only that study's partition; over a single stored file the
    equality filter is pushed into the Parquet scan."""
    return Q.study_records(_processed(spark, tables_dir), study)


def site_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.site_quality(_files(spark, tables_dir), _landed(spark, tables_dir))


def quarantine_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.quarantine_backlog(_quarantine(spark, tables_dir))


# --- follow-up and safety review ----------------------------------------------


def subject_event_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.subject_event_timeline(_processed(spark, tables_dir))


def safety_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.safety_signals(_processed(spark, tables_dir))


def rejected_report_followup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.rejected_report_followup(_quarantine(spark, tables_dir), _processed(spark, tables_dir))


def late_serious_reports_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.late_serious_reports_by_site(_files(spark, tables_dir), _landed(spark, tables_dir), max_days=15)


def load_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.load_run_summary(read_table(spark, tables_dir, "load_log"), _events(spark, tables_dir))


def catalog_refresh_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.catalog_refresh_lag(_events(spark, tables_dir))


def event_incidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.event_incidence(_processed(spark, tables_dir))


def subjects_in_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise the stored reports once, then answer every period from the summaries."""
    summaries = f"{new_work_dir(spark, 'subject-summaries')}/summaries"
    S.add_summaries(_processed(spark, tables_dir), summaries)
    return S.subjects_in_period(spark, summaries)


# --- what the data reveals -----------------------------------------------------


def typo_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.typo_corrections(_quarantine(spark, tables_dir), _processed(spark, tables_dir))


def quality_shift_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.quality_shift_days(_processed(spark, tables_dir), _quarantine(spark, tables_dir))


def suggested_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.suggested_rules(_processed(spark, tables_dir))


def probable_duplicate_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.probable_duplicate_reports(_processed(spark, tables_dir))


def narrative_severity_coding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.narrative_severity_coding(read_table(spark, tables_dir, "ae_narratives"))
