"""Loads, zone folders, CSV files and catalog tables, each in a fresh folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of
from zonekit.plans import catalog as K
from zonekit.plans import jobs
from zonekit.plans.adverse_events import FIELDS
from zonekit.sources.tables import SCHEMAS, read_table

T = dt.datetime(2026, 2, 1, 12, 30, 15, tzinfo=dt.timezone.utc)
HEADER = ",".join(FIELDS)


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def files_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["landed_files"])


def landed_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["ae_landed"])


def _made_up_uploads(spark):
    # Made-up uploads: 1 mixed, 2 lacks severity in its header, 3 header only,
    # 4 reordered header with a patient name column and odd study codes.
    files = files_df(spark, [
        (1, "raw/adverse_events/site-1/a.csv", T, 10, HEADER),
        (2, "raw/adverse_events/site-2/b.csv", T, 10, "subject_id,study_id,adverse_event,onset_date,report_date"),
        (3, "raw/adverse_events/site-1/c.csv", T, 10, HEADER),
        (4, "raw/adverse_events/site-3/d.csv", T, 10,
         "report_date,patient_name,severity,study_id,onset_date,adverse_event,subject_id"),
    ])
    landed = landed_df(spark, [
        (1, 2, "SUB-00001", "001", "Cough", "MILD", "2025-01-01", "2025-01-02", None),
        (1, 3, "SUB-00002", "1", "Rash, itchy", "SEVERE", "2025-01-05", "2025-01-04", None),
        (1, 4, "", "1", "Fever", "MILD", "2025-01-05", "2025-01-06", None),
        (2, 2, "SUB-00003", "X", "Cough", None, "2025-01-01", "2025-01-02", None),
        (4, 2, "SUB-00004", "a/b=c", 'said "ouch"\nthen left', "MODERATE", "2025-01-01", "2025-01-01", "Jane Roe"),
        (4, 3, "SUB-00005", " A ", "Nausea", "LIFE_THREATENING", "2025-01-01", "2025-02-01", "  "),
    ])
    return files, landed


def test_csv_scan_matches_landed_rows(spark, small_dir):
    back = jobs.landed_csv_scan(spark, small_dir)
    landed = read_table(spark, small_dir, "ae_landed")
    expected = landed.select(
        "upload_id", "line_no", *[F.nullif(F.col(c), F.lit("")).alias(c) for c in [*FIELDS, "patient_name"]]
    )
    assert_same_rows(rows_of(back), rows_of(expected))


def test_export_reads_back_unchanged(spark):
    # made-up study codes with commas, quotes, slashes and spaces
    rows = [(" A,1 ", "x"), ('q"u', "y"), ("a/b", "z"), ("", "w")]
    df = spark.createDataFrame([(s, "MILD", "c", "MILD", "2025-01-01", "2025-01-01", None, T) for s, _ in rows],
                               "study_id string, subject_id string, adverse_event string, severity string, "
                               "onset_date string, report_date string, patient_name string, ingestion_timestamp timestamp")
    back = K.report_export(spark, df, f"{fresh()}/out")
    assert sorted(r["study_id"] for r in back.collect()) == sorted(s for s, _ in rows)


def test_schema_evolution_joins_uploads_not_their_rows(spark, monkeypatch):
    files, landed = _made_up_uploads(spark)
    frame, repeated = type(landed), []
    join = frame.join

    def checked_join(left, right, on=None, how=None):
        if on == "upload_id" and right.count() > right.select(on).distinct().count():
            repeated.append(right.columns)
        return join(left, right, on, how)

    monkeypatch.setattr(frame, "join", checked_join)
    work = fresh()
    K.schema_evolution(spark, files, landed, f"{work}/p", f"{work}/q", "ae_evolution_joins", f"{work}/db", at=T)
    assert not repeated


def test_saved_views_answer_sql_by_name(spark, small_dir):
    names = sorted(r["view_name"] for r in jobs.saved_report_views(spark, small_dir).collect())
    assert names == sorted(K.SAVED_REPORTS)
    for name in names:
        by_sql = rows_of(spark.sql(f"SELECT * FROM {name}"))
        assert_same_rows(by_sql, rows_of(getattr(jobs, name)(spark, small_dir)))


def _write(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)
