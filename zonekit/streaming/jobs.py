"""Runnable streaming jobs over the stored tables.

Each job streams a table's files into a fresh folder below the shared folder
(``spark.checkpoint.dir``), runs until every available file is consumed, and
returns the final result. Restarting a job with the same checkpoint and result
folders continues from its saved progress instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from zonekit.plans.ingest import Zones
from zonekit.session import new_work_dir
from zonekit.sources.tables import read_table, stream_table
from zonekit.sources.zones import register_zones
from zonekit.streaming import alerts as L
from zonekit.streaming import arrivals as A
from zonekit.streaming import counts as C
from zonekit.streaming import ingest as I

SEVERITY_SCHEMA = "study_id string, severity string, event_count bigint"
ERROR_SCHEMA = "validation_error string, record_count bigint"
RATIO_SCHEMA = (
    "run_window timestamp, valid_records bigint, invalid_records bigint, total_records bigint, valid_pct double"
)
ARRIVALS_SCHEMA = "window_start timestamp, objects bigint, bytes bigint"


def _run(spark: SparkSession, aggregated: DataFrame, work: str, schema: str, finish=None) -> DataFrame:
    query = C.run_complete(aggregated, f"{work}/checkpoint", f"{work}/result", finish=finish)
    query.awaitTermination()
    return C.latest_snapshot(spark, f"{work}/result", schema)


def streaming_severity_counts(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    work = work or new_work_dir(spark, "stream-severity")
    stream = C.severity_counts_stream(stream_table(spark, tables_dir, "ae_processed"))
    return _run(spark, stream, work, SEVERITY_SCHEMA)


def streaming_error_summary(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    work = work or new_work_dir(spark, "stream-errors")
    stream = C.error_summary_stream(stream_table(spark, tables_dir, "ae_quarantine"))
    return _run(spark, stream, work, ERROR_SCHEMA)


def streaming_quality_ratio(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    work = work or new_work_dir(spark, "stream-ratio")
    stream = C.quality_ratio_stream(
        stream_table(spark, tables_dir, "ae_processed"), stream_table(spark, tables_dir, "ae_quarantine")
    )
    return _run(spark, stream, work, RATIO_SCHEMA, finish=C.finish_quality_ratio)


def hourly_object_arrivals(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    work = work or new_work_dir(spark, "stream-arrivals")
    stream = A.hourly_arrivals_stream(stream_table(spark, tables_dir, "pipeline_events"))
    return _run(spark, stream, work, ARRIVALS_SCHEMA)


def ingest_on_arrival(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Load uploads as the upload list grows; return one row per loaded upload."""
    work = work or new_work_dir(spark, "stream-ingest")
    database = "arrivals_" + uuid.uuid4().hex[:12]
    paths = f"{work}/processed", f"{work}/quarantine"
    zones = Zones(*paths, *register_zones(spark, *paths, database, f"{work}/catalog"))
    query = I.ingest_on_arrival(
        spark,
        stream_table(spark, tables_dir, "landed_files"),
        lambda: read_table(spark, tables_dir, "ae_landed"),
        zones,
        checkpoint=f"{work}/checkpoint",
        run_log_path=f"{work}/runs",
    )
    query.awaitTermination()
    return I.run_log(spark, f"{work}/runs")


def overdue_loads(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """One alert for each upload that no run loaded within an hour."""
    work = work or new_work_dir(spark, "overdue-loads")
    L.watch_uploads(spark, stream_table(spark, tables_dir, "pipeline_events"), f"{work}/checkpoint", f"{work}/alerts").awaitTermination()
    return L.overdue_alerts(spark, f"{work}/alerts")
