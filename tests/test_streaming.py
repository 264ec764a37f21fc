"""Streaming jobs: equal to the batch result, and a restart neither skips nor repeats."""

from __future__ import annotations

import os
import tempfile

import pytest

from tests.compare import assert_same_rows, rows_of
from zonekit.plans import jobs
from zonekit.plans import reports as Q
from zonekit.sources.tables import read_table, stream_table
from zonekit.streaming import arrivals as A
from zonekit.streaming import counts as C
from zonekit.streaming import jobs as SJ


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_running_counts_survive_a_restart(spark, small_dir):
    processed = read_table(spark, small_dir, "ae_processed")
    halves = processed.randomSplit([0.5, 0.5], seed=3)
    src, work = f"{fresh()}/zone", fresh()
    halves[0].write.parquet(src)
    schema = processed.schema

    def run():
        stream = spark.readStream.schema(schema).parquet(src)
        C.run_complete(C.severity_counts_stream(stream), f"{work}/ck", f"{work}/out").awaitTermination()
        return C.latest_snapshot(spark, f"{work}/out", SJ.SEVERITY_SCHEMA)

    assert_same_rows(rows_of(run()), rows_of(Q.severity_counts(halves[0])))
    halves[1].write.mode("append").parquet(src)
    assert_same_rows(rows_of(run()), rows_of(Q.severity_counts(processed)))
    # a restart with nothing new changes nothing
    assert_same_rows(rows_of(run()), rows_of(Q.severity_counts(processed)))


def test_stream_jobs_equal_batch_reports(spark, small_dir):
    assert_same_rows(rows_of(SJ.streaming_error_summary(spark, small_dir)), rows_of(jobs.error_summary(spark, small_dir)))
    assert_same_rows(rows_of(SJ.streaming_quality_ratio(spark, small_dir)), rows_of(jobs.quality_ratio(spark, small_dir)))
    assert_same_rows(rows_of(SJ.hourly_object_arrivals(spark, small_dir)), rows_of(jobs.hourly_object_arrivals(spark, small_dir)))


def test_stream_table_reads_the_named_file(spark, small_dir):
    stream = stream_table(spark, small_dir, "value_fixes")
    assert stream.isStreaming and stream.columns == ["column_name", "bad_value", "good_value"]


def test_late_arrivals_count(spark):
    import datetime as dt

    start = dt.datetime(2024, 5, 1, 12)
    schema = "event_id long, event_time timestamp, received_at timestamp, source string, detail_type string, bucket string, object_key string, object_size long"

    def events(ids: list[int], hour: int):
        at = start + dt.timedelta(hours=hour)
        key = f"{A.RAW_PREFIX}a.csv"
        return spark.createDataFrame([(i, at, at, "storage", "Object Created", A.RAW_BUCKET, key, 10) for i in ids], schema)

    src, work = f"{fresh()}/events", fresh()
    for part in (events([1, 2], 5), events([2, 3], 5), events([4, 1], 0)):  # the last file is hours late
        part.coalesce(1).write.mode("append").parquet(src)
        stream = A.hourly_arrivals_stream(spark.readStream.schema(schema).parquet(src))
        C.run_complete(stream, f"{work}/ck", f"{work}/out").awaitTermination()
    got = C.latest_snapshot(spark, f"{work}/out", SJ.ARRIVALS_SCHEMA)
    assert sorted((r.window_start.hour, r.objects) for r in got.collect()) == [(12, 1), (17, 3)]


def test_unfinished_snapshots_are_passed_over(spark):
    work = fresh()
    df = spark.createDataFrame([("s", "MILD", 3)], SJ.SEVERITY_SCHEMA)
    write = C._snapshot_writer(work, None)
    write(df, 0)
    spark.createDataFrame([("s", "MILD", 9)], SJ.SEVERITY_SCHEMA).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{work}/{C.SNAPSHOT}={1:012d}-x")
    assert C.latest_snapshot(spark, work, SJ.SEVERITY_SCHEMA).first().event_count == 3
    write(df, 1)
    write(df, 1)
    assert C.latest_snapshot(spark, work, SJ.SEVERITY_SCHEMA).count() == 1
