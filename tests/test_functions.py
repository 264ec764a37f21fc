"""Column expressions: exact percentages, UTC buckets and the white-space class."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from zonekit.functions.numbers import percent_half_up
from zonekit.functions.text import is_blank, strip_space
from zonekit.functions.time import utc_date, utc_hour, utc_minute
from zonekit.streaming import arrivals as A
from zonekit.streaming import counts as C


def test_percent_is_exact_half_up(spark):
    pairs = [(v, t) for t in list(range(1, 120)) + [4000, 6601, 99999] for v in range(0, t + 1, max(1, t // 40))]
    pairs += [(23, 4000), (1, 8), (1, 800), (2, 3)]
    df = spark.createDataFrame(pairs, "v long, t long")
    got = {(r.v, r.t): r.p for r in df.select("v", "t", percent_half_up(F.col("v"), F.col("t")).alias("p")).collect()}
    for v, t in pairs:
        assert got[(v, t)] == ((20000 * v + t) // (2 * t)) / 100.0
    assert got[(23, 4000)] == 0.58


def test_utc_buckets_ignore_session_time_zone(spark):
    ts = [dt.datetime(2025, 3, 30, 23, 59, 59, 999999, tzinfo=dt.timezone.utc),
          dt.datetime(2025, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc),
          dt.datetime(2024, 12, 31, 23, 30, 5, tzinfo=dt.timezone.utc)]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp")
    expected = None
    for zone in ("UTC", "Asia/Kolkata", "America/St_Johns"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            rows = df.select(
                F.unix_micros(utc_minute(F.col("ts"))).alias("m"),
                F.unix_micros(utc_hour(F.col("ts"))).alias("h"),
                utc_date(F.col("ts")).alias("d"),
            ).collect()
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        got = [tuple(r) for r in rows]
        expected = expected or got
        assert got == expected
    assert [r[2] for r in expected] == [dt.date(2025, 3, 30), dt.date(2025, 1, 1), dt.date(2024, 12, 31)]


def test_white_space_class(spark):
    # made-up values mixing white space kinds
    values = [" x　", "\t\n x  ", "​x", "x"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(strip_space(F.col("v")).alias("s"), is_blank(F.col("v")).alias("b")).collect()
    assert [r.s for r in rows] == ["x", "x", "​x", "x"]
    assert not any(r.b for r in rows)


def test_redelivered_events_count_once_across_files(spark, small_dir):
    from zonekit.sources.tables import read_table

    events = read_table(spark, small_dir, "pipeline_events")
    src, work = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ev", tempfile.mkdtemp(prefix="run-", dir="/tmp")
    events.write.parquet(src)
    schema = events.schema

    def run():
        stream = spark.readStream.schema(schema).parquet(src)
        C.run_complete(A.hourly_arrivals_stream(stream), f"{work}/ck", f"{work}/out").awaitTermination()
        return {tuple(r) for r in C.latest_snapshot(spark, f"{work}/out", "window_start timestamp, objects bigint, bytes bigint").collect()}

    first = run()
    # deliver every event a second time, as identical rows in a new file
    events.write.mode("append").parquet(src)
    assert run() == first == {tuple(r) for r in A.hourly_arrivals(events).collect()}
