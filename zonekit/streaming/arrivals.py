"""Hourly counts of raw objects landed, from the trigger's event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonekit.functions.time import utc_hour

RAW_BUCKET = "ae-landing-7f3c"
RAW_PREFIX = "raw/adverse_events/"


def object_created(events: DataFrame, bucket: str = RAW_BUCKET, prefix: str = RAW_PREFIX) -> DataFrame:
    """Object-creation events for the raw prefix of the raw bucket (case-sensitive)."""
    return events.where(
        (F.col("source") == "storage")
        & (F.col("detail_type") == "Object Created")
        & (F.col("bucket") == bucket)
        & F.col("object_key").startswith(prefix)
    )


def hourly_arrivals_stream(events: DataFrame) -> DataFrame:
    """Streaming objects and bytes per UTC hour of event time.

    An event delivered again has the same event_id and counts once. There is no
    watermark, so an event counts however late it arrives; the ids seen so far are
    state, which belongs in RocksDB for long streams
    (``spark.sql.streaming.stateStore.providerClass``).
    """
    unique = object_created(events).dropDuplicates(["event_id"])
    return unique.groupBy(utc_hour(F.col("event_time")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum(F.coalesce(F.col("object_size"), F.lit(0))).cast("long").alias("bytes"),
    )


def hourly_arrivals(events: DataFrame) -> DataFrame:
    """Batch form of :func:`hourly_arrivals_stream` over a whole event table."""
    unique = object_created(events).dropDuplicates(["event_id"])
    return unique.groupBy(utc_hour(F.col("event_time")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum(F.coalesce(F.col("object_size"), F.lit(0))).cast("long").alias("bytes"),
    )
