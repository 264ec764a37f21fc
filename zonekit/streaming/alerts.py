"""Alerts for raw uploads that no run loads in time, raised while events come in.

Every micro-batch adds its events to a log and then decides the uploads whose time ran out
since the batch before. An alert depends only on events received by its due time, so nothing
that comes later changes it. A micro-batch that is repeated after a stop adds the same events,
which count once, and only those alerts that aren't stored yet.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonekit.plans.operations import LOAD_JOB
from zonekit.sources.fs import exists
from zonekit.streaming.arrivals import object_created

WAIT = dt.timedelta(minutes=60)
ALERT_SCHEMA = "event_id long, object_key string, due_at timestamp, started boolean"
COLUMNS = ("event_id", "event_time", "received_at", "source", "detail_type", "bucket", "object_key", "job_name", "job_run_id", "state")


def _job_events(events: DataFrame, job: str) -> DataFrame:
    return events.where((F.col("source") == "jobs") & (F.col("detail_type") == "Job State Change") & (F.col("job_name") == job))


def overdue_uploads(events: DataFrame, wait: dt.timedelta = WAIT, job: str = LOAD_JOB) -> DataFrame:
    """Uploads without a successful load within ``wait`` of the time they were received, if
    anything was received after that: event_id, object_key, due_at, and whether a load had started.

    A load serves an upload if it names its key and started no earlier than the upload
    happened. Only what was received by the due time counts."""
    events = events.dropDuplicates(["event_id"])
    runs = _job_events(events, job).where("job_run_id IS NOT NULL")
    success = runs.where("state = 'SUCCEEDED'").groupBy("job_run_id").agg(F.min("received_at").alias("succeeded"))
    starts = runs.where("state = 'RUNNING'").join(success, "job_run_id", "left").select(
        F.lit(None).cast("long").alias("event_id"), "object_key", "event_time", F.lit(None).cast("timestamp").alias("due_at"),
        F.col("received_at").alias("started"), F.when(F.col("succeeded").isNotNull(), F.greatest("received_at", "succeeded")).alias("loaded"),
    )
    uploads = object_created(events).select(
        "event_id", "object_key", "event_time", (F.col("received_at") + F.lit(wait)).alias("due_at"),
        *[F.lit(None).cast("timestamp").alias(c) for c in ("started", "loaded")],
    )
    # The earliest news of a start and of a success among the key's runs from the upload on.
    later = Window.partitionBy("object_key").orderBy(F.unix_micros("event_time")).rangeBetween(0, Window.unboundedFollowing)
    known = uploads.union(starts).select(
        "event_id", "object_key", "due_at", F.min("started").over(later).alias("started"), F.min("loaded").over(later).alias("loaded")
    )
    latest = events.agg(F.max("received_at")).first()[0]
    late = known.where("event_id IS NOT NULL AND (loaded IS NULL OR loaded > due_at)").where(F.col("due_at") < F.lit(latest).cast("timestamp"))
    return late.select("event_id", "object_key", "due_at", F.coalesce(F.col("started") <= F.col("due_at"), F.lit(False)).alias("started"))


def _raise_alerts(spark: SparkSession, log_path: str, alerts_path: str, wait: dt.timedelta, job: str) -> Callable[[DataFrame, int], None]:
    def on_batch(events: DataFrame, batch_id: int) -> None:
        relevant = (F.col("source") == "storage") | (F.col("source") == "jobs")
        # The newest event of any kind tells how late it is.
        newest = events.agg(F.max_by(F.struct(*COLUMNS), "received_at").alias("e")).where("e IS NOT NULL").select("e.*")
        kept = events.where(relevant).select(*COLUMNS).union(newest)
        kept.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(log_path)
        log = spark.read.parquet(log_path)
        decided = log.where(F.col("batch_id") < batch_id).agg(F.max("received_at")).first()[0]
        late = overdue_uploads(log.drop("batch_id"), wait, job)
        if decided is not None:
            late = late.where(F.col("due_at") >= F.lit(decided))
        late.join(overdue_alerts(spark, alerts_path), "event_id", "left_anti").write.mode("append").parquet(alerts_path)

    return on_batch


def watch_uploads(
    spark: SparkSession, events: DataFrame, checkpoint: str, alerts_path: str, wait: dt.timedelta = WAIT, job: str = LOAD_JOB,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start raising alerts from a stream of events that come in the order they were received.

    Alerts are appended to ``alerts_path``, one for each upload, also across restarts with the
    same ``checkpoint``. Without ``processing_time`` the query ends once it read all events."""
    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        _raise_alerts(spark, f"{checkpoint}/event-log", alerts_path, wait, job)
    )
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def overdue_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """All alerts raised so far."""
    if not exists(spark, alerts_path):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA).parquet(alerts_path)
