"""Operations over the trigger's event log: load runs, dispatch and reconciliation.

Events can be delivered twice (identical rows) and arrive late. Jobs order them by
event time, never by arrival. Copies are removed only where they would count twice;
earliest, latest and as-of values are the same with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.operators.asof import asof_last, asof_next

LOAD_JOB = "ae-validate-load"
CRAWLER = "ae-processed-crawler"
RAW_BUCKET = "ae-landing-7f3c"
RAW_PREFIX = "raw/adverse_events/"
END_STATES = ("SUCCEEDED", "FAILED", "TIMEOUT", "STOPPED")


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id (redeliveries are identical rows)."""
    return events.dropDuplicates(["event_id"])


def etl_run_outcomes(events: DataFrame, job: str = LOAD_JOB) -> DataFrame:
    """One row per load run: loaded key and start from its RUNNING event, end
    state and time from its latest end event, and the duration in seconds.

    A single aggregate per run: the earliest RUNNING event and the latest end
    event are the min and max of (time, id, value) structs, which skip NULLs.
    """
    ev = events.where(
        (F.col("source") == "jobs") & (F.col("detail_type") == "Job State Change") & (F.col("job_name") == job)
    )
    running = F.when(
        F.col("state") == "RUNNING", F.struct("event_time", "event_id", F.col("object_key").alias("v"))
    )
    ended = F.when(F.col("state").isin(list(END_STATES)), F.struct("event_time", "event_id", F.col("state").alias("v")))
    runs = ev.groupBy("job_run_id").agg(F.min(running).alias("_r"), F.max(ended).alias("_e"))
    duration = (F.unix_micros(F.col("_e.event_time")) - F.unix_micros(F.col("_r.event_time"))) / F.lit(1e6)
    return runs.select(
        "job_run_id",
        F.col("_r.v").alias("object_key"),
        F.col("_r.event_time").alias("started_at"),
        F.col("_e.event_time").alias("ended_at"),
        F.col("_e.v").alias("final_state"),
        duration.cast("double").alias("duration_seconds"),
    )


def trigger_dispatch(
    events: DataFrame,
    bucket: str = RAW_BUCKET,
    prefix: str = RAW_PREFIX,
    job: str = LOAD_JOB,
    crawler: str = CRAWLER,
) -> DataFrame:
    """The action for every distinct event: start_load, start_crawl, skip_crawl or ignore.

    A successful load starts the crawler unless the crawler is running at that
    moment, i.e. its latest state change at or before the event is 'Started'.
    That state is an as-of lookup of crawler events by time.
    """
    ev = distinct_events(events)  # one action per event
    new_object = (
        (F.col("source") == "storage")
        & (F.col("detail_type") == "Object Created")
        & (F.col("bucket") == bucket)
        & F.col("object_key").startswith(prefix)
    )
    load_done = (
        (F.col("source") == "jobs")
        & (F.col("detail_type") == "Job State Change")
        & (F.col("job_name") == job)
        & (F.col("state") == "SUCCEEDED")
    )
    tagged = ev.select(
        "event_id",
        "event_time",
        "object_key",
        F.coalesce(new_object, F.lit(False)).alias("_new"),
        F.coalesce(load_done, F.lit(False)).alias("_done"),
        F.lit(0).alias("_k"),
    )
    crawls = events.where(
        (F.col("detail_type") == "Crawler State Change") & (F.col("job_name") == crawler)
    ).select("event_id", "event_time", "state", F.lit(0).alias("_k"))
    probes = tagged.where(F.col("_done"))
    with_state = asof_last(
        probes, crawls, by=["_k"], probe_time="event_time", fact_time="event_time",
        fact_order="event_id", value="state", out="_crawler",
    )
    crawl_action = with_state.select(
        "event_id",
        F.when(F.col("_crawler") == "Started", F.lit("skip_crawl")).otherwise(F.lit("start_crawl")).alias("_a"),
    )
    joined = tagged.join(crawl_action, "event_id", "left")
    action = F.when(F.col("_new"), F.lit("start_load")).when(F.col("_done"), F.col("_a")).otherwise(F.lit("ignore"))
    return joined.select(
        "event_id",
        "event_time",
        action.alias("action"),
        F.when(F.col("_new"), F.col("object_key")).alias("object_key"),
    )


def unloaded_uploads(files: DataFrame, events: DataFrame, job: str = LOAD_JOB) -> DataFrame:
    """Uploads that no run loaded successfully, with how many runs served them
    and the end state of the latest-started one.

    A run serves the upload of its key with the latest landed_at at or before
    the run's start (an as-of lookup per key), which is the same as started at
    or after the upload and before the key's next upload.
    """
    runs = etl_run_outcomes(events, job).where(F.col("object_key").isNotNull() & F.col("started_at").isNotNull())
    uploads = files.select("upload_id", "file_key", "landed_at")
    served = asof_last(
        runs.select("job_run_id", "object_key", "started_at", "final_state"),
        uploads.withColumnRenamed("file_key", "object_key"),
        by=["object_key"], probe_time="started_at", fact_time="landed_at",
        fact_order="upload_id", value="upload_id", out="_upload",
    ).where(F.col("_upload").isNotNull())
    per_upload = served.groupBy(F.col("_upload").cast("long").alias("upload_id")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("final_state") == "SUCCEEDED").alias("_ok"),
        F.max(F.struct("started_at", "job_run_id", "final_state")).alias("_last"),
    )
    joined = uploads.join(per_upload, "upload_id", "left")
    return joined.where(F.coalesce(F.col("_ok"), F.lit(0)) == 0).select(
        "upload_id",
        "file_key",
        "landed_at",
        F.coalesce(F.col("runs"), F.lit(0)).cast("long").alias("runs"),
        F.col("_last.final_state").alias("last_state"),
    )


def load_run_summary(log: DataFrame, events: DataFrame, job: str = LOAD_JOB) -> DataFrame:
    """One line per load run, from its events and its own log: what it read and wrote,
    and whether it succeeded without writing a row.

    Log entries can be delivered twice and count once. Runs known only to the log have
    no object and no final state.
    """
    def records(step: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("step") == step, F.col("records"))), F.lit(0)).cast("long")

    entries = log.where(F.col("job_run_id").isNotNull()).dropDuplicates(["job_run_id", "entry_id"])
    logged = entries.groupBy("job_run_id").agg(
        records("read").alias("records_read"),
        records("write_processed").alias("written_processed"),
        records("write_quarantine").alias("written_quarantine"),
    )
    runs = etl_run_outcomes(events.where(F.col("job_run_id").isNotNull()), job)
    sums = ["records_read", "written_processed", "written_quarantine"]
    both = runs.select("job_run_id", "object_key", "final_state").join(logged, "job_run_id", "full").fillna(0, sums)
    wrote_nothing = (F.col("written_processed") == 0) & (F.col("written_quarantine") == 0)
    succeeded = F.coalesce(F.col("final_state") == "SUCCEEDED", F.lit(False))
    return both.select("job_run_id", "object_key", "final_state", *sums, (succeeded & wrote_nothing).alias("wrote_nothing"))


def catalog_refresh_lag(events: DataFrame, job: str = LOAD_JOB, crawler: str = CRAWLER) -> DataFrame:
    """Per successful load, when a crawl that started afterwards first made its data
    visible to SQL, and the seconds it waited (both NULL while it still waits).

    Two as-of lookups: the end of each crawl is the first end event after its start,
    and the later of two crawls never ends first, so the first successful crawl that
    starts after a load is also the first to end.
    """
    changes = events.where(
        (F.col("source") == "crawler") & (F.col("detail_type") == "Crawler State Change") & (F.col("job_name") == crawler)
    )
    starts = changes.where(F.col("state") == "Started").select(
        F.lit(0).alias("_k"), F.col("event_time").alias("started_at"),
        (F.col("event_time") + F.expr("interval 1 microsecond")).alias("_after"),
    )
    succeeded = F.col("state") == "Succeeded"
    ends = changes.where(F.col("state").isin("Succeeded", "Failed")).select(
        F.lit(0).alias("_k"), "event_time", succeeded.cast("long").alias("_order"),
        F.when(succeeded, F.unix_micros("event_time")).alias("_visible"),
    )
    crawls = asof_next(
        starts, ends, by=["_k"], probe_time="_after", fact_time="event_time",
        fact_order="_order", value="_visible", out="_end",
    ).where(F.col("_end").isNotNull())
    loads = etl_run_outcomes(events, job).where(F.col("final_state") == "SUCCEEDED").select(
        "job_run_id", "object_key", "ended_at", F.lit(0).alias("_k")
    )
    seen = asof_next(
        loads, crawls.withColumn("_order", F.lit(0)), by=["_k"], probe_time="ended_at", fact_time="started_at",
        fact_order="_order", value="_end", out="_end",
    )
    visible = F.col("_end").cast("long")
    return seen.select(
        "job_run_id",
        "object_key",
        "ended_at",
        F.timestamp_micros(visible).alias("visible_at"),
        ((visible - F.unix_micros("ended_at")) / F.lit(1e6)).alias("wait_seconds"),
    )
