"""Running counts kept current while loads append to the zones.

Each job is a streaming aggregation whose state lives in the query's
checkpoint, so a stopped query resumes where it left off and never counts a
file twice. After every micro-batch the complete result is written as a new
numbered snapshot below the result folder; :func:`latest_snapshot` reads the
newest one. Snapshots are only ever added, never rewritten in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonekit.functions.numbers import percent_half_up
from zonekit.functions.time import utc_minute
from zonekit.sources.fs import exists

TS = "ingestion_timestamp"
SNAPSHOT = "snapshot"


def _snapshot_writer(result_dir: str, finish: Callable[[DataFrame], DataFrame] | None) -> Callable:
    def write(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish else batch
        # A batch stopped before its commit runs again, so each attempt has its own folder.
        out.write.parquet(f"{result_dir}/{SNAPSHOT}={batch_id:012d}-{uuid.uuid4().hex}")

    return write


def run_complete(
    aggregated: DataFrame,
    checkpoint: str,
    result_dir: str,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a complete-mode streaming aggregation that snapshots its result."""
    writer = (
        aggregated.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_snapshot_writer(result_dir, finish))
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_snapshot(spark: SparkSession, result_dir: str, schema) -> DataFrame:
    """The newest complete result (empty if no batch has run yet); folders that a stop
    left unfinished are passed over."""
    if not exists(spark, result_dir):
        return spark.createDataFrame([], schema)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(result_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.getPath().getName().startswith(f"{SNAPSHOT}=")]
    names = [name for name in names if exists(spark, f"{result_dir}/{name}/_SUCCESS")]
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{result_dir}/{max(names)}")


def severity_counts_stream(processed: DataFrame) -> DataFrame:
    """Streaming (study_id, severity) -> event_count over appended processed rows."""
    return processed.groupBy("study_id", "severity").agg(F.count(F.lit(1)).alias("event_count"))


def error_summary_stream(quarantine: DataFrame) -> DataFrame:
    """Streaming whole failure text -> record_count over appended quarantine rows."""
    return quarantine.groupBy("validation_error").agg(F.count(F.lit(1)).alias("record_count"))


def quality_ratio_stream(processed: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Streaming per-minute valid and invalid counts from both zones (one union, one state)."""
    p = processed.select(utc_minute(F.col(TS)).alias("run_window"), F.lit(True).alias("_valid"))
    q = quarantine.select(utc_minute(F.col(TS)).alias("run_window"), F.lit(False).alias("_valid"))
    return p.unionByName(q).groupBy("run_window").agg(
        F.count_if(F.col("_valid")).alias("valid_records"),
        F.count_if(~F.col("_valid")).alias("invalid_records"),
    )


def finish_quality_ratio(counts: DataFrame) -> DataFrame:
    """Totals and valid share from the per-minute counts."""
    total = F.col("valid_records") + F.col("invalid_records")
    return counts.select(
        "run_window",
        "valid_records",
        "invalid_records",
        total.alias("total_records"),
        percent_half_up(F.col("valid_records"), total).alias("valid_pct"),
    )
