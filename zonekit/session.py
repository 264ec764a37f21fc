"""Session helpers: a configured SparkSession and per-run work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on. UTC makes date and minute buckets of
# ingestion timestamps mean UTC; AQE re-plans joins from measured sizes, merges
# small shuffle partitions and splits skewed ones (a single study can hold a
# large share of all rows).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "zonekit", **conf: str) -> SparkSession:
    """Create or reuse a SparkSession with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must write intermediate tables (zones, stream checkpoints, exported
    results) do so below this folder, which every executor can reach.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for job output")
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared folder for one run of a job."""
    ensure_checkpoint_dir(spark)
    return f"{shared_dir(spark)}/zonekit/{label}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point RDD/DataFrame checkpoints at the shared folder named by
    ``spark.checkpoint.dir`` unless the context already has a checkpoint folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = shared_dir(spark)
    sc.setCheckpointDir(path)
    return path
