"""Catalog-facing jobs: zone tables, saved report views, exports and per-site reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonekit.functions.dates import parse_iso_date
from zonekit.functions.numbers import percent_half_up
from zonekit.operators import rules as R
from zonekit.plans import reports as Q
from zonekit.plans.adverse_events import FIELDS, SERIOUS, adverse_event_rules
from zonekit.plans.ingest import Zones, load
from zonekit.plans.landed import KEY
from zonekit.plans.uploads import header_columns, missing_columns
from zonekit.sources import zones as Z

# The reports saved under fixed view names.
SAVED_REPORTS = ("recent_records", "severity_counts", "high_severity_lag", "quarantine_audit", "error_summary")

RAW_PREFIX = "raw/adverse_events/"


def register_zone_tables(
    spark: SparkSession, processed_path: str, quarantine_path: str, database: str, database_location: str | None = None
) -> DataFrame:
    """Register both zones and list the processed table's partitions as the catalog has them."""
    processed, _ = Z.register_zones(spark, processed_path, quarantine_path, database, database_location)
    return Z.list_partitions(spark, processed, "study_id")


def saved_report_views(spark: SparkSession, processed: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Register each saved report as a temporary view under its name; list the names.

    Each name row comes from an aggregate over its view as the catalog resolves
    it, so computing the list runs every saved report once by name and fails if
    one does not resolve; an empty report still gives its row.
    """
    views = {
        "recent_records": Q.recent_records(processed, 100),
        "severity_counts": Q.severity_counts(processed),
        "high_severity_lag": Q.high_severity_lag(processed),
        "quarantine_audit": Q.quarantine_audit(quarantine, 200),
        "error_summary": Q.error_summary(quarantine),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    checked = [
        spark.table(name).agg(F.count(F.lit(1)).alias("_rows")).select(F.lit(name).alias("view_name"))
        for name in SAVED_REPORTS
    ]
    out = checked[0]
    for df in checked[1:]:
        out = out.unionByName(df)
    return out


def report_export(spark: SparkSession, processed: DataFrame, out_dir: str) -> DataFrame:
    """Export the severity counts as CSV with a header and read the files back."""
    Z.export_result(Q.severity_counts(processed), out_dir)
    schema = T.StructType(
        [
            T.StructField("study_id", T.StringType()),
            T.StructField("severity", T.StringType()),
            T.StructField("event_count", T.LongType()),
        ]
    )
    return Z.read_exported(spark, out_dir, schema)


def site_of(file_key) -> F.Column:
    """The folder right after the raw prefix in an object key, or NULL."""
    site = F.regexp_extract(file_key, r"^raw/adverse_events/([^/]+)/", 1)
    return F.when(site != "", site)


def _complete(files: DataFrame) -> DataFrame:
    """Uploads whose header has every required column. Those with landed rows get loaded."""
    return files.where(F.size(missing_columns(F.col("header"))) == 0)


def site_rejections(files: DataFrame, landed: DataFrame) -> DataFrame:
    """Every failing landed line of a loaded upload, with its site, file and reasons."""
    keys = _complete(files).select("upload_id", "file_key", site_of(F.col("file_key")).alias("site"))
    bad = R.rejected(landed.select(*KEY, *FIELDS), adverse_event_rules())
    return bad.join(keys, "upload_id").select("site", "file_key", "upload_id", "line_no", "validation_error")


def site_rejection_report(spark: SparkSession, files: DataFrame, landed: DataFrame, out_dir: str) -> DataFrame:
    """Write the rejected lines as CSV, one result folder per site, and read them back.

    A rebalance on the site keeps each site's folder to few files while AQE
    splits a site with very many rejections across tasks.
    """
    rows = site_rejections(files, landed)
    (
        rows.hint("rebalance", "site")
        .write.mode("errorifexists")
        .partitionBy("site")
        .option("header", True)
        .option("escape", '"')
        .csv(out_dir)
    )
    schema = "file_key string, upload_id bigint, line_no int, validation_error string, site string"
    back = (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("basePath", out_dir)
        .csv(out_dir)
    )
    return back.select("site", "file_key", "upload_id", "line_no", "validation_error")


def schema_evolution(
    spark: SparkSession,
    files: DataFrame,
    landed: DataFrame,
    processed_path: str,
    quarantine_path: str,
    database: str,
    database_location: str | None = None,
    at: dt.datetime | None = None,
) -> DataFrame:
    """Load with every header column passed through, merge new columns into the
    processed table and list its columns (which only ever grow)."""
    processed, quarantine = Z.register_zones(spark, processed_path, quarantine_path, database, database_location)
    # A column that only headers name has no values, but the table gets it.
    headers = files.where(F.size(missing_columns(F.col("header"))) == 0).join(landed.select("upload_id").distinct(), "upload_id", "left_semi")
    named = headers.select(F.explode(header_columns(F.col("header"))).alias("name")).where("name <> ''").distinct().collect()
    new = sorted({r["name"] for r in named} - set(landed.columns))
    landed = landed.withColumns({name: F.lit(None).cast("string") for name in new})
    load(spark, files, landed, Zones(processed_path, quarantine_path, processed, quarantine), at=at, keep_columns=None)
    merged = Z.read_zone(spark, processed_path, Z.processed_schema(), partitioned=True, merge_schema=True)
    Z.add_new_columns(spark, processed, merged.schema)
    Z.refresh_zone(spark, processed, partitioned=True)
    fields = [(f.name, f.dataType.simpleString()) for f in spark.table(processed).schema.fields]
    return spark.createDataFrame(fields, "column_name string, data_type string").coalesce(1)


def site_quality(files: DataFrame, landed: DataFrame) -> DataFrame:
    """Per sending site, over the rows of its loaded uploads: uploads, total,
    valid and invalid rows and the valid share (half up, two decimals).

    Rows are counted per upload first (a partial aggregate over the landed
    rows); only those per-upload counts meet the upload list and are summed
    per site.
    """
    rules = adverse_event_rules()
    prepared, _ = R.with_rule_inputs(landed, rules)
    per_upload = prepared.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(R.error_text(rules).isNull()).alias("_v")
    )
    sites = _complete(files).select("upload_id", site_of(F.col("file_key")).alias("site"))
    joined = per_upload.join(sites, "upload_id")
    counts = joined.groupBy("site").agg(
        F.count(F.lit(1)).alias("uploads"),
        F.sum("_n").cast("long").alias("total_records"),
        F.sum("_v").cast("long").alias("valid_records"),
    )
    return counts.select(
        "site",
        "uploads",
        "total_records",
        "valid_records",
        (F.col("total_records") - F.col("valid_records")).alias("invalid_records"),
        percent_half_up(F.col("valid_records"), F.col("total_records")).alias("valid_pct"),
    )


def late_serious_reports_by_site(files: DataFrame, landed: DataFrame, max_days: int = 15) -> DataFrame:
    """Per sending site, its valid serious events and the share of them reported more
    than ``max_days`` days after onset.

    Rows are counted per upload first; only those counts meet the upload list.
    """
    checked = R.validate(landed.where(F.col("severity").isin(list(SERIOUS))), adverse_event_rules())
    lag = F.datediff(parse_iso_date(F.col("report_date")), parse_iso_date(F.col("onset_date")))
    per_upload = checked.where(F.col("validation_error").isNull()).groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(lag > max_days).alias("_late")
    )
    sites = _complete(files).select("upload_id", site_of(F.col("file_key")).alias("site"))
    return per_upload.join(sites, "upload_id").groupBy("site").agg(
        F.sum("_n").alias("serious_events"),
        F.sum("_late").alias("late_events"),
        (F.sum("_late") / F.sum("_n")).alias("late_share"),
    )
