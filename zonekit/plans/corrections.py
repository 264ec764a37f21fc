"""Correcting quarantined values and releasing rows that pass afterwards.

Corrections come from a fix table (column_name, bad_value, good_value) whose
chains are resolved once (see :mod:`zonekit.operators.fix_chains`). Applying
them is one equality lookup per field against the resolved table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.functions.dates import parse_iso_date
from zonekit.operators import rules as R
from zonekit.operators.fix_chains import resolve_chains
from zonekit.operators.nearest import nearest_values
from zonekit.plans.adverse_events import FIELDS, SEVERITIES, adverse_event_rules
from zonekit.plans.ingest import run_timestamp
from zonekit.plans.reports import invalid_values
from zonekit.session import ensure_checkpoint_dir
from zonekit.sources import zones as Z
from zonekit.sources.fs import data_files, exists, move_files

TS = "ingestion_timestamp"


def fix_chain_closure(fixes: DataFrame) -> DataFrame:
    """Per fix: the value its chain ends at and the fixes applied (NULL on a loop)."""
    return resolve_chains(fixes).select("column_name", "bad_value", "final_value", "steps")


def apply_fixes(df: DataFrame, closure: DataFrame, columns: Sequence[str] = FIELDS, keep_original: bool = False) -> DataFrame:
    """Replace each value of ``columns`` by the end of its fix chain.

    NULL is never fixed and a value on a looping chain is kept as it is. With
    ``keep_original`` the input values stay available as ``_orig_<column>``.
    """
    lookup = closure.where(F.col("final_value").isNotNull())
    out = df
    if keep_original:
        out = out.select("*", *[F.col(c).alias(f"_orig_{c}") for c in columns])
    for c in columns:
        one = lookup.where(F.col("column_name") == F.lit(c)).select(
            F.col("bad_value").alias(f"_bad_{c}"), F.col("final_value").alias(f"_fix_{c}")
        )
        out = out.join(one, out[c] == one[f"_bad_{c}"], "left")
        out = out.withColumn(c, F.coalesce(F.col(f"_fix_{c}"), F.col(c))).drop(f"_bad_{c}", f"_fix_{c}")
    return out


def reprocess_quarantine(quarantine: DataFrame, fixes: DataFrame) -> DataFrame:
    """Every quarantine row with corrected fields and today's validation result;
    the stored text is kept as previous_error. Nothing is written."""
    corrected = apply_fixes(quarantine.select(*FIELDS, "validation_error", TS), fix_chain_closure(fixes))
    checked = R.validate(corrected.withColumnRenamed("validation_error", "previous_error"), adverse_event_rules())
    return checked.select(*FIELDS, "validation_error", "previous_error", TS)


def fix_coverage(quarantine: DataFrame, fixes: DataFrame) -> DataFrame:
    """Per stored failure text: rows, rows the corrections release, rows still invalid."""
    r = reprocess_quarantine(quarantine, fixes)
    return r.groupBy(F.col("previous_error")).agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(F.col("validation_error").isNull()).alias("released"),
        F.count_if(F.col("validation_error").isNotNull()).alias("still_invalid"),
    )


def release_quarantine(
    spark: SparkSession,
    quarantine_path: str,
    processed_path: str,
    fixes: DataFrame,
    staging_path: str,
    at: dt.datetime | None = None,
) -> DataFrame:
    """Move rows that pass after correction from the quarantine into the processed zone.

    Released and remaining rows are first written below ``staging_path``. Then the
    quarantine's files move to ``<staging_path>/replaced``, where they can be inspected
    or purged, and the staged files move into the zones. Remaining rows keep all their
    columns. A run that stopped is completed by repeating it with the same
    ``staging_path``; each new run needs a new one. If a load adds to the quarantine
    before the move, the run stops with an error and changes nothing. Returns the
    released rows, stamped ``at``.
    """
    marker = f"{staging_path}/ready"
    if not exists(spark, f"{marker}/_SUCCESS"):
        at = run_timestamp(at)
        folder = f"{staging_path}/{uuid.uuid4().hex}"
        replaced = data_files(spark, quarantine_path)
        stored = Z.read_zone(spark, quarantine_path, Z.quarantine_schema(), merge_schema=True)
        corrected = apply_fixes(stored, fix_chain_closure(fixes), keep_original=True)
        R.validate(corrected, adverse_event_rules(), "_error").write.parquet(f"{folder}/decided")
        decided = spark.read.parquet(f"{folder}/decided")
        released = decided.where(F.col("_error").isNull()).select(*FIELDS, F.lit(at).cast("timestamp").alias(TS))
        if released.isEmpty():
            return released
        Z.write_processed(released, f"{folder}/processed")
        kept = [F.col(f"_orig_{c}").alias(c) if c in FIELDS else F.col(c) for c in stored.columns]
        Z.write_quarantine(decided.where(F.col("_error").isNotNull()).select(*kept), f"{folder}/quarantine")
        released.write.parquet(f"{folder}/released")
        if data_files(spark, quarantine_path) != replaced:
            raise RuntimeError(f"{quarantine_path} changed during the release; run it again")
        plan = spark.createDataFrame([(folder, replaced)], "folder string, replaced array<string>")
        plan.coalesce(1).write.mode("append").parquet(marker)
    folder, replaced = spark.read.parquet(marker).first()
    move_files(spark, quarantine_path, f"{staging_path}/replaced", replaced)
    move_files(spark, f"{folder}/quarantine", quarantine_path)
    move_files(spark, f"{folder}/processed", processed_path)
    return spark.read.parquet(f"{folder}/released")


def valid_values(processed: DataFrame) -> DataFrame:
    """(kind, value): every value that the format rule of column ``kind`` allows. Dates run
    from the earliest to the latest valid one stored in their column."""
    ends = processed.agg(
        *[f(parse_iso_date(F.col(c))).alias(f"{c}_{f.__name__}") for c in ("onset_date", "report_date") for f in (F.min, F.max)]
    )
    values = {
        "subject_id": F.transform(F.sequence(F.lit(0), F.lit(99_999)), lambda i: F.format_string("SUB-%05d", i)),
        "severity": F.array(*map(F.lit, SEVERITIES)),
        "onset_date": F.sequence("onset_date_min", "onset_date_max").cast("array<string>"),
        "report_date": F.sequence("report_date_min", "report_date_max").cast("array<string>"),
    }
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), found.alias("found")) for kind, found in values.items()])
    return ends.select(F.inline(kinds)).select("kind", F.explode("found").alias("value"))


def typo_corrections(quarantine: DataFrame, processed: DataFrame) -> DataFrame:
    """Per study, the valid value that each mistyped quarantined value most likely stands for.

    ``candidates`` counts the valid values at the least distance. A single one is the
    correction; of several subjects it is the only one that already reports from the study.
    Values more than two edits from any valid one are left out."""
    ensure_checkpoint_dir(quarantine.sparkSession)
    bad = invalid_values(quarantine, keep=["study_id"]).distinct().checkpoint()
    kind, value = F.col("column_name").alias("kind"), F.col("bad_value").alias("bad")
    near = nearest_values(bad.select(kind, value).distinct(), valid_values(processed))
    counted = near.groupBy("kind", "bad", "distance").agg(F.count("*").alias("candidates"), F.min("value").alias("only"))
    found = bad.join(counted, (F.col("column_name") == F.col("kind")) & (F.col("bad_value") == F.col("bad")))
    # Which of several subjects are known in the study.
    unsure = found.where("candidates > 1 AND column_name = 'subject_id'").select("study_id", "bad")
    known = processed.select(F.col("study_id").alias("_study"), F.col("subject_id").alias("value")).distinct()
    possible = unsure.join(near.where("kind = 'subject_id'").select("bad", "value"), "bad")
    same = F.col("study_id").eqNullSafe(F.col("_study")) & (possible["value"] == known["value"])
    held = possible.join(known, same, "left_semi").groupBy(F.col("study_id").alias("_study"), F.col("bad").alias("_bad")).agg(
        F.count("*").alias("n"), F.min("value").alias("held")
    )
    chosen = F.when(F.col("candidates") == 1, F.col("only")).when((F.col("column_name") == "subject_id") & (F.col("n") == 1), F.col("held"))
    return found.join(held, F.col("study_id").eqNullSafe(F.col("_study")) & (F.col("bad_value") == F.col("_bad")), "left").select(
        "study_id", "column_name", "bad_value", "distance", "candidates", chosen.alias("correction")
    )
