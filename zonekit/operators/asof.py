"""As-of lookups: for each probe row, the latest fact at or before its time, or the
earliest at or after it.

Spark has no as-of join. This one is a union of probes and facts followed by
window scans, split in two levels so a key with very many rows is not scanned
in one task:

1. Time is cut into buckets. Within each (key, bucket) a running window finds
   the latest fact at or before each probe.
2. For probes with no fact earlier in their own bucket, the answer is the last
   fact of the nearest earlier bucket: one summary row per (key, bucket) is
   scanned per key, which is small (bounded by the time span in buckets).

Facts at the same time as a probe count as before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonekit.functions.time import utc_floor


def asof_last(
    probes: DataFrame,
    facts: DataFrame,
    by: Sequence[str],
    probe_time: str,
    fact_time: str,
    fact_order: str,
    value: str,
    out: str,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """``probes`` with column ``out``: ``value`` of the latest fact with the same
    ``by`` keys and ``fact_time`` <= ``probe_time`` (ties by ``fact_order``), or NULL.

    ``probes`` must have a unique row identity in its columns; facts may repeat.
    """
    keys = list(by)
    p = probes.select(
        *keys,
        F.col(probe_time).alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("long").alias("_ord"),
        F.lit(None).cast("string").alias("_val"),
        F.struct(*[F.col(c) for c in probes.columns]).alias("_probe"),
    )
    f = facts.select(
        *keys,
        F.col(fact_time).alias("_t"),
        F.lit(0).alias("_kind"),
        F.col(fact_order).cast("long").alias("_ord"),
        F.col(value).cast("string").alias("_val"),
        F.lit(None).alias("_probe"),
    )
    f = f.withColumn("_probe", F.lit(None).cast(p.schema["_probe"].dataType))
    both = p.unionByName(f).withColumn("_bucket", utc_floor(F.col("_t"), bucket_seconds))
    fact_struct = F.when(F.col("_kind") == 0, F.struct(F.col("_t").alias("t"), F.col("_ord").alias("o"), F.col("_val").alias("v")))

    # Level 1: latest fact so far within the bucket.
    inner = Window.partitionBy(*keys, "_bucket").orderBy("_t", "_kind", "_ord").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    scanned = both.withColumn("_seen", F.last(fact_struct, ignorenulls=True).over(inner))

    # Level 2: last fact of every earlier bucket, one row per (key, bucket).
    per_bucket = both.groupBy(*keys, "_bucket").agg(F.max(fact_struct).alias("_last"))
    outer = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, "_bucket", F.last("_last", ignorenulls=True).over(outer).alias("_carry"))

    probed = scanned.where(F.col("_kind") == 1).join(carry, [*keys, "_bucket"], "left")
    found = F.coalesce(F.col("_seen"), F.col("_carry"))
    return probed.select("_probe.*", found["v"].alias(out))


def asof_next(
    probes: DataFrame,
    facts: DataFrame,
    by: Sequence[str],
    probe_time: str,
    fact_time: str,
    fact_order: str,
    value: str,
    out: str,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Like :func:`asof_last`, for the earliest fact with ``fact_time`` >= ``probe_time``.

    With time mirrored it is the latest fact at or before the probe. Among facts of
    the same time the one with the highest ``fact_order`` counts.
    """
    def mirrored(column: str) -> Column:
        return F.timestamp_micros(-F.unix_micros(column))

    found = asof_last(
        probes.withColumn("_mirrored", mirrored(probe_time)), facts.withColumn("_mirrored", mirrored(fact_time)),
        by, "_mirrored", "_mirrored", fact_order, value, out, bucket_seconds,
    )
    return found.drop("_mirrored")
