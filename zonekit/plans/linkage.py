"""Find reports that were stored twice with one detail changed.

Two reports of a study are candidates if they agree in all fields but one; subjects may differ in
one digit. A report that is alike to several others in the same way is no likelier a copy of one
than of another, so only pairs without a third report count, and no group is ever listed.

The match probability is the share of candidates that chance doesn't explain. It depends on
which field was changed: in a large study, values also come together at random.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.functions.dates import parse_iso_date
from zonekit.plans.adverse_events import FIELDS
from zonekit.session import new_work_dir

DETAILS = tuple(f for f in FIELDS if f != "study_id")
LEAST_PROBABILITY = 0.5
# What must come together by chance for a pair that differs in that field.
AGREEING = {
    "subject_id": ("adverse_event", "severity", "onset_date", "lag", "neighbours"),
    "adverse_event": ("subject_id", "severity", "onset_date", "lag"),
    "severity": ("subject_id", "adverse_event", "onset_date", "lag"),
    "onset_date": ("subject_id", "adverse_event", "severity", "report_date"),
    "report_date": ("subject_id", "adverse_event", "severity", "onset_date"),
}


def _masked(subject: Column) -> Column:
    """The subject with each of its last five characters left open in turn."""
    n = F.length(subject)
    return F.transform(F.sequence(F.lit(0), F.lit(4)), lambda i: F.concat(F.substring(subject, F.lit(1), n - i - 1), F.lit("\0"), F.right(subject, i)))


def _candidates(reports: DataFrame) -> DataFrame:
    """(changed, first, second): the ids of pairs that agree in all but one field.

    Only a 64-bit hash of what agrees and the report's id are grouped, not the values."""
    def keys(number: int, changed: str) -> Column:
        same = [F.col(c) for c in FIELDS if c != changed]
        left_open = F.array_distinct(_masked(F.col(changed))) if changed == "subject_id" else F.array(F.lit(""))
        return F.transform(left_open, lambda x: F.struct(F.lit(number).alias("changed"), F.xxhash64(F.lit(number), *same, x).alias("key")))

    return (
        reports.select("id", F.inline(F.concat(*[keys(i, c) for i, c in enumerate(DETAILS)]))).repartition("changed", "key").groupBy("changed", "key")
        .agg(F.count("*").alias("n"), F.min("id").alias("first"), F.max("id").alias("second")).where("n = 2")
        .select(F.get(F.array(*map(F.lit, DETAILS)), "changed").alias("changed"), "first", "second")
    )


def chance_pairs(reports: DataFrame) -> dict[str, float]:
    """For each field, how many pairs would agree in all others if the values of a study's
    reports came together at random."""
    lag = F.datediff(parse_iso_date(F.col("report_date")), parse_iso_date(F.col("onset_date")))
    valued = reports.withColumn("lag", lag)
    studies = reports.groupBy("study_id").agg(F.count("*").alias("n"))
    for c in (*DETAILS, "lag"):
        counts = valued.groupBy("study_id", c).agg(F.count("*").cast("double").alias("k"))
        studies = studies.join(counts.groupBy("study_id").agg(F.sum(F.col("k") * (F.col("k") - 1)).alias(f"same_{c}")), "study_id")
    # How many of a study's pairs of subjects differ in one digit only.
    subjects = reports.select("study_id", "subject_id").distinct()
    near = subjects.select("study_id", F.explode(_masked(F.col("subject_id"))).alias("open")).groupBy("study_id", "open").agg(F.count("*").alias("k"))
    near = near.groupBy("study_id").agg(F.sum(F.col("k") * (F.col("k") - 1)).alias("near"))
    every = subjects.groupBy("study_id").agg((F.count("*") * F.greatest(F.count("*") - 1, F.lit(1))).alias("pairs"))
    studies = studies.join(near, "study_id").join(every, "study_id")

    ordered_pairs = F.col("n") * (F.col("n") - 1)

    def expected(changed: str) -> Column:
        shares = [F.col("near") / F.col("pairs") if c == "neighbours" else F.col(f"same_{c}") / ordered_pairs for c in AGREEING[changed]]
        return reduce(lambda x, y: x * y, shares, ordered_pairs / 2)

    return studies.where("n > 1").agg(*[F.coalesce(F.sum(expected(c)), F.lit(0.0)).alias(c) for c in DETAILS]).first().asDict()


def probable_duplicate_reports(processed: DataFrame, least_probability: float = LEAST_PROBABILITY) -> DataFrame:
    """Pairs of reports that probably describe the same event, the smaller one first, with
    match_probability. Exact repeats are one report and make no pair; reports with a NULL in a
    field take no part."""
    spark, work = processed.sparkSession, new_work_dir(processed.sparkSession, "linkage")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    distinct = processed.select(*FIELDS).dropna().distinct()
    reports = stored(distinct.withColumn("id", F.monotonically_increasing_id()), "reports")
    candidates = stored(_candidates(reports), "candidates")
    chance = chance_pairs(reports)
    found = {r.changed: r["count"] for r in candidates.groupBy("changed").count().collect()}  # a row for each field
    probability = F.coalesce(*[F.when(F.col("changed") == c, max(0.0, 1 - chance[c] / n)) for c, n in found.items()], F.lit(0.0))
    weighed = candidates.withColumn("match_probability", probability).where(F.col("match_probability") >= least_probability)
    report = F.struct("study_id", *DETAILS)
    sides = weighed.select("*", F.explode(F.array("first", "second")).alias("id")).join(reports, "id")
    pairs = sides.groupBy("changed", "first", "second", "match_probability").agg(F.min(report).alias("low"), F.max(report).alias("high"))
    # Equal hashes don't prove that the other fields agree.
    agree = reduce(Column.__and__, [(F.col("changed") == c) | (F.col(f"low.{c}") == F.col(f"high.{c}")) for c in FIELDS])
    agree &= F.arrays_overlap(_masked(F.col("low.subject_id")), _masked(F.col("high.subject_id")))
    return pairs.where(agree).select("low.*", *[F.col(f"high.{c}").alias(f"other_{c}") for c in DETAILS], "match_probability")
