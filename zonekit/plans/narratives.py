"""Propose a severity for case narratives from those that are coded already."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.functions.text import WHITESPACE_CLASS, is_blank, strip_space
from zonekit.plans.adverse_events import SEVERITIES

FOLDS = 3
FEATURES = 1 << 15


def _phrases(text: Column) -> Column:
    """All runs of one to four words. What makes an event severe is said in a few words."""
    words = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    starts = F.when(F.size(words) > 0, F.sequence(F.lit(1), F.size(words))).otherwise(F.array().cast("array<int>"))
    return F.flatten(F.transform(starts, lambda i: F.transform(F.sequence(F.lit(1), F.lit(4)), lambda n: F.array_join(F.slice(words, i, n), " "))))


def narrative_severity_coding(narratives: DataFrame) -> DataFrame:
    """narrative_id, the stored severity and suggested_severity, NULL for blank narratives.

    Narratives are dealt to folds by their text without regard to case and white space, and
    each fold gets the suggestions of a model that learned from the others. So neither a
    narrative's own code nor that of a copy plays a part, and texts that differ in case or
    white space get the same suggestion. Without coded narratives every suggestion is the
    mildest severity."""
    text = F.lower(strip_space(F.regexp_replace("narrative", WHITESPACE_CLASS + "+", " ")))
    told = narratives.where(~is_blank(F.col("narrative"))).select("narrative_id", "severity", text.alias("text"))
    label = (F.array_position(F.array(*map(F.lit, SEVERITIES)), F.col("severity")) - 1).cast("double")
    rows = told.select("narrative_id", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).alias("fold"), label.alias("label"), _phrases(F.col("text")).alias("phrases"))
    rows = HashingTF(numFeatures=FEATURES, binary=True, inputCol="phrases", outputCol="features").transform(rows).drop("phrases").persist()
    try:
        parts = []
        for fold in range(FOLDS):
            coded, asked = rows.where((F.col("fold") != fold) & (F.col("label") >= 0)), rows.where(F.col("fold") == fold).drop("label")
            if coded.isEmpty():
                parts.append(asked.select("narrative_id", F.lit(0.0).alias("prediction")))
                continue
            model = LogisticRegression(family="multinomial", regParam=0.01, maxIter=40).fit(coded)
            parts.append(model.transform(asked).select("narrative_id", "prediction"))
    finally:
        rows.unpersist()
    coding = F.element_at(F.array(*map(F.lit, SEVERITIES)), F.col("prediction").cast("int") + 1)
    suggested = reduce(DataFrame.union, parts).groupBy("narrative_id").agg(F.min(coding).alias("suggested_severity"))
    return narratives.select("narrative_id", "severity").join(suggested, "narrative_id", "left")
