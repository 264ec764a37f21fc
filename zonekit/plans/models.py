"""Learned checks: plausibility of severities and suggested corrections.

Both are Spark jobs over the zones. The severity model is a Spark ML pipeline
trained on every processed row (distributed fitting, no sampling). The fix
suggester scores a small set of native normalisation expressions by how well
they reproduce the listed corrections, then uses the best one per column to
match unfixed bad values to values already stored as valid.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonekit.functions.dates import parse_iso_date
from zonekit.functions.text import normalised_term, strip_space
from zonekit.operators import rules as R
from zonekit.plans.adverse_events import SEVERITIES, format_rules
from zonekit.plans.corrections import fix_chain_closure
from zonekit.session import ensure_checkpoint_dir

# ---------------------------------------------------------------------------
# Severity from event text
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class SeverityModel:
    """A fitted pipeline with its held-out accuracy and the majority-class rate."""

    pipeline: PipelineModel
    holdout_accuracy: float
    majority_rate: float


def _featurizer(features: int) -> list:
    return [
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", minTokenLength=2),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=features),
    ]


def _texts(df: DataFrame) -> DataFrame:
    return df.withColumn("text", F.coalesce(normalised_term(F.col("adverse_event")), F.lit("")))


def _label(severity: Column) -> Column:
    """Class index of a severity in the fixed order of the allowed values."""
    return (F.array_position(F.array(*[F.lit(x) for x in SEVERITIES]), severity) - 1).cast("double")


def fit_severity_model(
    processed: DataFrame, holdout: float = 0.2, seed: int = 7, features: int = 1 << 14
) -> SeverityModel:
    """Fit on processed rows with an allowed severity; score on a held-out split.

    Rows draw a seeded uniform number to pick their side. The text and label
    projection is cached while the IDF pass, the regression and the evaluation
    read it, and the featurised training rows are cached while the regression
    iterates over them.
    """
    rows = (
        _texts(processed.where(F.col("severity").isin(list(SEVERITIES))))
        .select("text", _label(F.col("severity")).alias("label"), F.rand(seed).alias("_u"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        train, test = rows.where(F.col("_u") >= F.lit(holdout)), rows.where(F.col("_u") < F.lit(holdout))
        featurize = _featurizer(features)
        tf_train = PipelineModel(stages=featurize).transform(train)
        idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2).fit(tf_train)
        fitted = idf.transform(tf_train).select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            lr = LogisticRegression(family="multinomial", maxIter=30, regParam=0.001, tol=1e-4).fit(fitted)
        finally:
            fitted.unpersist()
        model = PipelineModel(stages=[*featurize, idf, lr])
        per_class = model.transform(test).groupBy("label").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == F.col("label")).alias("hits")
        )
        scored = per_class.agg(
            F.sum("n").alias("n"), F.sum("hits").alias("hits"), F.max("n").alias("majority")
        ).first()
    finally:
        rows.unpersist()
    n = scored["n"] or 0
    return SeverityModel(model, (scored["hits"] / n) if n else 0.0, (scored["majority"] / n) if n else 0.0)


def flag_severities(model: SeverityModel, landed: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Landed rows with an allowed severity, the model's most likely severity and
    the probability it gives the stated one. ``implausible`` is true when that
    probability is below ``threshold`` and the model beat the majority class on
    held-out rows; a model that does not (``model_informative`` false) flags nothing.
    """
    informative = model.holdout_accuracy > model.majority_rate
    rows = _texts(landed.where(F.col("severity").isin(list(SEVERITIES))))
    scored = model.pipeline.transform(rows)
    named = IndexToString(
        inputCol="prediction", outputCol="predicted_severity", labels=list(SEVERITIES)
    ).transform(scored)
    probs = vector_to_array(F.col("probability"))
    stated = F.element_at(probs, (_label(F.col("severity")) + 1).cast("int"))
    return named.select(
        "upload_id",
        "line_no",
        "adverse_event",
        "severity",
        "predicted_severity",
        stated.alias("severity_probability"),
        ((stated < F.lit(threshold)) & F.lit(informative)).alias("implausible"),
        F.lit(model.holdout_accuracy).alias("model_holdout_accuracy"),
        F.lit(model.majority_rate).alias("majority_rate"),
        F.lit(informative).alias("model_informative"),
    )


def severity_from_text(processed: DataFrame, landed: DataFrame, threshold: float = 0.05) -> DataFrame:
    return flag_severities(fit_severity_model(processed), landed, threshold)


# ---------------------------------------------------------------------------
# Suggested corrections
# ---------------------------------------------------------------------------

_ASCII_DIGITS = "0123456789"
# Full-width digits (U+FF10..U+FF19), mapped to ASCII digits by translate().
_FULL_WIDTH_DIGITS = "".join(chr(0xFF10 + i) for i in range(10))


def _date_key(c: Column) -> Column:
    """Common date spellings rewritten as YYYY-MM-DD (unparseable text stays)."""
    v = F.translate(strip_space(c), _FULL_WIDTH_DIGITS, _ASCII_DIGITS)
    ymd = F.regexp_extract(v, r"^(\d{4})[-/.](\d{1,2})[-/.](\d{1,2})", 0)
    ymd_iso = F.concat_ws(
        "-",
        F.regexp_extract(v, r"^(\d{4})[-/.](\d{1,2})[-/.](\d{1,2})", 1),
        F.lpad(F.regexp_extract(v, r"^(\d{4})[-/.](\d{1,2})[-/.](\d{1,2})", 2), 2, "0"),
        F.lpad(F.regexp_extract(v, r"^(\d{4})[-/.](\d{1,2})[-/.](\d{1,2})", 3), 2, "0"),
    )
    mdy = F.regexp_extract(v, r"^(\d{1,2})/(\d{1,2})/(\d{4})$", 0)
    mdy_iso = F.concat_ws(
        "-",
        F.regexp_extract(v, r"^(\d{1,2})/(\d{1,2})/(\d{4})$", 3),
        F.lpad(F.regexp_extract(v, r"^(\d{1,2})/(\d{1,2})/(\d{4})$", 1), 2, "0"),
        F.lpad(F.regexp_extract(v, r"^(\d{1,2})/(\d{1,2})/(\d{4})$", 2), 2, "0"),
    )
    compact = F.regexp_extract(v, r"^(\d{4})(\d{2})(\d{2})$", 0)
    compact_iso = F.concat_ws(
        "-",
        F.regexp_extract(v, r"^(\d{4})(\d{2})(\d{2})$", 1),
        F.regexp_extract(v, r"^(\d{4})(\d{2})(\d{2})$", 2),
        F.regexp_extract(v, r"^(\d{4})(\d{2})(\d{2})$", 3),
    )
    return F.when(ymd != "", ymd_iso).when(mdy != "", mdy_iso).when(compact != "", compact_iso).otherwise(v)


DATE_COLUMNS = ("onset_date", "report_date")


# Normalisers: name -> expression giving a matching key for a value. Date
# columns get the date rewrites, the other columns the case and space ones.
def _normalisers(c: Column, dates: bool) -> dict[str, Column]:
    digits = F.upper(F.translate(strip_space(c), _FULL_WIDTH_DIGITS, _ASCII_DIGITS))
    if dates:
        return {"ascii_digits": digits, "date_spelling": _date_key(c)}
    upper = F.upper(strip_space(c))
    return {
        "exact_trimmed": strip_space(c),
        "case_and_space": upper,
        "case_space_separator": F.regexp_replace(upper, r"[\s\-]+", "_"),
        "ascii_digits": digits,
    }


def _keyed(values: DataFrame, value_col: str) -> DataFrame:
    """values (column_name, <value_col>, ...) -> one row per normaliser with its key."""

    def entries(dates: bool) -> Column:
        norms = _normalisers(F.col(value_col), dates)
        return F.array(*[F.struct(F.lit(n).alias("method"), k.alias("key")) for n, k in norms.items()])

    is_date = F.col("column_name").isin(list(DATE_COLUMNS))
    return values.select("*", F.inline(F.when(is_date, entries(True)).otherwise(entries(False))))


def valid_value_index(processed: DataFrame, columns: Sequence[str], bad: DataFrame | None = None) -> DataFrame:
    """For each column, normaliser and key: the most frequent stored valid value. With
    ``bad`` (column_name, bad_value), only keys that one of these values has."""
    stacked = processed.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    )
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("support"))
    keyed = _keyed(counts, "value")
    if bad is not None:
        keyed = keyed.join(_keyed(bad, "bad_value").select("column_name", "method", "key"), ["column_name", "method", "key"], "left_semi")
    w = Window.partitionBy("column_name", "method", "key").orderBy(F.col("support").desc(), F.col("value"))
    return keyed.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def _suggest(bad: DataFrame, index: DataFrame) -> DataFrame:
    """bad (column_name, bad_value) -> candidate suggestions per method."""
    keyed = _keyed(bad, "bad_value")
    found = keyed.join(index.select("column_name", "method", "key", "value", "support"),
                       ["column_name", "method", "key"], "left")
    # Dates need no stored match: a rewritten spelling that is a real date is a suggestion.
    direct = F.when(
        (F.col("method") == "date_spelling") & parse_iso_date(F.col("key")).isNotNull(), F.col("key")
    )
    return found.select(
        "column_name", "bad_value", "method",
        F.coalesce(F.col("value"), direct).alias("suggested_value"),
        F.coalesce(F.col("support"), F.lit(0)).alias("support"),
    ).where(F.col("suggested_value").isNotNull() & (F.col("suggested_value") != F.col("bad_value")))


def method_accuracy(
    fixes: DataFrame, processed: DataFrame, columns: Sequence[str], index: DataFrame | None = None
) -> DataFrame:
    """How often each method reproduces the final value of a listed fix, per column."""
    closure = fix_chain_closure(fixes).where(F.col("final_value").isNotNull())
    index = index if index is not None else valid_value_index(processed, columns)
    cands = _suggest(closure.select("column_name", "bad_value", "final_value"), index)
    listed = closure.groupBy("column_name").agg(F.count(F.lit(1)).alias("_listed"))
    hits = cands.join(closure.select("column_name", "bad_value", "final_value"), ["column_name", "bad_value"])
    per = hits.groupBy("column_name", "method").agg(
        F.count_if(F.col("suggested_value") == F.col("final_value")).alias("_hits"),
    )
    return per.join(listed, "column_name").select(
        "column_name", "method", (F.col("_hits") / F.col("_listed")).cast("double").alias("accuracy")
    )


def fix_suggestions(quarantine: DataFrame, fixes: DataFrame, processed: DataFrame) -> DataFrame:
    """For each bad value in the quarantine without a listed fix: the best
    suggestion, the method that produced it, that method's accuracy on the
    listed fixes, the stored support of the suggested value and the row count."""
    rules = format_rules()
    # Stored values of every fixable column, so methods are also scored on the
    # listed fixes for study codes and event terms.
    columns = sorted({r.column for r in rules} | {"study_id", "adverse_event"})
    prepared, _ = R.with_rule_inputs(quarantine, rules)
    entries = [
        F.when(r.fails, F.struct(F.lit(r.column).alias("column_name"), F.col(r.column).alias("bad_value")))
        for r in rules
    ]
    bad = prepared.select(F.inline(F.filter(F.array(*entries), lambda x: x.isNotNull())))
    counts = bad.groupBy("column_name", "bad_value").agg(F.count(F.lit(1)).alias("record_count"))
    listed = fixes.select("column_name", "bad_value").distinct()
    unfixed = counts.join(listed, ["column_name", "bad_value"], "left_anti")
    # Used twice (scoring the methods and suggesting), so written once to the
    # checkpoint folder rather than computed twice.
    ensure_checkpoint_dir(processed.sparkSession)
    index = valid_value_index(processed, columns, counts.select("column_name", "bad_value").union(listed)).checkpoint(eager=True)
    accuracy = method_accuracy(fixes, processed, columns, index)
    cands = _suggest(unfixed.select("column_name", "bad_value"), index).join(
        accuracy, ["column_name", "method"], "left"
    )
    # Methods never scored (no listed fix for the column) rank after scored ones.
    w = Window.partitionBy("column_name", "bad_value").orderBy(
        F.coalesce(F.col("accuracy"), F.lit(-1.0)).desc(), F.col("support").desc(), F.col("method")
    )
    best = cands.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
    return unfixed.join(best, ["column_name", "bad_value"], "left").select(
        "column_name", "bad_value", "record_count", "suggested_value", "method",
        F.col("accuracy").alias("method_accuracy"), "support",
    )
