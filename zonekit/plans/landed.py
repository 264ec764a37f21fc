"""Checks over landed rows, before anything is loaded.

Every function takes the landed rows (``upload_id, line_no`` and the six raw
fields, plus any extra columns) and returns a DataFrame. All of them are narrow
projections or a single aggregate with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonekit.functions.dates import parse_iso_date
from zonekit.functions.numbers import percent_half_up
from zonekit.operators import rules as R
from zonekit.plans.adverse_events import (
    FIELDS,
    SEVERITIES,
    SUBJECT_ID_PATTERN,
    adverse_event_rules,
    validate_records,
)

KEY = ("upload_id", "line_no")


def validation_results(landed: DataFrame) -> DataFrame:
    """upload_id, line_no, validation_error for every landed row."""
    return validate_records(landed.select(*KEY, *FIELDS)).select(*KEY, "validation_error")


def valid_records(landed: DataFrame) -> DataFrame:
    """Landed rows that pass every rule, with the six fields unchanged."""
    checked = validate_records(landed.select(*KEY, *FIELDS))
    return checked.where(F.col("validation_error").isNull()).drop("validation_error")


def invalid_records(landed: DataFrame) -> DataFrame:
    """Landed rows that fail any rule, raw values and every reason."""
    return R.rejected(landed.select(*KEY, *FIELDS), adverse_event_rules())


def missing_field_check(landed: DataFrame) -> DataFrame:
    """One row per landed row and required field that is absent or blank."""
    rules = [R.required(f) for f in FIELDS]
    return R.failure_rows(landed, rules, KEY).select(
        *KEY, F.col("column_name").alias("field"), "message"
    )


def subject_id_format_check(landed: DataFrame) -> DataFrame:
    """Landed rows whose present subject_id does not have the pseudonym shape."""
    rule = R.matches("subject_id", SUBJECT_ID_PATTERN)
    return landed.where(rule.fails).select(*KEY, "subject_id", rule.message.alias("message"))


def severity_value_check(landed: DataFrame) -> DataFrame:
    """Landed rows whose present severity is not one of the allowed values."""
    rule = R.one_of("severity", SEVERITIES)
    return landed.where(rule.fails).select(*KEY, "severity", rule.message.alias("message"))


def date_format_check(landed: DataFrame) -> DataFrame:
    """One row per landed row and date field whose present value is not a real ISO date."""
    rules = [R.iso_date(f) for f in ("onset_date", "report_date")]
    prepared, _ = R.with_rule_inputs(landed, rules)
    entries = []
    for field, rule in zip(("onset_date", "report_date"), rules):
        entries.append(
            F.when(
                rule.fails,
                F.struct(F.lit(field).alias("field"), F.col(field).alias("value"), rule.message.alias("message")),
            )
        )
    arr = F.filter(F.array(*entries), lambda x: x.isNotNull())
    return prepared.select(*KEY, F.inline(arr))


def date_order_check(landed: DataFrame) -> DataFrame:
    """Landed rows whose valid report date precedes the valid onset date."""
    rule = R.not_before("report_date", "onset_date")
    prepared, _ = R.with_rule_inputs(landed, [rule])
    days = F.datediff(parse_iso_date(F.col("onset_date")), parse_iso_date(F.col("report_date")))
    return prepared.where(rule.fails).select(
        *KEY, "onset_date", "report_date", days.cast("int").alias("days_before"), rule.message.alias("message")
    )


def run_counts(landed: DataFrame) -> DataFrame:
    """Total, valid and invalid counts of the batch in one aggregate."""
    rules = adverse_event_rules()
    prepared, _ = R.with_rule_inputs(landed, rules)
    counts = prepared.agg(
        F.count(F.lit(1)).alias("total_records"), F.count_if(R.error_text(rules).isNull()).alias("valid_records")
    )
    return counts.select(
        "total_records", "valid_records", (F.col("total_records") - F.col("valid_records")).alias("invalid_records")
    )


def quality_by_study(landed: DataFrame) -> DataFrame:
    """Valid and invalid counts and valid share per raw study code (NULL is a group)."""
    rules = adverse_event_rules()
    prepared, _ = R.with_rule_inputs(landed, rules)
    counts = prepared.groupBy("study_id").agg(
        F.count(F.lit(1)).alias("total_records"), F.count_if(R.error_text(rules).isNull()).alias("valid_records")
    )
    return counts.select(
        "study_id", "total_records", "valid_records",
        (F.col("total_records") - F.col("valid_records")).alias("invalid_records"),
        percent_half_up(F.col("valid_records"), F.col("total_records")).alias("valid_pct"),
    )


def rule_failures_by_upload(landed: DataFrame) -> DataFrame:
    """Per upload, rows failing each rule on each column (only non-zero counts)."""
    return R.failure_counts(landed, adverse_event_rules(), by=["upload_id"]).select(
        "upload_id", "rule", "column_name", "record_count"
    )


def repeated_landed_lines(landed: DataFrame) -> DataFrame:
    """Groups of two or more lines of one upload with all six fields equal.

    NULLs group together (grouping treats NULL as a value). The line numbers of
    a group are bounded by the size of one upload, which is one file.
    """
    return (
        landed.groupBy("upload_id", *FIELDS)
        .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("line_no")).alias("line_numbers"))
        .where(F.col("copies") >= 2)
        .select("upload_id", *FIELDS, "copies", "line_numbers")
    )
