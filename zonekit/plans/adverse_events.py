"""The adverse-event record contract: fields, allowed values and the ordered rules."""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonekit.operators import rules as R

# The six fields of a report, in contract order (also the order of the
# "Missing required field" messages).
FIELDS = ("subject_id", "study_id", "adverse_event", "severity", "onset_date", "report_date")

# Allowed severity values, matched exactly (case and spaces matter).
SEVERITIES = ("MILD", "MODERATE", "SEVERE", "LIFE_THREATENING")

# Severities that count as serious.
SERIOUS = ("SEVERE", "LIFE_THREATENING")

# Subject pseudonym: 'SUB-' and five Unicode decimal digits, optionally one
# trailing newline (the meaning of Python's ^SUB-\d{5}$), in Java regex syntax.
SUBJECT_ID_PATTERN = r"\ASUB-\p{Nd}{5}\n?\z"

# Columns a load may store; anything else in a file (such as patient names) is
# personal data and is dropped before any write.
ALLOWED_COLUMNS = FIELDS

PROCESSED_TABLE = "processed_adverse_events"
QUARANTINE_TABLE = "quarantine_adverse_events"


def adverse_event_rules() -> list[R.Rule]:
    """The rules in message order: every missing field, then subject format,
    severity value, onset and report date format, then date order."""
    return [
        *[R.required(f) for f in FIELDS],
        R.matches("subject_id", SUBJECT_ID_PATTERN),
        R.one_of("severity", SEVERITIES),
        R.iso_date("onset_date"),
        R.iso_date("report_date"),
        R.not_before("report_date", "onset_date"),
    ]


def format_rules() -> list[R.Rule]:
    """The value rules that judge one column's text on its own (no blanks, no order)."""
    return [
        R.matches("subject_id", SUBJECT_ID_PATTERN),
        R.one_of("severity", SEVERITIES),
        R.iso_date("onset_date"),
        R.iso_date("report_date"),
    ]


def validate_records(df: DataFrame, output: str = "validation_error") -> DataFrame:
    """Add the adverse-event validation result to every row."""
    return R.validate(df, adverse_event_rules(), output)
