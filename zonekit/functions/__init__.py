"""Column expressions shared by the rules and reports."""

from zonekit.functions.dates import ISO_DATE_SHAPE, parse_iso_date
from zonekit.functions.numbers import percent_half_up
from zonekit.functions.text import (
    BLANK_PATTERN,
    WHITESPACE_CLASS,
    canonical_code,
    csv_field,
    is_blank,
    is_present,
    normalised_term,
    strip_space,
)
from zonekit.functions.time import utc_date, utc_floor, utc_hour, utc_minute

__all__ = [
    "BLANK_PATTERN",
    "ISO_DATE_SHAPE",
    "WHITESPACE_CLASS",
    "canonical_code",
    "csv_field",
    "is_blank",
    "is_present",
    "normalised_term",
    "parse_iso_date",
    "percent_half_up",
    "strip_space",
    "utc_date",
    "utc_floor",
    "utc_hour",
    "utc_minute",
]
