"""Strict calendar dates held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four ASCII digits, '-', two, '-', two; nothing before or after.
ISO_DATE_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(c: Column) -> Column:
    """The date written as YYYY-MM-DD, or NULL.

    NULL unless the text has exactly the ISO shape in ASCII digits and names an
    existing day of the proleptic Gregorian calendar from year 0001. The shape
    test comes first because the date parser alone is lenient about padding;
    year 0000 is excluded because the calendar has no year zero.
    """
    ok = c.rlike(ISO_DATE_SHAPE) & ~c.startswith("0000")
    return F.when(ok, F.try_to_date(c, "yyyy-MM-dd"))
