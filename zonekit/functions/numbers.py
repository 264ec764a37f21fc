"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_half_up(part: Column, total: Column) -> Column:
    """100 * part / total rounded half up to two decimals, as a double.

    Computed in exact integer arithmetic, floor((20000 * part + total) / (2 * total)),
    so no binary fraction can tip a value across the rounding boundary. NULL when
    total is zero.
    """
    num = F.lit(20000) * part.cast("long") + total.cast("long")
    den = F.nullif(F.lit(2) * total.cast("long"), F.lit(0))
    hundredths = ((num - F.pmod(num, den)) / den).cast("long")
    return hundredths.cast("double") / F.lit(100.0)
