"""Number rows within groups, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonekit.llm.tables import stored

_ROW_BITS = 33  # monotonically_increasing_id has the partition above the row's number


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``position``, each row's place from 0 in its group, and ``size``, the
    number of rows in the group.

    Rows are sorted in ranges of group and order, so a large group spreads over many
    tasks. Only the counts per range and group are added up to find where a range starts.
    ``group`` must not be NULL. Rows that are equal in ``order`` come in any order; all
    rows that are equal in both lie in one range, so ``order`` should tell rows apart.
    """
    by = [group, *order]
    placed = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_place", F.monotonically_increasing_id())
    placed = stored(placed, "ordered-rows").withColumn("_range", F.shiftright("_place", _ROW_BITS))
    ranges = placed.groupBy(group, "_range").agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(
        group, "_range", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(whole).alias("size"),
    )
    return placed.join(starts, [group, "_range"]).withColumn("position", F.col("_place") + F.col("_shift")).drop(
        "_place", "_range", "_shift"
    )
