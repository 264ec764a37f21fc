"""Top-k operators.

``top_n`` is a global sort-plus-limit, which Spark plans as
``TakeOrderedAndProject``: every task keeps only its n best rows and the driver
merges at most n rows per task.

``top_k_per_group`` ranks within groups whose size is unbounded (one study may hold
a third of all rows). The rows of each group are first counted by value. Only those
few counts are ranked, and the rows with a good enough value are joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first n rows in ``order`` (give a full tie-break for repeatable output)."""
    return df.orderBy(*order).limit(n)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """Rows whose value ranks at most k within their group (descending, ties share
    a rank: 1 plus the number of the group's rows with a strictly higher value).

    A group should have far fewer distinct values than rows, as counts do. Rows whose
    group or value is NULL have no rank.
    """
    by_value = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_rows"))
    higher = Window.partitionBy(*group).orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_value.withColumn(rank_name, (1 + F.coalesce(F.sum("_rows").over(higher), F.lit(0))).cast("int"))
    return df.join(ranks.where(F.col(rank_name) <= k).drop("_rows"), [*group, value]).select(*df.columns, rank_name)
